"""Recommendations against a plain computation, and their accuracy on later ratings."""

import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_bag
from tributary.operators import recommend, similar
from tributary.operators.tastes import personal_best
from tributary.plans.recommendations import KNOWN_UNTIL, MOVIE_SIMILAR_SQL, movie_recommender, movie_similar, recommend_and_prove

RATINGS = "user_id long, movie_id long, rating double, rated_at long"


def made_up_ratings(later_shift=0.0):
    rng = random.Random(5)
    rows = [(u, m, rng.randrange(1, 11) / 2, KNOWN_UNTIL - 1 - m) for u in range(6) for m in range(40) if rng.random() < u / 6]
    rows += rows[:5]  # repeated rows
    rows += [(9, 999, 4.0, KNOWN_UNTIL - 5)]  # a user who rated only what the catalogue lacks
    later = [(1, 3, 2.0, KNOWN_UNTIL), (1, 3, 4.0, KNOWN_UNTIL + 9), (1, 3, 3.0, KNOWN_UNTIL + 9), (77, 888, 1.0, KNOWN_UNTIL)]
    return rows, [(u, m, r + later_shift, t) for u, m, r, t in later]


def test_lists_hold_the_best_unseen_movies(spark, tmp_path):
    earlier, later = made_up_ratings()
    titles = spark.createDataFrame([(m,) for m in [*range(45), 3]], "movie_id long")
    ratings = spark.createDataFrame(earlier + later, RATINGS)
    found = {(r.user_id, r.movie_id): r for r in recommend_and_prove(ratings, titles, str(tmp_path / "lists")).collect()}
    assert set(found) == {(1, 3), (77, 888)}
    assert found[1, 3].rating == 4.0

    mean = sum(r[2] for r in earlier) / len(earlier)
    of = {m: [r for r in earlier if r[1] == m] for m in {*range(45), 999}}
    effect = {m: sum(r[2] - mean for r in rows) / (len(rows) + recommend.MOVIE_PRIOR) for m, rows in of.items()}
    lists = {}
    for row in spark.read.parquet(str(tmp_path / "lists")).orderBy("user_id", "position").collect():
        lists.setdefault(row.user_id, []).append(row)
    assert set(lists) == {r[0] for r in earlier}
    for user, rows in lists.items():
        own = [r for r in earlier if r[0] == user]
        leaning = sum(r[2] - mean - effect[r[1]] for r in own) / (len(own) + recommend.USER_PRIOR)
        best = sorted(set(range(45)) - {r[1] for r in own}, key=lambda m: (-round(effect[m], 9), m))[:10]
        assert sorted(round(effect[r.movie_id], 9) for r in rows) == sorted(round(effect[m], 9) for m in best)
        assert not {r.movie_id for r in rows} & {r[1] for r in own}
        assert [r.predicted for r in rows] == pytest.approx([min(5.0, max(0.5, mean + leaning + effect[r.movie_id])) for r in rows])
        assert [r.position for r in rows] == list(range(1, len(best) + 1))


def test_later_ratings_do_not_influence_predictions(spark, tmp_path):
    titles = spark.createDataFrame([(m,) for m in range(45)], "movie_id long")
    got = []
    for shift in (0.0, 0.5):
        earlier, later = made_up_ratings(shift)
        rows = recommend_and_prove(spark.createDataFrame(earlier + later, RATINGS), titles, str(tmp_path / str(shift))).collect()
        got.append({(r.user_id, r.movie_id): round(r.predicted, 9) for r in rows})
    assert got[0] == got[1]


def test_without_earlier_ratings_every_estimate_is_the_middle(spark, tmp_path):
    titles = spark.createDataFrame([], "movie_id long")
    later = spark.createDataFrame([(1, 2, 5.0, KNOWN_UNTIL)], RATINGS)
    assert [r.predicted for r in recommend_and_prove(later, titles, str(tmp_path / "none")).collect()] == [2.75]


def test_predictions_beat_the_mean(spark, sf001):
    got = movie_recommender(spark, sf001)
    mean = spark.read.parquet(f"{sf001}/movie_ratings.parquet").filter(F.col("rated_at") < KNOWN_UNTIL).agg(F.avg("rating")).first()[0]
    ours, plain = got.agg(F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("rating"), 2))),
                          F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2)))).first()
    assert ours <= 0.95 * plain


def test_users_of_two_tastes_get_their_own_movies(spark):
    # made-up ratings: even users like even movies, odd ones odd movies; movie 99 isn't in the catalogue
    rng = random.Random(3)
    rows = [(u * 10**10, m, (4.5 if u % 2 == m % 2 else 1.0) + rng.choice([0, 0.5]), 1) for u in range(30) for m in range(40) if rng.random() < 0.5]
    rows += [(0, 99, 5.0, 1), *rows[:5]]
    ratings = spark.createDataFrame(rows, RATINGS)
    found = personal_best(ratings, spark.createDataFrame([(m,) for m in range(41)], "movie_id long"), k=5).collect()
    assert {r.user_id for r in found} == {r[0] for r in rows} and {r.position for r in found} == set(range(1, 6))
    assert not {(r.user_id, r.movie_id) for r in found} & {r[:2] for r in rows}
    assert sum(r.user_id // 10**10 % 2 == r.movie_id % 2 for r in found) >= 0.95 * len(found)
    assert personal_best(ratings.limit(0), ratings.select("movie_id")).count() == 0


def shuffled_rows(plan):
    """Rows that the exchanges of a finished plan have written."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec" or kind.endswith("QueryStageExec"):
        return shuffled_rows(plan.executedPlan() if kind == "AdaptiveSparkPlanExec" else plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return (written.get().value() if written.isDefined() else 0) + sum(shuffled_rows(children.apply(k)) for k in range(children.size()))


def test_likes_are_shuffled_and_not_pairs_of_movies(spark):
    # made-up ratings: each movie is liked by five of twelve users, so nearly all 180,000 pairs have common users, few of them five
    rng = random.Random(8)
    rows = [(u, m, 4.0, 1) for m in range(600) for u in rng.sample(range(12), 5)]
    fans = {m: {u for u, n, *_ in rows if n == m} for m in range(600)}
    found = similar.similar_movies(spark.createDataFrame(rows, RATINGS), spark.createDataFrame([(m, str(m)) for m in fans], "movie_id long, title string"))
    expected = {(m, rank, other) for m in fans for rank, other in enumerate([n for n in fans if n != m and fans[n] == fans[m]][:10], 1)}
    assert {(r.movie_id, r["rank"], r.similar_id) for r in found.collect()} == expected
    assert len(rows) <= shuffled_rows(found._jdf.queryExecution().executedPlan()) < 5 * len(rows)


def test_movies_in_different_blocks_meet(spark, sf001, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_LIKES", 100)
    assert assert_same_bag(movie_similar(spark, sf001), sf001, MOVIE_SIMILAR_SQL) > 0
