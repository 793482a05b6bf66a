"""Cell puts and distinct top-k against plain-Python definitions on generated input."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.operators import cells as C
from tributary.operators import ratings as R
from tributary.sources.parquet import PROFILE_CELLS

PUTS = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u17"]), st.sampled_from(["info", "pref"]),
                          st.sampled_from(["a", "tag:x"]), st.sampled_from(["", "v", "w", "é"]),
                          st.integers(1, 4)), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(PUTS)
def test_puts_keep_newest_version_then_greatest_value(spark, puts):
    expected = {}
    for row, fam, qual, value, version in puts:
        key = (row, fam, qual)
        expected[key] = max(expected.get(key, (version, value)), (version, value))
    state = C.put_cells(spark.createDataFrame([], PROFILE_CELLS), spark.createDataFrame(puts, PROFILE_CELLS))
    got = {(r.row_key, r.family, r.qualifier): (r.version, r.value) for r in state.collect()}
    assert got == expected


SCORES = st.lists(st.tuples(st.integers(1, 200), st.sampled_from([0.0, 2.5, 3.0, 4.25, 5.0])),
                  min_size=1, max_size=40, unique_by=lambda t: t[0])


@settings(max_examples=10, deadline=None)
@given(SCORES, st.integers(1, 4))
def test_distinct_top_k(spark, scores, k):
    scored = spark.createDataFrame([(i, f"t{i}", s) for i, s in scores], "movie_id long, title string, average double")
    best = {}
    for i, s in scores:
        if s not in best or str(i) > str(best[s]):
            best[s] = i
    expected = [(rank + 1, best[s]) for rank, s in enumerate(sorted(best, reverse=True)[:k])]
    got = [(r["rank"], r.movie_id) for r in R.top_distinct_scores(scored, k=k).orderBy("rank").collect()]
    assert got == expected
