"""Mean ratings, top-k rules and CSV round trips."""

from tributary.operators import ratings as R
from tributary.plans import movies


def test_means_and_unrated_movies(spark):
    items = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "movie_id long, title string")
    ratings = spark.createDataFrame([(1, 4.0), (1, 4.5), (2, 4.0), (2, 3.0), (99, 5.0)], "movie_id long, rating double")
    got = {r.movie_id: r.average for r in R.average_rating(items, ratings).collect()}
    assert got == {1: 4.25, 2: 3.5, 3: 0.0}


def test_top_k_distinct_and_plain(spark):
    scored = spark.createDataFrame([(9, "nine", 5.0), (10, "ten", 5.0), (3, "three", 4.0), (123, "x", 5.0)],
                                   "movie_id long, title string, average double")
    distinct = [r.movie_id for r in R.top_distinct_scores(scored, k=2).orderBy("rank").collect()]
    assert distinct == [9, 3]  # '9' is the greatest id as text among 9, 10 and 123
    plain = [r.movie_id for r in R.top_scores(scored, k=2).orderBy("rank").collect()]
    assert plain == [9, 123]
    assert [r["rank"] for r in R.top_scores(scored, k=10).orderBy("rank").collect()] == [1, 2, 3, 4]


def test_top_k_plan_is_an_ordered_limit(spark):
    scored = spark.range(100).selectExpr("id as movie_id", "'t' as title", "cast(id % 7 as double) as average")
    plan = R.top_scores(scored, k=5)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, tmp_path):
    rows = [(1, 'Long Road, The "Cut" (1999)', "Comedy"), (2, "Señor Sol ", "Drama|Romance"),
            (3, '"Quoted"', "(no genres listed)")]
    titles = spark.createDataFrame(rows, "movie_id long, title string, genres string")
    movies.write_movies_csv(titles.repartition(2), str(tmp_path / "m"))
    back = movies.read_movies_csv(spark, str(tmp_path / "m"))
    assert sorted(map(tuple, back.collect())) == rows


def test_top_rated_job_from_files(spark, tmp_path):
    titles = spark.createDataFrame([(9, "Nine, The"), (10, "Ten"), (3, "Three")], "movie_id long, title string")
    titles = titles.selectExpr("movie_id", "title", "'Drama' as genres")
    ratings = spark.createDataFrame([(1, 9, 5.0, 0), (1, 10, 5.0, 0), (2, 3, 4.0, 0), (2, 77, 1.0, 0)],
                                    "user_id long, movie_id long, rating double, rated_at long")
    movies.write_movies_csv(titles, str(tmp_path / "m"))
    movies.write_ratings_csv(ratings, str(tmp_path / "r"))
    best = movies.top_rated_from_files(spark, str(tmp_path / "m"), str(tmp_path / "r"), str(tmp_path / "out"), k=2)
    assert [(r["rank"], r.movie_id) for r in best.orderBy("rank").collect()] == [(1, 9), (2, 3)]
    saved = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert saved == ["Nine, The\t5.0", "Three\t4.0"]


def test_export_matching_writes_lines_in_order(spark, tmp_path):
    titles = spark.createDataFrame([(5, "Five, The", "Romance"), (12, 'Twelve "Q"', "Drama|Romance"),
                                    (7, "Seven", "Drama"), (30, "Thirty", "romance")],
                                   "movie_id long, title string, genres string")
    kept = movies.export_matching(titles, "genres", "Romance", "movie_id", str(tmp_path / "one"), single_file=True)
    assert [(r.position, r.movie_id) for r in kept.orderBy("position").collect()] == [(1, 12), (2, 5)]
    parts = [p for p in (tmp_path / "one").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    back = spark.read.option("escape", '"').csv(str(tmp_path / "one")).collect()
    assert [(r[0], r[2]) for r in back] == [("1", 'Twelve "Q"'), ("2", "Five, The")]


def test_header_lines_dropped_in_every_file(spark, tmp_path):
    from tributary.sources import files
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text('movieId,title,genres\n1,"A, The",Drama\n')
    (folder / "b.csv").write_text('movieId,title,genres\n2,B,Comedy\n')
    lines = files.read_lines(spark, str(folder))
    assert sorted(r.value.split(",")[0] for r in files.drop_headers(lines, "movieId").collect()) == ["1", "2"]
    whole = files.drop_headers(lines, "movieId,title,genres", sep=None)
    assert whole.count() == 2
    typed = files.read_csv(spark, str(folder), movies.MOVIES_CSV)
    assert sorted((r.movieId, r.title) for r in typed.collect()) == [("1", "A, The"), ("2", "B")]
    inferred = files.read_csv(spark, str(folder))
    assert dict(inferred.dtypes)["movieId"] == "int"
