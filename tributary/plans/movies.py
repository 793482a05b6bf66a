"""Movie catalogue and rating jobs: mean ratings, top-30 lists, joins, counts,
orderings and CSV exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import ratings as R
from tributary.operators.ordering import with_position
from tributary.session import scratch_path
from tributary.sources import files
from tributary.sources.parquet import read_table

TOP_K = 30

# CSV layouts of the catalogue and rating files: header names and declared types.
MOVIES_CSV = T.StructType([
    T.StructField("movieId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])
RATINGS_CSV = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("movieId", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])
HEADER_MARKER = "movieId"
RATINGS_HEADER_MARKER = "userId"


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_titles")


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def write_movies_csv(titles: DataFrame, path: str, single_file: bool = False) -> None:
    """The catalogue as CSV with a ``movieId,title,genres`` header.

    Fields with commas or quotes are quoted and inner quotes doubled; leading
    and trailing spaces are kept (Spark trims them on write by default).
    """
    out = titles.select(F.col("movie_id").cast("string").alias("movieId"), "title", "genres")
    files.write_delimited(out, path, ",", single_file, header=True)


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    """Ratings as CSV with a ``userId,movieId,rating,timestamp`` header."""
    out = ratings.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating",
                         F.col("rated_at").alias("timestamp"))
    files.write_delimited(out, path, ",", header=True)


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue files: every header line dropped (first field ``movieId``), quotes parsed, ids typed."""
    raw = files.read_delimited(spark, path, MOVIES_CSV, ",")
    return (raw.filter(F.col("movieId") != HEADER_MARKER)
            .select(F.col("movieId").cast("long").alias("movie_id"), "title", "genres"))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rating files: header lines dropped, columns typed."""
    raw = files.read_delimited(spark, path, RATINGS_CSV, ",")
    return (raw.filter(F.col("userId") != RATINGS_HEADER_MARKER)
            .select(F.col("userId").cast("long").alias("user_id"),
                    F.col("movieId").cast("long").alias("movie_id"),
                    F.col("rating").cast("double").alias("rating"),
                    F.col("timestamp").cast("long").alias("rated_at")))


def average_rating_from_files(spark: SparkSession, movies_path: str, ratings_path: str) -> DataFrame:
    """Mean rating of every catalogue movie read from CSV files; unrated movies score 0.0."""
    titles = read_movies_csv(spark, movies_path)
    return R.average_rating(titles, read_ratings_csv(spark, ratings_path)).select("movie_id", "title", "average")


def top_rated_from_files(spark: SparkSession, movies_path: str, ratings_path: str, out_path: str,
                         k: int = TOP_K) -> DataFrame:
    """The whole batch job: CSV files in, the k best distinct means out as ``title<TAB>average``."""
    best = R.top_distinct_scores(average_rating_from_files(spark, movies_path, ratings_path),
                                 "average", "movie_id", k, ["movie_id", "title", "average"])
    best = best.checkpoint()
    files.write_lines(best.orderBy("rank"), out_path, ["title", "average"], single_file=True)
    return best


def movie_top_k_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 best movies by mean rating, ties kept as separate rows."""
    scored = R.average_rating(_titles(spark, data_dir), _ratings(spark, data_dir))
    return R.top_scores(scored, "average", "movie_id", TOP_K, ["movie_id", "title", "average"])


def movie_rating_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating with its title; the engine picks the join strategy (AQE splits skewed keys)."""
    return (_ratings(spark, data_dir).join(_titles(spark, data_dir).select("movie_id", "title"), "movie_id", "inner")
            .select("movie_id", "title", "user_id", "rating", "rated_at"))


def movie_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies per genres string, the pipe-joined list taken whole."""
    return _titles(spark, data_dir).groupBy("genres").agg(F.count(F.lit(1)).alias("count"))


def movie_ratings_count_by_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per movie id (catalogue or not), ranked most rated first."""
    counts = _ratings(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("count"))
    return with_position(counts, [F.col("count").desc(), F.col("movie_id").asc()], name="rank")


def movies_sorted_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of each movie with ids ordered as numbers and as decimal text."""
    titles = _titles(spark, data_dir).select("movie_id", "title")
    by_number = with_position(titles, [F.col("movie_id").asc()], name="position_number")
    both = with_position(by_number, [F.col("movie_id").cast("string").asc()], name="position_text")
    return both.select("movie_id", "title", "position_text", "position_number")


def export_matching(df: DataFrame, column: str, text: str, order: str, path: str,
                    single_file: bool = False) -> DataFrame:
    """Rows whose ``column`` contains ``text`` (case-sensitive), highest ``order`` first,
    numbered and saved as quoted CSV lines in that order."""
    kept = with_position(df.filter(F.col(column).contains(text)), [F.col(order).desc()])
    ordered = kept.select("position", *df.columns).orderBy("position")
    files.write_delimited(ordered, path, ",", single_file)
    return kept.select("position", *df.columns)


def movie_romance_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Romance movies, highest id first, saved as text files."""
    titles = _titles(spark, data_dir)
    return export_matching(titles, "genres", "Romance", "movie_id", scratch_path(spark, "romance-movies"))


def movie_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue written as CSV with a header and read back with declared types."""
    path = scratch_path(spark, "movies-csv")
    write_movies_csv(_titles(spark, data_dir), path)
    return read_movies_csv(spark, path)


# Reference SQL (DuckDB) for the movie jobs.
MOVIE_AVERAGES_CTE = """
averages AS (
  SELECT t.movie_id, t.title, coalesce(r.average, 0.0) AS average
  FROM movie_titles t LEFT JOIN (SELECT movie_id, avg(rating) AS average FROM movie_ratings GROUP BY movie_id) r
  ON t.movie_id = r.movie_id
)
"""

MOVIE_AVERAGE_RATING_SQL = "WITH " + MOVIE_AVERAGES_CTE + "SELECT * FROM averages"

MOVIE_TOP_K_PLAIN_SQL = "WITH " + MOVIE_AVERAGES_CTE + """
SELECT row_number() OVER (ORDER BY average DESC, movie_id::VARCHAR COLLATE "C" DESC)::INTEGER AS rank,
       movie_id, title, average
FROM averages ORDER BY rank LIMIT 30"""

MOVIE_TOP_RATED_SQL = "WITH " + MOVIE_AVERAGES_CTE + """, best AS (
  SELECT average, arg_max(movie_id, movie_id::VARCHAR COLLATE "C") AS movie_id FROM averages GROUP BY average
)
SELECT row_number() OVER (ORDER BY b.average DESC)::INTEGER AS rank, a.movie_id, a.title, a.average
FROM best b JOIN averages a ON a.movie_id = b.movie_id ORDER BY rank LIMIT 30"""

MOVIE_RATING_JOIN_SQL = """
SELECT r.movie_id, t.title, r.user_id, r.rating, r.rated_at
FROM movie_ratings r JOIN movie_titles t ON r.movie_id = t.movie_id"""

MOVIE_GENRE_COUNTS_SQL = "SELECT genres, count(*) AS count FROM movie_titles GROUP BY genres"

MOVIE_RATINGS_COUNT_BY_MOVIE_SQL = """
SELECT movie_id, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, movie_id ASC) AS rank
FROM movie_ratings GROUP BY movie_id"""

MOVIES_SORTED_BY_ID_SQL = """
SELECT movie_id, title,
       row_number() OVER (ORDER BY movie_id::VARCHAR COLLATE "C") AS position_text,
       row_number() OVER (ORDER BY movie_id) AS position_number
FROM movie_titles"""

MOVIE_ROMANCE_EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY movie_id DESC) AS position, movie_id, title, genres
FROM movie_titles WHERE contains(genres, 'Romance')"""

MOVIE_CSV_ROUNDTRIP_SQL = "SELECT movie_id, title, genres FROM movie_titles"
