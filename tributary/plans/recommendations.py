"""Movie recommendations learned from past ratings and proven on later ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import recommend
from tributary.operators.similar import similar_movies
from tributary.operators.tastes import personal_best
from tributary.session import scratch_path
from tributary.sources.parquet import read_table

#: 2021-01-01 UTC: ratings before it are learned from, those since then are predicted.
KNOWN_UNTIL = 1_609_459_200


def recommend_and_prove(ratings: DataFrame, titles: DataFrame, path: str, known_until: int = KNOWN_UNTIL) -> DataFrame:
    """Writes every known user's ten best unseen movies to ``path``, best first, and predicts the later ratings.

    Returns user_id, movie_id, rating (the latest since ``known_until``) and predicted, a row per pair rated since then.
    """
    earlier = ratings.filter(F.col("rated_at") < known_until)
    effects = recommend.learn(earlier)
    (recommend.best_unseen(effects, earlier, titles).repartition("user_id")
     .sortWithinPartitions("user_id", "position").write.parquet(path))
    later = (ratings.filter(F.col("rated_at") >= known_until).groupBy("user_id", "movie_id")
             .agg(F.max_by("rating", F.struct("rated_at", "rating")).alias("rating")))
    return recommend.predict(effects, later).select("user_id", "movie_id", "rating", "predicted")


def movie_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations from all ratings before 2021, with predictions of the ratings since."""
    return recommend_and_prove(read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movie_titles"),
                               scratch_path(spark, "recommendations"))


def movie_personal_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies for every user, chosen by what users of a like taste have rated well."""
    return personal_best(read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movie_titles"))


def movie_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies liked most by the users who like a movie, for every movie."""
    return similar_movies(read_table(spark, data_dir, "movie_ratings"), read_table(spark, data_dir, "movie_titles"))


# Reference SQL (DuckDB).
MOVIE_SIMILAR_SQL = """
WITH likes AS (
  SELECT user_id, movie_id FROM movie_ratings SEMI JOIN movie_titles USING (movie_id)
  GROUP BY user_id, movie_id HAVING arg_max(rating, (rated_at, rating)) >= 4
), fans AS (
  SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id
), pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS common
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 5
), ranked AS (
  SELECT p.*, common / (f.n + g.n - common) AS likeness,
         row_number() OVER (PARTITION BY p.movie_id ORDER BY common / (f.n + g.n - common) DESC, similar_id) AS rank
  FROM pairs p JOIN fans f USING (movie_id) JOIN fans g ON g.movie_id = similar_id
)
SELECT r.*, title AS similar_title FROM ranked r JOIN movie_titles t ON t.movie_id = similar_id WHERE rank <= 10"""
