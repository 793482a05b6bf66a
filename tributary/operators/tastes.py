"""Recommendations that differ from user to user, by matrix factorisation of past ratings."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators.ordering import with_position
from tributary.operators.recommend import HIGHEST, LOWEST


def personal_best(ratings: DataFrame, titles: DataFrame, k: int = 10, rank: int = 8, regularisation: float = 0.1, seed: int = 1) -> DataFrame:
    """(user_id, position, movie_id, predicted): the ``k`` movies of ``titles`` that each user is expected to like best of those not yet rated.

    Users and movies are described by ``rank`` numbers each, learned from the latest rating of every pair. Only rated movies can be
    recommended. A user's list is asked for with as many places more as they have ratings, rounded up to a power of two,
    so one who has rated much doesn't lengthen the lists of all.
    """
    latest = ratings.dropna(subset=["user_id", "movie_id", "rating"]).groupBy("user_id", "movie_id").agg(
        F.max_by("rating", F.struct("rated_at", "rating")).alias("rating"))
    known = latest.join(titles.select("movie_id").distinct(), "movie_id", "left_semi").checkpoint()
    spark, mean = ratings.sparkSession, known.agg(F.avg("rating")).first()[0]
    if mean is None:
        return spark.createDataFrame([], "user_id long, position int, movie_id long, predicted double")
    # the factorisation takes small numbers for ids only
    users, movies = (with_position(known.select(f"{c}_id").distinct(), [F.col(f"{c}_id").asc()], name=c).checkpoint() for c in ("user", "movie"))
    rows = known.join(users, "user_id").join(movies, "movie_id").select(
        F.col("user").cast("int"), F.col("movie").cast("int"), (F.col("rating") - mean).alias("rating")).checkpoint()
    model = ALS(rank=rank, regParam=regularisation, userCol="user", itemCol="movie", ratingCol="rating", seed=seed).fit(rows)

    places = rows.groupBy("user").agg(F.ceil(F.log2(F.count("*"))).cast("int").alias("size")).checkpoint()
    lists = None
    for row in places.select("size").distinct().orderBy("size").collect():  # at most one for each power of two
        asked = model.recommendForUserSubset(places.filter(F.col("size") == row["size"]).select("user"), k + 2 ** row["size"])
        lists = asked if lists is None else lists.unionByName(asked)
    best = Window.partitionBy("user").orderBy(F.desc("rating"), "movie")
    return (lists.select("user", F.inline("recommendations")).join(rows.select("user", "movie"), ["user", "movie"], "left_anti")
            .withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k)
            .join(users, "user").join(movies, "movie")
            .select("user_id", "position", "movie_id", F.least(F.greatest(F.col("rating") + mean, F.lit(LOWEST)), F.lit(HIGHEST)).alias("predicted")))
