"""Rating estimates from how movies are received and how users rate, and each user's best unseen movies.

An estimate is the mean rating plus what the movie and the user add to it. Both
are means of what is left over, drawn towards zero where there are few ratings.
The users' part doesn't change the order of movies, so one ranking of the
catalogue serves everyone: a user's list is its first places without those
already rated, and no user is ever paired with the whole catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordering import with_position

LOWEST, HIGHEST = 0.5, 5.0
#: Ratings that a movie or a user needs for half of its own deviation to count.
MOVIE_PRIOR, USER_PRIOR = 5, 25


@dataclass
class Effects:
    """The mean of all ratings, and what single movies and users add to it."""

    mean: float
    movies: DataFrame
    users: DataFrame

    def estimate(self) -> Column:
        """The estimate for rows joined with both; what was never rated adds nothing."""
        raw = self.mean + F.coalesce("movie_effect", F.lit(0.0)) + F.coalesce("user_effect", F.lit(0.0))
        return F.least(F.greatest(raw, F.lit(LOWEST)), F.lit(HIGHEST))


def learn(ratings: DataFrame) -> Effects:
    """Effects from all (user_id, movie_id, rating) rows; rows without a rating are left out."""
    rated = ratings.select("user_id", "movie_id", "rating").dropna()
    mean = rated.agg(F.avg("rating")).first()[0]
    if mean is None:
        mean = (LOWEST + HIGHEST) / 2
    movies = (rated.groupBy("movie_id")
              .agg((F.sum(F.col("rating") - mean) / (F.count("*") + MOVIE_PRIOR)).alias("movie_effect")).checkpoint())
    users = (rated.join(movies, "movie_id").groupBy("user_id")
             .agg((F.sum(F.col("rating") - mean - F.col("movie_effect")) / (F.count("*") + USER_PRIOR)).alias("user_effect"))
             .checkpoint())
    return Effects(mean, movies, users)


def predict(effects: Effects, pairs: DataFrame) -> DataFrame:
    """``pairs`` of user_id and movie_id with ``predicted``, never null."""
    return (pairs.join(effects.movies, "movie_id", "left").join(effects.users, "user_id", "left")
            .withColumn("predicted", effects.estimate()).drop("movie_effect", "user_effect"))


def best_unseen(effects: Effects, ratings: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, position, movie_id, predicted): the ``k`` best movies of ``titles`` that a user of ``ratings`` hasn't rated.

    Equal estimates are ordered by movie_id. Among a user's first k + n places at most n are rated ones,
    so a list needs no more places than that.
    """
    catalogue = titles.select("movie_id").dropna().distinct().join(effects.movies, "movie_id", "left").na.fill(0.0, ["movie_effect"])
    ranked = with_position(catalogue, [F.col("movie_effect").desc(), F.col("movie_id").asc()], name="place").checkpoint()
    seen = (ratings.select("user_id", "movie_id").dropna(subset=["user_id"]).distinct()
            .join(ranked.select("movie_id", "place"), "movie_id", "left")
            .groupBy("user_id").agg(F.collect_list("place").alias("seen")))
    places = F.sequence(F.lit(1).cast("long"), (F.size("seen") + k).cast("long"))
    lists = seen.select("user_id", F.posexplode(F.slice(F.array_except(places, "seen"), 1, k)).alias("at", "place"))
    return (lists.join(ranked, "place").join(effects.users, "user_id", "left")
            .select("user_id", (F.col("at") + 1).alias("position"), "movie_id", effects.estimate().alias("predicted")))
