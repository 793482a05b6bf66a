"""Mean ratings per item and top-k rankings.

Ratings are aggregated per item *before* the join with the catalogue, so the
join sees one row per rated item instead of every rating; Spark aggregates
partially on the map side, so a very popular item costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.ordering import top_k


def average_rating(items: DataFrame, ratings: DataFrame, on: str = "movie_id", rating: str = "rating",
                   name: str = "average", default: float = 0.0) -> DataFrame:
    """Every catalogue item with its mean rating; unrated items get ``default``.

    Ratings of items missing from the catalogue are ignored; grouping is by
    id, so items with equal titles stay separate.
    """
    means = ratings.groupBy(on).agg(F.avg(rating).alias(name))
    return (items.join(means, on, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(default))))


def _id_text(id_column: str):
    return F.col(id_column).cast("string")


def top_distinct_scores(scored: DataFrame, score: str = "average", id_column: str = "movie_id",
                        k: int = 30, columns: list[str] | None = None) -> DataFrame:
    """The ``k`` highest distinct scores, one row each, best first, with ``rank``.

    Among items sharing a score the survivor has the greatest id compared as
    decimal text (so 9 beats 10). ``max_by`` aggregates partially, so a
    score shared by many items (such as 0.0 for unrated ones) is no hot spot.
    """
    columns = columns or scored.columns
    others = [c for c in columns if c != score]
    best = (scored.groupBy(score)
            .agg(F.max_by(F.struct(*others), _id_text(id_column)).alias("_best"))
            .select(score, "_best.*"))
    return top_k(best, [F.col(score).desc()], k).select("rank", *columns)


def top_scores(scored: DataFrame, score: str = "average", id_column: str = "movie_id", k: int = 30,
               columns: list[str] | None = None) -> DataFrame:
    """Ordinary top ``k`` by score, ties kept, broken by id as text descending."""
    columns = columns or scored.columns
    ranked = top_k(scored.withColumn("_id_text", _id_text(id_column)),
                   [F.col(score).desc(), F.col("_id_text").desc()], k)
    return ranked.select("rank", *columns)
