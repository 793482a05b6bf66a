"""Movies that the same users like.

Movies are dealt into blocks, and each two blocks meet in one task, which counts the users that their movies share. So
likes are shuffled and not pairs of movies, whose number grows with the square of what the busiest users like. There are
about as many blocks as the square root of the likes asks for: both the likes in a task and the copies of a like grow slowly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.batches import map_batches, plain, ragged, row_slices, whole_groups

#: Likes for which one block of movies is enough; four times as many make two blocks.
BLOCK_LIKES = 65_536
#: Pairs of likes that a task counts at once.
PAIRS_AT_ONCE = 2_000_000


def shared_users(least_common: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the users who like both of two movies, for likes sorted by the blocks ``left`` and ``right`` that meet."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["left", "right"]):
            blocks = np.stack([table[c].to_numpy() for c in ("left", "right")])
            edges = [0, *(np.flatnonzero((blocks[:, 1:] != blocks[:, :-1]).any(axis=0)) + 1), table.num_rows]
            for start, stop in zip(edges, edges[1:]):
                yield from _count_blocks(table.slice(start, stop - start), least_common)

    return count


def _count_blocks(likes: pa.Table, least_common: int) -> Iterator[pa.RecordBatch]:
    left, right, block, fans = (likes[c].to_numpy() for c in ("left", "right", "block", "fans"))
    coded = plain(likes["movie_id"]).dictionary_encode()
    movies, users = coded.indices.to_numpy().astype(np.int64), plain(likes["user_id"]).dictionary_encode().indices.to_numpy()
    fans_of = np.zeros(len(coded.dictionary), np.int64)
    fans_of[movies] = fans

    one, other = np.flatnonzero(block == left), np.flatnonzero(block == right)
    one, other = one[np.argsort(movies[one])], other[np.argsort(users[other])]
    liked = np.bincount(users[other], minlength=len(likes))  # by each user, in the other block
    begins, met = (np.cumsum(liked) - liked)[users[one]], liked[users[one]]
    edges = np.append(np.unique(movies[one], return_index=True)[1], len(one))
    for start, stop in row_slices(np.diff(np.append(0, np.cumsum(met))[edges]), PAIRS_AT_ONCE):
        some = slice(edges[start], edges[stop])
        pairs = np.repeat(movies[one[some]], met[some]) * len(fans_of) + movies[other[ragged(begins[some], met[some])]]
        found, common = np.unique(pairs, return_counts=True)
        a, b = np.divmod(found, len(fans_of))
        enough = (common >= least_common) & ((a < b) | (left[0] != right[0]))  # a block meets itself with each pair twice
        a, b = a[enough], b[enough]
        yield pa.RecordBatch.from_arrays(
            [coded.dictionary.take(pa.array(a)), coded.dictionary.take(pa.array(b)), pa.array(fans_of[a]), pa.array(fans_of[b]), pa.array(common[enough])],
            names=["a", "b", "fans_a", "fans_b", "common"])


def similar_movies(ratings: DataFrame, titles: DataFrame, liked: float = 4.0, least_common: int = 5, k: int = 10) -> DataFrame:
    """(movie_id, rank, similar_id, similar_title, likeness, common): the ``k`` movies liked most by the same users.

    A user's latest rating of a movie counts, and of equally late ones the greatest. Likeness is the number of users who like both, divided by
    that of users who like either. Movies liked by fewer than ``least_common`` users have no such pair and go before movies are paired.
    """
    catalogue = titles.select("movie_id", "title")
    latest = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("last"))
    likes = latest.filter(F.col("last.rating") >= liked).join(catalogue.select("movie_id"), "movie_id", "left_semi").select("user_id", "movie_id")
    fans = likes.groupBy("movie_id").agg(F.count("*").alias("fans")).filter(F.col("fans") >= least_common)
    known = likes.join(fans, "movie_id").checkpoint().filter("user_id IS NOT NULL")

    blocks = max(1, math.ceil(math.sqrt(known.count() / BLOCK_LIKES)))
    copies = (known.withColumn("block", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .select(F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "user_id", "movie_id", "fans"))
    movie = known.schema["movie_id"].dataType.simpleString()
    pairs = (map_batches(copies.repartition(2 * blocks * blocks, "left", "right").sortWithinPartitions("left", "right"),
                         shared_users(least_common), f"a {movie}, b {movie}, fans_a long, fans_b long, common long")
             .withColumn("likeness", F.col("common") / (F.col("fans_a") + F.col("fans_b") - F.col("common"))))
    both = F.array(F.struct(F.col("a").alias("movie_id"), F.col("b").alias("similar_id")), F.struct(F.col("b").alias("movie_id"), F.col("a").alias("similar_id")))
    order = Window.partitionBy("movie_id").orderBy(F.desc("likeness"), "similar_id")
    return (pairs.select("likeness", "common", F.inline(both)).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .join(catalogue.select(F.col("movie_id").alias("similar_id"), F.col("title").alias("similar_title")), "similar_id")
            .select("movie_id", "rank", "similar_id", "similar_title", "likeness", "common"))
