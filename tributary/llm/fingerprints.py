"""Document fingerprints from closed syncmers, in DataFrame functions alone.

A run of three words is chosen if the smallest of their hashes is the first or the last. That
depends on the run alone, so the same passage gives the same anchors in any document, whatever stands around it.
Two documents are compared by all their anchors, each with the next one and the distance to it, so that also a short passage
that long documents share is found. A document's printed fingerprint is its smallest anchor hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.batches import texts_of

FINGERPRINT_SIZE = 64
#: Letters of scripts that put no spaces between words; each counts as a word.
UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
#: Documents are put in order in ranges of about so many, or in the largest number of ranges.
RANGE_DOCUMENTS, MOST_RANGES = 4_000, 4_096


def _words(text: Column) -> Column:
    """Hashes of the words of a text."""
    return F.transform(F.split(F.regexp_replace(text, UNSPACED, " $1 "), "[ \t-\r]+"), lambda word: F.xxhash64(word))


def syncmers(text: Column) -> Column:
    """The anchors of a text, its closed syncmers, as array<struct<position, hash>>, by the number of their first word.

    Words are counted from 0, white space at the start or the end of a text as one. In scripts without spaces each letter is a word. A text of fewer than four words is one anchor.
    """
    def made(position: Column, value: Column) -> Column:
        return F.struct(position.alias("position"), value.alias("hash"))

    def chosen(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.when(
            F.get(words, i + 1) >= F.least(F.get(words, i), F.get(words, i + 2)),
            made(i, F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))))
        # of two neighbouring runs one is chosen, so four words always have an anchor
        return F.when(F.size(words) >= 4, F.array_compact(runs)).otherwise(F.array(made(F.lit(0), F.xxhash64(words))))

    return F.get(F.transform(F.array(_words(text)), chosen), 0)


def fingerprint(anchors: Column) -> Column:
    """The smallest anchor hashes of a text, ascending; equal texts have equal ones."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(anchors, lambda a: a.hash))), 1, FINGERPRINT_SIZE)


def steps(anchors: Column) -> Column:
    """A hash of each anchor with the next one and the words between their positions; of the last one alone."""
    def step(anchor: Column, i: Column) -> Column:
        after = F.get(anchors, i + 1)
        return F.xxhash64(anchor.hash, after.hash, after.position - anchor.position)

    return F.transform(anchors, step)


def likeness(a: Column, b: Column) -> Column:
    """The share of different steps that two texts have in common, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def hexadecimal(hashes: Column) -> Column:
    """A fingerprint as text."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _range_of(key: Column, firsts: list[int]) -> Column:
    """The number of the range that holds a key, given the ascending first keys of all ranges; 0 below the first.

    A binary search whose expression has the same size for any number of ranges.
    """
    bounds = F.array(*map(F.lit, firsts))
    steps_down = F.array(*(F.lit(1 << k) for k in reversed(range(len(firsts).bit_length()))))
    return F.aggregate(steps_down, F.lit(0), lambda found, step: F.when(F.get(bounds, found + step) <= key, found + step).otherwise(found))


def _with_next(docs: DataFrame) -> DataFrame:
    """Every document with its successor by doc_id as column next; the last one's is the first.

    Documents are dealt to ranges of ids, each with the first document of the next range, so texts move once.
    """
    ids = docs.select("doc_id")
    n = min(MOST_RANGES, max(1, -(-ids.count() // RANGE_DOCUMENTS)))
    firsts = sorted(r["first"] for r in ids.repartitionByRange(n, "doc_id").groupBy(F.spark_partition_id())
                    .agg(F.min("doc_id").alias("first")).collect())
    if not firsts:
        return docs.withColumn("next", F.struct(*docs.columns))
    n = len(firsts)
    ranged = docs.withColumn("range", _range_of(F.col("doc_id"), firsts))
    places = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")),
                     F.struct(F.pmod(F.col("range") - 1, F.lit(n)).alias("range"), F.lit(True).alias("guest")))
    first = F.col("doc_id").isin(firsts)
    dealt = ranged.withColumn("place", F.explode(F.when(first, places).otherwise(F.slice(places, 1, 1))))
    order = Window.partitionBy("place.range").orderBy("place.guest", "doc_id")
    return dealt.withColumn("next", F.lead(F.struct(*docs.columns)).over(order)).filter("NOT place.guest").select(*docs.columns, "next")


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints every whole text and an edited form of it, and says how alike they are.

    The edit puts the beginning of the next document by key in place of the second half of the text. Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next, a row per row of
    ``docs``. A null text is empty. A single document is its own successor. Keys are not null.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    both = _with_next(texts_of(docs, key, text)).select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"),
                                                        syncmers(F.col("text")).alias("own"), syncmers(F.col("next.text")).alias("after"))
    both = both.withColumn("changed", syncmers(F.col("edited")))
    both = both.withColumns({f"{name}_steps": steps(F.col(name)) for name in ("own", "after", "changed")})
    return both.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       hexadecimal(fingerprint(F.col("own"))).alias("fingerprint"), hexadecimal(fingerprint(F.col("changed"))).alias("edited_fingerprint"),
                       likeness(F.col("own_steps"), F.col("changed_steps")).alias("near_edited"),
                       likeness(F.col("own_steps"), F.col("after_steps")).alias("near_next"))
