"""Tokenizers against plain-Python definitions on generated lines."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.functions.tokens import tokenize

ALPHABET = st.sampled_from(list("ab AZ\t\n\r\f'!,.éÉ0"))
LINES = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=25)


def python_tokens(line, mode):
    if mode == "whitespace":
        return [t for t in re.split(r"[ \t\n\r\f]+", line.lower()) if t]
    if mode == "space":
        return line.split(" ")
    if mode == "space_nonempty":
        return [t for t in line.split(" ") if t]
    trimmed = line.rstrip(" ")
    if line == "":
        return [""]
    return [] if trimmed == "" else trimmed.split(" ")


@settings(max_examples=15, deadline=None)
@given(LINES)
def test_tokenizers_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    modes = ["whitespace", "space", "space_nonempty", "space_trim_end"]
    rows = df.select("i", *(tokenize(F.col("line"), m).alias(m) for m in modes)).collect()
    for row in rows:
        for mode in modes:
            assert row[mode] == python_tokens(lines[row.i], mode), (mode, lines[row.i])
