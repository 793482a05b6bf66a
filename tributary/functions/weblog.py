"""Column expressions for web-server log lines.

A line is ``ip ts method url status response_time session_id`` separated by
single spaces; extra trailing fields are ignored. All parsing is built-in
Spark SQL, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions (1-based) of the log line, in the order the web server writes them.
IP_FIELD, TS_FIELD, METHOD_FIELD, URL_FIELD, STATUS_FIELD, RESPONSE_TIME_FIELD, SESSION_FIELD = range(1, 8)
MIN_FIELDS = 7

# ISO-8601 instant: minutes required; seconds, a fraction of 1-9 digits and an offset
# (Z or +hh:mm / -hh:mm) optional. A missing offset means UTC.
INSTANT_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"

# A base-10 integer with an optional sign.
INTEGER_SHAPE = r"^[+-]?[0-9]+$"


def split_fields(line: Column) -> Column:
    """Split at every single space; consecutive spaces give empty fields."""
    return F.split(line, " ", -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based field, or null past the end (never an index error)."""
    return F.get(fields, position - 1)


def parse_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp; null when the shape or calendar is invalid.

    The strict shape check runs first; the text is then completed with
    ``:00`` seconds and a ``Z`` offset where they are missing and converted
    by Spark's native timestamp cast, which honours offsets, rejects
    impossible dates and keeps microseconds.
    """
    seconds_missing = F.substring(text, 17, 1) != ":"
    with_seconds = F.when(seconds_missing, F.concat(F.substring(text, 1, 16), F.lit(":00"),
                                                     F.substring(text, 17, 10))).otherwise(text)
    # Once the shape is valid, an offset is a final 'Z' or a sign six characters from the end.
    has_offset = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    with_offset = F.when(has_offset, with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    return F.when(text.rlike(INSTANT_SHAPE), with_offset.try_cast("timestamp"))


def parse_int(text: Column) -> Column:
    """Base-10 integer text to int; null for anything else or on overflow."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("int"))


def truncate_to_millis(ts: Column) -> Column:
    return F.date_trunc("millisecond", ts)
