"""Price-feed documents: extraction, quarantine, alerts and the price tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions import ticks
from tributary.functions import quotes as Q

THRESHOLD = 18000.0

REASON_MALFORMED = "malformed_json"
REASON_BAD_TIME = "bad_time"
REASON_MISSING_USD = "missing_usd"
REASON_NULL_RATE = "null_rate"


def classify_quotes(docs: DataFrame, body: str = "body") -> DataFrame:
    """Documents with ``ts``, ``usd_price`` and ``reason`` (null when a price was extracted)."""
    doc = Q.parse_body(F.col(body))
    parsed = docs.withColumn("_doc", doc)
    ts = Q.quote_instant(F.col("_doc"))
    usd = Q.has_object(F.col("_doc"), Q.USD_PATH)
    rate = Q.number_at(F.col("_doc"), Q.RATE_PATH)
    reason = (F.when(F.col("_doc").isNull(), F.lit(REASON_MALFORMED))
              .when(ts.isNull(), F.lit(REASON_BAD_TIME))
              .when(~usd, F.lit(REASON_MISSING_USD))
              .when(rate.isNull(), F.lit(REASON_NULL_RATE)))
    return parsed.select(*docs.columns, ts.alias("ts"), rate.alias("usd_price"), reason.alias("reason"))


def extract_prices(docs: DataFrame) -> DataFrame:
    """``(fetch_id, fetched_at, ts, usd_price)`` for every document that yields a price."""
    return (classify_quotes(docs).filter(F.col("reason").isNull())
            .select("fetch_id", "fetched_at", "ts", "usd_price"))


def quarantine_prices(docs: DataFrame) -> DataFrame:
    """Documents that yield no price, with the first failing check."""
    return (classify_quotes(docs).filter(F.col("reason").isNotNull())
            .select("fetch_id", "fetched_at", "body", "reason"))


def flag_below(df: DataFrame, column: str = "usd_price", threshold: float = THRESHOLD,
               name: str = "alert") -> DataFrame:
    """Alerts when strictly below the threshold."""
    return df.withColumn(name, F.col(column) < F.lit(threshold))


def daily_latest(prices: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per UTC day the greatest quote instant, its price (latest fetch) and the alert flag."""
    dated = prices.withColumn("day", ticks.utc_date(F.col("ts")))
    best = (dated.groupBy("day")
            .agg(F.max_by(F.struct("ts", "usd_price", "fetched_at", "fetch_id"),
                          F.struct("ts", "fetched_at", "fetch_id")).alias("_q"))
            .select("day", "_q.*"))
    return flag_below(best, threshold=threshold)
