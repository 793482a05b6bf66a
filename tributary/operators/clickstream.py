"""Per-interval clickstream statistics: active sessions and request, ad and error rates.

Definitions (event time, replayable): a tick ``T`` is the end of the interval
``[T - interval, T)``. Rates at ``T`` count the events of that interval; the
active-session count at ``T`` is the number of distinct sessions with an event
in ``[T - timeout, T)``. ``timeout`` must be a positive multiple of
``interval``, so an event is seen by exactly ``timeout / interval`` ticks.

Plan shape of :func:`traffic_stats`:

1. Events are spread by their record keys to drop replayed copies, then summed
   to one row per ``(session, interval)`` with partial aggregation, so no task
   receives all events of a hot session. The next steps see only these rows.
2. Time is cut into groups of ``span`` (several timeouts long). Each tick is
   owned by the group holding its interval. An event goes to its own group
   and, when its timeout window reaches into the next group, also to that
   one, so every group sees every event its ticks depend on.
3. Rows are hash-partitioned by ``(session_id, group)``. In that stage,
   a session's intervals closer than the timeout
   merge into islands (a window ordered by interval within the partition),
   and the last interval of each island expands to the ticks the island
   keeps the session active, clipped to the group's own ticks. Islands of
   one session do not overlap, so the number of sessions active at a tick
   is the number of islands covering it. Each island emits two change
   points (+1 at its first tick, -1 after its last) and each interval its
   rates at its own tick, in one row stream, so there is no second pass.
4. Change points are summed per (group, tick) with partial aggregation
   (a hot group is spread by tick before the shuffle), then a running sum
   per group, over at most ``span / interval`` rows, gives the active count
   at each change point; it holds until the next one, so only the output
   ticks are generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import ticks
from tributary.operators.weblog import is_ad_request, is_error

STATS_COLUMNS = ["ts", "active_session", "ads_per_second", "request_per_second", "error_per_second"]
#: Ticks that one task adds up in order.
GROUP_TICKS = 3600
#: Events that one task sorts, about.
TASK_EVENTS = 200_000
METRICS = ["active_session", "ads_per_second", "request_per_second", "error_per_second"]


def _check(interval_ms: int, timeout_ms: int) -> None:
    if interval_ms <= 0 or timeout_ms <= 0 or timeout_ms % interval_ms:
        raise ValueError("timeout must be a positive multiple of a positive interval")


def interval_counts(events: DataFrame, name: str, interval: str | int = "1 second",
                    predicate=None) -> DataFrame:
    """Events per interval labelled by the interval's end; empty intervals absent."""
    interval_ms = ticks.parse_duration_ms(interval)
    selected = events.filter(predicate) if predicate is not None else events
    tick = ticks.bucket_start(ticks.epoch_millis(F.col("ts")), interval_ms) + interval_ms
    return (selected.groupBy(tick.alias("_tick")).agg(F.count(F.lit(1)).alias(name))
            .select(ticks.millis_to_ts(F.col("_tick")).alias("ts"), name))


def request_rate(events: DataFrame, interval: str | int = "1 second") -> DataFrame:
    return interval_counts(events, "request_per_second", interval)


def ad_rate(events: DataFrame, interval: str | int = "1 second", prefix: str = "/ads") -> DataFrame:
    return interval_counts(events, "ads_per_second", interval, is_ad_request(F.col("url"), prefix))


def error_rate(events: DataFrame, interval: str | int = "1 second", min_code: int = 400) -> DataFrame:
    return interval_counts(events, "error_per_second", interval, is_error(F.col("response_code"), min_code))


def group_span_ms(interval_ms: int, timeout_ms: int, combine_span: int = 300) -> int:
    """Length of a grouping span: at least ``combine_span`` intervals and ten timeouts."""
    span = max(combine_span * interval_ms, 10 * timeout_ms)
    return -(-span // interval_ms) * interval_ms


def session_buckets(events: DataFrame, interval_ms: int = 1000, dedup_keys: list[str] | None = None,
                    prefix: str = "/ads", min_code: int = 400) -> DataFrame:
    """One row per (session, interval): requests, ad requests and errors.

    ``bucket`` is the interval start in epoch millis. With ``dedup_keys``,
    replayed copies of events are counted once.
    """
    rows = _event_rows(events, interval_ms, prefix, min_code, dedup_keys)
    if dedup_keys:
        rows = (rows.groupBy("session_id", "bucket", *dedup_keys)
                .agg(F.max("requests").alias("requests"), F.max("ads").alias("ads"), F.max("errors").alias("errors")))
    return rows.groupBy("session_id", "bucket").agg(
        F.sum("requests").cast("long").alias("requests"),
        F.sum("ads").cast("long").alias("ads"),
        F.sum("errors").cast("long").alias("errors"))


def _event_rows(events: DataFrame, interval_ms: int, prefix: str, min_code: int,
                dedup_keys: list[str] | None) -> DataFrame:
    bucket = ticks.bucket_start(ticks.epoch_millis(F.col("ts")), interval_ms)
    return events.select(
        "session_id", bucket.alias("bucket"), F.lit(1).alias("requests"),
        is_ad_request(F.col("url"), prefix).cast("int").alias("ads"),
        is_error(F.col("response_code"), min_code).cast("int").alias("errors"),
        *(dedup_keys or []))


def _stats_from_rows(rows: DataFrame, interval_ms: int, timeout_ms: int, span_ms: int) -> DataFrame:
    """Tick statistics from (session_id, bucket, requests, ads, errors) rows.

    Rows of one (session, interval) may repeat: partial counts from several
    stream batches add up.
    """
    _check(interval_ms, timeout_ms)
    if timeout_ms > span_ms or span_ms % interval_ms:
        raise ValueError("the grouping span must be a multiple of the interval and cover the timeout")
    bucket = F.col("bucket")
    owners = F.array_distinct(F.array(F.floor(bucket / span_ms),
                                      F.floor((bucket + timeout_ms - interval_ms) / span_ms)))
    grouped = rows.withColumn("grp", F.explode(owners)).repartition("session_id", "grp")
    per_bucket = grouped.groupBy("session_id", "grp", "bucket").agg(
        F.sum("requests").alias("requests"), F.sum("ads").alias("ads"), F.sum("errors").alias("errors"))

    order = Window.partitionBy("session_id", "grp").orderBy("bucket")
    before = bucket - F.lag("bucket").over(order)
    after = F.lead("bucket").over(order) - bucket
    marked = (per_bucket
              .withColumn("_starts", before.isNull() | (before > timeout_ms))
              .withColumn("_ends", after.isNull() | (after > timeout_ms)))
    marked = marked.withColumn("_island_start", F.last(F.when(F.col("_starts"), bucket), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    lo = F.greatest(F.col("_island_start") + interval_ms, F.col("grp") * span_ms + interval_ms)
    hi = F.least(bucket + timeout_ms, (F.col("grp") + 1) * span_ms)

    def change(tick, delta, requests, ads, errors):
        return F.struct(tick.cast("long").alias("_tick"), delta.cast("long").alias("delta"),
                        requests.cast("long").alias("requests"), ads.cast("long").alias("ads"),
                        errors.cast("long").alias("errors"))

    none = F.array().cast("array<struct<_tick:bigint,delta:bigint,requests:bigint,ads:bigint,errors:bigint>>")
    zero = F.lit(0)
    # An island adds one active session from its first tick and removes it after its last;
    # every interval adds its rates at its own tick.
    island = F.when(F.col("_ends") & (lo <= hi), F.array(
        change(lo, F.lit(1), zero, zero, zero),
        change(hi + interval_ms, F.lit(-1), zero, zero, zero))).otherwise(none)
    own_rates = F.when(F.floor(bucket / span_ms) == F.col("grp"), F.array(change(
        bucket + interval_ms, zero, F.col("requests"), F.col("ads"), F.col("errors")))).otherwise(none)
    changes = (marked.select("grp", F.explode(F.concat(own_rates, island)).alias("_c")).select("grp", "_c.*")
               .groupBy("grp", "_tick")
               .agg(F.sum("delta").alias("delta"), F.sum("requests").alias("requests"),
                    F.sum("ads").alias("ads"), F.sum("errors").alias("errors")))

    # Within a group (at most span / interval change points) the running sum of the changes is
    # the active count, constant until the next change point.
    timeline = Window.partitionBy("grp").orderBy("_tick")
    levels = (changes
              .withColumn("active", F.sum("delta").over(timeline.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_next", F.lead("_tick").over(timeline)))
    last = F.when(F.col("active") > 0, F.col("_next") - interval_ms).otherwise(F.col("_tick"))
    spread = levels.select(
        F.explode(F.sequence(F.col("_tick"), last, F.lit(interval_ms).cast("long"))).alias("_t"),
        "_tick", "active", "requests", "ads", "errors")
    own = F.col("_t") == F.col("_tick")
    return (spread.filter((F.col("active") > 0) | (own & (F.col("requests") > 0)))
            .select(ticks.millis_to_ts(F.col("_t")).alias("ts"),
                    F.col("active").alias("active_session"),
                    F.when(own, F.col("ads")).otherwise(0).cast("long").alias("ads_per_second"),
                    F.when(own, F.col("requests")).otherwise(0).cast("long").alias("request_per_second"),
                    F.when(own, F.col("errors")).otherwise(0).cast("long").alias("error_per_second")))


def stats_from_buckets(buckets: DataFrame, interval_ms: int = 1000, timeout_ms: int = 30_000,
                       combine_span: int = 300) -> DataFrame:
    """Tick statistics from :func:`session_buckets` rows (counts of repeated rows add up)."""
    return _stats_from_rows(buckets.select("session_id", "bucket", "requests", "ads", "errors"),
                            interval_ms, timeout_ms, group_span_ms(interval_ms, timeout_ms, combine_span))


def traffic_stats(events: DataFrame, interval: str | int = "1 second", timeout: str | int = "30 seconds",
                  dedup_keys: list[str] | None = None, combine_span: int = 300,
                  prefix: str = "/ads", min_code: int = 400) -> DataFrame:
    """Flagship statistics: one row per tick whose timeout window holds an event.

    ``dedup_keys`` names the record key when ``events`` may hold replayed
    copies, of which one counts.
    """
    interval_ms, timeout_ms = ticks.parse_duration_ms(interval), ticks.parse_duration_ms(timeout)
    _check(interval_ms, timeout_ms)
    return stats_from_buckets(session_buckets(events, interval_ms, dedup_keys, prefix, min_code),
                              interval_ms, timeout_ms, combine_span)


def tick_spine(spark: SparkSession, first_tick_ms: int, last_tick_ms: int, interval_ms: int) -> DataFrame:
    """Every tick from first to last inclusive, generated in parallel."""
    return spark.range(first_tick_ms, last_tick_ms + 1, interval_ms).select(F.col("id").alias("_tick"))


def fill_ticks(stats: DataFrame, interval: str | int = "1 second") -> DataFrame:
    """Adds rows of zeros for idle ticks between the first and last stats row.

    The stats are checkpointed first, so the bounds query and the fill read
    them once instead of recomputing the aggregation.
    """
    interval_ms = ticks.parse_duration_ms(interval)
    stats = stats.checkpoint()
    bounds = stats.agg(F.min(ticks.epoch_millis(F.col("ts"))), F.max(ticks.epoch_millis(F.col("ts")))).first()
    spark = stats.sparkSession
    if bounds[0] is None:
        return stats
    spine = tick_spine(spark, bounds[0], bounds[1], interval_ms).select(ticks.millis_to_ts(F.col("_tick")).alias("ts"))
    joined = spine.join(stats, "ts", "left")
    return joined.select("ts", *(F.coalesce(F.col(m), F.lit(0).cast("long")).alias(m) for m in METRICS))


def arrival_time_stats(events: DataFrame, interval: str | int = "1 second", timeout: str | int = "30 seconds",
                       bucket: str | int = "1 hour", prefix: str = "/ads", min_code: int = 400,
                       dedup_keys: list[str] | None = None) -> DataFrame:
    """Statistics under processing-time rules, with arrival time as the clock.

    Ticks run from the first arrival's interval end to ``timeout`` past the
    last arrival's interval end, zeros included. A rate counts an event only
    if it arrives within its own interval. A session is active at ``T`` when
    its latest-arrived event before ``T`` (ties: the greater ``ts``) has
    ``ts >= T - timeout``.

    Each event is active from just after its arrival until the next arrival
    of its session or its timeout, whichever is first; these spans do not
    overlap within a session, so counting spans per tick counts sessions.
    Events are sorted once within (session, arrival bucket), where replayed
    copies (``dedup_keys``) lie side by side and each event's successor comes
    next. They are dealt to as many tasks as their number asks for, so a
    task's memory does not grow with the log. The last event of a bucket is
    followed by a row for the first arrival in the session's next one.
    """
    interval_ms, timeout_ms = ticks.parse_duration_ms(interval), ticks.parse_duration_ms(timeout)
    bucket_ms = ticks.parse_duration_ms(bucket)
    _check(interval_ms, timeout_ms)
    interval_us, timeout_us = interval_ms * 1000, timeout_ms * 1000
    keys = dedup_keys or ["log_partition", "log_offset"]
    spark = events.sparkSession
    ev = events.select(
        "session_id", *keys, is_ad_request(F.col("url"), prefix).alias("ads"), is_error(F.col("response_code"), min_code).alias("errors"),
        F.unix_micros("arrival_ts").alias("a_us"), F.unix_micros("ts").alias("t_us")
    ).withColumn("_bucket", ticks.floor_div(F.col("a_us"), bucket_ms * 1000))

    buckets = (ev.groupBy("session_id", "_bucket")
               .agg(F.count("*").alias("events"), F.min("a_us").alias("first_a"), F.max("a_us").alias("last_a")).checkpoint())
    lo, hi, total = buckets.agg(F.min("first_a"), F.max("last_a"), F.sum("events")).first()
    if lo is None:
        return spark.createDataFrame([], "ts timestamp, active_session bigint, ads_per_second bigint, "
                                         "request_per_second bigint, error_per_second bigint")
    first_tick = lo // interval_us + 1
    last_tick = hi // interval_us + 1 + timeout_ms // interval_ms

    following = buckets.select("session_id", "_bucket", F.lead("first_a").over(Window.partitionBy("session_id").orderBy("_bucket")).alias("a_us"))
    in_bucket = Window.partitionBy("session_id", "_bucket").orderBy("a_us", "t_us", *keys)
    followed = (ev.unionByName(following.filter("a_us IS NOT NULL"), allowMissingColumns=True)
                .repartition(-(-total // TASK_EVENTS), "session_id", "_bucket")
                .withColumn("_next", F.lead(F.struct("a_us", *keys)).over(in_bucket)).filter("t_us IS NOT NULL"))
    if dedup_keys:  # of copies, the last one counts
        followed = followed.filter(F.col("_next").isNull() | ~F.struct(*keys).eqNullSafe(F.struct(*(F.col(f"_next.{k}").alias(k) for k in keys))))

    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def change(tick, active, requests=zero, ads=zero, errors=zero):
        return F.struct(tick.alias("_t"), active.alias("active"), requests.alias("requests"), ads.alias("ads"), errors.alias("errors"))

    none = F.array().cast("array<struct<_t:bigint,active:bigint,requests:bigint,ads:bigint,errors:bigint>>")
    arrived, own = ticks.floor_div(F.col("a_us"), interval_us), ticks.floor_div(F.col("t_us"), interval_us)
    until = ticks.floor_div(F.least("_next.a_us", F.col("t_us") + timeout_us, F.lit((last_tick + 1) * interval_us - 1)), interval_us)
    # a span adds one active session at its first tick and takes it away after its last
    span = F.when(arrived < until, F.array(change(arrived + 1, one), change(until + 1, -one))).otherwise(none)
    rates = F.when(arrived == own, F.array(change(own + 1, zero, one, F.col("ads").cast("long"), F.col("errors").cast("long")))).otherwise(none)
    per_tick = (followed.select(F.inline(F.concat(span, rates))).groupBy("_t").agg(
        F.sum("active").alias("active_session"), F.sum("ads").alias("ads_per_second"),
        F.sum("requests").alias("request_per_second"), F.sum("errors").alias("error_per_second"))
        .checkpoint())

    spine = spark.range(first_tick, last_tick + 1).select(F.col("id").alias("_t"))
    filled = (spine.join(per_tick, "_t", "left").withColumn("_group", ticks.floor_div(F.col("_t"), GROUP_TICKS))
              .select("_t", "_group", *(F.coalesce(F.col(m), zero).alias(m) for m in METRICS)))
    # ticks are added up within groups, and whole groups once more
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    carried = (filled.groupBy("_group").agg(F.sum("active_session").alias("_change"))
               .select("_group", F.coalesce(F.sum("_change").over(earlier), zero).alias("_carried")))
    so_far = F.sum("active_session").over(Window.partitionBy("_group").orderBy("_t").rowsBetween(Window.unboundedPreceding, 0))
    return (filled.withColumn("active_session", so_far).join(carried, "_group")
            .withColumn("active_session", F.col("active_session") + F.col("_carried"))
            .select(ticks.millis_to_ts(F.col("_t") * interval_ms).alias("ts"), *METRICS))


def union_tagged(value_column: str = "value", tag_column: str = "metric", **frames: DataFrame) -> DataFrame:
    """Bag union of ``(ts, <metric>)`` frames as ``(ts, metric, value)`` rows."""
    parts = [df.select("ts", F.lit(name).alias(tag_column), F.col(name).cast("long").alias(value_column))
             for name, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def merge_metrics(long_df: DataFrame, names: list[str] = METRICS, tag_column: str = "metric",
                  value_column: str = "value") -> DataFrame:
    """One row per ts with the largest value of each metric, 0 when missing."""
    aggs = [F.coalesce(F.max(F.when(F.col(tag_column) == name, F.col(value_column))), F.lit(0)).cast("long").alias(name)
            for name in names]
    return long_df.groupBy("ts").agg(*aggs)


def metric_series(stats: DataFrame) -> DataFrame:
    """Dashboard rows: epoch seconds and the four metrics, in time order."""
    return stats.select(F.unix_seconds("ts").alias("time"), *METRICS).orderBy("time")
