"""Message topics: Kafka when a broker is configured, a landing folder otherwise.

Records have Kafka's columns ``key, value, topic, partition, offset,
timestamp`` (key and value as strings). With ``servers`` the Kafka source
and sink are used (the ``spark-sql-kafka`` package must be on the class
path). Without a broker, a topic is a folder of Parquet files holding the
same columns; writes go through Spark's exactly-once file sink or batch
writer and reads are file streams, so jobs keep the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

RECORD = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def _as_records(df: DataFrame, topic: str) -> DataFrame:
    key = F.col("key").cast("string") if "key" in df.columns else F.lit(None).cast("string")
    partition = F.col("partition").cast("int") if "partition" in df.columns else F.lit(None).cast("int")
    offset = F.col("offset").cast("long") if "offset" in df.columns else F.lit(None).cast("long")
    return df.select(key.alias("key"), F.col("value").cast("string").alias("value"), F.lit(topic).alias("topic"),
                     partition.alias("partition"), offset.alias("offset"), F.current_timestamp().alias("timestamp"))


def publish(df: DataFrame, topic: str, servers: str | None = None, folder: str | None = None) -> None:
    """Batch publish of ``value`` (and ``key`` when present) to ``topic``."""
    if servers:
        (df.select(F.col("key").cast("string") if "key" in df.columns else F.lit(None).cast("string").alias("key"),
                   F.col("value").cast("string"))
         .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
        return
    _as_records(df, topic).write.mode("append").parquet(f"{folder}/topic={topic}")


def publish_stream(stream: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                   folder: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Continuous publish; offsets of the source are tracked in ``checkpoint``."""
    trig = trigger or {"availableNow": True}
    if servers:
        out = stream.select(F.col("key").cast("string") if "key" in stream.columns
                            else F.lit(None).cast("string").alias("key"), F.col("value").cast("string"))
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).trigger(**trig).start())
    return (_as_records(stream, topic).writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .trigger(**trig).start(f"{folder}/topic={topic}"))


def read_topic(spark: SparkSession, topic: str, servers: str | None = None, folder: str | None = None,
               starting: str = "earliest", stream: bool = True) -> DataFrame:
    """Records of ``topic`` from the ``starting`` offsets, as a stream or a batch."""
    if servers:
        reader = spark.readStream if stream else spark.read
        raw = (reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
               .option("startingOffsets", starting).load())
        return raw.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition",
                          "offset", "timestamp")
    path = f"{folder}/topic={topic}"
    if stream:
        return spark.readStream.schema(RECORD).parquet(path)
    return spark.read.schema(RECORD).parquet(path)
