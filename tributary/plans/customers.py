"""Customer counts over the ``customer`` and ``nation`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import relational as J
from tributary.sources.parquet import read_table


def customers_per_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per nation name over an inner join; nations without customers are absent."""
    return J.count_by_dimension(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "nation"),
                                "c_nationkey", "n_nationkey", "n_name", "c_custkey", "customers")


def customer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null customer keys, as the distinct rows of a one-row aggregate."""
    return read_table(spark, data_dir, "customer").agg(F.count("c_custkey").alias("customers")).distinct()


def customers_by_nation_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per nation key (null is its own group), as distinct aggregate rows."""
    return J.count_by(read_table(spark, data_dir, "customer"), "c_nationkey", name="customers").distinct()


CUSTOMERS_PER_NATION_SQL = """
SELECT n.n_name, count(c.c_custkey) AS customers
FROM customer c JOIN nation n ON c.c_nationkey = n.n_nationkey GROUP BY n.n_name"""

CUSTOMER_COUNT_SQL = "SELECT count(c_custkey) AS customers FROM customer"

CUSTOMERS_BY_NATION_KEY_SQL = "SELECT c_nationkey, count(*) AS customers FROM customer GROUP BY c_nationkey"
