"""Trade between nations over the order tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.parquet import read_table


def nation_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and revenue by the supplier's nation, the customer's nation and the year of shipping.

    Lines are summed by the nations' keys; their names are joined to the few sums. Only orders and lines meet in a
    large shuffle.
    """
    orders, customers, lines, suppliers, nations = (
        read_table(spark, data_dir, name) for name in ("orders", "customer", "lineitem", "supplier", "nation"))
    bought = orders.join(customers, F.col("o_custkey") == F.col("c_custkey")).select("o_orderkey", "c_nationkey")
    revenue = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    sold = lines.join(suppliers, F.col("l_suppkey") == F.col("s_suppkey")).select(
        "l_orderkey", "s_nationkey", F.year("l_shipdate").alias("year"), revenue.alias("revenue")).dropna(subset=["year", "revenue"])
    sums = sold.join(bought, F.col("l_orderkey") == F.col("o_orderkey")).groupBy("s_nationkey", "c_nationkey", "year").agg(
        F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    seller = nations.select(F.col("n_nationkey").alias("s_nationkey"), F.col("n_name").alias("supplier_nation"))
    buyer = nations.select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("customer_nation"))
    return (sums.join(seller, "s_nationkey").join(buyer, "c_nationkey").groupBy("supplier_nation", "customer_nation", "year")
            .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))


# Reference SQL (DuckDB).
NATION_TRADE_VOLUME_SQL = """
SELECT s.n_name AS supplier_nation, c.n_name AS customer_nation, year(l_shipdate)::INTEGER AS year, count(*) AS lines,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
JOIN supplier ON l_suppkey = s_suppkey JOIN nation s ON s_nationkey = s.n_nationkey JOIN nation c ON c_nationkey = c.n_nationkey
WHERE l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount IS NOT NULL
GROUP BY ALL"""
