"""Jobs on orders, their deliveries and the customers who placed them.

Input tables: orders, lineitem (one row per delivered position), customer,
nation, region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import wall_micros
from quarry.operators.temporal import DAY, count_within
from quarry.session import table

# Each level with the columns that it groups by.
LEVELS = {
    "nation_segment": ["region", "nation", "segment"],
    "nation": ["region", "nation"],
    "region_segment": ["region", "segment"],
    "region": ["region"],
    "segment": ["segment"],
    "total": [],
}


def order_value_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and value of orders by region, nation and market segment, with
    all subtotals and the grand total.

    Orders are first summed by customer, so a customer with very many of them
    joins as one row.  What a customer lacks, or an order's customer, is null;
    `level` tells such a group from a subtotal."""
    places = (table(spark, data_dir, "nation").join(table(spark, data_dir, "region"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
              .select(F.col("n_nationkey").alias("c_nationkey"), F.col("n_name").alias("nation"), F.col("r_name").alias("region")))
    customers = table(spark, data_dir, "customer").select("c_custkey", "c_nationkey", F.col("c_mktsegment").alias("segment"))
    by_customer = (table(spark, data_dir, "orders").groupBy(F.col("o_custkey").alias("c_custkey"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("o_totalprice").alias("value")))
    known = by_customer.join(customers, "c_custkey", "left").join(places, "c_nationkey", "left")
    columns = ["region", "nation", "segment"]
    # Bit k of the grouping number is set where the k-th column from the right isn't grouped by.
    numbers = {sum(1 << (2 - k) for k, c in enumerate(columns) if c not in cols): level for level, cols in LEVELS.items()}
    level = F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])
    return (known.groupingSets([[F.col(c) for c in cols] for cols in LEVELS.values()], *columns)
                 .agg(F.grouping_id().cast("int").alias("number"), F.sum("n").alias("n_orders"), F.sum("value").alias("order_value"))
                 .select(level[F.col("number")].alias("level"), *columns, F.coalesce("n_orders", F.lit(0)).alias("n_orders"), "order_value"))


ORDER_VALUE_SUBTOTALS_SQL = """
WITH o AS (SELECT r_name AS region, n_name AS nation, c_mktsegment AS segment, o_totalprice AS price
           FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
           LEFT JOIN region ON n_regionkey = r_regionkey)
SELECT 'nation_segment' AS level, region, nation, segment, count(*) AS n_orders, sum(price) AS order_value FROM o GROUP BY ALL
UNION ALL SELECT 'nation', region, nation, NULL, count(*), sum(price) FROM o GROUP BY ALL
UNION ALL SELECT 'region_segment', region, NULL, segment, count(*), sum(price) FROM o GROUP BY ALL
UNION ALL SELECT 'region', region, NULL, NULL, count(*), sum(price) FROM o GROUP BY ALL
UNION ALL SELECT 'segment', NULL, NULL, segment, count(*), sum(price) FROM o GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*), sum(price) FROM o
"""


def reorders_after_delivery(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """How often customers order again within `days` of a delivery, by return
    flag: deliveries, those with a later order, and the mean number of later
    orders.  A delivery's own order never counts."""
    orders = table(spark, data_dir, "orders").filter(F.col("o_custkey").isNotNull())
    ahead = wall_micros("o_orderdate") - wall_micros("l_shipdate")
    own = F.when((ahead > 0) & (ahead <= days * DAY), 1).otherwise(0)
    # Deliveries of a customer at one time are alike, so a busy customer has few rows.
    deliveries = (table(spark, data_dir, "lineitem").filter(F.col("l_shipdate").isNotNull())
                  .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
                  .groupBy("o_custkey", "l_shipdate", "l_returnflag", own.alias("own")).agg(F.count(F.lit(1)).alias("n")))
    later = count_within(deliveries, orders, "o_custkey", "l_shipdate", "o_orderdate", days * DAY, "later")
    follow_ups = F.col("later") - F.col("own")
    return (deliveries.join(later, ["o_custkey", "l_shipdate"]).groupBy("l_returnflag")
            .agg(F.sum("n").alias("n_deliveries"), F.sum(F.when(follow_ups > 0, F.col("n")).otherwise(0)).alias("n_reordered"),
                 (F.sum(follow_ups * F.col("n")) / F.sum("n")).alias("mean_orders")))


REORDERS_AFTER_DELIVERY_SQL = """
SELECT l_returnflag, count(*) AS n_deliveries, count(*) FILTER (WHERE n > 0) AS n_reordered, avg(n) AS mean_orders
FROM (SELECT l_returnflag,
             (SELECT count(*) FROM orders f WHERE f.o_custkey = o.o_custkey AND f.o_orderkey <> o.o_orderkey
              AND f.o_orderdate > l_shipdate AND f.o_orderdate <= l_shipdate + INTERVAL 90 DAY) AS n
      FROM lineitem JOIN orders o ON l_orderkey = o.o_orderkey WHERE l_shipdate IS NOT NULL AND o.o_custkey IS NOT NULL)
GROUP BY 1
"""
