"""One row per customer with what audiences are picked by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.plans.identity import PLATFORM_JOURNEY_SQL
from segmint.plans.labels import DEVICE_ACCESS_SPANS_SQL
from segmint.plans.purchases import CURRENT_ORDER_LINES_SQL, PURCHASE_SUMMARY_SQL, RFM_SEGMENTS_SQL


def customer_profile(customers: DataFrame, summary: DataFrame, segments: DataFrame, lines: DataFrame, spans: DataFrame, journeys: DataFrame) -> DataFrame:
    """Every customer with purchases, segment, favourite category, devices, first and last activity and platforms.

    Each source is reduced to one row per customer before it is joined, all on
    the id as text, so the customers are shuffled once and none is repeated.
    """
    ids = F.col("customer_id").cast("string").alias("key")
    bought = summary.where("customer_id is not null").select(ids, "order_count", "monetary", "last_buy_date")
    favourite = (lines.where("customer_id is not null and cate1 is not null").groupBy("customer_id", "cate1").agg((-F.count("*")).alias("n"))
                 .groupBy("customer_id").agg(F.min(F.struct("n", "cate1")).alias("most")).select(ids, F.col("most.cate1").alias("favourite_category")))
    used = (spans.where("account_id is not null").groupBy(F.col("account_id").alias("key"))
            .agg(F.count_distinct("device_id").alias("devices"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")))
    profile = customers.select(F.col("id").alias("customer_id"), F.col("id").cast("string").alias("key"))
    for part in (bought, segments.select(ids, "segment"), favourite, used, journeys.select(F.col("user_key").alias("key"), "journey")):
        profile = profile.join(part, "key", "left")
    return profile.select("customer_id", F.coalesce("order_count", F.lit(0)).alias("order_count"), "monetary", "last_buy_date", "segment", "favourite_category",
                          F.coalesce("devices", F.lit(0)).alias("devices"), "first_seen", "last_seen", "journey")


#: What ``customer_profile`` returns, in DuckDB SQL over the shop's tables.
CUSTOMER_PROFILE_SQL = f"""
WITH favourite AS (
  SELECT customer_id, cate1, row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, cate1) AS n
  FROM ({CURRENT_ORDER_LINES_SQL}) WHERE cate1 IS NOT NULL GROUP BY customer_id, cate1
),
used AS (SELECT account_id, count(DISTINCT device_id) AS devices, min(first_seen) AS first_seen, max(last_seen) AS last_seen
         FROM ({DEVICE_ACCESS_SPANS_SQL}) GROUP BY account_id)
SELECT c.id AS customer_id, coalesce(s.order_count, 0) AS order_count, s.monetary, s.last_buy_date, r.segment, f.cate1 AS favourite_category,
       coalesce(u.devices, 0) AS devices, u.first_seen, u.last_seen, j.journey
FROM customers c LEFT JOIN ({PURCHASE_SUMMARY_SQL}) s ON s.customer_id = c.id LEFT JOIN ({RFM_SEGMENTS_SQL}) r ON r.customer_id = c.id
LEFT JOIN favourite f ON f.customer_id = c.id AND f.n = 1 LEFT JOIN used u ON u.account_id = CAST(c.id AS VARCHAR)
LEFT JOIN ({PLATFORM_JOURNEY_SQL}) j ON j.user_key = CAST(c.id AS VARCHAR)
"""
