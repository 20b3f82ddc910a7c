"""How customers respond to coupons: purchases soon after a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.plans.features import coupon_events
from segmint.plans.purchases import CURRENT_ORDER_LINES_SQL

_DAY = 86_400_000_000


def coupon_response(app: DataFrame, coupons: DataFrame, rules: DataFrame, customers: DataFrame,
                    lines: DataFrame, days: int = 7) -> DataFrame:
    """Per coupon type: customers who got one, buyers within ``days`` days, their order lines and revenue.

    Time is cut into buckets as long as the response window. A line's window
    then covers its own bucket up to the line and the end of the bucket
    before, so the earliest and latest delivery of each customer, type and
    bucket decide whether one lies in it. Deliveries are reduced to those two
    before the join, and no line meets more than two buckets.
    """
    width = days * _DAY
    bucket = lambda micros: F.call_function("div", micros, F.lit(width))
    known = customers.select(F.col("id").cast("string").alias("user_id"), F.col("id").alias("customer_id"))
    sent = (coupon_events(app, coupons, rules, ("user_id",)).where(F.col("user_id").isNotNull()).join(known, "user_id")
            .groupBy("customer_id", F.col("simple_action").alias("coupon_type"), bucket(F.col("item")).alias("bucket"))
            .agg(F.min("item").alias("earliest"), F.max("item").alias("latest")))
    at = F.unix_micros("date_at")
    bought = (lines.where(F.col("customer_id").isNotNull())
              .select("customer_id", "order_code", "product_key", "net_value", at.alias("at"), bucket(at).alias("own"))
              .withColumn("bucket", F.explode(F.array("own", F.col("own") - 1))))
    in_window = F.when(F.col("bucket") == F.col("own"), F.col("earliest") < F.col("at")).otherwise(F.col("latest") >= F.col("at") - F.lit(width))
    responses = (bought.join(sent, ["customer_id", "bucket"]).where(in_window)
                 .select("coupon_type", "customer_id", "order_code", "product_key", "net_value").distinct()
                 .groupBy("coupon_type").agg(F.count_distinct("customer_id").alias("buyers"), F.count("*").alias("order_lines"),
                                             F.sum("net_value").alias("revenue")))
    reached = sent.groupBy("coupon_type").agg(F.count_distinct("customer_id").alias("customers"))
    zero = F.lit(0).cast("long")
    return (reached.join(responses.withColumnRenamed("coupon_type", "_type"), F.col("coupon_type").eqNullSafe(F.col("_type")), "left")
            .select("coupon_type", "customers", F.coalesce("buyers", zero).alias("buyers"), F.coalesce("order_lines", zero).alias("order_lines"),
                    F.coalesce("revenue", zero).cast("decimal(38,2)").alias("revenue"),
                    (F.coalesce("buyers", zero) / F.col("customers")).alias("buyer_share")))


#: What ``coupon_response`` returns for seven days, in DuckDB SQL over the shop's tables.
COUPON_RESPONSE_SQL = f"""
WITH lines AS ({CURRENT_ORDER_LINES_SQL}),
latest AS (SELECT code, arg_max(rule_id, shard_date) AS rule_id FROM coupons GROUP BY code),
sent AS (
  SELECT DISTINCT c.id AS customer_id, r.simple_action AS coupon_type, e.event_timestamp AS at
  FROM (SELECT *, list_filter(event_params, lambda p: p.key = 'coupon')[1].value.string_value AS code
        FROM app_events WHERE event_name = 'coupon_delivery' AND len(event_params) > 0) e
  JOIN latest l ON l.code = e.code LEFT JOIN coupon_rules r ON r.id = l.rule_id
  JOIN customers c ON CAST(c.id AS VARCHAR) = e.user_id
),
hit AS (
  SELECT DISTINCT s.coupon_type, s.customer_id, l.order_code, l.product_key, l.net_value
  FROM sent s JOIN lines l ON l.customer_id = s.customer_id
  WHERE epoch_us(l.date_at) > s.at AND epoch_us(l.date_at) <= s.at + 7 * {_DAY}
),
per AS (SELECT coupon_type, count(DISTINCT customer_id) AS buyers, count(*) AS order_lines, sum(net_value) AS revenue
        FROM hit GROUP BY coupon_type),
reached AS (SELECT coupon_type, count(DISTINCT customer_id) AS customers FROM sent GROUP BY coupon_type)
SELECT r.coupon_type, r.customers, coalesce(p.buyers, 0) AS buyers, coalesce(p.order_lines, 0) AS order_lines,
       CAST(coalesce(p.revenue, 0) AS DECIMAL(38, 2)) AS revenue, coalesce(p.buyers, 0) / CAST(r.customers AS DOUBLE) AS buyer_share
FROM reached r LEFT JOIN per p ON p.coupon_type IS NOT DISTINCT FROM r.coupon_type
"""
