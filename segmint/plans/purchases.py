"""Order lines: current versions, customer purchase profiles and value ranking."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG
from segmint.functions.time import utc_date
from segmint.operators.ordering import attach_scalars, running_totals


def left_join_non_null(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join that sends rows with a NULL key around the join.

    NULL keys never match, but a sort-merge join would still hash them all
    into one reducer; here they are unioned back with NULL right columns.
    """
    right_cols = [c for c in right.columns if c != right_key]
    matched = (left.where(F.col(left_key).isNotNull())
                   .join(right.withColumnRenamed(right_key, "_rk"),
                         F.col(left_key) == F.col("_rk"), "left").drop("_rk"))
    nulls = left.where(F.col(left_key).isNull()).select(
        *left.columns, *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols])
    return matched.unionByName(nulls)


def current_order_lines(lines: DataFrame, customers: DataFrame, products: DataFrame, platforms: DataFrame,
                        as_of: _dt.date = DEFAULT_CONFIG.order_cutoff) -> DataFrame:
    """Latest version of each (order, product) line up to ``as_of``, kept when placed."""
    upto = lines.where(utc_date(F.col("date_at")) <= F.lit(as_of))
    rest = [c for c in lines.columns if c not in ("order_code", "product_key", "date_at", "order_type")]
    latest = (upto.groupBy("order_code", "product_key")
                  .agg(F.max(F.struct("date_at", "order_type", *rest)).alias("v"))
                  .select("order_code", "product_key", "v.*")
                  .where(F.col("order_type") == 1))
    cust = customers.select(F.col("backend_id"), F.col("id").alias("customer_id"))
    with_cust = left_join_non_null(latest, cust, "customer_key", "backend_id")
    prod = products.select("product_key", "pmaster_id", "psuper_id", "cate1", "cate2", "sub_cate_report")
    plat = platforms.select("platform_key", "platform_group")
    j = with_cust.join(prod, "product_key", "left").join(plat, "platform_key", "left")
    net = (F.col("value") + F.col("handling_fee") + F.col("shipping_value")
           - F.col("discount") - F.col("shipping_discount_value"))
    return j.select(
        "order_code", "product_key", "original_code", "customer_id",
        F.coalesce("pmaster_id", "psuper_id", "product_key").alias("product_id"),
        "date_at", net.cast("decimal(18,2)").alias("net_value"),
        "cate1", "cate2", "sub_cate_report", "platform_group")


def purchase_summary(current: DataFrame) -> DataFrame:
    """Per customer (NULL is one group): spend, distinct counts, first/last day, platforms."""
    day = utc_date(F.col("date_at"))
    agg = current.groupBy("customer_id").agg(
        F.sum("net_value").alias("monetary"),
        F.count_distinct("cate1").alias("cate1_count"),
        F.count_distinct("cate2").alias("cate2_count"),
        F.count_distinct("sub_cate_report").alias("subcate_count"),
        F.count_distinct("platform_group").alias("platform_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.count_distinct("original_code").alias("order_count"),
        F.min(day).alias("first_buy_date"),
        F.max(day).alias("last_buy_date"),
        F.array_sort(F.collect_set("platform_group")).alias("_plats"))
    return agg.select(
        "customer_id", "monetary", "cate1_count", "cate2_count", "subcate_count", "platform_count",
        "product_count", "order_count", "first_buy_date", "last_buy_date",
        F.datediff("last_buy_date", "first_buy_date").alias("day_span"),
        F.when(F.size("_plats") > 0, F.array_join("_plats", ", ")).alias("platforms"))


def customer_value_ranking(summary: DataFrame) -> DataFrame:
    """Known customers ranked by spend, with tie-sharing running spend and totals.

    The ranking and the running sum are global orderings; both go through
    range-partitioned running totals, never a single-partition window.
    """
    known = summary.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "monetary", F.col("order_count").alias("frequency"), "first_buy_date")
    ranked = running_totals(known, [F.col("monetary").desc_nulls_last(), F.col("customer_id").asc()],
                            {"ranking": F.lit(1).cast("long")})
    per_value = (known.where(F.col("monetary").isNotNull())
                 .groupBy("monetary").agg(F.sum("monetary").alias("_tie_sum")))
    cum = running_totals(per_value, [F.col("monetary").desc()], {"_running": F.col("_tie_sum")})
    totals = known.agg(F.sum("monetary").cast("decimal(38,2)").alias("total"),
                       F.count("first_buy_date").alias("buyer_count"))
    out = left_join_non_null(ranked, cum.select("monetary", "_running"), "monetary", "monetary")
    out = attach_scalars(out, totals)
    return out.select(
        "customer_id", "monetary", "frequency",
        F.coalesce(F.col("_running"), F.col("total")).cast("decimal(38,2)").alias("running_sum"),
        "total", "buyer_count", F.col("ranking").cast("int").alias("ranking"))


def rfm_segments(summary: DataFrame, as_of: _dt.date = DEFAULT_CONFIG.order_cutoff) -> DataFrame:
    """Known buyers scored from 1 to 5 by recency, frequency and spend; equal values share a score.

    A score is five times the share of buyers whose value is no better,
    rounded up. Buyers are counted per different value, a running count gives
    each value's score, and the lowest value of each score (at most five per
    measure) then scores all buyers without a join.
    """
    known = summary.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.datediff(F.lit(as_of), "last_buy_date").alias("recency"), F.col("order_count").alias("frequency"), "monetary")
    amount = "decimal(30,2)"
    # Larger is better in every measure; no amount at all is worse than any.
    measures = {"recency": -F.col("recency").cast(amount), "frequency": F.col("frequency").cast(amount),
                "monetary": F.coalesce(F.col("monetary").cast(amount), F.lit("-9" + "0" * 27).cast(amount))}
    values = (known.select(F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in measures.items()])).alias("m"))
              .groupBy("m.measure", "m.value").agg(F.count("*").alias("buyers")))
    counted = running_totals(values, [F.col("value").asc()], {"upto": F.col("buyers")}, ["measure"])
    n = known.count()
    score = F.call_function("div", 5 * F.col("upto") + (n - 1), F.lit(max(n, 1)).cast("long")).cast("int")
    lowest = counted.groupBy("measure", score.alias("score")).agg(F.min("value").alias("value")).collect()

    def scored(measure: str) -> Column:
        steps = [F.when(measures[measure] >= F.lit(r["value"]).cast(amount), F.lit(r["score"])) for r in lowest if r["measure"] == measure]
        return F.greatest(*steps, F.lit(None).cast("int"), F.lit(None).cast("int")).alias(f"{measure}_score")

    return known.select("*", *map(scored, measures)).withColumn("segment", F.concat(*[F.col(f"{m}_score").cast("string") for m in measures]))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states in SQL what the function of the same name returns.

_UTC_DAY = "CAST(timezone('UTC', date_at) AS DATE)"

CURRENT_ORDER_LINES_SQL = f"""
WITH upto AS (
  SELECT * FROM order_lines WHERE {_UTC_DAY} <= DATE '{DEFAULT_CONFIG.order_cutoff.isoformat()}'
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_code, product_key
      ORDER BY date_at DESC, order_type DESC, original_code DESC NULLS LAST, customer_key DESC NULLS LAST,
               platform_key DESC NULLS LAST, value DESC NULLS LAST, discount DESC NULLS LAST,
               handling_fee DESC NULLS LAST, shipping_value DESC NULLS LAST,
               shipping_discount_value DESC NULLS LAST) AS rn
  FROM upto
)
SELECT l.order_code, l.product_key, l.original_code, c.id AS customer_id,
       coalesce(p.pmaster_id, p.psuper_id, l.product_key) AS product_id, timezone('UTC', l.date_at) AS date_at,
       CAST(l.value + l.handling_fee + l.shipping_value - l.discount - l.shipping_discount_value AS DECIMAL(18, 2))
         AS net_value,
       p.cate1, p.cate2, p.sub_cate_report, f.platform_group
FROM ranked l
LEFT JOIN customers c ON c.backend_id = l.customer_key
LEFT JOIN products p ON p.product_key = l.product_key
LEFT JOIN platforms f ON f.platform_key = l.platform_key
WHERE l.rn = 1 AND l.order_type = 1
"""

PURCHASE_SUMMARY_SQL = f"""
SELECT customer_id, CAST(sum(net_value) AS DECIMAL(28, 2)) AS monetary,
       count(DISTINCT cate1) AS cate1_count, count(DISTINCT cate2) AS cate2_count,
       count(DISTINCT sub_cate_report) AS subcate_count, count(DISTINCT platform_group) AS platform_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT original_code) AS order_count,
       min(CAST(date_at AS DATE)) AS first_buy_date, max(CAST(date_at AS DATE)) AS last_buy_date,
       CAST(max(CAST(date_at AS DATE)) - min(CAST(date_at AS DATE)) AS INTEGER) AS day_span,
       CASE WHEN count(platform_group) > 0
            THEN array_to_string(list_sort(list_distinct(list(platform_group))), ', ') END AS platforms
FROM ({CURRENT_ORDER_LINES_SQL}) GROUP BY customer_id
"""

CUSTOMER_VALUE_RANKING_SQL = f"""
WITH s AS (SELECT * FROM ({PURCHASE_SUMMARY_SQL}) WHERE customer_id IS NOT NULL)
SELECT customer_id, monetary, order_count AS frequency,
       CAST(coalesce(CASE WHEN monetary IS NOT NULL THEN
                       sum(monetary) OVER (ORDER BY monetary DESC NULLS LAST
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END,
                     sum(monetary) OVER ()) AS DECIMAL(38, 2)) AS running_sum,
       CAST(sum(monetary) OVER () AS DECIMAL(38, 2)) AS total,
       count(first_buy_date) OVER () AS buyer_count,
       CAST(row_number() OVER (ORDER BY monetary DESC NULLS LAST, customer_id) AS INTEGER) AS ranking
FROM s
"""

RFM_SEGMENTS_SQL = f"""
WITH k AS (SELECT customer_id, CAST(DATE '{DEFAULT_CONFIG.order_cutoff.isoformat()}' - last_buy_date AS INTEGER) AS recency,
                  order_count AS frequency, monetary FROM ({PURCHASE_SUMMARY_SQL}) WHERE customer_id IS NOT NULL),
n AS (SELECT count(*) AS n FROM k),
s AS (
  SELECT k.*, CAST((5 * count(*) OVER (ORDER BY recency DESC) + n - 1) // n AS INTEGER) AS recency_score,
         CAST((5 * count(*) OVER (ORDER BY frequency) + n - 1) // n AS INTEGER) AS frequency_score,
         CAST((5 * count(*) OVER (ORDER BY monetary NULLS FIRST) + n - 1) // n AS INTEGER) AS monetary_score
  FROM k, n
)
SELECT customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
       concat(recency_score, frequency_score, monetary_score) AS segment
FROM s
"""
