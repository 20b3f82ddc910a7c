"""Credit for orders: the device and platform that a customer used last before ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.time import instant
from segmint.operators.sequences import time_bucket
from segmint.plans.labels import ACCESS_ROWS_SQL, access_rows
from segmint.plans.purchases import CURRENT_ORDER_LINES_SQL
from segmint.sources.sinks import cut_lineage


def purchase_attribution(lines: DataFrame, app: DataFrame, web: DataFrame, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every order line with the latest log entry of its customer's account before it.

    Entries and lines meet within one account and hour. A line without an
    entry earlier in its hour takes the last one of the latest hour before,
    from a table with one row for each account and hour; so a busy account
    spreads over many tasks. Lines without a customer go around all this.
    """
    ordered = lines.select("order_code", "product_key", "customer_id", "date_at", "net_value")
    bought = ordered.where("customer_id is not null").withColumn("account_id", F.col("customer_id").cast("string")).withColumn("micros", F.unix_micros("date_at"))
    # Of entries at one instant the smallest device counts, then the smallest platform, NULL last.
    first = F.min(F.struct("device_id", F.col("platform").isNull().alias("none"), "platform"))
    touches = cut_lineage(access_rows(app, web, cfg, platform=True).where("account_id is not null")
                          .join(bought.select("account_id").distinct(), "account_id", "left_semi")
                          .groupBy("account_id", "micros").agg(first.alias("first"))
                          .select("account_id", "micros", F.struct("micros", "first.device_id", "first.platform").alias("touch")))
    hour = time_bucket(F.col("micros"), 3600).alias("hour")
    own = ("account_id", "hour")
    line = F.struct(*ordered.columns)
    empty = F.lit(None).cast(touches.schema["touch"].dataType)
    rows = (touches.select("account_id", hour, "micros", "touch", F.lit(None).cast(ordered.schema).alias("line"))
            .unionByName(bought.select("account_id", hour, "micros", empty.alias("touch"), line.alias("line"))))
    # Lines sort before entries of the same instant, which come too late for them.
    within = Window.partitionBy(*own).orderBy("micros", F.col("touch").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn("touch", F.last("touch", ignorenulls=True).over(within)).where("line is not null")
    before = Window.partitionBy("account_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(*own).agg(F.max("touch").alias("last"), F.count("line").alias("lines"))
               .withColumn("earlier", F.last("last", ignorenulls=True).over(before)).where("lines > 0").select(*own, "earlier"))
    touch = F.coalesce("touch", "earlier")
    credited = near.join(earlier, list(own)).select("line.*", instant(touch["micros"]).alias("touch_at"), touch["device_id"].alias("device_id"), touch["platform"].alias("platform"))
    return credited.unionByName(ordered.where("customer_id is null"), allowMissingColumns=True)


#: What ``purchase_attribution`` returns, in DuckDB SQL over the shop's tables.
PURCHASE_ATTRIBUTION_SQL = f"""
WITH lines AS ({CURRENT_ORDER_LINES_SQL}), touches AS ({ACCESS_ROWS_SQL}),
ranked AS (
  SELECT l.order_code, l.product_key, l.customer_id, l.date_at, l.net_value, make_timestamp(t.us) AS touch_at, t.device_id, t.platform,
         row_number() OVER (PARTITION BY l.order_code, l.product_key ORDER BY t.us DESC NULLS LAST, t.device_id, t.platform NULLS LAST) AS n
  FROM lines l LEFT JOIN touches t ON t.account_id = CAST(l.customer_id AS VARCHAR) AND t.us < epoch_us(l.date_at)
)
SELECT * EXCLUDE (n) FROM ranked WHERE n = 1
"""
