"""Check of the raw tables: values they name that the reference tables don't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.config import DEFAULT_CONFIG, ShopConfig
from segmint.functions.params import anonymous_to_null
from segmint.sources.tables import ShopTables

#: Each reference with the table and column that should know its values.
TARGETS = {
    "view_product": ("products", "product_key"), "hit_sku": ("products", "sku"), "delivery_coupon": ("coupons", "code"),
    "coupon_rule": ("coupon_rules", "id"), "app_account": ("customers", "id"), "web_account": ("customers", "id"),
    "order_product": ("products", "product_key"), "order_customer": ("customers", "backend_id"), "order_platform": ("platforms", "platform_key"),
}


def _param_texts(event: str, key: str) -> Column:
    """String values of every parameter ``key`` of events named ``event``."""
    found = F.transform(F.filter("event_params", lambda p: p["key"] == key), lambda p: p["value"]["string_value"])
    return F.when(F.col("event_name") == event, found)


def _dimension_texts(dims: Column, index: int) -> Column:
    return F.transform(F.filter(F.coalesce(dims, F.array()), lambda d: d["index"] == index), lambda d: anonymous_to_null(d["value"]))


def _counted(table: DataFrame, values: dict[str, Column]) -> DataFrame:
    """Entries per value of each named array of texts, from one scan of ``table``."""
    def tagged(name: str) -> Column:
        return F.transform(F.coalesce(values[name], F.array().cast("array<string>")), lambda v: F.struct(F.lit(name).alias("reference"), v.alias("value")))

    return (table.select(F.explode(F.concat(*map(tagged, values))).alias("v")).where("v.value is not null")
            .groupBy("v.reference", "v.value").agg(F.count("*").alias("entries")))


def referenced_values(t: ShopTables, cfg: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """``reference, value, entries, known``: every different value that the raw tables name.

    Values are counted where they are read, so a value that fills a log is one
    row by the time it is looked up. They are compared as text.
    """
    app = _counted(t.app_events, {"view_product": _param_texts("ecom_product_view", "spid"), "delivery_coupon": _param_texts("coupon_delivery", "coupon"),
                                  "app_account": F.array(anonymous_to_null(F.col("user_id")))})
    skus = F.flatten(F.transform(F.flatten(F.filter("hits.product", lambda p: p.isNotNull())), lambda p: _dimension_texts(p["customDimensions"], cfg.sku_dimension)))
    accounts = F.flatten(F.transform("hits.customDimensions", lambda dims: _dimension_texts(dims, cfg.account_dimension)))
    web = _counted(t.web_sessions, {"hit_sku": skus, "web_account": accounts})
    text = lambda column: F.array(F.col(column).cast("string"))
    rest = _counted(t.coupons, {"coupon_rule": text("rule_id")}).unionByName(_counted(
        t.order_lines, {"order_product": text("product_key"), "order_customer": text("customer_key"), "order_platform": text("platform_key")}))
    known = None
    for table, column in sorted(set(TARGETS.values())):
        names = F.array(*[F.lit(r) for r, target in TARGETS.items() if target == (table, column)])
        rows = getattr(t, table).select(F.col(column).cast("string").alias("value")).where("value is not null").distinct().select(F.explode(names).alias("reference"), "value")
        known = rows if known is None else known.unionByName(rows)
    return (app.unionByName(web).unionByName(rest).join(known.withColumn("known", F.lit(True)), ["reference", "value"], "left")
            .select("reference", "value", "entries", F.coalesce("known", F.lit(False)).alias("known")))


def unknown_references(values: DataFrame) -> DataFrame:
    """Per reference the entries, those with an unknown value, and the different unknown values; one row each, also without entries."""
    names = values.sparkSession.createDataFrame([(r,) for r in TARGETS], "reference string")
    counts = values.groupBy("reference").agg(F.sum("entries").alias("entries"), F.sum(F.when(~F.col("known"), F.col("entries"))).alias("unknown"),
                                             F.count_if(~F.col("known")).alias("unknown_values"))
    return names.join(counts, "reference", "left").na.fill(0)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _param_sql(event: str, key: str) -> str:
    return (f"(SELECT unnest(list_filter(event_params, lambda p: p.key = '{key}')).value.string_value AS v "
            f"FROM app_events WHERE event_name = '{event}')")


_ENTRIES_SQL = {
    "view_product": _param_sql("ecom_product_view", "spid"), "delivery_coupon": _param_sql("coupon_delivery", "coupon"),
    "hit_sku": f"""(SELECT nullif(d.dim.value, '0') AS v FROM web_sessions s, unnest(s.hits) AS u(h), unnest(u.h.product) AS q(p),
                    unnest(q.p.customDimensions) AS d(dim) WHERE d.dim.index = {DEFAULT_CONFIG.sku_dimension})""",
    "web_account": f"""(SELECT nullif(d.dim.value, '0') AS v FROM web_sessions s, unnest(s.hits) AS u(h), unnest(u.h.customDimensions) AS d(dim)
                        WHERE d.dim.index = {DEFAULT_CONFIG.account_dimension})""",
    "app_account": "(SELECT nullif(user_id, '0') AS v FROM app_events)", "coupon_rule": "(SELECT rule_id AS v FROM coupons)",
    "order_product": "(SELECT product_key AS v FROM order_lines)", "order_customer": "(SELECT customer_key AS v FROM order_lines)",
    "order_platform": "(SELECT platform_key AS v FROM order_lines)",
}

#: What ``unknown_references`` returns, over the shop's tables.
UNKNOWN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS reference, count(v) AS entries, count(v) FILTER (NOT known) AS unknown, count(DISTINCT v) FILTER (NOT known) AS unknown_values
        FROM (SELECT CAST(v AS VARCHAR) AS v, CAST(v AS VARCHAR) IN (SELECT CAST({column} AS VARCHAR) FROM {table} WHERE {column} IS NOT NULL) AS known
              FROM {_ENTRIES_SQL[name]})"""
    for name, (table, column) in TARGETS.items())
