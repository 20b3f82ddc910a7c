"""Order of steps and touches at equal instants, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from segmint.plans.attribution import purchase_attribution
from segmint.plans.funnel import conversion_funnel
from segmint.plans.references import referenced_values, unknown_references
from segmint.sources.tables import ShopTables
from tests.builders import BASE, US, app_event, hit, param, product, session, write_folder

HOUR = 3600 * US


def test_steps_count_only_after_the_one_before(spark):
    search = lambda device, at, **more: app_event("search_submission", at, device, params=[param("keyword", "tea")], **more)
    entries = [search("all", BASE), app_event("ecom_product_view", BASE + 5, "all"), app_event("add_to_cart", BASE + 2 * HOUR, "all"), app_event("purchase", BASE + 3 * HOUR, "all"),
               # At the same instant nothing follows; a cart before the view doesn't count.
               search("tied", BASE), app_event("ecom_product_view", BASE, "tied"),
               search("early", BASE), app_event("add_to_cart", BASE + 1, "early"), app_event("ecom_product_view", BASE + 2, "early"),
               app_event("search_submission", BASE, "no keyword"), app_event("purchase", BASE, "only bought"),
               # Logged two days late; and a view on the next day.
               search("late", BASE, date=dt.date(2026, 3, 12)), app_event("ecom_product_view", BASE + 24 * HOUR, "late"), search("none", BASE, platform=None)]
    steps = [hit(0, category="Search", action="Engagement"), hit(9, action="Product Detail"), hit(10, action="Add To Cart - Primary", source="app")]
    t = ShopTables(spark, write_folder(spark, {"app_events": entries * 2, "web_sessions": [session("w", BASE // US, steps, category="tablet")]}))
    day = dt.date(2026, 3, 10)
    found = {tuple(r) for r in conversion_funnel(t.app_events, t.web_sessions).collect()}
    assert found == {(day, "app", "ANDROID", 4, 2, 1, 1), (day, "app", None, 1, 0, 0, 0), (day, "web", "mobile", 1, 1, 0, None)}


def test_lines_take_the_latest_earlier_touch(spark):
    touch = lambda device, at, user="1": app_event("x", at, device, user=user)
    visits = [session("a web", BASE // US, [hit(0, account="1")], category="desktop"), session("a web", BASE // US, [hit(0, account="1")], category="tv")]
    t = ShopTables(spark, write_folder(spark, {"app_events": [touch("b", BASE), touch("b", BASE), touch("c", BASE + 5 * HOUR), touch("d", BASE + 5 * HOUR + 9), touch("e", BASE, "01")],
                                               "web_sessions": visits}))
    rows = [("at once", 1, BASE), ("soon", 1, BASE + 1), ("hours later", 1, BASE + 4 * HOUR), ("same instant", 1, BASE + 5 * HOUR), ("same hour", 1, BASE + 5 * HOUR + 9),
            ("days later", 1, BASE + 99 * HOUR), ("stranger", 2, BASE + HOUR), ("nobody", None, BASE + HOUR)]
    lines = (spark.createDataFrame(rows, "order_code string, customer_id long, us long")
             .selectExpr("order_code", "7L AS product_key", "customer_id", "timestamp_micros(us) AS date_at", "cast(1 AS decimal(18,2)) AS net_value"))
    found = {r.order_code: (r.device_id, r.platform) for r in purchase_attribution(lines, t.app_events, t.web_sessions).collect()}
    web, none = ("a web", "desktop"), (None, None)
    assert found == {"at once": none, "soon": web, "hours later": web, "same instant": web, "same hour": ("c", "app"), "days later": ("d", "app"),
                     "stranger": none, "nobody": none}


def test_references_compare_text_and_list_all_nine(spark):
    view = app_event("ecom_product_view", BASE, "d", user="0", params=[param("spid", "5"), param("spid", "05"), param("spid", None), param("other", "6")])
    hits = [hit(0, account="3", products=[product("S1"), product("0"), product(" S1")])]
    t = ShopTables(spark, write_folder(spark, {"app_events": [view, view], "web_sessions": [session("w", BASE // US, hits)],
                                               "products": [{"product_key": 5, "product_name": "cup", "sku": "S1"}]}))
    found = {r.reference: tuple(r)[1:] for r in unknown_references(referenced_values(t)).collect()}
    assert len(found) == 9
    assert {k: v for k, v in found.items() if v[0]} == {"view_product": (4, 2, 1), "hit_sku": (2, 1, 1), "web_account": (1, 1, 1)}
