"""People, cohorts, coupon responses, buyer segments and dated features on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile

import pytest

from segmint import jobs
from segmint.plans import access_state as A
from segmint.plans.evaluate import monitor_predictions
from segmint.plans.identity import person_devices
from segmint.plans.pipeline import ShopPipeline
from segmint.plans.purchases import rfm_segments
from segmint.plans.response import coupon_response
from segmint.plans.retention import retention_cohorts
from segmint.sources.tables import ShopTables
from tests.builders import BASE, US, app_event, hit, param, session, write_folder

DAY = 86_400 * US
IDS = "device_id string, user_key string, account_id string"


def _people(rows):
    """Person, devices and accounts of each device by repeated merging."""
    groups = []
    for device, key, account in rows:
        devices, keys, accounts = {device}, {key}, {key} if account else set()
        rest = []
        for g in groups:
            if g[0] & devices or g[1] & keys:
                devices, keys, accounts = devices | g[0], keys | g[1], accounts | g[2]
            else:
                rest.append(g)
        groups = [*rest, (devices, keys, accounts)]
    return {d: (min(keys), len(devices), len(accounts)) for devices, keys, accounts in groups for d in devices}


@pytest.mark.parametrize("seed", [1, 2])
def test_people_match_repeated_merging(spark, seed):
    rng = random.Random(seed)
    order = rng.sample(range(200), 200)
    # A chain over 40 accounts, one account that 50 devices share, random pairs and anonymous devices.
    rows = [(f"chain{i}", f"u{order[i + j]}", "a") for i in range(40) for j in (0, 1)]
    rows += [(f"shared{i}", "u199x", "a") for i in range(50)]
    rows += [(f"r{rng.randrange(60)}", f"v{rng.randrange(60)}", "a") for _ in range(60)]
    rows += [(f"anon{i}", f"anon{i}", None) for i in range(5)]
    rows = sorted(set(rows))
    half = len(rows) // 2
    found = person_devices(spark.createDataFrame(rows[:half], IDS), spark.createDataFrame(rows[half:], IDS)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == _people(rows) and len(found) == len({r[0] for r in rows})


def test_people_of_no_devices(spark):
    none = spark.createDataFrame([], IDS)
    assert person_devices(none, none).count() == 0


def test_coupon_response_window(spark):
    week = 7 * DAY
    sent = lambda user, code, at: app_event("coupon_delivery", at, f"d{user}", user=user, params=[param("coupon", code)])
    folder = write_folder(spark, {
        "app_events": [sent("1", "A", BASE), sent("1", "A", BASE), sent("1", "B", BASE + DAY), sent("2", "A", BASE), sent("3", "A", BASE), sent(" 3", "B", BASE), sent("4", "C", BASE)],
        "coupons": [{"code": c, "rule_id": i, "shard_date": dt.date(2026, 3, 1)} for i, c in enumerate("ABC")],
        "coupon_rules": [{"id": 0, "simple_action": "reward"}, {"id": 1, "simple_action": None}],
        "customers": [{"id": i, "backend_id": i, "full_name": "x"} for i in range(1, 5)]})
    t = ShopTables(spark, folder)
    rows = [(1, "o1", BASE, 1.0), (1, "o2", BASE + 1, 2.0), (1, "o3", BASE + week, 4.0), (1, "o4", BASE + week + 1, 8.0), (2, "o5", BASE - 1, 16.0), (3, "o6", BASE + 5, None)]
    lines = (spark.createDataFrame(rows, "customer_id long, order_code string, us long, v double")
             .selectExpr("customer_id", "order_code", "9L AS product_key", "timestamp_micros(us) AS date_at", "cast(v AS decimal(18,2)) AS net_value"))
    found = {r[0]: (r[1], r[2], r[3], float(r[4]), r[5]) for r in coupon_response(t.app_events, t.coupons, t.coupon_rules, t.customers, lines).collect()}
    # Type NULL has code B, whose rule has no action, and code C, which has no rule.
    assert found == {"reward": (3, 2, 3, 6.0, pytest.approx(2 / 3)), None: (2, 1, 2, 12.0, 0.5)}


def test_buyers_with_equal_values_share_scores(spark):
    rng = random.Random(4)
    for n in (1, 3, 23):
        rows = [(i, rng.choice([None, 0.0, 1.5, 7.25, -3.0]), rng.randrange(1, 5), dt.date(2026, 5, 1) - dt.timedelta(days=rng.randrange(6))) for i in range(n)]
        df = spark.createDataFrame([*rows, (None, 1.0, 1, dt.date(2026, 5, 1))], "customer_id long, m double, order_count long, last_buy_date date")
        found = {r["customer_id"]: r["segment"] for r in rfm_segments(df.selectExpr("*", "cast(m AS decimal(28,2)) AS monetary")).collect()}
        better = [lambda r: r[3], lambda r: r[2], lambda r: (r[1] is not None, r[1] or 0)]
        assert found == {r[0]: "".join(str(-(-5 * sum(k(o) <= k(r) for o in rows) // n)) for k in better) for r in rows}


def test_cohorts_count_weeks_from_the_first_day(spark):
    first = BASE - 4 * 3600 * US  # the evening of Monday 9 March in UTC, Tuesday morning in the shop's time
    late = app_event("screen_view", first + 7 * DAY, "a", date=dt.date(2026, 3, 20))
    folder = write_folder(spark, {"app_events": [app_event("x", first, "a"), app_event("x", first + 6 * DAY, "a"), late, late, app_event("x", first + DAY, "b")],
                                  "web_sessions": [session("w", first // US, [hit(0), hit(21 * 86_400_000), hit(8 * 86_400_000, source="app"), hit(0, source=None)])]})
    t = ShopTables(spark, folder)
    monday = dt.date(2026, 3, 9)
    assert sorted(tuple(r) for r in retention_cohorts(t.app_events, t.web_sessions).collect()) == [
        ("app", monday, 0, 2, 2, 1.0), ("app", monday, 1, 2, 1, 0.5), ("web", monday, 0, 1, 1, 1.0), ("web", monday, 3, 1, 1, 1.0)]


def test_run_dates_merge_missing_days_and_repeat_alike(spark):
    event = lambda day, device: app_event("x", BASE + day * DAY, device)
    folder = write_folder(spark, {"app_events": [event(0, "a"), event(1, "a"), event(1, "b"), event(3, "b"), event(3, "c"), event(3, "c"), event(4, "d")]})
    t, day = ShopTables(spark, folder), dt.date(2026, 3, 10)
    table = A.AccessStateTable(spark, tempfile.mkdtemp(prefix="days-"))
    run = lambda n: [tuple(r)[1:] for r in A.merge_run_date(table, t.app_events, t.web_sessions, day + dt.timedelta(days=n)).collect()]
    A.upsert_day(table, t.app_events, t.web_sessions, day + dt.timedelta(days=4))
    assert run(3) == [(1, 0, 1), (1, 1, 2), (1, 1, 3)]
    state, snapshots = sorted(table.current().collect()), len(table.commits())
    assert run(3) == [(1, 0, 1), (1, 1, 2), (1, 1, 3)] and run(1) == [(1, 0, 1), (1, 1, 2)]
    assert sorted(table.current().collect()) == state and len(table.commits()) == snapshots
    assert run(4)[-1] == (1, 0, 4)


def test_layers_are_folded_and_earlier_snapshots_stay(spark):
    folder = write_folder(spark, {"app_events": [app_event("x", BASE + i * DAY, f"d{i % 4}") for i in range(A.FOLD + 1)]})
    t = ShopTables(spark, folder)
    table = A.AccessStateTable(spark, tempfile.mkdtemp(prefix="layers-"))
    for i in range(A.FOLD + 1):
        before = table.current()
        A.upsert_day(table, t.app_events, t.web_sessions, dt.date(2026, 3, 10) + dt.timedelta(days=i))
        assert before.count() == min(i, 4)
    assert [layer["size"] for layer in table.layers()] == [1, 0]


def test_monitoring_counts_devices_once_and_waits_for_outcomes(spark):
    early, late = dt.date(2026, 4, 23), dt.date(2026, 4, 24)
    scored = spark.createDataFrame([("a", "p", early, 0.9, 1), ("a", "q", early, 0.9, 1), ("b", None, early, 0.2, 0), ("c", None, late, 0.6, 1)],
                                   "device_id string, push_id string, run_date date, probability double, prediction int")
    labels = spark.createDataFrame([("a", 7), ("b", 8), ("c", 0)], "device_id string, return_gap int")
    assert sorted(tuple(r) for r in monitor_predictions(scored, labels).collect()) == [(early, 2, pytest.approx(0.55), 1, 2, 0.5), (late, 1, 0.6, 1, None, None)]


@pytest.fixture(scope="module")
def whole_and_single(spark, data_root):
    """The dated feature table built whole, and a second one for the same logs built for two days only."""
    folder = os.path.join(data_root, "odd")
    same = os.path.join(tempfile.mkdtemp(prefix="same-"), "logs")
    os.symlink(folder, same)
    start = dt.date(2026, 3, 20)
    whole = jobs.run_daily_features(spark, folder).collect()
    return whole, jobs.run_daily_features(spark, same, start, start + dt.timedelta(days=1)).collect(), start, same


def test_a_day_built_alone_equals_that_day_in_a_full_build(spark, whole_and_single):
    whole, single, start, same = whole_and_single
    expected = [r for r in whole if r.date in (start, start + dt.timedelta(days=1))]
    assert sorted(single, key=str) == sorted(expected, key=str) and len(single) > 50
    after = jobs.run_daily_features(spark, same, start + dt.timedelta(days=1), start + dt.timedelta(days=2)).collect()
    assert sorted(after, key=str) == sorted([r for r in whole if 0 <= (r.date - start).days <= 2], key=str)


def test_a_day_reads_only_the_log_days_it_needs(spark, data_root):
    tables = ShopPipeline(spark, os.path.join(data_root, "sf0.001"))._features_of(dt.date(2026, 3, 20), dt.date(2026, 3, 20))
    for frame, column, first, last in ((tables.cart, "event_date", "2026-03-20", "2026-03-20"), (tables.cart, "date", "20260320", "20260320"),
                                       (tables.screens, "event_date", "2026-03-16", "2026-03-24"), (tables.screens, "date_key", "2026-03-20", "2026-03-20")):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(rf"\b{column}#\d+ >= {first}\b", plan) and re.search(rf"\b{column}#\d+ <= {last}\b", plan)
