"""The device access state: replays and day order do not change it; the stream agrees."""

from __future__ import annotations

import os
import tempfile

from segmint.plans import access_state as A
from segmint.plans.labels import access_rows
from segmint.sources.tables import ShopTables
from segmint.streaming.access_stream import read_state, run_access_stream


def _state(df):
    return sorted(tuple(r) for r in df.collect())


def test_replay_and_order_independence(spark, data_root):
    t = ShopTables(spark, os.path.join(data_root, "sf0.001"))
    app, web = t.app_events, t.web_sessions
    days = A.activity_days(app, web)[:6]
    forward = A.AccessStateTable(spark, tempfile.mkdtemp(prefix="state-"))
    for d in days:
        A.upsert_day(forward, app, web, d)
    assert not A.upsert_day(forward, app, web, days[2])
    shuffled = A.AccessStateTable(spark, tempfile.mkdtemp(prefix="state-"))
    for d in reversed(days):
        A.upsert_day(shuffled, app, web, d)
    A.upsert_day(shuffled, app, web, days[0])
    assert _state(forward.current()) == _state(shuffled.current())
    resumed = A.AccessStateTable(spark, forward.root)
    assert resumed.committed_days() == {d.isoformat() for d in days}


def test_stream_matches_batch_and_resumes(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="stream-")
    run_access_stream(spark, f"{folder}/app_events.parquet", f"{folder}/web_sessions.parquet", root)
    first = _state(read_state(spark, root))
    run_access_stream(spark, f"{folder}/app_events.parquet", f"{folder}/web_sessions.parquet", root)
    assert _state(read_state(spark, root)) == first
    t = ShopTables(spark, folder)
    batch = A.summarize(access_rows(t.app_events, t.web_sessions))
    assert _state(batch) == first
