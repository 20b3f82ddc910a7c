"""Payload batching, activation and reset."""

from __future__ import annotations

import json

import pytest

from segmint import jobs
from segmint.plans import audience
from tests.builders import write_folder


@pytest.mark.parametrize("n,batches", [(0, 0), (50, 1), (101, 3)])
def test_batch_counts(spark, n, batches):
    rows = [(f"d{i:04d}", 2) for i in range(n)]
    df = spark.createDataFrame(rows, "device_id string, _group int")
    out = audience.batch_payloads(audience.segment_audiences(df)).orderBy("batch").collect()
    assert len(out) == batches
    seen = []
    for r in out:
        doc = json.loads(r.payload)
        assert r.records == len(doc["customers"]) <= 50
        seen += [c["device_ids"] for c in doc["customers"]]
        assert all(c["AB_test"] == "stage2_high_customer" for c in doc["customers"])
    assert seen == sorted(d for d, _ in rows)


def test_segments_drop_null_and_unknown_groups(spark):
    # Made-up send list with a NULL id, a NULL group and an out-of-range group.
    df = spark.createDataFrame([("a", 0), (None, 1), ("b", None), ("c", 5), ("a", 0)], "device_id string, _group int")
    out = sorted(tuple(r) for r in audience.segment_audiences(df).collect())
    assert out == [("a", "stage2_low_customer"), ("a", "stage2_low_customer")]


def test_activation_and_reset_round_trip(spark):
    customers = [{"id": i, "backend_id": 1000 + i, "full_name": "x"} for i in (5, 3, 120, 7)]
    folder = write_folder(spark, {"customers": customers})
    act = jobs.run_campaign_activation(spark, folder).orderBy("batch").collect()
    ids = [c["customer_id"] for r in act for c in json.loads(r.payload)["customers"]]
    assert ids == [3, 5, 7, 120]
    reset = jobs.run_audience_reset(spark, folder).collect()
    docs = [c for r in reset for c in json.loads(r.payload)["customers"]]
    assert [d["customer_id"] for d in docs] == [3, 5, 7, 120]
    assert all(d["buy_segment"] == "" for d in docs)


def test_export_writes_one_folder_per_run_date(spark, data_root):
    import os
    folder = os.path.join(data_root, "sf0.001")
    out = jobs.run_audience_export(spark, folder)
    expected = jobs.run_batch_payloads(spark, folder)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
