"""Jobs over the preprocessed cohort: profiles, design matrix and the single-model learners."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from collections import Counter

import numpy as np
import pytest

from segmint import jobs
from segmint.config import DEFAULT_CONFIG
from segmint.plans import evaluate, labels, preprocess
from segmint.sources.tables import ShopTables
from tests.builders import BASE, app_event, hit, session, write_folder


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def cohort(spark, folder):
    return jobs.run_preprocess_training(spark, folder).toPandas()


def test_table_profile_counts_columns_by_type(spark, folder):
    table = jobs.run_training_set(spark, folder)
    found = jobs.run_table_profile(spark, folder).collect()
    assert {r.row_count for r in found} == {table.count()}
    assert {r.data_type: r.column_count for r in found} == Counter(f.dataType.simpleString() for f in table.schema)


def test_design_matrix_holds_the_features_in_order(spark, folder, cohort):
    names = preprocess.model_features(DEFAULT_CONFIG)
    expected = cohort.set_index("device_id")
    found = jobs.run_design_matrix(spark, folder).collect()
    assert len(found) == len(cohort)
    for r in found:
        assert np.allclose(r.features, expected.loc[r.device_id, names].astype(float))
        assert r.label == expected.loc[r.device_id, "retained"]


def test_approximate_quartiles_are_values_near_the_exact_ones(spark, folder, cohort):
    found = jobs.run_describe_columns_approx(spark, folder).collect()
    assert {r.column_name for r in found} == set(cohort.columns) - {"device_id"}
    for r in found:
        values = np.sort(cohort[r.column_name].astype(float))
        middle = len(values) // 2
        assert values[max(middle - 2, 0)] <= r.q50 <= values[min(middle + 2, len(values) - 1)]


def test_decision_tree_scores_the_held_out_rows(spark, folder):
    split = {r.device_id for r in jobs.run_split_random(spark, folder).where("split = 'test'").collect()}
    found = jobs.run_train_decision_tree(spark, folder).collect()
    assert {r.device_id for r in found} == split and len(found) == len(split)
    assert all(r.prediction == int(r.score > 0.5) for r in found)
    assert sorted(found) == sorted(jobs.run_train_decision_tree(spark, folder).collect())


def test_send_groups_follow_the_cutoffs(spark):
    # Made-up scores on and around both cutoffs.
    rows = [("a", "p1", 0.1), ("b", "p2", 0.4), ("c", "p3", 0.69), ("d", "p4", 0.7), ("e", "p5", 0.95), ("f", None, 0.9)]
    df = spark.createDataFrame(rows, "device_id string, push_id string, probability double")
    found = {r.device_id: r._group for r in evaluate.send_groups(df, (0.4, 0.7)).collect()}
    assert found == {"p1": 0, "p2": 1, "p3": 1, "p4": 2, "p5": 2}


def test_access_spans_can_start_at_a_day(spark):
    # Made-up activity of one device and one visitor on two days.
    day = 86_400_000_000
    case = write_folder(spark, {"app_events": [app_event("screen_view", BASE, "dev"), app_event("screen_view", BASE + day, "dev")],
                                "web_sessions": [session("v1", BASE // 1_000_000, [hit(0)]), session("v2", (BASE + day) // 1_000_000, [hit(0)])]})
    t = ShopTables(spark, case)
    late = dataclasses.replace(DEFAULT_CONFIG, access_since=dt.date(2026, 3, 11))
    whole = {r.device_id: r.first_seen.date() for r in labels.device_access_spans(t.app_events, t.web_sessions).collect()}
    found = {r.device_id: r.first_seen.date() for r in labels.device_access_spans(t.app_events, t.web_sessions, late).collect()}
    assert whole == {"dev": dt.date(2026, 3, 10), "v1": dt.date(2026, 3, 10), "v2": dt.date(2026, 3, 11)}
    assert found == {"dev": dt.date(2026, 3, 11), "v2": dt.date(2026, 3, 11)}
