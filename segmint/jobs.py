"""Job entry points: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the shop's tables as Parquet
(``<data_dir>/<table>.parquet``). Derived tables are written under the
workspace (see ``segmint.sources.sinks``) and shared between jobs of the
same Spark application through ``ShopPipeline``.
"""

from __future__ import annotations

import datetime as _dt
import threading

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.config import DEFAULT_CONFIG
from segmint.operators import flatten
from segmint.operators.ordering import attach_scalars
from segmint.plans import (
    access_state, attribution, audience, customers, drift, evaluate, features, funnel, identity, kernel, labels, models, preprocess,
    profile, purchases, references, refresh, response, retention, screens,
)
from segmint.plans.cohort import feature_columns
from segmint.plans.pipeline import ShopPipeline
from segmint.sources.sinks import (
    create_file, cut_lineage, latest_version, new_version, publish, replace_table, write_day, write_id_log, write_json_lines,
)
from segmint.sources.tables import ShopTables, read_csv, read_id_log, read_table, scan_dates
from segmint.streaming.access_stream import read_state, run_access_stream

CFG = DEFAULT_CONFIG
_MODEL_LOCK = threading.RLock()
_MODELS: dict[tuple, str] = {}


def _p(spark: SparkSession, data_dir: str) -> ShopPipeline:
    return ShopPipeline(spark, data_dir, CFG)


def _t(spark: SparkSession, data_dir: str) -> ShopTables:
    return ShopTables(spark, data_dir)


# ---------------------------------------------------------------- audiences

def run_segment_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send-list groups named as audience segments."""
    return audience.segment_audiences(read_table(spark, data_dir, "send_list"), CFG)


def run_batch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty-record JSON payloads per audience segment."""
    return audience.batch_payloads(run_segment_audiences(spark, data_dir), CFG.payload_size)


def run_audience_export(spark: SparkSession, data_dir: str, run_date: _dt.date = CFG.scoring_date) -> DataFrame:
    """Daily export: payloads of the whole send list written as JSON lines for ``run_date``."""
    p = _p(spark, data_dir)
    payloads = run_batch_payloads(spark, data_dir)
    target = p.path(f"audience_export/run_date={run_date.isoformat()}")
    write_json_lines(payloads, target)
    return spark.read.schema(payloads.schema).json(target)


def run_campaign_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activate every customer: payloads with segment 'active' and an id log."""
    p = _p(spark, data_dir)
    customers = read_table(spark, data_dir, "customers")
    log = new_version(p.path("activation_log"))
    write_id_log(customers, "id", log)
    publish(spark, log)
    return audience.activate_customers(customers, CFG.payload_size)


def run_audience_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo the last activation: empty-segment payloads for every id in its log.

    Without any logged activation, all customers are activated first.
    """
    logs = _p(spark, data_dir).path("activation_log")
    if latest_version(spark, logs) is None:
        run_campaign_activation(spark, data_dir)
    return audience.reset_customers(read_id_log(spark, latest_version(spark, logs)), CFG.payload_size)


# ---------------------------------------------------------------- access state

def run_device_access_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every day present in the logs into the versioned access state."""
    p, t = _p(spark, data_dir), _t(spark, data_dir)
    table = access_state.AccessStateTable(spark, p.path("device_access_state"))
    app = t.app_events.select("event_date", "event_timestamp", "user_pseudo_id", "user_id")
    web = t.web_sessions.select("date", "fullVisitorId", "visitStartTime", "hits")
    for day in access_state.activity_days(app, web):
        access_state.upsert_day(table, app, web, day, CFG)
    return table.current()


def run_device_access_day(spark: SparkSession, data_dir: str, run_date: _dt.date = CFG.last_log_date) -> DataFrame:
    """Merge one run date, and any missing day before it, into the access state; report every merged day."""
    p, t = _p(spark, data_dir), _t(spark, data_dir)
    return access_state.merge_run_date(access_state.AccessStateTable(spark, p.path("device_access_days")), t.app_events, t.web_sessions, run_date, CFG)


def run_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cohorts of devices and their activity in later weeks."""
    t = _t(spark, data_dir)
    return retention.retention_cohorts(t.app_events, t.web_sessions, CFG)


def run_device_access_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs into the access state until all available files are read."""
    p = _p(spark, data_dir)
    root = p.path("device_access_stream")
    run_access_stream(spark, f"{data_dir.rstrip('/')}/app_events.parquet",
                      f"{data_dir.rstrip('/')}/web_sessions.parquet", root, CFG)
    return read_state(spark, root)


# ---------------------------------------------------------------- cohort tables

def run_daily_features(spark: SparkSession, data_dir: str, start_date: _dt.date | None = None, end_date: _dt.date | None = None) -> DataFrame:
    """Build the dated feature table's dates from ``start_date`` to ``end_date`` (default: all); return the whole table."""
    p = _p(spark, data_dir)
    p.build_daily_features(start_date, end_date)
    return p.daily_features()


def run_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every feature table, write the 46-column training table and its CSV export."""
    p = _p(spark, data_dir)
    p.training_csv()
    return p.training_set()


def run_scoring_set(spark: SparkSession, data_dir: str, run_date: _dt.date = CFG.scoring_date) -> DataFrame:
    return _p(spark, data_dir).scoring_set(run_date)


def run_retention_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    from segmint.plans.cohort import retention_by_platform
    p = _p(spark, data_dir)
    return retention_by_platform(p.training_set(), p.search_features(), p.device_labels())


# ---------------------------------------------------------------- screens

def run_screen_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.screen_dwell(read_table(spark, data_dir, "app_events"), CFG)


def run_screen_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.screen_runs(read_table(spark, data_dir, "app_events"), CFG)


def run_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.device_sessions(read_table(spark, data_dir, "app_events"), CFG)


def run_app_screen_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.app_screen_features(read_table(spark, data_dir, "app_events"), CFG)


def run_web_page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.web_page_features(read_table(spark, data_dir, "web_pages"))


def run_screen_view_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).screen_view_features()


# ---------------------------------------------------------------- features

def run_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).product_views()


def run_add_to_cart_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).add_to_cart_features()


def run_search_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).search_features()


def run_impression_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return features.impression_features(t.app_events, t.web_sessions, CFG)


def run_coupon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).coupon_features()


def run_urban_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).urban_features()


def run_fast_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).fast_delivery_features()


def run_category_view_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).category_view_features()


def run_price_tier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).price_tier_features()


def run_first_party_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).first_party_features()


def run_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).review_features()


def run_device_period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return features.device_period_summary(t.app_events, t.web_sessions, t.coupons, t.coupon_rules, CFG)


# ---------------------------------------------------------------- flattening

def run_app_event_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.app_event_params(read_table(spark, data_dir, "app_events"))


def run_web_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.web_hits(read_table(spark, data_dir, "web_sessions"), CFG.utc_offset_hours,
                            CFG.account_dimension)


def run_web_hit_product_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.web_hit_product_dims(read_table(spark, data_dir, "web_sessions"))


def run_app_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.dedupe_rows(read_table(spark, data_dir, "app_events"))


# ---------------------------------------------------------------- identity

def run_app_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).app_identity()


def run_web_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).web_identity()


def run_platform_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).platform_journey()


def run_user_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).user_platforms()


def run_person_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices of every person, connected through shared accounts."""
    return _p(spark, data_dir).person_devices()


# ---------------------------------------------------------------- purchases and labels

def run_current_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).current_order_lines()


def run_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).purchase_summary()


def run_customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.customer_value_ranking(_p(spark, data_dir).purchase_summary())


def run_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known buyers scored by recency, frequency and spend."""
    return purchases.rfm_segments(_p(spark, data_dir).purchase_summary(), CFG.order_cutoff)


def run_coupon_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases within a week of a coupon delivery, per coupon type."""
    t = _t(spark, data_dir)
    return response.coupon_response(t.app_events, t.coupons, t.coupon_rules, t.customers, _p(spark, data_dir).current_order_lines())


def run_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines credited to the device and platform their customer used last before."""
    p, t = _p(spark, data_dir), _t(spark, data_dir)
    return p.table("purchase_attribution", lambda: attribution.purchase_attribution(p.current_order_lines(), t.app_events, t.web_sessions, CFG))


def run_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table that audiences are picked from."""
    p = _p(spark, data_dir)
    return p.table("customer_profile", lambda: customers.customer_profile(
        p.tables.customers, p.purchase_summary(), run_rfm_segments(spark, data_dir), p.current_order_lines(), p.device_access_spans(), p.platform_journey()))


def run_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per day and platform that searched, viewed, carted and bought."""
    t = _t(spark, data_dir)
    return funnel.conversion_funnel(t.app_events, t.web_sessions, CFG)


def run_unknown_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of the raw tables that the reference tables don't know; each is listed in the table ``unknown_values``."""
    p = _p(spark, data_dir)
    values = cut_lineage(references.referenced_values(p.tables, CFG))
    p.table("unknown_values", lambda: values.where(~F.col("known")).drop("known"))
    return references.unknown_references(values)


def run_device_access_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).device_access_spans()


def run_account_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).account_access()


def run_device_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).device_labels()


# ---------------------------------------------------------------- stand-in scores and evaluation

def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.stand_in_scores(_p(spark, data_dir).training_set(), 0.35, True)


def run_apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stand_in(spark, data_dir).select("device_id", "truth", "score", "prediction")


def run_accuracy_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.accuracy_score(_stand_in(spark, data_dir))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion_matrix(_stand_in(spark, data_dir))


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.classification_report(_stand_in(spark, data_dir))


def run_confusion_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.confusion_statistics(_stand_in(spark, data_dir), positive=1)


def run_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_curve(_stand_in(spark, data_dir))


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.roc_auc(_stand_in(spark, data_dir))


def run_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.baseline_comparison(_stand_in(spark, data_dir))


def run_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.score_histogram(_stand_in(spark, data_dir), 20)


def run_assign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.assign_groups(_stand_in(spark, data_dir), (0.4, 0.7))


# ---------------------------------------------------------------- preprocessing and profiling

def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _p(spark, data_dir).training_set()


def run_encode_visitor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.encode_visitor_type(_training(spark, data_dir))


def run_handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.handle_missing(_training(spark, data_dir), CFG)


def run_remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.remove_outliers(_training(spark, data_dir), CFG)


def run_first_party_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.first_party_ratio(preprocess.remove_outliers(_training(spark, data_dir), CFG))


def _preprocessed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessed cohort; the fitted preprocessing is saved beside it."""
    p = _p(spark, data_dir)

    def build():
        model, rows = preprocess.fit_preprocessing(p.training_set(), CFG)
        version = new_version(p.path("models/preprocessing"))
        model.write().save(f"{version}/model")
        publish(spark, version)
        return rows

    return p.table("preprocessed", build)


def run_preprocess_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _preprocessed(spark, data_dir)


def run_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _preprocessed(spark, data_dir)
    cols = preprocess.model_features(CFG)
    return rows.select("device_id", F.col("retained").cast("double").alias("label"),
                       F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))


def run_split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.split_random(_preprocessed(spark, data_dir), 42, 0.2).select("device_id", "split")


def run_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.split_exact(_preprocessed(spark, data_dir), 42, 0.8)


def run_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.stratified_folds(_preprocessed(spark, data_dir), 5, 42)


def run_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile(_training(spark, data_dir))


def run_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _preprocessed(spark, data_dir)
    return profile.describe_columns(rows, [c for c in rows.columns if c != "device_id"])


def run_describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _preprocessed(spark, data_dir)
    return profile.describe_columns(rows, [c for c in rows.columns if c != "device_id"], approx=True)


def run_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_report(_training(spark, data_dir))


def run_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.missing_patterns(_training(spark, data_dir))


def _outlier_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess.outlier_input(_training(spark, data_dir), CFG)


def run_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.outlier_report(_outlier_input(spark, data_dir), preprocess.tested_columns(CFG))


def run_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.zscores(_outlier_input(spark, data_dir), preprocess.tested_columns(CFG))


def run_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(_outlier_input(spark, data_dir), preprocess.tested_columns(CFG))


def run_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_balance(_training(spark, data_dir))


def run_summary_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_by_label(_outlier_input(spark, data_dir), preprocess.tested_columns(CFG))


def run_box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_statistics(_outlier_input(spark, data_dir), preprocess.tested_columns(CFG))


def run_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    training = _training(spark, data_dir)
    cols = preprocess.tested_columns(CFG)
    missing = profile.missing_report(training)
    corr = profile.correlation_matrix(preprocess.outlier_input(training, CFG), cols)
    return profile.feature_screening(missing, corr, cols, 0.8, 0.9)


# ---------------------------------------------------------------- models

def training_csv_schema() -> T.StructType:
    """Declared schema of the exported training CSV."""
    fields = [T.StructField("device_id", T.StringType())]
    for c in feature_columns(CFG):
        if c == "visitor_type":
            fields.append(T.StructField(c, T.StringType()))
        elif c in ("avg_review_verified", "avg_rating"):
            fields.append(T.StructField(c, T.DoubleType()))
        elif c in ("urban", "first_party"):
            fields.append(T.StructField(c, T.IntegerType()))
        else:
            fields.append(T.StructField(c, T.LongType()))
    fields.append(T.StructField("retained", T.IntegerType()))
    return T.StructType(fields)


def forget_models() -> None:
    """Drop the record of trained models (they are retrained on next use)."""
    with _MODEL_LOCK:
        _MODELS.clear()


def _model_key(spark: SparkSession, data_dir: str, name: str) -> tuple:
    return (spark.sparkContext.applicationId, data_dir, name)


def train_production_model(spark: SparkSession, data_dir: str) -> str:
    """Train and save the production model (once per application); return its version folder.

    The folder holds ``model``, its hold-out ``test_scores`` and ``metrics``.
    """
    p = _p(spark, data_dir)
    with _MODEL_LOCK:
        key = _model_key(spark, data_dir, "production")
        if key not in _MODELS:
            training = read_csv(spark, p.training_csv(), training_csv_schema())
            prep, rows = preprocess.fit_preprocessing(training, CFG)
            split = models.split_random(rows, 42, 0.2)
            train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
            clf = models.fit_classifier(train, models.gbt(100, 9, 42), CFG)
            version = new_version(p.path("models/retention"))
            models.combine(prep, clf).write().save(f"{version}/model")
            scored = replace_table(models.score_rows(clf, test), f"{version}/test_scores")
            judged = scored.select(F.col("retained").alias("truth"), "prediction", "score")
            metrics = attach_scalars(evaluate.accuracy_score(judged).select("accuracy"), evaluate.roc_auc(judged))
            metrics.write.json(f"{version}/metrics")
            publish(spark, version)
            _MODELS[key] = version
        return _MODELS[key]


def saved_model(spark: SparkSession, data_dir: str) -> str:
    """Version folder of the newest saved production model; fails if none was trained."""
    version = latest_version(spark, _p(spark, data_dir).path("models/retention"))
    if version is None:
        raise FileNotFoundError("no production model is saved; run the model training first")
    return version


def _saved_or_trained(spark: SparkSession, data_dir: str) -> str:
    """The saved production model, trained first only if there is none."""
    with _MODEL_LOCK:
        try:
            return saved_model(spark, data_dir)
        except FileNotFoundError:
            return train_production_model(spark, data_dir)


def run_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = spark.read.parquet(f"{train_production_model(spark, data_dir)}/test_scores")
    return scored.select("device_id", "retained", F.col("score").alias("probability"), "prediction")


def current_model(spark: SparkSession, data_dir: str) -> str:
    """Version folder of the model that the last refresh kept; without a refresh, the newest trained one."""
    record = latest_version(spark, _p(spark, data_dir).path("models/current"))
    return spark.read.text(f"{record}/version.txt").first().value if record else saved_model(spark, data_dir)


def run_model_refresh(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Retrain on every device whose outcome is known and keep the better of the saved and the refreshed model.

    The saved model must exist. Both are judged on the held-out devices, none
    of which either was fitted on. The refreshed model becomes a version of
    its own, and ``current_model`` names the one kept; no version is changed.
    """
    p = _p(spark, data_dir)
    saved = saved_model(spark, data_dir)
    known_until = CFG.last_log_date - _dt.timedelta(days=CFG.retention_days - 1)
    split = models.split_random(p.training_set(CFG.cohort_start, known_until), 42, 0.2)
    prep, rows = preprocess.fit_preprocessing(split.where("split = 'train'").drop("split"), CFG)
    refreshed = new_version(p.path("models/refreshed"))
    models.combine(prep, models.fit_classifier(rows, models.gbt(rounds, 9, 42), CFG)).write().save(f"{refreshed}/model")
    publish(spark, refreshed)

    test = split.where("split = 'test'").drop("split")
    quality = [refresh.model_quality(models.score_with_saved(PipelineModel.load(f"{version}/model"), test)).first()
               for version in (saved, refreshed)]
    better = refresh.refreshed_is_better(quality[0].log_loss, quality[1].log_loss)
    record = new_version(p.path("models/current"))
    create_file(spark, f"{record}/version.txt", refreshed if better else saved)
    publish(spark, record)
    return spark.createDataFrame([("saved", *quality[0], not better), ("refreshed", *quality[1], better)],
                                 "model string, test_rows bigint, accuracy double, log_loss double, kept boolean")


def score_days(spark: SparkSession, data_dir: str, start: _dt.date, end: _dt.date, version: str | None = None) -> DataFrame:
    """Score the new devices of each day from ``start`` to ``end`` in one pass with the saved model, which must exist.

    ``version`` names another model, such as ``current_model``'s. Each day's
    predictions replace its own partition only. Returns those days' predictions.
    """
    p = _p(spark, data_dir)
    model = PipelineModel.load(f"{version or saved_model(spark, data_dir)}/model")
    scored = models.score_with_saved(model, p.scoring_set(start, end))
    out = scored.select("device_id", "push_id", F.col("first_device_date").alias("run_date"),
                        F.col("_p").alias("probability"), F.col("_pred").alias("prediction"),
                        F.col("_outlier").alias("outlier"))
    target = p.path("predictions")
    write_day(out, target, "run_date")
    days = scan_dates(spark.read.schema(out.schema).parquet(target), "run_date", start, end)
    return days.select("device_id", "push_id", "run_date", "probability", F.col("prediction").cast("int"), "outlier")


def score_day(spark: SparkSession, data_dir: str, run_date: _dt.date) -> DataFrame:
    """Score one day's new devices with the saved model, which must exist; replace that day's predictions only."""
    return score_days(spark, data_dir, run_date, run_date)


def run_prediction_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every day after the training month with the saved model and compare with what the devices later did."""
    scored = score_days(spark, data_dir, CFG.cohort_end, CFG.last_log_date)
    return evaluate.monitor_predictions(scored, _p(spark, data_dir).device_labels(), CFG)


def run_daily_scoring(spark: SparkSession, data_dir: str, run_date: _dt.date = CFG.scoring_date) -> DataFrame:
    """One day's predictions; trains a model first only if none is saved."""
    _saved_or_trained(spark, data_dir)
    return score_day(spark, data_dir, run_date)


def run_send_groups(spark: SparkSession, data_dir: str, run_date: _dt.date = CFG.scoring_date) -> DataFrame:
    """Send list of one day's scored new devices: push id and group by probability cutoffs 0.4 / 0.7."""
    return evaluate.send_groups(run_daily_scoring(spark, data_dir, run_date), (0.4, 0.7))


def _split_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    s = models.split_random(_preprocessed(spark, data_dir), 42, 0.2)
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def _train_and_score(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    train, test = _split_rows(spark, data_dir)
    est, scale = models.learner(kind, 42)
    m = models.fit_classifier(train, est, CFG, scale=scale)
    return models.score_rows(m, test, margin=(kind == "svm"))


def run_train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scores of a single tree, pruned where a split isn't worth its complexity."""
    train, test = _split_rows(spark, data_dir)
    return models.pruned_tree_scores(train, test, CFG)


def run_train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "random_forest")


def run_train_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "svm")


def run_train_radial_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out margins of a support-vector classifier with a radial kernel."""
    train, test = _split_rows(spark, data_dir)
    return kernel.radial_svm_scores(models.in_fixed_order(train), test, preprocess.model_features(CFG), "device_id", "retained")


def run_train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _train_and_score(spark, data_dir, "logistic")


def run_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _split_rows(spark, data_dir)
    folds = models.stratified_folds(train, 10, 42)
    return models.cross_validate(train, folds, 100, 9, CFG)


def tuned_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    """Grid search over the train rows, then refit and save the chosen setting."""
    p = _p(spark, data_dir)
    with _MODEL_LOCK:
        key = _model_key(spark, data_dir, "tuned")
        if key not in _MODELS:
            train, _ = _split_rows(spark, data_dir)
            folds = models.stratified_folds(train, 5, 42)
            grid = models.grid_search(train, folds, (100, 150), (3, 5, 7, 9), CFG)
            p.table("grid_search", lambda: grid)
            best = grid.where("chosen").collect()[0]
            clf = models.fit_classifier(train, models.gbt(best["rounds"], best["max_depth"], 42), CFG)
            path = new_version(p.path("models/tuned"))
            clf.write().save(path)
            _MODELS[key] = path
        return p.table("grid_search", lambda: None), _MODELS[key]


def run_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    grid, _ = tuned_model(spark, data_dir)
    return grid


def run_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    train, test = _split_rows(spark, data_dir)
    return models.boosting_curve(train, test, 100, 9, 10, CFG)


def run_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{_saved_or_trained(spark, data_dir)}/model"
    return models.feature_importance(spark, PipelineModel.load(path), CFG)


def run_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _p(spark, data_dir)
    path = f"{_saved_or_trained(spark, data_dir)}/model"
    later = p.training_set(_dt.date(2026, 4, 1), _dt.date(2026, 5, 1))
    scored = models.score_with_saved(PipelineModel.load(path), later)
    return models.report_by_class(scored.select("retained", F.col("_pred").alias("prediction")))


def run_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the month after the training month against those of the training cohort, through the saved preprocessing."""
    p = _p(spark, data_dir)
    version = latest_version(spark, p.path("models/preprocessing"))
    if version is None:
        raise FileNotFoundError("no preprocessing is saved; run the preprocessing of the training table first")
    prep = PipelineModel.load(f"{version}/model")
    later = p.training_set(CFG.cohort_end, CFG.last_log_date + _dt.timedelta(days=1))
    return drift.feature_drift(prep.transform(p.training_set()), prep.transform(later), preprocess.model_features(CFG))


def run_compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the default, with-outliers and tuned boosted trees."""
    p = _p(spark, data_dir)
    default_scores = spark.read.parquet(f"{_saved_or_trained(spark, data_dir)}/test_scores")

    def with_outliers():
        _, rows = preprocess.fit_preprocessing(p.training_set(), CFG, with_outliers=False)
        s = models.split_random(rows, 42, 0.2)
        m = models.fit_classifier(s.where(F.col("split") == "train"), models.gbt(100, 9, 42), CFG)
        return models.score_rows(m, s.where(F.col("split") == "test"))

    wo = p.table("scores_with_outliers", with_outliers)
    _, tuned_path = tuned_model(spark, data_dir)
    _, test = _split_rows(spark, data_dir)
    tuned = models.score_rows(PipelineModel.load(tuned_path), test)
    runs = (models.accuracy_of(default_scores).withColumn("run", F.lit("default"))
            .unionByName(models.accuracy_of(wo).withColumn("run", F.lit("with_outliers")))
            .unionByName(models.accuracy_of(tuned).withColumn("run", F.lit("tuned"))))
    base = models.accuracy_of(default_scores).select(F.col("accuracy").alias("_base"))
    j = attach_scalars(runs, base)
    return j.select("run", "test_rows", "accuracy",
                    (F.lit(100.0) * (F.col("accuracy") - F.col("_base"))).alias("delta_pp"))
