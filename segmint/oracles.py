"""Reference SQL (DuckDB dialect) stating what some queries return.

Each entry is a self-contained query over the input tables registered as
views under their own names. The SQL lives beside each query's code; this
module only gathers it by query name.
"""

from __future__ import annotations

from segmint.operators import flatten
from segmint.plans import (
    attribution, audience, cohort, customers, evaluate, features, funnel, identity, labels, preprocess, profile, purchases, references,
    response, retention, screens,
)

_T = cohort.TRAINING_SET_SQL
_TRAINING_COLUMNS = ["device_id", *cohort.feature_columns(), "retained"]
_OUTLIER_INPUT = preprocess.outlier_input_sql(_T)
_TESTED = preprocess.tested_columns()
_PREPROCESSED = preprocess.preprocess_training_sql(_T)

ORACLE_SQL: dict[str, str] = {
    "add_to_cart_features": features.ADD_TO_CART_FEATURES_SQL,
    "search_features": features.SEARCH_FEATURES_SQL,
    "impression_features": features.IMPRESSION_FEATURES_SQL,
    "coupon_features": features.COUPON_FEATURES_SQL,
    "urban_features": features.URBAN_FEATURES_SQL,
    "fast_delivery_features": features.FAST_DELIVERY_FEATURES_SQL,
    "product_views": features.PRODUCT_VIEWS_SQL,
    "category_view_features": features.CATEGORY_VIEW_FEATURES_SQL,
    "price_tier_features": features.PRICE_TIER_FEATURES_SQL,
    "first_party_features": features.FIRST_PARTY_FEATURES_SQL,
    "review_features": features.REVIEW_FEATURES_SQL,
    "device_period_summary": features.DEVICE_PERIOD_SUMMARY_SQL,
    "app_screen_features": screens.APP_SCREEN_FEATURES_SQL,
    "web_page_features": screens.WEB_PAGE_FEATURES_SQL,
    "screen_view_features": screens.SCREEN_VIEW_FEATURES_SQL,
    "screen_dwell": screens.SCREEN_DWELL_SQL,
    "screen_runs": screens.SCREEN_RUNS_SQL,
    "device_sessions": screens.DEVICE_SESSIONS_SQL,
    "app_identity": identity.APP_IDENTITY_SQL,
    "web_identity": identity.WEB_IDENTITY_SQL,
    "platform_journey": identity.PLATFORM_JOURNEY_SQL,
    "user_platforms": identity.USER_PLATFORMS_SQL,
    "current_order_lines": purchases.CURRENT_ORDER_LINES_SQL,
    "purchase_summary": purchases.PURCHASE_SUMMARY_SQL,
    "customer_value_ranking": purchases.CUSTOMER_VALUE_RANKING_SQL,
    "device_access_spans": labels.DEVICE_ACCESS_SPANS_SQL,
    "account_access": labels.ACCOUNT_ACCESS_SQL,
    "device_labels": labels.DEVICE_LABELS_SQL,
    "device_access_upsert": labels.DEVICE_ACCESS_STATE_SQL,
    "device_access_stream": labels.DEVICE_ACCESS_STATE_SQL,
    "coupon_response": response.COUPON_RESPONSE_SQL,
    "conversion_funnel": funnel.CONVERSION_FUNNEL_SQL,
    "purchase_attribution": attribution.PURCHASE_ATTRIBUTION_SQL,
    "customer_profile": customers.CUSTOMER_PROFILE_SQL,
    "unknown_references": references.UNKNOWN_REFERENCES_SQL,
    "retention_cohorts": retention.RETENTION_COHORTS_SQL,
    "rfm_segments": purchases.RFM_SEGMENTS_SQL,
    "device_access_day": labels.DEVICE_ACCESS_DAY_SQL,
    "daily_features": cohort.DAILY_FEATURES_SQL,
    "training_set": cohort.TRAINING_SET_SQL,
    "scoring_set": cohort.SCORING_SET_SQL,
    "retention_by_platform": cohort.RETENTION_BY_PLATFORM_SQL,
    "segment_audiences": audience.SEGMENT_AUDIENCES_SQL,
    "app_event_params": flatten.APP_EVENT_PARAMS_SQL,
    "web_hits": flatten.WEB_HITS_SQL,
    "web_hit_product_dims": flatten.WEB_HIT_PRODUCT_DIMS_SQL,
    "app_event_dedupe": flatten.APP_EVENT_DEDUPE_SQL,
    **evaluate.evaluation_sql(cohort.TRAINING_SET_SQL),
    "encode_visitor_type": preprocess.encode_visitor_type_sql(_T),
    "handle_missing": preprocess.handle_missing_sql(_T),
    "remove_outliers": preprocess.remove_outliers_sql(_T),
    "first_party_ratio": preprocess.first_party_ratio_sql(_T),
    "preprocess_training": _PREPROCESSED,
    "describe_columns": profile.describe_columns_sql(_PREPROCESSED, ["retained", *preprocess.model_features()]),
    "missing_report": profile.missing_report_sql(_T, _TRAINING_COLUMNS),
    "missing_patterns": profile.missing_patterns_sql(_T, _TRAINING_COLUMNS),
    "outlier_report": profile.outlier_report_sql(_OUTLIER_INPUT, _TESTED),
    "zscores": profile.zscores_sql(_OUTLIER_INPUT, _TESTED),
    "class_balance": profile.class_balance_sql(_T),
    "summary_by_label": profile.summary_by_label_sql(_OUTLIER_INPUT, _TESTED),
    "box_statistics": profile.box_statistics_sql(_OUTLIER_INPUT, _TESTED),
    "correlation_matrix": profile.correlation_matrix_sql(_OUTLIER_INPUT, _TESTED),
    "feature_screening": profile.feature_screening_sql(_T, _OUTLIER_INPUT, _TESTED),
}
