"""segmint: a PySpark engine for e-commerce customer segmentation.

It turns nested app and web clickstream logs, order lines and the product
catalogue into daily behavioural features, cross-device identities and
purchase / retention labels; profiles and cleans the resulting cohort table;
trains, tunes and evaluates retention classifiers with MLlib; and groups
scored devices into audiences ready for export.

Sub-packages:

* ``sources``   -- declared input schemas, readers and table sinks.
* ``functions`` -- Column-expression helpers (parameters, time, platforms).
* ``operators`` -- reusable DataFrame operators (flattening, ordering,
  sessionizing, statistics, payload batching).
* ``plans``     -- the domain jobs: features, identity, labels, cohort,
  preprocessing, profiling, models, evaluation, audiences.
* ``streaming`` -- the streaming form of the device access state.
"""

from segmint.config import ShopConfig, DEFAULT_CONFIG

__all__ = ["ShopConfig", "DEFAULT_CONFIG"]
