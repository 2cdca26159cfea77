"""starhouse: a Spark-native sales warehouse.

Raw CRM and ERP extracts (bronze) are cleaned into silver tables, modelled
into a star schema of two dimensions and one fact (gold), and summarised by
revenue KPIs. Every step is a DataFrame plan, so the work is partitioned and
shuffled by Spark and grows with the cluster.

Subpackages:

- ``functions``: column rules (``Column`` -> ``Column``) used by the builds.
- ``sources``: declared schemas, raw readers and the warehouse layout.
- ``operators``: reusable table operators (dedup, version end dates, dense
  keys, skew-aware lookups, top-k).
- ``plans``: silver and gold builds, KPIs, load pipelines and query entry
  points taking ``(spark, raw_dir)``.
- ``streaming``: Structured Streaming versions of the sales loads.
"""

__version__ = "0.1.0"
