"""orbweaver: find unusual network connections and recommend artists, on Spark.

Two workloads share one small toolkit of DataFrame operators:

* anomaly detection on connection summaries: parse and validate raw lines,
  one-hot encode and standardize the features, cluster with k-means and rank
  records by their distance to the nearest centre (``orbweaver.plans.anomaly``);
* implicit-feedback recommendation from play counts: validate and alias raw
  lines, split, score with a most-played baseline or implicit ALS, measure
  per-user AUC and export top-n lists (``orbweaver.plans.recommender``).

``orbweaver.streaming`` runs the stateless scoring and the ingest rules as
Structured Streaming jobs; ``orbweaver.operators`` and ``orbweaver.functions``
hold the building blocks, which take and return DataFrames or Columns.
"""

__version__ = "0.1.0"
