"""Monthly demand forecasting on Spark.

Turns sale lines into monthly series per product and warehouse, derives lag,
rolling-mean and target-encoded features, tunes gradient-boosted trees with
time-ordered cross-validation, reports accuracy and quality flags, and
produces next month's purchase list. Every step is a DataFrame transformation
or an MLlib stage, so the work is partitioned across the cluster.
"""

__version__ = "0.2.0"
