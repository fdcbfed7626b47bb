"""Incremental maintenance of the monthly rollup: a stream and resumable batches."""

from demandcast.streaming.refresh import refresh_monthly_sales, read_monthly_store
from demandcast.streaming.rollup import merge_updates, read_rollup, start_monthly_rollup

__all__ = ["merge_updates", "refresh_monthly_sales", "read_monthly_store", "read_rollup",
           "start_monthly_rollup"]
