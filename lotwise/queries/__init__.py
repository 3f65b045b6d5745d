"""Predefined queries over a directory of tables. Each takes `(spark, data_dir)` and returns a DataFrame.

A query that wraps a batch or streaming job runs it in a scratch directory and returns its output. To keep
the output, call the job in `lotwise.plans` or `lotwise.streaming` with your own output directory.
"""

from datetime import datetime

# Timestamp of the data extract. Time-dependent queries use it as their default `as_of`.
EXTRACT_TIME = datetime(2024, 7, 1)
