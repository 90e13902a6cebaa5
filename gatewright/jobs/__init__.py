"""Job entry points. Each job takes a SparkSession and a data directory, and returns a DataFrame.

``data_dir`` is a published snapshot or a plain directory with one ``<table>.parquet`` per table. Feeds are
read from ``feed_dir``, which defaults to ``data_dir``. Output is written to ``out_dir``, which defaults to a
new directory under ``spark.checkpoint.dir``. Jobs never modify or delete their input.
"""

from datetime import datetime

# Default reference time for time-dependent jobs. It is fixed rather than read from the system clock, so that
# rerunning a job on the same snapshot produces the same result.
SNAPSHOT_TIME = datetime(2024, 1, 30, 12)
