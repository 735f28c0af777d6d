"""Shared test helpers."""

from flowsieve.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY

# Names of the fixtures that provide a data directory.
DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")

# Low thresholds force small tables through the large-table code paths (salted, block-wise, iterative).
LOW_THRESHOLD_CONF = {
    BROADCAST_BYTES_KEY: "0",
    TASK_ROWS_KEY: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
