"""Spark session configuration, and the broadcast and task size limits used by the operators."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.flowsieve.broadcastBytes"
TASK_ROWS_KEY = "spark.flowsieve.taskRows"

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# The jobs build wide plans and run them as many short steps. These settings stop Spark from
# recording a call site per expression, printing every plan in full, and compiling code twice.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: dict | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, `spark-submit` supplies it."""
    builder = SparkSession.builder.appName("flowsieve").config(
        map=_SETTINGS | (config or {})
    )
    return configure_codegen(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_codegen(spark: SparkSession) -> SparkSession:
    """Limit generated methods to a size the JIT will compile, unless a limit is already set.

    Parsing about 30 columns generates a single method over 8,000 bytes, which HotSpot never
    compiles. With this limit Spark splits such stages instead, and they run about twice as fast.
    Results are not affected.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, "8000")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `values` that are not explicitly set in the session."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode, in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 2**20)))


def max_rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS_KEY, "250000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
