"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

A stored table cuts lineage, outlives lost executors and has a measured size, which the operators
use to choose between broadcasting and splitting. Each application works in a uniquely named
folder that it creates itself. Only such folders are ever removed.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from flowsieve.functions.columns import applied, total
from flowsieve.session import is_local
from flowsieve.sources.folders import hadoop_path, without_wildcards

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


@dataclass(frozen=True)
class Stored:
    """A materialized table, its estimated in-memory size, and metrics observed during the write."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any] = field(default_factory=dict)
    _remove: Callable[[], object] | None = None

    def narrowed(self, df: DataFrame) -> "Stored":
        """Wrap a filtered or renamed view of this table, reusing its size as an upper bound."""
        return Stored(df, self.n_rows, self.n_bytes)

    def release(self) -> None:
        """Delete the table's files. Call only after the last read. This is a no-op for views."""
        if self._remove:
            self._remove()


def store(df: DataFrame, **metrics: Column) -> Stored:
    """Materialize `df` in scratch space, collecting the aggregates in `metrics` as `figures`."""
    spark = df.sparkSession
    path = new_scratch_folder(df.sparkSession)
    observation = Observation()
    metrics = {
        "n_rows": F.count("*"),
        "n_bytes": F.sum(estimate_row_bytes(df)),
        **metrics,
    }
    observed_df = df.observe(
        observation, *(value.alias(name) for name, value in metrics.items())
    )
    observed_df.write.parquet(path)
    stats = dict(observation.get)
    stored_df = spark.read.schema(df.schema).parquet(without_wildcards(path))
    fs, jvm_path = hadoop_path(spark, path)
    cleanup = partial(fs.delete, jvm_path, True)
    return Stored(
        stored_df, stats.pop("n_rows"), stats.pop("n_bytes") or 0, stats, cleanup
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size of each row of `df` in a join hash table, erring on the high side."""
    sizes = [F.lit(16 + 8 * len(df.schema)).cast("bigint")]
    for schema_field in df.schema:
        if isinstance(schema_field.dataType, StringType | BinaryType):
            sizes.append(applied(_estimate_string_bytes, schema_field.name))
        elif isinstance(schema_field.dataType, ArrayType | MapType | StructType):
            sizes.append(applied(_estimate_nested_bytes, schema_field.name))
    return total(sizes)


def _estimate_string_bytes(value: Column) -> Column:
    return F.coalesce(F.octet_length(value) + 8, F.lit(0))


def _estimate_nested_bytes(value: Column) -> Column:
    return F.coalesce(4 * F.octet_length(value.cast("string")).cast("bigint"), F.lit(0))


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application ends."""
    return f"{_scope.get() or application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, e.g. after each micro-batch."""
    scope_dir = new_scratch_folder(spark)
    fs, jvm_path = hadoop_path(spark, scope_dir)
    fs.mkdirs(jvm_path)
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(jvm_path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted on exit."""
    shared_dir = shared_folder(spark)
    if shared_dir not in _application_folders:
        app_dir = f"{shared_dir.rstrip('/')}/flowsieve-{uuid.uuid4().hex}"
        fs, jvm_path = hadoop_path(spark, app_dir)
        fs.mkdirs(jvm_path)
        fs.deleteOnExit(jvm_path)
        _application_folders[shared_dir] = app_dir
    return _application_folders[shared_dir]
