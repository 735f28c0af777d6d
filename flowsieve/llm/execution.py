"""Spark execution helpers for the corpus operators: Python tasks, row keys and skew joins."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, IntegralType, StructType

from flowsieve.functions.columns import column, unique_column_name
from flowsieve.llm.arrays import text_slices
from flowsieve.session import (
    max_broadcast_bytes,
    get_unset_settings,
    settings,
    shuffle_partitions,
)
from flowsieve.sources.folders import hadoop_path
from flowsieve.sources.scratch import Stored, application_folder, store

Batches = Iterator[pa.RecordBatch]

# Column metadata key that marks a 64-bit integer column as a unique row key.
ROW_KEY = "flowsieve.row_key"

# Shuffle files are never read after materialization, so delete them without awaiting the cleaner.
_LEAN_ON_DISK = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Tasks process a few megabytes at a time. Larger batches only increase off-heap memory usage.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SMALLEST_HOT_GROUP = 100
_shipped_apps: set[str] = set()


def materialize(df: DataFrame, **metrics: Column) -> Stored:
    """Write `df` to the shared scratch directory, compressed, and clean up its shuffle files."""
    with settings(df.sparkSession, _LEAN_ON_DISK):
        return store(df, **metrics)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], ddl: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield dicts of columns matching the `ddl` schema."""
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Batches], Iterator[dict]],
    ddl: str,
) -> DataFrame:
    """Like `map_batches`, but apply `func` to the batches of one group at a time."""
    _prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def make_text_udf(
    spark: SparkSession,
    compute: Callable[[pa.Array], pa.Array],
    ddl: str,
    block_bytes: int = 2**21,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls `compute` on whole texts in blocks of about `block_bytes`."""
    _prepare_workers(spark)
    result_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(result_type)

    def process_texts(texts: pa.Array) -> pa.Array:
        blocks = [
            compute(texts[part]).cast(arrow_type)
            for part in text_slices(texts, block_bytes)
        ]
        return pa.chunked_array(blocks, arrow_type).combine_chunks()

    return F.arrow_udf(process_texts, result_type)


def column_type_ddl(df: DataFrame, name: str) -> str:
    """Return a column's type as a DDL string, for output schemas that pass the column through."""
    return df.select(name).schema[0].dataType.simpleString()


def with_row_key(docs: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, str]:
    """Add a unique row key to `docs`, returning the DataFrame and the key column's name.

    Uses a column marked as `ROW_KEY` if there is one, or else `id_column` if it holds unique,
    non-null integers, which requires scanning that column. Otherwise, row ids are generated and the
    result is materialized.
    """
    key = unique_column_name("_row", docs.columns)
    if key_columns := [
        field.name for field in docs.schema if ROW_KEY in field.metadata
    ]:
        return docs.withColumn(key, column(key_columns[0])), key
    if isinstance(docs.select(id_column).schema[0].dataType, IntegralType):
        n_rows, n_ids = docs.agg(F.count("*"), F.count_distinct(id_column)).first()
        if n_rows == n_ids:
            return docs.withColumn(key, F.col(id_column).cast("bigint")), key
    return materialize(docs.withColumn(key, F.monotonically_increasing_id())).rows, key


def drop_rows_by_key(df: DataFrame, key: str, keys_to_drop: DataFrame) -> DataFrame:
    """Anti-join the output of `with_row_key` with `keys_to_drop`, then drop the key column."""
    stored = materialize(keys_to_drop.toDF(key))
    can_broadcast = stored.n_bytes <= max_broadcast_bytes(df.sparkSession)
    return df.join(
        stored.rows.hint("broadcast" if can_broadcast else "merge"), key, "left_anti"
    ).drop(key)


def store_groups(groups: DataFrame) -> Stored:
    """Materialize a DataFrame with one row per key, where `size` is that key's row count."""
    return materialize(groups, total=F.sum("size"), largest=F.max("size"))


def hot_key_condition(groups: Stored) -> Column | None:
    """Return a predicate for hot keys (`size` above half a partition), or `None` if there are none.

    The number of hot keys is at most twice the number of partitions.
    """
    total_size, max_size = (groups.figures[name] or 0 for name in ("total", "largest"))
    threshold = max(
        total_size // (2 * shuffle_partitions(groups.rows.sparkSession)),
        _SMALLEST_HOT_GROUP,
    )
    return F.col("size") > threshold if max_size > threshold else None


def skew_join_groups(
    df: DataFrame, groups: Stored, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-aware `inner` or `left` join of `df` with the output of `store_groups`.

    The few hot groups are broadcast, so their rows are not shuffled into a single task. All other
    groups use a sort-merge join.
    """
    on, is_hot = list(on), hot_key_condition(groups)
    if is_hot is None:
        return df.join(groups.rows.hint("merge"), on, how)
    hot_groups = F.broadcast(groups.rows.where(is_hot))
    cold_groups = groups.rows.where(~is_hot)
    cold_joined = df.join(hot_groups, on, "left_anti").join(
        cold_groups.hint("merge"), on, how
    )
    return cold_joined.unionByName(df.join(hot_groups, on))


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this library to executors."""
    for name, value in get_unset_settings(spark, _SMALL_BATCHES).items():
        spark.conf.set(name, value)
    if spark.sparkContext.applicationId not in _shipped_apps:
        _ship_library(spark)
        _shipped_apps.add(spark.sparkContext.applicationId)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip file so executors can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files("flowsieve"), "flowsieve"):
            archive.writestr(name, source)
    path = f"{application_folder(spark)}/flowsieve.zip"
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
