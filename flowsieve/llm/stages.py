"""Checkpoint the stages of a long job so that an interrupted run can be resumed.

A completed stage writes a marker file to its output folder, named after a fingerprint of its input
files. A later run with the same fingerprint reuses that output and skips the stage. Output is never
deleted. A rerun writes to a new sibling folder (`name.2`, `name.3` and so on), and the highest
version is the current one.
"""

import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import wraps
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import unique_column_name
from flowsieve.llm.execution import ROW_KEY
from flowsieve.session import is_local
from flowsieve.sources.folders import exists, hadoop_path, without_wildcards
from flowsieve.sources.scratch import scratch_scope
from flowsieve.sources.tables import read_parquet

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def on_shrunk_heaps(stage: Stage) -> Stage:
    """Wrap a stage to first trigger a GC on cluster executors, releasing their unused heap.

    A JVM holds on to the heap from earlier stages until a full GC, which may never happen on its
    own. The next stage's Python workers would otherwise need memory on top of that heap.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if not is_local(spark):
            n_cores = spark.sparkContext.defaultParallelism
            one_task_per_core = spark.range(0, n_cores, 1, n_cores)
            one_task_per_core.selectExpr(
                "java_method('java.lang.System', 'gc')"
            ).collect()
        return stage(spark, docs, data_dir)

    return wrapper


def run_stage(
    spark: SparkSession, folder: str, stamp: str, stage: Callable[[], DataFrame]
) -> str:
    """Write the output of `stage` unless the latest version matches `stamp`. Return its folder."""
    latest_path = None
    for version in count(1):
        output_path = folder if version == 1 else f"{folder}.{version}"
        if not exists(spark, output_path):
            break
        latest_path = output_path
    if latest_path and exists(spark, f"{latest_path}/_stamp-{stamp}"):
        logger.info("%s is up to date", latest_path)
        return latest_path

    with scratch_scope(spark):
        result = stage()
        key_columns = (
            field.name for field in result.schema if ROW_KEY in field.metadata
        )
        result.drop(*key_columns).write.option("maxRecordsPerFile", 0).parquet(
            output_path
        )
    file_system, marker = hadoop_path(spark, f"{output_path}/_stamp-{stamp}")
    file_system.create(marker).close()
    logger.info("wrote %s", output_path)
    return output_path


def read_with_row_key(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `run_stage` and add a row key that downstream operators can reuse.

    Each task wrote one file, so the file number and row index uniquely identify a row, regardless
    of its id. The next `run_stage` drops the key before writing.
    """
    df = read_parquet(spark, folder)
    metadata = df.metadataColumn("_metadata")
    file_number = F.split_part(metadata["file_name"], F.lit("-"), F.lit(2)).cast(
        "bigint"
    )
    key = F.shiftleft(file_number, 36) + metadata["row_index"]
    key_name = unique_column_name("_at", df.columns)
    return df.select("*", key.alias(key_name, metadata={ROW_KEY: True}))


def compute_input_fingerprint(
    spark: SparkSession, paths: Sequence[str], *facts: str
) -> str:
    """Hash `facts` with the path, size and modification time of every file under `paths`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(list(map(without_wildcards, paths)))
    file_hash = F.xxhash64("path", "length", "modificationTime").cast("decimal(20, 0)")
    totals = files.agg(F.count("*"), F.sum(file_hash)).first()
    return hashlib.sha256(repr((*totals, *facts)).encode()).hexdigest()
