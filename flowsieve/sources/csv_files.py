"""List the CSV files in a directory and read them as lines in parallel splits."""

import math
import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.functions.columns import applied
from flowsieve.functions.csv_syntax import count_fields, ends_quoted
from flowsieve.session import get_unset_settings, settings, configure_codegen
from flowsieve.sources.folders import ListingEntry, list_folder, paths_to_jvm
from flowsieve.sources.tables import create_small_dataframe

# Match CSV file names, and names that Spark's built-in sources skip or reject. Both patterns
# behave the same in Python and Spark.
CSV_NAME_PATTERN = r"(?s)^(?!\.).*\.csv(?!.)"
SPARK_HIDDEN_FILE_PATTERN = "^_|:"

_MIN_SPLIT_BYTES = 2**20
_READ_BYTES = 2**22
# By default, with more than 32 paths Spark launches a task per path just to list it.
_FILE_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}


def list_csv_files(spark: SparkSession, directory: str) -> list[ListingEntry]:
    """List the `.csv` files directly in `directory`, excluding dotfiles."""
    entries = list_folder(spark, directory)
    return [
        entry
        for entry in entries
        if entry.is_file and re.search(CSV_NAME_PATTERN, entry.name)
    ]


def fixed_splits(
    spark: SparkSession, files: Sequence[ListingEntry]
) -> AbstractContextManager:
    """Return a context manager that pins split boundaries for scans of any subset of `files`."""
    bytes_per_core = (
        sum(file.n_bytes for file in files) // spark.sparkContext.defaultParallelism
    )
    split_bytes = min(_split_bytes(spark), max(bytes_per_core, _MIN_SPLIT_BYTES))
    options = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes // 32,
        "minPartitionNum": 1,
    }
    split_conf = {
        f"spark.sql.files.{name}": str(value) for name, value in options.items()
    }
    return settings(spark, split_conf | get_unset_settings(spark, _FILE_LISTING_CONF))


def scan_lines(spark: SparkSession, files: Sequence[ListingEntry]) -> DataFrame:
    """Read all lines, stripping byte-order marks, and add per-line parsing metadata.

    Within a split, `counter` numbers all lines and `filled_counter` numbers the non-blank ones.
    A file deleted or truncated since the listing is detected later as unread bytes. Other read
    errors fail the task, so that Spark retries it and a valid file is not reported as corrupt.
    """
    hidden_files = {
        file for file in files if re.search(SPARK_HIDDEN_FILE_PATTERN, file.name)
    }
    lines_df = _read_with_spark(
        spark, [file.path for file in files if file not in hidden_files]
    )
    if hidden_files:
        lines_df = lines_df.union(_read_with_arrow(spark, sorted(hidden_files)))
    return lines_df.select(
        "*",
        F.expr("monotonically_increasing_id() AS counter"),
        F.expr(
            "if(text IN ('', chr(13)), NULL, monotonically_increasing_id()) AS filled_counter"
        ),
        applied(count_fields, "text").alias("n_fields"),
        applied(ends_quoted, "text", False).alias("opens_quote"),
        applied(ends_quoted, "text", True).alias("keeps_quote"),
    )


def _read_with_spark(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    reader = configure_codegen(spark).read.options(
        ignoreMissingFiles=True, lineSep="\n"
    )
    return DataFrame(reader._jreader.text(paths_to_jvm(spark, paths)), spark).select(
        F.col("_metadata.file_name").alias("encoded_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
    )


def _read_with_arrow(spark: SparkSession, files: Sequence[ListingEntry]) -> DataFrame:
    """Read files that Spark skips or rejects, with the same output as `_read_with_spark`.

    Each line belongs to the split in which it starts.
    """
    split_bytes = _split_bytes(spark)

    def read_split_lines(path: str, start: int, end: int) -> Iterator[list[bytes]]:
        fs, fs_path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, "/:@")))
        try:
            stream = BufferedReader(fs.open_input_file(fs_path), 2**16)
        except FileNotFoundError:
            return
        with stream:
            offset = 0
            if start > 0:
                offset = stream.seek(min(start - 1, stream.raw.size())) + len(
                    stream.readline()
                )
            while offset < end and (
                block := stream.read(min(end - offset, _READ_BYTES))
            ):
                block += b"" if block.endswith(b"\n") else stream.readline()
                content = block if offset else block.removeprefix(BOM_UTF8)
                offset += len(block)
                yield content.removesuffix(b"\n").split(b"\n")

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for lines in read_split_lines(
                row["path"], row["split"], row["split"] + split_bytes
            ):
                names = [quote(row["name"])] * len(lines)
                splits = [row["split"]] * len(lines)
                yield pa.record_batch(
                    {"encoded_name": names, "split": splits, "text": lines}
                )

    n_tasks = math.ceil(
        sum(file.n_bytes for file in files) / split_bytes + len(files) / 32
    )
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(split_bytes)
    )
    return (
        create_small_dataframe(
            spark, files, "name string, path string, n_bytes long, is_file boolean"
        )
        .select("name", "path", F.explode(offsets).alias("split"))
        .repartition(n_tasks)
        .mapInArrow(read_splits, "encoded_name string, split long, text binary")
        .withColumn("text", F.col("text").cast("string"))
    )


def _split_bytes(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
