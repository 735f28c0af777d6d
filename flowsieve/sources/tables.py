"""Read and write Parquet tables."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowsieve.session import configure_codegen
from flowsieve.sources.folders import (
    check_no_overlap,
    check_replaceable,
    exists,
    paths_from_jvm,
    paths_to_jvm,
    without_wildcards,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet data at `path`. Passing `schema` skips schema inference."""
    reader = configure_codegen(spark).read
    return (reader.schema(schema) if schema else reader).parquet(
        without_wildcards(path)
    )


def read_partitions(
    spark: SparkSession,
    table_dir: str | None,
    partition_paths: Sequence[str],
    schema: StructType,
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none.

    If `table_dir` is given, it is used as the base path and its partition columns come last.
    """
    if not partition_paths:
        return spark.createDataFrame(to_arrow_schema(schema).empty_table(), schema)
    reader = configure_codegen(spark).read.schema(schema)
    if table_dir:
        reader = reader.option("basePath", table_dir)
    return DataFrame(
        reader._jreader.parquet(paths_to_jvm(spark, partition_paths)), spark
    )


def overwrite_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with `df` as Parquet, and read it back."""
    get_overwrite_writer(df, output_dir).parquet(output_dir)
    return read_parquet(df.sparkSession, output_dir, df.schema)


def overwrite_report(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite `output_dir` with `df` as human-readable JSON lines, and read it back."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    get_overwrite_writer(df, output_dir).options(
        **options, ignoreNullFields=False
    ).json(output_dir)
    return (
        df.sparkSession.read.schema(df.schema)
        .options(**options)
        .json(without_wildcards(output_dir))
    )


def get_overwrite_writer(df: DataFrame, output_dir: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that `output_dir` holds only prior output."""
    check_no_inputs_within(output_dir, df)
    check_replaceable(df.sparkSession, output_dir)
    return df.write.mode("overwrite")


def check_no_inputs_within(output_dir: str, *input_dfs: DataFrame) -> None:
    """Raise `ValueError` if any of `input_dfs` reads files under `output_dir`."""
    spark = input_dfs[0].sparkSession
    if exists(spark, output_dir):
        files = (
            path
            for df in input_dfs
            for path in paths_from_jvm(spark, df._jdf.inputFiles())
        )
        input_dirs = {path.rpartition("/")[0] for path in files}
        check_no_overlap(spark, output_dir, map(unquote, input_dirs))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from rows already on the driver, such as a directory listing."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
