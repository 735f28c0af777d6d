"""Exactly-once ingestion of CSV exports as they arrive in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType, StringType, StructField, StructType

from flowsieve.functions.columns import column
from flowsieve.operators.cleaning import fill_missing
from flowsieve.operators.reshape import conform_to_schema
from flowsieve.plans.cleaning import Validation, convert_types, standardize
from flowsieve.rules import CleaningRules
from flowsieve.schema import FLOW_COLUMNS, clean_schema, string_schema
from flowsieve.sources.csv_files import CSV_NAME_PATTERN, SPARK_HIDDEN_FILE_PATTERN
from flowsieve.sources.csv_folder import LOAD_ORDER, POSITION_SCHEMA, CsvLoad
from flowsieve.sources.folders import (
    LISTING_SCHEMA,
    ListingEntry,
    check_no_overlap,
    hadoop_path,
    without_wildcards,
    write_listing,
)
from flowsieve.sources.scratch import new_scratch_folder, scratch_scope, store
from flowsieve.streaming.job import StreamJob
from flowsieve.streaming.ledger import CompactingTable

_RULES = CleaningRules(order_by=LOAD_ORDER, provenance=("_raw", "other_columns"))
_OTHER_COLUMNS_FIELD = StructField("other_columns", MapType(StringType(), StringType()))
_INPUT_SCHEMA = StructType(
    [*POSITION_SCHEMA, *string_schema(*FLOW_COLUMNS), _OTHER_COLUMNS_FIELD]
)
_ACCEPTED_SCHEMA = StructType(
    [*POSITION_SCHEMA, *clean_schema(*FLOW_COLUMNS), _OTHER_COLUMNS_FIELD]
)
_REJECTED_SCHEMA = StructType(
    [*_INPUT_SCHEMA, *string_schema("stage", "failed_column")]
)
_FILE_STATUS_SCHEMA = (
    "file_path string, status string, n_rows long, n_cols int, error string"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# By default Spark ignores files more than a week older than the newest one it has seen, and all
# files next to a subdirectory that is named like a partition.
_CSV_SOURCE_OPTIONS = {
    "pathGlobFilter": "*.csv",
    "maxFileAge": "36500d",
    "recursiveFileLookup": True,
}


class CsvIngestion(StreamJob):
    """Watch `input_dir` and validate the records of new files. Files must be added atomically.

    Valid records are cast, filled, standardized and appended to the `accepted` table without
    deduplication. Invalid records go to `rejected` unchanged, with the failure reason. Columns
    outside the flow schema are kept in a map. The `files` table is written last and serves as the
    commit log.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        job_dir: str,
        interval: str | None = None,
    ):
        super().__init__(spark, job_dir, interval)
        check_no_overlap(spark, job_dir, [input_dir])
        self._input_dir = input_dir
        self._files = CompactingTable(spark, f"{job_dir}/files", _FILE_STATUS_SCHEMA)
        self._accepted = self._table("accepted", _ACCEPTED_SCHEMA)
        self._rejected = self._table("rejected", _REJECTED_SCHEMA)

    def start(self, files_per_batch: int = 1000) -> StreamingQuery:
        """Start the query. The stream carries only the paths of new files, not their content."""
        with scratch_scope(self.spark):
            hidden_files_df = self._listing().filter(
                F.col("name").rlike(SPARK_HIDDEN_FILE_PATTERN)
            )
            self._load(self._unloaded(hidden_files_df))
        paths_df = (
            self.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .options(**_CSV_SOURCE_OPTIONS, maxFilesPerTrigger=files_per_batch)
            .load(without_wildcards(self._input_dir))
            .select("path")
        )
        return self._start(paths_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        listing_df = self._listing()
        discovered_df = batch_df.select(
            F.substring_index("path", "/", -1).alias("name")
        )
        skipped_by_spark = F.col("name").rlike(SPARK_HIDDEN_FILE_PATTERN) | (
            F.col("n_bytes") == 0
        )
        candidates_df = listing_df.join(discovered_df, "name", "left_semi").union(
            listing_df.filter(skipped_by_spark)
        )
        self._load(self._unloaded(candidates_df))

    def accepted(self) -> DataFrame:
        """Return the valid records of all committed loads."""
        return self._accepted.read(before=self._files.n_batches())

    def rejected(self) -> DataFrame:
        """Return the invalid records of all committed loads, with `stage` and `failed_column`."""
        return self._rejected.read(before=self._files.n_batches())

    def result(self) -> DataFrame:
        """Return each file's `status` and its accepted and rejected record counts."""
        files_df = self._files.read().select("file_path", "status")
        for name, df in {
            "n_accepted": self.accepted(),
            "n_rejected": self.rejected(),
        }.items():
            counts_df = df.groupBy("file_path").agg(F.count("*").alias(name))
            files_df = files_df.join(counts_df, "file_path", "left")
        return files_df.fillna(0)

    def _listing(self) -> DataFrame:
        """List the input CSV files as `ListingEntry` rows, without passing them through Python."""
        path = f"{new_scratch_folder(self.spark)}.json"
        fs, jvm_path = hadoop_path(self.spark, path)
        write_listing(self.spark, self._input_dir, fs.create(jvm_path))
        statuses_df = self.spark.read.json(without_wildcards(path), LISTING_SCHEMA)
        listing_df = statuses_df.select(F.substring_index("path", "/", -1), "*").toDF(
            *ListingEntry._fields
        )
        return listing_df.filter(
            F.col("is_file") & F.col("name").rlike(CSV_NAME_PATTERN)
        )

    def _unloaded(self, listing_df: DataFrame) -> list[ListingEntry]:
        loaded_df = self._files.read().select(F.col("file_path").alias("name"))
        return sorted(
            {
                ListingEntry(*row)
                for row in listing_df.join(loaded_df, "name", "left_anti").collect()
            }
        )

    def _load(self, files: list[ListingEntry]) -> None:
        """Load `files` under the next load ID, overwriting any uncommitted output for that ID."""
        if not files:
            return
        load_id = self._files.n_batches()
        csv_load = CsvLoad(self.spark, files, FLOW_COLUMNS)
        raw_df = _align_to_flow_schema(csv_load.rows())
        validation = Validation(raw_df, _RULES)
        typed_df = convert_types(
            raw_df.withColumn("_raw", F.struct(*raw_df.columns)), _RULES
        )
        validated_df = validation.with_fault(fill_missing(typed_df, _RULES.fillers))
        is_valid = F.isnull(validation.fault)
        staged_df = store(
            validated_df.withColumn("_raw", F.when(~is_valid, F.col("_raw")))
        ).rows
        rejected_df = staged_df.filter(~is_valid).select(
            "_raw.*",
            validation.failed_stage.alias("stage"),
            validation.failed_column.alias("failed_column"),
        )
        self._accepted.write(standardize(staged_df.filter(is_valid), _RULES), load_id)
        self._rejected.write(rejected_df, load_id)
        self._files.write(csv_load.manifest(), load_id)


def _align_to_flow_schema(df: DataFrame) -> DataFrame:
    """Add missing flow columns as null and move extra columns into the `other_columns` map."""
    extra_columns = [
        name for name in df.columns if name not in (*LOAD_ORDER, *FLOW_COLUMNS)
    ]
    extras = F.map_from_arrays(
        F.lit(extra_columns), F.array(*map(column, extra_columns))
    )
    non_null_extras = F.map_filter(
        extras.cast(_OTHER_COLUMNS_FIELD.dataType), lambda _, value: value.isNotNull()
    )
    return conform_to_schema(
        df.withColumn(_OTHER_COLUMNS_FIELD.name, non_null_extras), _INPUT_SCHEMA
    )
