"""Withdraw bad export files from a persisted table of cleaned flows.

Deleting a file's rows is not enough: they may have caused later records to be dropped as
duplicates, or have determined the deduplication key. The affected connections are therefore
reprocessed from the remaining files. The whole delivery is reprocessed only if the key changes or
spans multiple columns.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.aggregates import sum_or_zero
from flowsieve.functions.columns import column, unique_column_name
from flowsieve.functions.numbers import percentage
from flowsieve.operators.cleaning import fill_missing
from flowsieve.operators.dedup import keep_first
from flowsieve.operators.joins import lookup_join
from flowsieve.plans.cleaning import (
    CompletenessCounts,
    FlowCleaning,
    Validation,
    completeness_aggregates,
    convert_types,
    standardize,
)
from flowsieve.rules import FLOW_RULES, CleaningRules
from flowsieve.sources.folders import list_complete_partitions, exists, list_folder
from flowsieve.sources.scratch import Stored, scratch_scope, store
from flowsieve.sources.tables import (
    check_no_inputs_within,
    read_partitions,
    create_small_dataframe,
)

logger = logging.getLogger(__name__)

FILE_COLUMN = "source_file"
_REPORT_SCHEMA = (
    f"{FILE_COLUMN} string, n_rows bigint, n_faulty bigint, faulty_pct double"
)

# Maximum number of file names to inline in an IN filter.
_MAX_FILES_IN_FILTER = 1000


def file_counts(raw: DataFrame, rules: CleaningRules = FLOW_RULES) -> DataFrame:
    """Compute the `CompletenessCounts` fields and `n_faulty` for each file.

    Once persisted, these counts are enough to identify bad files and to choose the deduplication
    key for any set of files, without rescanning `raw`.
    """
    validation = Validation(raw, rules)
    unfilled_col = unique_column_name("_unfilled", raw.columns)
    typed = convert_types(raw, rules).withColumn(unfilled_col, F.struct("*"))
    validated = validation.with_fault(fill_missing(typed, rules.fillers))
    aggregates = completeness_aggregates(rules.data_columns(raw.columns), rules)
    return (
        validated.select(f"{unfilled_col}.*", validation.fault)
        .groupBy(FILE_COLUMN)
        .agg(*aggregates, F.count(validation.fault).alias("n_faulty"))
    )


def file_fault_rates(
    raw: DataFrame, rules: CleaningRules = FLOW_RULES, counts: DataFrame | None = None
) -> DataFrame:
    """Return `n_rows`, `n_faulty` and `faulty_pct` per file. Duplication is not counted as a fault."""
    faults = (counts or file_counts(raw, rules)).selectExpr(
        FILE_COLUMN, "n_raw AS n_rows", "n_faulty"
    )
    return faults.withColumn(
        "faulty_pct", percentage(F.col("n_faulty"), F.col("n_rows"))
    )


def find_bad_exports(
    raw: DataFrame,
    max_pct: float,
    rules: CleaningRules = FLOW_RULES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the `file_fault_rates` of files with more than `max_pct` percent faulty rows."""
    faults = file_fault_rates(raw, rules, counts)
    return faults.filter(100 * F.col("n_faulty") > max_pct * F.col("n_rows"))


class CleanedTable:
    """A versioned table of the cleaned flows of `raw`, from which source files can be withdrawn.

    The table always equals the result of cleaning the remaining files, however the withdrawals
    were ordered or batched. Storage is append-only. Each commit is a numbered version consisting of
    inserted rows (`added`), tombstones (`removed`) and withdrawn files (`withdrawn`). `withdrawn` is
    written last and a version without it is ignored, so an interrupted commit can be retried.
    Concurrent writers are not supported.

    Pass the persisted `file_counts` of `raw` as `counts` to avoid the scans that choose the
    deduplication key.
    """

    def __init__(
        self,
        raw: DataFrame,
        table_dir: str,
        rules: CleaningRules = FLOW_RULES,
        counts: DataFrame | None = None,
    ):
        check_no_inputs_within(table_dir, raw)
        self._spark = raw.sparkSession
        self._raw = raw
        self._table_dir = table_dir
        self._rules = rules
        self._ids = list(rules.order_by)
        self._counts = counts or file_counts(raw, rules)
        self._cleaning = FlowCleaning(
            raw, rules, _sum_completeness_counts(self._counts)
        )
        flows = standardize(self._cleaning.filled, rules)
        self._schemas = {
            "added": flows.schema,
            "removed": StructType([*flows.select(self._ids).schema]).add(
                "added_in", "integer"
            ),
            "withdrawn": StructType.fromDDL(_REPORT_SCHEMA),
        }

    def create(self) -> None:
        """Commit the cleaned flows of all files as the initial version, unless one exists."""
        if not self._versions():
            empty_report = create_small_dataframe(self._spark, [], _REPORT_SCHEMA)
            self._commit(added=self._cleaning.cleaned, withdrawn=empty_report)

    def withdraw(self, files: DataFrame) -> None:
        """Withdraw `files`, given as rows of `file_fault_rates`, skipping any already withdrawn."""
        if not (versions := self._versions()):
            raise FileNotFoundError(f"{self._table_dir} holds no table yet")
        with scratch_scope(self._spark):
            prior_files = self.withdrawn().select(FILE_COLUMN)
            # The initial version has no withdrawn files.
            withdrawn = (
                store(prior_files) if versions[1:] else Stored(prior_files, 0, 0)
            )
            report = files.select(self._schemas["withdrawn"].names).dropDuplicates(
                [FILE_COLUMN]
            )
            report = store(
                _join_on_file(report, withdrawn, "left_anti")
                if withdrawn.n_rows
                else report
            )
            if not report.n_rows:
                return
            to_withdraw = report.narrowed(report.rows.select(FILE_COLUMN))
            affected, recomputed = self._at_stake(withdrawn, to_withdraw)
            affected_ids = affected.select(
                *self._ids, F.col("version").alias("added_in")
            )
            affected_ids, recomputed = store(affected_ids).rows, store(recomputed).rows
            self._commit(
                added=recomputed.join(affected_ids, self._ids, "left_anti"),
                removed=affected_ids.join(recomputed, self._ids, "left_anti"),
                withdrawn=report.rows,
            )
        logger.info("withdrew %d files from %s", report.n_rows, self._table_dir)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current().drop("version")

    def withdrawn(self) -> DataFrame:
        """Return each withdrawn file's `file_fault_rates` and the `version` that withdrew it."""
        return self._read("withdrawn", self._versions())

    def changes(self) -> DataFrame:
        """Diff the initial and current snapshots, labelling flows `kept`, `added` or `removed`."""
        initial, *later = self._versions()
        removed = (
            self._read("removed", later)
            .filter(F.col("added_in") == initial)
            .drop("version")
        )
        tombstones = self._marks(later).select(
            *self._ids, "version", F.lit(True).alias("_is_gone")
        )
        tombstones = store(tombstones.distinct())
        added = (
            self._current(tombstones)
            .filter(F.col("version") > initial)
            .select(*self._ids, "version")
        )
        change = F.when(F.isnull("version"), "removed").when(
            F.isnull("added_in"), "added"
        )
        diff = removed.join(added, self._ids, "full").select(
            *self._ids, change.alias("change")
        )
        diff = store(diff.filter("change IS NOT NULL"))

        flows = self._read("added", [initial, *later])
        flagged = lookup_join(flows, tombstones, [*self._ids, "version"], "left")
        flagged = lookup_join(flagged, diff, self._ids, "left", keys_from=flows)
        # Emit the current rows and the changed rows of the initial snapshot in a single scan.
        current_status = F.when(
            F.isnull("_is_gone"), F.coalesce("change", F.lit("kept"))
        )
        initial_status = F.when(F.col("version") == initial, F.col("change"))
        status = F.explode(F.array(current_status, initial_status)).alias("change")
        columns = map(column, self._schemas["added"].names)
        return flagged.select(status, *columns).filter("change IS NOT NULL")

    def _at_stake(
        self, withdrawn: Stored, to_withdraw: Stored
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored flows that a withdrawal may affect, and their recomputed replacements."""
        before = self._without(withdrawn) if withdrawn.n_rows else self._cleaning
        after = self._without(withdrawn, to_withdraw)
        key = after.key.columns
        # Without an id column, deduplication compares unstandardized values, which are not stored.
        if after.key != before.key or len(key) > 1:
            return self._current(), after.cleaned
        withdrawal_cleaning = FlowCleaning(
            _filter_by_files(before.raw, to_withdraw), self._rules
        )
        affected_keys = store(withdrawal_cleaning.filled.select(*key).distinct())
        affected, candidates = (
            lookup_join(df, affected_keys, key, "left_semi", match_nulls=True)
            for df in (self._current(), after.filled)
        )
        validation = after.validation
        deduplicated = keep_first(validation.with_fault(candidates), key, self._ids)
        valid = deduplicated.filter(F.isnull(validation.fault)).drop(validation.fault)
        return affected, standardize(valid, self._rules)

    def _without(self, *file_groups: Stored) -> FlowCleaning:
        """Build a `FlowCleaning` that excludes all files in `file_groups`."""
        raw, counts = self._raw, self._counts
        for files in file_groups:
            if files.n_rows:
                raw, counts = (
                    _join_on_file(df, files, "left_anti") for df in (raw, counts)
                )
        return FlowCleaning(raw, self._rules, _sum_completeness_counts(counts))

    def _current(self, tombstones: Stored | None = None) -> DataFrame:
        """Return the current flows with their `version`. Pass `tombstones` if already materialized."""
        versions = self._versions()
        flows = self._read("added", versions)
        if len(versions) < 2:
            return flows
        tombstones = tombstones or self._marks(versions[1:])
        return lookup_join(flows, tombstones, [*self._ids, "version"], "left_anti")

    def _marks(self, versions: list[int]) -> DataFrame:
        """Read the tombstones of `versions`, with `version` set to the one that added the row."""
        return self._read("removed", versions).withColumn("version", F.col("added_in"))

    def _versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        partitions = list_complete_partitions(
            self._spark, f"{self._table_dir}/withdrawn"
        )
        return sorted(int(partition.rpartition("=")[2]) for partition in partitions)

    def _read(self, name: str, versions: list[int]) -> DataFrame:
        folder = f"{self._table_dir}/{name}"
        schema = StructType([*self._schemas[name]]).add("version", "integer")
        return read_partitions(
            self._spark, folder, [f"{folder}/version={n}" for n in versions], schema
        )

    def _commit(self, **tables: DataFrame) -> None:
        """Write the tables in order as a new version, never reusing an interrupted commit's number."""
        folder = f"{self._table_dir}/added"
        entries = (
            list_folder(self._spark, folder) if exists(self._spark, folder) else []
        )
        suffixes = (entry.name.removeprefix("version=") for entry in entries)
        version = max(map(int, filter(str.isdigit, suffixes)), default=-1) + 1
        for name, df in tables.items():
            df.write.parquet(f"{self._table_dir}/{name}/version={version}")


def _sum_completeness_counts(counts: DataFrame) -> DataFrame:
    return counts.agg(
        *(sum_or_zero(name).alias(name) for name in CompletenessCounts._fields)
    )


def _filter_by_files(raw: DataFrame, files: Stored) -> DataFrame:
    """Return the rows from `files`. Unlike the join, an IN filter enables data skipping."""
    if files.n_rows <= _MAX_FILES_IN_FILTER:
        names = [name for (name,) in files.rows.collect() if name is not None]
        raw = raw.filter(F.col(FILE_COLUMN).isin(names) | F.isnull(FILE_COLUMN))
    return _join_on_file(raw, files, "left_semi")


def _join_on_file(df: DataFrame, files: Stored, how: str) -> DataFrame:
    return lookup_join(df, files, [FILE_COLUMN], how, match_nulls=True)
