"""Stream history, persisted in a table rather than in the executors' state store.

Jobs that accept arbitrarily late data can never expire state. Instead, they store what they need
from each batch, partitioned by UTC day, and read back only the periods that a new batch affects.
Each day's small partitions are merged by tiered compaction, so the number of partitions a batch
reads grows logarithmically with the number of batches written to the days it covers.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowsieve.functions.times import DAY, period_index
from flowsieve.operators.reshape import conform_to_schema
from flowsieve.sources.folders import exists, hadoop_path, is_complete, list_folder
from flowsieve.sources.scratch import Stored, store
from flowsieve.sources.tables import read_partitions


class _DayPartition(NamedTuple):
    """A partition holding one day's rows from batches `first` through `last`."""

    day: int
    first: int
    last: int


class HistoryTable:
    """A table of rows grouped into periods of `time_column`, partitioned by period start day."""

    parts_per_merge = 16

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        ddl: str,
        time_column: str,
        period_seconds: int,
    ):
        self._spark = spark
        self._folder = table_dir
        self._schema = StructType.fromDDL(f"{ddl}, period long")
        self._period = period_index(F.col(time_column), period_seconds)
        self._period_seconds = period_seconds
        self._own_parts: set[_DayPartition] = set()

    def stage(self, df: DataFrame) -> Stored:
        """Materialize `df` and collect its distinct `periods`, a set bounded by the time range."""
        return store(df, periods=F.collect_set(self._period))

    def add(self, staged: Stored, batch_id: int) -> None:
        """Write the staged rows of one batch. A replayed batch overwrites its own partitions."""
        days = self._days(staged.figures["periods"])
        if not days:
            return
        for day in days:
            self._compact(day, batch_id)
        df = conform_to_schema(
            staged.rows.withColumn("period", self._period), self._schema
        ).withColumns(
            {
                "day": F.floor(F.col("period") * self._period_seconds / DAY),
                "batches": F.lit(f"{batch_id}_{batch_id}"),
            }
        )
        writer = df.hint("rebalance", "day").sortWithinPartitions("day", "period").write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._folder, mode="overwrite", partitionBy=["day", "batches"]
        )
        self._own_parts.update(_DayPartition(day, batch_id, batch_id) for day in days)

    def read(self, periods: Collection[int], before: int) -> DataFrame:
        """Read the rows in `periods` from batches earlier than `before`, the current batch ID."""
        partitions = [
            p for day in self._days(periods) for p in self._parts(day, before)
        ]
        periods_sql = ", ".join(map(str, sorted(periods))) or "NULL"
        return (
            self._rows(partitions).filter(f"period IN ({periods_sql})").drop("period")
        )

    def _compact(self, day: int, batch_id: int) -> None:
        """Compact a day's partitions from earlier batches, which can no longer be replayed."""
        compaction_groups = defaultdict(list)
        for partition in self._parts(day, batch_id):
            tier_size = 1
            while (
                partition.first // (next_size := tier_size * self.parts_per_merge)
                < batch_id // next_size
            ):
                tier_size = next_size
            first_id = partition.first - partition.first % tier_size
            compaction_groups[
                _DayPartition(day, first_id, first_id + tier_size - 1)
            ].append(partition)
        for target, partitions in compaction_groups.items():
            if len(partitions) > 1:
                df = (
                    self._rows(partitions)
                    .hint("rebalance")
                    .sortWithinPartitions("period")
                )
                df.write.parquet(self._path(target), mode="overwrite")
                self._own_parts.add(target)
                # Delete only partitions written by this run. Readers skip other superseded ones.
                for partition in self._own_parts.intersection(partitions):
                    fs, jvm_path = hadoop_path(self._spark, self._path(partition))
                    fs.delete(jvm_path, True)
                    self._own_parts.remove(partition)

    def _parts(self, day: int, before: int) -> list[_DayPartition]:
        """List a day's committed partitions, excluding those superseded by compaction."""
        day_dir = f"{self._folder}/day={day}"
        candidates = []
        partitions = []
        for entry in (
            list_folder(self._spark, day_dir) if exists(self._spark, day_dir) else ()
        ):
            if entry.name.startswith("batches="):
                candidates.append(
                    _DayPartition(
                        day, *map(int, entry.name.removeprefix("batches=").split("_"))
                    )
                )
        for partition in sorted(candidates, key=lambda p: (p.first, -p.last)):
            if partition.last >= before or (
                partitions and partition.first <= partitions[-1].last
            ):
                continue
            # A batch commits before the next one starts, but compaction may have been interrupted.
            if partition.first == partition.last or is_complete(
                self._spark, self._path(partition)
            ):
                partitions.append(partition)
        return partitions

    def _rows(self, partitions: Iterable[_DayPartition]) -> DataFrame:
        paths = list(map(self._path, partitions))
        return read_partitions(self._spark, self._folder, paths, self._schema).drop(
            "day", "batches"
        )

    def _days(self, periods: Iterable[int]) -> list[int]:
        return sorted({period * self._period_seconds // DAY for period in periods})

    def _path(self, partition: _DayPartition) -> str:
        return f"{self._folder}/day={partition.day}/batches={partition.first}_{partition.last}"
