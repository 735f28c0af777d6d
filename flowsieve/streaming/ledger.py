"""Compacted storage for state that spans all micro-batches, such as the list of ingested files."""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowsieve.sources.folders import list_complete_partitions, is_complete
from flowsieve.sources.tables import read_partitions
from flowsieve.streaming.job import BatchTable


class CompactingTable(BatchTable):
    """A table with tiered compaction, for state that every batch appends to and reads in full.

    Each aligned range of 4, 16, 64 ... completed batches is compacted into one segment on first
    read, at which point `compact_fn` may drop superseded rows. The number of segments before batch
    `n` is therefore the digit sum of `n` in base 4, and they are located without listing the table.

    Compaction only copies data. An interrupted attempt is ignored and retried, so no data is lost.
    """

    parts_per_merge = 4

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, schema)
        self._condense = compact_fn

    def n_batches(self) -> int:
        """Count the completed batches by binary search, relying on their IDs being contiguous."""

        def is_missing(batch_id: int) -> bool:
            return not is_complete(self._spark, self._batch_folder(batch_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_missing)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than `before`, which must all be complete."""
        end = self.n_batches() if before is None else before
        size = 1
        paths = []
        while end:
            while end % (size * self.parts_per_merge) == 0:
                size *= self.parts_per_merge
            end -= size
            paths.append(self._part(end, size))
        return read_partitions(self._spark, None, paths, self._schema)

    def _part(self, first_id: int, size: int) -> str:
        """Return the segment path for `size` batches starting at `first_id`, compacting if needed."""
        if size == 1:
            return self._batch_folder(first_id)
        attempts_dir = f"{self._folder}_merged/{first_id}_{first_id + size - 1}"
        if completed_attempts := list_complete_partitions(self._spark, attempts_dir):
            return completed_attempts[0]
        step = size // self.parts_per_merge
        output_path = f"{attempts_dir}/{uuid.uuid4().hex}"
        input_paths = [
            self._part(start, step) for start in range(first_id, first_id + size, step)
        ]
        compacted_df = self._condense(
            read_partitions(self._spark, None, input_paths, self._schema)
        )
        compacted_df.hint("rebalance").write.parquet(output_path)
        return output_path
