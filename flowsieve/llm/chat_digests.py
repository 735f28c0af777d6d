"""Content digests for validating formatted conversations against their source."""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.arrays import text_slices
from flowsieve.llm.execution import Batches, map_batches, column_type_ddl

_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")
_SUM_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")


def digest_chats(decoded: DataFrame) -> DataFrame:
    """Summarize the output of `decode_chats` per conversation.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each role and text, newline-terminated),
    `loss_chars`, `loss_sha256` and `formatted_chars`. Single-part conversations are hashed before
    the shuffle. SHA-256 cannot be parallelized, so the parts of a longer conversation are streamed
    through one task in order, without being held in memory all at once.
    """
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    hash_inputs = zip(
        _DIGEST_COLUMNS, [F.array_join(lines, ""), F.col("loss_text")], strict=True
    )
    is_whole = F.col("is_whole")
    parts = decoded.select(
        "conv_id",
        "part",
        is_whole,
        *(
            F.when(is_whole, F.sha2(text, 256)).otherwise(text).alias(name)
            for name, text in hash_inputs
        ),
        F.size("turns").alias("n_turns"),
        F.length("loss_text").alias("loss_chars"),
        F.length("formatted").alias("formatted_chars"),
    )
    return map_batches(
        parts.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _digest_partition,
        f"conv_id {column_type_ddl(decoded, 'conv_id')}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


def _digest_partition(batches: Batches) -> Iterator[dict]:
    parts = (
        row
        for batch in batches
        for row_slice in text_slices(batch["turns_sha256"], 2**21)
        for row in batch[row_slice].to_pylist()
    )
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 4096):
        yield {name: [row[name] for row in rows] for name in rows[0]}


def _digest_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
    """Combine a conversation's parts into one row of digests and totals.

    A part's digest columns contain final hashes if `is_whole` is set, otherwise the text to hash.
    """
    hashers, totals = {
        name: hashlib.sha256() for name in _DIGEST_COLUMNS
    }, dict.fromkeys(_SUM_COLUMNS, 0)
    for part in parts:
        if part["is_whole"]:
            return {
                name: part[name]
                for name in ("conv_id", *_DIGEST_COLUMNS, *_SUM_COLUMNS)
            }
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
        totals = {name: totals[name] + part[name] for name in _SUM_COLUMNS}
    return {
        "conv_id": conv_id,
        **{name: hashers[name].hexdigest() for name in _DIGEST_COLUMNS},
        **totals,
    }
