"""Token-level formatting of conversations for supervised training.

Turns are shuffled once to group them by conversation. See `chat_template` for the format.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.arrays import list_array, lengths_to_offsets, slices_by_size
from flowsieve.llm.chat_template import ChatTemplate
from flowsieve.llm.execution import (
    Batches,
    skew_join_groups,
    map_batches,
    materialize,
    store_groups,
    column_type_ddl,
)
from flowsieve.llm.tokenizer import ENCODING_BYTES, Vocabulary, sanitize_text

_PART_COLUMNS = ("conv_id", "part", "is_whole")
_ROUND_TRIP_PROBE = " Mixed CASE,\ttabs  and é\n"


def format_chats(
    conversations: DataFrame,
    vocabulary: Vocabulary,
    *,
    trained_role: str = "assistant",
    train_on_end: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply the chat template to a DataFrame of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `is_whole`, `input_ids` and `loss_mask`. The mask covers the texts of
    `trained_role` and, with `train_on_end`, their end tokens. A conversation with at most
    `turns_per_part` turns produces one row with `part` 0 and `is_whole` set. Longer ones are split
    into parts 0, 1, 2 and so on, so that no task has to hold all their turns in memory.

    Rows are ordered by turn (nulls last), with ties broken by role and text. Duplicate rows become
    repeated turns. A null role or text is treated as empty, and long texts are not truncated. Rows
    with a null `conv_id` form one conversation. Invalid UTF-8 bytes are replaced with U+FFFD. Other
    columns are neither read nor returned, regardless of their names. Empty input produces no rows.
    Raises `ValueError` for a lossy vocabulary.
    """
    template = ChatTemplate(vocabulary.encoder())
    _, decoded_probe = template.read(
        *template.assemble([""], [_ROUND_TRIP_PROBE], trained_role)
    )
    if decoded_probe.to_pylist() != [[{"role": "", "text": _ROUND_TRIP_PROBE}]]:
        raise ValueError(
            "formatting needs a vocabulary that decodes to exactly what it encoded"
        )
    content_columns = (
        sanitize_text(F.col(name)).alias(name) for name in ("role", "text")
    )
    # Wrap the id in a struct to make it a null-safe join and grouping key.
    turns = conversations.select(
        F.struct("conv_id").alias("conv"),
        F.struct(F.isnull("turn").alias("is_last"), "turn", *content_columns).alias(
            "turn"
        ),
    )
    parts = (
        _with_parts(turns, turns_per_part)
        .groupBy("conv", "part", "is_whole")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.sum(F.octet_length("turn.text") + 64).alias("n_bytes"),
        )
    )
    return map_batches(
        parts.select(
            "conv.conv_id", "part", "is_whole", "turns.role", "turns.text", "n_bytes"
        ),
        partial(_format_batches, vocabulary, trained_role, train_on_end),
        f"conv_id {column_type_ddl(conversations, 'conv_id')}, part bigint, is_whole boolean, "
        "input_ids array<int>, loss_mask array<boolean>",
    )


def decode_chats(formatted: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the output of `format_chats`.

    Returns `conv_id`, `part`, `is_whole`, `formatted` (the rendered text), `turns` (structs of
    `role` and `text`) and `loss_text` (the content selected by the loss mask). The last two are
    unescaped.
    """
    return map_batches(
        formatted.select(*_PART_COLUMNS, "input_ids", "loss_mask"),
        partial(_read, vocabulary),
        f"conv_id {column_type_ddl(formatted, 'conv_id')}, part bigint, is_whole boolean, "
        "formatted string, turns array<struct<role: string, text: string>>, loss_text string",
    )


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    turn_counts = turns.groupBy("conv").agg(F.count("*").alias("size"))
    long_convs = store_groups(turn_counts.filter(F.col("size") > turns_per_part))
    single_part_exprs = "conv", "turn", "0L AS part", "true AS is_whole"
    if not long_convs.n_rows:
        return turns.selectExpr(*single_part_exprs)
    joined = skew_join_groups(turns, long_convs, ["conv"], "left")
    is_long = F.col("size").isNotNull()
    numbered = _with_turn_numbers(joined.filter(is_long).drop("size"))
    multipart_turns = numbered.selectExpr(
        "conv", "turn", f"number DIV {turns_per_part}", "false"
    )
    return joined.filter(~is_long).selectExpr(*single_part_exprs).union(multipart_turns)


def _with_turn_numbers(turns: DataFrame) -> DataFrame:
    """Add each turn's `number` in its conversation, using a global sort to distribute the work."""
    position_columns = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    ordered = materialize(
        turns.orderBy("conv", "turn").withColumns(position_columns)
    ).rows
    running_window = Window.partitionBy("conv").orderBy("block")
    partition_stats = ordered.groupBy("conv", "block").agg(
        F.count("*").alias("size"), F.min("place").alias("first_place")
    )
    offset = F.sum("size").over(running_window) - F.col("size") - F.col("first_place")
    partition_offsets = store_groups(partition_stats.withColumn("shift", offset))
    joined = skew_join_groups(ordered, partition_offsets, ["conv", "block"])
    return joined.withColumn("number", F.col("place") + F.col("shift"))


def _format_batches(
    vocabulary: Vocabulary, trained_role: str, train_on_end: bool, batches: Batches
) -> Iterator[dict]:
    for batch in batches:
        template = ChatTemplate(vocabulary.encoder())
        for row_slice in slices_by_size(batch["n_bytes"].to_numpy(), ENCODING_BYTES):
            chunk = batch[row_slice]
            roles, texts = (
                chunk[name].flatten().to_pylist() for name in ("role", "text")
            )
            ids, turn_starts = template.assemble(roles, texts, trained_role)
            offsets = turn_starts[
                lengths_to_offsets(pc.list_value_length(chunk["role"]).to_numpy())
            ]
            yield {
                **{name: chunk[name] for name in _PART_COLUMNS},
                "input_ids": list_array(ids, offsets),
                "loss_mask": list_array(template.loss_mask(ids, train_on_end), offsets),
            }


def _read(vocabulary: Vocabulary, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        template = ChatTemplate(vocabulary.encoder())
        lengths = pc.list_value_length(batch["input_ids"]).to_numpy()
        for row_slice in slices_by_size(lengths, 2**20):
            chunk, offsets = batch[row_slice], lengths_to_offsets(lengths[row_slice])
            ids, mask = (
                np.asarray(chunk[name].flatten()) for name in ("input_ids", "loss_mask")
            )
            formatted, turns = template.read(ids, offsets)
            yield {
                **{name: chunk[name] for name in _PART_COLUMNS},
                "formatted": formatted,
                "turns": turns,
                "loss_text": template.masked_texts(ids, offsets, mask),
            }
