"""Exact deduplication by progressive refinement, in native expressions only.

Texts are equal if they are identical without their ASCII white space. One scan notes each text's
length and a hash of its beginning. Rows that are alone in their length are settled, then those that
are alone in their length and beginning. A second scan hashes only the survivors in full.

That scan picks its rows by a Bloom filter that is sized from the survivors. If they are too many
for one broadcast, the table's files are read in waves, each with a filter of its own, so that every
file is still read once and no text is shuffled. What cannot be divided by file is joined with its
filter instead.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import column
from flowsieve.llm.execution import (
    skew_join_groups,
    materialize,
    store_groups,
    with_row_key,
    drop_rows_by_key,
)
from flowsieve.llm.words import WHITESPACE
from flowsieve.operators.membership import build_bloom_filter, probe_bloom_filter
from flowsieve.session import max_broadcast_bytes
from flowsieve.sources.scratch import Stored

_RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
# Twice what a key takes in a broadcast filter, since waves come out uneven.
_BYTES_PER_SURVIVOR = 8
_FILE_HASHES = 2**30


def remove_whitespace(text: Column) -> Column:
    """The form in which texts are compared. Null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITESPACE.decode():
        text = F.replace(text, F.lit(character))
    return text


def find_exact_duplicates(
    docs: DataFrame, *, prefix_chars: int = 64, carry: Sequence[str] = ()
) -> DataFrame:
    """Per row: `doc_id`, `keep_id`, `group_size`, `kept`, and the columns named in `carry`.

    Of equal texts, the row with the most code points stays, then the one with the smallest id; a
    null id comes last. Null, empty and blank texts are equal. Exactly one of repeated rows is
    `kept`, and each counts towards `group_size`. Long texts are compared whole. An empty table
    gives an empty result. Carried columns are taken in the first scan, and those with the name of
    a result column give way to it.
    """
    rows, key = with_row_key(docs)
    carried = [column(name) for name in carry if name.lower() not in _RESULT_COLUMNS]
    texts = _select_texts(rows, key, F.struct("doc_id", *carried).alias("given"))
    outlines = _compute_blocking_keys(texts, prefix_chars)
    is_alone = F.col("kept").isNull()
    return (
        outlines.select("row", "given")
        .join(_find_duplicate_rows(texts, outlines).hint("merge"), "row", "left")
        .select(
            "given.doc_id",
            F.when(is_alone, F.col("given.doc_id"))
            .otherwise(F.col("keep_id"))
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (is_alone | F.col("kept")).alias("kept"),
            *(
                F.col("given")[name].alias(name)
                for name in rows.select(*carried).columns
            ),
        )
    )


def drop_exact_duplicates(docs: DataFrame, *, prefix_chars: int = 64) -> DataFrame:
    """The rows of `docs` that `find_exact_duplicates` keeps, with all their columns."""
    rows, key = with_row_key(docs)
    texts = _select_texts(rows, key)
    copies = _find_duplicate_rows(texts, _compute_blocking_keys(texts, prefix_chars))
    return drop_rows_by_key(rows, key, copies.filter("NOT kept").select("row"))


def _select_texts(rows: DataFrame, key: str, *extras: Column) -> DataFrame:
    """`row`, `doc_id`, `text`, and a hash of the row's `file`, or 0 if it has none."""
    file = F.lit(0)
    if _is_file_scan(rows):
        path = rows.metadataColumn("_metadata")["file_path"]
        file = F.pmod(F.xxhash64(path), F.lit(_FILE_HASHES))
    text = F.col("text").cast("string")
    return rows.select(
        F.col(key).alias("row"), "doc_id", text, file.alias("file"), *extras
    )


def _is_file_scan(rows: DataFrame) -> bool:
    """Whether each row comes from one file alone, so that leaving out files leaves out its rows."""
    plan = rows._jdf.queryExecution().analyzed()
    knows_files = not plan.metadataOutput().isEmpty()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return knows_files and plan.nodeName() == "LogicalRelation"


def _compute_blocking_keys(texts: DataFrame, prefix_chars: int) -> DataFrame:
    """The first scan, which keeps `length` and `prefix` in place of each text."""
    outline = {
        "length": F.octet_length("text"),
        "prefix": F.xxhash64(F.substring("text", 1, prefix_chars)),
    }
    normalized = texts.withColumn("text", remove_whitespace(F.col("text")))
    return materialize(normalized.withColumns(outline).drop("doc_id", "text")).rows


def _find_duplicate_rows(texts: DataFrame, outlines: DataFrame) -> DataFrame:
    """`row`, `keep_id`, `group_size` and `kept` of the rows whose text occurs more than once."""
    same_length = _filter_shared_keys(
        outlines.select("row", "file", "length", "prefix"), ["length"]
    )
    same_prefix = _filter_shared_keys(same_length.drop("size"), ["length", "prefix"])
    survivors = materialize(
        same_prefix.select("row", "file").sortWithinPartitions("file")
    )
    digests = reduce(
        DataFrame.union,
        map(_compute_digests, _iter_candidate_batches(texts, survivors)),
    )
    preference = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row")
    return _filter_shared_keys(
        digests, ["digest"], F.min(preference).alias("best")
    ).select(
        "row",
        F.col("best.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
    )


def _filter_shared_keys(rows: DataFrame, keys: list[str], *facts: Column) -> DataFrame:
    """The rows that share their keys with another, with the `size` and `facts` of their group."""
    groups = (
        rows.groupBy(keys).agg(F.count("*").alias("size"), *facts).filter("size > 1")
    )
    return skew_join_groups(rows, store_groups(groups), keys)


def _iter_candidate_batches(texts: DataFrame, survivors: Stored) -> Iterator[DataFrame]:
    """The survivors' rows, some files at a time. One other row in 700 passes, and proves alone."""
    limit = max(max_broadcast_bytes(texts.sparkSession), 1)
    n_waves = max(math.ceil(survivors.n_rows * _BYTES_PER_SURVIVOR / limit), 1)
    width = math.ceil(_FILE_HASHES / n_waves)
    lows = [(0,)]
    if n_waves > 1:
        lows = survivors.rows.selectExpr(f"file - file % {width}").distinct().collect()
    for (low,) in lows:
        in_wave = F.col("file").between(low, low + width - 1)
        wanted = materialize(
            build_bloom_filter(survivors.rows.filter(in_wave), "row")
        ).rows
        yield probe_bloom_filter(texts.filter(in_wave), "row", wanted, "passes").filter(
            "passes"
        )


def _compute_digests(texts: DataFrame) -> DataFrame:
    n_chars = F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")
    digest = F.unhex(F.sha2(remove_whitespace(F.col("text")), 256)).alias("digest")
    return materialize(texts.select("row", "doc_id", n_chars, digest)).rows
