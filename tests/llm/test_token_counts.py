import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsieve.llm.count_tree import CountTrees, build_tree
from flowsieve.llm.token_counts import EDITS_SCHEMA, apply_edits, count_tokens
from flowsieve.sources.tables import create_small_dataframe
from tests.llm.corpora import sort_rows, edge_case_docs, generate_text, table

INSERTS = [
    "",
    "",
    " ",
    "\n\n",
    "'s",
    "x",
    "\u00a0",
    "🙂 ",
    "<|endoftext|>",
    generate_text(0, 200),
]


def edited(text: str, edit_script: list[tuple[int, int, str]]) -> str:
    for position, n_deleted, inserted in edit_script:
        position = min(max(position, 0), len(text))
        text = text[:position] + inserted + text[position + n_deleted :]
    return text


def random_edit_script(rng: random.Random, text: str) -> list[tuple[int, int, str]]:
    whitespace_positions = [
        position for position, char in enumerate(text) if char.isspace()
    ] or [0]
    positions = (
        rng.choice([*whitespace_positions, -5, len(text) + 5]) + rng.randint(-1, 1)
        for _ in range(12)
    )
    delete_lengths = [0, 0, 1, 1, 2, 30, 400]
    edit_script = [
        (position, rng.choice(delete_lengths), rng.choice(INSERTS))
        for position in positions
    ]
    return edit_script[: rng.randint(0, 12)]


def test_counts_tokens_in_edge_case_rows(spark, byte_vocabulary, byte_ids):
    counts_df = count_tokens(table(spark, edge_case_docs()), byte_vocabulary)
    expected = [
        (doc_id, text or "", len(byte_ids(text))) for doc_id, text in edge_case_docs()
    ]
    assert sort_rows(counts_df.drop("tree")) == sort_rows(expected)


@pytest.mark.parametrize("kind", ["byte", "word"])
def test_incremental_counts_are_exact_across_edit_batches(spark, request, kind):
    vocabulary, encode = (
        request.getfixturevalue(f"{kind}_{suffix}") for suffix in ("vocabulary", "ids")
    )
    rng = random.Random(3)
    texts = {
        doc_id: generate_text(doc_id, rng.choice([0, 1, 17, 40, 300]))
        for doc_id in range(400)
    }
    counts_df = count_tokens(table(spark, texts.items()), vocabulary)
    for _ in range(3):
        edit_scripts = {
            doc_id: random_edit_script(rng, text) for doc_id, text in texts.items()
        }
        texts = {
            doc_id: edited(text, edit_scripts[doc_id]) for doc_id, text in texts.items()
        }
        edits_df = create_small_dataframe(
            spark, edit_scripts.items(), f"doc_id bigint, edits {EDITS_SCHEMA}"
        )
        counts_df = apply_edits(
            counts_df.join(edits_df, "doc_id"), F.col("edits"), vocabulary
        )
        expected = [(doc_id, text, len(encode(text))) for doc_id, text in texts.items()]
        assert sort_rows(counts_df.select("doc_id", "text", "n_tokens")) == sort_rows(
            expected
        )


def test_small_edit_avoids_retokenizing_entire_text(spark, byte_vocabulary, byte_ids):
    text = generate_text(1, 400_000)
    counts_df = count_tokens(table(spark, [(1, text)]), byte_vocabulary)
    row = apply_edits(
        counts_df, F.expr("array(struct(123456, 5, 'new'))"), byte_vocabulary
    ).first()
    assert row.n_tokens_before == len(byte_ids(text))
    assert row.n_tokens == len(byte_ids(edited(text, [(123456, 5, "new")])))
    assert 0 < row.n_chars_encoded < 400


def test_handles_null_edits_and_empty_input(spark, byte_vocabulary):
    edit_scripts = [
        None,
        [],
        [None],
        [(None, 1, "x")],
        [(1, None, "x")],
        [(1, 1, None)],
        [(1, -3, "")],
    ]
    edits_df = create_small_dataframe(
        spark, enumerate(edit_scripts), f"doc_id bigint, edits {EDITS_SCHEMA}"
    )
    counts_df = count_tokens(edits_df.withColumn("text", F.lit("abc")), byte_vocabulary)
    result_df = apply_edits(
        counts_df.join(edits_df, "doc_id"), F.col("edits"), byte_vocabulary
    )
    texts = [row.text for row in sorted(result_df.collect())]
    assert texts == ["abc", "abc", "abc", "abc", "axbc", "ac", "abc"]
    empty_df = count_tokens(table(spark, []), byte_vocabulary)
    assert apply_edits(empty_df, F.lit(None), byte_vocabulary).collect() == []


def test_count_tree_rejects_mismatched_text():
    with pytest.raises(ValueError, match="changed without"):
        CountTrees(pa.array(["longer"]), pa.array([build_tree([(3, 1)])]))
