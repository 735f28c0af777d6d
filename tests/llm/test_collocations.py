import logging
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import collocations, phrase_counts, queries
from flowsieve.llm.collocations import find_frequent_phrases, mine_collocations
from flowsieve.sources.tables import create_small_dataframe
from tests.llm import by_definition
from tests.llm.corpora import sort_rows, given, edge_case_docs


def generate_repetitive_text(seed: int, n_words: int) -> str:
    """Generate synthetic text from a vocabulary small enough that phrases of every length repeat."""
    rng = random.Random(seed)
    words = rng.choices(
        ["a", "B", "é", "É", "x-y", " ", "語", "zz"], range(8, 0, -1), k=n_words
    )
    return "".join(
        word + rng.choice([" "] * 20 + list("\t.,;:!?\n\v\f\r")) for word in words
    )


ROWS = [
    *((None, text) for _, text in edge_case_docs()),
    *(
        (["en", "de", None, "und", ""][n % 5], generate_repetitive_text(n, 300))
        for n in range(40)
    ),
    *[("en", "New York City is large. la la la la la la la")] * 6,
    *[("fr", "too rare")] * 4,
]


def make_corpus(spark, rows):
    docs_df = create_small_dataframe(
        spark, rows, "lang string, text string"
    ).repartition(3)
    return docs_df.withColumns(
        {name: F.lit(0) for name in ("phrase", "count", "a", "n", "rank")}
    )


def test_matches_reference_on_edge_cases(spark, at_any_size):
    result_df = mine_collocations(
        make_corpus(spark, ROWS), min_count=5, top=150, sample_fraction=0.5
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
    ] + ["bigint"] * 5
    rows = sort_rows(result_df)
    assert rows == sort_rows(by_definition.collocations(ROWS, min_count=5, top=150))
    english_phrases = {row[2] for row in rows if row[0] == "en"}
    assert {
        "new york city is large",
        "la la",
    } <= english_phrases and "new york" not in english_phrases


def test_longer_phrase_can_subsume_more_frequent_subphrase(spark):
    result_df = mine_collocations(
        make_corpus(spark, ROWS), min_count=5, absorbing_percent=30
    )
    assert sort_rows(result_df) == sort_rows(
        by_definition.collocations(ROWS, min_count=5, percent=30)
    )


@pytest.mark.parametrize(("fraction", "n_passes"), [(0, 5), (1, 1)])
def test_negative_border_misses_add_passes_without_losing_phrases(
    spark, caplog, fraction, n_passes
):
    with caplog.at_level(logging.INFO, collocations.logger.name):
        result_df = find_frequent_phrases(
            make_corpus(spark, ROWS), min_count=5, sample_fraction=fraction
        )
    assert sort_rows(result_df) == sort_rows(
        (lang, " ".join(words), len(words), count)
        for lang, counts in by_definition.count_phrases(ROWS).items()
        for words, count in counts.items()
        if count >= 5
    )
    assert sum("frequent phrases" in message for message in caplog.messages) == n_passes


def test_counts_multi_megabyte_segment_across_blocks(spark):
    result_df = find_frequent_phrases(
        make_corpus(spark, [("en", "one two " * 600_000)]), max_words=3
    )
    assert dict(result_df.select("phrase", "count").collect()) == {
        "": 1_200_000,
        **dict.fromkeys(["one", "two", "one two"], 600_000),
        **dict.fromkeys(["two one", "one two one", "two one two"], 599_999),
    }


def test_sums_bucket_incrementally_without_32_bit_overflow(monkeypatch):
    monkeypatch.setattr(phrase_counts, "_PENDING_PHRASES", 1)
    counts = (2**32 - 1).to_bytes(4, "little") + (1).to_bytes(4, "little")
    batch = pa.record_batch(
        {"lang": [b"en"], "phrases": [b"a b\nc\n"], "counts": [counts]}
    )
    (totals,) = phrase_counts._totals(8, iter([batch] * 7))
    assert (totals["phrase"].to_pylist(), list(totals["count"])) == (
        [b"a b"],
        [7 * (2**32 - 1)],
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    total_words = 10**14 + 3
    phrase_count = 10**12 + 1
    left_count = 3 * 10**12 + 7
    right_count = 7 * 10**12 + 9
    counts = {
        "": total_words,
        "x": left_count,
        "y z": right_count,
        "x y": right_count + 1,
        "z": left_count,
    }
    frequent_df = create_small_dataframe(
        spark, counts.items(), "phrase string, count bigint"
    )
    candidate_df = create_small_dataframe(
        spark, [("x y z", phrase_count, 3)], "phrase string, a bigint, n_words int"
    )
    input_dfs = (
        df.withColumn("lang", F.lit("en")) for df in (candidate_df, frequent_df)
    )
    (split,) = collocations._find_weakest_splits(*input_dfs).collect()
    assert (split.score, split.l, split.r) == (
        1000 * phrase_count * total_words // (left_count * right_count),
        left_count,
        right_count,
    )


def test_handles_empty_table_and_rejects_invalid_max_words(spark):
    assert mine_collocations(make_corpus(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 words"):
        mine_collocations(make_corpus(spark, []), max_words=1)


def test_query_on_sample_data(spark, sample_dir):
    expected = by_definition.collocations(
        given(sample_dir, "documents", "lang", "text")
    )
    assert expected and sort_rows(queries.collocations(spark, sample_dir)) == sort_rows(
        expected
    )
