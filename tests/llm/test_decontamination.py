import pickle
import re

import numpy as np
import pyarrow as pa
from hypothesis import given as for_all
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from flowsieve.llm.decontamination import drop_contaminated, find_contamination
from flowsieve.llm.words import NOT_ALPHANUMERIC, split_words
from flowsieve.llm.wu_manber import TABLE_BYTES_PER_WORD, PhraseSearch
from flowsieve.session import BROADCAST_BYTES_KEY, settings
from flowsieve.sources.tables import create_small_dataframe
from tests.llm import by_definition
from tests.llm.corpora import (
    sort_rows,
    edge_case_docs,
    get_physical_plan,
    generate_text,
    shuffles_text,
    table,
)

# Synthetic benchmark items: long, short, empty, duplicated, and with null or shared IDs.
PASSAGE = generate_text(100, 30)
ITEMS = [
    (10, PASSAGE),
    (9, PASSAGE),
    (9, PASSAGE),
    (3, "Short-item, here"),
    (3, "zzyzx"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]
WINDOW = " ".join(PASSAGE.split()[2:15])
DOCS = [
    *edge_case_docs(),
    (20, PASSAGE.encode().upper().decode().replace(" ", " -- ")),
    (21, " ".join(PASSAGE.split()[:12])),
    (22, " ".join(PASSAGE.split()[12:24])),
    (23, f"{generate_text(23, 247)} {WINDOW}"),
    (24, f"{WINDOW} {generate_text(24, 248)}"),
    (25, "A SHORT item here, a nameless item and zzyzx, but not zzyzxs or short item"),
    (26, f"{generate_text(26, 50_000)} {PASSAGE}"),
]


def benchmark(spark, items=ITEMS):
    return create_small_dataframe(spark, items, "item_id bigint, text string")


def tokenize(texts):
    return split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)


def build_ngram_search(text: str) -> PhraseSearch:
    words = tokenize([text])
    starts = np.arange(len(words) - 12)
    return PhraseSearch(words, starts, 13, starts.astype(np.int32))


def test_matches_reference_without_shuffle(spark):
    result_df = find_contamination(table(spark, DOCS), benchmark(spark))
    assert sort_rows(result_df) == sort_rows(by_definition.contamination(DOCS, ITEMS))
    assert "hashpartitioning" not in get_physical_plan(result_df)


def test_falls_back_to_join_when_benchmark_exceeds_broadcast_limit(spark):
    with settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        result_df = find_contamination(table(spark, DOCS), benchmark(spark))
    assert sort_rows(result_df) == sort_rows(by_definition.contamination(DOCS, ITEMS))
    assert "Join" in get_physical_plan(result_df)


def test_large_benchmark_uses_one_search_pass_without_shuffling_text(
    spark, tmp_path, stored_steps
):
    # One item alone is five times the broadcast limit.
    items = [*ITEMS, (50, generate_text(50, 40_000))]
    rows = [*DOCS[-7:], (27, " ".join(items[-1][1].split()[-500:]))]
    table(spark, rows).write.parquet(f"{tmp_path}/corpus")
    with settings(spark, {BROADCAST_BYTES_KEY: "400000"}):
        clean_df = drop_contaminated(
            spark.read.parquet(f"{tmp_path}/corpus"), benchmark(spark, items)
        )
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(
        doc for doc in rows if doc[0] in (21, 22, 24, 26)
    )

    ((search_df, candidates),) = (
        step for step in stored_steps if "/corpus" in str(step[0].inputFiles())
    )
    assert (
        len(
            re.findall(
                "MapInArrow|EvalPython",
                get_physical_plan(search_df) + get_physical_plan(clean_df),
            )
        )
        == 1
    )
    assert not shuffles_text(search_df) and not shuffles_text(clean_df)
    assert candidates.n_rows < 700


def test_finds_passage_at_end_of_multi_megabyte_text(spark):
    docs = [(1, f"{generate_text(1, 20_000)} " * 30 + WINDOW)]
    (row,) = find_contamination(table(spark, docs), benchmark(spark)).collect()
    assert (row.hit_words, row.item_ids) == (list(range(600_000, 600_013)), ["10", "9"])


def test_shared_ngrams_match_all_items_from_same_template(spark, at_any_size):
    items = [
        (n, f"{PASSAGE} what is {n} plus {7 * n}? Give only a number")
        for n in range(300)
    ]
    docs = [
        (1, items[5][1]),
        (2, f"{PASSAGE} " * 50),
        (3, " ".join(items[8][1].split()[-14:])),
    ]
    actual = sort_rows(find_contamination(table(spark, docs), benchmark(spark, items)))
    assert actual == sort_rows(by_definition.contamination(docs, items))
    assert [len(row[4]) for row in actual] == [300, 300, 1]


def test_drops_docs_at_least_five_percent_contaminated_and_preserves_columns(spark):
    docs_df = table(spark, DOCS)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(
        doc for doc in DOCS if doc[0] not in (20, 23, 25)
    )


def test_empty_tables(spark):
    assert find_contamination(table(spark, []), benchmark(spark)).collect() == []
    result_df = find_contamination(table(spark, DOCS[:5]), benchmark(spark, []))
    assert sort_rows(result_df) == sort_rows(by_definition.contamination(DOCS[:5], []))


@hypothesis_settings(deadline=None, database=None)
@for_all(st.data(), st.integers(1, 6))
def test_search_finds_every_occurrence(data, length):
    # The last two words have a hash collision, so only direct comparison distinguishes them.
    word_strategy = st.sampled_from(
        ["a", "b", "samestart1samefinish", "samestart2samefinish"]
    )
    phrase_strategy = st.lists(word_strategy, min_size=length, max_size=length)
    phrases = data.draw(st.lists(phrase_strategy, min_size=1, max_size=8))
    texts = data.draw(
        st.lists(
            st.lists(word_strategy, max_size=40).map(lambda words: words * 9),
            max_size=4,
        )
    )
    phrase_words = tokenize(map(" ".join, phrases))
    text_words = tokenize(map(" ".join, texts))
    search = PhraseSearch(
        phrase_words, phrase_words.bounds[:-1], length, np.arange(len(phrases))
    )
    matches = zip(*search.occurrences(text_words), strict=True)
    assert sorted(
        (start, label)
        for start, phrase_id in matches
        for label in search.labels_of(phrase_id)
    ) == [
        (text_words.bounds[text_index] + start, label)
        for text_index, text in enumerate(texts)
        for start in range(len(text))
        for label, phrase in enumerate(phrases)
        if text[start : start + length] == phrase
    ]


def test_shift_table_skips_nearly_all_of_clean_text():
    search = build_ngram_search(generate_text(1, 3_000))
    assert len(search.stops(tokenize([generate_text(2, 20_000)]))) < 50
    assert search.occurrences(tokenize([generate_text(1, 3_000)]))[0].tolist() == list(
        range(3_000 - 12)
    )


def test_search_tables_fit_within_shard_size_estimate():
    # The shift table is largest relative to the word count just above a power of two.
    n_words = 2**17 + 1
    text = generate_text(1, n_words)
    max_bytes = len(text.encode()) + TABLE_BYTES_PER_WORD * n_words + 1_000
    assert len(pickle.dumps(build_ngram_search(text))) <= max_bytes
