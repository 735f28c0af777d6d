import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowsieve.llm.reduced_words import ReducedWords, one_edit_apart
from flowsieve.llm.spelling import group_spelling_variants, letter_runs
from tests.llm import by_definition
from tests.llm.corpora import sort_rows, edge_case_docs, table

WORDS = st.lists(st.text("abiéÉ語", min_size=1, max_size=5), min_size=1, max_size=30)


def check(spark, docs, **options):
    docs_df = table(spark, docs).withColumns(
        {name: F.lit(0) for name in ("word", "n", "root", "id")}
    )
    actual = sort_rows(group_spelling_variants(docs_df, **options))
    words = (word for _, text in docs for word in by_definition.extract_words(text))
    assert actual == sort_rows(by_definition.find_spelling_variants(words))
    return {row[0]: row[1:] for row in actual}


def repeated(word_counts: dict[str, int]) -> list[tuple[int, str]]:
    return [
        (100 + index, f"{word} " * count)
        for index, (word, count) in enumerate(word_counts.items())
    ]


@settings(deadline=None, database=None)
@for_all(st.lists(st.none() | st.text("aZ \0-À×ÿĀ¿語", max_size=12), max_size=5))
def test_word_extraction_matches_reference(texts):
    words = (
        letter_runs(pa.array(texts, pa.string()))
        .data.tobytes()
        .decode()
        .split(" ")[:-1]
    )
    assert words == [
        word for text in texts for word in by_definition.extract_words(text)
    ]


@settings(deadline=None, database=None)
@for_all(WORDS)
def test_edit_distance_check_matches_reference(words):
    pairs = list(product(words, repeat=2))
    actual = one_edit_apart(*map(pa.array, zip(*pairs, strict=True)))
    assert actual.tolist() == [by_definition.one_edit_apart(*pair) for pair in pairs]


@settings(deadline=None, database=None)
@for_all(WORDS, st.integers(1, 9))
def test_neighbourhood_keys_cover_all_words_at_edit_distance_one(words, n_symbols):
    reduced_words = ReducedWords(pa.array(words), n_symbols)
    lookup_entries = {
        entry
        for edits in reduced_words.neighbourhood()
        for entry in zip(*edits, strict=True)
    }
    index_entries = list(zip(*reduced_words.keys(), strict=True))
    for a, b in product(range(len(words)), repeat=2):
        if by_definition.one_edit_apart(words[a], words[b]):
            assert any(
                (a, key) in lookup_entries
                for word_index, key in index_entries
                if word_index == b
            )


def test_tie_breaking_thresholds_and_edge_case_rows(spark, at_any_size):
    # The misspellings are synthetic test data.
    word_counts = {
        "colour": 3,
        "color": 6,
        "colours": 6,
        "écolour": 6,
        "Colouz": 5,
        "colourr": 2,
    }
    word_counts |= {
        "élève": 3,
        "Élève": 5,
        "four": 50,
        "fours": 3,
        "swapped": 3,
        "sawpped": 30,
    }
    variants = check(
        spark,
        [doc for doc in edge_case_docs() if doc[0] != 6] * 2 + repeated(word_counts),
    )
    assert variants["colour"] == ("color", "color", 3, 4, 6)
    assert variants["élève"] == (None, "élève", 3, 1, None)
    assert variants["fours"][3] == variants["swapped"][3] == 0


def test_long_variant_chain_resolves_to_single_root(spark):
    variants = check(
        spark, repeated({"chain" + "s" * step: 3 * 2**step for step in range(12)})
    )
    assert {row[1] for row in variants.values()} == {"chain" + "s" * 11}


def test_words_with_same_reduced_form_are_verified_in_chunks(spark):
    rng = random.Random(0)
    words = ("prefix" + "".join(suffix) for suffix in product("aiqyá", repeat=4))
    check(spark, repeated({word: rng.randint(3, 12) for word in words}), class_size=50)


def test_handles_megabyte_sized_words(spark):
    word = "".join(random.Random(0).choices("abcdé", k=2**20))
    variants = check(
        spark, repeated({word: 6, word[:777] + word[778:]: 3, "a" * 2**20: 3})
    )
    assert sorted(row[2:] for row in variants.values()) == [
        (3, 0, None),
        (3, 1, 6),
        (6, 1, None),
    ]


def test_handles_empty_input_and_rejects_min_ratio_that_allows_cycles(spark):
    assert check(spark, []) == {}
    with pytest.raises(ValueError, match="more frequent"):
        group_spelling_variants(table(spark, []), min_ratio=1)
