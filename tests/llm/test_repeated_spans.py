import hashlib
import random

import pyarrow as pa
import pytest

from flowsieve.llm import queries
from flowsieve.llm.repeated_spans import remove_repeated_spans
from flowsieve.llm.suffix_runs import RunShape, cut_runs
from flowsieve.session import settings
from tests.llm import by_definition
from tests.llm.corpora import sort_rows, given, edge_case_docs, table


def random_letters(seed: int, length: int, alphabet: str = "abcdefghijklmnop") -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def check(spark, docs, min_bytes=200, **options):
    actual = remove_repeated_spans(
        table(spark, docs), min_bytes=min_bytes, **options
    ).collect()
    rows = [(*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in actual]
    assert sort_rows(rows) == sort_rows(by_definition.repeated_spans(docs, min_bytes))
    return {row.doc_id: row.n_removed for row in actual}


def test_edge_case_rows_and_spans_near_length_threshold(spark):
    docs = edge_case_docs()
    for length in range(195, 330):
        shared_span = random_letters(length, length)
        docs.append(
            (
                1000 + length,
                f"{random_letters(-length, length % 70, 'xy')}{shared_span}",
            )
        )
        docs.append(
            (
                2000 + length,
                f"({shared_span}){random_letters(2000 + length, length % 90)}",
            )
        )
    halves = random_letters(1, 150), random_letters(2, 150)
    docs += [(30, halves[0]), (31, halves[1]), (32, "".join(halves))]
    docs += [
        (33, "=" * 200),
        (34, "-" * 201),
        (35, "é語 " * 300),
        (36, "\0" * 199),
        (37, "\0" * 60),
    ]
    docs += [(38, f"{random_letters(3, 250)} and again {random_letters(3, 250)}!")]
    # The third document repeats a span from the middle of two exact duplicates.
    duplicate_text = random_letters(4, 2000)
    docs += [
        (40, duplicate_text),
        (41, duplicate_text),
        (42, f"<{duplicate_text[900:1100]}>"),
    ]
    removed_bytes = check(spark, docs)
    assert [removed_bytes[i] for i in (1199, 1200, 32, 33, 34, 38, 42)] == [
        0,
        200,
        0,
        0,
        201,
        500,
        200,
    ]


def test_removes_span_shared_by_many_documents(spark):
    shared_span = random_letters(0, 260)
    spans_by_id = {n: shared_span if n % 3 == 0 else "" for n in range(1, 900)}
    docs = [
        (n, random_letters(n, 120) + span + random_letters(n + 999, 90))
        for n, span in spans_by_id.items()
    ]
    docs += [(1000 + n, random_letters(5000, 300)) for n in range(300)]
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        check(spark, docs)


@pytest.mark.parametrize("min_bytes", [13, 301])
def test_custom_min_bytes_on_near_duplicates(spark, min_bytes):
    rng = random.Random(min_bytes)
    docs = [(0, random_letters(0, 12 * min_bytes, "abc"))]
    for doc_id in range(1, 60):
        chars = list(rng.choice(docs)[1])
        for _ in range(rng.randint(0, 9)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randint(0, 3)] = rng.choice(
                "adefgh"
            ) * rng.randint(0, 20)
        docs.append((doc_id, "".join(chars)))
    check(spark, docs, min_bytes)


def test_periodic_text_and_spans_across_chunk_boundaries(spark):
    rng, docs = random.Random(0), []
    patterns = [
        "=",
        "ab",
        "é語 ",
        "-" * 20 + "+",
        *(random_letters(n, 1 + n % 9) for n in range(60)),
    ]
    for doc_id in range(120):
        parts = []
        for _ in range(rng.randint(1, 4)):
            length = rng.choice([199, 200, 201, 205, 450, rng.randrange(3000)])
            parts += [
                (rng.choice(patterns) * 3000)[:length],
                random_letters(rng.randrange(9), length % 290),
            ]
        docs.append((doc_id, "".join(parts)[rng.randrange(9) :]))
    for doc_id, (_, text) in enumerate(docs[:], 1000):
        docs.append((doc_id, f"<{text[rng.randrange(len(text)) :][:200]}>"))
    check(spark, docs, chunk_bytes=777)


def test_large_texts_of_repeated_character_or_short_pattern(spark):
    n_bytes = 2**22
    docs = [
        (1, "=" * n_bytes),
        (2, f"<{'abcdefg' * (n_bytes // 7)}>"),
        (3, f"({'cdefgab' * 29})"),
    ]
    batch = pa.record_batch({"row": [1], "base": [0], "text": [b"=" * 2**16]})
    assert sum(len(runs["start"]) for runs in cut_runs(RunShape(200), [batch])) < 300
    result_df = remove_repeated_spans(table(spark, docs))
    actual_df = result_df.selectExpr("doc_id", "size(spans)", "string(kept)")
    assert sort_rows(actual_df) == [(1, 1, ""), (2, 1, "<>"), (3, 1, "()")]


def test_handles_empty_input_and_rejects_invalid_min_bytes(spark):
    assert check(spark, []) == {}
    with pytest.raises(ValueError, match="at least 4"):
        remove_repeated_spans(table(spark, []), min_bytes=3)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = by_definition.repeated_spans(
        given(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in rows
    ]
    assert sort_rows(queries.repeated_spans(spark, sample_dir)) == sort_rows(expected)
