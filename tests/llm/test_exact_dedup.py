import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowsieve.llm import exact_dedup, queries
from flowsieve.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from flowsieve.llm.execution import materialize
from flowsieve.session import BROADCAST_BYTES_KEY, settings
from tests.llm import by_definition
from tests.llm.corpora import (
    sort_rows,
    edge_case_docs,
    get_physical_plan,
    generate_text,
    shuffles_text,
    table,
)

DOCS = [
    *edge_case_docs(),
    (20, "a b\tc"),
    (21, "a  b  c"),
    (22, "ab\n\n\n\nc"),
    (None, "a\vb\fc  "),
    (23, "a\u00a0bc"),
    (24, "Abc"),
    (25, generate_text(6, 60_000)[:-1] + "#"),
    *((100 + n, "the same text" + " " * (n % 7)) for n in range(150)),
]


def test_matches_reference(spark, at_any_size):
    result_df = find_exact_duplicates(table(spark, DOCS))
    assert sort_rows(result_df) == sort_rows(by_definition.exact_duplicates(DOCS))


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = table(spark, DOCS).withColumn(
        "doc_id", F.col("doc_id").cast("decimal(20, 0)")
    )
    deduped_df = drop_exact_duplicates(docs_df)
    docs_with_expected = zip(DOCS, by_definition.exact_duplicates(DOCS), strict=True)
    assert deduped_df.dtypes == docs_df.dtypes
    result_df = deduped_df.select(F.col("doc_id").cast("bigint"), "text")
    assert sort_rows(result_df) == sort_rows(
        doc for doc, row in docs_with_expected if row[3]
    )


def test_fully_hashes_only_candidates_and_uses_no_python_udfs(spark, monkeypatch):
    steps = []

    def materialize_spy(df, **metrics):
        steps.append((df, materialize(df, **metrics)))
        return steps[-1][1]

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    texts = [
        "lonely",
        "abcd",
        "wxyz",
        "startA",
        "startB",
        "twin!",
        "t w i n !",
        "the longest",
    ]
    docs_df = table(spark, enumerate(texts))
    result_df = find_exact_duplicates(docs_df, prefix_chars=4, carry=["size", "kept"])
    assert result_df.columns == ["doc_id", "keep_id", "group_size", "kept", "size"]
    assert sort_rows(result_df.filter("NOT kept")) == [(5, 6, 2, False, "extra")]
    (hashed,) = (materialized for df, materialized in steps if "digest" in df.columns)
    assert sort_rows(hashed.rows.select("doc_id")) == [(3,), (4,), (5,), (6,)]
    plans = (
        get_physical_plan(result_df)
        + get_physical_plan(steps[0][0])
        + get_physical_plan(steps[-1][0])
    )
    assert "Python" not in plans and "Arrow" not in plans


def count_scanned_files(df) -> int:
    """Return the number of files selected by the document scan in the physical plan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        scan = (
            df.select("*")._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
    return scan.selectedPartitions().totalNumberOfFiles()


def test_candidates_over_broadcast_limit_are_read_in_batches(
    spark, tmp_path, stored_steps
):
    docs = [(n, f"text {n if n % 10 else n % 3000}") for n in range(6000)]
    arrow_table = pa.table(
        {"doc_id": [n for n, _ in docs], "text": [text for _, text in docs]}
    )
    for start in range(0, 6000, 250):
        pq.write_to_dataset(
            arrow_table.slice(start, 250), tmp_path / "documents.parquet"
        )
    with settings(spark, {BROADCAST_BYTES_KEY: "2000"}):
        result_df = queries.exact_duplicates(spark, str(tmp_path))
    assert sort_rows(result_df.drop("text_sha256")) == sort_rows(
        by_definition.exact_duplicates(docs)
    )

    plans = [*stored_steps, (result_df, None)]
    _, *batches = (
        (df, step) for df, step in plans if "documents" in "".join(df.inputFiles())
    )
    assert len(batches) > 1 and sum(count_scanned_files(df) for df, _ in batches) == 24
    assert 600 <= sum(step.n_rows for _, step in batches) < 640
    assert not any(shuffles_text(df) for df, _ in plans)
    # A deduplicated row may report any of its source files, so it cannot be looked up by file.
    parquet_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert not exact_dedup._is_file_scan(parquet_df.distinct())


def test_distinguishes_multi_megabyte_texts_by_last_character(spark):
    text = generate_text(1, 20_000) * 30
    docs = [(1, f"{text}a"), (2, f"{text}b"), (3, f" {text} b")]
    result_df = find_exact_duplicates(table(spark, docs))
    assert sort_rows(result_df) == [(1, 1, 1, True), (2, 3, 2, False), (3, 3, 2, True)]


def test_empty_table(spark):
    assert find_exact_duplicates(table(spark, [])).collect() == []
