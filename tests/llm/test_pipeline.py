import shutil
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.java_gateway import GatewayClient
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from flowsieve.llm import stages
from flowsieve.llm.execution import with_row_key
from flowsieve.llm.stages import read_with_row_key, run_stage
from tests.llm import by_definition
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    sort_rows,
    given,
    edge_case_docs,
    table,
)
from tests.llm.test_packing import unpack_sequences


def run_pipeline(spark, sample_dir, data_dir, docs) -> list[list]:
    """Run the pipeline on `docs` with the sample labels and benchmark, returning each stage's output."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
    }
    extra_columns = {name: np.zeros(len(docs), int) for name in CONFLICTING_COLUMNS}
    pq.write_table(pa.table(columns | extra_columns), data_dir / "documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    packed_df = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_outputs = [
        pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == [*columns, *extra_columns] for output in stage_outputs
    )
    stage_rows = [
        list(zip(output["doc_id"].to_pylist(), output["text"].to_pylist()))
        for output in stage_outputs
    ]
    return [*stage_rows, sorted(packed_df.collect())]


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, byte_ids
):
    sample = given(sample_dir, "documents", "doc_id", "text")
    edge_cases = [
        (None if doc_id is None else -1, text) for doc_id, text in edge_case_docs()
    ]
    near_duplicates = [
        (10**6 + doc_id, f"{text} more") for doc_id, text in sample if len(text) > 9_000
    ]
    docs = sample * 2 + edge_cases + near_duplicates
    high_quality, exact_deduped, near_deduped, clean, packed = run_pipeline(
        spark, sample_dir, tmp_path, docs
    )

    labels = given(sample_dir, "labels", "doc_id", "quality")
    high_quality_by_id = dict(high_quality)
    assert (
        np.mean(
            [doc_id in high_quality_by_id for doc_id, label in labels if label == 1]
        )
        > 0.97
    )
    assert (
        np.mean(
            [doc_id in high_quality_by_id for doc_id, label in labels if label == 0]
        )
        < 0.25
    )

    def filter_docs(docs, reference_rows, keep_when=True):
        return sort_rows(
            doc
            for doc, row in zip(docs, reference_rows, strict=True)
            if row[-1] == keep_when
        )

    items = given(sample_dir, "benchmark", "item_id", "text")
    assert sort_rows(exact_deduped) == filter_docs(
        high_quality, by_definition.exact_duplicates(high_quality)
    )
    assert sort_rows(near_deduped) == filter_docs(
        exact_deduped, by_definition.near_duplicates(exact_deduped)
    )
    assert sort_rows(clean) == filter_docs(
        near_deduped, by_definition.contamination(near_deduped, items), keep_when=False
    )
    assert len(high_quality) > len(exact_deduped) > len(near_deduped) > len(clean)
    assert sort_rows(unpack_sequences(packed, 2048)) == sort_rows(
        (doc_id, [*byte_ids(text), 1]) for doc_id, text in clean
    )


@pytest.mark.parametrize(
    ("docs", "n_sequences"), [([], 0), ([(None, None), (1, ""), (1, "")], 1)]
)
def test_empty_tables_and_texts(spark, sample_dir, tmp_path, docs, n_sequences):
    assert len(run_pipeline(spark, sample_dir, tmp_path, docs)[-1]) == n_sequences


def test_resumes_after_failure_and_reruns_stages_affected_by_changed_input(
    spark, tmp_path, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed_stages = []
    failing_stages = set()

    def fake_stage(name, spark, docs, data_dir):
        executed_stages.append(name)
        failure_expr = (
            "raise_error('made-up stop') IS NULL" if name in failing_stages else "true"
        )
        return docs.filter(f"doc_id != {stage_names.index(name)} AND {failure_expr}")

    def write_input(table_name, n_rows):
        pq.write_table(
            pa.table({"doc_id": range(n_rows)}), tmp_path / f"{table_name}.parquet"
        )

    def run():
        executed_stages.clear()
        return (
            sort_rows(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")),
            executed_stages,
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(fake_stage, name)) for name in stage_names],
    )
    for table_name in ("documents", "labels", "benchmark"):
        write_input(table_name, 6)
    failing_stages.add(stage_names[3])
    with pytest.raises(SparkRuntimeException, match="made-up stop"):
        run()
    failing_stages.clear()
    assert run() == ([(5,)], stage_names[3:])
    assert run() == ([(5,)], [])
    write_input("benchmark", 7)
    assert run() == ([(5,)], stage_names[3:])
    write_input("documents", 7)
    assert run() == ([(5,), (6,)], stage_names)


def test_stage_output_has_unique_row_keys_without_materialization(
    spark, tmp_path, stored_steps
):
    stage_dir = run_stage(
        spark, f"{tmp_path}/stage", "stamp", partial(table, spark, edge_case_docs())
    )
    keyed_df, row_key = with_row_key(read_with_row_key(spark, stage_dir))
    assert (
        keyed_df.select(row_key).distinct().count() == len(edge_case_docs())
        and not stored_steps
    )


def test_triggers_executor_gc_before_stage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(stages, "is_local", lambda spark: False)
    jvm_object = spark._jvm.java.lang.Object()
    weak_ref = spark._jvm.java.lang.ref.WeakReference(jvm_object)
    # `detach` only queues the release for another thread, which may run after garbage collection.
    GatewayClient.garbage_collect_object(
        jvm_object._gateway_client, jvm_object._target_id
    )
    assert stages.on_shrunk_heaps(lambda *args: weak_ref.get())(spark, None, "") is None
