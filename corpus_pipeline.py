"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage is a function of `(spark, docs, data_dir)`. Its output is checkpointed to Parquet and read
back as the next stage's `docs`, so executor loss recomputes at most part of one stage. All stages
but the last filter rows and preserve every input column, regardless of name. To resume an
interrupted run, restart it with the same directories.
"""

import argparse
import hashlib
import logging
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from flowsieve.llm.decontamination import drop_contaminated
from flowsieve.llm.exact_dedup import drop_exact_duplicates
from flowsieve.llm.quality import drop_low_quality
from flowsieve.llm.queries import BYTE_TOKENIZER, quality_model, training_sequences
from flowsieve.llm.simhash import drop_near_duplicates
from flowsieve.llm.stages import (
    on_shrunk_heaps,
    read_with_row_key,
    run_stage,
    compute_input_fingerprint,
)
from flowsieve.llm.tokenizer import tokenizer_path
from flowsieve.session import build_session
from flowsieve.sources.scratch import new_scratch_folder
from flowsieve.sources.tables import read_parquet, read_table


@on_shrunk_heaps
def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `data_dir`.

    Rows are scored only on their full text, so duplicates get the same result. Null and empty
    texts are dropped. If there are no labelled documents, all rows are kept and a warning is
    logged. Other columns pass through unchanged, including any named `score`.
    """
    documents_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality(docs, quality_model(documents_df, labels_df))


@on_shrunk_heaps
def keep_one_exact_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null, empty and blank texts count as duplicates of each other, as do repeated rows. Null ids
    sort last. Long texts are not truncated. Other columns pass through, regardless of name.
    """
    return drop_exact_duplicates(docs)


@on_shrunk_heaps
def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Texts with no words form one cluster, and repeated rows are deduplicated. Null ids sort last.
    Long texts are not truncated. Other columns pass through, regardless of name.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


@on_shrunk_heaps
def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Rows are evaluated only on their full text, regardless of id. Null and empty texts are kept.
    Other columns pass through, regardless of name.
    """
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


@on_shrunk_heaps
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, recording document ids and boundaries.

    Every row is packed, regardless of id. A null or empty text yields only the EOS token, and a
    long text spans multiple sequences. Other columns are ignored and dropped, regardless of name.
    """
    return training_sequences(docs).selectExpr("*", "pieces.doc_id AS doc_ids")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]
# Tables in the data directory that a stage reads in addition to the previous stage's output.
_ALSO_READS = {
    "quality_classifier": ["labels"],
    "benchmark_decontamination": ["benchmark"],
}


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output.

    Each stage writes to a subdirectory of `output_dir` (default: scratch space) named after it. A
    stage that already completed on the same input files is skipped; one that was interrupted, or
    whose input changed, writes to the next numbered directory. Code changes are not detected and
    require a new `output_dir`. Empty input produces empty output at every stage.
    """
    output_dir = output_dir or new_scratch_folder(spark)
    source = f"{sf_dir}/documents.parquet"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        fingerprint = _stage_fingerprint(spark, name, source, sf_dir)
        source = run_stage(
            spark, stage_dir, fingerprint, partial(stage, spark, docs, sf_dir)
        )
        docs = read_with_row_key(spark, source)
    return read_parquet(spark, source)


def _stage_fingerprint(
    spark: SparkSession, name: str, source: str, data_dir: str
) -> str:
    """Compute a fingerprint of all of a stage's inputs."""
    table_paths = [f"{data_dir}/{table}.parquet" for table in _ALSO_READS.get(name, ())]
    tokenizer_bytes = (
        Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes() if name == "packing" else b""
    )
    return compute_input_fingerprint(
        spark, [source, *table_paths], hashlib.sha256(tokenizer_bytes).hexdigest()
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="folder that receives one table per stage")
    arguments = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowsieve").setLevel(logging.INFO)
    run(build_session(), arguments.data_dir, arguments.output_dir)
