"""The corpus operators with their production settings, as functions of `(spark, data_dir)`.

A data directory contains the Parquet tables `documents` (doc_id, text, lang), `benchmark` (item_id,
text), `labels` (doc_id, quality), `conversations` (conv_id, turn, role, text) and `embeddings`
(vec_id, embedding, label). The queries return digests instead of large outputs, so that two runs
are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm.chat import format_chats, decode_chats
from flowsieve.llm.chat_digests import digest_chats
from flowsieve.llm.collocations import mine_collocations
from flowsieve.llm.decontamination import find_contamination
from flowsieve.llm.embedding_dedup import find_similar_embeddings
from flowsieve.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from flowsieve.llm.execution import materialize
from flowsieve.llm.licenses import scan_licenses
from flowsieve.llm.packing import ID_BYTES, pack_documents
from flowsieve.llm.quality import QualityModel, score_quality, train_quality_model
from flowsieve.llm.repeated_spans import remove_repeated_spans
from flowsieve.llm.simhash import find_near_duplicates
from flowsieve.llm.token_counts import apply_edits, count_tokens
from flowsieve.llm.token_files import read_token_files, write_token_files
from flowsieve.llm.tokenizer import Vocabulary, tokenizer_path
from flowsieve.sources.scratch import new_scratch_folder
from flowsieve.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize each document's result."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their 3-word shingles, at Hamming distance up to 3."""
    clustered = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clustered.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    digest = F.sha2(remove_whitespace(F.col("text")), 256)
    docs = read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, carry=["text_sha256"])


def token_counts_under_edits(
    docs: DataFrame, edits: Column, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens, materialize the result, apply `edits`, and return counts before and after."""
    vocabulary = byte_vocabulary(docs.sparkSession, tokenizer_dir)
    counted = materialize(count_tokens(docs, vocabulary)).rows
    return apply_edits(counted, edits, vocabulary).select(
        "doc_id",
        F.col("n_tokens_before").alias("n_tokens"),
        "n_edits",
        F.col("n_tokens").alias("n_tokens_edited"),
        "n_chars_encoded",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was `held_out` from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, quality_model(docs, labels)).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a model on three quarters of the labels, holding out the rest for evaluation."""
    return train_quality_model(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def chat_round_trip(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format the conversations, decode their token ids, and hash the turns and masked text."""
    vocabulary = byte_vocabulary(conversations.sparkSession, tokenizer_dir)
    return digest_chats(
        decode_chats(format_chats(conversations, vocabulary), vocabulary)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    return piece_digests(training_sequences(docs, tokenizer_dir))


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents into sequences of 2,048 byte-level tokens."""
    return pack_documents(
        docs, byte_vocabulary(docs.sparkSession, tokenizer_dir), end_id=END_ID
    )


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Return the boundaries of each piece in `sequences`, with a checksum of its token ids."""
    ids = F.substring("ids", F.col("offset") * ID_BYTES + 1, F.col("length") * ID_BYTES)
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token files, read them back, and return an index with checksums."""
    target_dir = output_dir or new_scratch_folder(spark)
    vocabulary = Vocabulary.load(spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    write_token_files(
        read_table(spark, data_dir, "documents"), vocabulary, target_dir, end_id=END_ID
    )
    return read_token_files(spark, target_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document and the most restrictive terms among them."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with the same label and cosine similarity >= 0.98, and assign components."""
    return find_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 phrases of 2 to 5 words that occur at least 100 times."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def byte_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the byte-level vocabulary, which encodes any text losslessly."""
    return Vocabulary.load(spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
