"""Small test corpora and helpers. All texts and IDs are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.sources.tables import create_small_dataframe

Doc = tuple[int | None, str | None]

SYLLABLES = [
    "an",
    "ber",
    "co",
    "dü",
    "el",
    "fi",
    "go",
    "Ha",
    "is",
    "jo",
    "ké",
    "lu",
    "7",
    "語",
]
# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = [
    "_row",
    "_found",
    "row",
    "size",
    "score",
    "kept",
    "start",
    "ids",
    "fingerprint",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ".\n", "  "]) for word in words
    ).rstrip()


def edge_case_docs() -> list[Doc]:
    """Return documents with nulls, empty and very long texts, unusual characters, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "One"),
        (
            5,
            "It's\u00a0 wide\u3000 \u2028 space \x00 e\u0301 ΣΑΣ 🙂 <|endoftext|> \\ \x1c end  ",
        ),
        (6, generate_text(6, 60_000)),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (7, generate_text(8, 80)),
        (None, generate_text(9, 70)),
        (None, generate_text(9, 70)),
        (None, None),
        (-(2**63), generate_text(10, 300)),
        (2**63 - 1, generate_text(10, 300).replace(" ", "\t ", 5)),
    ]


def table(spark: SparkSession, docs: Iterable[Doc], n_partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame of documents, with extra columns to test name collisions."""
    df = create_small_dataframe(spark, docs, "doc_id bigint, text string").repartition(
        n_partitions
    )
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def given(data_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the selected columns of a Parquet table in `data_dir` as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Sort rows deterministically for comparison, preserving duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles_text(df: DataFrame) -> bool:
    """Return whether a column named `text` is an input to an Exchange in the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return bool(re.search(r"\) Exchange\nInput.*\btext#", plan))
