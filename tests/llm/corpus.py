"""Test data helpers for the text operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "?!",
    "Één ß İ K",
    "😀 naïve 日本語 text\0end",
    "a " * 30,
    "a " * 30,
]

# Column names the operators use internally, for testing name collisions.
CLASHING_NAMES = """fingerprint component_id node mask path row rank length start end offset score spans names set found
    document listed first key words winnowed hash position state tie page payload original piece _salt a.b""".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, num_partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(num_partitions)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    return table(
        spark, zip(ids or range(len(texts)), texts), "doc_id long, text string"
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CLASHING_NAMES if name not in df.columns}
    )


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def write_table(folder: Path, name: str, **columns: Sequence) -> str:
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)
