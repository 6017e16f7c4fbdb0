"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All stages except the last preserve their input columns, regardless of column names. Text is
never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.llm.decontamination import drop_contaminated
from gablemark.llm.jobs import document_pieces, read_corpus_table
from gablemark.llm.language_id import filter_by_language, train_language_model
from gablemark.llm.packing import assign_pieces_to_sequences
from gablemark.llm.secret_scan import redact_secrets
from gablemark.llm.simhash import drop_near_duplicates
from gablemark.session import build_session
from gablemark.storage.scratch import materialize
from gablemark.storage.table import Warehouse

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified by a model trained on the rows with a `lang` label.

    Documents whose text is null or has no letters are always dropped. Filtering uses the model's prediction, not the
    document's own `lang`, which may be null or incorrect. Duplicate rows get the same result. If no document has a
    `lang` label, all documents containing at least one letter are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return filter_by_language(docs, model, MIN_LANGUAGE_SCORE)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Documents are linked when their SimHashes over three-word shingles have a Hamming distance of at most 2.
    Duplicate rows collapse to one, texts without words form a single cluster, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a `benchmark` item or contain a shorter item in full.

    Null and empty texts are kept. Rows with the same id, including a null id, are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and set `n_chars` to the new text length. No rows are dropped; null-text rows are unchanged."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its `token_ids` and its position in a 4096-token sequence.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields only the end token.
    Use `gablemark.llm.packing.assemble_sequences` to concatenate the pieces into padded sequences.
    """
    return assign_pieces_to_sequences(document_pieces(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output as Parquet for the next stage to read.

    If `output_dir` is set, outputs are persisted there as tables named after their stages, and an interrupted run
    resumes after the last completed stage, so use a new directory for new input. Otherwise, outputs are temporary
    and last for the lifetime of the Spark application.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        if output_dir is None:
            docs = materialize(stage(spark, docs, sf_dir))
            continue
        table = Warehouse(spark, output_dir).table(stage_name)
        if not table.exists():
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="where each stage's result is kept")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
