import pytest
from pyspark.sql import functions as F

from gablemark.llm.fingerprints import (
    signature_to_hex,
    fingerprint_documents,
    extract_lz78_phrases,
    compute_signatures,
    estimate_jaccard_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_executed_plan, values


def estimate_similarities(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = table(
        spark,
        ((pair_id, *pair) for pair_id, pair in enumerate(pairs)),
        "number int, one string, other string",
    )
    signatures_df = pairs_df.select(
        "number", compute_signatures(F.col("one"), F.col("other")).alias("both")
    )
    return [
        similarity
        for _, similarity in values(
            signatures_df.select(
                "number",
                estimate_jaccard_similarity(F.col("both")[0], F.col("both")[1]),
            )
        )
    ]


def jaccard(left: str, right: str) -> float:
    return len({*extract_lz78_phrases(left)} & {*extract_lz78_phrases(right)}) / len(
        {*extract_lz78_phrases(left), *extract_lz78_phrases(right)}
    )


def test_lz78_phrase_is_shortest_unseen_prefix():
    assert extract_lz78_phrases("aababcabcda") == ["a", "ab", "abc", "abcd"]
    assert extract_lz78_phrases("") == []


def test_similarity_is_exact_for_short_texts(spark):
    assert estimate_similarities(
        spark, [("aab", "aac"), ("abc", "xyz"), (None, ""), (None, "a")]
    ) == [1 / 3, 0, 1, 0]


def test_similarity_is_within_sampling_error_for_long_texts(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 3000, "mnopqrstuvwxyz")
    pairs = [
        (text, text[:prefix_length] + other_text[prefix_length:])
        for prefix_length in range(0, len(text), 2000)
    ]
    assert estimate_similarities(spark, pairs) == pytest.approx(
        [jaccard(*pair) for pair in pairs], abs=0.12
    )


def test_signature_covers_end_of_long_text(spark):
    prefix = "ab" * 500_000
    assert (
        estimate_similarities(spark, [(prefix, prefix + generate_text(1, 5000))])[0]
        < 0.5
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    doc_ids = [None, 1, 2, 3, 4, 5, 6, 7, 7]
    signatures_df = fingerprint_documents(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS, doc_ids))
    )
    actual = values(
        signatures_df.select("doc_id", signature_to_hex(F.col("signature")))
    )
    assert [doc_id for doc_id, _ in actual] == doc_ids
    assert [len(hex_signature) for _, hex_signature in actual] == [
        8 * len(extract_lz78_phrases(text or "")) for text in EDGE_CASE_TEXTS
    ]
    assert actual[-1] == actual[-2]


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
    assert "Exchange" not in get_executed_plan(
        fingerprint_documents(spark.range(3).selectExpr("id doc_id", "'a' text"))
    )
