"""All documents in these tests, including the embedded credential, are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
    write_table,
)
from tests.support import stop_before_writing, read_stored_table, values

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(99, 20)


@pytest.fixture
def folder(tmp_path) -> str:
    return write_table(tmp_path, "benchmark", item_id=[1], text=[BENCHMARK_ITEM])


def test_pipeline_applies_each_stage_and_resumes_after_interruption(
    spark, tmp_path, folder, output
):
    texts = [
        generate_text(1, 50),
        "12345",
        generate_text(1, 50).upper(),
        f"{generate_text(2, 50)} {BENCHMARK_ITEM}",
        f"{generate_text(3, 50)} token=madeup123",
    ]
    columns = {
        "lang": ["xx"] * 5,
        "source": ["s"] * 5,
        "n_chars": list(map(len, texts)),
    }
    write_table(tmp_path, "documents", doc_id=list(range(5)), text=texts, **columns)
    with stop_before_writing("secrets"):
        corpus_pipeline.run(spark, folder, output)
    first_run_files = read_stored_table(spark, output, "language_id").inputFiles()
    packed_df = corpus_pipeline.run(spark, folder, output)

    doc_ids_by_stage = [
        values(read_stored_table(spark, output, name), "doc_id")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert doc_ids_by_stage == [[0, 2, 3, 4], [0, 3, 4], [0, 4], [0, 4], [0, 4]]
    redacted_text = f"{generate_text(3, 50)} token=[SECRET]"
    assert values(read_stored_table(spark, output, "secrets"))[1] == (
        4,
        redacted_text,
        "xx",
        "s",
        len(redacted_text),
    )
    assert (
        read_stored_table(spark, output, "language_id").inputFiles() == first_run_files
    )
    assert values(packed_df) == values(corpus_pipeline.run(spark, folder))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [3, 5, 6, 7, 7, 8]),
        ("near_duplicates", [None, 1, 3, 4, 5, 6, 7, 8]),
        ("decontamination", [None, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
        ("secrets", [None, 1, 2, 3, 4, 5, 6, 7, 7, 8]),
        ("packing", [None, 1, 2, 3, 4, 5, 6, 7, 7, *[8] * 25]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    doc_ids = [None, 1, 2, 3, 4, 5, 6, 7, 7, 8]
    rows = [
        (doc_id, text, "xx" if doc_id else None, None, None)
        for doc_id, text in zip(doc_ids, [*EDGE_CASE_TEXTS, "word " * 100_000])
    ]
    input_df = with_clashing_columns(table(spark, rows, COLUMNS))
    result_df = stage(spark, input_df, folder)
    assert values(result_df, "doc_id") == expected
    assert result_df.columns == input_df.columns or name == "packing"
    assert stage(spark, table(spark, [], COLUMNS), folder).collect() == []


def test_language_filter_keeps_texts_with_letters_when_no_labels_exist(spark, folder):
    input_df = table(
        spark, [(1, "text", None, None, None), (2, "12", None, None, None)], COLUMNS
    )
    assert values(
        corpus_pipeline.keep_identified_languages(spark, input_df, folder), "doc_id"
    ) == [1]
