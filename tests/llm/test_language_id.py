import math
import re
from collections import Counter

import pytest
from gablemark.llm.language_id import (
    NgramHasher,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    table,
    with_clashing_columns,
    write_table,
)
from tests.support import get_executed_plan, values


def make_labelled_df(spark, rows):
    return with_clashing_columns(table(spark, rows, "lang string, text string"))


def grams(text: str) -> Counter:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[start : start + size]
        for word in words
        for size in (1, 2, 3)
        for start in range(len(word) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_scores_match_reference_naive_bayes(spark):
    texts = {"aa": "abc cab, bé", "bb": "abc bca ab 12 bb"}
    hasher = NgramHasher(bucket_bits=20)
    counts_by_lang = {lang: grams(text) for lang, text in texts.items()}
    model = train_language_model(
        make_labelled_df(spark, texts.items()), hasher, smoothing=0.5
    )
    likelihoods = {
        lang: math.prod(
            ((counts[ngram] + 0.5) / (counts.total() + 0.5 * hasher.buckets)) ** (n / 3)
            for ngram, n in grams("AB").items()
        )
        for lang, counts in counts_by_lang.items()
    }
    assert model.predict([b"AB"]).to_pylist() == [
        {
            "lang_pred": "bb",
            "score": pytest.approx(
                likelihoods["bb"] / sum(likelihoods.values()), rel=1e-4
            ),
        }
    ]


def test_handles_edge_case_texts_and_empty_input(spark):
    rows = [
        ("low", generate_text(1, 500, "abcdef")),
        ("high", generate_text(2, 500, "uvwxyz")),
        (None, "abc"),
        ("low", None),
    ]
    model = train_language_model(make_labelled_df(spark, rows))
    texts = [
        None,
        "",
        "12 ?! 😀",
        "日本語",
        "FACE",
        "FACE",
        "abc " * 100_000 + "xyz " * 200_000,
    ]
    predictions = values(
        identify_languages(
            with_clashing_columns(documents(spark, texts, [None, 1, 2, 3, 4, 4, 5])),
            model,
        )
    )
    assert [(lang, round(score)) for _, lang, score in predictions] == [
        *[("und", 0)] * 3,
        ("low", 0),
        ("low", 1),
        ("low", 1),
        ("high", 1),
    ]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_filter_keeps_only_requested_languages(spark):
    model = train_language_model(
        make_labelled_df(
            spark,
            [
                ("low", generate_text(1, 500, "abcdef")),
                ("high", generate_text(2, 500, "uvwxyz")),
            ],
        )
    )
    input_df = with_clashing_columns(
        documents(
            spark, [None, "12", "日本語", "face", "face", "xyz"], [0, 1, 2, 3, 3, None]
        )
    )
    assert values(filter_by_language(input_df, model, 0.5), "doc_id") == [None, 3, 3]
    assert values(
        filter_by_language(input_df, model, 0, ["high", "und"]), "doc_id"
    ) == [None]
    assert filter_by_language(input_df, model, 0.5, []).isEmpty()
    filtered_df = filter_by_language(input_df, model, 0.5)
    assert (
        filtered_df.columns == input_df.columns
        and get_executed_plan(filtered_df).count("apply(") == 1
    )


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_model = train_language_model(
        make_labelled_df(spark, [("zz", "same"), ("aa", "same")])
    )
    assert tied_model.predict([b"same"]).to_pylist() == [
        {"lang_pred": "aa", "score": 0.5}
    ]
    untrained_model = train_language_model(make_labelled_df(spark, []))
    assert values(identify_languages(documents(spark, ["text"]), untrained_model)) == [
        (0, "und", 0)
    ]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="More than 2 languages"):
        train_language_model(
            make_labelled_df(spark, [(lang, "x") for lang in "abc"]),
            NgramHasher(bucket_bits=23),
        )
