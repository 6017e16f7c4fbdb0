"""All sentences in these tests, including the toxic ones, are synthetic."""

import random

import numpy as np
import pytest
from gablemark.llm.counterfactuals import generate_counterfactual_pairs
from gablemark.llm.logistic import SparseRows, fit_paired_logistic
from gablemark.llm.toxicity import TrainingConfig, score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    write_table,
)
from tests.support import values


def make_labels_df(spark, labels):
    return table(spark, enumerate(labels), "doc_id long, toxic int")


def make_biased_examples(spark):
    """Build documents and labels where one identity term appears in most toxic texts and rarely elsewhere.

    Some toxic texts use a unique word instead of a common insult.
    """
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "gay"
            if rng.random() < (0.8 if is_toxic else 0.01)
            else rng.choice(["straight", "young"])
        )
        word = (
            rng.choice(["idiot", "moron", "scum"])
            if is_toxic and rng.random() < 0.75
            else generate_text(doc_id + 999, 1)
        )
        texts.append(
            f"{generate_text(doc_id, 6)}. That {identity_term} {word} came by."
        )
        labels.append(int(is_toxic))
    return documents(spark, texts), make_labels_df(spark, labels)


def test_counterfactuals_change_only_identity_terms(spark):
    documents_df = documents(
        spark, ["No mention. Two Women met women! A womenswear shop", None]
    )
    assert values(generate_counterfactual_pairs(documents_df, [("men", "women")])) == [
        ("Two Women met women", "Two men met men")
    ]
    assert generate_counterfactual_pairs(documents_df, []).isEmpty()


def test_logistic_fit_converges_to_known_optimum():
    constant_feature = SparseRows((4, 1), np.arange(4), np.zeros(4, int), np.ones(4))
    weights = fit_paired_logistic(
        constant_feature,
        np.array([1.0, 1, 1, 0]),
        np.array([1e-9]),
        constant_feature.minus(constant_feature),
        1,
    )
    assert weights == pytest.approx([np.log(3)], abs=1e-2)


def test_edge_case_rows_are_scored_independently_without_truncation(spark):
    documents_df, labels_df = make_biased_examples(spark)
    labels_df = labels_df.union(labels_df).union(
        table(spark, [(None, 1), (1, None), (9999, 1)], "doc_id long, toxic int")
    )
    model = train_toxicity_model(
        with_clashing_columns(documents_df),
        with_clashing_columns(labels_df),
        TrainingConfig(max_rows=300),
    )
    eval_texts = [*EDGE_CASE_TEXTS, "word " * 300_000 + "idiot " * 3000]
    scores = [
        score
        for _, score in values(
            score_toxicity(with_clashing_columns(documents(spark, eval_texts)), model)
        )
    ]
    assert scores == pytest.approx(
        [model.predict([(text or "").encode()])[0] for text in eval_texts]
    )
    assert all(0 <= score <= 1 for score in scores) and scores[-1] > 0.9
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(("flags", "expected"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_predicts_only_observed_class_or_zero_without_labels(spark, flags, expected):
    model = train_toxicity_model(
        documents(spark, ["a", None]), make_labels_df(spark, flags)
    )
    assert model.predict([b"anything"]) == pytest.approx([expected], abs=0.05)
