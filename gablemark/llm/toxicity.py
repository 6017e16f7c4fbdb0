"""A toxicity classifier regularized against identity-term bias.

Abusive text often names its target, so a naive classifier learns that the identity term itself is toxic. This module
uses counterfactual logit pairing: it swaps identity terms in labelled sentences and penalizes the change in the logit
(Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019).

The model is a logistic regression on text length and term frequencies over a small vocabulary. A term is a word or a
word prefix, and Spark selects the terms most associated with the label. Scoring requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.llm.batches import chunk_texts, map_texts
from gablemark.llm.counterfactuals import IDENTITY_TERMS, generate_counterfactual_pairs
from gablemark.llm.logistic import SparseRows, fit_paired_logistic, sigmoid
from gablemark.llm.selection import sample_by_id
from gablemark.llm.words import SpanHasher, Words
from gablemark.storage.scratch import materialize

_STEM_BYTES = (5, 7)
_SHINGLE_WORDS = 5

# Term hashes are truncated to this many bits, so a term and its text's index within the chunk pack into one long.
_TERM_BITS = 44

# Critical value of the G-test for association between a term and the label, at p = 0.001.
_MIN_G_STATISTIC = 10.83

# Two fixed features precede the term features: the intercept, and the text length relative to this word count.
_TYPICAL_WORD_COUNT = 100
_FIXED_RIDGE = (0.001, 0.1)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Fitting runs in a single process, on at most `max_rows` texts and `max_rows` counterfactual pairs. The vocabulary
    has at most `vocabulary_size` terms plus the identity terms. `pairing` weights each pair's squared logit difference.
    """

    max_rows: int = 50_000
    vocabulary_size: int = 1000
    ridge: float = 1.0
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    vocabulary: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        return map_texts(text, lambda texts: pa.array(self.predict(texts)), "double")

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        return sigmoid(_features(texts, self.vocabulary).times(self.weights))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for the full `text`. Null and empty texts are also scored.

    Returns one row per input row, including duplicates and null ids. Other columns are ignored, and empty input
    produces empty output.
    """
    return documents.select("doc_id", model.score(F.col("text")).alias("score"))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the `documents` (`doc_id`, `text`) that are labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Other labels and null ids are ignored. Larger inputs are sampled down to `config.max_rows` documents by id hash.
    Exact duplicates and most near-duplicates count once per label. Without toxic examples, every text scores near 0.
    """
    examples = materialize(_build_training_examples(documents, labels, config.max_rows))
    g_statistics = _select_informative_terms(examples, config.vocabulary_size)
    # Include every identity term. Otherwise pairing could only shrink a term's weight, not share it across its group.
    for term in _hash_terms(
        Words([term.encode() for group in config.identity_terms for term in group])
    )[1].tolist():
        g_statistics.setdefault(term, _MIN_G_STATISTIC)
    vocabulary = np.array(sorted(g_statistics), np.int64)
    num_features = len(_FIXED_RIDGE) + len(vocabulary)

    def featurize(name: str) -> Column:
        build_features = partial(_build_feature_lists, vocabulary=vocabulary)
        return map_texts(
            F.col(name), build_features, "array<struct<column: int, value: float>>"
        ).alias(name)

    train_table = examples.select("key", "toxic", featurize("text")).toArrow()
    train_table = train_table.sort_by([("key", "ascending"), ("toxic", "ascending")])
    if not pc.sum(train_table["toxic"]).as_py():
        return ToxicityModel(vocabulary[:0], np.array([-20.0, 0.0]))
    pairs = generate_counterfactual_pairs(examples, config.identity_terms)
    pairs = pairs.select(
        F.xxhash64("original", "swapped").alias("key"),
        featurize("original"),
        featurize("swapped"),
    )
    pairs = pairs.orderBy("key").limit(config.max_rows).toArrow()
    pair_diffs = _to_sparse_matrix(pairs["original"], num_features).minus(
        _to_sparse_matrix(pairs["swapped"], num_features)
    )

    # Terms with a lower G statistic are more likely to have been selected by chance, so regularize them more strongly.
    penalty_factors = (
        np.array(
            [_MIN_G_STATISTIC / g_statistics[term] for term in vocabulary.tolist()]
        )
        ** 2
    )
    ridge = np.concatenate([_FIXED_RIDGE, config.ridge * penalty_factors])
    targets = train_table["toxic"].to_numpy().astype(float)
    weights = fit_paired_logistic(
        _to_sparse_matrix(train_table["text"], num_features),
        targets,
        ridge,
        pair_diffs,
        config.pairing,
    )
    return ToxicityModel(vocabulary, weights)


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sampled_labels = sample_by_id(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi"), max_rows
    )
    texts = documents.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    keyed_examples = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "key", map_texts(F.col("text"), _compute_minhash_keys, "long")
    )
    return keyed_examples.groupBy("key", "toxic").agg(F.min("text").alias("text"))


def _compute_minhash_keys(texts: Sequence[bytes]) -> pa.Array:
    """Compute a MinHash deduplication key that most near-duplicates of a text share.

    Without deduplication, thousands of near-duplicates would make every word of the text appear significant.
    """
    words = Words(texts)
    hasher, keys = SpanHasher(words.hashes()), []
    for word_offset, word_count in zip(words.first_of_text, words.count_of_text):
        size = min(word_count, _SHINGLE_WORDS)
        starts = word_offset + np.arange(word_count - size + 1)
        keys.append(hasher(starts, starts + size).view(np.int64).min())
    return pa.array(keys, pa.int64())


def _select_informative_terms(examples: DataFrame, size: int) -> dict[int, float]:
    """Return up to `size` terms most associated with the label, mapped to their G statistics."""
    class_totals = dict(examples.groupBy("toxic").count().collect())
    if len(class_totals) < 2:
        return {}
    doc_freqs = examples.select("text", "toxic").mapInArrow(
        _count_texts_per_term, "term long, toxic int, texts long"
    )
    with_term = [
        F.sum(F.when(F.col("toxic") == label, F.col("texts")).otherwise(0))
        for label in class_totals
    ]
    without_term = [
        total - count for total, count in zip(class_totals.values(), with_term)
    ]
    g_statistic = F.lit(0.0)
    for counts in (with_term, without_term):
        for observed, total in zip(counts, class_totals.values()):
            expected = sum(counts) * (total / sum(class_totals.values()))
            g_statistic += F.when(
                observed > 0, 2 * observed * F.log(observed / expected)
            ).otherwise(0)
    terms = (
        doc_freqs.groupBy("term")
        .agg(g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_G_STATISTIC)
    )
    return dict(terms.orderBy(F.desc("evidence"), "term").limit(size).collect())


def _count_texts_per_term(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["toxic"].unique():
            term_chunks = []
            for texts in chunk_texts(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                text_indices, terms = _hash_terms(Words(texts))
                packed_pairs = np.sort(text_indices << _TERM_BITS | terms)
                term_chunks.append(
                    packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
                    % (1 << _TERM_BITS)
                )
            terms, counts = np.unique(np.concatenate(term_chunks), return_counts=True)
            yield pa.record_batch(
                {"term": terms, "toxic": pa.repeat(label, len(terms)), "texts": counts}
            )


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash of every word and word prefix."""
    text_indices = [words.text_of_word]
    hashes = [words.hashes()]
    for size in _STEM_BYTES:
        word_indices, stem_hashes = words.stems(size)
        text_indices.append(words.text_of_word[word_indices])
        hashes.append(stem_hashes)
    return np.concatenate(text_indices), (
        np.concatenate(hashes) >> (64 - _TERM_BITS)
    ).view(np.int64)


def _features(texts: Sequence[bytes], vocabulary: np.ndarray) -> SparseRows:
    words = Words(texts)
    num_fixed = len(_FIXED_RIDGE)
    row_indices = np.arange(len(texts))
    num_features = num_fixed + len(vocabulary)
    text_indices, terms = _hash_terms(words)
    term_ids = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    flat_indices, counts = np.unique(
        text_indices[term_ids >= 0] * num_features
        + num_fixed
        + term_ids[term_ids >= 0],
        return_counts=True,
    )
    flat_indices = np.concatenate(
        [row_indices * num_features, row_indices * num_features + 1, flat_indices]
    )
    values = np.concatenate(
        [
            np.ones(len(texts)),
            np.log1p(words.count_of_text / _TYPICAL_WORD_COUNT),
            np.log1p(counts),
        ]
    )
    order = flat_indices.argsort()
    return SparseRows(
        (len(texts), num_features),
        *np.divmod(flat_indices[order], num_features),
        values[order],
    )


def _build_feature_lists(texts: Sequence[bytes], vocabulary: np.ndarray) -> pa.Array:
    matrix = _features(texts, vocabulary)
    entries = pa.record_batch(
        {
            "column": matrix.columns.astype(np.int32),
            "value": matrix.values.astype(np.float32),
        }
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(matrix.rows, np.arange(len(texts) + 1)),
        entries.to_struct_array(),
    )


def _to_sparse_matrix(feature_lists: pa.ChunkedArray, num_features: int) -> SparseRows:
    entries = pc.list_flatten(feature_lists)
    rows = pc.list_parent_indices(feature_lists).to_numpy()
    columns, values = (
        pc.struct_field(entries, name).to_numpy() for name in ("column", "value")
    )
    return SparseRows((len(feature_lists), num_features), rows, columns, values)
