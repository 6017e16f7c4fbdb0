"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates n-gram counts within each task, so only the counts are shuffled. The model is a size-limited
matrix of log probabilities. It is broadcast, and each chunk of texts is scored with a sparse matrix product.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gablemark.functions.binding import let
from gablemark.llm.batches import chunk_texts, map_texts

UNDETERMINED = "und"

# Maximum model size in cells (buckets * languages), equivalent to a 64 MB broadcast.
MAX_CELLS = 1 << 24

_BLOCK_CHARACTERS = 1 << 16
_SPACE = ord(" ")
_COUNTS_SCHEMA = pa.schema(
    {"language": pa.int32(), "bucket": pa.int32(), "grams": pa.int64()}
)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the character n-grams of lowercased, space-padded words, for n from 1 to `max_order`."""

    max_order: int = 3
    bucket_bits: int = 16

    @property
    def buckets(self) -> int:
        return 1 << self.bucket_bits

    def blocks(self, texts: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text index and hash bucket of every n-gram, one block of characters at a time."""
        padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.uint32), [len(text) for text in padded]
        )
        chars = np.frombuffer(
            "".join([*padded, " " * self.max_order]).encode("utf-32-le"), "<u4"
        )
        for start in range(0, len(text_ids), _BLOCK_CHARACTERS):
            block_ids = text_ids[start : start + _BLOCK_CHARACTERS]
            for is_valid, buckets in self._grams(
                chars[start : start + len(block_ids) + self.max_order], len(block_ids)
            ):
                yield block_ids[is_valid], buckets[is_valid]

    def _grams(
        self, chars: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        is_letter = np.strings.isalpha(chars.view("<U1"))
        chars = np.where(is_letter, chars, _SPACE)
        hashes = np.ones(count, np.uint32)
        has_letter = np.zeros(count, bool)
        within_word = np.ones(count, bool)
        for offset in range(self.max_order):
            hashes = (
                hashes ^ (hashes >> 15) ^ chars[offset : offset + count]
            ) * np.uint32(0x9E3779B1)
            has_letter |= is_letter[offset : offset + count]
            if offset >= 2:
                within_word &= is_letter[offset - 1 : offset - 1 + count]
            yield has_letter & within_word, hashes >> (32 - self.bucket_bits)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes language classifier. `log_likelihood` and `seen` have shape (buckets, languages)."""

    hasher: NgramHasher
    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray
    seen: np.ndarray

    def identify(self, spark: SparkSession, text: Column) -> Column:
        """Return a struct column with the most likely language, `lang_pred`, and a `score` from 0 to 1.

        The score is the language's posterior times the fraction of the text's n-grams seen in its training data, so
        unknown scripts score low. Ties are broken by language name. Null texts and texts without letters get 'und'
        with score 0, as does every text if the model has no languages.
        """
        hasher, languages = self.hasher, self.languages
        broadcast_params = spark.sparkContext.broadcast(
            (self.log_prior, self.log_likelihood, self.seen)
        )

        def predict(texts: Sequence[bytes]) -> pa.StructArray:
            return LanguageModel(hasher, languages, *broadcast_params.value).predict(
                texts
            )

        return map_texts(text, predict, "struct<lang_pred: string, score: double>")

    def predict(self, texts: Sequence[bytes]) -> pa.StructArray:
        log_probs, seen_counts = np.zeros((2, len(texts), len(self.languages)))
        ngram_counts = np.zeros(len(texts))
        for text_ids, buckets in self.hasher.blocks(texts):
            cells, counts = np.unique(
                text_ids.astype(np.int64) * self.hasher.buckets + buckets,
                return_counts=True,
            )
            text_ids = cells >> self.hasher.bucket_bits
            buckets = cells & (self.hasher.buckets - 1)
            starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
            rows, weights = text_ids[starts], counts[:, None]
            log_probs[rows] += np.add.reduceat(
                self.log_likelihood.take(buckets, axis=0) * weights, starts
            )
            seen_counts[rows] += np.add.reduceat(
                self.seen.take(buckets, axis=0) * weights, starts
            )
            ngram_counts[rows] += np.add.reduceat(counts, starts)

        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            rows = np.flatnonzero(ngram_counts)
            # Each letter appears in n-grams of every order, so divide by `max_order` to correct for overcounting.
            log_joint = log_probs[rows] / self.hasher.max_order + self.log_prior
            best = log_joint.argmax(axis=1)
            posterior = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            predictions[rows] = np.array(self.languages, object)[best]
            scores[rows] = (
                posterior * seen_counts[rows, best] / ngram_counts[rows]
            ).round(9)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
        )


def train_language_model(
    labelled: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full `text` of every row with a non-null `lang`. Rows are not deduplicated.

    If there are no such rows, the model has no languages. Raises ValueError if the model would exceed `MAX_CELLS`.
    """
    labelled = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna(subset="lang")
    max_languages = MAX_CELLS // hasher.buckets
    doc_counts = dict(
        sorted(
            labelled.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(max_languages + 1)
            .collect()
        )
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {hasher.bucket_bits} bucket bits."
        )
    lang_ids = {lang: index for index, lang in enumerate(doc_counts)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                totals = np.zeros(hasher.buckets, np.int64)
                for texts in chunk_texts(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    for _, buckets in hasher.blocks(texts):
                        totals += np.bincount(buckets, minlength=hasher.buckets)
                seen = np.flatnonzero(totals)
                yield pa.record_batch(
                    [np.full(len(seen), lang_ids[lang.as_py()]), seen, totals[seen]],
                    _COUNTS_SCHEMA,
                )

    partial_counts = labelled.mapInArrow(
        count_ngrams, "language int, bucket int, grams long"
    )
    cells = (
        partial_counts.groupBy("bucket", "language")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    counts = np.zeros((hasher.buckets, len(doc_counts)))
    counts[cells["bucket"].to_numpy(), cells["language"].to_numpy()] = cells[
        "grams"
    ].to_numpy()

    log_likelihood = np.log(
        (counts + smoothing) / (counts.sum(axis=0) + smoothing * hasher.buckets)
    )
    # Ignore n-grams unseen in training, which would otherwise favour the language with the least training text.
    log_likelihood[~counts.any(axis=1)] = 0
    sizes = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        hasher,
        list(doc_counts),
        np.log(sizes / sizes.sum()),
        log_likelihood.astype("f4"),
        counts > 0,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Apply `LanguageModel.identify` to the full `text` and return `doc_id`, `lang_pred` and `score`.

    Returns one row per input row, including duplicates and null ids. Null and empty texts get 'und'. Other columns
    are ignored, and empty input produces empty output.
    """
    prediction = model.identify(documents.sparkSession, F.col("text"))
    return documents.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents that `identify_languages` assigns to one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Null texts and texts without letters are always dropped, and
    duplicate rows are treated identically. Preserves all columns and requires no shuffle.
    """
    allowed_languages = list(model.languages if languages is None else languages)

    def passes_filter(pred: Column) -> Column:
        return (
            pred["lang_pred"].isin(allowed_languages)
            & (pred["score"] > 0)
            & (pred["score"] >= min_score)
        )

    return documents.filter(
        let(model.identify(documents.sparkSession, F.col("text")), passes_filter)
    )
