"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The k-gram with the minimum hash in each sliding window of words is selected as a fingerprint. A window shared by a
document and a benchmark item has the same minimum k-gram in both, so joining on fingerprints has no false negatives.
Each candidate match is then extended word by word in both directions, and is accepted if it reaches the window length.
This step compares the actual words rather than their hashes.

The full texts are scanned once and never shuffled. Each fingerprint carries only the context words needed to extend a
match, and is prefiltered against a fixed-size bitmap of the benchmark fingerprints before the shuffle.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.functions.binding import let
from gablemark.llm.batches import map_texts
from gablemark.llm.selection import exclude_by_ids
from gablemark.llm.words import SpanHasher, Words
from gablemark.operators.joins import salted_join
from gablemark.storage.scratch import materialize

WINDOW_WORDS = 10

# The bitmap takes 16 MB. As it fills up, more false positives reach the join, but the results are unaffected.
_BITMAP_LONGS = 1 << 21

# `position` is a fingerprint's word offset in the text, and `lead` is its word offset in `context`.
_WINNOWED_SCHEMA = "struct<n_words: long, prints: array<struct<hash: long, position: long, lead: long, context: binary>>>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find spans where a document (`doc_id`, `text`) shares `window` consecutive words with an item (`item_id`, `text`).

    Items shorter than the window must match in full, and items with no words never match. A word is a run of letters,
    digits and non-ASCII characters, with A-Z lowercased. The result has one row per input row, including null and
    duplicate ids: `doc_id`, `n_words`, `n_hit` (words in any shared window), their `spans` (zero-based word offsets
    `start` and exclusive `end`) and the sorted, distinct `item_ids`. Items with a null id match but are not listed.

    Null texts have no words, and long texts are not truncated. Other columns are ignored. An empty benchmark produces
    no matches, and empty `documents` produces no rows.
    """
    scanned_df, matches_df = _find_matches(documents, benchmark, window)
    intervals = F.collect_set(F.struct("start", "end"))
    item_ids = F.sort_array(F.collect_set("item_id"))
    spans_df = matches_df.groupBy("row").agg(
        _merge_intervals(intervals).alias("spans"), item_ids.alias("item_ids")
    )
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return scanned_df.join(spans_df, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(n_hit, zero).alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop all rows whose `doc_id` has a match according to `find_contamination`. All columns are preserved."""
    _, matches_df = _find_matches(documents, benchmark, window)
    return exclude_by_ids(
        documents, materialize(matches_df.select("doc_id").distinct().hint("rebalance"))
    )


def winnow(
    words: Words, hasher: SpanHasher, guarantee: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select a fingerprint in every window of `guarantee` words within a text, and return the start offsets and hashes.

    `hasher` must be built from the hashes of `words`. Ties for the minimum hash go to the rightmost k-gram.
    """
    text_indices = words.text_of_word
    ngram_size = _ngram_size(guarantee)
    starts = np.arange(len(text_indices) - ngram_size + 1)
    hashes = hasher(starts, starts + ngram_size)
    n_windows = max(len(text_indices) - guarantee + 1, 0)
    min_hashes = hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, guarantee - ngram_size + 1):
        shifted_hashes = hashes[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (shifted_hashes <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(min_hashes, shifted_hashes)
    selected = np.zeros(len(starts), bool)
    selected[
        (starts[:n_windows] + min_offsets)[
            text_indices[:n_windows] == text_indices[guarantee - 1 :]
        ]
    ] = True
    return starts[selected], hashes[selected].view(np.int64)


def _ngram_size(guarantee: int) -> int:
    return guarantee // 2 + 1


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the documents (`row`, `doc_id`, `n_words`) and their matches (`row`, `doc_id`, `item_id`, `start`, `end`)."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    items_df = materialize(_fingerprint_benchmark(benchmark, window))
    guarantees = sorted(
        row.guarantee for row in items_df.select("guarantee").distinct().collect()
    ) or [window]
    bitmap = documents.sparkSession.sparkContext.broadcast(_build_bitmap(items_df))

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        return (bitmap.value[(hashes >> 6) % _BITMAP_LONGS] >> (hashes & 63)) & 1 == 1

    winnowed = map_texts(
        F.col("text"),
        partial(_winnow_texts, guarantees, window, might_contain),
        _WINNOWED_SCHEMA,
    )
    scanned_df = documents.select("doc_id", winnowed.alias("winnowed")).select(
        "doc_id", "winnowed.*"
    )
    scanned_df = materialize(
        scanned_df.withColumn("row", F.monotonically_increasing_id())
    )
    fingerprints_df = scanned_df.select("row", "doc_id", F.inline("prints"))

    # Salt the join to handle skew: fingerprints of a passage quoted by many documents become hot keys.
    candidates_df = salted_join(
        fingerprints_df, items_df.drop("guarantee"), ["hash"], "row"
    )
    before, after = _split_context(window)
    extended_df = candidates_df.select(
        "row",
        "doc_id",
        "item_id",
        "needed",
        (F.col("position") - _common_prefix_length(before, F.col("item_before"))).alias(
            "start"
        ),
        (F.col("position") + _common_prefix_length(after, F.col("item_after"))).alias(
            "end"
        ),
    )
    return scanned_df.drop("prints"), extended_df.filter(
        F.col("end") - F.col("start") >= F.col("needed")
    )


def _fingerprint_benchmark(benchmark: DataFrame, window: int) -> DataFrame:
    """Fingerprint the benchmark items. Short items need denser fingerprints, so the window is halved until it fits."""
    guarantees = [window >> shift for shift in range(window.bit_length())]

    def fingerprint_items_shorter_than(word_limit: float, guarantee: int) -> DataFrame:
        winnowed = map_texts(
            F.col("text"),
            partial(_winnow_texts, [guarantee], window, None),
            _WINNOWED_SCHEMA,
        )
        return (
            benchmark.select("item_id", winnowed.alias("winnowed"))
            .filter(F.col("winnowed.n_words") < word_limit)
            .select(
                "item_id",
                "winnowed.n_words",
                F.lit(guarantee).alias("guarantee"),
                F.inline("winnowed.prints"),
            )
        )

    fingerprints_df = reduce(
        DataFrame.union,
        map(fingerprint_items_shorter_than, [np.inf, *guarantees], guarantees),
    )
    before, after = _split_context(window)
    min_length = F.least("n_words", F.lit(window)).alias("needed")
    context_cols = before.alias("item_before"), after.alias("item_after")
    return (
        fingerprints_df.select(
            "hash", "guarantee", "item_id", min_length, *context_cols
        )
        .distinct()
        .hint("rebalance")
    )


def _winnow_texts(
    guarantees: list[int], window: int, keep: Callable | None, texts: Sequence[bytes]
) -> pa.StructArray:
    """Return a `_WINNOWED_SCHEMA` struct per text, covering all `guarantees`. `keep` optionally filters by hash."""
    words = Words(texts)
    hasher, selected = SpanHasher(words.hashes()), []
    for guarantee in guarantees:
        starts, hashes = winnow(words, hasher, guarantee)
        selected.append(
            np.stack([starts, hashes])[:, keep(hashes) if keep else slice(None)]
        )
    selected = np.hstack(selected)
    starts, hashes = selected[:, selected[0].argsort()]

    text_indices = words.text_of_word[starts]
    positions = starts - words.first_of_text[text_indices]
    n_before = np.minimum(positions, window - 1)
    contexts = words.passages(
        starts - n_before,
        starts + np.minimum(words.count_of_text[text_indices] - positions, window),
    )
    columns = {
        "hash": hashes,
        "position": positions,
        "lead": n_before,
        "context": pa.array(contexts, pa.binary()),
    }
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    fingerprints = pa.ListArray.from_arrays(
        offsets, pa.record_batch(columns).to_struct_array()
    )
    return pa.StructArray.from_arrays(
        [words.count_of_text, fingerprints], ["n_words", "prints"]
    )


def _build_bitmap(fingerprints_df: DataFrame) -> np.ndarray:
    bucket = F.pmod(F.shiftright("hash", 6), F.lit(_BITMAP_LONGS)).alias("place")
    bitmasks = (
        fingerprints_df.groupBy(bucket)
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_LONGS, np.int64)
    bitmap[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitmap


def _split_context(window: int) -> tuple[Column, Column]:
    """Split `context` into the words before the fingerprint, in reverse order, and the words from its start onward."""
    words = F.split(F.col("context").cast("string"), " +")
    n_before = F.col("lead").cast("int")
    return F.reverse(F.slice(words, 1, n_before)), F.slice(words, n_before + 1, window)


def _common_prefix_length(left: Column, right: Column) -> Column:
    return (
        F.array_position(
            F.array_append(
                F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
            ),
            False,
        )
        - 1
    )


def _merge_intervals(intervals: Column) -> Column:
    """Merge overlapping or adjacent intervals: sort starts and ends separately, and split where start > previous end."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        span_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        span_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            span_starts,
            span_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_starts = F.sort_array(intervals["start"])
    sorted_ends = F.sort_array(intervals["end"])
    return let(
        sorted_starts,
        lambda starts: let(sorted_ends, lambda ends: merge_sorted(starts, ends)),
    )
