"""Lempel-Ziv fingerprints for estimating compression-based text similarity without running a compressor.

Each text is parsed into the phrases of its LZ78 dictionary. The Jaccard similarity of two such dictionaries behaves
like a compression distance (Raff and Nicholas, "An Alternative to NCD for Large Sequences, Lempel-Ziv Jaccard
Distance", 2017), and can be estimated from a bottom-k MinHash signature of each. No shuffle is required.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gablemark.llm.words import SpanHasher

SIGNATURE_SIZE = 128

_SIGNATURE_CACHE_SIZE = 16


def fingerprint_documents(
    documents: DataFrame, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Return `doc_id` and the `signature` of `text` for each input row, including duplicate rows and null ids.

    Null or empty texts get an empty signature, and long texts are not truncated. Other columns are ignored, and empty
    input produces no rows.
    """
    return documents.select(
        "doc_id", compute_signatures(F.col("text"), size=size)[0].alias("signature")
    )


def compute_signatures(*texts: Column, size: int = SIGNATURE_SIZE) -> Column:
    """Return an array with one signature per text column: its `size` smallest phrase hashes, in ascending order.

    An LRU cache shared across the columns avoids reparsing a text that repeats within a few rows.
    """

    def compute_batch_signatures(*columns: pa.Array) -> pa.Array:
        get_signature = lru_cache(_SIGNATURE_CACHE_SIZE)(
            partial(_compute_signature, size=size)
        )
        rows = zip(*(column.cast(pa.large_binary()) for column in columns))
        signatures = [
            [get_signature(text.as_py() or b"") for text in row] for row in rows
        ]
        return pa.array(signatures, pa.list_(pa.list_(pa.int32())))

    return F.arrow_udf(compute_batch_signatures, "array<array<int>>")(
        *(text.cast("string") for text in texts)
    )


def estimate_jaccard_similarity(
    left: Column, right: Column, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their signatures. Return 1 if both are empty.

    The `size` smallest hashes of the union are a uniform sample of it, so the standard error is at most
    0.5 / sqrt(size). The result is exact when the union has at most `size` phrases.
    """
    sample = F.slice(F.sort_array(F.array_union(left, right)), 1, size)
    intersection = F.array_intersect(F.array_intersect(left, right), sample)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(sample)), F.lit(1.0))


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(signature, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def extract_lz78_phrases(text: str) -> list[str]:
    """Return the LZ78 dictionary in text order. Each phrase is the shortest unseen prefix of the remaining text."""
    dictionary, phrase = {}, ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary[phrase] = None
            phrase = ""
    return list(dictionary)


def _compute_signature(encoded: bytes, size: int) -> np.ndarray:
    text = encoded.decode(errors="replace")
    lengths = np.fromiter(map(len, extract_lz78_phrases(text)), np.int64)
    ends = np.cumsum(lengths)
    hashes = SpanHasher(np.frombuffer(text.encode("utf-32-le"), "<u4"))(
        ends - lengths, ends
    )
    sorted_hashes = (np.sort(hashes) >> 33).astype(np.int32)
    return sorted_hashes[np.diff(sorted_hashes, prepend=-1) > 0][:size].copy()
