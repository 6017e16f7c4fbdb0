"""Process Arrow batches in small chunks to limit Python worker memory usage."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 18


def slice_by_size(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total size, excluding the last item of each, is below `limit`."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield UTF-8 texts in chunks of about `chunk_bytes`. Texts are never split, and nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for chunk_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + 1, chunk_bytes
    ):
        yield texts[chunk_slice].to_pylist()


def map_texts(
    text: Column, func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Apply `func` to chunks of a text column in an Arrow UDF, returning one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in chunk_texts(texts)])

    # Mark the UDF as nondeterministic so that the optimizer does not copy it into a filter and evaluate it twice.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        text.cast("string")
    )
