"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer

from gablemark.llm.batches import chunk_texts

# Token ids are stored as binary, in little-endian unsigned integers of this many bytes.
ID_BYTES = 4

_CHUNK_BYTES = 1 << 22
_MAX_CACHE_BYTES = 1 << 24
_WORDS_PER_CALL = 250

# A rare single-token word that delimits words encoded in the same call.
_WORD_SEPARATOR = b" ^ "


def tokenize(
    documents: DataFrame, tokenizer_file: str, end_id: int, by_word: bool = False
) -> DataFrame:
    """Return `doc_id` and the `token_ids` of the full `text`, with `end_id` appended and no other special tokens added.

    Returns one row per input row, including duplicates and null ids. Null and empty texts produce only `end_id`. Other
    columns are ignored, and empty input produces empty output. `tokenizer_file` is read on the driver and broadcast.

    Set `by_word` if the tokenizer drops ASCII whitespace and encodes each word independently. Each worker then caches
    word encodings instead of encoding every occurrence, which produces the same ids several times faster.
    """
    texts = documents.select("doc_id", F.col("text").cast("string"))
    # Workers reuse broadcast values across tasks, so storing the encoder in this one preserves it and its cache.
    broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    end_bytes = pack_ids([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = (WordEncoder if by_word else TextEncoder)(
                broadcast.value["definition"]
            )
        encoder = broadcast.value["encoder"]
        for batch in batches:
            offset = 0
            for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
                ids = pa.array(
                    [encoded + end_bytes for encoded in encoder.encode(chunk)],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(offset, len(chunk)),
                        "token_ids": ids,
                    }
                )
                offset += len(chunk)
                # Arrow's allocator would otherwise retain the freed hash tables, which are larger than the word cache.
                pa.default_memory_pool().release_unused()

    return texts.mapInArrow(
        encode, StructType([texts.schema[0], StructField("token_ids", BinaryType())])
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    return np.array(ids, f"<u{ID_BYTES}").tobytes()


class TextEncoder:
    """Encodes full texts, with the tokenizer's truncation and padding disabled."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            pack_ids(encoded.ids)
            for encoded in self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]


class WordEncoder(TextEncoder):
    """Encodes the distinct words in the texts and caches their token ids until the cache is full."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._words = self._ids = pa.array([], pa.binary())
        self._mark = self._ids_of(_WORD_SEPARATOR)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        words_by_text = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words_by_text.flatten().view(pa.binary()).dictionary_encode()
        ids = self._ids_of_distinct(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words_by_text.offsets, ids), b""
        ).to_pylist()

    def _ids_of_distinct(self, words: pa.Array) -> pa.Array:
        # Look up the cached words in the smaller input array to keep the hash table small.
        indices = pc.index_in(self._words, words)
        cache_hits = indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        uncached = words.take(cache_misses)
        new_ids = [
            self._encode_each(uncached[i : i + _WORDS_PER_CALL])
            for i in range(0, len(uncached), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids.filter(indices.is_valid()), *new_ids])
        if self._words.nbytes + self._ids.nbytes + uncached.nbytes <= _MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, uncached])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.concatenate([cache_hits, cache_misses]).argsort())

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode the words as one text for speed and split on the separator. If ambiguous, encode them individually."""
        words = words.to_numpy(zero_copy_only=False)
        ids = self._ids_of(_WORD_SEPARATOR.join(words) + _WORD_SEPARATOR)
        separator_indices = (
            np.flatnonzero(ids == self._mark) if len(self._mark) == 1 else ()
        )
        if len(separator_indices) != len(words):
            return pa.array(super().encode(words), pa.binary())
        offsets = (
            np.append(0, separator_indices - np.arange(len(words))).astype(np.int32)
            * ID_BYTES
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.delete(ids, separator_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _ids_of(self, text: bytes) -> np.ndarray:
        return np.frombuffer(super().encode([text])[0], f"<u{ID_BYTES}")
