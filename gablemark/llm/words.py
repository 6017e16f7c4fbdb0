"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Sequence

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15

# Lowercases ASCII letters, preserves digits and non-ASCII bytes, and maps every other byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SpanHasher:
    """Computes the polynomial hash of any span of `symbols` in constant time. Deterministic across processes."""

    def __init__(self, symbols: np.ndarray):
        self._powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(self._powers[:-1] * symbols, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # Shift each span to the end of the array and then back to the start, making the hash position-independent.
        end_aligned = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][
            starts
        ]
        start_aligned = end_aligned * np.uint64(
            pow(_HASH_BASE, -len(self._powers), 2**64)
        )
        return mix64(start_aligned + (ends - starts).astype(np.uint64))


class Words:
    """A batch of UTF-8 texts tokenized on non-alphanumeric ASCII. Words are indexed consecutively across the batch."""

    def __init__(self, texts: Sequence[bytes]):
        self._folded = b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE)
        symbols = np.frombuffer(self._folded, np.uint8)
        word_boundaries = np.flatnonzero(np.diff(symbols != 32)) + 1
        self._starts = word_boundaries[::2].copy()
        self._ends = word_boundaries[1::2].copy()
        self._hash = SpanHasher(symbols)
        text_boundaries = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        self.first_of_text = text_boundaries[:-1]
        self.count_of_text = np.diff(text_boundaries)
        self.text_of_word = np.repeat(np.arange(len(texts)), self.count_of_text)

    def hashes(self) -> np.ndarray:
        return self._hash(self._starts, self._ends)

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than `size` bytes, and the hashes of their `size`-byte prefixes."""
        word_indices = np.flatnonzero(self._ends - self._starts > size)
        return word_indices, self._hash(
            self._starts[word_indices], self._starts[word_indices] + size
        )

    def passages(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the lowercased text of each [start, end) word range, with words separated by one or more spaces."""
        spans = zip(
            self._starts[start_indices].tolist(), self._ends[end_indices - 1].tolist()
        )
        return [self._folded[start:end] for start, end in spans]
