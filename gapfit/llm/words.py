"""Vectorized tokenization and hashing of words and word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gapfit.llm.arrays import Ragged, sizes_to_offsets, concat_ranges

SHINGLE_WORDS = 5

# The odd multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    bits = values.view(np.uint64)
    bits = (bits ^ bits >> 30) * _MIX_1
    bits = (bits ^ bits >> 27) * _MIX_2
    return (bits ^ bits >> 31).view(values.dtype)


def in_lowest_fraction(hashes: np.ndarray, fraction: float) -> np.ndarray:
    """Return a mask of the hashes in the lowest `fraction` of the unsigned 64-bit range."""
    return hashes.view(np.uint64) <= int(fraction * 2**64) - 1


class TokenizedTexts:
    """The words of a batch of texts, indexed across the batch. A null text has no words.

    Text `i` spans word indices ``bounds[i]`` to ``bounds[i + 1]`` and starts at byte
    ``origins[i]``. Word `j` spans bytes ``starts[j]`` to ``ends[j]``. Hashing ignores ASCII case.
    """

    def __init__(self, texts: pa.Array):
        # Padding separates the texts and makes an 8-byte read safe at any offset in a word.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " " * 8
        )
        _, offsets, data = pc.ascii_lower(padded).buffers()
        self.origins = np.frombuffer(offsets, np.int32, len(texts) + 1)
        data = np.frombuffer(data, np.uint8, self.origins[-1])
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.hashes = _hash_spans(data, self.starts, self.ends)
        self._data = data

        # Prefix sums of a polynomial rolling hash give any word span's hash in constant time.
        count = len(self.hashes) + 1
        powers = np.cumprod(np.full(count, _GOLDEN, np.uint64)).view(np.int64)
        self._inverses = np.cumprod(np.full(count, pow(_GOLDEN, -1, 2**64), np.uint64))
        self._sums = sizes_to_offsets(self.hashes * powers[:-1])

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end word indices of each non-blank line."""
        line_breaks = np.searchsorted(
            self.starts, np.flatnonzero(self._data == ord("\n"))
        )
        boundaries = np.union1d(line_breaks, self.bounds)
        return boundaries[:-1], boundaries[1:]

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each word span ``[start, end)``."""
        inverses = self._inverses[starts].view(np.int64)
        return mix64((self._sums[ends] - self._sums[starts]) * inverses)

    def shingles(
        self, ngram_size: int, spans: tuple[np.ndarray, np.ndarray] | None = None
    ) -> Ragged:
        """Hash the n-grams of each text or given span; a shorter non-empty one is one n-gram."""
        starts, ends = spans or (self.bounds[:-1], self.bounds[1:])
        widths = np.minimum(ends - starts, ngram_size)
        counts = np.where(widths > 0, ends - starts - widths + 1, 0)
        ngram_starts = concat_ranges(starts, counts)
        hashes = self.run_hashes(ngram_starts, ngram_starts + np.repeat(widths, counts))
        return Ragged(hashes, sizes_to_offsets(counts))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in vectorized 8-byte chunks; rare very long words are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _GOLDEN
    pending = np.arange(len(starts))
    for offset in range(0, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ chunk)
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            data[starts[word_idx] : ends[word_idx]]
        )
    return hashes.view(np.int64)
