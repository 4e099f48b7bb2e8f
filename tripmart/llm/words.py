"""Vectorised word splitting and n-gram fingerprinting over Arrow text columns."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tripmart.llm.arrays import ArrowColumn, concat_ranges, get_bytes_and_offsets

_CHUNK_BYTES = 8
_CHUNKED_WORD_BYTES = 32
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)

# Odd multipliers, one for each independent hash family.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that each input bit affects all 64 output bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class TokenizedTexts:
    """A column of texts split on ASCII whitespace, with words indexed consecutively across texts.

    ``bounds`` holds the index of each text's first word, and ``counts`` its word count. Null texts have no words.
    """

    def __init__(self, texts: ArrowColumn):
        # Pad with spaces to separate adjacent texts and let the last word be read in whole chunks.
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " " * _CHUNK_BYTES
        )
        self._bytes, self._text_bounds = get_bytes_and_offsets(padded_texts)
        is_word_byte = (self._bytes != ord(" ")) & (
            self._bytes - ord("\t") > ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self._starts = boundaries[::2].astype(np.int32)
        self._sizes = (boundaries[1::2] - boundaries[::2]).astype(np.int32)
        self.bounds = np.searchsorted(self._starts, self._text_bounds.astype(np.int32))
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        chunks = np.ndarray(
            max(len(self._bytes) - _CHUNK_BYTES + 1, 0),
            "<u8",
            self._bytes,
            strides=(1,),
        )

        def read_chunk(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            mask = _CHUNK_MASKS[
                np.minimum(self._sizes[word_indices] - offset, _CHUNK_BYTES)
            ]
            return chunks[self._starts[word_indices] + offset] & mask

        hashes = _mix64(
            self._sizes.astype(np.uint64) * _MULTIPLIERS[0] ^ read_chunk(slice(None), 0)
        )
        pending_indices = np.flatnonzero(self._sizes > _CHUNK_BYTES)
        for offset in range(_CHUNK_BYTES, _CHUNKED_WORD_BYTES, _CHUNK_BYTES):
            hashes[pending_indices] = _mix64(
                hashes[pending_indices] ^ read_chunk(pending_indices, offset)
            )
            pending_indices = pending_indices[
                self._sizes[pending_indices] > offset + _CHUNK_BYTES
            ]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._bytes[self._starts[index] :][: self._sizes[index]]
            )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def fingerprints(
        self, starts: np.ndarray, lengths: np.ndarray | int, family: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each window. Prefix sums make the cost independent of window length."""
        multiplier = _MULTIPLIERS[family]
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(multiplier, len(self)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(multiplier, -1, 1 << 64), len(self))[starts]
        return _mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers
        )

    def byte_spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert inclusive word index ranges to UTF-8 start and end byte offsets within their own text."""
        text_offsets = self._text_bounds[self.text_of[first_words]]
        return (
            self._starts[first_words] - text_offsets,
            self._starts[last_words] + self._sizes[last_words] - text_offsets,
        )
