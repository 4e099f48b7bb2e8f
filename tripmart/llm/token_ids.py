"""Encode texts as a single stream of token ids with document and sentence boundaries."""

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tripmart.llm.arrays import (
    ArrowColumn,
    to_list_array,
    sizes_to_offsets,
    combine_chunks,
    run_starts,
)

_SENTENCE_MARK = "[.!?…。！？][\"'”’»)\\]]*"
_SENTENCE_END = re.compile(rf"{_SENTENCE_MARK}(?=[ \t-\r])|\n")

_WORDS_PER_CALL = 256
_WORD_CACHE_SIZE = 1_000_000
_WORD_SEPARATOR = "\n"
_SPACING_PROBE = "One  two,\tthree's\n\n4 5 . Été"


@dataclass(frozen=True)
class TokenStream:
    """Concatenated token ``ids``, with document offsets in ``bounds`` and interior ``sentence_ends``."""

    ids: np.ndarray
    bounds: np.ndarray
    sentence_ends: np.ndarray


class Encoder:
    """Wraps a ``tokenizers`` model. If it ignores whitespace, each distinct word is encoded only once, for speed."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        self._drops_white_space = per_word_ids == self._ids(_SPACING_PROBE)
        if self._drops_white_space:
            self._tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        self._recent = pa.schema(
            {"word": pa.string(), "ids": pa.list_(pa.uint32())}
        ).empty_table()

    def encode(self, texts: ArrowColumn, end_id: int) -> TokenStream:
        """Encode texts without special tokens, and append ``end_id`` to each. A newline also ends a sentence."""
        encode = self._encode_words if self._drops_white_space else self._encode_texts
        ids, doc_offsets, sentence_ends = encode(combine_chunks(texts))
        sentence_ends = sentence_ends[run_starts(sentence_ends)]
        doc_indices = np.searchsorted(doc_offsets, sentence_ends, "right") - 1
        is_interior = doc_offsets[doc_indices] != sentence_ends
        return TokenStream(
            ids=np.insert(ids, doc_offsets[1:], end_id),
            bounds=doc_offsets + np.arange(len(doc_offsets)),
            sentence_ends=(sentence_ends + doc_indices)[is_interior],
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lines = pc.split_pattern(texts, "\n")
        words = pc.ascii_split_whitespace(lines.flatten())
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = ids.offsets.to_numpy().astype(np.int64)
        line_offsets = words.offsets.to_numpy()
        has_terminator = pc.match_substring_regex(
            dict_encoded.dictionary, f"{_SENTENCE_MARK}$"
        ).to_numpy(zero_copy_only=False)
        is_sentence_boundary = np.append(
            False, has_terminator[dict_encoded.indices.to_numpy()]
        )
        is_sentence_boundary[line_offsets] = True
        doc_offsets = word_offsets[line_offsets[lines.offsets.to_numpy()]]
        return ids.flatten().to_numpy(), doc_offsets, word_offsets[is_sentence_boundary]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only those missing from the LRU cache."""
        word_indices = pc.index_in(self._recent["word"], words)
        cache_hits = word_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        encoded = (
            [self._encode_vocabulary(words.take(cache_misses))]
            if len(cache_misses)
            else []
        )
        ids = pa.concat_arrays(
            [*self._recent["ids"].filter(word_indices.is_valid()).chunks, *encoded]
        )
        ids = ids.take(np.argsort(np.concatenate((cache_hits, cache_misses))))
        cache_entries = pa.table([words, ids], schema=self._recent.schema)
        self._recent = pa.concat_tables(
            [cache_entries, self._recent.filter(word_indices.is_null())]
        )[:_WORD_CACHE_SIZE]
        return ids

    def _encode_vocabulary(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, delimited by a separator token that can't occur in a word."""
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        batches = (
            words.slice(start, _WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            for start in batch_starts
        )
        ids = np.concatenate(
            [
                np.array(self._ids(_WORD_SEPARATOR.join([*batch, ""])), "<u4")
                for batch in batches
            ]
        )
        is_separator = ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        return to_list_array(
            ids[~is_separator],
            np.append(0, np.flatnonzero(is_separator) - np.arange(len(words))),
        )

    def _encode_texts(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, sentence_ends, token_offset = [], [], 0
        for text in texts.to_pylist():
            encoded = self._tokenizer.encode(text, add_special_tokens=False)
            char_offsets = [match.end() for match in _SENTENCE_END.finditer(text)]
            sentence_ends.append(
                token_offset
                + np.searchsorted([start for start, _ in encoded.offsets], char_offsets)
            )
            ids.append(np.array(encoded.ids, "<u4"))
            token_offset += len(encoded)
        return (
            np.concatenate(ids),
            sizes_to_offsets(np.array([len(doc_tokens) for doc_tokens in ids])),
            np.concatenate(sentence_ends),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Parse a tokenizer's JSON once per Python worker."""
    return Encoder(definition)
