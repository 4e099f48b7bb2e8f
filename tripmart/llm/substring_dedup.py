"""Deduplicate repeated passages across a corpus, using prefix doubling over word windows.

A window can only repeat if both its halves do. The search therefore starts with all short windows, and at each level
doubles the length of only the repeated ones, until no candidates remain. The level at ``window_words`` determines what
is removed. Higher levels measure each document's longest repeat, which distinguishes boilerplate from copied
articles.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    combine_chunks,
    concat_ranges,
    run_starts,
)
from tripmart.llm.documents import select_id_and_text
from tripmart.llm.shards import (
    FREQUENCY_LOOKUP,
    SHARD_BYTES,
    LookupSpec,
    LookupRequest,
    Shards,
    unpack_responses,
    build_frequency_request,
    materialize_bucketed,
)
from tripmart.llm.tasks import to_spark_schema
from tripmart.llm.words import TokenizedTexts

_SPANS_TYPE = pa.list_(
    pa.struct(
        dict.fromkeys(("first_word", "n_words", "start_byte", "end_byte"), pa.int64())
    )
)
_MARKS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "row_id": pa.int64(),
        "n_words": pa.int64(),
        "removed": _SPANS_TYPE,
        "ladders": pa.list_(pa.list_(pa.int64())),
    }
)
_REMOVALS_SCHEMA = _MARKS_SCHEMA.remove(
    _MARKS_SCHEMA.get_field_index("ladders")
).append(pa.field("longest_repeat", pa.int64()))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "removed": _SPANS_TYPE,
        "longest_repeat": pa.int64(),
    }
)

# Bit flags in the precedence lookup response for a window of length ``window_words``.
_IN_OTHER_SHARDS = 1
_EARLIER_ELSEWHERE = 2
_OPENS_REPEAT = 4

# Sentinel for a window's preceding word when there is none, or when it differs between occurrences.
_VARIED = 0


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    seed_words: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by word position. Windows are matched against the input, so the first
    occurrence is always kept. ``seed_words`` is the initial window length and doesn't affect the result.

    Returns one row per input row: ``doc_id``; the remaining ``text``, with whitespace around removed spans preserved;
    ``n_words`` of the input; the ``removed`` spans; ``longest_repeat``, the largest length ``window_words * 2**k`` at
    which a window of this document occurs at least twice in the corpus, or 0; and ``n_removed``.

    Null text is treated as empty, and text shorter than a window is unchanged. Null ids sort last. There is no
    tie-break between rows that share an id, so duplicate rows get identical results. Empty input returns no rows. At
    ``window_words``, a 64-bit fingerprint distinguishes a window from the million or so others in the same task.
    """
    if min(window_words, seed_words) < 1:
        raise ValueError("a window needs at least one word")
    corpus = Shards.of_documents(select_id_and_text(docs), shard_bytes)

    lengths = (min(seed_words, window_words),)
    replies = None
    while lengths[-1] < window_words:
        frequency_df = corpus.inquire(
            FREQUENCY_LOOKUP, partial(_build_window_frequency_request, lengths), replies
        )
        replies = _append_level_responses(replies, frequency_df, len(lengths) - 1)
        lengths += (min(2 * lengths[-1], window_words),)
    precedence_df = corpus.inquire(
        _PRECEDENCE_LOOKUP, partial(_build_precedence_request, lengths), replies
    )
    replies = _append_level_responses(replies, precedence_df, len(lengths) - 1)
    marks = Shards(
        materialize_bucketed(
            corpus.visit(
                partial(_mark_duplicate_spans, lengths),
                to_spark_schema(_MARKS_SCHEMA),
                replies,
            )
        ),
        corpus.owners,
    )

    deduplicated_df = corpus.visit(
        _remove_spans,
        to_spark_schema(_RESULT_SCHEMA),
        _measure_repeats(marks, window_words),
    )
    return deduplicated_df.withColumn(
        "n_removed",
        F.expr("aggregate(removed.n_words, 0L, (total, words) -> total + words)"),
    )


def _measure_repeats(marks: Shards, window_words: int) -> DataFrame:
    """Compute ``longest_repeat`` by doubling past ``window_words``. Reads only fingerprints in ``marks``, not text."""
    replies = None
    for level in count():
        frequency_df = marks.select("ladders").inquire(
            FREQUENCY_LOOKUP, partial(_build_extension_request, level), replies
        )
        if frequency_df.isEmpty():
            return marks.visit(
                partial(_add_longest_repeat, level, window_words),
                to_spark_schema(_REMOVALS_SCHEMA),
                replies,
            )
        replies = _append_level_responses(replies, frequency_df, level)


def _append_level_responses(
    previous_df: DataFrame | None, replies: DataFrame, level: int
) -> DataFrame:
    level_df = replies.withColumn("level", F.lit(level))
    return level_df if previous_df is None else previous_df.union(level_df)


def _unpack_level_responses(replies: pa.Table, level: int) -> np.ndarray:
    return unpack_responses(replies.filter(pc.equal(replies["level"], level)))


def _is_repeated(fingerprints: np.ndarray, replies: pa.Table, level: int) -> np.ndarray:
    _, request_indices = np.unique(fingerprints, return_inverse=True)
    return _unpack_level_responses(replies, level)[request_indices] > 1


def _find_candidate_windows(
    words: TokenizedTexts, lengths: Sequence[int], replies: pa.Table
) -> np.ndarray:
    """Prune level by level, and return the starts of the windows of length ``lengths[-1]`` whose halves both repeat."""
    starts = words.window_starts(lengths[0])
    for level, (length, next_length) in enumerate(pairwise(lengths)):
        is_repeated = np.zeros(len(words), bool)
        is_repeated[starts] = _is_repeated(
            words.fingerprints(starts, length), replies, level
        )
        starts = words.window_starts(next_length)
        starts = starts[
            is_repeated[starts] & is_repeated[starts + next_length - length]
        ]
    return starts


def _build_window_frequency_request(
    lengths: Sequence[int], docs: pa.Table, replies: pa.Table
) -> LookupRequest:
    words = TokenizedTexts(docs["text"])
    fingerprints = words.fingerprints(
        _find_candidate_windows(words, lengths, replies), lengths[-1]
    )
    return build_frequency_request(*np.unique(fingerprints, return_counts=True))


class _Occurrences:
    """Window occurrences grouped by key. ``first`` holds the index of each key's earliest occurrence, in key order."""

    def __init__(
        self, key: np.ndarray, doc_id: np.ndarray, place: np.ndarray, before: np.ndarray
    ):
        order = np.lexsort((place, doc_id, key))
        group_starts = run_starts(key[order])
        self.first = order[group_starts]
        self.counts = np.diff(group_starts, append=len(key))
        self.group = np.empty(len(key), np.int64)
        self.group[order] = np.repeat(np.arange(len(group_starts)), self.counts)
        earliest = self.first[self.group]
        self.is_later = (doc_id != doc_id[earliest]) | (place != place[earliest])
        self.before = before[self.first]
        self.before[self.group[before != before[earliest]]] = _VARIED


def _resolve_precedence(**fields: np.ndarray) -> np.ndarray:
    occurrences = _Occurrences(**fields)
    window_flags = _IN_OTHER_SHARDS * (occurrences.counts > 1) + _OPENS_REPEAT * (
        occurrences.before == _VARIED
    )
    return window_flags[occurrences.group] + _EARLIER_ELSEWHERE * occurrences.is_later


_PRECEDENCE_LOOKUP = LookupSpec(
    {"key": np.uint64, "doc_id": np.int64, "place": np.int32, "before": np.uint32},
    _resolve_precedence,
)


class _CandidateWindows:
    """One shard's candidate windows of length ``window_words``."""

    def __init__(self, lengths: Sequence[int], docs: pa.Table, replies: pa.Table):
        self.words = words = TokenizedTexts(docs["text"])
        self.starts = starts = _find_candidate_windows(words, lengths, replies)
        self.fingerprints = words.fingerprints(starts, lengths[-1])
        self.doc_id = (
            docs["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[words.text_of[starts]]
        )
        self.place = starts - words.bounds[words.text_of[starts]]
        previous_word_hashes = np.where(
            self.place > 0, words.hashes[starts - 1].astype(np.uint32), _VARIED
        )
        self.occurrences = _Occurrences(
            self.fingerprints, self.doc_id, self.place, previous_word_hashes
        )


def _build_precedence_request(
    lengths: Sequence[int], docs: pa.Table, replies: pa.Table
) -> LookupRequest:
    windows = _CandidateWindows(lengths, docs, replies)
    first_indices = windows.occurrences.first
    return windows.fingerprints[first_indices], {
        "key": windows.words.fingerprints(
            windows.starts[first_indices], lengths[-1], family=1
        ),
        "doc_id": windows.doc_id[first_indices],
        "place": windows.place[first_indices],
        "before": windows.occurrences.before,
    }


def _mark_duplicate_spans(
    lengths: Sequence[int], docs: pa.Table, replies: pa.Table
) -> pa.Table:
    """Return each document's spans to remove and the fingerprints of the repeats to extend."""
    windows = _CandidateWindows(lengths, docs, replies)
    occurrences = windows.occurrences
    flags = _unpack_level_responses(replies, len(lengths) - 1)[occurrences.group]
    is_later = occurrences.is_later | (flags & _EARLIER_ELSEWHERE > 0)
    is_repeated = (occurrences.counts[occurrences.group] > 1) | (
        flags & _IN_OTHER_SHARDS > 0
    )
    # A repeat that is always preceded by the same word is a suffix of a longer one, so it needs no extension.
    is_repeat_start = is_repeated & (flags & _OPENS_REPEAT > 0)
    removed_spans = _merge_windows_into_spans(
        windows.words, windows.starts[is_later], lengths[-1]
    )
    extensions = _compute_extension_fingerprints(
        windows.words, windows.starts[is_repeat_start], lengths[-1]
    )
    return pa.table(
        [
            docs["shard"],
            docs["row_id"],
            windows.words.counts,
            removed_spans,
            extensions,
        ],
        schema=_MARKS_SCHEMA,
    )


def _merge_windows_into_spans(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> pa.Array:
    """Merge overlapping or adjacent windows, and return a list of spans per text."""
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > length) | (
        np.diff(words.text_of[starts]) > 0
    )
    first_words = starts[is_span_start]
    last_words = starts[np.roll(is_span_start, -1)] + length - 1
    fields = [
        first_words - words.bounds[words.text_of[first_words]],
        last_words - first_words + 1,
        *words.byte_spans(first_words, last_words),
    ]
    spans = pa.StructArray.from_arrays(fields, type=_SPANS_TYPE.value_type)
    return to_list_array(spans, np.searchsorted(first_words, words.bounds))


def _compute_extension_fingerprints(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> pa.Array:
    """Fingerprint each window at 2x, 4x, ... its length while it fits in its text, and group the results by text."""
    remaining_words = words.bounds[words.text_of[starts] + 1] - starts
    level_counts = np.log2(remaining_words // length).astype(np.int64)
    fingerprints = words.fingerprints(
        np.repeat(starts, level_counts),
        length << concat_ranges(np.ones_like(level_counts), level_counts),
    )
    return to_list_array(
        to_list_array(fingerprints.view(np.int64), sizes_to_offsets(level_counts)),
        np.searchsorted(starts, words.bounds),
    )


class _RepeatExtensions:
    """One shard's extension fingerprints. A window stays a candidate only if it repeated at every lower level."""

    def __init__(self, marks: pa.Table):
        extensions_by_row = combine_chunks(marks["ladders"])
        extensions = extensions_by_row.flatten()
        self._row_count = len(extensions_by_row)
        self._row_of = np.repeat(
            np.arange(len(extensions_by_row)), extensions_by_row.value_lengths()
        )
        self._heights = extensions.value_lengths().to_numpy()
        self._feet = sizes_to_offsets(self._heights)
        self._rungs = extensions.flatten().to_numpy().view(np.uint64)
        self._left = np.arange(len(extensions))

    def candidates(self, level: int) -> np.ndarray:
        """Drop candidates that don't extend to ``level``, and return the others' fingerprints at that level."""
        self._left = self._left[self._heights[self._left] > level]
        return self._rungs[self._feet[self._left] + level]

    def follow(self, replies: pa.Table, levels: int) -> np.ndarray:
        """Prune candidates using each level's responses, and return the number of levels with a repeat per row."""
        repeat_levels = np.zeros(self._row_count, np.int64)
        for level in range(levels):
            is_repeated = _is_repeated(self.candidates(level), replies, level)
            self._left = self._left[is_repeated]
            repeat_levels[self._row_of[self._left]] = level + 1
        return repeat_levels


def _build_extension_request(
    level: int, marks: pa.Table, replies: pa.Table
) -> LookupRequest:
    extensions = _RepeatExtensions(marks)
    extensions.follow(replies, level)
    return build_frequency_request(
        *np.unique(extensions.candidates(level), return_counts=True)
    )


def _add_longest_repeat(
    levels: int, window_words: int, marks: pa.Table, replies: pa.Table
) -> pa.Table:
    has_repeat = pc.list_value_length(marks["ladders"]).to_numpy() > 0
    longest_repeat = has_repeat * (
        window_words << _RepeatExtensions(marks).follow(replies, levels)
    )
    return marks.drop_columns("ladders").append_column(
        "longest_repeat", [longest_repeat]
    )


def _remove_spans(docs: pa.Table, verdicts: pa.Table) -> pa.Table:
    verdicts = verdicts.sort_by("row_id")
    original_texts = docs["text"].cast(pa.binary()).to_pylist()
    texts = [
        b"".join(_iter_retained_segments(text, spans))
        for text, spans in zip(original_texts, verdicts["removed"].to_pylist())
    ]
    metadata_columns = verdicts.select(["n_words", "removed", "longest_repeat"]).columns
    return pa.table(
        [
            docs["doc_id"],
            pa.array(texts, pa.binary()).view(pa.string()),
            *metadata_columns,
        ],
        schema=_RESULT_SCHEMA,
    )


def _iter_retained_segments(text: bytes, spans: Sequence[dict]) -> Iterator[bytes]:
    position = 0
    for span in spans:
        yield text[position : span["start_byte"]]
        position = span["end_byte"]
    yield text[position:]
