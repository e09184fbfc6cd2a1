"""Candidate segment generation and span-level feature extraction for a batch of texts.

Every kind of PII contains an anchor: a digit, an at sign, or consecutive capitalised words.
Each text is scanned in full for anchors. A candidate is any run of up to `MAX_TOKENS` tokens
within one line that overlaps an anchor.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import regex

from furrow.llm.batches import sizes_to_offsets, splitmix64_mix
from furrow.llm.pii.patterns import VALIDATED_KINDS
from furrow.llm.spans import Span

KINDS = (*VALIDATED_KINDS, "name", "address", "birth_date", "national_id")
MAX_TOKENS = 12
FEATURE_SLOTS = 1 << 17

# Gazetteers, each with its own token shape: titles, common given names, street types and months.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sra")
GIVEN_NAMES = (
    *(
        "Ahmed",
        "Alice",
        "Anna",
        "Carlos",
        "Carmen",
        "Claire",
        "Daniel",
        "David",
        "Elizabeth",
    ),
    *(
        "Emma",
        "Fatima",
        "Isabel",
        "James",
        "Jane",
        "Jennifer",
        "John",
        "José",
        "Juan",
        "Julia",
    ),
    *(
        "Klaus",
        "Linda",
        "Lukas",
        "Maria",
        "Marie",
        "Mary",
        "Michael",
        "Mohammed",
        "Olga",
        "Paul",
    ),
    *(
        "Peter",
        "Pierre",
        "Priya",
        "Robert",
        "Sarah",
        "Sophie",
        "Susan",
        "Thomas",
        "William",
    ),
)
STREET_WORDS = (
    "Street",
    "Road",
    "Avenue",
    "Lane",
    "Drive",
    "Boulevard",
    "Court",
    "Square",
)
MONTHS = (
    *(
        "January",
        "February",
        "March",
        "April",
        "May",
        "June",
        "July",
        "August",
        "September",
    ),
    *("October", "November", "December"),
)

_CAPITALISED = r"\p{Lu}\p{Ll}+"
ANCHOR = rf"[0-9@]+|[\[(]at[\])]|(?:(?:{'|'.join(TITLES)})\. |{_CAPITALISED} )+{_CAPITALISED}"

_ANCHOR = regex.compile(ANCHOR)
_TOKEN = regex.compile(r"\p{L}+|[0-9]+|\n|\S")
_CONTEXT_CHARS = 64
_CANDIDATE_BATCH_SIZE = 1 << 16

_BREAK, _MARK, _LOWER, _CAPITAL, _MIXED, _TITLE, _GIVEN, _STREET, _MONTH, _DIGITS = (
    range(10)
)
_GAZETTEER_SHAPES = {
    **dict.fromkeys(TITLES, _TITLE),
    **dict.fromkeys(GIVEN_NAMES, _GIVEN),
    **dict.fromkeys(STREET_WORDS, _STREET),
    **dict.fromkeys(MONTHS, _MONTH),
}
_TOKEN_FIELDS = [
    ("start", "i8"),
    ("end", "i8"),
    ("shape", "u1"),
    ("form", "u4"),
    ("word", "u4"),
]


@dataclass(frozen=True)
class Candidates:
    """Candidate segments, each with a start token, token count and row of hashed feature indices."""

    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class Lattice:
    """Tokens in the context windows around anchors, as flat arrays with breaks between windows.

    Character offsets are global, as if the texts were joined with a one-character separator.
    """

    def __init__(self, texts: Sequence[str], validated_spans: Sequence[Sequence[Span]]):
        self._origins = sizes_to_offsets([len(text) + 1 for text in texts])
        anchors = [[match.span() for match in _ANCHOR.finditer(text)] for text in texts]
        self.tokens = np.fromiter(self._tokenise(texts, anchors), _TOKEN_FIELDS)
        self.is_break = self.tokens["shape"] == _BREAK
        self._anchored = self._coverage(*self._token_ranges(anchors))
        starts, ends, labels = self.segments_of(validated_spans)
        self._checked = self._coverage(starts, ends)
        self._checked_end, self._checked_label = np.zeros(
            (2, len(self.tokens)), np.int64
        )
        self._checked_end[starts], self._checked_label[starts] = ends, labels

    def segments_of(self, spans: Sequence[Sequence[Span]]) -> tuple[np.ndarray, ...]:
        """Convert per-text spans to start tokens, end tokens and labels (0 means non-entity)."""
        labels = [
            KINDS.index(kind) + 1 for text_spans in spans for kind, _, _ in text_spans
        ]
        ranges = self._token_ranges(
            [[span[1:] for span in text_spans] for text_spans in spans]
        )
        return *ranges, np.array(labels, np.int64)

    def span_of(self, start_token: int, end_token: int, label: int) -> tuple[int, Span]:
        """Return the index of the text containing a segment and its character span in that text."""
        start_char = self.tokens["start"][start_token]
        end_char = self.tokens["end"][end_token - 1]
        text_idx = int(np.searchsorted(self._origins, start_char, "right")) - 1
        text_offset = self._origins[text_idx]
        return text_idx, (
            KINDS[label - 1],
            int(start_char - text_offset),
            int(end_char - text_offset),
        )

    def touches_checked(
        self, start_token: np.ndarray | int, end_token: np.ndarray | int
    ) -> np.ndarray:
        """Return whether each segment overlaps a validated span."""
        return self._checked[end_token] > self._checked[start_token]

    def candidates(self) -> Iterator[Candidates]:
        """Yield all candidates in bounded batches, extending spans by one token per pass."""
        tokens = self.tokens
        break_counts = sizes_to_offsets(self.is_break)
        no_space_before = (
            np.append(False, tokens["start"][1:] == tokens["end"][:-1]) & ~self.is_break
        )
        no_space_before[1:] &= ~self.is_break[:-1]
        word = tokens["word"].astype(np.uint64)
        form = tokens["form"].astype(np.uint64)
        form_with_spacing = form * np.uint64(2) + no_space_before
        digit_counts = sizes_to_offsets(
            (tokens["end"] - tokens["start"]) * (tokens["shape"] == _DIGITS)
        )
        all_starts = np.flatnonzero(~self.is_break)
        for offset in range(0, len(all_starts), _CANDIDATE_BATCH_SIZE):
            starts = all_starts[offset : offset + _CANDIDATE_BATCH_SIZE]
            sequence_hash = form[starts]
            shape_mask = np.zeros(len(starts), np.uint64)
            for length in range(1, MAX_TOKENS + 1):
                has_no_break = break_counts[starts + length] == break_counts[starts]
                starts = starts[has_no_break]
                sequence_hash = sequence_hash[has_no_break]
                shape_mask = shape_mask[has_no_break]
                last_indices = starts + length - 1
                sequence_hash = (
                    _hash_feature_pair(sequence_hash, form_with_spacing[last_indices])
                    if length > 1
                    else sequence_hash
                )
                shape_mask |= np.uint64(1) << tokens["shape"][last_indices]
                has_anchor = self._anchored[last_indices + 1] > self._anchored[starts]
                start = starts[has_anchor]
                last = last_indices[has_anchor]
                shapes = shape_mask[has_anchor]
                pattern_feature = np.where(
                    self._checked_end[start] == last + 1,
                    self._checked_label[start] + 1,
                    self.touches_checked(start, last + 1),
                )
                feature_columns = [
                    _hash_feature_pair(shapes, length),
                    _hash_feature_pair(sequence_hash[has_anchor], pattern_feature),
                    _hash_feature_pair(
                        np.minimum(digit_counts[last + 1] - digit_counts[start], 24),
                        pattern_feature,
                    ),
                    pattern_feature,
                    _hash_feature_pair(form[start], form[last]),
                    word[start],
                    word[last],
                    _hash_feature_pair(form[start - 1], no_space_before[start]),
                    _hash_feature_pair(form[last], form_with_spacing[last + 1]),
                    _hash_feature_pair(
                        form_with_spacing[last + 1], no_space_before[last + 2]
                    ),
                    word[start - 1],
                    word[start - 2],
                    _hash_feature_pair(word[start - 2], word[start - 1]),
                    _hash_feature_pair(word[start - 1], shapes),
                    _hash_feature_pair(
                        _hash_feature_pair(form[start - 2], form[start - 1]), shapes
                    ),
                ]
                feature_hashes = [
                    _hash_feature_pair(column, index)
                    for index, column in enumerate(feature_columns)
                ]
                features = (
                    np.stack(feature_hashes, axis=1) % np.uint64(FEATURE_SLOTS)
                ).astype(np.int32)
                yield Candidates(start, np.full(len(start), length), features)

    def _tokenise(
        self, texts: Sequence[str], anchors: Sequence[list]
    ) -> Iterator[tuple]:
        yield from [(0, 0, _BREAK, 0, 0)] * 2
        for text, text_anchors, offset in zip(texts, anchors, self._origins.tolist()):
            for start, end in _merge_context_windows(text_anchors, len(text)):
                for token in _TOKEN.finditer(text, start, end):
                    yield offset + token.start(), offset + token.end(), *_extract_token_features(
                        token[0]
                    )
                yield from [(offset + end, offset + end, _BREAK, 0, 0)] * 2

    def _token_ranges(
        self, spans: Sequence[Sequence[tuple]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each text's (start, end) character spans to the token ranges they overlap."""
        text_offsets = np.repeat(
            self._origins[:-1],
            np.array([len(text_spans) for text_spans in spans], np.int64),
        )
        starts, ends = (
            np.array([span for text_spans in spans for span in text_spans], np.int64)
            .reshape(-1, 2)
            .T
        )
        return (
            np.searchsorted(self.tokens["end"], starts + text_offsets, "right"),
            np.searchsorted(self.tokens["start"], ends + text_offsets),
        )

    def _coverage(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return, for each position, the number of preceding tokens covered by the given ranges."""
        size = len(self.tokens) + 1
        depth = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        return sizes_to_offsets(depth[:-1] > 0)


def _merge_context_windows(
    anchors: Sequence[tuple[int, int]], text_length: int
) -> list[list[int]]:
    windows = []
    for start, end in anchors:
        window_start = max(start - _CONTEXT_CHARS, 0)
        window_end = min(end + _CONTEXT_CHARS, text_length)
        if windows and window_start <= windows[-1][1]:
            windows[-1][1] = window_end
        else:
            windows.append([window_start, window_end])
    return windows


def _extract_token_features(token: str) -> tuple[int, int, int]:
    """Return a token's shape, form (shape refined by symbol or digit count) and word feature."""
    if token == "\n":
        return _BREAK, 0, 0
    if "0" <= token[0] <= "9":
        return _DIGITS, _DIGITS + min(len(token), 20), min(len(token), 20)
    word_hash = zlib.crc32(token.lower().encode())
    if not token.isalpha():
        return _MARK, word_hash, word_hash
    case_shape = _LOWER if token.islower() else _CAPITAL if token.istitle() else _MIXED
    shape = _GAZETTEER_SHAPES.get(token, case_shape)
    return shape, shape, word_hash


def _hash_feature_pair(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Combine two features into a single hash."""
    left_hash = splitmix64_mix(left.astype(np.uint64) + np.uint64(1))
    return splitmix64_mix(left_hash + np.asarray(right).astype(np.uint64))
