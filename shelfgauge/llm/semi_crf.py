"""A semi-Markov conditional random field over texts of any length (Sarawagi and Cohen, 2004).

A labelling splits the tokens into bounded-length entities and single non-entity tokens. Its score
is the sum of each entity's feature weights plus a transition weight for adjacent entities.
Features describe the whole span, such as its pattern, length and check digit, and its context.

Decoding processes every token, in overlapping chunks of bounded size. A segment is pruned only if
an upper bound derived from the model's weights proves it cannot be part of an optimal labelling.
"""

import re
import string
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfgauge.llm.arrays import (
    bounds_of,
    combined_hash,
    group_sums,
    group_indices,
    concat_ranges,
    factorize_rows,
)
from shelfgauge.llm.texts import (
    PUNCTUATION,
    WHITESPACE,
    Words,
    byte_classes,
    classify_bytes,
    get_utf8_buffers,
)
from shelfgauge.llm.word_memory import WordCache

MAX_ENTITY_TOKENS = 24
# Maximum number of plain words in an entity after its first token.
MAX_ENTITY_WORDS = 3

_NUM_FEATURE_BUCKETS = 2**18
_TOKENS_PER_BATCH = 8_192
_TOKENS_PER_CHUNK = 131_072
_CONTEXT_TOKENS = 3
# Features that depend only on the forms of a segment's tokens and their neighbours.
_FORM_FEATURES = [0, 1, 3, 4, 7, 8, 9, 10]
# Well above the rounding error from summing float32 weights in a different order.
_ROUNDING_TOLERANCE = 0.01
_TOKEN_PATTERN = re.compile(r"(\s*+)([^\W_]++|\S)")
_NUMBER_PATTERN = re.compile(r"[0-9 .-]+")
_DELIMITER_CLASSES = byte_classes(WHITESPACE + PUNCTUATION)
_CASE_SHAPE_TABLE = bytes.maketrans(
    string.ascii_letters.encode(), b"a" * 26 + b"A" * 26
)


class Span(NamedTuple):
    """An entity's kind and code point offsets, with `end` exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _token_shape(token: str) -> str:
    if token.isascii() and token.isdigit():
        return "9" * min(len(token), 24) + "+" * (len(token) == 3 and token > "255")
    if not token.isalnum():
        return token
    case = (
        "a"
        if token.islower()
        else "A" if token.isupper() else "Aa" if token.istitle() else "aA"
    )
    if token.isalpha():
        return case
    return f"{case}9:{len(token).bit_length()}"


class _Token(NamedTuple):
    """Feature inputs for a token and its leading whitespace. Strings are stored as hashes."""

    gap: int
    length: int
    word: int
    shape: int
    spaced_shape: int
    outline: int
    is_break: bool
    is_plain_word: bool
    may_open: bool
    may_close: bool
    n_digits: int
    is_at_sign: bool

    @classmethod
    def of(cls, whitespace: str, token: str) -> "_Token":
        spacing = "\n" if "\n" in whitespace else " " if whitespace else ""
        shape = _token_shape(token)
        outline = "w" if token.isalnum() else token
        texts = (token.lower(), shape, spacing + shape, spacing + outline)
        return cls(
            len(whitespace),
            len(token),
            *(zlib.crc32(text.encode()) for text in texts),
            is_break=spacing == "\n" or not token,
            is_plain_word=bool(whitespace) and token.isalpha(),
            may_open=token.isalnum() or token in ("+", "("),
            may_close=token.isalnum(),
            n_digits=sum(map(str.isdigit, token)),
            is_at_sign=token in ("@", "at"),
        )


def _hash_features(feature_id: int, *parts: np.ndarray) -> np.ndarray:
    return combined_hash(*parts, feature_id).view(np.int64) & (_NUM_FEATURE_BUCKETS - 1)


def _batch_start_positions(positions: np.ndarray) -> Iterator[np.ndarray]:
    return (
        positions[i : i + _TOKENS_PER_BATCH]
        for i in range(0, len(positions), _TOKENS_PER_BATCH)
    )


def _pieces(passages: pa.Array) -> Words:
    """Split passages before ASCII punctuation and whitespace; tokens keep leading whitespace."""
    data, offsets = get_utf8_buffers(passages)
    split_mask = (classify_bytes(data[1:], _DELIMITER_CLASSES) == 0) & (
        data[:-1] > 0x20
    )
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    split_mask[1:] &= data[:-2] != 0xC2
    split_mask[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return Words.cut(data, offsets, split_mask)


def _pack_tokens(tokens: Sequence[tuple[str, str]]) -> bytes:
    return b"".join(
        struct.pack(f"{len(_Token._fields)}I", *_Token.of(*token)) for token in tokens
    )


def _pack_pieces(pieces: np.ndarray) -> Iterator[bytes]:
    """Yield each piece's packed tokens. Plain words of one case pattern differ only in `word`."""
    templates = {}
    offset = 4 * _Token._fields.index("word")
    for piece in pieces:
        word = piece.lstrip().encode()
        if word.isalpha() and word != b"at":
            case_pattern = piece.encode().translate(_CASE_SHAPE_TABLE)
            if (template := templates.get(case_pattern)) is None:
                template = templates[case_pattern] = _pack_tokens(
                    _TOKEN_PATTERN.findall(piece)
                )
            yield template[:offset] + struct.pack(
                "I", zlib.crc32(word.lower())
            ) + template[offset + 4 :]
        else:
            yield _pack_tokens(_TOKEN_PATTERN.findall(piece.rstrip()))


def _encode_plain_words(pieces: pa.Array) -> tuple[np.ndarray, _Token]:
    """Return a mask of pieces that are one space plus an alphabetic word, and their token columns.

    These make up nearly all of a vocabulary and differ only in case, `length` and `word`.
    """

    def map_to_array(func, values, dtype=bool):
        return np.fromiter(map(func, values), dtype)

    is_candidate = pc.and_(pc.starts_with(pieces, " "), pc.not_equal(pieces, " at"))
    words = pc.utf8_slice_codeunits(pieces, 1).to_numpy(zero_copy_only=False)
    is_plain = is_candidate.to_numpy(zero_copy_only=False) & map_to_array(
        str.isalpha, words
    )
    words = words[is_plain]
    case_masks = [
        map_to_array(check, words) for check in (str.islower, str.isupper, str.istitle)
    ]
    templates = np.array(
        [_Token.of(" ", word) for word in ("a", "A", "Aa", "aA")], np.uint32
    )
    return is_plain, _Token(
        *templates.T.take(np.select(case_masks, [0, 1, 2], 3), axis=1)
    )._replace(
        length=map_to_array(len, words, np.uint32),
        word=map_to_array(
            zlib.crc32, map(str.encode, map(str.lower, words)), np.uint32
        ),
    )


def _build_token_table(
    pieces: pa.Array, cache: WordCache
) -> tuple[_Token, np.ndarray, np.ndarray]:
    """Return the token table for distinct pieces, with each piece's offset and token count."""
    is_plain, plain_tokens = _encode_plain_words(pieces)
    packed = cache.recall(
        pieces.filter(~is_plain).to_numpy(zero_copy_only=False), _pack_pieces
    )
    other_tokens = np.frombuffer(
        b"".join([_pack_tokens([("", "")]), *packed]), np.uint32
    )
    other_tokens = other_tokens.reshape(-1, len(_Token._fields))
    offsets, lengths = np.ones((2, len(pieces)), np.int64)
    lengths[~is_plain] = (
        np.fromiter(map(len, packed), np.int64) // other_tokens[0].nbytes
    )
    offsets[~is_plain] = 1 + bounds_of(lengths[~is_plain])[:-1]
    offsets[is_plain] = len(other_tokens) + np.arange(len(plain_tokens.word))
    return (
        _Token(*map(np.concatenate, zip(other_tokens.T, plain_tokens))),
        offsets,
        lengths,
    )


class _Lattice:
    """A flat token sequence for a batch of passages, each padded with empty tokens."""

    def __init__(
        self, passages: Sequence[str] | pa.Array, cache: WordCache | None = None
    ):
        if not isinstance(passages, pa.Array):
            passages = pa.array(passages, pa.large_string())
        self.passages = passages.to_pylist()
        pieces = _pieces(passages)
        # Each field is an array over the tokens of the distinct pieces; index 0 is the empty token.
        self.table, piece_offsets, lengths = _build_token_table(
            pieces.vocabulary, cache or WordCache()
        )
        # A token's form covers all of its attributes except its word and length.
        form_columns = (
            self.table.spaced_shape,
            self.table.n_digits,
            self.table.is_at_sign,
        )
        self.forms = factorize_rows(np.column_stack(form_columns))

        counts = lengths[pieces.ids]
        sizes = np.append(group_sums(counts, pieces.bounds), 0)
        self.bounds = bounds_of(sizes + _CONTEXT_TOKENS)
        self.owners = group_indices(sizes + _CONTEXT_TOKENS)
        self.ids = np.zeros(len(self.owners), np.int64)
        positions = concat_ranges(self.bounds[:-1] + _CONTEXT_TOKENS, sizes)
        self.ids[positions] = concat_ranges(piece_offsets[pieces.ids], counts)
        char_offsets = bounds_of((self.table.gap + self.table.length)[self.ids])
        self.ends = char_offsets[1:] - char_offsets[self.bounds[:-1]][self.owners]
        self.starts = self.ends - self.table.length[self.ids]

    def segments(
        self, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return first token, last token and feature buckets of candidates starting in a range."""
        chunk = _LatticeChunk(self, start, stop)
        first, last, features = chunk.segments(chunk.openers)
        return first + chunk.offset, last + chunk.offset, features


class _LatticeChunk:
    """A lattice range plus the context needed by entities starting in it, indexed from `offset`."""

    def __init__(self, lattice: _Lattice, start: int, stop: int):
        self.offset = max(start - _CONTEXT_TOKENS, 0)
        window = slice(self.offset, stop + MAX_ENTITY_TOKENS + _CONTEXT_TOKENS)
        self.lattice = lattice
        self.ids = lattice.ids[window]
        self.owners = lattice.owners[window]
        self.passages = lattice.passages
        self.starts = lattice.starts[window]
        self.ends = lattice.ends[window]
        self.tokens = _Token(*(column.take(self.ids) for column in lattice.table))
        self.breaks, self.plain = map(
            bounds_of, (self.tokens.is_break, self.tokens.is_plain_word)
        )
        self.digits, self.ats = map(
            bounds_of, (self.tokens.n_digits, self.tokens.is_at_sign)
        )
        start = start - self.offset
        stop = stop - self.offset
        self.openers = start + np.flatnonzero(self.tokens.may_open[start:stop])

    def ceilings(
        self,
        model: "SegmentModel",
        max_weights: np.ndarray,
        prune_threshold: float = -np.inf,
    ) -> np.ndarray:
        """Return an upper bound on segment scores, over all kinds, for each start position.

        `max_weights` holds each bucket's largest weight. Feature ids match `_features`. Segments
        are bounded individually only where a coarse bound on all of them exceeds `prune_threshold`.
        """
        table = self.lattice.table
        ids = self.ids
        words = self.tokens.word.astype(np.uint64)

        def get_max_weight(feature_id, *parts):
            return max_weights.take(_hash_features(feature_id, *parts))

        start_scores = get_max_weight(11, table.word).take(ids)
        start_scores[1:] += get_max_weight(14, table.word).take(ids[:-1])
        start_scores[2:] += get_max_weight(15, words[:-2], words[1:-1])
        start_scores[3:] += get_max_weight(16, words[:-3], words[1:-2], words[2:-1])
        end_scores = np.maximum(
            *(
                get_max_weight(13, table.word, table.shape, has_digits)
                for has_digits in (0, 1)
            )
        )
        end_scores = (end_scores + get_max_weight(12, table.word)).take(ids)

        start_scores = start_scores.take(self.openers)
        stops = self._stops()
        sequence_ids, form_scores, patterns = self._form_ceilings(model, stops)
        ranges = np.column_stack([self.openers, stops]).ravel()
        upper_bounds = np.maximum.reduceat(end_scores, ranges)[::2] + form_scores.max(
            axis=0
        ).take(sequence_ids)
        upper_bounds += (
            max_weights.max()
        )  # Bounds feature 6, which would need a hash per segment.

        active = np.flatnonzero(upper_bounds + start_scores > prune_threshold)
        upper_bounds[active], first, sequence_ids = (
            -np.inf,
            self.openers[active],
            sequence_ids[active],
        )
        prev_words = words[first - 1]
        max_offsets = (
            MAX_ENTITY_TOKENS - 1 - np.isfinite(form_scores)[::-1].argmax(axis=0)
        )
        for offset in range(MAX_ENTITY_TOKENS):
            scores = form_scores[offset].take(sequence_ids) + end_scores.take(
                first + offset, mode="clip"
            )
            scores += get_max_weight(6, patterns[offset].take(sequence_ids), prev_words)
            upper_bounds[active] = np.maximum(upper_bounds[active], scores)
            extendable = np.flatnonzero(max_offsets.take(sequence_ids) > offset)
            active, first, prev_words, sequence_ids = (
                x.take(extendable) for x in (active, first, prev_words, sequence_ids)
            )
        return upper_bounds + start_scores

    def _stops(self) -> np.ndarray:
        """Return the exclusive end limit for the segments at each start position."""
        tokens = self.tokens
        first = self.openers
        end = len(self.ids) - _CONTEXT_TOKENS
        break_limits = np.append(np.flatnonzero(tokens.is_break), end)[
            self.breaks[first + 1]
        ]
        word_limits = np.append(np.flatnonzero(tokens.is_plain_word), end)
        word_limits = word_limits.take(
            self.plain[first + 1] + MAX_ENTITY_WORDS, mode="clip"
        )
        return np.minimum(
            np.minimum(break_limits, word_limits), first + MAX_ENTITY_TOKENS
        )

    def _form_ceilings(
        self, model: "SegmentModel", stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return form sequence ids per start, and score bounds and patterns by length and id."""
        tokens, first = self.tokens, self.openers
        max_chars = int((self.ends[stops - 1] - self.starts[first]).max(initial=1))

        # A sequence covers the longest segment at a start, plus one token before and two after.
        forms = self.lattice.forms
        sizes = stops - first + 3
        forms = forms.astype(np.min_scalar_type(forms.max())).take(self.ids)
        buffers = bounds_of(sizes) * forms.itemsize, forms.take(
            concat_ranges(first - 1, sizes)
        )
        sequences = pa.Array.from_buffers(
            pa.large_binary(), len(first), [None, *map(pa.py_buffer, buffers)]
        ).dictionary_encode()
        sequence_ids = sequences.indices.to_numpy()
        representatives = np.empty(len(sequences.dictionary), np.int64)
        representatives[sequence_ids] = first

        form_scores = np.full(
            (MAX_ENTITY_TOKENS, len(representatives)), -np.inf, model.weights.dtype
        )
        patterns = np.zeros(form_scores.shape, np.uint64)
        # Forms determine whether a segment can have a check digit, but not whether it is valid.
        luhn_scores = model.weights[_hash_features(2, np.arange(3))]
        luhn_scores = np.array([luhn_scores[0], luhn_scores.max(axis=0)])
        for batch in _batch_start_positions(representatives):
            start, last, pattern, outline = self._extents(batch)
            features = self._features(start, last, pattern, outline, _FORM_FEATURES)
            shapes = np.column_stack([tokens.shape[start], tokens.shape[last]])
            pair_ids = factorize_rows(shapes)
            shapes = shapes[np.unique(pair_ids, return_index=True)[1]].T
            length_bins = np.indices((max_chars.bit_length(), shapes.shape[1]))[0] + 1
            length_scores = model.weights[_hash_features(5, length_bins, *shapes)].max(
                axis=0
            )
            scores = model.scores(features) + length_scores.take(pair_ids, axis=0)
            scores += luhn_scores.take(self._is_card_sized(start, last), axis=0)
            indices = last - start, sequence_ids[np.searchsorted(first, start)]
            form_scores[indices], patterns[indices] = (
                reduce(np.maximum, scores.T),
                pattern,
            )
        return sequence_ids.astype(np.int64), form_scores, patterns

    def segments(
        self, start_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return first token, last token and feature buckets of candidates at `start_positions`."""
        first, last, pattern, outline = self._extents(start_positions)
        return first, last, self._features(first, last, pattern, outline)

    def _extents(self, start_positions: np.ndarray) -> tuple[np.ndarray, ...]:
        tokens, segments = self.tokens, []
        first = last = start_positions
        pattern, outline = tokens.shape[first].astype(np.uint64), np.zeros(
            len(first), np.uint64
        )
        for _ in range(MAX_ENTITY_TOKENS):
            can_end = tokens.may_close[last] > 0
            segments.append(
                [values[can_end] for values in (first, last, pattern, outline)]
            )
            last = last + 1
            within_limits = (self.breaks[last + 1] == self.breaks[first + 1]) & (
                self.plain[last + 1] - self.plain[first + 1] <= MAX_ENTITY_WORDS
            )
            if not within_limits.any():
                break
            first, last = first[within_limits], last[within_limits]
            pattern = combined_hash(pattern[within_limits], tokens.spaced_shape[last])
            outline = combined_hash(outline[within_limits], tokens.outline[last])
        return tuple(map(np.concatenate, zip(*segments)))

    def _is_card_sized(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        n_digits = self.digits[last + 1] - self.digits[first]
        return (
            (n_digits >= 13)
            & (n_digits <= 19)
            & (self.plain[last + 1] == self.plain[first + 1])
        )

    def _features(
        self, first, last, pattern, outline, feature_ids: Sequence[int] = ()
    ) -> np.ndarray:
        words = self.tokens.word
        shapes = self.tokens.shape
        spaced_shapes = self.tokens.spaced_shape
        n_digits, n_at_signs = (
            counts[last + 1] - counts[first] for counts in (self.digits, self.ats)
        )
        n_words = self.plain[last + 1] - self.plain[first + 1]
        length_bins = np.frexp(self.ends[last] - self.starts[first])[1]
        luhn_status = np.zeros(len(first), np.int64)
        for i in np.flatnonzero(self._is_card_sized(first, last)):
            text = self.passages[self.owners[first[i]]][
                self.starts[first[i]] : self.ends[last[i]]
            ]
            if _NUMBER_PATTERN.fullmatch(text):
                luhn_status[i] = 1 + passes_luhn(re.sub("[^0-9]", "", text))
        features = (
            (pattern,),
            (outline, n_words),
            (luhn_status,),
            (np.minimum(n_digits, 24), n_words),
            (n_at_signs, n_words, shapes[last]),
            (length_bins, shapes[first], shapes[last]),
            (pattern, words[first - 1]),
            (pattern, shapes[first - 1], spaced_shapes[first]),
            (pattern, spaced_shapes[last + 1]),
            (shapes[first - 1], spaced_shapes[first]),
            (shapes[last], spaced_shapes[last + 1], spaced_shapes[last + 2]),
            (words[first],),
            (words[last],),
            (words[last], shapes[last], n_digits > 0),
            (words[first - 1],),
            (words[first - 2], words[first - 1]),
            (words[first - 3], words[first - 2], words[first - 1]),
        )
        return np.array(
            [
                _hash_features(i, *features[i])
                for i in feature_ids or range(len(features))
            ]
        )


@dataclass
class SegmentModel:
    """Feature weights per bucket and entity kind, and transition weights for adjacent entities."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    _memory: WordCache = field(
        default_factory=WordCache, init=False, repr=False, compare=False
    )

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        epochs: int = 6,
        batch_size: int = 100,
    ) -> "SegmentModel":
        """Maximise the conditional likelihood of labelled passages using AdaGrad.

        A passage's spans must not overlap. Spans that match no candidate count as non-entity text.
        """
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        if not kinds:
            raise ValueError("the examples hold no entity")
        model = cls(
            kinds,
            np.zeros((_NUM_FEATURE_BUCKETS, len(kinds))),
            np.zeros((len(kinds),) * 2),
        )
        batches = [
            _TrainingBatch(examples[start : start + batch_size], kinds)
            for start in range(0, len(examples), batch_size)
        ]
        weight_accumulator, transition_accumulator = map(
            np.zeros_like, (model.weights, model.transitions)
        )
        for batch in batches * epochs:
            weight_grads, transition_grads = batch.gradients(model)
            for params, accumulator, indices, gradient in (
                (model.weights, weight_accumulator, batch.slots, weight_grads),
                (model.transitions, transition_accumulator, ..., transition_grads),
            ):
                accumulator[indices] += gradient**2
                params[indices] += gradient / np.sqrt(accumulator[indices] + 1)
        return cls(kinds, model.weights.astype(np.float32), model.transitions)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return each segment's score for each entity kind."""
        return sum(self.weights.take(buckets, axis=0) for buckets in features)

    def decode(
        self, passages: Sequence[str] | pa.Array, margin: float = 0.0
    ) -> Iterator[tuple[int, Span]]:
        """Yield (passage index, span) for each entity in the highest-scoring labelling.

        `margin` is subtracted from every entity's score, trading recall for precision.
        """
        lattice = _Lattice(passages, self._memory)
        # A segment this far below the non-entity score of 0 cannot be in an optimal labelling.
        min_score = -2 * max(self.transitions.max(), 0)
        prune_threshold = min_score + margin - _ROUNDING_TOLERANCE
        max_weights = reduce(np.maximum, self.weights.T)
        candidates = []
        for start in range(0, len(lattice.owners), _TOKENS_PER_CHUNK):
            chunk = _LatticeChunk(lattice, start, start + _TOKENS_PER_CHUNK)
            is_viable = (
                chunk.ceilings(self, max_weights, prune_threshold) > prune_threshold
            )
            for first, last, features in map(
                chunk.segments, _batch_start_positions(chunk.openers[is_viable])
            ):
                first = first + chunk.offset
                last = last + chunk.offset
                scores = self.scores(features) - margin
                rows, kinds = np.nonzero(scores > min_score)
                columns = (first[rows], last[rows], kinds, scores[rows, kinds])
                candidates += zip(*(column.tolist() for column in columns))
        for first, last, kind in self._best_path(sorted(candidates)):
            span = Span(
                self.kinds[kind], int(lattice.starts[first]), int(lattice.ends[last])
            )
            yield int(lattice.owners[first]), span

    def _best_path(self, candidates: list[tuple]) -> list[tuple]:
        """Run Viterbi decoding over (first, last, kind, score) segments sorted by `first`."""
        paths_by_end = defaultdict(list)
        backpointers = []
        best_outside = (0.0, -1)
        frontier = 0
        for index, (first, last, kind, score) in enumerate(candidates):
            for token in range(
                frontier, min(first - 1, frontier + MAX_ENTITY_TOKENS + 1)
            ):
                best_outside = max([best_outside, *paths_by_end.pop(token, ())])
            frontier = first - 1
            adjacent_paths = (
                (total + self.transitions[candidates[prev_index][2], kind], prev_index)
                for total, prev_index in paths_by_end.get(first - 1, ())
            )
            total, prev_index = max([best_outside, *adjacent_paths])
            backpointers.append(prev_index)
            paths_by_end[last].append((total + score, index))
        _, index = max(
            [best_outside, *(path for paths in paths_by_end.values() for path in paths)]
        )
        path = []
        while index >= 0:
            path.append(candidates[index][:3])
            index = backpointers[index]
        return path[::-1]


class _TrainingBatch:
    """Labelled passages and their candidate segments, indexed by position, length and passage."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], kinds: tuple[str, ...]
    ):
        lattice = _Lattice([text for text, _ in examples])
        first, last, self.features = lattice.segments(0, len(lattice.owners))
        passage_ids = lattice.owners[first]
        self.places = (
            first - lattice.bounds[passage_ids] - _CONTEXT_TOKENS,
            last - first,
            passage_ids,
        )
        self.shape = (
            np.diff(lattice.bounds).max() - _CONTEXT_TOKENS,
            MAX_ENTITY_TOKENS,
            len(examples),
        )
        self.slots, self.slot_numbers = np.unique(
            self.features.ravel(), return_inverse=True
        )

        extents = zip(
            passage_ids.tolist(),
            lattice.starts[first].tolist(),
            lattice.ends[last].tolist(),
        )
        index_by_extent = {extent: index for index, extent in enumerate(extents)}
        self.gold = np.zeros((len(first), len(kinds)))
        self.gold_transitions = np.zeros((len(kinds), len(kinds)))
        kind_by_end = {}
        for passage_id, (_, spans) in enumerate(examples):
            for span in sorted(spans, key=lambda span: span.start):
                if (
                    index := index_by_extent.get((passage_id, span.start, span.end))
                ) is not None:
                    kind = kind_by_end[last[index]] = kinds.index(span.kind)
                    self.gold[index, kind] = 1
                    if first[index] - 1 in kind_by_end:
                        self.gold_transitions[kind_by_end[first[index] - 1], kind] += 1

    def gradients(self, model: SegmentModel) -> tuple[np.ndarray, np.ndarray]:
        """Compute observed minus expected feature counts using the forward-backward algorithm."""
        n_tokens, max_length, n_passages = self.shape
        n_labels = len(model.kinds) + 1
        # Label 0 is the non-entity label. Passages are short, so log-space sums are unnecessary.
        potentials = np.zeros((*self.shape, n_labels))
        potentials[:, 0, :, 0] = 1
        potentials[*self.places, 1:] = np.exp(
            np.minimum(model.scores(self.features), 40)
        )
        transition_potentials = np.ones((n_labels, n_labels))
        transition_potentials[1:, 1:] = np.exp(model.transitions)

        forward, backward = np.zeros(
            (2, n_tokens + max_length + 1, n_passages, n_labels)
        )
        forward[0, :, 0] = backward[n_tokens] = 1
        for t in range(n_tokens):
            forward[t + 1 : t + 1 + max_length] += (
                forward[t] @ transition_potentials
            ) * potentials[t]
        suffix_potentials = np.zeros((n_tokens, n_passages, n_labels))
        for t in reversed(range(n_tokens)):
            suffix_potentials[t] = (
                potentials[t] * backward[t + 1 : t + 1 + max_length]
            ).sum(axis=0)
            backward[t] = suffix_potentials[t] @ transition_potentials.T
        forward /= backward[0, :, :1]

        starts, last_offsets, passage_ids = self.places
        prefix_potentials = (forward @ transition_potentials)[
            starts, passage_ids
        ] * potentials[self.places]
        residuals = (
            self.gold
            - (prefix_potentials * backward[starts + last_offsets + 1, passage_ids])[
                :, 1:
            ]
        )
        weight_grads = [
            np.bincount(self.slot_numbers, np.tile(column, len(self.features)))
            for column in residuals.T
        ]
        expected_transitions = (
            np.einsum("tpa,tpb->ab", forward[:n_tokens], suffix_potentials)
            * transition_potentials
        )
        return (
            np.column_stack(weight_grads),
            self.gold_transitions - expected_transitions[1:, 1:],
        )
