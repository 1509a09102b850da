"""Parse a SentencePiece model and find the best segmentation of a string into its pieces."""

import io
import math
import struct
from collections import deque
from collections.abc import Iterator, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise

from sentencepiece import SentencePieceProcessor

# The character that represents a space in pieces, and the piece types defined by the model format.
SPACE_MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Protobuf field numbers for the model, a piece, the trainer spec and the normalizer spec, respectively.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE_FIELD = 3
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
# Model type enum value for byte-pair encoding (BPE).
BPE_MODEL_TYPE = 2

PAIR_CACHE_SIZE = 1 << 18


class AhoCorasickAutomaton:
    """An Aho-Corasick automaton whose states are the prefixes of the pieces. State 0 is the root (empty prefix).

    Attributes:
        moves: Transitions for each state, mapping a character to the next state.
        fallbacks: Failure link for each state: its longest proper suffix that is also a state.
        outputs: Output link for each state: its longest suffix (including itself) that is a complete piece, or 0.
        pieces: For each terminal state: the piece's length, score and ID, and the output link to the next shorter match.
    """

    def __init__(self, pieces: Mapping[str, tuple[float, int]]):
        self.moves: list[dict[str, int]] = [{}]
        terminals = {
            self._insert(text): (len(text), score, piece_id)
            for text, (score, piece_id) in pieces.items()
        }
        self.fallbacks, self.outputs = [0] * len(self.moves), [0] * len(self.moves)
        self.pieces: list[tuple[int, float, int, int] | None] = [None] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            state = queue.popleft()
            output_link = self.outputs[self.fallbacks[state]]
            self.outputs[state] = state if state in terminals else output_link
            if state in terminals:
                self.pieces[state] = (*terminals[state], output_link)
            for character, next_state in self.moves[state].items():
                self.fallbacks[next_state] = self.step(self.fallbacks[state], character)
                queue.append(next_state)

    def step(self, state: int, character: str) -> int:
        while state and character not in self.moves[state]:
            state = self.fallbacks[state]
        return self.moves[state].get(character, 0)

    def _insert(self, text: str) -> int:
        state = 0
        for character in text:
            state = self.moves[state].setdefault(character, len(self.moves))
            if state == len(self.moves):
                self.moves.append({})
        return state


class SentencePieceModel:
    """The pieces, scores and normalization settings parsed from a `.model` file."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        fields = list(_parse_protobuf_fields(serialized))
        pieces = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        self.texts = [
            piece[PIECE_TEXT].decode().replace(SPACE_MARKER, " ") for piece in pieces
        ]
        self.scores = [
            struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0] for piece in pieces
        ]
        self.kinds = [piece.get(PIECE_KIND, NORMAL) for piece in pieces]

        normalizer = dict(_parse_protobuf_fields(dict(fields).get(NORMALIZER, b"")))
        self.prefix = " " if normalizer.get(ADD_DUMMY_PREFIX, True) else ""
        self._rewrites = bool(
            normalizer.get(CHARACTER_MAP) or normalizer.get(REMOVE_EXTRA_SPACES, True)
        )
        self._unknown_id = self.kinds.index(UNKNOWN)
        self._unknown_score = (
            min(self.scores[i] for i in self._ids_of(NORMAL)) - UNKNOWN_PENALTY
        )
        self._byte_ids = {int(self.texts[i][1:-1], 16): i for i in self._ids_of(BYTE)}
        self._matchable = {
            self.texts[i]: (self.scores[i], i)
            for i in self._ids_of(NORMAL, USER_DEFINED)
        }
        self._is_byte_pair = (
            dict(_parse_protobuf_fields(dict(fields).get(TRAINER, b""))).get(
                MODEL_TYPE_FIELD
            )
            == BPE_MODEL_TYPE
        )
        self._stays_cut = lru_cache(PAIR_CACHE_SIZE)(self._merging_leaves_cut)

    @cached_property
    def automaton(self) -> AhoCorasickAutomaton:
        return AhoCorasickAutomaton(self._matchable)

    @cached_property
    def spellings(self) -> list[bytes]:
        """The UTF-8 bytes of every piece that can match input text."""
        return [text.encode() for text in self._matchable]

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The decoded bytes for each token ID."""
        overrides = {CONTROL: "", UNKNOWN: " ⁇ "}
        surfaces = [
            overrides.get(kind, text).encode()
            for kind, text in zip(self.kinds, self.texts)
        ]
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        return surfaces

    def normalized(self, text: str) -> str:
        if self._rewrites:
            return self._processor.normalize(text).replace(SPACE_MARKER, " ")
        return text and self.prefix + text

    def best_ids(self, text: str) -> list[int]:
        """Return the token IDs of the highest-scoring segmentation of normalized text, using single-pass Viterbi.

        After each character, the output links list exactly the pieces that end there, longest first, and each relaxes
        that position's best score. Ties go to the longer piece. An out-of-vocabulary character falls back to byte
        tokens, or to the unknown ID if the model has no byte fallback.

        In a BPE model, scores define merge priority, and a segmentation matches the BPE output if and only if every
        pair of adjacent pieces is tokenized the same way in isolation (Berglund and van der Merwe, 2023). A BPE piece
        therefore relaxes a position only if this holds for it and the preceding piece.
        """
        step = self.automaton.step
        outputs = self.automaton.outputs
        pieces = self.automaton.pieces
        state = 0
        best_scores = [0.0]
        starts = [0]
        last_ids = [None]
        for end, character in enumerate(text, start=1):
            state = step(state, character)
            score = -math.inf
            best_start = end - 1
            best_id = None
            link = outputs[state]
            while link:
                length, piece_score, piece_id, link = pieces[link]
                start = end - length
                if self._is_byte_pair:
                    if not self._stays_cut(text[starts[start] : end], length):
                        continue
                    link = 0
                if best_scores[start] + piece_score > score:
                    score = best_scores[start] + piece_score
                    best_start = start
                    best_id = piece_id
            if best_id is None or (
                best_scores[-1] + self._unknown_score > score and not self._is_byte_pair
            ):
                score = best_scores[-1] + self._unknown_score
                best_start = end - 1
                best_id = None
            best_scores.append(score)
            starts.append(best_start)
            last_ids.append(best_id)

        ids, end = [], len(text)
        while end:
            ids += (
                reversed(self._spelled_out(text[end - 1]))
                if last_ids[end] is None
                else [last_ids[end]]
            )
            end = starts[end]
        return ids[::-1]

    def _merging_leaves_cut(self, text: str, last_length: int) -> bool:
        """Return whether BPE merging reduces `text` to at most two pieces, the last with length `last_length`."""
        symbols, no_match = list(text), (-math.inf, 0)
        while len(symbols) > 1:
            scores = [
                self._matchable.get(left + right, no_match)[0]
                for left, right in pairwise(symbols)
            ]
            if max(scores) == -math.inf:
                break
            merge_idx = scores.index(max(scores))
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return len(symbols) <= 2 and len(symbols[-1]) == last_length

    def _spelled_out(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )

    def _ids_of(self, *kinds: int) -> list[int]:
        return [piece_id for piece_id, kind in enumerate(self.kinds) if kind in kinds]

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )


def _read_varint(stream: io.BytesIO) -> int:
    value, shift = 0, 0
    while (byte := stream.read(1)[0]) >= 0x80:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
    return value | byte << shift
