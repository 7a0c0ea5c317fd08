"""SentencePiece BPE encoding and decoding using dynamic programming over prefixes.

Two pieces are compatible if BPE-encoding their concatenation yields the same two pieces. A piece
sequence is the encoding of its text if and only if all adjacent pairs are compatible. Each prefix
therefore has a unique last piece: of the pieces ending at that position, the one compatible with
the last piece of the preceding prefix. An Aho-Corasick automaton finds the pieces ending at each
position, a forward pass fills the table, and backtracking recovers the token IDs. Merges are never
applied to the text itself, and the running time is linear in its length.
"""

import math
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from hooptrace.llm.batches import map_values, text_bytes

_SPACE_MARKER = "▁"
_WORD_CACHE_SIZE = 2**19
_PAIR_CACHE_SIZE = 2**20
_MAX_CACHED_WORD_LENGTH = 48


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary of a SentencePiece model, with the space marker stored as a plain space.

    No piece crosses a ``word_pattern`` match boundary, so each match can be encoded independently.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    end_id: int
    surfaces: list[bytes]
    word_pattern: str

    @classmethod
    def load(
        cls, model: str = "piece_bpe_32k.model", model_dir: str | None = None
    ) -> "Vocabulary":
        """Load a BPE model with byte fallback and no normalization other than a leading space.

        ``model_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. The model file is only
        needed on the driver.
        """
        path = os.path.join(
            os.environ["TOKENIZER_DIR"] if model_dir is None else model_dir, model
        )
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " ﬁ  A\t"
        if processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
            raise ValueError(f"{path} normalises its input, which is not supported")
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError(f"{path} has no byte fallback")

        ids, surfaces = {}, []
        for token_id in range(len(processor)):
            if processor.is_byte(token_id):
                surfaces.append(bytes([byte_ids.index(token_id)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                piece = processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
                ids[piece] = token_id
                surfaces.append(piece.encode())
        if (
            any(" " in piece.lstrip(" ") for piece in ids)
            or not set("".join(ids)) <= ids.keys()
        ):
            raise ValueError(
                f"{path} has pieces that span words or hold unknown characters"
            )
        scores = {
            piece: processor.get_score(token_id) for piece, token_id in ids.items()
        }
        return cls(
            ids,
            scores,
            byte_ids,
            processor.eos_id(),
            surfaces,
            _build_word_pattern(ids),
        )


def _build_word_pattern(pieces: Iterable[str]) -> str:
    """Build the pre-tokenization regex: leading spaces, then a run of letters or of non-letters.

    Letters are a-z plus any character transitively connected to them through a shared piece.
    """
    charsets = [set(piece) - {" "} for piece in pieces]
    letters, reachable = set(), set(string.ascii_lowercase)
    while reachable != letters:
        letters, reachable = reachable, reachable.union(
            *(cs for cs in charsets if cs & reachable)
        )
    char_class = re.escape("".join(sorted(letters)))
    return f" *+(?:[{char_class}]+|[^ {char_class}]+)| +"


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class _LoadingCache(dict):
    """A dict that calls ``loader`` to compute and store missing values. Hits incur no call."""

    __slots__ = ("_fill",)

    def __init__(self, loader: Callable[[dict, str], object]):
        self._fill = loader

    def __missing__(self, key: str) -> object:
        return self._fill(self, key)


class _PairCompatibilityCache:
    """Bounded cache of piece-pair compatibility, accessed as ``may_follow[right][left]``."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._merges = cache(self._merges)
        self._tested = 0
        self.may_follow = {
            piece: _LoadingCache(partial(self._remember, piece)) for piece in scores
        }

    def _remember(self, right: str, pair_cache: dict, left: str) -> bool:
        self._tested += 1
        if self._tested % _PAIR_CACHE_SIZE == 0:
            for memo in self.may_follow.values():
                memo.clear()
        pair_cache[left] = self._compatible(left, right)
        return pair_cache[left]

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority.

        The highest-scoring pair merges first, with ties going to the leftmost pair.
        """
        left_steps = self._merges(left)
        right_steps = self._merges(right)
        if right_steps[-1][1] != right:
            return False
        if not left:
            return True
        i = j = 0
        while True:
            (left_score, _, left_tail), (right_score, right_head, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(left_tail + right_head, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first part, last part) for each BPE merge step of a piece."""
        parts, steps = list(piece) or [""], []
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(parts)]
            best_score = max(scores, default=-math.inf)
            steps.append((best_score, parts[0], parts[-1]))
            if best_score == -math.inf:
                return steps
            pos = scores.index(best_score)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


class PrefixTable:
    """Encodes a word, or any other string, by dynamic programming over its prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self._byte_ids = vocabulary.byte_ids
        self._packed = {
            piece: _pack_ids([token_id]) for piece, token_id in vocabulary.ids.items()
        }
        self._automaton = ahocorasick.Automaton()
        for piece, may_follow in _PairCompatibilityCache(
            vocabulary.scores
        ).may_follow.items():
            self._automaton.add_word(piece, (piece, len(piece), may_follow))
        self._automaton.make_automaton()

    def last_pieces(self, word: str) -> list[str]:
        """Return each prefix's last piece, or an empty string at an unknown character."""
        # The extra entry at index -1 is a sentinel for the empty prefix.
        table = [""] * (len(word) + 1)
        for end, (piece, length, may_follow) in self._automaton.iter(word):
            if not table[end] and may_follow[table[end - length]]:
                table[end] = piece
        table.pop()
        return table

    def packed_ids(self, word: str) -> bytes:
        """Backtrack to get the packed int32 token IDs. Unknown characters use byte fallback."""
        table, ids, end = self.last_pieces(word), [], len(word) - 1
        while end >= 0:
            if piece := table[end]:
                ids.append(self._packed[piece])
            else:
                ids.append(
                    _pack_ids([self._byte_ids[byte] for byte in word[end].encode()])
                )
            end -= len(piece) or 1
        ids.reverse()
        return b"".join(ids)


class Encoder:
    """Encodes text to token IDs word by word, with a bounded cache of short words."""

    def __init__(self, vocabulary: Vocabulary):
        packed_ids = PrefixTable(vocabulary).packed_ids

        def encode_and_cache(word_cache: dict, word: str) -> bytes:
            ids = packed_ids(word)
            if len(word_cache) >= _WORD_CACHE_SIZE:
                word_cache.clear()
            if len(word) <= _MAX_CACHED_WORD_LENGTH:
                word_cache[word] = ids
            return ids

        self._words = _LoadingCache(encode_and_cache)
        self._pattern = re.compile(vocabulary.word_pattern)
        self._end = _pack_ids([vocabulary.end_id])

    def encode(self, text: str) -> np.ndarray:
        """Return the token IDs of ``text``, followed by the EOS ID."""
        words = (
            self._pattern.findall(" " + text.replace(_SPACE_MARKER, " "))
            if text
            else []
        )
        return np.frombuffer(
            b"".join(map(self._words.__getitem__, words)) + self._end, np.int32
        )


class Decoder:
    """Decodes token IDs to text."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._surfaces = pa.array(vocabulary.surfaces, pa.large_binary())
        self._word_starts = {
            id_ for piece, id_ in vocabulary.ids.items() if piece[0] == " "
        }

    def decode(self, ids: Sequence[int]) -> str:
        """Decode ``ids`` and strip the added leading space. Each invalid byte becomes U+FFFD."""
        _, offsets, data = self._surfaces.take(np.asarray(ids, np.int32)).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(ids) + 1)
        raw_bytes = data.to_pybytes()
        first_id = next(
            (token_id for token_id in ids if self._vocabulary.surfaces[token_id]), None
        )
        # Control tokens emit no bytes, but a multi-byte character must not span one.
        control_offsets = offsets[1:][(np.diff(offsets) == 0) & (offsets[1:] > 0)]
        boundaries = [int(first_id in self._word_starts), *control_offsets, offsets[-1]]
        return "".join(
            _decode_utf8(raw_bytes[start:end]) for start, end in pairwise(boundaries)
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]", "\ufffd", data.decode(errors="surrogateescape")
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row's full text, returning the ``keep`` columns and EOS-terminated ``ids``.

    Rows are encoded independently, so document IDs and duplicates have no effect. Null or empty
    text yields only the EOS ID. A ``keep`` column named ``ids`` is overwritten.
    """

    def make_batch_fn() -> Callable:
        encoder = Encoder(vocabulary)
        return lambda texts: [
            (encoder.encode(text.decode(errors="replace")),) for text in texts
        ]

    return map_values(docs, text_bytes(), make_batch_fn, "ids array<int>", keep)


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``keep`` columns and the ``decoded`` text.

    Null arrays are treated as empty, null IDs are skipped, and out-of-vocabulary IDs are an error.
    """

    def make_batch_fn() -> Callable:
        decoder = Decoder(vocabulary)
        return lambda id_lists: [(decoder.decode(ids),) for ids in id_lists]

    ids = coalesce(array_compact("ids"), F.array().cast("array<int>"))
    return map_values(df, ids, make_batch_fn, "decoded string", keep)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in a single pass, returning both ``ids`` and ``decoded``.

    The decoded text matches the input, except that the space marker U+2581 decodes to a space.
    """

    def make_batch_fn() -> Callable:
        encoder = Encoder(vocabulary)
        decoder = Decoder(vocabulary)

        def round_trip_batch(texts: list[bytes]) -> list[tuple]:
            encoded = (encoder.encode(text.decode(errors="replace")) for text in texts)
            return [(ids, decoder.decode(ids)) for ids in encoded]

        return round_trip_batch

    return map_values(
        docs, text_bytes(), make_batch_fn, "ids array<int>, decoded string", keep
    )
