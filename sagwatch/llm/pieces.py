"""SentencePiece encoding and decoding, using a Viterbi search shared between words with a common prefix.

No piece crosses a word boundary, so a task encodes each distinct word once. Sorting the words is equivalent to a
depth-first traversal of their trie, so the forward scores of a shared prefix stay on the stack for the next word.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their sum is
meaningless. For BPE, a transition is allowed only if encoding the two pieces' concatenated text returns the same
two pieces. Exactly one path passes this check at every step: the BPE encoding (Berglund and van der Merwe, 2023).
"""

import struct
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sagwatch.llm.batches import (
    WordCache,
    encode_by_word,
    flatten_bytes,
    to_list_array,
    make_text_udf,
)
from sagwatch.llm.corpus import sanitized_text, with_struct_fields
from sagwatch.session import make_package_importable

WORD_BOUNDARY_MARKER = "▁"

# Model type and piece type enum values in the model file.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6

# Penalty below the lowest piece score for an out-of-vocabulary character, and the decoded text of an unknown id.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "

_MAX_CACHED_STEPS = 2**17


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``ids``, the full text's piece ids, and ``lossless``, whether the text round-trips. Requires no shuffle.

    A null text is treated as empty and has no ids. A text is not lossless if the model's normalisation changes
    it, or if it contains the word boundary marker U+2581, which decodes as a space.
    """
    model = SentencePieceModel(Path(model_file).read_bytes())
    encode_udf = make_text_udf(
        docs.sparkSession,
        model.encode_checked,
        "struct<ids: array<int>, lossless: boolean>",
    )
    return with_struct_fields(docs, encode_udf(sanitized_text()), "ids", "lossless")


def decode_documents(df: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``.

    A null list decodes to null. Control ids and null ids are skipped, out-of-vocabulary ids decode as the unknown
    token, and invalid UTF-8 bytes decode as U+FFFD.
    """
    make_package_importable(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        SentencePieceModel(Path(model_file).read_bytes())
    )

    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(ids)

    return df.withColumn("text", F.arrow_udf(decode, "string")("ids"))


class SentencePieceModel:
    """A parsed unigram or BPE model. The word boundary marker is represented internally as a space."""

    def __init__(self, serialized: bytes):
        self._serialized = serialized
        fields = list(_fields(serialized))
        pieces = [
            dict(_fields(payload))
            for field_number, payload in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_fields(b"".join(payload for n, payload in fields if n == spec_field)))
            for spec_field in (2, 3)
        )
        self._texts = [
            piece[1].decode().replace(WORD_BOUNDARY_MARKER, " ") for piece in pieces
        ]
        self._scores = [
            struct.unpack("<f", piece.get(2, bytes(4)))[0] for piece in pieces
        ]
        self._kinds = [piece.get(3, _NORMAL) for piece in pieces]
        self._is_bpe = trainer_spec.get(3, _UNIGRAM) == _BPE
        self._adds_mark = bool(normalizer_spec.get(3, True))
        if trainer_spec.get(3, _UNIGRAM) not in (_UNIGRAM, _BPE) or set(self._kinds) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "only unigram and BPE models without user-defined or unused pieces are supported"
            )
        if any(" " in text.lstrip(" ") for text in self._texts):
            raise ValueError("the model has pieces that reach across words")
        self._unknown_id, self._unknown_score = (
            self._kinds.index(_UNKNOWN),
            min(self._scores) - _UNKNOWN_PENALTY,
        )
        self._byte_ids = {
            int(self._texts[i][3:5], 16): i
            for i, kind in enumerate(self._kinds)
            if kind == _BYTE
        }

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalize = self._normalizer.normalize
        normalized = pa.array(
            [
                normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
                for text in texts.to_pylist()
            ],
            pa.string(),
        )
        is_marker = flatten_bytes(normalized)[0] == ord(" ")
        return encode_by_word(
            normalized, np.flatnonzero(is_marker[1:] & ~is_marker[:-1]) + 1, self._memo
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.values.cast(pa.int64())
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._texts))
        )
        pieces = self._surfaces.take(
            pc.if_else(in_vocab, flat_ids, self._unknown_id)
        ).fill_null(b"")
        joined = pc.binary_join(
            to_list_array(pieces, ids.offsets.to_numpy()), pa.scalar(b"")
        )
        dummy_prefix = WORD_BOUNDARY_MARKER if self._adds_mark else ""
        texts = [
            raw.decode(errors="replace")
            .removeprefix(dummy_prefix)
            .replace(WORD_BOUNDARY_MARKER, " ")
            for raw in joined.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def encode_checked(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, pc.equal(self.decode(ids), texts)], ["ids", "lossless"]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        ids, offsets = [], [0]
        for _, _, piece_ids, prev_node in self._walk(words.take(order).to_pylist()):
            reversed_ids = []
            while prev_node:
                if piece_ids[0] != self._unknown_id or reversed_ids[-1:] != [
                    self._unknown_id
                ]:
                    reversed_ids += piece_ids
                _, _, piece_ids, prev_node = prev_node
            ids += reversed(reversed_ids)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.array(offsets)).take(
            np.argsort(order)
        )

    def _walk(self, sorted_words: list[str]) -> Iterator[tuple]:
        """Yield each word's final trie node as (best score, last piece, that piece's reversed ids, backpointer)."""
        lookup_suffix = self._endings.get
        is_valid_transition = self._may_follow
        is_bpe = self._is_bpe
        stack, prev_word = [(0.0, "", (), None)], ""
        for word in sorted_words:
            prefix_len = min(len(word), len(prev_word))
            while word[:prefix_len] != prev_word[:prefix_len]:
                prefix_len = prefix_len - 1 if prefix_len < 32 else prefix_len // 2
            del stack[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                best_node, start = None, end - 1
                text = word[start]
                piece = lookup_suffix(text) or self._fallback(text)
                while piece is not None:
                    if piece:
                        prev_node = stack[start]
                        score = prev_node[0] + piece[0]
                        if is_bpe:
                            if is_valid_transition(prev_node[1], text):
                                best_node = (score, text, piece[1], prev_node)
                                break
                        elif best_node is None or score >= best_node[0]:
                            best_node = (score, text, piece[1], prev_node)
                    start -= 1
                    text = word[start:end]
                    piece = lookup_suffix(text) if start >= 0 else None
                stack.append(best_node)
            prev_word = word
            yield stack[-1]

    def _fallback(self, character: str) -> tuple[float, tuple[int, ...]]:
        if not self._byte_ids:
            return self._unknown_score, (self._unknown_id,)
        return self._unknown_score, tuple(
            self._byte_ids[byte] for byte in reversed(character.encode())
        )

    def _merges_to(self, left: str, right: str) -> bool:
        """Return whether BPE splits ``left + right`` into those pieces, merging the best pair first (leftmost on ties)."""
        symbols = list(left + right)
        while True:
            pairs = enumerate(
                self._endings.get(first + second) for first, second in pairwise(symbols)
            )
            _, pos = min(
                ((-piece[0], pos) for pos, piece in pairs if piece),
                default=(None, None),
            )
            if pos is None:
                return symbols == ([left, right] if left else [right])
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        return lru_cache(_MAX_CACHED_STEPS)(self._merges_to)

    @cached_property
    def _endings(self) -> dict[str, tuple]:
        """Map each piece to its score and id. Suffixes that are not pieces themselves map to an empty tuple."""
        pieces = {
            self._texts[i]: (self._scores[i], (i,))
            for i, kind in enumerate(self._kinds)
            if kind == _NORMAL
        }
        return {
            text[start:]: () for text in pieces for start in range(1, len(text))
        } | pieces

    @cached_property
    def _surfaces(self) -> pa.Array:
        visible_texts = (
            text if kind == _NORMAL else ""
            for text, kind in zip(self._texts, self._kinds)
        )
        surfaces = [
            text.replace(" ", WORD_BOUNDARY_MARKER).encode() for text in visible_texts
        ]
        surfaces[self._unknown_id] = _UNKNOWN_TEXT.encode()
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        return pa.array(surfaces, pa.binary())

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message, the format of a model file."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]
