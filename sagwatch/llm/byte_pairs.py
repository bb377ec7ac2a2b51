"""Tokenize text using a ``tokenizers`` file, encoding each distinct word once when that gives identical ids."""

import json
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sagwatch.llm.batches import (
    WordCache,
    encode_by_word,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
)

_SPACE = 0x20
_WORDS_PER_CALL = 500
_IDS = pa.list_(pa.int32())


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        # Plain byte-level BPE starts a token at each space that follows non-whitespace, and preserves every byte.
        self._by_word = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                config["model"].get(name)
                for name in ("continuing_subword_prefix", "end_of_word_suffix")
            )
            and all(
                token["content"].isascii()
                and " " not in token["content"]
                and not token["lstrip"] | token["rstrip"]
                for token in config.get("added_tokens", [])
            )
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        data, _ = flatten_bytes(texts)
        space_offsets = np.flatnonzero(data == _SPACE)
        return encode_by_word(
            texts,
            space_offsets[_follows_non_whitespace(data, space_offsets)],
            self._memo,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes

    @cached_property
    def _memo(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        # Single-text batches skip computing character offsets and leave the other cores free for other Spark tasks.
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            (encode([text], add_special_tokens=False)[0].ids for text in texts),
            _IDS,
            size=len(texts),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching those that tokenize the same when concatenated and splitting ids by byte length."""
        data, offsets = flatten_bytes(words)
        batchable = (data[offsets[:-1]] == _SPACE) & _follows_non_whitespace(
            data, offsets[1:]
        )
        batched = words.filter(batchable)
        batches = to_list_array(
            batched,
            np.append(np.arange(0, len(batched), _WORDS_PER_CALL), len(batched)),
        )
        ids = self._encode_each(pc.binary_join(batches, "").to_pylist()).flatten()
        starts = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids.to_numpy()]),
            flatten_bytes(batched)[1],
        )
        encoded = pa.concat_arrays(
            [
                to_list_array(ids, starts),
                self._encode_each(words.filter(~batchable).to_pylist()),
            ]
        )
        return encoded.take(
            np.where(
                batchable, np.cumsum(batchable), len(batched) + np.cumsum(~batchable)
            )
            - 1
        )


def _follows_non_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether the character before each byte offset is guaranteed not to be whitespace.

    In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    """
    last, second_last, third_last = (
        data.take(offsets - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    return (
        (last > _SPACE)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
