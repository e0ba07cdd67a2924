"""Tokenize text with a ``tokenizers`` file, caching each distinct word's ids per worker."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ambit.llm.batches import build_binary_array, flatten_binary_array

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
MEMORY_BYTES = 64 << 20
WORDS_PER_CALL = 256


class Encoder:
    """Encodes whole texts without special tokens and appends ``end_id`` to each.

    ``path`` defaults to the byte-level vocabulary in the ``TOKENIZER_DIR`` directory. The file is
    read on the driver. Operators broadcast the encoder, so executors do not need the file and can
    reuse their word cache across tasks.

    A byte-level BPE tokenizer never merges across word boundaries, so a text is encoded by
    concatenating the ids of its words. Any other tokenizer is given whole texts. In both cases the
    ids match the tokenizer's own output.
    """

    def __init__(self, path: str | None = None, end_id: int = 0) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        self.definition = Path(path).read_text("utf-8")
        self.end_id = end_id
        self._by_word = _preserves_word_boundaries(json.loads(self.definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def largest_id(self) -> int:
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 ``texts`` and their boundary offsets."""
        data, offsets = flatten_binary_array(texts)
        boundaries = (
            _word_boundary_mask(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = build_binary_array(data, boundaries).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)
        terminated_ids = np.insert(
            ids.flatten().to_numpy(), id_offsets[1:], self.end_id
        )
        return terminated_ids.astype(ID_TYPE, copy=False), id_offsets + np.arange(
            len(id_offsets)
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return and cache the token ids of distinct words. A full cache evicts its newer half."""
        while self._words.nbytes + self._ids.nbytes > MEMORY_BYTES and len(self._words):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        words = words.take(misses)
        batch_starts = range(0, len(words), WORDS_PER_CALL)
        new_ids = [
            self._tokenize(words[start : start + WORDS_PER_CALL])
            for start in batch_starts
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        texts = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, end included, of guaranteed byte-level BPE splits.

    It always splits between a visible character and whitespace, and between a letter and a full
    stop or comma. Characters from U+00C0 to U+07FF and from U+4000 to U+FFFF all count as visible.
    """

    def in_range(low: int, high: int, values: np.ndarray = data) -> np.ndarray:
        return values - np.uint8(low) <= high - low

    ends_visible = in_range(0x21, 0x7E)
    ends_visible[1:] |= in_range(0xC3, 0xDF)[:-1] & (data[1:] >= 0x80)
    ends_visible[2:] |= in_range(0xE4, 0xEF)[:-2] & (data[2:] >= 0x80)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_letter = in_range(ord("a"), ord("z"), data | 0x20)
    is_punctuation = (data == ord(".")) | (data == ord(","))
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (ends_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return mask


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens_are_safe = all(
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and not set(token["content"]) & set(" \n.,")
        for token in definition.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and added_tokens_are_safe
    )
