"""Hashed binary features for the word and word-shape n-grams of full texts."""

import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FEATURE_BITS = 21
N_FEATURES = 1 << FEATURE_BITS
WORD_ORDER = 2
SHAPE_ORDER = 4
MAX_REPEAT_LENGTH = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and feature indices of each text's n-grams, deduplicated and sorted by row.

    A word's shape is the character classes of its first two and last two bytes. Shapes generalize
    to out-of-vocabulary words. For the same reason, a word that repeats the previous word uses the
    run length of the repetition as its shape.
    """
    split = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    words = split.flatten().view(pa.binary())
    row_ids = pc.list_parent_indices(split)
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    row_ids = row_ids.filter(is_word).to_numpy().astype(np.uint64)
    vocabulary = encoded.dictionary.to_pylist()
    codes = encoded.indices.to_numpy()
    vocab_shapes = (
        (word[:2] + word[-2:]).translate(_CHAR_CLASS_TABLE) for word in vocabulary
    )
    hashes = np.fromiter(map(zlib.crc32, vocabulary), np.uint64)[codes]
    shapes = np.fromiter(map(zlib.crc32, vocab_shapes), np.uint64)[codes]

    positions = np.arange(len(codes), dtype=np.uint64)
    is_repeat = np.zeros(len(codes), bool)
    is_repeat[1:] = (codes[1:] == codes[:-1]) & (row_ids[1:] == row_ids[:-1])
    run_lengths = positions - np.maximum.accumulate(np.where(is_repeat, 0, positions))
    shapes[is_repeat] = np.minimum(run_lengths[is_repeat], MAX_REPEAT_LENGTH)

    keys = np.concatenate(
        _ngrams(hashes, row_ids, WORD_ORDER) + _ngrams(~shapes, row_ids, SHAPE_ORDER)
    )
    keys.sort()
    is_first = np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    keys = keys[is_first].view(np.int64)
    return keys >> FEATURE_BITS, (keys & (N_FEATURES - 1)).astype(np.int32)


def _ngrams(tokens: np.ndarray, row_ids: np.ndarray, order: int) -> list[np.ndarray]:
    """Return an array of bit-packed (row, feature) keys for each n-gram length up to ``order``."""
    keys = []
    hashes = np.ones(len(tokens) + 1, np.uint64)
    row_bits = row_ids << FEATURE_BITS
    for offset in range(order):
        hashes = (hashes[:-1] + tokens[offset:]) * _HASH_MULTIPLIER
        is_same_row = row_ids[offset:] == row_ids[: len(hashes)]
        keys.append((row_bits[offset:] | hashes >> 64 - FEATURE_BITS)[is_same_row])
    return keys
