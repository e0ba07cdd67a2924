"""Golomb-Rice coding (power-of-two divisor) for the deltas between sorted integers.

Each delta is split into a unary quotient and a fixed-width remainder. All remainders are stored
before all quotients, which takes the same space as interleaving them and allows vectorization.
"""

import struct

import numpy as np

# The number of values and the remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, ascending array of non-negative integers.

    Uses about 1.5 + log2(mean delta) bits per value.
    """
    deltas = np.diff(values.astype("<i8"), prepend=0)
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    remainders = np.unpackbits(deltas.view(np.uint8).reshape(-1, 8), 1, width, "little")
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    padded = np.zeros((count, 64), np.uint8)
    padded[:, :width] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(padded, 1, "little").view("<i8").ravel()
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
