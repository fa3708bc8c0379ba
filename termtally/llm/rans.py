"""Static range asymmetric numeral systems (rANS) with interleaved lanes (Duda, 2013; Giesen, 2014).

A frame encodes one block of ids and can be decoded using only the frequency table. Its layout is:

    header: magic, id count, lane count, table CRC-32, ids CRC-32   4 bytes per field
    checkpoint: the initial decoder state of each lane              8 bytes per lane
    payload: renormalization words, in decoding order               4 bytes each

Integers are little-endian. Id ``i`` belongs to lane ``i mod lanes``, and lanes advance in lockstep.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

MAGIC = b"rAN1"
HEADER_FORMAT = "<4sIIII"
PRECISION_BITS = 20
WORD_BITS = 32
STATE_LOWER_BOUND = 1 << 31
IDS_PER_LANE = 512


class DamagedFrame(ValueError):
    """Raised when a frame is truncated, corrupt or encoded with a different frequency table."""


def checksum(values: np.ndarray) -> int:
    """Return the CRC-32 of the values encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to ``2 ** PRECISION_BITS``, giving every observed id at least 1."""
    is_observed = counts > 0
    free_slots = (1 << PRECISION_BITS) - int(is_observed.sum())
    if free_slots < 0:
        raise ValueError(f"a table holds at most {1 << PRECISION_BITS} different ids")
    frequencies = is_observed + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes frames using a fixed frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = np.asarray(frequencies, np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._table_checksum = checksum(self._frequencies)

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        ids = np.arange(
            len(self._frequencies), dtype=np.min_scalar_type(len(self._frequencies))
        )
        return np.repeat(ids, self._frequencies.view(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode ids as one frame, in reverse so that they decode in their original order."""
        n_lanes = len(ids) // IDS_PER_LANE + 1
        states = np.full(n_lanes, STATE_LOWER_BOUND, "<u8")
        words = []
        for offset in reversed(range(0, len(ids), n_lanes)):
            symbols = ids[offset : offset + n_lanes].astype(np.intp)
            state = states[: len(symbols)]
            frequency = self._frequencies[symbols]
            if not frequency.all():
                raise ValueError("an id is missing from the frequency table")
            renorm_lanes = np.flatnonzero(state >> (63 - PRECISION_BITS) >= frequency)
            words.append(state[renorm_lanes].astype("<u4"))
            state[renorm_lanes] >>= WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << PRECISION_BITS) + remainder + self._starts[symbols]
        header = struct.pack(
            HEADER_FORMAT, MAGIC, len(ids), n_lanes, self._table_checksum, checksum(ids)
        )
        return b"".join([header, states, *reversed(words)])

    def decode(self, frame: bytes) -> np.ndarray:
        """Decode the ids in a frame, raising ``DamagedFrame`` if validation fails."""
        try:
            magic, n_ids, n_lanes, table_checksum, ids_checksum = struct.unpack_from(
                HEADER_FORMAT, frame
            )
            body = memoryview(frame)[struct.calcsize(HEADER_FORMAT) :]
            states = np.frombuffer(body, "<u8", n_lanes).copy()
            words = np.frombuffer(body[states.nbytes :], "<u4")
        except (struct.error, ValueError) as error:
            raise DamagedFrame("the frame is cut short") from error
        if magic != MAGIC or n_lanes != n_ids // IDS_PER_LANE + 1:
            raise DamagedFrame("the frame has no valid header")
        if table_checksum != self._table_checksum:
            raise DamagedFrame("the frame was encoded with another frequency table")
        ids = np.empty(n_ids, np.uint32)
        for offset in range(0, n_ids, n_lanes):
            state = states[: n_ids - offset]
            slot = state & ((1 << PRECISION_BITS) - 1)
            symbols = self._id_of_slot[slot.view(np.int64)].astype(np.intp)
            ids[offset : offset + n_lanes] = symbols
            state[:] = (
                self._frequencies[symbols] * (state >> PRECISION_BITS)
                + slot
                - self._starts[symbols]
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            if len(renorm_lanes) > len(words):
                raise DamagedFrame("the frame is cut short")
            state[renorm_lanes] = (
                state[renorm_lanes] << WORD_BITS | words[: len(renorm_lanes)]
            )
            words = words[len(renorm_lanes) :]
        if (
            len(words)
            or (states != STATE_LOWER_BOUND).any()
            or checksum(ids) != ids_checksum
        ):
            raise DamagedFrame("the frame fails its checksum")
        return ids
