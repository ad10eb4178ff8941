"""Block compression of token ids with an adaptive context-mixing range coder.

Three models predict each id: order 0 uses the frequencies of all ids seen so far, while orders 1 and 2 predict the
id that recently followed the previous one or two ids. The predictions are mixed with weights learned online,
separately for each combination of the models' confidence levels. All state is reset for each block and only
integer arithmetic is used, so every block can be decoded independently on any machine.

A block is split into lanes of consecutive ids. Each lane has its own coder, but all lanes share the models and
advance in lockstep, so a step takes a few vectorized operations regardless of the number of lanes.

Frame layout (little-endian): the header below; the block's distinct ids as deflated 32-bit deltas; 64 bits of
code per lane; the remaining 32-bit code words in the order the lanes consume them; and a CRC-32 of all the above.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"RTK1"

# Fields: magic bytes, id count, lane count, compressed alphabet size in bytes, CRC-32 of the ids.
_HEADER = struct.Struct("<4sQIII")
_TRAILER = struct.Struct("<I")

_MAX_LANES = 4096
_MIN_LANE_LENGTH = 512
_MAX_DISTINCT_IDS = 1 << 19

_WEIGHT_BITS = 10
_MAX_SLOT_BITS = 20
_ORDER_2_BITS = 18
_MIXER_STATES = 32
_STEPS_PER_WEIGHT_UPDATE = 8
_STEPS_PER_REFRESH = 64

_FULL_RANGE = 2**64 - 1
_WORD_BASE = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when the input is corrupt or is not a valid frame."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids into a single frame."""
    ids = ids.astype("<u4")
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    if len(alphabet) > _MAX_DISTINCT_IDS:
        raise ValueError(f"a block holds at most {_MAX_DISTINCT_IDS} different ids")
    n_lanes = min(max(len(ids) // _MIN_LANE_LENGTH, 1), _MAX_LANES)
    symbols = np.pad(
        (np.cumsum(is_present, dtype=np.int32) - 1).take(ids), (0, -len(ids) % n_lanes)
    )
    payload = _encode(symbols.reshape(n_lanes, -1).T.copy(), len(alphabet))
    compressed_deltas = zlib.compress(
        np.diff(alphabet, prepend=0).astype("<u4").tobytes()
    )
    body = (
        _HEADER.pack(MAGIC, len(ids), n_lanes, len(compressed_deltas), zlib.crc32(ids))
        + compressed_deltas
        + payload
    )
    return body + _TRAILER.pack(zlib.crc32(body))


def decode_block(frame: bytes) -> np.ndarray:
    """Decode a frame into little-endian unsigned 32-bit token ids, verifying both checksums."""
    body = frame[: -_TRAILER.size]
    trailer = frame[-_TRAILER.size :]
    if (
        len(body) < _HEADER.size
        or not body.startswith(MAGIC)
        or _TRAILER.pack(zlib.crc32(body)) != trailer
    ):
        raise CorruptBlockError("the frame does not match its checksum")
    _, n_ids, n_lanes, n_delta_bytes, checksum = _HEADER.unpack_from(body)
    compressed_deltas = body[_HEADER.size : _HEADER.size + n_delta_bytes]
    payload = body[_HEADER.size + n_delta_bytes :]
    alphabet = np.cumsum(
        np.frombuffer(zlib.decompress(compressed_deltas), "<u4"), dtype="<u4"
    )
    ids = alphabet.take(
        _decode(payload, len(alphabet), -(-n_ids // n_lanes), n_lanes).T.ravel()[:n_ids]
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _encode(symbols: np.ndarray, alphabet_size: int) -> bytes:
    model = _ContextMixingModel(alphabet_size, symbols)
    ranges = np.full(symbols.shape[1], _FULL_RANGE, np.uint64)
    steps = []
    for step in range(len(symbols)):
        model.predict()
        units = ranges >> model.total_bits
        low, width = model.observe(step)
        ranges = units * width
        renorm_lanes = np.flatnonzero(ranges < _WORD_BASE)
        ranges[renorm_lanes] <<= 32
        steps.append((units * low, renorm_lanes))

    # A lane's code is the sum of its interval offsets. Summing from the least significant end propagates all carries.
    codes = np.zeros(symbols.shape[1], "<u8")
    words = []
    for offsets, renorm_lanes in reversed(steps):
        words.append(codes[renorm_lanes].astype("<u4").tobytes())
        codes[renorm_lanes] >>= 32
        codes += offsets
    return codes.tobytes() + b"".join(reversed(words))


def _decode(
    payload: bytes, alphabet_size: int, lane_length: int, n_lanes: int
) -> np.ndarray:
    symbols = np.empty((lane_length, n_lanes), np.int32)
    model = _ContextMixingModel(alphabet_size, symbols)
    ranges = np.full(n_lanes, _FULL_RANGE, np.uint64)
    codes = np.frombuffer(payload, "<u8", n_lanes).copy()
    words = np.frombuffer(payload, "<u4", offset=8 * n_lanes)
    for step in range(lane_length):
        model.predict()
        units = ranges >> model.total_bits
        symbols[step] = model.symbols_at((codes // units).astype(np.int32))
        low, width = model.observe(step)
        codes -= units * low
        ranges = units * width
        renorm_lanes = np.flatnonzero(ranges < _WORD_BASE)
        ranges[renorm_lanes] <<= 32
        codes[renorm_lanes], words = (
            codes[renorm_lanes] << 32 | words[: len(renorm_lanes)],
            words[len(renorm_lanes) :],
        )
    return symbols


class _ContextMixingModel:
    """Mixture distribution over each lane's next symbol, as integer masses that sum to at most 2^total_bits.

    A symbol's interval starts with the mass of each context model that predicted it, followed by its order-0 mass.
    ``symbols`` has one row per step, and a row is not read until its step is observed.
    """

    def __init__(self, alphabet_size: int, symbols: np.ndarray) -> None:
        self._symbols, self._counted = symbols, 0
        self._slot_bits = min(alphabet_size.bit_length() + 5, _MAX_SLOT_BITS)
        self.total_bits = self._slot_bits + _WEIGHT_BITS
        self._counts = np.zeros(max(alphabet_size, 1), np.int64)
        # Order-2 contexts, then order-1 contexts. Each entry packs 4 * predicted symbol + confidence (0 to 3).
        self._memory = np.zeros((1 << _ORDER_2_BITS) + len(self._counts), np.int32)
        self._contexts = np.repeat(
            [[1 << _ORDER_2_BITS], [0]], symbols.shape[1], axis=1
        )
        self._credit = np.repeat([[8], [1], [1]], _MIXER_STATES, axis=1) << _WEIGHT_BITS
        self._refresh(0)

    def predict(self) -> None:
        """Look up the context predictions and select mixer weights by their confidence and agreement."""
        self._entries = self._memory.take(self._contexts)
        self._guesses, self._confidence = self._entries >> 2, self._entries & 3
        models_agree = self._guesses[0] == self._guesses[1]
        self._states = (
            2 * (self._confidence[0] + 4 * self._confidence[1]) + models_agree
        ).astype(np.intp)
        weights = self._weights.take(self._states, axis=1)
        self._scale, self._masses = weights[0], weights[1:]

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Find the symbols whose intervals contain ``targets`` by subtracting the context masses in interval order."""
        starts = self._starts.take(self._guesses) * self._scale
        lower_mass = self._masses[1] + (starts[0] <= starts[1]) * (
            self._masses[0] - self._masses[1]
        )
        upper_mass = self._masses[0] + self._masses[1] - lower_mass
        for start, mass in (
            (np.minimum(*starts), lower_mass),
            (np.maximum(*starts), upper_mass),
        ):
            targets = np.minimum(targets, np.maximum(targets - mass, start))
        return self._symbol_of_slot.take(targets // self._scale)

    def observe(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and width of each symbol at ``step``, and update the models with those symbols."""
        symbols = self._symbols[step]
        indices = symbols.astype(np.intp)
        is_hit = self._guesses == symbols
        mass_below = self._masses * (self._guesses < symbols)
        hit_mass = self._masses * is_hit
        order0_mass = self._widths.take(indices) * self._scale
        low = self._starts.take(indices) * self._scale + mass_below[0] + mass_below[1]
        width = order0_mass + hit_mass[0] + hit_mass[1]

        if step < _STEPS_PER_WEIGHT_UPDATE or step % _STEPS_PER_WEIGHT_UPDATE == 0:
            for credit, mass in zip(
                self._credit, (order0_mass, *hit_mass), strict=True
            ):
                np.add.at(
                    credit,
                    self._states,
                    (mass.astype(np.int64) << _WEIGHT_BITS) // width,
                )
        if step & (step + 1) == 0 or (step + 1) % _STEPS_PER_REFRESH == 0:
            self._refresh(step + 1)

        # A hit increments the confidence. A miss decrements it, or replaces the prediction if it is already zero.
        # Branchless arithmetic is several times faster here than masked selection, which suffers branch mispredictions.
        is_replaceable = self._confidence == 0
        predictions = self._guesses + is_replaceable * (symbols - self._guesses)
        confidence_delta = (is_hit & (self._confidence < 3)).view(np.int8) - (
            ~(is_hit | is_replaceable)
        ).view(np.int8)
        self._memory.put(
            self._contexts, (predictions << 2) + self._confidence + confidence_delta
        )
        self._contexts[1] = (self._contexts[0] * 40503 + indices) & (
            1 << _ORDER_2_BITS
        ) - 1
        self._contexts[0] = indices + (1 << _ORDER_2_BITS)
        return low.astype(np.uint64), width.astype(np.uint64)

    def _refresh(self, n_steps: int) -> None:
        """Update the order-0 table and reweight each model by its contribution to predicting recent symbols."""
        self._counts += np.bincount(
            self._symbols[self._counted : n_steps].ravel(), minlength=len(self._counts)
        )
        self._counted = n_steps
        smoothed = 4 * self._counts + 1
        self._widths = (
            1 + smoothed * ((1 << self._slot_bits) - len(smoothed)) // smoothed.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._widths, dtype=np.int32) - self._widths
        self._symbol_of_slot = np.repeat(
            np.arange(len(smoothed), dtype=np.int32), self._widths
        )

        self._weights = (
            1 + self._credit * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(axis=0)
        ).astype(np.int32)
        self._weights[1:] <<= self._slot_bits
        self._credit -= self._credit >> 1
