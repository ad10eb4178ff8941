"""A cache from text pieces to their token ids, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rooftally.llm.texts import to_ragged_bytes, fingerprint_slices

_SLOTS_PER_ENTRY = 4


class PieceCache:
    """A direct-mapped cache of up to ``capacity`` pieces, each at most ``max_piece_bytes`` long.

    Each piece hashes to a single slot, and hits are verified against the actual bytes. Frequent pieces tend to
    appear early, so the first piece to occupy a slot is never evicted.
    """

    def __init__(self, capacity: int, max_piece_bytes: int) -> None:
        self._capacity = capacity
        self._max_piece_bytes = max_piece_bytes
        # Free slots point to entry 0, the empty piece.
        self._entry_of_slot = np.zeros(_SLOTS_PER_ENTRY * capacity + 1, np.int32)
        self._pieces = self._values = pa.array([b""])

    def __len__(self) -> int:
        return len(self._pieces) - 1

    def recall(
        self, pieces: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the binary value of each piece, calling ``compute`` on the cache misses. Pieces must be distinct."""
        data, offsets = to_ragged_bytes(pieces)
        slots = (
            fingerprint_slices(data, offsets[:-1], offsets[1:])
            % len(self._entry_of_slot)
        ).view(np.int64)
        entries = self._entry_of_slot.take(slots)
        is_missing = pc.not_equal(self._pieces.take(entries), pieces)
        values = pc.replace_with_mask(
            self._values.take(entries), is_missing, compute(pieces.filter(is_missing))
        )

        sizes = np.diff(offsets)
        candidates = np.flatnonzero(
            (entries == 0) & (sizes > 0) & (sizes <= self._max_piece_bytes)
        )
        first_per_slot = np.sort(np.unique(slots[candidates], return_index=True)[1])
        admitted = candidates[first_per_slot[: self._capacity - len(self)]]
        if len(admitted):
            self._entry_of_slot[slots[admitted]] = len(self._pieces) + np.arange(
                len(admitted)
            )
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(admitted)])
            self._values = pa.concat_arrays([self._values, values.take(admitted)])
        return values
