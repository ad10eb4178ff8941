"""Compact hashes of wide keys, so rows can be compared without shuffling their text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(
    columns: Sequence[str], prefix: str, condition: str = "true"
) -> list[Column]:
    """Return a null-safe 128-bit hash of ``columns`` as ``<prefix>_high`` and ``<prefix>_low``.

    Both columns are null where the SQL ``condition`` is not true. The probability of any collision among
    a trillion distinct rows is about 10^-15.
    """
    parts = [
        part for column in columns for part in (f"`{column}` IS NULL", f"`{column}`")
    ]
    hash_inputs = {"high": parts, "low": ["1", *reversed(parts)]}
    return [
        F.expr(
            f"if({condition}, xxhash64({', '.join(hash_inputs[suffix])}), NULL) AS {prefix}_{suffix}"
        )
        for suffix in hash_inputs
    ]
