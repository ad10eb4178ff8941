"""Deterministic uniform sampling with an exact sample size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def sample_fixed_size(
    df: DataFrame,
    size: int,
    key: str,
    seed: int = DEFAULT_SEED,
    total: int | None = None,
) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer. Pass ``total`` to skip the count.

    The sample consists of the rows with the lowest seeded hashes of the unique ``key``, so it is independent of
    the table's physical layout and is a simple filter at any size. To find the cutoff hash, only the hashes
    within a few standard deviations of its expected value are sorted.
    """
    if size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    total = df.count() if total is None else total
    if size == 0 or total <= size:
        return df.filter(F.lit(size > 0))

    key_hash = F.xxhash64(F.lit(seed).cast("long"), key)
    sort_key = F.struct(key_hash.alias("ticket"), F.col(key).alias("key"))
    expected_rank = (key_hash / 2.0**64 + 0.5) * total
    margin = 6 * math.sqrt(size) + 20
    while True:
        candidates = F.collect_list(
            F.when(expected_rank.between(size - margin, size + margin), sort_key)
        )
        cutoff_index = size - 1 - F.count_if(expected_rank < size - margin)
        if cutoff := df.agg(
            F.get(F.sort_array(candidates), cutoff_index.try_cast("int"))
        ).first()[0]:
            return df.filter(
                (key_hash < cutoff.ticket)
                | (key_hash == cutoff.ticket) & (F.col(key) <= cutoff.key)
            )
        if margin > total:
            raise ValueError(
                f"the table has fewer than the {total} rows that it was said to have"
            )
        margin *= 4
