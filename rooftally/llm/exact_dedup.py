"""Exact deduplication that handles heavy hitters before the shuffle to avoid skew. Runs entirely in the JVM.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. A Misra-Gries summary
finds candidate frequent digests, an exact count confirms them and selects the row to keep, and the result is
broadcast. Their duplicates are resolved map-side, so no shuffled group holds more than the fraction ``support`` of
the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.tasks import unused_column_name, stage
from rooftally.llm.texts import collapse_whitespace, text_or_empty
from rooftally.plans.staging import release_stages

# The summary has 1 / support counters, which also bounds both broadcasts. This is the lowest support Spark accepts.
MIN_SUPPORT = 1e-4

_MAX_SUMMARIES = 1024


def mark_exact_duplicates(docs: DataFrame, support: float = MIN_SUPPORT) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    The smallest id in each duplicate group is kept. Null and empty texts form one group. A row with a null id is
    kept only if all ids in its group are null. Rows that repeat the kept id count towards the group size and are all
    marked as kept. Texts are hashed without truncation, other columns are ignored, and empty input returns no rows.
    """
    digests = _stage_digests(docs)
    joined = digests.join(
        F.broadcast(find_heavy_hitters(digests, support)), "text_sha256", "left"
    )
    digest_window = Window.partitionBy("text_sha256")
    infrequent = joined.filter("group_size IS NULL").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        joined.filter("group_size IS NOT NULL")
        .unionByName(infrequent)
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, support: float = MIN_SUPPORT) -> DataFrame:
    """Return the documents kept by :func:`mark_exact_duplicates`, unchanged, with exactly one row per distinct text."""
    digests = _stage_digests(docs)
    digest_col, survivor_col, row_number_col = (
        unused_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    heavy_hitters = (
        find_heavy_hitters(digests, support)
        .select("text_sha256", F.struct("keep_id"))
        .toDF(digest_col, survivor_col)
    )
    release_stages(digests)
    return (
        docs.withColumn(digest_col, _text_digest())
        .join(F.broadcast(heavy_hitters), digest_col, "left")
        .filter(f"{survivor_col} IS NULL OR doc_id <=> {survivor_col}.keep_id")
        .withColumn(
            row_number_col,
            F.row_number().over(
                Window.partitionBy(digest_col).orderBy(
                    F.asc_nulls_last("doc_id"), "text"
                )
            ),
        )
        .filter(F.col(row_number_col) == 1)
        .drop(digest_col, survivor_col, row_number_col)
    )


def find_heavy_hitters(digests: DataFrame, support: float = MIN_SUPPORT) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each duplicate ``text_sha256`` whose frequency exceeds ``support``."""
    items = digests.withColumn("item", F.xxhash64("text_sha256"))
    # Spark's freqItems implements Misra-Gries: one summary per task, merged by weighted decrements.
    summary = items.coalesce(_MAX_SUMMARIES).freqItems(["item"], support)
    candidates = summary.select(F.explode("item_freqItems").alias("item"))
    return stage(
        items.join(F.broadcast(candidates), "item", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > max(1.0, support * digests.count()))
    )


def _text_digest() -> Column:
    return F.sha2(collapse_whitespace(text_or_empty()), 256)


def _stage_digests(docs: DataFrame) -> DataFrame:
    return stage(
        docs.select(F.col("doc_id").cast("long"), _text_digest().alias("text_sha256"))
    )
