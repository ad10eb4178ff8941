"""Find every text window that occurs more than once in a corpus by comparing excerpts that share an anchor.

Each window is assigned an anchor (a minimizer): a shorter substring selected by content alone, so equal windows have
equal anchors. Consecutive windows with the same anchor form an *excerpt*. Only excerpts whose anchor occurs more than
once are shuffled. They are grouped by anchor, and each group's actual text is compared within a single task.

Group sizes are bounded. Identical excerpts are pre-aggregated into counts, and a hot anchor (one with too many
distinct excerpts) is extended, up to the full window if necessary, until its group is small enough.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rooftally.functions.hashing import fingerprint
from rooftally.llm.arrays import (
    iter_slices_by_size,
    lengths_to_offsets,
    to_list_array,
    rolling_reduce,
    offsets_to_row_indices,
    find_run_offsets,
)
from rooftally.llm.exchange import FingerprintLookup
from rooftally.llm.tasks import Shards, row_key, unused_column_name, stage
from rooftally.llm.texts import CHUNK_BYTES, iter_document_chunks, extract_slices
from rooftally.operators.skew import salted_lookup
from rooftally.plans.staging import (
    broadcast_if_small,
    pin,
    release_stages,
    temporary_stages,
)

# Hot-anchor threshold: an anchor with more distinct excerpts than this is extended.
CROWD = 1024

# Target bytes of text per comparison group.
GROUP_BYTES = 1 << 19

_LENGTHENING_FAN_OUT = 12
_EXCERPT_HASH_COLUMNS = ["excerpt_high", "excerpt_low"]
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# ``start`` is the excerpt's offset in its document and ``lead`` is the anchor's offset in the excerpt, both in units.
# Periodic text is run-length encoded: one row represents ``copies`` consecutive identical excerpts, the last of
# which starts ``stretch`` units after the first.
_EXCERPTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "start": pa.int64(),
        "anchor": pa.int64(),
        "lead": pa.int32(),
        "windows": pa.int32(),
        "text": pa.binary(),
        "copies": pa.int64(),
        "stretch": pa.int64(),
    }
)
_MATCH_RESULTS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_EXCERPT_HASH_COLUMNS, pa.int64()),
        "uses": pa.int64(),
        "spans": _SPANS_TYPE,
    }
)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are unit offsets from the start of the batch."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> AnchorRuns:
        return AnchorRuns(*(field[indexer] for field in self))


class ExcerptBatch(NamedTuple):
    """The excerpts in a batch, with their runs, anchor fingerprints and byte ranges in ``data``."""

    runs: AnchorRuns
    anchors: np.ndarray
    unit_bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class RepeatDetector(ABC):
    """Strategy for anchoring and comparing windows of ``window`` units, where a unit is a word or a byte."""

    window: int
    anchor_length: int

    @abstractmethod
    def shared_anchors(self, shards: Shards) -> DataFrame:
        """Return lookup messages listing, for each shard, its anchors that occur more than once in the corpus."""

    @abstractmethod
    def cut(self, texts: pa.Array, counts: FingerprintLookup) -> ExcerptBatch:
        """Extract the excerpts of ``texts`` whose anchors occur more than once in the corpus."""

    @abstractmethod
    def part(self, text: Column, start: Column, length: Column) -> Column:
        """Slice ``length`` units from an excerpt's binary text, normalized so that equal units have equal bytes."""

    @abstractmethod
    def repeated(
        self,
        texts: pa.Array,
        anchor_offsets: np.ndarray,
        windows: np.ndarray,
        copies: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the windows that repeat within these excerpts, counting each excerpt ``copies`` times."""

    def runs(self, priorities: np.ndarray, row_offsets: np.ndarray) -> AnchorRuns:
        """Group windows into runs by anchor, the leftmost substring with the lowest 64-bit priority.

        Windows that cross a text boundary are excluded.
        """
        sort_keys = priorities & np.uint64(0xFFFFFFFF << 32) | np.arange(
            len(priorities), dtype=np.uint64
        )
        minimizers = rolling_reduce(
            sort_keys, self.window - self.anchor_length + 1, np.minimum
        )
        row_stops = np.maximum(row_offsets[1:] - self.window + 1, row_offsets[:-1])
        run_offsets = np.unique(
            np.concatenate([find_run_offsets(minimizers), row_offsets, row_stops])
        )
        rows = np.searchsorted(row_offsets, run_offsets[:-1], "right") - 1
        in_bounds = run_offsets[:-1] < row_stops[rows]
        run_starts = run_offsets[:-1][in_bounds]
        return AnchorRuns(
            rows[in_bounds],
            run_starts,
            np.diff(run_offsets)[in_bounds],
            (minimizers[run_starts] & 0xFFFFFFFF).view(np.int64),
        )


def with_repeated_spans(
    docs: DataFrame, detector: RepeatDetector, name: str
) -> DataFrame:
    """Add the column ``name`` with the maximal unit spans (``start``, ``end``) covered by repeated windows."""
    with temporary_stages() as retain:
        excerpts, total_bytes = _split_hot_anchors(
            _extract_excerpts(Shards.of(docs), detector), detector
        )
        matches = _find_repeated_spans(
            excerpts, detector, groups=math.ceil(total_bytes / GROUP_BYTES) or 1
        )
        occurrences = excerpts.select(
            *_EXCERPT_HASH_COLUMNS, "doc_id", "row_key", "start", "stretch"
        )
        spans = retain(
            _merge_spans(
                salted_lookup(
                    occurrences,
                    matches.drop("uses"),
                    _EXCERPT_HASH_COLUMNS,
                    matches,
                    "row_key",
                )
            )
        )

    doc_id_col, row_key_col, spans_col = (
        unused_column_name(docs, column)
        for column in ("span_owner", "span_key", "found_spans")
    )
    join_condition = F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id_col)) & (
        row_key() == F.col(row_key_col)
    )
    joined = docs.join(
        spans.toDF(doc_id_col, row_key_col, spans_col), join_condition, "left"
    )
    return joined.withColumn(name, F.coalesce(spans_col, F.array())).drop(
        doc_id_col, row_key_col, spans_col
    )


def flatten_spans(
    spans: pa.Array, row_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span, with positions relative to the start of the batch."""
    rows = offsets_to_row_indices(lengths_to_offsets(spans.value_lengths().to_numpy()))
    starts, ends = (
        field.to_numpy() + row_offsets[rows] for field in spans.flatten().flatten()
    )
    return rows, starts, ends


def total_span_length(spans: str) -> Column:
    """Return the total length, in units, of each row's spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _extract_excerpts(shards: Shards, detector: RepeatDetector) -> DataFrame:
    def extract_from_shard(docs: pa.Table, messages: pa.Table) -> pa.Table:
        counts = FingerprintLookup(messages, default=1)
        batches = (
            batch
            for chunk in iter_document_chunks(docs)
            for batch in _to_excerpt_batches(chunk, detector.cut(chunk["text"], counts))
        )
        return pa.Table.from_batches(batches, _EXCERPTS_SCHEMA)

    shared_anchors = detector.shared_anchors(shards)
    excerpts = _with_excerpt_fingerprints(
        shards.apply_with(shared_anchors, extract_from_shard, _EXCERPTS_SCHEMA)
    )
    release_stages(shared_anchors)
    return excerpts


def _to_excerpt_batches(
    docs: pa.RecordBatch, excerpts: ExcerptBatch
) -> Iterator[pa.RecordBatch]:
    for batch_slice in iter_slices_by_size(
        excerpts.ends - excerpts.starts, CHUNK_BYTES
    ):
        runs = excerpts.runs.select(batch_slice)
        texts = extract_slices(
            excerpts.data, excerpts.starts[batch_slice], excerpts.ends[batch_slice]
        )
        repeats_previous = (np.diff(runs.first) == runs.windows[:-1]) & np.asarray(
            pc.equal(texts[1:], texts[:-1])
        )
        first_copy_idx = np.flatnonzero(np.append(True, ~repeats_previous))
        runs = runs.select(first_copy_idx)
        copies = np.diff(first_copy_idx, append=len(texts))
        columns = {
            "doc_id": docs["doc_id"].take(runs.row),
            "row_key": docs["row_key"].take(runs.row),
            "start": runs.first - excerpts.unit_bounds[runs.row],
            "anchor": excerpts.anchors[batch_slice][first_copy_idx].view(np.int64),
            "lead": runs.anchor - runs.first,
            "windows": runs.windows,
            "text": texts.take(first_copy_idx),
            "copies": copies,
            "stretch": (copies - 1) * runs.windows,
        }
        yield pa.record_batch(columns, schema=_EXCERPTS_SCHEMA)


def _with_excerpt_fingerprints(excerpts: DataFrame) -> DataFrame:
    return stage(
        excerpts.select(
            *_EXCERPTS_SCHEMA.names, *fingerprint(["anchor", "lead", "text"], "excerpt")
        )
    )


def _split_hot_anchors(
    excerpts: DataFrame, detector: RepeatDetector
) -> tuple[DataFrame, int]:
    """Split hot anchors, preserving all windows. Return the excerpts and the total bytes of the distinct ones."""
    cold_excerpts, total_bytes = [], 0
    n_anchor_positions = detector.window - detector.anchor_length + 1
    while True:
        distinct_excerpts = excerpts.select(
            "anchor", *_EXCERPT_HASH_COLUMNS, F.length("text").alias("size")
        ).distinct()
        anchor_stats = stage(
            distinct_excerpts.groupBy("anchor").agg(
                F.count("*").alias("members"), F.sum("size").alias("size")
            )
        )
        is_hot = (F.col("members") > CROWD) & F.lit(n_anchor_positions > 1)
        n_hot, cold_bytes = anchor_stats.agg(
            F.count_if(is_hot), F.sum(F.when(~is_hot, F.col("size")))
        ).first()
        total_bytes += cold_bytes or 0
        if not n_hot:
            return reduce(DataFrame.unionByName, cold_excerpts, excerpts), total_bytes
        hot_anchors = broadcast_if_small(
            pin(anchor_stats.where(is_hot).select("anchor"))
        )
        cold_excerpts.append(excerpts.join(hot_anchors, "anchor", "left_anti"))
        n_anchor_positions = math.ceil(n_anchor_positions / _LENGTHENING_FAN_OUT)
        excerpts = _with_excerpt_fingerprints(
            _extend_anchors(
                excerpts.join(hot_anchors, "anchor", "left_semi"),
                detector,
                n_anchor_positions,
            )
        )


def _extend_anchors(
    excerpts: DataFrame, detector: RepeatDetector, band_width: int
) -> DataFrame:
    """Split excerpts into bands by in-window anchor offset, and re-anchor each on the text its windows share."""
    band = F.expr(
        f"explode(sequence((lead - windows + 1) DIV {band_width}, lead DIV {band_width}))"
    )
    anchor_start = (F.col("lead") - F.col("band") * band_width).cast("int")
    first_window = F.greatest(anchor_start - band_width + 1, F.lit(0))
    n_windows = F.least(anchor_start + 1, F.col("windows")) - first_window
    return excerpts.withColumn("band", band).withColumns(
        {
            "start": F.col("start") + first_window,
            "anchor": F.xxhash64(
                "anchor",
                detector.part(
                    F.col("text"), anchor_start, F.lit(detector.window - band_width + 1)
                ),
            ),
            "lead": anchor_start - first_window,
            "windows": n_windows,
            "text": detector.part(
                F.col("text"), first_window, n_windows + detector.window - 1
            ),
        }
    )


def _find_repeated_spans(
    excerpts: DataFrame, detector: RepeatDetector, groups: int
) -> DataFrame:
    """Return the spans covered by repeated windows in each distinct excerpt, omitting excerpts that have none."""

    def compare_group(group: pa.Table) -> pa.Table:
        anchor_offsets, windows, copies = (
            group[name].to_numpy().astype(np.int64)
            for name in ("lead", "windows", "uses")
        )
        window_offsets = lengths_to_offsets(windows)
        repeated_idx = np.flatnonzero(
            detector.repeated(group["text"], anchor_offsets, windows, copies)
        )
        rows = offsets_to_row_indices(window_offsets)[repeated_idx]
        run_offsets = find_run_offsets(
            repeated_idx + rows - np.arange(len(repeated_idx))
        )
        rows = rows[run_offsets[:-1]]
        starts = repeated_idx[run_offsets[:-1]] - window_offsets[rows]
        spans = pa.StructArray.from_arrays(
            [starts, starts + np.diff(run_offsets) + detector.window - 1],
            ["start", "end"],
        )
        span_counts = np.bincount(rows, minlength=len(group))
        matches = group.select([*_EXCERPT_HASH_COLUMNS, "uses"]).append_column(
            "spans", to_list_array(spans, lengths_to_offsets(span_counts))
        )
        return matches.filter(span_counts > 0)

    distinct_excerpts = excerpts.groupBy(
        *_EXCERPT_HASH_COLUMNS, "anchor", "lead", "windows", "text"
    ).agg(F.sum("copies").alias("uses"))
    grouped = distinct_excerpts.withColumn(
        "group", F.pmod(F.xxhash64("anchor"), F.lit(groups))
    ).groupBy("group")
    return stage(
        grouped.applyInArrow(compare_group, from_arrow_schema(_MATCH_RESULTS_SCHEMA))
    )


def _merge_spans(matched_excerpts: DataFrame) -> DataFrame:
    """Merge the overlapping and adjacent spans of each document.

    No two spans share a window, so sorting by start also sorts by end. Duplicate rows are each covered in full,
    and their identical spans are deduplicated before the shuffle.
    """
    exploded = matched_excerpts.selectExpr(
        "doc_id", "row_key", "start", "stretch", "explode(spans) AS span"
    )
    span = F.expr(
        "struct(start + span.start AS start, start + stretch + span.end AS end)"
    )
    return stage(
        exploded.groupBy("doc_id", "row_key")
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
        .selectExpr(
            "doc_id",
            "row_key",
            "filter(spans, (span, i) -> i = 0 OR spans[i - 1].end < span.start).start AS start",
            "filter(spans, (span, i) -> i + 1 = size(spans) OR span.end < spans[i + 1].start).end AS end",
        )
        .select("doc_id", "row_key", F.arrays_zip("start", "end").alias("spans"))
    )
