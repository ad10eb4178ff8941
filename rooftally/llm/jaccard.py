"""An exact, size-aware Jaccard similarity join on word shingles (Deng, Tao and Li, 2018).

Candidates come from prefix filtering: with shingles globally ordered by ascending frequency, two similar sets share
one shingle within short prefixes, and two within prefixes that are one longer. *Light* sets enumerate all two-element
subsets of that prefix and are paired only with sets that have the same subset. *Heavy* sets, which have too many
subsets, scan the posting list of each prefix shingle. The size boundary between light and heavy sets is chosen to
minimize the estimated cost. Every candidate pair is verified on the full sets.

Identical sets are deduplicated before the join. To cluster documents, the members of each posting list are first
compared only with its most central member. This connects a large cluster of near-duplicates in linear time, leaving
only members of different components to be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftally.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    find_run_offsets,
)
from rooftally.llm.components import find_connected_components
from rooftally.llm.shingles import DIGEST_COLUMNS, build_shingle_sets
from rooftally.llm.tasks import unused_column_name, stage
from rooftally.operators.skew import skew_aware_lookup, salted_lookup
from rooftally.plans.staging import temporary_stages

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Long posting lists are scanned in blocks of about this many entries.
LIST_BLOCK = 1024

# Cost of writing a posting list entry, which is shuffled and stored, relative to scanning one.
_ENTRY_COST = 4
_BOUNDARIES_PER_DOUBLING = 4
# The first pass is only an optimization: anything it leaves unconnected is compared in the second pass.
_INITIAL_CENTRE_CANDIDATES = 3


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A null text or a text without words has an empty set and is never linked, nor is a row with a null id. Rows that
    share an id form one node, with the links of all their texts. ``boundary``, the size of the largest light set,
    defaults to a cost-based choice and never affects the result. Texts are never truncated, the threshold is
    inclusive, other columns are ignored, and an empty table has no links.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = SHINGLE_WORDS,
        percent: int = MIN_PERCENT,
        boundary: int | None = None,
    ) -> None:
        if width < 1 or not 50 < percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the similarity lies above 50 and up to 100 percent"
            )
        self._percent = percent
        self._documents = build_shingle_sets(docs, width, percent)
        set_attributes = (
            F.first(name).alias(name) for name in ("size", "shared", "frequencies")
        )
        self._sets = stage(
            self._documents.dropna(subset=DIGEST_COLUMNS)
            .groupBy(*DIGEST_COLUMNS)
            .agg(
                F.min("doc_id").alias("id"), F.count("*").alias("uses"), *set_attributes
            )
        )
        self.boundary = (
            choose_size_boundary(self._sets, self._documents.count())
            if boundary is None
            else boundary
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) for each document."""
        with temporary_stages() as keep:
            entries = stage(self._entries())
            initial_components = find_connected_components(
                self._verified(self._pairs_with_centres(entries))
            )
            labelled_entries = entries.join(
                initial_components.toDF("id", "component"), "id", "left"
            )
            cross_links = self._verified(
                self._pairs_across(
                    labelled_entries.withColumn(
                        "component", F.coalesce("component", "id")
                    )
                )
            )
            links = (
                cross_links.select("a", "b")
                .union(initial_components)
                .union(self.representatives())
            )
            labelled_docs = self._documents.join(
                find_connected_components(links).toDF("doc_id", "component"),
                "doc_id",
                "left",
            )
            columns = (
                "doc_id",
                "size AS n_shingles",
                "coalesce(component, doc_id) AS component_id",
            )
            return keep(stage(labelled_docs.selectExpr(*columns)))

    def representatives(self) -> DataFrame:
        """Map the ``doc_id`` of each linkable document to its ``representative``, the smallest id with the same set."""
        members = self._documents.dropna(subset=DIGEST_COLUMNS).select(
            "doc_id", *DIGEST_COLUMNS
        )
        matched = salted_lookup(
            members,
            self._sets.select(*DIGEST_COLUMNS, "id"),
            DIGEST_COLUMNS,
            self._sets,
            "doc_id",
        )
        return matched.selectExpr("doc_id", "id AS representative")

    def links(self) -> DataFrame:
        """Return all links between distinct sets: the representatives ``a`` < ``b``, ``n_common`` and ``n_union``.

        Near-duplicates are linked pairwise, so prefer :meth:`components` when only the clusters are needed.
        """
        with temporary_stages() as keep:
            return keep(
                self._verified(
                    self._pairs_across(
                        self._entries().withColumn("component", F.col("id"))
                    )
                )
            )

    def link_counts(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``n_links``, the number of other linked rows, duplicates included."""
        set_counts = stage(self._sets.selectExpr("id AS representative", "uses"))
        directed_links = self.links().selectExpr(
            "stack(2, a, b, b, a) AS (id, representative)"
        )
        neighbour_counts = skew_aware_lookup(
            directed_links, set_counts, ["representative"], "id"
        ).select("id", "uses")
        totals = (
            set_counts.union(neighbour_counts)
            .groupBy("representative")
            .agg((F.sum("uses") - 1).alias("n_links"))
        )
        row_counts = salted_lookup(
            self.representatives(),
            stage(totals),
            ["representative"],
            set_counts,
            "doc_id",
        )
        counts_by_id = row_counts.groupBy("doc_id").agg(
            F.max("n_links").alias("n_links")
        )
        return (
            self._documents.select("doc_id")
            .join(counts_by_id, "doc_id", "left")
            .fillna({"n_links": 0})
        )

    def _entries(self) -> DataFrame:
        """Build the posting list entries. ``reach`` bounds the overlap with a set whose first match is this ``key``."""
        slack = F.size("shared") - F.expr(f"int(({self._percent} * size + 99) DIV 100)")
        # Light sets that are large enough to be similar to a heavy one must also be indexed by single shingles.
        shingles = (
            self._sets.filter(
                100 * F.col("size") >= self._percent * (self.boundary + 1)
            )
            .select(
                "id",
                "size",
                F.size("shared").alias("n"),
                F.posexplode(F.slice("shared", 1, slack + 1)),
            )
            .selectExpr("col AS key", "id", "size", "n - pos AS reach")
        )
        subsets = (
            self._sets.filter(F.col("size") <= self.boundary)
            .select(
                "id",
                "size",
                F.size("shared").alias("n"),
                F.slice("shared", 1, slack + 2).alias("prefix"),
            )
            .selectExpr("*", "posexplode(prefix) AS (pos, second)")
            .selectExpr("*", "explode(slice(prefix, 1, pos)) AS first")
            .selectExpr(
                "xxhash64(first, second) AS key", "id", "size", "n - pos + 1 AS reach"
            )
        )
        return shingles.unionByName(subsets)

    def _pairs_with_centres(self, entries: DataFrame) -> DataFrame:
        """Pair each set with its most frequent list centres, the members with the lowest fraction of rarer shingles."""
        centre_sort_key = (
            "shiftleft((size - reach) * 64 DIV size, 48) + pmod(id, shiftleft(1L, 48))"
        )
        centre_aggs = (
            F.expr(f"min_by({name}, {centre_sort_key}) AS centre_{name}")
            for name in ("id", "size", "reach")
        )
        centres = stage(
            entries.groupBy("key")
            .agg(F.count("*").alias("uses"), *centre_aggs)
            .filter("uses > 1")
        )
        pairs = salted_lookup(
            entries, centres.drop("uses"), ["key"], centres, "id"
        ).selectExpr(
            "struct(id, size, reach) AS a",
            "struct(centre_id AS id, centre_size AS size, centre_reach AS reach) AS b",
        )
        candidates = (
            pairs.filter(self._within_reach())
            .filter("a.id != b.id")
            .selectExpr("struct(a.id) a", "struct(b.id) b")
        )
        rank = F.row_number().over(
            Window.partitionBy("a").orderBy(F.desc("count"), "b")
        )
        ranked = candidates.groupBy("a", "b").count().withColumn("place", rank)
        return _distinct_pairs(
            ranked.filter(F.col("place") <= _INITIAL_CENTRE_CANDIDATES)
        )

    def _pairs_across(self, entries: DataFrame) -> DataFrame:
        """Pair the members of each posting list that differ in their ``component``.

        Only members outside the list's largest component probe it. Both sides of a long list are split into blocks,
        and each pair of blocks gets its own join key.
        """
        members = stage(entries)
        component_sizes = members.groupBy("key", "component").count().groupBy("key")
        agg_exprs = (
            "max_by(component, count) AS main",
            "sum(count) AS uses",
            "sum(count) - max(count) AS outsiders",
        )
        list_stats = stage(
            component_sizes.agg(*map(F.expr, agg_exprs)).filter("outsiders > 0")
        )
        mixed_entries = stage(
            salted_lookup(members, list_stats, ["key"], list_stats, "id").dropna()
        )

        def add_block_keys(
            df: DataFrame, size_col: str, other_size_col: str
        ) -> DataFrame:
            n_blocks = {
                name: F.ceil(F.col(name) / LIST_BLOCK)
                for name in (size_col, other_size_col)
            }
            other_blocks = F.explode(
                F.sequence(F.lit(0), n_blocks[other_size_col] - 1)
            ).alias(f"{other_size_col}_block")
            return df.select(
                "*",
                F.pmod(F.xxhash64("id"), n_blocks[size_col]).alias(f"{size_col}_block"),
                other_blocks,
            )

        probes = add_block_keys(
            mixed_entries.filter("component != main"), "outsiders", "uses"
        ).alias("a")
        candidates = probes.join(
            add_block_keys(mixed_entries, "uses", "outsiders").alias("b"),
            ["key", "outsiders_block", "uses_block"],
        )
        is_canonical_order = F.expr("b.component = b.main OR a.component < b.component")
        return _distinct_pairs(
            candidates.filter(is_canonical_order & self._within_reach())
        )

    def _within_reach(self) -> Column:
        return self._similar(
            F.least("a.reach", "b.reach"), F.col("a.size") + F.col("b.size")
        )

    def _similar(self, n_common: Column, total_size: Column) -> Column:
        return 100 * n_common.cast("long") >= self._percent * (total_size - n_common)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        joined = pairs
        for side, other_side in ("ab", "ba"):
            sets = self._sets.selectExpr(
                f"id AS {side}", f"size AS size_{side}", f"shared AS shared_{side}"
            )
            joined = skew_aware_lookup(
                joined, sets, [side], other_side, same_keys=pairs
            )
        n_common = "size(array_intersect(shared_a, shared_b)) AS n_common"
        overlaps = stage(
            joined.selectExpr("a", "b", n_common, "size_a + size_b AS sizes")
        )
        similar = overlaps.filter(self._similar(F.col("n_common"), F.col("sizes")))
        return stage(
            similar.selectExpr(
                "a", "b", "bigint(n_common) AS n_common", "sizes - n_common AS n_union"
            )
        )


def near_duplicate_components(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Run :meth:`JaccardJoin.components` and release its intermediate stages. An empty table returns no rows."""
    with temporary_stages() as keep:
        return keep(JaccardJoin(docs, width, percent).components())


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep one unchanged row with the smallest id per near-duplicate cluster. Rows with a null id are all kept."""
    with temporary_stages() as keep:
        id_counts = (
            near_duplicate_components(docs, width, percent)
            .dropna()
            .groupBy("doc_id", "component_id")
            .count()
        )
        duplicate_ids = keep(
            stage(id_counts.filter("doc_id != component_id").select("doc_id"))
        )
        retained_ids_are_unique = id_counts.filter(
            "doc_id = component_id AND count > 1"
        ).isEmpty()

    docs_with_id = docs.filter("doc_id IS NOT NULL")
    temp_col = unused_column_name(docs, "place")
    if not retained_ids_are_unique:
        # Spark also applies the row number limit before the shuffle, so a heavily skewed id is safe here.
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        docs_with_id = (
            docs_with_id.withColumn(temp_col, row_number)
            .filter(F.col(temp_col) == 1)
            .drop(temp_col)
        )
    deduplicated = docs_with_id.join(
        duplicate_ids.toDF(temp_col), F.col("doc_id") == F.col(temp_col), "left_anti"
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))


def choose_size_boundary(sets: DataFrame, n_documents: int) -> int:
    """Return the set size up to which enumerating subsets saves the most work over scanning lists, or 0 if none does."""

    def estimate_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scan_cost, enumeration_cost = _estimate_costs(
                *from_list_array(batch["frequencies"]), n_documents
            )
            yield pa.record_batch(
                {"size": batch["size"], "saving": scan_cost - enumeration_cost}
            )

    # Duplicates of a set count towards its shingle frequencies, but not towards the length of the posting lists.
    estimates = sets.selectExpr(
        "size", "transform(frequencies, n -> n - uses + 1) AS frequencies"
    )
    size_bins = sorted(
        estimates.mapInArrow(estimate_savings, "size long, saving double")
        .groupBy(F.ceil(_BOUNDARIES_PER_DOUBLING * F.log2("size")))
        .agg(F.max("size"), F.sum("saving"))
        .collect()
    )
    sizes = [0, *(size for _, size, _ in size_bins)]
    cumulative_savings = np.cumsum([0, *(saving for _, _, saving in size_bins)])
    return max(zip(cumulative_savings, sizes, strict=True))[1]


def _estimate_costs(
    frequencies: np.ndarray, offsets: np.ndarray, n_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each set's cost as a heavy and as a light set, from the entries it writes and the entries it matches.

    Shingles of similar frequency are assumed to come from the same passage and to co-occur. All others are assumed
    to be independent, in which case a subset matches far fewer sets than either of its shingles.
    """
    rows = offsets_to_row_indices(offsets)
    positions = np.arange(len(frequencies))
    n_matches = frequencies - 1.0
    in_short_prefix = (positions + 1 < offsets[rows + 1]) | (positions == offsets[rows])
    scan_cost = (_ENTRY_COST + n_matches) * in_short_prefix

    passage_offsets = find_run_offsets(
        64 * rows + np.log2(frequencies).astype(np.int64)
    )
    passage_starts = passage_offsets[offsets_to_row_indices(passage_offsets)]
    prefix_sums = np.cumsum(n_matches) - n_matches
    correlated = prefix_sums - prefix_sums[passage_starts]
    independent = prefix_sums[passage_starts] - prefix_sums[offsets[rows]]
    enumeration_cost = (
        _ENTRY_COST * (positions - offsets[rows])
        + correlated
        + independent * n_matches / n_documents
    )
    return np.bincount(rows, scan_cost, len(offsets) - 1), np.bincount(
        rows, enumeration_cost, len(offsets) - 1
    )


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    ordered_pairs = candidates.filter("a.id != b.id").selectExpr(
        "least(a.id, b.id) AS a", "greatest(a.id, b.id) AS b"
    )
    return stage(ordered_pairs.distinct())
