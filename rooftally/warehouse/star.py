"""Read the star schema, joining facts to only the dimensions a query needs."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.functions.dates import calendar_attributes
from rooftally.operators.segments import label_luxury, luxury_thresholds
from rooftally.operators.skew import skew_aware_lookup
from rooftally.operators.stacking import union_all
from rooftally.plans.concurrency import run_concurrently_by_key
from rooftally.plans.staging import fits_broadcast, compute_long_lived
from rooftally.plans.storage import join_path
from rooftally.sources.csv_files import read_csv, write_csv
from rooftally.sources.tables import (
    SEGMENTED_TABLE_NAMES,
    STORED_TABLE_NAMES,
    load_table,
)
from rooftally.warehouse.layout import (
    CITY,
    FACT_KEY,
    FACT_TABLE,
    SEGMENT,
    SEGMENTED_LAYOUT,
    BASE_LAYOUT,
    TIME,
    Dimension,
    Layout,
    get_dimensions,
    get_foreign_keys,
    get_primary_keys,
)

_ROLLUP_PERIODS = ("year", "quarter", "month")


class Star:
    """A fact table and its dimensions.

    Each table is opened lazily and only once, so all queries on one ``Star`` read the same files.
    """

    def __init__(
        self, layout: Layout, table_loader: Callable[[str], DataFrame]
    ) -> None:
        self.layout = layout
        self.table = cache(table_loader)
        self._thresholds: DataFrame | None = None
        self._lock = threading.Lock()

    @classmethod
    def from_data_dir(cls, spark: SparkSession, data_dir: str) -> Star:
        """Read the base warehouse stored as ``dw_*.parquet`` in a data directory."""
        return cls(
            BASE_LAYOUT,
            lambda table: load_table(spark, data_dir, STORED_TABLE_NAMES[table]),
        )

    @classmethod
    def with_stored_segments(cls, spark: SparkSession, data_dir: str) -> Star:
        """Read the segmented warehouse (``seg_*.parquet``), which shares the base warehouse's dimensions."""

        def read_table(table: str) -> DataFrame:
            df = load_table(
                spark, data_dir, (STORED_TABLE_NAMES | SEGMENTED_TABLE_NAMES)[table]
            )
            return (
                df.withColumns(calendar_attributes(F.col("scraping_date")))
                if table == TIME.table
                else df
            )

        return cls(SEGMENTED_LAYOUT, read_table)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, layout: Layout = SEGMENTED_LAYOUT
    ) -> Star:
        """Read a star schema from Parquet tables at ``<folder>/<table>``, as written by the batch job."""

        def read_table(table: str) -> DataFrame:
            return (
                spark.read.schema(layout[table])
                .parquet(join_path(folder, table))
                .selectExpr(*layout[table].names)
            )

        return cls(layout, read_table)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, folder: str, layout: Layout = SEGMENTED_LAYOUT
    ) -> Star:
        """Read a star schema from ``<folder>/<table>.csv``, where each path is a file or a directory of files."""

        def read_table(table: str) -> DataFrame:
            return read_csv(
                spark,
                join_path(folder, f"{table}.csv"),
                layout[table],
                keep_markers=True,
            )

        return cls(layout, read_table)

    def to_csv(self, folder: str) -> None:
        """Export every table as ``<folder>/<table>.csv``, for tools that cannot read Parquet."""
        spark = self.facts.sparkSession
        run_concurrently_by_key(
            spark,
            self.layout,
            lambda table: write_csv(
                self.table(table), join_path(folder, f"{table}.csv")
            ),
        )

    @property
    def facts(self) -> DataFrame:
        """The fact table."""
        return self.table(FACT_TABLE)

    @property
    def dimensions(self) -> list[Dimension]:
        """All dimensions of this star schema."""
        return get_dimensions(self.layout)

    def join_keys(self, dimension: Dimension) -> list[str]:
        """Return the join keys between the facts and a dimension. Neighborhoods must also match on city."""
        return [dimension.key, *get_foreign_keys(self.layout, dimension.table)]

    def describe(
        self, df: DataFrame, *dimensions: Dimension, how: str = "left"
    ) -> DataFrame:
        """Join dimension attributes to any DataFrame that has their keys, such as facts or aggregates.

        No broadcast hint is set; Spark broadcasts a dimension if its files are small enough. A dimension that
        grows with the facts may need a shuffle, so it is joined first, while the rows are still narrow. Its hot
        keys are salted, as are those of any other dimension too large to broadcast. Aggregates have one row
        per key and need no salting.
        """
        for dimension in sorted(
            set(dimensions), key=lambda dim: (not dim.grows, dim.table)
        ):
            dim_df = self._attributes(dimension)
            keys = self.join_keys(dimension)
            if dimension.grows and how == "left" and FACT_KEY in df.columns:
                df = skew_aware_lookup(df, dim_df, keys, FACT_KEY)
            elif FACT_KEY in df.columns and not fits_broadcast(dim_df):
                flagged_df = skew_aware_lookup(
                    df, dim_df.withColumn("_matched", F.lit(True)), keys, FACT_KEY
                )
                df = (
                    flagged_df if how == "left" else flagged_df.filter("_matched")
                ).drop("_matched")
            else:
                df = df.join(dim_df, keys, how)
        return df

    def wide(self, *dimensions: Dimension) -> DataFrame:
        """Left join the facts to the given dimensions. Attributes are null for unmatched keys."""
        return self.describe(self.facts, *dimensions)

    def matched(self, *dimensions: Dimension) -> DataFrame:
        """Inner join the facts to the given dimensions."""
        return self.describe(self.facts, *dimensions, how="inner")

    def labelled(self, *dimensions: Dimension) -> DataFrame:
        """Like :meth:`wide`, but always include the city, ``luxury_label`` and the country's threshold.

        If segments are not stored, they are derived from the fact prices, with the thresholds computed once.
        """
        if SEGMENT in self.dimensions:
            return self.wide(CITY, SEGMENT, *dimensions)
        with self._lock:
            if self._thresholds is None:
                self._thresholds = compute_long_lived(
                    lambda: luxury_thresholds(self.matched(CITY))
                )
        return label_luxury(self.wide(CITY, *dimensions), self._thresholds).drop(
            "luxury_segment"
        )

    def wide_view(self, facts: DataFrame | None = None) -> DataFrame:
        """Return a denormalized view: the fact columns followed by the attributes of all dimensions.

        Pass labelled or filtered ``facts`` to denormalize only those rows. Dimensions already joined are skipped.
        """
        facts = self.facts if facts is None else facts
        joined_df = self.describe(
            facts,
            *(
                dim
                for dim in self.dimensions
                if dim.natural_key[0] not in facts.columns
            ),
        )
        schema_cols = [
            name
            for table in (FACT_TABLE, *self.layout)
            for name in self.layout[table].names
        ]
        return joined_df.select(*dict.fromkeys([*schema_cols, *joined_df.columns]))

    def preview(self, table: str, limit: int) -> DataFrame:
        """Return the first ``limit`` rows of a table, ordered by primary key."""
        return (
            self.table(table).orderBy(get_primary_keys(self.layout)[table]).limit(limit)
        )

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``n_rows`` for every table."""
        return union_all(
            self.table(table).agg(
                F.lit(table).alias("table_name"), F.count("*").alias("n_rows")
            )
            for table in self.layout
        )

    def _attributes(self, dimension: Dimension) -> DataFrame:
        dim_df = self.table(dimension.table)
        if dimension != TIME:
            return dim_df
        calendar_cols = calendar_attributes(F.col("scraping_date"))
        return dim_df.withColumns(
            {period: calendar_cols[period] for period in _ROLLUP_PERIODS}
        )
