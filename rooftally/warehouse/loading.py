"""Warehouse tables registered in the Spark catalog, with full refresh, append and rewrite operations."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from rooftally.audit.log import AuditLog, Phase
from rooftally.plans.concurrency import run_concurrently_by_key
from rooftally.plans.staging import append, create_local_df, observe_metrics, store
from rooftally.plans.storage import (
    absolute_path,
    discard,
    exists,
    is_partitioned_by,
    has_success_marker,
    join_path,
    read_text_file,
    unique_path,
    write_text_file,
)
from rooftally.schemas import LONG, TEXT, schema
from rooftally.warehouse.constraints import enforce_constraints
from rooftally.warehouse.layout import (
    FACT_TABLE,
    SEGMENT,
    SEGMENTED_LAYOUT,
    BASE_LAYOUT,
    Layout,
    get_dimensions,
    get_foreign_keys,
)
from rooftally.warehouse.star import Star

DEFAULT_DATABASE = "listing_warehouse"

_STATE_FILE = "_state.txt"
_LOADING = "loading"
_LOADED = "loaded"
_REWRITING = "rewriting"

# The delivery log is a hidden directory under the fact table, so a full refresh resets both together.
_RESERVATIONS_FOLDER = "_deliveries/reservations"
_RESERVATIONS_SCHEMA = schema(delivery=TEXT, first_id=LONG, last_id=LONG, content=TEXT)


class LoadError(RuntimeError):
    """Raised when the warehouse contents do not match the input data."""


@dataclass(frozen=True)
class Warehouse:
    """External Parquet tables in ``<location>/<table>``, registered as ``<database>.<table>``.

    ``fact_partition`` is a low-cardinality key used to partition the fact table. With ``luxury_segment_id``,
    partition pruning limits queries on luxury homes to their 10% of the facts. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    location: str
    layout: Layout = field(default_factory=lambda: SEGMENTED_LAYOUT)
    database: str = DEFAULT_DATABASE
    fact_partition: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        database: str = DEFAULT_DATABASE,
        to_write: bool = False,
    ) -> Warehouse:
        """Open an existing warehouse, inferring its layout and partitioning.

        Raises ``LoadError`` if the last refresh did not finish. An unfinished fact table rewrite also raises,
        unless ``to_write`` is set, in which case the rewrite is completed.
        """
        state, _, staging_dir = read_text_file(
            spark, join_path(location, _STATE_FILE)
        ).partition(" ")
        if state == _LOADING or state == _REWRITING and not to_write:
            job = "refresh" if state == _LOADING else "relabelling"
            raise LoadError(
                f"the last {job} of {location} did not finish; run it again"
            )
        fact_path = (
            join_path(location, staging_dir, FACT_TABLE)
            if staging_dir
            else join_path(location, FACT_TABLE)
        )
        layout = (
            SEGMENTED_LAYOUT
            if SEGMENT.key in spark.read.parquet(fact_path).columns
            else BASE_LAYOUT
        )
        partition_col = next(
            (
                key
                for key in get_foreign_keys(layout, FACT_TABLE)
                if is_partitioned_by(spark, fact_path, key)
            ),
            None,
        )
        warehouse = cls(spark, location, layout, database, partition_col)
        if staging_dir:
            warehouse.finish_rewrite()
        return warehouse

    def star(self) -> Star:
        """Return the currently stored tables as a star schema."""
        return Star.from_folder(self.spark, self.location, self.layout)

    def folder(self, table: str) -> str:
        """Return the storage path of a table."""
        return join_path(self.location, table)

    def sql_name(self, table: str) -> str:
        """Return the quoted, fully qualified name of a table."""
        return f"`{self.database}`.`{table}`"

    def refresh(self, source: Star, audit: AuditLog) -> dict[str, tuple[int, int]]:
        """Overwrite all tables from ``source`` and return the input and loaded row counts per table.

        Constraints are validated before anything is written. All tables are then dropped from the catalog,
        and each is registered again once fully written, the fact table last. Queries therefore never see
        facts and dimensions from different loads, and an interrupted refresh is safe to rerun.
        """
        input_counts = enforce_constraints(
            Star(self.layout, lambda table: self._conform(source.table(table), table))
        )
        write_text_file(self.spark, join_path(self.location, _STATE_FILE), _LOADING)
        self.unregister()
        counts = {}
        for tables in (self._dimension_tables, [FACT_TABLE]):
            loaded_counts = run_concurrently_by_key(
                self.spark,
                tables,
                lambda table: self.load_table(table, source.table(table)),
            )
            for table, row_count in loaded_counts.items():
                if row_count != input_counts[table]:
                    raise LoadError(
                        f"{table} holds {row_count} rows, but {input_counts[table]} were delivered"
                    )
                audit.record(
                    Phase.LOAD,
                    table,
                    input_counts[table],
                    row_count,
                    "Replaced the table",
                )
                counts[table] = input_counts[table], row_count
        write_text_file(self.spark, join_path(self.location, _STATE_FILE), _LOADED)
        return counts

    def seed(self, star: Star) -> None:
        """Initialize the warehouse with a copy of ``star``, unless its fact table is already written."""
        self.finish_rewrite()
        if not has_success_marker(self.spark, self.folder(FACT_TABLE)):
            run_concurrently_by_key(
                self.spark,
                self._dimension_tables,
                lambda table: self._replace(table, star.table(table)),
            )
            self._replace(FACT_TABLE, star.facts)

    def load_table(self, table: str, df: DataFrame) -> int:
        """Overwrite and register a table, then return its row count as read through the catalog."""
        self._replace(table, df)
        self.register(table)
        return self.spark.table(self.sql_name(table)).count()

    def append(self, table: str, df: DataFrame) -> int:
        """Append rows to a table and return the number of rows written."""
        observed_df, observation = observe_metrics(self._conform(df, table))
        append(observed_df, self.folder(table), self._partitioning(table))
        if self.spark.catalog.tableExists(self.sql_name(table)):
            self._announce_files(table)
        return observation.get["rows"]

    def rewrite_facts(self, facts_df: DataFrame) -> None:
        """Overwrite the fact table with rows derived from it, preserving the delivery log.

        The new facts are fully written to a staging directory, which is recorded in the state file, before the
        old ones are overwritten. One complete copy therefore survives a failure at any point.
        """
        staging_path = unique_path(self.location, "_rewritten")
        self._copy_facts(
            facts_df, self.folder(FACT_TABLE), join_path(staging_path, FACT_TABLE)
        )
        write_text_file(
            self.spark,
            join_path(self.location, _STATE_FILE),
            f"{_REWRITING} {staging_path.rpartition('/')[2]}",
        )
        self.finish_rewrite()

    def finish_rewrite(self) -> None:
        """Publish the facts staged by :meth:`rewrite_facts`, if a rewrite is pending."""
        state, _, staging_dir = read_text_file(
            self.spark, join_path(self.location, _STATE_FILE)
        ).partition(" ")
        if state == _REWRITING:
            staging_path = join_path(self.location, staging_dir)
            facts_df = Star.from_folder(self.spark, staging_path, self.layout).facts
            self._copy_facts(
                facts_df, join_path(staging_path, FACT_TABLE), self.folder(FACT_TABLE)
            )
            if self.spark.catalog.tableExists(self.sql_name(FACT_TABLE)):
                self._announce_files(FACT_TABLE)
            write_text_file(self.spark, join_path(self.location, _STATE_FILE), _LOADED)
            discard(self.spark, staging_path)

    def deliveries(self) -> DataFrame:
        """Return the delivery log: each appended ``delivery``, its ``first_id``, ``last_id`` and ``content`` hash."""
        path = join_path(self.folder(FACT_TABLE), _RESERVATIONS_FOLDER)
        if not exists(self.spark, path):
            return create_local_df(self.spark, [], _RESERVATIONS_SCHEMA)
        return self.spark.read.schema(_RESERVATIONS_SCHEMA).parquet(path)

    def record_delivery(self, entry: Row) -> None:
        """Append an entry to the log returned by :meth:`deliveries`."""
        append(
            create_local_df(self.spark, [entry], _RESERVATIONS_SCHEMA),
            join_path(self.folder(FACT_TABLE), _RESERVATIONS_FOLDER),
        )

    def register(self, table: str) -> None:
        """Register a stored table in the session catalog with its declared schema."""
        partition_clause = "".join(
            f"PARTITIONED BY ({key})" for key in self._partitioning(table)
        )
        self.spark.sql(
            f"CREATE TABLE {self.sql_name(table)} ({self.layout[table].toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {self._sql_path(self.folder(table))}"
        )
        self._announce_files(table)

    def unregister(self) -> None:
        """Drop the tables from the catalog, fact table first. They are external, so their files are kept."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {self._sql_path(self.location)}"
        )
        for table in reversed(list(self.layout)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(table)}")

    @property
    def _dimension_tables(self) -> list[str]:
        return [dimension.table for dimension in get_dimensions(self.layout)]

    def _partitioning(self, table: str) -> list[str]:
        return (
            [self.fact_partition] if table == FACT_TABLE and self.fact_partition else []
        )

    def _replace(self, table: str, df: DataFrame) -> None:
        store(self._conform(df, table), self.folder(table), self._partitioning(table))

    def _copy_facts(
        self, facts_df: DataFrame, source_path: str, target_path: str
    ) -> None:
        store(
            self._conform(facts_df, FACT_TABLE),
            target_path,
            self._partitioning(FACT_TABLE),
        )
        if exists(self.spark, log_path := join_path(source_path, _RESERVATIONS_FOLDER)):
            store(
                self.spark.read.schema(_RESERVATIONS_SCHEMA).parquet(log_path),
                join_path(target_path, _RESERVATIONS_FOLDER),
            )

    def _conform(self, df: DataFrame, table: str) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({column.name} AS {column.dataType.simpleString()})"
                for column in self.layout[table]
            )
        )

    def _announce_files(self, table: str) -> None:
        if self._partitioning(table):
            self.spark.sql(f"REPAIR TABLE {self.sql_name(table)} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.sql_name(table))

    def _sql_path(self, path: str) -> str:
        return (
            "'"
            + absolute_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
            + "'"
        )
