from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pytest

from rooftally.etl.clean import run_cleaning
from rooftally.plans.workspace import Workspace
from rooftally.schemas import LISTINGS
from rooftally.session import session_settings
from rooftally.warehouse import queries
from rooftally.warehouse.constraints import ConstraintError, count_violations
from rooftally.warehouse.deliveries import DeliveryConflict, append_delivery
from rooftally.warehouse.explorer import ReadOnlyViolationError, SqlExplorer
from rooftally.warehouse.layout import FACT_TABLE, SEGMENT, SOURCE, BASE_LAYOUT
from rooftally.warehouse.loading import LoadError, Warehouse
from rooftally.warehouse.model import build_star
from rooftally.warehouse.relabelling import resegment
from rooftally.warehouse.star import Star
from tests.awkward_tables import write_tables
from tests.builders import make_fact, listing, rows_of


@pytest.fixture
def star_of(frame):
    """Return a factory for a star schema with one row per dimension, two facts and optional table overrides."""

    def build(**overrides):
        tables = {
            "dim_city": [(1, "Zed", "Spain")],
            "dim_neighborhood": [(1, "Centro", 1)],
            "dim_property_type": [(1, "Villa")],
            "dim_source": [(1, "Spanish Housing Dataset")],
            "dim_time": [(1, date(2024, 1, 6))],
            FACT_TABLE: [make_fact(1), make_fact(5, city_id=40, bedrooms=None)],
            **overrides,
        }
        return Star(BASE_LAYOUT, lambda table: frame(tables[table], BASE_LAYOUT[table]))

    return build


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "it's here"), BASE_LAYOUT, "test_warehouse")


def test_counts_violations_of_every_constraint_type(star_of):
    star = star_of(
        dim_city=[
            (1, "Zed", "🏡" * 100),
            (1, None, "x" * 101),
            (1, "Zed", "Spain"),
            (-63, "Far", "Spain"),
        ],
        dim_source=[(None, "a"), (None, "b")],
    )

    assert rows_of(count_violations(star).where("violations > 0")) == [
        ("dim_city", "city", "not_null", 1),
        ("dim_city", "city_id", "primary_key", 2),
        ("dim_city", "country", "max_length", 1),
        ("dim_source", "source_id", "not_null", 2),
        ("dim_source", "source_id", "primary_key", 1),
        (FACT_TABLE, "city_id", "foreign_key", 1),
        (FACT_TABLE, "source_id", "foreign_key", 2),
    ]


def test_refresh_overwrites_by_column_name_unless_constraints_are_violated(
    spark, star_of, warehouse, workspace
):
    warehouse.refresh(star_of(), workspace.audit)
    updated_star = star_of(fact_properties=[make_fact(9, price_eur=1.0)])
    columns_reversed = Star(
        BASE_LAYOUT,
        lambda table: updated_star.table(table).select(*BASE_LAYOUT[table].names[::-1]),
    )

    assert warehouse.refresh(columns_reversed, workspace.audit)[FACT_TABLE] == (1, 1)
    for invalid_facts, message in (
        ([make_fact(1), make_fact(1)], "fact_id breaks primary_key"),
        ([make_fact(1, area_m2=None)], "area_m2 breaks not_null"),
    ):
        with pytest.raises(ConstraintError, match=message):
            warehouse.refresh(star_of(fact_properties=invalid_facts), workspace.audit)

    assert rows_of(spark.sql("SELECT * FROM test_warehouse.fact_properties")) == [
        make_fact(9, price_eur=1.0)
    ]


class FailingFactAppendWarehouse(Warehouse):
    def append(self, table, df):
        if table != FACT_TABLE:
            return super().append(table, df)
        super().append(table, df.orderBy("fact_id").limit(1))
        raise OSError("staged outage")


def test_batch_append_is_idempotent_across_failures_and_retries(
    spark, frame, star_of, warehouse, workspace
):
    warehouse.refresh(star_of(), workspace.audit)
    monday_df = frame(
        [
            listing(30, city="New"),
            listing(10),
            listing(20, city="Newer", neighborhood="Port"),
        ],
        LISTINGS,
    )
    tuesday_df = frame([listing(1, city="New")], LISTINGS)

    with pytest.raises(OSError, match="staged"):
        append_delivery(
            monday_df,
            FailingFactAppendWarehouse(**vars(warehouse)),
            "monday",
            workspace,
        )
    append_delivery(tuesday_df, warehouse, "tuesday", workspace)
    resumed_rows = rows_of(append_delivery(monday_df, warehouse, "monday", workspace))
    assert (
        rows_of(append_delivery(monday_df, warehouse, "monday", workspace))
        == resumed_rows
    )
    with pytest.raises(ValueError, match="different number"):
        append_delivery(tuesday_df, warehouse, "monday", workspace)

    # New city surrogate keys start after 40, an orphaned foreign key in an existing fact row.
    facts_df = spark.table(warehouse.sql_name(FACT_TABLE))
    assert rows_of(
        facts_df, "fact_id", "source_record_id", "city_id", "neighborhood_id"
    ) == [
        (1, "PROP_1", 1, 1),
        (5, "PROP_5", 40, 1),
        (6, "ES_10", 1, 1),
        (7, "ES_20", 41, 2),
        (8, "ES_30", 42, 3),
        (9, "ES_1", 42, 3),
    ]
    assert rows_of(warehouse.star().table("dim_neighborhood")) == [
        (1, "Centro", 1),
        (2, "Port", 41),
        (3, "Centro", 42),
    ]


def test_reused_batch_name_with_different_content_is_rejected(
    frame, star_of, warehouse, workspace
):
    warehouse.seed(star_of())
    append_delivery(
        frame([listing(1), listing(2)], LISTINGS), warehouse, "monday", workspace
    )
    append_delivery(
        frame([listing(2), listing(1)], LISTINGS), warehouse, "monday", workspace
    )

    with pytest.raises(DeliveryConflict, match="different content"):
        append_delivery(
            frame([listing(1), listing(2, price_eur=5.0)], LISTINGS),
            warehouse,
            "monday",
            workspace,
        )
    assert warehouse.star().facts.count() == 4


@pytest.fixture
def segmented(spark, frame, tmp_path, workspace):
    """Return a partitioned warehouse of high-priced listings in two countries and a cleaned low-priced batch."""
    high_priced = [
        listing(n, country=["Spain", "Netherlands"][n % 2], price_eur=1e6 * n)
        for n in range(1, 21)
    ]
    warehouse = Warehouse(
        spark,
        str(tmp_path / "segmented"),
        database="segmented",
        fact_partition=SEGMENT.key,
    )
    warehouse.refresh(
        build_star(run_cleaning(frame(high_priced, LISTINGS), workspace), workspace),
        workspace.audit,
    )
    return warehouse, run_cleaning(
        frame([listing(n, price_eur=1e3 * n) for n in range(21, 51)], LISTINGS),
        workspace,
    )


class FailingPublishWarehouse(Warehouse):
    def _copy_facts(self, facts, source, target):
        if target != self.folder(FACT_TABLE):
            return super()._copy_facts(facts, source, target)
        facts.limit(1).write.parquet(target, mode="overwrite")
        raise OSError("staged outage")


def test_retried_append_leaves_one_luxury_threshold_per_country(
    spark, segmented, workspace
):
    warehouse, low_priced_df = segmented
    with pytest.raises(OSError, match="staged"):
        append_delivery(
            low_priced_df,
            FailingPublishWarehouse(**vars(warehouse)),
            "cheap",
            workspace,
        )
    with pytest.raises(LoadError, match="relabelling"):
        Warehouse.open(spark, warehouse.location)

    append_delivery(
        low_priced_df,
        Warehouse.open(spark, warehouse.location, "segmented", to_write=True),
        "cheap",
        workspace,
    )

    facts = warehouse.star().wide_view().toPandas()
    assert (
        sorted(facts.fact_id) == list(range(1, 51))
        and spark.table(warehouse.sql_name(FACT_TABLE)).count() == 50
    )
    for _, country_facts in facts.groupby("country"):
        threshold = np.percentile(country_facts.price_eur, 90)
        assert country_facts.luxury_threshold_country.tolist() == pytest.approx(
            [threshold] * len(country_facts)
        )
        assert (country_facts.luxury_label == "Luxury").equals(
            country_facts.price_eur >= threshold
        )
    files_before = warehouse.star().facts.inputFiles()
    assert (
        resegment(warehouse, workspace.audit) == 0
        and warehouse.star().facts.inputFiles() == files_before
    )


def test_resegment_writes_audit_log_and_removes_staging_copy(
    spark, awkward_dir, tmp_path
):
    first_run, second_run = (
        rows_of(queries.warehouse_resegment(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )

    audit_entries = rows_of(
        Workspace(spark, str(tmp_path)).audit.read(),
        "flagged_values",
        "phase",
        "output_rows",
    )
    assert first_run == second_run
    assert (
        audit_entries[0] == (0, "LUXURY_SEGMENT", 1_200) and audit_entries[1][0] > 1_000
    )
    assert not list(tmp_path.glob("*/_rewritten*"))


def test_append_does_not_publish_uncommitted_files_from_killed_job(
    frame, star_of, warehouse
):
    warehouse.seed(star_of())
    new_facts_df = frame([make_fact(6)], BASE_LAYOUT[FACT_TABLE])
    # Simulate committed task output left in _temporary by a job that never committed.
    new_facts_df.write.parquet(
        f"{warehouse.folder(FACT_TABLE)}/_temporary/0/task_202401010000_0001_m_000000"
    )

    warehouse.append(FACT_TABLE, new_facts_df)

    assert rows_of(warehouse.star().facts, "fact_id") == [(1,), (5,), (6,)]


def test_append_preserves_fact_partitioning_and_dynamic_partition_pruning(
    spark, frame, star_of, warehouse, workspace, capsys
):
    replace(warehouse, fact_partition="source_id").refresh(star_of(), workspace.audit)
    reopened = Warehouse.open(spark, warehouse.location, warehouse.database)

    appended_df = append_delivery(
        frame([listing(1, source="New Feed")], LISTINGS), reopened, "monday", workspace
    )

    assert appended_df.columns == BASE_LAYOUT[FACT_TABLE].names
    assert rows_of(
        spark.table(warehouse.sql_name(FACT_TABLE)), "fact_id", "source_id"
    ) == [(1, 1), (5, 1), (6, 2)]
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        reopened.star().wide(SOURCE).where("source = 'New Feed'").explain()
    assert "dynamicpruningexpression(source_id" in capsys.readouterr().out


def test_dim_city_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run_rows = rows_of(
        queries.dim_city_upsert(spark, awkward_dir, str(tmp_path)).drop("is_new")
    )
    second_run_df = queries.dim_city_upsert(spark, awkward_dir, str(tmp_path))

    assert rows_of(second_run_df.drop("is_new")) == first_run_rows
    assert second_run_df.where("is_new").isEmpty()


@pytest.mark.parametrize(
    ("statement", "problem"),
    [
        ("SELEC 1", "PARSE_SYNTAX_ERROR"),
        ("SELECT nothing FROM real_estate", "UNRESOLVED_COLUMN"),
        ("SELECT 1 / (fact_id - 5) FROM fact_properties", "DIVIDE_BY_ZERO"),
    ],
)
def test_explorer_reports_sql_errors_and_remains_usable(
    spark, star_of, statement, problem
):
    explorer = SqlExplorer(spark, star_of()).offer()

    assert problem in explorer.ask(statement).error

    result = explorer.ask(
        "SELECT fact_id AS x, luxury_label AS x, NULL FROM real_estate ORDER BY fact_id DESC;"
    )
    assert [tuple(row) for row in result.rows.collect()] == [
        (5, "Standard", None),
        (1, "Luxury", None),
    ]


@pytest.mark.parametrize(
    "statement",
    [
        "INSERT INTO dim_source VALUES (1, 'dup')",
        "WITH dup AS (SELECT 1, 'dup') INSERT INTO dim_source SELECT * FROM dup;",
        "FROM dim_source INSERT INTO dim_source SELECT *",
        "INSERT OVERWRITE DIRECTORY '{folder}/dw_city.parquet' USING parquet SELECT 1",
        "BEGIN INSERT INTO dim_source VALUES (1, 'dup'); END",
        "EXECUTE IMMEDIATE 'DROP VIEW dim_source'",
        "/* SELECT */ DROP VIEW dim_source",
        "SET spark.sql.shuffle.partitions=1",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT TRANSFORM(source) USING 'true' FROM dim_source",
    ],
)
def test_explorer_is_read_only(spark, tmp_path, statement):
    input_dir = write_tables(tmp_path, {"dw_source": [(1, "only")]})
    SqlExplorer(spark, Star.from_data_dir(spark, input_dir)).offer("dim_source")
    files_before = set(tmp_path.rglob("*"))
    statement = statement.format(folder=input_dir)

    assert (
        "only queries"
        in queries.sql_explorer(spark, input_dir, statement).first().error
    )
    with pytest.raises(ReadOnlyViolationError):
        queries.sql_city_summary(spark, input_dir, statement)

    assert (
        set(tmp_path.rglob("*")) == files_before
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )
    assert rows_of(spark.table("dim_source")) == [(1, "only")]


def test_explorer_avoids_unnecessary_scans_and_sorts(spark, awkward_dir, plans_run):
    def capture_plans(statement):
        return plans_run(
            lambda: queries.sql_explorer(spark, awkward_dir, statement).collect()
        )

    assert not any("dw_facts" in plan for plan in capture_plans("SELECT 1; -- done"))
    assert (
        sum(
            "dw_facts.parquet" in plan
            for plan in capture_plans("SELECT count(*) FROM fact_properties")
        )
        == 1
    )
    assert not any(
        "rangepartitioning" in plan
        for plan in capture_plans("SELECT * FROM real_estate")
    )
    assert (
        SEGMENT.key
        in queries.sql_explorer(
            spark, awkward_dir, "SELECT * FROM Fact_Properties"
        ).columns
    )


def test_table_preview_returns_first_rows_of_requested_table(spark, awkward_dir):
    assert [
        row.city_id
        for row in queries.table_preview(spark, awkward_dir, "dim_city", 2).collect()
    ] == [-3, 4]
