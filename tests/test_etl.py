from __future__ import annotations

import gzip
import math
from datetime import date
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from rooftally.etl import extract, queries
from rooftally.etl.clean import CleaningRules, run_cleaning
from rooftally.etl.job import StageFailed, run_etl
from rooftally.etl.register import SalesRegister
from rooftally.etl.repeats import cluster_duplicate_listings
from rooftally.etl.validate import quarantine_invalid
from rooftally.operators.dedup import keep_first
from rooftally.plans import staging
from rooftally.plans.workspace import Workspace
from rooftally.schemas import BRITISH_REGISTER, LISTINGS
from rooftally.sources.feeds import RawFeeds, read_listings
from rooftally.sources.tables import load_table
from rooftally.warehouse.constraints import summarize_keys, count_violations
from rooftally.warehouse.layout import FACT_TABLE
from rooftally.warehouse.loading import LoadError, Warehouse
from rooftally.warehouse.model import read_star
from tests.brute_force import find_connected_components
from tests.builders import listing, rows_of, make_sale
from tests.comparison import read_table


def test_uk_extract_converts_currency_imputes_sizes_and_exports(
    spark, frame, workspace
):
    listings_df = extract.normalize_uk(
        frame([make_sale(4, "{A}")], BRITISH_REGISTER), workspace.run_date
    )
    with workspace:
        extract.save_extract(listings_df, "uk", workspace)

    expected_attributes = (
        4,
        "UK_{A}",
        "UK Land Registry",
        "United Kingdom",
        "King'S Lynn",
        "Norfolk",
        "Apartment",
    )
    expected_values = (
        117_000.0,
        75.0,
        1_560.0,
        2.0,
        1.0,
        -1.0,
        "Not available",
        date(2020, 5, 1),
    )
    assert rows_of(read_listings(spark, workspace.path("raw", "uk"))) == [
        expected_attributes + expected_values
    ]
    assert rows_of(
        workspace.audit.read(), "phase", "source", "input_rows", "output_rows"
    ) == [("EXTRACT", "uk", 1, 1)]


def test_save_extract_writes_compressed_parquet_and_csv(frame, workspace):
    extract.save_extract(
        frame([listing(n) for n in range(1_000)], LISTINGS).coalesce(1),
        "spain",
        workspace,
    )

    (parquet_path,), (csv_path,) = (
        Path(workspace.path(subdir, "spain")).glob("part-*")
        for subdir in ("extracts", "raw")
    )
    text = gzip.decompress(csv_path.read_bytes()).decode()
    header, *records = text.splitlines()
    assert header.split(",") == LISTINGS.names and len(records) == 1_000
    assert csv_path.stat().st_size < len(text) / 4
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"


def test_cleaning_large_input_shuffles_only_duplicate_keys(
    spark, frame, tmp_path, monkeypatch
):
    duplicate_rows = [
        listing(1_000, property_id=" ES_1\t", city=" "),
        listing(
            -1, property_id="ES_2", source="Spanish Housing Dataset\xa0", price_eur=5.0
        ),
        listing(1_001, property_id=None),
        listing(1_002, property_id=" "),
    ]
    unique_rows = [
        listing(1_003, property_id="ES_3", source="UK Land Registry"),
        listing(1_004, city="", floor=math.inf),
    ]
    staged_df = frame(
        [*map(listing, range(1_000)), *duplicate_rows, *unique_rows], LISTINGS
    )
    shuffled_row_counts = []

    def keep_first_spy(df, *args, **kwargs):
        shuffled_row_counts.append(df.count())
        return keep_first(df, *args, **kwargs)

    def clean_and_collect_results(subdir):
        with Workspace(spark, str(tmp_path / subdir)) as workspace:
            clean_df = run_cleaning(staged_df, workspace)
        return rows_of(clean_df), rows_of(
            workspace.audit.read(),
            "step_no",
            "input_rows",
            "output_rows",
            "flagged_values",
        )

    monkeypatch.setattr("rooftally.etl.clean.keep_first", keep_first_spy)
    small_input_result = clean_and_collect_results("small")
    monkeypatch.setattr(staging, "MAX_LOCAL_BYTES", 1_000)

    assert clean_and_collect_results("large") == small_input_result
    assert shuffled_row_counts == [1_006, 6]


def test_cleaning_steps_run_in_order(frame, workspace):
    staged_rows = [
        listing(1, price_eur=100.0),
        listing(2, property_id=" ES_1\t", price_eur=9e9),
        listing(3, price_eur=math.inf, city="\xa0", scraping_date=None),
        listing(4, price_eur=-50.0),
        listing(5, price_eur=1_100.0, source="Other Feed"),
    ]

    clean_df = run_cleaning(frame(staged_rows, LISTINGS), workspace)

    # The median (100) includes the negative price but not the duplicate; the threshold includes the unknown source.
    assert rows_of(
        clean_df,
        "row_no",
        "city",
        "price_eur",
        "scraping_date",
        "luxury_threshold_country",
    ) == [
        (1, "Zed", 100.0, date(2024, 1, 6), pytest.approx(900)),
        (3, "Not Available", 100.0, workspace.run_date, pytest.approx(900)),
    ]


def test_cleaning_rules_are_configurable(frame, workspace):
    staged_df = frame(
        [listing(n, source="other feed", price_eur=float(n)) for n in (1, 2, 3)],
        LISTINGS,
    )

    clean_df = run_cleaning(
        staged_df,
        workspace,
        CleaningRules(allowed_sources=["Other Feed"], luxury_quantile=0.5),
    )

    assert rows_of(clean_df, "row_no", "luxury_segment") == [
        (1, False),
        (2, True),
        (3, True),
    ]


def test_audit_counts_are_exact_after_task_retries(frame, workspace):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("staged task failure")

    staged_df = frame(
        [listing(n, property_id=f"ES_{n // 2}") for n in range(20)], LISTINGS
    ).coalesce(2)
    with workspace:
        run_cleaning(
            staged_df.mapInArrow(fail_at_end_of_first_attempt, LISTINGS), workspace
        )

    assert rows_of(
        workspace.audit.read().where("discarded_rows > 0"),
        "phase",
        "input_rows",
        "output_rows",
    ) == [("T01_DUPLICADOS", 20, 10)]


def test_validation_writes_accepted_and_quarantined_rows_with_failed_checks(
    spark, frame, workspace
):
    staged_rows = [
        listing(1, source=" uk LAND registry"),
        listing(2, area_m2=0.0, bedrooms=math.nan),
        listing(3, source=None),
    ]
    with workspace:
        quarantine_invalid(frame(staged_rows, LISTINGS), workspace)

    accepted_df, quarantined_df = (
        spark.read.parquet(workspace.path("validated", f"outcome={outcome}"))
        for outcome in ("accepted", "quarantined")
    )
    assert rows_of(accepted_df, *LISTINGS.names) == staged_rows[:1]
    assert rows_of(quarantined_df, "row_no", "failed_checks") == [
        (2, "area_m2,bedrooms"),
        (3, "source"),
    ]
    audit_rows = rows_of(
        workspace.audit.read(), "step_no", "input_rows", "output_rows", "discarded_rows"
    )
    assert audit_rows == [(1, 3, 2, 1), (2, 2, 1, 1)]


def test_register_merge_applies_upserts_and_deletes_idempotently(
    spark, frame, tmp_path
):
    register = SalesRegister(spark, str(tmp_path))
    batches = {
        1: [
            make_sale(1, "a"),
            make_sale(2, "b"),
            make_sale(3, "c", status="D"),
            make_sale(4, "N/A"),
        ],
        2: [
            make_sale(5, "a", "7", "C"),
            make_sale(6, "b", status="D"),
            make_sale(7, "c", status=None),
            make_sale(8, None),
        ],
    }
    for batch_id in (1, 2, 2, 1):
        register.merge(frame(batches[batch_id], BRITISH_REGISTER), batch_id)

    assert rows_of(register.current()) == [
        make_sale(5, "a", "7", "C"),
        make_sale(7, "c", status=None),
    ]
    assert rows_of(register.quarantined()) == [make_sale(4, "N/A"), make_sale(8, None)]


def test_register_sample_has_exact_size_and_is_representative(spark, data_root):
    register = read_table(data_root / "sf0.1", "uk_transfers")
    sample = queries.sample_exact_n(spark, str(data_root / "sf0.1")).toPandas()

    assert len(sample.merge(register)) == sample.row_no.nunique() == 50_000
    is_sampled = register.row_no.isin(sample.row_no)
    for strata in (register.property_type, register.row_no.rank() // 7_001):
        assert (
            strata[is_sampled].value_counts(normalize=True)
            - strata.value_counts(normalize=True)
        ).abs().max() < 0.005


def brute_force_record_linkage(rows):
    def normalize(value):
        if isinstance(value, str):
            return value.strip().lower() or None
        return value if value is not None and math.isfinite(value) else None

    def build_match_key(row, *columns):
        values = tuple(normalize(row[column]) for column in columns)
        return None if None in values else values

    blocking_columns = (
        "country",
        "city",
        "neighborhood",
        "property_type",
        "area_m2",
        "bedrooms",
        "bathrooms",
    )
    records = [
        (
            row.row_no,
            build_match_key(row, "source", "property_id"),
            build_match_key(row, *blocking_columns),
            normalize(row.price_eur) or 0,
        )
        for row in rows
    ]
    for (row_no_a, id_a, block_a, price_a), (
        row_no_b,
        id_b,
        block_b,
        price_b,
    ) in combinations(records, 2):
        low, high = sorted((price_a, price_b))
        if (id_a and id_a == id_b) or (
            block_a and block_a == block_b and low > 0 and 100 * high <= 103 * low
        ):
            yield row_no_a, row_no_b


def test_duplicate_listing_clusters_match_brute_force(
    spark, frame, awkward_dir, either_size
):
    tolerance_boundary_rows = [
        listing(10**6 + n, city="Edge", price_eur=price)
        for n, price in enumerate([100.0, 103.0, 106.1])
    ]
    listings_df = load_table(spark, awkward_dir, "listings").unionByName(
        frame(tolerance_boundary_rows, LISTINGS)
    )
    rows = listings_df.collect()
    cluster_id_by_row = find_connected_components(
        [*brute_force_record_linkage(rows), *((row.row_no, row.row_no) for row in rows)]
    )
    cluster_ids = list(cluster_id_by_row.values())

    assert rows_of(cluster_duplicate_listings(listings_df)) == [
        (
            row_no,
            cluster_id_by_row[row_no],
            cluster_ids.count(cluster_id_by_row[row_no]),
        )
        for row_no in sorted(cluster_id_by_row)
    ]


def test_cluster_query_matches_brute_force_on_generated_listings(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    rows = load_table(spark, input_dir, "listings").collect()
    cluster_id_by_row = find_connected_components(
        [*brute_force_record_linkage(rows), *((row.row_no, row.row_no) for row in rows)]
    )

    assert (
        dict(
            rows_of(
                queries.duplicate_listing_clusters(spark, input_dir),
                "row_no",
                "cluster_id",
            )
        )
        == cluster_id_by_row
    )


class FailingFactLoadWarehouse(Warehouse):
    def load_table(self, table, df):
        if table == FACT_TABLE:
            raise OSError("staged outage")
        return super().load_table(table, df)


def test_failed_load_aborts_job_and_resumed_run_completes_it(
    spark, awkward_dir, workspace
):
    feeds = RawFeeds.in_data_dir(awkward_dir)
    failing_warehouse = FailingFactLoadWarehouse(spark, workspace.path("warehouse"))

    with pytest.raises(StageFailed) as exc_info:
        run_etl(feeds, workspace, failing_warehouse)

    assert exc_info.value.stage == "load"
    assert not Path(workspace.path("figures")).exists()
    assert not spark.catalog.tableExists(failing_warehouse.sql_name(FACT_TABLE))
    with pytest.raises(LoadError, match="did not finish"):
        Warehouse.open(spark, failing_warehouse.location)

    resumed_workspace = Workspace(spark, workspace.root)
    star = run_etl(feeds, resumed_workspace, resume=True)

    assert rows_of(spark.table(failing_warehouse.sql_name(FACT_TABLE))) == rows_of(
        read_star(workspace).facts
    )
    assert all(
        row.n_rows == row.distinct_keys == row.max_key > 0
        for row in summarize_keys(star).collect()
    )
    assert count_violations(star).where("violations > 0").isEmpty()
    assert len(list(Path(workspace.path("figures")).iterdir())) == 11

    failed_run_phases, resumed_run_phases = (
        [row[1] for row in rows_of(run.audit.read_this_run(), "step_no", "phase")]
        for run in (workspace, resumed_workspace)
    )
    assert failed_run_phases[:5] == ["EXTRACT"] * 4 + ["MERGE_RAW"]
    assert failed_run_phases[16:] == ["SAVE_PROCESSED"] * 2 + ["DIMENSION"] * 6 + [
        "FACT"
    ] + ["LOAD_SQL"] * 6 + ["FAILED"]
    assert resumed_run_phases == ["LOAD_SQL"] * 7
