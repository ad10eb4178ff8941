from __future__ import annotations

import math
from datetime import date
from pathlib import Path

import pytest

from rooftally.schemas import BRITISH_REGISTER, LISTINGS
from rooftally.streaming.aggregates import DailyCounts, UniqueListings
from rooftally.streaming.arrivals import Arrivals
from rooftally.streaming.ingest import LuxuryAlerts, RegisterIngest
from tests.builders import listing, rows_of, make_sale

OLD, NEW = date(2009, 1, 1), date(2024, 1, 6)


@pytest.fixture
def home(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(frame, tmp_path, home):
    """Return a helper that writes an input file, runs the stream and replays the last batch.

    The replay simulates a crash just before the batch was committed to the checkpoint.
    """
    source = Arrivals(str(tmp_path / "arrivals"), files_per_batch=1)

    def run_and_replay(start_query, rows, schema=LISTINGS):
        frame(rows, schema).coalesce(1).write.mode("append").parquet(source.folder)
        start_query(source).awaitTermination()
        commits_dir = Path(home, "checkpoint", "commits")
        latest_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for commit_file in (
            commits_dir / str(latest_batch_id),
            commits_dir / f".{latest_batch_id}.crc",
        ):
            commit_file.unlink()
        start_query(source).awaitTermination()

    return run_and_replay


def test_register_records_are_ingested_or_quarantined_exactly_once(
    spark, home, deliver
):
    job = RegisterIngest(spark, home)

    for records in (
        [make_sale(1, "a", "POA")],
        [make_sale(2, "a", status="D"), make_sale(3, "b", "0.1"), make_sale(4, None)],
    ):
        deliver(lambda source: job.start(source, NEW), records, BRITISH_REGISTER)

    assert rows_of(job.read(), "row_no", "property_id", "price_eur") == [
        (2, "UK_a", 117_000.0),
        (4, None, 117_000.0),
    ]
    assert rows_of(job.quarantined()) == [
        make_sale(1, "a", "POA"),
        make_sale(3, "b", "0.1"),
    ]


def test_deduplication_keeps_lowest_row_number_even_if_it_arrives_late(
    spark, home, deliver
):
    job = UniqueListings(spark, home)
    columns = "property_id", "row_no", "city", "price_eur", "sightings", "last_seen"

    deliver(
        job.start,
        [listing(5, property_id="x"), listing(6, property_id=None, scraping_date=None)],
    )
    assert rows_of(job.read(), *columns) == [
        (None, 6, "Zed", 200_000.0, 1, None),
        ("x", 5, "Zed", 200_000.0, 1, NEW),
    ]

    late_listing = listing(
        1, property_id=" x\xa0", city=None, price_eur=math.nan, scraping_date=OLD
    )
    deliver(job.start, [late_listing, listing(9, property_id=" ", scraping_date=OLD)])
    assert rows_of(job.read(), *columns) == [
        (None, 6, "Zed", 200_000.0, 2, OLD),
        ("x", 1, None, None, 2, NEW),
    ]


def test_daily_counts_aggregate_late_listings_by_event_date(spark, home, deliver):
    job = DailyCounts(spark, home)

    deliver(
        job.start,
        [
            listing(1, scraping_date=OLD, price_eur=10.0),
            listing(2, country=None, price_eur=-1.0),
        ],
    )
    deliver(
        job.start,
        [
            listing(n, scraping_date=day, price_eur=price)
            for n, day, price in ((3, OLD, 30.0), (4, OLD, math.inf), (5, None, 1.0))
        ],
    )

    assert rows_of(job.read()) == [(OLD, "Spain", 3, 20.0), (NEW, None, 1, None)]


def test_luxury_alerts_fire_at_or_above_threshold(spark, frame, home, deliver):
    job = LuxuryAlerts(spark, home)
    thresholds_df = frame(
        [("Spain", 500.0)], "country string, luxury_threshold_country double"
    )
    country_prices = [
        (" SPAIN\t", 500.0),
        ("Spain", 499.99),
        ("Spain", math.inf),
        ("Spain", None),
        (None, 900.0),
        ("Portugal", 900.0),
    ]

    for batch in (
        [
            listing(n, country=country, price_eur=price)
            for n, (country, price) in enumerate(country_prices)
        ],
        [listing(9)],
    ):
        deliver(lambda source: job.start(source, thresholds_df), batch)

    assert rows_of(job.read(), "row_no", "country", "price_eur") == [
        (0, "Spain", 500.0),
        (9, "Spain", 200_000.0),
    ]
