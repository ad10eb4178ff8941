"""End-to-end CLI tests, from raw CSV ingestion to warehouse reports. All records are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from rooftally import cli
from rooftally.schemas import LISTINGS
from rooftally.warehouse.star import Star
from tests.builders import listing, rows_of

FILES = {
    "spain/houses_ciudad_real.csv": (
        "house_id,loc_city,house_type,price,m2_real,room_num,bath_num,obtention_date\n"
        "1,,Piso,100000,50,2,1,2020-01-04\n"
        "1,,Piso,999999,50,2,1,2020-02-04\n"
        "2,ávila,Casa o chalet,300000,0,4,2,2020-01-05\n"
    ),
    "uk.csv": "a,b,c,d,e,f,g,h,i,j,k\n{X},100000,2019-03-01 00:00,F,N,L,NONE,,KENT,A,A\n",
    "nl.csv": (
        "Address,City,Price,Living space size (m2),House type,Rooms,Toilet,Floors\n"
        '"Kade 1, 2",Urk,€ 525.000,105,Eengezinswoning,5 kamers,1,2\n'
    ),
    "index.csv": "country,year,quarter,house_price_index\nSpain,2020,Q1,101.5\n",
}


@pytest.fixture(scope="module")
def run(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda master: spark)
        yield lambda *args: cli.main([*map(str, args), "--run-date", "2025-03-01"])


@pytest.fixture(scope="module")
def output(run, tmp_path_factory):
    """Run the ETL job twice on the sample files and return the output directory."""
    base_dir = tmp_path_factory.mktemp("cli")
    (base_dir / "spain").mkdir()
    for name, text in FILES.items():
        (base_dir / name).write_text(text, encoding="utf-8")
    paths = {
        "--spain": "spain",
        "--uk": "uk.csv",
        "--netherlands": "nl.csv",
        "--price-index": "index.csv",
        "--output": "out",
    }
    args = [arg for option, name in paths.items() for arg in (option, base_dir / name)]
    assert run("etl", *args) == 0
    assert (
        run("etl", *args, "--partition-by", "luxury_segment_id", "--uk-sample", 5) == 0
    )
    return base_dir / "out"


def test_etl_loads_source_files_idempotently(spark, output):
    wide_df = Star.from_folder(spark, str(output / "warehouse")).wide_view()

    assert rows_of(
        wide_df,
        "fact_id",
        "city",
        "property_type",
        "price_eur",
        "bedrooms",
        "scraping_date",
        "day_name",
    ) == [
        (1, "Ciudad Real", "Apartment", 100_000.0, 2.0, date(2020, 1, 4), "Saturday"),
        (2, "None", "Apartment", 117_000.0, 2.0, date(2019, 3, 1), "Friday"),
        (3, "Urk", "House", 525_000.0, 2.0, date(2025, 3, 1), "Saturday"),
    ]
    assert rows_of(wide_df.select("load_timestamp").distinct()) == [
        (datetime(2025, 3, 1),)
    ]


def test_missing_feed_fails_extract_stage(run, tmp_path, capsys):
    missing_feed_args = [
        arg
        for feed in ("--spain", "--uk", "--netherlands", "--price-index")
        for arg in (feed, tmp_path / "no")
    ]

    assert run("etl", *missing_feed_args, "--output", tmp_path) == 1
    assert "the extract stage failed: [PATH_NOT_FOUND]" in capsys.readouterr().err


def test_audit_reports_both_runs_as_complete_and_reconciled(run, output, capsys):
    assert run("audit", "--output", output) == 0

    table_rows = [
        [cell.strip() for cell in line.split("|")]
        for line in capsys.readouterr().out.splitlines()
        if "true" in line
    ]
    assert [(row[3], row[6], row[8]) for row in table_rows] == [("32", "2", "0")] * 2


def test_sql_prints_results_or_error_message(run, output, capsys):
    assert (
        run(
            "sql",
            "--warehouse",
            output / "warehouse",
            "SELECT max(city) FROM real_estate WHERE is_weekend",
        )
        == 0
    )
    assert "Urk" in capsys.readouterr().out

    assert run("sql", "--warehouse", output / "warehouse", "SELECT * FROM nowhere") == 1
    assert "TABLE_OR_VIEW_NOT_FOUND" in capsys.readouterr().err


def test_report_applies_selection_filters(run, output, capsys):
    filter_args = "--country", "Spain", "Netherlands", "--price", 0, 200_000
    assert (
        run(
            "report",
            "selection",
            "--warehouse",
            output / "warehouse",
            "--output",
            output,
            *filter_args,
        )
        == 0
    )

    stdout = capsys.readouterr().out
    assert "Ciudad Real" in stdout and "Urk" not in stdout and "Kent" not in stdout


def test_warehouse_csv_export_round_trip(spark, run, output, tmp_path, capsys):
    assert run("export", "--warehouse", output / "warehouse", "--output", tmp_path) == 0
    assert run("sql", "--warehouse", tmp_path, "SELECT max(city) FROM real_estate") == 0

    assert "Urk" in capsys.readouterr().out
    loaded = Star.from_folder(spark, str(output / "warehouse"))
    exported = Star.from_csv(spark, str(tmp_path))
    assert rows_of(exported.wide_view()) == rows_of(loaded.wide_view())


def test_clean_and_load_run_standalone_on_exported_extracts(
    spark, run, output, tmp_path
):
    assert (
        run("clean", "--listings", output / "raw" / "spain", "--output", tmp_path) == 0
    )
    assert (
        run(
            "load",
            "--star",
            tmp_path / "model",
            "--output",
            tmp_path,
            "--database",
            "spain_only",
        )
        == 0
    )

    assert rows_of(spark.table("spain_only.dim_city")) == [(1, "Ciudad Real", "Spain")]


def test_merge_upserts_records_from_later_batch(run, tmp_path, capsys):
    for batch, records in enumerate(
        [["{A},111,,,,,,,,,A", "{B},222,,,,,,,,,A"], ["{B},333,,,,,,,,,C"]]
    ):
        (tmp_path / f"{batch}.csv").write_text("\n".join(["header", *records]))
        capsys.readouterr()
        assert (
            run(
                "merge",
                "--uk",
                tmp_path / f"{batch}.csv",
                "--batch",
                batch,
                "--output",
                tmp_path,
            )
            == 0
        )

    stdout = capsys.readouterr().out
    assert "111" in stdout and "333" in stdout and "222" not in stdout


@pytest.mark.parametrize(
    ("report", "shown"),
    [
        ("cities", "avg_area"),
        ("exploration", "Urk"),
        ("olap", "luxury_by_type"),
        ("daily", "2019-03-01"),
        ("pairs", "x_bin"),
    ],
)
def test_reports_run_on_warehouse_with_stored_segments(
    run, output, tmp_path, capsys, report, shown
):
    assert (
        run(
            "report",
            report,
            "--warehouse",
            output / "warehouse",
            "--output",
            tmp_path,
            "--rows",
            100,
        )
        == 0
    )
    assert shown in capsys.readouterr().out


def test_quality_reads_csv_and_parquet(run, output, capsys):
    assert (
        run(
            "quality",
            "--output",
            output,
            output / "raw" / "spain",
            output / "processed" / "listings",
        )
        == 0
    )

    assert [
        line.split("|")[2].strip()
        for line in capsys.readouterr().out.splitlines()
        if "TOTAL" in line
    ] == ["6"]


def test_append_adds_facts_to_warehouse_with_stored_segments(
    spark, frame, run, output, tmp_path
):
    cheap_listing = listing(1, scraping_date=date(2021, 5, 3), price_eur=3_000.0)
    frame([cheap_listing], LISTINGS).write.parquet(str(tmp_path / "new"))

    path_args = (
        "--listings",
        tmp_path / "new",
        "--warehouse",
        output / "model",
        "--output",
        tmp_path,
    )
    assert run("append", *path_args, "--delivery", "first") == 0

    appended_df = (
        Star.from_folder(spark, str(output / "model")).wide_view().filter("fact_id > 3")
    )
    assert rows_of(appended_df, "fact_id", "city", "day_name", "luxury_label") == [
        (4, "Zed", "Monday", "Standard")
    ]
    assert run("resegment", "--warehouse", output / "model", "--output", tmp_path) == 0


def test_extract_runs_standalone_and_named_queries_accept_input_files(
    spark, run, output, tmp_path, capsys
):
    feed_files = zip(
        ("--spain", "--uk", "--netherlands", "--price-index"),
        ("spain", *list(FILES)[1:]),
        strict=True,
    )
    assert (
        run(
            "extract",
            *(f"{option}={output.parent / name}" for option, name in feed_files),
            "--output",
            tmp_path,
        )
        == 0
    )

    assert rows_of(
        spark.read.parquet(str(tmp_path / "extracts" / "uk")), "city", "price_eur"
    ) == [("None", 117_000.0)]
    assert not (tmp_path / "processed").exists()
    for query, path, expected_text in (
        ("extract_spain", output.parent / "spain", "Ciudad Real"),
        ("extract_uk", output.parent / "uk.csv", "UK_{X}"),
        ("extract_netherlands", output.parent / "nl.csv", "NL_0"),
        ("clean_listings", tmp_path / "raw" / "netherlands", "Luxury"),
    ):
        assert run("query", query, "--data", "unused", "--input", path) == 0
        assert expected_text in capsys.readouterr().out


def test_summarize_reports_on_completed_run(spark, run, output, capsys):
    assert run("summarize", "--output", output, "--rows", 100) == 0

    stdout = capsys.readouterr().out
    assert all(label in stdout for label in ("index_clean", "LOAD_SQL", "2019-03-01"))
    pair_plot_df = spark.read.parquet(str(output / "reports" / "pair_plot")).filter(
        "x_column < y_column"
    )
    assert rows_of(
        pair_plot_df.filter("x_column = 'area_m2' AND y_column = 'bedrooms'"),
        "city",
        "x_bin",
        "n_values",
    ) == [
        ("Ciudad Real", 1, 1),
        ("None", 10, 1),
        ("Urk", 20, 1),
    ]


def test_stream_processes_available_data_and_terminates(
    frame, run, output, tmp_path, capsys
):
    input_dir = tmp_path / "in"
    frame(
        [listing(1, city="Dear"), listing(2, city="Cheap", price_eur=9.0)], LISTINGS
    ).write.parquet(str(input_dir))

    path_args = (
        "--arrivals",
        input_dir,
        "--warehouse",
        output / "warehouse",
        "--output",
        tmp_path,
    )
    assert run("stream", "alerts", *path_args) == 0

    stdout = capsys.readouterr().out
    assert "Dear" in stdout and "Cheap" not in stdout


def test_lists_and_runs_named_queries(run, awkward_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "luxury_by_country" in capsys.readouterr().out

    assert run("query", "dim_time_build", "--data", awkward_dir, "--rows", 100) == 0
    assert "2025-03-01" in capsys.readouterr().out
