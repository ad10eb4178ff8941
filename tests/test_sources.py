from __future__ import annotations

import csv
import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.schemas import LISTINGS
from rooftally.session import session_settings
from rooftally.sources import csv_files, feeds, keyed_table
from rooftally.sources.keyed_table import UpsertTable
from tests.builders import listing, rows_of, make_sale

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    " ",
    "\t",
    " pad ",
    "#x",
    "é🏡",
]


def write_file(path, rows, encoding="utf-8", line_terminator="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return str(path)


def test_csv_export_round_trips_values_and_overwrites_previous_export(
    spark, frame, tmp_path
):
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    preserved_rows = [
        (text, n, 0.1 + 0.2 * n, date(1999, 12, 31), timestamp)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    nulled_rows = [("", 100, math.nan, None, None), ("N/A", 101, -math.inf, None, None)]
    df = frame(
        preserved_rows + nulled_rows,
        "text string, n bigint, x double, day date, moment timestamp_ntz",
    )
    export_dir = str(tmp_path / "export")

    csv_files.write_csv(df.repartition(3), export_dir)
    assert csv_files.write_csv(df, export_dir) == len(preserved_rows + nulled_rows)

    actual = csv_files.read_csv(spark, export_dir, df.schema).orderBy("n").collect()
    assert [tuple(row) for row in actual] == preserved_rows + [
        (None, n, None, None, None) for n in (100, 101)
    ]


def test_csv_export_preserves_all_null_rows(spark, frame, tmp_path):
    df = frame([(None, None)] * 2, "text string, x double")
    csv_files.write_csv(df, str(tmp_path))

    assert (
        rows_of(csv_files.read_csv(spark, str(tmp_path), df.schema))
        == [(None, None)] * 2
    )


def test_csv_export_does_not_overwrite_unrelated_files(frame, tmp_path):
    unrelated_file = write_file(tmp_path / "accounts.csv", [["keep me"]])

    for target in (str(tmp_path), unrelated_file):
        with pytest.raises(FileExistsError, match="accounts.csv"):
            csv_files.write_csv(frame([(1,)], "n int"), target)
    assert (tmp_path / "accounts.csv").read_text() == "keep me\n"


def test_explicit_schema_rejects_swapped_columns(spark, tmp_path):
    path = write_file(tmp_path / "swapped.csv", [["b", "a"], ["1", "2"]])

    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_csv(
            spark, path, StructType.fromDDL("a string, b string")
        ).collect()


def test_type_inference_ignores_null_markers(spark, tmp_path):
    rows = [
        ["whole", "size (m.2)", "text", "blank"],
        ["1", "1.5", "3d", ""],
        ["N/A", "inf", "2", "NULL"],
        ["3", "2", "", ""],
    ]

    df = csv_files.read_csv_inferring_types(
        spark, write_file(tmp_path / "any.csv", rows)
    )

    assert df.dtypes == [
        ("whole", "bigint"),
        ("size (m.2)", "double"),
        ("text", "string"),
        ("blank", "double"),
    ]
    assert [tuple(row) for row in df.collect()] == [
        (1, 1.5, "3d", None),
        (None, None, "2", None),
        (3, 2.0, None, None),
    ]


def test_province_files_are_aligned_by_header_and_numbered_in_file_order(
    spark, tmp_path
):
    extra_columns = [f"extra_{index}" for index in range(40)]
    long_text = 'first\n"second", line' * 100
    write_file(
        tmp_path / "houses_ciudad_real.csv",
        [["house_id", "price", "ad_description"], ["1", "10", long_text], ["2", "NA"]],
    )
    write_file(
        tmp_path / "houses_a+b [100%].csv",
        [["price", "house_id"], ["30", "3"]],
        "utf-8-sig",
        "\r\n",
    )
    write_file(
        tmp_path / "more" / "houses_álava.csv",
        [[*extra_columns, "house_id"], [*extra_columns, "4"]],
    )
    write_file(tmp_path / "houses_empty.csv", [["house_id"]])
    write_file(tmp_path / "notes.csv", [["house_id"], ["99"]])

    ads_df = feeds.read_province_files(spark, str(tmp_path))

    assert rows_of(
        ads_df,
        "row_no",
        "source_file",
        "province",
        "house_id",
        "price",
        "ad_description",
    ) == [
        (1, "houses_a+b [100%].csv", "A+B [100%]", "3", "30", None),
        (2, "houses_ciudad_real.csv", "Ciudad Real", "1", "10", long_text),
        (3, "houses_ciudad_real.csv", "Ciudad Real", "2", None, None),
        (4, "houses_álava.csv", "Álava", "4", None, None),
    ]


@pytest.mark.parametrize("text", ['one "line", only', "two\nlines"])
def test_record_order_is_preserved_across_file_splits(spark, tmp_path, text):
    dutch_header = list(feeds.DUTCH_HEADERS)[::-1]
    for name, row_numbers in (("b.csv", range(301, 401)), ("a.csv", range(1, 301))):
        write_file(
            tmp_path / "uk" / name,
            [["any"] * 11, *(make_sale(n, f"{text} {n}")[1:] for n in row_numbers)],
        )
        write_file(
            tmp_path / "nl" / name,
            [dutch_header, *([*"123456", f"{text} {n}"] for n in row_numbers)],
        )

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        register_df = feeds.read_british_register(spark, str(tmp_path / "uk"))
        ads_df = feeds.read_dutch_ads(spark, str(tmp_path / "nl"))

    assert rows_of(register_df) == [make_sale(n, f"{text} {n}") for n in range(1, 401)]
    assert rows_of(ads_df) == [(n, f"{text} {n}", *"654321") for n in range(1, 401)]
    assert "\n" in text or len(ads_df.inputFiles()) > 2


def test_readers_split_large_file_despite_unescaped_quote_and_multiline_sibling_file(
    spark, tmp_path
):
    single_line_rows = [
        (f"row {n}", '5" pipe' if n == 7 else "plain") for n in range(2000)
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(map(",".join, [("name", "note"), *single_line_rows]))
    )
    multiline_rows = [(f"next {n}", 'a "quote",\nover two lines') for n in range(200)]
    write_file(tmp_path / "b.csv", [("name", "note"), *multiline_rows])
    schema = StructType.fromDDL("name string, note string")
    path = str(tmp_path)

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        for df in (
            csv_files.read_csv(spark, path, schema),
            csv_files.read_csv_inferring_types(spark, path),
            csv_files.read_csv_by_position(spark, path, schema),
            csv_files.read_csv_by_header(spark, path, schema.names, "name"),
        ):
            assert rows_of(df, "name", "note") == sorted(
                single_line_rows + multiline_rows
            )
            assert (
                df.filter("note = 'plain'")
                .select(F.spark_partition_id())
                .distinct()
                .count()
                > 8
            )


def test_read_by_header_handles_wide_header_with_unnamed_columns(spark, tmp_path):
    write_file(tmp_path / "a.csv", [["price"], ["1"]])
    write_file(
        tmp_path / "b.csv", [["other", *[""] * 60, "price"], ["x", *[""] * 60, "2"]]
    )

    prices_df = csv_files.read_csv_by_header(spark, str(tmp_path), ["price"], "price")

    assert rows_of(prices_df) == [("a.csv", "1"), ("b.csv", "2")]


def test_multipart_province_files_are_read_in_file_name_code_point_order(
    spark, tmp_path
):
    ordered_paths = [
        "1/houses_a b.csv",
        "2/houses_a b.csv",
        "1/houses_a$.csv",
        "2/houses_zamora.csv",
        "1/houses_ávila.csv",
    ]
    for position, path in enumerate(ordered_paths, 1):
        write_file(tmp_path / path, [["price", "floor"], [position, ""], ["", ""]])

    ads_df = feeds.read_spanish_ads(spark, str(tmp_path))

    assert [price for _, price in rows_of(ads_df, "row_no", "price")] == [
        x for n in "12345" for x in (n, None)
    ]


def test_schema_mismatch_raises_instead_of_reading_nulls(spark, frame, tmp_path):
    frame([listing(1)], LISTINGS).drop("row_no").write.parquet(
        str(tmp_path / "unnumbered")
    )

    with pytest.raises(ValueError, match="has a column 'Price'"):
        feeds.read_dutch_ads(
            spark,
            write_file(tmp_path / "spanish.csv", [["house_id", "price"], ["1", "2"]]),
        )
    with pytest.raises(AnalysisException, match="row_no"):
        feeds.read_listings(spark, str(tmp_path / "unnumbered"))


def test_csv_listings_are_renumbered_only_on_duplicate_row_numbers(
    spark, frame, tmp_path
):
    csv_files.write_csv(
        frame([listing(7, price_eur=1e7 / 3), listing(9)], LISTINGS).coalesce(1),
        str(tmp_path / "a"),
    )
    csv_files.write_csv(
        frame([listing(7, property_id="UK_7")], LISTINGS), str(tmp_path / "b")
    )

    assert rows_of(feeds.read_listings(spark, str(tmp_path / "a"))) == [
        listing(7, price_eur=1e7 / 3),
        listing(9),
    ]
    combined_df = feeds.read_listings(spark, str(tmp_path))
    assert rows_of(combined_df, "row_no", "property_id") == [
        (1, "ES_7"),
        (2, "ES_9"),
        (3, "UK_7"),
    ]


@pytest.fixture
def keyed(spark, tmp_path):
    schema = StructType.fromDDL("key string, version int")
    return UpsertTable(
        spark, str(tmp_path / "table"), schema, ["key"], "version", snapshot_every=2
    )


def test_upsert_table_reads_latest_versions_from_few_directories(frame, keyed):
    assert keyed.read().isEmpty()
    for batch_id in range(6):
        for _attempt in range(2):
            keyed.upsert(
                frame(
                    [(None, batch_id), (f"k{batch_id // 2}", batch_id)], keyed.schema
                ),
                batch_id,
            )

    assert rows_of(keyed.read()) == [(None, 5), ("k0", 1), ("k1", 3), ("k2", 5)]
    assert len({file.rpartition("/")[0] for file in keyed.read().inputFiles()}) == 2


def test_failed_batch_is_not_visible_and_out_of_order_batch_is_rejected(
    spark, frame, keyed
):
    keyed.upsert(frame([("k", 1)], keyed.schema), 1)
    with pytest.raises(Exception, match="lost"):
        keyed.upsert(
            spark.range(4).selectExpr(
                "'k' AS key", "int(if(id = 3, raise_error('lost'), 9)) AS version"
            ),
            3,
        )

    assert rows_of(keyed.read()) == [("k", 1)]
    with pytest.raises(ValueError, match="already holds"):
        keyed.upsert(frame([("k", 2)], keyed.schema), 2)


def test_cleanup_removes_expired_directories_except_those_of_other_processes(
    frame, keyed
):
    external_dir = f"{keyed.path}/000000000000-changes"
    frame([("old", 0)], keyed.schema).write.parquet(external_dir)

    for batch_id in range(1, 41):
        keyed.upsert(frame([(f"k{batch_id % 3}", batch_id)], keyed.schema), batch_id)

    assert rows_of(keyed.read()) == [("k0", 39), ("k1", 40), ("k2", 38), ("old", 0)]
    assert len(list(Path(keyed.path).iterdir())) <= 5
    assert keyed.expired() == [external_dir]


@pytest.mark.parametrize("limit", [10, 0])
def test_small_change_sets_are_merged_with_broadcast_join(
    frame, keyed, monkeypatch, capsys, limit
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_CHANGES", limit)
    keyed.upsert(frame([("a", 1), ("b", 9), (None, 1), ("c", 1)], keyed.schema), 1)
    keyed.upsert(frame([("a", 2), ("b", 2), (None, 2)], keyed.schema), 2)

    keyed.read().explain()

    assert ("LeftAnti, BuildRight" in capsys.readouterr().out) == bool(limit)
    assert rows_of(keyed.read()) == [(None, 2), ("a", 2), ("b", 9), ("c", 1)]
