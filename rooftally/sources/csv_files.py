"""Read and write UTF-8 CSV with a header row, quotes escaped by doubling, and null markers such as 'N/A'.

Quoted values may contain line breaks, but Spark cannot split multiline CSV files across tasks. An input may be
one huge file, so every reader first checks large files for multiline values and splits those that have none.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftally.functions.numbers import DECIMAL_PATTERN
from rooftally.operators.missing import nullify_missing_markers, nullify_non_finite
from rooftally.operators.numbering import running_total
from rooftally.operators.stacking import union_all
from rooftally.plans.staging import lookup_join, materialize, observe_metrics, pin
from rooftally.plans.storage import require_replaceable
from rooftally.schemas import TEXT, schema

SOURCE_FILE = "source_file"

_CSV_OPTIONS = {"encoding": "UTF-8", "escape": '"'}
_BYTE_ORDER_MARK = "\ufeff"
_INTEGER_PATTERN = r"\A\s*[+-]?\d{1,18}\s*\z"
_INFINITY_PATTERN = r"(?i)\A[+-]?inf(?:inity)?\z"
_SPLIT_COLUMNS = ["_file", "_split"]
_FILE_PATH = "_metadata.file_path"

# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "500000",
}

# Match a line that ends inside a quoted value. Only a quote at the start of a field opens one, so 5" pipe is unquoted.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"[^,]*+|[^",][^,]*+)?+,)*+{_QUOTED_FIELD_PATTERN}\z'

# Spark never splits a file that is smaller than both of these settings.
_SPLIT_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for this CSV dialect that preserves leading and trailing whitespace."""
    return df.write.format("csv").options(
        **_CSV_OPTIONS,
        header=True,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    )


def write_csv(df: DataFrame, path: str, compact: bool = False) -> int:
    """Write ``df``, overwriting any previous export, and return its row count. ``compact`` writes ``.csv.gz`` files."""
    require_replaceable(df.sparkSession, path)
    observed_df, observation = observe_metrics(df)
    csv_writer(observed_df).options(**(_GZIP_OPTIONS if compact else {})).mode(
        "overwrite"
    ).save(path)
    return observation.get["rows"]


def read_csv(
    spark: SparkSession, path: str, table_schema: StructType, keep_markers: bool = False
) -> DataFrame:
    """Read CSV files whose headers match ``table_schema`` exactly; a mismatched header is an error.

    With ``keep_markers``, null markers such as 'N/A' are preserved, which suits data that is already clean.
    """
    df = nullify_non_finite(
        _CsvFileSet(spark, path)
        .records(table_schema, check_headers=True)
        .drop(*_SPLIT_COLUMNS)
    )
    return df if keep_markers else nullify_missing_markers(df)


def read_csv_inferring_types(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files and infer the schema. A column is numeric if all its values are, ignoring null markers.

    Spark's schema inference supports only one null marker, so a single 'N/A' would make a price column a string.
    """
    files = _CsvFileSet(spark, path)
    raw_df = files.records(
        files.reader().csv(path, header=True, multiLine=True).schema, check_headers=True
    ).drop(*_SPLIT_COLUMNS)
    string_df = nullify_missing_markers(
        raw_df.toDF(*(f"_{index}" for index in range(len(raw_df.columns))))
    )

    def infer_type(column: Column) -> Column:
        is_numeric = column.rlike(f"{DECIMAL_PATTERN}|{_INFINITY_PATTERN}")
        type_rank = F.max(
            F.when(column.rlike(_INTEGER_PATTERN), 0)
            .when(is_numeric, 1)
            .when(column.isNotNull(), 2)
        )
        return (
            F.when(type_rank == 0, "bigint")
            .when(type_rank == 2, "string")
            .otherwise("double")
        )

    dtypes = string_df.agg(
        *(infer_type(F.col(name)) for name in string_df.columns)
    ).first()
    typed_df = string_df.select(
        *(
            F.col(name).cast(dtype)
            for name, dtype in zip(string_df.columns, dtypes, strict=True)
        )
    )
    return nullify_non_finite(typed_df).toDF(*raw_df.columns)


def read_csv_by_position(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    number_as: str | None = None,
) -> DataFrame:
    """Read CSV files, skipping each header and mapping columns to ``table_schema`` by position.

    ``number_as`` adds a 1-based row number column with that name, ordering the files by path.
    """
    df = _CsvFileSet(spark, path).records(table_schema, check_headers=False)
    if number_as:
        df = _add_row_numbers(df, [_decode_file_path()], number_as)
    return nullify_missing_markers(df.drop(*_SPLIT_COLUMNS))


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    required_column: str,
    file_pattern: str = "*",
    number_as: str | None = None,
    by_name: bool = False,
) -> DataFrame:
    """Read ``columns`` as strings from CSV files with differing headers, along with each row's ``source_file``.

    Columns missing from a file are null, but a ``ValueError`` is raised if none of the files has ``required_column``.
    Spark applies one file's header to all files by default, so each header is read first and files with the
    same layout are scanned together. ``number_as`` adds a 1-based row number column, ordering the files by path.
    With ``by_name`` they are ordered by file name first, so one file can arrive in parts in numbered directories.
    """
    files = _CsvFileSet(spark, path, file_pattern)
    layouts = files.layouts()
    if layouts and not any(required_column in header for header, _ in layouts):
        raise ValueError(f"no file in {path} has a column {required_column!r}")

    def scan_layout(
        header: Sequence[str], multi_line: bool, paths: Sequence[str]
    ) -> DataFrame:
        # Declare an extra field so the parser pads short records instead of raising and catching an error for each.
        read_schema = schema(**{f"_{index}": TEXT for index in range(len(header) + 1)})
        select_exprs = (
            f"_{header.index(name)}" if name in header else "string(NULL)"
            for name in columns
        )
        layout_df = files.scan(
            read_schema, multi_line, lambda file_path: file_path.isin(paths)
        )
        return layout_df.selectExpr(*select_exprs, *_SPLIT_COLUMNS).toDF(
            *columns, *_SPLIT_COLUMNS
        )

    df = union_all(
        [scan_layout(*layout, paths) for layout, paths in layouts.items()]
        or [scan_layout((), True, [])]
    )
    file_name = F.substring_index(_decode_file_path(), "/", -1)
    if number_as:
        df = _add_row_numbers(
            df,
            [file_name, _decode_file_path()] if by_name else [_decode_file_path()],
            number_as,
        )
    return nullify_missing_markers(df).select(
        *filter(None, [number_as]), file_name.alias(SOURCE_FILE), *columns
    )


class _CsvFileSet(NamedTuple):
    """The CSV files at or under a path whose names match a glob pattern."""

    spark: SparkSession
    path: str
    pattern: str = "*"

    def reader(self) -> DataFrameReader:
        return self.spark.read.options(
            **_CSV_OPTIONS, recursiveFileLookup=True, pathGlobFilter=self.pattern
        )

    def scan(
        self,
        table_schema: StructType,
        multi_line: bool,
        path_filter: Callable[[Column], Column],
        check_headers: bool = False,
    ) -> DataFrame:
        """Read the files that match ``path_filter``, adding each record's file path and split offset."""
        options = {
            "header": True,
            "multiLine": multi_line,
            "enforceSchema": not check_headers,
        }
        df = (
            self.reader()
            .schema(table_schema)
            .csv(self.path, **options)
            .filter(path_filter(F.col(_FILE_PATH)))
        )
        return df.selectExpr(
            "*", f"{_FILE_PATH} AS _file", "_metadata.file_block_start AS _split"
        )

    def records(self, table_schema: StructType, check_headers: bool) -> DataFrame:
        """Read all files with a single schema, splitting large files that have no multiline values."""
        line_flags_df = (
            self.reader()
            .text(self.path)
            .filter(self._is_large())
            .select(_FILE_PATH, _has_unclosed_quote())
        )
        file_flags_df = line_flags_df.groupBy("file_path").agg(
            F.max("opens").alias("opens")
        )
        splittable_paths = [
            row.file_path for row in file_flags_df.filter("NOT opens").collect()
        ]
        multi_line_df = self.scan(
            table_schema,
            True,
            lambda file_path: ~file_path.isin(splittable_paths),
            check_headers,
        )
        return (
            multi_line_df.union(
                self.scan(
                    table_schema,
                    False,
                    lambda file_path: file_path.isin(splittable_paths),
                    check_headers,
                )
            )
            if splittable_paths
            else multi_line_df
        )

    def layouts(self) -> dict[tuple[tuple[str, ...], bool], list[str]]:
        """Group file paths by header and by whether the file is read in multiline mode."""
        line_position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id()
        ).alias("place")
        use_multi_line = (~self._is_large() | _has_unclosed_quote()).alias("whole")
        lines_df = (
            self.reader()
            .text(self.path)
            .filter("trim(value) != ''")
            .select(_FILE_PATH, "value", line_position, use_multi_line)
        )
        # collect_set makes Spark use hash aggregation, where it would otherwise sort all lines.
        headers_df = lines_df.groupBy("file_path").agg(
            F.min_by("value", "place"), F.array_max(F.collect_set("whole"))
        )
        paths_by_layout = defaultdict(list)
        for path, first_line, multi_line in sorted(headers_df.collect()):
            header = next(
                csv.reader([first_line.removeprefix(_BYTE_ORDER_MARK) + "\n"]), []
            )
            if header and header[-1].endswith("\n"):
                raise ValueError(f"the header of {path} does not end on its first line")
            paths_by_layout[tuple(header), multi_line].append(path)
        return paths_by_layout

    def _is_large(self) -> Column:
        parse_byte_size = getattr(
            self.spark._jvm, "org.apache.spark.network.util.JavaUtils"
        ).byteStringAsBytes
        return F.col("_metadata.file_size") > min(
            parse_byte_size(self.spark.conf.get(name)) for name in _SPLIT_SIZE_SETTINGS
        )


def _has_unclosed_quote() -> Column:
    return (
        F.col("value").contains('"') & F.col("value").rlike(_UNCLOSED_QUOTE_PATTERN)
    ).alias("opens")


def _decode_file_path() -> Column:
    return F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))


def _add_row_numbers(
    df: DataFrame, file_order: Sequence[Column], output_column: str
) -> DataFrame:
    """Add 1-based row numbers, ordered by file and then by position within the file.

    The generated IDs depend on how Spark packs splits into partitions, so they are materialized before use.
    """
    materialized_df = materialize(
        df.withColumn("_sequence", F.monotonically_increasing_id()), compact=True
    )
    splits_df = materialized_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.min("_sequence").alias("_first"), F.count("*").alias("_records")
    )
    offsets_df = pin(
        running_total(splits_df, [*file_order, "_split"], F.col("_records"), "_before")
    )
    row_number = F.expr("_before + _sequence - _first + 1").alias(output_column)
    return lookup_join(materialized_df, offsets_df, _SPLIT_COLUMNS).select(
        row_number, *df.columns
    )
