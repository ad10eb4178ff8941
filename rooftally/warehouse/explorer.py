"""Run read-only ad hoc SQL queries against the star schema."""

from __future__ import annotations

import re
from contextlib import suppress
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rooftally.domain import LUXURY, STANDARD
from rooftally.operators.segments import THRESHOLD_COLUMN
from rooftally.plans.staging import create_local_df, materialize, release_stages
from rooftally.warehouse.layout import FACT_TABLE, SEGMENT, SEGMENTED_LAYOUT
from rooftally.warehouse.star import Star

WIDE_VIEW = "real_estate"

_SEGMENT_KEYS = {STANDARD: 1, LUXURY: 2}

_TERMINATOR_PATTERN = re.compile(r";(?:[\s;]|--[^\n]*+)*+\Z")
# Matches a segment column name or a select-all: a wildcard other than count(*), TABLE or a leading FROM.
_SEGMENT_REFERENCE_PATTERN = re.compile(
    r"luxury_|\*(?!\s*\))|\btable\b|\A\s*from\b", re.IGNORECASE
)
# These match a script transform or JVM reflection call in a parsed plan, and a global sort in an optimized plan.
_CODE_EXECUTION_PATTERN = re.compile(
    r"ScriptTransformation|'(?:try_)?(?:reflect|java_method)\(", re.IGNORECASE
)
_GLOBAL_SORT_PATTERN = re.compile(r"\bSort \[.*\], true")


class ReadOnlyViolationError(ValueError):
    """Raised when a statement is not a read-only query."""


@dataclass(frozen=True)
class QueryResult:
    """The result rows of a query, or its error message if it failed."""

    rows: DataFrame | None = None
    error: str | None = None
    stage: DataFrame | None = None

    def close(self) -> None:
        """Release the scratch storage backing the result. The rows cannot be read afterwards."""
        if self.stage:
            release_stages(self.stage)


class SqlExplorer:
    """Exposes the star schema tables, ``dim_luxury_segment`` and the wide view ``real_estate`` to Spark SQL."""

    def __init__(self, spark: SparkSession, star: Star) -> None:
        self.spark = spark
        self.star = star

    def offer(self, *names: str) -> SqlExplorer:
        """Register the named temporary views, or all views if no names are given.

        The fact view includes the segment key and threshold whenever the segment dimension is registered with it.
        """
        names = names or tuple({*self.star.layout, SEGMENT.table, WIDE_VIEW})
        for name in names:
            self._view(name, segmented=SEGMENT.table in names).createOrReplaceTempView(
                name
            )
        return self

    def query(self, statement: str) -> DataFrame:
        """Register the views the statement references and return it as a lazy DataFrame. Errors propagate.

        Non-query statements such as ``INSERT``, ``DROP`` or ``SET`` raise :class:`ReadOnlyViolationError`
        before execution.
        """
        self._require_query(statement)
        tokens = set(re.findall(r"\w+", statement.lower()))
        if FACT_TABLE in tokens and _SEGMENT_REFERENCE_PATTERN.search(statement):
            tokens.add(SEGMENT.table)
        if referenced_views := tokens & {*self.star.layout, SEGMENT.table, WIDE_VIEW}:
            self.offer(*referenced_views)
        return self.spark.sql(statement)

    def ask(self, statement: str) -> QueryResult:
        """Execute a query eagerly, returning any parse, analysis or runtime error instead of raising it.

        The full result is materialized in scratch storage until it is closed, so reading it cannot trigger
        a deferred query error. Row order is preserved only if the query has a global sort.
        """
        try:
            result = self.query(statement)
            is_sorted = _GLOBAL_SORT_PATTERN.search(
                result._jdf.queryExecution().optimizedPlan().toString()
            )
            # Use positional column names: a query result can have duplicate names, but a stored table cannot.
            renamed = result.toDF(
                *(f"_{index}" for index in range(len(result.columns)))
            )
            materialized = materialize(
                renamed.withColumn("_order", F.monotonically_increasing_id())
                if is_sorted
                else renamed
            )
        except (PySparkException, ReadOnlyViolationError) as error:
            return QueryResult(error=str(error).strip())
        except Py4JJavaError as error:
            return QueryResult(error=error.java_exception.toString())
        rows = (
            materialized.orderBy("_order").drop("_order") if is_sorted else materialized
        )
        return QueryResult(rows.toDF(*result.columns), stage=materialized)

    def _require_query(self, statement: str) -> None:
        """Raise unless the statement is a read-only query. In Spark's grammar, only queries can be parenthesized."""
        parse_plan = self.spark._jsparkSession.sessionState().sqlParser().parsePlan
        if not _CODE_EXECUTION_PATTERN.search(parse_plan(statement).toString()):
            for sql in (statement, _TERMINATOR_PATTERN.sub("", statement)):
                with suppress(ParseException):
                    parse_plan(f"({sql}\n)")
                    return
        raise ReadOnlyViolationError(
            "only queries are answered; this statement could change data or settings"
        )

    def _view(self, name: str, segmented: bool) -> DataFrame:
        star = self.star
        if name == WIDE_VIEW:
            return star.wide_view(star.labelled())
        if segmented and SEGMENT not in star.dimensions:
            if name == SEGMENT.table:
                members = [(key, label) for label, key in _SEGMENT_KEYS.items()]
                return create_local_df(self.spark, members, SEGMENTED_LAYOUT[name])
            if name == FACT_TABLE:
                key = F.when(
                    F.col("luxury_label") == LUXURY, _SEGMENT_KEYS[LUXURY]
                ).otherwise(_SEGMENT_KEYS[STANDARD])
                return star.labelled().select(
                    *star.facts.columns,
                    key.cast("long").alias(SEGMENT.key),
                    THRESHOLD_COLUMN,
                )
        return star.table(name)
