"""Cleaning stage: deduplicate, impute, validate, label and pseudonymise staged listings.

Each step is a DataFrame transformation. :func:`run_cleaning` chains them with a single shuffle of the
potential duplicates, and collects audit counts as observed metrics on the two writes it already performs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.audit.log import AuditLog, Phase
from rooftally.domain import (
    ALLOWED_SOURCES,
    FEEDS,
    LUXURY_QUANTILE,
    NOT_AVAILABLE,
    TYPICAL_SIZES,
)
from rooftally.etl.validate import is_in_range
from rooftally.functions.listings import pseudonym
from rooftally.functions.text import strip, title_case
from rooftally.operators.dedup import keep_first, split_by_key_uniqueness
from rooftally.operators.missing import fill_with_medians, nullify_non_finite
from rooftally.operators.outliers import OUTER_QUARTILES, flags_from_quartiles
from rooftally.operators.segments import label_luxury, thresholds_and_quantiles
from rooftally.plans.staging import (
    has_small_input,
    materialize,
    observe_metrics,
    repartition_if_underutilized,
    temporary_stages,
)
from rooftally.plans.workspace import Workspace
from rooftally.schemas import (
    CATEGORY_COLUMNS,
    CLEAN_LISTINGS,
    LISTING_KEY,
    LISTINGS,
    SKEWED_MEASURES,
    NUMERIC_COLUMNS,
    PRICE_INDEX,
    ROW_NO,
    TEXT_COLUMNS,
)

_COMMON_SPELLINGS = {
    "source": [feed.source for feed in FEEDS],
    "country": [feed.country for feed in FEEDS],
    "property_type": list(TYPICAL_SIZES),
}


@dataclass(frozen=True)
class CleaningRules:
    """Configuration for a cleaning run."""

    allowed_sources: Sequence[str] = ALLOWED_SOURCES
    luxury_quantile: float = LUXURY_QUANTILE
    pseudonym_secret: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        if not self.allowed_sources:
            raise ValueError(
                "without an allowed source, cleaning would drop every listing"
            )


DEFAULT_RULES = CleaningRules()


def strip_text(listings: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim the columns and convert empty strings to null, counting the conversions per row in ``blanks_fixed``."""
    stripped_df = listings.withColumns({name: strip(F.col(name)) for name in columns})
    blank_count_sql = " + ".join(f"CAST({name} <=> '' AS INT)" for name in columns)
    return stripped_df.withColumns(
        {
            "blanks_fixed": F.expr(blank_count_sql),
            **{name: F.expr(f"nullif({name}, '')") for name in columns},
        }
    )


def deduplicate_listings(listings: DataFrame, **aggregations: Column) -> DataFrame:
    """Keep the first row, in input order, per source and property id. This also removes exact duplicates."""
    return keep_first(listings, LISTING_KEY, ROW_NO, **aggregations)


def fill_missing_text(listings: DataFrame) -> DataFrame:
    """Fill missing text, except the id, with 'Not available'."""
    return listings.fillna(NOT_AVAILABLE, [*CATEGORY_COLUMNS, "listing_url"])


def fill_missing_dates(listings: DataFrame, run_date: date) -> DataFrame:
    """Fill null ``scraping_date`` values with the run date."""
    return listings.withColumn(
        "scraping_date", F.coalesce("scraping_date", F.lit(run_date))
    )


def title_case_categories(listings: DataFrame) -> DataFrame:
    """Title-case the categorical columns so that case variants of a value match."""
    return listings.withColumns(
        {
            name: title_case(F.col(name), _COMMON_SPELLINGS.get(name, ()))
            for name in CATEGORY_COLUMNS
        }
    )


def tidy_text(listings: DataFrame) -> DataFrame:
    """Trim the text columns, fill missing text and title-case the categorical columns."""
    return title_case_categories(fill_missing_text(strip_text(listings)))


def pseudonymize(listings: DataFrame, secret: str = "") -> DataFrame:
    """Replace each property id with a pseudonym derived from the source and the id."""
    return listings.withColumn(
        "property_id", pseudonym(F.col("source"), F.col("property_id"), secret)
    )


@temporary_stages()
def run_cleaning(
    listings: DataFrame, workspace: Workspace, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean the listings, write them to ``processed/listings``, log every step and return the stored table.

    Step order matters in three places. Medians are computed after deduplication but before the range check.
    Luxury thresholds are computed before unknown sources are dropped. Sources are checked against the
    allowlist last, after title-casing.
    """
    deduplicated_df, input_metrics = _deduplicate_and_stage(
        listings, workspace.run_date
    )
    in_range_df = fill_with_medians(deduplicated_df, NUMERIC_COLUMNS).filter(
        is_in_range()
    )
    thresholds, quartiles = thresholds_and_quantiles(
        in_range_df, SKEWED_MEASURES, OUTER_QUARTILES, rules.luxury_quantile
    )

    is_allowed_source = F.col("source").isin(list(rules.allowed_sources))
    labelled_df, output_observation = observe_metrics(
        label_luxury(in_range_df, thresholds),
        allowed=F.count_if(is_allowed_source),
        **{
            name: F.count_if(is_outlier)
            for name, is_outlier in flags_from_quartiles(quartiles).items()
        },
    )
    clean_df = workspace.store(
        pseudonymize(labelled_df.filter(is_allowed_source), rules.pseudonym_secret),
        "processed",
        "listings",
    )
    _record_steps(workspace.audit, input_metrics, output_observation.get)
    return clean_df


def read_clean_listings(workspace: Workspace) -> DataFrame:
    """Read the clean listings written by :func:`run_cleaning`."""
    return workspace.spark.read.schema(CLEAN_LISTINGS).parquet(
        workspace.path("processed", "listings")
    )


def write_price_index(index: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the house price index unchanged to ``processed/price_index`` and return the stored table."""
    return workspace.store(index, "processed", "price_index")


def log_price_index(workspace: Workspace) -> None:
    """Record the audit entry for :func:`write_price_index`. It follows the listings entries in a run's log."""
    row_count = workspace.rows_written["processed", "price_index"]
    workspace.audit.record(
        Phase.SAVE, "price_index", row_count, row_count, "Stored the index unchanged"
    )


def read_processed_price_index(workspace: Workspace) -> DataFrame:
    """Read the price index written by :func:`write_price_index`."""
    return workspace.spark.read.schema(PRICE_INDEX).parquet(
        workspace.path("processed", "price_index")
    )


def _deduplicate_and_stage(
    listings: DataFrame, run_date: date
) -> tuple[DataFrame, Mapping[str, int]]:
    """Deduplicate, normalise text and materialise the result, since computing statistics scans it several times."""
    deduplicated_df = _strip_and_deduplicate(listings.select(*LISTINGS.names))
    observed_df, observation = observe_metrics(
        deduplicated_df,
        staged=F.zeroifnull(F.sum("_copies")),
        blanks=F.zeroifnull(F.sum("_blanks")),
    )
    normalized_df = title_case_categories(
        fill_missing_dates(fill_missing_text(observed_df), run_date)
    )
    materialized_df = materialize(normalized_df.select(*LISTINGS.names), compact=True)
    return materialized_df, observation.get


def _strip_and_deduplicate(listings: DataFrame) -> DataFrame:
    """Return the first row per listing key, with the key's row count (``_copies``) and blank count (``_blanks``).

    Most keys are unique. For large inputs it is cheaper to split those rows off first so they skip the shuffle.
    """

    def clean_values(df: DataFrame) -> DataFrame:
        return strip_text(nullify_non_finite(repartition_if_underutilized(df, ROW_NO)))

    def clean_and_deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate_listings(
            clean_values(df), _copies=F.count("*"), _blanks=F.sum("blanks_fixed")
        )

    if has_small_input(listings):
        return clean_and_deduplicate(listings)
    unique_df, duplicate_candidates_df = split_by_key_uniqueness(
        listings, [F.coalesce(strip(F.col(name)), F.lit("")) for name in LISTING_KEY]
    )
    single_row_counts = {"_copies": F.lit(1), "_blanks": F.col("blanks_fixed")}
    return (
        clean_values(unique_df)
        .withColumns(single_row_counts)
        .unionByName(clean_and_deduplicate(duplicate_candidates_df))
    )


def _record_steps(
    audit: AuditLog, input_metrics: Mapping[str, int], output_metrics: Mapping[str, int]
) -> None:
    staged_count = input_metrics["staged"]
    unique_count = input_metrics["rows"]
    in_range_count = output_metrics["rows"]
    allowed_count = output_metrics["allowed"]
    outlier_counts = {name: output_metrics[name] for name in SKEWED_MEASURES}
    flagged_counts = {
        Phase.BLANKS: input_metrics["blanks"],
        Phase.OUTLIERS: sum(outlier_counts.values()),
    }
    steps = (
        (Phase.MERGE, staged_count, "Took in the listings of all feeds"),
        (Phase.BLANKS, staged_count, "Stripped text and turned blanks into nulls"),
        (
            Phase.DUPLICATES,
            unique_count,
            "Kept the first row of each source and property id",
        ),
        (
            Phase.NULLS,
            unique_count,
            "Filled numbers with medians and text with a placeholder",
        ),
        (
            Phase.TYPES,
            unique_count,
            "Held measures to finite numbers and dates to calendar days",
        ),
        (Phase.DATES, unique_count, "Dated undated listings to the run"),
        (Phase.TEXT, unique_count, "Title-cased names"),
        (Phase.RANGES, in_range_count, "Dropped listings with impossible measures"),
        (
            Phase.OUTLIERS,
            in_range_count,
            "Counted outliers: "
            + ", ".join(f"{name} {n}" for name, n in outlier_counts.items()),
        ),
        (
            Phase.LUXURY,
            in_range_count,
            "Labelled listings against their country's luxury threshold",
        ),
        (Phase.PSEUDONYMS, in_range_count, "Replaced property ids by pseudonyms"),
        (Phase.SOURCES, allowed_count, "Dropped listings from unknown sources"),
        (Phase.SAVE, allowed_count, "Stored the clean listings"),
    )
    input_rows = staged_count
    for phase, output_rows, reason in steps:
        audit.record(
            phase,
            "listings",
            input_rows,
            output_rows,
            reason,
            input_rows - output_rows,
            flagged_counts.get(phase),
        )
        input_rows = output_rows
