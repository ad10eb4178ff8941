"""Reports on audit steps from either this library's audit log table or collected JSON logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rooftally.audit.log import Phase
from rooftally.functions.dates import parse_timestamp
from rooftally.operators.numbering import add_row_numbers
from rooftally.warehouse.layout import FACT_TABLE

_ENVELOPE_SCHEMA = "ARRAY<STRUCT<pipeline_runs: ARRAY<STRING>, seal: BIGINT>>"
_STEP_SCHEMA = (
    "timestamp STRING, phase STRING, source STRING, "
    "input_rows BIGINT, output_rows BIGINT, discarded_rows BIGINT, reason STRING"
)
_QUOTED_OBJECT_PATTERN = r"\{ *\\|\\u007[bB]"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON log files into one row per file, with ``log_id`` (a hash of the file path) and ``body``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.xxhash64("_metadata.file_path").alias("log_id"), F.col("value").alias("body")
    )


def flatten_logs(logs: DataFrame) -> DataFrame:
    """Deduplicate the JSON logs, drop malformed ones and explode the rest into one row per step.

    Spark's JSON parser accepts truncated documents and trailing text. To reject them, each body is parsed
    as the first element of an array that must have exactly two. The second holds a checksum of the body,
    which the body cannot spoof. Steps are then parsed individually, so an invalid field nulls only that field.
    """
    checksum = F.xxhash64("body")
    envelope = F.concat(
        F.lit("["), "body", F.lit(',{"seal":'), checksum.cast("string"), F.lit("}]")
    )
    # Parsed as STRING, a string-encoded object looks like a real one. Detect it by the escape in or after its brace.
    variant_steps = F.from_json("body", "pipeline_runs ARRAY<VARIANT>")["pipeline_runs"]
    is_string_flags = F.transform(
        variant_steps, lambda element: F.to_json(element).startswith('"')
    )
    parsed_logs = logs.dropDuplicates(["log_id"]).select(
        "log_id",
        checksum.alias("seal"),
        F.when(
            F.col("body").contains("\\") & F.col("body").rlike(_QUOTED_OBJECT_PATTERN),
            is_string_flags,
        ).alias("quoted"),
        F.explode(
            F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
        ).alias("parts"),
    )
    raw_steps = parsed_logs.filter(
        "size(parts) = 2 AND get(parts, 1).seal = seal"
    ).selectExpr(
        "log_id",
        "quoted",
        "posexplode(get(parts, 0).pipeline_runs) AS (index, element)",
    )
    return raw_steps.withColumn(
        "step",
        F.from_json(F.expr("if(get(quoted, index), NULL, element)"), _STEP_SCHEMA),
    ).select(
        "log_id",
        (F.col("index") + 1).alias("step_no"),
        parse_timestamp(F.col("step.timestamp")).alias("logged_at"),
        *(
            f"step.{name}"
            for name in (
                "phase",
                "source",
                "input_rows",
                "output_rows",
                "discarded_rows",
                "reason",
            )
        ),
    )


def compute_phase_funnel(steps: DataFrame) -> DataFrame:
    """Sum the output row counts per phase and rank the phases, with ``position`` 1 for the smallest total."""
    totals = (
        steps.dropna(subset=["phase", "output_rows"])
        .groupBy("phase")
        .agg(F.sum("output_rows").alias("output_rows"))
    )
    ranked = add_row_numbers(totals, ["output_rows", "phase"], "position")
    return ranked.withColumn("position", F.col("position").cast("int"))


def summarize_runs(steps: DataFrame) -> DataFrame:
    """Split each log into runs and report completion status, discarded rows and row count mismatches.

    A new run starts wherever an extract step follows a different phase. Each window partition is one log,
    which is a single JSON value or a single run and therefore fits in one task.
    """
    log_window = Window.partitionBy("log_id").orderBy("step_no")
    phase = F.col("phase")
    prev_phase = F.lag(phase).over(log_window)
    is_run_start = prev_phase.isNull() | (
        (phase == Phase.EXTRACT.value) & (prev_phase != phase)
    )
    is_fact_load = (phase == Phase.LOAD.value) & F.col("source").eqNullSafe(FACT_TABLE)
    has_count_mismatch = F.col("input_rows").cast("decimal(20,0)") - F.col(
        "discarded_rows"
    ) != F.col("output_rows")
    return (
        steps.filter(phase.isNotNull())
        .withColumn("starts_run", is_run_start)
        .withColumn("run_no", F.count_if("starts_run").over(log_window).cast("int"))
        .groupBy("log_id", "run_no")
        .agg(
            F.count("*").alias("n_steps"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            F.coalesce(F.sum("discarded_rows"), F.lit(0)).alias("discarded_rows"),
            F.bool_or(is_fact_load).alias("completed"),
            F.count_if(has_count_mismatch & (phase != Phase.DIMENSION.value)).alias(
                "unbalanced_steps"
            ),
        )
    )
