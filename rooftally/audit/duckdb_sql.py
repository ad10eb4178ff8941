"""DuckDB reference SQL for the audit queries, used by the tests to compute expected results."""

from __future__ import annotations

_COUNTS = ", ".join(
    f"if(json_type(step, '{name}') IN ('BIGINT', 'UBIGINT'), TRY_CAST(step ->> '{name}' AS BIGINT), NULL) AS {name}"
    for name in ("input_rows", "output_rows", "discarded_rows")
)

AUDIT_STEPS = f"""
    SELECT log_id, step_no::INT AS step_no, TRY_CAST(step ->> 'timestamp' AS TIMESTAMP) AS logged_at,
           step ->> 'phase' AS phase, step ->> 'source' AS source, {_COUNTS}, step ->> 'reason' AS reason
    FROM (
        SELECT log_id, unnest(steps) AS step, generate_subscripts(steps, 1) AS step_no
        FROM (
            SELECT log_id, json_extract(if(json_valid(body), body, NULL), '$.pipeline_runs[*]') AS steps
            FROM (SELECT DISTINCT * FROM audit_logs)
        )
    )
"""

PHASE_FUNNEL = f"""
    SELECT phase, sum(output_rows)::BIGINT AS output_rows,
           (row_number() OVER (ORDER BY sum(output_rows), phase))::INT AS position
    FROM ({AUDIT_STEPS}) WHERE phase IS NOT NULL AND output_rows IS NOT NULL GROUP BY phase
"""

RUN_SUMMARIES = f"""
    WITH steps AS (
        SELECT *, lag(phase) OVER (PARTITION BY log_id ORDER BY step_no) AS before
        FROM ({AUDIT_STEPS}) WHERE phase IS NOT NULL
    )
    SELECT log_id, run_no::INT AS run_no, count(*) AS n_steps, min(logged_at) AS started_at,
           max(logged_at) AS ended_at, coalesce(sum(discarded_rows), 0)::BIGINT AS discarded_rows,
           count(*) FILTER (phase = 'LOAD_SQL' AND source = 'fact_properties') > 0 AS completed,
           count(*) FILTER (phase <> 'DIMENSION' AND input_rows - discarded_rows <> output_rows) AS unbalanced_steps
    FROM (
        SELECT *, count_if(before IS NULL OR (phase = 'EXTRACT' AND before <> 'EXTRACT'))
                  OVER (PARTITION BY log_id ORDER BY step_no) AS run_no
        FROM steps
    )
    GROUP BY log_id, run_no
"""
