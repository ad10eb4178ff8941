from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest

from rooftally.audit import reports
from rooftally.audit.log import Phase
from rooftally.plans.workspace import Workspace
from rooftally.quality.summary import TOTAL_ROW_LABEL, write_quality_report
from tests.builders import rows_of


def test_audit_log_persists_successful_and_failed_runs(spark, workspace):
    assert workspace.audit.read().isEmpty()
    with workspace:
        workspace.audit.record(Phase.EXTRACT, "first", 3, 3, "ok")
    with pytest.raises(ZeroDivisionError), Workspace(
        spark, workspace.root
    ) as failed_workspace:
        failed_workspace.audit.record(
            Phase.RANGES, "second", 3, 1, "ok", discarded_rows=2
        )
        raise ZeroDivisionError

    assert rows_of(workspace.audit.read(), "source", "discarded_rows") == [
        ("first", 0),
        ("second", 2),
    ]
    assert rows_of(failed_workspace.audit.read_this_run(), "source") == [("second",)]
    assert rows_of(reports.compute_phase_funnel(failed_workspace.audit.read())) == [
        ("EXTRACT", 3, 2),
        ("T07_RANGOS", 1, 1),
    ]


def test_flatten_logs_flattens_valid_files_and_skips_malformed_files(spark, tmp_path):
    # A synthetic log, written once intact and three times as malformed JSON.
    steps = [
        {
            "timestamp": "2024-05-01T10:00:00",
            "phase": "FACT",
            "input_rows": "9",
            "output_rows": 9,
            "reason": "é\n",
        },
        {},
    ]
    log = json.dumps({"pipeline_runs": steps}, indent=4)
    for name, body in {
        "whole": log,
        "cut": log[:-1],
        "doubled": log + log,
        "lax": log.replace('"', "'"),
    }.items():
        (tmp_path / f"{name}.json").write_text(body)

    assert rows_of(
        reports.flatten_logs(reports.read_json_logs(spark, str(tmp_path))).drop(
            "log_id"
        )
    ) == [
        (1, datetime(2024, 5, 1, 10), "FACT", None, None, 9, None, "é\n"),
        (2, None, None, None, None, None, None, None),
    ]


def test_quality_report_total_row_weights_datasets_equally(frame, workspace):
    datasets = {
        "small": frame([(None, " ")] * 10, "`size (m.2)` double, text string"),
        "large": frame([(n,) for n in [*range(999), 10**6]], "n int"),
    }

    assert rows_of(write_quality_report(datasets, workspace)) == [
        (TOTAL_ROW_LABEL, 1_010, 1.5, 25.0, 25.0, 9, 1),
        ("large", 1_000, 1.0, 0.0, 0.0, 0, 1),
        ("small", 10, 2.0, 50.0, 50.0, 9, 0),
    ]
    (report_path,) = Path(workspace.path("reports", "quality")).glob("*.csv")
    assert report_path.read_text().splitlines()[-1].startswith(TOTAL_ROW_LABEL)


def test_flatten_logs_requires_body_to_be_single_json_object(frame):
    # Synthetic logs; each suffix deliberately makes the JSON invalid.
    log = json.dumps({"pipeline_runs": [{"phase": "FACT"}]})
    invalid_suffixes = [
        ',"x":1',
        ',"closed":true} junk',
        ',{"seal":1}] junk',
        f",{log}",
        "]",
        "}",
    ]
    elements = [
        json.dumps({"phase": "FACT"}, indent=1),
        {"phase": '{"a"}'},
        [{"phase": "x"}],
    ]
    bodies = [
        f" {log}\n",
        json.dumps({"pipeline_runs": elements}),
        *(log + suffix for suffix in invalid_suffixes),
    ]

    steps_df = reports.flatten_logs(
        frame(enumerate(bodies), "log_id long, body string")
    )

    assert rows_of(steps_df, "log_id", "step_no", "phase") == [
        (0, 1, "FACT"),
        (1, 1, None),
        (1, 2, '{"a"}'),
        (1, 3, None),
    ]
