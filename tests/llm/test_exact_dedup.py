from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from rooftally.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    make_invalid_id_rows,
)

ROWS = [
    *make_edge_case_rows(),
    *make_invalid_id_rows(),
    *((2000 - n, "hot" + " " * (1 + n % 3) + "text") for n in range(40)),
]


def group_by_digest(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[
            hashlib.sha256(
                re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
            ).hexdigest()
        ].append((doc_id, text))
    return {
        digest: sorted(group, key=lambda row: (row[0] is None, row[0] or 0))
        for digest, group in groups.items()
    }


@pytest.mark.parametrize("support", [1e-4, 0.2, 1.0])
def test_deduplication_is_independent_of_heavy_hitter_threshold(spark, support):
    docs_df = make_documents_df(spark, ROWS)
    groups = group_by_digest(ROWS)
    expected = [
        (doc_id, group[0][0], len(group), doc_id == group[0][0], digest)
        for digest, group in groups.items()
        for doc_id, _ in group
    ]

    deduped_df = drop_exact_duplicates(docs_df, support)

    assert sort_rows(mark_exact_duplicates(docs_df, support).collect()) == sort_rows(
        expected
    )
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        group[0] for group in groups.values()
    )
    assert deduped_df.columns == docs_df.columns
    assert_extra_columns_preserved(deduped_df)


def test_only_verified_heavy_hitters_are_broadcast(frame):
    digests_df = frame(
        enumerate(["a"] * 30 + ["b"] * 9 + [str(n) for n in range(61)]),
        "doc_id long, text_sha256 string",
    )

    assert find_heavy_hitters(digests_df, support=0.1).collect() == [("a", 0, 30)]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    for operator in (mark_exact_duplicates, drop_exact_duplicates):
        result_df = operator(make_documents_df(spark, []))

        assert result_df.isEmpty()
        assert not re.search(
            "Python|Arrow|Pandas", result_df._jdf.queryExecution().analyzed().toString()
        )
