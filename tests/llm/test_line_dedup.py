"""Check line deduplication against a pure-Python reference implementation."""

from collections import Counter, defaultdict

import pytest

from haulwatch.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    TEXT_SCHEMA,
    preserves_colliding_columns,
    with_colliding_columns,
)
from tests.support.tables import create_dataframe, collect_dicts

MANY_LINES = [f"line number {i}" for i in range(60_000)]
ROWS = [
    (
        5,
        "All rights reserved\nshort\nall rights reserved\nonly here, twice\nonly here, twice",
    ),
    (7, " \tALL RIGHTS RESERVED\r\nshort\n\nÉtude de cas\n𝄞𝄞𝄞𝄞𝄞𝄞𝄞𝄞𝄞\n"),
    (8, "étude de cas\nÉTUDE DE CAS\n𝄞𝄞𝄞𝄞𝄞𝄞𝄞𝄞𝄞\n\u00a0all rights reserved"),
    (9, "all rights reserved"),
    (10, None),
    (11, ""),
    (12, "a repeated row\nall rights reserved"),
    (12, "a repeated row\nall rights reserved"),
    (12, "all rights reserved\nanother text under the same id"),
    (None, "all rights reserved\nonly here, twice"),
    (13, "\n".join(MANY_LINES[::2])),
    (14, "\n".join(MANY_LINES)),
    *((doc_id, f"Home | About | Contact\nbody {doc_id}") for doc_id in range(100, 400)),
]


def expected_deduplicated_rows(rows, min_documents, keep_first):
    def normalise_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalise_line(line)) >= 10:
                doc_ids_by_line[normalise_line(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalise_line(line)]
        return (
            doc_id is None
            or len(doc_ids) < min_documents
            or (keep_first and doc_id == min(doc_ids))
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "min_documents, keep_first", [(2, True), (2, False), (5, True)]
)
def test_removes_repeated_lines_and_preserves_order(spark, min_documents, keep_first):
    documents = with_colliding_columns(
        create_dataframe(spark, TEXT_SCHEMA, ROWS), "n_lines", "dropped"
    )
    rows = collect_dicts(
        drop_repeated_lines(documents, min_documents, keep_first=keep_first)
    )
    actual = (
        (row["doc_id"], row["text"], row["n_lines"], row["n_dropped"]) for row in rows
    )
    assert Counter(actual) == Counter(
        expected_deduplicated_rows(ROWS, min_documents, keep_first)
    )
    assert preserves_colliding_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_dataframe(spark, TEXT_SCHEMA, [])).isEmpty()
