"""Tests for cross-site boilerplate line removal, checked against exact distinct-site counts."""

from __future__ import annotations

from collections import defaultdict

import pytest

from logloom.llm.line_dedup import remove_boilerplate
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, host string, text string"


def expected_cleaned_docs(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, site, text in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip("\t\v\f\r ")].add(site)
    sites_by_line[""].clear()
    for doc_id, _, text in rows:
        lines = [] if text is None else text.split("\n")
        kept_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip("\t\v\f\r ")]) < min_sites
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def test_counts_distinct_sites_not_occurrences(spark):
    pages = [
        ("busy", f"own footer\nshared\n\nbody {n}\nshared\ntwo sites")
        for n in range(100)
    ]
    pages += [(None, " shared\r\ntwo sites\n\n"), ("", "shared"), ("", "Shared\n")]
    pages += [("odd", text) for text in EDGE_CASE_TEXTS]
    pages += [("long", "\n".join(f"line {n}\nshared" for n in range(50_000)))]
    rows = [(n, *page) for n, page in enumerate(pages)]
    input_df = with_conflicting_columns(
        with_duplicate_and_null_ids(make_df(spark, SCHEMA, rows)),
        "site",
        "lines",
        "removed",
    )
    assert_same_rows(
        remove_boilerplate(input_df, 3, "host"), expected_cleaned_docs(rows, 3)
    )


@pytest.mark.parametrize("sketch_bits", [7, 10])
def test_threshold_is_exact_despite_sketch_error(spark, sketch_bits):
    site_counts = [5, 100, *range(290, 311), 600]
    texts = (
        "\n".join(f"on {k} sites" for k in site_counts if n < k) for n in range(600)
    )
    rows = [(n, f"site{n}", text) for n, text in enumerate(texts)]
    result_df = remove_boilerplate(
        make_df(spark, SCHEMA, rows), 300, "host", sketch_bits
    )
    assert_same_rows(result_df, expected_cleaned_docs(rows, 300))


def test_empty_input_returns_empty_output(spark):
    assert remove_boilerplate(make_df(spark, SCHEMA, []), site="host").isEmpty()
