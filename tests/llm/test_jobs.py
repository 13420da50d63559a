"""Tests for the built-in jobs and the corpus pipeline on the sample tables."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

import corpus_pipeline
from logloom.llm import queries
from logloom.llm.token_shards import read_token_shards
from logloom.sources.scratch import materialize
from tests.helpers import assert_same_rows, make_df, connect_duckdb
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_duplicate_and_null_ids,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_pairs, shingle_sets
from tests.llm.test_quality import expected_base_statistics
from tests.llm.test_warc import expected_records

WITH_SQL = [
    "similar_documents",
    "contamination",
    "boilerplate_removal",
    "repeat_removal",
]


def expected_shards(rows, plain_ids):
    start = 0
    for doc_id, text in sorted(row[:2] for row in rows):
        ids = np.array([*plain_ids(text), 0], "<u4")
        yield doc_id, start, len(ids), zlib.crc32(ids)
        start += len(ids)


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, sample_dir, name):
    expected = connect_duckdb(sample_dir).execute(
        getattr(queries, f"{name.upper()}_SQL")
    )
    result_df = getattr(queries, name)(spark, sample_dir)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df, expected.fetchall())


def test_jobs_without_sql_match_python_reference(spark, sample_dir, plain_ids):
    texts = (
        connect_duckdb(sample_dir)
        .execute("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    assert_same_rows(
        queries.token_shards(spark, sample_dir), expected_shards(texts, plain_ids)
    )
    quality_df = queries.quality_verdicts(spark, sample_dir).drop("kept", "score")
    assert_same_rows(
        quality_df,
        [(doc_id, *expected_base_statistics(text)[:-1]) for doc_id, text in texts],
    )
    pages = connect_duckdb(sample_dir).execute("FROM pages").fetchall()
    records_df = queries.warc_bundles(spark, sample_dir).drop("record_id", "url")
    assert_same_rows(records_df, expected_records(pages))


def test_each_stage_processes_previous_stage_output(spark, sample_dir, plain_ids):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    snapshots = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir), "stage")
        snapshots.append(docs_df.collect())
        assert set(snapshots[-1]) < set(snapshots[-2])
    _, filtered, deduped, decontaminated, mixed = map(sorted, snapshots)

    assert all(expected_base_statistics(row.text)[-1] for row in filtered)
    pairs = list(
        brute_force_pairs(shingle_sets([row.text for row in filtered], 5), 0.8)
    )
    assert not any({filtered[a], filtered[b]} <= set(deduped) for a, b, _ in pairs)
    assert set(filtered) - set(deduped) <= {
        filtered[n] for pair in pairs for n in pair[:2]
    }
    scan_results = (
        connect_duckdb(sample_dir).execute(queries.CONTAMINATION_SQL).fetchall()
    )
    contaminated_ids = {row[0] for row in scan_results if row[-1]}
    assert decontaminated == [
        row for row in deduped if row.doc_id not in contaminated_ids
    ]
    assert len(set(mixed)) < len(mixed)
    assert_same_rows(
        corpus_pipeline.run(spark, sample_dir), expected_shards(mixed, plain_ids)
    )


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample_dir, plain_ids, tmp_path, monkeypatch
):
    calls = []

    def filter_short_docs(spark, docs_df, sf_dir):
        calls.append("short")
        return docs_df.filter("length(text) < 500")

    def encode_and_fail_once(spark, docs_df, sf_dir):
        calls.append("shards")
        encoded = corpus_pipeline.encode(spark, docs_df, sf_dir)
        if calls.count("shards") == 1:
            raise InterruptedError
        return encoded

    stages = [("short", filter_short_docs), ("shards", encode_and_fail_once)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_resumable(spark, sample_dir, tmp_path)
    shards = corpus_pipeline.run_resumable(spark, sample_dir, tmp_path)
    assert corpus_pipeline.run_resumable(spark, sample_dir, tmp_path) == shards
    assert calls == ["short", "shards", "shards"]
    assert spark.conf.get(corpus_pipeline.SHARDS_SETTING, None) is None

    short_docs = (
        connect_duckdb(sample_dir)
        .execute("FROM documents WHERE length(text) < 500")
        .fetchall()
    )
    result_df = read_token_shards(spark, shards).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids)"
    )
    assert short_docs
    assert_same_rows(result_df, expected_shards(short_docs, plain_ids))
    with pytest.raises(ValueError, match="holds a result for"):
        corpus_pipeline.run_resumable(spark, tmp_path / "other", tmp_path)


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [8]),
        ("near_duplicates", range(9)),
        ("decontamination", [*range(9), 0, 7, None, None]),
        ("source_mixing", range(3, 9)),
        ("token_shards", [*range(9), 0, 7]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, kept_ids):
    letters = np.random.default_rng(0).choice(list("abcdefgh"), (60_000, 5))
    texts = [*EDGE_CASE_TEXTS, " ".join(map("".join, letters))]
    rows = [(n, text, None) for n, text in enumerate(texts)]
    docs_df = with_duplicate_and_null_ids(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )
    docs_df = with_conflicting_columns(
        docs_df, "row", "kept", "n_words", "component_id", "epoch", "ids"
    )

    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs_df, sample_dir).collect()
    assert_same_rows([row[:1] for row in result], zip(kept_ids))
    assert name == "token_shards" or set(result) <= set(docs_df.collect())
    assert stage(spark, docs_df.limit(0), sample_dir).isEmpty()
