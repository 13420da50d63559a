"""Predefined jobs that run the training-data operators on a directory of ``<table>.parquet`` tables.

Each job applies an operator to a full table and summarizes the output with counts and digests.
The DuckDB SQL next to a job is a brute-force reference implementation of it.
"""

from __future__ import annotations

import string
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.chat_windows import compute_conversation_digests, format_conversations
from logloom.llm.compression_classifier import fit_classifier, score_quality
from logloom.llm.decontamination import find_contamination
from logloom.llm.jaccard_join import similar_groups
from logloom.llm.line_dedup import remove_boilerplate
from logloom.llm.mixing import mix_sources
from logloom.llm.quality_rules import fit_quality_trees, evaluate_quality
from logloom.llm.shingles import SimilarityConfig
from logloom.llm.substring_dedup import remove_duplicate_substrings
from logloom.llm.token_shards import read_token_shards, write_token_shards
from logloom.llm.tokenizing import BroadcastTokenizer
from logloom.llm.warc import read_bundles, write_bundles
from logloom.sources.filesystem import escape_globs
from logloom.sources.scratch import materialize_in, scratch_folder, scratch_scope

# WARC records require a capture timestamp, which the pages table does not have.
CAPTURED_ON = datetime(2024, 1, 1)

_WORD_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWER_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_globs(f"{data_dir}/{name}.parquet"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def checked_token_shards(documents: DataFrame, folder: str) -> DataFrame:
    """Write token shards, then read back each document's location and its token ids' CRC-32."""
    spark = documents.sparkSession
    write_token_shards(documents, folder, BroadcastTokenizer(spark))
    return (
        read_token_shards(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def checked_chat_windows(turns: DataFrame) -> DataFrame:
    """Write formatted conversations to a table, then read it back and compute their digests."""
    spark = turns.sparkSession
    folder = scratch_folder(spark, "chat-windows")
    with scratch_scope():
        windows = format_conversations(turns, BroadcastTokenizer(spark))
        windows = materialize_in(folder, windows, compression="zstd")
    return compute_conversation_digests(windows)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through Huffman-coded token shards."""
    documents = read_table(spark, data_dir, "documents")
    return checked_token_shards(documents, scratch_folder(spark, "token-shards"))


def warc_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC records."""
    folder = scratch_folder(spark, "warc")
    write_bundles(read_table(spark, data_dir, "pages"), folder, CAPTURED_ON)
    return read_bundles(spark, folder).drop("payload")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and model."""
    documents = read_table(spark, data_dir, "documents")
    forest = fit_quality_trees(documents, read_quality_labels(spark, data_dir))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = evaluate_quality(documents, forest)
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    documents = read_table(spark, data_dir, "documents")
    return similar_groups(documents, SimilarityConfig(3, Fraction(9, 10)))


SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_SQL}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
        FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM split),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM members x JOIN members y USING (shingle)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id"""


def compression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    classifier = fit_classifier(
        documents, read_quality_labels(spark, data_dir).filter(~held_out)
    )
    scored = score_quality(documents, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix with a more uniform distribution of sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


CONTAMINATION_SQL = rf"""
WITH split AS (
    SELECT is_item, id,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)),
items AS (SELECT *, least(len(words), 13) AS width FROM split WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (FROM items UNION ALL FROM split, (SELECT DISTINCT width FROM items) WHERE NOT is_item)),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS word
    FROM windows d JOIN windows i USING (passage) WHERE i.is_item AND NOT d.is_item)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id"""


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


BOILERPLATE_REMOVAL_SQL = """
WITH lines AS (
    SELECT *, trim(line, chr(9) || chr(11) || chr(12) || chr(13) || ' ') AS content
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS line_no
          FROM documents)),
spread AS (
    SELECT content, content != '' AND count(DISTINCT [source]) >= 10 AS goes
    FROM lines GROUP BY content)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes),
                if(n_lines > 0, '', NULL)) AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN spread USING (content) GROUP BY doc_id"""


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 35 or more words and return per-document counts and digests."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    single_spaced = F.regexp_replace(
        "text", r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " "
    )
    digest = F.sha2(F.trim(single_spaced), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEAT_REMOVAL_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, {_WORD_SQL}) AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           unnest([array_to_string(words[i:i + 34], ' ')
                   FOR i IN range(1, len(words) - 33)]) AS passage
    FROM split),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) AS copies FROM windows),
marked AS (
    SELECT *, max(copies) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS goes
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
