"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the previous stage's output and ``sf_dir``, a directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve their input columns.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from logloom.llm.decontamination import drop_contaminated, find_contamination
from logloom.llm.documents import filter_by_text
from logloom.llm.jaccard_join import drop_near_duplicates
from logloom.llm.mixing import resample
from logloom.llm.quality_rules import fit_quality_trees, evaluate_quality
from logloom.llm.queries import checked_token_shards, read_quality_labels, read_table
from logloom.session import build_session, overridden
from logloom.sources import filesystem
from logloom.sources.scratch import RollingMaterializer, scratch_folder, scratch_scope

SHARDS_SETTING = "spark.logloom.shards.dir"

_RECEIPT = "finished.json"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or decision trees, such as null and empty texts.

    Each row is evaluated independently on its full text, so duplicate rows get the same result.
    """
    forest = fit_quality_trees(docs, read_quality_labels(spark, sf_dir))
    return filter_by_text(
        docs, lambda texts: evaluate_quality(texts, forest).filter("kept")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles).

    Texts with no words are all kept. Rows are also deduplicated by id, and null ids are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in passages that match the benchmark.

    Null and empty texts are kept, and duplicate rows get the same result.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return filter_by_text(
        docs, lambda texts: drop_contaminated(find_contamination(texts, benchmark))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total size.

    Rows with no words or a null id are dropped; rows that share an id count as one document.
    """
    return resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards and return each row's shard position and a checksum of its token ids.

    Duplicate documents are written once per occurrence, null texts are treated as empty, and rows
    with a null id are skipped. Shards are written to the new directory given by the session config
    `SHARDS_SETTING`, or to a scratch directory if it is unset.
    """
    folder = spark.conf.get(SHARDS_SETTING, None)
    return checked_token_shards(docs, folder or scratch_folder(spark, "token-shards"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_shards", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to ``documents`` and return the final stage's output.

    Each stage's output is materialized as Parquet in the shared directory for the next to read.
    Extra columns pass through unchanged regardless of name, and empty input yields empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    materializer = RollingMaterializer("stage")
    for _, stage in STAGES:
        docs = materializer(stage(spark, docs, sf_dir))
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> str:
    """Like `run`, but checkpoint each stage in ``work_dir`` and return the shard directory.

    After any interruption, a rerun resumes after the last completed stage. Each stage attempt
    writes to a new directory, which is committed only once the stage's completion marker points to
    it. Nothing in ``work_dir`` is overwritten or deleted. Raises ``ValueError`` if a marker was
    written for a different input.
    """
    sf_dir = filesystem.qualify(spark, sf_dir)
    work_dir = filesystem.qualify(spark, work_dir)
    input_dir = sf_dir
    for stage_name, stage in STAGES:
        folder = f"{work_dir}/{stage_name}"
        attempt = _get_completed_attempt(folder, input_dir)
        if attempt is None:
            attempt = filesystem.create_unique_folder(folder, "attempt-")
            with scratch_scope(), overridden(
                spark, SHARDS_SETTING, f"{attempt}/shards"
            ):
                result = stage(spark, read_table(spark, input_dir, "documents"), sf_dir)
                result.write.parquet(f"{attempt}/documents.parquet")
            _write_receipt(attempt, input_dir)
        input_dir = attempt
    return f"{input_dir}/shards"


def _write_receipt(attempt: str, input_dir: str) -> None:
    folder, _, attempt_name = attempt.rpartition("/")
    with filesystem.create_file(
        *filesystem.resolve(f"{folder}/{_RECEIPT}")
    ) as marker_file:
        marker_file.write(
            json.dumps({"input": input_dir, "attempt": attempt_name}).encode()
        )


def _get_completed_attempt(folder: str, input_dir: str) -> str | None:
    if not any(file.base_name == _RECEIPT for file in filesystem.list_children(folder)):
        return None
    marker = json.loads(filesystem.read_bytes(f"{folder}/{_RECEIPT}"))
    if marker["input"] != input_dir:
        raise ValueError(
            f"{folder} holds a result for {marker['input']}, not for {input_dir}"
        )
    return f"{folder}/{marker['attempt']}"


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "work_dir", help="keeps each stage's result; give it again to resume"
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    args = parser.parse_args()
    print(run_resumable(build_session(args.local_cores), args.data_dir, args.work_dir))


if __name__ == "__main__":
    main()
