"""Temperature sampling: weight each source by a power of its share of the tokens.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from logloom.llm.documents import deduplicate_by_key, hint_shuffle_hash
from logloom.operators.joins import with_columns_barrier
from logloom.operators.ordered import OrderedRows
from logloom.sources.scratch import materialize

# Each job evaluates every exponent reachable in five bisections; four jobs give six-digit precision.
_BISECTIONS_PER_JOB = 5
_BISECTION_JOBS = 4


@dataclass(frozen=True)
class MixTarget:
    """Configuration for a mix. Exponent 1 preserves source proportions and 0 makes them uniform.

    The exponent is lowered from 1 until the weights reach the target entropy, or until lowering it
    further would repeat a source more than ``max_epochs`` times.

    Attributes:
        flattening: Target entropy, interpolated between the corpus entropy (0) and the maximum (1).
        entropy_bits: Absolute target entropy. Overrides ``flattening``.
        budget: Total tokens in the mix. Defaults to the corpus size.
        block_tokens: Approximate tokens per block, the unit in which a source is shuffled.
    """

    flattening: float = 0.75
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 65_536
    seed: int = 0


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row for each time a document (``doc_id``, ``source``) is sampled into the mix.

    Each source is split into blocks, which are reshuffled every ``epoch`` and consumed until the
    source's token budget is exhausted. The last block is truncated at a document boundary, so the
    budget is met to within half a document. ``position`` is the row's token offset in its source,
    and ``progress`` is that offset as a fraction of the budget; sorting by it interleaves the
    sources evenly. Rows also include ``n_tokens``, the source's ``weight`` and the ``exponent``.

    ``token_count`` gives a document's number of tokens and defaults to the word count of its full
    ``text``. Documents without tokens, such as null or empty texts, are never sampled. Null counts
    as a distinct source, and sources of equal size get equal weights. Duplicate ids resolve to the
    greatest row; rows with a null id and extra columns are ignored. Empty input gives empty output.
    """
    token_count = (
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        if token_count is None
        else token_count
    )
    # Wrap the source in a struct to make the join key null-safe.
    doc_sizes = documents.select(
        "doc_id", F.struct("source").alias("key"), token_count.alias("n_tokens")
    )
    doc_sizes = materialize(deduplicate_by_key(doc_sizes), "token-counts").filter(
        "n_tokens > 0"
    )
    totals = materialize(
        doc_sizes.groupBy("key").agg(F.sum("n_tokens").alias("tokens")), "sources"
    )
    sources = _with_budgets(totals, target)

    block_count = F.ceil(F.col("tokens") / target.block_tokens)
    block = F.pmod(F.xxhash64("doc_id", F.lit(target.seed)), block_count)
    doc_blocks = doc_sizes.join(totals, "key").select(
        "key", block.alias("block"), "doc_id", "n_tokens"
    )
    # Without the barrier, later steps reuse the join's partitioning and skewed sources aren't split.
    doc_blocks = with_columns_barrier(doc_blocks, key=F.col("key"))
    blocks = doc_blocks.groupBy("key", "block").agg(
        F.sum("n_tokens").alias("block_size")
    )
    schedule = _schedule_blocks(blocks, sources, target.seed)

    shuffle_key = F.xxhash64("doc_id", "epoch", F.lit(target.seed))
    block_window = Window.partitionBy("key", "block", "epoch").orderBy(
        shuffle_key, "doc_id"
    )
    position = (
        F.col("block_start") + F.sum("n_tokens").over(block_window) - F.col("n_tokens")
    )
    return (
        doc_blocks.join(schedule, ["key", "block"])
        .withColumn("position", position)
        .filter("2 * position + n_tokens <= 2 * budget")
        .withColumn("progress", F.col("position") / F.col("budget"))
        .selectExpr(
            "doc_id",
            "key.source",
            "CAST(n_tokens AS bigint)",
            *("epoch", "block", "position", "progress", "weight", "exponent"),
        )
    )


def resample(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each document's full row once for every time `mix_sources` samples it."""
    documents = deduplicate_by_key(documents)
    sampled_ids = mix_sources(documents, target, token_count).select("doc_id")
    return documents.join(hint_shuffle_hash(sampled_ids), "doc_id")


def _with_budgets(totals: DataFrame, target: MixTarget) -> DataFrame:
    """Add each source's ``weight`` and ``budget``, and the ``exponent``.

    Only aggregates are collected to the driver, so this scales to any number of sources.
    """
    n_sources, corpus_tokens = totals.agg(
        F.count("*"), F.zeroifnull(F.sum("tokens"))
    ).first()
    budget = corpus_tokens if target.budget is None else target.budget
    if n_sources and budget > target.max_epochs * corpus_tokens:
        raise ValueError(
            f"{budget} tokens take over {target.max_epochs} epochs of {corpus_tokens}"
        )
    exponent, total_mass = (
        _bisect_exponent(totals, n_sources, budget, target) if n_sources else (1.0, 1.0)
    )
    weight = F.pow("tokens", exponent) / total_mass
    source_budget = F.round(weight * budget).cast("bigint")
    return totals.withColumns(
        {"weight": weight, "budget": source_budget, "exponent": F.lit(exponent)}
    )


def _bisect_exponent(
    totals: DataFrame, n_sources: int, budget: int, target: MixTarget
) -> tuple[float, float]:
    """Return the exponent found by bisection and the normalizer ``sum(tokens ** exponent)``.

    Entropy and repetition both increase as the exponent decreases, so each threshold is crossed
    only once.
    """

    def exceeds_max_epochs(trial: Row) -> bool:
        return budget * trial.epochs_per_token > target.max_epochs * (1 + 1e-12)

    low, high, target_entropy = 0.0, 1.0, target.entropy_bits
    for _ in range(_BISECTION_JOBS):
        trials = _evaluate_exponents(totals, low, high)
        if target_entropy is None:
            corpus_entropy = trials[-1].entropy
            target_entropy = corpus_entropy + target.flattening * (
                math.log2(n_sources) - corpus_entropy
            )
        past_threshold = [
            t for t in trials if t.entropy >= target_entropy or exceeds_max_epochs(t)
        ]
        lower_trial = past_threshold[-1] if past_threshold else trials[0]
        upper_trial = trials[min(trials.index(lower_trial) + 1, len(trials) - 1)]
        low = lower_trial.exponent
        high = upper_trial.exponent
        if low == high or not past_threshold:
            break
    best_trial = upper_trial if exceeds_max_epochs(lower_trial) else lower_trial
    return best_trial.exponent, best_trial.total_mass


def _evaluate_exponents(totals: DataFrame, low: float, high: float) -> list[Row]:
    steps = 1 << _BISECTIONS_PER_JOB
    exponents = F.lit([low + (high - low) * step / steps for step in range(steps + 1)])
    mass = F.pow("tokens", "exponent")
    total_mass = F.sum(mass)
    trials = (
        totals.select("tokens", F.explode(exponents).alias("exponent"))
        .groupBy("exponent")
        .agg(
            total_mass.alias("total_mass"),
            (F.log2(total_mass) - F.sum(mass * F.log2(mass)) / total_mass).alias(
                "entropy"
            ),
            (F.max(mass / F.col("tokens")) / total_mass).alias("epochs_per_token"),
        )
    )
    return sorted(trials.collect())


def _schedule_blocks(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and ``epoch`` within budget, with token offset ``block_start``."""
    epochs = F.expr("explode(sequence(0, CAST((budget - 1) DIV tokens AS int)))")
    schedule = blocks.join(sources.filter("budget > 0"), "key").withColumn(
        "epoch", epochs
    )
    schedule = schedule.withColumn(
        "draw", F.xxhash64("key", "block", "epoch", F.lit(seed))
    )
    ordered = OrderedRows(
        materialize(schedule, "block-visits"), ["key"], ["epoch", "draw", "block"]
    )
    return (
        ordered.with_running_sum("block_stop", F.col("block_size"))
        .withColumn("block_start", F.col("block_stop") - F.col("block_size"))
        .filter("block_start < budget")
    )
