"""Log template mining and ``name=value`` field extraction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import mask_numbers, split_words
from logloom.functions.times import timestamp
from logloom.operators.dictionaries import with_name
from logloom.operators.joins import join_lookup
from logloom.sources.scratch import RollingMaterializer, materialize

WILDCARD = "<*>"

_FIELD_NAME_PATTERN = r"\A[A-Za-z_][A-Za-z0-9_]*+="

# Spark decides whether to broadcast a table from its file size, and log text compresses so well
# that the real size would be badly underestimated.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def with_template(messages: DataFrame) -> DataFrame:
    return messages.withColumn("template", mask_numbers(F.col("msg")))


def extract_fields(messages: DataFrame) -> DataFrame:
    """Return one row per ``name=value`` field in each message, with its 1-based word position."""
    return (
        messages.filter(F.col("msg").contains("="))
        .select("id", F.posexplode(split_words(F.col("msg"))).alias("index", "word"))
        .filter(F.col("word").contains("=") & F.col("word").rlike(_FIELD_NAME_PATTERN))
        .selectExpr(
            "id",
            "index + 1 AS word_no",
            "substring_index(word, '=', 1) AS field_name",
            "substr(word, instr(word, '=') + 1) AS field_value",
        )
    )


def summarize_templates(messages: DataFrame, apps: DataFrame) -> DataFrame:
    """Aggregate messages by app and number-masked template, keeping the first as an example."""
    return (
        with_name(with_template(messages), "app", apps, "left")
        .groupBy("app", "template")
        .agg(
            F.count("*").alias("msg_count"),
            F.count_distinct("id_host").alias("host_count"),
            F.min("created_on").alias("first_on"),
            F.max("created_on").alias("last_on"),
            F.min_by("msg", "id").alias("example"),
        )
    )


def find_new_templates_by_host(
    messages: DataFrame, hosts: DataFrame, since: datetime
) -> DataFrame:
    """Return the templates that a previously active host first logged at or after ``since``."""
    usage_per_id = with_template(messages).groupBy("id_host", "template")
    usage_per_id = usage_per_id.agg(
        F.min("created_on").alias("first_on"), F.count("*").alias("msg_count")
    )
    usage = materialize(with_name(usage_per_id, "host", hosts, "left"), "template-uses")
    prior_usage = usage.filter(F.col("first_on") < timestamp(since))
    known_templates = prior_usage.select(
        "template", F.lit(False).alias("new_to_fleet")
    ).distinct()
    new_templates = (
        usage.groupBy("host", "template")
        .agg(F.min("first_on").alias("first_on"), F.sum("msg_count").alias("msg_count"))
        .filter(F.col("first_on") >= timestamp(since))
    )
    new_on_known_hosts = join_lookup(
        new_templates, prior_usage.select("host").distinct(), ["host"]
    )
    flagged = join_lookup(new_on_known_hosts, known_templates, ["template"], "left")
    return flagged.fillna({"new_to_fleet": True}).select(
        *new_templates.columns, "new_to_fleet"
    )


def mine_templates(
    messages: DataFrame,
    apps: DataFrame,
    min_variants: int = 3,
    min_cardinality: int = 10,
) -> DataFrame:
    """Assign each message a mined template in which variable words are replaced with ``<*>``.

    Mining runs on each app's distinct number-masked patterns, without pairwise comparisons. A word
    is variable if its position has at least ``min_cardinality`` distinct values and it is at least
    that many times rarer than the pattern's most frequent word, which catches free text; or if at
    least ``min_variants`` patterns differ only in that word, which catches low-cardinality values.
    The ``name=`` prefix of a variable word is preserved.
    """
    decoded = with_name(with_template(messages), "app", apps, "left")
    masked = materialize(decoded.select("id", "app", "template"), "masked")
    patterns = (
        masked.groupBy("app", "template")
        .agg(F.count("*").alias("msg_count"))
        .withColumn("form_id", F.unhex(F.md5(F.to_json(F.struct("app", "template")))))
        .withColumn("words", split_words(F.col("template")))
    )
    materialize_patterns = RollingMaterializer("forms")
    materialize_variables = RollingMaterializer("variable-words")
    patterns = materialize_patterns(patterns)

    variable_words = _find_high_cardinality_words(patterns, min_cardinality)
    while True:
        patterns = materialize_patterns(_apply_wildcards(patterns, variable_words))
        variable_words = materialize_variables(
            _find_single_word_differences(patterns, min_variants)
        )
        if variable_words.isEmpty():
            break

    pattern_key = F.struct("app", "template").alias("form")
    template_id = F.xxhash64(F.isnull("app"), "app", "words").alias("template_id")
    template = F.array_join("words", " ").alias("template")
    templates = patterns.select(pattern_key, template_id, template, "msg_count")
    template_sizes = templates.groupBy("template_id").agg(
        F.sum("msg_count").alias("template_size")
    )
    templates = join_lookup(templates, template_sizes.hint("merge"), ["template_id"])
    templates = materialize(templates, "templates", **_UNCOMPRESSED_WRITE_OPTIONS)
    # Every message has a match; the left join only prevents broadcasting the compressed messages.
    assigned = masked.select("id", "app", pattern_key).join(templates, "form", "left")
    return assigned.select("id", "app", "template_id", "template", "template_size")


def _explode_word_positions(patterns: DataFrame) -> DataFrame:
    """Explode each pattern into one row per word.

    ``slot`` is a hash of the app, the pattern length, the word's position and its field name.
    ``context`` also covers all other words, by removing the word's own hash from the XOR of all
    word hashes.

    Spark estimates these rows and their aggregates to be as small as the compressed patterns and
    would broadcast them, so joins on them use a sort-merge hint.
    """
    words_hash_sql = (
        "aggregate(transform(words, (w, i) -> xxhash64(i, w)), 0L, (a, b) -> a ^ b)"
    )
    field_name = F.regexp_extract("word", _FIELD_NAME_PATTERN, 0)
    return (
        patterns.withColumns(
            {
                "all_words": F.expr(words_hash_sql),
                "length": F.size("words"),
                "lettered_words": F.size(F.filter("words", _has_letter)),
            }
        )
        .select("*", F.posexplode("words").alias("index", "word"))
        .withColumn(
            "slot", F.xxhash64(F.isnull("app"), "app", "length", "index", field_name)
        )
        .withColumn(
            "context", F.expr("xxhash64(slot, all_words ^ xxhash64(index, word))")
        )
    )


def _has_letter(word: Column) -> Column:
    return word.rlike(r"\p{L}")


def _find_high_cardinality_words(
    patterns: DataFrame, min_cardinality: int
) -> DataFrame:
    """Find words in high-cardinality slots that are far rarer than their pattern's commonest."""
    positions = _explode_word_positions(patterns)
    support = positions.groupBy("slot", "word").agg(F.count("*").alias("support"))
    cardinality = support.groupBy("slot").agg(F.count("*").alias("variety"))
    word_stats = join_lookup(support, cardinality.hint("merge"), ["slot"])
    max_support = F.max(F.when(_has_letter(F.col("word")), F.col("support")))
    return (
        join_lookup(positions, word_stats.hint("merge"), ["slot", "word"])
        .withColumn("commonest", max_support.over(Window.partitionBy("form_id")))
        .filter(
            (F.col("variety") >= min_cardinality)
            & (F.col("support") * min_cardinality <= F.col("commonest"))
        )
    )


def _find_single_word_differences(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Find positions where enough otherwise identical patterns differ, or one has a wildcard.

    A pattern always keeps at least one word containing a letter; otherwise all short messages would
    collapse into one template.
    """
    word = F.col("word")
    positions = _explode_word_positions(patterns).filter(
        F.col("lettered_words") > _has_letter(word).cast("int")
    )
    is_variable = (F.count_distinct(word) >= min_variants) | F.max(
        word.endswith(WILDCARD)
    )
    variable_contexts = (
        positions.groupBy("context").agg(is_variable.alias("is_open")).filter("is_open")
    )
    literal_words = positions.filter(~word.endswith(WILDCARD))
    return join_lookup(
        literal_words, variable_contexts.hint("merge"), ["context"]
    ).select("form_id", "index")


def _apply_wildcards(patterns: DataFrame, variable_words: DataFrame) -> DataFrame:
    """Replace the word at each given position (``form_id``, ``index``) with a wildcard."""

    def mask_word(word: Column, index: Column) -> Column:
        replacement = F.concat(
            F.regexp_extract(word, _FIELD_NAME_PATTERN, 0), F.lit(WILDCARD)
        )
        return F.when(F.array_contains("indexes", index), replacement).otherwise(word)

    positions = variable_words.groupBy("form_id").agg(
        F.collect_list("index").alias("indexes")
    )
    joined = patterns.join(positions.hint("merge"), "form_id", "left")
    return joined.withColumn("words", F.transform("words", mask_word)).drop("indexes")
