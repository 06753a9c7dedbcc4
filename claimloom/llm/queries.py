"""Jobs that run each operator on a full corpus with production settings.

``source`` is a folder containing ``documents.parquet`` and, where a job needs them, ``benchmark.parquet`` and
``labels.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.functions.sql import aliased_exprs
from claimloom.llm import (
    decontamination,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    sharding,
    toxicity,
)
from claimloom.sources.scratch import new_scratch_folder, materialize

N_SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def plan_production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 3, 1, 2 and at most two epochs."""
    return mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        BUDGET_SHARE,
        MAX_EPOCHS,
    )


def shard_manifest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the documents to 16 shards and return a manifest of the written rows.

    The shards span two regions of two racks each. ``grown_shard`` is a document's shard after adding a 17th
    shard in a third region. Placement depends only on ``doc_id`` and the shard count, as recorded in ``law``.
    """
    output_dir = output or new_scratch_folder(spark, "shards")
    sharded_df = sharding.write_shards(
        read_table(spark, source, "documents"),
        sharding.build_uniform_layout(N_SHARDS),
        output_dir,
    )
    scaled_placement = sharding.shard_for_key(
        F.col("doc_id"), sharding.build_uniform_layout(N_SHARDS + 1)
    )
    digest_cols = aliased_exprs(
        size="coalesce(octet_length(text), 0) + 1L",
        text_crc32="crc32(binary(text))",
        law="'key'",
    )
    return sharded_df.select(
        "doc_id",
        *digest_cols,
        "shard",
        "slot",
        scaled_placement["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality metrics and check them against the bounds for its language and source."""
    metrics_df = materialize(
        quality.with_quality_metrics(read_table(spark, source, "documents")).drop(
            "text"
        )
    )
    evaluated_df = quality.evaluate_quality(
        metrics_df, quality.fit_outlier_bounds(quality.sketch_signals(metrics_df))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the ids of the matching items."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    covered_words_sql = """aggregate(
        spans, named_struct('words', 0L, 'reached', 0L),
        (so_far, span) -> named_struct(
            'words', so_far.words + greatest(span.end - greatest(span.start, so_far.reached), 0),
            'reached', greatest(span.end, so_far.reached))).words"""
    item_ids_sql = "array_sort(array_distinct(array_compact(CAST(spans.item_id AS ARRAY<STRING>))))"
    digest_cols = aliased_exprs(
        n_items="bigint(size(items))", items_sha256="sha2(array_join(items, ','), 256)"
    )
    return (
        decontamination.find_contaminated_spans(docs, benchmark)
        .select(
            "doc_id",
            "n_words",
            *aliased_exprs(n_hit=covered_words_sql, items=item_ids_sql),
        )
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            *digest_cols,
            *aliased_exprs(contaminated="n_hit > 0"),
        )
    )


def toxicity_severity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's expected severity, from 0 to 3, with a model trained on the ``toxic`` labels."""
    docs = read_table(spark, source, "documents")
    training_df = toxicity.build_training_examples(
        docs, read_table(spark, source, "labels"), grade="toxic"
    )
    scored_df = toxicity.score_severity(
        docs, toxicity.fit_severity(toxicity.derive_grades_from_flags(training_df))
    )
    return scored_df.select(
        "doc_id", "expected_severity", "severity", "p_toxic", "toxic"
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using profiles fitted on a 75% training split; the rest are ``held_out``."""
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    docs = read_table(spark, source, "documents").withColumn("held_out", is_held_out)
    profiles = language.fit_language_profiles(docs.where("NOT held_out"))
    return language.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def mix_usage(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the production mix uses from each document, along with its source's target."""
    return mixing.compute_token_usage(
        plan_production_mix(read_table(spark, source, "documents"))
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """List each document's declared licences, their most restrictive category and the matching sentence ids."""
    findings = licenses.scan_licenses(read_table(spark, source, "documents"))
    return findings.select("doc_id", "licenses", "license_category", "sentence_ids")


def near_duplicate_components(spark: SparkSession, source: str) -> DataFrame:
    """Find connected components of documents linked by at least 90% Jaccard similarity on three-word shingles."""
    groups = near_duplicates.find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=3, percent=90
    )
    return groups.select("doc_id", "n_shingles", "component_id")
