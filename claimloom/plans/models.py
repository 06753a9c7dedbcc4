"""Jobs that train and apply machine learning models on historical claims."""

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from claimloom.functions.sql import literal
from claimloom.operators.analytics import models
from claimloom.sources.outputs import JobOutput
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

SCORE_FROM = date(2025, 1, 1)


def predict_line_rejection(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Predict the rejection probability of lines filed on or after ``score_from``, training on earlier lines.

    Writes the ``model``, its ``scores``, and a ``holdout`` evaluation against a baseline of each billable's
    historical rejection rate.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "predict_line_rejection") as job:
        examples = models.build_line_examples(tables)
        scores = _fit_and_score(
            job, examples, score_from, models.fit_rejection_model, models.score_lines
        )
        job.replace("holdout", models.area_under_roc(scores))
    return scores.selectExpr("kind", "line_id", "predicted AS probability")


def predict_claim_cost(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    score_from: date = SCORE_FROM,
) -> DataFrame:
    """Predict the approved amount of each claim filed on or after ``score_from``, to set reserves.

    Writes the ``model``, its ``scores``, and a ``holdout`` evaluation against a baseline that predicts a fixed
    fraction of the claimed amount.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "predict_claim_cost") as job:
        examples = models.build_claim_examples(tables)
        scores = _fit_and_score(
            job, examples, score_from, models.fit_cost_model, models.score_claims
        )
        job.replace("holdout", models.mean_absolute_error(scores))
    return scores.select("claim_id", "predicted")


def cluster_facilities(
    spark: SparkSession,
    source: str,
    *,
    groups: int = 4,
    min_claims: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Cluster facilities by billing profile into peer groups for benchmarking."""
    tables = Tables(spark, source)
    profiles = materialize(
        models.build_facility_profiles(
            tables.current("claims"), tables["claim_lines"], min_claims
        )
    )
    return models.with_peer_groups(profiles, groups, seed)


def _fit_and_score(
    job: JobOutput,
    examples: DataFrame,
    score_from: date,
    fit: Callable[[DataFrame], PipelineModel],
    score: Callable[[PipelineModel, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Train on labelled examples filed before ``score_from``, and score from that date on with the saved model."""
    examples = materialize(examples)
    filed_before_cutoff = f"date_claimed < {literal(score_from)}"
    training_examples = examples.where(f"{filed_before_cutoff} AND label IS NOT NULL")
    model_path = f"{job.folder}/model"
    fit(training_examples).write().overwrite().save(model_path)
    job.replace(
        "scores",
        score(
            PipelineModel.load(model_path),
            examples.where(f"NOT {filed_before_cutoff}"),
            training_examples,
        ),
    )
    return job.read("scores")
