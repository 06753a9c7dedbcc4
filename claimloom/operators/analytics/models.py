"""Features and MLlib pipelines for predicting rejections and approved amounts, and for clustering facilities.

To avoid target leakage, features use only data available when a claim is filed. Adjudication and review
results are used only for the ``label``.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.codes import ClaimStatus
from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import columns, aliased_exprs, is_in
from claimloom.functions.terms import INPATIENT
from claimloom.operators.adjudication.context import (
    get_billed_lines,
    build_visits,
    with_facility,
    with_patient,
)
from claimloom.operators.adjudication.coverage import (
    get_memberships,
    with_claim_errors,
    with_coverage,
)
from claimloom.operators.adjudication.pricing import with_list_price
from claimloom.operators.adjudication.validation import FIRST_VIOLATED_RULE
from claimloom.operators.core.grouping import join_summary
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

_PAID_STATUSES = (ClaimStatus.VALUATED, ClaimStatus.REIMBURSED)
_ADJUDICATED_STATUSES = (
    ClaimStatus.REJECTED,
    ClaimStatus.CHECKED,
    ClaimStatus.PROCESSED,
    *_PAID_STATUSES,
)

_LINE_FEATURES = ["billable", "spacing", "claim_finding", "line_finding"]
_CLAIM_FEATURES = ["size", "oversize", "markup", "stay"]
_PROFILE_FEATURES = [
    "inpatient_share",
    "referral_share",
    "lines_per_claim",
    "log_claimed",
]

# Ceilings start to cap claims at about e^7, or 1,100, and no claim is approved for over twice its list value.
_LOG_LARGE_CLAIM = 7
_MAX_APPROVED_SHARE = 2


def build_line_examples(tables: Tables) -> DataFrame:
    """Build billable and rule violation features per current line, with ``label`` indicating rejection."""
    visits = build_visits(tables.current("claims"), "status AS claim_status")
    visit_coverage = with_coverage(visits, get_memberships(visits, tables))
    return _check_line_rules(
        with_claim_errors(with_patient(visit_coverage, tables["insurees"])), tables
    ).select(
        "kind",
        "line_id",
        "date_claimed",
        *aliased_exprs(
            billable="concat(kind, ':', billable_id)",
            spacing="CAST(greatest(frequency, 0) AS STRING)",
            claim_finding="CAST(coalesce(line_reason, 0) AS STRING)",
            line_finding="CAST(coalesce(broken_rule, 0) AS STRING)",
            label=f"IF({is_in('claim_status', _ADJUDICATED_STATUSES)}, DOUBLE(rejection_reason <> 0), NULL)",
        ),
    )


def fit_rejection_model(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression whose regularisation shrinks rare billables towards the overall rejection rate.

    All features are categorical, so identical rows are aggregated into weighted examples and the cost of
    fitting does not grow with the row count.
    """
    # Laplace smoothing: one featureless example per class keeps estimated rates away from 0 and 1.
    prior = training.sparkSession.range(0, 2, 1, 1).selectExpr("DOUBLE(id) AS label")
    examples = materialize(
        training.unionByName(prior, allowMissingColumns=True)
        .groupBy(*_LINE_FEATURES, "label")
        .count()
    )
    total_weight = examples.selectExpr("sum(count)").first()[0]
    hasher = FeatureHasher(
        inputCols=_LINE_FEATURES, outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / total_weight,
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score_lines(
    model: PipelineModel, lines: DataFrame, training: DataFrame
) -> DataFrame:
    """Return each line's ``predicted`` rejection probability, with its billable's training rate as ``baseline``."""
    rejection_rates = training.groupBy("billable").agg(
        *aliased_exprs(rate="avg(label)")
    )
    return join_summary(model.transform(lines), rejection_rates, ["billable"]).select(
        "kind",
        "line_id",
        "label",
        vector_to_array("probability")[1].alias("predicted"),
        F.coalesce("rate", training.selectExpr("avg(label)").scalar()).alias(
            "baseline"
        ),
    )


def area_under_roc(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC for the model and the baseline, using at most 100,001 score bins each."""
    negatives_below = (
        "sum(passed) OVER (PARTITION BY scorer ORDER BY score) - passed / 2"
    )
    return (
        _unpivot_scores(scores)
        .groupBy("scorer", *aliased_exprs(score="round(score, 5)"))
        .agg(*aliased_exprs(rejected="sum(label)", passed="sum(1 - label)"))
        .withColumns(columns(wins=f"rejected * ({negatives_below})"))
        .groupBy("scorer")
        .agg(
            *aliased_exprs(
                labelled="CAST(sum(rejected + passed) AS BIGINT)",
                area_under_roc="try_divide(sum(wins), sum(rejected) * sum(passed))",
            )
        )
    )


def build_claim_examples(tables: Tables) -> DataFrame:
    """Build features and the ``list_value`` of valid lines per current claim, with the approved amount as ``label``."""
    claims = tables.current("claims")
    list_values = (
        _check_line_rules(
            with_patient(build_visits(claims), tables["insurees"]), tables
        )
        .groupBy("claim_id")
        .agg(
            *aliased_exprs(
                list_value="sum(qty_provided * list_price) FILTER (WHERE broken_rule IS NULL)"
            )
        )
    )
    # Prefer the claimed total when it conflicts with the lines, which are more likely to be missing or misfiled.
    adjusted_list_value = f"IF(list_value > 0, least(list_value, {_MAX_APPROVED_SHARE} * nullif(claimed, 0)), claimed)"
    return (
        claims.join(list_values, "claim_id", "left")
        .withColumns(columns(claimed="DOUBLE(greatest(claimed, 0))"))
        .withColumns(columns(list_value=adjusted_list_value))
        .select(
            "claim_id",
            "date_claimed",
            "claimed",
            "list_value",
            *aliased_exprs(
                size="log1p(list_value)",
                oversize=f"greatest(log1p(list_value) - {_LOG_LARGE_CLAIM}, 0)",
                markup="log1p(claimed) - log1p(list_value)",
                stay=f"DOUBLE({INPATIENT})",
                label=f"IF({is_in('status', _PAID_STATUSES)}, DOUBLE(approved), NULL)",
            ),
        )
    )


def fit_cost_model(training: DataFrame) -> PipelineModel:
    """Fit a linear regression for the ratio of approved amount to list value, weighted by list value."""
    # One synthetic example makes the model default to the full list value when there is no training data.
    prior = training.sparkSession.range(0, 1, 1, 1).selectExpr(
        "1D AS list_value", "1D AS share"
    )
    examples = (
        training.where("list_value > 0")
        .withColumns(columns(share=_clamp_share("label / list_value")))
        .unionByName(prior, allowMissingColumns=True)
        .fillna(0.0, _CLAIM_FEATURES)
    )
    assembler = VectorAssembler(inputCols=_CLAIM_FEATURES, outputCol="features")
    regression = LinearRegression(
        labelCol="share", weightCol="list_value", regParam=0.002, solver="normal"
    )
    return Pipeline(stages=[assembler, regression]).fit(examples)


def score_claims(
    model: PipelineModel, claims: DataFrame, training: DataFrame
) -> DataFrame:
    """Return each claim's ``predicted`` approved amount and a ``baseline``.

    The baseline is the claimed total multiplied by the approved-to-claimed ratio of the training set.
    """
    approval_ratio = training.selectExpr(
        "try_divide(sum(label), sum(claimed))"
    ).scalar()
    return model.transform(claims).select(
        "claim_id",
        "label",
        *aliased_exprs(predicted=f"list_value * {_clamp_share('prediction')}"),
        (F.col("claimed") * approval_ratio).alias("baseline"),
    )


def mean_absolute_error(scores: DataFrame) -> DataFrame:
    """Compute the mean absolute error for the model and the baseline."""
    metrics = aliased_exprs(
        labelled="count(*)", mean_absolute_error="avg(abs(score - label))"
    )
    return _unpivot_scores(scores).groupBy("scorer").agg(*metrics)


def build_facility_profiles(
    claims: DataFrame, lines: DataFrame, min_claims: int
) -> DataFrame:
    """Build a billing profile for each facility with at least ``min_claims`` claims.

    The features are inpatient share, referral share, lines per claim and mean log claimed amount.
    """
    return (
        claims.join(
            lines.where(IS_CURRENT).groupBy("claim_id").count(), "claim_id", "left"
        )
        .groupBy("facility_id")
        .agg(
            *aliased_exprs(
                claims="count(*)",
                inpatient_share=f"count_if({INPATIENT}) / count(*)",
                referral_share="count_if(visit_type = 'R') / count(*)",
                lines_per_claim="coalesce(sum(count), 0) / count(*)",
                log_claimed="avg(log1p(greatest(claimed, 0)))",
            )
        )
        .where(f"claims >= {int(min_claims)}")
        .drop("claims")
    )


def with_peer_groups(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Cluster the standardised profiles with k-means and add the cluster ID as ``peer_group``."""
    feature_stats = profiles.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in _PROFILE_FEATURES)
    ).first()
    if feature_stats[0][0] is None:
        return profiles.withColumn("peer_group", F.lit(0))
    standardised = [
        (F.col(name) - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for name, (mean, stddev) in zip(_PROFILE_FEATURES, feature_stats)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, predictionCol="peer_group"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def _check_line_rules(visits: DataFrame, tables: Tables) -> DataFrame:
    billed_lines = with_facility(
        get_billed_lines(visits, tables.current("claim_lines"), tables), tables
    )
    return with_list_price(billed_lines, tables).selectExpr(
        "*", f"{FIRST_VIOLATED_RULE} AS broken_rule"
    )


def _clamp_share(share: str) -> str:
    return f"least(greatest({share}, 0), {_MAX_APPROVED_SHARE})"


def _unpivot_scores(scores: DataFrame) -> DataFrame:
    unpivot_expr = (
        "stack(2, 'model', predicted, 'baseline', baseline) AS (scorer, score)"
    )
    return scores.where("label IS NOT NULL").selectExpr("label", unpivot_expr)
