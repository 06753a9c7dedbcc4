"""Toxicity severity scoring using ordinal regression on binary bag-of-words features.

Grade 0 is non-toxic and higher grades are more severe. A text's features are its distinct *terms*: its
lower-cased words and their stems, which let rare variants of an insult share a feature. Term weights are
independent of position, and benign words never lower the score. Additional terms mark short texts, which
need fewer insults to be considered toxic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.sql import aliased_exprs
from claimloom.llm import ordinal
from claimloom.llm.frames import array_literal, replace_texts, with_text_results
from claimloom.llm.sampling import bounded_sample
from claimloom.llm.words import SPLIT_NON_ALNUM_LOWER, distinct_per_text, split_words
from claimloom.sources.scratch import materialize

MAX_GRADE = 100
STEM_LENGTH = 5

# Length indicator features, added when a text has fewer distinct terms than the threshold.
_BREVITY_TERMS = {f"<{count}": count for count in (100, 200, 400, 800)}

# Minimum z-scores for a term to be used as a feature or as a toxicity marker. Markers also need a minimum
# precision: the fraction of texts containing the term that are flagged.
_MIN_FEATURE_Z_SCORE = 4
_MIN_MARKER_Z_SCORE = 6
_MIN_MARKER_PRECISION = 0.8


@dataclass(frozen=True)
class SeverityModel:
    """Term ``weights`` and the ascending ``thresholds`` that their sum must exceed for each successive grade."""

    weights: Mapping[str, float]
    thresholds: Sequence[float]


def build_training_examples(
    docs: DataFrame, labels: DataFrame, grade: str = "grade", max_rows: int = 20_000
) -> DataFrame:
    """Return ``grade`` and ``terms`` for a hash-based sample of at most ``max_rows`` labelled documents.

    Labels with a null ID or a null or negative grade are dropped. A document with several labels gets the
    highest grade. Examples are deduplicated by ``doc_id``, then by terms and grade.
    """
    valid_labels = labels.select(
        "doc_id", F.col(grade).cast("int").alias("grade")
    ).where("doc_id IS NOT NULL AND grade >= 0")
    sampled_labels = materialize(
        bounded_sample(
            valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade")), max_rows
        )
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = replace_texts(texts, _extract_terms, "terms ARRAY<STRING>").groupBy(
        "doc_id", "grade"
    )
    return materialize(
        examples.agg(F.max(F.sort_array("terms")).alias("terms"))
        .drop("doc_id")
        .distinct()
    )


def derive_grades_from_flags(
    examples: DataFrame,
    marker_thresholds: Sequence[int] = (4, 7),
    max_markers: int = 2048,
) -> DataFrame:
    """Derive ordinal grades from binary labels (grade 1 if flagged) when graded labels are unavailable.

    Markers are terms that occur almost exclusively in flagged texts. A flagged text gains one grade for
    each of the ``marker_thresholds`` that its distinct marker count reaches.
    """
    marker_stats = _compute_term_z_scores(examples).where(
        f"evidence >= {_MIN_MARKER_Z_SCORE} AND flagged >= {_MIN_MARKER_PRECISION}"
    )
    n_markers = F.size(
        F.array_intersect(
            "terms",
            array_literal(_select_top_terms(marker_stats, max_markers), "STRING"),
        )
    )
    grade_increment = sum(
        (F.col("n_markers") >= threshold).cast("int") for threshold in marker_thresholds
    )
    grade = F.when(F.col("grade") > 0, 1 + grade_increment).otherwise(0)
    return examples.withColumn("n_markers", n_markers).select(
        grade.alias("grade"), "terms"
    )


def fit_severity(
    examples: DataFrame,
    max_terms: int = 2048,
    penalties: Sequence[float] = (1.0, 0.3, 0.1),
    steps: int = 1000,
) -> SeverityModel:
    """Fit a severity model on the ``max_terms`` terms most strongly associated with a grade above 0.

    Terms are ranked in Spark. The binary features are then collected and fitted on the driver, so the input
    must be bounded in size, as the output of ``build_training_examples`` is. The L1 penalty is selected by
    validation within the examples. If no grade is above 0, the model predicts every text as non-toxic.
    """
    significant_terms = _compute_term_z_scores(examples).where(
        f"evidence >= {_MIN_FEATURE_Z_SCORE}"
    )
    vocabulary = list(
        dict.fromkeys(
            [*_select_top_terms(significant_terms, max_terms), *_BREVITY_TERMS]
        )
    )
    known_terms = F.array_intersect("terms", array_literal(vocabulary, "STRING")).alias(
        "known"
    )
    table = (
        examples.select(
            "grade", known_terms, F.xxhash64("grade", "terms").alias("order")
        )
        .toArrow()
        .sort_by("order")
    )
    grades = table["grade"].to_numpy()
    example_terms = table["known"].combine_chunks()
    if not grades.any():
        return SeverityModel({}, [])
    if grades.max() > MAX_GRADE:
        raise ValueError(f"grades must be at most {MAX_GRADE}")
    row_ids = example_terms.value_parent_indices().to_numpy()
    feature_ids = pc.index_in(
        example_terms.flatten(), pa.array(vocabulary, pa.string())
    ).to_numpy()
    penalty = ordinal.select_penalty(
        row_ids, feature_ids, grades, len(vocabulary), penalties, steps
    )
    weights, thresholds = ordinal.fit(
        row_ids, feature_ids, grades, len(vocabulary), penalty, steps
    )
    return SeverityModel(
        {term: w for term, w in zip(vocabulary, weights.tolist()) if w},
        thresholds.tolist(),
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, ``severity`` (the median grade), ``p_toxic`` and ``toxic`` columns.

    ``p_toxic`` is the probability of a grade above 0, and ``toxic`` is true when it exceeds 0.5. Texts are not
    truncated; a null or empty text scores like any text with no in-vocabulary terms. Rows are scored
    independently, so there is no shuffle, and duplicate rows and empty inputs need no special handling.
    """
    schema = "expected_severity DOUBLE, severity INT, p_toxic DOUBLE, toxic BOOLEAN"
    return with_text_results(docs, partial(_score_texts, model), schema)


def _compute_term_z_scores(examples: DataFrame) -> DataFrame:
    """Compute, per term, the fraction of its texts above grade 0 and the z-score against the base rate."""
    n_examples, base_rate = examples.selectExpr(
        "greatest(count(*), 1)", "coalesce(avg(int(grade > 0)), 0)"
    ).first()
    std_error = F.sqrt(
        base_rate * (1 - base_rate) * (1 - F.col("texts") / n_examples) / F.col("texts")
    )
    return (
        examples.selectExpr("grade", "explode(terms) AS term")
        .groupBy("term")
        .agg(*aliased_exprs(texts="count(*)", flagged="avg(int(grade > 0))"))
        .where("texts > 1")
        .withColumn("evidence", F.try_divide(F.col("flagged") - base_rate, std_error))
    )


def _select_top_terms(term_stats: DataFrame, max_terms: int) -> list[str]:
    return [
        row.term
        for row in term_stats.orderBy(F.desc("evidence"), "term").take(max_terms)
    ]


def _distinct_terms(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the batch's term vocabulary and, for each text, the indices of its distinct terms."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = split_words(normalized, SPLIT_NON_ALNUM_LOWER)
    vocabulary = words.vocabulary.cast(pa.string())
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocabulary, 0, STEM_LENGTH), "*", ""
    ).dictionary_encode()
    term_ids = np.column_stack(
        [words.ids, len(vocabulary) + stems.indices.to_numpy()[words.ids]]
    ).ravel()
    ids_per_text = distinct_per_text(term_ids, words.owners.repeat(2), len(texts))

    terms = pa.concat_arrays(
        [vocabulary, stems.dictionary, pa.array(list(_BREVITY_TERMS))]
    )
    offsets = ids_per_text.offsets.to_numpy()
    short_text_ids, brevity_ids = np.nonzero(
        np.less.outer(np.diff(offsets), list(_BREVITY_TERMS.values()))
    )
    term_ids = np.insert(
        ids_per_text.values.to_numpy(),
        offsets[short_text_ids + 1],
        len(terms) - len(_BREVITY_TERMS) + brevity_ids,
    )
    return terms, pa.ListArray.from_arrays(
        offsets + np.searchsorted(short_text_ids, np.arange(len(offsets))), term_ids
    )


def _extract_terms(texts: pa.Array) -> dict[str, pa.Array]:
    terms, ids_per_text = _distinct_terms(texts)
    return {
        "terms": pa.ListArray.from_arrays(
            ids_per_text.offsets, terms.take(ids_per_text.values)
        )
    }


def _score_texts(model: SeverityModel, texts: pa.Array) -> dict[str, np.ndarray]:
    terms, ids_per_text = _distinct_terms(texts)
    feature_ids = (
        pc.index_in(terms, pa.array(list(model.weights), pa.string()))
        .fill_null(-1)
        .take(ids_per_text.values)
        .to_numpy()
    )
    # Sum the weights in model order so the floating-point result does not depend on other texts in the batch.
    features = distinct_per_text(
        feature_ids[feature_ids >= 0],
        ids_per_text.value_parent_indices().to_numpy()[feature_ids >= 0],
        len(texts),
    )
    weights = np.fromiter(model.weights.values(), float)[features.values.to_numpy()]
    scores = np.bincount(
        features.value_parent_indices().to_numpy(), weights, len(texts)
    )
    exceedance_probs = ordinal.exceedance_probabilities(
        scores, np.array(model.thresholds)
    )
    p_toxic = exceedance_probs.max(axis=1, initial=0.0)
    return {
        "expected_severity": exceedance_probs.sum(axis=1),
        "severity": (exceedance_probs > 0.5).sum(axis=1),
        "p_toxic": p_toxic,
        "toxic": p_toxic > 0.5,
    }
