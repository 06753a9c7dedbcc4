"""Quality filters with thresholds fitted per language and source.

Word length, punctuation and similar signals vary so much between languages and text types that a fixed
threshold either accepts low-quality text or drops a whole source. Instead, the signals of each language and
source are summarised in quantile sketches, and a document is rejected when it lies far outside its group's
interquartile range (IQR), using Tukey's fences. Unlike a percentile cutoff, this rejects nothing in a group
without outliers, and it is robust while each kind of low-quality text is less than a quarter of the group.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm import sketches
from claimloom.llm.frames import join_lookup, unique_column_name, with_text_results
from claimloom.llm.words import (
    SPLIT_LINES,
    SPLIT_WHITESPACE,
    WHITE_SPACE,
    WordBatch,
    run_start_mask,
    hash_ngrams,
    split_words,
    utf8_bytes,
)
from claimloom.sources.scratch import materialize

REPEAT_WINDOW = 8

_COUNTED_BYTES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WORD_METRICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_top_word",
    "n_echoes",
)


class Signal(NamedTuple):
    """A ratio of metrics that indicates low quality when unusually high or, if ``two_sided``, unusually low.

    Attributes:
        value: SQL expression for the ratio.
        least_spread: Lower bound on the IQR. Many signals are almost always 0 in clean text, and a single
            stray symbol must not make a document an outlier.
    """

    value: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("try_divide(word_chars, n_words)", 0.75, two_sided=True),
    "symbols": Signal("try_divide(n_symbols, n_words)", 0.04),
    "capitals": Signal("try_divide(n_capitals, word_chars)", 0.08),
    "punctuation": Signal("try_divide(n_punctuation, word_chars)", 0.05),
    "duplicate_lines": Signal("try_divide(n_dup_lines, n_lines)", 0.15),
    "top_word": Signal("try_divide(n_top_word, n_words)", 0.08),
    "echoes": Signal("try_divide(n_echoes, n_words)", 0.08),
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the quality filter.

    Attributes:
        min_words: Shorter texts fail the base rules, since their ratios are not meaningful.
        max_repeat_percent: Texts with a higher percentage of words in repeated windows fail the base rules.
        reach: IQR multiplier that sets how far the outlier bounds lie from the quartiles.
        min_documents: Smaller groups fall back to the bounds of their language, then to those of the corpus.
            If the corpus itself is smaller, only the base rules apply.
        signals: Signals to check for outliers, keyed by the name used to report a rejection.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    reach: float = 3.0
    min_documents: int = 30
    signals: Mapping[str, Signal] = field(default_factory=SIGNALS.copy)

    def base_failed(self) -> Column:
        return F.expr(
            f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the quality rules. Words are split on ASCII whitespace.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_top_word`` occurrences of the most
    frequent word, and ``n_echoes`` words equal to the previous word. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words inside an 8-word window
    that occurs more than once. ``n_symbols``, ``n_capitals`` and ``n_punctuation`` count ASCII characters.
    All metrics cover the full text without truncation and are 0 for null or empty text.
    """
    schema = ", ".join(f"{name} BIGINT" for name in (*_WORD_METRICS, *_COUNTED_BYTES))
    return with_text_results(docs, _compute_text_metrics, schema)


def sketch_signals(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal`` from documents that pass the base rules."""
    signal_map = F.create_map(
        *(
            part
            for name, s in rules.signals.items()
            for part in (F.lit(name), F.expr(s.value))
        )
    )
    valid_df = metrics_df.where(~rules.base_failed())
    signals = valid_df.select(
        "lang", "source", F.explode(signal_map).alias("signal", "value")
    )
    return sketches.build_sketches(signals, ["lang", "source", "signal"], "value")


def fit_outlier_bounds(
    signal_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``fences``, a map from signal to ``low`` and ``high`` bounds, for each sufficiently large group.

    The input may be a union of sketches from several tables. A group's ``scope`` is ``source`` for one
    language in one source, ``lang`` for a language across all sources, or ``corpus``.
    """
    group_cols = ["scope", "lang", "source"]
    scoped_sketches = signal_sketches.selectExpr(
        "stack(3, 'source', lang, source, 'lang', lang, NULL, 'corpus', NULL, NULL) AS (scope, lang, source)",
        "signal",
        "bucket",
        "count",
    )
    merged_sketches = sketches.merge(scoped_sketches, [*group_cols, "signal"])
    quartiles = sketches.estimate_quantiles(
        merged_sketches, [*group_cols, "signal"], lower=0.25, upper=0.75
    )
    bounds = F.coalesce(
        *(
            F.when(F.col("signal") == name, _outlier_bounds(s, rules.reach))
            for name, s in rules.signals.items()
        )
    )
    return materialize(
        quartiles.where(F.col("count") >= rules.min_documents)
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", bounds))).alias(
                "fences"
            )
        )
    )


def evaluate_quality(
    metrics_df: DataFrame, bounds_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``outliers`` (the names of out-of-bounds signals) and the ``kept`` flag.

    A null language or source forms its own group. Null or empty text fails the base rules. Bounds are
    inclusive. Duplicate rows are preserved and get the same result, and empty input gives empty output.
    """
    source_bounds_col = unique_column_name(metrics_df, "of_source")
    lang_bounds_col = unique_column_name(metrics_df, "of_lang")
    joined_df = metrics_df
    for scope, join_keys, name in (
        ("source", ["lang", "source"], source_bounds_col),
        ("lang", ["lang"], lang_bounds_col),
    ):
        lookup_df = bounds_df.where(F.col("scope") == scope).select(
            *join_keys, F.col("fences").alias(name)
        )
        joined_df = join_lookup(
            joined_df, lookup_df, {key: F.col(key) for key in join_keys}
        )
    corpus_bounds_json = (
        bounds_df.where("scope = 'corpus'")
        .select(F.max(F.to_json("fences")))
        .first()[0]
    )
    bounds = F.coalesce(
        source_bounds_col,
        lang_bounds_col,
        F.from_json(
            F.lit(corpus_bounds_json or "{}"), bounds_df.schema["fences"].dataType
        ),
    )

    outlier_exprs = (
        F.when(
            ~F.expr(signal.value).between(bounds[name]["low"], bounds[name]["high"]),
            name,
        )
        for name, signal in rules.signals.items()
    )
    return (
        joined_df.withColumns(
            {
                "base_failed": rules.base_failed(),
                "outliers": F.array_compact(F.array(*outlier_exprs)),
            }
        )
        .withColumn("kept", F.expr("NOT base_failed AND size(outliers) = 0"))
        .drop(source_bounds_col, lang_bounds_col)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their metrics, using bounds fitted on ``docs``.

    The texts are scanned twice, once to fit and once to filter, and are not materialized in between.
    """
    metrics_df = with_quality_metrics(docs)
    bounds_df = fit_outlier_bounds(sketch_signals(metrics_df, rules), rules)
    return evaluate_quality(metrics_df, bounds_df, rules).where("kept")


def _outlier_bounds(signal: Signal, iqr_multiplier: float) -> Column:
    margin = iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), F.lit(signal.least_spread)
    )
    low = F.col("lower") - margin if signal.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (F.col("upper") + margin).alias("high"))


def _compute_text_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)

    def count_bytes(byte_set: bytes) -> np.ndarray:
        mask = np.frombuffer(
            data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    words = split_words(texts, SPLIT_WHITESPACE)
    lines = split_words(texts, SPLIT_LINES)
    word_text_indices, word_counts = _count_ids_per_text(words.owners, words.ids)
    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, word_text_indices, word_counts)
    repeats_previous = ~run_start_mask(words.ids) & ~run_start_mask(words.owners)

    has_word = pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]").to_numpy(
        zero_copy_only=False
    )[lines.ids]
    n_lines = np.bincount(lines.owners[has_word], minlength=len(texts))
    line_text_indices, _ = _count_ids_per_text(
        lines.owners[has_word], lines.ids[has_word]
    )
    return {
        "n_words": words.counts(),
        "word_chars": np.diff(offsets) - count_bytes(WHITE_SPACE + _CONTINUATION_BYTES),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(line_text_indices, minlength=len(texts)),
        "n_repeat_words": _count_repeated_words(words),
        "n_top_word": n_top_word,
        "n_echoes": np.bincount(words.owners[repeats_previous], minlength=len(texts)),
        **{name: count_bytes(byte_set) for name, byte_set in _COUNTED_BYTES.items()},
    }


def _count_ids_per_text(
    text_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, id) pair."""
    pairs = np.sort(text_indices << 32 | ids)
    run_starts = np.flatnonzero(run_start_mask(pairs))
    return pairs[run_starts] >> 32, np.diff(run_starts, append=len(pairs))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    starts = words.run_starts(REPEAT_WINDOW)
    window_hashes = hash_ngrams(words.hashes(), REPEAT_WINDOW)[starts] + words.owners[
        starts
    ].astype(np.uint64)
    sorted_hashes = np.sort(window_hashes)
    is_repeated = pc.is_in(
        window_hashes, pa.array(sorted_hashes[~run_start_mask(sorted_hashes)])
    )
    repeated_starts = starts[is_repeated.to_numpy(zero_copy_only=False)]
    newly_covered = np.minimum(
        np.diff(repeated_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        words.owners[repeated_starts], newly_covered, len(words.counts())
    ).astype(np.int64)
