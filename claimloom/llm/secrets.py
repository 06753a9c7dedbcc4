"""Credential detection in text using only SQL functions.

A high-recall regex extracts candidates: long tokens with digits or mixed case, and assigned values. Most are
checksums, identifiers, numbers or placeholders. A random forest trained on manually labelled findings filters
out these false positives using each candidate's length, character transitions, dictionary word coverage,
document path and surrounding words.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.sql import aliased_exprs, is_in
from claimloom.llm.forest import Forest, fit_forest
from claimloom.llm.frames import alias_columns, document_key, with_struct_fields
from claimloom.llm.sampling import bounded_sample
from claimloom.sources.scratch import materialize

CONTEXT_CHARS = 40

_TOKEN = "[A-Za-z0-9+/_-]"
_ASSIGNED_VALUE = r"""(?<=[=:] ?["']|\w=)[^\s"'&;,]{8,}+"""
_LONG_TOKEN = rf"(?<!{_TOKEN})(?={_TOKEN}{{16}})(?={_TOKEN}*?(?:[0-9]|[a-z][A-Z])){_TOKEN}++(?!=[^\s=])=?=?"
_CANDIDATE = rf"(?=\S{{8}})(?:{_ASSIGNED_VALUE}|{_LONG_TOKEN})"

_SHORTEST_WORD, _LONGEST_WORD = 4, 12
_WORD = f"[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}"

# Keywords that tend to appear near credentials, near false positives, and in test or config paths.
_CREDENTIAL_WORDS = "token|secret|passw(?:or)?d|pwd|(?:api)?key|credentials?|bearer|auth(?:orization)?|private"
_HARMLESS_WORDS = "commit|sha|md|checksum|digest|hash|etag|uuid|id|revision|integrity|example|sample|dummy"
_TEST_PATHS = "tests?|fixtures?|mocks?|examples?|samples?|docs?|readme"
_CONFIG_PATHS = "env|conf(?:ig)?|settings|deploy|secrets?|ya?ml|properties|ini"


def _has_word(text_sql: str, word_pattern: str, then: str = "") -> str:
    return f"{text_sql} RLIKE r'(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))(?i:{word_pattern})(?![a-z]){then}'"


def _match_ratio(pattern: str) -> str:
    return f"regexp_count(candidate, r'{pattern}') / greatest(length(candidate), 1)"


_FEATURES = {
    "length": "length(candidate)",
    "class_changes": _match_ratio(
        "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
    ),
    "letter_digit_changes": _match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
    "repeats": _match_ratio(r"(.)(?=\1)"),
    "digits": _match_ratio("[0-9]"),
    "separators": _match_ratio("[^A-Za-z0-9]"),
    "dictionary_coverage": "coverage",
    "test_path": _has_word("path", _TEST_PATHS),
    "config_path": _has_word("path", _CONFIG_PATHS),
    "named_credential": _has_word("before", _CREDENTIAL_WORDS, then="[^A-Za-z]*$"),
    "named_harmless": _has_word("before", _HARMLESS_WORDS, then="[^A-Za-z]*$"),
    "near_credential": _has_word("concat(before, ' ', after)", _CREDENTIAL_WORDS),
    "near_harmless": _has_word("concat(before, ' ', after)", _HARMLESS_WORDS),
    "assigned": r"before RLIKE r'[=:]\W{0,3}$'",
}


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: Sequence[str]


def find_frequent_words(docs: DataFrame, max_words: int = 3000) -> list[str]:
    """Build a dictionary of the most frequent words of 4 to 12 ASCII letters across the whole corpus."""
    words = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(rf"(?i)\b{_WORD}+\b"), 0)).alias(
            "word"
        )
    )
    word_counts = words.groupBy(F.lower("word").alias("word")).count()
    return [
        row.word for row in word_counts.orderBy(F.desc("count"), "word").take(max_words)
    ]


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Extract each ``candidate`` with its ``doc_id``, ``path``, ``start`` and ``before`` and ``after`` context.

    ``start`` is a zero-based character offset. Context stops at adjacent candidates. Texts are scanned in full,
    and null or empty text has no candidates. Input rows are deduplicated by id, path and text.
    """
    matches_df = docs.select(
        *alias_columns(document_key()),
        F.col(path_col).cast("string").alias("path"),
        "text",
    )
    matches_df = with_struct_fields(
        matches_df,
        F.struct(
            F.regexp_extract_all("text", F.lit(_CANDIDATE), 0).alias("candidates")
        ),
    )
    matches_df = matches_df.where("size(candidates) > 0").withColumn(
        "gaps", F.split("text", _CANDIDATE)
    )
    key_cols = ["doc_id", "text_hash", "path"]
    candidates = matches_df.select(
        *key_cols, "gaps", F.posexplode("candidates").alias("number", "candidate")
    ).select(
        *key_cols,
        "number",
        "candidate",
        *aliased_exprs(
            before=f"right(gaps[number], {CONTEXT_CHARS})",
            after=f"left(gaps[number + 1], {CONTEXT_CHARS})",
            advance="length(gaps[number]) + length(candidate)",
        ),
    )
    start_offset = F.sum("advance").over(
        Window.partitionBy(*key_cols).orderBy("number")
    ) - F.length("candidate")
    return candidates.distinct().select(
        "doc_id", "path", start_offset.alias("start"), "candidate", "before", "after"
    )


def fit_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str],
    max_rows: int = 20_000,
    n_trees: int = 25,
    depth: int = 8,
) -> SecretFilter:
    """Train a filter on ``find_candidates`` rows labelled with ``is_secret``, skipping null labels.

    At most ``max_rows`` findings are sampled by hash. With no labelled findings, the filter keeps every candidate.
    Dictionary entries that are not words of 4 to 12 ASCII letters are ignored.
    """
    words = sorted(
        {word.lower() for word in dictionary if re.fullmatch(_WORD, word.lower())}
    )
    labelled_df = findings.select(
        "candidate", "path", "before", "after", F.col("is_secret").alias("label")
    )
    training_df = materialize(
        bounded_sample(labelled_df.where("label IS NOT NULL"), max_rows)
    )
    return SecretFilter(
        fit_forest(materialize(_with_features(training_df, words)), n_trees, depth),
        words,
    )


def score_candidates(
    candidates: DataFrame, model: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Add the model's ``score`` and ``is_secret`` (``score >= threshold``). Null inputs are treated as empty strings."""
    features_df = _with_features(candidates, model.dictionary)
    scored_df = with_struct_fields(
        features_df,
        F.struct(model.forest.probability(F.col("features")).alias("score")),
    )
    return scored_df.drop("features").withColumn(
        "is_secret", F.col("score") >= threshold
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``start``, ``length``, ``preview``, ``score`` and ``is_secret`` per candidate.

    The preview contains only the first two characters to avoid leaking secrets. Documents without candidates
    produce no rows; see ``find_candidates`` for how null, empty and duplicate input is handled.
    """
    scored_df = score_candidates(find_candidates(docs, path_col), model, threshold)
    redacted_cols = aliased_exprs(
        length="length(candidate)", preview="left(candidate, 2)"
    )
    return scored_df.select(
        "doc_id", "path", "start", *redacted_cols, "score", "is_secret"
    )


def _with_features(candidates: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    features_sql = ", ".join(f"double({feature})" for feature in _FEATURES.values())
    coalesced_inputs = {
        name: f"coalesce({name}, '')"
        for name in ("candidate", "path", "before", "after")
    }
    return (
        candidates.select(
            F.struct("*").alias("finding"), *aliased_exprs(**coalesced_inputs)
        )
        .withColumn(
            "coverage",
            F.expr(
                f"{_count_dictionary_chars(dictionary)} / greatest(length(candidate), 1)"
            ),
        )
        .selectExpr("finding.*", f"explode(array(array({features_sql}))) AS features")
    )


def _count_dictionary_chars(dictionary: Sequence[str]) -> str:
    """Build SQL that counts the candidate's characters covered by a dictionary word.

    The letter sequences at all offsets are extracted in one pass, so the cost stays linear in candidate length.
    """
    substrings_sql = (
        f"regexp_extract_all(lower(candidate), '(?=([a-z]{{0,{_LONGEST_WORD}}}))')"
    )
    is_word_sql = (
        f"size <= length(start) AND {is_in('left(start, size)', dictionary or [' '])}"
    )
    longest_match_sql = f"array_max(filter(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), size -> {is_word_sql}))"
    return f"""aggregate(
        transform({substrings_sql}, start -> {longest_match_sql}), struct(0 AS covered, 0 AS ahead),
        (so_far, word) -> struct(
            so_far.covered + int(greatest(word, so_far.ahead) > 0) AS covered,
            greatest(word, so_far.ahead, 1) - 1 AS ahead)).covered"""
