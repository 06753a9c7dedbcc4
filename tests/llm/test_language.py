"""Tests for language identification against a reference implementation and on held-out documents."""

import tracemalloc
import unicodedata
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm.language import (
    LanguageProfiles,
    _count_ngrams_by_language,
    _decode_ngram,
    identify_languages,
    fit_language_profiles,
)
from claimloom.llm.queries import language_predictions
from tests.llm.corpus import (
    SCHEMA,
    make_document,
    make_documents_df,
    make_edge_case_documents,
    prose,
)
from tests.support.tables import collect_rows

PROFILE_SIZE = 50
# Synthetic texts built from letters, a combining mark and separators.
TEXTS = st.none() | st.text("aAbİ漢𐐀\u0301 1.\n\0😀", max_size=12)


def reference_ngram_counts(*texts: str | None) -> Counter:
    word_counts, ngram_counts = Counter(), Counter()
    for text in texts:
        if any(map(str.isalpha, text or "")):
            word_counts.update(
                "".join(
                    c.lower()[0] if unicodedata.category(c)[0] in "LM" else " "
                    for c in text
                ).split()
            )
    for word, count in word_counts.items():
        padded = f" {word} "
        for ngram in (
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        ):
            ngram_counts[ngram] += count
    del ngram_counts[" "]
    return ngram_counts


def reference_profile(*texts: str | None) -> list[str]:
    counts = reference_ngram_counts(*texts)
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:PROFILE_SIZE]


def reference_prediction(
    text: str | None, profiles: dict[str, list[str]]
) -> tuple[str, float]:
    doc_profile = reference_profile(text)
    if not doc_profile:
        return "und", 0.0
    distance, language = min(
        (
            sum(
                abs(ngrams.index(ngram) - rank) if ngram in ngrams else PROFILE_SIZE
                for rank, ngram in enumerate(doc_profile)
            ),
            language,
        )
        for language, ngrams in profiles.items()
    )
    return language, 1 - distance / (PROFILE_SIZE * len(doc_profile))


def test_profiles_and_predictions_match_reference(spark):
    rows = make_edge_case_documents() + [
        make_document(1, prose(1, 200, "При вет мир ска зал но"), "ru"),
        make_document(2, prose(2, 200, "कि ता ब है में"), "hi"),
        make_document(3, "Мир сказал: İ x", None),
        make_document(4, "ξ", None),
    ]
    expected = {
        lang: reference_profile(*(row["text"] for row in rows if row["lang"] == lang))
        for lang in ("en", "hi", "ru")
    }
    profiles = fit_language_profiles(make_documents_df(spark, rows), PROFILE_SIZE)
    assert profiles.grams == expected
    predicted = collect_rows(
        identify_languages(make_documents_df(spark, rows), profiles)
    )
    assert len(predicted) == len(rows)
    for row in predicted:
        assert (row["lang_pred"], row["score"]) == pytest.approx(
            reference_prediction(row["text"], expected)
        )


@settings(deadline=None, database=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["", "de", "en"]), TEXTS), max_size=8))
def test_ngram_counts_match_reference(rows):
    batch = pa.RecordBatch.from_pylist(
        [make_document(None, text, lang) for lang, text in rows], SCHEMA
    )
    actual = [
        row
        for output_batch in _count_ngrams_by_language([batch])
        for row in output_batch.to_pylist()
    ]
    assert sorted(
        (row["lang"], _decode_ngram(row["gram"]), row["uses"]) for row in actual
    ) == sorted(
        (lang, ngram, count)
        for lang in dict(rows)
        for ngram, count in reference_ngram_counts(
            *(text for doc_lang, text in rows if doc_lang == lang)
        ).items()
    )


@pytest.mark.parametrize("n_letters", [3, 1020, 1021, 20_000])
def test_ngrams_do_not_cross_document_boundaries_for_any_alphabet_size(
    spark, n_letters
):
    # Synthetic texts: consecutive ideographs, and duplicate texts with and without blank ones between them.
    ideographs = "".join(chr(0x4E00 + offset) for offset in range(n_letters))
    texts = [
        None,
        "a",
        "a",
        "",
        "a",
        "\u0301",
        None,
        "aaa",
        "aaa",
        ideographs,
        ideographs[-3:] * 2,
        "12",
        "a",
    ]
    rows = [
        make_document(1, text, ("xx", "yy")[index % 2])
        for index, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMA)).coalesce(1)
    expected = {
        "xx": reference_profile(*texts[::2]),
        "yy": reference_profile(*texts[1::2]),
    }
    profiles = fit_language_profiles(docs, PROFILE_SIZE)
    assert profiles.grams == expected
    predicted = (
        identify_languages(docs, profiles).select("lang_pred", "score").collect()
    )
    assert predicted == [reference_prediction(text, expected) for text in texts]


@pytest.mark.parametrize("repeats", [2**8 + 1, 2**16 + 1])
def test_high_frequency_ngrams_keep_their_rank(spark, repeats):
    text = f"{'z' * repeats} {'b' * 40} a a"
    profiles = LanguageProfiles(
        PROFILE_SIZE, {"aa": reference_profile("a"), "zz": reference_profile(text)}
    )
    predicted = identify_languages(
        make_documents_df(spark, [make_document(1, text)]), profiles
    )
    assert predicted.select("lang_pred", "score").first() == ("zz", 1)


def test_ngram_counting_peak_memory_is_bounded_per_character():
    rows = [make_document(doc_id, prose(doc_id, 500)) for doc_id in range(200)]
    batch = pa.RecordBatch.from_pylist(rows, SCHEMA)
    tracemalloc.start()
    try:
        list(_count_ngrams_by_language([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40 * sum(row["n_chars"] for row in rows)


def test_ties_are_broken_alphabetically_by_language(spark):
    profiles = LanguageProfiles(PROFILE_SIZE, {"zz": ["a"], "aa": ["a"]})
    assert (
        identify_languages(make_documents_df(spark, [make_document(1, "a")]), profiles)
        .first()
        .lang_pred
        == "aa"
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    profiles = fit_language_profiles(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), profiles).count() == 0
    predicted = identify_languages(
        make_documents_df(spark, [make_document(1, "text")]), profiles
    )
    assert predicted.select("lang_pred", "score").first() == ("und", 0)


def test_held_out_accuracy_meets_threshold(spark, sample, sample_documents):
    predicted = collect_rows(language_predictions(spark, sample))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predicted
    )
    is_correct = [
        row["lang_pred"] == sample_documents[row["doc_id"]]["lang"]
        for row in predicted
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
