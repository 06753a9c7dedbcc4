"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle 1994).

A profile lists the most frequent n-grams of one to three characters, most frequent first. Words are
lower-cased and padded with a space; any character other than a letter or combining mark is a separator.
The out-of-place distance from a document to a language sums the rank difference of each n-gram in the
document's profile. The language with the smallest distance is predicted.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.frames import limit_arrow_batch_size, with_text_results
from claimloom.llm.words import run_start_mask, offsets_to_segment_ids, iter_text_slices

UNDETERMINED = "und"

# An n-gram is packed into one integer: three 21-bit code points, right-padded with zeros.
_CODE_BITS = 21
_SHIFTS = (2 * _CODE_BITS, _CODE_BITS, 0)
# In a batch's alphabet, index 0 is padding and index 1 is the space.
_SPACE = 1


@dataclass(frozen=True)
class LanguageProfiles:
    """Each language's top ``size`` n-grams in rank order. ``size`` is also the penalty for a missing n-gram."""

    size: int
    grams: Mapping[str, Sequence[str]]


def fit_language_profiles(
    labelled_docs: DataFrame, size: int = 400, max_languages: int = 1000
) -> LanguageProfiles:
    """Count the n-grams in ``text`` per ``lang`` and keep each language's most frequent ones.

    Rows with a null language or no letters are ignored, and duplicate rows are each counted. Frequency ties
    are broken by code point. The profiles are collected to the driver, so more than ``max_languages``
    languages raises a ``ValueError``.
    """
    limit_arrow_batch_size(labelled_docs.sparkSession)
    counts = (
        labelled_docs.where("lang IS NOT NULL")
        .select(F.col("lang").cast("string"), "text")
        .mapInArrow(_count_ngrams_by_language, "lang STRING, gram BIGINT, uses BIGINT")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    )
    profiles = (
        counts.withColumn("rank", rank)
        .where(F.col("rank") <= size)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "gram")))["gram"])
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(profiles) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    return LanguageProfiles(
        size,
        {lang: [_decode_ngram(gram) for gram in grams] for lang, grams in profiles},
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the nearest language as ``lang_pred``, and a ``score`` from 0 (no overlap) to 1 (identical ranks).

    The prediction uses the full text and no other column. If the text is null or has no letters, or there are
    no profiles, the result is ``und`` with score 0. Ties are broken by language name in code point order. Rows
    are processed independently with no shuffle, so duplicate rows and empty inputs need no special handling.
    """
    languages = sorted(profiles.grams)
    encoded_profiles = [
        [_number(gram) for gram in profiles.grams[language]] for language in languages
    ]
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        [np.array(profile, np.int64) for profile in encoded_profiles]
    )
    kernel = partial(_predict_language, languages, broadcast_profiles, profiles.size)
    return with_text_results(docs, kernel, "lang_pred STRING, score DOUBLE")


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            languages = batch["lang"][text_slice].dictionary_encode()
            texts_by_language = [[] for _ in languages.dictionary]
            for language_id, text in zip(
                languages.indices.to_numpy(),
                _blank_letterless_texts(batch["text"][text_slice]),
            ):
                texts_by_language[language_id].append(text)
            alphabet, language_ids, codes, counts = _count_ngrams(
                [" ".join(texts) for texts in texts_by_language]
            )
            grams = _to_code_points(codes, alphabet)
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(language_ids),
                    "gram": grams,
                    "uses": counts,
                }
            )


def _predict_language(
    languages: list[str], profiles: Broadcast, size: int, texts: pa.Array
) -> dict[str, np.ndarray]:
    alphabet, text_ids, codes, counts = _count_ngrams(_blank_letterless_texts(texts))
    frequency_order = np.lexsort(
        [_downcast_counts(counts.max(initial=0) - counts), _downcast_counts(text_ids)]
    )
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    ranks = np.arange(len(text_ids)) - offsets[text_ids]
    in_profile = ranks < size
    encoded = pa.array(codes[frequency_order[in_profile]]).dictionary_encode()
    grams = _to_code_points(encoded.dictionary.to_numpy(), alphabet)
    gram_ids = encoded.indices.to_numpy().astype(np.intp)
    ranks = ranks[in_profile].astype(np.int32)
    profile_starts = np.flatnonzero(ranks == 0)

    # Language id 0 means undetermined. Its distance exceeds the maximum, so any real language replaces it.
    max_distance = size * np.minimum(np.diff(offsets), size)
    best_language_id = np.zeros(len(texts), np.int64)
    best_distance = max_distance + 0.5
    for language_id, profile in enumerate(profiles.value, start=1):
        language_ranks = (
            pc.index_in(grams, pa.array(profile)).fill_null(2 * size).to_numpy()
        )
        rank_diffs = np.minimum(np.abs(language_ranks.take(gram_ids) - ranks), size)
        distance = np.full(len(texts), np.inf)
        distance[max_distance > 0] = np.add.reduceat(
            rank_diffs, profile_starts, dtype=np.int64
        )
        best_language_id[distance < best_distance] = language_id
        best_distance = np.minimum(best_distance, distance)
    return {
        "lang_pred": np.array([UNDETERMINED, *languages], object)[best_language_id],
        "score": np.where(
            best_language_id > 0, 1 - best_distance / np.maximum(max_distance, 1), 0.0
        ),
    }


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest dtype that fits. NumPy sorts dtypes of up to 16 bits in linear time."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def _blank_letterless_texts(texts: pa.Array) -> list[str]:
    """Replace texts that are null or have no letters with empty strings."""
    return [
        text if any(map(str.isalpha, text or "")) else "" for text in texts.to_pylist()
    ]


def _count_ngrams(
    texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and parallel arrays of text ids, n-gram codes and counts, sorted by text and n-gram.

    Only the three-character windows are sorted. Windows with a common prefix are then adjacent, so the count
    of any n-gram is the length of the run of windows that start with it.
    """
    alphabet, letter_indices, offsets = _encode_texts(texts)
    bits = _bits_per_letter(alphabet)
    windows, window_offsets = _sorted_windows(letter_indices, offsets, bits)
    runs = (
        _find_ngram_runs(windows, window_offsets, bits, length) for length in (1, 2, 3)
    )
    starts, codes, counts = map(np.concatenate, zip(*runs))
    order = np.argsort(starts, kind="stable")
    codes, counts = codes[order], counts[order]
    return (
        alphabet,
        offsets_to_segment_ids(np.searchsorted(starts, offsets, sorter=order)),
        codes,
        counts,
    )


def _sorted_windows(
    letter_indices: np.ndarray, offsets: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's windows and return the value and start offset of each run, plus a final end offset."""
    windows = (
        letter_indices[:-2] << bits | letter_indices[1:-1]
    ) << bits | letter_indices[2:]
    for start, end in pairwise(offsets.tolist()):
        windows[start:end].sort()
    run_starts = np.flatnonzero(run_start_mask(windows))
    return windows[run_starts], np.append(run_starts, len(windows))


def _find_ngram_runs(
    windows: np.ndarray, offsets: np.ndarray, bits: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, n-gram code and size of each run of sorted windows sharing a ``length``-character prefix.

    Only n-grams within a single padded word are kept. Each text's first sorted window starts with two spaces,
    so a valid run never crosses into the next text.
    """
    padding_bits = (3 - length) * bits
    prefixes = windows >> padding_bits << padding_bits
    run_indices = np.flatnonzero(run_start_mask(prefixes))
    starts = offsets[run_indices]
    codes = prefixes[run_indices]
    first_nonspace, second_nonspace, _ = (
        indices != _SPACE for indices in _unpack_letter_indices(codes, bits)
    )
    valid_runs = np.flatnonzero(
        {1: first_nonspace, 2: first_nonspace | second_nonspace, 3: second_nonspace}[
            length
        ]
    )
    return (
        starts[valid_runs],
        codes[valid_runs],
        np.diff(starts, append=offsets[-1])[valid_runs],
    )


def _encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, the space-padded texts encoded as alphabet indices, and the text offsets."""
    # Two extra trailing spaces complete the windows of the last text.
    code_points = np.frombuffer(
        f" {'  '.join(texts)}   ".encode("utf-32-le"), np.uint32
    )
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalised = [
        ord(c.lower()[0] if unicodedata.category(c)[0] in "LM" else " ")
        for c in map(chr, unique_code_points)
    ]
    alphabet, indices = np.unique([0, *normalised], return_inverse=True)
    index_lookup = np.zeros(
        unique_code_points[-1] + 1,
        np.int32 if 3 * _bits_per_letter(alphabet) < 32 else np.int64,
    )
    index_lookup[unique_code_points] = indices[1:]
    return (
        alphabet,
        index_lookup.take(code_points),
        np.cumsum([0, *(len(text) + 2 for text in texts)]),
    )


def _bits_per_letter(alphabet: np.ndarray) -> int:
    return len(alphabet).bit_length()


def _unpack_letter_indices(codes: np.ndarray, bits: int) -> list[np.ndarray]:
    """Return the alphabet indices of the first, second and third character of each n-gram."""
    return [(codes >> position * bits) & ((1 << bits) - 1) for position in (2, 1, 0)]


def _to_code_points(codes: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """Convert batch-local n-gram codes to packed code points, which are comparable across batches."""
    return sum(
        alphabet[indices] << shift
        for indices, shift in zip(
            _unpack_letter_indices(codes, _bits_per_letter(alphabet)), _SHIFTS
        )
    )


def _decode_ngram(gram: int) -> str:
    return "".join(
        chr(gram >> shift & (1 << _CODE_BITS) - 1) for shift in _SHIFTS
    ).rstrip("\0")


def _number(gram: str) -> int:
    return sum(ord(character) << shift for character, shift in zip(gram, _SHIFTS))
