"""Vectorized word splitting and word n-gram hashing on the UTF-8 bytes of a batch of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

WHITE_SPACE = b" \t\n\v\f\r"

_SEPARATOR = ord("\n")
_SLICE_BYTES = 2**21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _make_split_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps all separators to one byte and optionally lower-cases A-Z."""
    table = bytes.maketrans(separators, bytes([_SEPARATOR]) * len(separators))
    return table.lower() if fold_case else table


SPLIT_LINES = _make_split_table(b"\n", fold_case=False)
SPLIT_WHITESPACE = _make_split_table(WHITE_SPACE, fold_case=False)
SPLIT_WHITESPACE_LOWER = _make_split_table(WHITE_SPACE, fold_case=True)
# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
SPLIT_NON_ALNUM_LOWER = _make_split_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), fold_case=True
)


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    Attributes:
        vocabulary: The distinct words.
        ids: The vocabulary index of each word.
        owners: The index of the text that each word belongs to.
        bounds: The start offset of each text's words, followed by the total word count.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        vocabulary_hashes = map(
            xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocabulary_hashes, np.uint64, len(self.vocabulary))[self.ids]

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start indices of the n-grams of ``length`` words that do not cross a text boundary."""
        end_text_ids = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_ids)] == end_text_ids)


def split_words(texts: pa.Array, split_table: bytes) -> WordBatch:
    """Split texts into words using one of the ``SPLIT_*`` tables. A null text has no words."""
    data, text_offsets = utf8_bytes(texts)
    translated = np.frombuffer(data.translate(split_table), np.uint8)
    is_word_byte = translated != _SEPARATOR
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = translated[is_word_byte]
    byte_offsets = np.append(
        np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
    return WordBatch(
        words.dictionary,
        words.indices.to_numpy(),
        offsets_to_segment_ids(word_offsets),
        word_offsets,
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of each window of ``length`` consecutive hashes, indexed by start position."""
    ngram_hashes = hashes[: max(len(hashes) - length + 1, 0)].copy()
    for offset in range(1, length):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes


def distinct_per_text(
    values: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return each text's distinct 64-bit values in ascending order. ``text_ids`` must be non-decreasing."""
    values = values.astype(np.int64)
    for segment in np.split(values, np.searchsorted(text_ids, np.arange(1, n_texts))):
        segment.sort()
    is_first = run_start_mask(values) | run_start_mask(text_ids)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids[is_first], np.arange(n_texts + 1)), values[is_first]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Convert segment offsets to the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and the byte offsets that delimit each text."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_texts) + 1, binary_texts.offset * 8
    )
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over slices of about 2 MB of whole texts, keeping working memory independent of batch size."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(run_start_mask(np.cumsum(lengths) // _SLICE_BYTES)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
