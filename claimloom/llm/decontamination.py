"""Detect benchmark contamination in training documents by winnowing (Schleimer et al. 2003).

In each sliding window of a text, the word k-gram with the minimum hash is selected as a fingerprint.
Selection depends only on the window's contents, so two texts that share a window share a fingerprint.
Documents are joined to the benchmark on fingerprint, and each candidate is extended in both directions by
comparing the actual words. No shared window is missed, and hash collisions cannot cause false positives.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores case,
punctuation and line breaks.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.llm.frames import (
    alias_columns,
    broadcast_if_small,
    document_key,
    join_lookup,
    replace_texts,
)
from claimloom.llm.words import (
    SPLIT_NON_ALNUM_LOWER,
    WordBatch,
    run_start_mask,
    hash_ngrams,
    offsets_to_segment_ids,
    split_words,
)
from claimloom.sources.scratch import materialize

# A Bloom filter of benchmark fingerprints prunes most non-matching fingerprints before the join. It is capped
# at 32 MB; exceeding its capacity only raises the filter's false positive rate.
_BLOOM_BITS_PER_FINGERPRINT = 1024
_MAX_BLOOM_BITS = 2**28

_FINGERPRINT_SCHEMA = """n_words BIGINT, fingerprints ARRAY<STRUCT<
    width: BIGINT, fingerprint: BIGINT, position: BIGINT, before: ARRAY<BINARY>, onward: ARRAY<BINARY>>>"""


def find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``spans`` matching benchmark items for each row of ``docs``.

    A span has an ``item_id`` and zero-based word offsets ``start`` (inclusive) and ``end`` (exclusive).
    It is a maximal range in which every word falls in a window shared with that item. Spans are sorted.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. Texts are never truncated; null or empty texts have no
            words and no spans. Every row is returned, including duplicates and rows with a null id.
        benchmark: DataFrame with ``item_id`` and ``text``. Rows with the same id, including null, form one
            item. A text without words matches nothing, and an empty benchmark yields no spans.
        window: Number of consecutive words required for a match. Shorter items must match in full.
        gram: Number of words per fingerprint. Affects performance only.
    """
    fingerprinted_df, matches_df = _find_matches(docs, benchmark, window, gram)
    partition_cols = ["doc_id", "text_hash", "item_id"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        matches_df.distinct()
        .withColumn("opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True)))
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*partition_cols, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id", "text_hash")
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "end", "item_id"))).alias(
                "spans"
            )
        )
    )
    join_keys = {name: F.col(name) for name in document_key()}
    joined_df = join_lookup(
        fingerprinted_df.drop("fingerprints"), materialize(spans_df), join_keys
    )
    return joined_df.select(
        "doc_id", "n_words", F.coalesce("spans", F.array()).alias("spans")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Drop rows in which ``find_contaminated_spans`` finds a span, and return the rest unchanged."""
    _, matches_df = _find_matches(docs, benchmark, window, gram)
    return join_lookup(
        docs,
        materialize(matches_df.select(*document_key()).distinct()),
        document_key(),
        "left_anti",
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents and overlapping ranges covering every window shared with an item."""
    if not 1 <= gram <= window:
        raise ValueError("gram must be between 1 and window")
    items_df = replace_texts(
        benchmark.select("item_id", "text"),
        partial(_winnow_items, window, gram),
        _FINGERPRINT_SCHEMA,
    )
    index_df = materialize(
        items_df.select("item_id", F.inline("fingerprints")).drop("position").distinct()
    )
    n_fingerprints, widths = index_df.select(
        F.count("*"), F.collect_set("width")
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index_df, n_fingerprints)
    )

    winnow = partial(_winnow_documents, sorted(widths) or [window], gram, bloom_filter)
    fingerprinted_df = materialize(
        replace_texts(
            docs.select(*alias_columns(document_key()), "text"),
            winnow,
            _FINGERPRINT_SCHEMA,
        )
    )
    candidates_df = fingerprinted_df.select(
        "doc_id", "text_hash", F.inline("fingerprints")
    ).join(
        broadcast_if_small(index_df).withColumnsRenamed(
            {"before": "item_before", "onward": "item_onward"}
        ),
        ["width", "fingerprint"],
    )
    extended_df = candidates_df.selectExpr(
        "*",
        f"position - {_common_prefix_length('before', 'item_before')} AS start",
        f"position + {_common_prefix_length('onward', 'item_onward')} AS end",
    )
    return fingerprinted_df, extended_df.where("end - start >= width").select(
        "doc_id", "text_hash", "item_id", "start", "end"
    )


def _common_prefix_length(left: str, right: str) -> str:
    """Build a SQL expression for the length of the common prefix of two word arrays."""
    return f"(array_position(array_append(zip_with({left}, {right}, (a, b) -> a <=> b), false), false) - 1)"


def _build_bloom_filter(index_df: DataFrame, n_fingerprints: int) -> np.ndarray:
    n_cells = (
        min(
            1 << (n_fingerprints * _BLOOM_BITS_PER_FINGERPRINT + 63).bit_length(),
            _MAX_BLOOM_BITS,
        )
        // 64
    )
    nonzero_cells = (
        index_df.groupBy(F.expr(f"shiftright(fingerprint, 6) & {n_cells - 1} AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_cells, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


def _winnow_items(
    window: int, gram: int, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    words = split_words(texts, SPLIT_NON_ALNUM_LOWER)
    item_widths = np.clip(words.counts(), 1, window)
    widths = np.unique(item_widths).tolist()
    return _compute_fingerprints(
        words,
        widths,
        gram,
        lambda width, text_indices, _: item_widths[text_indices] == width,
    )


def _winnow_documents(
    widths: list[int], gram: int, sieve: Broadcast, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    def might_contain(
        _width: int, _text_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        cells = sieve.value[(hashes >> 6) & (len(sieve.value) - 1)]
        return ((cells >> (hashes & 63)) & 1).astype(bool)

    return _compute_fingerprints(
        split_words(texts, SPLIT_NON_ALNUM_LOWER), widths, gram, might_contain
    )


def _compute_fingerprints(
    words: WordBatch,
    widths: Iterable[int],
    gram: int,
    predicate: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> dict[str, np.ndarray | pa.Array]:
    """Compute each text's fingerprints for the given window widths, with the context words a window can cover."""
    word_hashes = words.hashes()
    fingerprint_chunks = []
    index_chunks = []
    for width in widths:
        ngram_size = min(gram, width)
        ngram_hashes = hash_ngrams(word_hashes, ngram_size).view(np.int64)
        idx = _sliding_window_argmin(
            ngram_hashes, words.run_starts(width), width - ngram_size + 1
        )
        idx = idx[predicate(width, words.owners[idx], ngram_hashes[idx])]
        position = idx - words.bounds[words.owners[idx]]
        remaining = words.bounds[words.owners[idx] + 1] - idx
        fields = {
            "width": np.full(len(idx), width),
            "fingerprint": ngram_hashes[idx],
            "position": position,
            "before": _word_lists(
                words, idx - 1, np.minimum(position, width - ngram_size), step=-1
            ),
            "onward": _word_lists(words, idx, np.minimum(remaining, width), step=1),
        }
        fingerprint_chunks.append(pa.record_batch(fields).to_struct_array())
        index_chunks.append(idx)
    idx = np.concatenate(index_chunks)
    order = np.argsort(idx, kind="stable")
    fingerprints = pa.ListArray.from_arrays(
        np.searchsorted(idx[order], words.bounds),
        pa.concat_arrays(fingerprint_chunks).take(order),
    )
    return {"n_words": words.counts(), "fingerprints": fingerprints}


def _sliding_window_argmin(
    values: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the distinct argmin indices of the windows beginning at ``starts``, taking the rightmost on ties."""
    min_values = values[: max(len(values) - window_size + 1, 0)].copy()
    offsets = np.zeros(len(min_values), np.int32)
    for offset in range(1, window_size):
        shifted = values[offset : offset + len(min_values)]
        np.maximum(offsets, (shifted <= min_values) * np.int32(offset), out=offsets)
        np.minimum(min_values, shifted, out=min_values)
    min_indices = starts + offsets[starts]
    return min_indices[run_start_mask(min_indices)]


def _word_lists(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray, step: int
) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(lengths))
    segment_ids = offsets_to_segment_ids(offsets)
    word_indices = starts[segment_ids] + step * (
        np.arange(offsets[-1]) - offsets[segment_ids]
    )
    return pa.ListArray.from_arrays(
        offsets, words.vocabulary.take(words.ids[word_indices])
    )
