"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Each document is represented by its set of word n-grams, as 64-bit hashes. Words are split on ASCII whitespace,
and only A to Z are lower-cased. A text shorter than the shingle length forms a single shingle. A text that is
null or has no words has an empty set and matches nothing. Two documents match when the similarity of their
sets is greater than or equal to the threshold.

Two lossless optimisations reduce the input to the join (``set_join``): identical sets are deduplicated, and
texts shown to have too many shingles unique to them to reach the threshold are pruned.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from claimloom.functions.sql import aliased_exprs
from claimloom.llm import set_join
from claimloom.llm.frames import (
    alias_columns,
    document_key,
    join_lookup,
    releasing_shuffles,
    replace_texts,
    unique_column_name,
    with_text_results,
)
from claimloom.llm.words import (
    SPLIT_WHITESPACE_LOWER,
    distinct_per_text,
    hash_ngrams,
    split_words,
)
from claimloom.operators.core.graphs import connected_components
from claimloom.operators.core.grouping import join_summary
from claimloom.sources.scratch import materialize

# Pruning samples a fraction of the hash range: the allowed share of unmatched shingles plus this many
# percentage points. A larger margin costs more and prunes more texts, but does not change the result.
_PRUNING_MARGIN = 20

# Documents are ordered by id, nulls last.
_DOCUMENT_ORDER = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``leads`` for each row.

    A group is a connected component of matching documents. Its representative, flagged by ``leads``, has the
    smallest ``doc_id``, which is also the ``component_id``. Texts are compared in full regardless of length,
    and duplicate rows are preserved. A row with a null id is grouped by text as usual, but is the
    representative only if all ids in its group are null. Sharing an id does not make rows match. Empty input
    produces an empty result.
    """
    with releasing_shuffles(docs.sparkSession):
        doc_digests, shingle_sets = _build_shingle_sets(docs, shingle_words, percent)
        components = connected_components(
            set_join.find_spanning_edges(shingle_sets, percent)
        ).withColumnRenamed("node", "set_id")
    classes = (
        _group_identical_sets(doc_digests)
        .join(components, "set_id", "left")
        .withColumn("root", F.coalesce("root", "set_id"))
    )
    representatives = classes.groupBy("root").agg(F.min("first").alias("leader"))
    return (
        join_summary(
            doc_digests, join_summary(classes, representatives, ["root"]), ["digest"]
        )
        .withColumn("leader", F.expr(f"coalesce(leader, {_DOCUMENT_ORDER})"))
        .select(
            *document_key(),
            "n_shingles",
            *aliased_exprs(
                component_id="leader.doc_id", leads=f"leader = {_DOCUMENT_ORDER}"
            ),
        )
    )


def find_near_duplicate_pairs(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc_id`` and ``class_id``, and all matching class pairs as ``left``, ``right`` and ``jaccard``.

    A class contains the documents with identical shingle sets and is identified by their smallest id. Large
    groups of near-duplicates produce many pairs; ``find_near_duplicate_groups`` avoids enumerating them.
    """
    with releasing_shuffles(docs.sparkSession):
        doc_digests, shingle_sets = _build_shingle_sets(docs, shingle_words, percent)
        classes = materialize(
            _group_identical_sets(doc_digests).selectExpr(
                "digest", "set_id", "first.doc_id AS class_id"
            )
        )
        pairs = materialize(set_join.find_similar_sets(shingle_sets, percent))
    for side in ("left", "right"):
        pairs = pairs.join(
            classes.selectExpr(f"set_id AS {side}", f"class_id AS {side}_class"), side
        )
    members = join_summary(doc_digests, classes, ["digest"]).selectExpr(
        "doc_id", "coalesce(class_id, doc_id) AS class_id"
    )
    sorted_pair = "array_sort(array(left_class, right_class))"
    return members, pairs.selectExpr(
        f"{sorted_pair}[0] AS left", f"{sorted_pair}[1] AS right", "jaccard"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep exactly one unmodified copy of each group's representative from ``find_near_duplicate_groups``."""
    groups = find_near_duplicate_groups(docs, shingle_words, percent)
    duplicate_keys = materialize(
        groups.groupBy(*document_key(), "leads").count().where("NOT leads OR count > 1")
    )
    unique_docs = join_lookup(
        docs, duplicate_keys.select(*document_key()), document_key(), "left_anti"
    )
    representative_copies = join_lookup(
        docs,
        duplicate_keys.where("leads").select(*document_key()),
        document_key(),
        "left_semi",
    )
    row_number_col = unique_column_name(docs, "copy")
    window = Window.partitionBy(*document_key().values()).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    return unique_docs.union(
        representative_copies.withColumn(row_number_col, F.row_number().over(window))
        .where(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _group_identical_sets(doc_digests: DataFrame) -> DataFrame:
    by_digest = doc_digests.where("n_shingles > 0").groupBy("digest")
    return by_digest.agg(
        *aliased_exprs(set_id="min(row)", first=f"min({_DOCUMENT_ORDER})")
    )


def _build_shingle_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the size and 128-bit ``digest`` of each row's shingle set, and the distinct candidate sets to join."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(*alias_columns(document_key()), "text")
    flagged_texts = join_lookup(
        texts,
        _filter_candidate_texts(texts, shingle_words, percent),
        {"text_hash": F.col("text_hash")},
    )
    schema = "n_shingles BIGINT, digest BINARY, elements ARRAY<BIGINT>"
    doc_sets = materialize(
        with_text_results(
            flagged_texts,
            partial(_summarize_shingle_sets, shingle_words),
            schema,
            F.col("linkable").isNotNull(),
        )
        .drop("text", "linkable")
        .withColumn("row", F.monotonically_increasing_id())
    )
    by_digest = doc_sets.where("elements IS NOT NULL").groupBy("digest")
    shingle_sets = by_digest.agg(
        *aliased_exprs(set_id="min(row)", elements="first(elements)")
    )
    return doc_sets.drop("elements"), materialize(shingle_sets.drop("digest"))


def _filter_candidate_texts(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return candidate text hashes, pruning texts with too many sampled shingles that occur in no other text."""
    samples = replace_texts(
        texts.select("text_hash", "text"),
        partial(_sample_shingles, shingle_words, percent),
        "spare INT, probes ARRAY<BIGINT>",
    )
    # Append the text hash as a sentinel probe, so a text with no shingles unique to it is still counted.
    # Differing ``spare`` values indicate a text hash collision, in which case neither text is pruned.
    return materialize(
        samples.selectExpr(
            "text_hash", "spare", "explode(array_append(probes, text_hash)) AS probe"
        )
        .groupBy("probe")
        .agg(
            *aliased_exprs(
                text_hash="min(text_hash)",
                last_holder="max(text_hash)",
                spare="max(spare)",
            )
        )
        .where("text_hash = last_holder")
        .groupBy("text_hash")
        .agg(
            *aliased_exprs(
                linkable="count(*) - 1 <= max(spare) OR min(spare) < max(spare)"
            )
        )
        .where("linkable")
    )


def _sample_shingles(
    shingle_words: int, percent: int, texts: pa.Array
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's shingles in the lower hash range, and the maximum number of shingles a match may lack."""
    shingles, text_ids = _hash_shingles(texts, shingle_words)
    is_sampled = shingles >> 57 < 1.28 * (100 - percent + _PRUNING_MARGIN)
    offsets = np.searchsorted(text_ids[is_sampled], np.arange(len(texts) + 1))
    return {
        "spare": np.bincount(text_ids, minlength=len(texts)) * (100 - percent) // 100,
        "probes": pa.ListArray.from_arrays(
            offsets, shingles[is_sampled].view(np.int64)
        ),
    }


def _summarize_shingle_sets(
    shingle_words: int, texts: pa.Array, linkable: pa.Array
) -> dict[str, np.ndarray | pa.Array | list]:
    shingle_sets = distinct_per_text(*_hash_shingles(texts, shingle_words), len(texts))
    offsets = shingle_sets.offsets.to_numpy()
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            xxh3_128_digest(shingles)
            for shingles in np.split(shingle_sets.values.to_numpy(), offsets[1:-1])
        ],
        "elements": pc.if_else(
            pc.and_(linkable, np.diff(offsets) > 0), shingle_sets, None
        ),
    }


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and source text index of every shingle, including duplicates."""
    words = split_words(texts, SPLIT_WHITESPACE_LOWER)
    hashes = words.hashes()
    shingles = np.resize(hash_ngrams(hashes, shingle_words), len(hashes))
    is_shingle_start = np.zeros(len(hashes), bool)
    is_shingle_start[words.run_starts(shingle_words)] = True
    for length in range(1, shingle_words):
        starts = words.bounds[:-1][words.counts() == length]
        shingles[starts] = hash_ngrams(
            hashes[np.add.outer(starts, np.arange(length)).ravel()], length
        )[::length]
        is_shingle_start[starts] = True
    return shingles[is_shingle_start], words.owners[is_shingle_start]
