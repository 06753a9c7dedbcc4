"""An exact, size-aware set similarity self-join using Jaccard similarity (Deng, Tao and Li 2018).

Elements are sorted by ascending frequency. Two distinct sets that meet the threshold must then share two
prefix elements, where the prefix length is the number of elements allowed to go unmatched, plus two.

* A small set enumerates every two-element subset of its prefix and matches sets that share a subset.
* A large set would have too many subsets. It scans the posting list of each prefix element instead and
  matches sets of any size that appear in at least two of those lists.

The size boundary between small and large sets minimises the estimated total cost. Matches must pass length,
positional and bitmap filters (Sandes et al. 2020) to become candidate pairs, and each candidate pair is then
verified by computing its exact overlap.

Both join functions take distinct, non-empty sets as rows with a unique ``set_id`` and its 64-bit ``elements``.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.sql import aliased_exprs
from claimloom.operators.core.grouping import join_summary
from claimloom.sources.scratch import materialize

_BITMAP_WORDS = 8
# Cost of scanning one posting list entry, relative to the cost of shuffling one.
_STEP_COST = 0.002
# Costs are estimated for boundaries up to this size. Sets above it are always treated as large.
_MAX_BOUNDARY = 4096


def find_similar_sets(
    sets: DataFrame, threshold_pct: int, boundary: int | None = None
) -> DataFrame:
    """Return every (``left``, ``right``) pair whose ``jaccard`` similarity is at least ``threshold_pct`` percent.

    ``boundary`` overrides the maximum size of a small set. It affects only performance.
    """
    prefixes = _build_prefixes(sets, threshold_pct)
    index_df = _build_inverted_index(
        prefixes,
        threshold_pct,
        choose_size_boundary(prefixes) if boundary is None else boundary,
    )
    index_df = index_df.withColumn("team", F.col("outline.set_id"))
    return _verify_pairs(
        _select_candidate_pairs(_join_on_signature(index_df, index_df, threshold_pct)),
        sets,
        threshold_pct,
    )


def find_spanning_edges(
    sets: DataFrame, threshold_pct: int, boundary: int | None = None
) -> DataFrame:
    """Return a subset of the ``find_similar_sets`` pairs that yields the same connected components.

    To avoid enumerating all pairs in a group of near duplicates, each set is first compared with one leader,
    its match with the lowest ``rarity``, and joins that leader's cluster (``team``) if they are similar.
    Only cross-cluster pairs can merge components further, and all of those are checked.
    """
    prefixes = _build_prefixes(sets, threshold_pct)
    boundary = choose_size_boundary(prefixes) if boundary is None else boundary
    leader_edges = materialize(
        _verify_pairs(
            _pair_with_leaders(
                _build_inverted_index(prefixes, threshold_pct, boundary), threshold_pct
            ),
            sets,
            threshold_pct,
        )
    )
    clusters = leader_edges.selectExpr("left AS set_id", "right AS team")
    clustered_prefixes = prefixes.join(clusters, "set_id", "left").withColumn(
        "team", F.coalesce("team", "set_id")
    )
    index_df = _build_inverted_index(
        materialize(clustered_prefixes), threshold_pct, boundary
    )

    # Skip posting lists with a single cluster. In the rest, avoid joining the leader's cluster with itself.
    signature_stats = index_df.groupBy("signature").agg(
        *aliased_exprs(home="min_by(team, rarity)", mixed="min(team) < max(team)")
    )
    index_df = materialize(
        join_summary(index_df, signature_stats.where("mixed"), ["signature"], "inner")
    )
    other_clusters_df = index_df.where("team <> home")
    leader_cluster_df = index_df.where("team = home")
    matches = _join_on_signature(
        other_clusters_df, index_df, threshold_pct
    ).unionByName(
        _join_on_signature(leader_cluster_df, other_clusters_df, threshold_pct)
    )
    return leader_edges.unionByName(
        _verify_pairs(_select_candidate_pairs(matches), sets, threshold_pct)
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Return the size up to which subset enumeration saves the most over posting list scans, or 0 if none saves."""
    subset_cost_sql = "size(prefix) * (size(prefix) - 1L) / 2"
    scan_cost_sql = f"size(prefix) + {_STEP_COST}D * list_lengths"
    cost_by_size = (
        prefixes.where(F.col("size") <= _MAX_BOUNDARY)
        .groupBy("size")
        .agg(F.expr(f"sum({subset_cost_sql} - ({scan_cost_sql}))"))
    )
    sizes, extra_costs = zip((0, 0.0), *sorted(cost_by_size.collect()))
    return min(zip(accumulate(extra_costs), sizes))[1]


def _build_prefixes(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute the ``prefix`` and overlap filter metadata for each set with enough shared elements to match.

    Elements unique to one set would sort first and match nothing, so they are only counted. A low
    ``rarity`` indicates a set of common elements; its low bits break ties.
    """
    if not 50 < threshold_pct <= 100:
        raise ValueError("the similarity must be above 50 and at most 100 percent")
    postings = sets.selectExpr(
        "set_id", "bigint(size(elements)) AS size", "explode(elements) AS element"
    )
    shared_elements = (
        postings.groupBy("element").agg(F.count("*").alias("uses")).where("uses > 1")
    )
    bitmap_sql = ", ".join(
        f"bit_xor(IF(pmod(shiftright(element, 6), {_BITMAP_WORDS}) = {word}, shiftleft(1L, int(element & 63)), 0))"
        for word in range(_BITMAP_WORDS)
    )
    set_stats = (
        join_summary(postings, shared_elements, ["element"], "inner")
        .groupBy("set_id", "size")
        .agg(
            *aliased_exprs(
                ranked="collect_list(struct(uses, element))",
                n_shared="count(*)",
                commonness="sum(1000000 - 1000000 DIV uses)",
                bitmap=f"array({bitmap_sql})",
            )
        )
    )
    min_overlap_sql = f"({threshold_pct} * size + 99) DIV 100"
    return materialize(
        set_stats.where(f"n_shared >= {min_overlap_sql}")
        .withColumn(
            "ranked",
            F.expr(
                f"slice(sort_array(ranked), 1, int(n_shared - {min_overlap_sql} + 2))"
            ),
        )
        .select(
            "set_id",
            "size",
            "n_shared",
            "bitmap",
            *aliased_exprs(
                prefix="ranked.element",
                list_lengths="aggregate(ranked.uses, 0L, (total, uses) -> total + uses)",
                rarity="shiftleft(1000000 - commonness DIV size, 40) + shiftrightunsigned(xxhash64(set_id), 24)",
            ),
        )
    )


def _build_inverted_index(
    prefixes: DataFrame, threshold_pct: int, boundary: int
) -> DataFrame:
    """Build an inverted index with one row per set and ``signature``.

    A signature is a two-element subset or a single element; a match proves two or one shared elements respectively.
    ``room`` is the maximum possible overlap if the signature is among the first two elements that a pair
    shares. The smaller set of a pair is the index side (``listed``) and the larger is the probe side (``seeks``).
    """
    subsets_sql = """flatten(transform(prefix, (second, place) -> transform(
        slice(prefix, 1, place), first -> struct(xxhash64(first, second) AS signature, place, 2 AS proven))))"""
    elements_sql = (
        "transform(prefix, (signature, place) -> struct(signature, place, 1 AS proven))"
    )
    signatures_sql = f"""concat(
        IF(size <= {boundary}, {subsets_sql}, array()),
        IF(100 * size >= {threshold_pct * (boundary + 1)}, {elements_sql}, array()))"""
    return (
        prefixes.selectExpr("*", f"inline({signatures_sql})")
        .withColumn("room", F.expr("n_shared - place + 1"))
        .selectExpr(
            "* EXCEPT (set_id, size, n_shared, bitmap, prefix, list_lengths, place)",
            "struct(set_id, size, size - n_shared AS n_private, bitmap) AS outline",
            f"room * {100 + threshold_pct} >= {2 * threshold_pct} * size AS listed",
            f"proven = 2 OR size > {boundary} AS seeks",
        )
        .where("listed OR seeks")
    )


def _pair_with_leaders(index_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each set (``left``) with the lowest-rarity leader of its posting lists that passes the bitmap filter."""
    leaders = index_df.groupBy("signature").agg(
        *aliased_exprs(leader="min_by(outline, rarity)", least_rarity="min(rarity)")
    )
    return (
        join_summary(index_df, leaders, ["signature"], "inner")
        .where(
            f"least_rarity < rarity AND {_may_be_similar('outline', 'leader', threshold_pct)}"
        )
        .groupBy(F.col("outline.set_id").alias("left"))
        .agg(*aliased_exprs(right="min_by(leader.set_id, least_rarity)"))
    )


def _join_on_signature(
    index_df: DataFrame, probe_df: DataFrame, threshold_pct: int
) -> DataFrame:
    join_condition = f"""a.signature = b.signature AND a.team <> b.team
        AND (a.outline.size < b.outline.size OR a.outline.size = b.outline.size AND a.outline.set_id < b.outline.set_id)
        AND least(a.room, b.room) * {100 + threshold_pct} >= {threshold_pct} * (a.outline.size + b.outline.size)
        AND {_may_be_similar("a.outline", "b.outline", threshold_pct)}"""
    matches = (
        index_df.where("listed")
        .alias("a")
        .join(probe_df.where("seeks").alias("b"), F.expr(join_condition))
    )
    return matches.selectExpr(
        "a.outline.set_id AS left", "b.outline.set_id AS right", "b.proven"
    )


def _select_candidate_pairs(matches: DataFrame) -> DataFrame:
    return (
        matches.groupBy("left", "right")
        .agg(F.sum("proven").alias("proven"))
        .where("proven >= 2")
        .drop("proven")
    )


def _may_be_similar(a: str, b: str, threshold_pct: int) -> str:
    """Build the SQL bitmap filter for two ``outline`` structs.

    Their unique elements (``n_private``) plus their differing bits give a lower bound on the symmetric difference.
    """
    differing_bits_sql = " + ".join(
        f"bit_count({a}.bitmap[{word}] ^ {b}.bitmap[{word}])"
        for word in range(_BITMAP_WORDS)
    )
    min_difference_sql = f"{a}.n_private + {b}.n_private + {differing_bits_sql}"
    return f"({min_difference_sql}) * {100 + threshold_pct} <= {100 - threshold_pct} * ({a}.size + {b}.size)"


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    for side in ("left", "right"):
        pairs = pairs.join(
            sets.selectExpr(f"set_id AS {side}", f"elements AS {side}_elements"), side
        )
    overlaps = pairs.selectExpr(
        "left",
        "right",
        "bigint(size(left_elements)) + size(right_elements) AS sizes",
        "explode(array(bigint(size(array_intersect(left_elements, right_elements))))) AS overlap",
    )
    similar_pairs = overlaps.where(
        f"100 * overlap >= {threshold_pct} * (sizes - overlap)"
    )
    return similar_pairs.selectExpr(
        "left", "right", "overlap / (sizes - overlap) AS jaccard"
    )
