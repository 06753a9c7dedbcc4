"""Market basket analysis of claims: frequent itemset mining and near-duplicate detection."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import columns, aliased_exprs
from claimloom.operators.core.grouping import join_summary, first_row_per_key
from claimloom.sources.scratch import materialize

_BILLABLES_BY_FREQUENCY_DESC = (
    "sort_array(collect_list(struct(claim_count, billable)), false).billable"
)

# Near-duplicates have at least five billables each and a Jaccard similarity of at least 4/5.
_MIN_BASKET_SIZE = 5
_MIN_SIMILARITY = Fraction(4, 5)

# A basket of up to 14 billables shares all but at most two with any near-duplicate, so those subsets can be
# enumerated. A larger one only matches baskets of 12 or more that share two of its rarest billables.
_MAX_ENUMERATED_BASKET_SIZE = 14
_MIN_LARGE_BASKET_SIZE = 12


def build_baskets(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a sorted ``basket`` of distinct billables for each claim that has current lines."""
    return (
        lines.where(IS_CURRENT)
        .groupBy("claim_id")
        .agg(
            *aliased_exprs(
                basket="sort_array(collect_set(concat(kind, ':', billable_id)))"
            )
        )
        .join(claims.select("claim_id", "facility_id", "insuree_id"), "claim_id")
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_support: Fraction, min_claims: int, max_size: int
) -> DataFrame:
    """Return all itemsets of two to ``max_size`` billables that meet ``min_support`` and ``min_claims``.

    Itemsets grow by one billable per pass. Each basket is pruned to the frequent extensions of the current
    prefix, so even a basket of hundreds of billables generates few candidates beyond its frequent itemsets.
    """
    if max_size < 2:
        raise ValueError("a bundle has at least two billables")
    weighted_baskets = materialize(
        baskets.groupBy("basket").agg(*aliased_exprs(weight="count(*)"))
    )
    basket_count = weighted_baskets.selectExpr("coalesce(sum(weight), 0)").first()[0]
    min_count = max(min_claims, ceil(basket_count * min_support))

    def find_frequent_items(df: DataFrame, *prefix_cols: str) -> DataFrame:
        items = df.selectExpr(*prefix_cols, "weight", "explode(rest) AS billable")
        item_counts = items.groupBy(*prefix_cols, "billable").agg(
            *aliased_exprs(claim_count="sum(weight)")
        )
        return item_counts.where(f"claim_count >= {min_count}")

    suffixes = weighted_baskets.selectExpr(
        "STRING(NULL) AS bundle", "basket AS rest", "weight"
    )
    suffixes = suffixes.withColumn(
        "followers",
        materialize(find_frequent_items(suffixes))
        .selectExpr(_BILLABLES_BY_FREQUENCY_DESC)
        .scalar(),
    )
    pruned_suffix = "filter(rest, billable -> array_contains(followers, billable))"
    extended_itemset = "concat_ws(',', bundle, billable) AS bundle"
    itemset_dfs = []
    for size in range(2, max_size + 1):
        suffixes = (
            suffixes.selectExpr(
                "bundle", "weight", f"explode(array({pruned_suffix})) AS rest"
            )
            .selectExpr("*", "posexplode(rest) AS (place, billable)")
            .selectExpr(
                extended_itemset, "slice(rest, place + 2, size(rest)) AS rest", "weight"
            )
        )
        frequent_items = materialize(find_frequent_items(suffixes, "bundle"))
        itemset_dfs.append(
            frequent_items.selectExpr(
                extended_itemset, f"{size} AS bundle_size", "claim_count"
            )
        )
        extensions = frequent_items.groupBy("bundle").agg(
            *aliased_exprs(followers=_BILLABLES_BY_FREQUENCY_DESC)
        )
        suffixes = join_summary(
            suffixes.where("size(rest) > 1"), extensions, ["bundle"], "inner"
        )
    return reduce(DataFrame.unionByName, itemset_dfs).selectExpr(
        "*", f"claim_count / {max(basket_count, 1)} AS support"
    )


def find_near_duplicate_claims(baskets: DataFrame) -> DataFrame:
    """Match each claim to a near-duplicate for a different patient at the same facility, if one exists.

    There are no false negatives. Identical baskets are deduplicated first. Baskets are then blocked by
    signature and compared with only a few representatives per block. For enumerated subsets, these are
    guaranteed to include a match if one exists. Large baskets that remain unmatched use prefix filtering:
    they are compared with baskets that share a pair of their rarest billables, provided both have enough
    billables after that pair. Billables common to all of a facility's claims sort last, so they generate
    no candidate pairs.
    """
    claims = materialize(baskets.where(f"size(basket) >= {_MIN_BASKET_SIZE}"))
    claim_key = "struct(insuree_id, claim_id)"
    bills = materialize(
        claims.groupBy("facility_id", "basket")
        .agg(*aliased_exprs(low=f"min({claim_key})", high=f"max({claim_key})"))
        .withColumns(
            columns(
                bill_id="low.claim_id", one_patient="low.insuree_id = high.insuree_id"
            )
        )
    )
    signatures = materialize(_build_signatures(bills))
    probes = signatures.where("one_patient").selectExpr(
        "signature", "size", "room", "bill_id", "low.insuree_id"
    )
    index = signatures.selectExpr(
        "*", "inline(array_distinct(array(low, high)))"
    ).selectExpr(
        "signature",
        "spare",
        "size AS partner_size",
        "room AS partner_room",
        "struct(insuree_id, claim_id, bill_id) AS partner",
    )
    representatives = (
        index.groupBy("signature", "spare")
        .agg(*aliased_exprs(partners="array(min(partner), max(partner))"))
        .selectExpr("signature", "explode(array_distinct(partners)) AS partner")
    )
    matched = materialize(_verified(probes.join(representatives, "signature"), bills))
    unmatched = probes.where("room IS NOT NULL").join(matched, "bill_id", "left_anti")
    index = index.where("partner_room IS NOT NULL")
    # Filter before the join: the smaller basket's maximum overlap must suffice for a match of its own size.
    as_smaller = unmatched.where(
        _meets_similarity_threshold("room", "size", "size")
    ).join(index, "signature")
    as_larger = unmatched.join(
        index.where(
            _meets_similarity_threshold("partner_room", "partner_size", "partner_size")
        ),
        "signature",
    )
    candidates = as_smaller.where("size <= partner_size").union(
        as_larger.where("size > partner_size")
    )
    can_match = _meets_similarity_threshold(
        "least(room, partner_room)", "size", "partner_size"
    )
    all_matches = matched.unionByName(_verified(candidates.where(can_match), bills))

    duplicates = bills.join(all_matches, "bill_id", "left").where(
        "NOT one_patient OR twin_id IS NOT NULL"
    )
    return join_summary(
        claims, duplicates, ["facility_id", "basket"], "inner"
    ).selectExpr(
        "claim_id",
        "coalesce(twin_id, IF(insuree_id = low.insuree_id, high, low).claim_id) AS twin_id",
        "coalesce(similarity, 1D) AS similarity",
    )


def _meets_similarity_threshold(overlap: str, size: str, other_size: str) -> str:
    """Build a SQL predicate for whether baskets with these sizes and overlap meet the Jaccard threshold."""
    numerator, denominator = _MIN_SIMILARITY.as_integer_ratio()
    return f"{overlap} * {numerator + denominator} >= {numerator} * ({size} + {other_size})"


def _build_signatures(bills: DataFrame) -> DataFrame:
    """Build the blocking signatures for each bill.

    ``spare`` is the number of billables omitted from an enumerated subset. For a pair of rare billables,
    ``room`` is the maximum overlap with another bill when that pair is the rarest they have in common.
    """
    bill_cols = ("facility_id", "bill_id", "one_patient", "low", "high")
    subset_hashes = """array(
        array(whole),
        transform(hashes, a -> whole ^ a),
        IF(size(hashes) < 10, array(), flatten(transform(hashes, (a, place) ->
            transform(slice(hashes, place + 2, size(hashes)), b -> whole ^ a ^ b)))))"""
    subset_keys = (
        bills.where(f"size(basket) <= {_MAX_ENUMERATED_BASKET_SIZE}")
        .withColumns(
            columns(hashes="transform(basket, billable -> xxhash64(billable))")
        )
        .withColumns(columns(whole="aggregate(hashes, 0L, (so_far, a) -> so_far ^ a)"))
        .selectExpr(*bill_cols, f"posexplode({subset_hashes}) AS (spare, keys)")
        .selectExpr(*bill_cols, "spare", "explode_outer(keys) AS key")
    )
    items = bills.where(f"size(basket) >= {_MIN_LARGE_BASKET_SIZE}").selectExpr(
        *bill_cols, "explode(basket) AS billable"
    )
    max_omitted = f"size - ceil(size * {_MIN_SIMILARITY.numerator} / {_MIN_SIMILARITY.denominator})"
    prefix_pairs = f"""flatten(transform(slice(rarest, 1, INT({max_omitted}) + 2), (second, place) -> transform(
        slice(rarest, 1, place), first -> struct(xxhash64(first, second) AS key, size - place + 1 AS room))))"""
    pair_keys = (
        join_summary(
            items,
            items.groupBy("facility_id", "billable").count(),
            ["facility_id", "billable"],
        )
        .groupBy(*bill_cols)
        .agg(
            *aliased_exprs(
                rarest="sort_array(collect_list(struct(count, billable))).billable",
                size="count(*)",
            )
        )
        .selectExpr(*bill_cols, "size", f"inline({prefix_pairs})")
    )
    return (
        subset_keys.unionByName(pair_keys, allowMissingColumns=True)
        .where("key IS NOT NULL")
        .selectExpr(
            "* EXCEPT (key, facility_id)", "xxhash64(facility_id, key) AS signature"
        )
    )


def _verified(candidates: DataFrame, bills: DataFrame) -> DataFrame:
    """Return each bill's most similar candidate that has a different patient and meets the Jaccard threshold."""
    intersection_size = "size(array_intersect(basket, other))"
    union_size = "size(array_union(basket, other))"
    pairs = (
        candidates.where("insuree_id <> partner.insuree_id")
        .selectExpr(
            "bill_id", "partner.bill_id AS partner_id", "partner.claim_id AS twin_id"
        )
        .distinct()
        .join(bills.select("bill_id", "basket"), "bill_id")
        .join(
            bills.selectExpr("bill_id AS partner_id", "basket AS other"), "partner_id"
        )
        .where(
            f"{intersection_size} * {_MIN_SIMILARITY.denominator} >= {union_size} * {_MIN_SIMILARITY.numerator}"
        )
        .selectExpr(
            "bill_id", "twin_id", f"{intersection_size} / {union_size} AS similarity"
        )
    )
    return first_row_per_key(pairs, ["bill_id"], "-similarity, twin_id")
