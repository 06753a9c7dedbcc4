"""Graph analytics over claim lineage, the location hierarchy and facility referrals."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.money import round_to_cents, total
from claimloom.functions.sql import aliased_exprs
from claimloom.operators.core.graphs import find_ancestors, find_chain_roots, page_rank
from claimloom.sources.scratch import materialize


def trace_restore_lineage(claims: DataFrame) -> DataFrame:
    """Trace each current restored claim to its original submission and compare the two. Cycles yield nulls."""
    restored = claims.where("restored_from_id IS NOT NULL")
    edges = restored.selectExpr("claim_id AS node", "restored_from_id AS parent")
    existing_ids = claims.selectExpr("claim_id AS parent")
    orphan_roots = edges.join(existing_ids, "parent", "left_anti").selectExpr(
        "node", "node AS root", "0L AS depth"
    )
    roots = find_chain_roots(
        edges.join(existing_ids, "parent", "left_semi")
    ).unionByName(orphan_roots)
    root_claims = claims.selectExpr(
        "claim_id AS root_id", "struct(claimed, date_claimed) AS root"
    )
    return (
        restored.where(IS_CURRENT)
        .join(roots.toDF("claim_id", "root_id", "depth"), "claim_id", "left")
        .join(root_claims, "root_id", "left")
        .selectExpr(
            "claim_id",
            "root_id",
            "CAST(depth AS INT) AS depth",
            f"{round_to_cents('claimed - root.claimed')} AS claimed_change",
            "datediff(date_claimed, root.date_claimed) AS days_since_root",
        )
    )


def roll_up_by_location(
    locations: DataFrame, insurees: DataFrame, claims: DataFrame
) -> DataFrame:
    """Aggregate residents (by family village) and their claims over each location and its descendants."""
    insuree_totals = claims.groupBy("insuree_id").agg(
        *aliased_exprs(claims="count(*)", claimed="sum(claimed)")
    )
    village_totals = (
        insurees.join(insuree_totals, "insuree_id", "left")
        .groupBy(*aliased_exprs(node="family_village_id"))
        .agg(
            *aliased_exprs(
                residents="count(*)", claims="sum(claims)", claimed="sum(claimed)"
            )
        )
    )
    return (
        find_ancestors(
            locations.selectExpr("location_id AS node", "parent_id AS parent")
        )
        .join(village_totals, "node", "left")
        .groupBy(*aliased_exprs(location_id="ancestor"))
        .agg(
            *aliased_exprs(
                area_size="count(*)",
                residents="coalesce(sum(residents), 0)",
                claim_count="coalesce(sum(claims), 0)",
                claimed=total("claimed"),
            )
        )
    )


def referral_rank(
    claims: DataFrame, facilities: DataFrame, damping: float
) -> DataFrame:
    """Return each facility's inbound and outbound referral counts and its PageRank in the referral graph."""
    nodes = facilities.selectExpr("facility_id AS node")
    edges = materialize(
        claims.selectExpr(
            "stack(2, refer_from_id, facility_id, facility_id, refer_to_id) AS (source, target)"
        )
        .where("source <> target")
        .groupBy("source", "target")
        .agg(*aliased_exprs(weight="count(*)"))
        .join(nodes.toDF("source"), "source", "left_semi")
        .join(nodes.toDF("target"), "target", "left_semi")
    )
    referral_counts = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, received, sent)"
        )
        .groupBy("node")
        .agg(*aliased_exprs(referrals_in="sum(received)", referrals_out="sum(sent)"))
    )
    return (
        page_rank(nodes, edges, damping)
        .join(referral_counts, "node", "left")
        .fillna(0)
        .selectExpr("node AS facility_id", "referrals_in", "referrals_out", "score")
    )
