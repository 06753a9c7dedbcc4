"""Conflicting claims: duplicate billing, and care that overlaps an inpatient stay at another facility."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import columns, aliased_exprs
from claimloom.operators.adjudication.context import build_visits
from claimloom.operators.core.grouping import join_summary
from claimloom.sources.scratch import materialize


def find_duplicate_claims(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Return claims that duplicate an earlier claim's visit and lines, with the original's ID and the group size."""
    visit_key = [
        "insuree_id",
        "facility_id",
        "diagnosis_id",
        "date_from",
        "target_date",
    ]
    visits = build_visits(claims, "diagnosis_id", "claimed")
    duplicate_visits = join_summary(
        visits,
        visits.groupBy(*visit_key).count().where("count > 1"),
        visit_key,
        "left_semi",
    )
    # Sums of two 64-bit hashes give an order-independent digest of a claim's lines without collecting them.
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, kind, billable_id, qty_provided) AS DECIMAL(20,0)))"
        for seed in (1, 2)
    )
    digest = f"array({', '.join(hash_sums)})"
    claim_digests = materialize(
        lines.where(IS_CURRENT)
        .join(duplicate_visits, "claim_id")
        .groupBy("claim_id", *visit_key, "date_claimed", "claimed")
        .agg(*aliased_exprs(bill=digest))
    )
    groups = claim_digests.groupBy(*visit_key, "bill").agg(
        *aliased_exprs(
            original_id="min(struct(date_claimed, claim_id)).claim_id",
            group_size="CAST(count(*) AS INT)",
        )
    )
    return (
        join_summary(claim_digests, groups, [*visit_key, "bill"], "inner")
        .where("claim_id <> original_id")
        .select("claim_id", "original_id", "group_size", "claimed")
    )


def find_overlapping_stays(claims: DataFrame) -> DataFrame:
    """Return claims that overlap the patient's stays at other facilities, with the stay count and the first stay.

    Avoids a range join between claims and stays. The overlap count is the number of stays that begin before
    the claim ends minus the number that have ended by its start; both are running counts per patient.
    """
    visits = build_visits(claims).where("target_date >= date_from")
    calendar = _build_stay_calendar(visits)
    join_keys = ["insuree_id", "facility_id"]
    stays_at_start = calendar.selectExpr(
        *join_keys, "day AS date_from", "ended", "stay_id"
    )
    stays_at_end = calendar.selectExpr(*join_keys, "day AS target_date", "begun")
    candidates = join_summary(
        visits,
        stays_at_start.where("stay_id IS NOT NULL"),
        [*join_keys, "date_from"],
        "inner",
    )
    return (
        join_summary(
            candidates,
            stays_at_end.where("begun > 0"),
            [*join_keys, "target_date"],
            "inner",
        )
        .selectExpr("claim_id", "begun - ended AS conflicts", "stay_id")
        .where("conflicts > 0")
    )


def _build_stay_calendar(visits: DataFrame) -> DataFrame:
    """Summarise stays at other facilities for each patient, facility and day.

    ``begun`` counts the stays that began before that day, ``ended`` counts those that ended on or before it,
    and ``stay_id`` identifies the earliest stay that ends after it.
    """
    events = """stack(4,
        date_from, 0, 0, NULL,
        IF(inpatient, date_add(date_from, 1), NULL), 1, 0, NULL,
        IF(inpatient, date_sub(target_date, 1), NULL), 0, 0, struct(date_from, claim_id, facility_id),
        IF(inpatient, target_date, NULL), 0, 1, NULL) AS (day, begins, ends, last_night)"""
    daily_events = (
        visits.selectExpr("insuree_id", "facility_id", events)
        .where("day IS NOT NULL")
        .groupBy("insuree_id", "facility_id", "day")
        .agg(
            *aliased_exprs(
                begins="sum(begins)", ends="sum(ends)", last_night="min(last_night)"
            )
        )
    )
    patient_window = "OVER (PARTITION BY insuree_id ORDER BY day)"
    facility_window = "OVER (PARTITION BY insuree_id, facility_id ORDER BY day)"
    desc_window = "PARTITION BY insuree_id ORDER BY day DESC"
    # In reverse date order, compare each stay with the running minimum. If their facilities differ, the later
    # one is a runner-up. The minimum runner-up is the earliest stay outside the running minimum's facility.
    running_min = f"min(last_night) OVER ({desc_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    runner_up = "IF(leader.facility_id <> last_night.facility_id, greatest(leader, last_night), NULL)"
    return materialize(
        daily_events.withColumns(
            columns(
                begun=f"sum(begins) {patient_window}",
                ended=f"sum(ends) {patient_window}",
                leader=running_min,
            )
        )
        .withColumns(
            columns(
                first=f"min(last_night) OVER ({desc_window})",
                second=f"min({runner_up}) OVER ({desc_window})",
            )
        )
        .selectExpr(
            "insuree_id",
            "facility_id",
            "day",
            f"begun - sum(begins) {facility_window} AS begun",
            f"ended - sum(ends) {facility_window} AS ended",
            "IF(first.facility_id <> facility_id, first, second).claim_id AS stay_id",
        )
        .where("begun > 0 OR stay_id IS NOT NULL")
    )
