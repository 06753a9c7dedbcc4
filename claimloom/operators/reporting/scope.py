"""Report filters for location, product, status and date range."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from claimloom.codes import ClaimStatus
from claimloom.functions.sql import literal
from claimloom.sources.tables import Tables

# Lab tests are excluded from reports.
REPORTED_LINE = "kind IN ('item', 'service')"


@dataclass(frozen=True)
class Scope:
    """Optional report filters. A facility overrides a district, which overrides a region."""

    region_id: int | None = None
    district_id: int | None = None
    facility_id: int | None = None
    product_id: int | None = None
    status: int | None = None

    def check(self, tables: Tables) -> None:
        """Raise ``ValueError`` if the status is unknown or an id has no matching current record."""

        def validate_id(
            entity: str,
            row_id: int | None,
            table: str,
            id_column: str,
            condition: str = "true",
        ) -> None:
            if row_id is None:
                return
            if (
                tables.current(table)
                .where(f"{id_column} = {literal(row_id)} AND {condition}")
                .isEmpty()
            ):
                raise ValueError(f"unknown {entity} {row_id}")

        if self.status is not None and self.status not in list(ClaimStatus):
            raise ValueError(f"unknown status {self.status}")
        in_region = (
            "true"
            if self.region_id is None
            else f"parent_id = {literal(self.region_id)}"
        )
        validate_id(
            "region", self.region_id, "locations", "location_id", "location_type = 'R'"
        )
        validate_id(
            "district",
            self.district_id,
            "locations",
            "location_id",
            f"location_type = 'D' AND {in_region}",
        )
        validate_id("facility", self.facility_id, "facilities", "facility_id")
        validate_id("product", self.product_id, "products", "product_id")

    def keep_places(self, df: DataFrame, tables: Tables) -> DataFrame:
        """Filter rows by ``facility_id`` to the scope's facility, district or region."""
        if self.facility_id is not None:
            return df.where(f"facility_id = {literal(self.facility_id)}")
        if self.district_id is not None:
            locations = tables["locations"].where(
                f"location_id = {literal(self.district_id)}"
            )
        elif self.region_id is not None:
            locations = tables["locations"].where(
                f"parent_id = {literal(self.region_id)}"
            )
        else:
            return df
        facilities = tables["facilities"].join(locations, "location_id", "left_semi")
        return df.join(facilities, "facility_id", "left_semi")

    def keep_claims(self, claims: DataFrame, tables: Tables) -> DataFrame:
        """Filter claims by the scope's location, status and product. The product may match any item or service line."""
        claims = self.keep_places(claims, tables)
        if self.status is not None:
            claims = claims.where(f"status = {literal(self.status)}")
        if self.product_id is not None:
            product_condition = (
                f"{REPORTED_LINE} AND product_id = {literal(self.product_id)}"
            )
            claims = claims.join(
                tables["claim_lines"].where(product_condition), "claim_id", "left_semi"
            )
        return claims


WHOLE_SCHEME = Scope()


def between(date_expr: str, start: date, end: date) -> str:
    """Build a SQL predicate for an inclusive date range. Raise ``ValueError`` if ``start`` is after ``end``."""
    if start > end:
        raise ValueError(f"the start {start} is after the end {end}")
    return f"{date_expr} BETWEEN {literal(start)} AND {literal(end)}"
