"""Finance jobs: remittance statements, reserve estimates and benefit change simulations."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from claimloom.codes import ClaimStatus
from claimloom.functions.sql import is_in
from claimloom.operators.adjudication.decisions import Selection, select_batch
from claimloom.operators.analytics import reserves, simulation
from claimloom.operators.reporting import remittance
from claimloom.plans.defaults import CLOSED_MONTH_END
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.sources.outputs import JobOutput
from claimloom.sources.schemas import conform_to_schema
from claimloom.sources.scratch import run_concurrently, materialize
from claimloom.sources.splitting import ClaimSplitter
from claimloom.sources.tables import Tables

VALUED_FILTER = is_in(
    "status", [ClaimStatus.PROCESSED, ClaimStatus.VALUATED, ClaimStatus.REIMBURSED]
)


def remittance_statements(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reconcile billed and paid amounts by facility and filing month.

    Writes ``remittance_lines``, sorted so that a filter on facility and month reads only that statement's
    files. Writes and returns ``remittance_totals``.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "remittance_statements") as job:
        finalised_claims = remittance.get_finalised_claims(tables.current("claims"))
        lines = remittance.build_remittance_lines(
            finalised_claims, tables.current("claim_lines")
        )
        job.replace(
            "remittance_lines",
            lines.orderBy(*remittance.STATEMENT_KEY, "claim_id", "kind", "line_id"),
        )
        job.replace(
            "remittance_totals",
            remittance.compute_remittance_totals(
                finalised_claims, job.read("remittance_lines")
            ),
        )
    return job.read("remittance_totals")


def reserve_unfiled_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = CLOSED_MONTH_END,
) -> DataFrame:
    """Estimate ultimate billed amounts by region and service month from past filing lags, as of a month end.

    Writes ``filing_triangle``, ``development_factors`` and ``reserves``, which includes the unfiled amounts.
    """
    tables = Tables(spark, source)
    with JobOutput(tables, output, "reserve_unfiled_claims") as job:
        job.replace(
            "filing_triangle",
            reserves.build_filing_triangle(tables.current("claims"), tables, as_of),
        )
        triangle = job.read("filing_triangle")
        job.replace(
            "development_factors", reserves.compute_development_factors(triangle)
        )
        job.replace(
            "reserves",
            reserves.estimate_ultimate_bills(triangle, job.read("development_factors")),
        )
    return job.read("reserves").drop("unfiled")


def simulate_benefit_change(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    proposal: Decimal | DataFrame = Decimal(2),
    batch: Selection = VALUED_FILTER,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the cost of a benefit change by revaluing past claims under existing and proposed product terms.

    ``proposal`` is a complete products table or a scale factor for all deductibles and ceilings. Stored
    adjudication decisions and assignments are reused, and no source table is modified. Writes both costs per
    claim and product to ``claim_costs``, and returns their totals per product and year.
    """
    tables = Tables(spark, source)
    proposed_products = (
        proposal
        if isinstance(proposal, DataFrame)
        else simulation.scale_limits(tables["products"], proposal)
    )
    with JobOutput(tables, output, "simulate_benefit_change") as job:
        selected_batch = select_batch(tables, batch)
        selected_batch = replace(
            selected_batch,
            lines=ClaimSplitter(selected_batch.claims).pick(selected_batch.lines),
        )
        proposed_tables = tables.with_rows(
            products=materialize(conform_to_schema(proposed_products, "products"))
        )
        costs = run_concurrently(
            spark,
            lambda: simulation.simulate_costs(selected_batch, tables, rules),
            lambda: simulation.simulate_costs(selected_batch, proposed_tables, rules),
        )
        job.replace("claim_costs", simulation.compare_costs(*costs))
    return simulation.summarise_costs(job.read("claim_costs"))
