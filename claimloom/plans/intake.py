"""Jobs that ingest, update and export claims and attachments.

Values in an accepted form that do not fit the claim schema, such as a fifth additional diagnosis or a total
that overflows its column type, are appended to ``unstored_values``.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from claimloom.codes import LINE_KINDS, ClaimStatus
from claimloom.functions.money import round_to_cents
from claimloom.functions.sql import aliased_exprs
from claimloom.operators.core.requests import (
    resolve_requested_claims,
    get_pending_deliveries,
    read_requests,
)
from claimloom.operators.core.versions import revise_claims
from claimloom.operators.intake import (
    admission,
    attachments,
    components,
    editing,
    links,
    numbering,
)
from claimloom.operators.intake.export import claims_to_xml
from claimloom.operators.intake.forms import resolve_forms, xml_to_forms
from claimloom.operators.intake.loading import version_claims, version_lines
from claimloom.operators.intake.restores import check_restores
from claimloom.plans.requests import RequestJob
from claimloom.rules import DEFAULT_RULES, Rules
from claimloom.sources import payloads
from claimloom.sources.blobs import write_files
from claimloom.sources.extracts import Extract, read_extracts
from claimloom.sources.outputs import JobOutput, publish
from claimloom.sources.schemas import SCHEME_TABLES
from claimloom.sources.scratch import materialize
from claimloom.sources.tables import Tables

ALLOWED_DOMAINS = ("scheme.example", "clinic.test")

# (code prefix, first day, last day) for each fiscal year.
FISCAL_YEARS = (
    ("2079-080-", date(2022, 7, 17), date(2023, 7, 16)),
    ("2080-081-", date(2023, 7, 17), date(2024, 7, 15)),
    ("2081-082-", date(2024, 7, 16), date(2025, 7, 16)),
    ("2082-083-", date(2025, 7, 17), date(2026, 7, 16)),
)


def load_scheme_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    extracts: Mapping[str, Sequence[Extract]] | None = None,
) -> DataFrame:
    """Load all rows of a scheme's extracts into a store that any other job can use as its source.

    ``extracts`` maps table names to extracts, such as one each for items, services and lab tests; other tables
    are loaded from the source. Claims, lines and the ledger are clustered by claim so that later updates rewrite
    few files. Orphaned rows are also loaded, and are reported in ``broken_links``. Returns, per foreign key,
    the number of stored rows that reference a current, closed or missing row.
    """
    tables = Tables(spark, source)
    table_names = [name for name in SCHEME_TABLES if name != "claim_requests"]
    if unknown_tables := set(extracts or ()).difference(table_names):
        raise ValueError(
            f"there are extracts for unknown tables: {', '.join(sorted(unknown_tables))}"
        )
    extracts_by_table = {
        name: [Extract(path) for path in tables.paths[name]] for name in table_names
    } | dict(extracts or {})
    loaded_tables = {
        name: read_extracts(spark, name, extracts_by_table[name])
        for name in table_names
    }
    with JobOutput(tables, output, "load_scheme_tables") as job:
        for name, df in loaded_tables.items():
            job.replace(
                name,
                (
                    df.orderBy("claim_id", links.get_id_column(name))
                    if "claim_id" in df.columns
                    else df
                ),
            )
        stored_tables = {name: job.read(name) for name in table_names}
        resolved_keys = materialize(links.resolve_foreign_keys(stored_tables))
        job.replace(
            "broken_links", links.find_orphaned_rows(stored_tables, resolved_keys)
        )
    return links.summarise_foreign_keys(resolved_keys)


def load_claim_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    claim_extracts: Sequence[Extract] = (),
    line_extracts: Sequence[Extract] = (),
) -> DataFrame:
    """Load claim and line extracts (from the source by default) into tables keyed by stable ID and version.

    Writes ``claim_versions`` and ``line_versions``, and writes orphaned lines to ``quarantine``.
    Returns each stored claim version with its line counts by kind.
    """
    tables = Tables(spark, source)
    claims, lines = (
        read_extracts(
            spark, table, extracts or [Extract(path) for path in tables.paths[table]]
        )
        for table, extracts in (
            ("claims", claim_extracts),
            ("claim_lines", line_extracts),
        )
    )
    with JobOutput(tables, output, "load_claim_tables") as job:
        job.replace("quarantine", lines.join(claims, "claim_id", "left_anti"))
        claim_versions = version_claims(claims)
        job.replace("line_versions", version_lines(lines, claim_versions))
        job.replace("claim_versions", claim_versions)
    count_exprs = {f"{kind}_lines": f"count_if(kind = '{kind}')" for kind in LINE_KINDS}
    line_counts = (
        job.read("line_versions")
        .groupBy(*aliased_exprs(source_id="source_claim_id"))
        .agg(*aliased_exprs(**count_exprs))
    )
    return (
        job.read("claim_versions")
        .select(
            "source_id", "claim_id", "version", "status", "validity_from", "validity_to"
        )
        .join(line_counts, "source_id", "left")
        .fillna(0, list(count_exprs))
    )


def import_claim_xml(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest XML claims submitted by facilities and quarantine those that fail validation.

    Appends to ``claims`` and ``claim_lines``. Returns each request's error code (0 if accepted).
    """
    with RequestJob(spark, source, output, "import_claim_xml", "xml") as job:
        forms = xml_to_forms(job.requests(payloads.XML_CLAIM, payloads.XML_ROOT))
        validation_results = _write_accepted(
            job,
            admission.validate_xml_claims(resolve_forms(forms, job.tables), job.tables),
        )
    return validation_results.select(
        "request_id",
        "error_code",
        *_null_unless_accepted(
            code="code",
            insuree_id="insuree_id",
            facility_id="facility_id",
            date_from="body.date_from",
            line_count="size(lines)",
            claimed="claimed",
        ),
    )


def enter_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest JSON claims with sender-supplied codes and compute each claimed total.

    Appends to ``claims``, ``claim_lines`` and ``claim_components``. Returns each request's outcome.
    """
    with RequestJob(spark, source, output, "enter_claims", "enter") as job:
        forms = resolve_forms(
            job.requests(payloads.get_claim_form_layout(rules)), job.tables
        )
        validation_results = _write_accepted(
            job, admission.validate_entries(forms, job.tables, rules)
        )
    return validation_results.select(
        "request_id",
        "outcome",
        *_null_unless_accepted(
            line_count="size(lines)",
            component_count="size(flatten(array_compact(lines.components)))",
            claimed=round_to_cents("claimed"),
        ),
    )


def create_claims(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
    code_prefix: Column | None = None,
) -> DataFrame:
    """Validate entry forms against restore and entry rules, and create claims with gapless generated codes.

    Appends to ``claims``, ``claim_lines`` and ``claim_components``. Returns each request's outcome and code.
    """
    with RequestJob(spark, source, output, "create_claims", "create") as job:
        forms = resolve_forms(
            job.requests(payloads.get_claim_form_layout(rules)), job.tables
        )
        validation_results = _write_accepted(
            job, admission.validate_creations(forms, job.tables, rules, code_prefix)
        )
    return validation_results.select("request_id", "outcome", "code")


def check_restore_limits(
    spark: SparkSession, source: str, *, limit: int = 2
) -> DataFrame:
    """Preview which entry forms may restore a rejected claim, allowing at most ``limit`` restores per claim."""
    tables = Tables(spark, source)
    forms = read_requests(get_pending_deliveries(tables, "create"), payloads.CLAIM_FORM)
    return check_restores(forms, tables["claims"], limit)


def audit_claim_codes(
    spark: SparkSession, source: str, *, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find current claims whose code is empty, too long, or already used by an earlier current claim."""
    return numbering.audit_codes(
        Tables(spark, source).current("claims"), rules.max_code_length
    )


def assign_fiscal_codes(
    spark: SparkSession,
    source: str,
    *,
    fiscal_years: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Assign unique, gapless codes to entered claims by fiscal year of filing.

    ``fiscal_years`` has the columns ``prefix``, ``first_day`` and ``last_day``.
    """
    if fiscal_years is None:
        column_names = ["prefix", "first_day", "last_day"]
        fiscal_years = spark.createDataFrame(
            pa.table(list(zip(*FISCAL_YEARS)), column_names)
        )
    claims = Tables(spark, source).current("claims")
    entered_claims = claims.where(f"status = {ClaimStatus.ENTERED}")
    return numbering.assign_fiscal_codes(
        entered_claims, claims, fiscal_years, rules.code_digits
    )


def apply_claim_edits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Merge edits into ``claims``, ``claim_lines`` and ``claim_components``, archiving superseded versions.

    Returns the outcome per request and claim, with counts of lines kept, added and closed.
    """
    with RequestJob(spark, source, output, "apply_claim_edits", "update") as job:
        tables = job.tables
        claims = job.take_out_named_claims()
        lines, claim_components = job.take_out_lines(claims)
        forms = resolve_forms(
            job.requests(payloads.get_claim_form_layout(rules)), tables
        )
        validation_results = materialize(
            editing.validate_edits(forms, claims, lines, rules)
        )
        rejected_edits = validation_results.where("outcome <> 'applied'")
        job.quarantine(rejected_edits)
        edits = materialize(
            editing.sequence_edits(
                validation_results.where("outcome = 'applied'"), tables
            )
        )
        upserted_lines = materialize(
            editing.get_upserted_lines(edits, lines, claim_components, tables)
        )
        closed_lines = materialize(
            editing.get_closed_lines(edits, lines, upserted_lines)
        )
        job.put_back(
            "claim_components",
            components.upsert_components(claim_components, upserted_lines, tables),
        )
        job.put_back(
            "claim_lines",
            editing.apply_line_edits(lines, upserted_lines, closed_lines, tables),
        )
        edits = materialize(
            editing.with_line_totals(edits, upserted_lines, closed_lines)
        )
        job.extend("unstored_values", admission.get_unstored_claim_values(edits))
        job.put_back(
            "claims", revise_claims(claims, editing.build_claim_changes(edits), tables)
        )
    outcome_columns = ("request_id", "claim_uuid", "outcome")
    applied_edits = edits.select(
        *outcome_columns,
        "code",
        "body.date_to",
        "lines_kept",
        "lines_added",
        "lines_closed",
    )
    return applied_edits.unionByName(
        rejected_edits.select(*outcome_columns), allowMissingColumns=True
    )


def ingest_attachments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    allowed_domains: Sequence[str] = ALLOWED_DOMAINS,
    known_types: Sequence[str] | DataFrame = ("default",),
) -> DataFrame:
    """Validate uploads, decode the files, and append the stored attachments to their claims. No URL is fetched.

    Writes files to ``files/<year>/<month>/<day>/<claim id>/<request id>``, and their metadata and paths to
    ``uploads``. ``known_types`` is a sequence of names or a DataFrame of ``predefined_type``, ``general_type``
    and ``validity_to``. Returns the outcome per request and claim.
    """
    with RequestJob(spark, source, output, "ingest_attachments", "attach") as job:
        claims = job.take_out_named_claims()
        resolved_requests = resolve_requested_claims(
            job.requests(payloads.UPLOAD), claims, attachments.MAX_ATTACHMENT_NUMBER
        )
        validation_results = materialize(
            attachments.validate_uploads(
                resolved_requests, allowed_domains, known_types
            )
        )
        job.quarantine(validation_results.where("outcome <> 'stored'"))
        uploads = attachments.number_uploads(
            validation_results.where("outcome = 'stored'")
        )
        job.extend(
            "uploads",
            uploads.join(_write_documents(job, validation_results), "path", "left"),
        )
        job.put_back("claims", attachments.append_uploads(claims, uploads))
    return validation_results.join(
        job.read("uploads").select("path", "size_bytes", "sha256"), "path", "left"
    ).select(
        "request_id", "claim_uuid", "outcome", "host", "folder", "size_bytes", "sha256"
    )


def revise_attachments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    replace_content: bool = False,
    allowed_domains: Sequence[str] = ALLOWED_DOMAINS,
) -> DataFrame:
    """Apply attachment updates and deletions to ``claims``, and write all versions to ``attachments``.

    With ``replace_content``, an update may also supply a new URL or document, which is validated and stored as
    in ``ingest_attachments``; new documents are recorded in ``replaced_documents``.
    Returns the final state of each changed attachment.
    """
    with RequestJob(
        spark,
        source,
        output,
        "revise_attachments",
        "update_attachment",
        "delete_attachment",
    ) as job:
        claims = job.take_out_named_claims()
        requests = job.requests(
            payloads.ATTACHMENT_REPLACEMENT
            if replace_content
            else payloads.ATTACHMENT_CHANGE
        )
        resolved_requests = resolve_requested_claims(
            requests,
            claims,
            attachments.OPEN_ATTACHMENT_NUMBERS,
            attachments.GENERAL_TYPES,
        )
        validation_results = attachments.validate_revisions(
            materialize(attachments.resolve_revision_targets(resolved_requests)),
            allowed_domains,
        )
        if replace_content:
            replacements = validation_results.select(
                "claim_id", "body.attachment_no", "request_id", "requested_at", "path"
            )
            job.extend(
                "replaced_documents",
                replacements.join(_write_documents(job, validation_results), "path"),
            )
        job.quarantine(validation_results.where("outcome <> 'applied'"))
        existing_attachments = attachments.explode_attachments(job.tables["claims"])
        valid_revisions = validation_results.where("outcome = 'applied'")
        job.replace(
            "attachments",
            attachments.apply_attachment_revisions(
                existing_attachments, valid_revisions
            ),
        )
        revised_attachments = job.read("attachments").where("updates IS NOT NULL")
        job.put_back("claims", attachments.with_revisions(claims, revised_attachments))
    return revised_attachments.select(
        "claim_id", "attachment_no", "title", "filename", "updates", "validity_to"
    )


def export_claim_xml(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export each current claim as an XML document in the intake format.

    Documents are stored as UTF-8 JSON Lines so that embedded newlines do not split a record.
    """
    tables = Tables(spark, source)
    documents = claims_to_xml(tables.current("claims"), tables["claim_lines"], tables)
    return publish(tables, output, "claim_xml", documents, "json")


def _write_accepted(job: RequestJob, validation_results: DataFrame) -> DataFrame:
    validation_results = materialize(validation_results)
    entries = admission.build_new_entries(validation_results, job.tables)
    job.extend("claim_lines", admission.to_line_rows(entries))
    job.extend("claim_components", components.build_component_rows(entries, job.tables))
    job.extend("claims", admission.build_new_claims(validation_results))
    job.extend(
        "unstored_values",
        admission.get_unstored_claim_values(validation_results.where("accepted")),
    )
    job.quarantine(validation_results.where("NOT accepted"))
    return validation_results


def _write_documents(job: RequestJob, validation_results: DataFrame) -> DataFrame:
    files = validation_results.where("path IS NOT NULL").selectExpr(
        "path", "unbase64(document) AS content"
    )
    return write_files(files, f"{job.folder}/files")


def _null_unless_accepted(**exprs: str) -> list[Column]:
    return aliased_exprs(
        **{name: f"IF(accepted, {expr}, NULL)" for name, expr in exprs.items()}
    )
