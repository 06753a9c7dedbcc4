"""Validate attachment uploads, append them to claims, and apply updates and deletions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import columns, first_match, null_as_false, aliased_exprs
from claimloom.functions.terms import REQUEST_ORDER, REQUEST_SORT_KEY
from claimloom.functions.text import is_base64, url_host
from claimloom.operators.core.grouping import join_summary
from claimloom.operators.core.ordering import with_row_number
from claimloom.operators.core.versions import all_versions, build_non_null_patches
from claimloom.sources.schemas import conform_to_schema

# Attachment details that a request needs from its target claim.
MAX_ATTACHMENT_NUMBER = (
    "coalesce(array_max(attachments.attachment_no), 0) AS highest_no"
)
OPEN_ATTACHMENT_NUMBERS = "transform(attachments, a -> IF(a.validity_to IS NULL, a.attachment_no, NULL)) AS open_nos"
GENERAL_TYPES = "attachments.general_type AS general_types"

_ATTACHMENT_KEY = ["claim_id", "position"]
_ATTACHMENT_STRUCT = "struct(attachment_no, general_type, title, filename, mime, url, attached_on, validity_to)"
_FOLDER = "concat(date_format(CAST(requested_at AS DATE), 'yyyy/MM/dd'), '/', claim_id)"


def validate_uploads(
    uploads: DataFrame,
    allowed_domains: Sequence[str],
    known_types: Sequence[str] | DataFrame,
) -> DataFrame:
    """Validate uploads and add their ``outcome``, plus the ``host`` for a URL or the ``folder`` for a file.

    A URL's host must be an allowed domain or a subdomain of one. If ``allowed_domains`` is empty, any host is allowed.
    ``known_types`` is a list of names, or a table whose current rows pair ``predefined_type`` with ``general_type``.
    """
    uploads = uploads.selectExpr(
        "* EXCEPT (body)", "body.*", f"{url_host('body.url')} AS host"
    )
    if isinstance(known_types, DataFrame):
        join_key = ["predefined_type", "general_type"]
        uploads = join_summary(
            uploads,
            known_types.where(IS_CURRENT)
            .selectExpr(*join_key, "true AS known_type")
            .distinct(),
            join_key,
        )
    else:
        uploads = uploads.withColumn(
            "known_type", F.col("predefined_type").isin(list(known_types))
        )
    error_conditions = {
        "unreadable": "general_type IS NULL",
        "unknown": "claim_id IS NULL",
        "bad_general_type": "general_type NOT IN ('URL', 'FILE')",
        "domain_refused": "general_type = 'URL' AND NOT allowed",
        "bad_document": f"general_type = 'FILE' AND NOT {null_as_false(is_base64('document'))}",
        "unknown_type": "known_type IS NOT TRUE",
    }
    return (
        uploads.withColumn("allowed", _is_allowed_host(F.col("host"), allowed_domains))
        .withColumns(columns(outcome=first_match(error_conditions, "stored")))
        .withColumns(
            columns(
                host="IF(outcome = 'stored' AND general_type = 'URL', host, NULL)",
                folder=f"IF(outcome = 'stored' AND general_type = 'FILE', {_FOLDER}, NULL)",
            )
        )
        .withColumns(columns(path="concat(folder, '/', request_id)"))
        .drop("allowed", "known_type")
    )


def number_uploads(stored_uploads: DataFrame) -> DataFrame:
    """Return metadata for stored uploads, numbered in request order after each claim's existing attachments."""
    return with_row_number(
        stored_uploads, ["claim_id"], REQUEST_ORDER, "number"
    ).selectExpr(
        "claim_id",
        "CAST(highest_no + number AS INT) AS attachment_no",
        "request_id",
        "general_type",
        "predefined_type",
        "title",
        "filename",
        "mime",
        "url",
        "path",
        "CAST(requested_at AS DATE) AS attached_on",
        "CAST(NULL AS TIMESTAMP_NTZ) AS validity_to",
    )


def append_uploads(claims: DataFrame, uploads: DataFrame) -> DataFrame:
    """Append numbered uploads to each claim's ``attachments`` array."""
    new_attachments = uploads.groupBy("claim_id").agg(
        *aliased_exprs(added=f"sort_array(collect_list({_ATTACHMENT_STRUCT}))")
    )
    attachments_expr = "coalesce(concat(attachments, added), added, attachments)"
    return conform_to_schema(
        claims.join(new_attachments, "claim_id", "left"),
        "claims",
        attachments=attachments_expr,
    )


def explode_attachments(claims: DataFrame) -> DataFrame:
    """Return one row per attachment, keyed by ``claim_id`` and its ``position`` in the claim's array."""
    return (
        claims.selectExpr("claim_id", "posexplode(attachments) AS (position, entry)")
        .where("entry IS NOT NULL")
        .selectExpr(
            "claim_id",
            "position",
            "entry.*",
            "CAST(entry.attached_on AS TIMESTAMP_NTZ) AS validity_from",
        )
    )


def resolve_revision_targets(requests: DataFrame) -> DataFrame:
    """Add the ``position`` of the open attachment that each update or deletion targets, and a ``deletes`` flag.

    An update's new ``url`` or ``document`` is null unless the request schema includes that field.
    """
    body_fields = requests.schema["body"].dataType.names
    content_exprs = {
        name: (
            f"IF(deletes, NULL, body.{name})" if name in body_fields else "STRING(NULL)"
        )
        for name in ("url", "document")
    }
    return requests.withColumns(
        columns(
            position="CAST(nullif(array_position(open_nos, body.attachment_no), 0) - 1 AS INT)",
            deletes="request_type = 'delete_attachment'",
            **content_exprs,
        )
    ).drop("open_nos")


def validate_revisions(
    revisions: DataFrame, allowed_domains: Sequence[str]
) -> DataFrame:
    """Validate revisions and add their ``outcome``, plus the ``path`` of any new document.

    A revision is rejected if it has no target, its target was deleted by an earlier request, or its URL or
    document would fail upload validation for that target.
    """
    deletions = (
        revisions.where("deletes")
        .groupBy(*_ATTACHMENT_KEY)
        .agg(*aliased_exprs(deleted=f"min({REQUEST_SORT_KEY})"))
    )
    error_conditions = {
        "unreadable": "body IS NULL",
        "unknown": "claim_id IS NULL",
        "no_attachment": "position IS NULL",
        "already_deleted": f"deleted < {REQUEST_SORT_KEY}",
        "bad_general_type": """url IS NOT NULL AND NOT general_types[position] <=> 'URL'
            OR document IS NOT NULL AND NOT general_types[position] <=> 'FILE'""",
        "domain_refused": "url IS NOT NULL AND NOT allowed",
        "bad_document": f"NOT ({is_base64('document')})",
    }
    path_expr = f"IF(outcome = 'applied' AND document IS NOT NULL, concat({_FOLDER}, '/', request_id), NULL)"
    return (
        join_summary(revisions, deletions, _ATTACHMENT_KEY)
        .withColumn(
            "allowed", _is_allowed_host(F.expr(url_host("url")), allowed_domains)
        )
        .selectExpr(
            *revisions.columns,
            f"{first_match(error_conditions, 'applied')} AS outcome",
            f"{path_expr} AS path",
        )
    )


def apply_attachment_revisions(
    attachments: DataFrame, valid_revisions: DataFrame
) -> DataFrame:
    """Apply revisions and return all attachments, plus one ``archived`` row per update.

    ``updates`` holds the update count for a revised attachment and is null on all other rows.
    """
    updates = valid_revisions.where("NOT deletes").select(
        *_ATTACHMENT_KEY,
        *REQUEST_ORDER,
        *build_non_null_patches(
            title="body.title", filename="body.filename", url="url"
        ),
    )
    revision_summary = valid_revisions.groupBy(*_ATTACHMENT_KEY).agg(
        *aliased_exprs(
            updates="CAST(count_if(NOT deletes) AS INT)",
            deleted_at="min(requested_at) FILTER (WHERE deletes)",
        )
    )
    return (
        all_versions(attachments, updates, _ATTACHMENT_KEY)
        .join(revision_summary, _ATTACHMENT_KEY, "left")
        .withColumns(
            columns(
                validity_to="IF(replaced, requested_at, coalesce(deleted_at, validity_to))"
            )
        )
        .selectExpr(
            *attachments.columns,
            "IF(replaced, NULL, updates) AS updates",
            "replaced AS archived",
        )
    )


def with_revisions(claims: DataFrame, revised_attachments: DataFrame) -> DataFrame:
    """Replace each claim's attachments with their revised versions, matching on array position."""
    revisions_by_claim = revised_attachments.groupBy("claim_id").agg(
        *aliased_exprs(
            revised=f"map_from_entries(collect_list(struct(position, {_ATTACHMENT_STRUCT})))"
        )
    )
    attachments_expr = "transform(attachments, (entry, place) -> coalesce(try_element_at(revised, place), entry))"
    return conform_to_schema(
        claims.join(revisions_by_claim, "claim_id", "left"),
        "claims",
        attachments=attachments_expr,
    )


def _is_allowed_host(host: Column, allowed_domains: Sequence[str]) -> Column:
    if not allowed_domains:
        return host.isNotNull()
    domains = F.lit([domain.lower() for domain in allowed_domains])
    return host.isNotNull() & F.exists(
        domains,
        lambda domain: (host == domain) | host.endswith(F.concat(F.lit("."), domain)),
    )
