"""Export claims as XML documents in the intake format."""

from pyspark.sql import DataFrame

from claimloom.functions.dates import IS_CURRENT
from claimloom.functions.sql import aliased_exprs, switch
from claimloom.functions.text import xml_element, xml_parent
from claimloom.operators.adjudication.context import with_billable
from claimloom.operators.reporting.labels import with_diagnosis_codes, with_labels
from claimloom.sources.payloads import XML_LINE_TAGS, XML_ROOT
from claimloom.sources.tables import Tables

_XML_DETAIL_FIELDS = {
    "ClaimDate": "date_format(date_claimed, 'dd/MM/yyyy')",
    "HFCode": "facility_code",
    "ClaimAdmin": "admin_code",
    "ClaimCode": "code",
    "CHFID": "insuree_number",
    "StartDate": "date_format(date_from, 'dd/MM/yyyy')",
    "EndDate": "date_format(date_to, 'dd/MM/yyyy')",
    "ICDCode": "diagnosis_code",
    "Comment": "explanation",
    "Total": "claimed",
    **{f"ICDCode{number}": f"diagnosis_{number}_code" for number in range(1, 5)},
    "VisitType": "visit_type",
    "GuaranteeNo": "guarantee",
}


def claims_to_xml(claims: DataFrame, lines: DataFrame, tables: Tables) -> DataFrame:
    """Serialise each claim to ``xml``: its details, then its current lines by kind. Empty elements are omitted."""
    line_xml = switch(
        "kind",
        {
            kind: xml_parent(
                tag,
                xml_element(f"{tag}Code", "billable_code"),
                xml_element(f"{tag}Price", "nullif(price_asked, 0)"),
                xml_element(f"{tag}Quantity", "qty_provided"),
            )
            for kind, tag in XML_LINE_TAGS.items()
        },
    )
    # Repartition before serialising so that the shuffle moves narrow numeric rows instead of XML strings.
    lines_by_claim = (
        with_billable(lines.where(IS_CURRENT).repartition("claim_id"), tables)
        .groupBy("claim_id")
        .agg(
            *aliased_exprs(
                entries=f"sort_array(collect_list(struct(line_id, kind, {line_xml} AS xml)))"
            )
        )
    )
    details_xml = xml_parent(
        "Details",
        *(xml_element(tag, value) for tag, value in _XML_DETAIL_FIELDS.items()),
    )
    line_sections = []
    for kind, tag in XML_LINE_TAGS.items():
        section_xml = xml_parent(
            f"{tag}s", f"filter(entries, e -> e.kind = '{kind}').xml"
        )
        line_sections.append(
            f"IF(array_contains(entries.kind, '{kind}'), {section_xml}, NULL)"
        )
    return (
        with_diagnosis_codes(with_labels(claims, tables), tables)
        .join(lines_by_claim, "claim_id", "left")
        .selectExpr(
            "claim_id", f"{xml_parent(XML_ROOT, details_xml, *line_sections)} AS xml"
        )
    )
