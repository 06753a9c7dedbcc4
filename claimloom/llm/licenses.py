"""Recognising licences sentence by sentence (German et al. 2010), with SQL functions alone.

A text is split into sentences, and those about licensing are normalised and replaced by the identifiers of
the known sentences that they hold. Ordered rules then look for sequences of identifiers. This tells apart
licences that differ in one clause, and does not take the mere mention of a licence for a grant.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.frames import with_struct_fields
from claimloom.llm.license_rules import (
    CATEGORIES,
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_SENTENCE,
    LicenseRule,
)

# A full stop that is not inside a number or an address and does not shorten "version", or an empty line.
# A single line break ends nothing, since notices are wrapped.
_SENTENCE_END = r"\.(?<!\bv\.)(?![\p{L}\p{N}])|\n[ \t\r]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    stems: Sequence[str] = LEGAL_STEMS,
) -> DataFrame:
    """Add the ``sentence_ids`` of a text in order, its sorted ``licenses`` and their strictest ``license_category``.

    A sentence about licensing that is not known is listed as ``Unknown`` and breaks a sequence, so an
    altered licence is not passed off as the standard one. The category is ``unknown`` if there are such
    sentences, or stray known ones, but no licence, and ``none`` if there are none, as in a null or empty
    text. The whole text is read, and a licence stated twice is listed once. Each row is handled on its own,
    so repeated rows and empty tables need no care, and nothing is shuffled.
    """
    identified = with_struct_fields(
        docs,
        F.struct(
            _classify_sentences(F.col("text"), sentences, stems).alias("sentence_ids")
        ),
    )
    has_sentences = F.size("sentence_ids") > 0
    licenses = F.when(
        has_sentences, _apply_rules(F.col("sentence_ids"), rules)
    ).otherwise(F.array())
    licensed = with_struct_fields(identified, F.struct(licenses.alias("licenses")))

    strictest_first = (
        F.when(F.arrays_overlap("licenses", F.lit(names)), category)
        for category in reversed(CATEGORIES)
        if (names := [rule.license for rule in rules if rule.category == category])
    )
    category = F.coalesce(
        *strictest_first, F.when(has_sentences, "unknown").otherwise("none")
    )
    return licensed.withColumn("license_category", category)


def _classify_sentences(
    text: Column, sentences: Mapping[str, str], stems: Sequence[str]
) -> Column:
    def is_legal(lowered: Column) -> Column:
        return reduce(or_, (lowered.contains(stem) for stem in stems))

    def normalise(sentence: Column) -> Column:
        return F.trim(
            F.regexp_replace(
                F.replace(sentence, F.lit("licenc"), F.lit("licens")),
                r"[^\p{L}\p{N}]+",
                " ",
            )
        )

    def identify(sentence: Column) -> Column:
        """Headings and list items lack full stops, so one piece of text can hold several known sentences."""
        searches = (
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in sentences.items()
        )
        return F.sort_array(
            F.filter(F.array(*searches), lambda search: search["at"] > 0)
        )["name"]

    # Most texts hold no legal word at all, and are never split.
    legal_texts = F.filter(F.array(F.lower(text)), is_legal)
    pieces = F.flatten(
        F.transform(legal_texts, lambda lowered: F.split(lowered, _SENTENCE_END))
    )
    known = F.transform(F.transform(F.filter(pieces, is_legal), normalise), identify)
    return F.flatten(
        F.transform(
            known,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(
                F.lit([UNKNOWN_SENTENCE])
            ),
        )
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Write the identifiers as ``<a><b>``, and let each rule replace its sequences by ``[licence]``."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    steps = F.array(
        *(F.lit([_sequence_pattern(rule), f"[{rule.license}]"]) for rule in rules)
    )
    rewritten = F.aggregate(
        steps, sequence, lambda so_far, step: F.regexp_replace(so_far, step[0], step[1])
    )
    return F.sort_array(
        F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[([^\]]+)\]")))
    )


def _sequence_pattern(rule: LicenseRule) -> str:
    names = rule.sentences.split()
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>)" + ("?" if name.endswith("?") else "")
        for name in names
    )
