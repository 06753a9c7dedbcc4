"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised sentences: lower-cased, with ``licence`` spelled ``license`` and every run of
non-alphanumeric characters collapsed to one space, so version 2.0 becomes ``2 0``. The wording comes from the
licences' standard notices, and licences are named by their SPDX identifiers where available.
"""

from typing import NamedTuple

UNKNOWN_SENTENCE = "Unknown"

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Keyword prefilter: a sentence is licence-related only if it contains one of these. Every known sentence does.
LEGAL_STEMS = (
    "licens",
    "licenc",
    "copyright",
    "reserved",
    "warrant",
    "liable",
    "permission",
    "redistribution",
    "domain",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
    "misrepresent",
    "acknowledgement",
)


class LicenseRule(NamedTuple):
    """A sequence of consecutive sentence ids that identifies a licence. A trailing ``?`` marks an id as optional."""

    license: str
    category: str
    sentences: str


_LICENSED_UNDER_PATTERN = (
    "(?<!not )(?<!never )(?<!no longer )(?:licensed|released|distributed|published|available|provided|modify it) "
    "under (?:the terms of )?(?:the |an? )?"
)
_GRANT_PATTERN = f"(?:{_LICENSED_UNDER_PATTERN}|spdx license identifier |^license )"

# Licences identifiable from a single sentence: (identifier, category, name pattern).
_LICENSE_NAMES = [
    ("MIT", "permissive", "(?:mit|expat)"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("BSL-1.0", "permissive", "(?:boost software license|bsl 1 0)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("Apache-2.0", "permissive", "apache (?:license )?(?:version |v ?)?2"),
    ("MPL-2.0", "weak_copyleft", "(?:mozilla public license|mpl) (?:version |v ?)?2"),
    ("EPL-2.0", "weak_copyleft", "(?:eclipse public license|epl) (?:version |v ?)?2"),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:zero|cc0))"),
    ("Unlicense", "public_domain", "unlicense"),
]

# GNU licence families: (identifier, category, qualifier before "general public license", versions).
_GNU_FAMILIES = [
    ("GPL", "copyleft", "", ("2.0", "3.0")),
    ("LGPL", "weak_copyleft", "(?:lesser|library) ", ("2.0", "2.1", "3.0")),
    ("AGPL", "copyleft", "affero ", ("3.0",)),
]

# Creative Commons conditions that can follow "attribution", and the category of each combination.
_CC_CONDITION_PATTERNS = {
    "NC": " (?:nc|non ?commercial)",
    "SA": " (?:sa|share ?alike)",
    "ND": " (?:nd|no ?deriv[a-z]*)",
}
_CC_CATEGORIES = {
    (): "permissive",
    ("SA",): "copyleft",
    ("ND",): "restricted",
    ("NC",): "restricted",
    ("NC", "SA"): "restricted",
    ("NC", "ND"): "restricted",
}
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _number(version: str) -> str:
    major, minor = version.split(".")
    return f"{major}(?: 0)?(?! [0-9]\\b)" if minor == "0" else f"{major} {minor}"


def _build_gnu_names() -> list[tuple[str, str, str]]:
    names = []
    for family, category, qualifier, versions in _GNU_FAMILIES:
        title = f"(?:gnu )?(?:{qualifier}general public license|{family.lower()})"
        version_prefix = "(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
        names += [
            (f"{family}-{version}", category, title + version_prefix + _number(version))
            for version in versions
        ]
        names.append(
            (
                family,
                category,
                f"{title}(?!{version_prefix}(?:{'|'.join(map(_number, versions))})\\b)",
            )
        )
    return names


def _build_cc_names() -> list[tuple[str, str, str]]:
    names = []
    for conditions, category in _CC_CATEGORIES.items():
        family = "-".join(["CC-BY", *conditions])
        title = "(?:cc by|creative commons attribution)" + "".join(
            _CC_CONDITION_PATTERNS[name] for name in conditions
        )
        names += [
            (f"{family}-{version}", category, f"{title} {_number(version)}")
            for version in _CC_VERSIONS
        ]
        suffix_pattern = "|".join(
            [
                *_CC_CONDITION_PATTERNS.values(),
                *(f" {_number(version)}" for version in _CC_VERSIONS),
            ]
        )
        names.append((family, category, f"{title}(?!(?:{suffix_pattern})\\b)"))
    return names


_ALL_LICENSE_NAMES = [*_LICENSE_NAMES, *_build_gnu_names(), *_build_cc_names()]

SENTENCE_PATTERNS = {
    "Copyright": "copyright (?:c )?[0-9]{4}",
    "AllRightsReserved": "all rights reserved",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included in all copies",
    "MitAsIs": "the software is provided as is without warranty of any kind",
    "NoLiability": "in no event (?:shall|will) .{1,120}? be (?:held )?liable for any",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "IscAsIs": "the software is provided as is and .{1,60}? disclaims all warranties",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning .{1,60}? must display the following acknowledgement",
    "BsdEndorsement": "be used to endorse or promote products derived from this software without .{0,30}?permission",
    "BsdAsIs": "this software is provided by .{1,120}? as is and any express(?:ed)? or implied warranties",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ApacheCopy": "you may obtain a copy of the license at",
    "ApacheAsIs": "software distributed under the license is distributed on an as is basis",
    "ApacheSee": "see the license for the specific language governing permissions and limitations",
    "GnuNoWarranty": "is distributed in the hope that it will be useful but without any warranty",
    "GnuSee": "see the gnu (?:lesser |library |affero )?general public license for more details",
    "GnuCopy": "you should have received a copy of the gnu (?:lesser |library |affero )?general public license",
    "MozillaGrant": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "UnlicenseGrant": "this is free and unencumbered software released into the public domain",
    "PublicDomain": "(?<!not )(?<!software )(?:dedicated to|placed in|released into) the public domain",
    **{
        f"Under:{name}": _GRANT_PATTERN + name_pattern
        for name, _, name_pattern in _ALL_LICENSE_NAMES
    },
}

_COPYRIGHT_SEQUENCE = "AllRightsReserved? Copyright?"
_BSD_SEQUENCE = f"{_COPYRIGHT_SEQUENCE} BsdGrant BsdSource BsdBinary"

# Rules are applied in order, and each consumes the sentences it matches. A longer rule therefore precedes any
# rule it contains, and "all rights reserved" matches only when it is not part of a licence notice.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD_SEQUENCE} BsdAdvertising BsdEndorsement"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_SEQUENCE} BsdEndorsement"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_SEQUENCE} BsdAsIs"),
    LicenseRule("MIT", "permissive", f"{_COPYRIGHT_SEQUENCE} MitGrant MitNotice"),
    LicenseRule("MIT-0", "permissive", f"{_COPYRIGHT_SEQUENCE} MitGrant MitAsIs"),
    LicenseRule("ISC", "permissive", f"{_COPYRIGHT_SEQUENCE} IscGrant IscAsIs"),
    LicenseRule("Zlib", "permissive", f"{_COPYRIGHT_SEQUENCE} ZlibGrant ZlibOrigin"),
    LicenseRule("MPL-2.0", "weak_copyleft", f"{_COPYRIGHT_SEQUENCE} MozillaGrant"),
    LicenseRule("Unlicense", "public_domain", "UnlicenseGrant"),
    *(
        LicenseRule(name, category, f"Under:{name}")
        for name, category, _ in _ALL_LICENSE_NAMES
    ),
    LicenseRule("Public-Domain", "public_domain", "PublicDomain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "AllRightsReserved"),
)
