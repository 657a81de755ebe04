"""Sentence patterns and matching rules for licence detection.

Patterns are regular expressions over a normalised sentence: lowercased, with "licence" replaced by "license"
and everything except letters, digits, ``+`` and dots in version numbers collapsed to single spaces.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its kind and the ordered sentence IDs that identify it. A ``?`` suffix marks an ID as optional."""

    license: str
    kind: str
    sentences: str


# Ordered from most to least restrictive.
KINDS = (
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
    "reserved",
)

# A sentence containing one of these stems is treated as legal text, even if it matches no known pattern.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "endorse",
    "misrepresent",
    "advertising",
    "altered",
    "domain",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
)

# Keywords from ``_GRANT_PATTERN`` that catch grants with no legal stem, such as "Released under MIT".
# They are matched before normalisation, so each must be a single word.
GRANT_CUES = ("under", "governed", "subject")

# Phrases that mark the following licence name as a grant, unless preceded by a negation.
_GRANT_PATTERN = (
    r"(?<!not |never |longer |not be )(?:(?:licensed|released|distributed|published|available|provided|modify it)"
    r"(?: \w+){0,2} under|governed by|subject to the terms of|license identifier|^license)(?: (?!not )\S+){0,12}?"
)
_GPL_PATTERN = r"(?:gnu )?(?:general public license|gpl)"
_NOT_LESSER_PATTERN = "(?<!lesser |library |affero |lesser gnu )"
_OR_LATER_PATTERN = r"(?:\+|(?: of the license)? or(?: at your option)?(?: any)? later)"
_CC_PATTERN = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"


def _version_pattern(version: str) -> str:
    """Build a version suffix regex matching e.g. "v3", "3.0", "as published by the ... foundation either version 3"."""
    escaped_version = version.replace(".", r"\.")
    return rf"(?:(?: [a-z]+){{0,10}}? (?:version |v ?)| ?v?){escaped_version}(?:\.0)?(?![\d.])"


def _gnu_licenses(
    family: str, name_pattern: str, kind: str, *versions: str
) -> list[tuple[str, str, str]]:
    return [
        (
            f"{family}-{float(version)}-{scope}",
            kind,
            name_pattern + _version_pattern(version) + scope_pattern,
        )
        for version in versions
        for scope, scope_pattern in (
            ("or-later", _OR_LATER_PATTERN),
            ("only", f"(?!{_OR_LATER_PATTERN})"),
        )
    ]


def _creative_commons_licenses(version: str) -> list[tuple[str, str, str]]:
    variants = {
        "-NC-ND": ("non_commercial", f" {_NC} {_ND}"),
        "-NC-SA": ("non_commercial", f" {_NC} {_SA}"),
        "-NC": ("non_commercial", f" {_NC}"),
        "-ND": ("no_derivatives", f" {_ND}"),
        "-SA": ("copyleft", f" {_SA}"),
        "": ("permissive", ""),
    }
    version_prefix = r"(?: license)?(?: version)? v?"
    id_suffix, version_pattern = (
        (f"-{version}.0", rf"{version_prefix}{version}\.0")
        if version
        else ("", rf"\b(?!{version_prefix}[34]\.0)")
    )
    return [
        (
            f"CC-BY{variant}{id_suffix}",
            kind,
            rf"{_CC_PATTERN}{variant_pattern}(?! (?:{_NC}|{_SA}|{_ND})\b){version_pattern}",
        )
        for variant, (kind, variant_pattern) in variants.items()
    ]


# Licences granted by name in a single sentence: (SPDX ID, kind, name pattern). IDs omit the version if none is stated.
_NAMED_LICENSES = [
    *_gnu_licenses("AGPL", r"(?:affero general public license|agpl)", "copyleft", "3"),
    *_gnu_licenses(
        "LGPL",
        rf"(?:(?:lesser|library) {_GPL_PATTERN}|lgpl)",
        "weak_copyleft",
        "3",
        "2.1",
        "2",
    ),
    *_gnu_licenses("GPL", _NOT_LESSER_PATTERN + _GPL_PATTERN, "copyleft", "3", "2"),
    (
        "GPL",
        "copyleft",
        rf"{_NOT_LESSER_PATTERN}{_GPL_PATTERN}\b(?!{_version_pattern('[23]')})",
    ),
    *_creative_commons_licenses("4"),
    *_creative_commons_licenses("3"),
    *_creative_commons_licenses(""),
    (
        "MPL-2.0",
        "weak_copyleft",
        "(?:mozilla public license|mpl)" + _version_pattern("2"),
    ),
    (
        "EPL-2.0",
        "weak_copyleft",
        "(?:eclipse public license|epl)" + _version_pattern("2"),
    ),
    (
        "EPL-1.0",
        "weak_copyleft",
        "(?:eclipse public license|epl)" + _version_pattern("1"),
    ),
    (
        "Apache-2.0",
        "permissive",
        "apache(?: software)?(?: license)?" + _version_pattern("2"),
    ),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1\.0)"),
    (
        "MIT",
        "permissive",
        r"(?:mit license|(?<=under |identifier |license |the |or )mit\b)",
    ),
    ("ISC", "permissive", r"isc\b"),
    ("Zlib", "permissive", r"zlib\b"),
    ("Unlicense", "public_domain", r"unlicense\b"),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons zero)\b"),
]

# Maps each sentence ID to a distinctive phrase from a licence text or standard notice.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "copyright notice and this permission notice (?:.{1,80} )?shall be included in all copies",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost_notice": "the copyright notices in the software and this entire statement",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "as_is": r"provided (?:by .{1,200} )?as is (?:and|without) .{0,80}warrant",
    "no_liability": "in no event (?:shall|will) .{1,200} be (?:held )?liable",
    "public_domain": (
        r"\bthis (?:\w+ )?is (?:hereby )?(?:released |placed |dedicated )?(?:in|into|to) the public domain"
    ),
    "rights_reserved": r"\ball rights reserved\b",
    **{
        f"grants_{license_id}": rf"\b{_GRANT_PATTERN} {name_pattern}"
        for license_id, _, name_pattern in _NAMED_LICENSES
    },
}

# Each rule consumes the sentences it matches, so longer rules must precede any rules they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary as_is?"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice as_is? no_liability?"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is no_liability?"),
    LicenseRule("BSL-1.0", "permissive", "boost_grant boost_notice as_is?"),
    LicenseRule("ISC", "permissive", "isc_grant as_is?"),
    LicenseRule(
        "Zlib", "permissive", "as_is? no_liability? zlib_grant zlib_origin zlib_altered"
    ),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    *(
        LicenseRule(license_id, kind, f"grants_{license_id}")
        for license_id, kind, _ in _NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)
