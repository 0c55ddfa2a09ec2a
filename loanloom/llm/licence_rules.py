"""Licence sentence patterns, and the rules that map sentence sequences to licences.

Patterns match normalised sentences: lowercased, with the American spelling "license", and with punctuation
replaced by single spaces, except for the dots in version numbers.
"""

from typing import NamedTuple


class SentencePattern(NamedTuple):
    """A named sentence regex. ``cues`` are prefilter keywords: any text matching ``pattern`` must contain one."""

    name: str
    pattern: str
    cues: tuple[str, ...]


class LicenceRule(NamedTuple):
    """A licence and the names of the consecutive sentence patterns that identify it."""

    licence: str
    category: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)

# Distinctive phrases from each sentence of the short licences that are quoted verbatim.
_VERBATIM_SENTENCES = (
    SentencePattern("copyright", r"copyright (?:c )?\d{4}", ("copyright",)),
    SentencePattern("rights_reserved", "all rights reserved", ("reserved",)),
    SentencePattern(
        "mit_grant",
        "permission is hereby granted free of charge to any person obtaining",
        ("permission",),
    ),
    SentencePattern(
        "mit_condition",
        "above copyright notice and this permission notice shall be included",
        ("permission",),
    ),
    SentencePattern(
        "mit_warranty",
        "software is provided as is without warranty of any kind",
        ("warrant",),
    ),
    SentencePattern(
        "isc_grant",
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee "
        "is hereby granted provided that",
        ("permission",),
    ),
    SentencePattern(
        "isc_warranty",
        "software is provided as is and .{1,60}? disclaims? all warranties",
        ("warrant",),
    ),
    SentencePattern(
        "bsd_grant",
        "redistribution and use in source and binary forms with or without",
        ("redistribut",),
    ),
    SentencePattern(
        "bsd_source",
        "redistributions of source code must retain the above copyright",
        ("redistribut",),
    ),
    SentencePattern(
        "bsd_binary",
        "redistributions in binary form must reproduce the above copyright",
        ("redistribut",),
    ),
    SentencePattern(
        "bsd_advertising",
        "all advertising materials mentioning features or use of",
        ("advertising",),
    ),
    SentencePattern(
        "bsd_endorsement",
        "be used to endorse or promote products derived from this software",
        ("endorse",),
    ),
    SentencePattern(
        "bsd_warranty",
        "provided by .{1,100}? as is and any express(?:ed)? or implied warranties",
        ("warrant",),
    ),
    SentencePattern(
        "unlicense",
        "free and unencumbered software released into the public domain",
        ("unencumbered",),
    ),
)

_BSD_OPENING = ("bsd_grant", "bsd_source", "bsd_binary")

# Order matters: a rule must precede any rule that matches a subset of its sentences.
_VERBATIM_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_OPENING, "bsd_advertising", "bsd_endorsement"),
    ),
    LicenceRule("BSD-3-Clause", "permissive", (*_BSD_OPENING, "bsd_endorsement")),
    LicenceRule("BSD-2-Clause", "permissive", (*_BSD_OPENING, "bsd_warranty")),
    LicenceRule("MIT", "permissive", ("mit_grant", "mit_condition")),
    LicenceRule("MIT-0", "permissive", ("mit_grant", "mit_warranty")),
    LicenceRule("ISC", "permissive", ("isc_grant", "isc_warranty")),
    LicenceRule("Unlicense", "public_domain", ("unlicense",)),
)

# Grant phrases that precede a licence name. Requiring one excludes sentences that only mention a licence.
_GRANT = (
    "(?:(?<!not |never |no longer )(?:licensed|released|distributed|published|available|provided|modify it) "
    "(?:to you )?under (?:the terms of )?|subject to the terms of |spdx license identifier )(?:the |an? )?"
)
_GRANT_CUES = ("under", "terms", "spdx")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    number_pattern = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    return rf" ?(?:version |v ?)?{number_pattern}(?![.\d])"


def _gnu_names() -> list[tuple[str, str, str]]:
    families = (
        ("AGPL", "copyleft", "affero ", ("3.0",)),
        ("LGPL", "weak_copyleft", "(?:lesser|library) ", ("2.0", "2.1", "3.0")),
        ("GPL", "copyleft", "", ("2.0", "3.0")),
    )
    entries = []
    for family, category, prefix, versions in families:
        name_pattern = f"(?:gnu )?(?:{prefix}general public license|{family.lower()})"
        for version in versions:
            versioned_pattern = f"{name_pattern}(?: as published by the free software foundation)?(?: either)?{_version_pattern(version)}"
            or_later_pattern = f"{versioned_pattern}(?: of the license)? or (?:at your option )?(?:any )?later"
            entries += [(f"{family}-{version}-or-later", category, or_later_pattern)]
            entries += [(f"{family}-{version}-only", category, versioned_pattern)]
        entries.append((family, category, name_pattern))
    return entries


def _creative_commons_names() -> list[tuple[str, str, str]]:
    term_patterns = {
        "NC": " (?:nc|non ?commercial)",
        "ND": " (?:nd|no ?deriv(?:ative)?s)",
        "SA": " (?:sa|share ?alike)",
    }
    variants = (
        (("NC", "ND"), "non_commercial"),
        (("NC", "SA"), "non_commercial"),
        (("NC",), "non_commercial"),
        (("ND",), "no_derivatives"),
        (("SA",), "copyleft"),
        ((), "permissive"),
    )
    entries = []
    for codes, category in variants:
        family = "-".join(["CC-BY", *codes])
        name_pattern = "(?:cc by|creative commons attribution)" + "".join(
            term_patterns[code] for code in codes
        )
        entries += [
            (f"{family}-{version}", category, name_pattern + _version_pattern(version))
            for version in ("3.0", "4.0")
        ]
        entries.append((family, category, name_pattern))
    return entries


# Licences identifiable by name in one sentence: (SPDX identifier or unversioned family, category, name pattern).
_LICENCE_NAMES = (
    ("MIT-0", "permissive", "mit (?:0|no attribution)"),
    ("MIT", "permissive", "(?:mit|expat)"),
    ("ISC", "permissive", "isc"),
    (
        "Apache-2.0",
        "permissive",
        "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    ),
    (
        "BSL-1.0",
        "permissive",
        "(?:boost software license|bsl)" + _version_pattern("1.0"),
    ),
    (
        "MPL-2.0",
        "weak_copyleft",
        "(?:mozilla public license|mpl)" + _version_pattern("2.0"),
    ),
    (
        "EPL-2.0",
        "weak_copyleft",
        "(?:eclipse public license|epl)" + _version_pattern("2.0"),
    ),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:cc0|zero))"),
    *_gnu_names(),
    *_creative_commons_names(),
)

# If two patterns match at the same position, the one listed first takes precedence.
SENTENCES = (
    *_VERBATIM_SENTENCES,
    *(
        SentencePattern(f"under_{licence}", _GRANT + pattern, _GRANT_CUES)
        for licence, _, pattern in _LICENCE_NAMES
    ),
)

RULES = (
    *_VERBATIM_RULES,
    *(
        LicenceRule(licence, category, (f"under_{licence}",))
        for licence, category, _ in _LICENCE_NAMES
    ),
)
