"""Sentence patterns and sequence rules for detecting public licences.

Patterns are regular expressions over normalised text: lowercased, with each run of non-alphanumeric characters replaced
by one space. They must not contain capturing groups. Licence names are SPDX identifiers where available.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

# Licence categories, ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)


class LicenseRule(NamedTuple):
    """Identifies ``license`` when ``sentences`` appear in order, at most ``max_gap`` unknown sentences apart."""

    name: str
    license: str
    category: str
    sentences: Sequence[str]
    max_gap: int = 3


@dataclass(frozen=True)
class LicenseRuleSet:
    """Patterns keyed by sentence id, and ``rules`` in descending priority order.

    A sentence is recognised if it matches one of ``sentences``, or ``lead_in`` followed by one of ``notices``. Every
    rule must include a sentence containing a keyword from ``cues``, because texts without one are skipped.
    """

    lead_in: str
    notices: Mapping[str, str]
    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]
    cues: Sequence[str]


def _build_version_pattern(major: int, minor: int = 0) -> str:
    return f"(?: version | v ?|v| ){major}" + (f" {minor}" if minor else "(?: 0)?")


def _build_gnu_pattern(title_prefix: str, acronym: str, version: str) -> str:
    name = (
        f"(?:gnu )?(?:{title_prefix}general public licen[sc]e(?: {acronym})?|{acronym})"
    )
    version_suffix = "(?: only| or later| or (?:at your option )?any later version)?"
    publisher = "(?: as published by the free software foundation(?: either)?)?"
    return f"{name}{publisher}{version}(?: of the licen[sc]e)?{version_suffix}"


def _build_creative_commons_pattern(code: str, title: str) -> str:
    name = f"(?:(?:creative commons )?cc {code}|creative commons {title})"
    version = "(?: [1-4] [05])?(?: international| unported| generic)?(?: public)?"
    return f"{name}{version}(?:(?: licen[sc]e)? cc {code} [1-4] [05])?"


_LEAD_IN_PATTERN = (
    "(?:(?:(?:this|the|all|our) (?:[a-z]+ ){1,2}(?:is|are) |(?:it|text|content|code) is )?"
    "(?:licen[sc]ed|released|distributed|published|provided|(?:made )?available)(?: to you)? under"
    "|you can redistribute it and or modify it under|this source code form is subject to|spdx license identifier"
    "|licen[sc]e)(?: the terms of)?(?: the| an?)?"
)

# Licences detectable from a one-sentence notice, as (identifier, category, name pattern).
_NAMED_LICENSES = (
    (
        "AGPL-3.0",
        "copyleft",
        _build_gnu_pattern("affero ", "agpl", _build_version_pattern(3)),
    ),
    ("GPL-3.0", "copyleft", _build_gnu_pattern("", "gpl", _build_version_pattern(3))),
    ("GPL-2.0", "copyleft", _build_gnu_pattern("", "gpl", _build_version_pattern(2))),
    (
        "LGPL-3.0",
        "copyleft",
        _build_gnu_pattern("lesser ", "lgpl", _build_version_pattern(3)),
    ),
    (
        "LGPL-2.1",
        "copyleft",
        _build_gnu_pattern("lesser ", "lgpl", _build_version_pattern(2, 1)),
    ),
    ("GPL", "copyleft", _build_gnu_pattern("", "gpl", "")),
    (
        "MPL-2.0",
        "copyleft",
        f"(?:mozilla public licen[sc]e|mpl){_build_version_pattern(2)}",
    ),
    (
        "EPL-2.0",
        "copyleft",
        f"(?:eclipse public licen[sc]e|epl){_build_version_pattern(2)}",
    ),
    (
        "CC-BY-NC-ND",
        "non_commercial",
        _build_creative_commons_pattern(
            "by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"
        ),
    ),
    (
        "CC-BY-NC-SA",
        "non_commercial",
        _build_creative_commons_pattern(
            "by nc sa", "attribution non ?commercial share ?alike"
        ),
    ),
    (
        "CC-BY-NC",
        "non_commercial",
        _build_creative_commons_pattern("by nc", "attribution non ?commercial"),
    ),
    (
        "CC-BY-ND",
        "no_derivatives",
        _build_creative_commons_pattern("by nd", "attribution no ?deriv(?:ative)?s"),
    ),
    (
        "CC-BY-SA",
        "copyleft",
        _build_creative_commons_pattern("by sa", "attribution share ?alike"),
    ),
    ("CC-BY", "permissive", _build_creative_commons_pattern("by", "attribution")),
    (
        "Apache-2.0",
        "permissive",
        f"apache(?: software)?(?: licen[sc]e)?{_build_version_pattern(2)}(?: the licen[sc]e)?",
    ),
    ("MIT", "permissive", "mit(?: licen[sc]e mit)?"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("ISC", "permissive", "isc"),
    (
        "CC0-1.0",
        "public_domain",
        "(?:(?:creative commons )?cc0|creative commons zero)(?: 1 0)?(?: universal)?",
    ),
    ("Unlicense", "public_domain", "unlicense"),
)

# Sentences from licence texts and headers. Patterns ending in ".*" are prefix matches.
_SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy.*",
    "mit_condition": "the above copyright notice and this permission notice shall be included in all copies.*",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose.*",
    "as_is": "the software is provided as is.*",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted.*",
    "bsd_source": "(?:1 )?redistributions of source code must retain the above copyright notice.*",
    "bsd_binary": "(?:2 )?redistributions in binary form must reproduce the above copyright notice.*",
    "bsd_endorsement": "(?:3 )?neither the name of.*",
    "apache_title": "apache license version 2 0 january 2004",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "gpl3_title": "gnu general public license version 3 29 june 2007",
    "gpl2_title": "gnu general public license version 2 june 1991",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document.*",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "unlicense_grant": "anyone is free to copy modify publish use compile sell or distribute this software.*",
    "public_domain": "this [a-z]+ (?:is|has been) (?:in|dedicated to|released into|placed in) the public domain",
    "rights_reserved": "(?:(?:copyright|c|[0-9]{4})\\b.{0,80}?\\x20)?all rights reserved",
}

# Wrapped lines of a long clause count as unknown sentences, so full-text rules allow larger gaps.
_TEXT_RULES = (
    LicenseRule("gpl3_text", "GPL-3.0", "copyleft", ("gpl3_title", "gnu_verbatim"), 6),
    LicenseRule("gpl2_text", "GPL-2.0", "copyleft", ("gpl2_title", "gnu_verbatim"), 6),
    LicenseRule(
        "apache_text", "Apache-2.0", "permissive", ("apache_title", "apache_terms")
    ),
    LicenseRule("mit_text", "MIT", "permissive", ("mit_grant", "mit_condition"), 10),
    LicenseRule("isc_text", "ISC", "permissive", ("isc_grant", "as_is"), 6),
    LicenseRule(
        "bsd3_text",
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
        6,
    ),
    LicenseRule(
        "bsd2_text",
        "BSD-2-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary"),
        6,
    ),
    LicenseRule(
        "unlicense_text",
        "Unlicense",
        "public_domain",
        ("unlicense_release", "unlicense_grant"),
    ),
)

PUBLIC_LICENSES = LicenseRuleSet(
    lead_in=_LEAD_IN_PATTERN,
    # Non-greedy, so a notice does not consume the word "license" that starts another notice on the next line.
    notices={
        f"under_{license}": f"{name_pattern}(?: licen[sc]e)??"
        for license, _, name_pattern in _NAMED_LICENSES
    },
    sentences=_SENTENCE_PATTERNS,
    rules=(
        *_TEXT_RULES,
        *(
            LicenseRule(f"{license}_notice", license, category, (f"under_{license}",))
            for license, category, _ in _NAMED_LICENSES
        ),
        LicenseRule("dedication", "Public-Domain", "public_domain", ("public_domain",)),
        LicenseRule(
            "reservation", "All-Rights-Reserved", "proprietary", ("rights_reserved",)
        ),
    ),
    cues=("licen", "under", "permi", "domain", "reserved", "subject"),
)
