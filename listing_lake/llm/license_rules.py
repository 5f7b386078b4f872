"""Known license sentence patterns and the rules that map sentence sequences to licenses.

Patterns match normalized sentences: lowercase, with the US spelling of "license", containing only letters, digits
and the dots in version numbers, with single spaces between words.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
RESERVED = "reserved"

# Ordered from least to most restrictive.
TERMS = (PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED)


@dataclass(frozen=True)
class LicenseRule:
    """Matches `license` when the sentence IDs in `sequence` appear consecutively. A "?" suffix makes an ID optional."""

    license: str
    terms: str
    sequence: str


@dataclass(frozen=True)
class LicenseRuleSet:
    """Patterns and rules for license detection.

    A sentence containing any of the `keywords` is tagged with the ID of every matching pattern in `sentences`.
    If none match but `legal` does, it is tagged as an unknown clause. `rules` consume sentence IDs in order.
    """

    keywords: Sequence[str]
    sentences: Mapping[str, str]
    legal: str
    rules: Sequence[LicenseRule]


_GRANT_PATTERN = (
    "(?:spdx license identifier |(?<!not )(?<!longer )"
    "(?:licensed|released|distributed|published|available|provided|modify it) under (?:the terms of )?(?:the |an? )?)"
)
_GPL_PATTERN = "(?:gnu )?(?:general public license|gpl)(?: as published by the free software foundation)?(?: either)?"
_VERSION_PATTERN = " ?(?:version |v ?)?"

_KEYWORDS = (
    "licen",
    "right",
    "under",
    "permission",
    "redistribut",
    "warrant",
    "endorse",
    "domain",
    "acknowledg",
)
_LEGAL_PATTERN = r"\b(?:licens|copyright|rights|permission|redistribut|warrant|endorse)"

# Wording is taken from the published license texts and their standard notices.
_SENTENCE_PATTERNS = {
    "copyright": "copyright (?:c )?[0-9]{4}",
    "all_rights_reserved": "all rights reserved",
    "mit_name": f"{_GRANT_PATTERN}mit",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_name": f"{_GRANT_PATTERN}isc",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "as_is": "software is provided (?:by [a-z ]{1,80} )?as is",
    "bsd2_name": f"{_GRANT_PATTERN}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "bsd3_name": f"{_GRANT_PATTERN}(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache2_name": rf"{_GRANT_PATTERN}apache(?: software)?(?: license)?{_VERSION_PATTERN}2(?:\.0)?",
    "mpl2_name": rf"(?:{_GRANT_PATTERN}|subject to the terms of the )(?:mozilla public license|mpl){_VERSION_PATTERN}2\.0",
    "gpl2_name": rf"{_GRANT_PATTERN}{_GPL_PATTERN}{_VERSION_PATTERN}2(?:\.0)?",
    "gpl3_name": rf"{_GRANT_PATTERN}{_GPL_PATTERN}{_VERSION_PATTERN}3(?:\.0)?",
    "lgpl_name": f"{_GRANT_PATTERN}(?:gnu )?(?:(?:lesser|library) general public license|lgpl(?:v[0-9])?)",
    "agpl_name": f"{_GRANT_PATTERN}(?:gnu )?(?:affero general public license|agpl(?:v3)?)",
    "or_later": "or (?:at your option )?(?:any )?later",
    "cc_by_name": f"{_GRANT_PATTERN}(?:cc by|creative commons attribution)",
    "cc_nc": "(?<=cc by |attribution )(?:nc|non ?commercial)",
    "cc_nd": "(?<=cc by |cc by nc |attribution |commercial )(?:nd|no ?deriv(?:ative)?s)",
    "cc_sa": "(?<=cc by |cc by nc |attribution |commercial )(?:sa|share ?alike)",
    "cc0_name": f"{_GRANT_PATTERN}(?:cc0|creative commons zero)",
    "public_domain": "(?<!not )(?:released|placed|dedicated) (?:into|in|to) the public domain",
}

# Licenses use SPDX names, omitting the version where notices differ only by version. Longer sequences come first.
_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary as_is"),
    LicenseRule("BSD-3-Clause", PERMISSIVE, "bsd3_name"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd2_name"),
    LicenseRule("MIT", PERMISSIVE, "mit_grant mit_notice as_is"),
    LicenseRule("MIT", PERMISSIVE, "mit_name"),
    LicenseRule("ISC", PERMISSIVE, "isc_grant as_is?"),
    LicenseRule("ISC", PERMISSIVE, "isc_name"),
    LicenseRule("Apache-2.0", PERMISSIVE, "apache2_name"),
    LicenseRule("MPL-2.0", COPYLEFT, "mpl2_name"),
    LicenseRule("GPL-2.0-or-later", COPYLEFT, "gpl2_name or_later"),
    LicenseRule("GPL-2.0-only", COPYLEFT, "gpl2_name"),
    LicenseRule("GPL-3.0-or-later", COPYLEFT, "gpl3_name or_later"),
    LicenseRule("GPL-3.0-only", COPYLEFT, "gpl3_name"),
    LicenseRule("LGPL", COPYLEFT, "lgpl_name or_later?"),
    LicenseRule("AGPL", COPYLEFT, "agpl_name or_later?"),
    LicenseRule("CC-BY-NC-ND", RESTRICTED, "cc_by_name cc_nc cc_nd"),
    LicenseRule("CC-BY-NC-SA", RESTRICTED, "cc_by_name cc_nc cc_sa"),
    LicenseRule("CC-BY-NC", RESTRICTED, "cc_by_name cc_nc"),
    LicenseRule("CC-BY-ND", RESTRICTED, "cc_by_name cc_nd"),
    LicenseRule("CC-BY-SA", COPYLEFT, "cc_by_name cc_sa"),
    LicenseRule("CC-BY", PERMISSIVE, "cc_by_name"),
    LicenseRule("CC0-1.0", PERMISSIVE, "cc0_name"),
    LicenseRule("Public-Domain", PERMISSIVE, "public_domain"),
    LicenseRule("All-Rights-Reserved", RESERVED, "all_rights_reserved"),
)

DEFAULT_RULE_SET = LicenseRuleSet(_KEYWORDS, _SENTENCE_PATTERNS, _LEGAL_PATTERN, _RULES)
