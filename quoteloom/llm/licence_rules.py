"""Normalisation rules, sentence patterns and matching rules for licence detection."""

from __future__ import annotations

from typing import NamedTuple

# A sentence is treated as legal text if its lower-cased form contains any of these keywords.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "redistribut",
    "warrant",
    "liable",
    "permission",
    "endorse",
    "advertising",
    "domain",
    "commons",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

# Applied in order, after lower-casing the sentence and replacing punctuation with single spaces.
NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"\b(?:the|an?|gnu) ", ""),
    (r"(?:\b(?:version|ver|v) ?|(?<=gpl)v?)(?=\d)", " "),
    (r"(?:lesser|library) general public license", "lgpl"),
    (r"affero general public license", "agpl"),
    (r"general public license", "gpl"),
    (r"as published by free software foundation(?: either)?", ""),
    (r"mozilla public license", "mpl"),
    (r"eclipse public license", "epl"),
    (r"creative commons", "cc"),
    (r"attribution", "by"),
    (r"non ?commercial", "nc"),
    (r"share ?alike", "sa"),
    (r"no ?deriv[a-z]*(?: works)?", "nd"),
    (
        r"\b(?:licensed|released|distributed|published|provided|available|modify it) under"
        r"(?: terms of)?|subject to terms of|spdx license identifier|^license\b",
        "licensed under",
    ),
    (r"\b(?:not|never|no longer|isn t)(?: be| been)? licensed under", "withheld from"),
    (r" +", " "),
)

# Licence names as they appear in a grant, optionally followed by a version.
GRANT_PATTERNS = {
    "Apache": r"apache(?: software)?",
    "Mit": r"(?:mit|expat)",
    "Isc": r"isc",
    "Bsd3": r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "Bsd2": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Gpl": r"gpl",
    "Lgpl": r"lgpl",
    "Agpl": r"agpl",
    "Mpl": r"mpl",
    "Epl": r"epl",
    "Cc0": r"cc ?(?:0|zero)",
    "CcBy": r"cc by(?! (?:nc|nd|sa)\b)",
    "CcBySa": r"cc by sa",
    "CcByNd": r"cc by nd",
    "CcByNc": r"cc by nc(?! (?:nd|sa)\b)",
    "CcByNcSa": r"cc by nc sa",
    "CcByNcNd": r"cc by nc nd",
}

# Key phrases that identify the other sentences in licence texts and notices.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c |copyright )?\d{4}",
    "AllRights": r"all rights reserved",
    "OrLater": r"or (?:at your option )?(?:any )?later",
    "PublicDomain": r"(?:released into|dedicated to|placed in|is in) public domain",
    "MitPermission": r"permission is hereby granted free of charge to any person obtaining copy",
    "MitNotice": r"above copyright notice and this permission notice shall be included",
    "IscPermission": r"permission to use copy modify and (?:or )?distribute this software for any",
    "BsdPermission": r"redistribution and use in source and binary forms",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products",
    "AsIs": r"(?:provided (?:by [a-z ]{1,60} )?as is|as is basis|without any warranty)",
    "NoLiability": r"in no event shall",
    "Compliance": r"except in compliance with license",
    "SeeLicense": r"(?:(?:obtain|received) copy of|see) (?:license|[al]?gpl)",
}

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenceRule(NamedTuple):
    """A licence and the consecutive sentence IDs that identify it.

    ``{}`` in the name is a placeholder for the version, if the first sentence specifies one.
    """

    name: str
    category: str
    sentences: str


# Applied in order; each rule consumes the sentences it matches.
RULES = (
    LicenceRule(
        "BSD-4-Clause", "permissive", "BsdPermission BsdSource BsdBinary BsdAdvertising"
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", "BsdPermission BsdSource BsdBinary BsdEndorsement"
    ),
    LicenceRule("BSD-2-Clause", "permissive", "BsdPermission BsdSource BsdBinary"),
    LicenceRule("MIT", "permissive", "MitPermission MitNotice"),
    LicenceRule("MIT-0", "permissive", "MitPermission AsIs"),
    LicenceRule("ISC", "permissive", "IscPermission AsIs"),
    LicenceRule("AGPL{}-or-later", "copyleft", "Agpl OrLater"),
    LicenceRule("LGPL{}-or-later", "copyleft", "Lgpl OrLater"),
    LicenceRule("GPL{}-or-later", "copyleft", "Gpl OrLater"),
    LicenceRule("AGPL{}", "copyleft", "Agpl"),
    LicenceRule("LGPL{}", "copyleft", "Lgpl"),
    LicenceRule("GPL{}", "copyleft", "Gpl"),
    LicenceRule("MPL{}", "copyleft", "Mpl"),
    LicenceRule("EPL{}", "copyleft", "Epl"),
    LicenceRule("Apache{}", "permissive", "Apache"),
    LicenceRule("MIT", "permissive", "Mit"),
    LicenceRule("ISC", "permissive", "Isc"),
    LicenceRule("BSD-3-Clause", "permissive", "Bsd3"),
    LicenceRule("BSD-2-Clause", "permissive", "Bsd2"),
    LicenceRule("CC-BY-NC-ND{}", "restricted", "CcByNcNd"),
    LicenceRule("CC-BY-NC-SA{}", "restricted", "CcByNcSa"),
    LicenceRule("CC-BY-NC{}", "restricted", "CcByNc"),
    LicenceRule("CC-BY-ND{}", "restricted", "CcByNd"),
    LicenceRule("CC-BY-SA{}", "copyleft", "CcBySa"),
    LicenceRule("CC-BY{}", "permissive", "CcBy"),
    LicenceRule("CC0-1.0", "public-domain", "Cc0"),
    LicenceRule("Public-Domain", "public-domain", "PublicDomain"),
    LicenceRule("All-Rights-Reserved", "proprietary", "AllRights"),
)
