"""Detect licences by sentence matching, using built-in Spark functions and no shuffle.

Based on German et al., "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010): legal sentences are normalised and replaced by
identifiers, and ordered rules are matched against the sequence of identifiers.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm import licence_rules as known
from quoteloom.llm.frames import let, text_or_empty, with_struct_fields
from quoteloom.llm.licence_rules import LicenceRule

UNKNOWN = "Unknown"

# A full stop (except in the abbreviation "v."), or a line with only whitespace or comment markers.
_SENTENCE_END_PATTERN = r"\.(?<!\b[vV]\.)\s|\n[\x20\t\r#*/;-]*+\n"
_VERSION_PATTERN = r"(?: license)?(?: (\d(?: \d)?)\b)?"


def scan_licences(
    docs: DataFrame, rules: Sequence[LicenceRule] = known.RULES
) -> DataFrame:
    """Add columns describing the licences detected in ``text``.

    ``sentence_ids`` lists the legal sentences in order, with unrecognised ones as "Unknown". These
    break a rule's sequence, so a licence with an inserted clause is not mistaken for the original.
    ``licences`` holds the sorted, distinct licence names. ``licence_category`` is their most
    restrictive category; if no licence matches, it is "unknown" if there is legal text, else "none".

    Null or empty text yields no sentences, and long texts are not truncated. Rows are scanned
    independently, so duplicates are preserved and empty input gives an empty result.
    """
    ids = sentence_ids(text_or_empty())
    return with_struct_fields(
        docs, let(ids, lambda bound_ids: _apply_rules(bound_ids, rules))
    )


def sentence_ids(text: Column) -> Column:
    """Return the IDs of the legal sentences in ``text``. Grant IDs end with the version, if any."""
    legal_sentences = F.filter(F.split(text, _SENTENCE_END_PATTERN), _has_legal_keyword)
    ids = F.flatten(
        F.transform(
            F.transform(legal_sentences, _normalise_sentence), _match_sentence_ids
        )
    )
    return F.when(_has_legal_keyword(text), ids).otherwise(F.array())


def _has_legal_keyword(text: Column) -> Column:
    return let(
        F.lower(text),
        lambda lowered: reduce(
            operator.or_, map(lowered.contains, known.LEGAL_KEYWORDS)
        ),
    )


def _normalise_sentence(sentence: Column) -> Column:
    expanded = F.regexp_replace(F.lower(sentence), "©", " copyright ")
    cleaned = F.trim(F.regexp_replace(expanded, r"[^\p{L}\d]+", " "))
    return reduce(
        lambda text, rule: F.regexp_replace(text, *rule),
        known.NORMALISATION_RULES,
        cleaned,
    )


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the IDs of all matching patterns in order of position, or "Unknown" if none match.

    Several patterns can match because notices often omit the full stops between sentences.
    """

    def match_pattern(pattern: str, sentence_id: Column) -> Column:
        position = F.regexp_instr(sentence, F.lit(pattern))
        return F.when(
            sentence.rlike(pattern),
            F.struct(position.alias("at"), sentence_id.alias("id")),
        )

    def match_grant(name: str, licence_pattern: str) -> Column:
        pattern = rf"\blicensed under {licence_pattern}\b{_VERSION_PATTERN}"
        digits = F.regexp_extract(sentence, pattern, 1)
        version = F.regexp_replace(
            F.concat(digits, F.lit(" 0")), r"^(\d) (\d).*", "-$1.$2"
        )
        return match_pattern(
            pattern, F.concat_ws("", F.lit(name), F.when(digits != "", version))
        )

    candidates = [
        match_grant(name, licence_pattern)
        for name, licence_pattern in known.GRANT_PATTERNS.items()
    ]
    candidates += [
        match_pattern(rf"\b{pattern}\b", F.lit(name))
        for name, pattern in known.SENTENCE_PATTERNS.items()
    ]
    matched_ids = F.sort_array(
        F.filter(F.array(*candidates), lambda x: x.isNotNull())
    ).id
    return let(
        matched_ids,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN])),
    )


def _apply_rules(ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Apply the rules to the sentence IDs in order and return a summary struct.

    Each match is replaced with ``<category index:name>`` so that later rules cannot match it.
    """

    def build_summary(sequence: Column) -> Column:
        licence_names = F.regexp_extract_all(sequence, F.lit(r":([^>]*)>"))
        strictest_index = F.array_max(
            F.regexp_extract_all(sequence, F.lit(r"<(\d)"))
        ).cast("int")
        category = F.get(F.lit(list(known.CATEGORIES)), strictest_index)
        fallback_category = F.when(F.size(ids) > 0, "unknown").otherwise("none")
        return F.struct(
            ids.alias("sentence_ids"),
            F.sort_array(F.array_distinct(licence_names)).alias("licences"),
            F.coalesce(category, fallback_category).alias("licence_category"),
        )

    sequence = F.array_join(ids, " ")
    for rule in rules:
        replacement = (
            f"<{known.CATEGORIES.index(rule.category)}:{rule.name.format('$1')}>"
        )
        sequence = F.regexp_replace(sequence, _rule_pattern(rule), replacement)
    return let(F.when(F.size(ids) > 0, sequence).otherwise(""), build_summary)


def _rule_pattern(rule: LicenceRule) -> str:
    """Build a rule's regex, treating a preceding "all rights reserved" as part of the notice."""
    sequence_pattern = " ".join(rf"{name}(-[\d.]+)?" for name in rule.sentences.split())
    return rf"(?<!\S)(?:AllRights (?:Copyright )?)?{sequence_pattern}(?!\S)"
