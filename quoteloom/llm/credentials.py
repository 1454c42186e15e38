"""Detect credentials in text by pairing their parts, using only built-in Spark functions.

A credential has a secret, and often an identifier and an endpoint. Strong matches are reported on
their own. Weak matches, such as ``user=ann`` or forty random letters, are reported only if a
complementary part is nearby in the same scope: a secret for an identifier or endpoint, and either
of those for a secret. Scopes are delimited by blank lines and ``[section]`` headers.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.frames import text_or_empty, with_lookup
from quoteloom.llm.spans import merge_spans, replace_spans
from quoteloom.session import materialize

SECRET = "secret"
IDENTIFIER = "identifier"
ENDPOINT = "endpoint"
_BORDER = "border"

MAX_PAIR_DISTANCE = 300
REDACTION_MARKER = "[REDACTED]"


class CredentialKind(NamedTuple):
    """A detection rule for a credential part. ``group`` captures the value and must end the match.

    A match is strong (reported on its own) if its value has at least ``strong_from`` characters.
    """

    name: str
    role: str
    pattern: str
    group: int = 0
    strong_from: int | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_PATTERN = r"""([^\s"',;&]+)"""
_USER_NAMES = r"user(?:_?name)?|login|uid|(?:client|account|app|key)_?s?id"

CREDENTIAL_KINDS = (
    CredentialKind(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        strong_from=6,
    ),
    CredentialKind("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong_from=20),
    CredentialKind("hex", SECRET, r"[0-9a-f]{24,}", strong_from=24),
    CredentialKind(
        "random",
        SECRET,
        r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{32})(?=[A-Z0-9+/]*+[a-z])(?=[a-z0-9+/]*+[A-Z])"
        r"(?<![.:-])[A-Za-z0-9+/]++={0,2}",
    ),
    CredentialKind(
        "pass",
        SECRET,
        rf"(?i)(?<![a-z])(?:pass|passphrase|pwd|pin|auth){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        1,
    ),
    CredentialKind("url_password", SECRET, r"(?<=://)[^\s:/@]*+:([^\s/@]++)(?=@)", 1),
    CredentialKind(
        "user",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:{_USER_NAMES}){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        1,
    ),
    CredentialKind("session_access", IDENTIFIER, r"\bASIA[A-Z0-9]{16}\b"),
    CredentialKind(
        "url", ENDPOINT, r"(?<=://)(?:[^\s/@]*+@)?([A-Za-z0-9.-]+(?::\d+)?)", 1
    ),
    CredentialKind(
        "host",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        1,
    ),
    CredentialKind("border", _BORDER, r"\n[\x20\t\r]*+(?=\n|\[[\w .-]++\]\r?\n)"),
)

# Every secret and every strong match contains 20 consecutive base64 characters or follows a known
# prefix. These two prefilter patterns run on all texts, so both avoid a full match attempt at each
# character: the first repeatedly skips to the last non-base64 character within the next 20 until
# there is none, and the second only looks behind from : and =.
_LONG_TOKEN_PATTERN = (
    rf"(?s)\A(?>.{{0,19}}[^{string.ascii_letters}{string.digits}+/])*+.{{20}}"
)
_SECRET_NAMES = r"pass(?:word|wd|phrase)?|pwd|pin|auth|secret|token|key"
_SECRET_HINT_PATTERN = (
    rf"""[:=](?i:(?<=(?:{_SECRET_NAMES})["']?\x20{{0,3}}.|\x20{{4}}.)|//[^\s/@]*+@)"""
)

_PART_FIELDS = [
    "start",
    "rank",
    "end",
    "kind",
    "role",
    "value_start",
    "strong",
    "partner_start",
]


def find_credentials(
    docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Add a ``credentials`` column listing the credential parts detected in ``text``.

    Parts are sorted by start offset, then by their order in ``CREDENTIAL_KINDS``. Each has a
    ``kind`` with its ``rank`` and ``role``; zero-based code point offsets ``start``,
    ``value_start`` and ``end``; a ``strong`` flag; and ``partner_start``, the start of the nearest
    complementary part within ``max_distance`` characters. Ties go to the earlier part.

    Null or empty text yields no parts, and long texts are not truncated. Only ``text`` is
    inspected, so duplicate rows are preserved, each with its parts. Empty input gives an empty
    result. Only texts that pass the prefilter are materialised and shuffled.
    """
    is_candidate = may_hold_credential(text_or_empty())
    docs = docs.drop("credentials")
    candidates_df = materialize(docs.filter(is_candidate), "suspect-texts")

    digest = F.sha2("text", 256)
    parts_df = materialize(
        _extract_parts(candidates_df.select(digest.alias("digest"), "text")),
        "credential-parts",
    )
    reported_df = _join_nearby_parts(parts_df, max_distance).filter(
        "strong OR partner_start IS NOT NULL"
    )
    lookup_df = reported_df.groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct(*_PART_FIELDS)))
    )
    annotated_df = with_lookup(candidates_df, "credentials", digest, lookup_df)
    combined_df = annotated_df.unionByName(
        docs.filter(~is_candidate), allowMissingColumns=True
    )
    return combined_df.withColumn("credentials", F.coalesce("credentials", F.array()))


def redact_credentials(
    docs: DataFrame,
    max_distance: int = MAX_PAIR_DISTANCE,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Run ``find_credentials`` and replace secret and identifier values in ``text`` with ``marker``.

    Endpoints and texts without credentials, including nulls, are left unchanged.
    """
    sensitive_parts = F.filter("credentials", lambda part: part.role != ENDPOINT)
    redacted_text = replace_spans(
        F.col("text"), merge_spans(sensitive_parts, start="value_start"), marker
    )
    return find_credentials(docs, max_distance).withColumn("text", redacted_text)


def may_hold_credential(text: Column) -> Column:
    """Return a cheap prefilter that is true for every text with a secret or a strong match."""
    has_secret_hint = (text.contains(":") | text.contains("=")) & text.rlike(
        _SECRET_HINT_PATTERN
    )
    return has_secret_hint | text.rlike(_LONG_TOKEN_PATTERN)


def _extract_parts(texts_df: DataFrame) -> DataFrame:
    """Return one row per match in each distinct text, with its offsets and ``scope``."""
    matches = F.concat(
        *(_find_matches(rank, kind) for rank, kind in enumerate(CREDENTIAL_KINDS))
    )
    matches_df = (
        texts_df.select("digest", F.inline(matches)).distinct().repartition("digest")
    )
    kind_window = Window.partitionBy("digest", "rank").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(kind_window)
    scope = F.count_if(F.col("role") == _BORDER).over(
        Window.partitionBy("digest").orderBy("start")
    )
    start_cols = {
        "start": F.col("end") - F.col("length"),
        "value_start": F.col("end") - F.col("value"),
    }
    parts_df = (
        matches_df.withColumn("end", end)
        .withColumns(start_cols)
        .withColumn("scope", scope)
    )
    return parts_df.filter(F.col("role") != _BORDER).drop(
        "nth", "gap", "length", "value"
    )


def _find_matches(rank: int, kind: CredentialKind) -> Column:
    """Return a kind's leftmost non-overlapping matches, each with the gap since the previous one.

    Spark does not return match offsets, so the gaps are recovered by splitting on the pattern.
    """
    pattern = F.lit(kind.pattern)
    raw_matches = F.arrays_zip(
        F.split("text", kind.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, kind.group).alias("value"),
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        is_strong = (
            F.length(match.value) >= kind.strong_from
            if kind.strong_from
            else F.lit(False)
        )
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(kind.name).alias("kind"),
            F.lit(kind.role).alias("role"),
            index.alias("nth"),
            F.length(match.gap).alias("gap"),
            F.length(match.whole).alias("length"),
            F.length(match.value).alias("value"),
            is_strong.alias("strong"),
        )

    matches = F.transform(
        F.filter(raw_matches, lambda match: match.whole.isNotNull()), build_match_struct
    )
    return F.when(F.col("text").rlike(kind.pattern), matches).otherwise(F.array())


def _join_nearby_parts(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Find each part's nearest complementary part using a binned range self-join.

    Bins are about ``max_distance`` wide. Matches of the same kind do not overlap, so the number of
    parts per bin is bounded.
    """
    bin_size = max(max_distance, 1)

    def explode_bins(margin: int, alias: str) -> DataFrame:
        low = F.col("start") - margin
        high = F.col("end") + margin
        bin_id = F.explode(
            F.sequence(F.floor(low / bin_size), F.floor(high / bin_size))
        ).alias("cell")
        return parts_df.select(
            "digest", "scope", bin_id, F.struct(*_PART_FIELDS[:-1]).alias(alias)
        )

    left, right = F.col("own"), F.col("other")
    distance = F.greatest(right.start - left.end, left.start - right.end)
    values_disjoint = (left.end <= right.value_start) | (right.end <= left.value_start)
    is_partner = (
        ((left.role == SECRET) != (right.role == SECRET))
        & values_disjoint
        & (distance <= max_distance)
    )
    nearest_start = F.min(
        F.when(is_partner, F.struct(distance, right.start.alias("start")))
    ).start
    # Every part joins to itself, so the inner join keeps parts that have no partner.
    pairs_df = explode_bins(max_distance, "own").join(
        explode_bins(0, "other"), ["digest", "scope", "cell"]
    )
    linked_df = pairs_df.groupBy("digest", "own").agg(
        nearest_start.alias("partner_start")
    )
    return linked_df.select("digest", "own.*", "partner_start")
