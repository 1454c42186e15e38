"""URL filtering by allow/block rules and learned path templates, using built-in Spark functions."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.frames import let, text_or_empty, with_struct_fields, with_lookup
from quoteloom.llm.url_templates import TreeSettings, learn_templates, path_shape

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)"
_THIN_CHARS, _SYMBOL_SHARE = 200, 0.05


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    unwanted: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Append ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` for ``url``.

    The longest matching rule applies, and block rules win ties. Unmatched URLs are blocked if
    their template's labelled pages are nearly all unwanted. A page's label is its rule's verdict,
    falling back to the boolean ``unwanted``, which is null for unlabelled pages.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the
    path from there to ``?`` or ``#``, untruncated. Both are empty for a null URL or one without
    ``://``. Duplicate rows are each counted and given a verdict. Empty input gives empty output.
    """
    rule_match = _match_url_rules(text_or_empty("url"), rules)
    shape = path_shape(F.col("path"), settings.max_depth)
    label = F.coalesce(F.col("verdict") == BLOCK, "unwanted")
    labelled = with_struct_fields(
        pages.select("url", unwanted.cast("boolean").alias("unwanted")), rule_match
    )
    urls = labelled.select("host", shape.alias("shape"), label.alias("unwanted"))
    templates = learn_templates(urls, settings).select(
        F.concat_ws("/", "host", "shape"), F.struct("template", "purity", "rejected")
    )

    join_key = F.concat_ws("/", "host", shape)
    joined = with_lookup(
        with_struct_fields(pages, rule_match), "template", join_key, templates
    )
    leaf = F.col("template")
    verdict = F.coalesce("verdict", F.when(leaf.rejected, BLOCK).otherwise(ALLOW))
    return with_struct_fields(
        joined,
        F.struct(
            leaf.template.alias("template"),
            leaf.purity.alias("purity"),
            verdict.alias("verdict"),
        ),
    )


def is_junk_page(html: Column) -> Column:
    """Flag fetched pages with little visible text or many symbols, as a cheap heuristic label."""

    def is_junk_text(text: Column) -> Column:
        symbol_count = F.length(F.regexp_replace(text, r"[^#*$%|!]+", ""))
        return (F.length(text) < _THIN_CHARS) | (
            symbol_count > _SYMBOL_SHARE * F.length(text)
        )

    return let(F.regexp_replace(html, _MARKUP_PATTERN, ""), is_junk_text)


def _match_url_rules(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return a struct of ``host``, ``path``, and the matched ``rule`` and ``verdict`` or nulls."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    ordered = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )

    def apply_rules(host: Column, path: Column) -> Column:
        matches = [
            F.when(
                ((host == rule.host) | host.endswith(f".{rule.host}"))
                & path.startswith(rule.path),
                F.lit([rule.host + rule.path, rule.verdict]),
            )
            for rule in ordered
        ]
        match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
        fields = {
            "host": host,
            "path": path,
            "rule": F.get(match, 0),
            "verdict": F.get(match, 1),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return let(
        F.array(lowercase_host, path), lambda parts: apply_rules(parts[0], parts[1])
    )
