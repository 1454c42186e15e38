"""Tests for detecting, pairing and redacting credential parts. All credentials here are fake."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from quoteloom.llm import queries
from quoteloom.llm.credentials import (
    find_credentials,
    may_hold_credential,
    redact_credentials,
)
from tests.llm.corpus import (
    TEXT_SCHEMA,
    collect_sorted_by_id,
    create_documents_df,
    add_conflicting_columns,
)
from tests.samples import create_df

# Fake credentials: they match the real formats but grant no access.
AWS_ACCESS_KEY = "AKIA" + "TESTONLY" * 2
HIGH_ENTROPY_SECRET = "madeUP/forTESTS+" * 2 + "zzzzZZZZ"
HEX_SECRET = "0123456789abcdef" * 2

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STANDALONE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def standalone_parts(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            STANDALONE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(rank == span_rank for _, span_rank, _ in spans) for rank in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_standalone_parts_match_regex_reference(spark, corpus_texts, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "😀",
        "abc",
        "ſecret",
    ]
    fragments += [
        "AKIA",
        AWS_ACCESS_KEY,
        HEX_SECRET,
        HEX_SECRET[:23],
        HIGH_ENTROPY_SECRET,
        "user=",
        "://",
        "@",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(500)]
    texts += [
        None,
        "",
        "token=token: abcdefgh",
        "é " * 500_000 + f"token={HEX_SECRET} " * 2_000,
    ]
    texts += corpus_texts
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.document_secrets(spark, str(tmp_path))
    actual = collect_sorted_by_id(
        result_df, "n_assign", "n_access", "n_hex", "base_sha256"
    )
    assert actual == list(map(standalone_parts, texts))


def test_prefilter_detects_long_tokens_at_any_offset_and_keywords_with_any_padding(
    spark,
):
    cases = {"note: a = b": False, "https://example.org/a@b": False, "x://a:b@c": True}
    for filler, offset, length, suffix in product(
        ["ab ", "😀\n"], range(45), [19, 20], ["", " z"]
    ):
        cases[f"{(filler * 45)[:offset]} {'q' * length}{suffix}".lstrip()] = (
            length == 20
        )
    keywords = [
        "PassWord",
        "passwd",
        "passphrase",
        "pass",
        "pwd",
        "pin",
        "auth",
        "token",
        "api_KEY",
    ]
    for keyword, quote, n_spaces, separator in product(
        keywords, ["", '"', "'"], range(7), ":="
    ):
        cases[f"{keyword}{quote}{' ' * n_spaces}{separator}x"] = True
    flagged_df = create_documents_df(spark, cases).withColumn(
        "suspect", may_hold_credential(F.col("text"))
    )
    assert dict(zip(cases, collect_sorted_by_id(flagged_df, "suspect"))) == cases


def test_low_confidence_parts_require_nearby_complementary_part(spark):
    cases = {
        HIGH_ENTROPY_SECRET: [],
        f"{AWS_ACCESS_KEY} {HIGH_ENTROPY_SECRET}": ["access", "random"],
        f"{AWS_ACCESS_KEY}{' ' * 300}{HIGH_ENTROPY_SECRET}": ["access", "random"],
        f"{AWS_ACCESS_KEY}{' ' * 301}{HIGH_ENTROPY_SECRET}": ["access"],
        f"{AWS_ACCESS_KEY}\n \n{HIGH_ENTROPY_SECRET}": ["access"],
        f"{AWS_ACCESS_KEY}\n[other]\n{HIGH_ENTROPY_SECRET}": ["access"],
        f"pwd=x {HIGH_ENTROPY_SECRET}": [],
        "user=ann host=db.example.org": [],
        "host=db.example.org\nuser=ann\npassword=abc": ["host", "user", "assign"],
        "password=abc": [],
        "postgres://ann:hunter@db.example.org:5432/x": ["url_password", "url"],
        f"user={HEX_SECRET}": ["hex"],
    }
    credentials = collect_sorted_by_id(
        find_credentials(create_documents_df(spark, cases)), "credentials"
    )
    assert (
        dict(zip(cases, ([part["kind"] for part in parts] for parts in credentials)))
        == cases
    )
    assert [part["partner_start"] for part in credentials[8]] == [29, 29, 20]


def test_redacts_values_and_preserves_all_rows(spark):
    raw_text = f'😀 token = "{HEX_SECRET}" for user: ann at https://example.org'
    rows = [
        (0, raw_text),
        (0, raw_text),
        (1, "no secret: here"),
        (2, None),
        (3, ""),
        (None, AWS_ACCESS_KEY),
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, rows, TEXT_SCHEMA), "credentials", "digest"
    )
    redacted_text = (
        '😀 token = "[REDACTED]" for user: [REDACTED] at https://example.org'
    )
    expected_texts = [
        redacted_text,
        redacted_text,
        "no secret: here",
        None,
        "",
        "[REDACTED]",
    ]
    assert collect_sorted_by_id(redact_credentials(docs_df), "text", "digest") == [
        (x, "clash") for x in expected_texts
    ]


def test_redaction_handles_empty_input(spark):
    assert redact_credentials(create_documents_df(spark, [])).isEmpty()
