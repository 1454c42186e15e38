"""Tests that the JSON column expressions match Python's parser. All inputs are synthetic."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.functions.json_text import (
    get_nested_object,
    is_strict_object,
    json_type,
    parse_object_fields,
    set_fields,
    with_parsed_record,
)
from tests.compare import collect_rows
from tests.samples import create_df

FIELDS = {"c": "double", "t": "bigint", "symbol": "string"}


def escaped(text: str) -> str:
    """Return a JSON string literal with every character Unicode-escaped."""
    code_units = text.encode("utf-16-be").hex(" ", 2).split()
    return '"' + "".join("\\u" + unit for unit in code_units) + '"'


VALUES = [
    *[
        "0",
        "-0",
        "-0.0",
        "41",
        "5.0",
        "1e2",
        "1E+2",
        "1.2e-07",
        "0.1",
        "1e308",
        "5e-324",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "1" + "0" * 50,
    ],
    *[
        "0.30000000000000004",
        "123456789012345678901234567890.123456789012345678901234567890",
    ],
    *[
        '""',
        '" "',
        '"41"',
        '"NaN"',
        '"Infinity"',
        '"-INF"',
        '"true"',
        '"null"',
        '"{}"',
        '"[1]"',
    ],
    *[
        *map(escaped, ["Ö", "\U0001f4c8", "{}", "41", "\0"]),
        r'"a\"}\\"',
        '"Öl "',
        r'"\/"',
    ],
    *[
        "null",
        "true",
        "false",
        "[]",
        "[1]",
        '[{"c": 1}]',
        "{}",
        '{"c": 1, "t": 2, "symbol": "x"}',
    ],
    *[
        "NaN",
        "Infinity",
        "-Infinity",
        "+1",
        "01",
        "1.",
        ".5",
        "0x1F",
        "1e",
        "'a'",
        "a",
        "True",
    ],
    *[
        '"tab\there"',
        r'"\x41"',
        r'"\u12"',
        "[1,]",
        "/* note */ 1",
        "1 // note",
        "",
        "[NaN]",
    ],
]
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "{}",
        " \t\r\n{ }\n",
        "[]",
        "[{}]",
        "null",
        "41",
        '"{}"',
        "{",
        "}",
        "{,}",
    ],
    *[
        '{"c": 1',
        '{"c": 1,}',
        '{"c": 1}}',
        '{"c": 1}]',
        '{"c": 1},2',
        '{"c": 1} x',
        "{c: 1}",
    ],
    *[
        '{"c": 1}{"c": 2}',
        '{"c": 1}\n{"c": 2}',
        '{"c": 1}, {}',
        '{"c": 1}\x00',
        "{'c': 1}",
    ],
    *[
        '\N{BOM}{"c": 1}',
        '\f{"c": 1}',
        '\xa0{"c": 1}',
        '{"c": 1}\v',
        '[{"c": 1}',
        '{"c" 1}',
    ],
    *[
        '{"C": 1, "T": 2, "Symbol": "x"}',
        "{" + escaped("symbol") + ': "x"}',
        '{"": 1, "a.b": 2}',
    ],
    *[
        '{"_flawed": "x", "c": 1}',
        '{"c": 1, "pad": "' + "x" * 30_000 + '"}',
        'null {"c": 1}',
    ],
]
TEXTS = EDGE_CASE_TEXTS + [
    "{" + ", ".join(f'"{name}": {literal}' for name, literal in fields.items()) + "}"
    for value in VALUES
    for field in [*FIELDS, "other"]
    for fields in [{"other": "1", "c": "2.5", "t": "3", "symbol": '"S"', field: value}]
]

_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


def parse_json_object(text: str | None) -> dict | None:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        value = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def extract_typed_fields(record: dict | None) -> dict | None:
    if record is None:
        return None
    c, t, symbol = map(record.get, FIELDS)
    return {
        "c": float(c) if type(c) in (int, float) else None,
        "t": t if type(t) is int and -(2**63) <= t < 2**63 else None,
        "symbol": symbol if type(symbol) is str else None,
    }


def to_canonical_string(record: dict | None) -> str:
    """Serialize a record for comparison, keeping 5 and 5.0 distinct as timestamp fields do."""
    return json.dumps(record, sort_keys=True)


def create_texts_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], "text string").repartition(2)


def create_json_objects_df(spark, texts):
    return create_texts_df(
        spark, [text for text in texts if parse_json_object(text) is not None]
    )


def check_decoding(spark, texts):
    parsed_df = with_parsed_record(create_texts_df(spark, texts), "text", FIELDS)
    actual = collect_rows(
        parsed_df.withColumn("strict", is_strict_object(F.col("text")))
    )
    assert len(actual) == len(texts)
    assert [
        r
        for r in actual
        if r[1:]
        != (
            extract_typed_fields(parse_json_object(r[0])),
            parse_json_object(r[0]) is not None,
        )
    ] == []


def check_tagging(spark, texts):
    updates = {"symbol": 'Ö"\\ ', "t": 7}
    updated_col = set_fields(
        F.col("text"), {name: F.lit(value) for name, value in updates.items()}
    )
    for text, result in collect_rows(
        create_json_objects_df(spark, texts).select("text", updated_col)
    ):
        assert to_canonical_string(parse_json_object(result)) == to_canonical_string(
            parse_json_object(text) | updates
        ), text
        assert len(json.loads(result, object_pairs_hook=list)) == len(
            parse_json_object(result)
        ), text


def test_parses_only_strict_json_objects_and_nulls_mistyped_fields(spark):
    check_decoding(spark, TEXTS)


def test_set_fields_preserves_other_fields_without_duplicate_keys(spark):
    check_tagging(spark, TEXTS)


def test_get_nested_object_ignores_json_encoded_strings(spark):
    nested_df = create_json_objects_df(spark, TEXTS).select(
        "text", get_nested_object(F.col("text"), F.lit("other"))
    )
    for text, result in collect_rows(nested_df):
        value = parse_json_object(text).get("other")
        assert parse_json_object(result) == (
            value if isinstance(value, dict) else None
        ), text


def test_json_type_matches_python_for_every_field(spark):
    types_col = F.transform_values(
        parse_object_fields(F.col("text")), lambda _, value: json_type(value)
    )
    for text, result in collect_rows(
        create_json_objects_df(spark, TEXTS).select("text", types_col)
    ):
        expected = {
            name: _TYPE_NAMES.get(type(v), "number")
            for name, v in parse_json_object(text).items()
        }
        assert dict(result) == expected, text


_NAME_STRATEGY = st.sampled_from([*FIELDS, "C", "other"]) | st.text(max_size=3)
_SCALAR_STRATEGY = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6),
    st.text('{}[]",:\\ 1e.-', max_size=6),
)
_VALUE_STRATEGY = st.recursive(
    _SCALAR_STRATEGY,
    lambda v: st.lists(v) | st.dictionaries(_NAME_STRATEGY, v),
    max_leaves=3,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    records=st.lists(
        st.dictionaries(_NAME_STRATEGY, _VALUE_STRATEGY, max_size=4),
        min_size=40,
        max_size=40,
    )
)
def test_handles_random_valid_truncated_and_concatenated_json(spark, records):
    valid_texts = [
        json.dumps(r, ensure_ascii=ascii_only)
        for r in records
        for ascii_only in (True, False)
    ]
    truncated_texts = [
        text[:end] for text in valid_texts for end in range(1, len(text), 3)
    ]
    check_decoding(
        spark,
        valid_texts + truncated_texts + [text + valid_texts[0] for text in valid_texts],
    )
    check_tagging(spark, valid_texts)
