"""Tests comparing message decoding with Python's JSON parser. All payloads, valid or malformed, are synthetic."""

import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from aislewise.functions.json_text import get_string_field
from aislewise.operators.decode import LINE_FIELDS, decode_messages, encode_line
from aislewise.schemas import LINE_FIELDS_SCHEMA, MESSAGE_SCHEMA
from tests.support import utc_time, collect_sorted_rows, table

VALID_PAYLOAD = '{"order_id": 1, "product_id": 2}'
JSON_VALUES = [
    "0",
    "-0",
    "-1",
    "255",
    "256",
    "1.0",
    "1e2",
    "01",
    "NaN",
    "true",
    "null",
    "[1]",
    '{"a":1,"a":2}',
    "9" * 18,
]
JSON_VALUES += [
    "9" * 19,
    '"007"',
    '""',
    '" 1"',
    '"1\\n"',
    '"+1"',
    '"\\u0031"',
    '"٣"',
    '"a: -0"',
    "'1'",
    '"\\x"',
    '"\t"',
]
FIELD_NAMES = [*LINE_FIELDS, "Order_ID", "note", "order\\u005fid"]


def reference_decode(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload.decode(), parse_int=str, parse_constant=reject_constant
        )
    except (ValueError, AttributeError):
        parsed = None
    if not isinstance(parsed, dict):
        return ("bad_json", *[None] * 4)
    values = [parsed.get(name) for name in LINE_FIELDS]
    if None in values[:2]:
        return ("missing_id", *[None] * 4)
    values = ["0" if value is None else value for value in values]
    if not all(
        isinstance(value, str) and re.fullmatch("[0-9]{1,18}", value)
        for value in values
    ):
        return ("bad_number", *[None] * 4)
    numbers = list(map(int, values))
    return ("ok", *numbers) if max(numbers[2:]) <= 255 else ("bad_number", *[None] * 4)


def assert_decodes_like_python(spark, payloads):
    payloads = [
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    ]
    messages_df = table(
        spark,
        [
            (0, n, utc_time("05-01 00:00:00"), payload)
            for n, payload in enumerate(payloads)
        ],
        MESSAGE_SCHEMA,
    )
    decoded = collect_sorted_rows(
        decode_messages(messages_df), "msg_offset", "payload", "status", *LINE_FIELDS
    )
    assert [row[1:] for row in decoded] == [
        (payload, *reference_decode(payload)) for payload in payloads
    ]


def test_payload_must_be_single_strict_json_object(spark):
    suffixes = [
        "",
        " \r\n\t",
        "x",
        "}",
        "]",
        ",",
        ',"a":1',
        ',"a":1}',
        VALID_PAYLOAD,
        f",{VALID_PAYLOAD}",
        "\0",
        " // note",
    ]
    invalid_payloads = [
        None,
        b"\xff",
        "",
        " ",
        "null",
        "1",
        '""',
        "[]",
        "{}",
        f"[{VALID_PAYLOAD}]",
        f"\ufeff{VALID_PAYLOAD}",
        VALID_PAYLOAD[:-1] + ",}",
    ]
    invalid_utf8 = VALID_PAYLOAD[:-1].encode() + b', "note": "livr\xe9"}'
    truncated = [VALID_PAYLOAD[:length] for length in range(len(VALID_PAYLOAD))]
    assert_decodes_like_python(
        spark,
        [VALID_PAYLOAD + suffix for suffix in suffixes]
        + invalid_payloads
        + truncated
        + [invalid_utf8],
    )


def test_only_whitespace_may_precede_json_object(spark):
    prefixes = [
        " \r\n\t",
        "x",
        "[",
        "{",
        ",",
        "\0",
        "\u00a0",
        "1,",
        '"value":',
        'null,"value":',
        '1,"a":1,"value":',
    ]
    assert_decodes_like_python(
        spark,
        [prefix + VALID_PAYLOAD for prefix in prefixes]
        + ['{},"value":' + VALID_PAYLOAD],
    )


def test_all_field_value_pairs_match_reference(spark):
    assert_decodes_like_python(
        spark,
        [
            f'{VALID_PAYLOAD[:-1]}, "{name}": {value}}}'
            for name in FIELD_NAMES
            for value in JSON_VALUES
        ],
    )


def test_ignores_nested_and_very_long_extra_fields(spark):
    note = "é" * 2_000_000
    with_extras = f'{{"note": "{note}", "was": {{"order_id": 9}}, {VALID_PAYLOAD[1:]}'
    assert_decodes_like_python(spark, [f'{{"was": {VALID_PAYLOAD}}}', with_extras])


def test_parses_very_long_numbers_and_keys_without_masking_errors(spark):
    digits = "7" * 1200
    name = "\U0001f33f\\u00e9\\n" * 20_000
    extras = [
        f'"a": {digits}',
        f'"a": -{digits}.{digits}e-{digits}',
        f'"{name}": 1',
        f'"order_id{name}": 3',
    ]
    extras += [
        f'"reordered": {digits}',
        f'"order_id": "{digits}"',
        f'"a": 0{digits}',
        f'"a": {digits}x',
    ]
    extras += [
        f'"a": "{name}{invalid_suffix}", "b": "{name}"'
        for invalid_suffix in ("\t", "\\x", "\\u12", '"', "\\")
    ]
    extras += ['"x' + "\\ud83c\\udf3f" * 300 + '": {}']
    assert_decodes_like_python(
        spark, [f"{VALID_PAYLOAD[:-1]}, {extra}}}" for extra in extras]
    )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(
                st.sampled_from(FIELD_NAMES),
                st.sampled_from([*JSON_VALUES, *"1234567890"]),
            )
        ),
        min_size=60,
    )
)
def test_random_field_combinations_match_reference(spark, objects):
    payloads = [
        "{" + ",".join(f'"{name}":{value}' for name, value in fields) + "}"
        for fields in objects
    ]
    assert_decodes_like_python(spark, payloads)


def test_encode_decode_round_trip(spark):
    lines = [(0, 0, 0, 0), (10**18 - 1, 5, 255, 1)]
    messages_df = table(spark, lines, LINE_FIELDS_SCHEMA).select(
        encode_line().alias("payload")
    )
    assert collect_sorted_rows(decode_messages(messages_df), *LINE_FIELDS) == lines


def test_get_string_field_returns_only_string_values(spark):
    cases = {'{"c":" Télé "}': " Télé ", '{"c":""}': ""}
    cases |= dict.fromkeys(['{"c":1}', '{"c":"a","c":null}', '{"x":{"c":"a"}}'])
    json_df = table(spark, list(zip(cases)), "text string")
    assert (
        dict(
            collect_sorted_rows(
                json_df.withColumn("member", get_string_field(col("text"), "c"))
            )
        )
        == cases
    )
