"""Tests for parsing payloads, event times and IP addresses. The malformed inputs are synthetic."""

import json
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    assert_same_rows,
    frame,
    payment,
    create_raw_df,
    make_broker_record,
    collect_sorted_rows,
)
from txrisk.functions.addresses import client_address, is_ipv4
from txrisk.operators.contract import split_by_contract, to_messages
from txrisk.operators.parsing import (
    decode_records,
    parse_payloads,
    parse_records,
    with_event_time,
)
from txrisk.operators.profiling import schema_drift
from txrisk.schema import BROKER_RECORD_SCHEMA, PAYLOAD_COLUMN, TRANSACTION_FIELDS

NAN, INF = float("nan"), float("inf")

events = st.fixed_dictionaries(
    {
        **dict.fromkeys(TRANSACTION_FIELDS, st.none() | st.text()),
        "amount": st.none() | st.floats(),
    }
)


def assert_parsed_as(
    spark, fields: list[str], expected: dict[str | None, tuple]
) -> None:
    parsed_df = parse_payloads(
        create_raw_df(spark, list(expected)), [PAYLOAD_COLUMN]
    ).select(PAYLOAD_COLUMN, *fields)
    assert_same_rows(parsed_df, [(payload, *row) for payload, row in expected.items()])


def test_amount_type_mismatch_nulls_only_amount(spark):
    amounts = {
        "1.5": 1.5,
        "7": 7.0,
        "-2e2": -200.0,
        "1e400": INF,
        "NaN": NAN,
        '"NaN"': NAN,
        "Infinity": INF,
        '"-Infinity"': -INF,
        '"+INF"': None,
        '"12.5"': None,
        '""': None,
        "true": None,
        "null": None,
        "[1]": None,
        '{"amount": 1}': None,
    }
    expected = {
        f'{{"user_id": "u", "amount": {text}, "currency": "EUR"}}': ("u", amount, "EUR")
        for text, amount in amounts.items()
    }
    assert_parsed_as(spark, ["user_id", "amount", "currency"], expected)


def test_parses_only_exact_case_top_level_keys_and_keeps_last_duplicate(spark):
    expected = {
        '{"user_id": "a", "user_id": "b", "amount": 1, "amount": 2}': ("b", 2.0),
        '{"user_id": "a", "user_id": null, "amount": 1, "amount": "x"}': (None, None),
        '{"amount": "x", "amount": 0.1}': (None, 0.1),
        '{"amount": {"k": [1]}, "amount": NaN}': (None, NAN),
        '{"user_id": "a", "amount": 5, "\\u0061mount": "x"}': ("a", None),
        '{"user_id": "a", "amount": 5, "amoun\\u0074": 6}': ("a", 6.0),
        '{"user_id": "a", "amount": 5, "amount": {"k": 1, "k": 2}}': ("a", None),
        '{"user_id": "\\u0061"}': ("a", None),
        '{"User_ID": "a", "amount": 3, "fee": {"amount": 9, "user_id": "b"}}': (
            None,
            3.0,
        ),
        "{'user_id': 'a', 'amount': 4} and some text": ("a", 4.0),
    }
    assert_parsed_as(spark, ["user_id", "amount"], expected)


def test_string_fields_coerce_other_types_to_compact_json(spark):
    cases = {
        "12": "12",
        "true": "true",
        '{"a": [1, 2]}': '{"a":[1,2]}',
        '" \\u00e9\\n"': " é\n",
    }
    assert_parsed_as(
        spark, ["user_id"], {f'{{"user_id": {k}}}': (v,) for k, v in cases.items()}
    )


def test_malformed_payloads_parse_to_all_null_rows(spark):
    full_payload = json.dumps(payment("t", amount="mistyped"))
    truncated_payloads = [full_payload[:length] for length in range(len(full_payload))]
    malformed_payloads = [
        None,
        "null",
        "12",
        '"text"',
        "plain words",
        f"[{full_payload}]",
        *truncated_payloads,
    ]
    assert_parsed_as(
        spark, list(TRANSACTION_FIELDS), dict.fromkeys(malformed_payloads, (None,) * 7)
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(events, min_size=20))
def test_event_serialization_round_trips(spark, rows):
    events_df = frame(spark, rows)
    assert_same_rows(parse_records(to_messages(events_df)), events_df)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(events, min_size=20))
def test_every_event_is_accepted_or_rejected(spark, rows):
    events_df = frame(spark, [*rows, payment("sound")])
    accepted_df, rejected_df = split_by_contract(events_df)
    assert_same_rows(accepted_df.union(rejected_df.drop("faulty_fields")), events_df)
    assert rejected_df.filter("faulty_fields = ''").isEmpty()


def test_invalid_utf8_replacement_matches_python(spark):
    payloads = [
        b"",
        b"ok \xc3\xa9",
        b"\xff\xfe",
        b"a\xe2\x82",
        b"\xf0\x9f\x98 b",
        b"\xc0\x80",
    ]
    records_df = frame(
        spark,
        [make_broker_record(0, payload) for payload in [None, *payloads]],
        BROKER_RECORD_SCHEMA,
    )
    expected = [(None,), *((payload.decode(errors="replace"),) for payload in payloads)]
    assert_same_rows(decode_records(records_df), expected)


def test_event_time_requires_valid_date_and_timezone(spark):
    noon = datetime(2026, 3, 2, 12, tzinfo=UTC)
    expected = {
        "2026-03-02T12:00:00Z": noon,
        "2026-03-02T17:45:00+05:45": noon,
        "2026-03-02T06:00:00.000-06:00": noon,
        "2026-03-02T12:00:00.000001+00:00": noon.replace(microsecond=1),
        "2026-03-02T12:00:00.5Z": noon.replace(microsecond=500_000),
    }
    invalid_timestamps = [
        None,
        "",
        "2026-03-02",
        "2026-03-02T12:00:00",
        "2026-03-02 12:00:00Z",
        " 2026-03-02T12:00:00Z",
        "2026-03-02T12:00:00Z\n",
        "2026-03-02T12:00:00.1234567Z",
        "2026-03-02T12:00:60Z",
        "2026-02-30T12:00:00Z",
    ]
    expected |= dict.fromkeys(invalid_timestamps)
    parsed_df = with_event_time(
        frame(spark, [payment("t", timestamp=text) for text in expected])
    )
    assert (
        dict(collect_sorted_rows(parsed_df.select("timestamp", "event_time")))
        == expected
    )


def test_accepts_only_valid_ipv4_client_addresses(spark):
    valid_ips = ["1.2.3.4", " 255.0.10.199 , 10.0.0.1", "0.0.0.0"]
    invalid_ips = [
        "",
        "::1",
        "1.2.3",
        "1.2.3.4.5",
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3.4\n",
        ",1.2.3.4",
    ]
    payments_df = frame(
        spark, [payment("t", ip_address=ip) for ip in valid_ips + invalid_ips]
    )
    valid_df = payments_df.filter(is_ipv4(client_address())).select("ip_address")
    assert_same_rows(valid_df, [(ip,) for ip in valid_ips])


def test_schema_drift_distinguishes_quoted_and_unquoted_values(spark):
    payloads = [
        '{"a": 12, "b": "12", "c": NaN, "d": "NaN", "e": "", "f": "{", "g": "true"}',
        """{'it"s \\u00e9': "it's", "h": {"x": 1, "x": 2}, "a": [], "a": false, "i": null} ack""",
        "{}",
        '{"a": "cut',
    ]
    field_types = {name: "string" for name in ["b", "d", "e", "f", "g", 'it"s é']}
    field_types |= {"a": "number", "c": "number", "h": "object", "i": "null"}
    expected = [
        (name, json_type, 1, 1 / 3, False)
        for name, json_type in [*field_types.items(), ("a", "boolean")]
    ]
    assert_same_rows(schema_drift(create_raw_df(spark, payloads)), expected)
