import json
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from quoteloom.operators.rules import RuleIndex
from quoteloom.operators.ticks import dead_letters, parse_messages, parse_ticks
from quoteloom.schemas import MESSAGE, RULE
from quoteloom.sources.feed import kafka_options, messages_from_records
from quoteloom.sources.rules import read_rule_file
from quoteloom.sources.tables import local_frame
from tests.helpers import START, make_message, collect_sorted_rows, rule, make_tick


def test_invalid_field_does_not_affect_other_fields(spark):
    payload = {
        "price": "n/a",
        "pct_change": " 1.5",
        "volume": 3,
        "symbol": "X",
        "book": {"a": []},
    }
    messages = [
        make_tick(1, 0, None, payload=payload, source=7, timestamp="pending"),
        make_tick(2, 0, None, symbol="600519", payload=[1], source="ccxt.venue"),
    ]
    columns = (
        "symbol",
        "source",
        "asset_class",
        "event_time",
        "price",
        "pct_change",
        "volume",
    )
    assert collect_sorted_rows(
        parse_ticks(local_frame(spark, messages, MESSAGE)), *columns
    ) == [
        ("600519", "ccxt.venue", "crypto", START, None, None, None),
        ("AAA", "", "unknown", None, None, 1.5, 3),
    ]


def test_dead_letters_report_first_matching_reason(spark):
    valid_json = make_tick(0, 0, 1)["value"]
    # Synthetic corrupted messages; a reason of None means the message is not a dead letter.
    expected_reasons = {
        None: "empty",
        "": "empty",
        " ": "malformed",
        f"[{valid_json}]": "malformed",
        valid_json[:-1]: "malformed",
        valid_json + "}": "malformed",
        valid_json + valid_json: "malformed",
        valid_json + ',"x":1': "malformed",
        valid_json + ',"complete":true} junk': "malformed",
        'null,"body":' + valid_json: "malformed",
        '{"event_type":"price.snapshot","symbol":"7203","payload":{"price":1,"a":1,"a":2}}': None,
        '{"event_type":"price.snapshot","symbol":"A","payload":5,"a":1,"a":2}': None,
        make_tick(0, 0, float("nan"))["value"]: "malformed",
        make_tick(0, 0, "n/a", symbol=600519)["value"]: "no_symbol",
        make_tick(0, 0, True)["value"]: "bad_price",
        make_tick(0, 0, None)["value"]: None,
        make_tick(0, 0, "n/a", event_type="trade")["value"]: None,
        f" {valid_json}\n": None,
    }
    messages = local_frame(
        spark, [make_message(0, 0, value) for value in expected_reasons], MESSAGE
    )
    actual = dict(collect_sorted_rows(dead_letters(messages), "value", "reason"))
    assert actual == {
        value: reason for value, reason in expected_reasons.items() if reason
    }


def test_dead_letters_match_parse_failures_for_single_character_mutations(spark):
    # Synthetic mutations of a valid tick.
    valid_json = make_tick(0, 0, None, payload={"price": 10.5, "volume": None})["value"]
    texts = {
        valid_json[:position] + replacement + valid_json[position + delete_count :]
        for position in range(len(valid_json) + 1)
        for replacement in ["", *'"\\,:{}[ 0-.e\n\x01 ٣']
        for delete_count in (0, 1)
    }
    texts |= {
        valid_json.replace("10.5", price) for price in ("1e999", "9" * 400, '"x"', "{}")
    }
    messages = local_frame(spark, [make_message(0, 0, text) for text in texts], MESSAGE)
    invalid_messages = parse_messages(messages).filter(
        "kind IN ('unreadable', 'no_symbol') OR payload['price'] IS NOT NULL AND price IS NULL"
    )
    assert collect_sorted_rows(dead_letters(messages), "value") == collect_sorted_rows(
        invalid_messages, "value"
    )


def test_parser_matches_json_module_on_prefixes_suffixes_and_duplicate_keys(spark):
    def parse_with_stdlib(text):
        try:
            body = json.loads(text)
        except ValueError:
            body = None
        if not isinstance(body, dict):
            return "unreadable", None, None
        if body.get("event_type") != "price.snapshot":
            return "other_event", None, None
        if not isinstance(body.get("symbol"), str):
            return "no_symbol", None, None
        payload = body.get("payload")
        return (
            "tick",
            body["symbol"],
            payload.get("price") if isinstance(payload, dict) else None,
        )

    # Fuzz the parser with synthetic valid and corrupted messages.
    symbols = [
        '"A"',
        '"7203"',
        "7203",
        "1e5",
        '"true"',
        "true",
        "null",
        '"{\\"}"',
        '{"a":1,"a":2}',
    ]
    payloads = [
        '{"price":1}',
        '{"price":2,"a":[],"price":3}',
        "5",
        '"{}"',
        "[{}]",
        "null",
        "{}",
    ]
    fields = [
        *(f'"symbol":{symbol}' for symbol in symbols),
        *(f'"payload":{payload}' for payload in payloads),
        *(
            '"event_type":"trade"',
            '"a":1',
            '"a":"\\\\"',
            '"suspect":"x"',
            '"sym\\u0062ol":"9"',
        ),
    ]
    noise_tokens = [
        " ",
        ",",
        "{}",
        "[",
        "]",
        "{",
        "}",
        '"x":',
        "null",
        '"',
        "]}",
        ',"x":[',
        "{},",
        ",{}",
    ]
    rng, texts = Random(0), set()
    for _ in range(6000):
        sampled_fields = [
            '"event_type":"price.snapshot"',
            *rng.choices(fields, k=rng.randrange(6)),
        ]
        prefix, suffix = (
            "".join(rng.choices(noise_tokens, k=rng.randint(-3, 3))) for _ in "ba"
        )
        texts.add(f"{prefix}{{{','.join(sampled_fields)}}}{suffix}")
    parsed = parse_messages(
        local_frame(spark, [make_message(0, 0, text) for text in texts], MESSAGE)
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(parsed, "value", "kind", "symbol", "price")
    }
    assert actual == {text: parse_with_stdlib(text) for text in texts}


def test_kafka_options_start_at_latest_offsets_without_rate_limit():
    assert kafka_options("broker.invalid:9092") == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "quotes.stock,quotes.crypto",
        "startingOffsets": "latest",
    }


@pytest.mark.parametrize(
    "payload", [{"price": -1.5e-7, "book": {"a": [True, None]}}, [1], "text"]
)
def test_parser_accepts_exactly_the_valid_json_objects(spark, payload):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # At each position of a synthetic message, truncate it or delete or replace one character.
    valid_json = make_tick(0, 0, None, "霧/鈴", payload=payload, extra={"b": 1})[
        "value"
    ]
    texts = {valid_json[:position] for position in range(len(valid_json))}
    for replacement in ("", *'"{}[]:,x\\'):
        texts |= {
            valid_json[:position] + replacement + valid_json[position + 1 :]
            for position in range(len(valid_json))
        }
    parsed = parse_messages(
        local_frame(spark, [make_message(0, 0, text) for text in texts], MESSAGE)
    )
    readable_texts = {
        value
        for value, kind in collect_sorted_rows(parsed, "value", "kind")
        if kind != "unreadable"
    }
    assert readable_texts == set(filter(is_json_object, texts))


def test_kafka_records_convert_to_messages_with_unique_ordered_ids(spark):
    records = spark.range(12).selectExpr(
        "if(id % 2 = 0, 'quotes.stock', 'quotes.crypto') AS topic",
        "int(id div 2 % 3) AS partition",
        "id div 6 AS offset",
        "TIMESTAMP '2026-03-02 00:00:00Z' AS timestamp",
        "binary(string(id)) AS value",
    )
    messages = messages_from_records(records)
    assert messages.dtypes == local_frame(spark, [], MESSAGE).dtypes
    rows = collect_sorted_rows(messages, "message_id", "value", "received_at")
    assert [row[1:] for row in rows] == [(str(number), START) for number in range(12)]
    assert len({row[0] for row in rows}) == 12


def test_rule_index_matches_all_applicable_rules(spark, caplog):
    rules = [
        rule(1, ">", 5.0),
        rule(2, ">", 5.0),
        rule(3, ">", 5.0, source=None, symbol="AAA"),
        rule(4, ">", 5.0, source="crypto"),
        rule(5, "==", 2.0, field="depth"),
        rule(6, ">", 5.0, symbol="aaa"),
        rule(7, "!=", 5.0),
        rule(8, ">", None),
        rule(9, ">", 5.0, field="absent"),
    ]
    crypto_tick = make_tick(
        2, 0, None, "*", source="ccxt", payload={"price": "6", "depth": 2}
    )
    messages = [make_tick(1, 0, 6), crypto_tick]
    rule_index = RuleIndex(local_frame(spark, rules, RULE))
    matches = rule_index.match_ticks(parse_ticks(local_frame(spark, messages, MESSAGE)))
    expected = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 4), (2, 5)]
    assert collect_sorted_rows(matches, "message_id", "rule_id") == expected
    assert "1 rules (unknown_operator), the first is rule 7" in caplog.text


def test_read_rule_file_preserves_order_and_tolerates_invalid_entry(spark, tmp_path):
    entry = {"symbol": "*", "field": "price", "operator": ">", "threshold": 5}
    path = tmp_path / "rules.json"
    path.write_text(json.dumps([entry, entry | {"threshold": "high"}, entry], indent=2))
    rules = read_rule_file(spark, str(path))
    assert rules.columns == RULE.names
    assert collect_sorted_rows(rules, "rule_id", "threshold") == [
        (1, 5),
        (2, None),
        (3, 5),
    ]

    path.write_text(json.dumps([entry])[:-1])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_rule_file(spark, str(path)).collect()
