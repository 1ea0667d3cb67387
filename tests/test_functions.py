"""Test column expressions against pure Python. Payloads, responses and log lines are synthetic and often malformed."""

import hashlib
import json
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, struct, when

from streamlens.functions import keys, numbers, parsing, payloads, replies, text
from tests.support import create_df, reference_rekey

INT64 = st.integers(-(2**63), 2**63 - 1)

# Each Hypothesis example is an entire table, so a few examples give enough coverage.
spark_test_settings = settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def evaluate_column(spark, schema, values, column):
    return [row[0] for row in create_df(spark, schema, values).select(column).collect()]


def assert_parses_to(spark, parser, expected):
    actual = evaluate_column(
        spark,
        "text string",
        [(input_text,) for input_text in expected],
        parser(col("text")),
    )
    assert dict(zip(expected, actual)) == expected


@spark_test_settings
@given(
    st.lists(
        st.tuples(INT64, st.integers(1, 2**63 - 1) | st.integers(1, 9)), min_size=50
    )
)
def test_floor_and_ceil_division_match_python(spark, pairs):
    quotients = array(numbers.floor_div("a", "b"), numbers.ceil_div("a", "b"))
    assert evaluate_column(spark, "a long, b long", pairs, quotients) == [
        [a // b, -(-a // b)] for a, b in pairs
    ]


def test_truncated_mean_neither_overflows_nor_rounds(spark):
    mean = numbers.truncated_mean("a")
    assert evaluate_column(spark, "a long", [(2**63 - 1,), (2**63 - 2,)], mean) == [
        2**63 - 2
    ]
    assert evaluate_column(spark, "a long", [(-1,), (-2,), (None,)], mean) == [-1]
    assert evaluate_column(spark, "a long", [(None,)], mean) == [None]


def test_numeric_parsing_is_strict(spark):
    assert_parses_to(
        spark,
        parsing.parse_integer,
        {"-07": -7, "+7": None, "7 ": None, "7\n": None, str(2**63): None},
    )
    assert_parses_to(
        spark,
        parsing.parse_decimal,
        {"-0.5": -0.5, "3": 3.0, ".5": None, "1e3": None, "NaN": None},
    )
    assert_parses_to(
        spark,
        parsing.parse_seconds_as_ms,
        {"1.0019": 1001, "0.1": 100, "-2": -2000, "1.": None, "": None},
    )


def test_rekey_permutes_the_keyspace(spark):
    rekeyed = [
        row[0] for row in spark.range(1000).select(keys.rekey("id", 1000)).collect()
    ]
    assert rekeyed[:4] == [803, 986, 169, 352]
    assert sorted(rekeyed) == list(range(1000))


@spark_test_settings
@given(
    st.lists(
        st.tuples(
            INT64, st.integers(1, 2**63 - 1) | st.integers(1, 5000), st.integers(1, 200)
        ),
        min_size=50,
    )
)
def test_composed_rekey_stages_match_sequential_application(spark, cases):
    composed_df = create_df(
        spark, "key long, space long, depth long", cases
    ).withColumn("f", keys.compose_rekey_stages("depth", "space"))
    actual = composed_df.select(
        keys.apply_rekey_stages("key", "f.multiplier", "f.addend", "space")
    ).collect()
    assert [row[0] for row in actual] == [reference_rekey(*case) for case in cases]


@pytest.mark.parametrize("keyspace", [1000, 3_000_000_000, 2**63 - 25])
def test_key_after_stages(spark, keyspace):
    values = [0, -1, 2**63 - 1, -(2**63)]
    actual = evaluate_column(
        spark, "key long", zip(values), keys.key_after_stages("key", keyspace, 9)
    )
    assert actual == [reference_rekey(value, keyspace, 9) for value in values]


def test_local_keys_stay_within_subtask_range(spark):
    key = keys.subtask_local_key("seq", col("seq") % 2, 4)
    assert evaluate_column(spark, "seq long", zip(range(6)), key) == [0, 5, 2, 7, 0, 5]


def test_draw_matches_md5_prefix(spark):
    expected = [
        int(hashlib.md5(f"123123:{seq}".encode()).hexdigest()[:8], 16)
        for seq in (0, -9)
    ]
    assert (
        evaluate_column(spark, "seq long", [(0,), (-9,)], keys.draw("seq")) == expected
    )


def test_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        keys.should_update_state("draw", 1.5)


def test_parses_input_payloads(spark):
    valid = {
        "17 3": (17, 3),
        "+17 -03 more  words": (17, -3),
        "17 3 ": (17, 3),
        f"17 {2**63}": (17, None),
    }
    malformed = dict.fromkeys(
        [None, "", "17", " 17 3", "17  3", "17\t3", "17 3\n", "17 3.0", "17 ٣"]
    )
    assert_parses_to(spark, payloads.parse_input, valid | malformed)


@spark_test_settings
@given(st.lists(st.tuples(INT64, INT64, INT64), min_size=50))
def test_output_payloads_round_trip(spark, messages):
    encoded = payloads.format_output("a", "b", "c")
    results = evaluate_column(
        spark,
        "a long, b long, c long",
        messages,
        struct(encoded, payloads.parse_output(encoded)),
    )
    for (a, b, c), (payload, parsed) in zip(messages, results):
        assert payload == json.dumps(
            {"inputTS": a, "data": b, "key": c}, separators=(",", ":")
        )
        assert parsed == (a, b)


def generate_corrupted_payloads(payload):
    """Yield every prefix of ``payload``, plus single-character deletions and insertions at each position."""
    for i in range(len(payload) + 1):
        yield payload[:i]
        yield payload[:i] + payload[i + 1 :]
        yield from (payload[:i] + char + payload[i:] for char in ' "0-.,:}]ae')


def test_compact_payload_fast_paths_match_json_parser(spark):
    def parse_fields(payload):
        try:
            document = json.loads(payload)
        except ValueError:
            return None, None
        return document.get("inputTS"), document.get("data")

    def reference_creation_time(payload):
        match = re.fullmatch(
            r"(?:[A-Za-z]{2})?([0-9]{1,18})", str(parse_fields(payload)[0])
        )
        return int(match[1]) if match else None

    def reference_message_id(payload):
        return (
            parse_fields(payload)
            if all(isinstance(value, int) for value in parse_fields(payload))
            else None
        )

    def parse_message_id(payload):
        message = payloads.parse_output(payload)
        return when(
            message["input_ts"].isNotNull() & message["seq"].isNotNull(), message
        )

    samples = [
        *generate_corrupted_payloads(
            '{"inputTS":123456789012345678,"data":-10,"key":7}'
        ),
        *generate_corrupted_payloads('{"inputTS":"ms17","bids":2}'),
    ]
    assert_parses_to(
        spark,
        payloads.creation_time,
        {payload: reference_creation_time(payload) for payload in samples},
    )
    assert_parses_to(
        spark,
        parse_message_id,
        {payload: reference_message_id(payload) for payload in samples},
    )


def test_parses_metric_readings(spark):
    values = {
        '"12.9"': 12,
        '"-0.9"': 0,
        "12345678.9": 12345678,
        "1e3": None,
        '"NaN"': None,
        '"+1"': None,
        "[1]": None,
    }
    well_formed = {
        f'[{{"id":"m","value":{value}}},{{"value":5}}]': reading
        for value, reading in values.items()
    }
    malformed = dict.fromkeys(
        ["[]", '{"value":5}', '[{"value":5}', '[{"value":5}]]', None]
    )
    assert_parses_to(
        spark,
        replies.metric_reading,
        well_formed | malformed | {'[{"value":5},"anything"]': 5},
    )


def test_metric_reading_allows_long_decimals_and_duplicate_keys_in_other_elements(
    spark,
):
    expected = {
        f'[{{"value":7.{"9" * 45}}}]': 7,
        '[{"value":3},{"a":1,"a":2}]': 3,
        '[{"value":07}]': None,
    }
    assert_parses_to(
        spark, replies.metric_reading, expected | {'[{"inner":{"value":1}}]': None}
    )


def test_rejects_trailing_content_after_json_payload(spark):
    suffixes = [",null] junk", ",null", ',"x":1', "]", "}", '],"x":[1']
    malformed = {'{"inputTS":5}' + suffix: None for suffix in suffixes}
    assert_parses_to(spark, payloads.creation_time, malformed | {' {"inputTS":5}\n': 5})


def test_non_string_hosts_parse_as_null(spark):
    response = '{"taskmanagers":[{"host":{"a":1}},{"host":7},{"host":"b"}]}'
    assert_parses_to(spark, replies.task_hosts, {response: [None, None, "b"]})


def test_malformed_host_entries_preserve_array_positions(spark):
    response = '{"taskmanagers":[{"host":"a:1"},7,{},null,{"host":"b"}]}'
    assert_parses_to(
        spark,
        replies.task_hosts,
        {response: ["a", None, None, None, "b"], response[:-1]: None},
    )


def test_job_state_matches_only_at_end_of_line(spark):
    expected = {
        "(ALL) jobs\nj (FAILING)\nk (RUNNING)": "FAILING",
        "j (RUNNING) ": None,
        "(none)": None,
    }
    assert_parses_to(spark, replies.job_state, expected)


def test_entry_time_parses_as_utc_and_rejects_invalid_timestamps(spark):
    invalid = [
        "2023-02-29 00:00:00,000",
        "1970-01-01 24:00:00,000",
        "1970-01-01 00:00:60,000",
        " 1970-01-01",
        "",
    ]
    assert_parses_to(
        spark,
        text.entry_time_ms,
        {"1970-01-01 00:00:01,234 INFO": 1234} | dict.fromkeys(invalid),
    )


def test_entry_message_follows_the_first_separator(spark):
    assert_parses_to(
        spark,
        text.entry_message,
        {"x - Window - latest": "Window - latest", "x - ": "", "x -y": None},
    )
