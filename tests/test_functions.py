"""Test column expressions against Python's JSON parsing, date and decimal arithmetic."""

import json
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, struct, transform

from orderlake.functions import json_text, times
from orderlake.functions.columns import fingerprint
from orderlake.functions.exact import to_cents, rounded_ratio
from orderlake.functions.orders import tax_cents
from orderlake.schemas import DOUBLE, STRING, LONG, build_schema
from orderlake.session import create_literal_df
from tests.comparing import collect_rows

SCHEMA = build_schema(n=LONG, x=DOUBLE, s=STRING)

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_literal_df(spark, ([value] for value in values), f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(expression))]


def test_decode_object_returns_null_record_unless_input_is_one_valid_object(spark):
    # Synthetic, deliberately invalid payloads.
    payloads = [
        *(
            None,
            "",
            " ",
            "null",
            "1",
            '"{}"',
            "[]",
            '[{"n":1}]',
            '{"n":1',
            '{"n":1,"s":"ab',
        ),
        *(
            '{"n":1} x',
            '{"n":1}{"n":2}',
            '{"n":1},{"n":2}',
            '{"n":1}}',
            '{"n":1}]',
            '{"n":1}]}',
        ),
        *(
            "{'n':1}",
            '{"n":1,}',
            '{"x":NaN}',
            '{"n":01}',
            '{"s":"a\nb"}',
            '{"n":"x","x":1',
        ),
        *('{"s":[,]}', '{"s":"unclosed\n}', '{"n":"\\e}'),
        '{"n":1}],"closed":true}',
        '{"n":1}],"other":[2',
    ]
    decoded = evaluate(
        spark, json_text.decode_object("value", SCHEMA)["record"], payloads
    )
    assert dict(zip(payloads, decoded)) == dict.fromkeys(payloads)


def test_decode_object_nulls_only_fields_with_type_mismatch(spark):
    cases = {
        ' {"s": "a", "x": 2, "n": 1, "other": {"n": 5}}\n': ((1, 2.0, "a"), False),
        "{}": ((None, None, None), False),
        '{"N":1,"x":null}': ((None, None, None), False),
        '{"n":1.0,"x":1e2}': ((None, 100.0, None), True),
        '{"n":"1","x":"1.5","s":""}': ((None, None, ""), True),
        '{"x":"NaN","n":2}': ((2, None, None), True),
        '{"n":9223372036854775808,"s":"z"}': ((None, None, "z"), True),
        '{"x":{"n":5,"s":"inner"},"s":"outer"}': ((None, None, "outer"), True),
        '{"s":[1,{"a":true}]}': ((None, None, '[1,{"a":true}]'), False),
        '{"s":12}': ((None, None, "12"), False),
    }
    decoded = evaluate(spark, json_text.decode_object("value", SCHEMA), cases)
    actual = [
        (tuple(result["record"].values()), result["is_damaged"]) for result in decoded
    ]
    assert dict(zip(cases, actual)) == cases


def test_decode_array_returns_null_unless_input_is_one_valid_array(spark):
    cases = {
        '[{"n":1},{"n":"x"}]': [1, None],
        '[7,null,"{\\"n\\":2}",[{"n":3}],{"n":4}]': [None, None, None, None, 4],
        " [ ] ": [],
        '[{"n":1},{"n":2}': None,
        '[{"n":1}][]': None,
        '{"n":1}': None,
        "": None,
    }
    numbers = evaluate(spark, json_text.decode_array("value", SCHEMA)["n"], cases)
    assert dict(zip(cases, numbers)) == cases
    lengths = evaluate(spark, json_text.array_length("value"), cases)
    assert lengths == [
        None if expected is None else len(expected) for expected in cases.values()
    ]


def test_corrupted_json_validation_matches_python(spark):
    rng = random.Random(1)
    values = [1, 2.5, 'q"\\', None, [1, {"n": 2}], {"s": "i"}]

    def corrupt_json(document) -> str:
        # Synthetic JSON with one character replaced, inserted or deleted.
        text = json.dumps(document, separators=",:")
        pos = rng.randrange(len(text))
        replacement = rng.choice([*'{}[]",:\\ 1.e\n', ""])
        return text[:pos] + replacement + text[pos + rng.randrange(2) :]

    def get_json_type(text: str) -> type | None:
        try:
            return type(json.loads(text))
        except ValueError:
            return None

    objects = [
        {name: rng.choice(values) for name in rng.sample("nxs", 2)} for _ in range(3000)
    ]
    texts = [corrupt_json(document) for obj in objects for document in (obj, [obj])]
    decoded_cols = [
        json_text.decode_object("value", SCHEMA).record,
        json_text.decode_array("value", SCHEMA),
    ]
    actual = evaluate(spark, array(*(col.isNotNull() for col in decoded_cols)), texts)
    assert actual == [
        [get_json_type(text) is dict, get_json_type(text) is list] for text in texts
    ]


def field_names_and_kinds():
    return transform(
        json_text.object_fields("value"),
        lambda field: array(json_text.field_name(field), json_text.field_kind(field)),
    )


TRICKY_TEXT = st.text(st.sampled_from(' "\\/u02{[:,.1é\n'), max_size=8)
VALUES = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**45), 10**45),
    st.floats(allow_nan=False, allow_infinity=False),
    TRICKY_TEXT,
    st.lists(TRICKY_TEXT, max_size=2),
    st.dictionaries(TRICKY_TEXT, st.integers(), max_size=2),
)
KINDS = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    list: "array",
    dict: "object",
}


@batch_settings
@given(
    st.lists(st.dictionaries(TRICKY_TEXT, VALUES, max_size=5), min_size=20, max_size=40)
)
def test_field_names_and_types_match_python(spark, objects):
    expected = [
        [[name, KINDS[type(value)]] for name, value in obj.items()] for obj in objects
    ]
    assert (
        evaluate(spark, field_names_and_kinds(), map(json.dumps, objects)) == expected
    )


def test_duplicate_json_key_uses_type_of_last_value(spark):
    fields = evaluate(spark, field_names_and_kinds(), ['{"a":1,"b":1E999,"a":"x"}'])
    assert fields == [[["b", "decimal"], ["a", "string"]]]


def test_parse_timestamp_accepts_only_producer_format(strained_spark):
    cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59.5": datetime(2024, 2, 29, 23, 59, 59, 500_000),
        "0001-01-01T00:00:00": datetime.min,
        **dict.fromkeys(
            ["2025-02-29T00:00:00", "2025-02-03T10:00", "2025-02-03T10:00:00."]
        ),
        **dict.fromkeys(
            [" 2025-02-03T10:00:00", "2025-02-03T10:00:00+01:00", "2025-02-03", None]
        ),
    }
    assert (
        dict(
            zip(cases, evaluate(strained_spark, times.parse_timestamp("value"), cases))
        )
        == cases
    )


@batch_settings
@given(st.lists(st.datetimes(min_value=datetime(1, 1, 8)), min_size=30, max_size=60))
def test_timestamp_arithmetic_matches_python_in_any_time_zone(
    strained_spark, timestamps
):
    timestamps = [
        *timestamps,
        datetime(2025, 3, 9, 2, 20),
        datetime(2025, 11, 2, 1, 40, 0, 1000),
    ]
    derived = struct(
        times.format_timestamp("value"),
        times.from_micros(times.to_micros("value")),
        times.period_start("value", times.HOUR),
        times.week_start("value"),
    )
    actual = evaluate(strained_spark, derived, timestamps, "timestamp_ntz")
    assert [tuple(result.values()) for result in actual] == [
        (
            timestamp.isoformat(),
            timestamp,
            timestamp.replace(minute=0, second=0, microsecond=0),
            timestamp.date() - timedelta(timestamp.weekday()),
        )
        for timestamp in timestamps
    ]


def test_add_minutes_returns_null_when_out_of_range(spark):
    start = times.timestamp_literal(datetime(9999, 12, 31, 23, 58))
    actual = evaluate(
        spark, times.add_minutes(start, "value"), [1, 2, 2**63 - 1, -(2**40)], "bigint"
    )
    assert actual == [datetime(9999, 12, 31, 23, 59), None, None, None]


@batch_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**13), 10**13), st.integers(1, 10**6)), min_size=30
    )
)
def test_rounded_ratio_rounds_half_away_from_zero(spark, pairs):
    pairs = [*pairs, (201, 200), (-201, 200), (-1, 300), (5 * 10**15 - 1, 10**18)]
    ratio = rounded_ratio(F.col("value")[0], F.col("value")[1], 2)
    with localcontext(prec=60):
        expected = [
            float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for a, b in pairs
        ]
    assert evaluate(spark, ratio, pairs, "array<bigint>") == expected


def test_to_cents_is_exact_and_raises_on_overflow(spark):
    amounts = [0.29, 1.15, -4.35, 123456789.01, None, 1e17]
    expected = [29, 115, -435, 12345678901, None, 10**19]
    assert evaluate(spark, to_cents("value"), amounts, "double") == expected
    with pytest.raises(Exception, match="too large to be summed"):
        evaluate(spark, to_cents("value"), [1e300], "double")


@pytest.mark.parametrize(
    ("rate", "expected"), [("0.08", [1, -1, 0, 150]), ("0.05", [1, -1, 0, 94])]
)
def test_tax_is_exact_at_any_rate(spark, rate, expected):
    costs_df = create_literal_df(
        spark, [[0.1], [-0.1], [0.06], [18.75]], "food_cost double"
    )
    assert [
        tax for (tax,) in collect_rows(costs_df.select(tax_cents(Decimal(rate))))
    ] == expected


def test_fingerprint_distinguishes_column_positions_but_not_signed_zeros(spark):
    records = [
        ("a", None, 0.0),
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        ("a", None, -0.0),
    ]
    df = create_literal_df(spark, records, "one string, other string, x double")
    hashes = [
        tuple(fp.values()) for (fp,) in collect_rows(df.select(fingerprint(df.columns)))
    ]
    assert len(set(hashes)) == 4
    assert hashes[0] == hashes[-1]
