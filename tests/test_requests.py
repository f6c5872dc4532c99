"""Request validation tests against a pure Python reference implementation. Request bodies are synthetic."""

import json
import math
import random
import re

from meterline.operators.requests import CATEGORICAL_FIELDS, FIELDS, validate_requests
from meterline.schemas import REQUEST_SCHEMA
from tests.support import (
    assert_same_rows,
    make_request_body,
    make_request_row,
    create_df,
)

JSON_FIELD_VALUES = [
    *[
        "1",
        "-0.0",
        "2.0",
        "1.5",
        "1e2",
        "1E-2",
        "1e400",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 30,
    ],
    *[
        "null",
        "true",
        "false",
        "[1]",
        '{"value": 1}',
        "NaN",
        "Infinity",
        "01",
        "+1",
        "1.",
        ".5",
        "'1'",
    ],
    *map(
        json.dumps,
        [
            "1",
            " 2.0 ",
            "+3",
            "4.",
            ".5",
            "-1e1",
            "007",
            "",
            " ",
            "1,5",
            "1 mi",
            "$1",
            "1_0",
            "1 2",
        ],
    ),
    *map(
        json.dumps,
        ["NaN", "Infinity", "inf", "1d", "1f", "0x10", "1e", ".", "1e999", "1\n", "١"],
    ),
    '"\\u0031"',
]
VALID_BODY = make_request_body()
REQUEST_BODIES = [
    *(
        make_request_body(**{field: "?"}).replace('"?"', value)
        for field in ("tip_amount", "RatecodeID")
        for value in JSON_FIELD_VALUES
    ),
    *[
        None,
        "",
        " ",
        "null",
        "1",
        '"text"',
        "{}",
        "[]",
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
        VALID_BODY.replace('"', "'"),
    ],
    *(
        VALID_BODY + suffix
        for suffix in (
            " \n",
            " x",
            "]",
            "}",
            ",",
            f",{VALID_BODY}",
            VALID_BODY,
            ',{"_end_of_body":1}]',
            "// note",
        )
    ),
    *(
        VALID_BODY[:-1] + suffix
        for suffix in (
            ",}",
            ', "tip_amount": 9}',
            ', "tip_amount": null}',
            ', "_end_of_body": 1}',
        )
    ),
    '{"tip_amount": "bad", ' + VALID_BODY[1:],
    VALID_BODY.replace("Airport_fee", "airport_fee"),
    make_request_body(
        airport_fee=5, previous={"trip_distance": 99}, note='é🚕 "fare_amount": 0'
    ),
    json.dumps(
        {"note": "é🚕" * 60_000, **json.loads(VALID_BODY)}, ensure_ascii=False, indent=2
    ),
    make_request_body(tip_amount="1" * 100_000 + "x"),
    *(VALID_BODY[:length] for length in range(1, len(VALID_BODY), 7)),
]


def refuse(constant: str):
    raise ValueError(constant)


def parse_field(name: str, value: object) -> float | int | None:
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    ):
        value = float(value)
    if type(value) not in (int, float) or not math.isfinite(value):
        return None
    if name in CATEGORICAL_FIELDS:
        return int(value) if value == int(value) and -(2**31) <= value < 2**31 else None
    return float(value)


def make_expected_row(request_id: int, body: str | None) -> dict:
    try:
        payload = json.loads(body or "", parse_constant=refuse)
    except ValueError:
        payload = None
    parsed_fields = {
        name: parse_field(
            name, payload.get(name) if isinstance(payload, dict) else None
        )
        for name in FIELDS
    }
    bad_fields = [name for name, value in parsed_fields.items() if value is None]
    columns = {name.lower(): value for name, value in parsed_fields.items()}
    return {
        "request_id": request_id,
        **columns,
        "bad_fields": bad_fields,
        "is_valid": not bad_fields,
    }


def assert_validation_matches_python(spark, bodies):
    requests_df = create_df(
        spark,
        ({**make_request_row(i), "body": body} for i, body in enumerate(bodies)),
        REQUEST_SCHEMA,
    )
    expected = [make_expected_row(i, body) for i, body in enumerate(bodies)]
    assert {row["is_valid"] for row in expected} == {True, False}
    assert_same_rows(validate_requests(requests_df).drop("received_at"), expected)


def test_validation_matches_reference_for_edge_case_bodies(spark):
    assert_validation_matches_python(spark, REQUEST_BODIES)


def test_validation_matches_reference_for_fuzzed_bodies(spark):
    rng = random.Random(5)
    valid_body = make_request_body(note="a b", previous={"list": [1, True]})

    def fuzz_body() -> str:
        pos = rng.randrange(len(valid_body))
        return (
            valid_body[:pos]
            + rng.choice(["", *'{}[]",:.e-0 \\\t'])
            + valid_body[pos + rng.randrange(3) :]
        )

    assert_validation_matches_python(spark, [fuzz_body() for _ in range(3000)])


def test_deduplicates_redeliveries_but_keeps_retries(spark):
    validated_df = validate_requests(
        create_df(
            spark,
            [make_request_row(1), make_request_row(1), make_request_row(2)],
            REQUEST_SCHEMA,
        )
    )
    assert sorted(row.request_id for row in validated_df.collect()) == [1, 2]


def test_bodies_exceeding_parser_limits_are_invalid(spark):
    def make_body_with_extra_field(num_digits: int, depth: int, key_length: int) -> str:
        return f'{make_request_body()[:-1]}, "{"n" * key_length}": {"[" * depth}{"1" * num_digits}{"]" * depth}}}'

    sizes = [(990, 990, 49_000), (1_200, 1, 1), (1, 1_100, 1), (1, 1, 60_000)]
    requests_df = create_df(
        spark,
        (
            {**make_request_row(i), "body": make_body_with_extra_field(*size)}
            for i, size in enumerate(sizes)
        ),
        REQUEST_SCHEMA,
    )
    assert [
        row.is_valid
        for row in validate_requests(requests_df).orderBy("request_id").collect()
    ] == [True, *[False] * 3]
