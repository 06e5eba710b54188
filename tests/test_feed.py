"""Test raw feed parsing. All input lines, including the malformed ones, are synthetic."""

from datetime import datetime

from postpulse import schemas
from postpulse.operators.feed import parse_lines
from tests.builders import at, make_df
from tests.compare import collect_rows

CREATED_AT_FIELD = '"created_at":"Sat Nov 02 20:00:01 +0000 2024"'
REQUIRED_FIELDS = f'"id":1,"user":{{"id":2}},{CREATED_AT_FIELD}'


def parse_payloads(spark, payloads, *columns):
    df = make_df(
        spark,
        [(n, at(), line) for n, line in enumerate(payloads)],
        schemas.FEED_LINES_SCHEMA,
    )
    rows = sorted(collect_rows(parse_lines(df).select("line_id", *columns)))
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def test_classifies_lines_by_kind(spark):
    cases = {
        "": "blank",
        " \t\r\n": "blank",
        "\u00a0": "invalid",
        '{"delete":{"status":{"id":5}}}': "delete",
        f'{{{REQUIRED_FIELDS},"delete":{{"status":{{"id":5}}}}}}': "delete",
        f'{{"delete":{{"status":{{"id":"5"}}}},{REQUIRED_FIELDS}}}': "post",
        '{"limit":{"track":0}}': "limit",
        f" {{{REQUIRED_FIELDS}}}\r": "post",
        f'{{"extra":[1,{{"id":"x"}}],{REQUIRED_FIELDS}}}': "post",
        f"{{{REQUIRED_FIELDS}": "invalid",
        f'{{{REQUIRED_FIELDS},"geo":{{"latitude":1': "invalid",
        f"{{{REQUIRED_FIELDS}}} and more": "invalid",
        f"{{{REQUIRED_FIELDS}}}{{{REQUIRED_FIELDS}}}": "invalid",
        f"{{{REQUIRED_FIELDS}}},{{{REQUIRED_FIELDS}}}": "invalid",
        f"{{{REQUIRED_FIELDS}}}]": "invalid",
        f"[{{{REQUIRED_FIELDS}}}]": "invalid",
        f"{{{REQUIRED_FIELDS},}}": "invalid",
        f"{{{REQUIRED_FIELDS},'lang':'en'}}": "invalid",
        f'{{{REQUIRED_FIELDS},"text":"raw\ttab"}}': "invalid",
        f'{{"id":"1","user":{{"id":2}},{CREATED_AT_FIELD}}}': "invalid",
        f'{{"id":1.0,"user":{{"id":2}},{CREATED_AT_FIELD}}}': "invalid",
        f'{{"id":9223372036854775808,"user":{{"id":2}},{CREATED_AT_FIELD}}}': "invalid",
        f'{{"ID":1,"user":{{"id":2}},{CREATED_AT_FIELD}}}': "invalid",
        f'{{"id":1,"user":2,{CREATED_AT_FIELD}}}': "invalid",
    }
    assert dict(zip(cases, parse_payloads(spark, cases, "kind"))) == cases


def test_timestamp_parsing_applies_utc_offset_and_ignores_weekday(spark):
    cases = {
        "Mon Nov 02 20:00:01 +0000 2024": datetime(2024, 11, 2, 20, 0, 1),
        "Sat Nov 02 20:00:01 -0730 2024": datetime(2024, 11, 3, 3, 30, 1),
        "Thu Feb 29 00:00:00 +1400 2024": datetime(2024, 2, 28, 10),
        "Sat Nov 02 20:00:01 +1800 2024": datetime(2024, 11, 2, 2, 0, 1),
        "Sat Nov 02 20:00:01 +1801 2024": None,
        "Sun Nov 31 20:00:01 +0000 2024": None,
        "Sat Nov 02 24:00:00 +0000 2024": None,
        "Sat Nov 02 20:00:60 +0000 2024": None,
        "Sat Nov 02 20:00:01 +2300 2024": None,
        "Sat Nov 02 20:00:01 +0075 2024": None,
        "Sat Nov 02 20:00:01 +0000 2024 or so": None,
        "": None,
    }
    payloads = [
        f'{{"id":1,"user":{{"id":2}},"created_at":"{timestamp}"}}'
        for timestamp in cases
    ]
    assert dict(zip(cases, parse_payloads(spark, payloads, "created_at"))) == cases


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = {
        '"text":" \\u00e9\\ud83d\\ude42\\n"': (" é🙂\n", None, None, None),
        '"text":12,"geo":{"latitude":3,"longitude":-1.5e1}': (None, 3.0, -15.0, None),
        '"text":"12","geo":{"latitude":"3","longitude":4}': ("12", None, 4.0, None),
        '"geo":{"latitude":"NaN","longitude":1e999}': (None, None, None, None),
        '"geo":[1,2],"retweeted_status":{"id":"x","retweet_count":7}': (
            None,
            None,
            None,
            7,
        ),
        '"retweeted_status":{"retweet_count":2147483648},"text":""': (
            "",
            None,
            None,
            None,
        ),
        '"retweeted_status":{"retweet_count":"7"},"text":["a"]': (
            None,
            None,
            None,
            None,
        ),
    }
    payloads = [f"{{{fields},{REQUIRED_FIELDS}}}" for fields in cases]
    assert parse_payloads(
        spark, payloads, "text", "lat", "lon", "retweet_count"
    ) == list(cases.values())
    assert set(parse_payloads(spark, payloads, "kind")) == {"post"}
