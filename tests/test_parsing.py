"""Tests for parsing raw lines, feed messages and label dates. All malformed input is synthetic."""

import datetime

from haulwatch.operators.ingest import parse_ping_lines, parse_ping_messages
from haulwatch.operators.labels import validate_labels
from haulwatch.sources.schemas import FIX_COLUMNS
from tests.support import at, make_df, rows

UPLOAD_LINE_CASES = {
    "T,2025-03-17 08:00:00,48.8,2.3,0": "accepted",
    '\N{BYTE ORDER MARK} "T" ,2025-03-17T08:00:00,-90,1.8E2,""\r': "accepted",
    "T,2025-03-17 08:00:00,,,": "accepted",
    "   ": "blank",
    "\N{BYTE ORDER MARK}\r": "blank",
    'truck_id, "timestamp" ,latitude,longitude,speed_kmh': "header",
    "\t": "bad_shape",
    "T,2025-03-17 08:00:00,48.8,2.3": "bad_shape",
    "T,2025-03-17 08:00:00,48.8,2.3,0,": "bad_shape",
    'T,2025-03-17 08:00:00,48.8,2.3,"0': "bad_shape",
    '"T,2025-03-17 08:00:00",48.8,2.3,0': "bad_shape",
    '"' * 20001: "bad_shape",
    "TRUCK_ID,timestamp,latitude,longitude,speed_kmh": "bad_key",
    " ,2025-03-17 08:00:00,x,999,0": "bad_key",
    "T,2025-02-29 08:00:00,48.8,2.3,0": "bad_key",
    "T,2025-03-17 23:59:60,48.8,2.3,0": "bad_key",
    "T,2025-03-17 8:00:00,48.8,2.3,0": "bad_key",
    "T,2025-03-17,48.8,2.3,0": "bad_key",
    'T,2025-03-17 08:00:00,"48,8",999,0': "bad_number",
    "T,2025-03-17 08:00:00,48.8,2.3,1e999": "bad_number",
    "T,2025-03-17 08:00:00,48.8,2.3,1d": "bad_number",
    "T,2025-03-17 08:00:00,Infinity,2.3,0": "bad_number",
    "T,2025-03-17 08:00:00,,-180.01,0": "bad_position",
}

JSON_KEY_FIELDS = '"truck_id": "T", "timestamp": "2025-03-17 08:00:00"'
FEED_MESSAGE_CASES = {
    f' {{{JSON_KEY_FIELDS}, "latitude": 90, "other": {{"latitude": "x"}}}}\n': "accepted",
    f'{{{JSON_KEY_FIELDS}, "speed_kmh": "x", "speed_kmh": 3}}': "accepted",
    f"{{{JSON_KEY_FIELDS}}}]": "bad_json",
    f"{{{JSON_KEY_FIELDS}}}, {{}}": "bad_json",
    f"{{{JSON_KEY_FIELDS},}}": "bad_json",
    f'{{{JSON_KEY_FIELDS}, "speed_kmh": NaN}}': "bad_json",
    f'{{{JSON_KEY_FIELDS}, "speed_kmh": 01}}': "bad_json",
    f'{{{JSON_KEY_FIELDS}, "note": "raw\ttab"}}': "bad_json",
    f"{{{JSON_KEY_FIELDS}}}".replace('"', "'"): "bad_json",
    f"{{{JSON_KEY_FIELDS}}}".replace('"T"', '"T\\q"'): "bad_json",
    '"text"': "bad_json",
    "[]": "bad_json",
    f"{{{JSON_KEY_FIELDS.upper()}}}": "bad_key",
    f'{{{JSON_KEY_FIELDS}, "speed_kmh": "NaN"}}': "bad_number",
    f'{{{JSON_KEY_FIELDS}, "speed_kmh": ""}}': "bad_number",
    f'{{{JSON_KEY_FIELDS}, "longitude": 1e999}}': "bad_position",
}


def test_line_status_reports_first_validation_error(spark):
    lines = make_df(spark, [(line,) for line in UPLOAD_LINE_CASES], "raw_line string")
    assert (
        dict(rows(parse_ping_lines(lines).select("raw_line", "status")))
        == UPLOAD_LINE_CASES
    )


def test_typed_columns_are_populated_only_for_accepted_lines(spark):
    lines = [
        '" a,""b"" ",2025-03-17T08:00:00, +.5 ,2.,',
        "T,2025-03-17 08:00:00,91,2.3,0",
    ]
    parsed = parse_ping_lines(
        make_df(spark, [(line,) for line in lines], "raw_line string")
    )
    rejected, accepted = rows(parsed.select(*FIX_COLUMNS))
    assert rejected == (None,) * 5
    assert accepted == ('a,"b"', at("08:00"), 0.5, 2.0, None)


def test_message_status_reports_first_validation_error(spark):
    messages = make_df(
        spark, [(payload,) for payload in FEED_MESSAGE_CASES], "payload string"
    )
    assert (
        dict(rows(parse_ping_messages(messages).select("payload", "status")))
        == FEED_MESSAGE_CASES
    )


def test_label_date_parsing_ignores_time_component(spark):
    expected_date = datetime.date(2025, 3, 17)
    valid = [
        "2025-03-17",
        " 2025-03-17 ",
        "2025-03-17T23:59:59+09:00",
        "2025-03-17 any\ntext",
    ]
    invalid = [
        "2025-3-17",
        "2025-03-32",
        "2025-03-170",
        "2025-03-17\n",
        "17/03/2025",
        "",
        None,
    ]
    labels = make_df(
        spark, [("T", raw_date, True) for raw_date in valid + invalid], "day_labels"
    )
    assert dict(rows(validate_labels(labels).select("label_date", "date"))) == {
        **dict.fromkeys(valid, expected_date),
        **dict.fromkeys(invalid),
    }
