"""The jobs on raw JSON lines, against Python's own JSON parser. Broken lines are made up for the tests."""

import logging
import random
from collections import defaultdict

from loadstead.operators.frames import create_small_df
from loadstead.operators.json_records import get_field_types, map_json
from loadstead.plans import feed
from loadstead.quality.raw_tables import feed_file_audit, feed_schema_drift
from loadstead.schemas import TIMESHEET_ENTRIES, TIMESHEET_FEED, Field
from tests.brute_force import parse_json_object, json_type, cast_value
from tests.support import (
    JAN,
    assert_same_rows,
    get_executed_plan,
    read_raw_rows,
    write_source,
)


def objects(source):
    lines = (
        (line, parse_json_object(line["payload"]))
        for line in read_raw_rows(source, TIMESHEET_FEED)
    )
    return [(line, record) for line, record in lines if record is not None]


def test_typed_mapping(spark, source):
    expected = []
    for line, record in objects(source):
        values = {
            name: cast_value(record.get(name), kind)
            for name, _, kind in TIMESHEET_ENTRIES.mapping
        }
        failed = sum(
            record.get(name) is not None and value is None
            for name, value in values.items()
        )
        expected.append((line["line_id"], *values.values(), failed))
    assert_same_rows(feed.feed_typed_mapping(spark, source), expected)


def test_split_mixed_types(spark, source):
    def split(value):
        kind = json_type(value)
        whole = cast_value(value, "bigint") if kind == "integer" else None
        return (
            whole,
            float(value) if kind in ("integer", "fraction") and whole is None else None,
            value if kind == "string" else None,
            kind if kind in ("boolean", "array", "object") else None,
        )

    expected = [
        (
            line["line_id"],
            *(part for name in feed.MIXED_FIELDS for part in split(record.get(name))),
        )
        for line, record in objects(source)
    ]
    assert_same_rows(feed.feed_split_mixed_types(spark, source), expected)


def test_the_file_audit_accounts_for_every_line(spark, source):
    reasons = dict(
        feed.feed_quarantine(spark, source).select("line_id", "reason").collect()
    )
    files = defaultdict(list)
    for line in read_raw_rows(source, TIMESHEET_FEED):
        files[line["file_name"]].append(
            {None: 0, "repeat": 1}.get(reasons.get(line["line_id"]), 2)
        )
    expected = [(name, *map(kinds.count, range(3))) for name, kinds in files.items()]
    assert_same_rows(
        feed_file_audit(spark, source).drop("arrived_at", "verdict"), expected
    )


def test_the_verdict_on_a_file(spark, tmp_path):
    first, second = (
        f'{{"time_entry_id":{number},"date":"2024-07-01"}}' for number in (1, 2)
    )
    files = {
        "clean": [first, first],
        "damaged": [second, "{"],
        "resent": [first, None],
        "unusable": ["{"],
    }
    sent = [
        {"file_name": name, "payload": payload}
        for name, payloads in files.items()
        for payload in payloads
    ]
    lines = [
        {**line, "line_id": number, "arrived_at": JAN}
        for number, line in enumerate(sent)
    ]
    audit = feed_file_audit(spark, write_source(tmp_path, timesheet_feed=lines))
    assert_same_rows(
        audit.select("file_name", "verdict", "arrived_at"),
        [(name, name, JAN) for name in files],
    )


def test_schema_drift(spark, source):
    arrivals = defaultdict(list)
    types = defaultdict(set)
    for line, record in objects(source):
        for name, value in record.items():
            arrivals[name, json_type(value)].append(line["arrived_at"])
            types[name].add(json_type(value))
    mixed = {name for name, kinds in types.items() if len(kinds - {"null"}) > 1}
    expected = [
        (
            name,
            kind,
            len(times),
            min(times),
            max(times),
            name in TIMESHEET_ENTRIES.columns,
            name in mixed,
        )
        for (name, kind), times in arrivals.items()
    ]
    assert_same_rows(feed_schema_drift(spark, source), expected)


def test_randomly_damaged_lines_are_judged_as_a_strict_parser_judges_them(spark):
    draw = random.Random(3)
    pieces = [*'{}[]:,"\\ \t\n\f01.e-+a', "true", "null", '"a"', '"end"', "\\u00"]
    pieces += [
        "'",
        "/*",
        "NaN",
        '],"x":[',
        "\0",
        "\ufeff",
        "=",
        '"=end"',
        ',{"a":"=end","end":"=end"}]}',
    ]
    intact = [
        '{"a":1.50,"b":"x\\"y"}',
        '{"a":[1,{"a":true}],"a":"1"}',
        '{"b":{},"a":-0e1}',
        "{}",
    ]
    intact += [
        '{"a":"=1:","b":":1,"}',
        '{"\\u0061":"\\u005b]"}',
        '{"b":"\\":1,","a" : "{}"}',
    ]
    payloads = []
    for _ in range(50_000):
        text = draw.choice(intact)
        for _ in range(draw.randrange(4)):
            place = draw.randrange(len(text) + 1)
            text = (
                text[:place]
                + draw.choice(["", *pieces])
                + text[place + draw.randrange(2) :]
            )
        payloads.append(text)
    lines = create_small_df(
        spark, [[payload] for payload in set(payloads)], "payload string"
    )
    records = {
        payload: record
        for payload in payloads
        if (record := parse_json_object(payload)) is not None
    }

    mapped = map_json(
        lines, "payload", [Field("a", "a", "string")], ["payload"]
    ).filter("is_object")
    values = [
        (text, cast_value(record.get("a"), "string"))
        for text, record in records.items()
    ]
    assert_same_rows(mapped.select("payload", "a"), values)
    fields = [
        (text, name, json_type(value))
        for text, record in records.items()
        for name, value in record.items()
    ]
    assert_same_rows(get_field_types(lines, "payload", ["payload"]), fields)


def test_a_line_cannot_pass_for_an_object_by_closing_the_text_around_it(spark):
    forged = [
        '],"items":[{"a":1}',
        '{"a":1},{"a":"=end"}]}',
        '{"a":1},{"a":"\\u003dend"}]}',
    ]
    lines = create_small_df(spark, zip(forged), "payload string")
    assert (
        map_json(lines, "payload", [Field("a", "a", "string")])
        .filter("is_object")
        .isEmpty()
    )


def test_mapping_renames_and_takes_long_text_with_many_escapes(spark):
    notes = '\\"x' * 100_000
    lines = create_small_df(
        spark, [[f'{{"a.b c":" 12 ","notes":"{notes}"}}']], "payload string"
    )
    mapping = [
        Field("a.b c", "number", "int"),
        Field("a.b c", "day", "date"),
        Field("notes", "text", "string"),
    ]
    assert_same_rows(
        map_json(lines, "payload", mapping), [(12, None, '"x' * 100_000, 1, True)]
    )


def test_the_last_of_very_many_repeated_fields_counts(spark):
    members = [
        f'"f{number}":{value}' for value in ("1", "null") for number in range(100_000)
    ]
    lines = create_small_df(spark, [[f"{{{','.join(members)}}}"]], "payload string")
    assert_same_rows(
        get_field_types(lines, "payload").groupBy("json_type").count(),
        [("null", 100_000)],
    )


def test_each_line_is_parsed_once(spark, sample):
    assert (
        get_executed_plan(feed.feed_split_mixed_types(spark, sample)).count("from_json")
        == 1
    )
