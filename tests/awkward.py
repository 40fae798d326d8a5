"""Synthetic tables sampled from small pools of deliberately bad values, so that edge cases occur in combination."""

import json
import random
from datetime import date, datetime, timedelta

from loadstead import schemas

# Two extracts share a day, and one falls in the US daylight saving time gap.
EXTRACT_TIMES = [
    datetime(2024, 1, 31, 18, 29, 59),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 18, 30),
    datetime(2024, 4, 30, 20, 0, 0, 5),
    datetime(2024, 5, 31, 20),
]
TEXTS = [None, None, "", " ", "a", "a", "A", "a ", "a||a", "||"]
TEXTS += ["é", "e\u0301", "\uffff", "😀", 'x,"y"\r\n', "\t", "\0"]
IDS = [None, -1, 0, 1, 2, 3, 2**40]
NUMBERS = [None, "", "1", "2.5", " 7.25 ", "13", "24", "24.01", "0", "-1.00"]
NUMBERS += ["1,5", "1e1", "NaN", "3\n", "1.234", "999999.99"]
AMOUNTS = [*NUMBERS, "$12,500.00", "75%", "$ 5", "40-60", "%", "1234567890123"]
DATE_TEXTS = [None, "", "2024-03-05", " 2024-04-01 ", "03/06/2024"]
DATE_TEXTS += ["02/30/2024", "2024-3-5", "0000-01-01", "TBD", "2024-03-05\n"]
DATES = [None, date(1, 1, 1), date(2023, 12, 31), date(2024, 1, 1)]
DATES += [date(2024, 3, 10), date(2024, 6, 30), date(9999, 12, 31)]
LOGINS = [
    None,
    "",
    " ",
    "ANN",
    " ann",
    "Änn",
    "änn",
    *(f"user{number}" for number in range(40)),
]
NAMES = [
    None,
    "",
    "Ann",
    "ann",
    "An",
    "Anne",
    "Änn",
    "A\u0308nn",
    "Bo",
    "B",
    "Bo,",
    "😀n",
    "n",
]
VERTICALS = [
    None,
    "",
    " ",
    "Bank",
    "Bank",
    "Bank",
    "bank",
    "Bank ",
    "SOC-ISO",
    "SOC-ISO",
    "soc iso",
    "Other",
    "?",
]
TYPES = ["ACE", "ACE", "ACE", "ace", "ACE ", None]
PATHS = [
    *("a b.csv", "a_b.csv", "t/c.csv", "t/c.CSV", "t/Ü.csv"),
    *("t", "t/c.csv/d", "_x/.y", "z.gz", "q:%20*?.csv", "n" * 300),
    *("", "/a.csv", "t//c.csv", "../up.csv", "t/./c", "t/", "..."),
]
JSON_VALUES = [
    *(
        "null",
        "true",
        "false",
        "7",
        "-0",
        "1.50",
        "1E2",
        "9223372036854775807",
        "9223372036854775808",
        "1e999",
    ),
    *(
        '"7"',
        '" 7 "',
        '"7.0"',
        '""',
        '"null"',
        '":"',
        '"7:"',
        '"a\\"\\\\\\n\\u00e9"',
        '"[1]"',
    ),
    *("[]", '[1,{"date":2}]', '{"hours":1}'),
    *(
        '"2024-07-01"',
        '"2024-07-01"',
        '"2024-02-30"',
        '" 2024-07-01"',
        '"0000-01-01"',
        '"Bank"',
        '"SOC-ISO"',
    ),
]
NON_OBJECT_PAYLOADS = [None, "", "  ", "\t", "null", "[]", "7", '"{}"']
NON_OBJECT_PAYLOADS += ['{"a":1', '{"a":1}x', "{}{}", "{},{}", "{1:2}", '{"a":NaN}']
CSV_FIELDS = ["", " ", '""', '"a,b"', '"a""b"', 'a"b', ' "a"', '"a" ', '"a', "é"]


def _generate_extracts(
    rng: random.Random,
    table: schemas.RawTable,
    num_records: int,
    pools: dict,
    key: str | None,
    conflicts: bool,
):
    """Generate extracts with inserts, deletes, updates, reverts and values shifted into adjacent null columns."""
    pools_by_type = {"string": TEXTS, "bigint": IDS, "date": DATES}
    pools = {
        field.target: pools.get(field.target, pools_by_type[field.type])
        for field in table.mapping
    }
    text_cols = [name for name, pool in pools.items() if pool is TEXTS]

    def mutate(row: dict) -> dict:
        name = rng.choice([name for name in pools if name != key])
        return {**row, name: rng.choice(pools[name])}

    rows = []
    for index in range(num_records):
        base = {name: rng.choice(pool) for name, pool in pools.items()} | (
            {key: index - 1} if key else {}
        )
        base |= dict(zip(text_cols[-2:], ("a", None)))
        versions = [
            base,
            mutate(base),
            mutate(mutate(mutate(base))),
            base | dict(zip(text_cols[-2:], (None, "a"))),
        ]
        for extracted_at in EXTRACT_TIMES:
            extract_rows = [rng.choice(versions)] * rng.choice([0, 1, 1, 1, 3])
            if conflicts and rng.random() < 0.15:
                extract_rows.append(rng.choice(versions))
            rows += [{**row, "extracted_at": extracted_at} for row in extract_rows]
    return rows


def _generate_entries(rng: random.Random) -> list[dict]:
    pools = {
        "date": DATES
        + [date(2024, 1, 1) + timedelta(days) for days in range(0, 180, 13)],
        "hours": NUMBERS,
        "vertical": VERTICALS,
        "member_identifier": LOGINS[:15],
        "member_id": [None, *range(-1, 8)],
    }
    pools_by_type = {"string": TEXTS, "bigint": IDS, "date": DATES}
    mapping = schemas.TIMESHEET_ENTRIES.mapping
    landing_times = [
        *EXTRACT_TIMES,
        datetime(2024, 3, 31, 23, 59, 59),
        datetime(2024, 4, 1),
        datetime(2024, 6, 1),
    ]
    rows = []
    for index in range(200):
        for landed_at in rng.sample(landing_times, rng.choice([1, 1, 2, 4])):
            row = {
                name: rng.choice(pools.get(name, pools_by_type[dtype]))
                for _, name, dtype in mapping
            }
            rows += [
                row | {"time_entry_id": index * 2**30, "landed_at": landed_at}
            ] * rng.choice([1, 1, 3])
    return rows


def _generate_feed(rng: random.Random) -> list[dict]:
    keys = [
        "hours",
        "member_id",
        "ticket_id",
        "time_entry_id",
        "date",
        "vertical",
        "notes",
        "Hours",
        "end",
        "",
        "é",
    ]

    def make_payload() -> str | None:
        if rng.random() < 0.2:
            return rng.choice(NON_OBJECT_PAYLOADS)
        base_fields = [
            '"time_entry_id":1',
            '"date":"2024-07-02"',
            '"vertical":"Bank"',
        ] * (rng.random() < 0.7)
        fuzzed = [
            f"{json.dumps(key)} : {rng.choice(JSON_VALUES)}"
            for key in rng.choices(keys, k=rng.randrange(6))
        ]
        return f" {{{', '.join(base_fields + fuzzed)} }} "

    arrivals = [
        datetime(2024, 7, 10, 23, 59),
        datetime(2024, 7, 11),
        datetime(2024, 7, 21),
    ]
    return [
        {
            "line_id": index,
            "file_name": rng.choice("ab"),
            "arrived_at": rng.choice(arrivals),
            "payload": make_payload(),
        }
        for index in range(400)
    ]


def _generate_files(rng: random.Random) -> list[dict]:
    def make_line() -> bytes:
        fields = [rng.choice(LOGINS[1:15]), rng.choice(CSV_FIELDS)]
        fields += [f"2024-0{rng.randint(1, 4)}-10", rng.choice(NUMBERS[1:8])]
        if rng.random() < 0.3:
            fields[rng.randrange(4)] = rng.choice(
                [*CSV_FIELDS, '" 2024-01-01"', '"5 "', "1,2"]
            )
        return (
            ",".join(fields)
            .encode()
            .replace("é".encode(), rng.choice(["é".encode(), b"\xe2\x82", b"\xff"]))
        )

    def make_csv() -> bytes:
        lines = [
            b"\xef\xbb\xbfheader",
            *(
                rng.choice([make_line(), make_line(), make_line(), b"", b" ", b"\r"])
                for _ in range(30)
            ),
        ]
        return rng.choice(
            [b"", b"same", *[rng.choice([b"\n", b"\r\n"]).join(lines)] * 4]
        )

    return [
        {
            "version_id": index,
            "file_path": path,
            "modified_at": rng.choice(EXTRACT_TIMES[:2]),
            "content": make_csv(),
        }
        for index, path in enumerate(rng.choices(PATHS, k=90))
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    member_names = [
        None,
        *(f"{first or ''} {last or ''}" for first in NAMES for last in NAMES),
        "Annx Bo",
        "xB",
        "nn",
    ]
    member_pools = {
        "member_identifier": LOGINS,
        "reports_to": LOGINS,
        "first_name": NAMES,
        "last_name": NAMES,
        "inactive": [None, "True", "False", " FALSE "],
        "utilization": NUMBERS,
    }
    time_pools = {
        "hours": NUMBERS,
        "billabe": [None, "Billable", " BILLABLE", "No"],
        "member_name": member_names,
    }
    scorecard_pools = {
        "project_status": [None, "Closed", "Closed", "closed"],
        **dict.fromkeys(
            ["acv", "actual_100p", "estimated_hours", "actual_hours"], AMOUNTS
        ),
        **{
            name: DATE_TEXTS
            for name in schemas.PROJECT_SCORECARDS.columns
            if name.endswith(("_date", "target_cert"))
        },
    }
    configuration_pools = {"config_type": TYPES, "config_id": [*IDS, 4, 5, 6]}
    tables = {
        "member_list": _generate_extracts(
            rng, schemas.MEMBER_LIST, 70, member_pools, "member_recid", conflicts=True
        ),
        "project_time": _generate_extracts(
            rng, schemas.PROJECT_TIME, 90, time_pools, None, conflicts=True
        )
        + [
            {"extracted_at": extracted_at}
            for extracted_at in rng.choices(EXTRACT_TIMES, k=9)
        ],
        "project_scorecards": _generate_extracts(
            rng, schemas.PROJECT_SCORECARDS, 70, scorecard_pools, "id", conflicts=False
        ),
        "configurations": _generate_extracts(
            rng, schemas.CONFIGURATIONS, 25, configuration_pools, None, conflicts=True
        ),
        "configuration_questions": _generate_extracts(
            rng, schemas.CONFIGURATION_QUESTIONS, 40, {"config_type": TYPES}, None, True
        ),
        "timesheet_entries": _generate_entries(rng),
        "timesheet_feed": _generate_feed(rng),
        "site_files": _generate_files(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
