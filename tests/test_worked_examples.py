"""Query tests on small datasets with injected errors, borderline valid cases and hand-computed expected rows."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from loadstead.queries import QUERIES
from tests.support import APR, FEB, JAN, MAR, assert_same_rows, write_source

MONDAY = date(2024, 1, 8)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_source(tmp_path, **tables)
    )


def rows(columns: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in values]


def make_entry(entry_id: int, **overrides) -> dict:
    defaults = {
        "member_id": 1,
        "date": MONDAY,
        "hours": "2",
        "vertical": "Bank",
        "landed_at": JAN,
    }
    return {"time_entry_id": entry_id, **defaults, **overrides}


def test_double_bookings_flags_only_duplicate_work(run):
    entries = [
        make_entry(1, notes="Reviewed access lists."),
        make_entry(2, notes="Reviewed access lists.", hours=" 2.00"),
        make_entry(3, notes="Updated the scope note."),
        make_entry(4, company_identifier="north"),
        make_entry(5, company_identifier="south"),
        make_entry(6, notes="Reviewed access lists."),
        make_entry(6, notes="Corrected since.", landed_at=FEB),
    ]
    assert_same_rows(
        run("double_bookings", timesheet_entries=entries), [(2, 1, 1, MONDAY, 2)]
    )


def test_approver_gaps_are_keyed_by_record_id_and_distinguish_unknown_state_from_inactive(
    run,
):
    members = rows(
        "member_recid member_identifier inactive time_approver exp_approver",
        (1, "boss", "False", "boss", ""),
        (2, "gone", "True", None, None),
        (3, "vague", None, None, None),
        (4, None, "false", "gone", "boss"),
        (5, "twin", "False", "vague", "boss"),
        (6, "twin", "False", "boss", "nobody"),
        (7, "boss", "True", None, None),
        extracted_at=JAN,
    )
    expected = [
        (1, "boss", "time", "boss", "self"),
        (1, "boss", "expenses", "", "missing"),
        (4, None, "time", "gone", "inactive"),
        (5, "twin", "time", "vague", "unknown_state"),
        (6, "twin", "expenses", "nobody", "unknown"),
    ]
    assert_same_rows(run("approver_gaps", member_list=members), expected)


def test_completeness_flags_blank_column_and_missing_extract_but_not_small_row_count_drop(
    run,
):
    members = [
        {"member_recid": n, "title": "Auditor", "extracted_at": JAN} for n in range(5)
    ]
    members += [
        {"member_recid": n, "title": " ", "extracted_at": FEB} for n in range(4)
    ]
    configs = rows("extracted_at", (JAN,), (FEB,), config_id=1)
    result_df = run(
        "extract_completeness",
        member_list=members,
        configurations=configs,
        configuration_questions=configs[:1],
    )
    expected = [
        ("member_list", FEB, "title", 4, 0, 5),
        ("configuration_questions", FEB, "config_id", 0, 0, 1),
    ]
    assert_same_rows(result_df.filter("is_suspect").drop("is_suspect"), expected)


def test_unreported_configurations_include_null_ids(run):
    columns = "config_id config_type"
    defaults = {"extracted_at": JAN}
    configs = rows(
        columns, (1, "ace "), (2, "ACE"), (2, "ace"), (3, None), (4, None), **defaults
    )
    configs += rows(columns, (None, "Ace"), (None, "ACE"), **defaults)
    questions = rows(
        columns,
        (1, "ACE"),
        (1, "ace"),
        (3, "ACE"),
        (4, "Portal"),
        (None, "ACE"),
        **defaults,
    )
    expected = [
        (JAN, 1, "misspelled_type", 2),
        (JAN, 3, "missing_type", 1),
        (JAN, None, "misspelled_type", 0),
    ]
    assert_same_rows(
        run(
            "unreported_configurations",
            configurations=configs,
            configuration_questions=questions,
        ),
        expected,
    )


def test_validation_rules_at_boundary_values(run):
    entries = [
        make_entry(1, hours="24", date=JAN.date()),
        make_entry(2, hours="0", date=date(2024, 1, 29)),
        make_entry(3, hours="20"),
        make_entry(4, hours="4.01"),
        make_entry(5, hours="1,5"),
        make_entry(6, member_id=None, date=None),
    ]
    expected = [
        (2, "future_date"),
        (2, "hours_out_of_range"),
        (5, "unreadable_hours"),
        (6, "missing_member"),
    ]
    expected += [
        (6, "missing_date"),
        *((entry_id, "overbooked_day") for entry_id in (3, 4, 5)),
    ]
    assert_same_rows(run("timesheet_validation", timesheet_entries=entries), expected)


STAFF = rows(
    "member_recid department mobile extracted_at",
    (1, "Audit", "1", JAN),
    (1, "Audit", "2", FEB),
    (1, "Tax", "2", MAR),
    (1, "Sales", "2", MAR),
    (1, "Tax", "2", APR),
    (2, "Audit", None, JAN),
    (2, "Audit", None, MAR),
)


def test_merge_keeps_latest_values_and_soft_deletes_missing_members(run):
    merged_df = run("member_merge", member_list=STAFF)
    expected = [(1, "Tax", False, JAN, MAR), (2, "Audit", True, JAN, APR)]
    assert_same_rows(
        merged_df.select(
            "member_recid", "department", "is_deleted", "inserted_at", "updated_at"
        ),
        expected,
    )


def test_history_closes_validity_period_when_member_changes_or_is_missing(run):
    history_df = run("member_history", member_list=STAFF).drop(
        "work_role", "reports_to", "inactive"
    )
    expected = [(1, 1, "Audit", JAN, MAR), (1, 2, "Tax", MAR, None)]
    expected += [(2, 1, "Audit", JAN, FEB), (2, 2, "Audit", MAR, APR)]
    assert_same_rows(history_df, expected)


def test_as_of_join_uses_latest_member_snapshot_on_or_before_entry_date(run):
    entry_dates = [date(2024, 1, 27), date(2024, 3, 27), date(2024, 3, 28), None]
    entries = [
        make_entry(entry_id, date=entry_date)
        for entry_id, entry_date in enumerate(entry_dates)
    ]
    result_df = run(
        "timesheet_member_as_of", member_list=STAFF, timesheet_entries=entries
    )
    expected = [(0, None, None), (1, FEB, "Audit"), (2, MAR, "Tax"), (3, None, None)]
    assert_same_rows(
        result_df.select("time_entry_id", "member_extracted_at", "department"), expected
    )


def test_rollup_counts_distinct_members_at_each_level(run):
    entries = [
        make_entry(1, worktype="a"),
        make_entry(2, worktype=None, hours="?"),
        make_entry(3, vertical="bank"),
    ]
    month = date(2024, 1, 1)
    expected = [
        (3, "bank_timesheet", month, "a", 1, 0, 1, 2),
        (3, "bank_timesheet", month, None, 1, 1, 1, 0),
        (2, "bank_timesheet", month, None, 2, 1, 1, 2),
        (1, "bank_timesheet", None, None, 2, 1, 1, 2),
        (0, None, None, None, 2, 1, 1, 2),
    ]
    assert_same_rows(run("vertical_hours_rollup", timesheet_entries=entries), expected)


def test_utilization_equal_to_target_is_not_flagged_below_target(run):
    entries = [
        make_entry(1, hours="6"),
        make_entry(2, date=date(2024, 1, 14), admin_charge_code="leave"),
        make_entry(3, date=date(2024, 1, 15), admin_charge_code="leave"),
    ]
    members = rows("utilization extracted_at", ("99", JAN), ("75", FEB), member_recid=1)
    expected = [
        (1, MONDAY, 8, 6, 75.0, 75, False),
        (1, date(2024, 1, 15), 2, 0, 0.0, 75, True),
    ]
    assert_same_rows(
        run(
            "member_weekly_utilization", timesheet_entries=entries, member_list=members
        ),
        expected,
    )


def test_multiple_scorecards_do_not_double_count_project_hours(run):
    time_values = [("9", "Billable", JAN), ("3", " billable", FEB), ("1.5", None, FEB)]
    scorecard_values = [(1, 1, "1", "1"), (2, 1, "9", "4"), (3, 2, "0", "?")]
    time_entries = rows("hours billabe extracted_at", *time_values, project_id=1)
    scorecards = rows(
        "id project_id estimated_hours actual_hours",
        *scorecard_values,
        extracted_at=MAR,
    )
    expected = [
        (1, 2, Decimal("4.5"), 3, 9, 4, Decimal("0.5"), 0.5),
        (2, 3, 0, 0, 0, None, None, None),
    ]
    assert_same_rows(
        run(
            "project_budget_burn",
            project_time=time_entries,
            project_scorecards=scorecards,
        ),
        expected,
    )


def test_slippage_skips_unparseable_target_dates_and_counts_only_postponements(run):
    scorecards = rows(
        "target_cert new_target_cert_date contract_expiration_date extracted_at",
        ("2024-05-01", None, None, JAN),
        ("TBD", "0000-00-00", None, FEB),
        ("2024-05-01", "06/30/2024", None, MAR),
        ("2024-05-01", "2024-05-11", "2024-05-10", APR),
        id=1,
    )
    expected = [(1, date(2024, 5, 1), date(2024, 5, 11), 10, 1, True)]
    assert_same_rows(
        run("certification_slippage", project_scorecards=scorecards), expected
    )


def test_restatements_distinguish_late_arriving_entries_from_corrections(run):
    entries = [
        make_entry(1, landed_at=datetime(2024, 1, 31, 23, 59)),
        make_entry(2, hours="3", landed_at=datetime(2024, 2, 1)),
        make_entry(3, hours="5"),
        make_entry(3, hours="4", vertical="US CSP", landed_at=MAR),
    ]
    month = date(2024, 1, 1)
    expected = [
        ("bank_timesheet", month, 7, 3, -5, 5),
        ("us_csp_timesheet", month, 0, 0, 4, 4),
    ]
    assert_same_rows(run("hours_restatements", timesheet_entries=entries), expected)


def test_lines_exceeding_json_parser_limits_are_quarantined_with_full_payload(run):
    def make_payload(extra_field: str) -> str:
        return '{"time_entry_id": 1, "date": "2024-07-01", ' + extra_field + "}"

    def make_large_payloads(depth: int, num_digits: int, key_length: int) -> list[str]:
        return [
            make_payload(f'"a": {"[" * depth}{"]" * depth}'),
            make_payload(f'"a": [{"1" * num_digits}]'),
            make_payload(f'"{"n" * key_length}": 1'),
        ]

    payloads = [
        *make_large_payloads(900, 900, 40_000),
        *make_large_payloads(1100, 1100, 60_000),
    ]
    feed = rows("line_id payload", *enumerate(payloads), file_name="f", arrived_at=JAN)
    expected = [
        (line_id, "f", "not_object", payloads[line_id]) for line_id in (3, 4, 5)
    ]
    assert_same_rows(run("feed_quarantine", timesheet_feed=feed), expected)
