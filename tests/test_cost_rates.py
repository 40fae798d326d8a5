"""Test cost sheets and cost reports against a row-by-row Python reference implementation."""

import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from loadstead.reports.costs import (
    company_labor_cost,
    cost_rate_conflicts,
    project_margins,
)
from loadstead.schemas import PROJECT_SCORECARDS, SITE_FILES, TIMESHEET_ENTRIES
from tests import brute_force
from tests.support import assert_same_rows, read_raw_rows


def compute_expected_costs(source, group_key_fn):
    """Return total hours, unpriced hours and cost for each group of entries."""
    rates = defaultdict(list)
    for _, _, login, _, effective_date, cost in brute_force.parse_sheet_lines(
        read_raw_rows(source, SITE_FILES)
    )[0]:
        rates[login].append((effective_date, cost))
    totals = defaultdict(lambda: [0, 0, 0])
    for entry in brute_force.get_current_entries(
        read_raw_rows(source, TIMESHEET_ENTRIES)
    ):
        hours, entry_date = brute_force.parse_quantity(entry["hours"]), entry["date"]
        if hours is not None and entry_date:
            effective_rates = [
                rate
                for rate in rates[entry["member_identifier"]]
                if rate[0] <= entry_date
            ]
            _, rate = max(effective_rates, default=(None, None))
            group_totals = totals[group_key_fn(entry)]
            group_totals[0] += hours
            group_totals[1 if rate is None else 2] += hours * (
                1 if rate is None else rate
            )
    return totals


def test_labor_cost_uses_effective_rate(spark, source):
    totals = compute_expected_costs(
        source,
        lambda entry: (entry["company_identifier"], entry["date"].replace(day=1)),
    )
    assert_same_rows(
        company_labor_cost(spark, source),
        [(*key, *values) for key, values in totals.items()],
    )


def test_project_margins_count_contract_value_and_hours_once_per_ticket(spark, source):
    totals = compute_expected_costs(source, lambda entry: entry["ticket_id"])
    scorecards = read_raw_rows(source, PROJECT_SCORECARDS)
    latest_extract = max((row["extracted_at"] for row in scorecards), default=None)
    current_rows = [
        row
        for row in scorecards
        if row["extracted_at"] == latest_extract and row["ticket_id"] is not None
    ]
    expected = []
    for ticket_id, row in {
        row["ticket_id"]: row for row in sorted(current_rows, key=lambda row: row["id"])
    }.items():
        acv_text = re.sub("[$,%]", "", (row["acv"] or "").strip(" "))
        contract_value = (
            Decimal(acv_text)
            if re.fullmatch("-?[0-9]{1,12}([.][0-9]{1,2})?", acv_text)
            else None
        )
        margin = (
            None if contract_value is None else contract_value - totals[ticket_id][2]
        )
        expected.append(
            (ticket_id, row["project_id"], contract_value, *totals[ticket_id], margin)
        )
    assert_same_rows(project_margins(spark, source), expected)


def test_conflicts_require_different_rates_on_same_effective_date(spark, source):
    rates_by_key = defaultdict(list)
    for path, _, login, _, effective_date, cost in brute_force.parse_sheet_lines(
        read_raw_rows(source, SITE_FILES)
    )[0]:
        rates_by_key[login, effective_date].append((cost, path))
    expected = [
        (*key, *min(rates), *max(rates))
        for key, rates in rates_by_key.items()
        if min(rates)[0] < max(rates)[0]
    ]
    assert_same_rows(cost_rate_conflicts(spark, source), expected)
