"""Registry of queries by name. Each query takes `(spark, source)` and returns a DataFrame."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loadstead.estimates import (
    entry_lengths,
    hours_forecast,
    new_row_screen,
    target_growth,
    vertical_prediction,
)
from loadstead.history import (
    ace_answers,
    member_periods,
    project_time,
    restatements,
    scorecard_versions,
    site_files,
)
from loadstead.plans import (
    ace_report,
    cost_rates,
    delta_loads,
    erasure,
    feed,
    landing,
    maintenance,
    members,
    scorecards,
    sql_reports,
    vertical_export,
    vertical_upsert,
)
from loadstead.quality import (
    configuration_types,
    extracts,
    loads,
    raw_tables,
    routes,
    timesheet,
    verification,
)
from loadstead.reports import (
    configurations,
    costs,
    hours,
    identities,
    organisation,
    projects,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query
    for query in (
        ace_report.ace_report_load,
        ace_report.ace_report_delta_load,
        cost_rates.cost_rates_load,
        delta_loads.member_list_delta_load,
        delta_loads.project_time_delta_load,
        delta_loads.scorecard_delta_load,
        delta_loads.database_delta_append,
        delta_loads.member_nullsafe_delta_load,
        delta_loads.project_time_stable_delta_load,
        erasure.member_data_erasure,
        feed.feed_typed_mapping,
        feed.feed_split_mixed_types,
        feed.feed_quarantine,
        landing.cost_file_landing,
        maintenance.target_backup_restore,
        maintenance.ace_target_compaction,
        maintenance.ace_compacted_load,
        maintenance.fingerprint_migration,
        maintenance.delta_run_retraction,
        sql_reports.sql_report_load,
        members.member_merge,
        scorecards.scorecard_typed_load,
        vertical_export.vertical_sorted_export,
        vertical_upsert.vertical_incremental_upsert,
        loads.fingerprint_collisions,
        loads.load_run_audit,
        loads.target_source_reconciliation,
        loads.volatile_column_churn,
        raw_tables.feed_schema_drift,
        raw_tables.feed_file_audit,
        raw_tables.raw_column_profile,
        raw_tables.broken_references,
        routes.route_report,
        routes.unrouted_entries,
        timesheet.timesheet_validation,
        timesheet.double_bookings,
        extracts.extract_completeness,
        configuration_types.unreported_configurations,
        verification.vertical_table_verification,
        ace_answers.ace_answer_changes,
        member_periods.member_history,
        member_periods.timesheet_member_as_of,
        project_time.project_time_extract_diff,
        scorecard_versions.scorecard_latest_versions,
        scorecard_versions.scorecard_field_changes,
        site_files.site_file_changes,
        restatements.hours_restatements,
        configurations.ace_answer_sheets,
        costs.company_labor_cost,
        costs.project_margins,
        costs.cost_rate_conflicts,
        hours.vertical_hours_rollup,
        hours.member_weekly_utilization,
        hours.missing_timesheet_weeks,
        identities.member_name_matching,
        identities.member_identity_groups,
        organisation.member_reporting_chain,
        organisation.manager_team_hours,
        organisation.approver_gaps,
        projects.project_budget_burn,
        projects.certification_slippage,
        entry_lengths.approx_hours_quantiles,
        entry_lengths.unusual_time_entries,
        hours_forecast.project_hours_forecast,
        new_row_screen.approx_new_row_screen,
        target_growth.approx_target_growth,
        vertical_prediction.unrouted_vertical_prediction,
    )
}

# Queries that can audit an existing target, passed as `target`, instead of one derived from the source.
TARGET_AUDITS = (
    loads.target_source_reconciliation,
    scorecard_versions.scorecard_latest_versions,
    verification.vertical_table_verification,
)

_PARAMETER_READERS = {
    int: int,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def bind_parameters(
    query: Callable[..., DataFrame], raw_params: Mapping[str, str]
) -> Callable[..., DataFrame]:
    """Bind a query's optional parameters, parsing each string value as the type of the parameter's default."""
    parsers = {
        name: _PARAMETER_READERS[type(parameter.default)]
        for name, parameter in inspect.signature(query).parameters.items()
        if type(parameter.default) in _PARAMETER_READERS
    }
    if unknown_params := [name for name in raw_params if name not in parsers]:
        raise ValueError(
            f"{query.__name__} has no parameter {unknown_params[0]}; it has {', '.join(parsers) or 'none'}"
        )
    return partial(
        query, **{name: parsers[name](value) for name, value in raw_params.items()}
    )
