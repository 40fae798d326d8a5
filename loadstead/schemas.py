"""Schemas and column mappings for the raw tables.

Column order matters: row fingerprints depend on it, so reordering a mapping changes the keys of its target table
(see `plans.maintenance.migrate_fingerprints`).
"""

from dataclasses import dataclass
from typing import NamedTuple

EXTRACTED_AT = "extracted_at"
LANDED_AT = "landed_at"
INSERT_DATE = "insert_date"


class Field(NamedTuple):
    """Source-to-target mapping for a single column."""

    source: str
    target: str
    type: str


def parse_fields(ddl: str) -> tuple[Field, ...]:
    """Parse a DDL-style string such as "id bigint, name" into an identity mapping. The default type is string."""
    parts = (entry.strip().partition(" ") for entry in ddl.split(","))
    return tuple(
        Field(name, name, data_type or "string") for name, _, data_type in parts
    )


@dataclass(frozen=True)
class RawTable:
    """A table in the raw zone. `stamp` is the name of its ingestion timestamp column."""

    name: str
    mapping: tuple[Field, ...]
    stamp: str | None = None

    @property
    def columns(self) -> list[str]:
        """The mapped column names in order, excluding the ingestion timestamp."""
        return [field.target for field in self.mapping]

    @property
    def stamped_mapping(self) -> tuple[Field, ...]:
        """The column mapping followed by the ingestion timestamp, if any."""
        return self.mapping + (
            parse_fields(f"{self.stamp} timestamp_ntz") if self.stamp else ()
        )

    @property
    def dtypes(self) -> list[tuple[str, str]]:
        """The names and types of the mapped columns and the ingestion timestamp."""
        return [(field.target, field.type) for field in self.stamped_mapping]


MEMBER_LIST = RawTable(
    "member_list",
    parse_fields(
        """member_identifier, first_name, last_name, inactive, location, type, role_id bigint, work_role,
        department, time_approver, exp_approver, utilization, report_card, mobile, last_login, reports_to,
        member_recid bigint, authentication_type, doj, title, country"""
    ),
    EXTRACTED_AT,
)

# "billabe" is how the source report spells it.
PROJECT_TIME = RawTable(
    "project_time",
    parse_fields(
        """hours, billabe, member_name, work_type, work_role, agreement_id bigint, agreement_name,
        project_id bigint, project_name, phase_name, refresh_date_time"""
    ),
    EXTRACTED_AT,
)

PROJECT_SCORECARDS = RawTable(
    "project_scorecards",
    parse_fields(
        """id bigint, company, sales_order_no, project_id bigint, project_name, site, project_manager,
        project_type, project_start_date, project_end_date, actual_hours, project_board, project_status, acv,
        estimated_hours, actual_100p, assessor, first_or_recert, ticket_id bigint, dashboard_id bigint,
        dashboard_name, dashboard_status, gcoe_auditor, target_cert, new_target_cert_date,
        contract_expiration_date, created_at date"""
    ),
    EXTRACTED_AT,
)

CONFIGURATIONS = RawTable(
    "configurations",
    parse_fields(
        "config_id bigint, dash_config_name, site_id bigint, site_name, status, additional_data, config_type"
    ),
    EXTRACTED_AT,
)

CONFIGURATION_QUESTIONS = RawTable(
    "configuration_questions",
    parse_fields("config_id bigint, config_type, question, answer"),
    EXTRACTED_AT,
)

TIMESHEET_ENTRIES = RawTable(
    "timesheet_entries",
    parse_fields(
        """date date, gcoe, notes, cert_date date, member_identifier, vertical, company_identifier,
        time_entry_id bigint, subtype, dashboard_status, ticket_status, member_id bigint, summary, hours,
        dashboard_name, target_cert_date date, workrole, worktype, ticket_id bigint, member_name, site_name,
        chargetotype, company_name, site_id bigint, admin_charge_code, board"""
    ),
    LANDED_AT,
)

TIMESHEET_FEED = RawTable(
    "timesheet_feed",
    parse_fields("line_id bigint, file_name, arrived_at timestamp_ntz, payload"),
)

VERTICAL_ROUTES = RawTable(
    "vertical_routes", parse_fields("report_vertical, table_name")
)

SITE_FILES = RawTable(
    "site_files",
    parse_fields(
        "version_id bigint, file_path, modified_at timestamp_ntz, content binary"
    ),
)

# Tables that are loaded incrementally by row fingerprint.
DELTA_SOURCES = (MEMBER_LIST, PROJECT_TIME, PROJECT_SCORECARDS)

RAW_TABLES = (
    *DELTA_SOURCES,
    CONFIGURATIONS,
    CONFIGURATION_QUESTIONS,
    TIMESHEET_ENTRIES,
    TIMESHEET_FEED,
    VERTICAL_ROUTES,
    SITE_FILES,
)

# The columns of every vertical's reporting table.
VERTICAL_COLUMNS = (
    "member_name",
    "date",
    "company_name",
    "summary",
    "notes",
    "vertical",
    "admin_charge_code",
    "hours",
    "dashboard_name",
    "worktype",
    "workrole",
    "chargetotype",
    "cert_date",
)
