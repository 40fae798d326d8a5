"""Pure Python reference implementations of the jobs whose rules cannot be expressed exactly in SQL."""

import json
import re
from datetime import date
from decimal import Decimal


class JsonNumber(str):
    """A JSON number preserved as its original text."""


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def parse_json_object(payload: str | None) -> dict | None:
    try:
        value = json.loads(
            payload or "",
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=_reject_json_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type(value) -> str:
    if isinstance(value, JsonNumber):
        return "integer" if value.lstrip("-").isdigit() else "fraction"
    return {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }[type(value)]


def parse_iso_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def cast_value(value, dtype: str):
    if dtype == "date":
        return parse_iso_date(value) if type(value) is str else None
    text = (
        json.dumps(value)
        if isinstance(value, bool)
        else str(value) if isinstance(value, str) else None
    )
    if dtype == "string" or text is None:
        return text
    return (
        int(text)
        if re.fullmatch(" *-?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_csv_fields(line: str) -> list[str] | None:
    """Split an RFC 4180 line into fields, or return None if it is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return None if state == "quoted" else fields


def parse_sheet_lines(versions: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Parse the latest version of each cost sheet into valid lines (parsed values) and invalid lines (raw text)."""
    ordered = sorted(
        versions, key=lambda version: (version["modified_at"], version["version_id"])
    )
    sheets = {
        version["file_path"]: version["content"]
        for version in ordered
        if version["file_path"].endswith(".csv")
    }
    valid, invalid = [], []
    for path, content in sheets.items():
        lines = [
            line.removesuffix("\r")
            for line in content.decode(errors="replace").split("\n")
        ]
        for line_no, line in enumerate(lines[1:], 2):
            fields = [field.strip(" ") for field in parse_csv_fields(line) or []]
            login, name, day, cost = fields if len(fields) == 4 else [""] * 4
            if (
                login
                and parse_iso_date(day)
                and re.fullmatch("[0-9]{1,6}([.][0-9]{1,2})?", cost)
            ):
                valid.append(
                    (
                        path,
                        line_no,
                        login,
                        name or None,
                        parse_iso_date(day),
                        Decimal(cost),
                    )
                )
            elif line:
                invalid.append((path, line_no, line))
    return valid, invalid


def parse_quantity(text: str | None) -> Decimal | None:
    return (
        Decimal(text)
        if re.fullmatch(" *-?[0-9]{1,6}([.][0-9]{1,2})? *", text or "")
        else None
    )


def get_current_entries(entries: list[dict]) -> list[dict]:
    return list(
        {
            row["time_entry_id"]: row
            for row in sorted(entries, key=lambda row: row["landed_at"])
        }.values()
    )
