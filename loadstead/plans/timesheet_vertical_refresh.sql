-- Every routed timesheet row, with its table.
SELECT table_name, member_name, date, company_name, summary, notes, vertical, admin_charge_code, hours,
    dashboard_name, worktype, workrole, chargetotype, cert_date
FROM timesheet_entries
JOIN vertical_routes ON vertical = report_vertical
