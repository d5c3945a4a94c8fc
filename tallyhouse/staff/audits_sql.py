"""The staff audits stated plainly in DuckDB SQL, which the tests compare with."""

from tallyhouse.staff.queries_sql import CLOSINGS, RATE_ELEMENTS

_ENTRY_COLUMNS = "work_log_id, employee_id, project_id, work_date, work_hours"

COLUMN_COMPLETENESS = """
SELECT project_id, count(*) AS entries, count(employee_id) AS with_employee_id,
    count(work_date) AS with_work_date, count(work_hours) AS with_work_hours
FROM work_logs GROUP BY ALL
"""

INCOMPLETE_ENTRIES = f"""
SELECT {_ENTRY_COLUMNS},
    CASE
        WHEN employee_id IS NULL THEN 'employee_id' WHEN work_date IS NULL THEN 'work_date'
        WHEN required_review IS NULL THEN 'required_review' WHEN is_paid IS NULL THEN 'is_paid'
    END AS missing
FROM work_logs WHERE work_hours IS NOT NULL AND missing IS NOT NULL AND is_paid IS NOT TRUE
"""

REVIEW_QUEUE = f"""
SELECT {_ENTRY_COLUMNS} FROM work_logs
WHERE work_date >= DATE '2023-10-01' AND work_date < DATE '2023-11-02'
    AND required_review AND NOT is_paid
"""

FUTURE_ENTRIES = f"SELECT {_ENTRY_COLUMNS} FROM work_logs WHERE year(work_date) > 2023"

LATE_ENTRIES = f"""
SELECT {_ENTRY_COLUMNS}, (created_at::DATE - work_date - 7)::INTEGER AS days_overdue
FROM work_logs WHERE days_overdue > 0
"""

OVERBOOKED_DAYS = """
SELECT employee_id, work_date, sum(work_hours)::BIGINT AS hours, count(*) AS entries
FROM work_logs WHERE employee_id IS NOT NULL AND work_date IS NOT NULL
GROUP BY ALL HAVING hours > 24
"""

REQUESTED_RATE_CHANGES = f"""{RATE_ELEMENTS}
SELECT call_id, position, employee_id, percent FROM elements WHERE employee_id IS NOT NULL
"""

REPEATED_CLOSINGS = f"""
SELECT project_id, count(project_id) AS calls, min(call_id) AS first_call
FROM ({CLOSINGS}) GROUP BY project_id HAVING calls > 1
"""
