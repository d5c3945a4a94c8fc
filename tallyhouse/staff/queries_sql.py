"""DuckDB SQL reference implementations of the staff queries, used to verify results in tests."""

from tallyhouse.functions.duckdb_sql import (
    select_distinct_calls,
    rounded,
    select_typed_calls,
)

_SAVES = select_typed_calls(
    "save_employee", employee_id="uuid", full_name="text", email="text", rate="int"
)
_ENTRIES = select_typed_calls(
    "log_work", employee_id="id", project_id="id", work_date="day", work_hours="int"
)
CLOSINGS = select_typed_calls("close_project", project_id="id")

VALID_SAVES = f"SELECT * FROM ({_SAVES}) WHERE well_formed AND employee_id IS NOT NULL"

RATE_ELEMENTS = f"""
WITH RECURSIVE elements AS (
    SELECT call_id, called_at, element.key::INTEGER AS position,
        if(json_type(value, 'employee_id') = 'VARCHAR', lower(value ->> 'employee_id'), NULL)
            AS employee_id,
        nullif((value -> 'rate_change')::VARCHAR, 'null') AS written,
        try_cast(written AS INTEGER) AS percent
    FROM ({select_distinct_calls("update_rates")}), json_each(doc) AS element
    WHERE json_type(doc) = 'ARRAY'
    QUALIFY bool_and(
        element.type = 'OBJECT' AND regexp_full_match(coalesce(written, '0'), '-?\\d{{1,3}}')
    ) OVER (PARTITION BY call_id)
)"""

RATE_STEPS = f"""{RATE_ELEMENTS},
changes AS (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY call_id, position) AS step
    FROM elements
),
history(employee_id, step, rate, from_date) AS (
    SELECT employee_id, 0::BIGINT, rate::BIGINT, DATE '2020-12-26' FROM employees
    UNION ALL
    SELECT changes.employee_id, changes.step,
        if(rate + percent IS NULL, NULL, greatest({rounded("rate * (100 + percent)", "100")}, 500)),
        called_at::DATE
    FROM history JOIN changes
        ON changes.employee_id = history.employee_id AND changes.step = history.step + 1
)"""

RATE_HISTORY = f"{RATE_STEPS} SELECT * FROM history"

SEED_HISTORY = f"{RATE_STEPS} SELECT * FROM history WHERE step = 0"

UPDATE_RATES = f"""{RATE_STEPS}
SELECT employee_id, first(rate ORDER BY step)::INTEGER AS old_rate,
    last(rate ORDER BY step) AS new_rate, max(step) AS changes
FROM history GROUP BY employee_id
"""

INDEX_SALARIES = f"""
SELECT employee_id, rate AS old_rate,
    if(rate < {rounded("sum(rate) OVER ()", "count(rate) OVER ()")}, 4, 2) AS raise_percent,
    {rounded("rate::BIGINT * (100 + raise_percent)", "100")}::BIGINT AS new_rate
FROM employees
"""

_LATEST_SAVES = f"""
WITH saves AS (
    {VALID_SAVES} QUALIFY call_id = max(call_id) OVER (PARTITION BY employee_id)
)"""

SAVE_EMPLOYEES = f"""{_LATEST_SAVES}
SELECT employee_id, full_name, email, rate,
    if(employee_id IN (SELECT employee_id FROM employees), 'updated', 'inserted') AS origin
FROM saves
UNION ALL
SELECT *, 'kept' FROM employees ANTI JOIN saves USING (employee_id)
"""

CHANGE_PREVIEW = f"""{_LATEST_SAVES}
SELECT saves.employee_id, if(stored.employee_id IS NULL, 'inserted', 'updated') AS change,
    stored.full_name AS old_name, saves.full_name AS new_name, stored.email AS old_email,
    saves.email AS new_email, stored.rate AS old_rate, saves.rate AS new_rate
FROM saves LEFT JOIN employees AS stored ON saves.employee_id = stored.employee_id
WHERE change = 'inserted'
    OR (old_name, old_email, old_rate) IS DISTINCT FROM (new_name, new_email, new_rate)
"""

LOG_WORK = f"""
SELECT call_id, if(well_formed, employee_id, NULL) AS employee_id,
    if(well_formed, project_id, NULL) AS project_id, if(well_formed, work_date, NULL) AS work_date,
    if(well_formed, work_hours, NULL) AS work_hours,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN work_hours NOT BETWEEN 1 AND 24 THEN 'invalid_hours'
        WHEN NOT is_active THEN 'project_closed'
        ELSE 'accepted'
    END AS outcome,
    if(outcome = 'accepted', (work_hours > 16 OR called_at::DATE - work_date <= 7) IS TRUE, NULL)
        AS required_review
FROM ({_ENTRIES}) LEFT JOIN projects USING (project_id)
"""

CLOSE_PROJECTS = f"""
WITH closings AS (
    SELECT call_id, calls.project_id, called_at, estimated_time,
        CASE
            WHEN projects.project_id IS NULL THEN 'unknown'
            WHEN NOT is_active OR call_id > min(call_id) OVER (PARTITION BY calls.project_id)
                THEN 'already_closed'
            ELSE 'closed'
        END AS outcome
    FROM ({CLOSINGS}) AS calls LEFT JOIN projects ON calls.project_id = projects.project_id
),
efforts AS (
    SELECT project_id, sum(work_hours) AS hours, list_distinct(list(employee_id)) AS workers
    FROM work_logs GROUP BY project_id
),
bonuses AS (
    SELECT call_id, unnest(workers) AS employee_id, called_at::DATE AS work_date,
        least({rounded("(estimated_time - hours) * 3", "len(workers) * 4")}, 16) AS bonus_hours
    FROM closings JOIN efforts USING (project_id)
    WHERE outcome = 'closed' AND hours <> 0 AND estimated_time > hours
)
SELECT call_id, project_id, outcome, employee_id, work_date, bonus_hours::INTEGER AS bonus_hours
FROM closings LEFT JOIN bonuses USING (call_id)
"""

_LOGS_WITH_EMPLOYEES = """(
    SELECT employees.*, work_logs.* EXCLUDE (employee_id)
    FROM work_logs LEFT JOIN employees ON work_logs.employee_id = employees.employee_id
)"""

_SALARY = f"""(
    worked_hours * rate + {rounded("greatest(worked_hours - 160, 0) * rate * 5", "4")}
)::BIGINT"""

PAYROLL = f"""
SELECT employee_id, full_name, worked_hours, {_SALARY} AS salary
FROM (
    SELECT employee_id, full_name, rate, sum(work_hours)::BIGINT AS worked_hours
    FROM {_LOGS_WITH_EMPLOYEES}
    WHERE work_date >= DATE '2023-10-01' AND work_date <= DATE '2023-11-01'
        AND NOT (is_paid OR required_review)
    GROUP BY ALL
)
"""

MARK_PAID = """
SELECT * REPLACE (if(
    work_date BETWEEN DATE '2023-10-01' AND DATE '2023-11-01' AND NOT (is_paid OR required_review)
        AND work_hours IS NOT NULL
        AND employee_id IN (SELECT employee_id FROM employees WHERE rate IS NOT NULL),
    true, is_paid
) AS is_paid)
FROM work_logs
"""

ARCHIVE_PAID = "SELECT *, false AS is_disputed FROM work_logs WHERE is_paid"

_ACCEPTED_ENTRIES = f"FROM ({LOG_WORK}) WHERE outcome = 'accepted'"

TIMESHEET_CYCLE = f"""
WITH entries AS (
    FROM work_logs UNION ALL BY NAME SELECT *, false AS is_paid {_ACCEPTED_ENTRIES}
), judged AS (
    SELECT *, NOT is_paid AND NOT required_review AND work_date IS NOT NULL
        AND work_hours IS NOT NULL AND rate IS NOT NULL AS is_payable
    FROM entries LEFT JOIN employees USING (employee_id)
)
SELECT employee_id,
    CASE
        WHEN is_paid OR is_payable AND work_date BETWEEN DATE '2023-12-01' AND DATE '2023-12-31'
            THEN 'archived'
        WHEN required_review THEN 'review'
        WHEN is_payable THEN 'payable'
        ELSE 'blocked'
    END AS state,
    count(*) AS entries, count(call_id) AS new_entries,
    coalesce(sum(work_hours), 0)::BIGINT AS hours
FROM judged GROUP BY ALL
"""

HISTORIC_COST = f"""{RATE_STEPS},
entries AS (FROM work_logs UNION ALL BY NAME {_ACCEPTED_ENTRIES}),
costed AS (
    SELECT project_id, work_hours::HUGEINT * (
        SELECT rate FROM history WHERE employee_id = entries.employee_id AND from_date <= work_date
        ORDER BY from_date DESC, step DESC LIMIT 1
    ) AS amount
    FROM entries
)
SELECT project_id, coalesce(sum(amount), 0)::DECIMAL(38, 0) AS cost,
    count(*) - count(amount) AS uncosted
FROM costed GROUP BY project_id
"""

RATES_ON = """
SELECT employee_id, rate, DATE '2020-12-26' AS first_day, NULL::DATE AS last_day FROM employees
"""

COST_OF_RAISE = f"""
SELECT pay_month, employee_id, worked_hours, {_SALARY} AS salary,
    {rounded("salary * 103", "100")}::BIGINT AS raised_salary
FROM (
    SELECT date_trunc('month', work_date)::DATE AS pay_month, employee_id, rate,
        sum(work_hours)::BIGINT AS worked_hours
    FROM {_LOGS_WITH_EMPLOYEES}
    WHERE work_date >= DATE '2023-09-01' AND work_date <= DATE '2023-12-31'
        AND NOT (is_paid OR required_review)
    GROUP BY ALL
)
"""

PROJECT_WORKERS = f"""
SELECT project_id,
    (row_number() OVER (
        PARTITION BY project_id
        ORDER BY hours_count NULLS LAST, entries DESC, employee_id NULLS LAST
    ))::INTEGER AS place,
    employee_id, full_name, hours_count, entries
FROM (
    SELECT project_id, employee_id, full_name, sum(work_hours)::BIGINT AS hours_count,
        count(*) AS entries
    FROM {_LOGS_WITH_EMPLOYEES} WHERE project_id IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 3
"""
