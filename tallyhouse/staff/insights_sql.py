"""The follow-up staff questions stated plainly in DuckDB SQL, which the tests compare with."""

from tallyhouse.functions.duckdb_sql import rounded

RATE_LIST = """
SELECT employee_id, full_name, rate FROM employees
ORDER BY rate DESC NULLS FIRST, full_name NULLS LAST, employee_id
"""

BELOW_MEAN_RATES = f"""
SELECT employee_id, rate,
    {rounded("sum(rate) OVER ()", "count(rate) OVER ()")}::BIGINT - rate AS shortfall
FROM employees QUALIFY shortfall > 0
"""

RATES_AFTER_RAISE = f"""
SELECT employee_id, rate, {rounded("rate::BIGINT * 103", "100")}::BIGINT AS raised_rate
FROM employees
"""

MAILING_LIST = """
SELECT employee_id, coalesce(full_name || ' ', '') || '<' || email || '>' AS recipient
FROM employees WHERE recipient IS NOT NULL
"""

MAIL_DOMAINS = """
SELECT regexp_extract(email, '@([^@]*)', 1) AS domain, count(*) AS employees
FROM employees GROUP BY ALL
"""

WORKING_SPANS = """
SELECT employee_id, full_name, min(work_date) AS first_day, max(work_date) AS last_day
FROM employees LEFT JOIN work_logs USING (employee_id) GROUP BY ALL
"""

UNPAID_HOURS = """
SELECT employee_id, (sum(work_hours) FILTER (NOT required_review))::BIGINT AS payable_hours,
    (sum(work_hours) FILTER (required_review))::BIGINT AS held_hours
FROM work_logs WHERE NOT is_paid GROUP BY ALL
"""

MONTHLY_OVERTIME = """
WITH worked AS (
    SELECT date_trunc('month', work_date)::DATE AS work_month, sum(work_hours) AS hours
    FROM work_logs WHERE employee_id IS NOT NULL AND work_date IS NOT NULL
    GROUP BY work_month, employee_id
)
SELECT work_month, count(*) AS workers, count(*) FILTER (hours > 160) AS workers_over,
    sum(if(hours > 160, hours - 160, 0))::BIGINT AS overtime_hours
FROM worked GROUP BY ALL
"""

PROJECT_BUDGETS = """
SELECT project_id, is_active, estimated_time, sum(work_hours)::BIGINT AS hours,
    sum(work_hours::BIGINT * rate)::BIGINT AS cost,
    estimated_time - coalesce(hours, 0) AS hours_left
FROM projects LEFT JOIN work_logs USING (project_id) LEFT JOIN employees USING (employee_id)
GROUP BY project_id, is_active, estimated_time
"""
