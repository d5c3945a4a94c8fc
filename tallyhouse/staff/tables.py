"""Staff table definitions. ``call_id`` identifies the call that inserted the row."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.dated import DatePartitionedTable
from tallyhouse.sources.namespace import Table, read_current_tables
from tallyhouse.sources.tables import SCHEMAS, read_table

# ``step`` is the zero-based sequence number of the employee's latest rate history row.
EMPLOYEES = Table(
    "employees",
    "employee_id string, full_name string, email string, rate bigint, step bigint",
    defaults={"step": 0},
)
RATE_HISTORY = Table(
    "rate_history",
    """history_id bigint, employee_id string, step bigint, rate bigint, from_date date,
    call_id bigint, call_name string""",
    serial="history_id",
    defaults={"step": 0, "call_id": None, "call_name": None},
)
# Both dates are inclusive, and each employee's latest period is open-ended.
RATE_PERIODS = Table(
    "rate_periods", "employee_id string, rate bigint, first_day date, last_day date"
)
PROJECT_COSTS = Table(
    "project_costs", "project_id string, cost decimal(38,0), uncosted bigint"
)
INDEXATIONS = Table(
    "indexations",
    "run_id string, employee_id string, old_rate bigint, raise_percent int, rate bigint",
)

PROJECTS = Table("projects", SCHEMAS["projects"])
WORK_LOGS = DatePartitionedTable(
    "work_logs",
    f"{SCHEMAS['work_logs']}, call_id bigint, is_bonus boolean",
    serial="work_log_id",
    defaults={
        "required_review": False,
        "is_paid": False,
        "call_id": None,
        "is_bonus": False,
    },
    order_by=("work_date",),
)
PAY_SLIPS = Table(
    "pay_slips",
    """first_day date, last_day date, employee_id string, full_name string, worked_hours bigint,
    salary bigint""",
)
PAID_ARCHIVE = DatePartitionedTable(
    "paid_entries",
    f"{SCHEMAS['work_logs']}, is_disputed boolean",
    defaults={"is_disputed": False},
    order_by=("work_date",),
)
REVIEW_QUEUE = Table(
    "review_queue",
    """work_log_id bigint, employee_id string, project_id string, work_date date, work_hours int,
    call_id bigint""",
)
ENTRY_OUTCOMES = Table(
    "entry_outcomes",
    """call_id bigint, employee_id string, project_id string, work_date date, work_hours int,
    outcome string, required_review boolean""",
    partition_by=("outcome",),
)
CLOSING_OUTCOMES = Table(
    "closing_outcomes", "call_id bigint, project_id string, outcome string"
)


def read_current(
    spark: SparkSession, data_dir: str, store: str | None, *tables: Table
) -> list[DataFrame]:
    """Read employees, projects or work logs from one ``store`` snapshot, or else from raw data."""
    return read_current_tables(
        spark,
        store,
        *((table, read_table(spark, data_dir, table.name)) for table in tables),
    )
