from datetime import date
from pathlib import Path

import pytest

from tallyhouse import cli
from tallyhouse.staff import queries as staff
from tests.support.datasets import assert_same_rows

JOB_LIST_PATH = Path(__file__).parents[1] / "JOBS.md"


def test_passes_options_to_job_and_writes_output(usual, tmp_path):
    output_path = str(tmp_path / "pay")
    period_args = ["--first-day", "2023-12-01", "--last-day", "2023-12-31"]
    cli.main(
        ["staff", "payroll", str(usual.folder), *period_args, "--output", output_path]
    )
    expected = usual.run(
        staff.payroll, first_day=date(2023, 12, 1), last_day=date(2023, 12, 31)
    )
    assert_same_rows(
        usual.spark.read.parquet(output_path).collect(), expected.collect()
    )


def test_accepts_list_options_and_prints_results(usual, capsys):
    cli.main(
        [
            "food",
            "preferences-by-age",
            str(usual.folder),
            "--age-limits",
            "0",
            "45",
            "90",
        ]
    )
    assert "0-45" in capsys.readouterr().out


def test_lookups_accept_timestamps_and_ids(usual, capsys):
    cli.main(
        ["food", "orders-by-time", str(usual.folder), "--after", "2023-12-31T12:00"]
    )
    assert "|2023-12-31 1" in capsys.readouterr().out
    cli.main(["food", "orders-by-id", str(usual.folder), "--order-ids", "153", "7"])
    assert "|153 " in capsys.readouterr().out


def test_sql_can_access_raw_tables_stored_tables_and_routines(usual, store, capsys):
    usual.run(staff.seed_history, store=store)
    statement = """
        SELECT count(*) AS unchanged FROM employees JOIN stored_rate_history USING (employee_id)
        WHERE scale_by_percent(employees.rate, 0) <=> stored_rate_history.rate"""
    cli.main(["tables", "sql", str(usual.folder), statement, "--store", store])
    assert f"|{usual.table('employees').count()} " in capsys.readouterr().out


@pytest.mark.parametrize("area", cli.AREAS)
def test_help_and_job_list_include_every_command(area, capsys):
    with pytest.raises(SystemExit):
        cli.main([area, "--help"])
    help_text = capsys.readouterr().out
    job_list = JOB_LIST_PATH.read_text()
    for module in cli.AREAS[area]:
        for entry_point in cli.get_entry_points(module):
            command = entry_point.__name__.replace("_", "-")
            assert command in help_text and f"`{command}`" in job_list
