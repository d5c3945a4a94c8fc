"""Sequential reference model of staff calls, whose results the set-based jobs must match."""

import re
from collections import Counter
from collections.abc import Collection
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Row

from tests.support.brute_force import iso_day, load_json, round_half_away
from tests.support.datasets import Dataset

_BIGINT_MAX = 2**63 - 1


class ReferenceStaffModel:
    """The state of the staff tables after replaying the calls named in ``call_names``.

    Attributes:
        employees: Name, email and rate by employee id.
        history: The rate and date of each rate change, by employee id.
        projects: Active flag and estimated hours by project id.
        logs: Employee, project, date, hours, review flag and paid flag of each entry.
        tally: Entry counts and bonus hours, keyed by project id and "accepted"/"refused"/"bonus".
    """

    def __init__(self, data: Dataset, call_names: Collection[str]) -> None:
        self.employees = {id_: list(rest) for id_, *rest in data.rows("FROM employees")}
        self.history = {
            id_: [(row[2], date(2020, 12, 26))] for id_, row in self.employees.items()
        }
        self.projects = {id_: list(rest) for id_, *rest in data.rows("FROM projects")}
        self.logs = [row[1:7] for row in data.rows("FROM work_logs")]
        self.tally = Counter()
        for call in data.rows("SELECT DISTINCT * FROM write_calls ORDER BY call_id"):
            if call.call_name in call_names:
                self.handle(call)

    def handle(self, call: Row) -> bool:
        """Apply a call and return whether it was well formed and within range."""
        try:
            getattr(self, call.call_name)(load_json(call.args), call.called_at.date())
        except ValueError:
            return False
        return True

    def update_rates(self, changes: object, call_date: date) -> None:
        for change in _require_type(changes, list):
            _parse_integer(_require_type(change, dict).get("rate_change"), 999)
        rates, updates = {}, []
        for change in changes:
            id_ = change.get("employee_id")
            percent = change.get("rate_change")
            if isinstance(id_, str) and (id_ := id_.lower()) in self.employees:
                rate = _scale_by_percent(
                    rates.get(id_, self.employees[id_][2]), percent
                )
                rates[id_] = None if rate is None else max(rate, 500)
                updates.append((id_, _parse_integer(rates[id_], _BIGINT_MAX)))
        for id_, rate in updates:
            self._set_rate(id_, rate, call_date)

    def index_salaries(self, args: object, call_date: date) -> None:
        percent = _require_type(
            _parse_integer(_require_type(args, dict).get("percent"), 997), int
        )
        rates = [rate for _, _, rate in self.employees.values() if rate is not None]
        mean_rate = round_half_away(Fraction(sum(rates), len(rates) or 1))
        new_rates = {}
        for id_, (_, _, rate) in self.employees.items():
            extra = 2 if rate is not None and rate < mean_rate else 0
            new_rates[id_] = _parse_integer(
                _scale_by_percent(rate, percent + extra), _BIGINT_MAX
            )
        for id_, rate in new_rates.items():
            self._set_rate(id_, rate, call_date)

    def save_employee(self, args: object, call_date: date) -> None:
        id_ = _require_type(_id(args, "employee_id"), str)
        if not re.fullmatch("[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", id_):
            raise ValueError(id_)
        rate = _parse_integer(args.get("rate"))
        self.employees[id_] = [
            _parse_text(args.get("full_name")),
            _parse_text(args.get("email")),
            rate,
        ]
        self._set_rate(id_, rate, call_date)

    def log_work(self, args: object, call_date: date) -> None:
        employee_id = _id(args, "employee_id")
        project_id = _id(args, "project_id")
        day = None if args.get("work_date") is None else iso_day(args["work_date"])
        hours = _parse_integer(args.get("work_hours"))
        is_closed = (
            project_id in self.projects and self.projects[project_id][0] is False
        )
        if is_closed or (hours is not None and not 1 <= hours <= 24):
            self.tally[project_id, "refused"] += 1
        else:
            flagged = (hours or 0) > 16 or (
                day is not None and day >= call_date - timedelta(7)
            )
            self.logs.append((employee_id, project_id, day, hours, flagged, False))
            self.tally[project_id, "accepted"] += 1

    def close_project(self, args: object, call_date: date) -> None:
        project_id = _id(args, "project_id")
        if project_id not in self.projects or self.projects[project_id][0] is False:
            return
        self.projects[project_id][0], estimate = False, self.projects[project_id][1]
        entries = [entry for entry in self.logs if entry[1] == project_id]
        hours = sum(entry[3] or 0 for entry in entries)
        workers = {entry[0] for entry in entries} - {None}
        if estimate is not None and hours != 0 and hours < estimate:
            for worker in workers:
                bonus = min(
                    round_half_away(Fraction(3 * (estimate - hours), 4 * len(workers))),
                    16,
                )
                self.logs.append((worker, project_id, call_date, bonus, False, False))
                self.tally[project_id, "bonus"] += bonus

    def _set_rate(self, id_: str, rate: int | None, effective_date: date) -> None:
        self.employees[id_][2] = rate
        self.history.setdefault(id_, []).append((rate, effective_date))


def _scale_by_percent(rate: int | None, percent: int | None) -> int | None:
    if rate is None or percent is None:
        return None
    return round_half_away(Fraction(rate * (100 + percent), 100))


def _require_type(value: object, expected_type: type):
    if type(value) is not expected_type:
        raise ValueError(value)
    return value


def _parse_text(value: object) -> str | None:
    return None if value is None else _require_type(value, str)


def _id(args: object, field: str) -> str | None:
    text = _parse_text(_require_type(args, dict).get(field))
    return text and text.lower()


def _parse_integer(value: object, limit: int = 2**31 - 1) -> int | None:
    if value is not None and abs(_require_type(value, int)) > limit:
        raise ValueError(value)
    return value
