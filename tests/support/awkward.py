"""Small raw tables with many nulls, duplicates, ties, skewed keys and boundary values.

All names, phone numbers, addresses and malformed strings are synthetic test data.
"""

import json
import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal

IDS = [str(uuid.UUID(int=0xABCDEF << 100 | i)) for i in range(40)]
CODES = ["a" * 32, "0123456789abcdef" * 2, "b" + "a" * 31, "f0" * 16]

MENUS = [
    '{"Пицца": {"a": 900, "b": 1000, "c": 1000.50}, "Суп": {"d": "250"}}',
    '{"Пицца": {"a": 1, "a": 2, "b": null, "c": [1], "d": {"x": 1}, "e": true}}',
    '{"Пицца": {"lost": 1}, "\\u041f\\u0438\\u0446\\u0446\\u0430": {"\\u0061": 5, "a": 7, "b": 7}}',
    '{"Пицца": "{\\"a\\": 1}", "Суп": {"q\\"uote": "по запросу", "": 1e2}, "n": 3}',
    '{"Пицца": {}, "Суп": [{"a": 1}]}',
    '{"Пицца": {"a": 1, "b": 2',
    '{"Пицца": {"a": 1}} trailing',
    "{'Пицца': {'a': 1}}",
    '[{"Пицца": {"a": 1}}]',
    "",
]

CSV_RECORDS = [
    '1,"Orion Q, red",7.505,100.005,2020-02-29,"Ana ""Ace"" Lee", +1 ,5,null',
    '2,"null",null,null,null,"",,null,"a,b"',
    '"3",a"b,c"d,"-0.005",-1,2020-01-01,é,"x\ny",-0,NULL',
    "007,a,99.994,9999999.994,0001-01-01,b,c,32767,d",
    "5,a,99.995,1,2020-01-01,b,c,0,d",
    "6,a,1,1,2021-02-29,b,c,0,d",
    "7,a,1,1,2020-1-1,b,c,0,d",
    "8,a,1,1,2020-01-01,b,c,32768,d",
    "9,a,1,1,2020-01-01,b,c,1.0,d",
    "10,a,,1,2020-01-01,b,c,0,d",
    "11,a, 1,1e2,2020-01-01,b,c,+1,d",
    '12,a,"null",1,2020-01-01,b,c,0,d',
    '13,"open,1,1,2020-01-01,b,c,0,d',
    '14,a,1,1,2020-01-01,b,c,0,d,"',
    "15,a,1,1,2020-01-01,b,c,0",
    "16,a,1,1,2020-01-01,b,c,0,d,",
    "null,a,1,1,2020-01-01,b,c,0,d",
    "9223372036854775808,a,1,1,2020-01-01,b,c,0,d",
    f"19,{'я' * 30},1,1,2020-01-01,b,c,0,d",
    f"20,{'я' * 31},1,1,2020-01-01,b,c,0,d",
    "",
    None,
]


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in (*vertices, vertices[0])]


def make_square(west: float, south: float, side: float) -> list[dict]:
    east, north = west + side, south + side
    return make_ring((west, south), (east, south), (east, north), (west, north))


DISTRICTS = [
    (1, "Ring", 1, "Alder", [[make_square(0, 0, 4), make_square(1, 1, 2)]]),
    (2, "Wedge", 1, "Alder", [[make_ring((0, 0), (5, 0), (0, 5))]]),
    (
        3,
        "Ring",
        2,
        "Alder",
        [
            [make_square(3, 3, 2)],
            [make_square(-180, -90, 100)],
            [make_square(3.5, 3.5, 1)],
        ],
    ),
    (4, None, 3, None, [[make_ring((0, 2), (2, 0), (4, 2), (2, 1), (2, 4))]]),
    (5, "Void", 3, "Birch", None),
    (
        6,
        "Torn",
        None,
        "Cedar",
        [[make_square(0, 0, 5)], [[*make_square(7, 7, 1), None]]],
    ),
    (7, "Torn", 4, "Cedar", [[make_square(0, 0, 5), None]]),
    (8, "Blank", 4, "Cedar", [[], [[]], [make_ring((1, 1))]]),
    (9, "Half", 4, "Cedar", [[[*make_square(0, 0, 5), {"lon": 0.0, "lat": None}]]]),
]


class EdgeCaseTableGenerator:
    """Generates tables by sampling from short lists of edge-case values."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def all(self) -> dict[str, list[tuple]]:
        return {
            "car_sales_raw": self._car_sales(),
            "cafe_reports": self._cafe_reports(),
            "districts": DISTRICTS,
            "employees": [(id_, *self._employee_details()) for id_ in IDS[:12]],
            "projects": self._projects(),
            "work_logs": self._work_logs(),
            "write_calls": self._write_calls(),
            "app_users": self._users(),
            "dishes": self._dishes(),
            "food_orders": self._orders(),
            "order_statuses": self._statuses(),
            "user_logs": self._site_log(),
        }

    def _any(self, *values):
        return self._random.choice(values)

    def _maybe(self, *values):
        return None if self._random.random() < 0.06 else self._any(*values)

    def _skewed(self, values):
        return values[0] if self._random.random() < 1 / 3 else self._maybe(*values)

    def _money(self, *amounts):
        return self._maybe(*map(Decimal, amounts))

    def _time(self):
        day = self._any(
            "1970-01-01", "2021-01-01", "2021-01-02", "2023-03-31", "2023-07-01"
        )
        day = self._any(
            day, self._any("2023-12-29", "2023-12-30", "2023-12-31", "2024-01-01")
        )
        time_of_day = self._any(
            "00:00:00", "00:00:00.000001", "12:30:00", "23:59:59.999999"
        )
        return self._maybe(datetime.fromisoformat(f"{day} {time_of_day}"))

    def _list(self, make_element):
        return self._maybe(
            [self._maybe(make_element()) for _ in range(self._any(0, 1, 2, 3, 6))]
        )

    def _with_repeats(self, rows):
        with_duplicates = (
            rows
            + self._random.sample(rows, len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        return self._random.sample(with_duplicates, len(with_duplicates))

    def _car_sales(self):
        cars = [
            "Orion Model Q, dark red",
            "Orion Model Q,red",
            "orion Model Q, red, matt",
            "Öst ,",
        ]
        cars += ["Vega  2, blue", " Vega, ", "Vega 2, blue", "Vega, blue", "Vega 2", ""]
        names = [
            "Ana Lee",
            "Dr. Ana Lee PhD",
            "MISS Ana",
            "Mr. Dr. Ana",
            "Dr. Ana",
            "mrs.",
        ]
        names += [
            "Ana  Lee",
            " Ana",
            "Missy Lee",
            'A "B" C',
            "two\nlines,\r\n",
            "null",
            "",
            "\\",
        ]
        phones = [
            "+1-555",
            " +1-555",
            "001-555",
            "+1",
            "",
            "+7-000-000-0000-000-000x12345",
        ]
        records = [
            (
                self._skewed(cars),
                self._money("7.50", "7.50", "7.50", "9.99", "0", "-1"),
                self._money("0.01", "0.02", "-5.55", "9999999.99", "100"),
                self._maybe(
                    date(2022, 1, 31),
                    date(2022, 12, 31),
                    date(2023, 1, 1),
                    date(1, 1, 1),
                ),
                self._skewed(names),
                self._skewed(phones),
                self._maybe(0, 0, 3, 33, 100, 150, -10),
                self._maybe("Germany", "Östland", "germany", "null", "", None),
            )
            for _ in range(300)
        ]
        return [
            (i - 5, *record) for i, record in enumerate(self._with_repeats(records))
        ]

    def _position(self):
        on_grid = self._random.randrange(11) / 2, self._random.randrange(11) / 2
        clustered = 10 + self._random.uniform(0, 0.02), 60 + self._random.uniform(
            0, 0.001
        )
        antimeridian = self._any(180.0, -180.0, 179.9996, -179.9996), self._any(
            0.0, 0.0005
        )
        pole = self._random.uniform(-180, 180), self._any(90.0, 89.9995, -90.0)
        return self._any(
            on_grid,
            on_grid,
            on_grid,
            clustered,
            clustered,
            antimeridian,
            pole,
            (2.0, 2.0),
        )

    def _cafe_reports(self):
        reports = []
        days = [
            date(year, 12, day) for year in (2019, 2021, 2023, 2024) for day in (30, 31)
        ]
        for number in range(150):
            name = f"{self._any('Café', 'café', 'Ёлка', '🍕', 'ｚ')} {number}"
            cafe_type = (
                "coffee_shop"
                if number == 1
                else self._any("pizzeria", "pizzeria", "bar", "Bar")
            )
            lon, lat = self._position()
            reports += [
                (
                    self._maybe(*days),
                    self._maybe(name),
                    self._maybe(cafe_type),
                    self._money("0", "0.01", "100", "100", "-3.33", "9999.99"),
                    self._maybe("Ana", "ana", "Борис", f"A{number}"),
                    self._skewed(["+1", "+2", "+3", " +3", ""]),
                    self._maybe(*[lon] * 40, lon / 2, float("nan"), 180.5),
                    self._maybe(*[lat] * 20, 999.0),
                    self._any(None, self._any(*MENUS)),
                )
                for _ in range(self._any(1, 3, 8))
            ]
        distant_cafes = [("Far A", 0.0, -30.0), ("Far B", 179.8, 29.9)]
        reports += [
            (days[0], n, "restaurant", None, None, None, x, y)
            for n, x, y in distant_cafes
        ]
        return self._with_repeats(reports)

    def _employee_details(self):
        name = self._maybe("Ana Lee", "Ёж", "")
        email = self._maybe("a@x.example", "none", "b@@c")
        return name, email, self._maybe(-50, 0, 499, 1000, 1050, 2_000_000_000)

    def _projects(self):
        estimates = (0, 50, 300, 400, 500, 20_000)
        flags = (True, True, False, None)
        return [(id_, self._any(*flags), self._maybe(*estimates)) for id_ in IDS[:25]]

    def _work_logs(self):
        days = [
            date(2023, 9, 30),
            date(2023, 10, 1),
            date(2023, 11, 1),
            date(2023, 11, 2),
        ]
        return [
            (
                i - 3,
                self._skewed([*IDS[:14], IDS[1].upper()]),
                self._skewed(IDS[3:28]),
                self._maybe(*days, date(2024, 1, 2)),
                self._maybe(0, 0, 1, 8, 23, 81, -4),
                self._maybe(False, False, False, True),
                self._maybe(False, False, False, True),
                self._time(),
            )
            for i in range(700)
        ]

    def _value(self, valid, invalid):
        return (
            self._any(None, *invalid)
            if self._random.random() < 0.08
            else self._any(*valid)
        )

    def _id(self, num_ids):
        id_ = self._skewed(IDS[:num_ids]) or "not-a-uuid"
        return self._value([id_, id_, id_.upper()], [7, [id_], f"{{{id_}}}"])

    def _rate_changes(self):
        valid_percents = [-999, -100, -50, -1, 0, 3, 50, 75]
        invalid_percents = [1000, "5", 2.5, 3.0, True]
        return [
            (
                {
                    "employee_id": self._id(16),
                    "rate_change": self._value(valid_percents, invalid_percents * 2),
                }
                if self._random.random() < 0.97
                else self._any(None, 5, {}, {"employee_id": IDS[5]})
            )
            for _ in range(self._any(0, 1, 2, 5))
        ]

    def _arguments(self, call_name):
        if call_name == "copy_car_sale":
            return self._any(*CSV_RECORDS)
        amounts = [10, 0.005, -0.005, 12.344, 999999999999.99], [
            999999999999.999,
            "5",
            False,
            1e30,
        ]
        days = ["2023-12-24", "2023-12-25", "2023-12-26", "2024-01-02", "2024-01-20"]
        payload = {
            "update_rates": self._rate_changes,
            "index_salaries": lambda: {
                "percent": self._value([2, -60, 5], [998, "2", 2.5] * 3)
            },
            "save_employee": lambda: {
                "employee_id": self._id(16),
                **dict(zip(("full_name", "email", "rate"), self._employee_details())),
                **self._any(*[{}] * 9, {"rate": 2**31}, {"rate": "9"}, {"email": 5}),
            },
            "log_work": lambda: {
                "employee_id": self._id(16),
                "project_id": self._id(28),
                "work_date": self._value(
                    days, ["2023-02-30", "2023-1-1", 20230101, ""]
                ),
                "work_hours": self._value([0, 1, 8, 16, 17, 24, 25], [8.0, "8", 2**31]),
            },
            "close_project": lambda: {"project_id": self._id(28)},
            "add_order": lambda: {
                "user_id": self._id(9),
                "device_type": self._value(["Mobile", "", "12"], [12]),
                "city_id": self._value([1, -(2**63)], [2**63, 1.5, "1"]),
                **{
                    name: self._value(*amounts)
                    for name in ("total_cost", "discount", "final_cost")
                },
            },
            "add_payment": lambda: {
                "order_id": self._value([1, 153, 2**63 - 1], [2**63, "1", 1.0]),
                "payment_sum": self._value(*amounts),
            },
        }[call_name]()
        text = json.dumps(payload, ensure_ascii=self._any(True, False))
        return self._value(
            [text], [text[:-1], text + "}", "{}", "[]", "null", "", f"[{text}]"]
        )

    def _write_calls(self):
        names = [
            "update_rates",
            "log_work",
            "log_work",
            "add_order",
            "add_payment",
        ] * 80
        names += ["copy_car_sale"] * 100 + ["save_employee", "close_project"] * 40
        names += ["index_salaries"] * 3
        self._random.shuffle(names)
        start = datetime(2024, 1, 1)
        calls = [
            (i * 7 - 20, start + timedelta(minutes=30 * i), name, self._arguments(name))
            for i, name in enumerate(names)
        ]
        return self._with_repeats(calls)

    def _users(self):
        birth_dates = ["2003-12-31", "2003-12-30", "2000-02-29"]
        birth_dates += ["1993-12-31", "1983-12-31", "1923-12-31"]
        birth_dates += [
            "2023-12-27",
            "2023-12-28",
            "2024-01-03",
            "2024-12-30",
            "2024-12-31",
        ]
        malformed_dates = [
            "",
            "2023-02-29",
            "31.12.1990",
            "30.02.1990",
            "1990-1-1",
            "1990-01-01\n",
        ]
        users = []
        for id_ in IDS * 2:
            id_variants = [
                id_,
                id_.upper(),
                f"{{{id_}}}",
                id_.replace("-", ""),
                f"-{id_}}}",
            ]
            users.append(
                (
                    self._value(
                        id_variants, ["", id_[1:], f" {id_}", f"{id_}\n", "g" * 32]
                    ),
                    self._maybe("Аня", ""),
                    self._maybe(
                        "ЗОРОТАРГОВА", "ГЁЛОЧАЛДОВА", "Зоротаргова", "ЗОРОТАРГОВА "
                    ),
                    self._maybe(1, 2),
                    self._maybe("f", "null"),
                    self._value(birth_dates, malformed_dates),
                )
            )
        return self._with_repeats(users)

    def _dishes(self):
        def make_price_entry():
            price = self._money("1000", "1000.01", "0.01", "250", "-3")
            begin = self._time()
            end = self._any(None, self._time())
            return {"price": price, "date_begin": begin, "date_end": end}

        restaurant_ids = [*CODES, f" {CODES[1]}", CODES[1].upper()]
        restaurant_ids += [CODES[2] + "aa", "".join(CODES), "e" * 33]
        return [
            (
                f"d{i}",
                self._maybe("salat", "salat", "salat mix", "Salat", " salat", "soup"),
                self._skewed(restaurant_ids),
                *(self._maybe(0, 1, 1, None, 2) for _ in range(3)),
                self._skewed([1, 2, 3]),
                self._maybe("Chain", "chain"),
                self._maybe("Пекарня", "Пекарня", "пекарня"),
                self._skewed([1, 2, 3, 9]),
                self._list(make_price_entry),
            )
            for i in range(40)
        ]

    def _orders(self):
        def make_line_item():
            item = self._skewed([f"d{i}" for i in range(3, 44)])
            return {"item": item, "quantity": self._maybe(1, 1, 2, 0, -1, 40)}

        return [
            (
                i if i < 280 else i << 40,
                self._time(),
                self._skewed([*IDS, IDS[2].upper()]),
                self._maybe("Mobile", "Desktop", ""),
                self._skewed([1, 2, 3, 4, 9]),
                self._money("100", "0", "999999999999.99"),
                self._money("0", "12.50", "-1"),
                self._money("87.50", "100", "-7", "999999999999.99"),
                self._list(make_line_item),
            )
            for i in range(-2, 300)
        ]

    def _statuses(self):
        rows = [
            (
                self._skewed(range(-4, 220)),
                self._maybe(0, 1, 1, 1, 2, 2, 3, 5, 6, 9),
                self._time(),
                self._any(None, self._random.randrange(200)),
                self._money("10", "-10", "0.01", "55.55", "999999999999.99"),
            )
            for _ in range(900)
        ]
        return self._with_repeats(rows)

    def _site_log(self):
        visitors = ["probe", "", "Ω", *IDS, *(f"v{i}" for i in range(150))]
        rows = [
            (
                i,
                self._skewed(visitors),
                self._any(None, None, self._any(*IDS, *visitors)),
                self._maybe("open", "error: x", "Error"),
                self._time(),
                self._maybe(date(2023, 12, 31), date(2021, 1, 1)),
            )
            for i in range(600)
        ]
        return self._with_repeats(rows)
