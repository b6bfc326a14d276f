"""Small random tables with nulls, ties, duplicates, boundary timestamps and edge-case strings.

All data is synthetic, and some of the JSON is deliberately malformed.
"""

import datetime as dt
import json
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import timestamp_at, make_records

# The last two sort differently by code point than in UTF-16.
_CITY_NAMES = [
    "Москва",
    "Москва",
    "Санкт-Петербург",
    "МОСКВА",
    "Москва ",
    "",
    "a|b",
    "z",
    "Ａ",
    "😀",
]
_AIRPORTS = [f"C{index}" for index in range(len(_CITY_NAMES))]
_FARE_CLASSES = ["Economy", "economy", "Business", "", None]
_STATUSES = [*["Arrived"] * 6, "Arrived ", "Cancelled", "cancelled", "", None]
_CONTACTS = [
    None,
    "",
    " \n",
    "{}",
    "[]",
    '{"phone":"1"',
    '{"phone":"+7 (1)٣","email":" A@Ж.x "}',
]
_BOOKINGS = ["", "B1", "b1 ", *(f"b{index}" for index in range(150))]
_PASSENGERS = ["", "p", "P", "p ", "Ａ", "😀", None, *map(str, range(20))]
_AMOUNTS = [None, *map(Decimal, ["0", "-5.50", "10", "10", "0.01", "99999999.99"])]
_TAX_IDS = [str(index) for index in range(45)]


class _EdgeCaseGenerator(random.Random):
    def often(self, value):
        return None if self.random() < 0.12 else value

    def quarters(
        self, start: dt.datetime, min_steps: int, max_steps: int
    ) -> dt.datetime:
        """Offset `start` by a random multiple of 15 minutes, with jitter to test boundaries."""
        jitter_us = self.choice([0, 0, 0, 1, -1, 999_999])
        return start + dt.timedelta(
            minutes=15 * self.randint(min_steps, max_steps), microseconds=jitter_us
        )

    def flight(self, flight_id: int) -> dict:
        departure = self.quarters(timestamp_at(-12), 0, self.choice([150, 150, 2200]))
        arrival = self.quarters(departure, -1, 32)
        airport_codes = [*_AIRPORTS[:7], "??"]
        return {
            "flight_id": flight_id,
            "scheduled_departure": departure,
            "scheduled_arrival": arrival,
            "departure_airport": self.choice(airport_codes),
            "arrival_airport": self.choice(
                airport_codes[:3] if flight_id % 9 else airport_codes
            ),
            "status": self.choice(_STATUSES),
            "aircraft_code": self.choice(["a", "b", "c", "", "unknown", None]),
            "actual_departure": self.often(self.quarters(departure, -1, 2)),
            "actual_arrival": self.often(self.quarters(arrival, -3, 3)),
        }

    def legs(self) -> list[tuple]:
        keys = sorted(
            {(f"t{self.randrange(320)}", self.randrange(-8, 300)) for _ in range(1500)}
        )
        rows = [
            (*key, self.choice(_FARE_CLASSES), self.choice(_AMOUNTS)) for key in keys
        ]
        return rows + self.choices(rows, k=400)

    def company(self) -> dict:
        financial_columns = [f"revenue_{year}" for year in range(2015, 2022)] + [
            "taxes_2017",
            "taxes_2021",
        ]
        return {name: self.choice(_AMOUNTS) for name in financial_columns} | {
            "inn": self.choice(
                [None, "", " ", "\t1", *_TAX_IDS, *(f" {i} " for i in _TAX_IDS)]
            ),
            "update_date": self.choice([None, timestamp_at(), timestamp_at(1)]),
            "guid": self.often(self.choice("ghijkl")),
            "company_name": self.often(self.choice(_CITY_NAMES)),
            "status_type": self.choice(["a", "b", None]),
            "okato_region_code": self.often(self.choice(["", "1"])),
            "main_okved_code": self.often(self.choice("xy")),
        }

    def some(self, **fields) -> dict:
        """Build a JSON object in which any field may be missing or null."""
        return {
            key: self.often(value)
            for key, value in fields.items()
            if self.random() > 0.05
        }

    def few(self, factory) -> list:
        return [self.often(factory()) for _ in range(self.randrange(4))]

    def organisation(self) -> dict:
        return self.some(
            name=self.some(short='Ж"\\', full=""),
            status=self.some(text=self.choice("ab"), dissolved=self.random() < 0.5),
            capital=self.choice([0, 2**62]),
            heads=self.few(lambda: self.some(fio="f", position="p")),
            branches=self.few(
                lambda: self.some(city="c", phones=self.few(lambda: "1"))
            ),
        )

    def form(self) -> dict:
        codes = [2110, 2120, 2400, 1600, 1]
        lines = self.few(
            lambda: self.some(code=self.choice(codes), value=self.randrange(9))
        )
        return self.some(year=self.choice([2020, 2021]), lines=lines)

    def founder(self) -> dict:
        return self.some(
            inn=self.choice([*_TAX_IDS, "x"]), share=self.choice([50, 50.5, 100])
        )

    def document(self, endpoint: str, inn: str) -> dict:
        scores = self.some(
            risk=self.choice([1, 2.5]), courts=self.some(cases=1, lost=0)
        )
        fields_by_endpoint = {
            "req": {"org": self.organisation()},
            "contacts": {
                "phones": self.few(lambda: self.choice(["1", ""])),
                "updated": "u",
            },
            "buh": {"forms": self.few(self.form), "updated": "v"},
            "analytics": {"scores": scores},
            "egrDetails": {
                "founders": self.few(self.founder),
                "staff": self.choice([1, "1"]),
            },
        }
        return self.some(
            inn=inn,
            ogrn=self.choice("oooop"),
            focusHref="h",
            **fields_by_endpoint[endpoint],
        )

    def response(self, response_id: int) -> tuple:
        endpoint = self.choice(
            ["req", "req", "contacts", "buh", "analytics", "egrDetails"]
        )
        inn = self.choice(_TAX_IDS)
        docs = [
            self.document(endpoint, inn) for _ in range(self.choice([0, 1, 1, 1, 1, 2]))
        ]
        unwrap_array = len(docs) == 1 and self.random() < 0.3
        payload = json.dumps(
            docs[0] if unwrap_array else docs, indent=self.choice([None, 1])
        )
        invalid_bodies = [
            payload[:-1],
            payload + "x",
            None,
            "",
            " \t",
            "[null]",
            "[1]",
            "null",
            "[[]]",
        ]
        body = self.choice([*[payload] * 20, f" \n{payload}\r\n", *invalid_bodies])
        status = self.choice([*[200] * 9, 429, None])
        return response_id, endpoint, inn, timestamp_at(self.randrange(4)), status, body

    def tables(self) -> dict[str, list]:
        choice = self.choice
        flights = [self.flight(flight_id) for flight_id in range(-5, 295)]
        responses = [self.response(response_id) for response_id in range(900)]
        return {
            "airports": [
                (
                    code,
                    None,
                    city,
                    self.often(self.uniform(-170, 170)),
                    self.uniform(-80, 80),
                )
                for code, city in zip(_AIRPORTS, _CITY_NAMES, strict=True)
            ],
            "aircrafts": [("a", "M"), ("b", "M"), ("c", "m"), ("", "")],
            "seats": [
                (code, str(n), choice(_FARE_CLASSES))
                for code in ("a", "c", "")
                for n in range(4)
            ],
            "flights": flights,
            "flights_v": [*flights[6:-15], *map(self.flight, range(280, 300))],
            "bookings": [
                (
                    book_ref,
                    self.often(self.quarters(timestamp_at(), -7000, 500)),
                    choice(_AMOUNTS),
                )
                for book_ref in _BOOKINGS[:140]
            ],
            "tickets": [
                (
                    f"t{n}",
                    choice(_BOOKINGS),
                    choice(_PASSENGERS),
                    choice(["", "A|B"]),
                    choice(_CONTACTS),
                )
                for n in range(300)
            ],
            "ticket_flights": self.legs(),
            "companies": [self.company() for _ in range(200)],
            "api_responses": responses + self.choices(responses, k=200),
        }


def write_edge_case_tables(schema_dir: str, target_dir: str, seed: int = 1) -> None:
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        table = pa.Table.from_pylist(make_records(schema.names, rows), schema)
        pq.write_table(table, f"{target_dir}/{name}.parquet")
