"""Generate a small synthetic dataset with a high rate of edge cases.

One user accounts for a third of the clicks, one never resolves, some rows are duplicated hundreds
of times, many clicks share a timestamp, and fields are null, padded or malformed.
"""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from casetrail.functions.clock import DAY_MS, HOUR_MS, IDLE_MS, MINUTE_MS
from casetrail.sources.tables import CLICK_FIELDS, TABLE_SCHEMAS, table_path

MIDNIGHT_MS = 1_518_480_000_000  # 2018-02-13 00:00 UTC

_SCHEMAS = TABLE_SCHEMAS | {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
}
SHARED_ACCOUNT, CRAWLER = 7, 2**40
_PAGES = [0] * 8 + [1, 4, 9, 3] * 4 + list(range(2, 30)) + [-1, 2**33]
_INVALID_NUMBERS = [
    None,
    "",
    "None",
    "12x",
    "1.5",
    "\t4",
    "9" * 20,
    "٣",
    "+",
    "1e3",
    "4\n",
]
_EDGE_CASE_FLAGS = [
    None,
    "",
    "maybe",
    " yes ",
    "TRUE",
    "t",
    "1",
    "N",
    "0",
    "true\t",
    "Y",
]
_EDGE_CASE_TIMES = [
    "0",
    "-5",
    "1518480000",
    "253402300799999",
    "253402300800000",
    str(2**63 - 1),
]
_MALFORMED_MESSAGES = [
    "",
    "[]",
    "null",
    "7",
    "timed out",
    '{"userid": "1"',
    '{"userid": "1"} x',
    "{}",
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to `output_dir`. Those missing from `tables` are written empty."""
    for name, ddl in _SCHEMAS.items():
        write_rows(table_path(str(output_dir), name), ddl, tables.get(name, []))
    return str(output_dir)


def write_rows(path: str | Path, ddl: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(DataType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def millis_to_datetime(millis: int) -> datetime:
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(milliseconds=millis)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    generator = _TableGenerator(seed)
    return {name: getattr(generator, name)() for name in _SCHEMAS}


class _TableGenerator(random.Random):
    def sometimes(self, edge_case, default, chance: float = 0.04):
        return edge_case if self.random() < chance else default

    def with_copies(self, rows: list[tuple], max_copies: int = 3) -> list[tuple]:
        rows = rows + [
            row
            for row in self.sample(rows, len(rows) // 20)
            for _ in range(max_copies - 1)
        ]
        self.shuffle(rows)
        return rows

    def clicks(self, count: int, start_ms: int, hours: int) -> list[tuple]:
        """Generate clicks at or near half-hour marks to hit idle timeout and period boundaries."""
        offsets = [0, 0, 1, -1, 2000, 5 * MINUTE_MS]
        return [
            (
                start_ms + self.randrange(2 * hours) * IDLE_MS + self.choice(offsets),
                self.sometimes(SHARED_ACCOUNT, self.randrange(-2, 25), chance=0.33),
                self.choice(_PAGES),
                self.choice(_PAGES),
                self.random() < 0.25,
            )
            for _ in range(count)
        ]

    def texts(self, click: tuple) -> tuple:
        numbers = [
            self.sometimes(f" {number:+05d} ", str(number)) for number in click[:4]
        ]
        numbers[0] = self.sometimes(
            self.choice(_EDGE_CASE_TIMES), numbers[0], chance=0.02
        )
        return (
            *(
                self.sometimes(self.choice(_INVALID_NUMBERS), number)
                for number in numbers
            ),
            self.sometimes(self.choice(_EDGE_CASE_FLAGS), str(click[4]), chance=0.15),
        )

    def json_text(self, click: tuple) -> str:
        payload = dict(zip(CLICK_FIELDS, self.sometimes(click, self.texts(click))))
        payload = self.sometimes(
            {"context": {"userid": "1"}, "UserId": "2"} | payload, payload
        )
        payload.pop(self.sometimes(self.choice(CLICK_FIELDS), None), None)
        return self.sometimes(
            self.choice(_MALFORMED_MESSAGES), json.dumps(payload, ensure_ascii=False)
        )

    def links(self) -> list | None:
        targets = [
            self.sometimes(None, self.choice(_PAGES)) for _ in range(self.randrange(4))
        ]
        return self.sometimes(None, targets, chance=0.1)

    def click_log(self) -> list[tuple]:
        clicks = [
            click
            for days_back in (15, 8, 2, 1)
            for click in self.clicks(
                300, MIDNIGHT_MS - days_back * DAY_MS - 3 * HOUR_MS, 8
            )
        ]
        clicks += self.clicks(10, -2 * HOUR_MS, 4)
        clicks += [
            (MIDNIGHT_MS + n, CRAWLER, 0, self.randrange(60), False) for n in range(300)
        ]
        rows = [
            (n, *(self.sometimes(None, value) for value in c))
            for n, c in enumerate(clicks)
        ]
        duplicate_rows = [
            (-1, MIDNIGHT_MS, 3, 0, 4, True),
            (-2, MIDNIGHT_MS - DAY_MS, 5, 0, 1, False),
        ]
        return self.with_copies(rows + duplicate_rows * 200)

    def click_messages(self) -> list[tuple]:
        edge_case_lags = [
            HOUR_MS,
            HOUR_MS + 1,
            -HOUR_MS,
            -HOUR_MS - 1,
            40 * MINUTE_MS,
            5 * HOUR_MS,
        ]
        clicks = self.clicks(700, MIDNIGHT_MS - 4 * HOUR_MS, 8)
        sent = self.with_copies([(click[0], self.json_text(click)) for click in clicks])
        received = sorted(
            (time + self.sometimes(self.choice(edge_case_lags), 100, chance=0.25), text)
            for time, text in sent
        )
        return [
            (
                3 * n,
                None,
                self.sometimes(None, text, chance=0.01),
                millis_to_datetime(time),
            )
            for n, (time, text) in enumerate(received)
        ]

    def stored_clicks(self) -> list[tuple]:
        rows = []
        for click in self.clicks(700, MIDNIGHT_MS - 3 * HOUR_MS, 6):
            partition_hour = millis_to_datetime(
                self.sometimes(click[0] - HOUR_MS, click[0])
            ).strftime("%Y %m %d %H")
            malformed_value = self.choice([None, None, "2", "013", "none"])
            partition_values = [
                self.sometimes(malformed_value, value, chance=0.005)
                for value in partition_hour.split()
            ]
            rows.append((*self.texts(click), *partition_values))
        return self.with_copies(rows)

    def click_lines(self) -> list[tuple]:
        names = [
            "20180129T230000-1-000",
            "20180130T060000-1-000",
            "20180130T060000-2-a b+c%20",
        ]
        clicks = self.with_copies(self.clicks(400, MIDNIGHT_MS - 14 * DAY_MS, 4))
        return [
            (f"clickstreams-{self.choice(names)}.json", n, self.json_text(click))
            for n, click in enumerate(clicks, start=1)
        ]

    def site_pages(self) -> list[tuple]:
        closed_cycle = [(28, [29]), (29, [28, 29, None])]
        return [(page, self.links()) for page in [*range(-1, 27), 2**33]] + closed_cycle

    def page_edits(self) -> list[tuple]:
        rows = []
        for edit_id in range(90):
            time = (
                MIDNIGHT_MS
                - self.choice([0, 1, 8]) * DAY_MS
                + self.randrange(-4, 4) * IDLE_MS
            )
            is_delete = self.random() < 0.25
            page = self.choice(_PAGES)
            rows.append(
                (edit_id, page, time, is_delete, None if is_delete else self.links())
            )
        return self.with_copies(rows)

    def experiment_assignments(self) -> list[tuple]:
        arms = {
            "menu": ["control", "b", "c"],
            "süß": ["a", "B"],
            "single": ["control", ""],
        }
        rows = [
            (
                user,
                experiment,
                self.sometimes("Control", variants[user % len(variants)]),
                time,
            )
            for experiment, variants in arms.items()
            for user in (range(2) if experiment == "single" else range(-2, 28))
            for time in (
                MIDNIGHT_MS - self.choice([1, 8, 20]) * DAY_MS for _ in range(2)
            )
        ]
        rows_with_nulls = [
            (n, *(self.sometimes(None, value) for value in row))
            for n, row in enumerate(rows)
        ]
        return self.with_copies(rows_with_nulls)

    def erasure_requests(self) -> list[tuple]:
        users = [SHARED_ACCOUNT, -1, 0, 0, None, 12, 999]
        return [
            (n, user, MIDNIGHT_MS if n % 3 else None) for n, user in enumerate(users)
        ] * 2

    def events(self) -> list[tuple]:
        # Span the start of daylight saving time in the test session's time zone.
        start = datetime(2024, 3, 10, 1)
        minute = timedelta(minutes=1)
        microsecond = timedelta(microseconds=1)
        event_types = [
            "purchase",
            "purchase",
            "view",
            "view",
            "Purchase",
            "",
            "é",
            "🙂",
            "～",
            None,
        ]
        rows = [
            (
                self.randrange(100),
                self.sometimes(
                    None, start + 20 * self.randrange(12) * minute + n % 3 * microsecond
                ),
                self.sometimes(None, self.choice([1, 1, 1, 2, 3, 4])),
                self.choice(event_types),
            )
            for n in range(400)
        ]
        return self.with_copies(rows)
