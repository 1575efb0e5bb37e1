"""Generate small, low-cardinality synthetic tables with frequent nulls, ties, duplicates and boundary timestamps."""

import json
import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

from tests.support import write_parquet, write_tables

TEXTS = ["", " ", "a", "A", "a ", "é", "ｚ", "😀", 'q"\\,\n', "null"]
ADDRESSES = [
    "a@x.example",
    " A@X.example |b@y.example",
    "b@c@Ÿ.example",
    "nobody",
    "|a@x.example",
    "",
    "a@",
]
EVENTS = [
    "accepted",
    "accepted",
    "delivered",
    "failed",
    "rejected",
    "opened",
    "clicked",
    "complained",
    "Opened",
]
MARTS = ["ORDERS", "ORDERS_DAILY", "DERS", "A_B", "A.B", "Lower", "ÉTÉ"]
EXPORT_DATES = [date(2024, 3, day) for day in (9, 10, 12, 13)]


class MessyDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def any(self, values):
        return self.maybe(self.choice(values))

    def several(self, factory, max_size: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def time(self) -> datetime:
        base_time = self.choice(
            [
                datetime(2024, 3, 9, 23),
                datetime(2024, 3, 10, 2),
                datetime(2024, 4, 1, 11),
            ]
        )
        return base_time + timedelta(
            minutes=10 * self.randrange(9), microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def day(self) -> date | None:
        return self.any(
            [date(2024, 3, 30), date(2024, 3, 31), date(2024, 4, 1), date(2024, 4, 2)]
        )

    def number(self, upper_bound: int) -> str:
        return str(self.randrange(upper_bound))

    def message(self) -> dict | None:
        return self.maybe(
            {
                "headers": self.maybe(
                    {"message-id": self.any("mnopqr"), "subject": self.any(TEXTS)}
                )
            }
        )

    def stored_event(self) -> tuple:
        url, envelope = self.any(
            [f"{self.number(14)}{suffix}" for suffix in ("", "?a", "#b?")]
        ), {"sender": self.any(TEXTS)}
        documents = [
            self.maybe(json.dumps(document)) for document in (envelope, self.message())
        ]
        return (
            self.number(150),
            self.any(EVENTS),
            self.any(ADDRESSES),
            url,
            self.any(TEXTS),
            self.time(),
            *documents,
        )

    def item(self) -> dict | None:
        def make_recipients():
            return self.any(
                [*ADDRESSES, [], [None], [self.any(ADDRESSES), 7], {"address": "x"}, 5]
            )

        epoch_seconds = (
            self.time() - datetime(1970, 1, 1)
        ).total_seconds() + self.choice([0, 0, 3600])
        required = {
            "id": self.number(220),
            "event": self.any(EVENTS),
            "timestamp": epoch_seconds,
        }
        optional = {
            "recipient": make_recipients(),
            "recipients": make_recipients(),
            "url": self.any([*TEXTS, 1]),
            "envelope": self.any(
                [{}, "{}", [1, {"id": "x"}], {"sender": self.any(TEXTS)}]
            ),
            "message": self.message(),
            "nested": {
                "deeper": {
                    self.choice(["id", "ip", "url", "recipient"]): self.number(220)
                }
            },
        }
        pairs = [pair for pair in required.items() if self.random() < 0.99]
        pairs += [pair for pair in optional.items() if self.random() < 0.6]
        return dict(self.sample(pairs, len(pairs))) if self.random() < 0.98 else None

    def page(self, page_no: int) -> tuple:
        body = json.dumps(
            {"items": [self.item() for _ in range(self.randrange(6))]},
            ensure_ascii=page_no % 2 == 0,
        )
        bad_responses = [
            (None, None),
            (500, body),
            (200, body[:-1]),
            (200, "{}"),
            (200, None),
        ]
        return (
            page_no,
            page_no // 2,
            self.time(),
            *(self.choice(bad_responses) if self.random() < 0.12 else (200, body)),
        )

    def folder(self, export_date: date, folder_id: int) -> tuple:
        def make_dashboard_entry():
            owner = self.maybe({"display_name": self.any(TEXTS)})
            return {
                "id": self.maybe(self.number(14)),
                "title": self.any(TEXTS),
                "owner": owner,
            }

        name = (
            "Shared"
            if folder_id == 0 or self.random() < 0.01
            else self.any(["Users", "Archive", "shared", *TEXTS])
        )
        parent_id = (
            self.number(folder_id)
            if folder_id and self.random() < 0.8
            else self.maybe(self.number(24))
        )
        return (
            str(folder_id),
            export_date,
            name,
            parent_id,
            self.several(make_dashboard_entry, 3),
        )

    def element(self) -> dict:
        def make_source():
            return {
                "model": self.any(["warehouse", "warehouse", "Warehouse"]),
                "view": self.any("vw"),
            }

        return {
            "id": self.maybe(self.number(25)),
            "title": self.any(TEXTS),
            "query_id": self.choice([None, self.number(60)]),
            "look": self.choice(
                [
                    None,
                    {
                        "query": self.maybe(
                            {"id": self.maybe(self.number(60)), **make_source()}
                        )
                    },
                ]
            ),
            "query": self.choice([None, make_source()]),
            "result_maker": self.maybe({"filterables": self.several(make_source, 2)}),
        }

    def with_copies(self, rows) -> list:
        rows = list(rows)
        return self.sample(rows + rows[::7], len(rows) + len(rows[::7]))


def write_messy_tables(data_dir: Path, seed: int) -> str:
    rng = MessyDataGenerator(seed)
    elements_by_dashboard = {
        dashboard_id: [rng.maybe(rng.element()) for _ in range(4)]
        for dashboard_id in range(14)
    }
    runs = [(dag_id, str(i), rng.time()) for dag_id in ("d", "D") for i in range(70)]
    states = ["success"] * 4 + ["failed", "failed", "running", "skipped"]

    def make_interval() -> tuple:
        start = rng.time()
        duration = timedelta(
            minutes=rng.choice([-1, 0, 10, 11, 12, 13, 20, 20, 80, 3000])
        )
        return rng.maybe(start), rng.maybe(start + duration)

    def make_exported_elements(dashboard_id: int) -> list | None:
        return rng.maybe(
            [
                x if rng.random() < 0.8 else rng.element()
                for x in elements_by_dashboard[dashboard_id]
            ]
        )

    def make_sql_text() -> str:
        return "".join(
            rng.choice(MARTS).lower() + rng.choice([" ", "_", "", "é"])
            for _ in range(3)
        )

    def make_erp_record(record_id: int) -> tuple:
        foreign_keys = rng.any(range(12)), rng.any(range(3)), rng.any(range(40))
        return (
            record_id,
            *foreign_keys,
            rng.any(TEXTS),
            rng.day(),
            rng.time(),
            rng.choice([None, rng.time(), rng.time()]),
        )

    orders = [(key, rng.maybe(rng.time())) for key in range(-70, 70)]
    line_items = [
        (rng.randrange(-70, 70), rng.any([1, 2]), rng.any("RrA")) for _ in range(200)
    ]
    write_parquet(
        data_dir / "orders.parquet",
        "o_orderkey bigint, o_orderdate timestamp_ntz",
        orders,
    )
    write_parquet(
        data_dir / "lineitem.parquet",
        "l_orderkey bigint, l_linenumber int, l_returnflag string",
        line_items,
    )
    return write_tables(
        data_dir,
        mail_events=rng.with_copies(rng.stored_event() for _ in range(400)),
        mail_pages=[rng.page(i) for i in range(80)],
        employees=[
            (i, rng.any(TEXTS), rng.any(ADDRESSES), rng.any([True, False]))
            for i in range(20)
        ],
        erp_records=[make_erp_record(i) for i in range(100)],
        check_config=[
            dict(entry_no=i, kind="mart", name=name) for i, name in enumerate(MARTS * 2)
        ],
        bi_folders=rng.with_copies(
            rng.folder(*folder_key)
            for folder_key in product(EXPORT_DATES, range(22))
            if rng.random() < 0.93
        ),
        bi_dashboards=rng.with_copies(
            (str(dashboard_id), export_date, make_exported_elements(dashboard_id))
            for export_date, dashboard_id in product(
                EXPORT_DATES, elements_by_dashboard
            )
            if rng.random() < 0.93
        ),
        bi_queries=[
            (str(i), rng.maybe(make_sql_text()), i % 9 == 0) for i in range(55)
        ],
        bi_alerts=[
            (
                i,
                rng.choice([None, rng.number(16)]),
                rng.choice([None, rng.number(28)]),
                rng.time(),
            )
            for i in range(60)
        ],
        dag_runs=[
            (
                dag_id,
                run_id,
                rng.any(states[3:]),
                scheduled_at,
                *make_interval(),
                rng.any([False, False, True]),
            )
            for dag_id, run_id, scheduled_at in runs[9:]
        ],
        task_runs=rng.with_copies(
            (
                dag_id,
                run_id,
                task_id,
                rng.randrange(2),
                rng.any(states),
                rng.any([1, 2]),
                scheduled_at,
                *make_interval(),
                rng.any("l"),
            )
            for (dag_id, run_id, scheduled_at), task_id in product(runs, "st")
            if rng.random() < 0.8
        ),
    )
