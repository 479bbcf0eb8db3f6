"""Generate a small shop dataset with edge cases, within each table's key constraints.

All data is synthetic, including the IDs, the cookies and the corrupted JSON.
Values are drawn from short lists of edge cases, so that ties and collisions are common. The data
is skewed: one client accounts for about a third of all rows.
"""

import json
import math
import random
from collections.abc import Iterator
from datetime import UTC, date, datetime, time, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartcast.functions.stages import REPORTED_STAGES
from cartcast.model.network import tensor_shapes
from cartcast.names import WITH_SEARCH, WITHOUT_SEARCH
from cartcast.sources import catalog, report_types
from cartcast.sources.catalog import TableSpec
from cartcast.sources.report_types import REPORT_TYPES, ReportType

HOT_CLIENT = "GA1.1"
CLIENTS = [
    HOT_CLIENT,
    "UNKNOWN",
    "GA0.5",
    "GA3.é",
    *(f"GA{n}.{n}" for n in range(2, 30)),
]
RAW_CLIENT_IDS = [*CLIENTS[:9], "ga2.2", " GA2.2", "GA2.2 ", "GA", "", "other", None]
# Dates on both sides of every window boundary, plus dates in the last week.
DAYS = [
    date.fromisoformat(day)
    for day in """2024-12-31 2025-01-01 2025-02-10 2025-02-23 2025-02-26 2025-02-28 2025-03-01
        2025-03-02 2025-03-31 2025-04-01 2025-04-24 2025-04-25 2025-04-27 2025-04-29 2025-04-30
        2025-04-30 2025-05-02""".split()
]
FETCHED_DAYS = [date(2025, 4, 30)] * 4 + [
    date(2025, 5, 2),
    date(2025, 5, 3),
    date(2025, 4, 27),
]
TAGS = ["a", "b", "B", "10", "9", "(not set)", "", "�", "\U0001f6d2"]
MINUTES = [
    "202504301200",
    "202504301201",
    "202504301159",
    "202504302359",
    "(other)",
    "",
]
PRODUCTS = ["Mug", "mug", "Mug ", "", '12" \\ Pan', "(not set)", "Tèa", "x" * 800]
UNKNOWN_STAGES = [
    "NO_TRANSACTION",
    "product_view",
    "",
    "ALL_VISITS|PRODUCT_VIEW",
    "CHECKOUT ",
]
VALID_NUMBER_STRINGS = ["0"] * 3 + [
    "1",
    "1",
    "2",
    "0.5",
    "8",
    "-3.25",
    "-0",
    "1.5E3",
    "1e-60",
    "007",
    "99999",
]
INVALID_NUMBER_STRINGS = [
    None,
    "",
    "n/a",
    "NaN",
    "1,299.00",
    "1.",
    ".5",
    "+1",
    " 1",
    "1\n",
    "1d",
    "١",
    "1e39",
]
PROBABILITIES = [
    0.1,
    0.3,
    0.5,
    0.50003,
    0.50005,
    0.59375,
    0.62345,
    0.8,
    0.8,
    1.0,
    0.0,
    None,
]
STRING_VALUES_BY_COLUMN = {
    "device_category": ["mobile", "mobile", "desktop", "tablet", "Mobile", None],
    "browser": ["Surf", "Surf", "surf", 'Wéb "9"', "(not set)", None],
    "mobile_device_branding": ["Acme", "ACME", "(not set)", "", None],
    "search_used": [WITH_SEARCH, WITHOUT_SEARCH, "visits with site search", None],
    "city": ["Ur", "Ur", "Ur", "(not set)", None],
    "country": ["Mu", "Mu", "(not set)", None],
    "session_tag": [*TAGS, None],
    "date_hour_minute": [*MINUTES, None],
    "product_name": [*PRODUCTS, None],
    "shopping_stage": [*REPORTED_STAGES, *UNKNOWN_STAGES[:2], None],
    "session_index": [
        "1",
        "2",
        "007",
        "999999999",
        "1234567890",
        "(other)",
        "-1",
        "3\n",
        None,
    ],
}


def write_table(folder: Path, spec: TableSpec, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(spec.schema))
    records = [dict(zip(spec.columns, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), folder / f"{spec.name}.parquet"
    )


def generate_model_weights(seed: int = 0) -> list[tuple]:
    rng = np.random.default_rng(seed)
    return [
        (name, list(shape), rng.normal(0, 0.4, math.prod(shape)).tolist())
        for name, shape in tensor_shapes().items()
    ]


class EdgeCaseTables(random.Random):
    def write(self, folder: Path) -> None:
        deduplicated_reports = {report.table: {} for report in REPORT_TYPES}
        for spec, row in self.report_rows():
            deduplicated_reports[spec][row[: len(spec.key)]] = row
        tables = {
            spec: list(rows.values()) for spec, rows in deduplicated_reports.items()
        } | {
            catalog.REPORT_PAGES: list(self.pages()),
            catalog.TRACKER_HITS: self.with_repeats([self.hit(n) for n in range(900)]),
            catalog.PREDICTION_REQUESTS: self.with_repeats(
                [self.request(n) for n in range(500)]
            ),
            catalog.PREDICTIONS: [
                self.prediction(client) for client in CLIENTS[:5] + CLIENTS[7:]
            ],
            catalog.MODEL_WEIGHTS: generate_model_weights(),
        }
        tables[catalog.STAGE_REPORTS] += tables[catalog.STAGE_REPORTS][::9]
        for spec, rows in tables.items():
            write_table(folder, spec, self.sample(rows, len(rows)))

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def client(self, candidates: list) -> str | None:
        return HOT_CLIENT if self.chance(1 / 3) else self.choice(candidates)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 40

    def report_rows(self) -> Iterator[tuple[TableSpec, tuple]]:
        for i in range(260):
            client = self.client(CLIENTS)
            day = self.choice(DAYS)
            midnight_epoch = int(datetime.combine(day, time.min, UTC).timestamp())
            session_id = f"{self.choice(TAGS)}.{client}.{midnight_epoch}"
            session_key = (
                client,
                day,
                "on several days" if self.chance(0.05) else session_id,
            )
            if self.chance(0.6) and client != CLIENTS[-1]:
                yield catalog.USER_REPORTS, (
                    client,
                    day,
                    *self.stored_json(report_types.USERS),
                )
            if self.chance(0.2):
                brand = self.choice(STRING_VALUES_BY_COLUMN["mobile_device_branding"])
                yield catalog.BRAND_REPORTS, (client, day, brand)
            if self.chance(0.95):
                yield catalog.SESSION_REPORTS, (
                    *session_key,
                    *self.stored_json(report_types.SESSIONS),
                )
            if self.chance(0.95):
                session_index = self.choice([1, 1, 2, 3, 40, 0, -1, 7000])
                yield catalog.SESSION_INDEXES, (*session_key, session_index)
            for stage in self.stages():
                yield catalog.STAGE_REPORTS, (*session_key, stage)
            extra_minutes = (
                [f"2025043013{minute:02d}" for minute in range(60)]
                if i % 50 == 0
                else []
            )
            for minute in (
                self.sample(MINUTES, self.choice([0, *[1, 2, 3] * 4])) + extra_minutes
            ):
                yield catalog.HIT_REPORTS, (
                    *session_key,
                    minute,
                    *self.stored_json(report_types.HITS),
                )
            json_strings = self.stored_json(report_types.PRODUCTS)
            for product in self.sample(PRODUCTS, self.randint(0, 4)):
                json_strings = (
                    json_strings
                    if self.chance(0.3)
                    else self.stored_json(report_types.PRODUCTS)
                )
                minute = self.choice([*MINUTES[:3], None])
                yield catalog.PRODUCT_REPORTS, (
                    *session_key,
                    product,
                    minute,
                    *json_strings,
                )

    def stages(self) -> list[str]:
        funnel = [
            stage
            for stage in REPORTED_STAGES[: self.randint(1, 5)]
            if self.chance(0.85)
        ]
        return funnel + self.sample(UNKNOWN_STAGES, self.chance(0.15))

    def value(self, column: str) -> str | None:
        return self.choice(
            STRING_VALUES_BY_COLUMN.get(column)
            or (INVALID_NUMBER_STRINGS if self.chance(0.012) else VALID_NUMBER_STRINGS)
        )

    def header_and_record(self, report: ReportType) -> tuple[dict, dict]:
        header = report.header
        dimensions = [
            self.client(RAW_CLIENT_IDS),
            *map(self.value, report.dimensions[1:]),
        ]
        values = [self.value(metric) for metric in report.metrics]
        record = {"dimensions": dimensions, "metrics": [{"values": values}]}
        mutations = [
            lambda: self.shuffle(header["metrics"]),
            lambda: (
                header["metrics"].insert(0, "ga:bounces"),
                values.insert(0, "n/a"),
            ),
            lambda: (header["metrics"].insert(0, None), values.insert(0, "5")),
            lambda: (
                header["metrics"].append(header["metrics"][0]),
                values.append("42"),
            ),
            lambda: header["metrics"].append(header["metrics"][0]),
            lambda: header["metrics"].pop(0),
            lambda: values.insert(0, dimensions.pop()),
            lambda: values.append("unpaired"),
            values.pop,
            values.clear,
            lambda: record["metrics"].append({"values": ["7"] * len(values)}),
            lambda: record.update(Extra={"flags": [True, None, 1.5, [2]], "a.b": {}}),
            record["metrics"].clear,
            lambda: record.pop("dimensions"),
        ]
        if self.chance(0.25):
            self.choice(mutations)()
        return header, record

    def text(self, document: dict) -> str | None:
        valid_json = self.choice(
            [
                *[json.dumps(document)] * 4,
                json.dumps(document, separators=(",", ":"), ensure_ascii=False),
                f" {json.dumps(dict(reversed(document.items())), indent=1)}\n",
            ]
        )
        truncated = valid_json[: self.randrange(len(valid_json) - 2)]
        corrupted = [
            truncated,
            valid_json + "}",
            valid_json * 2,
            valid_json.replace('"', "'"),
            f"[{valid_json}]",
        ]
        return (
            self.choice([None, "", "{}", "null", "[]", *corrupted])
            if self.chance(0.04)
            else valid_json
        )

    def stored_json(self, report: ReportType) -> list[str | None]:
        return [self.text(document) for document in self.header_and_record(report)]

    def pages(self) -> Iterator[tuple]:
        page_ids = iter(self.sample(range(1000), 1000))
        for pull_id in range(70):
            report = REPORT_TYPES[pull_id % len(REPORT_TYPES)]
            day = self.choice(FETCHED_DAYS)
            tokens = [None, "16", "32"][: self.randint(1, 3)]
            for token, next_token in pairwise([*tokens, self.choice([None, ""])]):
                name = report.name if self.chance(0.95) else "event_info"
                fetched_at = datetime(
                    2025, 5, 4, microsecond=self.randint(0, 2), tzinfo=UTC
                )
                if self.chance(0.9):
                    body = self.text(self.page(report, next_token))
                    yield next(page_ids), pull_id, name, day, token, fetched_at, body

    def page(self, report: ReportType, next_token: str | None) -> dict:
        header, _ = self.header_and_record(report)
        records = [
            self.header_and_record(report)[1]
            for _ in range(self.choice([0, 3, 16, 16]))
        ]
        malformed_records = [
            None,
            {},
            {"dimensions": [HOT_CLIENT]},
            {"dimensions": [], "metrics": None},
        ]
        payload = {
            "columnHeader": {
                "dimensions": header["dimensions"],
                "metricHeader": {
                    "metricHeaderEntries": [{"name": n} for n in header["metrics"]]
                },
            },
            "data": {
                "rows": records + self.sample(malformed_records, self.chance(0.2)),
                "rowCount": 48,
            },
            "nextPageToken": next_token,
        }
        if self.chance(0.15):
            del payload[self.choice(["columnHeader", "data"])]
        error_responses = [
            {"error": {"code": 429}},
            {"reports": []},
            {"reports": [None, payload]},
        ]
        success_responses = [{"reports": [payload]}, {"reports": [payload, payload]}]
        return self.choice(error_responses if self.chance(0.05) else success_responses)

    def instant(self) -> datetime:
        """Return a timestamp near a date range boundary, usually within 1 microsecond of :00 or :30."""
        base_time = datetime(2025, 5, self.choice([4, 4, 25]), 20, tzinfo=UTC)
        offset = self.choice([0, 0, 1, -1, self.randrange(1_800_000_000)])
        return base_time + timedelta(
            minutes=30 * self.randrange(18), microseconds=offset
        )

    def hit(self, hit_id: int) -> tuple:
        def generate_product() -> dict | None:
            entry = {
                "quantity": self.choice([1, 2, -1, 0, None]),
                "price_cents": self.choice([199, 10, 5 << 31, None]),
                "name": self.choice([*PRODUCTS[:4], None]),
            }
            return entry if self.chance(0.9) else None

        hit_time = self.instant()
        return (
            hit_id,
            hit_time,
            hit_time + timedelta(minutes=self.choice([0, 0, 60, 90, 4000, -5])),
            self.client(RAW_CLIENT_IDS),
            self.choice(["a"] * 6 + STRING_VALUES_BY_COLUMN["session_tag"]),
            self.choice(["pageview"] * 5 + ["event", "PageView", None]),
            self.choice(["/p/1", "/p/1?x", "/p/", "/P/1", "/", "", "Mug", None]),
            self.choice([None] * 6 + ["tea", "tea", "Tea", "", "thé", "thé"]),
            self.choice(
                [None, "detail", "add", "remove", "checkout", "purchase", "Purchase"]
            ),
            (
                [generate_product() for _ in range(self.randint(0, 3))]
                if self.chance(0.9)
                else None
            ),
            *map(self.value, list(catalog.TRACKER_HITS.columns)[-5:]),
        )

    def request(self, request_id: int) -> tuple:
        client = self.client(CLIENTS[2:10])
        malformed_cookies = [
            "",
            "dotless",
            ".",
            "a..",
            f" GA1.2.{client[2:]} ",
            client[2:],
            None,
        ]
        cookie = (
            self.choice(malformed_cookies)
            if self.chance(0.15)
            else f"GA1.2.{client[2:]}"
        )
        explicit_client_id = self.choice(
            [client] * 4 + ["", "GA1.1\n", "GA 1", "GA١.١", "ga1.1"]
        )
        authorized = self.choice([True] * 8 + [False, None])
        return (
            request_id,
            self.instant(),
            explicit_client_id if self.chance(0.3) else None,
            cookie,
            authorized,
        )

    def prediction(self, client: str) -> tuple:
        probabilities = PROBABILITIES * 3 + [math.nan, math.nan, math.inf, -math.inf]
        prediction_date = self.choice([*DAYS[5:9], date(2025, 5, 9), None])
        return client, prediction_date, *self.choices(probabilities, k=6)
