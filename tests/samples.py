"""Small input tables for tests. All applicants, loans and malformed records are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagetrail.session import create_literal_df
from stagetrail.sources import raw

Rows = list[dict]

INPUT_TABLES = (
    raw.APPLICATIONS,
    raw.STATUS_EVENTS,
    raw.PRODUCTS,
    raw.VETTED_APPLICATIONS,
    raw.VETTED_EVENTS,
    raw.CORRECTIONS,
    raw.MESSAGES,
    raw.EXPORT_LINES,
    raw.WEB_EVENTS,
    raw.ORDERS,
    raw.ORDER_LINES,
)

_id_counter = count(1)


def at(text: str | None) -> datetime | None:
    """Parse `MM-dd` or `MM-dd HH:mm` as a timestamp in 2025."""
    return text and datetime.fromisoformat(f"2025-{text}")


def make_application(
    application_id: str, created: str | None = "05-01", **overrides
) -> dict:
    return {
        "application_id": application_id,
        "applicant_id": f"person-{application_id}",
        "product_type": "bike_loan",
        "channel": "web",
        "requested_amount": Decimal(1000),
        "created_at": at(created),
        "attributes": "{}",
        "loaded_at": at(created or "05-01"),
    } | overrides


def make_event(
    application_id: str | None,
    status: str | None,
    event_time: str | None,
    outcome: str | None = None,
    reason: str | None = None,
    **overrides,
) -> dict:
    """Build a status event with no arrival lag by default. Event IDs increase with each call."""
    return {
        "event_id": f"e{next(_id_counter):07d}",
        "application_id": application_id,
        "status": status,
        "status_at": at(event_time),
        "decision_outcome": outcome,
        "decline_reason_code": reason,
        "event_source": "portal",
        "loaded_at": at(event_time or "05-01"),
    } | overrides


def make_product(product_type: str = "bike_loan", **overrides) -> dict:
    return {
        "product_type": product_type,
        "product_name": "Bike Loan",
        "product_category": "unsecured",
        "min_amount": 100,
        "max_amount": 5000,
        "is_active": True,
    } | overrides


def make_message(message_id: int, payload: dict | str | None) -> dict:
    """Build a bus message from an event dict (serialized as JSON) or a raw text payload."""
    if isinstance(payload, dict):
        fields = {name: value for name, value in payload.items() if name != "loaded_at"}
        payload = json.dumps(fields, default=datetime.isoformat)
    return {"message_id": message_id, "published_at": at("07-01"), "payload": payload}


def make_df(spark: SparkSession, table: raw.InputTable, rows: Rows) -> DataFrame:
    return create_literal_df(spark, rows, table.schema)


def make_raw_tables(
    spark: SparkSession, applications: Rows, events: Rows, products: Rows | None = None
) -> raw.RawTables:
    return raw.RawTables(
        make_df(spark, raw.APPLICATIONS, applications),
        make_df(spark, raw.STATUS_EVENTS, events),
        make_df(
            spark, raw.PRODUCTS, [make_product()] if products is None else products
        ),
    )


def append_input_file(data_dir: Path, table: raw.InputTable, rows: Rows) -> str:
    """Append a Parquet file to an input table and return the data directory."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"{next(_id_counter):07d}.parquet")
    return str(data_dir)


def write_tables(data_dir: Path, tables: dict[raw.InputTable, Rows]) -> str:
    """Write all input tables. Any table missing from `tables` is written with no rows."""
    for table in INPUT_TABLES:
        append_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


class AdversarialDataset:
    """Generate random tables with many ties, nulls, duplicates and boundary values.

    Keys are deliberately skewed: one application has about a third of the events, and one
    applicant has about a third of the applications.
    """

    ANCHORS = (
        "01-01",
        "02-01",
        "03-09 02:00",
        "05-18",
        "05-29",
        "06-01",
        "06-03 09:00",
        "06-17",
    )
    OFFSETS = (
        *(timedelta(microseconds=n) for n in (-1, 0, 0, 1)),
        *(timedelta(minutes=n) for n in (-10, 5, 6, 10, 20, 59)),
        *(timedelta(days=n) for n in (-3, -0.25, 1, 7, 14)),
    )
    STATUSES = (
        *(
            "SUBMITTED",
            " submitted ",
            "Underwriting",
            "UNDERWRITING",
            "OFFER_PRESENTED",
        ),
        *("DECISIONED", "decisioned ", "DECISIONED", "DECISIONED", "FUNDED", "funded"),
        *("WITHDRAWN", "EXPIRED", "\tFUNDED", "révisé", "", "  ", None),
    )
    OUTCOMES = (
        "APPROVED",
        " approved",
        "DECLINED",
        "declined ",
        "MAYBE",
        "",
        " ",
        None,
    )
    CHANNELS = (
        "web",
        " WEB ",
        "Mobile",
        "branch",
        "partner",
        "KIOSQUE É",
        "web\t",
        "",
        None,
    )
    PRODUCTS = (
        "bike_loan",
        " BIKE_LOAN",
        "van_loan",
        "closed_loan",
        "unknown",
        "",
        None,
    )
    AMOUNTS = (
        None,
        "-1",
        "0",
        "99.999",
        "100",
        "5000",
        "5000.001",
        "999999999999999.999",
    )
    ATTRIBUTES = (
        *(
            None,
            "",
            "{}",
            " { } ",
            "[]",
            '"text"',
            '{"bureau_score": 7',
            '{"a": 1} tail',
        ),
        '{"bureau_score": 700, "annual_income": 40000, "employment": "salaried"}',
        '{"bureau_score": "700", "collateral_type": 7, "referrer": "none"}',
        '{"bureau_score": 7.0, "collateral_type": "v\\u00e9lo \\"X\\"", "Referrer": {"code": "a"}}',
        '{"bureau_score": 9223372036854775808, "referrer": {"code": 1, "code": "b"}, "": null}',
        '{"bureau_score": 1, "bureau_score": null, "note": {"bureau_score": 5}}',
        '{"annual_income": 1e300, "bureau_score": -5, "resubmits": 3}',
        '{"\\u0072esubmits": "LN-0000000043"}',
    )

    def __init__(self, seed: int, applications: int = 150) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.ids = [f"LN-{number:010d}" for number in range(42, 42 + applications)]

    def tables(self) -> dict[raw.InputTable, Rows]:
        size = len(self.ids)
        events = self._with_copies([self._event() for _ in range(5 * size)])
        corrections = [
            self._application(self.pick(self.ids[::5]))
            | {
                "correction_id": correction_id,
                "corrected_at": at(self.pick(self.ANCHORS)),
            }
            for correction_id in range(size // 2)
        ]
        return {
            raw.APPLICATIONS: [
                self._application(app_id) for app_id in self.ids[: size * 9 // 10]
            ],
            raw.STATUS_EVENTS: events,
            raw.PRODUCTS: self._products(),
            raw.CORRECTIONS: self._with_copies(corrections),
            raw.MESSAGES: self._messages(events),
            raw.EXPORT_LINES: self._export_lines(),
            raw.WEB_EVENTS: [self._web_event() for _ in range(4 * size)],
            raw.ORDERS: [{"o_orderdate": self._maybe_time()} for _ in range(4 * size)],
            raw.ORDER_LINES: [
                {"l_shipdate": self._maybe_time()} for _ in range(4 * size)
            ],
        }

    def _time(self) -> datetime:
        return at(self.pick(self.ANCHORS)) + self.pick(self.OFFSETS)

    def _maybe_time(self) -> datetime | None:
        return self._time() if self.random.random() < 0.9 else None

    def _with_copies(self, rows: Rows) -> Rows:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 5)
            + rows[:1] * (len(rows) // 10)
        )
        self.random.shuffle(rows)
        return rows

    def _application(self, application_id: str | None) -> dict:
        amount = self.pick(self.AMOUNTS)
        resubmission = json.dumps({"resubmits": self.pick(self.ids[:30])})
        return {
            "application_id": application_id,
            "applicant_id": self.pick(
                ("regular", self.pick("abcdefgh"), self.pick((None, "")))
            ),
            "product_type": self.pick(self.PRODUCTS),
            "channel": self.pick(self.CHANNELS),
            "requested_amount": amount and Decimal(amount),
            "created_at": self._maybe_time(),
            "attributes": self.pick(
                (self.pick(self.ATTRIBUTES), resubmission, resubmission)
            ),
            "loaded_at": self._time(),
        }

    def _event(self) -> dict:
        status_at = self._maybe_time()
        random_app_id = self.pick([*self.ids, None])
        return {
            "event_id": f"{self.pick('aBé')}{self.random.getrandbits(40)}",
            "application_id": self.pick((self.ids[0], random_app_id, random_app_id)),
            "status": self.pick(self.STATUSES),
            "status_at": status_at,
            "decision_outcome": self.pick(self.OUTCOMES),
            "decline_reason_code": self.pick(
                ("income", " INCOME ", "Thin file", "", None)
            ),
            "event_source": self.pick(("portal", "Portal ", "ledger", "", None)),
            "loaded_at": self.pick((status_at or self._time(), self._time()))
            - self.pick(self.OFFSETS),
        }

    def _products(self) -> Rows:
        return [
            make_product("bike_loan"),
            make_product(
                "Bike_Loan ", product_name='Bike "Plus", new', min_amount=None
            ),
            make_product(
                "van_loan", product_category=None, max_amount=None, is_active=None
            ),
            make_product("closed_loan", product_name=None, is_active=False),
        ]

    def _messages(self, events: Rows) -> Rows:
        new_events = [self._event() for _ in self.ids]
        conflicting_events = [
            self._event() | {"event_id": row["event_id"]} for row in new_events[::4]
        ]
        edge_cases = (
            *(None, "", "[]", "not json", '{"event_id": "cut', '{"event_id": "x"} {}'),
            *(
                {"event_id": ""},
                {"event_id": 5},
                {"Event_Id": "x"},
                {"event_id": "bare"},
            ),
            {"event_id": "x", "status": ["FUNDED"]},
            '{"event_id": 1, "event_id": "twice", "extra": {"status": 1}}',
            *(
                {
                    "event_id": timestamp,
                    "application_id": self.ids[1],
                    "status_at": timestamp,
                }
                for timestamp in (
                    *(
                        "2025-02-29T10:00:00",
                        "2025-06-01 10:00:00",
                        "2025-06-01T24:00:00",
                    ),
                    *(
                        "2025-06-01T10:00:60",
                        "2025-06-01T10:00:00Z",
                        "2025-06-01T10:00:00.",
                    ),
                    *(
                        "2025-06-01T10:00:00.1234567",
                        "2025-06-01T10:00:00.12",
                        "2025-06-01",
                    ),
                )
            ),
        )
        payloads = self._with_copies(
            [*new_events, *conflicting_events, *events[:40], *edge_cases]
        )
        return [
            make_message(message_id, payload)
            for message_id, payload in enumerate(payloads)
        ]

    def _export_lines(self) -> Rows:
        ids = [*self.ids[:40], None]
        rows_by_table = {
            "applications": [self._application(self.pick(ids)) for _ in range(90)],
            "status_events": [
                self._event() | {"event_id": self.pick((None, "a", "b"))}
                for _ in range(500)
            ],
            "products": self._products() * 3,
            "invoices": self._products(),
        }
        lines = [("products", "empty.csv", 1, "header")]
        for target_table, rows in rows_by_table.items():
            for index, row in enumerate(rows):
                text = self._damaged(
                    ",".join(_format_csv_field(row[name]) for name in list(row)[:7])
                )
                lines.append(
                    (target_table, f"part-{index % 2}.csv", index // 2 + 1, text)
                )
        self.random.shuffle(lines)
        columns = ("line_id", "target_table", "file_name", "line_no", "line_text")
        return [
            dict(zip(columns, (line_id, *line), strict=True))
            for line_id, line in enumerate(lines)
        ]

    def _damaged(self, line: str) -> str | None:
        if self.random.random() < 0.75:
            return line
        offset = self.random.randrange(len(line))
        corrupted = line[:offset] + self.pick('", 9\\') + line[offset:]
        return self.pick(
            (None, "", line[:offset], line + ",", corrupted, corrupted, corrupted)
        )

    def _web_event(self) -> dict:
        return {
            "event_id": self.pick((1, 2)),
            "ts": self._maybe_time(),
            "user_id": self.pick((1, 2, 3, None)),
            "event_type": self.pick(
                ("signup", " View", "CLICK ", "purchase", "error", "", None)
            ),
        }


def _format_csv_field(value: object) -> str:
    if isinstance(value, datetime):
        return value.isoformat(timespec="seconds")
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '""') + '"'
        if value == "" or set(text) & set('",')
        else text
    )
