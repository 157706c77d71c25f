"""Small datasets with higher rates of ties, duplicates, nulls and hot keys than real data.

All data here, including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import arrow_table
from txrisk.monitoring.counters import WRITTEN_BYTES
from txrisk.sources.datasets import DATASET_SCHEMAS

NAN, INF = float("nan"), float("inf")
START = datetime(2026, 3, 7, 22, tzinfo=UTC)
INVALID_TIMESTAMPS = [
    None,
    "",
    "2026-02-30T10:00:00Z",
    "2026-03-07T24:00:00Z",
    "2026-03-07T22:00:00",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[1]",
    b"words",
    b'{"transaction_id":"t1',
    b"\xff\xe2\x82 lost",
]


def write_datasets(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each dataset as Parquet in ``data_dir``; those missing from ``tables`` are empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class DirtyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.choose = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        payments = [self.payment(f"t{i}") for i in range(1500)]
        records = self.records(payments)
        raw_payloads = [r["value"] for r in records[::2]] + [
            self.value(payments) for _ in range(400)
        ]
        decoded_payloads = [
            None if value is None else value.decode(errors="replace")
            for value in raw_payloads
        ]
        return {
            "payments": payments,
            "gateway_events": self.with_repeats([self.event() for _ in range(300)]),
            "broker_records": records,
            "bronze_payloads": self.with_repeats(
                [{"json_payload": payload} for payload in decoded_payloads]
            ),
            "consumer_commits": self.with_repeats(
                [self.commit(records) for _ in range(150)]
            ),
            "metric_samples": self.with_repeats(self.samples()),
            "fraud_reviews": self.with_repeats([self.review(i) for i in range(300)]),
            "fx_rates": self.with_repeats([self.quote() for _ in range(40)]),
            "erasure_requests": self.with_repeats([self.request(i) for i in range(20)]),
            "payment_adjustments": self.with_repeats(
                list(map(self.adjustment, range(600)))
            ),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 10)

    def skewed(self, prefix: str, cardinality: int, edge_cases: list) -> str | None:
        """Sample a skewed key: about 35% of samples are one hot key and 10% are edge cases."""
        draw = self.random.random()
        if draw < 0.1:
            return self.choose(edge_cases)
        return f"{prefix}{0 if draw < 0.45 else self.random.randrange(cardinality)}"

    def instant(self) -> datetime:
        """Sample a coarse-grained datetime so ties and exact window boundaries are common."""
        days = self.choose([0, 0, 0, 0, -1, -1, -2, -7, -8, -14])
        return START + timedelta(
            days=days, minutes=self.choose([0, self.random.randrange(240)])
        )

    def timestamp(self) -> str | None:
        if self.random.random() < 0.05:
            return self.choose(
                [
                    *INVALID_TIMESTAMPS,
                    "1969-12-31T23:59:59.5Z",
                    "2036-01-01T05:45:00+05:45",
                ]
            )
        return (
            self.instant() + timedelta(microseconds=self.choose([0, 0, 0, 1]))
        ).isoformat()

    def payment(self, transaction_id: str | None) -> dict:
        base_amount = self.random.randrange(1, 9000) / 100
        return {
            "transaction_id": transaction_id,
            "user_id": self.skewed("n", 60, [None, "", "N0", "n0 "]),
            "amount": self.choose(
                [base_amount] * 30 + [9.99] * 8 + [base_amount * 100, NAN, INF]
            ),
            "currency": self.choose(["USD", "USD", "EUR", "JPY"]),
            "merchant_id": self.skewed("n", 14, [None, "", "é😀"]),
            "timestamp": self.timestamp(),
            "ip_address": self.skewed(
                "10.0.0.", 3000, [None, "", " 10.0.1.7, 10.0.0.0", "::1"]
            ),
        }

    def event(self) -> dict:
        event = self.payment(self.skewed("t", 3000, [None, None, "", "T0"]))
        if self.random.random() < 0.2:
            event["amount"] = self.choose([None, 0.0, -0.0, -5.0, -INF])
        if self.random.random() < 0.1:
            event["currency"] = self.choose([None, None, None, "", "usd"])
        return event

    def value(self, payments: list[dict]) -> bytes | None:
        draw = self.random.random()
        if draw < 0.15:
            return self.choose(MALFORMED_PAYLOADS + [b"words"] * 10)
        event = self.choose(payments) if draw < 0.25 else self.event()
        overrides = self.choose(
            [{}] * 8 + [{"amount": "12.5"}, {"merchant_id": {"a": 1}}, {"tag": []}]
        )
        payload = json.dumps(
            {**event, **overrides}, indent=self.choose([None, 1]), ensure_ascii=False
        )
        return (payload + self.choose(["", "", " ack"])).encode()

    def records(self, payments: list[dict]) -> list[dict]:
        """Generate broker records whose offsets have gaps and are not in timestamp order."""
        return [
            {
                "topic": self.choose(
                    ["live_transactions"] * 5 + ["sandbox_transactions"]
                ),
                "partition_id": self.choose([0, 0, 0, 0, 1, 2]),
                "record_offset": 2**32 - 500 + offset,
                "record_ts": START + timedelta(minutes=self.random.randrange(240)),
                "key": self.choose([None, b"", b"a", b"a", b"a", b"b", b"\xff"]),
                "value": self.value(payments),
            }
            for offset in self.random.sample(range(1000), 900)
        ]

    def commit(self, records: list[dict]) -> dict:
        return {
            "consumer_group": self.choose(["audit", "Audit", "", "a/b=c"]),
            "topic": self.choose(records)["topic"],
            "partition_id": self.random.randrange(4),
            "committed_offset": self.choose(records)["record_offset"]
            + self.choose([0, 1, 600]),
            "committed_at": START
            + timedelta(minutes=10 * self.random.randrange(-2, 26)),
        }

    def samples(self) -> list[dict]:
        rows = []
        for metric, node in [
            (WRITTEN_BYTES, "a"),
            (WRITTEN_BYTES, "b"),
            ("other", "a"),
        ]:
            series_labels = {
                "metric_name": metric,
                "broker_node": node,
                "topic": "t",
                "partition_id": 0,
            }
            scraped_at, total = START, 0.0
            for _ in range(150):
                scraped_at += timedelta(
                    seconds=self.choose([15] * 8 + [1, 7.5, 14.25, 60, 61, 400])
                )
                total = self.choose([total + 900] * 8 + [total, 40.0, -5.0])
                value = self.choose([total] * 15 + [None, NAN, INF])
                rows.append(
                    {**series_labels, "scraped_at": scraped_at, "sample_value": value}
                )
        return rows

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "transaction_id": self.skewed("t", 300, ["unknown"]),
            "is_fraud": self.choose([True, False, False, False, False, None]),
            "reviewed_at": START + timedelta(days=self.random.randrange(3)),
        }

    def quote(self) -> dict:
        return {
            "currency": self.choose(["EUR", "EUR", "EUR", "JPY", "USD"]),
            "valid_from": self.instant(),
            "usd_per_unit": self.choose(
                [self.random.random()] * 4 + [None, 0.0, NAN, INF]
            ),
        }

    def request(self, request_id: int) -> dict:
        user_id = self.choose(
            [None, "", "n0 ", "nobody", *(f"n{n}" for n in range(1, 12))]
        )
        return {
            "request_id": request_id,
            "user_id": user_id,
            "requested_at": self.instant(),
        }

    def adjustment(self, adjustment_id: int) -> dict:
        kinds = ["refund", "chargeback", "chargeback_reversal"] * 4 + [None, "REFUND"]
        return {
            "adjustment_id": adjustment_id,
            "transaction_id": self.skewed("t", 200, ["unknown"]),
            "kind": self.choose(kinds),
            "amount": self.choose(
                [9.99, 1.005, 0.001, 30.0] * 4 + [None, 0.0, -1.0, NAN, 1e12]
            ),
            "booked_at": self.instant() + timedelta(days=self.choose([0, 20])),
        }
