"""Tests for reports and fraud signals, using small inputs and hand-computed expected results."""

from datetime import date

from tests.support import (
    assert_same_rows,
    seconds_after_noon,
    frame,
    payment,
    create_reviews_df,
    collect_sorted_rows,
    create_df_from_tuples,
)
from txrisk.analytics import (
    addresses,
    adjustments,
    blocklists,
    cohorts,
    settlement,
    users,
)
from txrisk.analytics.rule_mining import mine_rules
from txrisk.models.fraud import FraudModel
from txrisk.operators.parsing import filter_with_event_time
from txrisk.schema import ADJUSTMENT_SCHEMA, FX_RATE_SCHEMA

HOUR, DAY = 3600, 86_400
NAN = float("nan")


def create_eur_rates_df(spark, *rates: tuple[float, float]):
    return create_df_from_tuples(
        spark,
        FX_RATE_SCHEMA,
        [("EUR", seconds_after_noon(seconds), rate) for seconds, rate in rates],
    )


def test_late_review_does_not_restate_closed_ledger_day(spark):
    payments_df = frame(spark, [payment("t"), payment("cleared", amount=0.1)])
    reviews = [("t", True, HOUR), ("t", True, 20 * DAY), ("t", False, 21 * DAY)]
    reviews_df = create_reviews_df(
        spark, *reviews, ("t", None, 22 * DAY), ("cleared", False, DAY)
    )
    assert_same_rows(
        settlement.settlement_ledger(payments_df, reviews_df),
        [
            ("m", "USD", date(2026, 3, 2), 2, 10.1, 1, 10.0, 0, 0.0, 0, 0.1),
            ("m", "USD", date(2026, 3, 23), 0, 0.0, 0, 0.0, 1, 10.0, 0, 10.1),
        ],
    )


def test_ledger_books_large_amounts_and_counts_unbookable_payments(spark):
    payments_df = frame(
        spark, [payment("huge", amount=1e25), payment("absurd", amount=1e300)]
    )
    ledger_df = settlement.settlement_ledger(
        payments_df, create_reviews_df(spark, ("absurd", True, 0))
    )
    totals_df = ledger_df.select(
        "transaction_count", "takings", "unbookable_count", "balance"
    )
    assert collect_sorted_rows(totals_df) == [(1, 1e25, 1, 1e25)]


def test_fraud_label_matures_at_first_review_of_final_verdict(spark):
    reviews_df = create_reviews_df(
        spark,
        *[("confirmed twice", True, HOUR), ("confirmed twice", True, 20 * DAY)],
        *[
            ("wavering", True, HOUR),
            ("wavering", False, 2 * DAY),
            ("wavering", True, 8 * DAY),
        ],
        *[("cleared", True, HOUR), ("cleared", False, DAY)],
    )
    txn_ids = ["confirmed twice", "wavering", "cleared", "unreviewed"]
    maturity_df = cohorts.label_maturity(
        frame(spark, list(map(payment, txn_ids))), reviews_df
    )
    assert collect_sorted_rows(maturity_df) == [(date(2026, 3, 2), 4, 3, 2, 1, 1, 2)]


def test_structuring_alert_requires_small_payments_within_24_hours(spark):
    rows = [
        payment("a", amount=600.0),
        payment("b", HOUR, amount=200.0, currency="EUR"),
    ]
    rows += [
        payment("c", 2 * HOUR, amount=0.01),
        payment("open", 3 * HOUR, amount=1000.0),
    ]
    rows += [payment("d", s, amount=999.0, user_id="patient") for s in (0, DAY)]
    alerts_df = users.structuring_alerts(
        frame(spark, rows), create_eur_rates_df(spark, (0, 2.0))
    )
    assert collect_sorted_rows(alerts_df) == [
        ("u", date(2026, 3, 2), seconds_after_noon(HOUR), 2, 1000.01)
    ]


def test_blocklist_only_blocks_payments_after_fraud_report(spark):
    seconds_by_id = {
        "reported": 0,
        "too soon": 10,
        "fraud": 11,
        "genuine": 12,
        "unreviewed": 99,
    }
    rows = [
        payment(txn_id, s, merchant_id="", ip_address=None)
        for txn_id, s in seconds_by_id.items()
    ]
    reviews_df = create_reviews_df(
        spark, ("reported", True, 10), ("fraud", True, 50), ("genuine", False, 50)
    )
    assert collect_sorted_rows(blocklists.backtest(frame(spark, rows), reviews_df)) == [
        ("user_id", 1, 1, 3, 1, 1, 0.5),
        ("user_id", 2, 1, 1, 0, 0, None),
    ]


def test_returning_to_previous_ip_address_starts_new_version(spark):
    ip_addresses = ["home", None, "home", "work", "", "home"]
    rows = [
        payment(f"t{n}", n, ip_address=address)
        for n, address in enumerate(ip_addresses)
    ]
    assert collect_sorted_rows(addresses.address_history(frame(spark, rows))) == [
        ("u", 1, "home", seconds_after_noon(0), seconds_after_noon(3), 2),
        ("u", 2, "work", seconds_after_noon(3), seconds_after_noon(5), 1),
        ("u", 3, "home", seconds_after_noon(5), None, 1),
    ]


def test_reconciliation_assigns_each_adjustment_status(spark, tmp_path):
    cases = [
        (("t", "refund", 1.005, -1), (101, "before_payment")),
        (("t", "Refund", 1.0, 0), (None, "invalid")),
        (("t", "chargeback", 8.99, 1), (1000, "matched")),
        (("t", "refund", 0.01, 1), (1001, "over_returned")),
        (("t", "chargeback_reversal", 8.99, 2), (102, "matched")),
        (("t", "chargeback_reversal", 0.01, 3), (101, "excess_reversal")),
        (("lost", "refund", 1.0, 0), (100, "no_payment")),
        (("lost", "refund", 1e12, 0), (None, "invalid")),
        (("unpriced", "refund", 50.0, -9), (5000, "matched")),
        (("huge", "refund", 50.0, 0), (5000, "matched")),
    ]
    rows = [
        (n, *inputs[:3], seconds_after_noon(inputs[3]))
        for n, (inputs, _) in enumerate(cases)
    ]
    payments = [payment("t"), payment("unpriced", amount=NAN, timestamp="")]
    payments.append(payment("huge", amount=1e300))
    exceptions_dir = str(tmp_path / "exceptions")
    adjustments_df = create_df_from_tuples(spark, ADJUSTMENT_SCHEMA, rows * 2)
    reconciled_df = adjustments.reconcile_and_write_exceptions(
        adjustments_df, frame(spark, payments), exceptions_dir
    )
    outcomes_df = reconciled_df.select("adjustment_id", "returned_cents", "status")
    assert collect_sorted_rows(outcomes_df) == [
        (n, *expected) for n, (_, expected) in enumerate(cases)
    ]
    assert_same_rows(
        spark.read.parquet(exceptions_dir), reconciled_df.filter("status != 'matched'")
    )


def test_rule_mining_returns_only_minimal_rules(spark):
    def make_payments(id_prefix: str, count: int, **fields) -> list[dict]:
        return [
            payment(f"{id_prefix}{n}", ip_address=None, **fields) for n in range(count)
        ]

    fraudulent = make_payments("a", 5, merchant_id="shady") + make_payments(
        "b", 5, currency="EUR", amount=1000.0
    )
    legitimate = (
        make_payments("c", 6, currency="EUR")
        + make_payments("d", 6, amount=1000.0)
        + make_payments("e", 9)
    )
    unreviewed = make_payments("f", 2, merchant_id="shady", timestamp=None)
    reviews = [
        (row["transaction_id"], row in fraudulent, 0) for row in fraudulent + legitimate
    ]
    rules_df = mine_rules(
        frame(spark, fraudulent + legitimate + unreviewed),
        create_reviews_df(spark, *reviews),
    )
    merchant_rule = ("shady", None, None, None, None, 7, 5, 5)
    assert_same_rows(
        rules_df, [merchant_rule, (None, None, "EUR", None, 1000, 5, 5, 5)]
    )


def test_model_trained_on_single_class_learns_only_class_prior(spark, tmp_path):
    payments_df = frame(spark, [payment("a"), payment("b", amount=500.0)])
    FraudModel.train(
        payments_df,
        create_reviews_df(spark, ("a", False, 0), ("b", False, 0)),
        str(tmp_path),
    )
    model = FraudModel.load(spark, str(tmp_path))
    assert not any(model.weights().values())
    assert_same_rows(
        model.score(filter_with_event_time(payments_df)).select("fraud_score"),
        [(0.25,), (0.25,)],
    )
