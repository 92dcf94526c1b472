"""Generate a small random shop dataset with many ties, nulls, duplicates, boundary values and hot keys.

All messages and malformed JSON are synthetic test data.
"""

import datetime as dt
import json
import random
from decimal import Decimal

from tillwatch import rules
from tillwatch.sources.schemas import REPORT_MEASURES, TRANSACTION_FIELDS

HOUSE_ORDER = 1

_DAYS = ["01-31", "02-29", "03-01", "03-10", "03-28", "03-29", "03-31"]
_DAYS += [f"04-{day:02d}" for day in (1, 4, 5, 9, 10, 11, 11, 12, 12, 12, 13)]
_CLOCKS = ["02:30", "10:00", "10:00", "11:00", "21:30", "23:50"]
_SECONDS_LATER = [
    0,
    0,
    0,
    0.5,
    60,
    60.000001,
    599,
    600,
    1200,
    1200.5,
    1259,
    1260,
    2400,
    90_000,
]
_AMOUNTS = [
    "5",
    "5",
    "9.99",
    "10",
    "10.01",
    "12.50",
    "25",
    "25",
    "50",
    "50",
    "120",
    "0",
    "-5",
]
_AMOUNTS += ["9999999999999999.99"]
_METHODS = [
    "Visa",
    "Visa",
    "PayPal",
    "x-PAYPAL",
    "applepay",
    "Apple Pay",
    "ApplePay paypal",
    None,
]
_MESSAGES = [
    "Approved",
    "Declined: code 51",
    " DECLINED:\tcode 05\n",
    "Suspected FRAUD",
    "ＦＲＡＵＤ Über",
    "",
    None,
]
_LAG_HOURS = [0, 0, 0, -1, -1.01, 3, 24, 24.01, 200]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, deterministically for a given seed."""
    rng = random.Random(seed)
    transactions = _generate_log_rows(rng)
    gateway_rows = _generate_gateway_rows(rng, transactions)
    hot_token = next(row["token"] for row in gateway_rows if row["token"])
    for row in transactions[::15]:
        row["token"] = hot_token
    order_ids = [None, HOUSE_ORDER, *range(100, 330)]
    return {
        "payment_transactions": transactions,
        "gateway_report": gateway_rows,
        "shop_orders": [
            {"order_id": order_id, "site_part": rng.choice([1, 1, 2, 10, 12, None])}
            for order_id in rng.choices(order_ids, k=330)
        ],
        "recurring_orders": [
            {"order_id": order_id, "attempts": rng.choice([1, 1, 1, 2, 3, 0, None])}
            for order_id in rng.choices(order_ids, k=260)
        ],
        "transaction_changes": _generate_change_rows(rng, transactions),
        "gateway_export": _generate_export_rows(rng, gateway_rows),
        "decline_reviews": [
            {"review_id": review_id, "token": row["token"], "cause": cause}
            for review_id, row in enumerate(rng.choices(gateway_rows, k=400))
            for cause in [
                rng.choice(["issuer", "fraud_rule", "processor", "Issuer", None])
            ]
        ],
        "saved_reports": _generate_saved_reports(rng),
    }


def _maybe_null(rng: random.Random, value, null_rate: float = 0.04):
    return None if rng.random() < null_rate else value


def _generate_log_rows(rng: random.Random) -> list[dict]:
    rows = []
    for order_id in [*range(100, 320), *[HOUSE_ORDER] * 110, *[None] * 12]:
        start = dt.datetime.fromisoformat(
            f"2024-{rng.choice(_DAYS)} {rng.choice(_CLOCKS)}"
        )
        txn_types = rng.choice([[0], [7, 7, 0], [7, 0, 0, 1, 9]])
        default_method = rng.choice(_METHODS)
        for _ in range(rng.randint(1, 8)):
            txn_time = start + dt.timedelta(seconds=rng.choice(_SECONDS_LATER))
            reuse_token = rows and rng.random() < 0.06
            rows.append(
                {
                    "txn_id": f"{rng.choice('aZé')}{rng.randrange(100)}-{len(rows)}",
                    "order_id": order_id,
                    "txn_time": _maybe_null(rng, txn_time),
                    "txn_type": _maybe_null(rng, rng.choice(txn_types)),
                    "amount": _maybe_null(rng, Decimal(rng.choice(_AMOUNTS))),
                    "is_successful": rng.choice(
                        [True, True, False, False, False, None]
                    ),
                    "ec_type": (
                        default_method if rng.random() < 0.7 else rng.choice(_METHODS)
                    ),
                    "token": (
                        rng.choice(rows)["token"]
                        if reuse_token
                        else _maybe_null(rng, f"k{len(rows)}", 0.2)
                    ),
                    "loaded_at": txn_time + dt.timedelta(hours=rng.choice(_LAG_HOURS)),
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_gateway_rows(rng: random.Random, transactions: list[dict]) -> list[dict]:
    rows = [
        {
            "token": row["token"] if rng.random() < 0.97 else f"K{rng.randrange(99)}",
            "gateway_succeeded": rng.choice(
                ["True", "False", "False", "true", "True ", "", None]
            ),
            "message": rng.choice(_MESSAGES),
            "gateway_sub_type": rng.choice(
                [*[None] * 12, *rules.STAGES, "", "capture_full"]
            ),
            "gateway_order_type": rng.choice(
                [None, None, None, "BUY", "SUB", "TRY", "buy"]
            ),
            "loaded_at": row["loaded_at"] + dt.timedelta(hours=rng.choice(_LAG_HOURS)),
        }
        for row in transactions
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2, 3]))
    ]
    return rows + rng.choices(rows, k=60)


def _generate_change_rows(rng: random.Random, transactions: list[dict]) -> list[dict]:
    target_ids = (
        [row["txn_id"] for row in transactions[:60]]
        + ["new-1", "new-2"]
        + [transactions[0]["txn_id"]] * 30
    )
    rows = []
    for change_id in range(200):
        op, source = rng.choice("IUUUDu"), rng.choice(transactions)
        fields = (
            {} if op == "D" else {name: source[name] for name in TRANSACTION_FIELDS}
        )
        changed_at = dt.datetime(2024, 4, 15, rng.randrange(24))
        change = {"change_id": change_id, "txn_id": rng.choice(target_ids), "op": op}
        rows.append(change | fields | {"changed_at": changed_at})
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def _generate_export_rows(rng: random.Random, gateway_rows: list[dict]) -> list[dict]:
    rows = []
    for line_id, source in enumerate(rng.choices(gateway_rows[:80], k=150)):
        fields = {
            "Message": rng.choice(_MESSAGES),
            "token": rng.choice([source["token"]] * 8 + ["", 17]),
            "Succeeded": rng.choice(["True", "False", True, None]),
            "Metadata_sub_transaction_type": rng.choice(rules.STAGES),
            "Metadata_order_type": rng.choice(["BUY", "SUB"]),
            "extra": {"token": "nested"},
        }
        line = json.dumps(
            {key: value for key, value in fields.items() if rng.random() < 0.9}
        )
        raw_line = rng.choice(
            [line] * 12 + [line[:-9], f"[{line}]", line + " x", "", None]
        )
        rows.append(
            {"line_id": line_id, "loaded_at": source["loaded_at"], "raw_line": raw_line}
        )
    return rows


def _generate_saved_reports(rng: random.Random) -> list[dict]:
    def random_measure(name: str):
        valid_value = (
            rng.randrange(20_000)
            if name.endswith("Total")
            else rng.randrange(7600, 8001, 5) / 100
        )
        return rng.choice([valid_value] * 20 + [None, "n/a", "77.5", 80, 12.0, True])

    rows = []
    for run_id in range(60):
        labels = [
            rng.choice([p.label] * 14 + [p.name, p.label.lower()])
            for p in rules.PERIODS
        ]
        labels += rng.choice(
            [[], [], [rules.YESTERDAY.name], ["P0. Last year"], [4, None]]
        )
        rng.shuffle(labels)
        records = [
            {"Period": label} | {m: random_measure(m) for m in REPORT_MEASURES}
            for label in labels
        ]
        payload = json.dumps(records, indent=rng.choice([None, 2]))
        invalid_payloads = [
            payload[:-40],
            json.dumps(records[0]),
            json.dumps([*records, 1]),
            "[]",
            None,
        ]
        rows.append(
            {
                "run_id": run_id,
                "storefront_id": rng.randrange(3),
                "report_date": dt.date(2023, 12, rng.randint(1, 5)),
                "saved_at": dt.datetime(2023, 12, 6, rng.randrange(3)),
                "payload": rng.choice([payload] * 15 + invalid_payloads),
            }
        )
    return rows
