"""Generators for small input tables of edge-case values. All names, accounts and malformed strings are synthetic."""

import json
import random
from datetime import datetime, timedelta
from thinfile.schemas import DOUBLE, PROFILE_SCHEMA

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
KELVIN = "\N{KELVIN SIGN}"
TRADER_USER_ID = 2**62 + 1
USER_IDS = [-3, 0, *range(10, 48), TRADER_USER_ID]
BASE_TIMESTAMP = datetime(2025, 1, 1)

MERCHANTS = [
    ("Salary Credit", "income", "income"),
    ("Business Payout", "income", "income"),
    ("No Salary", "income", None),
    ("Gas Bill", "utility", "utility"),
    ("Utility Bill", "utility", None),
    ("Kettle", "food", "food"),
    ("Kettle Films", "ott", "ott"),
    ("a.b(c", None, "savings"),
    ("Wheels", "ride_hailing", "ride_hailing"),
    ("Loan EMI Payment", "loan_emi", "loan_emi"),
    ("BNPL Repayment", "bnpl_emi", "bnpl_emi"),
    ("Course", "skill_spend", "skill_spend"),
    ("Bazaar", "shopping", "misc_debit"),
    ("Medical", "medical", "misc_debit"),
    ("Income Tax Payment", None, "tax"),
]
TAXONOMY = [
    dict(zip(("description", "category", "statement_category"), merchant))
    for merchant in MERCHANTS
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    '"',
    '""',
    'a "b", c',
    "back\\",
    "\\N",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#x",
    "दुकान",
]

_VALUES_BY_COLUMN = {
    "monthly_income_rs": [
        -1.0,
        0.0,
        20000.0,
        20000.5,
        30000.0,
        50000.0,
        70000.0,
        90000.0,
    ],
    "age": [17, 18, 25, 26, 35, 50, 66, 67],
    "gender": ["Female", "Female", "Female", "Male", "male", " Male", "", "`a.b`"],
    "income_stability_type": ["Stable", "Variable", "Highly Variable", "stable"],
    "app_diversity": [0, 9, 10, 24, 25],
    "employment_tenure": [-2.0, 0.25, 24.0, 24.75, 900.0],
    "skill_spend": [0.0, 999.99, 1000.0],
    "earner_density": [1, 2, 3],
    "loan_default": [0, 0, 0, 1, 1, 2],
    "loan_repaid": [0, 1, 1, None, None, -1],
    "is_live_user": [0] * 19 + [1],
}
_FRACTIONS = [0.0, 0.12, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.5, 1.51]

_NARRATIONS = [
    "NEFT SALARY CREDIT",
    "UPI:123:kettle@bank order",
    "KETTLE FILMS",
    f"{KELVIN}ettle",
    "wheels course bazaar",
    "Loan  EMI\tPayment",
    f"BNPL{NO_BREAK}Repayment",
    "upi:1:x UPI::y UPI:UPI:1:2: @ z@é_9.in a@कि",
    "@only",
    'A.B(C "quoted", comma\\',
    "",
]
_AMOUNTS = [
    "0.00",
    "0.00",
    "-",
    "500",
    "1,250.00",
    "1000.00",
    "90.00Cr",
    "-5.5",
    "0.001",
    "1e3",
    ".5",
    "5.",
    "१२",
]
_VALID_DATES = ["05-01-2025", "06-01-2024", "29-02-2024", "10-10-1582"]
_DATE_STRINGS = [
    *_VALID_DATES,
    "29-02-2025",
    "05-01-2025x",
    " 05-01-2025",
    "01-01-0000",
]
_HEADERS = [
    "Name\nTest Holder\nAccount Number 000111222\nIFSC Code\nTEST0000001\n",
    "Branch Name \r\nNowhere\r\nName\r\nOther Holder\r\nACCOUNT NUMBER\r\n0042\r\nIFSC Code \r\nTÉST_2-x\r\n",
    f"Name{NO_BREAK}\n\n {WIDE_SPACE}Padded Holder\x85\naccount number १२३\nIFSC code\nlower\n",
    "NAME: nobody\n",
]

MALFORMED_PAYLOADS = [
    None,
    "",
    f" {NO_BREAK}\n",
    "{}",
    " {\n} ",
    "null",
    "5",
    '"text"',
    '[{"monthly_income_rs": 1}]',
    "{'monthly_income_rs': 1}",
    '{"monthly_income_rs": 1',
    '{"monthly_income_rs": 1,}',
    '{"monthly_income_rs": 1} x',
    '{"monthly_income_rs": 1}{}',
    '{"monthly_income_rs": 1},{"seal":""}]}',
    '{"monthly_income_rs": NaN}',
    '{"monthly_income_rs": "55000"}',
    '{"monthly_income_rs": true}',
    '{"MONTHLY_INCOME_RS": 1}',
    '{"nested": {"monthly_income_rs": 1}}',
    '{"monthly_income_rs": 1, "monthly_income_rs": "1"}',
    '{"monthly_income_rs": null, "monthly_income_rs": 2e4, "gender": 5, "age": {"a": 1, "a": 2}}',
    '{"monthly_income_rs": -7, "gender": "say \\"hi\\" \\\\"}',
]


def _make_user_rows(
    rng: random.Random, schema, user_ids, missing_values=(None,)
) -> list[dict]:
    def sample_value(field):
        candidates = _VALUES_BY_COLUMN.get(
            field.name,
            _FRACTIONS if field.dataType == DOUBLE else [0, 1, 1, 2, 2, 3, 4, 5],
        )
        if field.name != "is_live_user" and rng.random() < 0.04:
            return rng.choice(missing_values) if field.dataType == DOUBLE else None
        return rng.choice(
            [0, 1, 2]
            if field.name.endswith("_tier") and rng.random() < 0.9
            else candidates
        )

    return [
        {
            "user_id": user_id,
            **{field.name: sample_value(field) for field in schema.fields[1:]},
        }
        for user_id in user_ids
    ]


def _make_ledger_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        month = rng.randint(1, 12)
        description = rng.choice(
            [row[0] for row in MERCHANTS] * 3 + EDGE_CASE_TEXTS + ["kettle", "Kettle "]
        )
        default_txn_type = (
            "CREDIT"
            if description in ("Salary Credit", "Business Payout", "No Salary")
            else "DEBIT"
        )
        date_strings = [
            f"2025-{month:02d}-{day}" for day in ("1", "05", "28", "31", "5 ", "005")
        ]
        rows.append(
            {
                "user_id": (
                    TRADER_USER_ID
                    if rng.random() < 0.33
                    else rng.choice([*USER_IDS[4:], 999])
                ),
                "month_no": month,
                "description": description,
                "amount": rng.choice(
                    [None, 0.0, 0.0, 0.1, 0.2, 0.7, 499.0, 1234.56, 150000.05]
                ),
                "txn_type": rng.choice(
                    [default_txn_type] * 8 + ["CREDIT", "debit", None]
                ),
                "on_maternity_leave": rng.choice([0] * 8 + [1, None]),
                "txn_date": rng.choice(
                    [*date_strings, "2025-1-5", "0000-01-01", "0205-01-05", "", None]
                ),
                "received_at": datetime(2025, month, 1, 23)
                + timedelta(days=rng.choice([0, 3, 4, 7, 8, 52])),
            }
        )
    zero_income_row = {
        **rows[0],
        "user_id": USER_IDS[2],
        "description": "No Salary",
        "amount": 0.0,
        "txn_type": "CREDIT",
    }
    debit_only_row = {
        **rows[0],
        "user_id": USER_IDS[3],
        "description": "Wheels",
        "amount": 100.0,
        "txn_type": "DEBIT",
    }
    return [*rows, *rows[:60], *[zero_income_row] * 9, debit_only_row]


def _make_statement_rows(rng: random.Random) -> list[dict]:
    def make_pages():
        amount_counts = [0, 2, 3, 3, 3]
        lines = [
            " ".join(
                [
                    rng.choice(_DATE_STRINGS),
                    rng.choice(_NARRATIONS),
                    *rng.choices(_AMOUNTS, k=rng.choice(amount_counts)),
                ]
            )
            for _ in range(rng.randint(0, 25))
        ]
        text = rng.choice(_HEADERS) + rng.choice(["\n", "\r\n"]).join(lines)
        page_break = rng.randrange(len(text))
        return [text[:page_break], None, text[page_break:]]

    statements = [make_pages() for _ in range(30)]
    statements += [
        statements[0],
        statements[1],
        None,
        [],
        [None],
        [f" {NO_BREAK}\n"],
        ["Name\n\r"],
    ]
    return [
        {
            "statement_id": statement_id,
            "user_id": rng.choice(
                [None, 999, TRADER_USER_ID, TRADER_USER_ID, *USER_IDS[:5]]
            ),
            "uploaded_at": BASE_TIMESTAMP + timedelta(days=rng.randrange(3)),
            "pages": pages,
        }
        for statement_id, pages in enumerate(statements)
    ]


def random_tree(
    rng: random.Random, thresholds: dict[str, list[float]], max_depth: int
) -> list[dict]:
    """Return the nodes of a random tree of depth at most ``max_depth``. Features may repeat along a path."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(
            {"leaf_value": rng.uniform(-1, 1), "cover": float(rng.randint(1, 50))}
        )
        if remaining_depth and (node_index == 0 or rng.random() < 0.85):
            feature = rng.choice(list(thresholds))
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[node_index] = {
                "feature": feature,
                "threshold": rng.choice(thresholds[feature]),
                "left_child": left,
                "right_child": right,
                "cover": nodes[left]["cover"] + nodes[right]["cover"],
            }
        return node_index

    build_subtree(max_depth)
    return nodes


def _make_feedback_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "feedback_id": feedback_id,
            "user_id": rng.choice([999, *[TRADER_USER_ID] * 20, *USER_IDS]),
            "shown_prediction": rng.choice(
                ["High Risk", "Low Risk"] * 4 + ["high risk", None]
            ),
            "verdict": rng.choice(
                [
                    "correct",
                    "incorrect",
                    " Correct\t",
                    f"INCORRECT{NO_BREAK}",
                    "unsure",
                    None,
                ]
            ),
            "verified": rng.choice([True] * 6 + [False, None]),
            "reviewed_at": rng.choice(
                [None, BASE_TIMESTAMP, BASE_TIMESTAMP + timedelta(microseconds=1)]
            ),
        }
        for feedback_id in range(120)
    ]
    return [*rows, *rows[::5]]
