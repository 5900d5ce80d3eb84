"""Small edge-case tables with boundary values, ties, nulls, orphaned rows and hot keys.

All names, amounts and corrupted fields are synthetic test data.
"""

from __future__ import annotations

import datetime
import random
from pathlib import Path

from spendwatch import schema
from tests.support import write_table

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

NAMES = [
    *(
        "ACME MARINE LLC",
        "ACME MARINE L.L.C.",
        "ACME MARINE LLC II",
        "ACNE MARINE LLC II",
    ),
    *(
        "LINCOLN INC",
        "LINCOLN INC",
        "LINCOLN INC.",
        "Submarine Corp",
        "CORPORATE CORP LLC",
    ),
    *(
        "STRASSE BAU",
        "Straße Bau",
        "ÉCLAIR CO",
        "ECLAIR CO",
        "工房𠮷",
        "工房",
        "A",
        "B7",
        "",
        "--",
    ),
    "LLC " + "X" * 496,
    "LLC " + "X" * 495 + "Y",
]
AGENCIES = [
    None,
    "",
    "All Agencies",
    "nan",
    "Navy",
    "NAVY",
    " Navy",
    "Ünterwasser",
    "Bureau " * 50,
]
CATEGORIES = [None, "", "000123", "541330", "541331"]
DAYS = [None, 1, 150, 242, 243, 260, 273, 274, 366]
AMOUNTS = [
    None,
    -1234.5,
    0,
    0.01,
    999.99,
    1000,
    1050,
    1250,
    999999.99,
    1000000,
    1005000,
    1125000,
]
SCORES = [
    None,
    -0.7,
    -0.6125,
    -0.6005,
    -0.600001,
    -0.6,
    -0.5625,
    -0.500001,
    -0.5,
    -0.4,
    -0.1,
]
VERDICTS = [
    None,
    "",
    "actionable",
    "actionable",
    "not_actionable",
    "pending",
    "Actionable",
]
ROLES = [None, "admin", "admin", "Admin", "analyst"]
FLAG_TYPES = [
    None,
    "",
    "All Types",
    "price_outlier",
    "yearend_cluster",
    "vendor_duplicate",
    "new",
]
LABEL_TYPES = [
    None,
    "value_outlier_lognormal",
    "vendor_duplicate_perturbation",
    "other",
]
RAW_AMOUNTS = [
    *(
        None,
        "",
        " ",
        "NaN",
        " NaN",
        "1d",
        "inf",
        "9e99",
        "$8",
        "1,250.00",
        "0x10",
        "1e16",
        "١٢",
    ),
    *(
        "0",
        "-3.50",
        ".75",
        "0.995",
        "0.99999999999999999",
        "9.95e-1",
        "1e-400",
        "+",
        ".",
        "1e",
    ),
    *(
        "1",
        "1.004",
        "1.005",
        "+2.675",
        "4100.",
        "1e3",
        "100E-2",
        "00012",
        f"\t12.5{NBSP}",
    ),
]
RAW_DATES = [
    *(
        None,
        "N/A",
        "2023-02-30",
        "2023-09",
        "09/28/2023",
        "2023-9-5",
        "2023-09-28x",
        "0000-01-01",
    ),
    *(
        "2024-02-29",
        "2024-09-30",
        " 2023-08-31\n",
        "2023-09-30T99:99",
        "2023-12-31 junk",
    ),
]
RAW_YEARS = [
    None,
    "2024",
    "2022.0",
    "2021.999",
    "2.025e3",
    "-0.5",
    "FY23",
    "3000000000",
    " 2020 ",
]
RAW_TEXTS = [
    None,
    "",
    "NA",
    " NA ",
    " ",
    "ca",
    " texas",
    "ß",
    f"{WIDE_SPACE}a  b\r\n",
    "é" * 600,
]
AUDITED_ACTIONS = [
    None,
    "login_attempt",
    "changed_contamination_from_0.05_to_0.1_reason:",
    "changed_contamination_from_0.1_to_0.125_reason:two\nlines_reason:again\n",
    "changed_contamination_from_0.05_to_0.0625_reason:too fine",
    "changed_contamination_from_.05_to_0.1_reason:no zero",
    " changed_contamination_from_0.05_to_0.1_reason:padded",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write all stored tables and feeds, skewed so that about a third of rows share a hot key."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_choice(hot_value: object, other_values: object) -> object:
        return hot_value if rng.random() < 1 / 3 else choice(other_values)

    def random_timestamp() -> datetime.datetime | None:
        # The timestamps span a DST transition in many time zones.
        start = datetime.datetime(2024, 3, 10)
        return choice(
            [None, *(start + datetime.timedelta(minutes=30 * n) for n in range(9))]
        )

    def generate_table(
        table: schema.Table, num_rows: int, make_row, with_duplicates: bool = False
    ) -> None:
        rows = [make_row(n) for n in range(1, num_rows + 1)]
        if with_duplicates:
            rows += rng.choices(rows, k=num_rows // 5) + rows[:1] * (num_rows // 2)
        rng.shuffle(rows)
        write_table(folder, table, rows)

    def make_vendor(n: int) -> dict:
        return {
            "vendor_id": n * 3,
            "recipient_name": (
                NAMES[n - 1] if n <= len(NAMES) else f"SUPPLIER {n * 7919}"
            ),
            "state": choice([None, "CA"]),
            "country": choice([None, "Canada"]),
            "is_synthetic": choice([None, False, False, n > 1]),
            "created_at": random_timestamp(),
        }

    def make_contract(n: int) -> dict:
        return {
            "contract_id": n,
            "award_id": skewed_choice("K1", [None, f"K{n}", f"K{n}", "L" * 200]),
            "awarding_agency": skewed_choice("Navy", AGENCIES),
            "naics_code": "777777" if n > 290 else choice([*CATEGORIES, f"9{n}"]),
            "naics_description": choice([None, "", "Engineering %s 𠮷 " * 4]),
            "period_start": choice(
                [None, *(datetime.date(2023, m, 1) for m in (1, 9, 10))]
            ),
            "award_day_of_year": choice(DAYS),
            "award_month": choice([None, 0, 1, 9, 13]),
            "fiscal_year": choice([None, 2022, 2023]),
        }

    def make_record(n: int) -> dict:
        contract_id = skewed_choice(7, range(1, 306))
        amount = choice([choice(AMOUNTS), *[round(rng.lognormvariate(8, 2), 2)] * 4])
        return {
            "record_id": n * 2,
            "vendor_id": skewed_choice(3, range(3, 130, 3)),
            "contract_id": contract_id,
            "total_dollars_obligated": 19.99 if contract_id > 290 else amount,
            "dataset_source": choice(
                [None, "award feed", "an award feed (trial)", "Award Feed"]
            ),
            "is_synthetic_anomaly": choice([None, True, *[False] * 8]),
            "synthetic_anomaly_type": choice([None] * 6 + LABEL_TYPES),
        }

    def make_flag(n: int) -> dict:
        return {
            "flag_id": n,
            "record_id": skewed_choice(10, range(2, 3100, 2)),
            "isolation_forest_score": choice(SCORES),
            "isolation_forest_flagged": choice([None, True, False]),
            "zscore_deviation": choice([None, -3.0001, -3, 0.005, 3, 3.25]),
            "zscore_flagged": choice([None, True, False]),
            "flag_type": choice(FLAG_TYPES),
            "risk_factor_explanation": choice([None, "", 'a "quoted",\nreason ' * 20]),
            "is_synthetic_anomaly": choice([None, True, False]),
            "model_version": choice([None, "", "v0.9", "v1.0", "v1.0", "v1.0", "V1.0"]),
            "analyst_feedback": choice(VERDICTS),
            "feedback_timestamp": random_timestamp(),
            "reviewed_by_role": choice(ROLES),
        }

    def make_audit_row(n: int) -> dict:
        return {
            "log_id": n,
            "user_role": choice(ROLES),
            "action_attempted": choice(AUDITED_ACTIONS),
            "action_result": choice([None, "success", "success", "Success", "denied"]),
            "logged_at": random_timestamp(),
        }

    def make_raw_action(n: int) -> dict:
        keys = [
            None,
            "null",
            " K5",
            "L" * 200 + str(n),
            *[f"K{rng.randrange(900)}"] * 12,
        ]
        names = [
            None,
            "None",
            " \t",
            f" {choice(NAMES).lower()}{NBSP}",
            choice(NAMES),
            f"New {n % 40}",
        ]
        return {
            **{name: choice(RAW_TEXTS) for name in schema.AWARD_FIELDS},
            "row_seq": n * 5 - 100,
            "source_file": skewed_choice("b.csv", ["a.csv", "b 1.csv", "ü.csv"]),
            "contract_award_unique_key": skewed_choice("K1", keys),
            "recipient_name": skewed_choice("acme marine llc", names),
            "total_dollars_obligated": skewed_choice(
                choice(RAW_AMOUNTS), [f"{rng.lognormvariate(9, 2):.3f}"]
            ),
            "current_total_value_of_award": choice(RAW_AMOUNTS),
            "potential_total_value_of_award": choice(
                ["9999999999999999.99", "9999999999999999.995"]
            ),
            "action_date": choice(RAW_DATES),
            "action_date_fiscal_year": choice(RAW_YEARS),
            "period_of_performance_start_date": choice([*RAW_DATES, "1066-10-14"]),
            "naics_code": choice([*CATEGORIES, "541330.0", " 777777", " ", "nan"]),
        }

    def make_feedback_event(n: int) -> dict:
        return {
            "event_id": n,
            "flag_id": skewed_choice(5, [None, *range(1, 900, 7)]),
            "feedback": choice(VERDICTS),
            "user_role": choice(ROLES),
            "submitted_at": random_timestamp(),
        }

    def make_access_event(n: int) -> dict:
        return {
            "event_id": n,
            "event_kind": choice(
                [None, "login", "LOGIN", "admin_page", "config_change"]
            ),
            "user_role": choice(ROLES),
            "password_ok": choice([None, True, False]),
            "old_value": choice([None, "0.05", ""]),
            "new_value": choice([None, "0.1", "%s"]),
            "reason": choice([None, "", f" {NBSP}\n", " why ", "𠮷" * 120]),
            "occurred_at": random_timestamp(),
        }

    generate_table(schema.VENDORS, 40, make_vendor)
    generate_table(schema.CONTRACTS, 300, make_contract)
    generate_table(schema.RECORDS, 1500, make_record)
    generate_table(schema.FLAGS, 800, make_flag)
    generate_table(schema.AUDIT_LOG, 200, make_audit_row)
    generate_table(schema.AWARD_ACTIONS, 2000, make_raw_action)
    generate_table(
        schema.FEEDBACK_EVENTS, 400, make_feedback_event, with_duplicates=True
    )
    generate_table(schema.ACCESS_EVENTS, 600, make_access_event, with_duplicates=True)


def write_empty_tables(folder: Path) -> None:
    """Write all stored tables and feeds with no rows."""
    feeds = (schema.AWARD_ACTIONS, schema.FEEDBACK_EVENTS, schema.ACCESS_EVENTS)
    for table in (*schema.STORED_TABLES, *feeds, schema.AWARD_CSV_RECORDS):
        write_table(folder, table, [])
