"""Small banking tables for edge-case tests. All rows, including corrupted texts, are synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabsmith.sources.tables import ACTIVITY_MEASURES, SCHEMAS

NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
CATEGORY_LEVELS = [
    "pos",
    "pos",
    "web",
    "WEB",
    "pos ",
    "",
    "it's ${x}\\",
    "Ａ",
    "\U0001f600",
]
MEMOS = [None, "", " ", "NaN", "ab12", "a,b!", "a٣²1", "a\\b]^-", "x\n1\r\n", "—。"]
MEMOS += ["\U0001d7d8\U0001f600é", "½①Ⅷ", "no. 7, " * 4000]
LINES = [
    None,
    "",
    "1_1",
    "1.0_1",
    "11_1",
    "11_11",
    "01_1",
    "1_1\n",
    " 1_1",
    "1__1",
    "1_",
    "-1_-1",
]
LINES += [
    "1-1",
    "１_１",
    "1.00_1",
    "1234567890_1234567890",
    "999999999_999999999.0",
    "a_a",
]
BIRTHDATES = [None, dt.date(1900, 1, 1), dt.date(2000, 2, 29), dt.date(2030, 8, 20)]
MALFORMED_VECTORS = [
    None,
    {"kind": None, "dim": 64, "indices": [1], "weights": [1.0]},
    {"kind": 0, "dim": None, "indices": [1], "weights": [1.0]},
    {"kind": 0, "dim": 64, "indices": None, "weights": [1.0]},
    {"kind": 0, "dim": 64, "indices": [1], "weights": None},
    {"kind": 0, "dim": 64, "indices": [None, 2], "weights": [1.0, 2.0]},
    {"kind": 0, "dim": 64, "indices": [1, 2], "weights": [1.0, None]},
    {"kind": 0, "dim": 64, "indices": [0, 63], "weights": [math.nan, 1.0]},
    {"kind": 1, "dim": None, "indices": None, "weights": None},
    {"kind": 1, "dim": None, "indices": None, "weights": [None] + [1.0] * 63},
    {"kind": 1, "dim": None, "indices": None, "weights": [math.inf] * 64},
]


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to Parquet. Tables missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Generate rows with nulls, NaN, infinities, ties, invalid labels, party ID skew and duplicates."""
    rng = random.Random(7)

    def maybe_corrupt(value, replacements=(None,), probability=0.04):
        return rng.choice(replacements) if rng.random() < probability else value

    def sample_timestamp():
        return dt.datetime(2023, 12, 1) + dt.timedelta(hours=rng.randrange(24 * 380))

    def sample_party_id():
        return maybe_corrupt(0 if rng.random() < 0.33 else rng.randrange(220))

    def make_payment(payment_id):
        device_trust = round(rng.random(), 2)
        amount = round(rng.lognormvariate(2, 1.5) * rng.choice([1, 1, -1]), 1)
        return {
            "payment_id": payment_id,
            "prty_id": sample_party_id(),
            "datestamp": maybe_corrupt(sample_timestamp().date()),
            "booked_at": sample_timestamp(),
            "channel": maybe_corrupt(rng.choice(CATEGORY_LEVELS)),
            "card_type": maybe_corrupt(rng.choice(["debit", "credit", "privilège"])),
            "category_code": maybe_corrupt(f"{rng.randrange(90):03}"),
            "amount": maybe_corrupt(amount, NON_FINITE_VALUES),
            "fee": maybe_corrupt(
                rng.choice([0.0, 0.0, -0.0, 0.0, 0.0, 0.1, 2.5]), NON_FINITE_VALUES
            ),
            "balance": maybe_corrupt(1e6 + rng.gauss(0, 3), NON_FINITE_VALUES),
            "distance_km": maybe_corrupt(rng.expovariate(0.1), NON_FINITE_VALUES, 0.3),
            "device_trust": maybe_corrupt(device_trust, NON_FINITE_VALUES),
            "session_seconds": maybe_corrupt(rng.randrange(20)),
            "is_abroad": maybe_corrupt(rng.randrange(2)),
            "is_recurring": maybe_corrupt(rng.randrange(2)),
            "memo": rng.choice(MEMOS),
            "label": maybe_corrupt(
                int(rng.random() > device_trust), (None, 2, -1), 0.08
            ),
        }

    def make_party(party_id):
        birthdate = dt.date(1980, 1, 1) + dt.timedelta(days=rng.randrange(4000))
        return {
            "prty_id": party_id,
            "birthdate": (
                maybe_corrupt(birthdate, BIRTHDATES, 0.3)
                if party_id
                else dt.date(2000, 2, 29)
            ),
            "segment": maybe_corrupt(rng.choice(CATEGORY_LEVELS)),
            "income": maybe_corrupt(rng.lognormvariate(10, 1), NON_FINITE_VALUES),
            "tenure_months": maybe_corrupt(12),
            "credit_score": maybe_corrupt(
                float(rng.randrange(300, 900)), NON_FINITE_VALUES
            ),
            "has_loan": maybe_corrupt(rng.randrange(2)),
            "is_paperless": maybe_corrupt(rng.random() < 0.5),
            "plan_class": maybe_corrupt(rng.choice([-1, 0, 0, 7])),
            "label": maybe_corrupt(rng.randrange(2), (None, 3), 0.1),
        }

    def make_activity():
        base_value = rng.lognormvariate(3, 1)
        row = {
            "prty_id": rng.randrange(220),
            "month_start": dt.date(2024, rng.randint(1, 3), 1),
        }
        for index, measure in enumerate(ACTIVITY_MEASURES):
            value = (base_value if index % 3 else 100 - base_value) + rng.gauss(
                0, index
            )
            if measure.startswith(("count", "idle", "overdraft")):
                row[measure] = maybe_corrupt(int(value), probability=0.005)
            else:
                row[measure] = maybe_corrupt(value, NON_FINITE_VALUES, probability=0.01)
        return row | {
            "legacy_points": 0.1,
            "survey_score": rng.choice([None, math.nan]),
        }

    def make_party_vector(party_id):
        indices = sorted(rng.sample(range(64), rng.randrange(6)))
        weights = [rng.choice([0.0, -0.1, rng.random()]) for _ in indices]
        affinity = {"kind": 0, "dim": 64, "indices": indices, "weights": weights}
        if party_id % 5 == 0:
            affinity = {
                "kind": 1,
                "weights": [rng.choice([0.0, 0.0, 0.3]) for _ in range(64)],
            }
        is_malformed = party_id < len(MALFORMED_VECTORS)
        return {
            "prty_id": party_id,
            "affinity": MALFORMED_VECTORS[party_id] if is_malformed else affinity,
        }

    def make_offer_score(score_id):
        scores = {
            "fine": rng.random(),
            "percent": rng.randrange(101) / 100,
            "Percent": rng.choice([0.0, -0.0, 0.07, 0.3, 0.7, 1.0, -0.5, 1.5]),
            "crowded": 0.5 + rng.random() * 1e-9,
            "flat": 0.3,
            "no_positives": rng.random(),
            "no_negatives": rng.random(),
        }
        model = rng.choice(list(scores))
        label_overrides = {
            "no_positives": 0,
            "no_negatives": 1,
            "crowded": int(scores[model] > 0.5 + 6e-10),
        }
        invalid_probabilities = [
            None,
            [],
            [0.5],
            [0.5, None],
            [math.nan, math.nan],
            [0.0, math.inf],
        ]
        return {
            "score_id": score_id,
            "prty_id": sample_party_id(),
            "model_identifier": model,
            "scored_at": sample_timestamp(),
            "probability": maybe_corrupt(
                [1 - scores[model], scores[model]], invalid_probabilities, 0.08
            ),
            "prediction": maybe_corrupt(int(scores[model] > 0.5), (None, 2)),
            "label": maybe_corrupt(
                label_overrides.get(model, int(rng.random() < scores[model])), (None, 2)
            ),
        }

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 20) + [rows[1]] * 40

    return {
        "payments": add_duplicates(
            [make_payment(payment_id) for payment_id in range(900)]
        ),
        "parties": [make_party(party_id) for party_id in range(200)],
        "party_activity": add_duplicates([make_activity() for _ in range(250)]),
        "party_vectors": [make_party_vector(party_id) for party_id in range(210)],
        "offer_scores": add_duplicates(
            [make_offer_score(score_id) for score_id in range(900)]
        ),
        "purpose_reviews": [
            {
                "review_id": review_id,
                "payment_id": review_id // 2,
                "label": maybe_corrupt(rng.choice([-3, 0, 1, 1, 5])),
                "prediction": maybe_corrupt(rng.choice([0, 1, 1, 2, 5])),
            }
            for review_id in range(200)
        ],
        "outcome_lines": add_duplicates(
            [
                {
                    "line_id": k,
                    "model_identifier": "aA"[k % 2],
                    "labels_predictions": line,
                }
                for k, line in enumerate(LINES + LINES[::-1])
            ]
        ),
    }


def make_extreme_rows() -> dict[str, list[dict]]:
    """Generate edge-case rows with high-cardinality categories and models, and extreme magnitudes."""
    tables = make_edge_case_rows()

    def scale(value, factor):
        return None if value is None else value * factor

    return tables | {
        "payments": [
            row
            | {
                "channel": f"channel {row['payment_id'] ** 2 % 211}",
                "fee": scale(row["fee"], 1e-120),
                "distance_km": scale(row["distance_km"], 1e120),
            }
            for row in tables["payments"]
        ],
        "parties": [
            row | {"segment": str(row["prty_id"] % 90)} for row in tables["parties"]
        ],
        "offer_scores": [
            row | {"model_identifier": f"model {row['score_id'] % 150}"}
            for row in tables["offer_scores"]
        ],
    }


def make_constant_rows() -> dict[str, list[dict]]:
    """Generate zero-variance data by repeating a single row in each table."""
    day = dt.date(2024, 1, 1)
    timestamp = dt.datetime(2024, 1, 1)
    payment = {
        "payment_id": 1,
        "prty_id": 1,
        "datestamp": day,
        "booked_at": timestamp,
        "label": 1,
    }
    payment |= {"channel": "web", "card_type": "debit", "category_code": "", "memo": ""}
    payment |= {"amount": 0.1, "fee": 0.0, "balance": -0.7, "device_trust": 0.3}
    payment |= {"session_seconds": 5, "is_abroad": 0, "is_recurring": 1}
    party = {
        "prty_id": 1,
        "segment": "a",
        "income": 0.1,
        "tenure_months": 1,
        "credit_score": 5.0,
    }
    offer = {
        "score_id": 1,
        "model_identifier": "m",
        "scored_at": timestamp,
        "probability": [0.9, 0.1],
    }
    return {
        "payments": [payment] * 7
        + [payment | {"payment_id": 2, "datestamp": dt.date(2024, 8, 1)}],
        "parties": [
            party | {"has_loan": 1, "is_paperless": False, "plan_class": 2, "label": 0}
        ],
        "party_activity": [
            {"prty_id": 1, "month_start": day, **dict.fromkeys(ACTIVITY_MEASURES, 3)}
        ],
        "party_vectors": [
            {
                "prty_id": 1,
                "affinity": {"kind": 0, "dim": 64, "indices": [], "weights": []},
            }
        ],
        "offer_scores": [offer | {"prediction": 0, "label": 0}] * 3,
        "purpose_reviews": [
            {"review_id": 1, "payment_id": 1, "label": 99, "prediction": 99}
        ],
        "outcome_lines": [{"line_id": 1, "model_identifier": "m"}],
    }
