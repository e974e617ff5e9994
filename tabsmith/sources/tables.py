"""The bank's raw tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SECTORS = (
    "grocery",
    "dining",
    "fuel",
    "transit",
    "travel",
    "health",
    "clothing",
    "home",
    "leisure",
    "utilities",
)
_SECTOR_MEASURES = {"spend": "double", "count": "int", "peak": "double", "idle": "int"}
_MEASURE_TYPES = {
    **{
        f"{measure}_{sector}": data_type
        for sector in SECTORS
        for measure, data_type in _SECTOR_MEASURES.items()
    },
    "inflow": "double",
    "outflow": "double",
    "mean_balance": "double",
    "overdraft_days": "int",
    "legacy_points": "double",
    "survey_score": "double",
}
ACTIVITY_MEASURES = tuple(_MEASURE_TYPES)

SCHEMAS = {
    "payments": """
        payment_id bigint, prty_id bigint, datestamp date, booked_at timestamp_ntz,
        channel string, card_type string, category_code string,
        amount double, fee double, balance double, distance_km double, device_trust double,
        session_seconds int, is_abroad int, is_recurring int, memo string, label int""",
    "parties": """
        prty_id bigint, birthdate date, segment string, income double, tenure_months int,
        credit_score double, has_loan int, is_paperless boolean, plan_class int, label int""",
    "party_activity": "prty_id bigint, month_start date, "
    + ", ".join(
        f"{measure} {data_type}" for measure, data_type in _MEASURE_TYPES.items()
    ),
    "party_vectors": """
        prty_id bigint,
        affinity struct<kind: int, dim: int, indices: array<int>, weights: array<double>>""",
    "offer_scores": """
        score_id bigint, prty_id bigint, model_identifier string, scored_at timestamp_ntz,
        probability array<double>, prediction int, label int""",
    "purpose_reviews": "review_id bigint, payment_id bigint, label int, prediction int",
    "outcome_lines": "line_id bigint, model_identifier string, labels_predictions string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table, either a single Parquet file or a directory of Parquet files."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
