"""Table schemas and the account data dictionary."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are stored without a time zone, so results do not depend on the session time zone.
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
INDEX_LEVEL = DecimalType(9, 3)
INDEX_CHANGE = DecimalType(10, 3)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ATTRIBUTES = {
    "gender": TEXT,
    "senior_citizen": INT,
    "partner": TEXT,
    "dependents": TEXT,
    "tenure": INT,
    "phone_service": TEXT,
    "multiple_lines": TEXT,
    "internet_service": TEXT,
    "online_security": TEXT,
    "online_backup": TEXT,
    "device_protection": TEXT,
    "tech_support": TEXT,
    "streaming_tv": TEXT,
    "streaming_movies": TEXT,
    "contract": TEXT,
    "paperless_billing": TEXT,
    "payment_method": TEXT,
    "monthly_charges": MONEY,
}
DERIVED_FEATURES = {
    "total_charges": MONEY,
    "avg_contract_monthly": DOUBLE,
    "charge_diff_from_avg": DOUBLE,
    "cpi_at_signup": INDEX_LEVEL,
    "inflation_point_increase": INDEX_CHANGE,
}

SUBSCRIBERS = build_schema(
    customer_id=TEXT, **_ATTRIBUTES, total_charges=TEXT, churn=TEXT
)
SUBSCRIBER_UPDATES = build_schema(
    update_id=LONG,
    customer_id=TEXT,
    changed_at=TIMESTAMP,
    arrived_at=TIMESTAMP,
    **_ATTRIBUTES,
    total_charges=TEXT,
    churn=TEXT,
)
SUBSCRIBER_HISTORY = StructType(
    [*build_schema(row_id=LONG, snapshot_date=DATE), *SUBSCRIBERS]
)
CSV_LINES = build_schema(line_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT)
INDEX_RESPONSES = build_schema(
    fetch_id=LONG, series_id=TEXT, fetched_at=TIMESTAMP, http_status=INT, body=TEXT
)
PRICE_INDEX = build_schema(observation_date=DATE, cpi_value=INDEX_LEVEL)
RISK_SCORES = build_schema(customer_id=TEXT, score=DOUBLE)
CV_SCORES = build_schema(
    customer_id=TEXT, model_name=TEXT, setting=TEXT, fold=INT, churn=TEXT, score=DOUBLE
)
FEATURES = build_schema(customer_id=TEXT, **_ATTRIBUTES, **DERIVED_FEATURES, churn=TEXT)
ROSTER = StructType(
    [*FEATURES, *build_schema(churn_risk_score=DOUBLE, predicted_churn=TEXT)]
)

TEXT_PREDICTORS = tuple(
    name for name, data_type in _ATTRIBUTES.items() if data_type == TEXT
)
NUMERIC_PREDICTORS = ("senior_citizen", "tenure", "monthly_charges", *DERIVED_FEATURES)
PREDICTORS = (*NUMERIC_PREDICTORS, *TEXT_PREDICTORS)
CATEGORICAL_ATTRIBUTES = ("senior_citizen", *TEXT_PREDICTORS)

_YES_NO = ("Yes", "No")
_ADD_ON_VALUES = ("Yes", "No", "No internet service")

# Allowed values for each categorical account column.
DATA_DICTIONARY = {
    "gender": ("Female", "Male"),
    "senior_citizen": (0, 1),
    "partner": _YES_NO,
    "dependents": _YES_NO,
    "phone_service": _YES_NO,
    "multiple_lines": ("Yes", "No", "No phone service"),
    "internet_service": ("DSL", "Fiber optic", "No"),
    "online_security": _ADD_ON_VALUES,
    "online_backup": _ADD_ON_VALUES,
    "device_protection": _ADD_ON_VALUES,
    "tech_support": _ADD_ON_VALUES,
    "streaming_tv": _ADD_ON_VALUES,
    "streaming_movies": _ADD_ON_VALUES,
    "contract": ("Month-to-month", "One year", "Two year"),
    "paperless_billing": _YES_NO,
    "payment_method": (
        "Electronic check",
        "Mailed check",
        "Bank transfer",
        "Credit card",
    ),
    "churn": _YES_NO,
}
