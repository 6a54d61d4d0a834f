"""Helpers for building small test tables.

All accounts, ids and responses are synthetic, and the malformed text is intentional.
"""

import datetime as dt
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayrate.schema import DATA_DICTIONARY, SUBSCRIBERS
from stayrate.sources.tables import TABLE_SCHEMAS, create_dataframe

BASE_TIMESTAMP = dt.datetime(2024, 1, 1)
CSV_HEADER = (
    "customerID,gender,SeniorCitizen,Partner,Dependents,tenure,PhoneService,MultipleLines,"
    "InternetService,OnlineSecurity,OnlineBackup,DeviceProtection,TechSupport,StreamingTV,"
    "StreamingMovies,Contract,PaperlessBilling,PaymentMethod,MonthlyCharges,TotalCharges,Churn"
)

# The last two strings sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    "Two year ",
    'a, "b"',
    "two\nlines",
    "back\\",
    "\uff5e",
    "\U0001f4f6",
]
_EDGE_CASE_VALUES = {
    "tenure": [None, -1, -3, 0, 6, 7, 24, 25, 37, 999, 24_276, 24_277],
    "senior_citizen": [None, 9],
    "monthly_charges": [
        None,
        *map(Decimal, ("0", "-12.50", "-0.01", "10", "9999999999.99")),
    ],
    "total_charges": [
        *(
            None,
            "",
            "   ",
            "\t",
            " 29.85 ",
            "1.25e3",
            "1000",
            "1000.004",
            "1000.005",
            "-42.105",
        ),
        *(
            ".5",
            "5.",
            "+3",
            "1,284.50",
            "$9",
            "NaN",
            "9999999999.995",
            "1e400",
            "12\n",
            "\u0661",
        ),
    ],
    "churn": [None, "yes", " No", "Pending", ""],
    "contract": [None, *_EDGE_CASE_STRINGS],
    "payment_method": [None, *_EDGE_CASE_STRINGS],
    "internet_service": [None, "Fibra"],
    "gender": [None],
}
_EDGE_CASE_SCORES = [None, float("nan"), -1.0, 62.0, 0.0, 0.3, 0.5, 0.55, 0.8, 1.0]


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """A frame from tuples and column definitions such as ``"churn string, score double"``."""
    return create_dataframe(spark, StructType.fromDDL(schema_ddl), rows)


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    schema = TABLE_SCHEMAS[table_name]
    return create_dataframe(
        spark, schema, [tuple(map(row.get, schema.names)) for row in rows]
    )


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write a single Parquet file with the schema of the named input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for table_name in TABLE_SCHEMAS:
        write_parquet_file(
            data_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(data_dir)


def make_account(customer_id: str | None, **overrides) -> dict:
    """Build an active account from default values and ``overrides``."""
    defaults = {name: allowed[0] for name, allowed in DATA_DICTIONARY.items()}
    billing = {
        "tenure": 1,
        "monthly_charges": Decimal(50),
        "total_charges": "50",
        "churn": "No",
    }
    return defaults | billing | {"customer_id": customer_id} | overrides


def update(
    update_id: int, customer_id: str | None, hour: float, delay: float = 0, **overrides
):
    """Build an update made ``hour`` hours after ``BASE_TIMESTAMP``, arriving ``delay`` hours later."""
    changed_at = BASE_TIMESTAMP + dt.timedelta(hours=hour)
    timestamps = {
        "changed_at": changed_at,
        "arrived_at": changed_at + dt.timedelta(hours=delay),
    }
    return make_account(customer_id, update_id=update_id, **timestamps | overrides)


def make_csv_line(**overrides: str) -> str:
    """Build an account CSV line, replacing the given fields with raw text."""
    account = make_account("A-1") | overrides
    return ",".join(str(account[name]) for name in SUBSCRIBERS.names)


def make_csv_line_rows(**files: list[str]) -> list[dict]:
    """Build ``subscriber_csv`` rows from a mapping of file names to lines."""
    lines = [
        (name, *line)
        for name, texts in files.items()
        for line in enumerate(texts, start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(lines)
    ]


def make_response_body(*observations: tuple[str, str]) -> str:
    """Build a JSON response body from (date, value) pairs."""
    return json.dumps(
        {"observations": [{"date": d, "value": v} for d, v in observations]}
    )


def make_response(
    fetch_id: int, hour: int, body: str | None, status=200, series="PRICE_ALL"
) -> dict:
    """Build an API response row fetched ``hour`` hours after ``BASE_TIMESTAMP``."""
    return {
        "fetch_id": fetch_id,
        "series_id": series,
        "fetched_at": BASE_TIMESTAMP + dt.timedelta(hours=hour),
        "http_status": status,
        "body": body,
    }


def make_price_index_rows(num_months: int) -> list[dict]:
    """Build a price index that rises by one point a month, ending at 306 in January 2024."""
    months = (divmod(2024 * 12 - months_ago, 12) for months_ago in range(num_months))
    return [
        {
            "observation_date": dt.date(year, month + 1, 1),
            "cpi_value": Decimal(306 - months_ago),
        }
        for months_ago, (year, month) in enumerate(months)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build rows for every table covering nulls, ties, duplicates, key skew and boundary values."""
    rng = random.Random(7)
    edge_cases = [
        {name: value} for name, values in _EDGE_CASE_VALUES.items() for value in values
    ]
    accounts = [
        make_account(f"A-{i:03}", **_random_attributes(rng) | overrides)
        for i, overrides in enumerate(edge_cases * 2 + [{}] * 250)
    ]
    customer_ids = [row["customer_id"] for row in accounts]
    price_index = make_price_index_rows(60)
    price_index[12]["cpi_value"] = None
    price_index[37]["observation_date"] += dt.timedelta(days=14)
    return {
        "subscribers": accounts,
        "subscriber_updates": _make_edge_case_updates(rng, customer_ids, edge_cases),
        "subscriber_csv": _make_edge_case_csv_lines(),
        "index_responses": _make_edge_case_responses(),
        "price_index": price_index,
        "risk_scores": [
            {"customer_id": "HOT", "score": 0.9},
            *(
                {"customer_id": key, "score": _random_score(rng)}
                for key in [*customer_ids[5:], "NEW-1", "nobody"]
            ),
        ],
        "cv_scores": _make_edge_case_predictions(rng, accounts),
        "subscriber_history": _make_edge_case_history(rng, edge_cases),
    }


def _random_attributes(rng: random.Random) -> dict:
    categoricals = {
        name: rng.choice((*allowed, allowed[0]))
        for name, allowed in DATA_DICTIONARY.items()
    }
    return categoricals | {
        "tenure": rng.choice([1, rng.randrange(70), rng.randrange(70)]),
        "monthly_charges": Decimal(rng.choice([5000, rng.randrange(1800, 12_000)]))
        / 100,
        "total_charges": f"{rng.uniform(20, 4000):.2f}",
        "churn": rng.choice(["Yes", "No", "No"]),
    }


def _random_score(rng: random.Random) -> float | None:
    return rng.choice(
        [rng.random(), rng.random(), 0.7, 0.7, rng.choice(_EDGE_CASE_SCORES)]
    )


def _make_edge_case_updates(
    rng: random.Random, customer_ids: list[str], edge_cases: list[dict]
) -> list[dict]:
    candidate_ids = [*customer_ids[::8], "NEW-1", "NEW-2", None]
    update_ids = rng.sample(range(-100, 1000), 400)
    updates = [
        update(
            update_id,
            rng.choice(["HOT", rng.choice(candidate_ids), rng.choice(candidate_ids)]),
            hour=rng.randrange(-1, 33) * 24 + rng.choice([0, 1, 2, 23.99]),
            delay=rng.choice([0, 0, 1, 24, 24.001, 280]),
            **_random_attributes(rng) | overrides,
        )
        for update_id, overrides in zip(
            update_ids, [*edge_cases, *[{"changed_at": None}] * 5, *[{}] * 400]
        )
    ]
    updates += rng.choices(updates, k=60)
    rng.shuffle(updates)
    return updates


def _make_edge_case_history(rng: random.Random, edge_cases: list[dict]) -> list[dict]:
    snapshot_dates = [
        "2021-03-01",
        "2021-06-04",
        "2021-09-01",
        "2021-12-01",
        "2022-01-01",
        "2023-01-01",
    ]
    rows = [
        make_account(
            rng.choice([None, "HOT", *(f"H-{n}" for n in range(60))]),
            **_random_attributes(rng),
        )
        | {
            "snapshot_date": dt.date.fromisoformat(snapshot_date),
            "tenure": rng.randrange(24),
        }
        | rng.choice([{}, {}, {}, rng.choice(edge_cases)])
        for snapshot_date in [*snapshot_dates, "2023-03-01", "2023-09-01"]
        for _ in range(110)
    ]
    rows.append(make_account(None, snapshot_date=dt.date(2023, 6, 1)))
    rng.shuffle(rows)
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def _make_edge_case_csv_lines() -> list[dict]:
    edge_case_fields = {
        "payment_method": [
            '"a, ""b"""',
            '""',
            '"NA"',
            " NA ",
            "na",
            "\tx",
            '" x "',
            '""""',
            '"x',
        ],
        "senior_citizen": ["Y", " 1 ", "+1", "1.0", "NA"],
        "tenure": [
            "2147483647",
            "2147483648",
            "-2147483648",
            "3 months",
            "",
            '"7"',
            "1e1",
        ],
        "monthly_charges": [
            "1.005",
            "-1.005",
            "1e2",
            "$5",
            '"5,5"',
            "9999999999.995",
            ".",
        ],
        "total_charges": ["n/a", " "],
        "customer_id": ["", "#1"],
        "churn": ["", "No,extra", f"No\uffff{make_csv_line()}", "No"],
        "gender": ["a\uffffb", "plain", '"\uffff, \ufffe1\ufffe"', "\ufffe0"],
    }
    edge_case_lines = [
        make_csv_line(**{name: text})
        for name, texts in edge_case_fields.items()
        for text in texts
    ]
    multi_error_line = make_csv_line(tenure="x", monthly_charges="y")
    return make_csv_line_rows(
        plain=[
            CSV_HEADER,
            make_csv_line(),
            make_csv_line(),
            *edge_case_lines,
            multi_error_line,
            "",
            "  ",
            "\t",
            CSV_HEADER,
            "," * 20,
        ],
        windows=[
            f"\ufeff{CSV_HEADER},SMSOptIn (v2)\r",
            f"{make_csv_line()}\r",
            "\r",
            "A-2,Male\r",
        ],
        respelled=['" Customer ID ","a,""b""",HTTPStatus2xx,__x__,,été', "," * 20],
        header_only=[CSV_HEADER],
    )


def _make_edge_case_responses() -> list[dict]:
    valid = make_response_body(
        ("2023-12-01", "305"), ("2023-11-01", "1.0005"), ("2023-01-01", "294")
    )
    latest = make_response_body(
        *[
            ("2024-02-01", "1"),
            ("2024-02-01", "2"),
            ("2023-12-01", "."),
            ("2023-02-30", "3"),
        ],
        *[("2023-2-01", "4"), ("2023-10-01", "999999.9995"), ("2023-09-01", "3.01e2")],
    )
    mixed_types = '{"observations": [null, 5, {"date": "2023-08-01", "value": 7.25}, {"value": "1"}]}'
    malformed = [
        valid[:-1],
        valid[:40],
        valid + valid,
        f"[{valid}]",
        valid.replace('"', "'"),
        "",
        "null",
    ]
    malformed += [f'{valid},"x":1', f'{valid},"seal":1}}', f'{valid},"body":{valid}']
    no_observations = [
        '{"observations": []}',
        '{"observations": {}}',
        '{"notice": "x"}',
        None,
    ]
    return [
        make_response(1, 1, json.dumps(json.loads(valid), indent=2)),
        make_response(2, 5, make_response_body(("2024-02-01", "8"))),
        make_response(3, 5, latest),
        make_response(4, 2, mixed_types),
        make_response(5, 9, valid, series="PRICE_WEST"),
        make_response(6, 9, valid, status=None),
        make_response(7, 9, valid, status=429),
        make_response(8, 9, "<html>Down</html>", status=503),
        *(
            make_response(10 + i, 9, body)
            for i, body in enumerate(malformed + no_observations)
        ),
    ]


def _make_edge_case_predictions(rng: random.Random, accounts: list[dict]) -> list[dict]:
    def make_predictions(
        model_name: str, setting: str, seed: int, failed_folds: tuple = ()
    ) -> list[dict]:
        score_rng = random.Random(seed)
        return [
            {
                **{"customer_id": row["customer_id"], "churn": row["churn"]},
                **{"model_name": model_name, "setting": setting, "fold": i % 4 + 1},
                "score": (
                    None if i % 4 + 1 in failed_folds else _random_score(score_rng)
                ),
            }
            for i, row in enumerate(accounts[30:130])
        ]

    rows = [
        *make_predictions("Logistic", "none", 1, failed_folds=(2,)),
        *make_predictions("GBM", "tied b", 2),
        *make_predictions("GBM", "tied a", 2),
        *make_predictions("GBM", "failed", 3, failed_folds=(1, 2, 3, 4)),
        *make_predictions("RandomForest", "tied with GBM", 2),
        *make_predictions("Abandoned", "failed", 4, failed_folds=(1, 2, 3, 4)),
    ]
    single_class_row = rows[0] | {"fold": 5, "churn": "No", "score": 0.2}
    return [*rows, single_class_row, *rng.choices(rows, k=40)]
