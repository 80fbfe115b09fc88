"""Schemas and column roles for the credit card account tables."""

from collections.abc import Iterable
from math import inf

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from riskloom.spec import Bands, KeyFeature, TableSpec

# Six months of repayment status, bills and payments, latest first. There is no pay_1.
PAY_STATUS_COLUMNS = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
BILL_COLUMNS = tuple(f"bill_amt{month}" for month in range(1, 7))
PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in range(1, 7))
CARDHOLDER_COLUMNS = ("limit_bal", "sex", "education", "marriage", "age")

ACCOUNTS = TableSpec(
    id="id",
    label="default_payment_next_month",
    numeric=("limit_bal", "age", *BILL_COLUMNS, *PAYMENT_COLUMNS),
    codes=("sex", "education", "marriage", *PAY_STATUS_COLUMNS),
    # Category codes defined in the data dictionary.
    documented_codes={"sex": (1, 2), "education": (1, 2, 3, 4), "marriage": (1, 2, 3)},
    status_columns=PAY_STATUS_COLUMNS,
    key_features=(
        KeyFeature("limit_bal", log_scale=True),
        KeyFeature("age", floor=0.01),
        KeyFeature("bill_amt1", log_scale=True),
        KeyFeature("pay_amt1", log_scale=True),
    ),
    # Credit limit and age bands used in reports.
    bands=(
        Bands(
            "limit_bal",
            edges=(-inf, 50_000, 100_000, 200_000, 500_000, inf),
            labels=("<=50k", "50k-100k", "100k-200k", "200k-500k", ">500k"),
        ),
        Bands(
            "age",
            edges=(0, 25, 35, 45, 55, inf),
            labels=("<=25", "26-35", "36-45", "46-55", "56+"),
        ),
    ),
    attributes=("limit_bal", "age", "sex", "education", "marriage", "pay_0"),
    segments=("pay_0", "education"),
)


def _long_fields(names: Iterable[str]) -> list[StructField]:
    return [StructField(name, LongType()) for name in names]


_FEATURE_FIELDS = _long_fields(
    [*CARDHOLDER_COLUMNS, *PAY_STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS]
)

ACCOUNT_SCHEMA = StructType(
    [*_long_fields(["id"]), *_FEATURE_FIELDS, *_long_fields([ACCOUNTS.label])]
)

RECORD_SCHEMA = StructType(
    [
        *_long_fields(["record_id", "id"]),
        StructField("observed_at", TimestampType()),
        *_FEATURE_FIELDS,
    ]
)

PREDICTION_SCHEMA = StructType(
    [
        *_long_fields(["run_id", "id"]),
        StructField("split", StringType()),
        StructField("y_true", LongType()),
        StructField("y_prob", DoubleType()),
    ]
)
