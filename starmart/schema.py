"""Table schemas for the sales model: columns, data types, maximum lengths and keys."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT_TYPE = DecimalType(28, 10)
AMOUNT_SUM_TYPE = DecimalType(38, 10)
_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DATE = DateType()
_MOMENT = TimestampNTZType()


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The fields of a point-of-sale export, in file order.
INVOICE_SCHEMA = _struct(
    invoice_id=_TEXT,
    branch=_TEXT,
    city=_TEXT,
    customer_type=_TEXT,
    gender=_TEXT,
    product_line=_TEXT,
    unit_price=AMOUNT_TYPE,
    quantity=_INT,
    tax_5_percent=AMOUNT_TYPE,
    sales_amount=AMOUNT_TYPE,
    sale_date=_DATE,
    sale_time=_TEXT,
    payment=_TEXT,
    cogs=AMOUNT_TYPE,
    gross_margin_percentage=AMOUNT_TYPE,
    gross_income=AMOUNT_TYPE,
    rating=AMOUNT_TYPE,
)
INVOICE_COLUMNS = tuple(INVOICE_SCHEMA.names)
RAW_LABEL_COLUMNS = (
    "branch",
    "city",
    "customer_type",
    "gender",
    "product_line",
    "payment",
)

# Maps raw column names to the names used in staging and downstream.
STAGED_NAMES = {
    "branch": "branch_name",
    "tax_5_percent": "tax",
    "sales_amount": "total",
    "sale_date": "full_date",
    "payment": "payment_method",
}
MEASURES = (
    "quantity",
    "tax",
    "total",
    "cogs",
    "gross_income",
    "gross_margin_percentage",
    "rating",
)

# Used only by checks and repairs; loads copy amounts unchanged.
TAX_RATE = Decimal("0.05")

# Maximum string lengths, in code points, accepted by the raw table and the warehouse.
RAW_INVOICE_ID_MAX_LENGTH = 15
LABEL_MAX_LENGTHS = {
    "branch_name": 50,
    "city": 50,
    "customer_type": 20,
    "gender": 10,
    "product_line": 100,
    "payment_method": 20,
}
WAREHOUSE_MAX_LENGTHS = {
    "invoice_id": 20,
    **LABEL_MAX_LENGTHS,
    "weekday": 15,
    "am_pm": 5,
    "time_bucket": 20,
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a surrogate ``id`` for each natural ``key`` found in a staging table.

    ``first_seen`` attributes come from the member's first source row; ``derived`` ones are computed from its date or time.
    The ``optional`` key columns may be null in a fact's source row.
    """

    table: str
    staging_table: str
    id: str
    key: tuple[str, ...]
    first_seen: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def values(self) -> tuple[str, ...]:
        return self.key + self.first_seen + self.derived

    @property
    def schema(self) -> StructType:
        return _struct(
            **{self.id: _LONG}, **{name: _COLUMN_TYPES[name] for name in self.values}
        )

    @property
    def required_key(self) -> tuple[str, ...]:
        return tuple(name for name in self.key if name not in self.optional)


_DATE_ATTRIBUTES = ("day_num", "month_num", "year_num", "weekday")
_TIME_ATTRIBUTES = ("hour_num", "minute_num", "am_pm", "time_bucket")

BRANCH = Dimension("branch_dim", "stg_branch", "branch_id", ("branch_name", "city"))
CUSTOMER = Dimension(
    "customer_dim",
    "stg_customer",
    "customer_id",
    ("customer_type", "gender"),
    optional=("gender",),
)
PRODUCT = Dimension(
    "product_dim",
    "stg_product",
    "product_id",
    ("product_line",),
    first_seen=("unit_price",),
)
DATE = Dimension(
    "date_dim", "stg_date", "date_id", ("full_date",), derived=_DATE_ATTRIBUTES
)
TIME = Dimension(
    "time_dim", "stg_time", "time_id", ("sale_time",), derived=_TIME_ATTRIBUTES
)
PAYMENT = Dimension("payment_dim", "stg_payment", "payment_id", ("payment_method",))
DIMENSIONS = (BRANCH, CUSTOMER, PRODUCT, DATE, TIME, PAYMENT)
DIMENSION_IDS = tuple(dimension.id for dimension in DIMENSIONS)
NATURAL_KEYS = tuple(name for dimension in DIMENSIONS for name in dimension.key)

CSV_FILES_TABLE = "csv_files"
PARTNER_FILES_TABLE = "partner_files"
RAW_TABLE = "raw_sales_data"
STAGED_SALES_TABLE = "stg_sales"
FACT_TABLE = "sales_fact"
RAW_COLUMNS = ("raw_id", "load_id", "loaded_at", *INVOICE_COLUMNS)
FACT_COLUMNS = ("invoice_id", *DIMENSION_IDS, *MEASURES)
PRIMARY_KEYS = {
    **{dimension.table: dimension.id for dimension in DIMENSIONS},
    FACT_TABLE: "invoice_id",
}
WAREHOUSE_TABLES = tuple(PRIMARY_KEYS)

# The columns of each staging table, in addition to raw_id and invoice_id.
STAGING_TABLES = {
    "stg_branch": BRANCH.values,
    "stg_customer": (*CUSTOMER.values, "rating"),
    "stg_date": DATE.values,
    "stg_time": TIME.values,
    "stg_payment": PAYMENT.values,
    "stg_product": PRODUCT.values,
    STAGED_SALES_TABLE: (
        "quantity",
        "tax",
        "total",
        "cogs",
        "gross_income",
        "gross_margin_percentage",
    ),
}

# A column has the same type in every table that contains it.
_COLUMN_TYPES = {
    **{field.name: field.dataType for field in INVOICE_SCHEMA},
    **{
        staged_name: INVOICE_SCHEMA[raw_name].dataType
        for raw_name, staged_name in STAGED_NAMES.items()
    },
    **dict.fromkeys(("raw_id", "load_id", "file_id", *DIMENSION_IDS), _LONG),
    **dict.fromkeys(
        ("day_num", "month_num", "year_num", "hour_num", "minute_num"), _INT
    ),
    **dict.fromkeys(
        ("weekday", "am_pm", "time_bucket", "file_path", "file_text"), _TEXT
    ),
    **dict.fromkeys(("arrived_at", "loaded_at"), _MOMENT),
}


def _table(*columns: str) -> StructType:
    return _struct(**{name: _COLUMN_TYPES[name] for name in columns})


SCHEMAS = {
    CSV_FILES_TABLE: _table("file_path", "arrived_at", "file_text"),
    PARTNER_FILES_TABLE: _table("file_id", "file_path", "file_text"),
    RAW_TABLE: _table(*RAW_COLUMNS),
    **{
        name: _table("raw_id", "invoice_id", *columns)
        for name, columns in STAGING_TABLES.items()
    },
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    FACT_TABLE: _table(*FACT_COLUMNS),
}
