"""Helpers for building small test tables and files. All shops and invoices in the tests are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.schema import (
    AMOUNT_TYPE,
    CSV_FILES_TABLE,
    INVOICE_COLUMNS,
    PARTNER_FILES_TABLE,
    RAW_TABLE,
    SCHEMAS,
    WAREHOUSE_TABLES,
)

HEADER = ",".join(INVOICE_COLUMNS)
DEFAULT_INVOICE = {
    "invoice_id": "A-1",
    "branch": "north",
    "city": "port town",
    "customer_type": "member",
    "gender": "female",
    "product_line": "toys",
    "unit_price": 10,
    "quantity": 2,
    "tax_5_percent": 1,
    "sales_amount": 21,
    "sale_date": date(2024, 7, 1),
    "sale_time": "12:00:00",
    "payment": "cash",
    "cogs": 20,
    "gross_margin_percentage": "4.761904762",
    "gross_income": 1,
    "rating": 7,
}


def make_raw_row(raw_id: int, **overrides) -> dict:
    """Build a complete raw row whose default invoice ID is derived from `raw_id`."""
    load_metadata = {
        "raw_id": raw_id,
        "load_id": 1,
        "loaded_at": datetime(2024, 7, 2, 2),
    }
    return {
        **load_metadata,
        **DEFAULT_INVOICE,
        "invoice_id": f"A-{raw_id}",
        **overrides,
    }


def make_csv_line(**overrides) -> str:
    return ",".join(str(value) for value in {**DEFAULT_INVOICE, **overrides}.values())


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing values are null; amounts may be integers or strings."""
    amount_columns = {
        field.name for field in SCHEMAS[table_name] if field.dataType == AMOUNT_TYPE
    }
    typed_rows = [
        {
            name: (
                Decimal(value)
                if name in amount_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all ten input tables to `folder` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for table_name in (
        CSV_FILES_TABLE,
        PARTNER_FILES_TABLE,
        RAW_TABLE,
        *WAREHOUSE_TABLES,
    ):
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(location: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(location, f"{table_name}.parquet")).to_pylist()


def write_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write the given lines to each file in the landing folder and return the folder's path."""
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("\n".join(lines).encode())
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in ascending order, as scalars for one column or tuples for several."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
