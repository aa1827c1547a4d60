"""Declared schemas of the nine store tables.

Every field is nullable: the raw extracts are not cleaned, and even keys are
audited for NULLs. Ids are BIGINT, money DECIMAL(12,2), times TIMESTAMP_NTZ.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

STORE_TABLES: dict[str, str] = {
    "store_customer": (
        "customer_id BIGINT, first_name STRING, last_name STRING, company STRING, "
        "city STRING, state STRING, country STRING, fax STRING"
    ),
    "invoice": (
        "invoice_id BIGINT, customer_id BIGINT, invoice_date TIMESTAMP_NTZ, "
        "billing_country STRING, total DECIMAL(12,2), loaded_at TIMESTAMP_NTZ"
    ),
    "invoice_line": (
        "invoice_line_id BIGINT, invoice_id BIGINT, track_id BIGINT, "
        "unit_price DECIMAL(12,2), quantity INT"
    ),
    "track": (
        "track_id BIGINT, name STRING, album_id BIGINT, genre_id BIGINT, composer STRING, "
        "milliseconds INT, unit_price DECIMAL(12,2)"
    ),
    "album": "album_id BIGINT, title STRING, artist_id BIGINT, release_year INT",
    "artist": "artist_id BIGINT, name STRING",
    "genre": "genre_id BIGINT, name STRING",
    "employee": (
        "employee_id BIGINT, last_name STRING, first_name STRING, title STRING, reports_to BIGINT"
    ),
    "playlist": "playlist_id BIGINT, name STRING",
}

# Columns a table may lack in older extracts; the loader adds them as NULL.
OPTIONAL_COLUMNS: dict[str, tuple[str, ...]] = {"album": ("release_year",)}


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _data_type(text: str) -> T.DataType:
    text = text.strip().lower()
    if text in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[text]
    decimal = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", text)
    if decimal:
        return T.DecimalType(int(decimal.group(1)), int(decimal.group(2)))
    array = re.fullmatch(r"array<(.+)>", text)
    if array:
        return T.ArrayType(_data_type(array.group(1)))
    raise ValueError(f"unsupported column type: {text}")


def flat_schema(ddl: str) -> T.StructType:
    """StructType of a flat column list such as ``"id BIGINT, total DECIMAL(12,2)"``.

    Parsed locally (no Spark session needed), for the column types the store
    and its reports use.
    """
    fields = []
    for part in re.split(r",\s*(?![^()<>]*[)>])", ddl.strip()):
        name, _, kind = part.strip().partition(" ")
        fields.append(T.StructField(name, _data_type(kind), True))
    return T.StructType(fields)


def schema_of(table: str) -> T.StructType:
    """The declared StructType of a store table."""
    return flat_schema(STORE_TABLES[table])
