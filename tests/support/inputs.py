"""Builders for small test inputs. All names, numbers and corrupt bytes are synthetic."""

import io
import os
import warnings
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedlake.layout import Listing
from feedlake.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 9, 1, tzinfo=UTC)

PRODUCT_HEADER = "Ingredient~Trade_Name~Applicant~Strength~Appl_No~Product_No~TE_Code~Approval_Date~RLD~Type"
PATENT_HEADER = "Appl_No~Product_No~Patent_No~Patent_Expire_Date_Text"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table. Omitted columns are null, and ``line_id`` defaults to the 1-based row number."""
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[type_name] for column, type_name in columns}
    )
    return pa.Table.from_pylist(
        [{"line_id": line_id, **row} for line_id, row in enumerate(rows, start=1)],
        schema,
    )


def make_dataframe(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def raw(
    spark: SparkSession, products=(), patents=(), exclusivity=(), prefix: str = "raw"
) -> Listing:
    tables = zip(Listing._fields, (products, patents, exclusivity))
    return Listing(
        *(make_dataframe(spark, f"{prefix}_{name}", rows) for name, rows in tables)
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def write_file(path: Path, content: bytes | None, day: int = 1) -> None:
    """Write a file with its mtime on epoch day ``day``. If ``content`` is None, reads fail the Hadoop checksum."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"?" if content is None else content)
    if content is None:
        path.with_name(f".{path.name}.crc").write_bytes(
            b"crc\0" + (512).to_bytes(4) + bytes(4)
        )
    os.utime(path, (day * 86_400, day * 86_400))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def product(appl_no="1", product_no="1", **fields) -> dict:
    defaults = {
        "ingredient": "ZINOL",
        "trade_name": "ZINEX",
        "applicant": "ACME",
        "strength": "5MG",
        "mkt_type": "RX",
    }
    return {"appl_no": appl_no, "product_no": product_no, **defaults, **fields}


def patent(appl_no="1", product_no="1", patent_no="900", **fields) -> dict:
    return {
        "appl_no": appl_no,
        "product_no": product_no,
        "patent_no": patent_no,
        **fields,
    }


def exclusivity(appl_no="1", product_no="1", exclusivity_code="NCE", **fields) -> dict:
    return {
        "appl_no": appl_no,
        "product_no": product_no,
        "exclusivity_code": exclusivity_code,
        **fields,
    }


def make_product_file(*trade_names: str) -> str:
    """Build a product file with one row per trade name and application numbers starting at 1."""
    lines = (
        f"ZINOL~{name}~ACME~5MG~{appl_no}~1~AB~Jan 5, 2020~Yes~RX"
        for appl_no, name in enumerate(trade_names, 1)
    )
    return "\n".join([PRODUCT_HEADER, *lines])


def landed_files(*deliveries: dict[str, str | bytes | None]) -> list[dict]:
    """Build ``landed_files`` rows for one feed's daily deliveries, each given as a mapping of path to content."""
    files = [
        (index, *file)
        for index, delivery in enumerate(deliveries, start=1)
        for file in delivery.items()
    ]
    return [
        {
            "file_id": file_id,
            "delivery_id": delivery_id,
            "feed_id": 1,
            "landed_at": START_TIME + timedelta(days=delivery_id),
            "file_path": path,
            "file_bytes": content.encode() if isinstance(content, str) else content,
        }
        for file_id, (delivery_id, path, content) in enumerate(files, start=1)
    ]


def make_zip(
    members: dict | Iterable[tuple], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as zip_file:
        for path, content in members.items() if isinstance(members, dict) else members:
            zip_file.writestr(path, content)
    return buffer.getvalue()


def archive(
    archive_id: int,
    content: dict | bytes | None,
    feed_id: int = 1,
    day: int | None = None,
) -> dict:
    """Build a ``landed_archives`` row fetched ``day`` days (default: ``archive_id``) after ``START_TIME``."""
    return {
        "archive_id": archive_id,
        "feed_id": feed_id,
        "fetched_at": START_TIME + timedelta(days=archive_id if day is None else day),
        "zip_bytes": make_zip(content) if isinstance(content, dict) else content,
    }
