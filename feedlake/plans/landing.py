"""Preprocess landed data before any layer is loaded: unpack archives, classify files and parse their fields."""

from pyspark.sql import DataFrame, SparkSession

from feedlake.sinks.table import Table
from feedlake.sinks.warehouse import Warehouse
from feedlake.sources.archives import (
    MEMBER_LAYOUT,
    unpack,
    unpacked_files,
    unpacking_problems,
)
from feedlake.sources.delimited import unpivot_fields
from feedlake.sources.lines import file_blocks
from feedlake.sources.roles import assign_roles
from feedlake.sources.tables import read_table


def unpacked_members_table(warehouse: Warehouse) -> Table:
    """Return the table of the most recently unpacked archive members."""
    return warehouse.table("landing", "members", **MEMBER_LAYOUT)


def write_unpacked_members(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the unpacked members table, then store and return the corrupt archives and skipped members."""
    members = unpacked_members_table(warehouse)
    problems = warehouse.table("control", "unpacking_problems")
    members.replace(unpack(archives))
    problems.replace(unpacking_problems(members.read()))
    return problems.read()


def unpack_archives(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Unpack all landed archives and list the files in the valid ones, with their sizes and hashes."""
    warehouse = Warehouse.at(spark, target)
    write_unpacked_members(read_table(spark, data_dir, "landed_archives"), warehouse)
    return unpacked_files(unpacked_members_table(warehouse).read())


def resolve_file_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each landed file is its delivery's product, patent or exclusivity file."""
    return assign_roles(read_table(spark, data_dir, "landed_files"))


def parse_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot landed files to one row per field with its header name, so files of any schema can be inspected."""
    files = read_table(spark, data_dir, "landed_files").select("file_id", "file_bytes")
    return unpivot_fields(file_blocks(files)).select(
        "file_id", "line_number", "column_name", "field_value"
    )
