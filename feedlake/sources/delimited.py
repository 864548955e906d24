"""Parse delimited lines into named string fields using each file's own header.

Column positions are resolved from the header once per block or file, so each line only needs index lookups.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from feedlake.functions.delimited import (
    get_field,
    parse_header_names,
    find_column_index,
    split_fields,
)
from feedlake.functions.text import is_blank
from feedlake.layout import RECORD_TYPES, PRODUCTS, RecordType, Listing, header_name
from feedlake.sources.lines import numbered_lines
from feedlake.sources.roles import status_hint


def is_data_line() -> Column:
    """Return a predicate that matches non-blank numbered lines after their file's header."""
    return (col("line_number") > col("header_line_number")) & ~is_blank(col("line"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column with an array of its ``fields``."""
    return lines.withColumn("fields", split_fields(col("line"))).drop("line")


def with_positions(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace ``header`` with a ``positions`` array holding the column index of each of ``fields``."""
    return _with_positions(df, lit([header_name(field) for field in fields]))


def _with_positions(df: DataFrame, column_names: Column) -> DataFrame:
    positions = transform(
        column_names, lambda name: find_column_index(col("names"), name)
    )
    parsed_df = df.withColumn("names", parse_header_names(col("header")))
    return parsed_df.withColumn("positions", positions).drop("header", "names")


def extract_fields(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Extract ``fields`` at their ``positions`` into rows shaped like the raw_ tables, numbered by ``line_id``.

    Fields missing from the header are null, except ``mkt_type``, which is then inferred from the file name.
    """
    # Use a generator as an optimizer barrier. Otherwise Spark would re-split the line in every downstream filter on a
    # field, and would fuse parsing and cleaning into one generated method that is too large for the JVM to compile.
    return (
        with_fields(lines)
        .withColumn("picked", _fields_struct(tuple(fields)))
        .select("*", inline(array("picked")))
        .withColumnRenamed("line_number", "line_id")
        .drop("fields", "picked", "positions", "header_line_number")
    )


@cache
def _fields_struct(fields: tuple[str, ...]) -> Column:
    positions = {field: get("positions", index) for index, field in enumerate(fields)}
    values = {
        field: get_field(col("fields"), position)
        for field, position in positions.items()
    }
    if "mkt_type" in values:
        inferred_status = when(
            isnull(positions["mkt_type"]), status_hint(col("source_file"))
        )
        values["mkt_type"] = inferred_status.otherwise(values["mkt_type"])
    return struct(*(value.alias(field) for field, value in values.items()))


def raw_rows(
    blocks: DataFrame,
    record_types: Sequence[RecordType] = RECORD_TYPES,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Parse each data line of ``record_types`` into a row. ``fields`` defaults to all fields needed for cleaning."""
    fields = fields or list(
        dict.fromkeys(
            field for record_type in record_types for field in record_type.silver_fields
        )
    )
    matching_blocks = blocks.filter(
        col("role").isin([record_type.role for record_type in record_types])
    )
    return extract_fields(
        numbered_lines(with_positions(matching_blocks, fields)).filter(is_data_line()),
        fields,
    )


def parse_combined_rows(blocks: DataFrame) -> DataFrame:
    """Parse all record types into one DataFrame in a single pass. Use ``split_by_kind`` to separate them.

    Products have the most fields, so the other record types reuse the product columns by position. A column for every
    field of every record type would make the generated code too large for the JVM to compile.
    """
    column_name_cases = (
        when(
            col("role") == record_type.role,
            lit(list(map(header_name, record_type.silver_fields))),
        )
        for record_type in RECORD_TYPES
    )
    lines = numbered_lines(_with_positions(blocks, coalesce(*column_name_cases)))
    return extract_fields(lines.filter(is_data_line()), PRODUCTS.silver_fields)


def split_by_kind(df: DataFrame) -> Listing:
    """Split the output of ``parse_combined_rows`` into one raw DataFrame per record type."""

    def select_record_type(record_type: RecordType) -> DataFrame:
        fields = (
            col(column).alias(field)
            for column, field in zip(PRODUCTS.silver_fields, record_type.silver_fields)
        )
        return df.filter(col("role") == record_type.role).select(
            *df.drop(*PRODUCTS.silver_fields).columns, *fields
        )

    return Listing(*map(select_record_type, RECORD_TYPES))


def unpivot_fields(blocks: DataFrame) -> DataFrame:
    """Unpivot to one row per data line and distinct header name, with ``column_name`` and ``field_value``."""
    columns = transform(
        array_remove(array_distinct("names"), ""),
        lambda name: struct(
            name.alias("column_name"),
            find_column_index(col("names"), name).alias("position"),
        ),
    )
    blocks_with_columns = blocks.withColumn(
        "names", parse_header_names(col("header"))
    ).withColumn("columns", columns)
    return (
        with_fields(numbered_lines(blocks_with_columns).filter(is_data_line()))
        .select("*", inline_outer("columns"))
        .filter(isnotnull("column_name"))
        .withColumn("field_value", get_field(col("fields"), col("position")))
        .drop("header", "header_line_number", "names", "columns", "fields", "position")
    )
