"""Decode bytes into lines and parse lines into tilde-delimited fields.

Spark's CSV reader maps columns by position across all files and handles unescaped quotes heuristically. Here each
file has its own header, and quotes that do not enclose a whole field are treated as literal text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    element_at,
    get,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    substr,
    transform,
    when,
)

from feedlake.functions.text import null_if_empty, strip

DELIMITER = "~"
BYTE_ORDER_MARK = "\ufeff"

# Matches a delimiter followed by a quoted field (contents in group 1) or an unquoted field (group 2). Possessive
# quantifiers prevent a regex stack overflow on long lines.
_FIELD_PATTERN = (
    rf'{DELIMITER}(?:"((?:[^"]++|"")*+)"(?={DELIMITER}|\z)|([^{DELIMITER}]*+))'
)


def decode(content: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF."""
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte-order mark (BOM), if present."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_lines(text: Column) -> Column:
    """Split ``normalize_line_endings`` output into lines. A trailing newline adds no line, and '' yields no lines."""
    lines = split(text, "\n")
    return F.slice(lines, 1, size(lines) - (element_at(lines, -1) == "").cast("int"))


def get_leading_lines(text: Column) -> Column:
    """Return the lines up to and including the first non-blank line, or all lines if they are all blank."""
    return split(regexp_extract(text, r"(?U)\A\s*+[^\r\n]*+", 0), r"\r\n?|\n")


def split_fields(line: Column) -> Column:
    """Split a line into untrimmed fields, removing enclosing quotes. Quoted fields may hold '~' and doubled quotes."""
    return when(line.contains('"'), _split_quoted(line)).otherwise(
        split(line, DELIMITER)
    )


def _split_quoted(line: Column) -> Column:
    """Split a line that contains quotes, using LF and CR as sentinels since neither can occur in a line.

    LF marks the start of a field and CR the end of its quoted part. Unquoting each field separately would require a
    lambda, which disables codegen for the whole parse.
    """
    marked_line = regexp_replace(
        concat(lit(DELIMITER), line), _FIELD_PATTERN, "\n$1\r$2"
    )
    return split(regexp_replace(marked_line, r'\A\n|"(")|\r([^\n]*+)', "$1$2"), "\n")


def parse_header_names(header: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names, keeping empty and duplicate names in place."""
    return transform(split_fields(header), lambda name: lower(strip(name)))


def find_column_index(header_names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in ``header_names``, or null if absent."""
    return (
        size(header_names) - nullif(array_position(reverse(header_names), name), lit(0))
    ).cast("int")


def get_field(fields: Column, index: Column) -> Column:
    """Return the field at ``index``, or null if the field is empty or the index is null or out of bounds."""
    return null_if_empty(get(fields, index))
