"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader assumes that all files share one header, and ``from_csv`` parses a single
record with a known field count. Each upload has its own header, so uploads are parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers prevent backtracking and stack overflows, regardless of input length.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD = rf"(?!\r?\n|\z){FIELD}(?:,{FIELD})*+"
UNCLOSED_QUOTE_LINE = rf'\A(?:(?:"{QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT}\z'


def ends_inside_quotes(line: Column, starts_in_quotes: bool) -> Column:
    """Return whether a line ends inside a quoted field. Quotes within unquoted fields are treated as literals."""
    normalized_line = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(
        line.contains('"'), normalized_line.rlike(UNCLOSED_QUOTE_LINE)
    ).otherwise(starts_in_quotes)


def split_records(content: Column) -> Column:
    """Split file content into records, dropping line terminators, empty lines and any leading byte-order mark."""
    text = F.when(
        content.startswith(BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    ).otherwise(content)
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a field without trimming it. Empty fields, quoted or not, become null."""
    is_quoted = field.startswith('"') & field.endswith('"')
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
