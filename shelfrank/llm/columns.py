"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, the same six characters that ``bytes.split()`` splits on.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines an expression wherever it is used, so inside a higher-order array function it
    would otherwise be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
