"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of Unicode letters. Null yields an empty array."""
    lowercased = F.lower(F.coalesce(as_column(text), F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"\p{L}+"), 0)


def extract_first_match(text: ColumnOrName, pattern: str) -> Column:
    """Extract the first capture group of the first match, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(as_column(text), pattern, 1), F.lit(""))


def normalize_name(text: ColumnOrName) -> Column:
    """Lowercase the text and replace each run of whitespace with an underscore."""
    return F.regexp_replace(F.lower(as_column(text)), r"(?U)\s+", "_")


def split_distinct(text: ColumnOrName, separator: str = ",") -> Column:
    """Split delimited text into distinct, trimmed, non-empty items. Null yields an empty array."""
    items = F.split(F.coalesce(as_column(text), F.lit("")), separator)
    return F.array_distinct(
        F.array_remove(F.transform(items, lambda item: F.trim(item)), "")
    )
