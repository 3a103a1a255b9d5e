"""Expressions for parsing manually entered dates and calculating ages."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column, collection_literal

MONTHS = (
    "january february march april may june july august september october november december"
).split()
DAYS_PER_YEAR = 365.25
# Two-digit years up to and including this value map to the 2000s, the rest to the 1900s.
TWO_DIGIT_YEAR_CUTOFF = 68

# Regex for each supported date format, mapped to a replacement in year-month-day order.
DATE_PATTERNS = {
    r"(\d{4})-(\d\d?)-(\d\d?)": "$1 $2 $3",
    r"(\d\d?)/(\d\d?)/(\d{4})": "$3 $1 $2",
    r"([A-Za-z]+) (\d\d?),? (\d{4})": "$3 $1 $2",
    r"(\d\d?) ([A-Za-z]+) (\d{4})": "$3 $2 $1",
    r"(\d\d?)\.(\d\d?)\.(\d\d)": "$3 $2 $1",
}


def parse_date(text: ColumnOrName) -> Column:
    """Parse any of `DATE_PATTERNS`, ignoring case and surrounding spaces; null if none matches."""
    text = F.trim(as_column(text))
    patterns = {rf"\A{p}\z": replacement for p, replacement in DATE_PATTERNS.items()}
    normalized = F.coalesce(
        *[
            F.when(text.rlike(p), F.regexp_replace(text, p, patterns[p]))
            for p in patterns
        ]
    )
    # Wrap the parts in a single-element array so the regexes are evaluated only once per row.
    return F.transform(F.array(F.split(normalized, " ")), _date_from_parts)[0]


def _date_from_parts(parts: Column) -> Column:
    month_lookup = {
        name[:size]: i for i, name in enumerate(MONTHS, 1) for size in (3, None)
    }
    month_name = F.translate(parts[1], ascii_uppercase, ascii_lowercase)
    month_number = F.try_element_at(
        collection_literal(month_lookup, "map<string,int>"), month_name
    )
    month = F.coalesce(month_number.cast("string"), parts[1])
    year = (
        F.when(F.length(parts[0]) == 4, F.nullif(parts[0], F.lit("0000")))
        .when(
            parts[0].cast("int") <= TWO_DIGIT_YEAR_CUTOFF,
            F.concat(F.lit("20"), parts[0]),
        )
        .otherwise(F.concat(F.lit("19"), parts[0]))
    )
    return F.concat(year, F.lit("-"), month, F.lit("-"), parts[2]).try_cast("date")


def age_in_days(start: ColumnOrName, as_of: date | Column) -> Column:
    """Return the number of days from `start` to `as_of`, negative if `start` is later."""
    return F.datediff(F.lit(as_of), as_column(start))


def duration_in_years(start: ColumnOrName, as_of: date | Column) -> Column:
    """Return the age in fractional years, assuming 365.25 days per year."""
    return age_in_days(start, as_of) / DAYS_PER_YEAR


def whole_years(start: ColumnOrName, as_of: date | Column) -> Column:
    """Return the number of completed years, or null if `start` is after `as_of`.

    In non-leap years, the anniversary of 29 February is 28 February.
    """
    start, end = as_column(start), F.lit(as_of)
    years = F.year(end) - F.year(start)
    is_before_anniversary = F.add_months(start, years * 12) > end
    return F.when(start <= end, years - is_before_anniversary.cast("int"))


def calendar_years(start: ColumnOrName, as_of: date | Column) -> Column:
    """Return completed years plus the fraction of a year elapsed since the last anniversary."""
    years = whole_years(start, as_of)
    year_start = F.add_months(as_column(start), years * 12)
    year_end = F.add_months(as_column(start), (years + 1) * 12)
    return years + age_in_days(year_start, as_of) / F.datediff(year_end, year_start)
