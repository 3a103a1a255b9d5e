"""Classifier features for a candidate PII span, based on its format and adjacent characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.llm.pii.generators import (
    SCORED_GENERATOR_INDICES,
    extract_digits,
    passes_iban_check,
    passes_luhn,
)

# Words commonly used as placeholders for secrets in documentation.
PLACEHOLDERS = "example changeme your xxxx redacted undefined required".split()


def span_features(span: Column) -> Column:
    """Return the numeric feature vector for a span from `find_candidate_spans`."""
    value = span.value
    before = F.lower(span.before)
    after = F.lower(span.after)
    length = F.length(value)
    digits = extract_digits(value)

    def char_ratio(char_class: str) -> Column:
        return F.regexp_count(value, F.lit(char_class)) / length

    features = [
        *[span.generator == index for index in SCORED_GENERATOR_INDICES],
        length,
        F.length(digits),
        F.ascii(digits),
        F.size(F.array_distinct(F.split(value, ""))),
        F.regexp_count(value, F.lit("[ .:/_-]")),
        *map(char_ratio, ("[0-9]", "[A-Z]", "[a-z]", "[0-9a-fA-F]")),
        F.regexp_count(value, F.lit("[0-9][A-Za-z]|[a-z][A-Z]")) / length,
        value.rlike(r"^[+(]"),
        value.rlike(r"^[0-9]{3}([ .-])[0-9]{2,3}\1[0-9]{4}$"),
        value.rlike(r"^([a-z]{2,4}[_-]|[A-Z]{4})[A-Za-z0-9]{16}"),
        value.contains("::"),
        F.lower(value).rlike("|".join(PLACEHOLDERS)),
        passes_luhn(digits),
        passes_iban_check(value),
        before.rlike(r"([0-9][.,]|[a-z/#$])\z"),
        after.rlike(r"^([.,][0-9]|[a-z/])"),
        before.rlike(r"""[=:] ?["']?\z"""),
    ]
    return F.array(*[feature.cast("double") for feature in features])
