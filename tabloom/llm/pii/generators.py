"""Regex patterns that generate candidate PII spans, and validators for their formats.

Unbounded quantifiers are possessive and only start matching at the beginning of a run of their
characters, so no input can cause quadratic backtracking or a stack overflow.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.llm.expressions import bind, scan

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "national_id", "iban", "secret")
CONTEXT_CHARS = 32
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Check that a digit string has at most 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return F.when(position % 2 == 0, digit).otherwise(
            F.translate(digit, "123456789", "246813579")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), weight_digit
    )
    total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.cast("int"))
    return (F.length(digits) <= 19) & (total % 10 == 0)


def passes_iban_check(value: Column) -> Column:
    """Check that a value has the IBAN format and a valid mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    chars = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    has_iban_format = value.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9 ]{8,40}$")
    return has_iban_format & (F.aggregate(chars, F.lit(0), update_remainder) == 1)


def _is_card_number(value: Column) -> Column:
    return bind(
        extract_digits(value),
        lambda digits: (F.length(digits) >= 14) & passes_luhn(digits),
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidate spans from the leftmost, non-overlapping matches of a regex.

    The regex only runs on texts that pass the prefilter named by `clue`. If a validator (`proof`)
    is set, matches that pass it are marked `certain` and the rest are dropped. Otherwise, the
    classifier scores the matches.
    """

    kind: str
    clue: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"),
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(extract_digits(value)).between(10, 15),
    ),
    CandidateGenerator(
        "email",
        "spelled_at",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip", "sign", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4}){3}"
        r"|[0-9]{3}[ .-][0-9]{6}[ .-][0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})"
        r"(?:[ ./-]?[0-9]{3,4}[ .-]?[0-9]{3,4}|(?:[ .-][0-9]{2}){3,4})(?![0-9])",
    ),
    CandidateGenerator(
        "national_id",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z](?<!\w{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator("secret", "sign", r"""(?<=[=:] ?["']?)[\w+/!#$%&*-]{8,}+"""),
    CandidateGenerator(
        "secret",
        "digit",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/!#$%&*-]{7,}+",
    ),
)
SCORED_GENERATOR_INDICES = [
    index for index, generator in enumerate(GENERATORS) if not generator.proof
]


def find_candidate_spans(text: Column) -> Column:
    """Return the candidate spans that all generators find in a text. Spans may overlap.

    Each span has a `generator` index, the matched `value`, the context `before` and `after` it, a
    `certain` flag, and zero-based offsets: `start` and `end` in code points, and `byte_start` and
    `byte_end` in bytes.
    """
    prefilters = F.struct(
        text.rlike("[0-9]").alias("digit"),
        text.contains("@").alias("at_sign"),
        (text.contains("[at]") | text.contains("(at)")).alias("spelled_at"),
        (text.contains(":") | text.contains("=")).alias("sign"),
    )

    def extract_matches(flags: Column) -> Column:
        return F.array(
            *[
                F.when(
                    flags[gen.clue], F.regexp_extract_all(text, F.lit(gen.pattern), 0)
                )
                for gen in GENERATORS
            ]
        )

    def build_spans(matches: Column, generator_index: Column) -> Column:
        pattern = collection_literal(
            [gen.pattern for gen in GENERATORS], "array<string>"
        )[generator_index]
        spans = bind(
            F.split(text, pattern),
            lambda gaps: _locate_matches(matches, gaps, generator_index),
        )
        return F.when(F.size(matches) > 0, spans)

    def is_valid(span: Column) -> Column:
        checks = [
            F.when(span.generator == index, gen.proof(span.value))
            for index, gen in enumerate(GENERATORS)
            if gen.proof
        ]
        return F.coalesce(*checks, F.lit(True))

    return F.filter(
        F.flatten(
            F.array_compact(F.transform(bind(prefilters, extract_matches), build_spans))
        ),
        is_valid,
    )


def _locate_matches(matches: Column, gaps: Column, generator_index: Column) -> Column:
    """Build a span for each match, using a cumulative sum of gap and match lengths for offsets."""

    def segment_lengths(value: Column, i: Column) -> Column:
        n_chars = F.length(gaps[i]) + F.length(value)
        return F.array(n_chars, F.octet_length(gaps[i]) + F.octet_length(value))

    def build_span(end: Column, i: Column) -> Column:
        return F.struct(
            generator_index.alias("generator"),
            (~generator_index.isin(SCORED_GENERATOR_INDICES)).alias("certain"),
            matches[i].alias("value"),
            F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            (end[0] - F.length(matches[i])).alias("start"),
            end[0].alias("end"),
            (end[1] - F.octet_length(matches[i])).alias("byte_start"),
            end[1].alias("byte_end"),
        )

    end_offsets = scan(
        F.transform(matches, segment_lengths),
        lambda a, b: F.array(a[0] + b[0], a[1] + b[1]),
    )
    return F.transform(end_offsets, build_span)
