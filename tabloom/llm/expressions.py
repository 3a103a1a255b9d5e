"""Array expressions that keep per-document work close to linear in the document's length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Appending to an array copies it, so a fold would be quadratic. This uses a Hillis-Steele scan
    instead, doubling the stride at each step.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def run_scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return bind(values, run_scan)


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping (start, end) spans and return them sorted."""

    def merge(endpoints: Column) -> Column:
        starts, ends = endpoints.starts, endpoints.ends
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    def sort_endpoints(array: Column) -> Column:
        starts = F.sort_array(array["start"])
        ends = F.sort_array(array["end"])
        return F.struct(starts.alias("starts"), ends.alias("ends"))

    return bind(bind(spans, sort_endpoints), merge)
