"""Run the similarity join within each cell, a bounded-size partition of the shingle sets.

A cell's members are indexed. The index is then probed with the members themselves and with the
cell's visitors, which are probe-only sets from other cells.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.jaccard.index import SetIndex
from tabloom.llm.jaccard.sets import Threshold
from tabloom.llm.salting import join_salted
from tabloom.llm.texts import split_batches
from tabloom.plans.materialize import stage

CELL_KEY = ["family", "settled", "cell"]
# The roles a set can have in a cell, in processing order.
PIVOT, MEMBER, VISITOR = range(3)
VISITORS_PER_LANE = 4096
_SALTED_CELL_KEY = [*CELL_KEY, "lane"]
_EDGE_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("doc_id", "other_id", "n_links")}
)
_EDGES_PER_BATCH = 10_000


class _ShingleSet(NamedTuple):
    family: int
    settled: bool
    cell: int
    lane: int
    role: int
    doc_id: int
    copies: int
    shingles: bytes


def salt_cells(members: DataFrame, visitors: DataFrame) -> DataFrame:
    """Union members and visitors, adding a `lane` salt column to split up skewed cells.

    Each visitor is hashed to one salt value, and members are replicated to all of them.
    """
    visitors = stage(visitors)
    salt_counts = visitors.groupBy(*CELL_KEY).agg(
        F.ceil(F.count("*") / VISITORS_PER_LANE).alias("lanes")
    )
    if (salt_counts := stage(salt_counts.filter("lanes > 1"))).isEmpty():
        return members.unionByName(visitors).withColumn("lane", F.lit(0))
    n_salts = F.coalesce("lanes", F.lit(1))
    salt = F.pmod(F.xxhash64("doc_id", "role"), n_salts)
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted = join_salted(visitors, salt_counts, CELL_KEY, "left").withColumn(
        "lane", salt
    )
    return (
        members.join(salt_counts, CELL_KEY, "left")
        .withColumn("lane", all_salts)
        .unionByName(salted)
    )


def join_cells(roles: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Return edges (`doc_id`, `other_id`) with the same connectivity as all matches in the cells.

    `roles` assigns documents a cell, a salt (`lane`) and a role. Matching pairs aren't enumerated:
    a member points to the first member of its connected component, and a visitor to a member of
    the component it matches. `n_links` is the sum of `copies` over a document's matches in the cell.
    """

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _ShingleSet(**row)
            for chunk in split_batches(batches, "shingles")
            for row in chunk.to_pylist()
        )
        cells = groupby(rows, lambda row: row[: len(_SALTED_CELL_KEY)])
        edges = (edge for _, cell in cells for edge in _join_cell(cell, threshold))
        for batch in batched(edges, _EDGES_PER_BATCH):
            yield pa.record_batch(list(zip(*batch)), _EDGE_SCHEMA)

    return (
        join_salted(roles.select(*_SALTED_CELL_KEY, "role", "doc_id"), sets, ["doc_id"])
        .repartition(*_SALTED_CELL_KEY)
        .sortWithinPartitions(*_SALTED_CELL_KEY, "role", "doc_id")
        .mapInArrow(join_partition, "doc_id bigint, other_id bigint, n_links bigint")
    )


def _join_cell(
    rows: Iterable[_ShingleSet], threshold: Threshold
) -> Iterator[tuple[int, int, int]]:
    role_groups = groupby(rows, lambda row: row.role == VISITOR)
    members = list(next(role_groups)[1])
    sets = [np.frombuffer(member.shingles, np.uint64) for member in members]
    ids, copies = np.array([(member.doc_id, member.copies) for member in members]).T
    index = SetIndex(sets, threshold)
    roots = np.arange(len(ids))
    n_links = np.zeros_like(ids)

    def merge_components(indices: np.ndarray) -> None:
        root_mask = np.zeros(len(roots), bool)
        root_mask[roots[indices]] = True
        roots[root_mask[roots]] = root_mask.argmax()

    # Members are replicated to every salt value, so self-join them only for salt 0.
    for member in range(1, 0 if members[0].lane else len(ids)):
        matches = index.partners(sets[member], among=member)
        n_links[matches] += copies[member]
        n_links[member] += copies[matches].sum()
        merge_components(np.append(matches, member))
    for visitor in (row for _, visitors in role_groups for row in visitors):
        matches = index.partners(
            np.frombuffer(visitor.shingles, np.uint64), among=len(ids)
        )
        if len(matches):
            n_links[matches] += visitor.copies
            merge_components(matches)
            yield visitor.doc_id, ids[roots[matches[0]]], copies[matches].sum()
    yield from zip(ids, ids[roots], n_links)
