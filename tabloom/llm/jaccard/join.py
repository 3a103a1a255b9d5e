"""Cluster documents by exact Jaccard similarity of their shingle sets, without enumerating pairs.

Identical sets are deduplicated first. The remaining sets are grouped into families by the rare
shingles they share, and each family is hash-partitioned into cells of bounded size. Each cell is
self-joined and then probed with the sets from other cells that pass its prefix filter.

A family too large for one cell is first joined against its hub, or representative set. Members
connected to the hub are marked `settled`: further matches among them can't change the connected
components, so they are never compared with each other across cells.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.llm import arrays
from tabloom.llm.components import connected_components
from tabloom.llm.corpus import Corpus, deduplicate_by_id, stage_and_release
from tabloom.llm.jaccard.cells import (
    CELL_KEY,
    MEMBER,
    PIVOT,
    VISITOR,
    salt_cells,
    join_cells,
)
from tabloom.llm.jaccard.prefixes import build_prefix_postings
from tabloom.llm.jaccard.sets import Shingler, Threshold
from tabloom.llm.parcels import BUCKET_BYTES
from tabloom.llm.salting import join_salted
from tabloom.llm.texts import split_batches
from tabloom.plans.materialize import stage

# Target number of shingles per cell. Each set counts as at least _MIN_WEIGHT shingles.
SHINGLES_PER_CELL = 2**20
_MIN_WEIGHT = 2**10
_GROUP_KEY = ["family", "settled"]


def similar_groups(
    docs: DataFrame,
    shingle: int = 5,
    similarity: float = 0.8,
    count_links: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    cell_shingles: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard index of at least `similarity`.

    A shingle is `shingle` consecutive words. Words are split on ASCII whitespace, with A to Z
    lowercased, and shingles are compared by keyed hash. Returns `doc_id`, `n_shingles` and
    `component_id`, the smallest id in the document's connected component. `count_links` adds
    `n_links`, the number of directly matching documents, which takes time quadratic in the number
    of distinct texts in a component.

    A text shorter than `shingle` words is a single shingle. A text that is null or has no words has
    no shingles and matches nothing. Long texts are not truncated. Rows with a null id are dropped,
    and rows that share an id are deduplicated, keeping the greatest text. Other columns are
    ignored. Empty input gives an empty result.
    """
    corpus = Corpus.of(docs, id_column, text_column)
    threshold = Threshold.of(similarity)
    shingler = Shingler(shingle)
    exact_groups = _group_identical_sets(corpus, shingler)
    n_shingles = exact_groups.agg(F.sum("n_shingles")).first()[0] or 0
    distinct_docs = exact_groups.filter("doc_id = first_id").select("doc_id", "copies")
    postings = build_prefix_postings(
        corpus, n_shingles, shingler, threshold, bucket_bytes
    )
    postings = _with_hubs(stage(postings.join(distinct_docs, "doc_id")))
    members = postings.groupBy("doc_id", "size", "copies").agg(
        F.min("hub").doc_id.alias("family")
    )
    members = _assign_cells(
        stage(members.withColumn("settled", F.lit(False))), cell_shingles
    )
    candidate_docs = members.select("doc_id", "copies").hint("merge")
    sets = _build_shingle_sets(corpus.rows.join(candidate_docs, "doc_id"), shingler)

    hub_edges = (
        members.limit(0)
        if count_links
        else _find_hub_connected_members(members, sets, threshold)
    )
    if not hub_edges.isEmpty():
        settled = hub_edges.select("doc_id", F.lit(True).alias("settled"))
        flagged = members.select("doc_id", "size", "family").join(
            settled, "doc_id", "left"
        )
        members = _assign_cells(
            stage(flagged.fillna({"settled": False})), cell_shingles
        )
    roles = salt_cells(
        _to_member_roles(members), _find_probe_cells(postings, members, threshold)
    )
    cell_edges = stage_and_release(join_cells(roles, sets, threshold))

    edges = cell_edges.select("doc_id", "other_id").union(
        hub_edges.select("doc_id", "family")
    )
    components = connected_components(edges).toDF("first_id", "least_id")
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("least_id", "first_id").alias("component_id"),
    ]
    if count_links:
        degrees = (
            cell_edges.groupBy("doc_id")
            .agg(F.sum("n_links"))
            .toDF("first_id", "degree")
        )
        components = components.join(degrees, "first_id", "outer")
        columns.append(
            (F.coalesce("degree", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        )
    return join_salted(exact_groups, components, ["first_id"], "left").select(*columns)


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 5,
    similarity: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each `similar_groups` cluster, with all columns.

    Texts that are null or have no words match nothing, so they are all kept. Rows with a null id
    are dropped, and rows that share an id are deduplicated, keeping the greatest text. Empty input
    gives an empty result.
    """
    groups = similar_groups(
        docs, shingle, similarity, id_column=id_column, text_column=text_column
    )
    duplicates = stage(groups.filter("doc_id != component_id").select("doc_id")).hint(
        "merge"
    )
    unique_docs = deduplicate_by_id(docs, id_column, text_column)
    return unique_docs.join(
        duplicates, unique_docs[quoted(id_column)] == duplicates.doc_id, "anti"
    )


def _group_identical_sets(corpus: Corpus, shingler: Shingler) -> DataFrame:
    """Group documents with identical shingle sets.

    Returns each document's `n_shingles` and its group's smallest id (`first_id`) and size (`copies`).
    """

    def hash_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingles, sizes = shingler.sets(chunk["text"])
            offsets = arrays.counts_to_offsets(sizes)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b])
                for a, b in zip(offsets, offsets[1:])
            ]
            yield pa.record_batch(
                [chunk["doc_id"], sizes, digests], ["doc_id", "size", "digest"]
            )

    sets = stage(
        corpus.rows.mapInArrow(
            hash_sets, "doc_id bigint, n_shingles bigint, digest binary"
        )
    )
    duplicate_groups = (
        sets.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return stage(
        join_salted(sets, stage(duplicate_groups), ["digest"], "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("first_id", "doc_id").alias("first_id"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )
    )


def _with_hubs(postings: DataFrame) -> DataFrame:
    """Keep terms with multiple postings, and add each term's most representative set as `hub`."""
    sort_key = F.struct("own", (-F.col("rarest")).alias("rarity"), "doc_id")
    hubs = postings.groupBy("term").agg(
        F.min(sort_key).alias("hub"), F.count("*").alias("n")
    )
    return stage(join_salted(postings, stage(hubs.filter("n > 1").drop("n")), ["term"]))


def _assign_cells(members: DataFrame, cell_shingles: int) -> DataFrame:
    """Hash-partition each group, adding its `weight` and `n_cells` and each member's `cell`."""
    weight = F.sum(F.greatest("size", F.lit(_MIN_WEIGHT)))
    n_cells = F.least(F.ceil(weight / cell_shingles), F.count("*"))
    groups = members.groupBy(*_GROUP_KEY).agg(
        weight.alias("weight"), n_cells.alias("n_cells")
    )
    joined = join_salted(members, stage(groups), _GROUP_KEY)
    return stage(joined.withColumn("cell", F.pmod(F.xxhash64("doc_id"), "n_cells")))


def _build_shingle_sets(docs: DataFrame, shingler: Shingler) -> DataFrame:
    def serialise_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingles, sizes = shingler.sets(chunk["text"])
            packed = arrays.to_arrow_strings(
                shingles, arrays.counts_to_offsets(sizes) * shingles.itemsize
            )
            keys = chunk.select(["doc_id", "copies"])
            yield keys.append_column("shingles", packed.cast("binary"))

    sets = docs.mapInArrow(
        serialise_sets, "doc_id bigint, copies bigint, shingles binary"
    )
    return stage_and_release(sets)


def _to_member_roles(members: DataFrame) -> DataFrame:
    role = F.when(F.col("doc_id") == F.col("family"), PIVOT).otherwise(MEMBER)
    return members.select(*CELL_KEY, role.alias("role"), "doc_id")


def _find_hub_connected_members(
    members: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the members of multi-cell families that connect to the hub within their own cell."""
    multi_cell = members.filter("n_cells > 1")
    if multi_cell.isEmpty():
        return multi_cell
    hubs = multi_cell.select(
        *CELL_KEY, F.lit(PIVOT).alias("role"), F.col("family").alias("doc_id")
    )
    roles = (
        _to_member_roles(multi_cell)
        .unionByName(hubs)
        .distinct()
        .withColumn("lane", F.lit(0))
    )
    edges = join_cells(roles, sets, threshold)
    hub_edges = edges.select("doc_id", F.col("other_id").alias("family"))
    return stage_and_release(multi_cell.join(hub_edges, ["doc_id", "family"], "semi"))


def _find_probe_cells(
    postings: DataFrame, members: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return the cells, other than its own, that each set must probe as a visitor.

    A group's postings for a term form one block, which a set skips unless the block's size and
    position bounds allow a match. Each pair is probed in one direction only: sets in lower-weight
    groups probe higher-weight groups.
    """
    size = F.col("size")
    remaining = F.col("size") - F.col("position")
    size_bound = (
        remaining * (threshold.parts + threshold.whole) - size * threshold.parts
    )
    member_postings = stage(
        postings.select("doc_id", "term", "position")
        .join(members, "doc_id")
        .select(
            "doc_id",
            "term",
            "cell",
            F.struct("weight", *_GROUP_KEY, "n_cells").alias("group"),
            size_bound.alias("room"),
            (size * threshold.parts).alias("need"),
        )
    )
    blocks = member_postings.groupBy("term", F.col("group").alias("host")).agg(
        F.max("room").alias("most_room"), F.min("need").alias("least_need")
    )
    group, target = F.col("group"), F.col("host")
    should_probe = (group < target) | (
        (group == target) & ~target.settled & (target.n_cells > 1)
    )
    target_groups = stage(
        join_salted(member_postings, stage(blocks), ["term"])
        .filter(should_probe & F.expr("room >= least_need AND most_room >= need"))
        .withColumn("home", F.when(group == target, F.col("cell")))
        .select("doc_id", "host.family", "host.settled", "home")
        .distinct()
    )
    return (
        join_salted(target_groups, members.select(*CELL_KEY).distinct(), _GROUP_KEY)
        .filter(F.col("home").isNull() | (F.col("home") < F.col("cell")))
        .select(*CELL_KEY, F.lit(VISITOR).alias("role"), "doc_id")
    )
