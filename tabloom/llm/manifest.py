"""A Merkle manifest of a dataset: one root digest, and a short inclusion proof for each row.

The rows in each group, such as a source, form a tree whose root is the group's subroot, and the
subroots form a top-level tree. Leaves are ranked once globally, and each node is labeled with the
interval [lo, hi) of the leaf ranks below it. This encodes the tree structure without pointers:

- A node's parent is the node one level up whose interval contains its own. It can only be in one
  bucket of that level, so containment is an equi-join with at most `fan_out` rows per join key.
- A node's siblings are the children in the parent's interval that fall outside its own.

No step collects a whole group, so a heavily skewed group costs no more than many small ones.
Rows are read once and only their digests are shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnOrName, as_column
from tabloom.plans.materialize import join_skewed, stage
from tabloom.plans.ordering import number_rows

_NO_ANCESTORS = (
    "cast(array() AS array<array<struct<lo: bigint, hi: bigint, digest: string>>>)"
)


def leaf_digest(fields: Sequence[ColumnOrName]) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<text>`, or `-` if null."""
    values = [as_column(field).cast("string") for field in fields]
    encoded = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*[F.coalesce(field, F.lit("-")) for field in encoded]), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof, without reading other rows."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat_ws("", step.left, node, step.right), 256),
    )


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees stored as one materialized DataFrame per level, leaves first.

    Each node has a `tree` id, that tree's leaf count (`width`), a `position` within its level of
    the tree, an interval (`lo`, `hi`) and a `digest`. Internal nodes also have `children`.
    """

    levels: list[DataFrame]
    fan_out: int

    @classmethod
    def over(cls, leaves: DataFrame, max_width: int, fan_out: int) -> Self:
        """Build the trees bottom-up, hashing `fan_out` nodes at a time until each has one root."""
        levels = [stage(leaves)]
        while max_width > (leaves_per_node := fan_out ** (len(levels) - 1)):
            children = levels[-1].filter(F.col("width") > leaves_per_node)
            parents = children.groupBy(
                "tree", "width", _parent_position(fan_out).alias("position")
            ).agg(
                F.min("lo").alias("lo"),
                F.max("hi").alias("hi"),
                F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias(
                    "children"
                ),
            )
            digest = F.sha2(F.concat_ws("", "children.digest"), 256)
            levels.append(stage(parents.withColumn("digest", digest)))
        return cls(levels, fan_out)

    def tops(self) -> DataFrame:
        """Return the root node of each `tree`, with its `height`."""
        roots = [
            level.filter(F.col("width") <= self.fan_out**height).select(
                "tree", F.lit(height).alias("height"), "lo", "hi", "digest"
            )
            for height, level in enumerate(self.levels)
        ]
        return reduce(DataFrame.union, roots)

    def bottom_with_ancestors(self, roots: DataFrame) -> DataFrame:
        """Return the leaves with `ancestors`: the children of each ancestor node, nearest first.

        `roots` holds the rows from `tops`, with their `ancestors` in an enclosing tree and an
        `inherited` column to propagate to the leaves. Levels are joined top-down, so the many leaf
        rows are shuffled only once, before the large ancestor lists are attached.
        """
        parent_columns = ["tree", "position", "lo", "hi", "ancestors", "inherited"]
        internal_dfs: list[DataFrame] = []
        for height, level in reversed(list(enumerate(self.levels))):
            level_roots = roots.filter(F.col("height") == height).withColumn(
                "position", F.lit(0)
            )
            parents = reduce(
                DataFrame.union,
                [df.select(parent_columns) for df in (level_roots, *internal_dfs)],
            )
            join_condition = F.expr(
                "node.tree = parent.tree AND node.bucket = parent.position "
                "AND parent.lo <= node.lo AND node.hi <= parent.hi"
            )
            nodes = level.withColumn("bucket", _parent_position(self.fan_out)).alias(
                "node"
            )
            # Force a sort-merge join: ancestor lists are far larger than Spark's size estimates.
            joined = nodes.join(
                parents.alias("parent").hint("merge"), join_condition
            ).select("node.*", "parent.ancestors", "parent.inherited")
            if height:
                extended_ancestors = F.concat(F.array("children"), "ancestors")
                internal_dfs = [joined.withColumn("ancestors", extended_ancestors)]
        return joined


@dataclass(frozen=True)
class Manifest:
    """Per-group Merkle trees, each keyed by its first leaf's rank, and the top-level tree."""

    groups: MerkleForest
    summit: MerkleForest

    @classmethod
    def build(
        cls,
        df: DataFrame,
        fields: Sequence[ColumnOrName],
        id_column: str = "doc_id",
        group_column: str = "source",
        keep: Mapping[str, Column] | None = None,
        fan_out: int = 16,
    ) -> Self:
        """Build a manifest with one leaf per row, hashed as the `leaf_digest` of its `fields`.

        Groups are sorted bytewise and their leaves by id, ascending with nulls first. Rows with
        duplicate ids are all kept and ordered by digest, so the root is independent of input order.
        A group's only leaf is also its subroot, and a single subroot is also the root. Null and
        empty fields hash differently, and fields may be any length. Other columns are ignored
        regardless of name; the values in `keep` are passed through to the proofs. An empty table
        has no proofs and no root.
        """
        if fan_out < 2:
            raise ValueError("a node must have room for at least two children")
        passthrough = {id_column: as_column(id_column), **(keep or {})}
        leaves = stage(
            df.select(
                F.struct(as_column(group_column).alias("name")).alias("group"),
                as_column(id_column).alias("id"),
                leaf_digest(fields).alias("digest"),
                # Tiebreaker so the sort can split identical rows across partitions; any order works.
                F.monotonically_increasing_id().alias("serial"),
                F.struct(
                    *[value.alias(name) for name, value in passthrough.items()]
                ).alias("kept"),
            )
        )
        ranked, _ = number_rows(
            leaves, ["group", "id", "digest", "serial"], "hi", stage
        )
        ranked = ranked.withColumn("lo", F.col("hi") - 1).drop("id", "serial")
        group_stats = stage(
            ranked.groupBy("group").agg(
                F.min("lo").alias("tree"), F.count("*").alias("width")
            )
        )
        leaf_nodes = join_skewed(ranked, group_stats, "group", rows="width")
        max_width = group_stats.agg(F.max("width")).first()[0] or 0
        groups = MerkleForest.over(
            leaf_nodes.withColumn("position", F.expr("lo - tree")), max_width, fan_out
        )

        subroots, n_groups = number_rows(groups.tops(), ["lo"], "position", stage)
        tree_columns = {
            "tree": F.lit(0),
            "width": F.lit(n_groups),
            "position": F.col("position") - 1,
        }
        return cls(
            groups,
            MerkleForest.over(subroots.withColumns(tree_columns), n_groups, fan_out),
        )

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if it is empty."""
        root_node = self.summit.levels[-1].first()
        return root_node and root_node.digest

    def subroots(self) -> DataFrame:
        """Return `n_rows` and `subroot` per `group`. A changed subroot means the group changed."""
        first_leaves = (
            self.groups.levels[0]
            .filter("position = 0")
            .select("tree", "group", "width")
        )
        return first_leaves.join(self.groups.tops(), "tree").selectExpr(
            "group.name AS group", "width AS n_rows", "digest AS subroot"
        )

    def proofs(self) -> DataFrame:
        """Return each row's id, passthrough values, `leaf`, `subroot`, `root` and `proof`.

        A proof has one step per level, from the leaf to the root. Each step holds the `left` and
        `right` sibling digests.
        """
        root_columns = {
            "ancestors": F.expr(_NO_ANCESTORS),
            "inherited": F.col("digest"),
        }
        subroots = self.summit.bottom_with_ancestors(
            self.summit.tops().withColumns(root_columns)
        )
        root_digests = F.struct(
            F.col("digest").alias("subroot"), F.col("inherited").alias("root")
        )
        group_roots = stage(
            subroots.withColumns({"tree": F.col("lo"), "inherited": root_digests})
        )

        def split_siblings(children: Column) -> Column:
            left = F.filter(children, lambda child: child.hi <= F.col("lo"))
            right = F.filter(children, lambda child: child.lo >= F.col("hi"))
            return F.struct(
                left["digest"].alias("left"), right["digest"].alias("right")
            )

        return self.groups.bottom_with_ancestors(group_roots).select(
            "kept.*",
            F.col("digest").alias("leaf"),
            "inherited.*",
            F.transform("ancestors", split_siblings).alias("proof"),
        )


def _parent_position(fan_out: int) -> Column:
    """Return the position of a node's parent within its level."""
    return F.expr(f"position div {fan_out}")
