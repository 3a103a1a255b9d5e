"""Compare the manifest with a pure-Python Merkle tree. All rows are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tabloom.llm.jobs import reports
from tabloom.llm.jobs.tables import read_table
from tabloom.llm.manifest import Manifest, compute_root_from_proof
from tests.llm.support import table
from tests.support import assert_survives_lost_executors, to_sorted_tuples

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes, fan_out):
    """Return the root hash and, for each leaf, its (left, right) siblings at every level."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        chunks = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for proof, (parent, offset) in zip(
            proofs, (divmod(pos, fan_out) for pos in positions)
        ):
            proof.append((chunks[parent][:offset], chunks[parent][offset + 1 :]))
        nodes, positions = [digest(*chunk) for chunk in chunks], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows, fan_out=16):
    """Return a (row, leaf, subroot, root, proof) tuple for each row."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    trees = [build_merkle_tree(list(map(leaf_of, group)), fan_out) for group in groups]
    root, upper_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, leaf_of(row), subroot, root, proof + upper_proof)
        for group, (subroot, proofs), upper_proof in zip(groups, trees, upper_proofs)
        for row, proof in zip(group, proofs)
    ]


def reference_audit(rows, get_delivered_text):
    expected = []
    for row, leaf, subroot, root, proof in reference_manifest(rows):
        computed_hash = leaf_of((*row[:4], get_delivered_text(row[0], row[4])))
        for left, right in proof:
            computed_hash = digest(*left, computed_hash, *right)
        siblings_hash = digest(
            *(node for left, right in proof for node in left + right)
        )
        expected.append(
            (
                row[0],
                leaf,
                subroot,
                root,
                siblings_hash,
                computed_hash,
                computed_hash == root,
            )
        )
    return sorted(expected)


def edge_case_rows():
    rng = random.Random(2)
    sizes = {
        None: 3,
        "": 1,
        "hot": 600,
        "full": 16,
        "over": 17,
        "square": 256,
        "～": 2,
        "😀": 1,
    }
    sizes |= {f"small {i}": 1 + i % 3 for i in range(25)}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-5000, 5000), len(sources))
    rows = [(n, source, "en", n % 7, f"téxt {n}") for n, source in zip(ids, sources)]
    rows += [(None, "hot", None, None, None), (None, "hot", "", 0, "")]
    return (
        rows + [(7, "hot", "-", 1, "x" * 10**6)] + [(7, "hot", "de", 1, "again")] * 40
    )


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (edge_case_rows(), 16),
        (edge_case_rows()[::9], 3),
        (edge_case_rows()[:1], 16),
        (edge_case_rows()[4:40], 16),
    ],
)
def test_proofs_match_reference_implementation(spark, rows, fan_out):
    conflicting_columns = dict.fromkeys(
        ["group", "id", "digest", "lo", "hi", "tree", "width"], F.lit("x")
    )
    docs = table(spark, rows, SCHEMA).withColumns(conflicting_columns)
    manifest = Manifest.build(docs, FIELDS, fan_out=fan_out)
    proofs_df = manifest.proofs().withColumn(
        "folded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    actual = proofs_df.collect()
    expected = reference_manifest(rows, fan_out)
    assert sorted(
        repr((*row[:4], list(map(tuple, row.proof)))) for row in actual
    ) == sorted(repr((row[0], *rest)) for row, *rest in expected)
    assert {row.folded for row in actual} == {manifest.root()}
    subroots = {(group, subroot) for group, _, subroot in manifest.subroots().collect()}
    assert subroots == {(row[1], subroot) for row, _, subroot, *_ in expected}


def test_empty_table_has_no_root(spark):
    manifest = Manifest.build(table(spark, [], SCHEMA), FIELDS)
    assert manifest.root() is None and manifest.proofs().collect() == []


def audit_with_shortened_texts(spark, folder):
    truncated_text = F.expr("if(doc_id % 3 = 0, left(text, 500), text)")
    docs = read_table(spark, folder, "documents")
    return reports.audit_delivery(docs.withColumn("delivered_text", truncated_text))


def test_audit_flags_exactly_the_modified_texts(spark, tiny):
    rows = [tuple(row[name] for name in FIELDS) for row in tiny.rows("documents")]
    expected = reference_audit(
        rows, lambda doc_id, text: text if doc_id % 3 else text[:500]
    )
    assert to_sorted_tuples(audit_with_shortened_texts(spark, tiny.folder)) == expected
    assert {row[-1] for row in expected} == {False, True}


def test_audit_survives_lost_executors(spark, tiny):
    assert_survives_lost_executors(spark, audit_with_shortened_texts, tiny)
