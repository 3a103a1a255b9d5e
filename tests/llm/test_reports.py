"""Compare full-table reports with reference SQL or with known properties of the input data."""

import hashlib
import zlib
from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabloom.llm.jobs import reports
from tabloom.llm.jobs.tables import read_table
from tests.support import (
    Tables,
    assert_same_rows,
    frame,
    simulate_executor_loss,
    losing_executors,
)


@pytest.fixture(scope="module")
def with_odd_texts(tiny, tmp_path_factory):
    tables = Tables(tmp_path_factory.mktemp("corpus"))
    for name, id_col in (("documents", "doc_id"), ("benchmark", "item_id")):
        source_table = pq.read_table(tiny.path / f"{name}.parquet")
        extra_rows = [
            {id_col: -n, "text": t}
            for n, t in enumerate([None, "", " \n", "\x01 Of  THE\t"], 1)
        ]
        extended_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(extra_rows, source_table.schema)]
        )
        pq.write_table(extended_table, tables.path / f"{name}.parquet")
    return tables


@pytest.mark.parametrize(
    "report",
    [reports.substring_dedup, reports.benchmark_contamination, reports.jaccard_groups],
)
def test_report_matches_reference_sql_after_executor_loss(
    spark, with_odd_texts, report
):
    with duckdb.connect() as connection:
        for path in with_odd_texts.path.iterdir():
            connection.read_parquet(str(path)).create_view(path.stem)
        query = (files(reports) / f"{report.__name__}.sql").read_text(encoding="utf-8")
        expected = connection.sql(query).to_arrow_table()
    with losing_executors(spark):
        result_df = report(spark, with_odd_texts.folder)
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)


def test_quality_is_predicted_for_held_out_documents(spark, sample):
    result = frame(reports.quality_scores(spark, sample.folder), "doc_id")
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in result.index
    ]
    labeled = result[result.held_out].join(
        sample.frame("labels").set_index("doc_id"), how="inner"
    )
    assert (labeled.predicted == labeled.quality).mean() >= 0.95


def test_quality_scores_ignore_held_out_labels_language_and_source(spark, tiny, built):
    labels = tiny.frame("labels")
    is_held_out = labels.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0)
    labels.loc[is_held_out, "quality"] ^= 1
    built.path.mkdir()
    labels.to_parquet(built.path / "labels.parquet")
    tiny.frame("documents").assign(lang="xx", source="x").to_parquet(
        built.path / "documents.parquet"
    )
    before, after = (
        frame(reports.quality_scores(spark, t.folder), "doc_id") for t in (tiny, built)
    )
    assert is_held_out.any() and before.equals(after)


def test_license_scan_detects_notices(spark, sample):
    result = frame(reports.license_scan(spark, sample.folder), "doc_id")
    texts = sample.frame("documents").set_index("doc_id").text.sort_index()
    assert (
        result.licenses[texts.str.contains("under the MIT License")]
        .str.contains("MIT")
        .all()
    )
    assert not result.n_matches[~texts.str.contains("licens|rights", case=False)].any()


def test_conversations_round_trip_unchanged(spark, tiny):
    conversations_df = read_table(spark, tiny.folder, "conversations")
    result = frame(reports.chat_round_trip(conversations_df), "conv_id")
    for conv_id, turns in (
        tiny.frame("conversations").sort_values("turn").groupby("conv_id")
    ):
        full_text = "".join(turns.role + "\n" + turns.text + "\n")
        assistant_text = "".join(turns.text[turns.role == "assistant"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        ]
        assert list(result.loc[conv_id])[:4] == [
            len(turns),
            digests[0],
            len(assistant_text),
            digests[1],
        ]


def test_nearest_neighbors_meets_recall_target(spark, large):
    result = frame(reports.nearest_neighbors(spark, large.folder), "query_id", "rank")
    vectors = large.frame("embeddings").set_index("vec_id").embedding.sort_index()
    matrix = np.stack(vectors).astype(float)
    is_query = vectors.index % 20 == 0
    top_20_cutoff = np.sort(matrix[is_query] @ matrix.T)[:, [-21]]
    assert (result.score.unstack().to_numpy() >= top_20_cutoff - 1e-12).mean() >= 0.9


def test_pii_report_returns_counts_and_spans(spark, built):
    # The email address, IP address and phone number are fictitious.
    rows = [
        {"doc_id": 1, "text": "é 10.0.0.1@example.com, call 202-555-0143"},
        {"doc_id": 2},
    ]
    built.path.mkdir()
    pq.write_table(pa.Table.from_pylist(rows), built.path / "documents.parquet")
    exact_spans = "email:2:22,ip:2:10"
    assert sorted(reports.personal_data(spark, built.folder).collect()) == [
        (
            1,
            1,
            1,
            0,
            0,
            hashlib.sha256(exact_spans.encode()).hexdigest(),
            f"{exact_spans},phone:29:41",
        ),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
