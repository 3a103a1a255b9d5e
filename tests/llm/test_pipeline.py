"""End-to-end pipeline tests on a sample corpus with injected synthetic documents."""

import os
import random
import shutil
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabloom.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    deduplicate_by_id,
    documents,
    random_text,
    table,
)
from tests.support import list_staged_tables


def test_applies_every_stage_and_preserves_clean_documents(spark, sample, tmp_path):
    source_table = pq.read_table(sample.path / "documents.parquet")
    good_docs = sample.frame("documents").merge(
        sample.frame("labels").query("quality == 1")
    )
    words = [word for word in " ".join(good_docs.text).split() if word.isalpha()]
    rng = random.Random(1)
    clean_text, contaminated_text, pii_text = (
        " ".join(rng.choices(words, k=300)) + "." for _ in range(3)
    )
    injected = {
        -6: clean_text,
        -5: clean_text,
        -4: f"Changed {clean_text}",
        -3: "BUY!! NOW!! " * 100,
        -2: f"{contaminated_text} {sample.rows('benchmark')[0]['text']}",
        -1: f"{pii_text} jo@example.com",
    }
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()]
    injected_table = pa.Table.from_pylist(rows, source_table.schema)
    pq.write_table(
        pa.concat_tables([source_table, injected_table]), tmp_path / "documents.parquet"
    )
    for name in ("labels", "benchmark"):
        shutil.copy(sample.path / f"{name}.parquet", tmp_path)
    staged_before = list_staged_tables(spark)

    pieces = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())

    assert len(list_staged_tables(spark) - staged_before) == 1
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    ids_by_doc = {
        n: b"".join(row.ids for row in pieces if row.doc_id == n) for n in injected
    }
    decoded = {
        n: tokenizer.decode(np.frombuffer(ids, "<u4")[:-1])
        for n, ids in ids_by_doc.items()
        if ids
    }
    assert decoded == {-6: clean_text, -1: f"{pii_text} <EMAIL>"}
    assert len({row.doc_id for row in pieces}) > 0.6 * len(source_table)
    n_sequences = len({row.sequence_id for row in pieces})
    assert sum(row.length for row in pieces) > 0.99 * 1024 * n_sequences


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES[:-1])
@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_DOCUMENTS, (1, random_text(random.Random(2), 100_000))]]
)
def test_stages_preserve_schema_on_edge_case_and_empty_tables(
    spark, tiny, name, apply, rows
):
    docs = table(
        spark, [(*row, 0) for row in rows], "doc_id bigint, text string, n_chars bigint"
    )
    result_df = apply(spark, docs, tiny.folder)
    assert result_df.dtypes == docs.dtypes
    output_id_counts = Counter(row.doc_id for row in result_df.collect())
    input_ids = [row[0] for row in rows]
    assert output_id_counts == Counter(
        set(input_ids) - {None} if name == "near_duplicates" else input_ids
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS])
def test_last_stage_packs_each_non_null_doc_id_once(spark, tiny, rows):
    packed_df = corpus_pipeline.STAGES[-1][1](
        spark, documents(spark, rows), tiny.folder
    )
    assert sorted(row.doc_id for row in packed_df.collect()) == list(
        deduplicate_by_id(rows)
    )
