"""Streaming results match batch results regardless of batch boundaries, ordering and restarts."""

import random
from pathlib import Path

import pytest

from tabloom.jobs import get_equivalent_sql, filters, groceries, ingest, messages
from tests.support import assert_same_rows

STREAMING_JOBS = {
    "csv_lines": ingest.csv_stream_load,
    "filter_scores": filters.filter_daily_metrics_stream,
    "grocery_baskets": groceries.grocery_daily_support_stream,
    "sms_messages": messages.sms_spam_stream_scoring,
}


def test_batch_size_limit_and_log_compaction_preserve_results(
    spark, odd, built, output, monkeypatch
):
    monkeypatch.setattr("tabloom.streaming.replay.MAX_BATCH_BYTES_PER_CORE", 1)
    monkeypatch.setattr("tabloom.streaming.sinks.BATCHES_PER_COMPACTION", 2)
    job = groceries.grocery_daily_support_stream
    rows = odd.rows("grocery_baskets")
    for part in range(5):
        built.write("grocery_baskets", rows[part::5], part=str(part))
    result = job(spark, built.folder, batches=1, output_dir=output, run_id="stream")
    assert_same_rows(result.toArrow(), built.query(get_equivalent_sql(job)))
    changelog_dir = Path(output, job.__name__, "stream", "daily_support_changes_0")
    assert {path.name for path in changelog_dir.glob("batch_id=*")} == {
        "batch_id=-1",
        "batch_id=4",
    }
