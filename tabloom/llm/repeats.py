"""The Spark job shared by both kinds of passage deduplication.

It partitions runs of windows into buckets, finds duplicate windows and removes them from the texts.

Three measures keep buckets small however repetitive the corpus is. Duplicate runs within a chunk
are resolved before the shuffle. Windows with a hot minimiser key are partitioned individually by
their own hash to avoid skew. Each bucket is read in batches, and only runs that contain a first
occurrence are retained between batches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm import arrays
from tabloom.llm.corpus import Corpus, stage_and_release
from tabloom.llm.minimisers import Runs, Windows
from tabloom.llm.parcels import PARCEL_SCHEMA, Route, find_hot_keys
from tabloom.llm.texts import CHUNK_BYTES, Texts, split_batches

# A null `packed` value marks a run that is already known to be a duplicate.
_RUN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "count": pa.int32(),
        "tag": pa.uint32(),
        "lead": pa.int32(),
        "packed": pa.binary(),
    }
)
_SPAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32()})
_MAX_PACKED_BYTES = 8 * CHUNK_BYTES

# The columns of a batch of runs, and their partition keys.
_Records = tuple[list, np.ndarray]


def remove_duplicate_spans(
    corpus: Corpus, window_cls: type[Windows], window_size: int, bucket_bytes: int
) -> DataFrame:
    """Remove duplicate spans and return each document's `kept` bytes, `length` and `removed` spans.

    The length and span offsets are measured in the units that `window_cls` uses.
    """
    if window_size < 1:
        raise ValueError("a window must hold at least one unit")
    job = _DeduplicationJob(window_cls, window_size)
    packed_bytes = corpus.size_in_bytes() * window_cls.expansion(window_size)
    route = Route.sized(
        corpus.rows.sparkSession, _RUN_SCHEMA, packed_bytes, bucket_bytes
    )
    hot_keys = find_hot_keys(corpus.rows, job.loads, bucket_bytes / 2)

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, limit=2 * CHUNK_BYTES):
            for columns, keys in job.records(
                chunk.sort_by("doc_id"), hot_keys.value[0]
            ):
                yield route.wrap(columns, keys)

    shuffle_blocks_df = corpus.rows.mapInArrow(partition_runs, PARCEL_SCHEMA)
    spans_df = stage_and_release(
        route.deliver(
            shuffle_blocks_df,
            job.mark,
            "doc_id bigint, start int, end int",
            2 * bucket_bytes,
        )
    )
    span_set = F.collect_set(F.struct("start", "end")).alias("cuts")
    doc_spans_df = spans_df.groupBy("doc_id").agg(span_set).hint("merge")
    return corpus.rows.join(doc_spans_df, "doc_id", "left").mapInArrow(
        lambda batches: map(job.cut, split_batches(batches)),
        "doc_id bigint, kept binary, length bigint, removed array<struct<start:bigint,end:bigint>>",
    )


@dataclass(frozen=True)
class _DeduplicationJob:
    kind: type[Windows]
    size: int

    def loads(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        windows = self.kind(texts, self.size)
        runs = windows.runs()
        # Periodic text repeats one minimiser, but those duplicates are resolved before the shuffle.
        runs = runs.take(arrays.mark_run_starts(runs.key, windows.rows_of(runs.start)))
        return runs.key, windows.byte_ranges(runs)[1]

    def records(
        self, chunk: pa.RecordBatch, hot_keys: np.ndarray
    ) -> Iterator[_Records]:
        """Yield the shuffle records for all runs in a chunk, which must be sorted by `doc_id`."""
        windows = self.kind(chunk["text"], self.size)
        doc_ids = chunk["doc_id"].to_numpy()
        runs = windows.runs()
        is_duplicate = windows.later_copies(runs)
        is_hot, _ = arrays.lookup_sorted(hot_keys, runs.key)
        yield _build_resolved_records(windows, doc_ids, runs.take(is_duplicate))
        yield from _build_packed_records(
            windows, doc_ids, runs.take(~is_duplicate & ~is_hot)
        )
        for exploded_runs in _explode_runs(windows, runs.take(~is_duplicate & is_hot)):
            is_duplicate = windows.later_copies(exploded_runs)
            yield _build_resolved_records(
                windows, doc_ids, exploded_runs.take(is_duplicate)
            )
            yield from _build_packed_records(
                windows, doc_ids, exploded_runs.take(~is_duplicate)
            )

    def mark(self, _: int, batches: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
        """Yield the spans covered by the duplicate windows in a bucket."""
        retained_runs = _RUN_SCHEMA.empty_table()
        for records in batches:
            resolved = records.filter(records["packed"].is_null())
            yield self._spans(
                resolved, np.arange(len(resolved)), 0, resolved["count"].to_numpy()
            )
            runs = pa.concat_tables(
                [retained_runs, records.filter(records["packed"].is_valid())]
            )
            runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            rows, positions = self.kind.repeated_windows(runs, self.size)
            yield self._spans(runs, *arrays.merge_spans(rows, positions, positions + 1))
            retained_runs = runs.filter(
                np.bincount(rows, minlength=len(runs)) < runs["count"].to_numpy()
            )

    def _spans(
        self,
        runs: pa.Table,
        rows: np.ndarray,
        start_offsets: np.ndarray | int,
        stop_offsets: np.ndarray,
    ) -> pa.RecordBatch:
        doc_ids = runs["doc_id"].to_numpy()[rows]
        starts = runs["start"].to_numpy()[rows]
        return pa.record_batch(
            [doc_ids, starts + start_offsets, starts + stop_offsets + self.size - 1],
            _SPAN_SCHEMA,
        )

    def cut(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Remove the spans listed in the `cuts` column from each text."""
        spans = chunk["cuts"].flatten()
        texts = Texts.of(chunk["text"])
        rows, starts, ends = arrays.merge_spans(
            arrays.counts_to_group_ids(
                chunk["cuts"].value_lengths().fill_null(0).to_numpy()
            ),
            spans.field("start").to_numpy(),
            spans.field("end").to_numpy(),
        )
        lengths, remove_starts, remove_ends = self.kind.locate(
            texts, rows, starts, ends
        )
        keep_starts = np.sort(np.concatenate((texts.offsets[:-1], remove_ends)))
        keep_ends = np.sort(np.concatenate((texts.offsets[1:] - 1, remove_starts)))
        span_counts = np.bincount(rows, minlength=len(chunk))
        deduplicated_texts = arrays.to_arrow_strings(
            arrays.concat_slices(texts.data, keep_starts, keep_ends - keep_starts),
            arrays.counts_to_offsets(keep_ends - keep_starts)[
                arrays.counts_to_offsets(span_counts + 1)
            ],
        )
        removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "kept": deduplicated_texts.cast(pa.binary()),
                "length": lengths,
                "removed": arrays.to_arrow_lists(removed_spans, span_counts),
            }
        )


def _explode_runs(windows: Windows, runs: Runs) -> Iterator[Runs]:
    """Split runs into single-window runs, each keyed by the hash of its whole window."""
    for rows in arrays.slice_by_weight(
        runs.count * windows.byte_ranges(runs)[1], _MAX_PACKED_BYTES
    ):
        starts = arrays.concat_ranges(runs.start[rows], runs.count[rows])
        exploded_runs = Runs(
            starts, np.ones_like(starts), starts, np.zeros_like(starts)
        )
        yield exploded_runs._replace(
            key=arrays.hash_slices(windows.data, *windows.byte_ranges(exploded_runs))
        )


def _build_packed_records(
    windows: Windows, doc_ids: np.ndarray, runs: Runs
) -> Iterator[_Records]:
    for batch_slice in arrays.slice_by_weight(
        windows.byte_ranges(runs)[1], _MAX_PACKED_BYTES
    ):
        batch = runs.take(batch_slice)
        rows = windows.rows_of(batch.start)
        starts = batch.start - windows.firsts[rows]
        tags = batch.key >> np.uint64(32)
        columns = [
            doc_ids[rows],
            starts,
            batch.count,
            tags,
            batch.lead,
            windows.packed(batch),
        ]
        yield columns, batch.key


def _build_resolved_records(
    windows: Windows, doc_ids: np.ndarray, runs: Runs
) -> _Records:
    rows = windows.rows_of(runs.start)
    starts = runs.start - windows.firsts[rows]
    rows, starts, stops = arrays.merge_spans(rows, starts, starts + runs.count)
    unused = np.zeros_like(rows)
    columns = [
        doc_ids[rows],
        starts,
        stops - starts,
        unused,
        unused,
        pa.nulls(len(rows), pa.binary()),
    ]
    return columns, arrays.mix64(doc_ids[rows].view(np.uint64))
