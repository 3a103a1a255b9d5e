"""Build prefix-filter postings from each set's shared shingles with the lowest document frequency.

Shingles are shuffled into buckets to be counted, and those found in multiple documents are shuffled
back by document. Most sets have too many unique shingles to match anything and emit no postings.

Shingles are encoded as terms: the bucket id plus 32 hash bits. A collision only inflates the
frequency of the shingles involved and adds candidates, so it never causes a false negative.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabloom.llm import arrays
from tabloom.llm.corpus import Corpus, stage_and_release
from tabloom.llm.jaccard.sets import Shingler, Threshold
from tabloom.llm.parcels import PARCEL_SCHEMA, Route, find_hot_keys
from tabloom.llm.texts import CHUNK_BYTES, split_batches

_OCCURRENCE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "size": pa.int32(), "tag": pa.uint32(), "is_hot": pa.bool_()}
)
_SHARED_TERM_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int32(),
        "term": pa.int64(),
        "frequency": pa.uint32(),
    }
)
_OCCURRENCE_BYTES = 16
# Hot shingles aren't recounted. They sort after all others, in order of estimated load.
_HOT_FREQUENCY = 2**31


def build_prefix_postings(
    corpus: Corpus,
    n_shingles: int,
    shingler: Shingler,
    threshold: Threshold,
    bucket_bytes: int,
) -> DataFrame:
    """Return one row per shared `term` in a document's prefix, with its `position` in the prefix.

    Each row also includes the set's `size`, its number of unique shingles (`own`), and the document
    frequency of its rarest shared shingle (`rarest`).
    """
    spark = corpus.rows.sparkSession
    total_bytes = n_shingles * _OCCURRENCE_BYTES
    term_route = Route.sized(spark, _OCCURRENCE_SCHEMA, total_bytes, bucket_bytes)
    doc_route = Route.sized(spark, _SHARED_TERM_SCHEMA, total_bytes, bucket_bytes)

    def estimate_loads(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = shingler.sets(texts)
        return shingles, np.full(len(shingles), _OCCURRENCE_BYTES)

    hot_broadcast = find_hot_keys(corpus.rows, estimate_loads, bucket_bytes / 2)

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys, hot_loads = hot_broadcast.value
        hot_ranks = np.argsort(np.argsort(hot_loads, kind="stable"))
        for chunk in split_batches(batches, limit=2 * CHUNK_BYTES):
            keys, sizes = shingler.sets(chunk["text"])
            ids = np.repeat(chunk["doc_id"].to_numpy(), sizes)
            tags = (keys >> np.uint64(32)).astype(np.uint32)
            is_hot, hot_indices = arrays.lookup_sorted(hot_keys, keys)
            tags[is_hot], keys[is_hot] = hot_ranks[hot_indices], arrays.mix64(
                ids[is_hot].view(np.uint64)
            )
            yield term_route.wrap(
                [ids, np.repeat(sizes.astype(np.int32), sizes), tags, is_hot], keys
            )

    def count_terms(
        bucket: int, tables: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        for occurrences in tables:
            ids, sizes, tags, is_hot = (
                column.to_numpy() for column in occurrences.columns
            )
            terms = np.where(
                is_hot, ~tags.astype(np.int64), bucket << 32 | tags.astype(np.int64)
            )
            _, inverse, counts = np.unique(
                terms, return_inverse=True, return_counts=True
            )
            frequencies = np.where(is_hot, _HOT_FREQUENCY + ~terms, counts[inverse])
            shared = [
                column[frequencies > 1] for column in (ids, sizes, terms, frequencies)
            ]
            yield doc_route.wrap(shared, arrays.mix64(shared[0].view(np.uint64)))

    shared_terms = term_route.deliver(
        corpus.rows.mapInArrow(emit_occurrences, PARCEL_SCHEMA),
        count_terms,
        PARCEL_SCHEMA,
    )
    return stage_and_release(
        doc_route.deliver(
            shared_terms,
            lambda _, tables: (_prefixes(table, threshold) for table in tables),
            "doc_id bigint, size bigint, own bigint, rarest bigint, term bigint, position bigint",
        )
    )


def _prefixes(shared_terms: pa.Table, threshold: Threshold) -> pa.RecordBatch:
    ids, sizes, terms, frequencies = (
        c.to_numpy().astype(np.int64) for c in shared_terms.columns
    )
    _, inverse, counts = np.unique(ids, return_inverse=True, return_counts=True)
    n_unique = sizes - counts[inverse]
    rows = np.flatnonzero(n_unique < threshold.prefix_length(sizes))
    rows = rows[np.lexsort((terms[rows], frequencies[rows], ids[rows]))]
    doc_starts = np.maximum.accumulate(
        np.arange(len(rows)) * arrays.mark_run_starts(ids[rows])
    )
    positions = n_unique[rows] + np.arange(len(rows)) - doc_starts
    postings = {
        "doc_id": ids[rows],
        "size": sizes[rows],
        "own": n_unique[rows],
        "rarest": frequencies[rows[doc_starts]],
        "term": terms[rows],
        "position": positions,
    }
    return pa.record_batch(postings).filter(
        positions < threshold.prefix_length(sizes[rows])
    )
