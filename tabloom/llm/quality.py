"""Score documents for quality with a factorisation machine over words, structure and metadata."""

import pickle
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.llm import arrays
from tabloom.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tabloom.llm.texts import NOT_ALPHANUMERIC, Texts, split_batches
from tabloom.plans.materialize import broadcast_if_small, stage
from tabloom.plans.shipping import ship_package

WORD_HASH_BITS = 16
# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_MAX_Z_SCORE = 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it reads.

    `centre` and `spread` are the means and standard deviations that standardise the dense features.
    """

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the probability of good quality for each row of text and metadata."""
        design_matrix = _build_design_matrix(
            *_describe(batch), self.centre, self.spread
        )
        return arrays.sigmoid(self.machine.margins(design_matrix))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 7,
    max_rows: int = 20_000,
    max_entries: int = 8_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `quality` 0 or 1) using full texts and numeric `metadata`.

    Training runs in a single task on a sample selected by id hash: at most `max_rows` labelled
    documents with at most `max_entries` hashed word features in total. Labels with a null id or a
    value other than 0 or 1 are ignored. With no labelled documents, the model always predicts 0.5.
    """
    ship_package(docs.sparkSession)
    id_hash = F.xxhash64("doc_id").alias("draw")
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    sorted_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int"), id_hash
    ).orderBy("draw", "quality")
    inputs_df = docs.select(
        F.col(quoted(id_column)).alias("doc_id"), *_inputs(text_column, metadata)
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, statistics = _describe(
                batch.drop_columns(["doc_id", "quality", "draw"])
            )
            counts = np.diff(words.offsets)
            widths = np.full(len(batch), statistics.shape[1])
            yield pa.record_batch(
                {
                    "draw": batch["draw"],
                    "quality": batch["quality"],
                    "features": arrays.to_arrow_lists(words.features, counts),
                    "values": arrays.to_arrow_lists(words.values, counts),
                    "statistics": arrays.to_arrow_lists(statistics.ravel(), widths),
                }
            )

    features_df = stage(
        inputs_df.join(
            broadcast_if_small(sorted_labels.limit(max_rows)), "doc_id"
        ).mapInArrow(
            extract_features,
            "draw bigint, quality int, features array<int>, values array<float>, "
            "statistics array<double>",
        )
    )
    sample_df = _bounded_sample(features_df, max_rows, max_entries)

    def fit(table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "model": [
                    pickle.dumps(_fit_on_sample(table.sort_by("draw"), metadata, rank))
                ]
            }
        )

    model_rows = sample_df.groupBy().applyInArrow(fit, "model binary").collect()
    return (
        pickle.loads(model_rows[0].model)
        if model_rows
        else _fit_on_sample(sample_df.toArrow(), metadata, rank)
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, name: str = "score", text_column: str = "text"
) -> DataFrame:
    """Add a column `name` with the probability that the full text is of good quality.

    Each score depends only on the row's text and metadata, so duplicate rows get the same score
    and ids may be null. Null texts are scored as empty strings, and missing metadata is imputed
    with the mean. An existing column called `name` is replaced; all others are preserved. Empty
    input produces an empty result.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        batches = split_batches([pa.RecordBatch.from_struct_array(rows)])
        return pa.array(
            np.concatenate([np.empty(0), *map(broadcast_model.value.scores, batches)])
        )

    return docs.withColumn(name, score(F.struct(*_inputs(text_column, model.metadata))))


def _inputs(text_column: str, metadata: Sequence[str]) -> list:
    numeric_columns = [F.col(quoted(name)).try_cast("double") for name in metadata]
    aliased_columns = [
        column.alias(f"metadata_{i}") for i, column in enumerate(numeric_columns)
    ]
    return [F.col(quoted(text_column)).alias("text"), *aliased_columns]


def _bounded_sample(
    features_df: DataFrame, max_rows: int, max_entries: int
) -> DataFrame:
    sizes = (
        features_df.select("draw", F.size("features")).orderBy("draw").take(max_rows)
    )
    n_rows = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_entries, "right"
    )
    in_sample = F.col("draw") <= sizes[n_rows - 1].draw if n_rows else F.lit(False)
    return features_df.filter(in_sample).dropDuplicates(["draw"])


def _fit_on_sample(
    sample: pa.Table, metadata: Sequence[str], rank: int
) -> QualityModel:
    counts = sample["features"].combine_chunks().value_lengths().to_numpy()
    features, values, statistics = (
        sample[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "values", "statistics")
    )
    n_dense = _describe(pa.record_batch({"text": [""]}))[1].shape[1] + len(metadata)
    statistics = statistics.reshape(-1, n_dense)
    finite = np.ma.masked_invalid(statistics)
    mean = finite.mean(axis=0).filled(0)
    std = np.maximum(finite.std(axis=0).filled(1), 0.05)
    words = SparseRows(arrays.counts_to_offsets(counts), features, values)
    design_matrix = _build_design_matrix(words, statistics, mean, std)
    machine = fit_factorisation_machine(
        design_matrix,
        sample["quality"].to_numpy(),
        2**WORD_HASH_BITS + n_dense + 1,
        rank,
    )
    return QualityModel(machine, tuple(metadata), mean, std)


def _describe(batch: pa.RecordBatch) -> tuple[SparseRows, np.ndarray]:
    """Return L2-normalised hashed bags of words and dense features (statistics, then metadata)."""
    texts = Texts.of(batch["text"])
    words = texts.lowered().words(NOT_ALPHANUMERIC)
    hashes = words.hashes()
    row_ids = arrays.counts_to_group_ids(words.counts)
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(texts.sizes, 1)

    rows, buckets, counts = _count_hashes(row_ids, hashes, WORD_HASH_BITS)
    term_freqs = counts / n_words[rows]
    offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    bag_of_words = SparseRows(
        offsets, buckets.astype(np.int32), np.sqrt(term_freqs).astype(np.float32)
    )

    in_same_row = row_ids[:-2] == row_ids[2:]
    trigrams = arrays.gram_hashes(hashes, 3)[in_same_row]
    trigram_rows, _, trigram_counts = _count_hashes(
        row_ids[2:][in_same_row], trigrams, 32
    )
    word_bytes = words.ends - words.starts
    ratio_features = [
        *[
            arrays.group_sums(texts.is_any_of(c), texts.offsets) / n_bytes
            for c in _BYTE_CLASSES
        ],
        arrays.group_sums(word_bytes <= 3, words.offsets) / n_words,
        np.diff(offsets) / n_words,
        arrays.group_sums(term_freqs * (counts - 1), offsets) / n_words,
        np.bincount(trigram_rows, trigram_counts - 1, len(batch)) / n_words,
    ]
    magnitude_features = [
        words.counts,
        arrays.group_sums(word_bytes, words.offsets) / n_words,
        *[
            column.to_numpy(zero_copy_only=False)
            for column in batch.drop_columns("text").columns
        ],
    ]
    return (
        bag_of_words,
        np.vstack((np.sqrt(ratio_features), np.arcsinh(magnitude_features))).T,
    )


def _count_hashes(
    row_ids: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each distinct hash per row, after truncating the hashes to their top `bits` bits."""
    keys = row_ids << bits | (hashes >> np.uint64(64 - bits)).view(np.int64)
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys >> bits, unique_keys & (2**bits - 1), counts


def _build_design_matrix(
    words: SparseRows, statistics: np.ndarray, mean: np.ndarray, std: np.ndarray
) -> SparseRows:
    """Concatenate each row's word features, standardised statistics and a bias term."""
    z_scores = np.nan_to_num(
        np.clip((statistics - mean) / std, -_MAX_Z_SCORE, _MAX_Z_SCORE)
    )
    dense = np.column_stack((z_scores / _MAX_Z_SCORE, np.ones(len(z_scores))))
    n_rows, n_dense = dense.shape
    insert_positions = np.repeat(words.offsets[1:], n_dense)
    return SparseRows(
        words.offsets + n_dense * np.arange(n_rows + 1),
        np.insert(
            words.features,
            insert_positions,
            np.tile(2**WORD_HASH_BITS + np.arange(n_dense), n_rows),
        ),
        np.insert(words.values, insert_positions, dense.ravel()),
    )
