"""Training data encoding and resampling for tree models."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.randomness import DEFAULT_SEED, bootstrap_counts, random_sort_key
from tabloom.models.trees.binning import find_candidate_splits
from tabloom.models.trees.questions import CandidateSplits
from tabloom.plans.blocks import Block, CachedBlocks

# Default maximum number of bins per numeric predictor.
MAX_BINS = 32
# Amount of work (rows times trees) that justifies the overhead of launching a task.
WORK_PER_TASK = 25_000
# With fewer rows, sending a task's histograms takes longer than computing them.
MIN_ROWS_PER_TASK = 900


@dataclass(frozen=True)
class RowEncoder:
    """Encodes rows as tree inputs for both training and prediction."""

    key: str
    seed: int
    questions: CandidateSplits

    def inputs(self, df: DataFrame) -> dict[str, Column]:
        """Return the predictor `values` and the resampling columns `draw` and `fold` (0 if none)."""
        has_key = self.key in df.columns
        has_fold = "fold" in df.columns
        return {
            "values": self.questions.values(),
            "draw": random_sort_key(
                self.key if has_key else F.lit(0), self.seed, "resample"
            ),
            "fold": F.coalesce("fold", F.lit(0)) if has_fold else F.lit(0),
        }


@dataclass(frozen=True)
class Resamples:
    """The samples that each candidate model is fitted on. Sample 0 is the full table.

    Samples 1 to `count` hold out the matching fold, or with `bootstrap` are drawn with replacement.
    """

    count: int = 0
    bootstrap: bool = False

    def weights(self, block: Block, sample_ids: np.ndarray) -> np.ndarray:
        """Return how many times each row of the block appears in each of the given samples."""
        ids = sample_ids[:, None]
        counts = (
            bootstrap_counts(block["draw"], ids)
            if self.bootstrap
            else block["fold"] != ids
        )
        return np.where(ids == 0, 1.0, counts)


class TrainingSet:
    """Encoded rows cached on the executors. Use as a context manager while fitting.

    Folds and bootstrap samples are weights derived from a row's fold number and hashed key, so
    resampling never copies the table and a retried task sees the same samples.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        predictors: Sequence[str],
        target: Column,
        *,
        seed: int = DEFAULT_SEED,
        folds: int = 0,
        trees_per_pass: int = 1,
        weight: Column | None = None,
        max_bins: int | None = MAX_BINS,
        keep_values: bool = False,
        block_rows: int = 0,
    ):
        """Encode the table. String predictors are categorical, and a boolean target becomes 0/1.

        All categorical levels are kept. A numeric predictor gets up to `max_bins` bins, or one per
        value if None. A 1-based `fold` column enables cross-validation; with `folds`, levels and
        thresholds are also learned with each fold held out. With `weight`, a row represents that
        many rows and `target` is their sum. `trees_per_pass` determines the task size. With
        `keep_values`, blocks retain the predictor `values` alongside their codes. Small blocks are
        coalesced up to `block_rows` rows.
        """
        candidate_splits, self.rows = find_candidate_splits(
            df, predictors, folds, max_bins
        )
        self.spark, self.folds = df.sparkSession, folds
        self.coding = RowEncoder(key, seed, candidate_splits)
        columns = self.coding.inputs(df) | {"target": target.cast("double")}
        if weight is not None:
            columns["weight"] = weight.cast("double")
        self._inputs = df.select(
            *[column.alias(name) for name, column in columns.items()]
        )
        self._encode = partial(_encode, candidate_splits, folds, keep_values)
        self._rows_per_task = MIN_ROWS_PER_TASK + WORK_PER_TASK // trees_per_pass
        self._block_rows = block_rows
        self._exits = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._exits.close()

    @cached_property
    def blocks(self) -> CachedBlocks:
        """The encoded rows, partitioned across the executors."""
        block_options = {"prepare": self._encode, "block_rows": self._block_rows}
        blocks = CachedBlocks(
            self._inputs, "draw", self.rows, self._rows_per_task, **block_options
        )
        return self._exits.enter_context(blocks)


def _encode(
    questions: CandidateSplits, folds: int, keep_values: bool, block: Block
) -> Block:
    values = block["values"] if keep_values else block.pop("values")
    codes = [
        questions.encode(values, held_out_fold) for held_out_fold in range(folds + 1)
    ]
    return block | {"codes": np.stack(codes)}
