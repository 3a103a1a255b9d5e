"""Pack document pieces into training sequences using bulk-synchronous best-fit bin packing.

Each superstep range-sorts the pending pieces together with the gaps (remaining capacity) of the
open sequences, largest first. In that order, each piece takes the last preceding gap not already
taken by an earlier piece, which is the tightest fit. As in bracket matching, a matched gap and
piece are adjacent at the same nesting depth. The depth can be computed from a row's rank, so the
matching runs in parallel.

Each gap is replicated into one offer per longest pending piece it can hold. While long pieces are
pending, new sequences are opened only for those that match no gap, leaving the short pieces to fill
the remaining space. The number of supersteps, typically about eight, is bounded by the capacity
rather than the corpus size.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.llm.tokens import tokenize_pieces
from tabloom.plans.materialize import CheckpointChain, stage
from tabloom.plans.ordering import number_rows

_PIECE_KEY = ["doc_id", "piece"]
# Pending pieces are considered short once this many of the longest fit in one sequence.
_SHORT_PER_SEQUENCE = 4


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `tokenize_pieces` with each piece's `sequence_id` and `offset` added.

    Each sequence holds at most `capacity` token ids, and its pieces are contiguous. Only documents
    longer than `capacity` are split. Ties are broken by id, so packing is deterministic.

    A null or empty text yields a single piece containing only `end_id`. Rows with a null id are
    dropped, and the rest are deduplicated by id, keeping the greatest text. Other columns are
    ignored. Empty input produces an empty result.
    """
    pieces = tokenize_pieces(
        docs, capacity, end_id, tokenizer_path, id_column, text_column
    )
    return pack_pieces(pieces, capacity)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `tokenize_pieces`.

    All other columns are materialised and shuffled once, so drop `ids` first if it isn't needed.
    """
    staged_df = stage(pieces.drop("sequence_id", "offset"))
    return staged_df.join(place_pieces(staged_df, capacity), _PIECE_KEY)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into `ids`, `doc_ids` and `lengths` for each sequence."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each (`doc_id`, `piece`) based on its `length`."""
    # Each state row is either a pending piece or the remaining gap in sequence `id`.
    state = pieces.selectExpr("true AS is_piece", "length", "doc_id AS id", "piece")
    placements = [
        pieces.selectExpr(*_PIECE_KEY, "length", "0L AS sequence_id").limit(0)
    ]
    n_sequences, checkpoints = 0, CheckpointChain()
    while (histograms := _count_lengths(state, capacity))[1].any():
        gap_counts, counts = histograms
        longest = int(np.flatnonzero(counts)[-1])
        offers_per_gap = np.maximum(np.arange(capacity + 1) // longest, 1)
        n_new = _count_new_sequences(counts, gap_counts, gap_counts * offers_per_gap)
        new_sequences = pieces.sparkSession.range(n_sequences, n_sequences + n_new)
        state = state.union(
            new_sequences.select(F.lit(False), F.lit(capacity), "id", F.lit(1))
        )
        gap_counts[capacity] += n_new
        n_sequences += n_new
        swept = CheckpointChain().advance(
            _match_pieces_to_gaps, state, longest, counts, gap_counts * offers_per_gap
        )
        placed_df = swept.filter(F.col("sequence_id").isNotNull())
        placements.append(placed_df.select("id", "piece", "length", "sequence_id"))
        state = checkpoints.advance(_next_state, swept)
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), *_PIECE_KEY
    )
    offset = (F.sum("length").over(sequence_window) - F.col("length")).alias("offset")
    return reduce(DataFrame.union, placements).select(
        *_PIECE_KEY, "sequence_id", offset
    )


def _count_lengths(state: DataFrame, capacity: int) -> np.ndarray:
    """Return length histograms of the gaps (row 0) and the pending pieces (row 1)."""
    histograms = np.zeros((2, capacity + 1), np.int64)
    for is_piece, length, count in (
        state.groupBy("is_piece", "length").count().collect()
    ):
        if not 0 < length <= capacity:
            raise ValueError(f"a piece must have 1 to {capacity} ids, not {length}")
        histograms[int(is_piece), length] = count
    return histograms


def _count_new_sequences(
    counts: np.ndarray, gap_counts: np.ndarray, offers: np.ndarray
) -> int:
    """Return how many sequences to open, given length histograms of pieces, gaps and offers."""
    capacity = len(counts) - 1
    lengths = np.arange(len(counts))
    shortest, longest = np.flatnonzero(counts)[[0, -1]]
    per_sequence = capacity // longest
    shortfall = np.maximum.accumulate(np.maximum(np.cumsum((counts - offers)[::-1]), 0))
    unmatched = np.diff(shortfall, prepend=0)[::-1]

    n_for_unmatched = math.ceil(unmatched.sum() / per_sequence)
    n_for_volume = math.ceil(
        (counts - gap_counts)[shortest:] @ lengths[shortest:] / capacity
    )
    if n_for_unmatched <= max(n_for_volume, 0):
        return n_for_unmatched
    long_lengths = lengths[capacity // (per_sequence * 4 // 3 + 1) + 1 :]
    n_for_long = math.ceil((unmatched[long_lengths] / (capacity // long_lengths)).sum())
    return (
        max(n_for_long, n_for_volume)
        if per_sequence >= _SHORT_PER_SEQUENCE
        else n_for_long
    )


def _match_pieces_to_gaps(
    state: DataFrame, longest: int, counts: np.ndarray, offers: np.ndarray
) -> DataFrame:
    """Explode each gap into one row per offer and set `sequence_id` on the matched pieces."""
    is_piece = F.col("is_piece")
    rank = F.col("rank")
    length = F.col("length").cast("int")
    offer_numbers = F.sequence(
        F.lit(1), F.greatest((length / longest).cast("int"), F.lit(1))
    )
    piece_numbers = F.when(is_piece, F.array("piece")).otherwise(offer_numbers)
    sort_keys = [F.desc("length"), "is_piece", "id", "piece"]
    ranked_df, _ = number_rows(
        state.withColumn("piece", F.explode(piece_numbers)), sort_keys, "rank", stage
    )

    def count_at_least(histogram: np.ndarray, min_length: Column) -> Column:
        return collection_literal(
            [*np.cumsum(histogram[::-1])[::-1].tolist(), 0], "array<bigint>"
        )[min_length]

    piece_depth = 2 * count_at_least(offers, length) - rank + 1
    gap_depth = rank - 2 * count_at_least(counts, length + 1)
    # Within a depth partition, gaps and pieces alternate, with at most one of each per length.
    depth_window = Window.partitionBy(
        F.when(is_piece, piece_depth).otherwise(gap_depth)
    )
    matched_id = F.when(is_piece, F.lag("id").over(depth_window.orderBy(rank)))
    return ranked_df.select(*state.columns, matched_id.alias("sequence_id"))


def _next_state(swept: DataFrame) -> DataFrame:
    """Return the unmatched pieces and the gaps that remain after placing the matched ones."""
    used_df = swept.filter("sequence_id IS NOT NULL").selectExpr(
        "sequence_id", "-length"
    )
    capacity_df = (
        swept.filter("NOT is_piece AND piece = 1").select("id", "length").union(used_df)
    )
    gaps_df = (
        capacity_df.groupBy("id")
        .agg(F.sum("length").alias("length"))
        .filter("length > 0")
    )
    pending_df = swept.filter("is_piece AND sequence_id IS NULL").drop("sequence_id")
    return pending_df.union(gaps_df.select(F.lit(False), "length", "id", F.lit(1)))
