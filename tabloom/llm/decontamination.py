"""Find and remove benchmark passages in a corpus, using only built-in Spark functions.

Only the hashes of the benchmark's word n-grams are broadcast. Document n-grams are hashed during
the scan, and only those with a matching hash are shuffled and verified by a join on their text.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. An item's
n-grams are `window` words long; a shorter item is a single n-gram, and one without words has none.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import quoted
from tabloom.llm.corpus import unique_column_name
from tabloom.llm.expressions import bind, merge_spans
from tabloom.plans.materialize import (
    MAX_BROADCAST_BYTES,
    join_skewed,
    broadcast_if_small,
    stage,
)

# Listing each character compiles to a bitset, which Java matches three times faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"
_HASH_BYTES = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find each document's n-gram overlap with the items (`item_id`, `text`) of a benchmark.

    Returns `doc_id`, `n_words`, the word `spans` covered by any benchmark n-gram (zero-based, end
    exclusive), and the matching `item_ids` as sorted strings.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty texts have no words, and long texts are not truncated. Items with a null id still match
    but are omitted from `item_ids`. Other columns are ignored. An empty benchmark matches nothing.
    """
    key = _row_key(id_column, text_column)
    text = F.col(quoted(text_column))
    ngrams = stage(_build_benchmark_ngrams(benchmark, window))
    scanned = _scan(docs, key, text, ngrams, max_broadcast_bytes)
    matches, phrase_items = _verify_candidates(scanned, ngrams, max_broadcast_bytes)
    # Deduplicate so that each n-gram is joined to its items only once per document.
    doc_phrases = matches.select("key", "phrase").distinct()
    doc_items = join_skewed(
        doc_phrases, phrase_items, "phrase", "rows", max_broadcast_bytes
    )
    contamination = stage(
        matches.select("key", "span")
        .unionByName(doc_items.select("key", "item_id"), allowMissingColumns=True)
        .groupBy("key")
        .agg(_merged_spans(), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    word_counts = scanned.filter(F.isnotnull("n_words")).select("key", "n_words")
    return word_counts.join(contamination.hint("merge"), "key", "left").select(
        F.col("key").id.alias("doc_id"),
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents that contain a benchmark n-gram, or remove only the matching spans.

    `remove` is "documents" or "spans". All columns are preserved, and clean rows are unchanged,
    including those with null text. Edge cases are handled as in `find_contamination`. Texts are
    shuffled only if the measured size of the matches is too large to broadcast.
    """
    if remove not in ("documents", "spans"):
        raise ValueError('remove must be "documents" or "spans"')
    key = _row_key(id_column, text_column)
    text = F.col(quoted(text_column))
    ngrams = stage(_build_benchmark_ngrams(benchmark, window))
    scanned = _scan(docs, key, text, ngrams, MAX_BROADCAST_BYTES)
    verified, _ = _verify_candidates(scanned, ngrams, MAX_BROADCAST_BYTES)
    hits_column = unique_column_name(docs, "hits")
    doc_spans = (
        verified.groupBy("key").agg(_merged_spans()).select(F.struct("key", "spans"))
    )
    hits = F.col(hits_column)
    joined = docs.join(
        broadcast_if_small(doc_spans.toDF(hits_column)), key == hits.key, "left"
    )
    if remove == "documents":
        joined = joined.filter(hits.isNull())
    else:
        clean_text = F.when(hits.isNull(), text).otherwise(
            _remove_word_spans(text, hits.spans)
        )
        joined = joined.withColumn(text_column, clean_text)
    return joined.select(*map(quoted, docs.columns))


def _tokenize(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and text hash, since ids may be null or duplicated."""
    text_hash = F.xxhash64(quoted(text_column)).alias("text_hash")
    return F.struct(F.col(quoted(id_column)).alias("id"), text_hash)


def _merged_spans() -> Column:
    return merge_spans(F.collect_set("span")).alias("spans")


def _scan(
    docs: DataFrame, key: Column, text: Column, ngrams: DataFrame, max_bytes: int
) -> DataFrame:
    """Return each row's `n_words` and the `phrase` and `span` of its candidate n-grams, by `key`.

    An n-gram is a candidate if its hash is in the broadcast set. One pass handles as many hashes as
    fit in `max_bytes`, four million by default; a larger set is split across several passes.
    """
    hashes = stage(ngrams.select("hash", "size").distinct())
    n_hashes, sizes = hashes.agg(F.count("*"), F.collect_set("size")).first()
    n_passes, sizes = math.ceil(max(n_hashes, 1) * _HASH_BYTES / max_bytes), sorted(
        sizes
    ) or [1]

    def slice_ngram(size: Column | int) -> Column:
        return F.slice("words", F.col("start") + 1, size)

    doc_hashes = F.array(*[F.xxhash64(slice_ngram(size)) for size in sizes])
    probes = (
        docs.select(key.alias("key"), _tokenize(text).alias("words"))
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .select(
            "key", "words", "start", F.posexplode(doc_hashes).alias("nth_size", "hash")
        )
    )
    ngram = slice_ngram(F.lit(sizes)[F.col("nth_size")])
    is_candidate = F.isnotnull("known")
    span = F.struct("start", (F.col("start") + F.size(ngram)).alias("end"))
    n_words = F.coalesce(F.array_size("words"), F.lit(0)).cast("bigint")

    def find_candidates(pass_id: int) -> DataFrame:
        lookup = (
            hashes.filter(F.pmod("hash", F.lit(n_passes)) == pass_id)
            .select("hash")
            .distinct()
        )
        is_first = F.expr("coalesce(start, 0) = 0 AND nth_size = 0") & F.lit(
            pass_id == 0
        )
        return (
            probes.join(
                F.broadcast(lookup.toDF("known")), F.expr("hash = known"), "left"
            )
            .filter(is_candidate | is_first)
            .select(
                "key",
                F.when(is_first, n_words).alias("n_words"),
                F.when(is_candidate, F.array_join(ngram, " ")).alias("phrase"),
                F.when(is_candidate, span).alias("span"),
            )
        )

    return reduce(
        DataFrame.union,
        [stage(find_candidates(pass_id)) for pass_id in range(n_passes)],
    )


def _verify_candidates(
    scanned: DataFrame, ngrams: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates that equal a benchmark n-gram, and their (`phrase`, `item_id`) pairs.

    Each phrase is compared once, however many `rows` contain it. The join is skew-aware, so the
    rows of a frequent phrase are never concentrated in one partition.
    """
    candidates = scanned.filter(F.isnotnull("phrase")).drop("n_words")
    counts = candidates.groupBy("phrase").agg(F.count("*").alias("rows"))
    phrase_items = stage(
        ngrams.select("phrase", "item_id").join(counts.hint("merge"), "phrase")
    )
    phrases = phrase_items.select("phrase", "rows").distinct()
    return (
        join_skewed(candidates, phrases, "phrase", "rows", max_bytes).drop("rows"),
        phrase_items,
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per item and n-gram, so widely shared n-grams don't create oversized rows."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize(F.col("text")).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .select("item_id", F.slice("words", F.col("start"), window).alias("words"))
        .select(
            F.xxhash64("words").alias("hash"),
            F.size("words").alias("size"),
            F.array_join("words", " ").alias("phrase"),
            "item_id",
        )
        .distinct()
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted word spans from the text, including the separators inside each span."""

    def drop_spans(pieces: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)), F.transform(spans, lambda span: 2 * span.end)
        )
        stops = F.array_append(
            F.transform(spans, lambda span: 2 * span.start + 1), F.size(pieces)
        )
        return F.flatten(
            F.zip_with(starts, stops, lambda a, b: F.slice(pieces, a + 1, b - a))
        )

    separators = F.split(text, WORD_PATTERN)
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    interleaved = F.flatten(
        F.zip_with(separators, words, lambda sep, word: F.array(sep, word))
    )
    return F.array_join(bind(interleaved, drop_spans), "")
