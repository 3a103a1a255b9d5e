"""Reports that run each corpus operator on a full table and summarize it as counts and digests.

Texts and lists are reported as digests so that two runs can be compared without storing them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm import chat, pii
from tabloom.llm.chat_layouts import normalize_turns
from tabloom.llm.decontamination import find_contamination
from tabloom.llm.infilling import fill_in_middle, restore_texts
from tabloom.llm.jaccard import similar_groups
from tabloom.llm.jobs.models import (
    QUALITY_THRESHOLD,
    is_held_out,
    fit_pii_detector,
    quality_model,
)
from tabloom.llm.jobs.tables import read_table
from tabloom.llm.licenses import TEMPLATES, scan_licenses
from tabloom.llm.manifest import Manifest, compute_root_from_proof, leaf_digest
from tabloom.llm.neighbors import nearest_by_inner_product
from tabloom.llm.packing import pack_pieces
from tabloom.llm.quality import with_quality_score
from tabloom.llm.quality_rules import evaluate_quality
from tabloom.llm.substrings import remove_repeated_words
from tabloom.llm.suffixes import remove_repeated_bytes
from tabloom.llm.tokens import tokenize_pieces

# Columns hashed into each manifest leaf, ahead of the text.
_METADATA_COLUMNS = ("doc_id", "source", "lang", "n_chars")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate 20-word windows and hash the remaining text."""
    deduped_df = remove_repeated_words(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 100-byte substrings and hash the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return with_quality_score(docs, quality_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, best template coverage and match spans."""
    matches = F.col("matches")
    return scan_licenses(read_table(spark, data_dir, "documents"), TEMPLATES).select(
        "doc_id",
        F.size(matches).cast("bigint").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(matches.license)), ",").alias(
            "licenses"
        ),
        F.array_max(matches.coverage).alias("best_coverage"),
        _format_spans(matches, "license").alias("spans"),
    )


def chat_round_trip(records: DataFrame) -> DataFrame:
    """Format conversations, parse the result, and hash the recovered turns and loss text."""
    formatted = F.col("formatted")
    turns = F.col("turns")
    loss = F.col("loss")
    parsed_df = chat.format_conversations(normalize_turns(records)).withColumns(
        {
            "turns": chat.parse_turns(formatted),
            "loss": F.array_join(
                chat.extract_loss_texts(formatted, F.col("loss_spans")), ""
            ),
        }
    )
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )


def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_inner_product(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the format-validated ones."""
    docs = read_table(spark, data_dir, "documents")
    pii_df = pii.find_personal_data(docs, fit_pii_detector(docs))
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span.kind == kind)).cast(
            "bigint"
        )

    return pii_df.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in pii.CERTAIN_KINDS],
        F.sha2(_format_spans(certain_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark and the items it matches."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, window=10).select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return their placements and checksums."""
    pieces = tokenize_pieces(
        read_table(spark, data_dir, "documents"), max_tokens=1024, end_id=2
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over 3-word shingles."""
    return similar_groups(
        read_table(spark, data_dir, "documents"), shingle=3, similarity=0.9
    )


def infilling_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's fill-in-the-middle sample and the text restored from it."""
    return restore_texts(
        fill_in_middle(read_table(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("sample", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def audit_delivery(docs: DataFrame) -> DataFrame:
    """Build a manifest of the documents and verify each `delivered_text` with its Merkle proof.

    Each row has its manifest digests, the root recomputed from the delivered text, and whether
    that root matches the manifest's.
    """
    extra_columns = {"delivered": leaf_digest([*_METADATA_COLUMNS, "delivered_text"])}
    proofs = Manifest.build(
        docs, [*_METADATA_COLUMNS, "text"], keep=extra_columns
    ).proofs()
    siblings = F.transform("proof", lambda step: F.concat_ws("", step.left, step.right))
    return proofs.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
        compute_root_from_proof(F.col("delivered"), F.col("proof")).alias(
            "folded_root"
        ),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its threshold and peer-group check results."""
    evaluated_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated_df.drop("n_lines", "n_letters", "n_distinct_words")


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _total_length(spans: str) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
