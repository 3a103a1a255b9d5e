"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing the `labels` and
`benchmark` tables. All stages but the last return the `documents` columns and preserve any extra
columns. Every stage handles empty input, null or empty text, and text of any length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.cli import main
from tabloom.llm.corpus import stage_and_release, unique_column_name
from tabloom.llm.decontamination import decontaminate
from tabloom.llm.jaccard import drop_near_duplicates
from tabloom.llm.jobs.models import QUALITY_THRESHOLD, fit_pii_detector, quality_model
from tabloom.llm.jobs.tables import read_table
from tabloom.llm.packing import pack_documents
from tabloom.llm.pii import redact
from tabloom.llm.quality import with_quality_score
from tabloom.plans.materialize import CheckpointChain


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows below the quality threshold. Duplicate rows are kept or dropped together."""
    score_col = unique_column_name(docs, "score")
    scored_df = with_quality_score(docs, quality_model(docs, sf_dir), score_col)
    return scored_df.filter(F.col(score_col) >= QUALITY_THRESHOLD).drop(score_col)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Documents are linked by a Jaccard similarity of at least 0.8 on 5-word shingles. Rows with a
    null id are dropped. For duplicate ids, the row with the maximum text value is kept.
    """
    return drop_near_duplicates(docs, shingle=5, similarity=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a 10-gram with a benchmark item or contain a shorter item in full.

    Matching uses only the text, so duplicate rows are kept or dropped together and rows with a
    null id are checked too.
    """
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), remove="documents"
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` to the redacted text length.

    All rows are kept, including duplicates and rows with a null id. Null text has a null length.
    """
    redacted_df = redact(docs, fit_pii_detector(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and position in a 1,024-token sequence.

    Chunks of equal length are packed in id order. Rows with a null id are dropped, duplicate ids
    are deduplicated to the maximum text value, and null text yields only the end token.
    """
    return pack_documents(docs, capacity=1024, end_id=2)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output to Parquet.

    Once a stage's output is written, its intermediate tables and the previous checkpoint are
    deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoints = CheckpointChain(stage_and_release)
    for _, stage_fn in STAGES:
        docs = checkpoints.advance(stage_fn, spark, docs, sf_dir)
    return docs


if __name__ == "__main__":
    main(jobs={"pipeline": run})
