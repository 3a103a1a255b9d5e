"""Models shared by the reports and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.llm.jobs.tables import read_table
from tabloom.llm.pii import Detector, fit_detector, planted_examples
from tabloom.llm.quality import QualityModel, fit_quality_model

# Set below 0.5 because dropping a good document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split used to evaluate the quality model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on the text and `n_chars`, excluding the holdout labels."""
    train_labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~is_held_out()
    )
    return fit_quality_model(docs, train_labels, metadata=["n_chars"])


def fit_pii_detector(docs: DataFrame) -> Detector:
    """Fit a PII detector on synthetic examples made by injecting values into document passages."""
    return fit_detector(planted_examples(docs))
