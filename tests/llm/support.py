"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.plans.materialize import create_small_df

Document = tuple[int | None, str | None]

EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9004, "one"),
    (9005, "the lesser of two texts under one id"),
    (9005, "the other of two texts under one id"),
    (None, "a text without an id"),
    (None, None),
    (-7, "Ünï cödé 😀 \x00 İΣ 漢字 end"),
]
# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "bucket count end hits kept key length piece rank removed score size spans start token words"
).split()


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def _make_word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeé"[word_id % 3] for digit in str(word_id)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), 10**6
        ).split()
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with operator columns."""
    df = create_small_df(spark, rows, schema).repartition(3)
    extra_cols = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.withColumns({name: F.lit("extra") for name in extra_cols})


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def deduplicate_by_id(rows: Iterable[Document]) -> dict[int, str]:
    """Return the bytewise greatest text for each non-null ID, ordered by ID."""
    encoded_rows = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    return {doc_id: text.decode() for doc_id, text in sorted(encoded_rows)}


def plan_uses_python(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        keyword in plan for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
