"""SMS models fitted on a sparse document-term matrix of the full vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import collection_literal
from tabloom.jobs.messages.corpus import (
    read_messages,
    read_stop_words,
    tokenize_messages,
)
from tabloom.jobs.messages.spam import SPAM, TRAIN_FRACTION
from tabloom.models.trees.sequence import Boosting
from tabloom.models.trees.sparse_boosting import SparseBoostedTrees
from tabloom.models.truncated_pca import TruncatedComponents
from tabloom.operators.reports import report_classifier
from tabloom.operators.splits import (
    held_out,
    ordered_split,
    train_test_shares,
    training,
)
from tabloom.operators.term_matrix import TermIndex
from tabloom.operators.terms import tf_idf, remove_stop_words
from tabloom.plans.materialize import spread, stage
from tabloom.sources.runs import Run


def sms_sparse_boosting(
    spark: SparkSession,
    data_dir: str,
    *,
    trees: int = 100,
    max_depth: int = 6,
    learning_rate: float = 0.3,
    output_dir: str | None = None,
) -> DataFrame:
    """Train boosted trees on sparse term counts and score every labelled message.

    The first 75% of the labelled messages form the training set, and each of their terms becomes a
    feature, with no minimum frequency. The run reports the matrix sizes, the training loss, the
    feature importance (gain) per term and the classification metrics on the test set.
    """
    labelled = read_messages(spark, data_dir, labelled_only=True)
    messages = ordered_split(labelled, "message_id", train_test_shares(TRAIN_FRACTION))
    tokens = remove_stop_words(messages, "message_id", read_stop_words(spark, data_dir))
    occurrences = tokens.select("message_id", F.explode("words").alias("word"))
    term_counts = stage(occurrences.groupBy("message_id", "word").count())
    index = TermIndex.fit(term_counts.join(training(messages), "message_id", "semi"))
    encoded = messages.join(
        index.encode(term_counts, "message_id", "count"), "message_id", "left"
    )
    matrix = stage(
        encoded.withColumns(
            {name: F.coalesce(name, F.array()) for name in ("indices", "values")}
        )
        .withColumns({SPAM.actual: F.col("sms_type"), "n_terms": F.size("indices")})
        .drop("words", "sms_type")
    )
    params = Boosting(trees, max_depth, learning_rate)
    model = SparseBoostedTrees.fit(training(matrix), "message_id", SPAM.truth(), params)

    passthrough_cols = ["message_id", "subset", SPAM.actual, "n_terms"]
    scored = model.with_probability(
        spread(matrix, "message_id"), SPAM.score, passthrough_cols
    )
    sizes = matrix.groupBy("subset").agg(
        F.count("*").alias("n_rows"),
        F.lit(index.size).cast("bigint").alias("n_columns"),
        F.sum("n_terms").alias("n_entries"),
    )
    term_gains = (
        model.split_table(spark).groupBy("index").agg(F.sum("gain").alias("gain"))
    )
    with Run(spark, "sms_sparse_boosting", output_dir) as run:
        run.save_model("model", model)
        run.report(terms=index.terms, word_gains=index.terms.join(term_gains, "index"))
        run.report(matrix_sizes=sizes, training_loss=model.loss_table(spark))
        predictions = run.write("predictions", SPAM.with_verdict(scored))
        report_classifier(run, held_out(predictions), SPAM)
    return predictions


def sms_vocabulary_pca(
    spark: SparkSession,
    data_dir: str,
    *,
    components: int = 10,
    scale: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Return each word's loadings on the top principal components of the TF-IDF matrix.

    If `scale` is set, each term is scaled to unit variance. The run reports per-message `scores`.
    """
    messages = tokenize_messages(spark, data_dir)
    stop_words = read_stop_words(spark, data_dir)
    term_weights = tf_idf(messages, "message_id", stop_words)
    entries = stage(term_weights.select("message_id", "word", "tf_idf"))
    index = TermIndex.fit(entries)
    matrix = stage(index.encode(entries, "message_id", "tf_idf"))
    pca = TruncatedComponents.fit(matrix, "message_id", index.size, components, scale)
    variance = collection_literal(pca.variances.tolist(), "array<double>")[
        F.col("place")
    ]
    loadings = (
        index.terms.join(pca.loadings, "index")
        .select(
            "word", "n_documents", F.posexplode("loadings").alias("place", "loading")
        )
        .select(
            (F.col("place") + 1).alias("component"),
            "word",
            F.col("n_documents").alias("n_messages"),
            "loading",
            variance.alias("variance"),
            (variance / pca.total_variance).alias("variance_share"),
        )
    )
    with Run(spark, "sms_vocabulary_pca", output_dir) as run:
        run.report(scores=pca.scores)
        return run.write("loadings", loadings)
