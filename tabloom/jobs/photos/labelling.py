"""Classify photos stored in a table or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.models.image_network import ImageNetwork, make_onnx_predictor
from tabloom.plans.materialize import spread
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table


def image_classification(
    spark: SparkSession, data_dir: str, *, top: int = 10, output_dir: str | None = None
) -> DataFrame:
    """Predict the top classes of each stored photo using the latest stored network.

    A photo that can't be decoded yields one row with a null label. The run also reports photo
    counts by top-1 class.
    """
    latest_model = (
        read_table(spark, data_dir, "image_networks")
        .orderBy(F.desc("network_id"))
        .first()
    )
    if latest_model is None:
        raise ValueError("image_networks holds no network")
    network = ImageNetwork(
        make_onnx_predictor(spark, latest_model.model), latest_model.class_names
    )
    photos = spread(read_table(spark, data_dir, "photographs"), "photo_id")
    with Run(spark, "image_classification", output_dir) as run:
        labels = run.write(
            "labels", network.top_classes(photos, "photo_id", "content", top)
        )
        by_top_label = labels.filter(F.coalesce("class_rank", F.lit(1)) == 1).groupBy(
            "label"
        )
        aggregations = F.count("*").alias("n"), F.avg("probability").alias(
            "mean_probability"
        )
        run.report(label_counts=by_top_label.agg(*aggregations))
    return labels


def label_photos(
    spark: SparkSession,
    photo_dir: str,
    *,
    model_path: str,
    classes_path: str,
    side: int = 224,
    top: int = 3,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the top classes of each image under `photo_dir` using a pre-trained ONNX network.

    `classes_path` is a text file with one class name per line, in model output order.
    """
    classes = spark.read.text(classes_path, wholetext=True).first().value.splitlines()
    model = spark.read.format("binaryFile").load(model_path).first().content
    images = (
        spark.read.format("image").option("recursiveFileLookup", True).load(photo_dir)
    )
    network = ImageNetwork(make_onnx_predictor(spark, model), classes, side)
    with Run(spark, "label_photos", output_dir) as run:
        return run.write(
            "labels", network.top_classes(images, "image.origin", "image", top)
        )
