"""Tests for file, database and image sources and for run outputs."""

import struct

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabloom.models.image_network import ImageNetwork
from tabloom.sources import csv_files
from tabloom.sources.database import Database
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table
from tests.support import to_sorted_tuples


def test_csv_round_trip_preserves_strings_and_nulls(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "NA",
        "#1",
        "é",
        '"',
    ]
    df = spark.createDataFrame(
        [(text, len(text or "") or None) for text in texts], "t string, n int"
    )
    csv_files.export_csv(df, path := str(tmp_path / "export"))
    imported_df = csv_files.import_csv(spark, path, df.schema, line_breaks=True)
    assert to_sorted_tuples(imported_df) == to_sorted_tuples(df)


def test_large_csv_is_split_into_partitions_and_keeps_row_order(spark, tmp_path):
    (path := tmp_path / "numbers.csv").write_text(
        "n\n" + "".join(f"{n}\n" for n in range(5000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    numbers_df = csv_files.with_file_order(
        csv_files.import_csv(session, str(path), "n int")
    )
    assert numbers_df.rdd.getNumPartitions() > 4
    assert [row.n for row in numbers_df.orderBy("file_order").collect()] == list(
        range(5000)
    )


def test_output_dir_is_read_from_spark_conf(spark, output):
    session = spark.newSession()
    session.conf.set("spark.tabloom.output.dir", output)
    assert Run(session, "job").folder.startswith(f"{output}/job/")


def test_csv_with_inferred_and_with_declared_types(spark, tmp_path):
    (path := tmp_path / "people.csv").write_text(
        "name,temp,flu\nAl,98,TRUE\nNA,,FALSE\n"
    )
    assert dict(csv_files.read_csv(spark, str(path)).dtypes)["temp"] == "int"
    assert to_sorted_tuples(csv_files.read_csv(spark, str(path), "cdl")) == [
        (None, None, False),
        ("Al", 98, True),
    ]
    with pytest.raises(ValueError, match="unknown type letters: x"):
        csv_files.read_csv(spark, str(path), "cdx")


def test_lines_are_numbered_per_file(spark, tmp_path):
    (folder := tmp_path / "drop" / "red wines").mkdir(parents=True)
    (folder / "a+b.csv").write_bytes(b"h\r\n2\r\n\r\n4")
    (folder / "c.csv").write_bytes(b"h\r2\r")
    assert to_sorted_tuples(csv_files.read_lines(spark, str(tmp_path / "drop"))) == [
        (line_id, "red wines", name, line_no, text)
        for line_id, (name, line_no, text) in enumerate(
            zip(
                ["a+b.csv"] * 4 + ["c.csv"] * 2,
                [1, 2, 3, 4, 1, 2],
                ["h", "2", "", "4", "h", "2"],
            ),
            1,
        )
    ]


def test_database_url_and_repr_do_not_expose_credentials(spark):
    # The host and credentials are dummy values for this test.
    database = Database.at(
        "postgresql", "db.example", 5432, "bank", "reader", "not-a-secret"
    )
    assert database.url == "jdbc:postgresql://db.example:5432/bank"
    assert database.options["password"] not in repr(database)
    with pytest.raises(ValueError, match="unknown source"):
        Database.named(spark, "nowhere")


def build_bmp(pixels):
    """Encode rows of BGR pixels as a 24-bit BMP file. The width must be a multiple of four."""
    height, width, _ = pixels.shape
    header = struct.pack(
        "<2sI4xIIiiHH24x", b"BM", 54 + pixels.size, 54, 40, width, height, 1, 24
    )
    return header + pixels[::-1].astype(np.uint8).tobytes()


def test_images_are_resized_mean_centred_and_classified(spark, tmp_path):
    pixels = np.zeros((6, 8, 3))
    pixels[:3], pixels[3:] = (0, 40, 250), (100, 0, 50)
    (tmp_path / "flag.bmp").write_bytes(build_bmp(pixels))
    # Deliberately not a valid image.
    (tmp_path / "notes.bmp").write_text("made up")
    network = ImageNetwork(
        lambda x: x.mean(axis=(1, 2)), ["blue", "green", "red"], 2, (10, 10, 10)
    )
    images_df = spark.read.format("image").load(str(tmp_path))
    labels_df = network.top_classes(images_df, "image.origin", "image", top=2)
    assert to_sorted_tuples(
        labels_df.withColumn("origin", F.substring_index("origin", "/", -1))
    ) == [
        ("flag.bmp", 1, "red", 140),
        ("flag.bmp", 2, "blue", 40),
        ("notes.bmp", None, None, None),
    ]


def test_failed_run_does_not_replace_previous_output(spark, output):
    with Run(spark, "job", output) as run:
        run.report(numbers=spark.range(1))
    with pytest.raises(ZeroDivisionError), Run(spark, "job", output) as run:
        run.report(numbers=spark.range(2))
        run.in_background(divmod, 1, 0)
    assert Run.latest(spark, "job", output).read("numbers").count() == 1
    with pytest.raises(FileNotFoundError):
        Run.latest(spark, "another_job", output)
