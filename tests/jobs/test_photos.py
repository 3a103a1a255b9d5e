"""Test that photos stored in a table get the same labels as image files decoded by the JVM."""

import numpy as np

from tabloom.jobs import photos
from tests.support import frame


def test_table_and_file_inputs_produce_same_labels(spark, sample, tmp_path):
    (photo_dir := tmp_path / "photos" / "nested").mkdir(parents=True)
    for row in sample.rows("photographs"):
        (photo_dir / f"{row['photo_id']}.png").write_bytes(row["content"] or b"?")
    (network,) = sample.rows("image_networks")
    (model_path := tmp_path / "network.onnx").write_bytes(network["model"])
    (classes_path := tmp_path / "classes.txt").write_text(
        "\n".join(network["class_names"])
    )
    paths = {"model_path": str(model_path), "classes_path": str(classes_path)}

    table_preds = frame(photos.image_classification(spark, sample.folder, top=24))
    file_preds = frame(
        photos.label_photos(spark, str(photo_dir.parent), **paths, top=1)
    )

    assert set(table_preds.photo_id) == {
        row["photo_id"] for row in sample.rows("photographs")
    }
    assert np.allclose(
        table_preds.dropna().groupby("photo_id").probability.sum(), 1, atol=1e-5
    )
    top_preds = (
        table_preds[table_preds.class_rank == 1].set_index("photo_id").sort_index()
    )
    file_preds.index = file_preds.origin.str.extract(
        r"(\d+)\.png", expand=False
    ).astype(int)
    file_preds = file_preds.dropna().sort_index()
    assert (
        top_preds.label.to_dict() == file_preds.label.to_dict()
        and top_preds.probability.mean() > 0.5
    )
    assert np.isclose(top_preds.probability, file_preds.probability, atol=1e-5).all()
