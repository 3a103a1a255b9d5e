"""Classify images with a pretrained neural network."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabloom.functions.png import decode_png
from tabloom.plans.blocks import map_batches

# ImageNet channel means in BGR order, used to centre ResNet inputs.
IMAGENET_MEANS = (103.939, 116.779, 123.68)
PIXELS_PER_BATCH = 2**20
MAX_MODEL_BYTES = 2**30


@dataclass(frozen=True)
class ImageNetwork:
    """A classifier that maps mean-centred BGR images (NHWC layout) to class probabilities."""

    predict: Callable[[np.ndarray], np.ndarray]
    classes: list[str]
    side: int = 224
    channel_means: tuple[float, float, float] = IMAGENET_MEANS

    def prepare(self, pixels: np.ndarray) -> np.ndarray:
        """Convert a greyscale, BGR or BGRA image to centred BGR, with nearest-neighbour resizing."""
        centres = 2 * np.arange(self.side) + 1
        rows, columns = (centres * size // (2 * self.side) for size in pixels.shape[:2])
        return pixels[rows][:, columns, :3] - np.array(self.channel_means, np.float32)

    def top_classes(
        self, images: DataFrame, key_column: str, image_column: str, top: int
    ) -> DataFrame:
        """Return the `top` labels for each key, with their `class_rank` and probability.

        `image_column` holds PNG bytes or Spark image structs. An image that can't be decoded
        produces a single row with null predictions.
        """

        def classify_batch(batch: pa.RecordBatch) -> Iterator[list]:
            for start in range(
                0, len(batch), batch_size := max(PIXELS_PER_BATCH // self.side**2, 1)
            ):
                keys, raw_images = batch.slice(start, batch_size).columns
                decoded_images = list(map(_decode_pixels, raw_images.to_pylist()))
                is_invalid = np.array([pixels is None for pixels in decoded_images])
                yield [keys.filter(is_invalid), *[pa.nulls(is_invalid.sum())] * 3]
                if inputs := [
                    self.prepare(pixels)
                    for pixels in decoded_images
                    if pixels is not None
                ]:
                    yield self._rank(
                        keys.filter(~is_invalid), self.predict(np.stack(inputs)), top
                    )

        input_df = images.select(key_column, image_column)
        prediction_schema = StructType.fromDDL(
            "class_rank int, label string, probability double"
        )
        return map_batches(
            input_df,
            classify_batch,
            StructType([input_df.schema[0], *prediction_schema]),
        )

    def _rank(self, keys: pa.Array, probabilities: np.ndarray, top: int) -> list:
        top_indices = np.argsort(-probabilities, axis=1, kind="stable")[:, :top]
        image_indices, ranks = np.indices(top_indices.shape).reshape(2, -1)
        labels = np.array(self.classes)[top_indices.ravel()]
        return [
            keys.take(image_indices),
            ranks + 1,
            labels,
            probabilities[image_indices, top_indices.ravel()],
        ]


def make_onnx_predictor(
    spark: SparkSession, model: bytes
) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast an ONNX model and return a predictor. Workers load it once with `onnxruntime`."""
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(f"the model has more than {MAX_MODEL_BYTES} bytes")
    return partial(_run_onnx, spark.sparkContext.broadcast(bytes(model)))


def _decode_pixels(stored: dict | bytes | None) -> np.ndarray | None:
    if not isinstance(stored, dict):
        return decode_png(stored)
    if not stored["data"]:
        return None
    return np.frombuffer(stored["data"], np.uint8).reshape(
        stored["height"], stored["width"], -1
    )


def _run_onnx(model: Broadcast, images: np.ndarray) -> np.ndarray:
    session = _load_onnx_session(model.value)
    (input_spec,) = session.get_inputs()
    if input_spec.shape[-1] != 3:
        images = np.ascontiguousarray(images.transpose(0, 3, 1, 2))
    return session.run(None, {input_spec.name: images})[0]


@lru_cache(maxsize=1)
def _load_onnx_session(model: bytes) -> Any:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        model, options, providers=["CPUExecutionProvider"]
    )
