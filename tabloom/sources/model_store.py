"""JSON serialization of fitted models.

Every model is a dataclass of numbers, strings, arrays and nested dataclasses, so one pair of
functions handles them all. Deserialization follows the type hints and never executes stored code.
"""

import dataclasses
import json
from typing import Any, get_args, get_origin, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from tabloom.plans.materialize import create_small_df


def save_model(spark: SparkSession, model: Any, path: str) -> None:
    """Write the model as JSON to a new directory."""
    model_json = json.dumps(model, default=_encode)
    create_small_df(spark, [(model_json,)], "value string").write.text(path)


def load_model[T](spark: SparkSession, model_type: type[T], path: str) -> T:
    """Load a model written by `save_model`."""
    return _decode(json.loads(spark.read.text(path).first().value), model_type)


def _encode(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if isinstance(value, np.generic):
        return value.item()
    return {
        field.name: getattr(value, field.name) for field in dataclasses.fields(value)
    }


def _decode(value: Any, hint: Any) -> Any:
    if hint is np.ndarray:
        return np.array(value["values"], value["dtype"]).reshape(value["shape"])
    if dataclasses.is_dataclass(hint):
        hints = get_type_hints(hint)
        return hint(
            **{name: _decode(item, hints[name]) for name, item in value.items()}
        )
    if get_origin(hint) in (list, tuple):
        return get_origin(hint)(_decode(item, get_args(hint)[0]) for item in value)
    if get_origin(hint) is dict:
        return {name: _decode(item, get_args(hint)[1]) for name, item in value.items()}
    return value
