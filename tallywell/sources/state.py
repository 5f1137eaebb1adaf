"""JSON serialization of fitted state: this package's dataclasses, NumPy arrays and plain values.

JSON keeps saved models readable and, unlike pickle, does not execute arbitrary code on load.
"""

import dataclasses
import importlib
import json
from typing import Any

import numpy as np


def to_json(state: Any) -> str:
    return json.dumps(state, default=_serialize_value)


def from_json(text: str) -> Any:
    return json.loads(text, object_hook=_deserialize_value)


def _serialize_value(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        return {
            "$array": value.ravel().tolist(),
            "dtype": value.dtype.name,
            "shape": value.shape,
        }
    if isinstance(value, np.generic):
        return value.item()
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
        return {"$class": f"{type(value).__module__}.{type(value).__name__}", **fields}
    raise TypeError(f"A {type(value).__name__} can't be saved as fitted state.")


def _deserialize_value(obj: dict) -> Any:
    if "$array" in obj:
        return np.array(obj["$array"], dtype=obj["dtype"]).reshape(obj["shape"])
    if "$class" in obj:
        module_name, _, class_name = obj.pop("$class").rpartition(".")
        cls = (
            getattr(importlib.import_module(module_name), class_name)
            if module_name.startswith("tallywell.")
            else None
        )
        if not dataclasses.is_dataclass(cls):
            raise ValueError(
                f"{module_name}.{class_name} isn't fitted state of this library."
            )
        return cls(**obj)
    return obj
