"""Helpers for building column expressions."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that it can contain spaces and dots."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return a SQL string literal, escaping non-alphanumeric characters to prevent injection."""
    return "'" + "".join(c if c.isalnum() else f"\\U{ord(c):08X}" for c in text) + "'"


def collection_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to one literal, built in a single call regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def null_safe_join_key(names: Iterable[str]) -> Column:
    """Build a composite join key in which nulls match. With no columns, the key is constant."""
    return F.struct(*[as_column(name) for name in names] or [F.lit(0).alias("all")])
