"""Keeping a caller's columns out of the way of an operator's own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHERS = "other_columns"


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and all others in one, where no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(True), *others).alias(OTHERS))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` of a table that ``set_aside`` changed, in their order. Columns that were
    set aside come back as they were, also where an operator added one of the same name."""
    held = docs.schema[OTHERS].dataType.names
    return docs.select([F.col(OTHERS)[c].alias(c) if c in held else F.col(f"`{c}`") for c in columns])
