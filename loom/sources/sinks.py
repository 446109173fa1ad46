"""Writers for job outputs. All of them write from the executors; nothing is collected."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

POINTER = "number long, version string"


def write_triples(df: DataFrame, path: str, cols: tuple[str, str, str] = ("a", "b", "c")) -> None:
    """One ``a b c`` text line per row."""
    line = F.concat_ws(" ", *[F.col(c).cast("string") for c in cols])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Headerless CSV that replaces what earlier runs wrote to ``path``; returns its own folder.

    Each run fills a version folder of its own. Only when that is complete does a small
    pointer file name it the newest, so a run that stops halfway changes nothing, readers
    never see two versions mixed, and those reading an earlier version can finish.
    """
    version = uuid.uuid4().hex
    own = os.path.join(path, "versions", version)
    df.write.option("header", "false").csv(own)
    spark, pointers = df.sparkSession, os.path.join(path, "newest")
    last = _pointer(spark, path)
    spark.createDataFrame([(last["number"] + 1 if last else 0, version)], POINTER).coalesce(1).write.mode("append").json(pointers)
    return own


def _pointer(spark: SparkSession, path: str) -> Row | None:
    """The newest version of ``path``, if there is one."""
    try:
        rows = spark.read.schema(POINTER).json(os.path.join(path, "newest"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.where("version IS NOT NULL").orderBy(F.desc("number"), F.desc("version")).first()


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that the last complete ``write_csv`` to ``path`` wrote."""
    found = _pointer(spark, path)
    if found is None:
        raise FileNotFoundError(f"nothing was written to {path} yet")
    return spark.read.schema(schema).csv(os.path.join(path, "versions", found["version"]))


def write_lines(df: DataFrame, path: str, col: str = "line") -> None:
    """One text line per row from the string column ``col`` (order is kept across part files)."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)


def write_template(df: DataFrame, path: str, template: str, cols: list[str]) -> None:
    """Rows rendered through a ``printf``-style ``template`` as text lines."""
    df.select(F.format_string(template, *[F.col(c) for c in cols]).alias("value")).write.mode("errorifexists").text(path)


def write_by_class(df: DataFrame, path: str, split_col: str = "split", class_col: str = "class_name") -> None:
    """Parquet laid out in folders by split, then class (``split=.../class_name=...``)."""
    df.write.mode("errorifexists").partitionBy(split_col, class_col).parquet(path)
