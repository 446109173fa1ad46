"""Readers for raw files: text lines, labelled CSV, image folders and named splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File name of a picture's parent folder, the class of a picture laid out by class.
PARENT_FOLDER = r"([^/]+)/[^/]+$"
# The folder above the class folder, the split of a picture laid out by split then class.
GRANDPARENT_FOLDER = r"([^/]+)/[^/]+/[^/]+$"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file, line)``: one row per line of the text files, blank lines included."""
    return spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def read_labelled_csv(spark: SparkSession, path: str, schema: str = "emotion int, pixels string, Usage string") -> DataFrame:
    """A CSV with a header row, read with an explicit schema (no inference pass)."""
    return spark.read.option("header", "true").schema(schema).csv(path)


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Pictures under ``root/<split>/<class>/`` decoded by Spark's image source, with
    ``split`` and ``class_name`` taken from the folders."""
    images = spark.read.format("image").option("dropInvalid", "true").load(root.rstrip("/") + "/*/*")
    origin = F.col("image.origin")
    return images.select(
        F.regexp_extract(origin, GRANDPARENT_FOLDER, 1).alias("split"),
        F.regexp_extract(origin, PARENT_FOLDER, 1).alias("class_name"),
        "image",
    )


def read_splits(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet", **options) -> DataFrame:
    """Named split files as one table with a ``split`` column."""
    parts = [spark.read.format(fmt).options(**options).load(p).withColumn("split", F.lit(name)) for name, p in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out
