"""Edge-list readers: raw text lines to endpoint pairs.

Two readers mirror the two ways edge files are written in practice:

* ``parse_edge_lines`` takes the leftmost "digits, blanks, digits" match in a
  line, so comments, extra fields and odd spacing are tolerated;
* ``parse_delimited_edges`` splits the line on whitespace and takes the first
  two fields, which must be (optionally negative) 64-bit integers.

Both are pure projections and filters, so they fuse into the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Leftmost run of ASCII digits, then spaces or tabs, then ASCII digits.
EDGE_PATTERN = r"([0-9]+)[ \t]+([0-9]+)"

# A delimited endpoint: an optional minus sign and ASCII digits.
INTEGER_FIELD = r"^-?[0-9]+$"


def edge_endpoints(line: Column) -> tuple[Column, Column]:
    """Endpoints of the leftmost match, null when there is no match or a number overflows."""
    u = F.regexp_extract(line, EDGE_PATTERN, 1).try_cast("long")
    v = F.regexp_extract(line, EDGE_PATTERN, 2).try_cast("long")
    return u, v


def parse_edge_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``(u, v)`` row per line that holds an edge; other lines are dropped."""
    u, v = edge_endpoints(F.col(line_col))
    return (
        lines.select(*keep, u.alias("u"), v.alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull())
    )


def rejected_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that give no edge (no match, or a number above 2^63-1), kept for quarantine."""
    u, v = edge_endpoints(F.col(line_col))
    return lines.where(u.isNull() | v.isNull())


def parse_delimited_edges(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """First two whitespace-delimited fields as ``(u, v)``; lines without two usable fields are dropped.

    Whitespace is space, tab and carriage return. Later fields are ignored, nothing
    is de-duplicated and self-loops are kept.
    """
    stripped = F.regexp_replace(F.col(line_col), r"^[ \t\r]+|[ \t\r]+$", "")
    fields = F.split(stripped, r"[ \t\r]+")
    first, second = F.get(fields, 0), F.get(fields, 1)

    def field_value(field: Column) -> Column:
        return F.when(field.rlike(INTEGER_FIELD), field.try_cast("long"))

    return (
        lines.select(*keep, field_value(first).alias("u"), field_value(second).alias("v"))
        .where(F.col("u").isNotNull() & F.col("v").isNotNull())
    )


def read_edge_files(spark: SparkSession, path: str) -> DataFrame:
    """Edge-list text files as ``(file, line)`` rows, ready for ``parse_edge_lines``."""
    return spark.read.text(path).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
