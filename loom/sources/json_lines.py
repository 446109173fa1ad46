"""JSON-lines feeds stored as text lines.

A line is a record when it is one JSON object and nothing else. Lines are parsed in
Arrow batches, which keeps numbers exactly as they were written. Field types are gathered
in the same single pass: each task hands on only the distinct paths and types it has seen.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class WholeNumber(str):
    """The text of a JSON number without fraction or exponent."""


class DecimalNumber(str):
    """The text of any other JSON number."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


DECODER = json.JSONDecoder(parse_int=WholeNumber, parse_float=DecimalNumber, parse_constant=_no_constant)


def record_or_reason(line: str | None) -> dict | str:
    """The object that ``line`` holds, or why it gives none. Of a repeated key the last value
    counts. Nesting beyond thousands of levels can't be parsed."""
    if not line or not line.strip():
        return "empty"
    try:
        value = DECODER.decode(line)
    except ValueError:
        return "not JSON"
    except RecursionError:
        return "nested too deeply"
    return value if isinstance(value, dict) else "not an object"


def parse_record(line: str | None) -> dict | None:
    """The object that ``line`` holds, or ``None`` if it is anything else."""
    found = record_or_reason(line)
    return found if isinstance(found, dict) else None


def rejected_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The rows whose line gives no record, with the ``reason``: what the other readers of this
    module leave out."""
    plain = lines.drop("reason")
    names, at = [*plain.columns, "reason"], plain.columns.index(line_col)

    def reject(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [record_or_reason(line.as_py()) for line in batch.column(at)]
            reasons = pa.array([None if isinstance(f, dict) else f for f in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, reasons], names).filter(reasons.is_valid())

    return plain.mapInArrow(reject, plain.withColumn("reason", F.lit(None).cast("string")).schema)


def kind_of(value) -> str | None:
    """'struct', 'array', 'string', 'long', 'double', 'boolean', or ``None`` for a JSON null."""
    if isinstance(value, WholeNumber):
        return "long" if len(value) < 19 or -(1 << 63) <= int(value) < 1 << 63 else "double"
    kinds = {dict: "struct", list: "array", str: "string", DecimalNumber: "double", bool: "boolean"}
    return kinds.get(type(value))


def value_text(value) -> str | None:
    """A value as text: strings decoded, numbers as written, other values as JSON."""
    if value is None:
        return None
    text = str(value) if isinstance(value, str) else to_json(value)
    return text.encode("utf-8", "replace").decode()  # half of a surrogate pair has no UTF-8 form


def to_json(value) -> str:
    """Compact JSON of a parsed value, numbers as they were written, however deeply it is nested."""
    written, left = [], [(False, value)]
    while left:
        done, item = left.pop()
        if done or isinstance(item, (WholeNumber, DecimalNumber)):
            written.append(item)
        elif isinstance(item, dict):
            parts = [p for k, v in item.items() for p in ((True, ","), (True, json.dumps(k, ensure_ascii=False) + ":"), (False, v))]
            left += [(True, "}"), *reversed(parts[1:]), (True, "{")]
        elif isinstance(item, list):
            parts = [p for v in item for p in ((True, ","), (False, v))]
            left += [(True, "]"), *reversed(parts[1:]), (True, "[")]
        else:
            written.append(json.dumps(item, ensure_ascii=False))
    return "".join(written)


def field_value(record: dict, path: str | tuple[str, ...]):
    """The value of a top-level field, or that at the end of a path of nested ones; else ``None``."""
    for name in (path,) if isinstance(path, str) else path:
        record = record.get(name) if isinstance(record, dict) else None
    return record


def extract_fields(lines: DataFrame, fields: list[str | tuple[str, ...]], keep: list[str], line_col: str = "line",
                   reason: str | None = None) -> DataFrame:
    """One row per record: ``keep``, and each field as ``struct<text, kind>``, both null when it
    is absent or null. A field is a top-level name, or a path of nested names, which gives a
    column named by the last one.

    Lines that give no record are left out. If ``reason`` names a column, they stay, with no
    fields and the reason there; it is null for records.
    """
    item = pa.struct([("text", pa.string()), ("kind", pa.string())])
    columns = [f if isinstance(f, str) else f[-1] for f in fields]
    names = [*keep, *columns, *([reason] if reason else [])]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [record_or_reason(line.as_py()) for line in batch.column(len(keep))]
            reasons = pa.array([None if isinstance(f, dict) else f for f in found], pa.string())
            values = [[field_value(r, f) for r in found] for f in fields]
            values = [pa.array([{"text": value_text(v), "kind": kind_of(v)} for v in column], item) for column in values]
            rows = pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *values, *([reasons] if reason else [])], names)
            yield rows if reason else rows.filter(reasons.is_null())

    rows = lines.select(*keep, F.col(line_col).alias("_line"))
    schema = rows.select(*keep, *[F.lit(None).cast("struct<text:string,kind:string>").alias(c) for c in columns],
                         *([F.lit(None).cast("string").alias(reason)] if reason else [])).schema
    return rows.mapInArrow(extract, schema)


def field_kinds(record: dict) -> Iterator[tuple[str, str | None]]:
    """``(path, kind)`` of every value in a record: ``a.b`` for fields, ``a[]`` for elements."""
    left = [(key, value) for key, value in record.items()]
    while left:
        path, value = left.pop()
        yield path, kind_of(value)
        if isinstance(value, dict):
            left += [(f"{path}.{key}", v) for key, v in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", v) for v in value]


def schema_inventory(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(path, type)`` for every field path seen in any record, types merged over records.

    Integers and decimals together give 'double'; any other conflict gives
    'string'; a path only ever null gives 'string'.
    """

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = map(parse_record, batch.column(0).to_pylist())
            seen = {pair for record in records if record for pair in field_kinds(record)}
            paths = [path.encode("utf-8", "replace").decode() for path, _ in seen]
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array([k for _, k in seen], pa.string())], ["path", "kind"])

    return merge_kinds(lines.select(line_col).mapInArrow(kinds, "path string, kind string"))


def merge_kinds(kinds: DataFrame) -> DataFrame:
    """Merge the kinds seen for each path into one type name."""
    merged = kinds.groupBy("path").agg(F.array_sort(F.collect_set("kind")).alias("ks"))
    ks = F.col("ks")
    numeric = F.forall(ks, lambda k: k.isin("long", "double"))
    return merged.select(
        "path",
        F.when(F.size(ks) == 0, "string")
        .when(F.size(ks) == 1, F.get(ks, 0))
        .when(numeric, "double")
        .otherwise("string")
        .alias("type"),
    )


def print_schema_tree(inventory: DataFrame) -> str:
    """The inventory as an indented text tree, ordered by path (small: one line per path)."""
    lines = []
    for row in inventory.orderBy("path").toLocalIterator():
        depth = row["path"].count(".") + row["path"].count("[]")
        lines.append(f"{'  ' * depth}|-- {row['path']}: {row['type']}")
    text = "root\n" + "\n".join(lines)
    print(text)
    return text


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files with a schema inferred over all of them."""
    return spark.read.option("samplingRatio", 1.0).json(path)
