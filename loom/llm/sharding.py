"""Stable placement of documents on a tree of regions, racks and shards.

A document descends the tree by weighted hash draws: at every level each child draws
``-ln(u) / weight`` from the hash of its name and the document's id, and the smallest
draw wins. Each child so gets its share by weight, the id and the tree alone decide,
and changing a weight moves documents only into or out of the changed subtree. A shard
added as a region of its own therefore takes documents only into itself.

All of it is column arithmetic on the scan; only narrow rows move, to be numbered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.llm.numbering import number_within

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def balanced_tree(shards: int) -> Tree:
    """A tree of equal shards: two to a rack, two racks to a region. A shard that finds
    the last region complete starts a new one; growing by one from a multiple of four
    so adds a region and leaves all others as they were."""
    tree: Tree = {}
    for shard in range(shards):
        tree.setdefault(f"region-{shard // 4}", {}).setdefault(f"rack-{shard // 2}", {})[shard] = 1.0
    return tree


def weight(node) -> float:
    """Weight of a subtree: the sum over its shards."""
    return sum(map(weight, node.values())) if isinstance(node, dict) else node


def _draw(key: Column, name: str, share: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(share)


def place(key: Column, node, path: str = "") -> Column:
    """The shard where ``key`` ends when it descends from ``node``."""
    if not isinstance(node, dict):
        return F.lit(int(path.rpartition("/")[2]))
    children = [(name, child, f"{path}/{name}") for name, child in node.items() if weight(child) > 0]
    if not children:
        raise ValueError("a tree needs a shard with a positive weight")
    if len(children) == 1:
        return place(key, children[0][1], children[0][2])
    draws = F.transform(F.array([F.struct(_draw(key, p, weight(c)).alias("d"), F.lit(i).alias("i"))
                                 for i, (_, c, p) in enumerate(children)]), lambda x: x)
    chosen = F.array_min(draws)["i"]
    found = F.when(F.lit(False), F.lit(0))
    for i, (_, child, p) in enumerate(children):
        found = found.when(chosen == i, place(key, child, p))
    return found


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot, grown_shard)`` per document.

    ``size`` is the text's UTF-8 length plus one, ``slot`` numbers the documents of a
    shard from 0 without gaps, ``grown_shard`` is the shard under the tree ``grown``
    (null without one). A null text is an empty one; documents with equal or null ids
    share a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    placed = docs.select(
        id_col,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        place(F.col(id_col), tree).alias("shard"),
        (place(F.col(id_col), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return number_within(placed, "shard", [id_col], "slot").select(
        id_col, "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")
