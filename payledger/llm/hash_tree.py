"""A tree of hashes over a data set, which proves that a document belongs to it unchanged.

Every document is a leaf, every source has a tree of its own, and the roots of the sources
are the leaves of one more tree.  Up to ``FAN`` neighbours are hashed together into their parent.

A large tree is cut into aligned blocks of ``SPAN`` leaves.  Inside a block, nodes are stored in
van Emde Boas order: the tree is split at half its height, the top part comes first, then
each subtree below it, and every part is stored in the same way.  Addresses follow from the shape alone,
so blocks hold no pointers.  The roots of the blocks are the leaves of the next round,
until each tree has one root.  Only digests are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payledger.llm.text import written

#: Children of a node, levels below the root of a block, and leaves of a block.
FAN = 16
HEIGHT = 2
SPAN = FAN**HEIGHT
#: Characters of a digest in hexadecimal.
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATHS = "tree string, position long, root string, left array<string>, right array<string>"


def digest_of(*columns: Column) -> Column:
    """SHA-256 over values that each carry their length; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def in_tree() -> Column:
    """A key for the source that is never null and sorts as sources do, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def depth(leaves: int) -> int:
    """Levels of a tree, its root and leaves included."""
    levels = 1
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


@cache
def addresses(leaves: int, levels: int) -> list[np.ndarray]:
    """Where the nodes of each level are stored, from the root's level down."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    bottom = levels - top
    span = FAN ** (bottom - 1)
    whole, rest = divmod(leaves, span)
    above = addresses(-(-leaves // (span * FAN)), top)
    at, below = sum(map(len, above)), [[] for _ in range(bottom)]
    if whole:
        subtree = addresses(span, bottom)
        size = sum(map(len, subtree))
        for level, places in zip(below, subtree):
            level.append((at + size * np.arange(whole)[:, None] + places).ravel())
        at += size * whole
    if rest:
        for level, places in zip(below, addresses(rest, bottom)):
            level.append(at + places)
    return above + [np.concatenate(level) for level in below]


def hash_upwards(leaves: np.ndarray, levels: int) -> np.ndarray:
    """All nodes of a block in storage order, from the digests of its leaves."""
    places = addresses(len(leaves), levels)
    nodes = np.empty(sum(map(len, places)), f"S{HEX}")
    nodes[places[-1]] = leaves
    for parents, children in zip(places[-2::-1], places[:0:-1]):
        run = nodes[children].tobytes()
        nodes[parents] = [sha256(run[i : i + FAN * HEX]).hexdigest() for i in range(0, len(run), FAN * HEX)]
    return nodes


class Siblings:
    """The siblings on the way from a leaf to the root of its block, as texts to the left and right of each node."""

    def __init__(self, nodes: bytes, leaves: int, levels: int) -> None:
        stored = np.frombuffer(nodes, f"S{HEX}")
        self.levels = [stored[places].tobytes() for places in addresses(leaves, levels)[:0:-1]]

    def of(self, leaf: int) -> tuple[list[bytes], list[bytes]]:
        left, right = [], []
        for level in self.levels:
            start = leaf // FAN * FAN * HEX
            left.append(level[start : leaf * HEX])
            right.append(level[(leaf + 1) * HEX : start + FAN * HEX])
            leaf //= FAN
        return left, right


def fold(digest: bytes, left: list[bytes], right: list[bytes]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for before, after in zip(left, right):
        digest = sha256(before + digest + after).hexdigest().encode()
    return digest


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position`` (from 0, by ``order``) within each ``tree`` and ``leaves``, the size of the tree.

    Rows are sorted in ranges, so a tree with most of the rows is spread over many tasks.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = written(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "hash_tree")
    parts = ranged.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    tree = Window.partitionBy("tree")  # one row for each range that the tree touches
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("leaves"))
    return ranged.join(starts, ["tree", "part"]).select(*rows.columns, (F.col("place") + F.col("shift")).alias("position"), "leaves")


def build_block(group: pa.Table) -> pa.Table:
    group = group.sort_by("position")
    leaves = group.column("leaves")[0].as_py()
    levels = depth(leaves) if leaves <= SPAN else HEIGHT + 1
    nodes = hash_upwards(np.array(group.column("digest").to_pylist(), f"S{HEX}"), levels)
    block = {"tree": group.column("tree")[0].as_py(), "block": group.column("position")[0].as_py() // SPAN, "blocks": -(-leaves // SPAN)}
    return pa.Table.from_pylist([block | {"size": group.num_rows, "levels": levels, "nodes": nodes.tobytes(), "digest": nodes[0].decode()}])


def build_rounds(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, round by round; a tree is complete in the round in which it has one block."""
    rounds: list[DataFrame] = []
    while True:
        blocks = leaves.select("tree", "position", "leaves", "digest").groupBy("tree", F.floor(F.col("position") / SPAN))
        kind = "tree string, block long, blocks long, size long, levels long, nodes binary, digest string"
        rounds.append(written(blocks.applyInArrow(build_block, kind), "hash_tree"))
        leaves = rounds[-1].where("blocks > 1").select("tree", F.col("block").alias("position"), F.col("blocks").alias("leaves"), "digest")
        if leaves.isEmpty():
            return rounds


def open_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf of each block, its siblings up to the root of the tree."""
    sides = pa.list_(pa.string())
    kind = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("root", pa.string()), ("left", sides), ("right", sides)])
    for batch in batches:
        for row in batch.to_pylist():
            inside, found = Siblings(row["nodes"], row["size"], row["levels"]), []
            for leaf in range(row["size"]):
                left, right = ([x.decode() for x in side] for side in inside.of(leaf))
                place = {"tree": row["tree"], "position": row["block"] * SPAN + leaf, "root": row["root"]}
                found.append(place | {"left": left + row["left"], "right": right + row["right"]})
            yield from pa.Table.from_pylist(found, kind).to_batches()


def paths_above(rounds: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The blocks of the first round, each with the siblings above it.

    ``roots`` has the siblings above each tree: ``tree``, ``left`` and ``right``.
    """
    later = None
    for blocks in reversed(rounds):
        above = blocks.where("blocks = 1").select("tree", "block", F.col("digest").alias("root")).join(roots, "tree")
        if later is not None:
            above = above.unionByName(later.mapInArrow(open_blocks, PATHS).withColumnRenamed("position", "block"))
        later = blocks.drop("digest").join(above, ["tree", "block"])
    return later


@dataclass
class HashTree:
    """The stored tree: a row for each document, the blocks of the sources, and ``root`` (null without documents)."""

    leaves: DataFrame
    rounds: list[DataFrame]
    sources: DataFrame
    source_rounds: list[DataFrame]
    root: str | None


def build(documents: DataFrame) -> HashTree:
    """Hash all documents into a tree.

    A source's documents are ordered by ``doc_id``, null first, and rows with the same id by their digest.
    A null source is a source of its own.  Columns other than ``FIELDS`` take no part.
    """
    digests = documents.select(in_tree().alias("tree"), "doc_id", digest_of(*map(F.col, FIELDS)).alias("digest"))
    leaves = written(placed(written(digests, "hash_tree"), "doc_id", "digest"), "hash_tree")
    rounds = build_rounds(leaves)
    roots = [blocks.where("blocks = 1").select(F.col("tree").alias("name"), "digest") for blocks in rounds]
    top = roots[0]
    for more in roots[1:]:
        top = top.unionByName(more)
    sources = written(placed(top.withColumn("tree", F.lit("")), "name"), "hash_tree")
    source_rounds = build_rounds(sources)
    last = source_rounds[-1].where("blocks = 1").select("digest").first()
    return HashTree(leaves, rounds, sources, source_rounds, last and last[0])


def prove_block(claims: pa.Table, blocks: pa.Table) -> pa.Table:
    rows, block = claims.to_pylist(), blocks.to_pylist()
    if rows and block:
        known = block[0]
        inside = Siblings(known["nodes"], known["size"], known["levels"])
        above = [[x.encode() for x in known[side]] for side in ("left", "right")]
        for row in rows:
            left, right = (own + more for own, more in zip(inside.of(row["position"] % SPAN), above))
            row["subroot"] = known["root"]
            row["proof_sha256"] = sha256(b"".join(x for both in zip(left, right) for x in both)).hexdigest()
            row["folded_root"] = fold(row["claimed"].encode(), left, right).decode()
    kind = [("doc_id", pa.int64())] + [(c, pa.string()) for c in ("leaf", "subroot", "proof_sha256", "folded_root")]
    return pa.Table.from_pylist(rows, pa.schema(kind))


def verify(tree: HashTree, documents: DataFrame) -> DataFrame:
    """Check documents, as they are now, against the tree built earlier.

    Per row whose source and ``doc_id`` the tree knows: the stored ``leaf``, ``subroot`` and ``root``, a digest of all
    siblings from the leaf to the root, ``folded_root`` (what the row as it is now and those siblings
    hash to) and ``verified``.  Rows unknown to the tree have nulls and are not verified.
    Of stored rows with the same source and id only the first can be verified.
    """
    now = documents.select(in_tree().alias("tree"), "doc_id", digest_of(*map(F.col, FIELDS)).alias("claimed"))
    ids = F.coalesce(F.col("doc_id").cast("string"), F.lit("-")).alias("key")  # a null id is found, too
    first = tree.leaves.groupBy("tree", "doc_id").agg(F.min(F.struct("position", "digest")).alias("at"))
    stored = first.select("tree", ids, F.col("at.position").alias("position"), F.col("at.digest").alias("leaf"))
    claims = written(now.select("*", ids).join(stored, ["tree", "key"], "left").drop("key"), "hash_tree")

    nothing = F.array().cast("array<string>")
    start = documents.sparkSession.range(1).select(F.lit("").alias("tree"), nothing.alias("left"), nothing.alias("right"))
    tops = paths_above(tree.source_rounds, start).mapInArrow(open_blocks, PATHS).select("position", "left", "right")
    roots = tree.sources.select(F.col("name").alias("tree"), "position").join(tops, "position").drop("position")
    blocks = paths_above(tree.rounds, roots).select("tree", "block", "size", "levels", "nodes", "root", "left", "right")

    known = claims.where("position is not null").groupBy("tree", F.floor(F.col("position") / SPAN).alias("block"))
    kind = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
    proven = known.cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove_block, kind)
    unknown = claims.where("position is null").select("doc_id", *(F.lit(None).cast("string").alias(c) for c in ("leaf", "subroot", "proof_sha256", "folded_root")))
    root = F.lit(tree.root).cast("string")
    return proven.unionByName(unknown).select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")
    )
