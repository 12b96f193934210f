"""Merkle manifest of a table: one digest for all rows, and per row a proof that it belongs to them.

Rows are the leaves of one tree per group; the groups' roots are the leaves of a last tree. Digests travel up and
proofs travel down by time-forward processing: nodes are worked off in the order of their labels, and what a node
sends waits in a queue, ordered by the label of the node that gets it. A child comes before its parent on the way up
and after it on the way down. The queue is as large as the table, so only the part within groups of 512 nodes lies in
memory; messages to other groups are tables that Spark sorts by label.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tabsight.session import new_run_dir

ARITY = 8
#: Levels that the nodes of one group climb, and the nodes of a group.
LEVELS = 3
GROUP = ARITY ** LEVELS

#: Per level from the leaf to the root: the digests of the siblings before and after the node, each joined.
PROOF = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))
_NODE = "tree string, pos long, size long, digest string"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values, each with its length in bytes, so that no two rows read alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings' digests, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _climb(digests: list[str], size: int) -> tuple[list[tuple[tuple[int, int], list[str] | None]], str]:
    """((last leaf below, level), children's digests) of every node of a group, children first; and the top's digest.

    ``size`` is the number of nodes of the whole tree on the level of ``digests``.
    """
    top = LEVELS
    if size <= GROUP:
        top = next(k for k in range(LEVELS + 1) if ARITY ** k >= size)
    queue, nodes, digest = [], [], ""

    def send(level: int, place: int, digest: str) -> None:
        if level < top:
            last = min((place // ARITY + 1) * ARITY ** (level + 1), len(digests)) - 1
            heappush(queue, (last, level + 1, place, digest))

    for leaf, digest in enumerate(digests):
        nodes.append(((leaf, 0), None))
        send(0, leaf, digest)
        while queue and queue[0][0] == leaf:
            label, place, children = queue[0][:2], queue[0][2] // ARITY, []
            while queue and queue[0][:2] == label:
                children.append(heappop(queue)[3])
            digest = sha256("".join(children).encode()).hexdigest()
            nodes.append((label, children))
            send(label[1], place, digest)
    return nodes, digest


def _descend(nodes: list[tuple[tuple[int, int], list[str] | None]], above: tuple) -> list[tuple]:
    """Per leaf of a group its proof: (siblings before, siblings after) from the leaf up, then ``above``."""
    queue, proofs = [(0, above)], []
    places = {label: k for k, (label, _) in enumerate(reversed(nodes))}
    for (last, level), children in reversed(nodes):
        proof = heappop(queue)[1]
        if children is None:
            proofs.append(proof)
            continue
        first = (last // ARITY ** level) * ARITY ** level
        for k in range(len(children)):
            end = min(first + (k + 1) * ARITY ** (level - 1) - 1, last)
            heappush(queue, (places[end, level - 1], (("".join(children[:k]), "".join(children[k + 1:])), *proof)))
    return proofs[::-1]


def _send_up(group: pa.Table) -> pa.Table:
    group = group.sort_by("pos")
    size = group["size"][0].as_py()
    _, digest = _climb(group["digest"].to_pylist(), size)
    return pa.table({"tree": group["tree"][:1], "pos": pa.array([group["pos"][0].as_py() // GROUP]),
                     "size": pa.array([-(-size // GROUP)]), "digest": pa.array([digest])})


def _send_down(group: pa.Table, above: pa.Table) -> pa.Table:
    group = group.sort_by("pos")
    known = tuple((step["before"], step["after"]) for step in above["proof"][0].as_py())
    proofs = _descend(_climb(group["digest"].to_pylist(), group["size"][0].as_py())[0], known)
    steps = [step for proof in proofs for step in proof]
    ends = [0]
    for proof in proofs:
        ends.append(ends[-1] + len(proof))
    pairs = pa.StructArray.from_arrays([pa.array([a for a, _ in steps], pa.string()), pa.array([b for _, b in steps], pa.string())],
                                       ["before", "after"])
    return group.drop_columns(["block"]).append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))


def _numbered(nodes: DataFrame, order: list[str], store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The nodes with ``pos``, their place in their tree by ``order``, and ``size``, the tree's number of nodes."""
    by = ["tree", *order]
    # The id counts up within a partition, and partitions follow each other in the order of the nodes.
    placed = store(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    runs = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = store(runs.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"),
                             F.sum("n").over(tree).alias("size")))
    return (placed.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / GROUP))


def _tops(leaves: DataFrame, store: Callable[[DataFrame], DataFrame]) -> list[DataFrame]:
    """The leaves, then the nodes that each sweep up hands on; the last table holds one node per tree."""
    tables, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while len(tables) == 1 or most > 1:
        below = _with_block(tables[-1].select("tree", "pos", "size", "digest"))
        tables.append(store(below.groupBy("tree", "block").applyInArrow(_send_up, _NODE)))
        most = -(-most // GROUP)
    return tables


def _proofs(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``proof``; ``above`` (tree, pos, proof) holds what follows above the trees' roots."""
    for nodes in reversed(tables[:-1]):
        known = above.select("tree", F.col("pos").alias("block"), "proof")
        above = (_with_block(nodes).groupBy("tree", "block").cogroup(known.groupBy("tree", "block"))
                 .applyInArrow(_send_down, StructType([*nodes.schema, StructField("proof", PROOF)])))
    return above


def merkle_manifest(leaves: DataFrame, by: str, order: str) -> DataFrame:
    """The leaves (with their ``digest`` and any other columns) with subroot, root and proof.

    Each value of ``by`` has a tree of its own, null too, in which leaves ascend by ``order`` (null first), then by
    digest; the trees' roots ascend by ``by``, null first and text by its bytes. Rows that are equal in all these are
    leaves beside each other. An empty table has no root and gives no rows. Columns named subroot, root or proof are replaced.
    """
    spark, folder, written = leaves.sparkSession, new_run_dir(leaves.sparkSession, "merkle-manifest"), []

    def store(table: DataFrame) -> DataFrame:
        written.append(f"{folder}/{len(written)}")
        table.write.parquet(written[-1])
        return spark.read.parquet(written[-1])

    # A null group sorts before all others, and a written row number keeps equal rows apart when they are dealt out.
    tree = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("")).alias("tree")
    rows = store(leaves.select(F.struct("*").alias("kept"), F.col(order).alias("order"), "digest", tree,
                               F.monotonically_increasing_id().alias("row")))
    tables = _tops(_numbered(rows, ["order", "digest", "row"], store), store)
    roots = tables[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _tops(_numbered(roots, ["name"], store), store)
    last = upper[-1].select("tree", "pos", "digest", F.array().cast(PROOF).alias("proof"))
    root = last.first()
    above = store(_proofs(upper, last).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), "digest", "proof"))
    tables[0] = tables[0].join(above.select("tree", F.col("digest").alias("subroot")), "tree")
    kept = [F.col("kept")[c].alias(c) for c in leaves.columns if c not in ("subroot", "root", "proof")]
    return _proofs(tables, above).select(*kept, "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "proof")
