"""A Merkle manifest: one digest for a whole dataset, and a short proof for every row of it.

Rows are the leaves of one tree per partition value, and the trees' roots are
the leaves of one more tree.  Leaves are appended from left to right; each
keeps a witness that is complete up to its largest finished subtree and grows
whenever a neighbouring subtree is finished.  Aligned blocks of leaves are
built in parallel, and their roots are appended to the levels above in the
same way, so no task holds more than one block.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.numbering import with_total_before
from eventide.llm.tables import read_table, saved

DIGEST_BYTES = 32
# Leaves of one block, a power of two.
BLOCK_LEVELS = 10
# The columns of a document that its leaf covers.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(*digests: bytes) -> bytes:
    """Digest of a node with these children: SHA-256 over their hexadecimal texts in a row."""
    return sha256(b"".join(digests).hex().encode()).digest()


def row_digest(*values: Column) -> Column:
    """SHA-256 (binary) over the values in a row: ``-`` for null, else byte count, ``:`` and text."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*(
        F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
        for text in texts)), 256))


class Appender:
    """Witnesses of the nodes appended so far: the siblings on the way up, lowest first."""

    def __init__(self) -> None:
        self.witnesses: list[list[bytes]] = []
        # Finished subtrees that wait for a sibling, left to right: height, root and the numbers of their nodes.
        self.waiting: list[tuple[int, bytes, range]] = []

    def append(self, digest: bytes) -> None:
        number = len(self.witnesses)
        self.witnesses.append([])
        self._finish(0, digest, range(number, number + 1))

    def _finish(self, height: int, root: bytes, nodes: range) -> None:
        while self.waiting and self.waiting[-1][0] == height:
            _, left, before = self.waiting.pop()
            for number in before:
                self.witnesses[number].append(root)
            for number in nodes:
                self.witnesses[number].append(left)
            height, root, nodes = height + 1, digest_of(left, root), range(before.start, nodes.stop)
        self.waiting.append((height, root, nodes))

    def close(self, height: int = 0) -> bytes:
        """The root once no more nodes come, at least ``height`` levels up."""
        while len(self.waiting) > 1 or self.waiting[0][0] < height:
            own, root, nodes = self.waiting.pop()
            self._finish(own + 1, digest_of(root), nodes)
        return self.waiting[0][1]


def folded(digest: bytes, position: int, count: int, siblings: bytes) -> bytes:
    """The root that a leaf and its witness lead to, in a tree of ``count`` leaves."""
    at = 0
    while count > 1:
        if position ^ 1 < count:
            sibling = siblings[at:at + DIGEST_BYTES]
            at += DIGEST_BYTES
            digest = digest_of(sibling, digest) if position & 1 else digest_of(digest, sibling)
        else:
            digest = digest_of(digest)
        position, count = position >> 1, (count + 1) >> 1
    return digest


def with_witnesses(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, position, count, digest, ...)`` with ``siblings`` and ``root`` of their tree.

    Positions run from 0 to ``count - 1`` in each tree.
    """
    block = 1 << BLOCK_LEVELS

    def build(part: pa.Table) -> pa.Table:
        part = part.sort_by("position")
        tree = Appender()
        for digest in part["digest"].to_pylist():
            tree.append(digest)
        root = tree.close(BLOCK_LEVELS if part["count"][0].as_py() > block else 0)
        return (part.drop_columns("block")
                .append_column("siblings", pa.array([b"".join(w) for w in tree.witnesses], pa.binary()))
                .append_column("root", pa.array([root] * len(part), pa.binary())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    built = saved(nodes.withColumn("block", F.expr(f"position div {block}")).groupBy("tree", "block")
                  .applyInArrow(build, f"{fields}, siblings binary, root binary"), "witnesses")
    roots = built.where(f"count > {block} and position % {block} = 0").select(
        "tree", F.expr(f"position div {block}").alias("position"),
        F.expr(f"(count + {block - 1}) div {block}").alias("count"), F.col("root").alias("digest"))
    if roots.isEmpty():
        return built
    above = with_witnesses(roots).select("tree", F.col("position").alias("block"),
                                         F.col("siblings").alias("further"), F.col("root").alias("top"))
    return (built.withColumn("block", F.expr(f"position div {block}")).join(above, ["tree", "block"], "left")
            .select(*nodes.columns, F.concat("siblings", F.coalesce("further", F.lit(b""))).alias("siblings"),
                    F.coalesce("top", "root").alias("root")))


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves(tree, ...)`` with their ``position`` and the ``count`` of leaves in their tree."""
    counts = leaves.groupBy("tree").agg(F.count("*").alias("count"))
    return with_total_before(leaves, "tree", order, F.lit(1), "position").join(counts, "tree")


def manifest(leaves: DataFrame, partition: str = "lang", order: str = "doc_id") -> DataFrame:
    """``leaves`` with their places in the manifest, their witnesses and all roots.

    ``leaves`` has a binary column ``digest``.  Added are ``subroot`` and
    ``root``, and for :func:`proven_root` the place and siblings of the leaf in
    its partition's tree (``position``, ``count``, ``siblings``) and those of
    the subroot above (``part``, ``parts``, ``part_siblings``).  Partitions are
    ordered by their text, null first; leaves by ``order``, null first, then by
    digest, so rows that repeat may swap places without any effect.  No leaves
    give no rows.
    """
    # The mark keeps null apart from the empty text, and before it.
    trees = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col(partition).cast("string")), F.lit("")))
    proven = saved(with_witnesses(placed(trees, [order, "digest"])).withColumnRenamed("root", "subroot"), "manifest")
    subroots = (proven.where("position = 0")
                .select(F.lit("").alias("tree"), F.col("tree").alias("own"), F.col("subroot").alias("digest")))
    tops = with_witnesses(placed(subroots, ["own"])).select(
        F.col("own").alias("tree"), F.col("position").alias("part"), F.col("count").alias("parts"),
        F.col("siblings").alias("part_siblings"), "root")
    return proven.join(tops, "tree").drop("tree")


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether the proof still holds after changes to some rows.

    The proofs are checked against a copy in which ``n_chars`` is off by one
    wherever 7 divides the CRC-32 of the id; a row whose ``n_chars`` is null
    stays as it is.
    """
    docs = read_table(spark, base_dir, "documents")
    columns = {name: F.col(name) for name in LEAF_COLUMNS}
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select("doc_id", "lang", row_digest(*columns.values()).alias("digest"),
                         row_digest(*(columns | {"n_chars": changed}).values()).alias("found"))

    def check(batches):
        for batch in batches:
            rows = batch.to_pylist()
            roots = [folded(folded(r["found"], r["position"], r["count"], r["siblings"]),
                            r["part"], r["parts"], r["part_siblings"]) for r in rows]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                **{name: [r[column].hex() for r in rows] for name, column in
                   (("leaf", "digest"), ("subroot", "subroot"), ("root", "root"))},
                "proof_sha256": [digest_of(r["siblings"], r["part_siblings"]).hex() for r in rows],
                "folded_root": [root.hex() for root in roots],
                "verified": [root == r["root"] for root, r in zip(roots, rows)]})

    return manifest(leaves).drop("lang").mapInArrow(check, (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, "
        "proof_sha256 string, folded_root string, verified boolean"))
