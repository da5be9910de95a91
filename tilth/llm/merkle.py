"""Merkle manifests: a root hash for the whole corpus and an inclusion proof for each document.

Leaves are ranked within their tree, and each rank is split into base-``fanout`` digits. Within a *block* spanning
a few digits, nodes are aggregated one digit at a time, nesting the children in their parent's struct.
The block digests become the leaves of the next *tier*. Proofs are extracted from the nested structs with transform
and explode. Values from higher tiers are unioned into each block as an extra row, which avoids joins between levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.values import column
from tilth.llm.offsets import with_group_rank
from tilth.operators.columns import union_all
from tilth.session import create_literal_dataframe, staged

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"
_DIGEST_LENGTH = 64


def leaf_hash(*fields: Column | str) -> Column:
    """Return the hex SHA-256 of the fields as strings, each encoded as ``<byte length>:<value>``, or ``-`` if null."""
    texts = [column(field).cast("string") for field in fields]
    encoded = [
        F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group: str = "lang",
    carried: Sequence[Column | str] = (),
    fanout: int = 8,
    block_levels: int = 4,
) -> DataFrame:
    """Build a Merkle tree per ``group`` from each row's ``fields``, then a top-level tree over the group roots.

    Leaves are sorted by ``doc_id`` and groups in byte order, with the null group first. At each level, the hex digests
    of every ``fanout`` consecutive nodes (possibly fewer at the end) are hashed into a parent, until one node remains.

    Returns one row per document: ``doc_id``, the ``carried`` columns, ``leaf``, its group's ``subroot``, the ``root``,
    and the ``proof``, which lists the ``left`` and ``right`` siblings at each level from the leaf up. Each task nests
    ``fanout ** block_levels`` leaves at a time; the block size does not affect the result.

    Null and empty fields hash differently. Texts of any length are hashed in full on the map side and never shuffled.
    Null ids sort last, ties are broken by leaf hash, and each duplicate row gets its own leaf. A single row is
    its own root, with an empty proof. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if fanout < 2 or block_levels < 1:
        raise ValueError("fanout must be at least 2, and block_levels at least 1")
    sort_key = F.struct(F.isnull("doc_id").alias("last"), "doc_id")
    entry = F.struct("doc_id", *carried)
    leaves = staged(
        docs.select(column(group), sort_key, leaf_hash(*fields), entry).toDF(
            *_MerkleForest.LEAF
        )
    )
    group_trees = _MerkleForest(leaves, fanout, block_levels)
    top_tree = _MerkleForest(
        group_trees.roots.select(F.lit(0), "tree", "hash", "tree").toDF(
            *_MerkleForest.LEAF
        ),
        fanout,
        block_levels,
    )
    root_df = top_tree.roots.select(
        "tree", F.col("hash").alias("root"), F.array().cast(PROOF_SCHEMA).alias("proof")
    )
    subroots = top_tree.proved(root_df).selectExpr(
        "entry AS tree", "hash AS subroot", "root", "proof"
    )
    result = F.col("entry")
    for field_name, source_col in {
        "leaf": "hash",
        "subroot": "subroot",
        "root": "root",
        "proof": "proof",
    }.items():
        result = result.withField(field_name, F.col(source_col))
    return (
        group_trees.proved(subroots).select(result.alias("result")).select("result.*")
    )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf hash and its inclusion proof."""
    return F.aggregate(
        proof,
        column(leaf),
        lambda acc, step: _hash_digests(step["left"], acc, step["right"]),
    )


def flatten_proof(proof: Column | str) -> Column:
    """Flatten a proof into one array of digests, ordered by level and then left to right."""
    return F.flatten(
        F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    )


def audit_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Verify documents against their manifest rows, with ``root`` as the only trusted input.

    Each ``doc_id`` gets the first matching ``status``: ``forged`` if its proof does not verify against the root,
    ``added`` or ``removed`` if it is missing from one side, ``changed`` if its leaf hashes or their counts differ,
    otherwise ``intact``. Null ids are treated as one id. Rows dropped or duplicated on both sides are detected
    only by :func:`find_manifest_gaps`.
    """
    is_forged = ~compute_root_from_proof("leaf", "proof").eqNullSafe(root)
    doc_leaves = docs.select(
        "doc_id", leaf_hash(*fields).alias("leaf"), F.lit(True).alias("found")
    )
    leaves = union_all(
        [doc_leaves, manifest.select("doc_id", "leaf", is_forged.alias("forged"))]
    ).groupBy("doc_id", "leaf")
    counts = F.count("found").alias("found"), F.count("forged").alias("listed")
    leaves = leaves.agg(*counts, F.max("forged").alias("bad"))
    status = (
        F.when(F.max("bad"), "forged")
        .when(F.sum("listed") == 0, "added")
        .when(F.sum("found") == 0, "removed")
        .when(F.bool_or(F.col("found") != F.col("listed")), "changed")
        .otherwise("intact")
    )
    return leaves.groupBy("doc_id").agg(status.alias("status"))


def find_manifest_gaps(manifest: DataFrame, root: str) -> DataFrame:
    """Find missing and duplicate manifest entries. Returns no rows if each leaf under ``root`` has exactly one proof.

    Missing entries are detected from the sibling digests in the remaining proofs. Returns each affected node's
    ``place`` (its path of child indexes from the root), its ``digest``, and a ``problem``: ``withheld`` for each
    maximal subtree with no verified leaf, and ``repeated`` for a leaf with more than one valid proof.

    Forged and null proofs are ignored, so with no valid proofs the root itself is reported as withheld. Identical
    leaves are distinguished by path. Only ``leaf`` and ``proof`` are read, and rows are partially aggregated before
    the shuffle.
    """
    # Check digest lengths: two digests concatenated into one would produce the same root and hide a child.
    well_formed = F.forall(
        flatten_proof("proof"), lambda digest: F.octet_length(digest) == _DIGEST_LENGTH
    )
    verified = manifest.select("leaf", "proof").filter(
        well_formed & (compute_root_from_proof("leaf", "proof") == root)
    )
    steps = verified.select("leaf", F.reverse("proof").alias("steps"))
    steps = steps.withColumn(
        "path", F.transform("steps", lambda step: F.size(step["left"]))
    )
    steps = steps.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("path"))))
    current_step = F.get("steps", "depth")
    visits = steps.select(
        F.slice("path", 1, "depth").alias("place"),
        F.get("path", "depth").alias("child"),
        F.concat(current_step["left"], F.array(F.lit("")), current_step["right"]).alias(
            "run"
        ),
        F.when(current_step.isNull(), F.col("leaf")).alias("leaf"),
    )
    nodes = union_all(
        [
            visits,
            create_literal_dataframe(
                manifest.sparkSession, [([],)], "place array<int>"
            ),
        ]
    ).groupBy("place")
    nodes = nodes.agg(
        F.collect_set("child").alias("visited"),
        F.first("run", ignorenulls=True).alias("run"),
        F.max("leaf").alias("leaf"),
        F.count("leaf").alias("proofs"),
    )
    children = nodes.select("*", F.posexplode_outer("run").alias("child", "sibling"))
    is_child = F.isnotnull("child")
    has_problem = F.when(
        is_child, ~F.array_contains("visited", F.col("child"))
    ).otherwise(F.col("proofs") != 1)
    return children.filter(has_problem).select(
        F.when(is_child, F.array_append("place", F.col("child")))
        .otherwise(F.col("place"))
        .alias("place"),
        F.coalesce("sibling", "leaf", F.lit(root)).alias("digest"),
        F.when(F.col("proofs") > 1, "repeated").otherwise("withheld").alias("problem"),
    )


def _hash_digests(*digests: Column) -> Column:
    return F.sha2(F.concat_ws("", *digests), 256)


class _MerkleForest:
    """Merkle trees built from a materialized DataFrame of leaves. ``roots`` holds the root ``hash`` of each ``tree``."""

    # Leaf columns: tree key, sort key within the tree, digest, and the payload returned with the proof.
    LEAF = ("tree", "place", "hash", "entry")

    def __init__(self, leaves: DataFrame, fanout: int, block_levels: int):
        self._fanout = fanout
        self._digits = [f"digit_{level}" for level in range(block_levels)]
        self._tiers = [with_group_rank(leaves, "tree", ["place", "hash"], "rank")]
        while True:
            blocks = self._rolled_up(self._in_blocks(self._tiers[-1], F.struct("hash")))
            self.roots = staged(
                blocks.select("tree", F.col("block").alias("rank"), "node.hash")
            )
            if self.roots.filter("rank > 0").isEmpty():
                break
            self._tiers.append(self.roots.withColumn("entry", F.col("rank")))

    def proved(self, parents: DataFrame) -> DataFrame:
        """Return each leaf's ``hash``, ``entry`` and its tree's row from ``parents``, extending ``proof`` to the leaf."""
        inherited_cols = parents.drop("tree").columns
        parents = parents.withColumn("entry", F.lit(0).cast("long"))
        for tier in reversed(self._tiers):
            parent_rows = parents.select(
                "tree", F.col("entry").alias("block"), *inherited_cols
            )
            parent_rows = parent_rows.withColumns(dict.fromkeys(self._digits, F.lit(0)))
            nodes = self._rolled_up(
                union_all(
                    [self._in_blocks(tier, F.struct("hash", "entry")), parent_rows]
                ),
                inherited_cols,
            )
            for _ in self._digits:
                nodes = nodes.select(
                    *nodes.drop("node", "proof").columns,
                    F.inline(_children_with_proofs()),
                )
            parents = nodes.select("tree", "node.hash", "node.entry", *inherited_cols)
        return parents

    def _in_blocks(self, tier: DataFrame, node: Column) -> DataFrame:
        def ancestor_rank(level: int) -> Column:
            return F.call_function("div", F.col("rank"), F.lit(self._fanout**level))

        digits = [
            (ancestor_rank(level) % self._fanout).cast("int").alias(name)
            for level, name in enumerate(self._digits)
        ]
        return tier.select(
            "tree",
            ancestor_rank(len(digits)).alias("block"),
            *digits,
            node.alias("node"),
        )

    def _rolled_up(
        self, nodes: DataFrame, inherited_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate each block into one nested ``node``, using a single shuffle for all levels."""
        nodes = nodes.repartition("tree", "block")
        for level, digit in enumerate(self._digits):
            parent_keys = ["block", *self._digits[level + 1 :]]
            unsorted_children = F.collect_list(
                F.when(
                    F.isnotnull("node"), F.struct(F.col(digit).alias("digit"), "node")
                )
            )
            children = F.array_sort(
                unsorted_children, lambda left, right: left["digit"] - right["digit"]
            )["node"]
            inherited_aggs = [
                F.first(name, ignorenulls=True).alias(name) for name in inherited_cols
            ]
            nodes = nodes.groupBy("tree", *parent_keys).agg(
                children.alias("children"), *inherited_aggs
            )
            # Ranks are contiguous, so if the first parent has only one child, that child is already the root.
            is_root = (F.size("children") == 1) & (sum(map(F.col, parent_keys)) == 0)
            node_hash = F.when(is_root, F.col("children")[0]["hash"]).otherwise(
                _hash_digests(F.col("children.hash"))
            )
            node = F.struct(node_hash.alias("hash"), is_root.alias("alone"), "children")
            nodes = nodes.select(
                "tree", *parent_keys, node.alias("node"), *inherited_cols
            )
        return nodes


def _children_with_proofs() -> Column:
    hashes = F.col("node.children.hash")
    proof = F.col("proof")

    def with_proof(child: Column, index: Column) -> Column:
        step = F.struct(
            F.slice(hashes, 1, index).alias("left"),
            F.slice(hashes, index + 2, F.size(hashes)).alias("right"),
        )
        child_proof = F.when(F.col("node.alone"), proof).otherwise(
            F.concat(F.array(step), proof)
        )
        return F.struct(child.alias("node"), child_proof.alias("proof"))

    return F.transform("node.children", with_proof)
