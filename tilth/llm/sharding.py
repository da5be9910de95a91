"""Sharding on a consistent-hash ring with bounded loads.

Follows Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018): a key is assigned
to the next virtual node clockwise whose shard has spare capacity. All keys on one arc of the ring probe the same
nodes, so placements are computed from per-arc counts, and each row only needs its rank within the arc.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilth.llm.documents import identity, join_documents
from tilth.llm.offsets import with_offset
from tilth.operators.joins import join_on
from tilth.session import create_literal_dataframe, staged

_PLACEMENT_SCHEMA = (
    "stop_arc int, first long, end long, shard int, first_slot long, hops int"
)


def build_ring(num_shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return virtual node positions in clockwise order, and their shards. Adding a shard moves no existing nodes."""
    node_names = (
        f"{shard}/{node}".encode()
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )
    node_hashes = np.fromiter(map(xxhash.xxh64_intdigest, node_names), np.uint64).view(
        np.int64
    )
    order = np.argsort(node_hashes, kind="stable")
    return node_hashes[order], order // virtual_nodes


def assign_shards(
    docs: DataFrame, num_shards: int, virtual_nodes: int = 256, slack: float = 0.0
) -> DataFrame:
    """Assign documents to shards and return a manifest with one row per document.

    A shard holds at most ``1 + slack`` times its even share of the rows; without slack, row counts differ by at most
    one. The shard key is the text, and duplicate texts are assigned before unique ones, so identical texts
    share a shard unless it reaches capacity partway through their group.

    Returns ``doc_id``, ``n_bytes`` and ``text_crc32`` of the UTF-8 text, ``shard``, ``slot`` (contiguous from 0),
    ``hops`` (the number of full nodes skipped) and ``identity``, the join key used by :func:`write_shards`.

    Null text is treated as empty, and a very long text is hashed in full and takes one slot. Null ids and duplicate
    rows each get their own slot. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    node_hashes, node_shards = build_ring(num_shards, virtual_nodes)

    @F.arrow_udf("int")
    def find_arc(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(node_hashes, keys.to_numpy()) % len(node_hashes), pa.int32()
        )

    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    keys = staged(
        docs.select(
            identity("text"),
            F.length(content).cast("long").alias("n_bytes"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("point"),
        ).withColumn("arc", find_arc("point"))
    )
    duplicates = keys.groupBy("point").count().filter("count > 1")
    flagged_keys = staged(
        join_on(keys, duplicates, ["point"], "left")
        .withColumn("single", F.isnull("count"))
        .drop("count")
    )
    # Collects at most two rows per virtual node, regardless of corpus size.
    arc_counts = [
        (arc, count)
        for _, arc, count in sorted(
            flagged_keys.groupBy("single", "arc").count().collect()
        )
    ]
    capacities = _compute_shard_capacities(
        sum(count for _, count in arc_counts), num_shards, slack
    )
    placements = create_literal_dataframe(
        docs.sparkSession,
        list(_walk_ring(arc_counts, node_shards.tolist(), capacities)),
        _PLACEMENT_SCHEMA,
    )
    ranked = with_offset(
        flagged_keys, ["single", "arc", "point", "identity"], F.lit(1), "rank"
    )
    return ranked.join(
        F.broadcast(placements),
        F.expr("arc = stop_arc AND rank >= first AND rank < end"),
    ).select(
        F.col("identity.id").alias("doc_id"),
        "n_bytes",
        "text_crc32",
        "shard",
        (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"),
        "hops",
        "identity",
    )


def write_shards(
    docs: DataFrame, manifest: DataFrame, path: str, rows_per_task: int = 100_000
) -> None:
    """Write the documents and their ``slot`` as Parquet, partitioned by shard, to the new directory ``path``.

    Every manifest row is written, including nulls and duplicates. Existing ``shard`` or ``slot`` columns are replaced.
    """
    sharded_doc = (
        F.col("document")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("slot"))
    )
    (
        join_documents(manifest, docs, "text")
        .select(sharded_doc.alias("row"))
        .select("row.*")
        .repartition("shard", F.floor(F.col("slot") / rows_per_task))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _walk_ring(
    arc_counts: list[tuple[int, int]], node_shards: list[int], capacities: list[int]
) -> Iterator[tuple]:
    """Walk the ring clockwise for each ``(arc, count)`` of keys and yield the rank range assigned to each node.

    A range ends only when its keys run out or a shard fills up, so there are at most
    ``len(arc_counts) + len(capacities)`` ranges.
    """
    loads, rank = [0] * len(capacities), 0
    for arc, count in arc_counts:
        end, hops = rank + count, 0
        while rank < end:
            shard = node_shards[(arc + hops) % len(node_shards)]
            if num_assigned := min(end - rank, capacities[shard] - loads[shard]):
                yield arc, rank, rank + num_assigned, shard, loads[shard], hops
                loads[shard] += num_assigned
                rank += num_assigned
            hops += 1
