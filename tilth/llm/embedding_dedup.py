"""Near-duplicate detection for embeddings: assign spherical-cap filters, join on them, and verify the candidates.

Identical vectors are deduplicated first. The vectors in a filter are compared in tiles of bounded size, and tasks
emit only link counts and spanning edges, never all pairs. Similar vectors share many filters, but each pair must be
counted once. A vector's *home* is its largest filter. A pair with the same home is counted there, and any other pair
in its lowest shared filter. A large, dense cluster is therefore compared in its home, and most of its other filters
are skipped. Its *core*, the members within half the threshold angle of the centroid, forms a clique. Links within the
core are counted without comparisons, and only the members outside it are compared against the rest.
"""

from __future__ import annotations

import functools
import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilth.llm.arrays import run_start_mask, iter_matrices_by_dimension
from tilth.llm.cap_filters import ProductCode, choose_code_size
from tilth.llm.linkage import LINK_SCHEMA, find_connected_components, to_star_edges
from tilth.llm.vectors import all_finite
from tilth.operators.columns import computed_once
from tilth.operators.joins import join_on
from tilth.session import staged

# Safety margin, well above the floating-point error of a cosine similarity.
_TOLERANCE = 1e-9
_SCORES_PER_BATCH = 1 << 20
_TILES_PER_TASK = 16
_CELL_KEYS = ("space", "filter", "low", "high")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    effort: float = 2.0,
    tile_rows: int = 1024,
    seed: int = 0,
    planned_rows: int = 100_000,
) -> DataFrame:
    """Link rows of ``vec_id, embedding, label`` with equal labels and cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (the
    smallest id in the connected component) and ``kept``. Every link is verified in double precision. A pair is missed
    if it shares no filter. At the default ``effort``, the false negative rate is at most about 0.1% at the threshold,
    and lower above it. The filter lists grow quickly with ``effort`` and with thresholds below about 0.95.

    The product code is sized for ``planned_rows`` distinct vectors per label, so whether two rows link never depends
    on other rows. A much larger label is still fully processed, but extra candidates slow it down and it warns.

    A row has no links if its id, label or vector is null, or the vector is zero or not finite. Vectors of
    different dimensions never link. Duplicate rows link to each other, and are all kept if their id is the
    smallest. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or effort < 0 or min(tile_rows, planned_rows) < 1:
        raise ValueError(
            "threshold must lie in (0, 1], effort must not be negative, and numbers of rows at least 1"
        )
    is_valid_vector = all_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    content_hash = F.struct(
        F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")
    )
    keyed = vectors.select(
        F.col("vec_id").cast("long"),
        F.when(
            F.isnotnull("vec_id") & F.isnotnull("label") & is_valid_vector, content_hash
        ).alias("content"),
        F.xxhash64("label", F.size("embedding")).alias("space"),
        "embedding",
    )
    distinct = (
        keyed.filter(F.isnotnull("content"))
        .groupBy("content", "space", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    code_size = choose_code_size(planned_rows)
    reach = effort * math.sqrt(2 - 2 * threshold)
    schema = distinct.withColumn("filters", F.lit(None).cast("array<long>")).schema
    distinct = staged(
        distinct.mapInArrow(
            lambda batches: _assign_filters(batches, code_size, reach, seed), schema
        )
    )
    (max_vectors,) = (
        distinct.groupBy("space").count().agg(F.zeroifnull(F.max("count"))).first()
    )
    if max_vectors > 4 * planned_rows:
        warnings.warn(
            f"A label has {max_vectors} distinct vectors; raise planned_rows to about that",
            stacklevel=2,
        )
    postings = _find_shared_filters(distinct)
    cores = _find_dense_cores(
        distinct, postings.filter(F.col("count") > tile_rows), threshold
    )
    tasks = _cells(distinct, postings, cores, tile_rows).groupBy("task")
    compared = tasks.applyInArrow(
        lambda cells: _verify_candidates(cells, threshold), f"{LINK_SCHEMA}, links long"
    )
    verified = staged(compared).unionByName(cores)
    component_id = F.coalesce("component_id", "vec_id")
    return keyed.join(_assign_components(distinct, verified), "content", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _assign_components(distinct: DataFrame, verified: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each ``content`` hash with exact or near duplicates."""
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    linked = staged(
        distinct.join(
            verified.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(find_connected_components(verified), "node", "left")
        .select(
            "content", "first_id", n_links, F.coalesce("root", "node").alias("root")
        )
        .filter("n_links > 0")
    )
    return join_on(
        linked,
        linked.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )


def _assign_filters(
    batches: Iterator[pa.RecordBatch],
    code_size: tuple[int, int],
    reach: float,
    seed: int,
) -> Iterator[pa.RecordBatch]:
    n_codewords, n_codebooks = code_size
    get_code = functools.lru_cache(4)(
        lambda dimensions: ProductCode(dimensions, n_codewords, seed, n_codebooks)
    )
    for batch in batches:
        for rows, matrix in iter_matrices_by_dimension(batch["embedding"]):
            code = get_code(matrix.shape[1])
            step = _SCORES_PER_BATCH // n_codewords
            for start in range(0, len(rows), step):
                filters, offsets = code.decode(
                    _l2_normalize(matrix[start : start + step]),
                    reach / math.sqrt(code.dimensions),
                )
                filter_lists = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), filters
                )
                yield batch.take(rows[start : start + step]).append_column(
                    "filters", filter_lists
                )


def _find_shared_filters(distinct: DataFrame) -> DataFrame:
    """Stage one row per vector and shared filter, with the filter's ``count`` and the vector's home filter."""
    postings = distinct.select("node", "space", F.explode("filters").alias("filter"))
    filter_sizes = postings.groupBy("space", "filter").count().filter("count > 1")
    largest_filter = F.max(
        F.struct(F.col("count").alias("home_size"), F.col("filter").alias("home"))
    )
    shared = join_on(postings, filter_sizes, ["space", "filter"])
    shared = shared.withColumn(
        "fullest", largest_filter.over(Window.partitionBy("node"))
    )
    return staged(shared.select("*", "fullest.*").drop("fullest"))


def _find_dense_cores(
    distinct: DataFrame, hot_postings: DataFrame, threshold: float
) -> DataFrame:
    """For each core ``node`` of an oversized home filter, return the core's lowest node and its count of other rows."""

    def dot(left: Column | str, right: Column | str) -> Column:
        return F.aggregate(
            F.zip_with(left, right, lambda x, y: x * y),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    keys = ["space", "home"]
    vector = F.col("embedding").cast("array<double>")
    members = hot_postings.filter("home = filter").join(
        distinct.select("node", "copies", "embedding"), "node"
    )
    members = computed_once(members, norm=F.sqrt(dot(vector, vector))).filter(
        F.col("norm").between(1e-100, 1e100)
    )
    unit_vector = F.transform(vector, lambda x: x / F.col("norm")).alias("unit")
    members = staged(members.select(*keys, "node", "copies", unit_vector))
    sums = (
        members.select(*keys, F.posexplode("unit"))
        .groupBy(*keys, "pos")
        .agg(F.sum("col").alias("total"))
    )
    centroids = sums.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("centre")
    )
    min_dot = (math.sqrt((1 + threshold) / 2) + _TOLERANCE) * F.sqrt(
        dot("centre", "centre")
    )
    core = join_on(members, centroids.withColumn("least", min_dot), keys).filter(
        dot("unit", "centre") > F.col("least")
    )
    core = staged(core.select(*keys, "node", "copies"))
    totals = core.groupBy(*keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    return staged(
        join_on(core, totals, keys).selectExpr("node", "root", "rows - copies AS links")
    )


def _cells(
    distinct: DataFrame, postings: DataFrame, cores: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign vectors to cells and cells to tasks. A cell is a pair of tiles (``low``, ``high``) of one shared filter.

    The ``clan`` column groups members whose pairs are counted elsewhere: a filter's core, or members that share
    another home. An oversized filter's largest group gets dedicated tiles, paired only with its other, *open* tiles.
    """
    is_grouped = (F.col("count") > tile_rows) & (
        (F.col("home") != F.col("filter")) | F.col("in_core")
    )
    members = postings.join(cores, "node", "left").withColumn(
        "in_core", F.isnotnull("root")
    )
    members = members.withColumn("clan", F.when(is_grouped, F.col("home")))
    groups = members.groupBy("space", "filter", "count", "clan").agg(
        F.count("*").alias("size"),
        F.min("home").alias("first"),
        F.max("home").alias("last"),
    )
    needs_comparison = (
        (F.min("first") < F.max("last")) | (F.min("first") == F.col("filter"))
    ).alias("needed")
    largest_group = F.max(F.when(F.isnotnull("clan"), F.struct("size", "clan"))).alias(
        "largest"
    )
    n_isolated = F.zeroifnull("largest.size")
    open_tiles = F.col("open_tiles")
    isolated_tiles = F.col("clan_tiles")
    tiles = {
        "open_tiles": F.ceil((F.col("count") - n_isolated) / tile_rows),
        "clan_tiles": F.ceil(n_isolated / tile_rows),
    }
    shared = (
        groups.groupBy("space", "filter", "count")
        .agg(needs_comparison, largest_group)
        .withColumns(tiles)
    )
    shared = staged(shared.filter("needed AND open_tiles > 0"))
    replicated_rows = (
        F.col("count") * open_tiles + (F.col("count") - n_isolated) * isolated_tiles
    )
    (total_rows,) = shared.agg(F.zeroifnull(F.sum(replicated_rows))).first()
    n_partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, math.ceil(total_rows / (tile_rows * _TILES_PER_TASK)))
    is_isolated = F.col("clan") == F.col("largest.clan")
    salt = F.xxhash64("node")
    tile = F.when(is_isolated, open_tiles + F.pmod(salt, isolated_tiles)).otherwise(
        F.pmod(salt, open_tiles)
    )
    n_paired_tiles = F.when(is_isolated, open_tiles).otherwise(
        open_tiles + isolated_tiles
    )
    return (
        members.join(shared, ["space", "filter"])
        .withColumns({"tile": tile, "partners": n_paired_tiles})
        .select(
            "node",
            "space",
            "filter",
            "home",
            "home_size",
            "in_core",
            "tile",
            "partners",
        )
        .join(distinct.select("node", "copies", "embedding", "filters"), "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {"low": F.least("tile", "partner"), "high": F.greatest("tile", "partner")}
        )
        .withColumn("task", F.pmod(F.xxhash64(*_CELL_KEYS), F.lit(n_tasks)))
        .drop("partners", "partner")
    )


def _verify_candidates(cells: pa.Table, threshold: float) -> pa.Table:
    """Verify each cell's candidate pairs, returning the link count and local component root of each linked vector."""
    sort_keys = [
        (name, "ascending") for name in (*_CELL_KEYS, "tile", "home_size", "home")
    ]
    (cells,) = cells.sort_by(sort_keys).combine_chunks().to_batches()
    space, filter_id, low, high = (cells[name].to_numpy() for name in _CELL_KEYS)
    tile, home, node, copies = (
        cells[name].to_numpy() for name in ("tile", "home", "node", "copies")
    )
    values = cells["embedding"].values.to_numpy()
    offsets = cells["embedding"].offsets.to_numpy()
    links = np.zeros(len(cells), np.int64)
    root = node.copy()
    in_core = cells["in_core"].to_numpy(zero_copy_only=False)
    bounds = np.append(
        np.flatnonzero(run_start_mask(space, filter_id, low, high)), len(cells)
    )
    for start, end in zip(bounds[:-1], bounds[1:]):
        unit_vectors = _l2_normalize(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        left = np.flatnonzero(tile[start:end] == low[start])
        right = np.flatnonzero(tile[start:end] == high[start])
        is_match = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            left[:, None] < right
        )
        left, right = left + start, right + start
        is_cross_home = is_match & (home[left, None] != home[right])
        is_match &= is_cross_home | (home[right] == filter_id[start]) & ~(
            in_core[left, None] & in_core[right]
        )
        if len(rows := np.flatnonzero(is_cross_home.any(axis=1))):
            filters = cells["filters"].take(left[rows]), cells["filters"].take(right)
            is_match[rows] &= ~(
                is_cross_home[rows] & _share_lower_filter(*filters, filter_id[start])
            )
        rows, columns = np.nonzero(is_match)
        if not len(rows):
            continue
        left, right = left[rows], right[columns]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        members, root_indices = to_star_edges(left, right)
        root[members] = node[root_indices]
    return pa.table({"node": node, "root": root, "links": links}).filter(links > 0)


def _share_lower_filter(
    left: pa.ListArray, right: pa.ListArray, filter_id: int
) -> np.ndarray:
    """Return a boolean matrix of which lists in ``left`` and ``right`` share a filter below ``filter_id``."""
    lower = left.values.filter(pc.less(left.values, filter_id)).unique()

    def to_multi_hot(lists: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(lists), len(lower) + 1), np.float32)
        matrix[
            pc.list_parent_indices(lists).to_numpy(),
            pc.index_in(lists.values, lower).fill_null(-1).to_numpy(),
        ] = 1
        return matrix[:, :-1]

    return to_multi_hot(left) @ to_multi_hot(right).T > 0


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
