"""Exact Jaccard comparison of sets that share a signature, without materializing a row per pair.

Each signature's *pivot* (the `home` column) is the lowest `set_id` that has it. A set is shuffled once to each
distinct pivot of its signatures, so sets that share a signature are always co-located, and near duplicates, which
share almost all signatures, are co-located only a few times. The group of a hot pivot is split into blocks, and
each pair of blocks forms one *tile*.

Jaccard distance is a metric, so sets within half the distance threshold of a hot pivot all link to each other.
They form a *clique*, whose links are counted by aggregation and whose blocks are never compared with each other.
A very large group of near duplicates therefore costs one comparison per member.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from listing_lake.llm.batches import Batches, as_list, map_batches
from listing_lake.sources.scratch import materialize_lookup_table, materialize

BLOCK_LOAD = 400_000

# Fixed per-set overhead added to the shingle count. Limits a block of tiny sets to a few hundred members.
_SET_LOAD = 1_000
_MATRIX_COLUMNS = 4096
_ROWS_PER_BATCH = 10_000
_TILE_KEYS = ("home", "low_block", "high_block")


class _TileMember(NamedTuple):
    home: int
    low_block: int
    high_block: int
    block: int
    set_id: int
    clique: int
    copies: int
    earlier_homes: np.ndarray
    shingles: np.ndarray


def compare_sets(
    sets: DataFrame,
    signatures: DataFrame,
    percent: int,
    block_load: int = BLOCK_LOAD,
    count_links: bool = True,
) -> DataFrame:
    """Return `set_id`, `n_links` and the `roots` it is known to be connected to, for each set with a link.

    `sets` has `set_id`, `copies`, `n_shingles` and `shingles`; `signatures` has `set_id` and `signature`.
    `n_links` is the sum of `copies` over the linked sets. The roots give the same connected components as the links.
    If `count_links` is false, a clique includes every set linked to its pivot, and `n_links` is not meaningful.
    """
    signature_stats = signatures.groupBy("signature").agg(
        F.min("set_id").alias("home"), count("*").alias("length")
    )
    pivots = materialize_lookup_table(
        signature_stats.filter(col("length") > 1).drop("length"), "signature-homes"
    )
    set_pivots = (
        signatures.join(pivots, "signature")
        .groupBy("set_id")
        .agg(collect_set("home").alias("homes"))
    )
    members = sets.join(
        materialize_lookup_table(set_pivots, "set-homes"), "set_id"
    ).withColumn("home", explode("homes"))
    members = members.withColumn(
        "load", least((col("n_shingles") + _SET_LOAD) / block_load, lit(1.0))
    )
    hot_pivots = materialize_lookup_table(
        members.groupBy("home").agg(_block_count()).filter("blocks > 1").select("home"),
        "crowded-homes",
    )

    cliques = materialize_lookup_table(
        _assign_cliques(
            sets, members, hot_pivots, (100 + percent) / 2 if count_links else percent
        ),
        "cliques",
    )
    members = members.join(cliques.drop("copies"), "set_id", "left").withColumn(
        "clique", coalesce("clique", "set_id")
    )
    links_by_set = (
        _tile_links(_assign_tiles(members, hot_pivots), percent)
        .union(_count_clique_links(cliques))
        .groupBy("set_id")
    )
    return materialize(
        links_by_set.agg(
            F.sum("n_links").alias("n_links"), collect_set("root").alias("roots")
        ),
        "set-links",
    )


def _block_count() -> Column:
    return F.sum("load").alias("blocks")


def _assign_cliques(
    sets: DataFrame, members: DataFrame, hot_pivots: DataFrame, percent: float
) -> DataFrame:
    """Assign each set's `clique`: its lowest hot pivot with a similarity of at least `percent`, if any."""
    pivot_sets = sets.select(
        col("set_id").alias("home"), col("shingles").alias("centre")
    ).join(hot_pivots, "home")
    overlap = size(array_intersect("shingles", "centre"))
    is_similar = (100.0 + percent) * overlap >= percent * (
        col("n_shingles") + size("centre")
    )
    matches = (
        members.join(hot_pivots, "home")
        .join(materialize_lookup_table(pivot_sets, "home-sets"), "home")
        .filter(is_similar)
    )
    return matches.groupBy("set_id", "copies").agg(F.min("home").alias("clique"))


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    totals = materialize_lookup_table(
        cliques.groupBy("clique").agg(F.sum("copies").alias("total")), "clique-sizes"
    )
    return cliques.join(totals, "clique").select(
        "set_id", "clique", col("total") - col("copies")
    )


def _assign_tiles(members: DataFrame, hot_pivots: DataFrame) -> DataFrame:
    """Explode each member into one `_TileMember` row per tile. Blocks of a pivot's largest clique are numbered last."""
    by_clique = (
        members.join(hot_pivots, "home").groupBy("home", "clique").agg(_block_count())
    )
    layouts = by_clique.groupBy("home").agg(
        max_by("clique", "blocks").alias("core"),
        ceil(F.max("blocks")).alias("core_blocks"),
        ceil(F.sum("blocks") - F.max("blocks")).alias("other_blocks"),
    )
    is_core = col("clique") == col("core")
    set_hash = xxhash64("set_id")
    other_blocks = coalesce("other_blocks", lit(1))
    core_blocks = coalesce("core_blocks", lit(0))
    partner_blocks = when(is_core, other_blocks).otherwise(other_blocks + core_blocks)
    assignments = members.join(
        materialize_lookup_table(layouts, "home-layouts"), "home", "left"
    ).select(
        "*",
        when(is_core, other_blocks + pmod(set_hash, core_blocks))
        .otherwise(pmod(set_hash, other_blocks))
        .alias("block"),
        explode(when(partner_blocks > 0, sequence(lit(0), partner_blocks - 1))).alias(
            "partner"
        ),
        F.filter("homes", lambda pivot: pivot < col("home")).alias("earlier_homes"),
    )
    tile_columns = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return assignments.withColumns(tile_columns).select(*_TileMember._fields)


def _tile_links(tiles: DataFrame, percent: int) -> DataFrame:
    def compare_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        tile_members = (
            _TileMember(*row)
            for batch in batches
            for row in zip(*map(as_list, batch.columns))
        )
        by_tile = groupby(tile_members, attrgetter(*_TILE_KEYS))
        link_rows = (
            row
            for _, members in by_tile
            for row in _compare_tile(list(members), percent)
        )
        while rows := list(islice(link_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(np.array(rows).T), ["set_id", "root", "n_links"])

    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return map_batches(
        sorted_tiles, compare_partition, "set_id long, root long, n_links long"
    )


def _compare_tile(
    members: list[_TileMember], percent: int
) -> Iterator[tuple[int, int, int]]:
    """Return each linked member's id, the lowest id in its component within this tile, and its link count here.

    A cross-clique link is counted once: under the lowest pivot its two sets share, in the tile for their blocks.
    """
    tile = _TileMember(*zip(*members))
    sizes = np.array([len(shingles) for shingles in tile.shingles])
    overlaps = _intersection_sizes(tile.shingles)
    adjacency = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
    np.fill_diagonal(adjacency, False)

    count_mask = (
        adjacency
        & np.not_equal.outer(tile.clique, tile.clique)
        & (_intersection_sizes(tile.earlier_homes) == 0)
    )
    if tile.low_block[0] != tile.high_block[0]:
        count_mask &= np.not_equal.outer(tile.block, tile.block)
    ids = np.array(tile.set_id)
    has_link = adjacency.any(axis=1)
    return zip(
        ids[has_link],
        _find_component_roots(adjacency, ids)[has_link],
        (count_mask @ np.array(tile.copies))[has_link],
    )


def _intersection_sizes(sets: tuple[np.ndarray, ...]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets as the incidence matrix times its transpose."""
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    elements = np.concatenate(sets)
    if not len(elements):
        return overlaps
    order = np.argsort(elements)
    row_indices = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    equals_previous = np.append(False, np.diff(elements[order]) == 0)
    is_shared = equals_previous | np.append(equals_previous[1:], False)
    row_indices = row_indices[is_shared]
    col_indices = np.cumsum(~equals_previous[is_shared]) - 1
    for first_col in range(0, col_indices.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(
            *col_indices.searchsorted([first_col, first_col + _MATRIX_COLUMNS])
        )
        incidence = np.zeros(
            (len(sets), col_indices[chunk][-1] - first_col + 1), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - first_col] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
