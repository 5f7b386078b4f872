"""Packing documents into training sequences with little padding, and without cutting any that fits into one."""

from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from listing_lake.llm.batches import unflatten_bytes, configure_workers, run_starts
from listing_lake.llm.columns import select_texts, unique_column_name
from listing_lake.llm.genetic import Island
from listing_lake.llm.tokens import ID_BYTES, map_tokens
from listing_lake.sources.scratch import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

_TASKS_PER_CORE = 16
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKING_SCHEMA = (
    "shard long, island int, origin int, rank int, lengths binary, bins binary"
)
_PLACEMENT_SCHEMA = "piece_id long, sequence_id long, offset long"


@dataclass(frozen=True)
class SearchConfig:
    """How hard to look for a good packing.

    Pieces are dealt at random into shards of about `shard_pieces`. Each shard is bred on `islands` separate
    populations. In each of `epochs`, an island breeds `children_per_gap` for each sequence that it uses above the
    shard's lower bound, but at least `children`, and then sends its best packing to the next.
    """

    shard_pieces: int = 16_000
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0
    children_per_gap: int = 2


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """The pieces of `cut_pieces`, each with its place from `pack_pieces`. `assemble` makes sequences of them."""
    return pack_pieces(
        tokenize_and_split(documents, tokenizer_file, capacity, end_id),
        capacity,
        search,
    )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, end it with `end_id`, and cut it if it is longer than `capacity`.

    Only the first piece of a document can be shorter than `capacity`. A piece has `doc_id`, its number `piece`,
    its `start` in the document, its `length`, and its `ids` as little-endian unsigned 32-bit integers.

    A null or empty text is the end id alone, and a long one loses nothing. Rows with a repeated or null
    `doc_id` are each cut on their own. Other columns are ignored, and no rows give no rows.
    """
    return map_tokens(
        select_texts(documents),
        partial(_split_batch, capacity, end_id),
        _PIECE_SCHEMA,
        tokenizer_file,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Give every row, whose `length` is from 1 to `capacity`, a `sequence_id` and its `offset` in that sequence.

    A sequence has no gaps and at most `capacity` tokens. No shard needs more sequences than best fit in
    decreasing order would. Only lengths travel between islands. Repeated rows are each placed, and pieces
    of equal length go by input order. Older columns of the two names are replaced, and all others are kept.
    """
    configure_workers(pieces.sparkSession)
    key = unique_column_name(pieces, "piece_id")
    numbered = pieces.drop("sequence_id", "offset").withColumn(
        key, monotonically_increasing_id()
    )
    stored = materialize(numbered, "pieces")

    short = stored.filter(col("length") < capacity)
    places = _search_placements(
        short.select(col(key).alias("piece_id"), "length"), capacity, search
    )
    alone = {"sequence_id": col(key), "offset": lit(0).cast("long")}
    full = stored.filter(col("length") >= capacity).withColumns(alone)
    return full.unionByName(
        short.join(places.withColumnRenamed("piece_id", key), key)
    ).drop(key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per `sequence_id`: its `ids` end to end, and the `doc_ids` and `offsets` of its pieces."""
    in_order = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(in_order.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda head, ids: concat(head, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _split_batch(
    capacity: int,
    end_id: int,
    batch: pa.RecordBatch,
    ids: np.ndarray,
    bounds: np.ndarray,
) -> pa.RecordBatch:
    sizes = np.diff(bounds) + 1
    counts = (sizes + capacity - 1) // capacity
    rows = np.repeat(np.arange(len(sizes)), counts)
    numbers = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    ends = sizes[rows] - (counts[rows] - 1 - numbers) * capacity
    lengths = np.minimum(ends, capacity)
    ended = np.insert(ids, bounds[1:], end_id).astype("<u4", copy=False)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "piece": numbers.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": unflatten_bytes(
                ended, ID_BYTES * np.append(0, np.cumsum(lengths))
            ).cast(pa.binary()),
        }
    )


def _search_placements(
    pieces: DataFrame, capacity: int, search: SearchConfig
) -> DataFrame:
    """Each epoch is one stage, and the shuffle between two of them is the migration."""
    shards = max(1, ceil(pieces.count() / search.shard_pieces))
    dealt = pieces.withColumn("shard", pmod(xxhash64("piece_id"), lit(shards)))
    packings = dealt.groupBy("shard").applyInArrow(
        lambda shard: _init_islands(shard, search), _PACKING_SCHEMA
    )
    # The rows are few and costly, so they must not be merged into one task for their small size.
    tasks = min(
        shards * search.islands,
        _TASKS_PER_CORE * pieces.sparkSession.sparkContext.defaultParallelism,
    )
    for epoch in range(search.epochs):
        islands = packings.repartition(tasks, "shard", "island").groupBy(
            "shard", "island"
        )
        packings = islands.applyInArrow(
            _make_epoch_fn(epoch, capacity, search), _PACKING_SCHEMA
        )
    elites = materialize(packings.filter(col("rank") == 0), "elite-packings")
    together = dealt.groupBy("shard").cogroup(elites.groupBy("shard"))
    return together.applyInArrow(
        lambda shard, best: _assign_placements(shard, best, capacity), _PLACEMENT_SCHEMA
    )


def _build_packing_table(
    shard: int, origin: int, lengths: np.ndarray, sent: list[tuple[int, int, bytes]]
) -> pa.Table:
    islands, ranks, bins = zip(*sent)
    return pa.table(
        {
            "shard": pa.array([shard] * len(sent), pa.int64()),
            "island": pa.array(islands, pa.int32()),
            "origin": pa.array([origin] * len(sent), pa.int32()),
            "rank": pa.array(ranks, pa.int32()),
            "lengths": [lengths.astype(np.int32).tobytes()] * len(sent),
            "bins": bins,
        }
    )


def _init_islands(shard: pa.Table, search: SearchConfig) -> pa.Table:
    """Tell each island the shard's lengths, in ascending order. It has no packing yet."""
    unsettled = [(island, 0, b"") for island in range(search.islands)]
    return _build_packing_table(
        shard["shard"][0].as_py(), 0, np.sort(shard["length"].to_numpy()), unsettled
    )


def _read_packings(rows: pa.Table) -> list[np.ndarray]:
    """In a fixed order, so that a task that runs again breeds the same children."""
    ordered = rows.sort_by([("origin", "ascending"), ("rank", "ascending")])
    return [
        np.frombuffer(bins, np.int32) for bins in ordered["bins"].to_pylist() if bins
    ]


def _make_epoch_fn(epoch: int, capacity: int, search: SearchConfig):
    def breed(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        number = rows["island"][0].as_py()
        lengths = np.frombuffer(rows["lengths"][0].as_py(), np.int32)
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([search.seed, shard, number, epoch]),
        )
        population = _read_packings(rows) or island.founders(search.population)
        children = max(
            search.children, search.children_per_gap * island.gap(population)
        )
        population = island.evolve(population, search.population, children)
        staying = [
            (number, rank, packing.tobytes()) for rank, packing in enumerate(population)
        ]
        migrant = ((number + 1) % search.islands, 0, population[0].tobytes())
        return _build_packing_table(shard, number, lengths, [*staying, migrant])

    return breed


def _assign_placements(shard: pa.Table, elites: pa.Table, capacity: int) -> pa.Table:
    """Lay the pieces out as the shard's fittest packing says. A sequence takes the id of its first piece."""
    pieces = shard.sort_by([("length", "ascending"), ("piece_id", "ascending")])
    ids = pieces["piece_id"].to_numpy()
    lengths = pieces["length"].to_numpy().astype(np.int64)
    bins = max(
        _read_packings(elites),
        key=Island(lengths, capacity, np.random.default_rng(0)).fitness,
    )
    order = np.lexsort((-lengths, bins))
    ids = ids[order]
    lengths = lengths[order]
    bins = bins[order]
    first = np.flatnonzero(run_starts(bins))[bins]
    before = np.cumsum(lengths) - lengths
    return pa.table(
        {"piece_id": ids, "sequence_id": ids[first], "offset": before - before[first]}
    )
