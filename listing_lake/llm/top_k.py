"""Exact top-k inner product search using histogram-based selection.

The full score matrix is never stored or shuffled. For a block of queries, each pass scores all vectors and builds
a per-query histogram over the range known to contain the kth score. The bin containing that score becomes the
next range, until it narrows to a single value. A final pass keeps the scores at or above that threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil, inf
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sqrt,
    transform,
    xxhash64,
)

from listing_lake.llm.batches import Batches, map_batches, run_starts
from listing_lake.sources import files
from listing_lake.sources.scratch import materialize, new_scratch_path

SCALE = 256
BINS = 512
QUERIES_PER_BLOCK = 4096

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

MAX_SCORE = 2**63 - 1

# A score is guaranteed exact in float64 or int64 when the product of the two norms is below the respective limit.
_EXACT_DOUBLE_LIMIT = 2.0**52
_EXACT_INT64_LIMIT = 2.0**62
_SCORES_PER_STEP = 2_000_000


@dataclass(frozen=True)
class _QueryBlock:
    """A block of query vectors. `reach` is an upper bound on the absolute score of each query."""

    ids: np.ndarray
    vectors: np.ndarray
    reach: np.ndarray

    def scores_between(
        self, batches: Batches, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query indices, vector ids, scores) for pairs scoring in [low, high], excluding self-matches."""
        chunk_size = max(1, _SCORES_PER_STEP // max(self.vectors.shape))
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(start, chunk_size)
                ids = chunk["vec_id"].to_numpy()
                scores = _inner_products(
                    self.vectors,
                    _to_padded_matrix(chunk["vector"], self.vectors.shape[1]),
                )
                mask = (
                    (scores >= low[:, None])
                    & (scores <= high[:, None])
                    & (self.ids[:, None] != ids)
                )
                query_idx, vector_idx = np.nonzero(mask)
                yield query_idx, ids[vector_idx], scores[mask]


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Quantize each `embedding` to integers with floor(scale * x), returning `vec_id` and `vector`.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Scaled components
    are clamped to the int64 range.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < inf)
    valid = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the `k` vectors with the highest inner product for each quantized query, as `RESULT_SCHEMA`.

    Ranks start at 1 and ties go to the smaller `vec_id`. A query never matches its own id, and returns all other
    vectors if there are fewer than `k`. Shorter vectors are zero-padded. Neither queries nor candidates are
    deduplicated. Scores that overflow int64 are clamped to +/-`MAX_SCORE`. Extra columns are ignored, and empty
    input produces empty output.

    Only one block of about `queries_per_block` queries is collected and broadcast at a time, even if ids are skewed.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    vectors = materialize(vectors.select("vec_id", "vector"), "vectors")
    block_hash = xxhash64(monotonically_increasing_id()).alias("draw")
    queries = materialize(
        queries.select("vec_id", "vector", block_hash), "query-vectors"
    )
    max_norm = vectors.agg(F.max(_norm(col("vector")))).first()[0] or 0.0

    out_path = new_scratch_path(spark, "top-k")
    num_blocks = ceil(queries.count() / queries_per_block)
    for block_idx in range(num_blocks):
        query_table = queries.filter(
            pmod("draw", lit(num_blocks)) == block_idx
        ).toArrow()
        if query_table.num_rows:
            block = spark.sparkContext.broadcast(_to_query_block(query_table, max_norm))
            _rank_candidates(
                vectors, block, _kth_scores(vectors, block, k), k
            ).write.mode("append").parquet(out_path)
            block.destroy()
    return files.read_folder(spark, out_path, RESULT_SCHEMA)


def _norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Stack `vectors` into a matrix, truncating or zero-padding each to `dim` components."""
    sliced = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(sliced).to_numpy()[:, None]] = (
        pc.list_flatten(sliced).to_numpy()
    )
    return matrix


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the query-by-vector score matrix using the fastest numeric type that keeps it exact."""
    query_norms = np.linalg.norm(queries, axis=1)
    vector_norms = np.linalg.norm(vectors, axis=1)
    if query_norms.max() * vector_norms.max() < _EXACT_DOUBLE_LIMIT:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(
            np.int64
        )
    scores = queries @ vectors.T
    for row, column in np.argwhere(
        np.outer(query_norms, vector_norms) >= _EXACT_INT64_LIMIT
    ):
        exact_score = sum(map(mul, queries[row].tolist(), vectors[column].tolist()))
        scores[row, column] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
    return scores


def _unsigned_difference(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return `high - low` as uint64, since the difference can overflow int64."""
    return (high - low).view(np.uint64)


def _to_query_block(table: pa.Table, max_norm: float) -> _QueryBlock:
    vectors = _to_padded_matrix(
        table["vector"], max(1, pc.max(pc.list_value_length(table["vector"])).as_py())
    )
    bounds = np.linalg.norm(vectors, axis=1) * max_norm * (1 + 1e-9)
    return _QueryBlock(
        table["vec_id"].to_numpy(),
        vectors,
        np.array([min(ceil(bound), MAX_SCORE) for bound in bounds]),
    )


def _kth_scores(vectors: DataFrame, block: Broadcast, k: int) -> np.ndarray:
    """Return each query's kth highest score, or a lower bound on its scores if it has fewer than `k`."""
    high = block.value.reach
    low = -high
    remaining_k = np.full(len(high), k)
    query_idx = np.arange(len(high))
    while (low < high).any():
        bin_width = _unsigned_difference(low, high) // BINS + 1
        partials = map_batches(
            vectors,
            _histograms(block, low, high, bin_width, remaining_k),
            "cell long, count long",
        )
        cells, counts = partials.groupBy("cell").sum("count").toArrow().columns
        histograms = np.zeros((len(query_idx), BINS), np.int64)
        histograms.flat[cells.to_numpy()] = counts.to_numpy()

        counts_above = _counts_above(histograms)
        kth_bin = (counts_above < remaining_k[:, None]).argmax(axis=1)
        remaining_k = remaining_k - counts_above[query_idx, kth_bin]
        low = low + kth_bin * bin_width.astype(np.int64)
        high = low + np.minimum(_unsigned_difference(low, high), bin_width - 1).astype(
            np.int64
        )
    return low


def _counts_above(histograms: np.ndarray) -> np.ndarray:
    return histograms.sum(axis=1, keepdims=True) - histograms.cumsum(axis=1)


def _histograms(
    block: Broadcast,
    low: np.ndarray,
    high: np.ndarray,
    bin_width: np.ndarray,
    remaining_k: np.ndarray,
) -> Callable[[Batches], Batches]:
    """Return a function that computes the partial score histograms of a partition.

    A bin is emitted only if fewer than `remaining_k` scores lie above it, as no other bin can contain the kth score.
    """

    def count_bins(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(low) * BINS, np.int64)
        for query_idx, _, scores in block.value.scores_between(batches, low, high):
            bins = _unsigned_difference(low[query_idx], scores) // bin_width[query_idx]
            np.add.at(counts, query_idx * BINS + bins.astype(np.int64), 1)
        histograms = counts.reshape(-1, BINS)
        cells = np.flatnonzero(
            (histograms > 0) & (_counts_above(histograms) < remaining_k[:, None])
        )
        yield pa.record_batch({"cell": cells, "count": counts[cells]})

    return count_bins


def _rank_candidates(
    vectors: DataFrame, block: Broadcast, thresholds: np.ndarray, k: int
) -> DataFrame:
    """Rank the candidates scoring at least `thresholds`. Each task emits at most `k` per query, even with ties."""

    def select_local_top_k(batches: Batches) -> Iterator[pa.RecordBatch]:
        top = np.empty((3, 0), np.int64)
        for matches in block.value.scores_between(
            batches, thresholds, block.value.reach
        ):
            query_idx, ids, scores = top = np.hstack([top, matches])
            top = top[:, np.lexsort((ids, -scores, query_idx))]
            starts = run_starts(top[0])
            top = top[
                :,
                np.arange(len(starts)) - np.flatnonzero(starts)[np.cumsum(starts) - 1]
                < k,
            ]
        yield pa.record_batch(
            [block.value.ids[top[0]], *top], ["query_id", "place", "vec_id", "score"]
        )

    candidates = map_batches(
        vectors,
        select_local_top_k,
        "query_id long, place long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("place").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
