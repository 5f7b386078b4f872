"""Document shingle sets, and a cheap bound that rules out most of them as near-duplicate candidates.

A shingle is identified by a 64-bit hash, and a set by a 128-bit `digest`. Sets are larger than their source
texts, so they are recomputed on demand instead of being stored.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, substring
from xxhash import xxh3_128_digest

from listing_lake.llm.batches import Batches, map_batches, rechunk_batches, run_starts
from listing_lake.llm.words import split_words, window_hashes

_MULTIPLE_OWNERS = 0


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words has a single shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)

    def build_set(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return window_hashes(word_hashes[start:end], max(end - start, 1)).view(
                np.int64
            )
        sorted_hashes = np.sort(shingle_hashes[start : end - width + 1].view(np.int64))
        return sorted_hashes[run_starts(sorted_hashes)]

    return [build_set(start, end) for start, end in pairwise(words.bounds.tolist())]


def summarize_shingle_sets(
    texts: DataFrame, width: int, with_shingles: bool = False
) -> DataFrame:
    """Replace `text` with its shingle set's `n_shingles`, `digest` and, optionally, the `shingles` themselves."""

    def summarize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            sets = shingle_sets(batch["text"], width)
            summary = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, sets), pa.int64())
            )
            summary = summary.append_column(
                "digest", pa.array(map(xxh3_128_digest, sets), pa.binary())
            )
            yield (
                summary.append_column("shingles", pa.array(sets))
                if with_shingles
                else summary
            )

    schema = f"{texts.drop('text').schema.toDDL()}, n_shingles long, digest binary"
    return map_batches(
        texts, summarize, schema + (", shingles array<long>" if with_shingles else "")
    )


def owner_key(digest: Column) -> Column:
    """Return the first eight bytes of a digest as a signed long."""
    return conv(F.hex(substring(digest, 1, 8)), 16, -10).cast("long")


def count_exclusive_shingles(
    texts: DataFrame, width: int, sample_fraction: float, n_buckets: int
) -> DataFrame:
    """Return each set's `owner` key and `n_private`, a lower bound on the number of shingles unique to that set.

    All texts are scanned, and shingles in `sample_fraction` of the hash range are counted exactly. The rest are
    assumed to be shared. Shingles are deduplicated within each batch before the shuffle, so a very common
    shingle does not become a hot key.
    """
    hash_limit = min(int(sample_fraction * 2**64), 2**64 - 1) - 2**63

    def emit_postings(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            sets = shingle_sets(batch["text"], width)
            keys = np.array(
                [
                    int.from_bytes(xxh3_128_digest(shingles)[:8], signed=True)
                    for shingles in sets
                ]
            )
            sampled = [
                shingles[: shingles.searchsorted(hash_limit)] for shingles in sets
            ]
            yield _group_by_bucket(
                *_resolve_owners(
                    np.concatenate(sampled), keys.repeat(list(map(len, sampled)))
                ),
                n_buckets,
            )

    def count_by_owner(table: pa.Table) -> pa.Table:
        shingles, owners, run_lengths = _flatten_list_columns(
            table, "shingles", "owners", "runs"
        )
        _, owners = _resolve_owners(shingles, owners.repeat(run_lengths))
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        order, bucket_ids, offsets = _bucket_order(owners, n_buckets)
        columns = {"owners": owners[order], "counts": counts[order].astype(np.int32)}
        return pa.table(
            {"bucket": bucket_ids}
            | {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in columns.items()
            }
        )

    def sum_counts(table: pa.Table) -> pa.Table:
        owners, counts = _flatten_list_columns(table, "owners", "counts")
        owners, owner_indices = np.unique(owners, return_inverse=True)
        return pa.table(
            {
                "owner": owners,
                "n_private": np.bincount(owner_indices, counts).astype(np.int64),
            }
        )

    postings = map_batches(
        texts,
        emit_postings,
        "bucket long, shingles array<long>, owners array<long>, runs array<int>",
    )
    partial_counts = postings.groupBy("bucket").applyInArrow(
        count_by_owner, "bucket long, owners array<long>, counts array<int>"
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts, "owner long, n_private long"
    )


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _resolve_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles, keeping input order, and return each with its owner or `_MULTIPLE_OWNERS`."""
    order = np.argsort(shingles)
    is_run_start = run_starts(shingles[order])
    unique_indices = order[is_run_start]
    resolved = owners.copy()
    resolved[
        unique_indices[
            np.cumsum(is_run_start)[run_starts(owners[order]) & ~is_run_start] - 1
        ]
    ] = _MULTIPLE_OWNERS
    unique_indices.sort()
    return shingles[unique_indices], resolved[unique_indices]


def _bucket_order(
    keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that stably sort `keys` by bucket, the non-empty bucket ids, and their offsets."""
    bucket_ids = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(run_starts(bucket_ids[order]))
    return (
        order,
        bucket_ids[order[starts]].astype(np.int64),
        np.append(starts, len(order)),
    )


def _group_by_bucket(
    shingles: np.ndarray, owners: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Build one row per bucket. Owners are run-length encoded because adjacent shingles usually share an owner."""
    order, bucket_ids, offsets = _bucket_order(shingles, n_buckets)
    shingles, owners = shingles[order], owners[order]
    is_run_start = np.append(run_starts(owners), True)
    is_run_start[offsets] = True
    run_bounds = np.flatnonzero(is_run_start)
    run_offsets = np.searchsorted(run_bounds, offsets)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "shingles": pa.ListArray.from_arrays(offsets, shingles),
            "owners": pa.ListArray.from_arrays(run_offsets, owners[run_bounds[:-1]]),
            "runs": pa.ListArray.from_arrays(
                run_offsets, np.diff(run_bounds).astype(np.int32)
            ),
        }
    )
