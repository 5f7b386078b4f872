"""An exact Jaccard self-join of documents on word shingles, which treats small and large sets differently.

Implements the size-aware join of Deng, Tao and Li (SIGMOD 2018), applied to the rarest shingles of each set:

1. Deduplicate identical sets, and prune sets with too many exclusive shingles to match any other.
2. Order shingles by ascending frequency. Matching sets have their first two common shingles within short prefixes.
3. For a small set, enumerate the two-element subsets of its prefix. The cost is quadratic in its size, but few other
   sets have the same subset. For a large set, join the inverted list of each shingle in its prefix. The cost is the
   total length of those lists. The size boundary between small and large sets is chosen to minimize total cost.
4. Compare the sets that share a subset or list exactly, and compute the connected components of the matches.
"""

from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from listing_lake.llm import set_tiles, shingles
from listing_lake.llm.columns import select_texts
from listing_lake.operators.components import connected_components
from listing_lake.sources.scratch import materialize_lookup_table, materialize

# Shingles in at most this many sets rank as equally rare, which keeps nearly all shingles out of the frequency table.
_RARE_THRESHOLD = 8
_SHINGLES_PER_BUCKET = 1_000_000
# A set is pruned if over two thirds of its sampled shingles are exclusive to it.
_COUNTING_MARGIN = 1.5
_SIZE_STEP = 1.25


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Sets of `width`-word shingles match if their Jaccard similarity is at least `percent` / 100.

    `boundary` is the maximum size of a small set, or None to choose it by cost. `block_load` bounds the memory used
    by one comparison. Neither changes the result. If `count_links` is False, `n_links` is null, and large
    groups of near-duplicates need fewer comparisons.
    """

    width: int = 5
    percent: int = 80
    boundary: int | None = None
    block_load: int = set_tiles.BLOCK_LOAD
    count_links: bool = True

    def __post_init__(self):
        if not 50 < self.percent <= 100:
            raise ValueError(
                "percent must be above 50, so that different sets which link share two shingles"
            )


def find_near_duplicates(
    documents: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `n_links` for each row.

    `component_id` is the smallest `doc_id` in the row's connected component, and `n_links` counts the other rows
    it matches directly, including exact duplicates. No match is missed, regardless of group size.

    A text that is null or has no words has no shingles and no matches. Long texts are not truncated. The `percent`
    threshold is inclusive. Repeated rows count as exact duplicates. A row with a null `doc_id` is excluded from
    matching and has a null component. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_texts(documents)
    document_sets = materialize(
        shingles.summarize_shingle_sets(texts, config.width), "document-sets"
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    by_digest = document_sets.filter(is_eligible).groupBy("digest", "n_shingles")
    distinct_sets = by_digest.agg(
        F.min("doc_id").alias("first_doc"), count("*").alias("copies")
    )
    distinct_sets = materialize(
        distinct_sets.withColumn("set_id", monotonically_increasing_id()),
        "distinct-sets",
    )

    candidate_sets = materialize(
        _filter_candidate_sets(texts, distinct_sets, config), "linkable-sets"
    )
    prefixes = materialize(compute_prefixes(candidate_sets, config.percent), "prefixes")
    boundary = (
        choose_size_boundary(prefixes, config.percent)
        if config.boundary is None
        else config.boundary
    )
    signatures = generate_signatures(prefixes, boundary, config.percent)
    matches = set_tiles.compare_sets(
        candidate_sets,
        signatures,
        config.percent,
        config.block_load,
        config.count_links,
    )

    components = materialize_lookup_table(
        _assign_components(distinct_sets, matches), "set-groups"
    )
    return (
        document_sets.withColumn("digest", when(is_eligible, col("digest")))
        .join(components, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component_id", "doc_id").alias("component_id"),
            when(lit(config.count_links), coalesce("n_links", lit(0))).alias("n_links"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `find_near_duplicates` component, preserving all columns.

    Documents without words and rows without an id are all kept. Rows that share an id are deduplicated to one. Repeated
    ids get a separately sized lookup table, so that a few of them do not force another shuffle of a duplicate-heavy corpus.
    """
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    components = find_near_duplicates(documents, replace(config, count_links=False))
    by_id = components.groupBy("doc_id").agg(is_canonical, count("*").alias("rows"))
    duplicates = materialize_lookup_table(
        by_id.filter(~col("leads") | (col("rows") > 1)), "duplicates"
    )
    unique_documents = documents.join(duplicates.select("doc_id"), "doc_id", "anti")
    repeated_ids = materialize_lookup_table(
        duplicates.filter("leads").select("doc_id"), "repeated-ids"
    )
    deduplicated = documents.join(repeated_ids, "doc_id", "semi").dropDuplicates(
        ["doc_id"]
    )
    return unique_documents.unionByName(deduplicated).to(documents.schema)


def compute_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute each set's `prefix` and `list_entries`, the cost of scanning the inverted lists of its prefix shingles.

    A match must share at least `percent` of a set's shingles. The prefix length is the number of the rest plus two.
    """
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    frequent_shingles = materialize_lookup_table(
        postings.groupBy("shingle").count().filter(col("count") > _RARE_THRESHOLD),
        "frequent-shingles",
    )
    ranked = sort_array(collect_list(struct("count", "shingle"))).alias("ranked")
    with_ranks = sets.join(
        postings.join(frequent_shingles, "shingle").groupBy("set_id").agg(ranked),
        "set_id",
        "left",
    )

    prefix_length = floor(col("n_shingles") * (100 - percent) / 100).cast("int") + 2
    ranked = coalesce("ranked", array())
    return (
        with_ranks.withColumn(
            "rare",
            F.slice(array_except("shingles", ranked["shingle"]), 1, prefix_length),
        )
        .withColumn("filling", F.slice(ranked, 1, prefix_length - size("rare")))
        .select(
            "set_id",
            "n_shingles",
            concat("rare", "filling.shingle").alias("prefix"),
            aggregate(
                "filling.count", size("rare").cast("long"), lambda acc, n: acc + n
            ).alias("list_entries"),
        )
    )


def choose_size_boundary(prefixes: DataFrame, percent: int) -> int:
    """Return the size boundary that minimizes the total cost of subset enumeration and inverted-list scans.

    Sizes are rounded up to powers of 1.25, so fewer than a hundred aggregate rows are collected to the driver.
    """
    set_size = col("n_shingles")
    prefix_length = size("prefix").cast("long")
    size_bucket = F.ceil(F.pow(_SIZE_STEP, F.ceil(log(_SIZE_STEP, set_size))))
    costs = sorted(
        prefixes.groupBy(size_bucket)
        .agg(F.sum(prefix_length * (prefix_length - 1) / 2), F.sum("list_entries"))
        .collect()
    )

    def estimate_cost(boundary: int) -> float:
        enumeration_cost = sum(
            subsets for max_size, subsets, _ in costs if max_size <= boundary
        )
        return enumeration_cost + sum(
            entries
            for max_size, _, entries in costs
            if 100 * max_size > percent * boundary
        )

    # The cost only decreases where a size bucket can no longer match a large set and drops out of the inverted lists.
    return min(
        [0, *(ceil(100 * max_size / percent) for max_size, _, _ in costs)],
        key=estimate_cost,
    )


def generate_signatures(prefixes: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Return (set_id, signature) rows: shingle pairs for small sets, single shingles for any that may match a large set."""
    set_size = col("n_shingles")
    prefix = col("prefix")

    def hash_pairs_from(first: Column, index: Column) -> Column:
        return transform(
            F.slice(prefix, index + 2, size(prefix)),
            lambda second: xxhash64(first, second),
        )

    subset_signatures = when(
        set_size <= boundary, flatten(transform(prefix, hash_pairs_from))
    ).otherwise(array())
    list_prefix = F.slice(
        prefix, 1, floor(set_size * (100 - percent) / 100).cast("int") + 1
    )
    list_signatures = when(100 * set_size > percent * boundary, list_prefix).otherwise(
        array()
    )
    return prefixes.select(
        "set_id", explode(concat(subset_signatures, list_signatures)).alias("signature")
    )


def _filter_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, config: JaccardJoin
) -> DataFrame:
    """Return the distinct sets, with their shingles, that could share at least `percent` of them with other sets."""
    sample_fraction = _COUNTING_MARGIN * (100 - config.percent) / 100
    total_shingles = (
        distinct_sets.agg(F.sum(col("n_shingles") * col("copies"))).first()[0] or 0
    )
    num_buckets = max(
        ceil(sample_fraction * total_shingles / _SHINGLES_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    exclusive_counts = shingles.count_exclusive_shingles(
        texts, config.width, sample_fraction, num_buckets
    )

    max_overlap = col("n_shingles") - coalesce("n_private", lit(0))
    candidates = (
        distinct_sets.join(
            exclusive_counts, shingles.owner_key(col("digest")) == col("owner"), "left"
        )
        .filter(100 * max_overlap >= config.percent * col("n_shingles"))
        .select(
            col("first_doc").alias("doc_id"),
            "set_id",
            "copies",
            col("digest").alias("wanted_digest"),
        )
    )
    candidate_texts = texts.join(
        materialize_lookup_table(candidates, "linkable-documents"), "doc_id"
    )
    sets = shingles.summarize_shingle_sets(
        candidate_texts, config.width, with_shingles=True
    )
    # A `doc_id` may appear on several rows, with the same or different text.
    verified_sets = sets.filter(col("digest") == col("wanted_digest"))
    return verified_sets.select(
        "set_id", "copies", "n_shingles", "shingles"
    ).dropDuplicates(["set_id"])


def _assign_components(distinct_sets: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `component_id` and `n_links` by `digest` for the sets that have a match or an exact duplicate.

    Most components lie within one tile. Only sets with several distinct roots produce edges that need a global merge.
    """
    with_root = matches.withColumn("node", array_min("roots"))
    root_edges = with_root.select(col("node").alias("a"), explode("roots").alias("b"))
    root_components = materialize_lookup_table(
        connected_components(root_edges), "merged-roots"
    )
    matched_sets = with_root.join(root_components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    members = distinct_sets.join(matched_sets, "set_id", "left").filter(
        col("component").isNotNull() | (col("copies") > 1)
    )
    members = members.select(
        "digest",
        "first_doc",
        coalesce("component", "set_id").alias("component"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    members = materialize(members, "group-members")
    component_ids = materialize_lookup_table(
        members.groupBy("component").agg(F.min("first_doc").alias("component_id")),
        "group-names",
    )
    return members.join(component_ids, "component").select(
        "digest", "component_id", "n_links"
    )
