"""Sample a corpus to target mixture weights over a domain, language and source hierarchy."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from listing_lake.llm.columns import unique_column_name
from listing_lake.llm.tokens import count_tokens
from listing_lake.operators.joins import null_safe_join
from listing_lake.sources.scratch import materialize_lookup_table, materialize

LEVELS = ("domain", "lang", "source")

# Each source belongs to one domain, so these two columns uniquely identify a leaf.
_LEAF_KEYS = ("lang", "source")
_SAMPLE_KEY_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Target weights and token budget for a corpus mix.

    `domains` maps sources to domains; unmapped sources fall back to `other_domain`. `weights` maps any of the
    `LEVELS` to node weights, keyed by name and relative to siblings. Weights default to 1, and 0 excludes a
    branch. The budget is `total_tokens` if set, otherwise `corpus_share` of the corpus token count. Each
    document is sampled at most `max_epochs` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    other_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"Weights are given by {', '.join(LEVELS)}, not by {', '.join(sorted(unknown))}"
            )
        if self.max_epochs < 1 or any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError(
                "A recipe needs at least one epoch, and no negative weight"
            )

    def domain(self) -> Column:
        return _lookup_or_default(col("source"), self.domains, self.other_domain)

    def weight(self, level: str) -> Column:
        return _lookup_or_default(
            col(level),
            {name: float(value) for name, value in self.weights.get(level, {}).items()},
            1.0,
        )

    def draw(self, epoch: Column) -> Column:
        """Return a deterministic sample key in [0, 1) that sets the document's pseudorandom order in `epoch`."""
        doc_hash = xxhash64(
            lit(self.seed), epoch.cast("int"), col("doc_id").cast("long")
        )
        return shiftrightunsigned(doc_hash, 64 - _SAMPLE_KEY_BITS) / 2**_SAMPLE_KEY_BITS


def mix_documents(
    documents: DataFrame, config: MixConfig, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each row of `documents`, with all columns, once per occurrence in `build_mix_schedule`.

    Rows are selected by comparing their sample key with their leaf's cutoff, which avoids sorting the texts.
    """
    plan = plan_mix(_count_document_tokens(documents, tokenizer_file), config)
    epoch_col = unique_column_name(documents, "epoch")
    return _explode_epochs(documents, plan, config, epoch_col).drop(epoch_col)


def build_mix_schedule(
    documents: DataFrame, config: MixConfig, tokenizer_file: str | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch: `doc_id`, `LEVELS`, `n_tokens`, `epoch` and sample key `draw`.

    Token counts include one EOS token, so null or empty text counts as one. Long documents are never truncated.
    A null `lang` or `source` forms its own branch. Within a leaf, rows with a duplicate or null `doc_id` share a
    sample key and are selected together. Other columns are ignored, and empty input yields empty output.
    """
    token_counts = _count_document_tokens(documents, tokenizer_file)
    schedule = _explode_epochs(
        token_counts, plan_mix(token_counts, config), config, "epoch"
    ).withColumn("domain", config.domain())
    return schedule.select(
        "doc_id", *LEVELS, "n_tokens", "epoch", config.draw(col("epoch")).alias("draw")
    )


def compute_leaf_budgets(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return each leaf's `LEVELS`, its `documents` and `tokens` counts, and its token `budget`.

    `token_counts` must have `lang`, `source` and `n_tokens`. Capacities are aggregated bottom-up and budgets are
    allocated top-down. A branch's shortfall is redistributed to its siblings by weight, and only the remainder
    goes to its ancestors' siblings. If the budget exceeds total capacity, everything is used `max_epochs` times.
    """
    totals = token_counts.groupBy(*_LEAF_KEYS).agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    leaves = materialize(totals.withColumn("domain", config.domain()), "mix-leaves")
    is_included = least(*map(config.weight, LEVELS)) > 0
    capacity = F.sum(
        when(is_included, col("tokens") * config.max_epochs).otherwise(0)
    ).alias("capacity")

    default_budget = F.sum("tokens").over(Window.partitionBy()) * config.corpus_share
    parents = None
    for depth, level in enumerate(LEVELS):
        parent_keys = LEVELS[:depth]
        nodes = leaves.groupBy(*parent_keys, level).agg(
            *(F.sum(name).alias(name) for name in totals.columns[2:]), capacity
        )
        if parents is None:
            nodes = nodes.withColumn(
                "budget", coalesce(lit(config.total_tokens), default_budget)
            )
        else:
            nodes = null_safe_join(
                nodes, parents.select(*parent_keys, "budget"), parent_keys
            )
        parents = _allocate_budget(nodes, parent_keys, config.weight(level))
    return parents.select(
        *LEVELS, "documents", "tokens", F.round("budget").cast("long").alias("budget")
    )


def plan_mix(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Extend `compute_leaf_budgets` with each leaf's `full_epochs` and the sample key `cutoff` of its partial epoch.

    The partial epoch is the shortest prefix, in sample key order, that meets the budget; `cutoff` is null if none
    is needed. For a leaf with n documents, the key range is split into about sqrt(n) slices. Per-slice token totals
    locate the slice containing the cutoff, and only that slice is sorted, so no task handles more than about
    sqrt(n) rows of the leaf.
    """
    plan_columns = {
        "full_epochs": expr("budget div tokens").cast("int"),
        "missing": col("budget") % col("tokens"),
        "slices": ceil(sqrt("documents")),
    }
    leaves = materialize_lookup_table(
        compute_leaf_budgets(token_counts, config).withColumns(plan_columns),
        "mix-budgets",
    )
    candidates = null_safe_join(token_counts, leaves, _LEAF_KEYS).withColumn(
        "cutoff", config.draw(col("full_epochs"))
    )
    candidates = candidates.withColumn("slice", floor(col("cutoff") * col("slices")))

    cutoff_slices = materialize_lookup_table(
        _find_budget_cutoff(candidates, "slice"), "mix-slices"
    )
    cutoffs = _find_budget_cutoff(
        null_safe_join(
            candidates.drop("missing"), cutoff_slices, [*_LEAF_KEYS, "slice"]
        ),
        "cutoff",
    )
    return null_safe_join(
        leaves.drop("missing", "slices"), cutoffs.drop("missing"), _LEAF_KEYS, "left"
    )


def _count_document_tokens(
    documents: DataFrame, tokenizer_file: str | None
) -> DataFrame:
    token_counts = count_tokens(documents, ["doc_id", *_LEAF_KEYS], tokenizer_file)
    return materialize(
        token_counts.withColumn("n_tokens", col("n_tokens") + 1), "token-counts"
    )


def _lookup_or_default(key: Column, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return lit(default)
    lookup = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return coalesce(try_element_at(lookup, key), lit(default))


def _allocate_budget(
    nodes: DataFrame, parent_keys: tuple[str, ...], weight: Column
) -> DataFrame:
    """Replace the parent `budget` on each node with the node's own share, using weighted water-filling.

    Siblings saturate in order of capacity per unit weight. Each node's candidate level is the remaining budget per
    unit of remaining weight, assuming all earlier siblings are saturated. The highest level exhausts the budget.
    """
    capacity = col("capacity")
    sibling_window = Window.partitionBy(*parent_keys)
    ordered_window = sibling_window.orderBy(try_divide(capacity, "weight"))
    allocated = (
        F.sum(capacity).over(ordered_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    remaining_weight = F.sum("weight").over(
        ordered_window.rowsBetween(0, Window.unboundedFollowing)
    )
    candidate_level = try_divide(col("budget") - allocated, remaining_weight)
    with_levels = nodes.withColumn("weight", weight).withColumn(
        "level", candidate_level
    )
    fill_level = coalesce(F.max("level").over(sibling_window), lit(0.0))
    return with_levels.withColumn("budget", least(capacity, col("weight") * fill_level))


def _find_budget_cutoff(candidates: DataFrame, order_col: str) -> DataFrame:
    """Find the `order_col` value at which each leaf's cumulative token count reaches `missing`.

    The returned `missing` is the number of tokens still needed just before that value.
    """
    totals = candidates.groupBy(*_LEAF_KEYS, "missing", order_col).agg(
        F.sum("n_tokens").alias("size")
    )
    preceding_tokens = F.sum("size").over(
        Window.partitionBy(*_LEAF_KEYS).orderBy(order_col)
    ) - col("size")
    cutoffs = totals.withColumn("missing", col("missing") - preceding_tokens).filter(
        col("missing").between(1, col("size"))
    )
    return cutoffs.drop("size")


def _explode_epochs(
    df: DataFrame, plan: DataFrame, config: MixConfig, epoch_col: str
) -> DataFrame:
    leaf_col = unique_column_name(df, "leaf")
    leaf = col(leaf_col)
    leaves = materialize_lookup_table(
        plan.select(struct(*_LEAF_KEYS, "full_epochs", "cutoff").alias(leaf_col)),
        "mix-plan",
    )
    join_condition = col("lang").eqNullSafe(leaf["lang"]) & col("source").eqNullSafe(
        leaf["source"]
    )
    num_epochs = leaf["full_epochs"] + when(
        config.draw(leaf["full_epochs"]) <= leaf["cutoff"], 1
    ).otherwise(0)
    epochs = explode(when(num_epochs > 0, sequence(lit(0), num_epochs - 1)))
    return df.join(leaves, join_condition).withColumn(epoch_col, epochs).drop(leaf_col)
