"""Entity resolution for laptop models: group IDs transitively across relistings and renames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from listing_lake.functions.text import folded_name
from listing_lake.operators import joins
from listing_lake.operators.components import connected_components
from listing_lake.sources.scratch import materialize


def group_models(listings: DataFrame) -> DataFrame:
    """Return each laptop's `group_id` (the smallest ID connected to it through shared names) and `group_size`.

    IDs are connected when they were listed with the same normalised brand and product. Each ID gets an edge
    only to the smallest ID with that name, which avoids generating all pairs for common names.
    """
    name_cols = ["company", "product"]
    raw_names = (
        listings.dropna(subset=["laptop_id"]).select("laptop_id", *name_cols).distinct()
    )
    names = materialize(
        raw_names.withColumns(
            {column: folded_name(col(column)) for column in name_cols}
        ),
        "model-names",
    )
    valid_names = names.dropna(subset=name_cols)
    min_ids = valid_names.groupBy(name_cols).agg(F.min("laptop_id").alias("a"))
    edges = joins.salted_join(
        valid_names,
        min_ids,
        name_cols,
        "inner",
        joins.find_hot_keys(valid_names, name_cols),
    )

    components = materialize(
        connected_components(edges.select("a", col("laptop_id").alias("b"))),
        "components",
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("size")
    )
    members = joins.salted_join(
        components,
        groups,
        ["component"],
        "inner",
        joins.find_hot_keys(components, ["component"]),
    )
    laptops = (
        names.select("laptop_id")
        .distinct()
        .join(members, col("laptop_id") == col("node"), "left")
    )
    group_id = coalesce("group_id", "laptop_id")
    group_size = coalesce("size", lit(1))
    return laptops.select(
        "laptop_id", group_id.alias("group_id"), group_size.alias("group_size")
    )
