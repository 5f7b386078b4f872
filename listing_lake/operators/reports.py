"""The brand and operating system price reports, and related aggregations.

All operate on typed listings. Keys are compared exactly, and null forms its own group. Counts cover
rows with an ID, and price metrics cover rows with a price. Every aggregate supports partial
aggregation, so even a heavily skewed brand shuffles only one row per task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    get,
    grouping_id,
    lag,
    lit,
    min_by,
    struct,
    try_divide,
)

from listing_lake.functions.clock import utc_date
from listing_lake.functions.text import fold

# Report schemas. Downstream consumers depend on these columns.
BRAND_SCHEMA = "company string, total_modelos bigint, precio_promedio double, precio_mas_alto double, fecha_analisis date"
OPSYS_SCHEMA = "opsys string, cantidad_dispositivos bigint, coste_promedio double, coste_minimo double, coste_maximo double"

_BRAND_METRIC_COLUMNS = (
    "total_modelos",
    "precio_promedio",
    "lowest",
    "precio_mas_alto",
)
_OPSYS_METRIC_COLUMNS = (
    "cantidad_dispositivos",
    "coste_promedio",
    "coste_minimo",
    "coste_maximo",
)

BRAND_TOTALS_SCHEMA = "company string, ids bigint, added_ids bigint, prices bigint, price_sum double, top_price double"


def brand_metrics() -> list[Column]:
    return [
        count("laptop_id").alias("total_modelos"),
        avg("price").alias("precio_promedio"),
        F.max("price").alias("precio_mas_alto"),
    ]


def opsys_metrics() -> list[Column]:
    return [
        count("laptop_id").alias("cantidad_dispositivos"),
        avg("price").alias("coste_promedio"),
        F.min("price").alias("coste_minimo"),
        F.max("price").alias("coste_maximo"),
    ]


def analysis_date(run_date: date | None) -> Column:
    """Return the brand report's date column: `run_date`, defaulting to the current UTC date."""
    return (utc_date(current_timestamp()) if run_date is None else lit(run_date)).alias(
        "fecha_analisis"
    )


def by_brand(listings: DataFrame, run_date: date | None = None) -> DataFrame:
    """Compute each brand's listing count, mean price and maximum price. Also supports streaming input."""
    return (
        listings.groupBy("company")
        .agg(*brand_metrics())
        .select("*", analysis_date(run_date))
    )


def by_opsys(listings: DataFrame) -> DataFrame:
    """Compute each operating system's device count and its mean, minimum and maximum price."""
    return listings.groupBy("opsys").agg(*opsys_metrics())


def aggregate_price_totals(listings: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate by `keys` so that coarser reports can be rolled up without rescanning the listings."""
    return listings.groupBy(*keys).agg(
        count("*").alias("rows"),
        count("laptop_id").alias("ids"),
        count("price").alias("prices"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )


def _rollup_metrics(
    count_alias: str, mean_alias: str, min_alias: str, max_alias: str
) -> list[Column]:
    """Build aliased count, mean, min and max aggregates over the output of `aggregate_price_totals`."""
    mean_price = try_divide(F.sum("price_sum"), F.sum("prices")).alias(mean_alias)
    return [
        F.sum("ids").alias(count_alias),
        mean_price,
        F.min("lowest").alias(min_alias),
        F.max("highest").alias(max_alias),
    ]


def roll_up_brands(totals_df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Compute the `by_brand` report from the output of `aggregate_price_totals`."""
    brands_df = totals_df.groupBy("company").agg(
        *_rollup_metrics(*_BRAND_METRIC_COLUMNS)
    )
    return brands_df.drop("lowest").select("*", analysis_date(run_date))


def roll_up_opsys(totals_df: DataFrame) -> DataFrame:
    """Compute the `by_opsys` report from the output of `aggregate_price_totals`."""
    return totals_df.groupBy("opsys").agg(*_rollup_metrics(*_OPSYS_METRIC_COLUMNS))


def aggregate_brand_totals(listings: DataFrame, *keys: str, added: bool) -> DataFrame:
    """Compute the brand report's totals by `keys` and brand. Unlike means, they can be merged incrementally."""
    return listings.groupBy(*keys, "company").agg(
        count("laptop_id").alias("ids"),
        (count("laptop_id") * int(added)).alias("added_ids"),
        count("price").alias("prices"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("top_price"),
    )


def merge_brand_totals(totals_df: DataFrame, *keys: str) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("ids", "added_ids", "prices", "price_sum")
    ]
    return totals_df.groupBy(*keys, "company").agg(
        *sums, F.max("top_price").alias("top_price")
    )


def brand_report_from_totals(
    totals_df: DataFrame, run_date: date | None = None
) -> DataFrame:
    return totals_df.select(
        "company",
        col("ids").alias("total_modelos"),
        col("added_ids").alias("added_modelos"),
        try_divide("price_sum", "prices").alias("precio_promedio"),
        col("top_price").alias("precio_mas_alto"),
        analysis_date(run_date),
    )


def run_changes(runs_df: DataFrame) -> DataFrame:
    """Compare each brand's metrics with the previous run that contains the brand, ordered by `run`."""
    run_window = Window.partitionBy("company").orderBy("run")
    return runs_df.select(
        "company",
        "fecha_analisis",
        lag("fecha_analisis").over(run_window).alias("previous_run"),
        (col("total_modelos") - lag("total_modelos", default=0).over(run_window)).alias(
            "added_modelos"
        ),
        try_divide("precio_promedio", lag("precio_promedio").over(run_window)).alias(
            "mean_price_ratio"
        ),
    )


def by_usual_spelling(listings: DataFrame) -> DataFrame:
    """Compute the brand metrics per normalized brand, labeled with its most frequent spelling."""
    brand_groups = (
        aggregate_price_totals(listings, "company")
        .withColumn("brand_key", fold(col("company")))
        .groupBy("brand_key")
    )
    top_spelling = min_by("company", struct(-col("rows"), "company")).alias("company")
    return brand_groups.agg(
        top_spelling,
        count("*").alias("spellings"),
        *_rollup_metrics(*_BRAND_METRIC_COLUMNS)
    ).drop("brand_key", "lowest")


def subtotals(listings: DataFrame) -> DataFrame:
    """Aggregate prices by brand and operating system, by each separately, and overall.

    `grain` distinguishes a subtotal from a null key. The cube expands each input row into four,
    so it runs on totals pre-aggregated by both keys instead of on the listings.
    """
    grain = get(
        lit(["both", "company", "opsys", "total"]), grouping_id().cast("int")
    ).alias("grain")
    totals_df = aggregate_price_totals(listings, "company", "opsys")
    cube_df = totals_df.cube("company", "opsys").agg(
        grain, *_rollup_metrics("id_count", "mean_price", "min_price", "max_price")
    )
    return cube_df.select(
        "grain", "company", "opsys", "id_count", "mean_price", "min_price", "max_price"
    )
