"""Data quality checks for issues in typed listings that distort the reports."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, struct, when

from listing_lake.functions.text import fold, folded_name, is_blank


def faults_by_date(listings: DataFrame) -> DataFrame:
    """Count the rows that fail each check and the rows that pass all checks, per processing date."""
    failure_conditions = {
        "no_id": col("laptop_id").isNull(),
        "no_company": is_blank(col("company")),
        "no_opsys": is_blank(col("opsys")),
        "no_price": col("price_euros").isNull(),
        "unreadable_price": col("price_euros").isNotNull() & col("price").isNull(),
        "nonpositive_price": col("price") <= 0,
    }
    return listings.groupBy("processing_date").agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        count_if(~reduce(or_, failure_conditions.values())).alias("clean_rows"),
    )


def _mode_sort_key(column_name: str) -> Column:
    """Build a struct that sorts the most frequent value first, breaking ties by code point order."""
    return struct(-col("row_count"), col(column_name).alias("value"))


def brand_spellings(listings: DataFrame) -> DataFrame:
    """Return each brand spelling with its normalized `brand_key` and that key's most frequent spelling."""
    spellings_df = (
        listings.dropna(subset=["company"])
        .groupBy("company")
        .agg(count("*").alias("row_count"))
    )
    brand_window = Window.partitionBy("brand_key")
    return spellings_df.withColumn("brand_key", fold(col("company"))).select(
        "company",
        "brand_key",
        F.min(_mode_sort_key("company"))
        .over(brand_window)["value"]
        .alias("usual_spelling"),
        "row_count",
        F.sum("row_count").over(brand_window).alias("brand_rows"),
    )


def conflicting_ids(listings: DataFrame) -> DataFrame:
    """Find laptops with more than one normalized brand or operating system, and the most frequent value of each."""
    attributes = ("company", "opsys")
    with_id_df = listings.dropna(subset=["laptop_id"])
    spellings_df = with_id_df.groupBy("laptop_id", *attributes).agg(
        count("*").alias("row_count")
    )
    normalized_df = spellings_df.withColumns(
        {name: folded_name(col(name)) for name in attributes}
    )
    value_counts_df = (
        normalized_df.unpivot(
            ["laptop_id", "row_count"], list(attributes), "attribute", "value"
        )
        .groupBy("laptop_id", "attribute", "value")
        .agg(F.sum("row_count").alias("row_count"))
    )

    attribute_filters = {
        name: (col("attribute") == name) & col("value").isNotNull()
        for name in attributes
    }
    laptops_df = value_counts_df.groupBy("laptop_id").agg(
        F.sum(when(col("attribute") == attributes[0], col("row_count"))).alias(
            "row_count"
        ),
        *(
            count_if(has_value).alias(f"{name}_count")
            for name, has_value in attribute_filters.items()
        ),
        *(
            F.min(when(has_value, _mode_sort_key("value")))["value"].alias(
                f"main_{name}"
            )
            for name, has_value in attribute_filters.items()
        ),
    )
    return laptops_df.filter(greatest("company_count", "opsys_count") > 1)
