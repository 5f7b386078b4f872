"""The ordered processor chain applied to stream records before they are written to the lake's zones."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when
from pyspark.sql.types import StructType

from listing_lake.functions.binding import let
from listing_lake.functions.clock import utc_date
from listing_lake.functions.json_edits import set_field
from listing_lake.functions.json_values import get_field, parse_object, try_parse_fields
from listing_lake.functions.listing import PRICE_FIELD
from listing_lake.functions.payload import result_status, stamp_payload, decision
from listing_lake.functions.prices import parse_price
from listing_lake.operators.parsing import with_parsed
from listing_lake.operators.reuse import cached_compressed


@dataclass(frozen=True)
class RecordProcessor:
    """A step that processes each record independently. `decide` returns a column built with `payload.decision`.

    In addition to the stream's columns, it can use `clock` and `line_text`, the JSON line produced by
    the preceding steps (null for the first step). Consecutive record processors run in a single pass.
    """

    name: str
    decide: Callable[[], Column]


@dataclass(frozen=True)
class BatchProcessor:
    """A step that needs the whole batch as a DataFrame, for example for a join or an aggregation.

    `apply` receives the same columns as a `RecordProcessor`. It returns the same rows, with `line_text`
    set to the output line or `error_type` set to the rejection reason. It may add columns.
    """

    name: str
    apply: Callable[[DataFrame], DataFrame]


Processor = RecordProcessor | BatchProcessor


@cache
def _transform() -> Column:
    return stamp_payload(col("data_b64"), col("clock"))


@cache
def _require_price() -> Column:
    line = col("line_text")

    def normalize_price(document: Column) -> Column:
        price = parse_price(get_field(document, PRICE_FIELD, "string"))
        normalized_line = set_field(line, document, PRICE_FIELD, price.cast("string"))
        return decision(
            when(price.isNotNull(), normalized_line), when(price.isNull(), "no_price")
        )

    is_finite_number = F.abs(
        try_parse_fields(line, StructType().add(PRICE_FIELD, "double"))[PRICE_FIELD]
    ) < float("inf")
    return when(is_finite_number, decision(line, lit(None))).otherwise(
        let(parse_object(line), normalize_price)
    )


# Validates that the payload is a single base64-encoded UTF-8 JSON object and adds the processing timestamp.
TRANSFORM = RecordProcessor("transform", _transform)

# Requires a listing to have a price and normalizes that price to a number.
REQUIRE_PRICE = RecordProcessor("require_price", _require_price)

DEFAULT_PROCESSORS = (TRANSFORM,)


@contextmanager
def processed(
    records: DataFrame,
    processors: Sequence[Processor] = DEFAULT_PROCESSORS,
    clock: Column | None = None,
) -> Iterator[DataFrame]:
    """Apply `processors` to a batch of records and yield a DataFrame with one outcome per record.

    Each processor sees only the records that passed all earlier ones. An outcome has the input columns,
    including the original `data_b64`, plus clock, result, processing_date, line_text, error_type
    and failed_in. Wherever the batch has to be split, it is cached until the context exits.
    """
    initial_columns = dict.fromkeys(
        ["line_text", "error_type", "failed_in"], lit(None).cast("string")
    )
    initial_columns |= {
        "original_b64": col("data_b64"),
        "clock": current_timestamp() if clock is None else clock,
    }
    batch_df = records.withColumns(initial_columns)
    is_valid = col("error_type").isNull()
    with ExitStack() as cache_stack:
        for index, processor in enumerate(processors):
            if isinstance(processor, RecordProcessor):
                decision_col = when(is_valid, processor.decide()).otherwise(
                    decision(lit(None), col("error_type"))
                )
                batch_df = unpack_decision(
                    with_parsed(batch_df, "decision", decision_col)
                )
            elif index == 0:
                batch_df = processor.apply(batch_df)
            else:
                rejected_df = cache_stack.enter_context(
                    cached_compressed(batch_df)
                ).filter(~is_valid)
                batch_df = processor.apply(batch_df.filter(is_valid)).unionByName(
                    rejected_df, allowMissingColumns=True
                )
            batch_df = batch_df.withColumn(
                "failed_in", coalesce("failed_in", when(~is_valid, processor.name))
            )
        yield _build_outcomes(batch_df)


def unpack_decision(df: DataFrame) -> DataFrame:
    """Unpack the `decision` column into `line_text` and `error_type`."""
    return df.withColumns(
        {name: col("decision")[name] for name in ("line_text", "error_type")}
    ).drop("decision")


def _build_outcomes(batch_df: DataFrame) -> DataFrame:
    error_type = coalesce("error_type", when(col("line_text").isNull(), "no_output"))
    outcome_columns = {
        "data_b64": col("original_b64"),
        "error_type": error_type,
        "result": result_status(error_type),
        "processing_date": when(error_type.isNull(), utc_date(col("clock"))),
        "line_text": when(error_type.isNull(), col("line_text")),
    }
    return batch_df.withColumns(outcome_columns).drop("original_b64")
