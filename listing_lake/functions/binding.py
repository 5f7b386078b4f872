"""Let binding for reusing an intermediate value within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark does not eliminate common subexpressions across `when` branches or inside a lambda, so a
    parse expression referenced three times there would be evaluated three times.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)
