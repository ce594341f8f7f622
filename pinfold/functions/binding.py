"""Let bindings for intermediate values in column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Spark does not eliminate common subexpressions inside array lambdas, so a parsed document
    that is referenced twice would otherwise be parsed twice.
    """
    return transform(array(value), lambda bound: body(bound))[0]
