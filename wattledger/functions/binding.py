"""Let bindings for Column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]
