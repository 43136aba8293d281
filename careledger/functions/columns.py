"""Column helpers shared by the other expression modules."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``groupBy`` and ``agg``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*names: str) -> Column:
    """Return whether all the columns are non-null. Unlike ``dropna``, this predicate is pushed down to file scans."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))
