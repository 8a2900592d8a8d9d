"""Column expressions shared by the operators; all evaluate inside the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_evaluated(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator so each is evaluated once per row.

    Filters on fields of an expensive value (a parsed JSON struct, regex
    captures) would otherwise be pushed below the projection with the
    expression inlined into every field reference, re-evaluating it many times
    per row.  A predicate on a generator's output cannot be pushed below it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
