"""Helpers that control how Spark optimizes and compiles an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, forall, lit, when


def prevent_inlining(expensive_expr: Column) -> Column:
    """Return the value unchanged, but prevent its expression from being inlined into downstream filters.

    Predicate pushdown copies a column's expression into every pushed filter, so a parser would run several
    times per row. The optimizer does not push these filters through a generator.
    """
    return explode(array(expensive_expr))


def exclude_from_codegen(wide_array: Column) -> Column:
    """Exclude an array with dozens of computed elements from whole-stage codegen.

    Spark fuses a stage's operators into one Java method, and the JVM does not JIT-compile methods over 8,000
    bytes. A projection containing a lambda is not fused, which keeps the methods before and after it small. The
    array is not passed to the lambda, since Spark would then interpret its elements instead of compiling them.
    """
    return break_codegen_stage(wide_array).otherwise(array())


def break_codegen_stage(value: Column) -> Column:
    """Return the value unchanged, in a separately compiled projection. See `exclude_from_codegen`."""
    return when(forall(array(lit(True)), lambda x: x), value)
