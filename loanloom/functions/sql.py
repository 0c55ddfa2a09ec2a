"""Helpers for building SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(text: str) -> str:
    """Quote ``text`` as a string literal. Also escape ``$`` to prevent Spark's ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
        + "'"
    )


def double_literal(number: float) -> str:
    """Format ``number`` as a double literal without losing precision."""
    return f"({float(number)!r}D)"


def in_clause(values: Iterable[str]) -> str:
    """Build an ``IN (...)`` clause from string values."""
    return f"IN ({', '.join(map(quoted, values))})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``."""
    return "(" + " OR ".join(f"({condition})" for condition in conditions) + ")"


def struct_of(columns: Iterable[str]) -> str:
    """Combine columns into a struct. Structs compare field by field; nulls sort first and compare equal."""
    return f"struct({', '.join(columns)})"


def first_matching_label(cases: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the first label whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(label)}" for label, condition in cases.items()
    )
    return (
        f"CASE {branches} ELSE {'NULL' if otherwise is None else quoted(otherwise)} END"
    )


def concat_matching_labels(cases: Mapping[str, str], separator: str = "; ") -> str:
    """Concatenate, in order, all labels whose condition is true; the result is empty if none match."""
    labels = ", ".join(
        f"IF({condition}, {quoted(label)}, NULL)" for label, condition in cases.items()
    )
    return f"concat_ws({quoted(separator)}, {labels})"


def without_whole_stage_codegen(expression: str) -> str:
    """Wrap an expression in an identity lambda to exclude its entire projection from whole-stage codegen.

    Spark inlines a stage into one Java method, and the JVM does not JIT-compile methods above 8,000 bytes.
    A projection containing a lambda is instead split into many short methods, which are JIT-compiled.
    """
    return f"transform(array({expression}), same -> same)[0]"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert an alias-to-expression mapping into columns for ``select`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
