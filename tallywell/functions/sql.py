"""Quoting, literals and projections for SQL expression text.

The jobs project hundreds of columns. As text, such a projection reaches the JVM in one call,
where the Column API would need thousands.
"""

import json
import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_NEEDS_ESCAPE = re.compile(r"['\\$\x00-\x1f]")


def quote(name: str) -> str:
    """A column name as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """A Python value as a literal that reads back exactly."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + _NEEDS_ESCAPE.sub(lambda found: f"\\u{ord(found.group()):04x}", value)
            + "'"
        )
    if isinstance(value, float):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    return str(value)


def literals(values: Iterable) -> str:
    """Comma-separated literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def array_literal(values: Iterable, element_type: str) -> str:
    """A constant array of any length or nesting; the optimizer folds it into one literal."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def array_of(columns: Iterable[str], element_type: str = "double") -> str:
    """The named columns as one array."""
    return (
        "array("
        + ", ".join(f"cast({quote(name)} AS {element_type})" for name in columns)
        + ")"
    )


def to_ddl(types: Mapping[str, str]) -> str:
    """A schema string from column names and types."""
    return ", ".join(f"{quote(name)} {kind}" for name, kind in types.items())


def is_finite(value: str) -> str:
    """True for a finite number, false for NaN and infinity, null for null."""
    return f"(abs(double({value})) < double('inf'))"


def all_finite(columns: Iterable[str]) -> str:
    """A filter for the rows in which every named column holds a finite number."""
    return (
        "("
        + " AND ".join(["true", *(is_finite(quote(name)) for name in columns)])
        + ")"
    )


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def uniform_hash(*inputs: str | int) -> str:
    """A number in [0, 1) that depends only on the inputs."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, inputs))}), 11) / {literal(2.0**53)})"


def explode_set_bits(mask: str, bits: int) -> str:
    """A generator with one row for each of the mask's lowest ``bits`` that is set, giving its position."""
    return (
        f"explode(filter(sequence(0, {bits - 1}), place -> bit_get({mask}, place) = 1))"
    )


def project(
    df: DataFrame, keep: Iterable[str] = (), derived: Mapping[str, str] | None = None
) -> DataFrame:
    """The kept columns followed by the named expressions."""
    return df.selectExpr(
        *map(quote, keep),
        *(f"{text} AS {quote(name)}" for name, text in (derived or {}).items()),
    )


def extend(df: DataFrame, derived: Mapping[str, str]) -> DataFrame:
    """All columns plus the named expressions; a name that exists is replaced in place."""
    named = {name: f"{text} AS {quote(name)}" for name, text in derived.items()}
    if named.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *named.values())
    return df.selectExpr(
        *{**{name: quote(name) for name in df.columns}, **named}.values()
    )


def aggregate(
    df: DataFrame, by: Iterable[str], measures: Mapping[str, str]
) -> DataFrame:
    """One row per group with the named aggregate expressions."""
    return df.groupBy(*map(quote, by)).agg(
        *(expr(f"{text} AS {quote(name)}") for name, text in measures.items())
    )
