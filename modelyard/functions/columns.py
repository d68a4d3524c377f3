"""Scalar expressions shared by the operators. All are evaluated natively in the JVM.

Expressions applied to every column of a wide table are built as SQL strings, which takes one
Py4J call instead of hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_CATEGORY = "None"

_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_ITEM = _JSON_SPACE + _JSON_STRING + _JSON_SPACE
_JSON_LIST = rf"\A{_JSON_SPACE}\[(?:{_JSON_ITEM}(?:,{_JSON_ITEM})*+|{_JSON_SPACE})\]{_JSON_SPACE}\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < math.inf


def all_finite(columns: Sequence[str]) -> Column:
    """Return true for rows where all the given columns are finite."""
    return F.expr(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in columns)
        or "true"
    )


def number_sql(name: str, data_type: str = "double") -> str:
    """Return SQL casting a column to double: dates as epoch days, timestamps as epoch seconds."""
    if data_type == "date":
        return f"double(unix_date({quoted(name)}))"
    if data_type.startswith("timestamp"):
        return f"double(timestamp({quoted(name)}))"
    return f"double({quoted(name)})"


def finite_number_sql(name: str) -> str:
    """Return SQL casting a numeric column to double, with non-finite values replaced by null."""
    return f"if(abs({number_sql(name)}) < double('inf'), {number_sql(name)}, NULL)"


def is_missing_sql(rows: DataFrame, name: str) -> str:
    """Return a SQL predicate that checks whether a column is null or NaN."""
    is_float = rows.schema[name].dataType.typeName() in ("float", "double")
    return (
        f"isnull(nanvl({quoted(name)}, NULL))"
        if is_float
        else f"isnull({quoted(name)})"
    )


def count_missing_values(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Count the null or NaN values in each row across the given columns."""
    flags = ", ".join(is_missing_sql(rows, name) for name in columns)
    return F.expr(f"size(array_remove(array(false, {flags}), false))")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def deterministic_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Hash the seed, salt and row key to a uniform value in [0, 1).

    Unlike ``rand``, this does not depend on row order or partitioning, so task retries and
    reruns produce the same values. Different salts produce independent values.
    """
    row_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(row_hash, 11) / float(2**53)


def category_text(name: str) -> Column:
    """Cast a column to its string key in the category mapping, using ``NULL_CATEGORY`` for null."""
    return F.expr(f"coalesce(string({quoted(name)}), '{NULL_CATEGORY}')")


def binary_label(text: Column | str, positive_label: str) -> Column:
    """Return 1 if the trimmed text equals ``positive_label``, null if it is null, otherwise 0."""
    stripped = F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")
    return (stripped == positive_label).cast("int")


def is_date_sharded(name: Column | str) -> Column:
    """Check whether a table name ends in eight digits, the suffix of a date-sharded table."""
    return F.regexp_like(name, F.lit(r"[0-9]{8}\z"))


def parse_string_list(text: Column | str) -> Column:
    """Parse a JSON string array. Other input, including numeric arrays, yields an empty array."""
    parsed = F.when(
        F.regexp_like(text, F.lit(_JSON_LIST)), F.from_json(text, "array<string>")
    )
    return F.coalesce(parsed, F.array().cast("array<string>"))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles in element order."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def inner_product(left: str, right: str) -> Column:
    """Compute the inner product of two array columns in double precision.

    Uses a loop because the generated code for an unrolled sum is too large for the JIT compiler.
    """
    return array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))
