"""Normalization of codes and keys that source systems format inconsistently."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxloom.functions.columns import ColumnOrName

PACK_CODE_LENGTH = 11


def clean(column: ColumnOrName) -> Column:
    """Uppercase and trim trailing spaces to match how the source systems compare strings."""
    return F.upper(F.rtrim(column))


def cleaned(*column_names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that applies :func:`clean` to each named column."""
    return {name: clean(name) for name in column_names}


def is_missing(column: ColumnOrName) -> Column:
    """Return true for null, empty or space-only strings. The result is never null."""
    return F.coalesce(F.rtrim(column), F.lit("")) == ""


def fully_matches(column: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return F.regexp_like(column, F.lit(rf"\A(?:{pattern})\z"))


def zero_pad(column: ColumnOrName, width: int) -> Column:
    """Left-pad a key with zeros to ``width``.

    Longer keys become null, since truncating them as ``lpad`` does would match the wrong product.
    """
    return F.when(F.length(column) <= width, F.lpad(column, width, "0"))


def pack_code(column: ColumnOrName, *, strip_hyphens: bool = False) -> Column:
    """Normalize a pack code to 11 characters by zero-padding or truncating on the left."""
    code = F.replace(column, F.lit("-")) if strip_hyphens else column
    padding = F.lit("0" * (PACK_CODE_LENGTH - 1))
    return F.substring(F.concat(padding, code), -PACK_CODE_LENGTH, PACK_CODE_LENGTH)


def last_name_part(column: ColumnOrName) -> Column:
    """Extract the table name from a qualified name such as ``[landing].[dbo].[orders]``."""
    return F.translate(F.substring_index(column, ".", -1), "[]", "")


def fingerprint(column_names: Sequence[str], separator: str = "") -> Column:
    """Return a case-insensitive SHA-256 hex digest of the concatenated string columns.

    Nulls are treated as empty strings. Without a separator, shifting text between adjacent
    columns does not change the hash.
    """
    fields = (
        [F.expr(f"coalesce(`{name}`, '')") for name in column_names]
        if separator
        else column_names
    )
    return F.sha2(F.upper(F.concat_ws(separator, *fields)), 256)
