"""Row fingerprints: SHA-256 hashes that identify rows by their content."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadstead.functions.columns import quoted

DELIMITER = "||"


def _string_cast_exprs(columns: Iterable[str]) -> list[str]:
    return [f"cast({quoted(col_name)} as string)" for col_name in columns]


def concat_row_values(columns: Iterable[str]) -> Column:
    """Concatenate the row's non-null values as strings, in column order, separated by `DELIMITER`."""
    return F.expr(f"concat_ws('{DELIMITER}', {', '.join(_string_cast_exprs(columns))})")


def plain_fingerprint(columns: Iterable[str]) -> Column:
    """Return the lowercase hex SHA-256 of `concat_row_values`, used as the key of the delta targets. Never null.

    Nulls are skipped and delimiters are not escaped, so ("a", null) collides with (null, "a"),
    and ("a||b", null) collides with ("a", "b").
    """
    return F.sha2(concat_row_values(columns), 256)


def nullsafe_fingerprint(columns: Iterable[str]) -> Column:
    """Return the lowercase hex SHA-256 of an unambiguous row encoding: "N" for nulls, "V<length>:<text>" for values."""
    encoded_exprs = [
        f"coalesce(concat('V', length({expr}), ':', {expr}), 'N')"
        for expr in _string_cast_exprs(columns)
    ]
    return F.expr(f"sha2(concat({', '.join(encoded_exprs)}), 256)")


def pack_fingerprint(col_name: str) -> Column:
    """Encode a fingerprint as binary, roughly halving its size, since shuffle compression cannot shrink the hex string.

    A prefix byte flags whether the input was lowercase hex. Other strings are stored verbatim to avoid collisions.
    """
    quoted_col = quoted(col_name)
    is_hex = f"lower(hex(unhex({quoted_col}))) = {quoted_col}"
    return F.expr(
        f"if({is_hex}, concat(x'01', unhex({quoted_col})), concat(x'00', binary({quoted_col})))"
    )


def unpack_fingerprint(col_name: str) -> Column:
    """Decode a column produced by `pack_fingerprint` back to its original string."""
    prefix = f"substr({quoted(col_name)}, 1, 1)"
    payload = f"substr({quoted(col_name)}, 2)"
    return F.expr(f"if({prefix} = x'01', lower(hex({payload})), string({payload}))")


def row_shape(columns: Iterable[str]) -> Column:
    """Return the row's shape: the comma-separated byte lengths of its values, with -1 for null.

    Rows are equal if and only if plain fingerprint and shape both match, so grouping by both avoids shuffling full rows.
    """
    lengths = [
        f"coalesce(octet_length({expr}), -1)" for expr in _string_cast_exprs(columns)
    ]
    return F.expr(f"concat_ws(',', {', '.join(lengths)})")
