"""Checksums for comparing table contents regardless of storage location or row order."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_checksum_cache: dict[str, str] = {}


def checksum(table: DataFrame) -> str:
    """Return the row count and the sum of the row hashes, computed in one scan without shuffling the rows."""
    row_count, hash_sum = table.select(
        F.count("*"), F.sum(row_hash(table).cast("decimal(38)"))
    ).first()
    return f"{row_count}:{hash_sum or 0}"


def row_hash(table: DataFrame) -> Column:
    """Return a 64-bit hash of all columns.

    Spark's hash functions skip nulls and flatten nested arrays, so they cannot tell which column holds a value,
    or distinguish a polygon's hole from an island. Null flags and array lengths are therefore hashed as well.
    """
    exprs = []
    for field in sorted(table.schema, key=lambda field: field.name):
        column = _quote_identifier(field.name)
        exprs += [
            column,
            f"isnull({column})",
            *_array_length_exprs(column, field.dataType),
        ]
    return F.expr(f"xxhash64({', '.join(exprs)})")


def _array_length_exprs(value: str, data_type: DataType) -> list[str]:
    if isinstance(data_type, StructType):
        return [
            expr
            for field in data_type
            for expr in _array_length_exprs(
                f"{value}.{_quote_identifier(field.name)}", field.dataType
            )
        ]
    if isinstance(data_type, ArrayType):
        nested_exprs = (
            f"transform({value}, item -> {expr})"
            for expr in _array_length_exprs("item", data_type.elementType)
        )
        return [f"nvl(array_size({value}), -1)", *nested_exprs]
    return []


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


class Identity(NamedTuple):
    """Identifies a table snapshot by the fingerprint of its `files` and the checksum of its `rows`."""

    files: str
    rows: str

    @classmethod
    def of(cls, fingerprint: str, read_table: Callable[[], DataFrame]) -> "Identity":
        """Compute a table's identity, scanning the same files only once per application.

        An empty fingerprint (no files) gives an empty checksum.
        """
        if fingerprint not in _checksum_cache:
            _checksum_cache[fingerprint] = checksum(read_table()) if fingerprint else ""
        return cls(fingerprint, _checksum_cache[fingerprint])

    def still_describes(
        self, fingerprint: str, read_table: Callable[[], DataFrame]
    ) -> bool:
        """Return whether the table's contents are unchanged.

        Files are not read if the fingerprint matches. Copied, touched or rewritten files are compared by checksum.
        """
        return (
            fingerprint == self.files
            or self.of(fingerprint, read_table).rows == self.rows
        )
