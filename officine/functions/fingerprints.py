"""Hash fingerprints for comparing rows and sets without shuffling their contents.

A fingerprint consists of three 64-bit hashes. Equal inputs have equal fingerprints, and the collision probability is
negligible even across trillions of inputs. The hashes are not designed to resist deliberate collisions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct


def _build_hash_exprs(columns: tuple[str, ...]) -> list[str]:
    # Hash functions skip nulls, so hash a null flag alongside each value.
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
    return [f"xxhash64({seed}, {hash_args})" for seed in range(3)]


def row_fingerprint(*columns: str) -> Column:
    """Return a fixed-size fingerprint of the given columns. Null and the empty string hash differently."""
    return struct(*map(expr, _build_hash_exprs(columns)))


def set_fingerprint(*columns: str) -> Column:
    """Aggregate distinct rows into a fingerprint. It is order-independent, which allows partial aggregation."""
    return struct(
        *(expr(f"bit_xor({hash_expr})") for hash_expr in _build_hash_exprs(columns))
    )
