"""Hash-based pseudonymisation of identifiers."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, expr, sha2


def salted_hash(spark: SparkSession, column: str, salt: str) -> Column:
    """Return the lower-case hex SHA-256 of ``identifier||salt``, aliased as ``hash_<column>``.

    The salt is passed as a scalar subquery over a one-row table. A literal would appear in every
    query plan and leak into event logs and error messages.
    """
    if not salt:
        raise ValueError(
            "a salt is required: unsalted phone numbers are found by enumeration"
        )
    suffix = spark.createDataFrame(pa.table({"suffix": [f"||{salt}"]})).scalar()
    return sha2(concat(expr(f"string({column})"), suffix), 256).alias(f"hash_{column}")


def unsalted_hash(column: str) -> Column:
    """Return the hex SHA-256 of the identifier, for systems that only accept unsalted hashes."""
    return expr(f"sha2(string({column}), 256) AS hash_{column}")
