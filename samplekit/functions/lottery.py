"""Random orders that depend only on a row's key and a seed.

``rand()`` changes with the partitioning and can change when a lost task is rerun. A hash of the
key cannot, so a draw is repeatable on any cluster and after any failure.
"""

from dataclasses import dataclass

from samplekit.functions.sql import literal


@dataclass(frozen=True)
class SamplingOrder:
    """Rows are drawn by ascending ``ticket``, then ``key``.

    ``position`` maps the ticket, keeping its order, to a uniform number in [0, 1).
    """

    key: str
    ticket: str
    position: str


def seeded_sampling_order(key: str, seed: str | int) -> SamplingOrder:
    """A fast lottery; different seeds give independent orders."""
    ticket = f"shiftrightunsigned(xxhash64({literal(str(seed))}, {key}), 11)"
    return SamplingOrder(key, ticket, f"({ticket} / {literal(2.0**53)})")


def sha256_sampling_order(key: str, seed: str | int) -> SamplingOrder:
    """A lottery that anyone can recompute: the hex SHA-256 of ``key||seed``."""
    ticket = f"sha2(concat({key}, {literal(f'||{seed}')}), 256)"
    position = f"(bigint(conv(left({ticket}, 13), 16, 10)) / {literal(16.0**13)})"
    return SamplingOrder(key, ticket, position)
