"""Deterministic, hash-based pseudorandom numbers.

Each value depends only on its seed, salt and key columns. Unlike ``rand``, results are therefore
stable across repartitioning, micro-batches and task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_STEPS = 2**52


def seeded_randint(
    upper_bound: Column | int, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return F.pmod(F.xxhash64(F.lit(f"{seed}:{salt}"), *key_cols), F.lit(upper_bound))


def seeded_uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in the open interval ``(0, 1)``."""
    return (
        seeded_randint(_FRACTION_STEPS, seed, salt, *key_cols) + 0.5
    ) / _FRACTION_STEPS
