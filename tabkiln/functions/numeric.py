"""SQL expressions for binning, deterministic random numbers and the logistic function."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from tabkiln.functions import sql

# Prevents rounding errors from assigning a value on a bin edge to the lower bin.
EDGE_TOLERANCE = 1e-9

# The probability that a row's bootstrap count would exceed this cap is below 1e-10.
MAX_BOOTSTRAP_COUNT = 12


def equal_width_bin(value: str, low: str, high: str, num_bins: int) -> str:
    """Build SQL for the 0-based equal-width bin index. The last bin includes `high`; `low == high` gives bin 0."""
    bin_expr = f"floor({num_bins} * ({value} - {low}) / ({high} - {low}) + {sql.literal(EDGE_TOLERANCE)})"
    return (
        f"CAST(CASE WHEN {value} IS NULL THEN NULL WHEN {high} = {low} THEN 0 "
        f"ELSE least({num_bins - 1}, {bin_expr}) END AS INT)"
    )


def uniform_draw(key_cols: Sequence[str], seed: int, salt: str) -> str:
    """Build SQL that hashes the key columns to a uniform value in [0, 1).

    The result is unaffected by row order, partitioning and task retries. Different salts give independent values.
    """
    hash_expr = f"xxhash64({sql.literal(f'{salt}:{seed}')}, {', '.join(map(sql.ident, key_cols))})"
    return f"(shiftrightunsigned({hash_expr}, 11) * {sql.literal(2.0**-53)})"


def bootstrap_count(key_cols: Sequence[str], seed: int, salt: str) -> str:
    """Build SQL for the number of times a row appears in a full-size bootstrap sample, drawn from Poisson(1)."""
    uniform = uniform_draw(key_cols, seed, salt)
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(MAX_BOOTSTRAP_COUNT)
    )
    cases = " ".join(
        f"WHEN {uniform} < {sql.literal(threshold)} THEN {count}"
        for count, threshold in enumerate(cdf)
    )
    return f"CASE {cases} ELSE {MAX_BOOTSTRAP_COUNT} END"


def fingerprint(array_expr: str) -> str:
    """Build SQL that hashes an array at float precision to ignore run-to-run rounding noise in computed means."""
    # Shift values away from zero, where even a float would preserve tiny rounding errors.
    return f"xxhash64(transform({array_expr}, v -> coalesce(CAST(v + 0.00123D AS FLOAT), 0F)))"


def sigmoid(margin: str) -> str:
    return f"(1D / (1D + exp(-({margin}))))"
