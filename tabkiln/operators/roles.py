"""Column role inference, so that preprocessing needs no hand-written schema."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, lit, when

from tabkiln.functions import sql
from tabkiln.functions.kinds import get_column_kinds
from tabkiln.functions.times import parse_time
from tabkiln.primitives.summaries import cardinalities, capped_distinct_counts

# Keywords in a column name that mark it as a label or an identifier.
TARGET_KEYWORDS = ("target", "label", "class", "y_")
ID_KEYWORDS = ("id", "key", "index", "uuid")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

MAX_CATEGORY_LENGTH = 100
CATEGORY_DISTINCT_RATIO = 0.05

# Maximum cardinality at which a column of each kind is treated as categorical.
CATEGORY_CARDINALITY_LIMITS = {"number": 10, "string": 20}


def columns_with_roles(roles: Mapping[str, str], *selected_roles: str) -> list[str]:
    """Return the columns that have one of the selected roles, in table order."""
    return [name for name, role in roles.items() if role in selected_roles]


def infer_roles(
    df: DataFrame, overrides: Mapping[str, str] | None = None, by_name: bool = True
) -> dict[str, str]:
    """Infer each column's role: 'target', 'id', 'binary', 'numeric', 'datetime', 'categorical', 'text' or 'other'.

    `overrides` take precedence, followed by substring matches on the column name. These can be false positives
    (`pay_0` matches as a target and `width` as an id), so an explicit target disables target matching and
    `by_name=False` disables all name matching. The remaining roles are inferred from the data.
    """
    overrides = dict(overrides or {})
    column_kinds = get_column_kinds(df)
    infer_target = "target" not in overrides.values()
    name_based_roles = {
        name: _role_by_name(name, infer_target) for name in df.columns if by_name
    }
    roles = {
        name: overrides.get(name) or name_based_roles.get(name) for name in df.columns
    }
    unresolved_cols = [name for name, role in roles.items() if role is None]
    if not unresolved_cols:
        return roles

    n_rows, *content_roles = df.agg(
        count("*"),
        *(_role_by_content(name, column_kinds[name]) for name in unresolved_cols),
    ).first()
    roles |= dict(zip(unresolved_cols, content_roles))
    for name, counts in cardinalities(
        df, [name for name in unresolved_cols if roles[name] is None]
    ).items():
        roles[name] = (
            "categorical"
            if counts.distinct / n_rows < CATEGORY_DISTINCT_RATIO
            else "text"
        )
    return roles


def is_id_name(name: str) -> bool:
    """Check whether a name token is an id keyword, as in `account_id` and `customerID` but not `paid_amount`."""
    return any(
        token.lower() in ID_KEYWORDS for token in NAME_TOKEN_PATTERN.findall(name)
    )


def _role_by_name(name: str, infer_target: bool) -> str | None:
    if infer_target and any(keyword in name.lower() for keyword in TARGET_KEYWORDS):
        return "target"
    return "id" if any(keyword in name.lower() for keyword in ID_KEYWORDS) else None


def _role_by_content(name: str, kind: str) -> Column:
    """Build an aggregate expression that yields the role, or null for short strings, which need a distinct count."""
    if kind == "number":
        return expr(
            f"IF(bool_or({sql.number(name)} NOT IN (0D, 1D)), 'numeric', 'binary')"
        )
    if kind == "string":
        value = sql.col(name)
        is_datetime = count(parse_time(value)) == count(value)
        return when(is_datetime, "datetime").when(
            F.max(length(value)) > MAX_CATEGORY_LENGTH, "text"
        )
    return lit({"boolean": "binary", "timestamp": "datetime"}.get(kind, "other"))


def role_by_cardinality(kind: str, n_distinct: int) -> str:
    """Infer a column's role from its kind and distinct count only."""
    if n_distinct <= CATEGORY_CARDINALITY_LIMITS.get(kind, -1):
        return "categorical"
    return {
        "number": "numeric",
        "string": "text",
        "boolean": "boolean",
        "timestamp": "datetime",
    }.get(kind, "other")


def infer_roles_by_cardinality(df: DataFrame) -> dict[str, str]:
    """Infer roles without using column names: 'numeric', 'categorical', 'text', 'datetime', 'boolean' or 'other'."""
    column_kinds = get_column_kinds(df)
    candidate_cols = [
        name
        for name, kind in column_kinds.items()
        if kind in CATEGORY_CARDINALITY_LIMITS
    ]
    distinct_counts = capped_distinct_counts(
        df, candidate_cols, max(CATEGORY_CARDINALITY_LIMITS.values())
    )
    return {
        name: role_by_cardinality(kind, distinct_counts.get(name, 0))
        for name, kind in column_kinds.items()
    }
