"""The generic join: two tables, column comparisons combined with AND, any Spark join type.

The physical strategy is left to Catalyst, and skewed keys to adaptive execution,
which splits their partitions at run time (``spark.sql.adaptive.skewJoin.enabled``,
on by default; keep it on for these joins).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
# Comparison operators accepted in join conditions, mapped to Column methods.
_COMPARISONS = {
    "==": lambda a, b: a == b,
    "=": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "<>": lambda a, b: a != b,
    "<": lambda a, b: a < b,
    "<=": lambda a, b: a <= b,
    ">": lambda a, b: a > b,
    ">=": lambda a, b: a >= b,
    "<=>": lambda a, b: a.eqNullSafe(b),
}

_JOIN_TYPES = {
    "inner": "inner",
    "left": "left",
    "left_outer": "left",
    "leftouter": "left",
    "right": "right",
    "right_outer": "right",
    "rightouter": "right",
    "full": "full",
    "outer": "full",
    "full_outer": "full",
    "fullouter": "full",
    "left_semi": "left_semi",
    "semi": "left_semi",
    "leftsemi": "left_semi",
    "left_anti": "left_anti",
    "anti": "left_anti",
    "leftanti": "left_anti",
}


def _normalise_conditions(conditions) -> list[tuple[str, str, str]]:
    out = []
    for cond in conditions:
        if isinstance(cond, Mapping):
            op = cond.get("operator")
            if not op:
                continue  # an entry without an operator adds no condition
            out.append((cond["parentKey"], op, cond["childKey"]))
        else:
            parent, op, child = cond
            if not op:
                continue
            out.append((parent, op, child))
    if not out:
        raise ValueError(f"a join needs at least one comparison with an operator; got {list(conditions)!r}")
    for _, op, _ in out:
        if op not in _COMPARISONS:
            raise ValueError(f"unsupported join operator {op!r}; expected one of {sorted(_COMPARISONS)}")
    return out


def _is_star(columns: Sequence[str] | None) -> bool:
    return columns is None or (len(columns) == 1 and columns[0] == "*")


def join_tables(
    parent: DataFrame,
    child: DataFrame,
    conditions,
    how: str = "inner",
    parent_columns: Sequence[str] | None = ("*",),
    child_columns: Sequence[str] | None = ("*",),
    suffix: str = "_right",
) -> DataFrame:
    """Join ``parent`` and ``child`` on AND-ed column comparisons and project parent then child columns.

    ``conditions`` holds ``(parent_col, op, child_col)`` tuples or dicts with
    ``parentKey``, ``operator`` and ``childKey``; entries without an operator are
    skipped and no condition at all raises ``ValueError``. ``op`` is one of
    ``== = != <> < <= > >= <=>``. Column lists are ``["*"]`` for all columns or
    a list of names; a child column whose name is already taken on the parent side
    gets ``suffix``. Semi and anti joins return parent columns only.
    """
    join_type = _JOIN_TYPES.get(how.lower())
    if join_type is None:
        raise ValueError(f"unsupported join type {how!r}")
    conds = _normalise_conditions(conditions)
    p = parent.alias("parent")
    c = child.alias("child")
    predicate = reduce(
        and_, [_COMPARISONS[op](F.col(f"parent.{a}"), F.col(f"child.{b}")) for a, op, b in conds]
    )
    joined = p.join(c, predicate, join_type)

    p_cols = list(parent.columns) if _is_star(parent_columns) else list(parent_columns)
    if join_type in ("left_semi", "left_anti"):
        if not _is_star(child_columns) and child_columns:
            raise ValueError("semi and anti joins return parent columns only; pass an empty child column list")
        return joined.select(*[F.col(f"parent.{x}").alias(x) for x in p_cols])
    c_cols = list(child.columns) if _is_star(child_columns) else list(child_columns or [])
    taken = set(p_cols)
    selected: list[Column] = [F.col(f"parent.{x}").alias(x) for x in p_cols]
    for x in c_cols:
        name = x
        while name in taken:
            name = f"{name}{suffix}"
        taken.add(name)
        selected.append(F.col(f"child.{x}").alias(name))
    return joined.select(*selected)
