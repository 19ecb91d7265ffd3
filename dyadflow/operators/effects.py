"""Effects of a category on a number, with a second category held equal, by
least squares.

The model is a formula, ``number ~ category + control``.  Sums per pair of
categories hold all that it needs, so events are read once.  The category may have any
number of levels: each is solved for in terms of the control's effects, which
leaves one small system of equations with a row per level of the control.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadflow.functions.distributions import t_pvalue
from dyadflow.session import ensure_checkpoint_dir

#: The control's levels are solved for together, in one matrix.
MAX_CONTROL_LEVELS = 2000
#: A sum of squared errors below this share of the sum of squares is rounding, not error.
ROUNDING = 1e-20


def _groups(shared: np.ndarray) -> np.ndarray:
    """The least level that each level is connected with, by a matrix of what levels have in common."""
    group = np.arange(len(shared))
    while True:
        least = np.where(shared > 0, group, len(shared)).min(axis=1, initial=len(shared))
        least = np.minimum(group, least)
        if (least == group).all():
            return group
        group = least


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each level of the category adds to the equations: i, j, shared events, and for j = -1 the right side."""
    for batch in batches:
        parts = []
        for i, n, mean in zip(batch["i"], batch["n"], batch["mean"]):
            n = n.astype(float)
            i = i.astype(np.int64)
            own = n * (mean - (n @ mean) / n.sum())
            parts.append((np.repeat(i, len(i)), np.tile(i, len(i)), np.outer(n, n).ravel() / n.sum()))
            parts.append((i, np.full(len(i), -1), own))
        if parts:
            i, j, value = map(np.concatenate, zip(*parts))
            yield pd.DataFrame({"i": i, "j": j, "value": value}).groupby(["i", "j"], as_index=False).sum()


def category_effects(df: DataFrame, formula: str) -> DataFrame:
    """One row per level of the category: its rows, and its effect against that of the level with most rows.

    Columns: the category, ``events, effect, std_error, p_value`` (two-sided, Student's
    t).  Rows with a NULL, or a number that is NaN, are left out.  The reference level, of
    equal ones the first by name, has effect 0 and no error.  Levels that share no level of the
    control with it, not even through others, have no effect; without spare rows or
    errors of the fit, there is no std_error.
    """
    match = re.fullmatch(r"\s*(\w+)\s*~\s*(\w+)\s*\+\s*(\w+)\s*", formula)
    if not match:
        raise ValueError(f"not a formula of the form 'number ~ category + control': {formula!r}")
    number, category, control = match.groups()
    ensure_checkpoint_dir(df.sparkSession)
    y = F.col(number).cast("double")
    rows = df.select(F.col(category).alias("level"), F.col(control).alias("control"), y.alias("y")).dropna()
    sums = rows.groupBy("level", "control").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("var")).checkpoint()
    controls = sums.groupBy("control").agg(F.sum("n").alias("n")).orderBy("control").limit(MAX_CONTROL_LEVELS + 1).collect()
    if len(controls) > MAX_CONTROL_LEVELS:
        raise ValueError(f"{control} has more than {MAX_CONTROL_LEVELS} levels; put the category with fewer levels last")
    number_of = df.sparkSession.createDataFrame([(r["control"], i) for i, r in enumerate(controls)], "control string, i int")
    listed = sums.withColumn("control", F.col("control").cast("string")).join(F.broadcast(number_of), "control")
    levels = listed.groupBy("level").agg(F.sort_array(F.collect_list(F.struct("i", "n", "mean", "var"))).alias("c")).select("level", "c.i", "c.n", "c.mean", "c.var").checkpoint()

    size = len(controls)
    shared, right = np.zeros((size, size)), np.zeros(size)
    for i, j, value in levels.select("i", "n", "mean").mapInPandas(_sums, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).collect():
        if j < 0:
            right[i] = value
        else:
            shared[i, j] = value
    group = _groups(shared)
    system = np.diag([float(r["n"]) for r in controls]) - shared
    # effects within a group are known up to a constant; a constant sum makes them unique
    inverse = np.linalg.inv(system + (group[:, None] == group) * max(1.0, system.max(initial=0.0)) / max(1, size)) if size else system
    effects = inverse @ right
    rank = lambda count: count + size - len(np.unique(group))

    found = levels.select("level", F.aggregate("n", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("events"))
    first = found.orderBy(F.desc("events"), "level").first()
    if first is None:
        none = F.lit(None).cast("double")
        return found.select(F.col("level").alias(category), "events", none.alias("effect"), none.alias("std_error"), none.alias("p_value"))
    base = levels.where(F.col("level") == F.lit(first["level"])).first()

    def place(i: np.ndarray, n: np.ndarray, mean: np.ndarray) -> tuple[np.ndarray, float]:
        share = np.zeros(size)
        share[i] = np.asarray(n, float) / np.sum(n)
        return share, float(share[i] @ (mean - effects[i]))

    base_share, base_effect = place(np.array(base["i"]), np.array(base["n"]), np.array(base["mean"]))
    base_group, base_events = group[base["i"][0]], first["events"]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for level, i, n, mean, var in zip(batch["level"], batch["i"], batch["n"], batch["mean"], batch["var"]):
                share, effect = place(i, n, mean)
                apart = share - base_share
                known = group[i[0]] == base_group
                error = float(n @ (var + (mean - effect - effects[i]) ** 2))
                out.append((level, int(n.sum()), effect - base_effect if known else None, 1 / n.sum() + 1 / base_events + apart @ inverse @ apart, error, float(n @ (var + mean**2))))
            yield pd.DataFrame(out, columns=["level", "events", "effect", "factor", "error", "square"])

    kind = levels.schema["level"].dataType.simpleString()
    solved = levels.mapInPandas(solve, f"level {kind}, events bigint, effect double, factor double, error double, square double").checkpoint()
    total = solved.agg(F.count(F.lit(1)).alias("levels"), F.sum("events").alias("events"), F.sum("error").alias("error"), F.sum("square").alias("square")).first()
    spare = total["events"] - rank(total["levels"])
    noise = total["error"] / spare if spare > 0 and total["error"] > ROUNDING * total["square"] else None
    is_base = F.col("level") == F.lit(first["level"])
    error = F.when(~is_base & F.col("effect").isNotNull(), F.sqrt(F.col("factor") * F.lit(noise).cast("double")))
    with_error = solved.select("level", "events", F.when(is_base, 0.0).otherwise(F.col("effect")).alias("effect"), error.alias("std_error"))
    p = F.when(F.col("std_error").isNotNull(), t_pvalue(F.col("effect") / F.col("std_error"), F.lit(float(spare))))
    return with_error.select(F.col("level").alias(category), "events", "effect", "std_error", p.alias("p_value"))
