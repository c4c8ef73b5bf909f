"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a column in one
final aggregation buffer, which does not survive billions of distinct values.
Here each wanted order statistic is found by narrowing a value bracket:

1. one pass computes the non-null count and an approximate sketch
   (``percentile_approx``) of every column, giving a bracket around each
   wanted rank;
2. one pass counts, per bracket, the values below it and inside it, which
   proves (or disproves, then the bracket widens to the column's range) that
   the rank lies inside;
3. while a bracket still holds more than ``collect_limit`` values, one pass
   builds a fine histogram of the bracketed values and keeps the bin holding
   the rank, shrunk to the smallest and largest value in it;
4. the few values left in each bracket are gathered and sorted.

Only counts, a few thousand bin counts and at most ``collect_limit`` values
per bracket reach the driver.  Quantiles interpolate linearly between the
order statistics at 0-based positions floor((n-1)p) and the next one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10000
HIST_BINS = 4096
COLLECT_LIMIT = 50000


def _rank_targets(n: int, probs: Sequence[float]) -> dict[float, tuple[int, int, float]]:
    out = {}
    for p in probs:
        pos = (n - 1) * float(p)
        lo = int(math.floor(pos))
        hi = min(lo + 1, n - 1)
        out[p] = (lo, hi, pos - lo)
    return out


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    collect_limit: int = COLLECT_LIMIT,
    accuracy: int = SKETCH_ACCURACY,
    stored: bool = False,
) -> dict[str, dict[float, float | None]]:
    """Exact linearly interpolated quantiles of each column over its non-null values.

    ``stored`` says that ``df`` is a written table or a checkpoint, which the passes can read as it is.
    """
    cols = list(columns)
    vals = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    # every pass below reads the same narrow projection, so it is written once
    vals = vals if stored else vals.checkpoint(eager=True)
    eps = 3.0 / accuracy
    sketch_probs = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-eps, eps)})
    first = vals.agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)],
        *[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(c, sketch_probs, accuracy).alias(f"q_{i}") for i, c in enumerate(cols)],
    ).first()

    # brackets: (column index, rank) -> [lo, hi]
    counts = {i: first[f"n_{i}"] for i in range(len(cols))}
    targets = {}
    brackets = {}
    for i in range(len(cols)):
        n = counts[i]
        if not n:
            continue
        targets[i] = _rank_targets(n, probs)
        approx = dict(zip(sketch_probs, first[f"q_{i}"]))
        for p, (r_lo, r_hi, _) in targets[i].items():
            lo = approx[min(1.0, max(0.0, p - eps))]
            hi = approx[min(1.0, max(0.0, p + eps))]
            for r in (r_lo, r_hi):
                brackets[(i, r)] = [lo, hi]

    below, inside = _count_brackets(vals, cols, brackets)
    missed = {k: [first[f"lo_{k[0]}"], first[f"hi_{k[0]}"]] for k in brackets if not below[k] <= k[1] < below[k] + inside[k]}
    if missed:
        brackets.update(missed)
        for known, new in zip((below, inside), _count_brackets(vals, cols, missed)):
            known.update(new)

    while True:
        wide = {k: b for k, b in brackets.items() if inside[k] > collect_limit and b[0] < b[1]}
        if not wide:
            break
        _narrow(vals, cols, wide, below, inside)
        brackets.update(wide)

    order_stats = _gather(vals, cols, brackets, below)
    out: dict[str, dict[float, float | None]] = {}
    for i, c in enumerate(cols):
        if i not in targets:
            out[c] = {p: None for p in probs}
            continue
        res = {}
        for p, (r_lo, r_hi, frac) in targets[i].items():
            a, b = order_stats[(i, r_lo)], order_stats[(i, r_hi)]
            res[p] = a if frac == 0 else a + frac * (b - a)
        out[c] = res
    return out


def _count_brackets(vals: DataFrame, cols, brackets):
    keys = list(brackets)
    if not keys:
        return {}, {}
    exprs = []
    for j, (i, _) in enumerate(keys):
        lo, hi = brackets[keys[j]]
        c = F.col(cols[i])
        exprs.append(F.count_if(c < F.lit(lo)).alias(f"b_{j}"))
        exprs.append(F.count_if((c >= F.lit(lo)) & (c <= F.lit(hi))).alias(f"i_{j}"))
    row = vals.agg(*exprs).first()
    below = {k: row[f"b_{j}"] for j, k in enumerate(keys)}
    inside = {k: row[f"i_{j}"] for j, k in enumerate(keys)}
    return below, inside


def _long_in_brackets(vals: DataFrame, cols, brackets):
    """Rows (key index, value) for every value inside one of the brackets of its column."""
    keys = list(brackets)
    structs = []
    for j, (i, _) in enumerate(keys):
        lo, hi = brackets[keys[j]]
        c = F.col(cols[i])
        structs.append(F.when((c >= F.lit(lo)) & (c <= F.lit(hi)), F.struct(F.lit(j).alias("k"), c.alias("v"))))
    arr = F.filter(F.array(*structs), lambda s: s.isNotNull())
    return keys, vals.select(F.explode(arr).alias("s")).select("s.k", "s.v")


def _narrow(vals: DataFrame, cols, wide, below, inside):
    keys, long = _long_in_brackets(vals, cols, wide)
    widths = [(wide[k][1] - wide[k][0]) / HIST_BINS for k in keys]
    lo_of = F.element_at(F.array(*[F.lit(float(wide[k][0])) for k in keys]), F.col("k") + 1)
    w_of = F.element_at(F.array(*[F.lit(float(w)) for w in widths]), F.col("k") + 1)
    b = F.least(F.floor((F.col("v") - lo_of) / w_of), F.lit(HIST_BINS - 1)).cast("int")
    hist = long.groupBy("k", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx")
    )
    per_key: dict[int, list] = {}
    for row in hist.collect():
        per_key.setdefault(row["k"], []).append(row)
    for j, key in enumerate(keys):
        i, r = key
        run = below[key]
        for row in sorted(per_key.get(j, []), key=lambda x: x["bin"]):
            if run + row["n"] > r:
                wide[key] = [row["mn"], row["mx"]]
                below[key] = run
                inside[key] = row["n"]
                break
            run += row["n"]


def _gather(vals: DataFrame, cols, brackets, below):
    """The order statistic of every bracket: its single value, or a sort of the few inside."""
    found = {k: b[0] for k, b in brackets.items() if b[0] == b[1]}
    rest = {k: b for k, b in brackets.items() if b[0] != b[1]}
    if not rest:
        return found
    keys, long = _long_in_brackets(vals, cols, rest)
    lists = long.groupBy("k").agg(F.sort_array(F.collect_list("v")).alias("vs")).collect()
    got = {row["k"]: row["vs"] for row in lists}
    for j, key in enumerate(keys):
        found[key] = got[j][key[1] - below[key]]
    return found
