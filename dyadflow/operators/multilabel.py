"""Evaluation of predictions that are sets of labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def multilabel_scores(rows: DataFrame, predicted: str = "predicted", truth: str = "truth", name: str = "label") -> DataFrame:
    """Precision, recall and f1 of every label, and of all labels together.

    ``name`` is what a label is called: in its column, and in ``scope``.

    ``predicted`` and ``truth`` are lists of text; NULL entries and repeats in
    them do not count, and a NULL list is empty.  The row with ``scope`` 'all'
    also has the Hamming loss and the share of rows whose sets are equal.  Rows
    are read once: each gives one entry per label and one for itself.
    """
    labels = lambda c: F.array_distinct(F.array_compact(F.coalesce(c, F.array().cast("array<string>"))))
    sets = rows.select(labels(predicted).alias("p"), labels(truth).alias("t"))
    equal = (F.size("p") == F.size("t")) & (F.size(F.array_except("p", "t")) == 0)
    entry = lambda label, p, t, row, same: F.struct(label.alias("label"), p.alias("p"), t.alias("t"), row.alias("rows"), same.alias("equal"))
    of_label = F.transform(
        F.array_union("p", "t"), lambda x: entry(x, F.array_contains("p", x).cast("int"), F.array_contains("t", x).cast("int"), F.lit(0), F.lit(0))
    )
    of_row = F.array(entry(F.lit(None).cast("string"), F.lit(0), F.lit(0), F.lit(1), equal.cast("int")))
    p, t = F.col("p"), F.col("t")
    per_label = sets.select(F.inline(F.concat(of_label, of_row))).groupBy("label").agg(
        F.sum(p * t).alias("tp"), F.sum(p * (1 - t)).alias("fp"), F.sum(t * (1 - p)).alias("fn"), F.sum("rows").alias("rows"), F.sum("equal").alias("equal")
    )
    # one row per label from here on
    sums = [F.sum(c).alias(c) for c in ("tp", "fp", "fn", "rows", "equal")]
    known = F.count_if(F.col("tp") + F.col("fn") > 0).alias("labels")
    both = per_label.groupingSets([["label"], []], "label").agg(F.grouping("label").alias("total"), known, *sums)
    tp, fp, fn, total = F.col("tp"), F.col("fp"), F.col("fn"), F.col("total") == 1
    return both.where(total | F.col("label").isNotNull()).select(
        F.when(total, "all").otherwise(name).alias("scope"),
        F.when(total, "").otherwise(F.col("label")).alias(name),
        _share(tp, tp + fp).alias("precision"),
        _share(tp, tp + fn).alias("recall"),
        _share(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.when(total, _share(fp + fn, F.col("rows").cast("double") * F.col("labels"))).alias("hamming_loss"),
        F.when(total, _share(F.col("equal"), F.col("rows"))).alias("subset_accuracy"),
    )
