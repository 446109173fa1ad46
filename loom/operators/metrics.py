"""Classification metrics as grouped aggregates.

Every row contributes to two classes: its label (support, true positive when
right) and its prediction (predicted count). One ``groupBy`` over those
contributions gives the per-class counts, from which precision, recall and F1
follow; summaries over classes are a second, tiny aggregate. All of it combines
map-side, so a dominant class is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.functions.arrays import cross_entropy


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def class_counts(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``by + [class_id, support, tp, predicted]`` over classes seen as label or prediction."""
    contributions = df.select(
        *by,
        F.explode(
            F.array(
                F.struct(
                    F.col(label).alias("class_id"),
                    F.lit(1).alias("support"),
                    (F.col(label) == F.col(prediction)).cast("int").alias("tp"),
                    F.lit(0).alias("predicted"),
                ),
                F.struct(
                    F.col(prediction).alias("class_id"),
                    F.lit(0).alias("support"),
                    F.lit(0).alias("tp"),
                    F.lit(1).alias("predicted"),
                ),
            )
        ).alias("x"),
    )
    return contributions.groupBy(*by, F.col("x.class_id").alias("class_id")).agg(
        F.sum("x.support").cast("long").alias("support"),
        F.sum("x.tp").cast("long").alias("tp"),
        F.sum("x.predicted").cast("long").alias("predicted"),
    )


def classification_report(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``by + [class_id, precision, recall, f1, support]``; each score 0 on a zero denominator."""
    counts = class_counts(df, by, label, prediction)
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("support"))
    scored = counts.select(*by, "class_id", precision.alias("precision"), recall.alias("recall"), "support", "tp")
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return scored.select(*by, "class_id", "precision", "recall", f1.alias("f1"), "support", "tp")


def summary_metrics(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``by + [n, accuracy, weighted_*, macro_*]`` over the classes seen in each group.

    With no rows (and no grouping) the single result row has ``n = 0`` and null scores.
    """
    report = classification_report(df, by, label, prediction)
    n = F.sum("support")

    def weighted(col: str) -> Column:
        return F.sum(F.col(col) * F.col("support")) / n

    agg = report.groupBy(*by).agg(
        F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        (F.sum("tp") / n).alias("accuracy"),
        weighted("precision").alias("weighted_precision"),
        weighted("recall").alias("weighted_recall"),
        weighted("f1").alias("weighted_f1"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )
    return agg


def confusion_matrix(df: DataFrame, by: list[str], classes: Column, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``by + [label, prediction, n]`` over the full ``classes x classes`` grid, zeros included.

    ``classes`` is the class count of each group (for logits, their length).
    """
    counts = df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n")
    )
    sizes = df.groupBy(*by).agg(F.max(classes).alias("_k"))
    ids = F.sequence(F.lit(0), F.col("_k") - 1)
    grid = sizes.where(F.col("_k") > 0).select(*by, F.explode(ids).alias("label"), F.col("_k")).select(
        *by, "label", F.explode(ids).alias("prediction")
    )
    keys = [*by, "label", "prediction"]
    return grid.join(counts, keys, "full").select(
        *by,
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def mean_cross_entropy(df: DataFrame, scores: str, label: str, weight: str | None = None, ignore: int = -100) -> DataFrame:
    """One row ``(n, loss)``: ``sum(w * -log softmax(scores)[label]) / sum(w)`` over rows whose
    label is not ``ignore`` (all weights 1 without ``weight``)."""
    kept = df.where(F.col(label).isNotNull() & (F.col(label) != ignore))
    w = F.col(weight) if weight else F.lit(1.0)
    nll = cross_entropy(F.col(scores), F.col(label))
    agg = kept.agg(F.count(F.lit(1)).alias("n"), F.sum(w * nll).alias("_num"), F.sum(w).alias("_den"))
    return agg.select(F.col("n").cast("long"), F.when(F.col("_den") > 0, F.col("_num") / F.col("_den")).alias("loss"))
