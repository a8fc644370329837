"""Learning which annotated text must be masked, from human labels.

The model is a smoothed per-kind rate: for each normalised text kind, the share of
training annotations labelled sensitive, with add-one (Laplace) smoothing, falling back
to the overall training share for kinds never seen in training.  It is fitted with one
grouped aggregation (integer counts, so the result does not depend on row order or
partitioning) and applied with a broadcast of one row per kind: the number of kinds is
a small closed vocabulary, and its size is checked before broadcasting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.operators.reports import normalized_kind

# Largest kind table applied by broadcast; larger tables are joined with a shuffle.
KIND_BROADCAST_LIMIT = 100_000


def is_test_row(annotation_id: str = "annotation_id") -> F.Column:
    """Held-out rows: every annotation whose id is a multiple of 5."""
    return (F.col(annotation_id) % 5) == 0


def fit_kind_rates(train: DataFrame) -> DataFrame:
    """Per kind: training rows, sensitive rows and the smoothed sensitive probability."""
    return (train.select(normalized_kind().alias("kind"), F.col("is_sensitive").cast("long").alias("y"))
            .groupBy("kind")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("pos"))
            .withColumn("p_kind", (F.col("pos") + 1.0) / (F.col("n") + 2.0)))


def score_annotations(rows: DataFrame, rates: DataFrame, prior: float) -> DataFrame:
    """annotation_id and p_sensitive for each row, from its kind's fitted rate."""
    n_kinds = rates.count()
    table = F.broadcast(rates) if n_kinds <= KIND_BROADCAST_LIMIT else rates
    scored = rows.select("annotation_id", normalized_kind().alias("kind")).join(table, "kind", "left")
    return scored.select("annotation_id",
                         F.coalesce(F.col("p_kind"), F.lit(float(prior))).alias("p_sensitive"))


def sensitive_region_classifier(annotated_regions: DataFrame) -> DataFrame:
    """Fit on training annotations and score the held-out ones: annotation_id, p_sensitive."""
    a = annotated_regions.select("annotation_id", "text_kind", "is_sensitive")
    train = a.where(~is_test_row())
    test = a.where(is_test_row())
    rates = fit_kind_rates(train).cache()
    totals = rates.agg(F.sum("n").alias("n"), F.sum("pos").alias("pos")).first()
    n, pos = (totals["n"] or 0), (totals["pos"] or 0)
    prior = (pos + 1.0) / (n + 2.0)
    return score_annotations(test, rates, prior)
