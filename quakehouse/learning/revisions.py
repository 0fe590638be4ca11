"""Predict the probability of a magnitude revision from an event's first report."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.classes import magnitude_valid
from quakehouse.models.history import get_first_and_latest_readings
from quakehouse.operators.frames import create_local_df

# Placeholder depth that feeds assign to events that have not been accurately located yet.
PROVISIONAL_DEPTH_KM = 10.0

# The magnitude feature is centered on this value and rounded to one decimal place.
_TYPICAL_MAGNITUDE = 4.0
_FEATURES = ("magnitude_excess", "provisional_depth", "unknown_depth")


def build_revision_examples(records: DataFrame) -> DataFrame:
    """Build one example per event with a valid first magnitude, with first-report features only."""
    magnitude = F.col("first.magnitude")
    depth = F.col("first.depth_km")
    return (
        get_first_and_latest_readings(records)
        .where(magnitude_valid(magnitude))
        .select(
            "event_id",
            F.col("first.ingestion_time").alias("first_seen"),
            magnitude.alias("first_magnitude"),
            (F.col("latest.magnitude") != magnitude).alias("was_revised"),
            F.round(magnitude - _TYPICAL_MAGNITUDE, 1).alias("magnitude_excess"),
            depth.eqNullSafe(PROVISIONAL_DEPTH_KM)
            .cast("double")
            .alias("provisional_depth"),
            depth.isNull().cast("double").alias("unknown_depth"),
        )
    )


@dataclass(frozen=True)
class RevisionModel:
    """Logistic regression model for magnitude revisions."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> "RevisionModel":
        """Fit on distinct examples weighted by count, which is equivalent to fitting on all rows.

        A pseudo-count of 0.5 is added per label so that the fit works even if a label is absent.
        """
        pseudo_counts = [(*[0.0] * len(_FEATURES), label, 0.5) for label in (0.0, 1.0)]
        features = array_to_vector(F.array(*_FEATURES))
        counts = _count_examples(examples, pseudo_counts).withColumn(
            "features", features
        )
        model = LogisticRegression(weightCol="examples", regParam=1e-4, tol=1e-5).fit(
            counts
        )
        return cls(
            model.intercept, dict(zip(_FEATURES, model.coefficients.toArray().tolist()))
        )

    def probability(self) -> Column:
        """Return the predicted revision probability."""
        logit = sum(
            (F.col(name) * w for name, w in self.weights.items()), F.lit(self.intercept)
        )
        return 1 / (1 + F.exp(-logit))

    def quality(self, examples: DataFrame) -> dict[str, float | None]:
        """Return the ROC AUC, mean predicted probability and observed revision rate."""
        scored = _count_examples(examples).withColumn("probability", self.probability())
        metrics = scored.agg(
            *[
                (F.sum(F.col(column) * F.col("examples")) / F.sum("examples")).alias(
                    name
                )
                for name, column in (
                    ("mean_probability", "probability"),
                    ("revised_share", "label"),
                )
            ]
        ).first()
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", weightCol="examples", numBins=0
        )
        has_both_labels = metrics.revised_share not in (None, 0.0, 1.0)
        roc_auc = evaluator.evaluate(scored) if has_both_labels else None
        return {"roc_area": roc_auc, **metrics.asDict()}


def _count_examples(
    examples: DataFrame, extra_rows: list[tuple] | None = None
) -> DataFrame:
    """Count ``examples`` by features and label. The result has at most a few hundred rows."""
    counts = examples.groupBy(
        *_FEATURES, F.col("was_revised").cast("double").alias("label")
    ).agg(F.count("*").cast("double").alias("examples"))
    rows = [*sorted(counts.collect()), *(extra_rows or [])]
    return create_local_df(examples.sparkSession, rows, counts.schema).coalesce(1)
