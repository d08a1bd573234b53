"""Model for predicting update installation failures per device."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muster.functions.logic import total
from muster.functions.text import name_key
from muster.functions.update_codes import is_required
from muster.operators.catalog import with_state_flags
from muster.scaling.joins import broadcast_if_small

# All features are categorical. Hashing them into a fixed-size vector handles unseen values.
FEATURES = ["os_name", "client_version", "last_evaluation", "update_kind", "update_key"]
N_HASHED_FEATURES = 2**15

# Variance of the Gaussian prior on the coefficients. L2 regularization weakens with more examples.
PRIOR_VARIANCE = 0.25


def build_failure_examples(
    update_status: DataFrame,
    code_names: DataFrame,
    devices: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Return the last change time, failure label and features per device and required update."""
    labeled_updates = (
        with_state_flags(update_status.where(is_required()), code_names)
        .groupBy("device_id", "update_id")
        .agg(
            F.max("changed_at").alias("changed_at"),
            F.bool_or("is_failure").alias("failed"),
        )
        .where(F.col("changed_at").isNotNull())
    )
    device_features = devices.select(
        "device_id",
        name_key("os_name").alias("os_name"),
        "client_version",
        F.col("last_evaluation").cast("string"),
    )
    # The first word of the title identifies the update type.
    update_features = catalog.select(
        F.col("item_id").alias("update_id"),
        F.lower(F.regexp_substr("title", F.lit(r"\p{L}+"))).alias("update_kind"),
        F.col("item_uid").alias("update_key"),
    )
    return labeled_updates.join(device_features, "device_id", "left").join(
        broadcast_if_small(update_features), "update_id", "left"
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression, or return a constant failure-rate model if a class is missing.

    Identical examples are aggregated into one weighted row, so each iteration scales with the
    number of distinct feature combinations rather than the fleet size.
    """
    weighted = examples.groupBy(
        *FEATURES, F.col("failed").cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    weighted.persist()
    try:
        n_examples, n_failed = weighted.agg(
            total("weight"), total("weight", F.col("label") == 1)
        ).first()
        if n_failed in (0, n_examples):
            rate = float(n_failed > 0)
            constant_scorer = SQLTransformer(
                statement=f"SELECT *, {rate}D AS failure_score FROM __THIS__"
            )
            return PipelineModel([constant_scorer])
        hasher = FeatureHasher(inputCols=FEATURES, outputCol="features")
        regression = LogisticRegression(
            weightCol="weight",
            regParam=1 / (PRIOR_VARIANCE * n_examples),
            standardization=False,
            maxIter=100,
            tol=1e-4,
        )
        return Pipeline(
            stages=[hasher.setNumFeatures(N_HASHED_FEATURES), regression]
        ).fit(weighted)
    finally:
        weighted.unpersist()


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's label and predicted failure probability, ``failure_score``."""
    scored = model.transform(examples)
    if "probability" in scored.columns:
        scored = scored.withColumn(
            "failure_score", vector_to_array(F.col("probability"))[1]
        )
    return scored.select("device_id", "update_id", "failed", "failure_score")


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics. ``auc`` is null unless both classes are present."""
    label = F.col("failed").cast("double")
    score_counts = scores.groupBy("failure_score", label.alias("label")).agg(
        F.count("*").alias("n")
    )
    auc = None
    if scores.select("failed").distinct().count() == 2:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="failure_score", weightCol="n"
        )
        auc = evaluator.evaluate(score_counts)
    return scores.agg(
        F.count("*").alias("n_examples"),
        F.count_if("failed").alias("n_failed"),
        F.lit(auc).cast("double").alias("auc"),
        F.avg((F.col("failure_score") - label) ** 2).alias("brier_score"),
    )
