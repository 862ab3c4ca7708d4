"""Predict which records will fail validation from their source, pickup location and time band."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit

from fareline.functions import clock
from fareline.operators.quantiles import value_counts
from fareline.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ["vendor_id", "store_and_fwd_flag", "pickup_location_id", "band"]

# Precision of the prior on each coefficient: a zone needs dozens of rejects to have a clear effect.
_PRIOR_PRECISION = 8.0


def with_features(trips: DataFrame) -> DataFrame:
    """Add the time band, the only feature that is not already a trip column."""
    return trips.withColumn("band", clock.time_band(hour("pickup_datetime")))


def _to_categorical(df: DataFrame) -> DataFrame:
    """Cast features to strings and fill nulls, which are informative but skipped by the hasher."""
    return df.withColumns(
        {
            name: coalesce(col(name).cast("string"), lit("missing"))
            for name in FEATURE_COLUMNS
        }
    )


def fit(features_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean column ``rejected``.

    All features are categorical, so the solver iterates over counts of their combinations instead
    of individual trips. One pseudo-observation per class keeps the fit defined if either is absent.
    """
    pseudo_counts = features_df.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("rejected"), lit(1).alias("trips")
    )
    observed_counts = materialize(
        value_counts(features_df, *FEATURE_COLUMNS, "rejected")
    )
    training_df = _to_categorical(observed_counts).unionByName(
        pseudo_counts, allowMissingColumns=True
    )
    total_weight = training_df.agg(F.sum("trips")).first()[0]
    if observed_counts.isEmpty():
        log.warning("No records to learn from; every risk will be one half")
    stages = [
        FeatureHasher(
            inputCols=FEATURE_COLUMNS,
            categoricalCols=FEATURE_COLUMNS,
            numFeatures=8192,
            outputCol="features",
        ),
        LogisticRegression(
            weightCol="trips",
            regParam=_PRIOR_PRECISION / total_weight,
            standardization=False,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(
        training_df.withColumn("label", col("rejected").cast("double"))
    )


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Replace the feature columns with ``risk``, the probability that the record is rejected."""
    passthrough_columns = [
        name for name in features_df.columns if name not in FEATURE_COLUMNS
    ]
    risk = vector_to_array(col("probability"))[1]
    return model.transform(_to_categorical(features_df)).select(
        *passthrough_columns, risk.alias("risk")
    )
