"""Logistic regression models for predicting and explaining negative ratings."""

from math import exp
from statistics import fmean
from typing import Self

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from deskpulse.functions.measures import distinct_tags
from deskpulse.functions.sql import exprs
from deskpulse.learning.saved import SavedModel, strip_training_summary
from deskpulse.models.intermediate import RESPONSE_BUCKETS
from deskpulse.models.marts import IS_INBOUND_SUPPORT
from deskpulse.models.requesters import with_accounts
from deskpulse.sources.scratch import materialize

_TAG_FEATURES = f"transform({distinct_tags()}, tag -> 'tag:' || tag)"
# Encode wait time cumulatively (one feature per threshold reached) so sparse slow buckets build on faster ones.
_WAIT_FEATURES = ", ".join(
    f"IF(frt_seconds < {threshold}, NULL, 'waited:{threshold}')"
    for threshold in RESPONSE_BUCKETS.values()
)
_RISK_FEATURES = (
    f"array({_WAIT_FEATURES}, 'segment:' || coalesce(segment, '')) || {_TAG_FEATURES}"
)
_ODDS_FEATURES = f"array('bucket:' || frt_bucket, IF(is_priority, 'priority', NULL)) || {_TAG_FEATURES}"


def _count_feature_patterns(conversations: DataFrame, features_expr: str) -> DataFrame:
    """Count rated conversations per feature set and label, so each training iteration scans fewer rows."""
    keys = exprs(
        f"sort_array(array_compact({features_expr})) AS traits",
        "CAST(is_csat_negative AS INT) AS label",
    )
    return materialize(
        conversations.groupBy(*keys)
        .agg(*exprs("count(*) AS weight"))
        .where("label IS NOT NULL")
    )


def _fit_logistic_regression(
    patterns: DataFrame,
    encoder: Transformer,
    n_rows: int,
    penalty: float,
    tolerance: float,
) -> PipelineModel:
    """Fit on binary features, minimizing total log loss plus ``penalty`` times half the weights' squared L2 norm."""
    lr_model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        standardization=False,
        regParam=penalty / n_rows,
        tol=tolerance,
        maxIter=1000,
    ).fit(encoder.transform(patterns))
    return PipelineModel([encoder, strip_training_summary(lr_model)])


def build_risk_inputs(
    requester_fact: DataFrame, users: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select the ``RiskModel`` input columns and ``extra_columns`` for each inbound support conversation."""
    columns = (
        "conversation_id",
        "conversation_created_date",
        "frt_seconds",
        "tag_names",
        "is_csat_negative",
        *extra_columns,
    )
    inbound = requester_fact.where(IS_INBOUND_SUPPORT).select("user_id", *columns)
    return with_accounts(inbound, users).select(*columns, "segment")


class RiskModel(SavedModel):
    """Predicts the probability of a negative rating from ``frt_seconds``, ``tag_names`` and ``segment``."""

    @classmethod
    def train(
        cls, training_data: DataFrame, penalty: float = 4.0, n_features: int = 2**15
    ) -> Self:
        """Train on the rated rows from ``build_risk_inputs``, hashing all features into ``n_features`` dimensions."""
        patterns = _count_feature_patterns(training_data, _RISK_FEATURES)
        n_rows = patterns.selectExpr("sum(weight)").first()[0]
        hashing_tf = HashingTF(
            inputCol="traits", outputCol="features", binary=True, numFeatures=n_features
        )
        return (
            cls(
                _fit_logistic_regression(
                    patterns, hashing_tf, n_rows, penalty, tolerance=1e-7
                )
            )
            if n_rows
            else cls.untrained()
        )

    def score(self, conversations: DataFrame) -> DataFrame:
        """Add a ``risk`` column, which is null if the model is untrained. Unseen tags and segments are allowed."""
        if not self.is_trained:
            return conversations.selectExpr("*", "CAST(NULL AS DOUBLE) AS risk")
        scored = self.pipeline.transform(
            conversations.selectExpr("*", f"array_compact({_RISK_FEATURES}) AS traits")
        )
        return scored.select(
            *conversations.columns, vector_to_array("probability")[1].alias("risk")
        )


def negative_rating_odds(fact: DataFrame, max_features: int = 2**22) -> DataFrame:
    """Estimate adjusted odds ratios of a negative rating for each response bucket, tag and priority.

    The ``intercept`` row holds the baseline odds. All odds are null unless both classes occur. Every task
    holds one coefficient per feature, so exceeding ``max_features`` raises rather than truncating the vocabulary.
    """
    patterns = _count_feature_patterns(fact.where(IS_INBOUND_SUPPORT), _ODDS_FEATURES)
    count_exprs = ("sum(weight) AS n_rows", "sum(weight * label) AS n_negative")
    feature_counts = (
        patterns.selectExpr(
            "explode(array_append(traits, 'intercept')) AS feature", "weight", "label"
        )
        .groupBy("feature")
        .agg(*exprs(*count_exprs))
    )
    n_rows, n_negative = patterns.selectExpr(*count_exprs).first()
    if not n_negative or n_negative == n_rows:
        return feature_counts.selectExpr("*", "CAST(NULL AS DOUBLE) AS odds_ratio")

    if feature_counts.count() > max_features:
        raise ValueError(f"cannot fit the odds of more than {max_features} features")
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", binary=True, vocabSize=max_features
    )
    encoder, lr_model = _fit_logistic_regression(
        patterns, vectorizer.fit(patterns), n_rows, penalty=1.0, tolerance=1e-12
    ).stages
    weights = _centre_buckets(
        {
            "intercept": lr_model.intercept,
            **dict(zip(encoder.vocabulary, lr_model.coefficients.toArray())),
        }
    )
    odds_ratios = pa.table(
        {
            "feature": list(weights),
            "odds_ratio": [exp(weight) for weight in weights.values()],
        }
    )
    return feature_counts.join(
        fact.sparkSession.createDataFrame(odds_ratios), "feature"
    )


def _centre_buckets(weights: dict[str, float]) -> dict[str, float]:
    """Centre the bucket weights by moving their mean into the intercept.

    Every row has exactly one bucket, so predictions are unchanged and the L2 penalty cannot increase.
    On large datasets, the loss is too flat in this direction for the optimizer to converge on its own.
    """
    buckets = [name for name in weights if name.startswith("bucket:")]
    mean_weight = fmean(weights[name] for name in buckets)
    return {
        **weights,
        **{name: weights[name] - mean_weight for name in buckets},
        "intercept": weights["intercept"] + mean_weight,
    }
