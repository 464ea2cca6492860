"""Persistence helpers for trained models."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.ml.wrapper import JavaModel
from pyspark.sql import SparkSession


def strip_training_summary[M: JavaModel](model: M) -> M:
    """Remove the training summary from a fitted model.

    The summary would otherwise be serialized into every scoring task. It references the session, which
    Spark 4.1 cannot serialize once any query has used an Observation.
    """
    model._java_obj.setSummary(SparkSession.active()._jvm.scala.Option.empty())
    return model


@dataclass(frozen=True)
class SavedModel:
    """A fitted pipeline that can be saved and loaded. It has no stages if the training set was empty."""

    pipeline: PipelineModel

    @classmethod
    def untrained(cls) -> Self:
        """Return a model with no stages, used when the training set is empty."""
        return cls(PipelineModel([]))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved model."""
        return cls(PipelineModel.load(str(path)))

    @property
    def is_trained(self) -> bool:
        """Whether the pipeline has any fitted stages."""
        return bool(self.pipeline.stages)

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(str(path))
