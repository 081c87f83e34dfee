"""Base class for this library's fitted pipeline stages."""

from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession


class FittedStage(Model, MLWritable, MLReadable):
    """A stage that ``pyspark.ml`` can ``save`` and ``load``, alone or as part of a pipeline."""

    @abstractmethod
    def save_state(self, spark: SparkSession, path: str) -> None:
        """Save the fitted state to a new directory."""

    @classmethod
    @abstractmethod
    def load_state(cls, spark: SparkSession, path: str) -> Self:
        """Restore the stage using only the directory written by :meth:`save_state`."""

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class _StageWriter(MLWriter):
    def __init__(self, stage: FittedStage) -> None:
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.save_state(self.sparkSession, path)


class _StageReader(MLReader):
    def __init__(self, kind: type[FittedStage]) -> None:
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> FittedStage:
        return self.kind.load_state(self.sparkSession, path)
