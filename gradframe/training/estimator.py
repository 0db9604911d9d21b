"""``pyspark.ml`` pipeline stages for networks.

A network may contain user-defined layers and loss functions, so stages are saved with pickle. Load
only stages that you trust.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle, ml
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from gradframe.arrow import dataframe_from_rows
from gradframe.kernels.layers import Weights
from gradframe.models.network import Model, Network
from gradframe.training.schedule import Schedule
from gradframe.training.trainer import fit_model


def _vectors_to_arrays(dataset: DataFrame) -> DataFrame:
    vector_columns = [
        field.name for field in dataset.schema if isinstance(field.dataType, VectorUDT)
    ]
    return dataset.withColumns({name: vector_to_array(name) for name in vector_columns})


class _StageWriter(MLWriter):
    def __init__(self, stage: _SavedStage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self._stage, path, self.sparkSession)
        arguments = self._stage.arguments()
        table_names = [
            name for name, value in arguments.items() if isinstance(value, DataFrame)
        ]
        for name in table_names:
            arguments.pop(name).write.parquet(f"{path}/{name}")
        row = table_names, cloudpickle.dumps(arguments)
        arguments_df = dataframe_from_rows(
            self.sparkSession, [row], "tables array<string>, others binary"
        )
        arguments_df.write.parquet(f"{path}/arguments")


class _StageReader(MLReader):
    def __init__(self, kind: type[_SavedStage]):
        super().__init__()
        self._kind = kind

    def load(self, path: str) -> _SavedStage:
        table_names, pickled_arguments = self.sparkSession.read.parquet(
            f"{path}/arguments"
        ).first()
        tables = {
            name: self.sparkSession.read.parquet(f"{path}/{name}")
            for name in table_names
        }
        return self._kind(**tables, **cloudpickle.loads(pickled_arguments))


class _SavedStage(MLReadable, MLWritable):
    def arguments(self) -> dict:
        """Return the constructor arguments needed to recreate this stage."""
        raise NotImplementedError

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class NetworkModel(ml.Model, _SavedStage):
    """A fitted network with its training ``log``. Replaces input columns with network outputs."""

    def __init__(
        self,
        network: Network,
        weights: Weights,
        vectors: DataFrame | None,
        log: DataFrame,
        key: Sequence[str],
    ):
        super().__init__()
        self.model = Model(network, weights, vectors)
        self.log = log
        self.key = key

    def arguments(self):
        return {**vars(self.model), "log": self.log, "key": self.key}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.transform(_vectors_to_arrays(dataset), self.key)


class NetworkEstimator(ml.Estimator, _SavedStage):
    """An estimator that trains any network from scratch on a DataFrame with a unique ``key``.

    Features may be array columns or MLlib vectors.
    """

    def __init__(
        self,
        network: Network,
        schedule: Schedule,
        key: Sequence[str],
        n_tokens: int = 0,
    ):
        super().__init__()
        self.network = network
        self.schedule = schedule
        self.key = key
        self.n_tokens = n_tokens

    def arguments(self):
        return {
            name: getattr(self, name)
            for name in ("network", "schedule", "key", "n_tokens")
        }

    def _fit(self, dataset: DataFrame) -> NetworkModel:
        spark = dataset.sparkSession
        initial_model = Model.untrained(
            spark, self.network, self.n_tokens, self.schedule.seed
        )
        model, log = fit_model(
            _vectors_to_arrays(dataset), self.key, initial_model, self.schedule
        )
        return NetworkModel(**vars(model), log=log, key=self.key)
