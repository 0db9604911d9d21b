"""Broadcast this library's objects to executors that don't have it installed."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class PickleByValue:
    """Unpickles as ``value``, embedding the class definitions that plain pickle only references."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definitions."""
    return spark.sparkContext.broadcast(PickleByValue(value))
