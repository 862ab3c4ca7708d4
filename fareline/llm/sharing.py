"""Broadcast helper objects for reuse across tasks."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by name only."""

    def __init__(self, helper: Any) -> None:
        self._pickled = cloudpickle.dumps(helper)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_helper(spark: SparkSession, helper: Any) -> Broadcast:
    """Broadcast an object whose size does not depend on the data, such as a vocabulary.

    Each Python worker reuses its copy across tasks, including anything the object has cached.
    """
    return spark.sparkContext.broadcast(_PickleByValue(helper))
