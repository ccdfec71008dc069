"""Broadcast a model of bounded size once to each Python worker."""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def broadcast_model[T](spark: SparkSession, model: T) -> Callable[[], T]:
    """Broadcast `model` and return a loader for the worker-local copy, cached across tasks.

    Unlike a plain broadcast, this also serialises the model's classes, so executors do not need
    this package installed.
    """
    broadcast = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def load_model() -> T:
        payload = broadcast.value
        if "model" not in payload:
            payload["model"] = cloudpickle.loads(payload["packed"])
            del payload["packed"]
        return payload["model"]

    return load_model
