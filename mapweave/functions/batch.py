"""Wrap functions on Arrow arrays as vectorised Spark UDFs."""

import gc
import sys
from collections.abc import Callable
from functools import lru_cache, partial, update_wrapper

from pyspark import SparkContext, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, explode

# Pickle this package by value, so executors need NumPy and PyArrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


class BatchFunction:
    """An Arrow UDF wrapper that accepts columns or column names and runs once per batch on the executors."""

    def __init__(self, return_type: str, function: Callable):
        self.return_type = return_type
        self.function = function
        update_wrapper(self, function)

    def __call__(self, *columns: Column | str) -> Column:
        return _get_udf(self, SparkSession.active().sparkContext)(*columns)

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the function as a SQL UDF."""
        spark.udf.register(name, _get_udf(self, spark.sparkContext))


@lru_cache
def _get_udf(function: BatchFunction, context: SparkContext):
    """Return the UDF for ``function``, cached per SparkContext.

    A UDF object serialises its code once, but is valid only in the context where it is first used.
    """
    return arrow_udf(function.function, function.return_type)


def batch_function(return_type: str) -> Callable[[Callable], BatchFunction]:
    """Wrap the decorated function in a :class:`BatchFunction`. Unlike a UDF object, it is not bound to a session."""
    return partial(BatchFunction, return_type)


class WorkerResource:
    """Broadcasts fixed-size data to the executors and lazily builds an object from it once per Python worker."""

    def __init__(self, spark: SparkSession, data, build: Callable = lambda data: data):
        self._shared = spark.sparkContext.broadcast({"data": data})
        self._build = build

    def get(self):
        """Return this worker's object. It is cached in the broadcast value, which outlives the task."""
        cache = self._shared.value
        if "built" not in cache:
            # Array code rarely triggers cyclic garbage collection, so objects from earlier queries would accumulate.
            gc.collect()
            cache["built"] = self._build(cache["data"])
        return cache["built"]


def evaluate_once(column: Column) -> Column:
    """Evaluate an expensive column once, preventing predicate pushdown from recomputing it in later filters."""
    return explode(array(column))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column
