"""Helpers for running NumPy kernels inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import Ragged, batch_slices

Built = TypeVar("Built")
Batches = Iterator[pa.RecordBatch]

# Kernels need tens of bytes of memory per byte of input text.
MAX_BATCH_BYTES = 2 << 20


class PerWorker(Generic[Built]):
    """An object built once per Python worker from a broadcast factory and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *args: object
    ) -> None:
        pickled_factory = cloudpickle.dumps(partial(factory, *args))
        self._broadcast = spark.sparkContext.broadcast({"recipe": pickled_factory})

    @classmethod
    def holding(cls, spark: SparkSession, value: Built) -> "PerWorker[Built]":
        """Broadcast an existing object of bounded size."""
        return cls(spark, lambda: value)

    def get(self) -> Built:
        cache = self._broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
        return cache["built"]


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    column: Column,
    result_type: str,
    max_batch_size: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply ``kernel`` to a non-null text or array column in bounded batches of whole values."""

    def apply_in_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for batch_slice in _iter_batch_slices(array, max_batch_size):
                yield kernel(array[batch_slice])

    return F.arrow_udf(apply_in_batches, result_type)(column)


def split_text_batches(
    batches: Batches, max_batch_size: int = MAX_BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries to bound the size of their non-null ``text`` column."""
    for batch in batches:
        for batch_slice in _iter_batch_slices(batch["text"], max_batch_size):
            yield batch[batch_slice]


def struct_array(**fields: object) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def _iter_batch_slices(values: pa.Array, max_batch_size: int) -> Iterator[slice]:
    for batch_slice in batch_slices(Ragged.from_arrow(values).lengths, max_batch_size):
        yield batch_slice
        # Arrow's memory pool would otherwise retain freed memory, where NumPy cannot use it.
        pa.default_memory_pool().release_unused()
