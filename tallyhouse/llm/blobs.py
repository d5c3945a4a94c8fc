"""Serialise integer arrays as compact blobs to avoid shuffling one row per value."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

COUNT_PAGES_SCHEMA = "key string, page int, counts binary"

_PAGE_SIZE = 1 << 14


def pack(*arrays: np.ndarray) -> bytes:
    """Split integer arrays into byte planes and compress them into one blob."""
    return _compress([*map(_to_byte_planes, arrays)])


def pack_slices(columns: list[np.ndarray], offsets: np.ndarray) -> Iterator[bytes]:
    """Yield a blob in ``pack`` format per slice of the columns, computing byte planes only once."""
    planes = [*map(_to_byte_planes, columns)]
    for start, stop in pairwise(offsets.tolist()):
        yield _compress([column[:, start:stop] for column in planes])


def unpack(blob: bytes) -> list[np.ndarray]:
    """Return the packed arrays as signed 64-bit integers."""
    data = zstandard.decompress(blob)
    num_arrays = int.from_bytes(data[:4], "little")
    offset, arrays = 4 + 8 * num_arrays, []
    for length, width in (
        np.frombuffer(data, "<u4", 2 * num_arrays, 4).reshape(-1, 2).tolist()
    ):
        value_bytes = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            value_bytes[:, plane] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(value_bytes.view("<i8").ravel())
    return arrays


def paginate_counts(vectors: Mapping[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Split a task's count vectors into ``COUNT_PAGES_SCHEMA`` rows for parallel aggregation."""
    for key, vector in vectors.items():
        pages = np.split(vector, range(_PAGE_SIZE, len(vector), _PAGE_SIZE))
        yield _build_page_batch(key, list(range(len(pages))), pages)


def sum_count_pages(pages: DataFrame) -> dict[str, np.ndarray]:
    """Sum the count vectors from all tasks by key and collect the totals to the driver.

    The caller must bound the number and length of the vectors.
    """

    def sum_page(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            unpack(blob)[0] for batch in batches for blob in batch["counts"].to_pylist()
        )
        yield _build_page_batch(key[0].as_py(), [key[1].as_py()], [total])

    totals: dict[str, list[np.ndarray]] = {}
    for key, _, blob in sorted(
        pages.groupBy("key", "page")
        .applyInArrow(sum_page, COUNT_PAGES_SCHEMA)
        .collect()
    ):
        totals.setdefault(key, []).extend(unpack(blob))
    return {key: np.concatenate(parts) for key, parts in totals.items()}


def _to_byte_planes(array: np.ndarray) -> np.ndarray:
    """Return one row per byte position in use, least significant first."""
    unsigned = np.ascontiguousarray(array, "<i8").view("<u8")
    width = (int(unsigned.max(initial=0)).bit_length() + 7) // 8
    return np.ascontiguousarray(unsigned.view(np.uint8).reshape(-1, 8)[:, :width].T)


def _compress(planes: list[np.ndarray]) -> bytes:
    header = np.array(
        [len(planes), *(size for x in planes for size in x.shape[::-1])], "<u4"
    )
    return zstandard.compress(
        b"".join([header.tobytes(), *(x.ravel().data for x in planes)]), 1
    )


def _build_page_batch(
    key: str, page_numbers: list[int], pages: list[np.ndarray]
) -> pa.RecordBatch:
    columns = [
        [key] * len(pages),
        pa.array(page_numbers, pa.int32()),
        [pack(page) for page in pages],
    ]
    return pa.record_batch(columns, ["key", "page", "counts"])
