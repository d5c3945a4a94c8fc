"""Candidate search in hash buckets of any size, without materialising a row per candidate pair.

Every row in a bucket is a probe (``seeks``) against that bucket's indexed rows (``resides``). A
skewed bucket is split into a grid of tiles, each with a bounded share of the probes and indexed
rows, so every such pair occurs in exactly one tile and the tiles are distributed across the
cluster. Each task verifies the pairs in its tiles and emits a spanning forest of the matches.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.ragged import group_offsets
from tallyhouse.llm.tasks import Batches
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise, get_shuffle_partitions


class Tiles(NamedTuple):
    """A batch of complete tiles, where tile ``i`` is ``rows[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    offsets: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return self.rows[name].to_numpy(zero_copy_only=False)


def assign_tiles(
    probes: DataFrame, tile_size: int, drop_idle: bool = False
) -> DataFrame:
    """Replicate each row to every ``tile`` where it probes (``seeks``) or is indexed (``resides``).

    Args:
        probes: Rows with a ``node``, a ``bucket`` and a ``resides`` flag that is true if the node
            is indexed in that bucket.
        tile_size: The expected number of probes, and of indexed rows, in a full tile.
        drop_idle: Drop buckets with no candidate pairs. This costs an extra shuffle of the probes,
            and is worthwhile if wide rows are joined to them afterwards.
    """
    bucket_sizes = probes.groupBy("bucket").agg(
        F.count("*").alias("seekers"), F.count_if("resides").alias("residents")
    )
    has_pair = (F.col("residents") > 0) & (F.col("seekers") > 1)
    grids = bucket_sizes.filter(
        has_pair if drop_idle else F.col("seekers") > tile_size
    ).select(
        "bucket",
        F.ceil(F.col("seekers") / tile_size).alias("height"),
        F.greatest(F.ceil(F.col("residents") / tile_size), F.lit(1)).alias("width"),
    )
    height, width = (F.coalesce(name, F.lit(1)) for name in ("height", "width"))
    row = F.pmod(F.xxhash64("node"), height)
    column = F.pmod(F.xxhash64("node"), width)
    row_tiles = F.sequence(row * width, row * width + width - 1)
    column_tiles = F.sequence(column, height * width - 1, width)
    tile_ids = F.when(
        F.col("resides"), F.array_union(row_tiles, column_tiles)
    ).otherwise(row_tiles)
    tile = F.col("tile")
    role_flags = {
        "seeks": tile - tile % width == row * width,
        "resides": F.col("resides") & (tile % width == column),
    }
    return (
        lookup(probes, materialise(grids), "bucket", "inner" if drop_idle else "left")
        .withColumn("tile", F.explode(tile_ids))
        .withColumns(role_flags)
        .drop("height", "width")
    )


def map_tiles(
    tiled: DataFrame, verify_fn: Callable[[Tiles], Batches], schema: str
) -> DataFrame:
    """Repartition the rows by tile, and apply ``verify_fn`` to batches of complete tiles."""

    def verify_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            offsets = group_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())
            if len(offsets) > 2:
                yield from verify_fn(Tiles(rows[: offsets[-2]], offsets[:-1]))
            pending = [rows[offsets[-2] :]]
        for rows in pending:
            yield from verify_fn(Tiles(rows, np.array([0, len(rows)])))

    # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
    partitioned = tiled.repartition(
        get_shuffle_partitions(tiled.sparkSession), "bucket", "tile"
    )
    return partitioned.sortWithinPartitions("bucket", "tile").mapInArrow(
        verify_partition, schema
    )


def min_per_component(
    edges: DataFrame, nodes: DataFrame, value: Column | str
) -> DataFrame:
    """Return each linked ``node`` with its component's minimum ``value`` as ``smallest``."""
    members = materialise(
        connected_components(edges).join(nodes.select("node", value), "node")
    )
    component_mins = members.groupBy("component").agg(
        F.min(members.columns[-1]).alias("smallest")
    )
    node_mins = lookup(
        members.select("node", "component"), materialise(component_mins), "component"
    )
    return materialise(node_mins.drop("component"))
