"""Two-stage shuffle that routes tokens to many suffix tree shards and returns their gains.

Sending a payload from every portion (batch of texts) to every shard would make the payload count
quadratic in corpus size. With many shards, a portion instead sends one payload per shard *range*.
After the shuffle, each range's payloads are merged into *bundles* of roughly a portion's size. Each
bundle is then partitioned across the range's shards like a portion, and its *routing table* maps
the responses back to the source texts.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blobs import pack, pack_slices, unpack
from tallyhouse.llm.ragged import group_offsets, offsets_to_row_indices, lag_values
from tallyhouse.llm.scratch import temporary_table
from tallyhouse.llm.suffix_branches import from_bits, pack_by_destination, to_bits
from tallyhouse.llm.tasks import Batches
from tallyhouse.session import ScratchTable

PARCELS = "portion bigint, shard bigint, data binary"

# Up to this many shards, one payload per shard is cheaper than a second shuffle.
_MOST_DIRECT = 1 << 14
_TOKENS_PER_BUNDLE = 1 << 19
# Sentinel shard ID for the payload that holds a bundle's routing table.
_ROUTES = -1


def shards_per_range(num_shards: int) -> int:
    """Return the number of shards per range, chosen to balance fan-out between the two stages."""
    return 1 if num_shards <= _MOST_DIRECT else isqrt(num_shards) + 1


def route_requests(
    requests: DataFrame,
    num_shards: int,
    handler: Callable[[DataFrame], DataFrame],
    output_table: ScratchTable,
) -> None:
    """Route requests grouped by ``shards_per_range`` to ``handler`` and store the results.

    ``handler`` receives payloads addressed to individual shards. Its output rows with a non-null
    ``portion`` are per-text sums, which are routed back to the source portions. All other rows are
    stored unchanged.
    """
    if (range_size := shards_per_range(num_shards)) == 1:
        output_table.add(handler(requests))
        return
    # Salt the key to spread each range over up to as many tasks as it has shards.
    repartitioned = requests.repartition("shard", F.pmod(F.hash("portion"), range_size))
    bundles = repartitioned.sortWithinPartitions("shard").mapInArrow(
        _partition_bundles, PARCELS
    )
    is_route = F.col("shard") == _ROUTES
    is_response = F.col("portion").isNotNull()
    with temporary_table(bundles) as sharded, temporary_table(
        handler(sharded.filter(~is_route))
    ) as results:
        responses = (
            results.filter(is_response)
            .select(*sharded.columns)
            .union(sharded.filter(is_route))
        )
        routed_responses = responses.groupBy("portion").applyInArrow(
            _route_responses, PARCELS
        )
        output_table.add(
            results.filter(~is_response).unionByName(
                routed_responses, allowMissingColumns=True
            )
        )


def _iter_bundles(
    batches: Batches,
) -> Iterator[tuple[int, dict[int, list[np.ndarray]]]]:
    """Yield each bundle's shard range and its unpacked payloads, keyed by source portion."""
    requests = (
        request.as_py() for batch in batches for request in batch.to_struct_array()
    )
    for shard_range, range_requests in groupby(
        requests, lambda request: request["shard"]
    ):
        bundle, num_tokens = {}, 0
        for request in range_requests:
            if num_tokens >= _TOKENS_PER_BUNDLE:
                yield shard_range, bundle
                bundle, num_tokens = {}, 0
            bundle[request["portion"]] = columns = unpack(request["data"])
            num_tokens += len(columns[0])
        yield shard_range, bundle


def _partition_bundles(batches: Batches) -> Batches:
    first_bundle_id = TaskContext.get().partitionId() << 32
    for bundle_id, (shard_range, bundle) in enumerate(
        _iter_bundles(batches), first_bundle_id
    ):
        row_deltas, *columns = zip(*bundle.values())
        *columns, shard_ids = map(np.concatenate, columns)
        portion_ids = np.repeat([*bundle], [*map(len, row_deltas)])
        rows = np.concatenate([*map(np.cumsum, row_deltas)])
        text_offsets = group_offsets(portion_ids, rows)
        payloads = dict(
            pack_by_destination(
                shard_ids, offsets_to_row_indices(text_offsets), columns
            )
        )
        payloads[_ROUTES] = pack(
            np.array([shard_range]),
            portion_ids[text_offsets[:-1]],
            rows[text_offsets[:-1]],
        )
        output_columns = (
            pa.repeat(bundle_id, len(payloads)),
            [*payloads],
            [*payloads.values()],
        )
        yield pa.record_batch([*output_columns], ["portion", "shard", "data"])


def _route_responses(bundle: pa.Table) -> pa.Table:
    """Sum a bundle's responses by text and return one row per source portion with nonzero gains."""
    ((shard_range,), portion_ids, rows), *responses = map(
        unpack, bundle.sort_by("shard")["data"].to_pylist()
    )
    sums = np.zeros(len(rows))
    for row_deltas, gains in responses:
        sums[np.cumsum(row_deltas)] += from_bits(gains)
    portion_ids, rows, sums = (x[sums != 0] for x in (portion_ids, rows, sums))
    offsets = group_offsets(portion_ids)
    payloads = pack_slices([rows - lag_values(rows, offsets), to_bits(sums)], offsets)
    data = pa.array(payloads, pa.binary())
    shards = np.full(len(data), shard_range)
    return pa.table(
        {"portion": portion_ids[offsets[:-1]], "shard": shards, "data": data}
    )
