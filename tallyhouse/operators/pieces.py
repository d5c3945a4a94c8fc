"""Per-task step of ``components``: find the connected components of a task's local edges."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def find_pieces(
    batches: Iterator[pa.RecordBatch], edges_at_once: int
) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` with its component (``piece``) per chunk of ``edges_at_once`` edges.

    Each endpoint has a priority (``source_lot`` or ``target_lot``), and a component's label is its
    node with the lowest value. ``is_home`` marks nodes that are the source of an edge in the chunk.
    """
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= edges_at_once:
            yield _pieces(buffer[:edges_at_once])
            buffer = buffer[edges_at_once:]
    if buffer:
        yield _pieces(buffer)


def _pieces(edges: pa.Table) -> pa.RecordBatch:
    encoded = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    size = len(encoded.dictionary)
    priorities = np.empty(size, np.int64)
    priorities[codes] = np.concatenate([edges["source_lot"], edges["target_lot"]])

    # Renumber the nodes so that the smallest index has the lowest priority value.
    sort_order = np.argsort(priorities)
    sources, targets = np.split(np.argsort(sort_order)[codes], 2)
    nodes = encoded.dictionary.take(sort_order)
    labels = nodes.take(find_connected_components(sources, targets, size))
    is_source = np.bincount(sources, minlength=size) > 0
    return pa.record_batch({"node": nodes, "piece": labels, "is_home": is_source})


def find_connected_components(
    sources: np.ndarray, targets: np.ndarray, size: int
) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node index in its connected component.

    Uses union-find: link larger roots to smaller ones and compress paths until no edge connects
    two different trees.
    """
    parent = np.arange(size)
    while (unmerged := parent[sources] != parent[targets]).any():
        sources = parent[sources[unmerged]]
        targets = parent[targets[unmerged]]
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return parent
