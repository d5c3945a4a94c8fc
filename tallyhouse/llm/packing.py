"""Pack documents into training sequences with an island-model grouping genetic algorithm.

Pieces are sorted by length and assigned round-robin to pools of bounded size, so each pool matches
the corpus's length distribution. Each pool is optimised by several islands, run as separate Spark
groups. Between epochs, a shuffle migrates each island's elite to the next island in a ring. Each
pool's best packing is kept, except for its least-filled sequence, whose pieces are repacked.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.blobs import pack, unpack
from tallyhouse.llm.corpus import valid_utf8_text, row_hash
from tallyhouse.llm.genetic import Island
from tallyhouse.llm.ragged import lengths_to_offsets
from tallyhouse.llm.tasks import apply_kernel
from tallyhouse.llm.tokenising import load_hf_encoder
from tallyhouse.operators.changes import union_all
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.session import materialise, get_shuffle_partitions

_ID_BYTES = 4
_ISLAND_SCHEMA = "pool bigint, island bigint, is_migrant boolean, data binary"
_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, is_leftover boolean"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for sequence packing.

    Attributes:
        pool_size: Maximum number of pieces per pool, which bounds a task's memory.
        islands: Number of populations per pool.
        population: Number of candidate packings per island.
        epochs: Number of evolution rounds; elites migrate after each.
        generations: Offspring per island and epoch; stops early if a packing is provably optimal.
    """

    pool_size: int = 4096
    islands: int = 3
    population: int = 5
    epochs: int = 3
    generations: int = 15
    seed: int = 0


def plan_packing(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Run ``split_into_pieces`` and ``pack_pieces``, replacing the large ids with ``ids_crc32``."""
    pieces = split_into_pieces(docs, tokenizer_path, capacity, end_id)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksummed, capacity, config)


def plan_packing_with_ids(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Like ``plan_packing``, but also return each piece's ``ids`` for ``concat_pieces``.

    The ids are computed once, materialised, and shuffled once to join them to their placements.
    """
    raw_pieces = split_into_pieces(docs, tokenizer_path, capacity, end_id)
    extra_cols = {
        "ids_crc32": F.crc32("ids"),
        "ticket": F.monotonically_increasing_id(),
    }
    pieces = materialise(raw_pieces.withColumns(extra_cols))
    placements = materialise(pack_pieces(pieces.drop("ids"), capacity, config))
    return (
        placements.hint("shuffle_hash")
        .join(pieces.select("ticket", "ids"), "ticket")
        .drop("ticket")
    )


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    unsigned 32-bit integers. Null text is treated as empty and yields only the end id. Each row is
    split independently, even if its id is null or duplicated. Texts are tokenised whole, regardless
    of length. Other columns are ignored, and empty input returns no rows.
    """
    encoder = load_hf_encoder(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return (
            encoder.get()
            .encode(texts)
            .ending_with(end_id)
            .to_binary()
            .cast(pa.binary())
        )

    total, start = F.col("total"), F.col("start")
    starts = F.sequence(F.lit(0), total - 1, F.lit(capacity))
    length = F.least(total - start, F.lit(capacity))
    ids = F.substring("ids", (start * _ID_BYTES + 1).cast("int"), capacity * _ID_BYTES)
    return (
        docs.select(
            "doc_id", apply_kernel(encode, valid_utf8_text(), "binary").alias("ids")
        )
        .withColumn("total", F.floor(F.length("ids") / _ID_BYTES))
        .select("*", F.posexplode(starts).alias("piece", "start"))
        .select("doc_id", "piece", "start", length.alias("length"), ids.alias("ids"))
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Sequences are contiguous from offset 0 and hold at most ``capacity`` tokens. Duplicate rows are
    placed separately, other columns break ties, and the result is deterministic. Rows whose length
    is null, below 1 or above the capacity get nulls. Other columns pass through unless an output
    column replaces them; they are shuffled, so drop ``ids`` first and see ``assemble_sequences``.
    Empty input returns no rows.
    """
    passthrough = pieces.drop("sequence_id", "offset")
    rows = materialise(
        passthrough.select(F.col("length").cast("bigint"), F.struct("*").alias("row"))
    )
    numbered = add_row_numbers(rows, "item", [F.desc("length"), row_hash(rows)])
    items = numbered.select("item", "length")
    full_items = items.filter(F.col("length") == capacity)
    placement_dfs = [
        full_items.selectExpr("item", "item AS sequence_id", "0L AS offset")
    ]

    pending = items.filter(F.col("length").between(1, capacity - 1)).withColumn(
        "turn", F.col("item")
    )
    prev_count = float("inf")
    while count := pending.count():
        num_pools = -(-count // config.pool_size)
        pooled = pending.withColumn("pool", F.col("turn") % num_pools)
        placements = materialise(_pack_pools(pooled, capacity, config))
        is_last_pass = num_pools == 1 or count > prev_count / 2
        finalised = (
            placements if is_last_pass else placements.filter(~F.col("is_leftover"))
        )
        placement_dfs.append(finalised.select("item", "sequence_id", "offset"))
        if is_last_pass:
            break
        leftovers = placements.filter("is_leftover").select(items.columns)
        pending = add_row_numbers(leftovers, "turn", ["item"])
        prev_count = count
    return numbered.join(union_all(placement_dfs), "item", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Join pieces to placements on ``doc_id`` and ``piece``; return ``ids`` per ``sequence_id``.

    Document ids must be unique, as they are after deduplication. Pieces with a null id are dropped.
    """
    join_keys = ["doc_id", "piece"]
    positions = placements.select(*join_keys, "sequence_id", "offset")
    return concat_pieces(pieces.select(*join_keys, "ids").join(positions, join_keys))


def concat_pieces(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` in offset order for each ``sequence_id``."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(concatenated.alias("ids"))
    )


def _pack_pools(items: DataFrame, capacity: int, config: EvolutionConfig) -> DataFrame:
    """Pack each pool. Island ``data`` holds the lengths, then the packings, all in item order."""

    def init_islands(key: tuple, pool: pa.Table) -> pa.Table:
        lengths = pack(pool.sort_by("item")["length"].to_numpy())
        return _build_island_table(
            [(key[0].as_py(), i, False, lengths) for i in range(config.islands)]
        )

    def select_best_packing(pool: pa.Table, elites: pa.Table) -> pa.Table:
        pool = pool.sort_by("item")
        packings = [
            unpack(data)[1] for data in elites.sort_by("island")["data"].to_pylist()
        ]
        (best,) = Island(pool["length"].to_numpy(), capacity, [0]).evolve(
            packings, 1, 0
        )
        return _build_placements(
            pool["item"].to_numpy(), pool["length"].to_numpy(), best
        )

    num_partitions = get_shuffle_partitions(items.sparkSession)
    islands = items.groupBy("pool").applyInArrow(init_islands, _ISLAND_SCHEMA)
    for epoch in range(config.epochs):
        # Islands are small but CPU-intensive, so Spark must not coalesce the partitions.
        grouped = islands.repartition(num_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        islands = grouped.applyInArrow(
            _make_epoch_fn(epoch, capacity, config), _ISLAND_SCHEMA
        )
    elites = islands.filter("is_migrant")
    return (
        items.groupBy("pool")
        .cogroup(elites.groupBy("pool"))
        .applyInArrow(select_best_packing, _PLACEMENT_SCHEMA)
    )


def _make_epoch_fn(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[tuple, pa.Table], pa.Table]:
    def evolve(key: tuple, group: pa.Table) -> pa.Table:
        pool_id, island_id = (part.as_py() for part in key)
        local_state, *migrants = map(
            unpack, group.sort_by("is_migrant")["data"].to_pylist()
        )
        lengths, *packings = [*local_state, *(elite for _, elite in migrants)]
        island = Island(lengths, capacity, [config.seed, pool_id, island_id, epoch])
        size = config.population
        packings = island.evolve(
            packings or island.found(size), size, config.generations
        )
        state_row = (pool_id, island_id, False, pack(lengths, *packings))
        migrant_row = (
            pool_id,
            (island_id + 1) % config.islands,
            True,
            pack(lengths, packings[0]),
        )
        return _build_island_table([state_row, migrant_row])

    return evolve


def _build_island_table(rows: list[tuple]) -> pa.Table:
    return pa.table([*map(list, zip(*rows))], ["pool", "island", "is_migrant", "data"])


def _build_placements(
    items: np.ndarray, lengths: np.ndarray, packing: np.ndarray
) -> pa.Table:
    """Assign offsets in each bin, longest item first, using that item's id as ``sequence_id``."""
    order = np.argsort(packing, kind="stable")
    items = items[order]
    lengths = lengths[order]
    bins = packing[order]
    bin_starts = lengths_to_offsets(np.bincount(bins))[bins]
    offsets = lengths_to_offsets(lengths)
    return pa.table(
        {
            "item": items,
            "length": lengths,
            "sequence_id": items[bin_starts],
            "offset": offsets[:-1] - offsets[bin_starts],
            "is_leftover": bins == np.bincount(bins, lengths).argmin(),
        }
    )
