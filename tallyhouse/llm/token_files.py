"""Binary storage for a tokenised corpus, with random access to any token.

A directory contains ``shards/*.dac``, whose names sort in document order, and a Parquet
``manifest`` with each shard's offset in the token stream. The manifest is written last and is the
only source of truth for readers. A shard consists of little-endian 64-bit words: a magic number,
the document count, the document ids, their token offsets (one more than the document count), and
the ``dac``-encoded tokens.

Tasks write through PyArrow file systems, so the directory may be a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import dac
from tallyhouse.llm.corpus import valid_utf8_text
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets, batch_slices
from tallyhouse.llm.tasks import Batches, split_text_batches
from tallyhouse.llm.tokenising import load_hf_encoder
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import add_running_total
from tallyhouse.session import materialise, get_shuffle_partitions
from tallyhouse.sources.files import Folder

_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_MANIFEST_SCHEMA = "shard string, n_documents bigint, n_tokens bigint, start bigint"
_TOKENS_PER_BATCH = 1 << 19
# Positions are matched to shards by an equi-join on range buckets of 2**_RANGE_BITS tokens.
_RANGE_BITS = 22


class Shard:
    """A single shard file, memory-mapped if the file system supports it."""

    def __init__(self, uri: str) -> None:
        filesystem, path = _locate(uri)
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else filesystem.open_input_file(path)
        ) as file:
            words = np.frombuffer(file.read_buffer(), dac.WORD)
        if len(words) < 2 or words[0] != _MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        num_docs = int(words[1])
        doc_ids, offsets, codes = np.split(words[2:], [num_docs, 2 * num_docs + 1])
        self.doc_ids = doc_ids.view("<i8")
        self.offsets = offsets.view("<i8")
        self.tokens = dac.DacSequence(codes)


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 22,
    chunk_widths: Sequence[int] = dac.CHUNK_WIDTHS,
) -> None:
    """Tokenise each document, append ``end_id``, and write shards in ascending ``doc_id`` order.

    Null text is treated as empty and produces only ``end_id``. Rows with duplicate ids are all
    written, ordered by a hash of their text. Rows with a null id cannot be ordered and are dropped.
    Each text is encoded as a whole, regardless of length. Other columns are ignored, and empty
    input produces an empty manifest. Files are written atomically, and task retries are idempotent.

    Args:
        folder: Output directory; it must not contain anything yet.
        shard_tokens: A shard is closed once it reaches this many tokens.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.children(""):
        raise FileExistsError(f"{folder} is not empty")
    root = output_dir.uri()
    encoder = load_hf_encoder(spark, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Ragged]:
        return np.array(batch["doc_id"]), encoder.get().encode(
            batch["text"]
        ).ending_with(end_id)

    def write_shards(batches: Batches) -> Batches:
        encoded = map(encode_batch, split_text_batches(batches))
        for shard_id, (doc_ids, lengths, ids) in enumerate(
            _group_into_shards(encoded, shard_tokens)
        ):
            name = f"{TaskContext.get().partitionId():07d}-{shard_id:05d}.dac"
            header = np.concatenate(
                [[_MAGIC, len(doc_ids)], doc_ids, lengths_to_offsets(lengths)]
            )
            _publish_file(
                f"{root}/shards/{name}",
                header.astype(dac.WORD),
                dac.encode(ids, chunk_widths),
            )
            yield pa.record_batch(
                {"shard": [name], "n_documents": [len(doc_ids)], "n_tokens": [len(ids)]}
            )

    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = materialise(
        docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
        .dropna(subset="doc_id")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shards, "shard string, n_documents bigint, n_tokens bigint")
    )
    stream = shards.withColumn("stream", F.lit(0))
    shard_ends = add_running_total(
        stream, "end", F.col("n_tokens"), ["stream"], ["shard"]
    )
    manifest = shard_ends.select(
        *shards.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )
    manifest.write.parquet(f"{output_dir.root}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per ``shard`` with ``n_documents``, ``n_tokens`` and ``start``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the token stream and token ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    root = Folder(spark, folder).uri()

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard(f"{root}/shards/{entry['shard']}")
            for doc_slice in batch_slices(np.diff(shard.offsets), _TOKENS_PER_BATCH):
                offsets = shard.offsets[doc_slice.start : doc_slice.stop + 1]
                ids = Ragged(
                    shard.tokens.between(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": entry["start"] + offsets[:-1],
                        "ids": ids.to_binary().cast(pa.binary()),
                    }
                )

    shards = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    return shards.mapInArrow(read_shards, "doc_id bigint, start bigint, ids binary")


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position``, dropping out-of-range positions."""
    spark = positions.sparkSession
    root = Folder(spark, folder).uri()

    def fetch_tokens(key: tuple, group: pa.Table) -> pa.Table:
        local_offsets = group["position"].to_numpy() - group["start"].to_numpy()
        ids = Shard(f"{root}/shards/{key[0].as_py()}").tokens.at(local_offsets)
        return pa.table(
            {"position": group["position"], "token_id": ids.astype(np.int64)}
        )

    last_pos = F.col("start") + F.col("n_tokens") - 1
    buckets = F.sequence(
        F.shiftright("start", _RANGE_BITS), F.shiftright(last_pos, _RANGE_BITS)
    )
    shards = read_manifest(spark, folder).withColumn("stretch", F.explode(buckets))
    requested = positions.select(F.col("position").cast("bigint")).distinct()
    requested = requested.withColumn("stretch", F.shiftright("position", _RANGE_BITS))
    return (
        lookup(requested, shards, "stretch")
        .filter(F.col("position").between(F.col("start"), last_pos))
        .groupBy("shard")
        .applyInArrow(fetch_tokens, "position bigint, token_id bigint")
    )


def _group_into_shards(
    encoded: Iterator[tuple[np.ndarray, Ragged]], shard_tokens: int
) -> Iterator[list[np.ndarray]]:
    """Yield each shard's document ids, lengths and tokens, regardless of input batch boundaries."""
    buffer, remaining = [], shard_tokens
    for doc_ids, (tokens, offsets) in encoded:
        start = 0
        while start < len(doc_ids):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(doc_ids)
            )
            bounds = offsets[start : stop + 1]
            buffer.append(
                (doc_ids[start:stop], np.diff(bounds), tokens[bounds[0] : bounds[-1]])
            )
            remaining = remaining - (bounds[-1] - bounds[0])
            start = stop
            if remaining <= 0:
                shard = [*map(np.concatenate, zip(*buffer))]
                buffer = []
                remaining = shard_tokens
                yield shard
    if buffer:
        yield [*map(np.concatenate, zip(*buffer))]


def _publish_file(uri: str, *sections: np.ndarray) -> None:
    filesystem, path = _locate(uri)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(temp_path) as file:
        for section in sections:
            file.write(section)
    filesystem.move(temp_path, path)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
