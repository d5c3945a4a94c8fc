"""Exact deduplication by content-defined chunking, using only built-in Spark expressions.

A hash of a phrase's last few words determines whether a chunk ends there, so identical passages
produce identical chunks at any position. Each distinct chunk is shuffled once, to check for
fingerprint collisions. After that, a document is represented by its recipe, the ordered list of its
chunk identifiers, and only recipes are shuffled and compared.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import filter_kept_documents, text_digest, text_or_empty
from tallyhouse.llm.scratch import temporary_table
from tallyhouse.operators.changes import repeat_rows
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise

_DOCUMENT_KEY = ["doc_id", "text_sha256"]

# A phrase ends at a space between two equal characters, as in "that time", in any alphabet.
# Spark interprets a lambda element by element, so hashing after every word would cost far more.
_PHRASE_END_PATTERN = r" (?<=(.) )(?=\1)"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. None of them affects which texts are considered duplicates.

    Attributes:
        mean_words: The expected number of words per chunk, provided phrases are shorter than this.
        window_words: The number of trailing words of a phrase hashed to detect a chunk boundary.
        max_bytes: The maximum chunk size. Longer segments are split at this size.
        fingerprint_bits: The width of a chunk's fingerprint, up to 64.
    """

    mean_words: int = 256
    window_words: int = 3
    max_bytes: int = 1 << 16
    fingerprint_bits: int = 64


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group documents with byte-identical texts and mark the largest id in each group as kept.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. A null text is treated as empty. Duplicate rows all count towards the group
    size and get the same result. A null id is kept only if no row in its group has an id. Each text
    is split in one pass, regardless of length, and shuffled as chunks. Other columns are ignored,
    and empty input returns no rows.
    """
    recipes = build_chunk_recipes(docs, chunking)
    duplicate_groups = (
        recipes.groupBy("recipe")
        .agg(F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    joined = lookup(recipes, materialise(duplicate_groups), "recipe", "left").drop(
        "recipe"
    )
    return repeat_rows(joined, "repeats").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``find_exact_duplicates``."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, chunking))


def build_chunk_recipes(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each document's ``recipe`` and its number of input rows, ``repeats``.

    A chunk is identified by its fingerprint and its variant, which is its rank among the distinct
    contents with that fingerprint. Identifiers are therefore equal if and only if the bytes are.

    Chunking costs far more than reading, so the chunks are staged in shared storage until the
    recipes are written. They take about as much space as the texts.
    """
    with temporary_table(chunks(docs, chunking)) as doc_chunks:
        return materialise(_build_verified_recipes(doc_chunks))


def _build_verified_recipes(doc_chunks: DataFrame) -> DataFrame:
    # The set has a single element unless fingerprints collide, however frequent the chunk is.
    collisions = (
        doc_chunks.groupBy("fingerprint")
        .agg(F.collect_set("content").alias("contents"))
        .filter(F.size("contents") > 1)
        .select(
            "fingerprint",
            F.posexplode(F.sort_array("contents")).alias("variant", "content"),
        )
    )
    chunk_id = F.struct("fingerprint", F.coalesce("variant", F.lit(0)).alias("variant"))
    ordered_chunks = F.sort_array(
        F.collect_set(F.struct("position", chunk_id.alias("identifier")))
    )
    is_first_chunk = (F.col("position.stretch") == 0) & (F.col("position.byte") == 0)
    return (
        lookup(doc_chunks, materialise(collisions), ["fingerprint", "content"], "left")
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            ordered_chunks["identifier"].alias("recipe"),
            F.count_if(is_first_chunk).alias("repeats"),
        )
    )


def chunks(docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()) -> DataFrame:
    """Split each text into chunks. Concatenating ``content`` in ``position`` order restores it."""
    phrases, ends = F.col("phrases"), F.col("ends")

    def is_segment_end(phrase_no: Column) -> Column:
        phrase = F.get(phrases, phrase_no - 1)
        window = F.substring_index(phrase, " ", -chunking.window_words)
        word_count = (
            F.octet_length(phrase) - F.octet_length(F.replace(phrase, F.lit(" "))) + 1
        )
        # Boundary probability scales with word count, so phrase length does not skew chunk size.
        is_boundary = F.pmod(F.xxhash64(window), chunking.mean_words) < word_count
        return is_boundary | (phrase_no == F.size(phrases))

    start = F.coalesce(F.get(ends, F.col("stretch") - 1), F.lit(0))
    trailing_space = F.when(F.col("end") < F.size(phrases), " ").otherwise("")
    segment = F.concat(
        F.concat_ws(" ", F.slice(phrases, start + 1, F.col("end") - start)),
        trailing_space,
    )
    last_byte = F.greatest(F.length("bytes") - 1, F.lit(0))
    chunk_offsets = F.sequence(F.lit(0), last_byte, F.lit(chunking.max_bytes))
    content = F.substring("bytes", F.col("byte") + 1, chunking.max_bytes)
    fingerprint = F.shiftrightunsigned(
        F.xxhash64("content"), 64 - chunking.fingerprint_bits
    )
    # The arrays are never empty. Outer explodes stop Spark from evaluating them twice to check.
    return (
        docs.select(
            "doc_id",
            text_digest().alias("text_sha256"),
            F.split(text_or_empty(), _PHRASE_END_PATTERN).alias("phrases"),
        )
        .withColumn(
            "ends", F.filter(F.sequence(F.lit(1), F.size(phrases)), is_segment_end)
        )
        .select("*", F.posexplode_outer(ends).alias("stretch", "end"))
        .select(*_DOCUMENT_KEY, "stretch", segment.cast("binary").alias("bytes"))
        .withColumn("byte", F.explode_outer(chunk_offsets))
        .select(
            *_DOCUMENT_KEY,
            F.struct("stretch", "byte").alias("position"),
            content.alias("content")
        )
        .withColumn("fingerprint", fingerprint)
    )
