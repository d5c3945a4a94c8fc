"""Corpus table schemas and column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.session import materialise

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_BLOOM_FILTER_WORDS = 1 << 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def text_digest() -> Column:
    """Return the hex SHA-256 of ``text_or_empty``, used to distinguish rows that share an id."""
    return F.sha2(text_or_empty(), 256)


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any columns with the same names."""
    temp_col = unused_column_name(df)
    with_struct = df.withColumn(temp_col, struct_col)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def split_by_bloom_filter(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents by ``doc_id`` into possible matches and definite non-matches for ``ids``.

    Broadcasts a bounded-size Bloom filter to avoid shuffling the text.
    """
    word_col = unused_column_name(docs)
    doc_id = F.col("doc_id").cast("bigint")
    bits_col = f"{word_col}bits"
    word_index = F.pmod(F.xxhash64(doc_id), _BLOOM_FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(doc_id), 64)
    )
    bloom_filter = ids.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    probed = docs.withColumn(word_col, word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    is_set = bit_mask.bitwiseAND(F.coalesce(bits_col, F.lit(0))) != 0
    return probed.filter(is_set).drop(word_col, bits_col), probed.filter(~is_set).drop(
        word_col, bits_col
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that ``decisions`` marks as ``kept``, preserving all columns.

    Every document must have a decision, keyed by ``doc_id`` and ``text_sha256``. Rows with the same
    key are deduplicated deterministically. Text is shuffled only for rows whose id may match a
    dropped or duplicate row.
    """
    decisions = materialise(decisions.select("doc_id", "text_sha256", "kept"))
    is_unique_and_kept = F.bool_and("kept") & (F.count("*") == 1)
    ids_to_check = (
        decisions.groupBy("doc_id")
        .agg(is_unique_and_kept.alias("is_clear"))
        .filter("NOT is_clear")
    )
    docs_to_check, passthrough_docs = split_by_bloom_filter(docs, ids_to_check)

    key_col = unused_column_name(docs)
    rank_col = f"{key_col}_rank"
    dedup_window = Window.partitionBy(key_col).orderBy(
        row_hash(docs.drop("text")), F.isnull("text")
    )
    deduplicated = (
        docs_to_check.withColumn(
            key_col, F.struct("doc_id", text_digest().alias("text_sha256"))
        )
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
    )
    kept_keys = decisions.filter("kept").select(
        F.struct("doc_id", "text_sha256").alias(key_col)
    )
    return passthrough_docs.union(
        deduplicated.join(kept_keys.distinct(), key_col, "left_semi").drop(
            key_col, rank_col
        )
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of name or type, for use as a deterministic tie-breaker."""
    return F.xxhash64(
        F.to_json(F.struct(*(f"`{x.replace('`', '``')}`" for x in df.columns)))
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that is longer than any in ``df`` and so cannot collide."""
    return "_" * (1 + max(map(len, df.columns)))
