"""Cross-document line deduplication with an incremental index.

A line is *common* if it occurs in enough documents, and is then kept only in the one with the
largest id. The index therefore only needs the top few ids per line, however frequent the line is.

The index consists of immutable *runs*, each bucketed and sorted by line hash. A new batch is
filtered against them with a sort-merge anti join, and the remaining rows become a new level 0 run.
When a level is full, its runs are compacted into one run on the next level. Runs are never
reshuffled, and a row is rewritten once per level. Adding batches is idempotent and
order-independent.
"""

import string
from dataclasses import asdict, dataclass
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import valid_utf8_text, unused_column_name
from tallyhouse.llm.words import WHITESPACE
from tallyhouse.operators.joins import lookup
from tallyhouse.session import materialise, new_scratch_path, get_shuffle_partitions
from tallyhouse.sources.bucketed import (
    BucketedTable,
    bucket_count_property,
    read_bucketed_tables,
)
from tallyhouse.sources.namespace import Namespace

_WHITESPACE_CHARS = WHITESPACE.decode()
_HASH_BYTES = 16


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for common lines. Comparison ignores surrounding ASCII whitespace and A-Z case.

    Attributes:
        min_length: Lines with fewer code points than this after trimming are never common.
        min_documents: The minimum number of distinct documents that must contain a line.
    """

    min_length: int = 20
    min_documents: int = 3


class LineIndex:
    """An index of all lines added to a namespace, keyed by SHA-256 truncated to 128 bits.

    Each batch and each compaction is published as one release, so an interrupted job recovers by
    adding its last batch again. A new index gets one bucket per shuffle partition.
    """

    def __init__(
        self,
        namespace: Namespace,
        config: LineDedupConfig = LineDedupConfig(),
        runs_per_level: int = 3,
    ) -> None:
        if runs_per_level < 2:
            raise ValueError("runs_per_level must be at least 2")
        if (
            stored := namespace.marks.setdefault("line rule", asdict(config))
        ) != asdict(config):
            raise ValueError(f"the index in {namespace.root} was built with {stored}")
        namespace.marks.setdefault(
            bucket_count_property("line"), get_shuffle_partitions(namespace.spark)
        )
        namespace.create(_level_table(0))
        self.rule = config
        self._namespace = namespace
        self._runs_per_level = runs_per_level

    def add(self, docs: DataFrame) -> None:
        """Index a batch of documents. A document that is added again is still counted once."""
        self.add_lines(hash_lines(docs, self.rule))

    def add_lines(self, lines: DataFrame) -> None:
        """Index a batch of ``hash_lines`` output and compact any levels that become full."""
        namespace = self._namespace
        num_buckets = namespace.marks[bucket_count_property("line")]
        run = self._largest_holders(lines.dropna(subset="doc_id")).repartition(
            num_buckets, "line"
        )
        if any(self.run_counts()):
            indexed = self._all_runs().toDF("known_line", "holder", "holder_place")
            indexed_id = F.col("holder")
            is_last_rank = F.col("holder_place") == self.rule.min_documents
            is_redundant = (indexed_id == F.col("doc_id")) | (
                is_last_rank & (indexed_id > F.col("doc_id"))
            )
            join_condition = (F.col("line") == F.col("known_line")) & is_redundant
            run = run.join(indexed.hint("merge"), join_condition, "left_anti")
        namespace.publish(_level_table(0).append(run))

        for number in count():
            level = _level_table(number)
            if len(namespace.loads(level)) < self._runs_per_level:
                break
            runs = level.read(namespace)
            compacted = self._largest_holders(runs)
            namespace.publish(
                _level_table(number + 1).append(compacted), level.replace(runs.limit(0))
            )

    def common_lines(self) -> DataFrame:
        """Return each common ``line`` hash with its largest document id, as ``keeper``."""
        grouped = self._largest_holders(self._all_runs()).groupBy("line")
        line_stats = grouped.agg(
            F.max("doc_id").alias("keeper"), F.count("*").alias("holders")
        )
        return line_stats.filter(F.col("holders") == self.rule.min_documents).drop(
            "holders"
        )

    def run_counts(self) -> list[int]:
        """Return the number of runs on each level."""
        return [len(self._namespace.loads(level)) for level in self._levels()]

    def _levels(self) -> list[BucketedTable]:
        return list(
            takewhile(
                lambda level: level in self._namespace, map(_level_table, count())
            )
        )

    def _all_runs(self) -> DataFrame:
        return read_bucketed_tables(self._namespace, self._levels())

    def _largest_holders(self, lines: DataFrame) -> DataFrame:
        """Keep the largest document ids per line. Spark also applies the limit before shuffling."""
        rank = F.dense_rank().over(Window.partitionBy("line").orderBy(F.desc("doc_id")))
        ranked = lines.select("line", "doc_id", rank.alias("place"))
        return ranked.filter(F.col("place") <= self.rule.min_documents).distinct()


def deduplicate(
    docs: DataFrame,
    config: LineDedupConfig = LineDedupConfig(),
    batches: int = 5,
    store: str | None = None,
) -> DataFrame:
    """Index a corpus in ``batches``, then remove common lines as in ``drop_common_lines``.

    The texts are read twice in total, and the result does not depend on the number of batches. If
    ``store`` is set, the index is persisted there. Each incremental load then returns the same rows
    as if it were processed together with all earlier loads, without rereading their texts.
    """
    spark = docs.sparkSession
    staging_path = new_scratch_path(spark, "lines")
    index = LineIndex(Namespace(spark, store), config)
    batched_lines = hash_lines(docs, config).withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), batches)
    )
    batched_lines.write.partitionBy("batch").parquet(staging_path)
    lines = spark.read.schema(batched_lines.schema).parquet(staging_path)
    for batch in range(batches):
        index.add_lines(lines.filter(F.col("batch") == batch))
    return _remove_common_lines(docs, lines, index)


def drop_common_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Remove the index's common lines from each ``text``, except in each line's ``keeper`` document.

    Texts are split on line feeds. ``n_lines`` is the original line count, and ``n_dropped`` is the
    number removed. A null text is treated as a single empty line. Rows that share an id count as
    one document, but each is returned. Rows with a null id do not count towards making a line
    common, and never retain a common line. Each text is split in full, regardless of length. Other
    columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    return _remove_common_lines(docs, hash_lines(docs, index.rule), index)


def hash_lines(docs: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``line_no`` and the ``line`` hash, skipping short lines."""
    doc_lines = docs.select(_row_key().alias("row"), _split_lines().alias("lines"))
    exploded = doc_lines.select("row.*", F.posexplode("lines").alias("line_no", "line"))
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(_WHITESPACE_CHARS)))
    line = F.col("line")
    # Both branches lowercase only A-Z, but the first, for pure ASCII lines, is much faster.
    lowercased = F.when(
        F.length(line) == F.octet_length(line), F.lower(line)
    ).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    digest = F.substring(F.unhex(F.sha2(lowercased, 256)), 1, _HASH_BYTES)
    return trimmed.filter(F.length(line) >= config.min_length).withColumn(
        "line", digest
    )


def _remove_common_lines(
    docs: DataFrame, line_hashes: DataFrame, index: LineIndex
) -> DataFrame:
    """Join each text to the line numbers to drop, and remove them. The texts are shuffled once."""
    key_col = unused_column_name(docs)
    lines_col = f"{key_col}lines"
    dropped_col = f"{key_col}lost"
    lines_to_drop = (
        lookup(line_hashes, materialise(index.common_lines()), "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.struct("doc_id", "text_hash").alias(key_col))
        .agg(F.collect_set("line_no").alias(dropped_col))
    )
    joined = docs.withColumn(key_col, _row_key()).join(
        lines_to_drop.hint("shuffle_hash"), key_col, "left"
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda number: F.col(lines_col)[number]), "\n"
    )
    output_columns = {
        "text": F.coalesce(deduplicated_text, valid_utf8_text()),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("bigint"),
    }
    return (
        joined.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(key_col, lines_col, dropped_col)
    )


def _level_table(number: int) -> BucketedTable:
    """Define the table for one index level.

    A row's line occurs in at least ``place`` documents whose id is ``doc_id`` or greater.
    """
    schema = "line binary, doc_id bigint, place int"
    return BucketedTable(
        f"line_runs_{number}", schema, order_by=("line",), is_even=True
    )


def _split_lines() -> Column:
    return F.split(valid_utf8_text(), "\n")


def _row_key() -> Column:
    """Build a join key from the id and a text hash, which distinguishes rows that share an id."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))
