"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns, including extra columns with any name. Every stage
processes full texts of any length and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import exact_dedup, language, packing, secret_scan, simhash
from tallyhouse.llm.corpus import read_corpus_table
from tallyhouse.llm.tokenising import WORD_VOCABULARY, tokenizer_file
from tallyhouse.session import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus and drop documents in unknown languages.

    Null and empty texts are dropped. If there are no ``lang`` labels to train on, every text that
    contains a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    return language.filter_known_languages(docs, language.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, treating null as empty and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the row with the smallest id.

    Null texts and texts without words all have a fingerprint of zero.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=4, max_distance=4)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials so that models cannot memorise them.

    No rows are dropped, and null texts remain null.
    """
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign their chunks, with token ids, to 4096-token sequences.

    Null or empty text yields only the end token. Duplicate rows are packed independently.
    """
    return packing.plan_packing_with_ids(
        docs, tokenizer_file(WORD_VOCABULARY), capacity=4096, end_id=1
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Run all stages and write the ``ids`` of each ``sequence_id`` to a new Parquet directory."""
    packing.concat_pieces(run(spark, sf_dir)).write.parquet(output_dir)
