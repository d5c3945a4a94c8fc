"""Entry points that run each operator on the full tables in a data directory.

They return compact, verifiable summaries of the operators' output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    alignment,
    bpe,
    cross_polytope,
    divergence,
    exact_dedup,
    language,
    line_dedup,
    packing,
    quality,
    secret_scan,
    simhash,
    suffix_tree,
    token_files,
    vocabularies,
)
from tallyhouse.llm.corpus import in_fold, read_corpus_table
from tallyhouse.llm.tokenising import (
    BYTE_VOCABULARY,
    PIECE_VOCABULARY,
    WORD_VOCABULARY,
    tokenizer_file,
)
from tallyhouse.session import materialise, new_scratch_path


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality, training on labelled ones with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    model = quality.train(quality.join_labels(docs, labels))
    predicted = (F.col("score") >= threshold).cast("int")
    scored = quality.score(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the exact duplicate to keep, which is the one with the largest id."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training with one of seven folds held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 7)
    metric_cols = "n_tokens", "n_known", "train_tokens", "base_score", "score"
    scored = suffix_tree.train_and_score(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *metric_cols)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4096-token training sequences, aiming to minimise their number."""
    tokenizer_path = tokenizer_file(WORD_VOCABULARY, tokenizer_dir)
    return packing.plan_packing(
        read_corpus_table(spark, data_dir), tokenizer_path, capacity=4096, end_id=1
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values.

    Each span covers the full match, so an assignment's span starts at the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column, index: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        span = F.concat_ws(":", kind, start, finding["end"]).alias("span")
        return F.struct(
            start, F.array_position(F.lit([*secret_scan.KINDS]), kind), index, span
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    kinds = secret_scan.BASE_KINDS
    return secret_scan.find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by a SimHash Hamming distance of at most 4."""
    components = simhash.find_near_duplicates(read_corpus_table(spark, data_dir))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return components.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of same-label embeddings linked by cosine similarity >= 0.98."""
    return cross_polytope.find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training with one of four folds held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.train(docs.filter(~held_out))
    )
    n_spans = F.size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    tokenizer_path = tokenizer_file(WORD_VOCABULARY, tokenizer_dir)
    return bpe.round_trip(read_corpus_table(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return offsets and checksums."""
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer_path = tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)
    token_files.write_tokens(
        read_corpus_table(spark, data_dir), folder, tokenizer_path, end_id=2
    )
    return token_files.read_documents(spark, folder).select(
        "doc_id",
        "start",
        F.floor(F.length("ids") / 4).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links."""
    vocab_a = vocabularies.load_byte_level(
        spark, tokenizer_file(BYTE_VOCABULARY, tokenizer_dir)
    )
    vocab_b = vocabularies.load_sentencepiece(
        spark, tokenizer_file(PIECE_VOCABULARY, tokenizer_dir)
    )
    aligned = alignment.align_tokens(
        read_corpus_table(spark, data_dir), vocab_a, vocab_b
    ).select(
        "doc_id",
        F.size("a_ids").cast("bigint").alias("n_a"),
        F.size("b_ids").cast("bigint").alias("n_b"),
        F.when(F.col("groups") == "", "")
        .otherwise(F.sha2("groups", 256))
        .alias("groups_sha256"),
        "links",
        "n_links",
    )
    # Each group ends in exactly one link.
    count_cols = (
        "n_a",
        "n_b",
        F.col("n_links").alias("n_groups"),
        "n_links",
        "n_best",
        "count_sum",
    )
    return alignment.score_links(materialise(aligned)).select(
        "doc_id", *count_cols, "groups_sha256"
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate long lines found in three or more documents, keeping them only in the last one.

    Documents from previous runs with the same ``store`` are also counted.
    """
    deduped = line_dedup.deduplicate(read_corpus_table(spark, data_dir), store=store)
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_lines", "n_dropped", digest)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's same-language peers by divergence, and its ten most distinctive terms."""
    return divergence.audit_sources(read_corpus_table(spark, data_dir))
