"""Corpus jobs that run each operator with production settings on the tables in a data directory.

Each job takes ``(spark, data_dir)``, reads full tables and returns one row per document, page,
vector, conversation or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.chat import format_conversations
from casebook.llm.embeddings import find_near_duplicate_vectors
from casebook.llm.fingerprints import hex_digits, with_fingerprint
from casebook.llm.language import LanguageModel, fit_language_model, with_language
from casebook.llm.license_rules import FAMILY_RULES
from casebook.llm.licenses import distinct_labels, with_licenses
from casebook.llm.mixing import MixConfig, plan_mix
from casebook.llm.packing import SequenceCapacity, pack_sequences
from casebook.llm.simhash import find_near_duplicate_groups
from casebook.llm.tokens import tokenize_documents, resolve_tokenizer_path
from casebook.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from casebook.llm.urls import build_rule_table, with_verdicts
from casebook.sources.tables import table_path

ALLOWED_URLS = ("example.net/en/", "org/fr/")
BLOCKED_URLS = ("net/", "example.com/de/")
MIX = MixConfig(weights=(5, 2, 1), budget_share=1.5, max_epochs=2)
TOXIC_FROM = 0.7
DUPLICATE_COSINE = 0.98
SEQUENCE = SequenceCapacity(tokens=2048)
LANGUAGE_PIECES = "piece_bpe_32k.model"
TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages``, ``conversations`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(folder, name))


def _in_fold(n_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _is_toxicity_holdout() -> Column:
    return _in_fold(3, 1)


def _is_language_holdout() -> Column:
    return _in_fold(5, 0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~_is_toxicity_holdout()))


def train_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Train on four fifths of the documents, holding out the rest for evaluation."""
    tokenizer_path = resolve_tokenizer_path(LANGUAGE_PIECES, tokenizer_dir)
    return fit_language_model(docs.filter(~_is_language_holdout()), tokenizer_path)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents, split those longer than a sequence, and pack the resulting pieces."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    return pack_sequences(
        tokenize_documents(docs, tokenizer_path, SEQUENCE.tokens, by_word=True),
        SEQUENCE,
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses and locate mentions of the MIT, Apache and GPL families.

    The ``base`` columns cover every plain mention of these families, including those suppressed by
    a more specific rule. ``labels`` combines their labels with those of unsuppressed detections.
    """
    mentions = F.filter(
        "detections", lambda detection: detection["rule"] < len(FAMILY_RULES)
    )
    scanned = with_licenses(read_corpus_table(spark, data_dir)).withColumn(
        "base", mentions
    )
    families = distinct_labels(F.col("base"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(families, ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(families, "licenses")), ",").alias(
            "labels"
        ),
        F.col("license_score").alias("score"),
        F.array_join("licenses", ",").alias("resolved_labels"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 128-byte MinHash signature for comparing documents without their text."""
    return with_fingerprint(read_corpus_table(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Two documents are linked if their Hamming distance is at most 3.
    """
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", hex_digits(F.col("fingerprint")))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, using the host as written."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return with_verdicts(pages, rules, bare_hosts=False).drop("url")


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, applying minimum-cost edits so that roles alternate."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    return plan_mix(
        read_corpus_table(spark, data_dir).select("doc_id", "text", "source"), MIX
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag those held out from training."""
    docs = read_corpus_table(spark, data_dir)
    return with_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_toxicity_holdout(),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def identify_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language and flag those held out from training."""
    docs = read_corpus_table(spark, data_dir)
    return with_language(docs, train_language_model(docs, tokenizer_dir)).select(
        "doc_id",
        _is_language_holdout(),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
    )


def group_near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate vectors within each label and mark one per group to keep."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, DUPLICATE_COSINE, within=["label"])


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a sequence of at most 2,048 tokens."""
    return packed_pieces(read_corpus_table(spark, data_dir), tokenizer_dir)
