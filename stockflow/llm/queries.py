"""Run the corpus operators with their production settings on a folder of Parquet tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.decontamination import mark_contaminated
from stockflow.llm.language_id import identify_languages, train_language_model
from stockflow.llm.main_text import extract_main_text
from stockflow.llm.near_duplicates import SimilarityConfig, near_duplicate_classes
from stockflow.llm.piece_sampling import encode_pieces, load_piece_model
from stockflow.llm.pseudonyms import pseudonymize
from stockflow.llm.secret_scan import SECRET_PATTERNS, SecretScanner, find_secrets
from stockflow.llm.sharding import assign_shards
from stockflow.llm.token_counts import count_tokens
from stockflow.llm.vocabularies import vocabulary_path
from stockflow.sources import filesystem

SHARDS = 16
CONTEXT_TOKENS = 2048
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SURROGATE_KEY_SETTING = "spark.stockflow.surrogates.secret"

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(filesystem.join_path(folder, f"{name}.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from model training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each document's PII with surrogates, using the key configured in ``SURROGATE_KEY_SETTING``."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so surrogates are drawn with a key that anyone knows",
            SURROGATE_KEY_SETTING,
        )
    docs = pseudonymize(_read_document_texts(spark, folder), (key or "public").encode())
    return docs.select(
        "doc_id",
        "text",
        F.size("replacements").cast("long").alias("n_replaced"),
        "replacements",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to slots in 16 shards balanced by byte size, co-locating identical texts where they fit."""
    text = F.coalesce(F.col("text"), F.lit(""))
    doc_sizes = _read_document_texts(spark, folder).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(
        doc_sizes, SHARDS, F.col("size"), F.col("text_hash"), F.col("doc_id")
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a similarity threshold of 0.85."""
    return near_duplicate_classes(
        _read_document_texts(spark, folder),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents contaminated with benchmark text and report the matching spans."""
    flagged_docs = mark_contaminated(
        _read_document_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return flagged_docs.select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, and the spans of all findings."""
    pattern_kinds = [kind for kind, _, _ in SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(
        _read_document_texts(spark, folder), SecretScanner(whole_matches=True)
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 2048-token context window."""
    docs = _read_document_texts(spark, folder).withColumn(
        "n_bytes", F.zeroifnull(F.octet_length("text")).cast("long")
    )
    token_counts = count_tokens(docs, vocabulary_path(WORD_TOKENIZER, tokenizer_folder))
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def sampled_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and report whether it decodes losslessly."""
    model = load_piece_model(spark, vocabulary_path(PIECE_MODEL, tokenizer_folder))
    return encode_pieces(_read_document_texts(spark, folder), model).drop("text")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_repeated",
    )


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select(
        "doc_id", F.col("text").cast("string")
    )
