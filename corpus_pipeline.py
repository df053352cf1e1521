"""Turn raw documents into training tokens: filter by language, deduplicate, decontaminate, redact and tokenize.

Each stage takes the previous stage's output, plus the corpus directory for any other table it needs.
All stages but the last preserve their input columns, including extra ones. Empty input passes through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.decontamination import drop_contaminated
from stockflow.llm.frames import unique_column_name
from stockflow.llm.language_id import drop_unidentified, train_language_model
from stockflow.llm.near_duplicates import drop_near_duplicates
from stockflow.llm.piece_sampling import encode_pieces, load_piece_model
from stockflow.llm.queries import PIECE_MODEL, read_table
from stockflow.llm.secret_scan import redact_secrets
from stockflow.llm.vocabularies import vocabulary_path
from stockflow.sources import filesystem
from stockflow.sources.scratch import new_scratch_path

BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since tasks hold several copies of each batch."""
    if spark.conf.get(BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(BATCH_SIZE_SETTING, "4m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no language learned from the nullable ``lang`` column."""
    _set_default_arrow_batch_size(spark)
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each near-duplicate cluster.

    Repeated rows are kept once. All empty texts are kept.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    _set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` on affected rows. Other rows, including null texts, are unchanged."""
    _set_default_arrow_batch_size(spark)
    original_text_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    if "n_chars" in docs.columns:
        redacted_length = F.when(
            F.col("text") != F.col(original_text_col), F.length("text")
        )
        redacted_df = redacted_df.withColumn(
            "n_chars", F.coalesce(redacted_length, "n_chars")
        )
    return redacted_df.drop(original_text_col)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each text with sampled piece IDs that decode losslessly. Null or empty text yields no pieces."""
    _set_default_arrow_batch_size(spark)
    return encode_pieces(
        docs, load_piece_model(spark, vocabulary_path(PIECE_MODEL))
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result under a new directory: ``output_dir`` or shared scratch."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        path = filesystem.join_path(output_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
