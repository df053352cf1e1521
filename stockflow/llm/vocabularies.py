"""Locate and read tokenizer files. They are read once on the client, so executors don't need a copy."""

import os
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from stockflow.errors import ConfigurationError
from stockflow.sources import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ConfigurationError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return filesystem.join_path(tokenizer_dir, filename)


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from the client's local filesystem, or through Spark if the path has a URI scheme."""
    if urlparse(path).scheme:
        return bytes(
            spark.read.format("binaryFile")
            .load(filesystem.escape_glob(path))
            .first()
            .content
        )
    return Path(path).read_bytes()
