"""Tokenizer file paths and pseudonymization key settings for the built-in queries."""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.gridlapse.pseudonym.secret"

PIECE_MODEL = "piece_bpe_32k.model"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_DEMO_KEY = "a public key for trial runs"

log = logging.getLogger(__name__)


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a public tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If unset, warn and use the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set: anyone can reverse these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or _DEMO_KEY
