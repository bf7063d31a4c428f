"""Load the input tables and the tokenizer for the corpus jobs."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tapehouse.llm.bpe import ByteLevelBpe

_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_default_tokenizer(tokenizer_dir: str | None = None) -> ByteLevelBpe:
    """Load the 50,000-merge byte-level BPE from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return ByteLevelBpe.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    )
