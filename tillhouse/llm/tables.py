"""Read corpus tables, stored as ``<name>.parquet`` in one directory, and locate tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import configure_session

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# By default an Arrow batch of long texts can reach 64 MB, and each task holds several copies.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    """Apply session defaults for corpus jobs without overriding existing settings."""
    if spark.conf.get(_BATCH_LIMIT[0], None) is None:
        spark.conf.set(*_BATCH_LIMIT)
    return configure_session(spark)


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return (
        configure_corpus_session(spark)
        .read.schema(SCHEMAS[table_name])
        .parquet(f"{folder}/{table_name}.parquet")
    )


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
