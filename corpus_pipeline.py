"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. Its result
is materialized as Parquet in shared storage and read back by the next stage, so losing an executor
recomputes at most one stage's tasks. All stages except the last return the document schema.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.queries import (
    BYTE_VOCABULARY,
    quality_classifier,
    count_document_words,
    compute_source_sampling_rates,
)
from tillhouse.llm.simhash import drop_simhash_duplicates
from tillhouse.llm.tables import (
    read_corpus_table,
    configure_corpus_session,
    get_tokenizer_path,
)
from tillhouse.session import build_session
from tillhouse.storage.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier co-trained on the corpus labels."""
    docs = _select_document_columns(docs)
    return quality_classifier(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each cluster."""
    return drop_simhash_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, dropping documents that become empty."""
    was_modified = F.col("removed_words") > 0
    n_chars = F.when(was_modified, F.length("text")).otherwise(F.col("n_chars"))
    cleaned = remove_repeated_passages(_select_document_columns(docs)).withColumn(
        "n_chars", n_chars
    )
    return cleaned.where(~was_modified | (F.col("text") != "")).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their weights, returning one row per document copy."""
    docs = _select_document_columns(docs)
    return mix_sources(
        docs, compute_source_sampling_rates(count_document_words(docs))
    ).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and token count."""
    encoded = ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY)).encode(
        _select_document_columns(docs)
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def _select_document_columns(docs: DataFrame) -> DataFrame:
    configure_corpus_session(docs.sparkSession)
    return docs.select(COLUMNS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into token ids.")
    parser.add_argument("corpus", help="a folder with the tables documents and labels")
    parser.add_argument("output", help="a new folder for the result")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
