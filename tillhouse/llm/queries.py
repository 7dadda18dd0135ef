"""Corpus processing jobs that read tables from a data directory and return per-row reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import chat, mixing, rules
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.classifier import QualityClassifier, co_train
from tillhouse.llm.embedding_dedup import group_similar_embeddings
from tillhouse.llm.language_model import KneserNeyModel
from tillhouse.llm.passages import remove_repeated_passages
from tillhouse.llm.simhash import find_simhash_groups
from tillhouse.llm.tables import read_corpus_table, get_tokenizer_path
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.words import word_count
from tillhouse.storage.scratch import materialize, new_scratch_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)


def build_chat_report(messages: DataFrame) -> DataFrame:
    """Format plain-text turns as conversations, parse them back, and report sizes and hashes."""
    conversations = chat.format_conversations(
        messages.withColumn("parts", chat.text_parts("text"))
    )
    parsed = conversations.withColumns(
        {
            "turns": chat.parse_turns(F.col("formatted")),
            "loss": chat.extract_masked_text(F.col("formatted"), F.col("loss_mask")),
        }
    )
    lines = F.flatten(
        F.transform("turns", lambda turn: F.array(turn["role"], turn["text"]))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(F.concat(F.array_join(lines, "\n"), F.lit("\n"))).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report hashes of the token ids and decoded bytes."""
    tokenizer = ByteBpe.from_file(get_tokenizer_path(BYTE_VOCABULARY))
    ids = F.col("token_ids")
    return tokenizer.encode(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        _sha256(F.array_join(ids.cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(tokenizer.decode(ids)).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the weighted source mix samples from each document."""
    doc_sizes = count_document_words(read_corpus_table(spark, data_dir, "documents"))
    return mixing.build_mix_report(
        doc_sizes, "size", compute_source_sampling_rates(doc_sizes)
    )


def count_document_words(docs: DataFrame) -> DataFrame:
    """Return each document's id, source and word count (``size``), materialized for reuse."""
    return materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def compute_source_sampling_rates(doc_sizes: DataFrame) -> DataFrame:
    """Compute sampling rates and seeds that apply ``SOURCE_WEIGHTS`` and keep the total size."""
    size = F.col("size")
    sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(doc_sizes, size), SOURCE_WEIGHTS
    )
    return mixing.with_best_seeds(doc_sizes, size, mixing.compute_mixing_rates(sources))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its duplicate group."""
    return group_similar_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_simhash_groups(_read_texts(spark, data_dir)).withColumn(
        "fingerprint", hex_fingerprint
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels")
    ).score(docs)
    return scored.select(
        "doc_id",
        (1 - F.col("p_low_quality")).alias("quality_score"),
        F.col("p_toxic").alias("toxic_score"),
        "kept",
    )


def quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityClassifier:
    """Train a classifier on ``labels`` to reject low-quality or toxic documents."""
    reject_conditions = {
        "low_quality": F.col("quality") == 0,
        "toxic": F.col("toxic") == 1,
    }
    return co_train(docs, labels, reject_conditions)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY)
    write_token_files(
        _read_texts(spark, data_dir),
        output_dir,
        tokenizer_path,
        END_OF_DOCUMENT,
        by_words=True,
    )
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on 6/7 of the documents, and score all with it and with a unigram baseline."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = _read_texts(spark, data_dir).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    model = KneserNeyModel.train(
        docs.where(~F.col("held_out")), new_scratch_path(spark, "model")
    )
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality signals and whether it passes the quality rules."""
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = rules.apply_quality_rules(
        _read_texts(spark, data_dir), reported=signals
    )
    base_failed = rules.TOO_SHORT.broken(F.col) | rules.REPETITIVE.broken(F.col)
    return evaluated.select(
        "doc_id", *signals, base_failed.alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents, and return the cleaned text and the passages."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    has_repeats = (F.col("removed_words") > 0).alias("has_repeats")
    return deduplicated.select(
        "doc_id", has_repeats, "removed_words", "passages", "text"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
