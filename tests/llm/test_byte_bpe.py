import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.settings import settings
from tillhouse.llm.byte_bpe import LONGEST_FOLDED_WORD, ByteBpe
from tillhouse.llm.tables import get_tokenizer_path


def assert_encoding_matches_tiktoken(spark, tokenizer, texts, **options):
    reference = tiktoken.Encoding(
        "test",
        pat_str=tokenizer.pattern,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "token_ids")
    encoded = tokenizer.encode(docs, **options)
    rows = encoded.withColumn("decoded", tokenizer.decode(F.col("token_ids"))).collect()
    assert sorted(row.doc_id for row in rows) == [*range(len(texts))]
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == reference.encode_ordinary(text), text[:80]
        assert row.decoded == text.encode()
    assert_columns_preserved(rows)
    return encoded


def test_edge_case_and_long_texts_match_tiktoken_without_shuffle(spark):
    letters = "".join(random.Random(0).choices("etaoinshré", k=60_000))
    near_limit = [
        letters[: LONGEST_FOLDED_WORD - 100 + offset] for offset in range(0, 40, 3)
    ]
    noise = "".join(
        chr(code) for code in random.Random(1).choices(range(0x700), k=3_000)
    )
    boundary_cases = ["a" * LONGEST_FOLDED_WORD, "a" * (LONGEST_FOLDED_WORD + 1)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_cases,
        *near_limit,
        letters,
        " " * 5_000,
        noise,
        prose(1, 50_000),
    ]
    tokenizer = ByteBpe.from_file(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = assert_encoding_matches_tiktoken(spark, tokenizer, texts)
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("seed", range(2))
def test_random_ranks_merge_leftmost_first_under_cache_eviction(spark, seed):
    rng = random.Random(seed)
    tokens = sorted(
        {bytes(rng.choices(b"ab ", k=rng.randint(2, 5))) for _ in range(70)}
    )
    rng.shuffle(tokens)
    ranks = {
        token: rank
        for rank, token in enumerate([bytes([b]) for b in range(256)] + tokens)
    }
    texts = ["".join(rng.choices("aaabbb ", k=80)) for _ in range(60)]
    texts.append("".join(rng.choices("ab", k=3_000)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_encoding_matches_tiktoken(
            spark, ByteBpe(ranks), texts, remembered_words=40
        )
