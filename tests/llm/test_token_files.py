from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tillhouse.llm.rans import CorruptBlock, FrequencyTable
from tillhouse.llm.tables import get_tokenizer_path
from tillhouse.llm.token_files import read_token_files, write_token_files

FREQUENCY_TABLE = FrequencyTable.from_counts(np.array([10**12, 0, 1, 5, 300, 7]))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5), max_size=300), st.integers(1, 9), st.data())
def test_decodes_any_block_range_from_checkpoints(ids, steps, data):
    block = FREQUENCY_TABLE.encode(np.array(ids, np.uint8), checkpoint_steps=steps)
    assert FREQUENCY_TABLE.decode(block).tolist() == ids
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert FREQUENCY_TABLE.decode(block, start, end).tolist() == ids[start:end]


def test_large_block_compresses_close_to_entropy_bound():
    ids = np.random.default_rng(0).zipf(1.2, 2_500_001) % 50_000
    counts = np.bincount(ids)
    table = FrequencyTable.from_counts(counts)
    block = table.encode(ids)
    assert (table.decode(block) == ids).all()
    assert 8 * len(block) < 1.04 * -np.log2(counts[ids] / len(ids)).sum()


def test_decode_detects_corruption_and_frequency_table_mismatch():
    block = FREQUENCY_TABLE.encode(np.arange(40) % 6)
    corrupted = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for bad_block in [*corrupted, block[:-4], b""]:
        with pytest.raises(CorruptBlock):
            FREQUENCY_TABLE.decode(bad_block)
    with pytest.raises(CorruptBlock, match="another frequency table"):
        FrequencyTable.from_counts(np.ones(6, int)).decode(block)


@pytest.mark.parametrize(
    "name, by_words", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, tmp_path, name, by_words
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-4, prose(0, 30_000)),
        (None, "last"),
        *[(50, "same")] * 30,
    ]
    rows += [(1_000 - seed, prose(seed)) for seed in range(100)]
    folder = str(tmp_path / "tokens")
    path = get_tokenizer_path(name)
    docs = with_conflicting_columns(documents(spark, rows))
    sizes = {"block_tokens": 900, "file_tokens": 20_000}
    write_token_files(docs, folder, path, 2, by_words=by_words, **sizes)
    assert len([*Path(folder).glob("blocks/*.rans")]) > 2

    tokenizer = Tokenizer.from_file(path)
    expected = []
    start = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert read_token_files(spark, folder).orderBy("start").collect() == expected
    range_df = read_token_files(spark, folder, expected[60][1] - 1, expected[71][1])
    assert range_df.orderBy("start").collect() == expected[60:71]


def test_rejects_existing_output_folder_and_corrupt_files(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    path = get_tokenizer_path("word_bpe_49k.json")
    docs = documents(spark, [(1, prose(1))])
    write_token_files(docs, folder, path, 2)
    with pytest.raises(FileExistsError):
        write_token_files(docs, folder, path, 2)

    (block_file,) = Path(folder).glob("blocks/*.rans")
    # Orphan files from failed task attempts must be ignored on read.
    block_file.with_name("000000-lost.rans").write_bytes(b"half a block")
    assert read_token_files(spark, folder).count() == 1
    block_file.write_bytes(block_file.read_bytes()[:-4] + b"oops")
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_token_files(spark, folder).collect()
