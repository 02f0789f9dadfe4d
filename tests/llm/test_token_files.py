from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchline.llm import coder
from pitchline.llm.token_files import FILE_SCHEMA, joined_crc32, read_documents, write_token_files


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_blocks_survive_coding():
    rng = np.random.default_rng(0)
    blocks = [np.zeros(5000, int), rng.integers(0, 65536, 3000), np.zeros(0, int), np.array([65535]),
              np.tile(np.arange(7), 500), np.r_[np.zeros(3000, int), rng.integers(0, 65536, 1000)], rng.zipf(1.3, 6000) % 50000]
    coded = coder.encode(blocks)
    assert all((a == b).all() for a, b in zip(blocks, coder.decode(coded, [len(b) for b in blocks]), strict=True))
    assert len(coded[0]) < 200 and len(coded[6]) < 2 * len(blocks[6])
    with pytest.raises(ValueError):
        coder.encode([np.array([65536])])


def test_joined_checksums():
    random.seed(0)
    pieces = [random.randbytes(n) for n in (5, 0, 1000, 1)]
    assert joined_crc32([(zlib.crc32(p), len(p)) for p in pieces]) == zlib.crc32(b"".join(pieces))


def test_round_trip_equals_the_tokenizer_library(spark, documents, tokenizer_path, tmp_path):
    random.seed(2)
    texts = [None, "", " ", "! !", "word " * 30_000, "\U0001f600", *(" ".join(random.choices("ab c, the\n".split(" "), k=99)) for _ in range(50))]
    write_token_files(documents(texts), str(tmp_path / "files"), tokenizer_path)
    rows = {r.doc_id: tuple(r)[1:] for r in read_documents(spark, str(tmp_path / "files")).collect()}
    library, start = Tokenizer.from_file(tokenizer_path), 0
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert rows[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_damage_is_found_and_empty_tables(spark, documents, tokenizer_path, tmp_path):
    write_token_files(documents(["some words"] * 3), str(tmp_path / "good"), tokenizer_path)
    good = spark.read.schema(FILE_SCHEMA).parquet(str(tmp_path / "good"))
    good.withColumn("crc32", F.col("crc32") + 1).write.parquet(str(tmp_path / "bad"))  # damaged on purpose
    with pytest.raises(Exception, match="damaged"):
        read_documents(spark, str(tmp_path / "bad")).collect()
    write_token_files(documents([]), str(tmp_path / "none"), tokenizer_path)
    assert read_documents(spark, str(tmp_path / "none")).count() == 0
