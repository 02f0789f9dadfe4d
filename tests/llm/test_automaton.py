from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from pitchline.llm.automaton import encode_and_decode

ODD = [None, "", "  ", "a" * 5000, "It's they're ΣΑΣ ΟΔΟΣ Straße İstanbul", "x\x1cy \x1f z\x85w\xa0q r",
       "<|endoftext|> a<|startoftext|>b <|endoftext|", "é café ́x", "123 ١٢٣ ½ ²", "日本語 👩‍👩‍👧 ﻿ x​z", "\x00 a\x00b", "ǅ ẞ ﬁ"]


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_equal_the_tokenizer_library(documents, tokenizer_path):
    random.seed(1)
    texts = ODD + ["".join(random.choices("abcdetn '\n.,!éσΣß1२  ̀", k=60)) for _ in range(300)]
    texts += ["".join(map(chr, random.choices(range(0x20, 0x2FFF), k=30))) for _ in range(200)]
    library = Tokenizer.from_file(tokenizer_path)
    rows = {r.doc_id: r for r in encode_and_decode(documents(texts), tokenizer_path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].ids == ids
        assert rows[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(documents, tokenizer_path):
    assert encode_and_decode(documents([]), tokenizer_path).count() == 0
