from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pitchline.llm import suffixes
from pitchline.llm.suffixes import common_prefixes, drop_repeated_strings, sorted_suffixes


def brute_force(texts, width):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + width] for t in raw for i in range(len(t) - width + 1))
    out = {}
    for i, t in enumerate(raw):
        gone = [False] * (len(t) + 1)
        for at in range(len(t) - width + 1):
            if seen[t[at:at + width]] > 1:
                gone[at:at + width] = [True] * width
        spans = sum(a and not b for a, b in zip(gone, gone[1:]))
        out[i] = (bytes(c for c, g in zip(t, gone) if not g), len(t), sum(gone), spans)
    return out


@pytest.mark.parametrize("alphabet", [b"ab", b"abcdefgh", b"a", b"\x00\xff"])
def test_suffixes_are_sorted(alphabet):
    random.seed(len(alphabet))
    text = bytes(random.choices(alphabet, k=400))
    starts = np.array([random.random() < 0.7 for _ in text])
    starts[-30:] = False
    order = sorted_suffixes(text, starts, 30)
    assert sorted(order.tolist()) == np.flatnonzero(starts).tolist()
    found = [text[i:i + 30] for i in order]
    assert found == sorted(found)
    shared = [next((k for k in range(30) if a[k] != b[k]), 30) for a, b in zip(found, found[1:])]
    assert common_prefixes(text, order, 30).tolist() == shared


def made_texts():
    random.seed(4)
    words = ["ab", "né", "c", "dd ", "\n", "xyz", "日本"]
    texts = ["".join(random.choices(words, k=random.randint(0, 90))) for _ in range(40)]
    passage = "".join(random.choices(words, k=40))
    texts += [f"{a}{passage}{b}" for a, b in zip(texts[:12], texts[12:24])]
    return [*texts, None, "", passage, passage + passage, "a" * 90, "ab" * 60, texts[3], texts[3], texts[5][1:]]


@pytest.mark.parametrize("most, at_once", [(10_000, 1 << 20), (3, 1 << 20), (10_000, 50)])
def test_repeated_strings_match_brute_force(documents, monkeypatch, most, at_once):
    monkeypatch.setattr(suffixes, "SURROUNDINGS", most)
    monkeypatch.setattr(suffixes, "TEXT_AT_ONCE", at_once)
    texts = made_texts()
    rows = drop_repeated_strings(documents(texts), width=24).collect()
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows}
    assert found == brute_force(texts, 24)


def test_repeated_ids_and_empty_table(documents):
    rows = drop_repeated_strings(documents([(1, "x" * 9 + "y" * 20), (1, "z" * 40), (None, "p" + "q" * 3 + "r" * 5)]), width=8).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 29), (1, 40)]
    docs = documents([])
    out = drop_repeated_strings(docs)
    assert out.columns == [*docs.columns, "kept", "n_bytes", "n_removed", "n_spans"] and out.count() == 0
