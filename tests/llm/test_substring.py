from __future__ import annotations

import random

import pytest

from pitchline.llm.substring import drop_repeated_passages


def brute_force(texts, width):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - width + 1):
            window = tuple(words[at:at + width])
            if window in seen:
                gone[at:at + width] = [True] * width
            seen.add(window)
        out[i] = ([w for w, g in zip(words, gone) if not g], len(words), sum(gone))
    return out


@pytest.mark.parametrize("bits", [27, 6])  # a sketch that is far too small changes nothing
def test_random_documents_match_brute_force(documents, bits):
    random.seed(2)
    pool = ["a", "b", "é", "dd", "e,", " "]
    texts = [" ".join(random.choices(pool, k=random.randint(0, 80))) for _ in range(60)]
    passage = " ".join(f"w{i}" for i in range(50))
    texts += [None, "", "\n", passage, f"Start. {passage}\tend", f"{passage}\n\n{passage}", "same " * 100, texts[0], texts[0]]
    rows = drop_repeated_passages(documents(texts), width=6, sketch_bits=bits).collect()
    assert {r.doc_id: ((r.text or "").encode().split(), r.n_words, r.n_removed) for r in rows} == brute_force(texts, 6)
    untouched = {r.doc_id: r.text for r in rows if not r.n_removed}
    assert all(text == texts[i] for i, text in untouched.items())


def test_columns_and_empty_table(documents):
    docs = documents([])
    out = drop_repeated_passages(docs)
    assert out.columns == [*docs.columns, "n_words", "n_removed"] and out.count() == 0
