from __future__ import annotations

import random
from collections import defaultdict
from itertools import takewhile

from pitchline.llm.lines import drop_repeated_lines


def brute_force(texts, min_chars):
    """Delete the longest run from each line on that also starts earlier, if it qualifies."""
    docs = [None if t is None else t.split("\n") for t in texts]
    starts, gone = defaultdict(list), [set() for _ in docs]
    for d, body in enumerate(docs):
        for i, line in enumerate(body or []):
            longest = max((sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(body[i:], docs[e][j:])))
                           for e, j in starts[line]), default=0)
            if sum(len(x) + 1 for x in body[i:i + longest]) >= min_chars:
                gone[d] |= set(range(i, i + longest))
            starts[line].append((d, i))
    return {d: (None if body is None else "\n".join(x for i, x in enumerate(body) if i not in gone[d]), len(gone[d]))
            for d, body in enumerate(docs)}


def check(documents, texts, min_chars):
    out = drop_repeated_lines(documents(texts), min_chars)
    assert {r.doc_id: (r.text, r.lines_removed) for r in out.collect()} == brute_force(texts, min_chars)


def test_random_documents_match_brute_force(documents):
    random.seed(3)
    texts = ["\n".join(random.choices(["", "a", "bb", "ccc", "dddd dddd", "é"], k=random.randint(1, 25))) for _ in range(40)]
    check(documents, texts + [None, "", "\n\n\n", texts[0], texts[0]], 12)


def test_long_copies_and_single_lines(documents):
    licence = "All rights reserved by the owner."
    long_text = "\n".join(f"line number {i} of a long text" for i in range(3000))
    check(documents, [licence, "Short.", "Short.", f"One\n{licence}\nTwo", long_text, long_text, long_text + "\nmore"], 20)


def test_short_last_lines_go_with_their_run(documents):
    letter = "A long line of forty characters or more\nYours,\nBob"
    out = drop_repeated_lines(documents([letter, letter, f"Bob\n{letter}\nYours,"]))
    assert {r.doc_id: r.text for r in out.collect()} == {0: letter, 1: "", 2: "Bob\nYours,"}


def test_columns_and_empty_table(documents):
    docs = documents([])
    out = drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "lines_removed"] and out.count() == 0
