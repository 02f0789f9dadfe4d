from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from pitchline.llm.exact import drop_exact_copies, exact_groups

TEXTS = ["a b", "ab", "a\tb\r\n", None, "", " \x0b\x0c ", "é ", "é", "x" * 200_000, "x" * 100_000 + " " + "x" * 100_000,
         "A b", "a  b", "a  b"]


def expected(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(bare.encode()).hexdigest())
            for bare, g in groups.items() for _, i in g}


def test_groups_match_brute_force(documents):
    rows = exact_groups(documents(TEXTS)).collect()
    assert len(rows) == len(TEXTS)
    assert {r[0]: tuple(r[1:]) for r in rows} == expected(TEXTS)


def test_colliding_hashes_do_not_merge_texts(documents):
    rows = exact_groups(documents(TEXTS), digest=lambda text: F.lit(b"same")).collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected(TEXTS)


def test_empty_table_and_repeated_rows(documents):
    assert exact_groups(documents([])).count() == 0
    rows = exact_groups(documents([(1, "a"), (1, "a"), (2, "b")])).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in rows) == [(1, 2, True), (1, 2, True), (2, 1, True)]


def test_drop_keeps_the_columns(documents):
    docs = documents(TEXTS)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {keep for keep, *_ in expected(TEXTS).values()}
