from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from pitchline.llm import phrases
from pitchline.llm.phrases import collocations


def brute_force(rows, min_count, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        of = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            of.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        kept = []
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def texts():
    random.seed(5)
    pool = ["The", "of", "new", "york", "é", "city", "a\x01b", "İt", "x-y"]
    made = [(random.choice(["en", "fr", None]), "".join(
        random.choice(pool) + random.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "!\x0b"]) for _ in range(random.randint(0, 60))))
        for _ in range(120)]
    return [*made, ("en", None), ("en", ""), ("de", "..."), ("en", "New York City " * 300), made[0], made[0]]


@pytest.mark.parametrize("small", [False, True])
def test_collocations_match_brute_force(spark, monkeypatch, small):
    if small:  # many shards that cut texts, and many ranges that cut frequent prefixes
        monkeypatch.setattr(phrases, "SHARD_WORDS", 50)
        monkeypatch.setattr(phrases, "MARK_EVERY", 4)
        monkeypatch.setattr(phrases, "RANGE_MARKS", 3)
    rows = texts()
    docs = spark.createDataFrame([(lang, t, 1, "x") for lang, t in rows], "lang string, text string, a int, phrase string").repartition(3)
    found = {tuple(r) for r in collocations(docs, min_count=5, top=20).collect()}
    assert found == brute_force(rows, 5, 20)


def test_no_documents(documents):
    assert collocations(documents([])).count() == 0
