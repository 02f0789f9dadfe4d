from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

from tokenizers import Tokenizer

from pitchline.llm.packing import best_boundaries, pack, token_counts


def padded(histogram, ends):
    return sum(n * min(e for e in ends if e >= length) for length, n in histogram)


def test_boundaries_need_the_fewest_padding_tokens():
    random.seed(0)
    for _ in range(200):
        lengths = sorted(random.sample(range(1, 60), random.randint(1, 8)))
        histogram, buckets = [(x, random.randint(1, 9)) for x in lengths], random.randint(1, 6)
        ends = best_boundaries(histogram, buckets)
        best = min(padded(histogram, (*cut, lengths[-1])) for r in range(min(buckets, len(lengths)))
                   for cut in itertools.combinations(lengths[:-1], r))
        assert len(ends) <= buckets and padded(histogram, ends) == best


def test_batches_are_full_and_within_the_budget(spark):
    random.seed(1)
    rows = [(i, random.choice([0, None, 7, 8, 9, 30, 31, 500])) for i in range(400)] + [(3, 9), (3, 9)]
    out = pack(spark.createDataFrame(rows, "doc_id long, n_tokens long"), buckets=3, batch_tokens=100).collect()
    assert sorted((r.doc_id, r.n_tokens or 0) for r in out) == sorted((i, n or 0) for i, n in rows)
    batches = defaultdict(list)
    for r in out:
        assert (r.bucket is None) == (not r.n_tokens)
        if r.n_tokens:
            assert r.n_tokens <= r.padded_to
            batches[r.bucket, r.batch, r.padded_to].append(r.slot)
    last = {bucket: max(b for a, b, _ in batches if a == bucket) for bucket, _, _ in batches}
    for (bucket, batch, size), slots in batches.items():
        full = max(1, 100 // size)
        assert sorted(slots) == list(range(len(slots))) and len(slots) <= full
        assert batch == last[bucket] or len(slots) == full


def test_token_counts_equal_the_tokenizer_library(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "  a  b ", "a \nb\n c\n\n d \t e", "<|endoftext|> a <|endoftext|>b", "x\x1c y", "word " * 30_000]
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r.n_tokens for r in token_counts(documents(texts), path).collect()}
    assert rows == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert pack(token_counts(documents([]), path)).count() == 0
