"""Collocations: phrases whose words stand together more often than their parts suggest.

Phrases are counted with weighted acyclic automata whose arcs carry words.  A path from the
start spells a phrase, and the weight of its last arc is the number of times it occurs.

1. Every *shard*, some documents of one language, sorts its n-grams and builds its automaton
   from them, state by state.
2. Cuts through the sorted n-grams of all shards divide the phrases into ranges of about
   equal size.  A frequent first word or pair of words is divided as well.
3. The parts of all automata that lie in one range are united; weights of equal paths add up.
4. Phrases are composed with the counts of their parts, which gives their scores.
"""

from __future__ import annotations

import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.llm.tables import rows_of, stored

BREAKS = b".,;:!?\n\x0b\x0c\r"  # end a piece of text; no phrase crosses them
SHARD_WORDS = 1_000_000  # a shard has at most twice as many, so three word numbers fit 63 bits
MARK_EVERY = 4096  # paths between two marks of a shard
RANGE_MARKS = 256  # marks in a range, which makes one million paths
CLEAN = bytes.maketrans(string.ascii_uppercase.encode() + BREAKS, string.ascii_lowercase.encode() + b"." * len(BREAKS))
Paths = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # first, second, third word (0: none), weight


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    out = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=out[1:])
    return out


def pack(words: list[bytes], paths: Paths) -> bytes:
    """An automaton of sorted paths as bytes: its words, then the arcs of each layer of states.

    A state is complete as soon as the sorted paths leave it, so each layer is written in
    order: the word and weight of every arc and how many arcs leave the state it leads to.
    """
    first, second, third, weight = paths
    opens = _changes(first)
    inner = (second > 0) & (opens | _changes(second))
    last = third > 0
    state, pair = np.cumsum(opens) - 1, np.cumsum(inner) - 1
    layers = [first[opens], np.where(second[opens] == 0, weight[opens], 0), np.bincount(state[inner], minlength=opens.sum()),
              second[inner], np.where(third[inner] == 0, weight[inner], 0), np.bincount(pair[last], minlength=inner.sum()),
              third[last], weight[last]]
    text = b"\n".join(words)
    head = np.array([len(text), opens.sum(), inner.sum(), last.sum()], np.int64)
    raw = head.tobytes() + b"".join(x.astype(np.uint32).tobytes() for x in layers) + text
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(packed: bytes) -> tuple[list[bytes], Paths]:
    """The words and sorted paths of a packed automaton."""
    raw = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    text, *sizes = np.frombuffer(raw, np.int64, 4).tolist()
    lengths = [sizes[0]] * 3 + [sizes[1]] * 3 + [sizes[2]] * 2
    arcs = np.frombuffer(raw, np.uint32, sum(lengths), 32).astype(np.int64)
    word1, weight1, fan1, word2, weight2, fan2, word3, weight3 = np.split(arcs, np.cumsum(lengths)[:-1])
    # An arc's place among the sorted paths: after all arcs before it and above it.
    before2, before3 = (np.concatenate([[0], np.cumsum(fan)]) for fan in (fan1, fan2))
    one, two, three = map(np.arange, sizes)
    over2 = np.repeat(one, fan1)
    over3 = np.repeat(two, fan2)
    place1, place2 = one + before2[:-1] + before3[before2[:-1]], over2 + 1 + two + before3[:-1]
    place3 = over2[over3] + over3 + 2 + three
    paths = np.zeros((4, sum(sizes)), np.int64)
    paths[:, place1] = word1, 0 * word1, 0 * word1, weight1
    paths[:, place2] = word1[over2], word2, 0 * word2, weight2
    paths[:, place3] = word1[over2[over3]], word2[over3], word3, weight3
    return raw[len(raw) - text:].split(b"\n") if text else [], tuple(paths[:, paths[3] > 0])


def united(automata: Iterable[tuple[list[bytes], Paths]]) -> tuple[list[bytes], Paths]:
    """One automaton with the paths of all; the weights of equal paths are added up."""
    number: dict[bytes, int] = defaultdict()
    number.default_factory = lambda: len(number) + 1
    columns = []
    for words, paths in automata:
        own = np.fromiter((0, *map(number.__getitem__, words)), np.int32, len(words) + 1)
        columns.append([*(own[x] for x in paths[:3]), paths[3].astype(np.uint32)])
    first, second, third, weight = map(np.concatenate, zip(*columns))
    columns.clear()
    base = len(number) + 1
    pair = first.astype(np.int64) * base + second
    if base >= 1 << 21:  # three numbers would not fit
        pair = np.unique(pair, return_inverse=True)[1]
    keys = pair * base + third
    order = np.argsort(keys)
    new = np.flatnonzero(_changes(keys[order]))
    kept = order[new]
    return list(number), (first[kept], second[kept], third[kept], np.add.reduceat(weight[order], new, dtype=np.int64))


class Shard:
    """Words of some texts of one language, numbered as they come; breaks are 0."""

    def __init__(self):
        self.number: dict[bytes, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.number[b"."]
        self.tokens, self.starts = [], []

    def add(self, tokens: list[bytes], starts: int) -> None:
        """Add words and breaks, of which the first ``starts`` can start a phrase here."""
        self.tokens += [np.fromiter(map(self.number.__getitem__, tokens), np.int64, len(tokens)), np.zeros(1, np.int64)]
        self.starts += [np.arange(len(tokens) + 1) < starts]

    def automaton(self) -> tuple[list[bytes], Paths]:
        """The sorted words and the sorted paths of all phrases of one to three words."""
        words = sorted(list(self.number)[1:])
        place = np.zeros(len(words) + 1, np.int64)
        place[np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))] = np.arange(1, len(words) + 1)
        one = place[np.concatenate([*self.tokens, np.zeros(2, np.int64)])]
        at = np.flatnonzero(np.concatenate(self.starts) & (one[:-2] > 0))
        base = len(words) + 1
        pairs = at[one[at + 1] > 0]
        triples = pairs[one[pairs + 2] > 0]
        keys = np.concatenate([one[at] * base**2, (one[pairs] * base + one[pairs + 1]) * base,
                               (one[triples] * base + one[triples + 1]) * base + one[triples + 2]])
        keys.sort()
        new = np.flatnonzero(_changes(keys))
        weight, keys = np.diff(new, append=len(keys)), keys[new]
        pair, third = np.divmod(keys, base)
        return words, (*np.divmod(pair, base), third, weight)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's language, number of words, packed automaton and marks."""
    shards: dict[str, Shard] = defaultdict(Shard)
    size = 0

    def finished() -> Iterator[pa.RecordBatch]:
        for lang, shard in shards.items():
            words, paths = shard.automaton()
            marked = [x[MARK_EVERY // 2::MARK_EVERY] for x in paths[:3]]
            marks = [[words[i - 1].decode() for i in mark if i] for mark in zip(*marked)]
            yield pa.record_batch([
                pa.array([lang]), pa.array([int(paths[3][paths[1] == 0].sum())]), pa.array([pack(words, paths)], pa.binary()),
                pa.array([marks], pa.list_(pa.list_(pa.string())))], ["lang", "words", "automaton", "marks"])
        shards.clear()

    for langs, texts in rows_of(batches, "lang", "text"):
        for lang, text in zip(langs, texts):
            tokens = text.translate(CLEAN).replace(b".", b" . ").split()
            for at in range(0, len(tokens), SHARD_WORDS):
                # Phrases that start at the end of a part read on in the next one.
                part = tokens[at:at + SHARD_WORDS + 2]
                shards[lang].add(part, SHARD_WORDS)
                size += len(part)
                if size >= SHARD_WORDS:
                    yield from finished()
                    size = 0
    yield from finished()


def _cuts(shards: DataFrame) -> list[tuple[str, list[str]]]:
    """The language and phrase at which each range but the first starts, in order.

    There is one for every million paths, which the driver can hold at any size.
    """
    marks = shards.select("lang", F.explode("marks").alias("mark"))
    ranges = -(-marks.count() // RANGE_MARKS)
    if ranges < 2:
        return []
    lows = (marks.repartitionByRange(ranges, "lang", "mark").groupBy(F.spark_partition_id().alias("range"))
            .agg(F.min(F.struct("lang", "mark")).alias("low")).select("low.*").orderBy("lang", "mark").collect())
    return [(low.lang, low.mark) for low in lows[1:]]


def _first_not_before(words: list[bytes], keys: np.ndarray, mark: list[str]) -> int:
    """Place of the first path that doesn't sort before a phrase."""
    base, key, exact = len(words) + 1, 0, True
    for n in range(3):
        number = 0
        if exact and n < len(mark):
            word = mark[n].encode()
            number = bisect_left(words, word) + 1
            exact = number < base and words[number - 1] == word
        key = key * base + number
    return int(np.searchsorted(keys, key))


def _split(cuts: list[tuple[str, list[str]]]):
    """A function that deals the parts of packed automata out to ranges."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, automata in rows_of(batches, "lang", "automaton"):
            for lang, packed in zip(langs, automata):
                words, paths = unpack(packed)
                base, number = len(words) + 1, np.array([b"", *words], object)
                keys = (paths[0] * base + paths[1]) * base + paths[2]
                before = bisect_left(cuts, (lang, []))
                own = [mark for of, mark in cuts[before:bisect_left(cuts, (lang + "\0", []))]]
                edges = [0, *(_first_not_before(words, keys, mark) for mark in own), len(keys)]
                for place, (low, high) in enumerate(zip(edges, edges[1:])):
                    if low < high:
                        part = np.stack([x[low:high] for x in paths[:3]])
                        used = np.zeros(base, bool)
                        used[part], used[0] = True, False
                        short = np.cumsum(used)[part] * (part > 0)
                        yield pa.record_batch([
                            pa.array([lang]), pa.array([before + place]),
                            pa.array([pack(number[used].tolist(), (*short, paths[3][low:high]))], pa.binary()),
                        ], ["lang", "range", "automaton"])

    return split


def _unite(min_count: int):
    """A function that unites the automata of each range and returns the frequent phrases."""

    def frequent(lang: str, parts: list[bytes]) -> pa.RecordBatch:
        words, (*steps, weight) = united(map(unpack, parts))
        often = np.flatnonzero(weight >= min_count)
        label = [b"", *words]
        phrases = [b" ".join(label[i] for i in path if i) for path in zip(*(x[often].tolist() for x in steps))]
        return pa.record_batch([
            pa.array([lang] * len(often), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
            pa.array(sum((x[often] > 0).astype(np.int32) for x in steps), pa.int32()), pa.array(weight[often], pa.int64()),
        ], ["lang", "phrase", "size", "count"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts = None, []
        for langs, ranges, automata in rows_of(batches, "lang", "range", "automaton"):
            for key, packed in zip(zip(langs, ranges), automata):
                if key != current and parts:
                    yield frequent(current[0], parts)
                    parts = []
                current = key
                parts.append(packed)
        if parts:
            yield frequent(current[0], parts)

    return unite


def phrase_counts(docs: DataFrame, min_count: int, lang_col: str = "lang", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, size, count`` of all phrases of one to three words that occur at least
    ``min_count`` times in their language, and ``lang, n``, the words of each language."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    shards = stored(texts.mapInArrow(_shards, "lang string, words long, automaton binary, marks array<array<string>>"), "phrase-shards")
    parts = shards.select("lang", "automaton").mapInArrow(_split(_cuts(shards)), "lang string, range long, automaton binary")
    counts = (parts.repartition("lang", "range").sortWithinPartitions("lang", "range")
              .mapInArrow(_unite(min_count), "lang string, phrase string, size int, count long"))
    return stored(counts, "phrase-counts"), shards.groupBy("lang").agg(F.sum("words").alias("n"))


def collocations(docs: DataFrame, min_count: int = 10, absorbed_percent: int = 50, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two and three words of each language that stick together most.

    Texts are lower-cased (A to Z) and split at punctuation and line breaks, then at blanks
    and tabs.  A phrase counts ``a`` times, with overlaps, and needs ``min_count``.  Cut in
    two, its parts count ``l`` and ``r`` times; its score is 1,000,000 a² / (l r), rounded
    down, at the cut that gives the least (the first of equals).  A phrase is left out if one
    of three words holds it and has at least ``absorbed_percent`` percent of its count.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the number of words in
    the language.  A NULL language is ``und``, a NULL text is empty, repeated rows count each
    time, and an empty table gives an empty result.
    """
    counts, totals = phrase_counts(docs, min_count, lang_col, text_col)
    word = lambda first, last=None: F.array_join(F.slice(F.split("phrase", " "), first, last or 3), " ")
    cut = lambda k: F.struct(F.lit(k).alias("k"), word(1, k).alias("head"), word(k + 1).alias("tail"))
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))
    cuts = phrases.select("*", F.explode(F.when(F.col("size") == 2, F.array(cut(1))).otherwise(F.array(cut(1), cut(2)))).alias("cut"))
    heads = counts.select("lang", F.col("phrase").alias("_head"), F.col("count").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("_tail"), F.col("count").alias("r"))
    scored = (cuts.select("lang", "phrase", "a", "cut.*").withColumnRenamed("head", "_head").withColumnRenamed("tail", "_tail")
              .join(heads, ["lang", "_head"]).join(tails, ["lang", "_tail"])
              .withColumn("score", F.expr("(1000000 * cast(a as decimal(16)) * cast(a as decimal(16))) div "
                                          "(cast(l as decimal(16)) * cast(r as decimal(16)))"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("least"))
              .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))
    held = (phrases.where("size = 3").select("lang", "a", F.explode(F.array(word(1, 2), word(2))).alias("phrase"))
            .groupBy("lang", "phrase").agg(F.max("a").alias("_longest")))
    kept = (scored.join(held, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("_longest") < absorbed_percent * F.col("a"), F.lit(True))).drop("_longest"))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # The best of every task first, so that no task ranks all phrases of a language.
    some = Window.partitionBy("lang", "_task").orderBy(*best)
    short = (kept.withColumn("_task", F.spark_partition_id()).withColumn("rank", F.row_number().over(some))
             .where(F.col("rank") <= top).drop("_task"))
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
