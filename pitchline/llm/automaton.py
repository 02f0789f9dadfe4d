"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads tokens: its states are the last token read, and it accepts exactly the
token sequences that byte-pair merging produces, so every word spells one accepted path.
It is built by adding a gadget for each merge rule, in order of priority.  The gadget of
(u, v) -> w lets every state that has an arc u take an arc w as well, and takes the arc v
away from the state behind u.  The state behind w starts as a copy of the one behind v.
A state is kept as what differs from the state it was copied from, and its arcs are
worked out from the gadgets once and then looked up in a table.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchline.llm.tables import rows_of
from pitchline.llm.tokens import Kept, byte_alphabet, shown_bytes

END = "</w>"
MARK = "\0"  # ends a word inside the automaton; it stands for no byte in the byte alphabet
COMMON = regex.compile("[!-~À-ÖØ-öø-ÿ]+")  # ASCII and Latin-1 letters: the same in every version of Unicode
SEPARATORS = regex.compile("[\x1c-\x1f]")  # control characters that only str.split() takes for white space
CACHED_ARCS = 2_000_000


class TokenAutomaton:
    """Compiled from the merges of a tokenizer file whose model marks the ends of words."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        vocab, merges = tokenizer["model"]["vocab"], tokenizer["model"]["merges"]
        self.labels = {i: t for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.labels |= {i: t for t, i in self.special.items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_str(definition)
        self.piece = regex.compile(next(p["pattern"]["Regex"] for p in tokenizer["pre_tokenizer"]["pretokenizers"]
                                        if p["type"] == "Split"))
        self.alphabet = dict(enumerate(byte_alphabet()))
        self.arc_labels = {t.removesuffix(END) + MARK if t.endswith(END) else t: i for t, i in vocab.items()}
        self.reach: dict[str, int] = {}  # length of the longest label with these first three characters
        for label in self.arc_labels:
            self.reach[label[:3]] = max(len(label), self.reach.get(label[:3], 0))
        self.born, self.left, self.right, self.rules = [-1] * len(vocab), {}, {}, {}
        for rank, (u, v) in enumerate(merges):
            self._add_gadget(rank, vocab[u], vocab[v], vocab[u + v])
        self.arcs: dict[int, bool] = {}
        self.words, self.paths = Kept(), Kept()

    def _add_gadget(self, rank: int, u: int, v: int, w: int) -> None:
        self.rules[u, v] = rank
        self.born[w], self.left[w], self.right[w] = rank, u, v

    def has_arc(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token ``state``: no gadget took the arc away.

        Looks back from the last gadget to the first.  Before a token was made, its right
        (or left) part stood at the border; a rule that joins what stood there, and came
        first, would have merged across it.  Of equal rules the leftmost place is merged first.
        """
        key = state << 32 | token
        if (known := self.arcs.get(key)) is not None:
            return known
        if len(self.arcs) >= CACHED_ARCS:
            self.arcs.clear()
        a, b, before, born = state, token, len(self.rules), self.born
        while True:
            rank = self.rules.get((a, b))
            if rank is not None and rank < before:
                self.arcs[key] = False
                return False
            if born[a] < 0 and born[b] < 0:
                self.arcs[key] = True
                return True
            if born[a] > born[b]:
                before, a = born[a], self.right[a]
            else:
                before, b = born[b] + 1, self.left[b]

    def path(self, piece: str) -> list[int]:
        """The accepted path that spells a pre-split word in the byte alphabet: the longest
        arcs are tried first, and a place that doesn't lead to the end is left for good."""
        word = piece + MARK
        size, tokens, starts, dead = len(word), [], [0], set()
        tried = [min(size, self.reach.get(word[:3], 2))]
        while starts[-1] < size:
            start = starts[-1]
            for length in range(tried[-1], 0, -1):
                token = self.arc_labels.get(word[start:start + length])
                if (token is not None and (start + length, token) not in dead
                        and (not tokens or self.has_arc(tokens[-1], token))):
                    tried[-1] = length - 1
                    tokens.append(token)
                    starts.append(start + length)
                    start += length
                    tried.append(min(size - start, self.reach.get(word[start:start + 3], 2)))
                    break
            else:
                dead.add((start, tokens.pop()))
                starts.pop()
                tried.pop()
        return tokens

    def pieces(self, chunk: str) -> list[str]:
        """The pre-split words of a stretch of text, in the byte alphabet.

        Characters outside ``COMMON`` are left to the tokenizer library's own normalizer
        and splitter, whose Unicode tables may be of another version than Python's.
        """
        if COMMON.fullmatch(chunk):
            return [shown_bytes(piece, self.alphabet) for piece in self.piece.findall(chunk.lower())]
        text = self.library.normalizer.normalize_str(chunk)
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _chunk(self, chunk: str) -> bytes:
        ids = self.words.get(chunk)
        if ids is None:
            ids = self.words.keep(chunk, b"".join(map(self._piece, self.pieces(chunk))))
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.paths.get(piece)
        return self.paths.keep(piece, np.array(self.path(piece), np.int32).tobytes()) if ids is None else ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text; special tokens written out in it become their own ids."""
        out = []
        for part in self.specials.split(text or "") if self.specials else [text or ""]:
            if part in self.special:
                out.append(np.int32(self.special[part]).tobytes())
                continue
            out += map(self._chunk, [part] if SEPARATORS.search(part) else part.split())
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, joined as a decoder-less tokenizer joins its tokens."""
        return " ".join(map(self.labels.__getitem__, ids))


def encode_and_decode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, ids, decoded`` of every document: its token ids and the text they decode to.

    ``tokenizer_file`` is read by the caller's process and sent to the tasks.  A NULL or
    empty text has no ids and decodes to the empty text.  Rows are returned one by one;
    other columns of ``docs`` are ignored.
    """
    with open(os.fspath(tokenizer_file), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TokenAutomaton(definition.value)
        for ids, texts in rows_of(batches, "doc_id", "text"):
            for at in range(0, len(ids), 500):
                encoded = [automaton.encode(t) for t in texts[at:at + 500]]
                ends = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
                yield pa.record_batch([
                    pa.array(ids[at:at + 500], pa.int64()),
                    pa.ListArray.from_arrays(ends, np.concatenate(encoded)),
                    pa.array([automaton.decode(e.tolist()) for e in encoded], pa.string()),
                ], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
