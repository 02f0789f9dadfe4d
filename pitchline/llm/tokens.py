"""Token ids of whole texts from a byte-level tokenizer file."""

from __future__ import annotations

import json

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COMMON = regex.compile("[\t\n\r -~À-ÖØ-öø-ÿ]*")  # ASCII and Latin-1 letters: the same in every version of Unicode
CACHED_WORDS = 400_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte: itself if printable in Latin-1,
    else the next one from code point 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


def shown_bytes(text: str, alphabet: dict[int, str]) -> str:
    """``text`` in UTF-8, each byte as its character of the alphabet."""
    return text.encode("utf-8").decode("latin-1").translate(alphabet)


class Kept(dict):
    """A cache that starts anew when it is full."""

    def keep(self, key: str, value: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Encodes texts as the tokenizer library does.

    Where a file numbers its tokens in the order of its merges, as byte-level files do, the
    ids are merge ranks, and a faster encoder gives the same ids.  It takes the texts of
    common characters; the library takes those with others, whose classes differ between
    versions of Unicode, and those with a special token written out.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        model = json.loads(definition)["model"]
        merged = [model["vocab"]["".join(pair)] for pair in model["merges"]]
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in self.special}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) \
            if merged == sorted(merged) else None

    def encode(self, text: str | None) -> np.ndarray:
        """Ids as unsigned 32-bit integers; none for NULL."""
        text = text or ""
        if self.fast and COMMON.fullmatch(text) and not any(s in text for s in self.special):
            return self.fast.encode_to_numpy(text, disallowed_special=())
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
