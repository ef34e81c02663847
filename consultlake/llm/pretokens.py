"""Encoding text piece by piece, for tokenizers that drop white space."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from tokenizers import Tokenizer

WHITE_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace()]


def read_spec(path: str) -> str:
    """The text of a tokenizer file, without truncation and padding so that it takes whole texts."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    spec["truncation"] = spec["padding"] = None
    text = json.dumps(spec, ensure_ascii=False)
    PieceEncoder(text, len)
    return text


class PieceEncoder:
    """Encodes texts by the pieces between white space, each distinct piece once.

    ``value`` turns the ids of a piece into what is remembered for it, for ``max_pieces`` pieces at most. When half
    of them are full, pieces not used since the last time are forgotten, so frequent ones are encoded only once.
    Works for tokenizers that drop white space, and refuses others: their tokens depend on what surrounds
    a word.
    """

    def __init__(self, spec: str, value: Callable[[list[int]], object], max_pieces: int = 300_000):
        self.tokenizer = Tokenizer.from_str(spec)
        self.value, self.max_pieces = value, max_pieces
        self.known: dict[str, object] = {}
        self.older: dict[str, object] = {}
        kept = [s for s in WHITE_SPACE if self.ids(f"ab{s}cd") != self.ids("ab") + self.ids("cd")]
        if " " in kept or self.ids("a,  's 1") != [i for p in ("a,", "'s", "1") for i in self.ids(p)]:
            raise ValueError("the tokenizer keeps white space, so pieces can't be encoded on their own")
        # White space for Python that is text for the tokenizer mustn't separate pieces.
        self.kept = re.compile("[" + re.escape("".join(kept)) + "]") if kept else None
        self.dropped = re.compile("[" + re.escape("".join(s for s in WHITE_SPACE if s not in kept)) + "]+")

    def ids(self, text: str) -> list[int]:
        """The library's ids of a text."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def pieces(self, text: str) -> list[str]:
        if self.kept and self.kept.search(text):
            return [p for p in self.dropped.split(text) if p]
        return text.split()

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces in one call each few thousand and remember their values."""
        for i in range(0, len(pieces), 4000):
            some = pieces[i:i + 4000]
            encoded = self.tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids: list[list[int]] = [[] for _ in some]
            for token, word in zip(encoded.ids, encoded.word_ids):
                ids[word].append(token)
            for piece, own in zip(some, ids):
                self.known[piece] = self.value(own)

    def values(self, pieces: list[str]) -> list:
        """The value of each piece, in order."""
        new = {p for p in pieces if p not in self.known}
        if new:
            if len(self.known) + len(new) > self.max_pieces // 2:
                self.older, self.known = self.known, {}
                new = set(pieces)
            self.known.update((p, self.older[p]) for p in new if p in self.older)
            self.learn([p for p in new if p not in self.older])
        known = self.known
        return [known[p] for p in pieces]
