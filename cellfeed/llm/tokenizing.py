"""Token ids of whole texts, with each distinct piece of text encoded once per worker.

A byte-level BPE tokenizer first cuts a text before every white-space run
that follows a visible character, and before every full stop or comma that
follows a letter or digit, and encodes what lies between the cuts independently.  Words repeat far more often than texts do, so the ids of such
pieces are kept and a text's ids are put together from them.  A tokenizer of
any other make, and a text that holds one of the tokenizer's added tokens, is
encoded whole.  The ids are the library's either way.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces kept by a worker, about 250 bytes each; the store starts anew when it is full.
MAX_PIECES = 900_000
# Bytes encoded at a time, to bound working memory; a longer text is taken by itself, whole.
PORTION = 6_000_000
# The characters with Unicode's White_Space property.
SPACES = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
PIECES = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
# Put before a cut; a text that holds it is encoded whole.
MARK = "\0"
CUT_BEFORE = (" ", "\n", ".", ",")


def end_kind(piece: str) -> int:
    """0 for a piece that is empty or ends in white space, 2 after a letter or digit, else 1."""
    return 0 if not piece or piece[-1] in SPACES else 1 + piece[-1].isalnum()


def least_kind(piece: str) -> int:
    """The end kind that the piece before must have at least for the cut between them to be right."""
    return 2 if piece[:1] in (".", ",") else 1


def byte_chars() -> dict[int, str]:
    """How byte-level vocabularies write bytes: visible Latin-1 characters as they are, the others from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in shown)}


BYTE_CHARS = byte_chars()


def in_byte_chars(word: str) -> str:
    if word.isascii():
        return word.replace(" ", BYTE_CHARS[32])
    return word.encode().decode("latin-1").translate(BYTE_CHARS)


class PieceStore:
    """Ids of pieces, one after another in a growing array; slot k holds ids[starts[k]:starts[k + 1]]."""

    def __init__(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 18, np.int64)

    def add(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        """Keep the ids of new pieces, given one after another with the number that each has."""
        n, at = len(self.slots), int(self.starts[len(self.slots)])
        while at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(pieces) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.ids[at : at + len(ids)] = ids
        self.starts[n + 1 : n + 1 + len(pieces)] = at + np.cumsum(sizes)
        self.slots.update(zip(pieces, range(n, n + len(pieces))))

    def find(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.slots.__getitem__, pieces), np.int64, len(pieces))

    def join(self, slot: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each text) where text k has the pieces slot[edges[k]:edges[k + 1]]."""
        size = self.starts[slot + 1] - self.starts[slot]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.starts[slot] - ends[:-1], size)
        at += np.arange(len(at))
        return self.ids[at], np.diff(ends[edges])


def runs(column: pa.Array, size: int = PORTION) -> Iterator[pa.Array]:
    """Consecutive runs of the texts of about ``size`` bytes each; null is ""."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    run = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False)) // size
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1), len(column)]
    yield from (column.slice(a, b - a) for a, b in zip(edges, edges[1:]) if b > a)


def flat(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum())), sizes


class TextEncoder:
    """Encodes texts to token ids, without special tokens around them."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core belongs to each task
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        made = json.loads(definition)
        before = made.get("pre_tokenizer") or {}
        self.by_piece = (
            made.get("normalizer") is None
            and made["model"]["type"] == "BPE"
            and not made["model"].get("dropout")
            and before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space", True)
        )
        self.added = [t["content"] for t in made.get("added_tokens") or []]
        self.forget()

    def forget(self) -> None:
        self.store, self.kinds = PieceStore(), np.zeros((0, 2), np.int8)  # kinds: end_kind, least_kind of each slot

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces; a single word, with a blank before it or not, goes straight to the library's BPE model."""
        word, model = [(p[1:] if p[:1] == " " else p).isalpha() for p in pieces], self.tokenizer.model
        rest = iter(self._library([p for p, w in zip(pieces, word) if not w]))
        return [[t.id for t in model.tokenize(in_byte_chars(p))] if w else next(rest) for p, w in zip(pieces, word)]

    def _slots(self, pieces: list[str]) -> np.ndarray:
        """Slots of distinct pieces, those not yet known encoded first."""
        if new := [p for p in pieces if p not in self.store.slots]:
            self.store.add(new, *flat(self._pieces(new)))
            kinds = np.array([(end_kind(p), least_kind(p)) for p in new], np.int8)
            self.kinds = np.concatenate([self.kinds, kinds])
        return self.store.find(pieces)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, number of ids of each text) for consecutive runs of the texts; null is "".

        Bytes that are no UTF-8 must have been replaced before.
        """
        return map(self._encode, runs(column))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self.by_piece:
            return flat(self._library(texts.to_pylist()))
        if len(self.store.slots) > MAX_PIECES:
            self.forget()
        marked = texts
        for c in CUT_BEFORE:
            marked = pc.replace_substring(marked, c, MARK + c)
        cut = pc.split_pattern(marked, MARK)
        edges = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        words = cut.flatten().dictionary_encode()
        slot = self._slots(words.dictionary.to_pylist())[words.indices.to_numpy()]
        first, kind = edges[:-1], self.kinds[slot]
        bad = np.zeros(len(slot), np.int64)
        bad[1:] = kind[:-1, 0] < kind[1:, 1]
        bad[first] = (np.diff(edges) > 1) & (kind[first, 0] == 0)  # a text's first piece follows none
        wrong = np.add.reduceat(bad, first) > 0
        whole = pc.match_substring(texts, MARK).to_numpy(zero_copy_only=False)
        for token in self.added:
            whole = whole | pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        if wrong.any() or whole.any():
            return self._mend(texts, slot, edges, wrong, whole)
        return self.store.join(slot, edges)

    def _mend(self, texts, slot, edges, wrong, whole) -> tuple[np.ndarray, np.ndarray]:
        """The texts' ids, with exact cuts where ``wrong`` and no cuts where ``whole``."""
        rows = []
        for k in range(len(texts)):
            if whole[k]:
                rows.append(np.array(self._library([texts[k].as_py()])[0], np.uint32))
            else:
                own = slot[edges[k] : edges[k + 1]]
                if wrong[k]:
                    pieces = PIECES.findall(texts[k].as_py())
                    known = dict.fromkeys(pieces)
                    known = dict(zip(known, self._slots(list(known))))
                    own = np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))
                rows.append(self.store.join(own, np.array([0, len(own)]))[0])
        return np.concatenate(rows), np.fromiter(map(len, rows), np.int64, len(rows))


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder for each tokenizer and Python worker."""
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """A tokenizer file's JSON; it travels to the executors by value, so they need no such file."""
    with open(path, encoding="utf-8") as f:
        return f.read()
