"""SentencePiece encoding by the unigram model, and decoding.

The best segmentation of a text is the one whose pieces have the greatest sum
of log scores.  Pieces are found with a double-array trie over UTF-8 bytes,
followed from all positions of many words at once; Viterbi then runs through
the words side by side.  A character that no piece covers becomes its bytes'
pieces.  Blanks are written as the marker U+2581, one is put before the text,
and decoding takes both back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from cellfeed.llm.tokenizing import MARK, PieceStore, runs

MARKER = "▁"
UNKNOWN = -1
# Words that go through Viterbi side by side, to bound working memory.
WORDS_AT_ONCE = 16_384
# Words kept by a worker; the store starts anew when it is full.
MAX_WORDS = 400_000
BLANK, EMPTY = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
WORDS = re.compile(" *[^ ]+| +")


def double_array(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """base, check, value of a trie: from state s, byte c leads to t = base[s] + c if check[t] is s.

    value[t] is the position in ``keys`` of the key that ends there, or -1.
    """
    children: list[dict[int, int]] = [{}]
    ends = {}
    for k, key in enumerate(keys):
        node = 0
        for c in key:
            node = children[node].setdefault(c, len(children))
            if node == len(children):
                children.append({})
        ends[node] = k
    size = 2 * len(children) + 512
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    taken, queue = bytearray(size), [(0, 0)]
    taken[0] = 1
    free = [1] * 257  # where to look for room, by the number of children
    for node, state in queue:
        value[state] = ends.get(node, -1)
        if not (codes := sorted(children[node])):
            continue
        at = free[len(codes)]
        while at < codes[0] or any(taken[at - codes[0] + c] for c in codes):
            at += 1
            if at + 512 > len(taken):
                taken += bytearray(len(taken))
        if at + 512 > len(base):
            base, check, value = (np.concatenate([x, np.full(len(x), v, np.int32)]) for x, v in ((base, 0), (check, -1), (value, -1)))
        base[state], free[len(codes)] = at - codes[0], at
        for c in codes:
            t = at - codes[0] + c
            taken[t], check[t] = 1, state
            queue.append((children[node][c], t))
    return base, check, value


@dataclass
class Unigram:
    """A vocabulary ready for encoding; it travels to the executors by value."""

    trie: tuple[np.ndarray, np.ndarray, np.ndarray]
    ids: np.ndarray  # of the trie's keys
    scores: np.ndarray  # of the trie's keys
    bytes_: np.ndarray  # ids of the 256 bytes' pieces, all of them the unknown piece's without byte fallback
    unknown: int
    texts: np.ndarray  # bytes of all pieces as decoded, one after another
    starts: np.ndarray
    by_word: bool  # no piece holds a blank after another character
    rules: SentencePieceProcessor | None = None  # normalises texts before they are cut, if the model asks for it
    store: PieceStore = field(default_factory=PieceStore)

    def viterbi(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, number of ids of each word) of the best segmentations.

        Of equally good ones, that with the longest last piece wins.
        """
        coded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        data, ends = np.frombuffer(b"".join(coded) + b"\0", np.uint8), np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        begin = (ends - sizes)[word]
        # Follow the trie from the start of every character, one byte further each time.
        base, check, value = self.trie
        heads = np.flatnonzero((data[:-1] & 0xC0) != 0x80)
        width = np.diff(np.append(heads, len(data) - 1))
        at, state, depth, found, single = heads, np.zeros(len(heads), np.int32), 0, [], np.zeros(len(data), bool)
        chars = np.zeros(len(data), np.int64)
        chars[heads] = width
        while len(at):
            step = base[state] + data[at + depth]
            ok = check[step] == state
            at, state, depth = at[ok], step[ok], depth + 1
            hit = value[state] >= 0
            found.append((at[hit], np.full(hit.sum(), depth), value[state[hit]]))
            single[at[hit][chars[at[hit]] == depth]] = True
            inside = at + depth < ends[word[at]]
            at, state = at[inside], state[inside]
        bare = heads[~single[heads]]
        found.append((bare, chars[bare], np.full(len(bare), UNKNOWN)))
        start, size, key = (np.concatenate(x) for x in zip(*found))
        # Viterbi: all edges that end k bytes into their words, for k = 1, 2, ...
        stop = start + size
        level = stop - begin[start]
        order = np.lexsort((start, stop, level))
        start, stop, key, level = start[order], stop[order], key[order], level[order]
        score = np.append(self.scores, self.scores.min() - np.float32(10))[key]
        best, back = np.zeros(len(data) + len(words) + 1, np.float32), np.zeros(len(data) + len(words) + 1, np.int64)
        # A word's places are its own: place p of word w is p + w, so that its end is not the next word's start.
        a, b = start + word[start], stop + word[start]
        for i, j in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))(np.flatnonzero(np.diff(level, prepend=-1, append=-1)))):
            to, total = b[i:j], best[a[i:j]] + score[i:j]
            first = np.flatnonzero(np.diff(to, prepend=-1))
            top = np.maximum.reduceat(total, first)
            good = np.flatnonzero(total == np.repeat(top, np.diff(np.append(first, j - i))))
            good = good[np.diff(to[good], prepend=-1) != 0]
            best[to[first]], back[to[first]] = top, i + good
        # Walk back from all ends at once.
        place, left, taken = ends + np.arange(len(words)), (ends - sizes) + np.arange(len(words)), []
        live = place > left
        place, left = place[live], left[live]
        while len(place):
            taken.append(back[place])
            place = a[taken[-1]]
            live = place > left
            place, left = place[live], left[live]
        edge = np.sort(start[t := np.concatenate(taken or [np.zeros(0, np.int64)])])
        key = key[t][np.argsort(start[t], kind="stable")]
        out = np.append(self.ids, self.unknown)[key]
        times = np.ones(len(key), np.int64)
        if (self.bytes_ != self.unknown).any():
            times[key == UNKNOWN] = chars[edge[key == UNKNOWN]]
        ids = np.repeat(out, times)
        spread = np.repeat(key == UNKNOWN, times)
        offset = np.arange(len(ids)) - np.repeat(np.cumsum(times) - times, times)
        ids[spread] = self.bytes_[data[(np.repeat(edge, times) + offset)[spread]]]
        return ids.astype(np.uint32), np.bincount(word[edge], weights=times, minlength=len(words)).astype(np.int64)

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, number of ids of each text) for consecutive runs of the texts; null is ""."""
        return map(self._encode, runs(column))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.store.slots) > MAX_WORDS:
            self.store = PieceStore()
        if self.rules:  # these also put a marker before the text, or not
            led = pc.replace_substring(pa.array(self.rules.normalize(texts.to_pylist()), pa.large_string()), MARKER, " ")
        else:
            texts = pc.replace_substring(texts, MARKER, " ")
            led = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(BLANK, texts, EMPTY))
        if not self.by_word or pc.any(pc.match_substring(texts, MARK)).as_py():
            cut = pa.array([WORDS.findall(t) if self.by_word else [t] for t in led.to_pylist()], pa.large_list(pa.large_string()))
        else:
            marked = pc.replace_substring(led, " ", f"{MARK} ")
            for _ in range(2):  # no cut between two blanks
                marked = pc.replace_substring(marked, f" {MARK} ", "  ")
            marked = pc.replace_substring(marked, MARK, "", max_replacements=1)  # nor before the first
            cut = pc.split_pattern(marked, MARK)
        edges = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        words = cut.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.store.slots]
        for k in range(0, len(new), WORDS_AT_ONCE):
            some = new[k : k + WORDS_AT_ONCE]
            self.store.add(some, *self.viterbi([w.replace(" ", MARKER) for w in some]))
        return self.store.join(self.store.find(distinct)[words.indices.to_numpy()], edges)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The UTF-8 bytes of each text, given the ids of all texts one after another."""
        size = self.starts[ids + 1] - self.starts[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.starts[ids] - ends[:-1], size)
        at += np.arange(len(at))
        data, cuts = self.texts[at].tobytes(), ends[np.concatenate([[0], np.cumsum(sizes)])].tolist()
        return [data[a + (data[a : a + 1] == b" ") : b] for a, b in zip(cuts, cuts[1:])]


def changes_texts(model: SentencePieceProcessor) -> bool:
    """Whether the model's normaliser does more than write blanks as markers and put one before the text."""
    made = sentencepiece_model_pb2.ModelProto()
    made.ParseFromString(model.serialized_model_proto())
    spec = made.normalizer_spec
    return bool(spec.precompiled_charsmap) or spec.remove_extra_whitespaces or not (spec.add_dummy_prefix and spec.escape_whitespaces)


@lru_cache(maxsize=2)
def read_model(path: str) -> Unigram:
    """The vocabulary of a SentencePiece model file.

    A unigram model's scores are log probabilities.  A BPE model has the ranks
    of its merges instead (0, -1, -2, ...); rank r then counts as the log of
    its share under Zipf's law, 1 / ((r + 1) * H) with H the sum over all ranks.
    """
    model = SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(n)]
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain], np.float64)
    if (scores == np.round(scores)).all():
        scores = -np.log((1 - scores) * (1 / (1 - scores)).sum())
    codes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    byte = {i: bytes([b]) for b, i in enumerate(codes) if i != model.unk_id()}
    shown = set(plain)
    texts = [byte.get(i, pieces[i].replace(MARKER, " ").encode() if i in shown else b"") for i in range(n)]
    texts[model.unk_id()] = " ⁇ ".encode()
    return Unigram(
        double_array([pieces[i].encode() for i in plain]), np.array(plain, np.uint32), scores.astype(np.float32),
        np.array(codes, np.uint32), model.unk_id(), np.frombuffer(b"".join(texts), np.uint8),
        np.concatenate([[0], np.cumsum([len(t) for t in texts])]), not any(re.search(f"[^{MARKER}]{MARKER}", pieces[i]) for i in plain),
        model if changes_texts(model) else None,
    )


def token_ids(vocabulary, name: str) -> Column:
    """ids, and whether they decode to the text again, for the column ``text``; ``vocabulary`` is a broadcast Unigram."""

    def encoded(text: pa.Array) -> pa.Array:
        model = vocabulary.value
        ids, sizes, same = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], []
        for (found, size), texts in zip(model.encode(text), runs(text)):
            ids.append(found)
            sizes.append(size)
            same += [a == b for a, b in zip(model.decode(found, size), texts.cast(pa.large_binary()).to_pylist())]
        edges = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(ids).view(np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(same, pa.bool_())], ["token_ids", "restored"])

    kind = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])
    return F.arrow_udf(encoded, kind).asNondeterministic()(F.make_valid_utf8(F.coalesce(F.col(name), F.lit(""))))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_tokens, token_ids and restored (the ids decode to the text) for each row of ``docs``.

    A null text is ""; it has no ids.  A model with a normaliser encodes the
    normalised texts, which are what its ids decode to.  A text that holds the marker U+2581 itself gets a blank back.
    """
    sent = docs.sparkSession.sparkContext.broadcast(read_model(model_file))
    coded = docs.select("doc_id", token_ids(sent, "text").alias("t"))
    return coded.select("doc_id", F.size("t.token_ids").cast("long").alias("n_tokens"), "t.token_ids", "t.restored")


def decode_texts(coded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text for each row of ``coded`` (doc_id, token_ids)."""
    sent = coded.sparkSession.sparkContext.broadcast(read_model(model_file))

    def decoded(ids: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        texts = sent.value.decode(ids.flatten().to_numpy(), sizes)
        return pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())

    return coded.select("doc_id", F.arrow_udf(decoded, T.StringType())("token_ids").alias("text"))
