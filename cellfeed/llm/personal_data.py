"""Personal data in texts: patterns, then a skip-chain conditional random field.

Patterns find e-mail addresses, IPv4 addresses, card and phone numbers.  The
field looks at every token that holds a digit or an @.  Neighbouring tokens
share potentials, and so do distant ones with the same last digits or the same
spelling, each through one mention of the thing; loopy message passing then settles one kind for all mentions of a
thing in a document.  What the patterns found is given, so a number written in
full once also marks its shorter or oddly spelled repeats.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from cellfeed.llm.batches import strings
from cellfeed.llm.samples import smallest_hashes

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
# Training data: documents with the smallest hashes of their ids, and runs of tokens at even steps in each.
MAX_DOCUMENTS = 4_000
MAX_RUNS, RUN = 4, 50
# Last digits that tell numbers apart: a phone number without its country and area codes.
TAIL = 7

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Each number pattern starts where a run of digits does, so a failed run is not tried again from its middle.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<![^\x20\t-\r])[^\x20\t-\r0-9@]*+[0-9@][^\x20\t-\r]*")
NO_DIGIT = re.compile(r"[^0-9]+")
OTHER_DIGITS = str.maketrans("0123456789", "9876543210")
EDGES = ".,;:!?\"'()[]{}<>"

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, an @ and a domain with a dot, read outwards from each @."""
    last = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            last = m.end()
            yield start, last


def base_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start; a match that fails its check is dropped."""
    found = [(0, a, b) for a, b in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := NO_DIGIT.sub("", m[0])) <= 19 and luhn(d):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NO_DIGIT.sub("", m[0])) <= 15]
    return found


def failed_spans(text: str) -> list[Span]:
    """Matches of the number patterns that failed their checks, such as a card and a phone number run together."""
    every = {(k, *m.span()) for k, p in ((1, IP), (2, CARD), (3, PHONE)) for m in p.finditer(text) if len(m[0]) > 8}
    return sorted(every.difference(base_spans(text)))


# What a token looks like; the counts of digits and dots fall into one class each.
SHAPES = ("@", "+", "(", "-", ":", "/", "=", "_", "%", "#")
N_FEATURES = 1 + len(SHAPES) + 1 + 9 + 4


def look(token: str, digits: str) -> list[int]:
    size = int(np.searchsorted((1, 3, 4, 5, 7, 9, 13, 20), len(digits), "right"))
    on = [0, *(1 + k for k, c in enumerate(SHAPES) if c in token)]
    if any(map(str.isalpha, token)):
        on.append(1 + len(SHAPES))
    return [*on, 2 + len(SHAPES) + size, 11 + len(SHAPES) + min(token.strip(EDGES).count("."), 3)]


@dataclass
class Tokens:
    """The tokens of one document that may be personal data."""

    spans: list[tuple[int, int]]
    features: np.ndarray  # (tokens, N_FEATURES)
    kinds: np.ndarray  # the kind a pattern gave, or OTHER
    chain: np.ndarray  # (edges, 3): two tokens and 0 (side by side) or 1 (apart)
    skips: np.ndarray  # (edges, 3): two mentions of one thing and 2


def repeats(text: str, spans: list[tuple[int, int]], kinds: np.ndarray) -> list[tuple[int, int, int]]:
    """Links from one mention of each thing, if possible one that a pattern found, to all others.

    Mentions have the same spelling, the same digits or, from TAIL digits on,
    the same last ones, also when the number is spread over neighbouring tokens.
    """
    digits, mentions = [NO_DIGIT.sub("", text[a:b]) for a, b in spans], {}
    for i, (a, b) in enumerate(spans):
        first, number = i, digits[i]
        while len(number) < TAIL and first and digits[first] and digits[first - 1] and spans[first][0] - spans[first - 1][1] == 1:
            first -= 1
            number = digits[first] + number
        if len(number) >= TAIL:
            mentions.setdefault((number[-TAIL:],), []).append(range(first, i + 1))
        if len(digits[i]) < TAIL:
            key = digits[i] if len(digits[i]) > 3 else text[a:b].strip(EDGES).lower()
            mentions.setdefault(key, []).append((i,))
    links = set()
    for found in mentions.values():
        if len(found) > 1:
            every = sorted({i for mention in found for i in mention})
            hub = next((i for i in every if kinds[i] < OTHER), every[0])
            links.update((min(hub, i), max(hub, i), 2) for i in every if i != hub)
    return sorted(links)


def read_tokens(text: str, base: list[Span]) -> Tokens:
    spans = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
    features = np.zeros((len(spans), N_FEATURES), np.float32)
    kinds, by_start, k = np.full(len(spans), OTHER), sorted(base, key=lambda s: s[1:]), 0
    for i, (a, b) in enumerate(spans):
        features[i, look(text[a:b], NO_DIGIT.sub("", text[a:b]))] = 1
        while k < len(by_start) and by_start[k][2] <= a:
            k += 1
        if k < len(by_start) and by_start[k][1] < b:
            kinds[i] = by_start[k][0]
    chain = [(i, i + 1, int(b[0] - a[1] > 1)) for i, (a, b) in enumerate(zip(spans, spans[1:]))]
    edges = lambda x: np.array(x, np.int64).reshape(-1, 3)
    return Tokens(spans, features, kinds, edges(chain), edges(repeats(text, spans, kinds)))


def respelled(text: str, base: list[Span]) -> tuple[str, list[Span]]:
    """The text followed by its phone and card numbers written as no pattern finds them, and all spans.

    Beside each stands a number that looks the same but repeats nothing and is
    no personal data, so that the link tells the two apart and not the look.
    """
    spans = list(base)
    for kind, a, b in base:
        number = text[a:b]
        if KINDS[kind] == "phone":
            parts = re.findall("[0-9]+", number)
            local = parts[1:] if len("".join(parts[1:])) >= TAIL else parts
            forms = {"".join(local), ".".join(local)}
        elif KINDS[kind] == "card":
            forms = {".".join(re.findall("[0-9]{1,4}", NO_DIGIT.sub("", number)))}
        else:
            continue
        for form in sorted(forms):
            text += " _ "
            spans.append((kind, len(text), len(text) + len(form)))
            text += f"{form} _ {form.translate(OTHER_DIGITS)}"
    return text, spans


@dataclass
class SkipChainField:
    emit: np.ndarray  # (N_FEATURES, kinds + 1)
    pair: np.ndarray  # (3, kinds + 1, kinds + 1): side by side, apart, repeated

    def beliefs(self, unary: np.ndarray, edges: np.ndarray, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of tokens and of edges, by loopy sum-product message passing."""
        a, b, kind = edges.T
        # Messages along each edge, then against it.
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        table = np.exp(np.concatenate([self.pair[kind], self.pair[kind].transpose(0, 2, 1)]))
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        sent = np.zeros((len(source), OTHER + 1))
        for _ in range(rounds if len(a) else 0):
            total = unary.copy()
            np.add.at(total, target, sent)
            held = total[source] - sent[back]
            held = np.exp(held - held.max(axis=1, keepdims=True))
            new = np.log(np.einsum("es,est->et", held, table))
            sent = 0.5 * sent + 0.5 * (new - new.max(axis=1, keepdims=True))
        total = unary.copy()
        np.add.at(total, target, sent)
        one = np.exp(total - total.max(axis=1, keepdims=True))
        n = len(a)
        two = (total[a] - sent[n:])[:, :, None] + (total[b] - sent[:n])[:, None, :] + self.pair[kind]
        two = np.exp(two - two.max(axis=(1, 2), keepdims=True)) if n else two
        return one / one.sum(axis=1, keepdims=True), two / two.sum(axis=(1, 2), keepdims=True)

    @classmethod
    def start(cls) -> SkipChainField:
        """Mentions of one thing tend to one kind, whether or not the training data hold repeats."""
        pair = np.zeros((3, OTHER + 1, OTHER + 1))
        pair[2] = 3 * np.eye(OTHER + 1)
        return cls(np.zeros((N_FEATURES, OTHER + 1)), pair)

    def fit(self, features: np.ndarray, kinds: np.ndarray, edges: np.ndarray, doubt: np.ndarray, steps: int = 120) -> None:
        """Ascend the likelihood of the kinds that the patterns gave, with approximate marginals.

        Tokens in ``doubt`` teach nothing, nor does one without a kind that repeats one with a kind.
        """
        a, b, kind = edges.T
        odd = (kind == 2) & ((kinds[a] == OTHER) != (kinds[b] == OTHER))
        sure = ~doubt
        sure[np.where(kinds[a] == OTHER, a, b)[odd]] = False
        goal, known = np.eye(OTHER + 1)[kinds], sure[a] & sure[b]
        weights, sizes = [self.emit, self.pair], [np.zeros_like(self.emit), np.zeros_like(self.pair)]
        for _ in range(steps):
            one, two = self.beliefs(features @ self.emit, edges)
            emit = features.T @ ((goal - one) * sure[:, None]) / len(kinds)
            pair, miss = np.zeros_like(self.pair), goal[a][:, :, None] * goal[b][:, None, :] - two
            np.add.at(pair, kind[known], miss[known] / len(kinds))
            for w, s, g in zip(weights, sizes, (emit, pair)):
                s += g * g
                w += 0.3 * g / (np.sqrt(s) + 1e-8)

    def label(self, tokens: list[Tokens]) -> Iterator[np.ndarray]:
        """For each document, the probabilities of its tokens' kinds; what patterns found is certain."""
        features, kinds, edges = joined(tokens)
        unary = features @ self.emit
        given = kinds < OTHER
        unary[given] = -np.inf
        unary[given, kinds[given]] = 0
        one, _ = self.beliefs(unary, edges)
        yield from np.split(one, np.cumsum([len(t.spans) for t in tokens])[:-1])


def joined(tokens: list[Tokens]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, kinds and edges of several documents as one graph without links between them."""
    starts = np.cumsum([0, *(len(t.spans) for t in tokens)])
    edges = [e + [s, s, 0] for s, t in zip(starts, tokens) for e in (t.chain, t.skips)]
    return np.concatenate([t.features for t in tokens]), np.concatenate([t.kinds for t in tokens]), np.concatenate(edges)


def plausible(kind: int, found: str) -> bool:
    """Whether a text that the field marks could be of the kind at all."""
    digits = NO_DIGIT.sub("", found)
    if kind == 0:
        return "@" in found.strip("@")
    if kind == 1:
        return IP.fullmatch(found) is not None and base_spans(found)[:1] == [(1, 0, len(found))]
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 7 <= len(digits) <= 15


def added_spans(text: str, tokens: Tokens, chance: np.ndarray, least: float) -> list[Span]:
    """Runs of side-by-side tokens that the field gives one kind and no pattern found."""
    out, kinds = [], chance.argmax(axis=1)
    free = (tokens.kinds == OTHER) & (kinds < OTHER) & (chance.max(axis=1) >= least)
    runs: list[list[int]] = []
    for i in np.flatnonzero(free):
        near = runs and runs[-1][2] == i - 1 and runs[-1][0] == kinds[i] and tokens.spans[i][0] - tokens.spans[i - 1][1] == 1
        if near:
            runs[-1][2] = i
        else:
            runs.append([kinds[i], i, i])
    for kind, first, last in runs:
        a, b = tokens.spans[first][0], tokens.spans[last][1]
        left = text[a:b].lstrip(EDGES if KINDS[kind] != "phone" else EDGES.replace("(", ""))
        a, b = b - len(left), b - len(left) + len(left.rstrip(EDGES))
        if plausible(int(kind), text[a:b]):
            out.append((int(kind), a, b))
    return out


def train_field(texts: list[str]) -> SkipChainField:
    """A field trained on what the patterns find in ``texts``, and on respelled repeats of it."""
    field = SkipChainField.start()
    if texts:
        longer = [respelled(t, base_spans(t)) for t in texts]
        graph = joined([read_tokens(*both) for both in longer])
        failed = np.concatenate([read_tokens(more, failed_spans(t)).kinds for t, (more, _) in zip(texts, longer)])
        field.fit(*graph, doubt=(graph[1] == OTHER) & (failed < OTHER))
    return field


def learn_field(docs: DataFrame) -> SkipChainField:
    """A field trained on what the patterns find in a bounded number of documents."""
    holds = docs.where(F.col("text").rlike("[0-9@]"))
    chosen = smallest_hashes(holds.select("doc_id").distinct(), MAX_DOCUMENTS)

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def some_tokens(text: pa.Array) -> pa.Array:
        """Runs of tokens with what parts them, so that they can be read again as a text."""
        out = []
        for t in strings(text):
            spans = [m.span() for m in TOKEN.finditer(t)]
            if len(spans) > MAX_RUNS * RUN:
                starts = [k * (len(spans) - RUN) // (MAX_RUNS - 1) for k in range(MAX_RUNS)]
                spans = [span for k in starts for span in spans[k : k + RUN]]
            out.append([(" " if k and a - spans[k - 1][1] == 1 else " _ ") + t[a : min(b, a + 200)] for k, (a, b) in enumerate(spans)])
        return pa.array(out, pa.list_(pa.string()))

    rows = holds.join(F.broadcast(chosen), "doc_id").select("doc_id", some_tokens("text").alias("t")).toPandas()
    texts = ["".join(t) for t in rows.sort_values("doc_id", kind="stable")["t"]]
    return train_field(texts)


def find_spans(texts: list[str], field: SkipChainField, least: float = 0.7) -> list[tuple[list[Span], list[Span]]]:
    """For each text what the patterns find, and that with what the field adds, by kind and start."""
    out = [(base, base) for base in map(base_spans, texts)]
    held: list[tuple[int, Tokens]] = []

    def settle() -> None:
        for (k, tokens), chance in zip(held, field.label([t for _, t in held])):
            if more := added_spans(texts[k], tokens, chance, least):
                out[k] = (out[k][0], sorted(out[k][0] + more))
        held.clear()

    for k, text in enumerate(texts):
        tokens = read_tokens(text, out[k][0])
        if (tokens.kinds == OTHER).any():
            held.append((k, tokens))
        if sum(len(t.spans) for _, t in held) > 20_000:
            settle()
    if held:
        settle()
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


FOUND = T.StructType(
    [T.StructField(f"n_{k}", T.LongType()) for k in KINDS] + [T.StructField(k, T.StringType()) for k in ("base_sha256", "spans")]
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, the number of pattern matches of each kind, their digest and all spans, for each row of ``docs``.

    Spans read kind:start:end in code points, end exclusive, by kind and
    start, joined by commas; base_sha256 is the digest of the pattern matches
    written so.  A null text is "".
    """
    field = learn_field(docs)

    def found(text: pa.Array) -> pa.Array:
        rows = []
        for base, spans in find_spans(strings(text), field):
            counts = np.bincount([k for k, _, _ in base], minlength=OTHER).tolist() if base else [0] * OTHER
            rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
        kinds = [pa.int64()] * OTHER + [pa.string()] * 2
        columns = list(zip(*rows)) or [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], FOUND.fieldNames())

    return docs.select("doc_id", F.arrow_udf(found, FOUND).asNondeterministic()("text").alias("f")).select("doc_id", "f.*")


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap become one."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1:]):
        if a >= at:
            out += [text[at:a], f"[{KINDS[kind]}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``; a null text stays null, other columns stay as they are."""
    field = learn_field(docs)

    def masked(text: pa.Array) -> pa.Array:
        texts = strings(text)
        clean = [mask(t, spans) for t, (_, spans) in zip(texts, find_spans(texts, field))]
        return pa.array([c if ok else None for c, ok in zip(clean, text.is_valid().to_pylist())], pa.string())

    clean: Column = F.arrow_udf(masked, T.StringType())("text")
    return docs.withColumn("text", clean)
