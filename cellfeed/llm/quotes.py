"""Conversations in reply order, without the quotations that link them.

Messages quote what they answer behind ">" marks, nested for quotations of
quotations.  Each quoted passage is hashed in a normal form and joined to the
message of the same conversation that wrote it, whole or among other lines.  The innermost question is not
asked twice: the quotations go, and the links order the messages.
"""

from __future__ import annotations

import hashlib
import re
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from cellfeed.llm.batches import strings
from cellfeed.workspace import stored

MARKS = re.compile(r"^ ?(?:> ?)+")
BLANK = re.compile(r"\n\s*\n")
# Sizes of pieces that one row holds.
SIZES = 1024


def passages(text: str) -> tuple[str, list[tuple[int, str]]]:
    """The text without quotations, and each quoted passage with its level (1 for the outermost).

    A passage is a run of lines of one level, with the blank lines between them.
    """
    own, quoted, last = [], [], 0
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        rest = line[marks.end() :] if marks else line
        if not level:
            own.append(line)
        elif level == last:
            quoted[-1][1].append(rest)
        elif not rest.strip():
            level = 0
        else:
            quoted.append((level, [rest]))
        last = level
    return "\n".join(own).strip("\n") if quoted else text, [(k, "\n".join(lines).rstrip()) for k, lines in quoted]


def without_quotations(text: str, linked: set[bytes]) -> str:
    """The text without the quoted paragraphs whose digests are in ``linked``, and the blank quoted lines after them.

    Other lines behind marks, such as shell prompts, are the message's own.
    """
    kept, paragraph, level, gone = [], [], 0, False

    def close() -> None:
        nonlocal paragraph, gone
        if paragraph:
            gone = digest(plain("\n".join(rest for _, rest in paragraph))) in linked
            kept.extend(line for line, _ in paragraph if not gone)
            paragraph = []

    for line in text.split("\n"):
        marks = MARKS.match(line)
        rest, deep = (line[marks.end() :], marks[0].count(">")) if marks else (line, 0)
        if deep != level or not rest.strip():
            close()
        if not deep:
            kept.append(line)
            gone = False
        elif rest.strip():
            paragraph.append((line, rest))
        elif not gone:
            kept.append(line)
        level = deep
    close()
    return "\n".join(kept).strip("\n") if len(kept) < text.count("\n") + 1 else text


def plain(passage: str) -> str:
    """A passage's words in lower case, however they are spaced or broken into lines."""
    return " ".join(passage.lower().split())


def digest(words: str) -> bytes:
    return hashlib.blake2b(words.encode("utf-8", "replace"), digest_size=16).digest()


def pieces(passage: str) -> list[dict]:
    """For each paragraph of a passage: the whole passage (rank 0), the paragraph (1) and its lines (2)."""
    out = []
    for paragraph in filter(str.strip, BLANK.split(passage)):
        ranks: dict[str, int] = {}
        for rank, piece in ((0, passage), (1, paragraph), *((2, line) for line in paragraph.split("\n"))):
            ranks.setdefault(plain(piece), rank)
        part = digest(plain(paragraph))
        out += [{"part": part, "rank": rank, "size": len(words), "digest": digest(words)} for words, rank in ranks.items()]
    return out


def runs(text: str, sizes: set[int]) -> set[bytes]:
    """Digests of the runs of whole lines whose words have one of the sizes."""
    lines = [words for words in map(plain, text.split("\n")) if words]
    ends = list(accumulate(len(words) + 1 for words in lines))
    words, stops, found = " ".join(lines), set(ends), set()
    for k, start in enumerate([0, *ends[:-1]]):
        if len(sizes) < len(ends) - k:
            fits = [size for size in sizes if start + size + 1 in stops]
        else:
            fits = [end - start - 1 for end in ends[k:] if end - start - 1 in sizes]
        found.update(digest(words[start : start + size]) for size in fits)
    return found


FIELDS = {"level": T.IntegerType(), "part": T.BinaryType(), "rank": T.IntegerType(), "size": T.IntegerType(), "digest": T.BinaryType()}
PIECE = T.StructType([T.StructField(name, kind) for name, kind in FIELDS.items()])
PARTS = T.StructType(
    [T.StructField("own", T.StringType()), T.StructField("said", T.ArrayType(T.BinaryType())), T.StructField("quoted", T.ArrayType(PIECE))]
)


@F.arrow_udf(PARTS)
def parts_of(text: pa.Array) -> pa.Array:
    """The own text, the digests of it and of its paragraphs and lines, and the pieces of the quoted passages."""
    rows = []
    for own, quoted in map(passages, strings(text)):
        said = {digest(plain(p)) for p in (own, *BLANK.split(own), *own.split("\n")) if p.strip()}
        rows.append({"own": own, "said": sorted(said), "quoted": [{"level": k, **piece} for k, p in quoted for piece in pieces(p)]})
    quote = pa.struct([("level", pa.int32()), ("part", pa.binary()), ("rank", pa.int32()), ("size", pa.int32()), ("digest", pa.binary())])
    return pa.array(rows, pa.struct([("own", pa.string()), ("said", pa.list_(pa.binary())), ("quoted", pa.list_(quote))]))


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def runs_of(text: pa.Array, sizes: pa.Array) -> pa.Array:
    return pa.array([sorted(runs(t, set(s.as_py()))) for t, s in zip(strings(text), sizes)], pa.list_(pa.binary()))


@F.arrow_udf(T.StringType())
def unquoted(text: pa.Array, linked: pa.Array) -> pa.Array:
    return pa.array([without_quotations(t, {*(d or ())}) for t, d in zip(strings(text), linked.to_pylist())], pa.string())


def quotation_links(read: DataFrame) -> DataFrame:
    """conv_id, turn, level, part and source: the earlier turns that each paragraph quoted in a message is from.

    A piece belongs to the first turn that wrote it as a message, paragraph or
    line, else to the first that wrote it as some of its lines.  A passage is
    linked whole if it can be, else by its paragraphs, and those by their lines.
    """
    said = read.select("conv_id", "turn", F.explode("said").alias("digest"))
    said = said.groupBy("conv_id", "digest").agg(F.min("turn").alias("source"))
    quoted = read.select("conv_id", "turn", F.explode("quoted").alias("q")).select("conv_id", "turn", "q.*")
    # Only runs as long as a piece without a source are hashed, for a text has many runs of lines.
    lost = quoted.join(said, ["conv_id", "digest"], "left").where("source is null or source >= turn")
    sizes = lost.groupBy("conv_id", F.floor(F.col("size") / SIZES)).agg(F.collect_set("size").alias("sizes")).select("conv_id", "sizes")
    within = read.where(F.col("own").contains("\n")).join(sizes, "conv_id").select("conv_id", "turn", F.explode(runs_of("own", "sizes")).alias("digest"))
    sources = (
        said.select("conv_id", "digest", "source", F.lit(None).cast("long").alias("within"))
        .union(within.select("conv_id", "digest", F.lit(None), "turn"))
        .groupBy("conv_id", "digest").agg(F.min("source").alias("source"), F.min("within").alias("within"))
    )
    earlier = F.coalesce(*(F.when(F.col(c) < F.col("turn"), F.col(c)) for c in ("source", "within")))
    found = quoted.join(sources, ["conv_id", "digest"]).withColumn("source", earlier).where("source is not null")
    part = ["conv_id", "turn", "level", "part"]
    found = found.groupBy(*part, "rank").agg(F.collect_set("source").alias("sources"))
    return found.groupBy(*part).agg(F.min_by("sources", "rank").alias("sources")).select("conv_id", "turn", "level", "part", F.explode("sources").alias("source"))


def reply_order(messages: DataFrame) -> DataFrame:
    """conv_id, thread, depth, turn, role, reply_to, n_quoted and text for each row of ``messages``.

    ``messages`` has conv_id, turn, role and text.  reply_to is the latest
    earlier turn that wrote a passage quoted at the lowest level found;
    thread is the turn that a chain of replies starts from and depth the
    replies in between, so (conv_id, thread, depth, turn) is the reply order.
    A passage that several turns wrote belongs to the first.  Lines behind
    marks that no earlier message wrote stay in the text.  A null text is "".
    """
    parted = messages.select("conv_id", "turn", "role", "text", parts_of("text").alias("p"))
    read = stored(parted.select("conv_id", "turn", "role", "text", "p.*"), "messages")
    nearest = F.max_by("source", F.struct(-F.col("level"), "source"))
    links = quotation_links(read).groupBy("conv_id", "turn").agg(
        nearest.alias("reply_to"), F.count_distinct("source").alias("n_quoted"), F.collect_set("part").alias("linked")
    )
    # Follow the replies up, twice as far in each pass.
    up = stored(links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")), "replies")
    while True:
        above = up.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"), F.col("depth").alias("more"))
        longer = up.join(above, ["conv_id", "thread"], "left")
        if longer.where("next is not null").isEmpty():
            break
        up = stored(longer.select("conv_id", "turn", F.coalesce("next", "thread").alias("thread"),
                                  (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "replies")
    return (
        read.join(links, ["conv_id", "turn"], "left").join(up, ["conv_id", "turn"], "left")
        .select("conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), "turn", "role",
                "reply_to", F.coalesce("n_quoted", F.lit(0)).alias("n_quoted"), unquoted("text", "linked").alias("text"))
    )
