"""How the tokens of a byte-level BPE tokenizer and of a sentencepiece model cover the same text.

Both encode a blank and the text. The places where tokens of both end cut the text into
groups: the smallest runs of tokens that cover the same bytes on either side. The last
tokens of a group are linked, and how often two tokens are linked in all texts tells which
token of one vocabulary stands for which of the other.

The tokenizers report a span for each token: in characters, or in bytes with nothing for all
but the last of the tokens that spell one character. Spans are coarse cuts. Where tokens
share a character, their decoded bytes place the cuts between them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.bpe import byte_characters
from tiffin.llm.hashing import slices
from tiffin.llm.tables import in_small_batches, stored

# No token of either vocabulary reaches over a blank that follows another character, so texts are aligned piece
# by piece. A blank at the very end stays with the piece before it.
_PIECE_START = re.compile(r"(?<=\S)(?= .)", re.S)
_SPACE_AFTER_SPACE = re.compile(r"\s ")
# Pieces that one Python worker remembers before it starts afresh, and new ones that are encoded as one text.
KNOWN_PIECES = 400_000
TOGETHER = 200


def _pieces(text: str) -> list[str]:
    """The pieces of a text, each without the blank that it starts with."""
    if text[:1] == " " or text[-1:] == " " or _SPACE_AFTER_SPACE.search(text):
        return [piece[1:] for piece in _PIECE_START.split(" " + text)]
    return text.split(" ") if text else []


def token_ends(spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The byte at which each token ends, given the bytes that its span covers and its own length.

    A span that is empty or overlaps the next one belongs to a token that shares a character.
    Such tokens are laid one after the other from the last cut before them.
    """
    shares = (spans[:, 0] == spans[:, 1]) | (np.r_[spans[1:, 0], spans[-1:, 1]] < spans[:, 1])
    before = np.maximum.accumulate(np.where(shares, -1, np.arange(len(spans))))
    laid = np.cumsum(lengths)
    since = laid - np.where(before < 0, 0, laid[before])
    return np.where(shares, np.where(before < 0, 0, spans[before, 1]) + since, spans[:, 1])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The whole numbers of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Groups(NamedTuple):
    """Groups of several texts in a row: how many each text has, the tokens in each group, and their ids."""

    count: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    a: np.ndarray
    b: np.ndarray

    @classmethod
    def joined(cls, parts: list[Groups]) -> Groups:
        return cls(*(np.concatenate(column).astype(np.int32) for column in zip(([],) * 5, *parts)))

    def take(self, texts: np.ndarray) -> Groups:
        """The groups of the texts at these places, which may repeat."""
        count = self.count[texts]
        at = _ranges((np.cumsum(self.count) - self.count)[texts], count)
        sides = []
        for sizes, ids in ((self.a_sizes, self.a), (self.b_sizes, self.b)):
            sides.append((sizes[at], ids[_ranges((np.cumsum(sizes) - sizes)[at], sizes[at])]))
        (a_sizes, a), (b_sizes, b) = sides
        return Groups(count, a_sizes, b_sizes, a, b)

    def written(self) -> list[str]:
        """The groups of each text as "a,a|b;a|b"."""
        a, b = map(str, self.a.tolist()), map(str, self.b.tolist())
        each = iter([f"{next(a)}|{next(b)}" if m == n == 1 else ",".join(islice(a, m)) + "|" + ",".join(islice(b, n))
                     for m, n in zip(self.a_sizes.tolist(), self.b_sizes.tolist())])
        return [";".join(islice(each, n)) for n in self.count.tolist()]


class Aligner:
    """Aligns texts. `byte_bpe` and `pieces` are the contents of the two tokenizers' files."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_bpe = Tokenizer.from_str(byte_bpe)
        self.byte_bpe.encode_special_tokens = True  # their strings in a text are ordinary text
        self.pieces = SentencePieceProcessor(model_proto=pieces)
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        names = [self.byte_bpe.id_to_token(i) for i in range(self.byte_bpe.get_vocab_size())]
        self.a_tokens = [bytes(byte_of[c] for c in name) for name in names]
        self.b_tokens = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                         for i in range(self.pieces.vocab_size()) for name in [self.pieces.id_to_piece(i)]]
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups = Groups.joined([])
        self.written: list[str] = []

    def align_pieces(self, pieces: list[str]) -> Groups:
        """Groups of each piece, encoded as one text; none for a piece whose bytes a tokenizer changes.

        Every piece follows a blank that belongs to it, and all but the last end in another character.
        """
        text = " ".join(pieces)
        raw = b" " + text.encode()
        left = self.byte_bpe.encode(" " + text, add_special_tokens=False)
        right = self.pieces.encode(text, return_type="proto").pieces
        a, b = left.ids, [p.id for p in right]
        a_bytes, b_bytes = [self.a_tokens[i] for i in a], [self.b_tokens[i] for i in b]
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            return Groups.joined([self.align_pieces([p]) for p in pieces] if len(pieces) > 1 else [Groups([0], [], [], [], [])])
        first_byte = np.r_[np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw)]
        a_spans = np.fromiter(chain.from_iterable(left.offsets), int).reshape(-1, 2)
        a_ends = token_ends(first_byte[a_spans], np.fromiter(map(len, a_bytes), int))
        # The blank in front, which the model adds by itself, has no place in its spans.
        spans = np.array([p.begin for p in right] + [p.end for p in right]).reshape(2, -1).T + 1
        spans[0, 0] = 0
        b_ends = token_ends(spans, np.fromiter(map(len, b_bytes), int))
        ends, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        upto = np.searchsorted(ends, np.cumsum([len(piece.encode()) + 1 for piece in pieces]), "right")
        return Groups(np.diff(upto, prepend=0), np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1), np.array(a), np.array(b))

    def align(self, texts: list[str]) -> tuple[Groups, list[str]]:
        """Groups of each text, and the same written out.

        A text that is empty or whose bytes a tokenizer does not keep has none.
        """
        cut = [_pieces(text) for text in texts]
        if len(self.place) > KNOWN_PIECES:
            self.forget()
        new = list({piece for pieces in cut for piece in pieces} - self.place.keys())
        joined, last = [p for p in new if not p[-1].isspace()], [[p] for p in new if p[-1].isspace()]
        parts = [joined[i:i + TOGETHER] for i in range(0, len(joined), TOGETHER)] + last
        found = Groups.joined([self.align_pieces(part) for part in parts])
        self.groups = Groups.joined([self.groups, found])
        self.written += found.written()
        for part in parts:
            self.place.update(zip(part, range(len(self.place), len(self.place) + len(part))))

        place = self.place
        places = [[place[piece] for piece in pieces] for pieces in cut]
        written = self.written
        lines = [[written[i] for i in own] for own in places]
        places = [own if all(line) else [] for own, line in zip(places, lines)]
        every = self.groups.take(np.fromiter(chain.from_iterable(places), int))
        upto = np.cumsum([0, *map(len, places)])
        count = np.diff(np.r_[0, np.cumsum(every.count)][upto])
        return every._replace(count=count), [";".join(line) if own else "" for own, line in zip(places, lines)]


@lru_cache(maxsize=2)
def aligner(byte_bpe: str, pieces: bytes) -> Aligner:
    return Aligner(byte_bpe, pieces)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.r_[0, sizes]), pa.int32()), values)


def _links(found: Groups) -> pa.Array:
    """The distinct linked ids of each text and their numbers."""
    a, b = found.a[np.cumsum(found.a_sizes) - 1].astype(np.int64), found.b[np.cumsum(found.b_sizes) - 1].astype(np.int64)
    row = np.repeat(np.arange(len(found.count)), found.count)
    key, n = np.unique(row << 40 | a << 20 | b, return_counts=True)  # ids have 20 bits at most
    ids = (1 << 20) - 1
    links = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in (key >> 20 & ids, key & ids, n)], ["a", "b", "n"])
    return _lists(links, np.bincount(key >> 40, minlength=len(found.count)))


COLUMNS = {"groups": "array<struct<a:array<int>,b:array<int>>>", "written": "string", "n_a": "long", "n_b": "long",
           "links": "array<struct<a:int,b:int,n:int>>"}


def align_udf(byte_bpe_path: str, pieces_path: str) -> Callable:
    """Column function: text to a struct of COLUMNS, which `align_documents` explains."""
    with open(byte_bpe_path, encoding="utf-8") as file:
        byte_bpe = file.read()
    with open(pieces_path, "rb") as file:
        pieces = file.read()

    def align(texts: pa.Array) -> pa.Array:
        align_texts = aligner(byte_bpe, pieces).align
        parts = [align_texts([t or "" for t in texts.slice(start, size).to_pylist()]) for start, size in slices(texts)]
        found, written = Groups.joined([groups for groups, _ in parts]), [line for _, lines in parts for line in lines]
        both = pa.StructArray.from_arrays([_lists(pa.array(found.a), found.a_sizes), _lists(pa.array(found.b), found.b_sizes)], ["a", "b"])
        upto = np.r_[0, np.cumsum(found.count)]
        tokens = [pa.array(np.diff(np.r_[0, np.cumsum(sizes, dtype=np.int64)][upto])) for sizes in (found.a_sizes, found.b_sizes)]
        return pa.StructArray.from_arrays([_lists(both, found.count), pa.array(written, pa.string()), *tokens, _links(found)], list(COLUMNS))

    kind = ",".join(f"{name}:{kind}" for name, kind in COLUMNS.items())
    return F.arrow_udf(align, f"struct<{kind}>").asNondeterministic()  # so that it runs once, not once per use


def align_documents(docs: DataFrame, byte_bpe_path: str, pieces_path: str) -> DataFrame:
    """`docs` with the alignment of each `text`.

    `groups` holds the token ids (a, b) that cover the same bytes, in order, and `written` the
    same as "a,a|b;a|b". `n_a` and `n_b` count the tokens. `links` has the distinct pairs of
    tokens that end together in the text, and how often they do. All are empty or 0 for null and
    empty texts, and for texts whose bytes a tokenizer does not keep. Repeated rows stay.
    Columns that already have these names are replaced.
    """
    aligned = in_small_batches(docs).withColumn("_aligned", align_udf(byte_bpe_path, pieces_path)("text"))
    return aligned.withColumns({name: F.col(f"_aligned.{name}") for name in COLUMNS}).drop("_aligned")


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often two ids are linked in all texts, and whether no other a has more links with b."""
    counts = stored(aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("count")), "link-counts")
    most = counts.groupBy(F.col("b").alias("_b")).agg(F.max("count").alias("_most"))  # one row for each id of b
    return counts.join(most, F.col("b") == F.col("_b")).select("a", "b", "count", (F.col("count") == F.col("_most")).alias("best"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """`aligned` with `n_best`, the links of each text that are their b's most frequent, and `count_sum` over its links."""
    rows = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")  # numbered once, then read
    linked = rows.select("_row", F.inline("links")).join(link_counts(rows), ["a", "b"])
    sums = linked.groupBy(F.col("_row").alias("_r")).agg(F.sum(F.when(F.col("best"), F.col("n"))).alias("n_best"),
                                                         F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return (rows.drop("n_best", "count_sum").join(sums, F.col("_row") == F.col("_r"), "left")
            .withColumns({name: F.coalesce(name, zero) for name in ("n_best", "count_sum")}).drop("_row", "_r"))
