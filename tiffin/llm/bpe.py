"""Byte-level BPE: texts to token ids, token ids to bytes.

The vocabulary is a rank file: one line per token, its bytes in base64 and its rank. The
`tokenizers` library does the merging. Its BPE model works on characters, so each byte
stands as one printable character, and decoding reverses that table.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.tables import in_small_batches

# How texts are cut before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
# Encoded pieces that one Python worker remembers before it starts afresh.
CACHED_PIECES = 150_000

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_PIECE = re.compile(r"\s*\S+|\s+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where printable, else one from 256 up."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def tokenizer_json(path: str) -> str:
    """The rank file at `path` as a serialised tokenizer, which tasks get with their code.

    Any two tokens whose bytes join to a third may merge, and the lower the rank of the
    result, the earlier the merge.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks, shown = read_ranks(path), byte_characters()
    name = {token: "".join(shown[b] for b in token) for token in ranks}
    merges = []
    for token, rank in ranks.items():
        cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
        merges += [(rank, ranks[a], name[a], name[b]) for a, b in cuts if a in ranks and b in ranks]
    merges.sort()
    tokenizer = Tokenizer(models.BPE(vocab={name[t]: r for t, r in ranks.items()},
                                     merges=[(a, b) for _, _, a, b in merges], ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


class Remembered(dict):
    """Results of `make` by argument, forgotten all at once when there are too many."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[key] = value = self.make(key)
        return value


class Encoder:
    """Encodes texts piece by piece and remembers the pieces.

    White space after another character always starts a new match of the split pattern, so a
    text can be cut there and the pieces encoded apart. Most pieces are words seen before.
    """

    def __init__(self, serialised: str):
        import regex
        from tokenizers import Tokenizer

        merge = Tokenizer.from_str(serialised).model.tokenize
        matches, shown = regex.compile(SPLIT_PATTERN).findall, byte_characters()

        def match_ids(match: str) -> bytes:
            return np.array([t.id for t in merge("".join([shown[b] for b in match.encode()]))], np.int32).tobytes()

        by_match = Remembered(match_ids)
        self.pieces = Remembered(lambda piece: b"".join([by_match[m] for m in matches(piece)]))
        self.after_space = Remembered(lambda piece: b"".join([by_match[m] for m in matches(" " + piece)]))

    def encode(self, text: str) -> bytes:
        """The ids of the text, as the bytes of 32-bit integers."""
        if text[:1] == " " or _SPACE_AFTER_SPACE.search(text):
            return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))
        first, *rest = text.split(" ")
        return self.pieces[first] + b"".join(map(self.after_space.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(serialised: str) -> Encoder:
    return Encoder(serialised)


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token of a rank file, by id: its characters, each turned back into a byte."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    vocabulary = json.loads(tokenizer_json(path))["model"]["vocab"]
    out = [b""] * (max(vocabulary.values()) + 1)
    for name, i in vocabulary.items():
        out[i] = bytes(byte_of[c] for c in name)
    return out


def _lists(parts: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def _decode(ids: pa.Array, table: list[bytes]) -> pa.Array:
    ends, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
    return pa.array([b"".join(map(table.__getitem__, flat[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])], pa.binary())


def encode_udf(tokenizer_path: str) -> Callable:
    """Column function: text to its token ids and to the bytes that these decode to.

    A null text gives no tokens. Both come from one function, so that a task needs one Python process.
    """
    serialised, table = tokenizer_json(tokenizer_path), token_bytes(tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        encode_text = encoder(serialised).encode
        ids = _lists([encode_text(text.as_py() or "") for text in texts])
        return pa.StructArray.from_arrays([ids, _decode(ids, table)], ["token_ids", "decoded"])

    kind = "struct<token_ids:array<int>,decoded:binary>"
    return F.arrow_udf(encode, kind).asNondeterministic()  # so that it runs once, not once per use


def decode_udf(tokenizer_path: str) -> Callable:
    """Column function: token ids to the bytes they stand for."""
    table = token_bytes(tokenizer_path)
    return F.arrow_udf(lambda ids: _decode(ids, table), "binary")


def spans_udf(tokenizer_path: str) -> Callable:
    """Column function: text and its token ids to the characters each token covers.

    `first` and `last` are positions in the text from 0. Tokens that share the bytes of one
    character both name it.
    """
    length = np.array([len(b) for b in token_bytes(tokenizer_path)])

    def spans(texts: pa.Array, ids: pa.Array) -> pa.Array:
        out = []
        for text, tokens in zip(texts.to_pylist(), ids.to_pylist()):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            character = np.cumsum((raw & 0xC0) != 0x80) - 1
            ends = np.cumsum(length[np.array(tokens or [], int)])
            out.append([{"first": int(a), "last": int(b)}
                        for a, b in zip(character[ends - length[np.array(tokens or [], int)]], character[ends - 1])])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))

    return F.arrow_udf(spans, "array<struct<first:int,last:int>>")


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`docs` with `token_ids`, the tokens of the whole `text`, and `decoded`, their bytes.

    Every row stays, repeated ones too. A null or empty text has no tokens and decodes to no
    bytes. Columns that already have these names are replaced.
    """
    encoded = in_small_batches(docs).withColumn("_encoded", encode_udf(tokenizer_path)("text"))
    return encoded.withColumns({name: F.col(f"_encoded.{name}") for name in ("token_ids", "decoded")}).drop("_encoded")


def decode_text(tokens: bytes) -> str:
    """Bytes of any run of tokens as text; a character cut at either end shows as U+FFFD."""
    return tokens.decode("utf-8", "replace")
