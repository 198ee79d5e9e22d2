"""Token counts that survive edits: only the edited part of a document is encoded again.

Each document keeps a segment tree. A leaf is a stretch of text of about LEAF_CHARS
characters that starts where the tokenizer always starts a new piece, so the leaves' token
counts add up to the count of the whole text. An inner node holds the sums of its subtree.
An edit encodes the leaves it touches and mends the sums on their paths to the root.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.bpe import encoder, tokenizer_json
from tiffin.llm.tables import in_small_batches

LEAF_CHARS = 512
EDITS = "array<struct<start:int,stop:int,replacement:string>>"

# A blank or line end after another character: no token of any text spans this place.
_BORDER = re.compile(r"(?<=\S)[ \n]")


class Tree(NamedTuple):
    """Both lists are heaps: the root is at 1, the leaves fill the second half."""

    tokens: np.ndarray
    chars: np.ndarray


def cut(text: str) -> list[str]:
    """`text` in leaves, each starting at a border."""
    leaves, start = [], 0
    while border := _BORDER.search(text, start + LEAF_CHARS):
        leaves.append(text[start:border.start()])
        start = border.start()
    return [*leaves, text[start:]]


def build(text: str, count) -> Tree:
    leaves = cut(text)
    width = 1 << (len(leaves) - 1).bit_length()
    tokens, chars = np.zeros(2 * width, np.int32), np.zeros(2 * width, np.int32)
    tokens[width:width + len(leaves)] = [count(leaf) for leaf in leaves]
    chars[width:width + len(leaves)] = [len(leaf) for leaf in leaves]
    while width > 1:
        for heap in (tokens, chars):
            heap[width // 2:width] = heap[width:2 * width:2] + heap[width + 1:2 * width:2]
        width //= 2
    return Tree(tokens, chars)


def leaf_at(chars: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf that holds character `position`, and where that leaf starts."""
    node, start = 1, 0
    while node < len(chars) // 2:
        node *= 2
        if position >= start + chars[node] and chars[node + 1]:
            start += int(chars[node])
            node += 1
    return node, start


def set_leaf(tree: Tree, leaf: int, tokens: int, chars: int) -> None:
    tree.tokens[leaf], tree.chars[leaf] = tokens, chars
    while leaf > 1:
        leaf //= 2
        for heap in tree:
            heap[leaf] = heap[2 * leaf] + heap[2 * leaf + 1]


def edit(text: str, tree: Tree, start: int, stop: int, replacement: str, count) -> tuple[str, int]:
    """Replace text[start:stop] and mend `tree`. Gives the new text and the characters encoded again.

    The region grows to whole leaves, and further while a neighbouring leaf no longer starts
    at a border.
    """
    width = len(tree.chars) // 2
    first, begin = leaf_at(tree.chars, start)
    last, last_begin = leaf_at(tree.chars, max(start, stop - 1))
    end = last_begin + int(tree.chars[last])
    new = text[:start] + replacement + text[stop:]
    grown = len(new) - len(text)
    while begin > 0 and not _BORDER.match(new, begin):
        first, begin = leaf_at(tree.chars, begin - 1)
    while end < len(text) and not (end + grown > begin and _BORDER.match(new, end + grown)):
        last, last_begin = leaf_at(tree.chars, end)
        end = last_begin + int(tree.chars[last])
    region = new[begin:end + grown]
    slots = last - first + 1
    parts = cut(region)
    parts = [*parts[:slots - 1], "".join(parts[slots - 1:])]
    for i in range(slots):
        part = parts[i] if i < len(parts) else ""
        set_leaf(tree, max(first, width) + i, count(part) if part else 0, len(part))
    return new, len(region)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`docs` with the segment tree of each `text`: `tree_tokens` and `tree_chars`.

    The second entry of `tree_tokens` is the document's token count. A null text counts as empty.
    """
    serialised = tokenizer_json(tokenizer_path)

    def trees(texts: pa.Array) -> pa.Array:
        encode = encoder(serialised).encode
        built = [build(t.as_py() or "", lambda leaf: len(encode(leaf)) // 4) for t in texts]
        ends = pa.array(np.cumsum([0, *(len(t.tokens) for t in built)], dtype=np.int32))
        heaps = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([t[i] for t in built] or [np.zeros(0, np.int32)])))
                 for i in (0, 1)]
        return pa.StructArray.from_arrays(heaps, ["tokens", "chars"])

    tree = F.arrow_udf(trees, "struct<tokens:array<int>,chars:array<int>>").asNondeterministic()
    return (in_small_batches(docs).withColumn("_tree", tree("text"))
            .withColumns({"tree_tokens": F.col("_tree.tokens"), "tree_chars": F.col("_tree.chars")}).drop("_tree"))


def replacements(pattern: str, replacement: str):
    """Column function: text to the edits that replace each match of `pattern`."""
    def find(texts: pa.Array) -> pa.Array:
        matches = re.compile(pattern).finditer
        return pa.array([[{"start": m.start(), "stop": m.end(), "replacement": replacement}
                          for m in matches(t.as_py() or "")] for t in texts],
                        pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("replacement", pa.string())])))

    return F.arrow_udf(find, EDITS).asNondeterministic()


def apply_edits(counted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply the `edits` of each row of `count_tokens` to its text and tree.

    `edits` is a list of (start, stop, replacement) on the text as it was; they must not
    overlap. Adds `chars_encoded`, the characters that had to be encoded again. Null or no
    edits change nothing; a null text stays null unless an edit adds to it.
    """
    serialised = tokenizer_json(tokenizer_path)

    def apply(texts: pa.Array, tokens: pa.Array, chars: pa.Array, edits: pa.Array) -> pa.Array:
        encode = encoder(serialised).encode
        out = []
        for text, tok, cha, changes in zip(texts, tokens, chars, edits):
            changes = changes.as_py()
            text, encoded = text.as_py(), 0
            tree = Tree(tok.values.to_numpy().copy(), cha.values.to_numpy().copy())
            for e in sorted(changes or [], key=lambda e: -e["start"]):  # from the end, so that positions hold
                text, size = edit(text or "", tree, e["start"], e["stop"], e["replacement"] or "",
                                  lambda leaf: len(encode(leaf)) // 4)
                encoded += size
            out.append({"text": text, "tokens": tree.tokens, "chars": tree.chars, "encoded": encoded})
        heap = pa.list_(pa.int32())
        return pa.array(out, pa.struct([("text", pa.string()), ("tokens", heap), ("chars", heap), ("encoded", pa.int64())]))

    edited = F.arrow_udf(apply, "struct<text:string,tokens:array<int>,chars:array<int>,encoded:long>").asNondeterministic()
    return (counted.withColumn("_new", edited("text", "tree_tokens", "tree_chars", "edits"))
            .withColumns({"text": F.col("_new.text"), "tree_tokens": F.col("_new.tokens"),
                          "tree_chars": F.col("_new.chars"), "chars_encoded": F.col("_new.encoded")}).drop("_new"))
