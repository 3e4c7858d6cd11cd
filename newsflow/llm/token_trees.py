"""Token counts that follow edits without encoding a text anew.

A text's tree has a leaf for every few hundred pre-tokens, with its length and tokens, and
sums above.  An edit re-encodes from the leaf that holds it, or the one before if the edit
is close to the border, up to the first old border where pre-tokens end again.  From there
on they are as before.  Only the sums above changed leaves are renewed.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabularies split text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_PIECES = 256

# A pre-token's end depends on this many characters after it at most.
LOOKAHEAD = 3

# Pre-tokens whose counts a task remembers before it starts afresh.
REMEMBERED = 1_000_000

TREE_TYPE = "struct<chars:array<int>,tokens:array<int>>"
EDIT_TYPE = "array<struct<start:int,end:int,text:string>>"


class Counter:
    """Tokens of pre-tokens, by a vocabulary of lines with a base64 token and its rank."""

    def __init__(self, vocabulary: str):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, piece: str) -> int:
        n = self.known.get(piece)
        if n is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            n = self.known[piece] = len(self.encoding.encode_ordinary(piece))
        return n


class TokenTree:
    """Sums of characters and tokens in two heaps: the children of ``i`` are ``2 i`` and ``2 i + 1``."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens, self.size = chars, tokens, len(chars) // 2

    @classmethod
    def of(cls, text: str, counter: Counter) -> TokenTree:
        pieces = counter.pattern.findall(text)
        starts = np.arange(0, len(pieces), LEAF_PIECES)
        size = 1 << max(len(starts) - 1, 0).bit_length()
        heaps = np.zeros((2, 2 * size), dtype=np.int32)
        if pieces:
            heaps[0, size:size + len(starts)] = np.add.reduceat(list(map(len, pieces)), starts)
            heaps[1, size:size + len(starts)] = np.add.reduceat(list(map(counter.count, pieces)), starts)
        while size > 1:
            size //= 2
            heaps[:, size:2 * size] = heaps[:, 2 * size:4 * size].reshape(2, size, 2).sum(axis=2)
        return cls(*heaps)

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def _leaf_at(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and the characters before it."""
        node, before = 1, 0
        while node < self.size:
            node *= 2
            if at >= before + self.chars[node] and self.chars[node + 1]:
                before += int(self.chars[node])
                node += 1
        return node, before

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self.chars[leaf] = self.chars[2 * leaf] + self.chars[2 * leaf + 1]
            self.tokens[leaf] = self.tokens[2 * leaf] + self.tokens[2 * leaf + 1]

    def edit(self, text: str, start: int, end: int, new: str, counter: Counter) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; returns the text and how many characters were encoded."""
        leaf, first = self._leaf_at(max(start - LOOKAHEAD, 0))
        text, grown = text[:start] + new + text[end:], len(new) - (end - start)
        last, border = leaf, first + int(self.chars[leaf])  # the old end of the leaves that are renewed
        at, tokens = first, 0
        for piece in counter.pattern.finditer(text, first):
            at, tokens = piece.end(), tokens + counter.count(piece.group())
            while last < 2 * self.size - 1 and (border < end or border + grown < at):
                last += 1
                border += int(self.chars[last])
            if border >= end and border + grown == at:
                break
        else:
            last = 2 * self.size - 1
        for emptied in range(leaf + 1, last + 1):
            if self.chars[emptied]:
                self._set(emptied, 0, 0)
        self._set(leaf, at - first, tokens)
        return text, at - first


def _heap_column(trees: list[TokenTree]) -> pa.StructArray:
    ends = np.cumsum([0, *(len(t.chars) for t in trees)]).astype(np.int32)
    both = [np.concatenate([np.zeros(0, np.int32), *(getattr(t, c) for t in trees)]) for c in ("chars", "tokens")]
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, x) for x in both], ["chars", "tokens"])


def vocabulary_text(docs: DataFrame, path: str) -> str:
    """The vocabulary file, read by Spark so that it may lie in any store; its size is that of the file."""
    return "\n".join(r.value for r in docs.sparkSession.read.text(path).collect() if r.value)


def with_token_trees(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the column ``tree``; NULL and empty texts have no tokens.

    A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.drop("tree")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            trees = [TokenTree.of(t or "", counter) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, _heap_column(trees)], names=[*batch.schema.names, "tree"])

    return rows.mapInArrow(build, rows.select("*", F.lit(None).cast(TREE_TYPE).alias("tree")).schema)


def apply_edits(rows: DataFrame, vocabulary: str) -> DataFrame:
    """``rows`` with ``text`` and ``tree`` after their ``edits``, and ``encoded``, the characters looked at.

    ``edits`` are ``(start, end, text)`` on the old text; they do not overlap, and may come
    in any order.  NULL or no edits change nothing.
    """
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    rows = rows.drop("encoded")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in batches:
            names, columns = batch.schema.names, list(batch.columns)
            texts, trees, encoded = batch.column("text").to_pylist(), [], []
            heaps = batch.column("tree")
            for i, edits in enumerate(batch.column("edits").to_pylist()):
                tree = TokenTree(*(np.array(heaps.field(c)[i].values) for c in ("chars", "tokens")))
                looked_at = 0
                # from the last on, so that the places of the others still hold
                for e in sorted(edits or (), key=lambda e: (e["start"], e["end"]), reverse=True):
                    texts[i], n = tree.edit(texts[i] or "", e["start"], e["end"], e["text"] or "", counter)
                    looked_at += n
                trees.append(tree)
                encoded.append(looked_at)
            columns[names.index("text")] = pa.array(texts, columns[names.index("text")].type)
            columns[names.index("tree")] = _heap_column(trees)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(encoded, pa.int64())], names=[*names, "encoded"])

    return rows.mapInArrow(edit, rows.select("*", F.lit(0).cast("long").alias("encoded")).schema)


def edited_token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, n_tokens, n_tokens_after, encoded)`` for rows with ``doc_id``, ``text`` and ``edits``."""
    vocabulary = vocabulary_text(docs, vocabulary_path)
    counted = with_token_trees(docs.select("doc_id", F.col("text").cast("string"), "edits"), vocabulary)
    before = counted.withColumn("n_tokens", F.element_at("tree.tokens", 2))
    return apply_edits(before, vocabulary).select(
        "doc_id", F.col("n_tokens").cast("long"), F.element_at("tree.tokens", 2).cast("long").alias("n_tokens_after"),
        "encoded")
