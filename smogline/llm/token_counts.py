"""Token counts that follow edits without encoding a document again.

A byte-pair vocabulary never merges across pre-tokens, so a count is a sum over
them. Each document keeps a segment tree: its leaves hold the length and token
count of some pre-tokens each, every node above the sums of its two children. An
edit is located by descending the tree. Pre-tokens are cut anew from shortly before
the edit until a cut falls on an old leaf's end again; only the leaves between are
counted again, and only the sums above them change.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How this vocabulary's texts are cut into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a pre-token that can decide where it ends.
LOOKAHEAD = 2
LEAF_PIECES = 64
#: Pre-tokens whose counts a task keeps at hand; it starts anew when there are more.
CACHED_PIECES = 400_000

TREE_TYPE = "chars array<int>, tokens array<int>"


class PieceCounter:
    """Counts the tokens of pre-tokens."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def counts(self, pieces: list[str]) -> np.ndarray:
        known = self.known
        new = {p for p in set(pieces) if p not in known}
        if len(known) + len(new) > CACHED_PIECES:
            known.clear()
            new = set(pieces)
        known.update((p, len(self.encoding.encode_ordinary(p))) for p in new)
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))


class TokenTree:
    """The segment tree of one text, as two arrays in heap order with the root at 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.sums = np.array([chars, tokens], np.int64)
        self.width = len(chars) // 2

    @classmethod
    def build(cls, text: str, counter: PieceCounter) -> TokenTree:
        pieces = counter.pattern.findall(text)
        leaves = max(1, -(-len(pieces) // LEAF_PIECES))
        width = 1 << (leaves - 1).bit_length()
        tree = cls(np.zeros(2 * width), np.zeros(2 * width))
        tree.fill(0, leaves, pieces, counter)
        return tree

    @property
    def n_tokens(self) -> int:
        return int(self.sums[1, 1])

    def fill(self, first: int, count: int, pieces: list[str], counter: PieceCounter) -> None:
        """Spread ``pieces`` over ``count`` leaves from ``first`` on, and update the sums above."""
        both = np.zeros((2, len(pieces) + 1), np.int64)
        both[0, 1:] = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        both[1, 1:] = np.cumsum(counter.counts(pieces))
        cuts = np.arange(count + 1) * len(pieces) // count
        low, high = self.width + first, self.width + first + count - 1
        self.sums[:, low:high + 1] = np.diff(both[:, cuts], axis=1)
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[:, low:high + 1] = self.sums[:, 2 * low:2 * high + 2:2] + self.sums[:, 2 * low + 1:2 * high + 2:2]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.sums[0, node] and self.sums[0, node + 1]:
                start += int(self.sums[0, node])
                node += 1
        return node - self.width, start

    def edit(self, text: str, start: int, removed: int, inserted: str, counter: PieceCounter) -> tuple[str, int]:
        """Apply one edit; returns the new text and how many characters were counted again."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        changed = text[:start] + inserted + text[end:]
        shift = len(changed) - len(text)
        first, begin = self.leaf_at(max(start - LOOKAHEAD, 0))
        last, bound = first, begin + int(self.sums[0, self.width + first]) + shift
        pieces, at = [], begin
        for match in counter.pattern.finditer(changed, begin):
            pieces.append(match[0])
            at = match.end()
            while bound < at and last + 1 < self.width:
                last += 1
                bound += int(self.sums[0, self.width + last])
            if at == bound and at >= start + len(inserted):
                break
        else:
            last = self.width - 1
        if len(pieces) > 8 * LEAF_PIECES * (last - first + 1):  # a long insertion: the tree needs more leaves
            new = TokenTree.build(changed, counter)
            self.sums, self.width = new.sums, new.width
            return changed, len(changed)
        self.fill(first, last - first + 1, pieces, counter)
        return changed, at - begin


_counters: dict[str, PieceCounter] = {}


def piece_counter(path: str) -> PieceCounter:
    if path not in _counters:
        _counters[path] = PieceCounter(path)
    return _counters[path]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_tree(text: Column, path: str | None = None) -> Column:
    """Struct column ``(chars, tokens)``: the segment tree of a text, to be kept beside it."""
    path = path or default_ranks()

    @F.pandas_udf(TREE_TYPE)
    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [TokenTree.build(t or "", piece_counter(path)).sums for t in texts]
        return pd.DataFrame({"chars": [t[0].astype(np.int32) for t in trees],
                             "tokens": [t[1].astype(np.int32) for t in trees]})

    return build(text)


def tree_tokens(tree: Column) -> Column:
    """The token count of the whole text."""
    return F.element_at(tree["tokens"], 2).cast("long")


def edited(text: Column, tree: Column, edits: Column, path: str | None = None) -> Column:
    """Struct column ``(text, chars, tokens, recounted)`` after an array of edits.

    Each edit is a struct ``(start, removed, inserted)``: at ``start``, ``removed``
    characters give way to ``inserted``. Edits apply in order, each to the result of the
    one before. Positions outside the text are moved to its ends; null edits, and null
    fields, change nothing. ``recounted`` is how many characters were counted again.
    """
    path = path or default_ranks()

    @F.pandas_udf(f"text string, {TREE_TYPE}, recounted long")
    def apply(texts: pd.Series, chars: pd.Series, tokens: pd.Series, changes: pd.Series) -> pd.DataFrame:
        counter, rows = piece_counter(path), []
        for own, own_chars, own_tokens, steps in zip(texts, chars, tokens, changes):
            own, state, total = own or "", TokenTree(own_chars, own_tokens), 0
            for step in steps if steps is not None else ():
                if step is not None:
                    own, again = state.edit(own, int(step["start"] or 0), int(step["removed"] or 0),
                                            step["inserted"] or "", counter)
                    total += again
            rows.append((own, state.sums[0].astype(np.int32), state.sums[1].astype(np.int32), total))
        return pd.DataFrame(rows, columns=["text", "chars", "tokens", "recounted"])

    return apply(text, tree["chars"], tree["tokens"], edits)


def counts_after_edits(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens_before, n_tokens, recounted_chars)`` for ``documents(doc_id, text, edits)``.

    A null text counts as empty, with no tokens.
    """
    rows = documents.select("doc_id", "text", "edits", token_tree(F.col("text"), path).alias("tree"))
    rows = rows.select("doc_id", tree_tokens(F.col("tree")).alias("n_tokens_before"),
                       edited(F.col("text"), F.col("tree"), F.col("edits"), path).alias("after"))
    return rows.select("doc_id", "n_tokens_before", tree_tokens(F.col("after")).alias("n_tokens"),
                       F.col("after.recounted").alias("recounted_chars"))
