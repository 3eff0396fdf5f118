"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` file.

Texts are normalized and cut into words as the file says. Words that a task has
not met yet are merged together: the symbols of all of them lie in one flat
array, and each round joins, in every word, the adjacent pair that the merge list
ranks lowest, found by binary search over the sorted pair keys. Token ids travel
as little-endian unsigned 32-bit integers in one binary value per document.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from smogline.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose ids a task keeps at hand; it starts anew when there are more.
CACHED_WORDS = 300_000
#: Characters of text whose new words are merged together.
BATCH_CHARS = 2_000_000
NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters
    from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordVocabulary:
    """Encodes texts and decodes ids; one instance serves all tasks of a Python worker."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        ids = model["vocab"]
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.special = {text: np.uint32(i).tobytes() for text, i in special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")")
        split = settings["pre_tokenizer"]["pretokenizers"][0]
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        names = {i: t for t, i in (ids | special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        end = model["end_of_word_suffix"]
        self.inner = np.array([ids[s] for s in byte_symbols()], np.int64)
        self.last = np.array([ids[s + end] for s in byte_symbols()], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = len(self.names)
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.known: dict[str, bytes] = {}

    def normalize(self, text: str) -> str:
        # Lower case letter by letter: a final capital sigma is no special case.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """The token ids of each word; words are not empty."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        codes = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(lengths) - 1
        symbols = self.inner[codes]
        symbols[ends] = self.last[codes[ends]]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(symbols), NO_RANK, np.int32)  # of each symbol with the next one of its word
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            counts = np.diff(np.append(starts, len(symbols)))
            finished = np.repeat(lowest == NO_RANK, counts)
            chosen = ranks == np.repeat(lowest, counts)
            if finished.any():
                done.append((owner[finished], symbols[finished]))
                active = ~finished
                symbols, owner, ranks, chosen = symbols[active], owner[active], ranks[active], chosen[active]
                if not len(symbols):
                    break
            at = np.flatnonzero(chosen)
            # In a run such as "aaaa" every second pair overlaps the one before.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
            touched = np.concatenate((at, at[at > 0] - 1))
            ranks[touched] = NO_RANK
            touched = touched[touched + 1 < len(symbols)]
            touched = touched[owner[touched] == owner[touched + 1]]
            ranks[touched] = self._ranks(symbols[touched], symbols[touched + 1])
        owner, symbols = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(owner, kind="stable")
        joined = symbols[order].astype("<u4").tobytes()
        cuts = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(words))))) * 4
        return [joined[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text."""
        cut = []
        for text in texts:
            parts = self.at_special.split(text) if "<|" in text else [text]
            cut.append([p if p in self.special else self.words(self.normalize(p)) for p in parts])
        known = self.known
        new = {w for parts in cut for p in parts if isinstance(p, list) for w in p if w not in known}
        if len(known) + len(new) > CACHED_WORDS:
            known.clear()
            new = {w for parts in cut for p in parts if isinstance(p, list) for w in p}
        if new:
            new = list(new)
            known.update(zip(new, self.merge_words(new)))
        return [b"".join(self.special[p] if isinstance(p, str) else b"".join(map(known.__getitem__, p)) for p in parts)
                for parts in cut]

    def decode(self, ids: bytes) -> str:
        """The token names, one blank between them, as the file names no decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_loaded: dict[str, WordVocabulary] = {}


def vocabulary(path: str) -> WordVocabulary:
    if path not in _loaded:
        _loaded[path] = WordVocabulary(path)
    return _loaded[path]


def _in_batches(texts: pd.Series) -> Iterator[list[str]]:
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size > BATCH_CHARS:
            yield batch
            batch, size = [], 0
    yield batch


def encoded(text: Column, path: str) -> Column:
    """Binary column of the token ids of ``text``; a null text has no tokens."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids for batch in _in_batches(texts) for ids in vocabulary(path).encode(batch)], dtype=object)

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """Text column of the decoded token ids; null ids decode to an empty text."""

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([vocabulary(path).decode(v or b"") for v in values], dtype=object)

    return decode(ids)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_documents(documents: DataFrame, path: str | None = None, text_column: str = "text") -> DataFrame:
    """The documents with ``token_ids`` and ``n_tokens`` in place of their text."""
    ids = documents.withColumn(text_column, encoded(F.col(text_column), path or default_vocabulary()))
    return ids.select(*(c for c in ids.columns if c not in (text_column, "token_ids", "n_tokens")),
                      F.col(text_column).alias("token_ids"),
                      F.expr(f"octet_length(`{text_column}`) div 4").alias("n_tokens"))


def encoded_and_decoded(text: Column, path: str) -> Column:
    """Struct column of the ``token_ids`` of ``text`` and their ``decoded`` text, from one encoding."""

    @F.pandas_udf("token_ids binary, decoded string")
    def encode(texts: pd.Series) -> pd.DataFrame:
        words = vocabulary(path)
        ids = [ids for batch in _in_batches(texts) for ids in words.encode(batch)]
        return pd.DataFrame({"token_ids": ids, "decoded": map(words.decode, ids)}, dtype=object)

    return encode(text)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every text of ``documents``, and digests of its ids and of the decoded text."""
    tokens = read_table(spark, folder, "documents").select(
        "doc_id", encoded_and_decoded(F.col("text"), default_vocabulary()).alias("tokens"))
    return tokens.select("doc_id", F.expr("octet_length(tokens.token_ids) div 4").alias("n_tokens"),
                         F.sha2("tokens.token_ids", 256).alias("ids_sha256"),
                         F.sha2("tokens.decoded", 256).alias("decoded_sha256"))
