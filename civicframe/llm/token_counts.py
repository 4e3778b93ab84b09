"""Token counts that follow edits without encoding the whole text again.

A byte-level BPE tokenizer first cuts a text into pre-tokens and encodes each
on its own.  A segment tree per document keeps, for every stretch of
pre-tokens, its characters and tokens.  An edit re-encodes the pre-tokens that
it touches, from just before it to where the old cuts hold again, and updates
the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The pattern by which the byte-level vocabularies cut a text into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens in a leaf of a new tree.
LEAF = 128
#: Characters after a cut that the pattern may have looked at.
CONTEXT = 2
REMEMBERED_WORDS = 400_000


class Tokens:
    """Counts the tokens of pre-tokens under a vocabulary of byte ranks."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def counts(self, words: list[str]) -> list[int]:
        known = self.known
        out = []
        for w in words:
            n = known.get(w)
            if n is None:
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                n = known[w] = len(self.encoding.encode_ordinary(w))
            out.append(n)
        return out


@lru_cache(maxsize=1)
def tokens(ranks_file: str) -> Tokens:
    """The vocabulary of a rank file, loaded once per Python worker."""
    return Tokens(ranks_file)


class CountedText:
    """A text with its token count, which edits keep up to date."""

    def __init__(self, text: str, own: Tokens):
        self.text, self.own = text, own
        words = own.pattern.findall(text)
        lengths, counts = list(map(len, words)), own.counts(words)
        leaves = max(1, -(-len(words) // LEAF))
        self.base = 1 << (leaves - 1).bit_length()
        self.leaves = [(lengths[k * LEAF : (k + 1) * LEAF], counts[k * LEAF : (k + 1) * LEAF]) for k in range(self.base)]
        self.chars = [0] * self.base + [sum(part[0]) for part in self.leaves]
        self.tokens = [0] * self.base + [sum(part[1]) for part in self.leaves]
        for node in range(self.base - 1, 0, -1):
            self._sum(node)
        #: Pre-tokens encoded again since the text was first counted.
        self.encoded_again = 0

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _leaf(self, position: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.base:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.base, start

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` up to ``stop``."""
        start = min(max(start, 0), len(self.text))
        stop = min(max(stop, start), len(self.text))
        text = self.text[:start] + new + self.text[stop:]
        grown = len(text) - len(self.text)
        leaf, at = self._leaf(max(start - CONTEXT, 0))
        first, (lengths, counts) = leaf, self.leaves[leaf]
        keep = 0
        while keep < len(lengths) and at + lengths[keep] < start - CONTEXT + 1:
            at += lengths[keep]
            keep += 1
        head = lengths[:keep], counts[:keep]
        old, k = at, keep  # the old cut that the new ones are compared with
        words: list[str] = []
        end = at
        while True:
            while old + grown < end or old < stop:
                if k < len(self.leaves[leaf][0]):
                    old += self.leaves[leaf][0][k]
                    k += 1
                elif leaf + 1 < self.base:
                    leaf, k = leaf + 1, 0
                else:
                    break
            if end >= len(text) or old >= stop and old + grown == end and end >= start + len(new):
                break
            found = self.own.pattern.match(text, end)
            words.append(found[0])
            end = found.end()
        tail = ([], []) if end >= len(text) else tuple(part[k:] for part in self.leaves[leaf])
        last = self.base - 1 if end >= len(text) else leaf
        self.leaves[first] = (head[0] + list(map(len, words)) + tail[0], head[1] + self.own.counts(words) + tail[1])
        for k in range(first + 1, last + 1):
            self.leaves[k] = ([], [])
        self.text = text
        self.encoded_again += len(words)
        nodes = set()
        for k in range(first, last + 1):
            self.chars[self.base + k], self.tokens[self.base + k] = map(sum, self.leaves[k])
            nodes.add((self.base + k) // 2)
        while nodes and 0 not in nodes:
            for node in nodes:
                self._sum(node)
            nodes = {node // 2 for node in nodes}


def edited_counts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token counts before and after the ``edits`` of each document.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of ``start``, ``stop`` and
    ``text`` in characters, each counted in the text that the edits before it left.
    Positions beyond the text mean its end, and a null stands for nothing.
    Returns ``doc_id``, ``n_tokens``, ``n_tokens_edited``, ``n_encoded_again`` (pre-tokens)
    and ``edited_text``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokens(ranks_file)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part, rows = batch.slice(start, 256), []
                for text, edits in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                    counted = CountedText(text or "", own)
                    before = counted.n_tokens
                    for e in edits or []:
                        if e:
                            counted.replace(e["start"] or 0, e["stop"] or 0, e["text"] or "")
                    rows.append((before, counted.n_tokens, counted.encoded_again, counted.text))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                                 ["doc_id", "n_tokens", "n_tokens_edited", "n_encoded_again", "edited_text"])

    edits = F.col("edits").cast("array<struct<start:long,stop:long,text:string>>").alias("edits")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), edits).mapInArrow(
        run, "doc_id long, n_tokens long, n_tokens_edited long, n_encoded_again long, edited_text string")


def byte_ranks(folder: str | None = None) -> str:
    """Path of the byte-level rank file in a folder of tokenizer files, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
