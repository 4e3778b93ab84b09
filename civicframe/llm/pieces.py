"""SentencePiece encoding for merge-type (BPE) vocabularies.

A text is encoded by joining adjacent symbols.  An agenda holds the adjacent
pairs that form a piece of the vocabulary, best score first and leftmost first
among equals.  Joining a pair puts its new neighbours on the agenda.  What no
piece covers becomes byte pieces.

No piece has a word mark after another character, so merges never cross the
start of a word and each word is encoded once per task.  The sentencepiece
library encodes the new words of every Arrow batch too, as a check, and decodes
every whole text.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.textarrays import hash_spans, slices
from civicframe.sources.tables import read_table

MARK = "▁"
#: Words whose pieces a task remembers; the memory is emptied when it is full.
REMEMBERED_WORDS = 400_000
#: Words of up to this many characters keep their agenda as a plain list.
SHORT_WORD = 48
NO_PIECE = float("inf")
#: The table of counted parts has two to the power of this many slots.
SIZE_SLOT_BITS = 21


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model without text normalisation."""

    def __init__(self, model: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        size = self.library.get_piece_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.costs = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.values = {i: b for b, i in enumerate(self.bytes)}
        if any(MARK in p.lstrip(MARK) for p in self.ids) or any("\n" in p for p in self.ids):
            raise ValueError("this vocabulary has pieces that cross the start of a word or a line")
        self.words = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")
        self.known: dict[str, tuple[int, ...]] = {}  # tuples, which Python's garbage collector soon leaves alone
        #: Words that the library encodes in another way.
        self.disputed: set[str] = set()
        self.line_end = self.library.encode("\n")
        self.apart = self._never_joined()
        #: Hash and number of pieces of a counted part of a text in each slot.
        self.sized, self.sizes = np.zeros(1 << SIZE_SLOT_BITS, np.uint64), np.zeros(1 << SIZE_SLOT_BITS, np.int32)

    def word(self, word: str) -> list[int]:
        """Piece ids of one word, by merging adjacent symbols in the order of their score."""
        symbols = self._merged_short(word) if len(word) <= SHORT_WORD else self._merged_long(word)
        out = list(map(self.ids.get, symbols))
        if None in out:  # a character without a piece is spelt in bytes
            out = [i for s, known in zip(symbols, out) for i in ([self.bytes[b] for b in s.encode()] if known is None else [known])]
        return out

    def _merged_short(self, word: str) -> list[str]:
        """Merge with the agenda in the order of the word: finding the best of a few pairs is cheaper than keeping them sorted."""
        cost, symbols = self.costs.get, list(word)
        agenda = [cost(a + b, NO_PIECE) for a, b in zip(word, word[1:])]
        agenda.append(NO_PIECE)  # what follows the last symbol
        while (best := min(agenda)) != NO_PIECE:
            k = agenda.index(best)
            del agenda[k]
            symbols[k] = piece = symbols[k] + symbols.pop(k + 1)
            if k + 1 < len(symbols):
                agenda[k] = cost(piece + symbols[k + 1], NO_PIECE)
            if k:
                agenda[k - 1] = cost(symbols[k - 1] + piece, NO_PIECE)
        return symbols

    def _merged_long(self, word: str) -> list[str]:
        """Merge with the agenda as a heap."""
        costs = self.costs
        symbols, after, before = list(word), list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        agenda = [(costs[p], k, p) for k in range(len(word) - 1) if (p := word[k : k + 2]) in costs]
        heapq.heapify(agenda)
        while agenda:
            _, left, piece = heapq.heappop(agenda)
            right = after[left]
            if right >= len(symbols) or not symbols[left] or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            after[left] = end = after[right]
            if end < len(symbols):
                before[end] = left
                if (p := piece + symbols[end]) in costs:
                    heapq.heappush(agenda, (costs[p], left, p))
            if (start := before[left]) >= 0 and (p := symbols[start] + piece) in costs:
                heapq.heappush(agenda, (costs[p], start, p))
        return [s for s in symbols if s]

    def learn(self, words: set[str]) -> None:
        """Encode words and compare them with what the library makes of them on a line of their own."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            self.disputed.clear()
            new = list(words)
        for word, checked in zip(new, self.library.encode(["\n" + w.replace(MARK, " ") for w in new], num_threads=1)):
            ids, checked = self.word(word), checked[len(self.line_end):]
            if ids != checked:
                self.disputed.add(word)
            self.known[word] = tuple(ids)

    def encode(self, texts: list[str]) -> list[tuple[list[int], bool]]:
        """Piece ids of whole texts, without begin or end ids, and whether the library agreed on every word."""
        found = [self.words.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn({w for part in found for w in part})
        known, disputed = self.known, self.disputed
        return [(list(chain.from_iterable(map(known.__getitem__, part))), not disputed or disputed.isdisjoint(part)) for part in found]

    def _never_joined(self) -> np.ndarray:
        """For two bytes that follow each other, as one number: whether no piece holds both. Unsure for characters outside ASCII, unless a space or line feed follows or a line feed is before."""
        apart = np.ones((256, 256), bool)
        apart[128:] = apart[:, 128:] = False
        apart[:, [ord(" "), ord("\n")]] = apart[ord("\n")] = True
        for piece in self.ids:
            data = np.frombuffer(piece.replace(MARK, " ").encode(), np.uint8)
            apart[data[:-1], data[1:]] = False
        return apart.reshape(-1)

    def _part_sizes(self, words: list[str]) -> np.ndarray:
        """Number of pieces of each part of a text that no piece reaches out of."""
        alone = [w[1:] if w[0] == " " else "\n" + w for w in words]  # the library puts a mark before every text
        extra = len(self.line_end)
        return np.array([len(ids) or 1 if w[0] == " " else len(ids) - extra for w, ids in zip(words, self.library.encode(alone, num_threads=1))])

    def count(self, texts: pa.Array | list[str]) -> list[int]:
        """Number of pieces of each text.

        Texts are cut wherever no piece can reach across, such as between a word
        and a comma, so that few parts are new.  Parts are looked up by their
        hash in a table with one place for each slot.  Those not found there are counted by
        the library, all at once, and take the place of what was in their slots.
        """
        texts = pc.replace_substring(pc.fill_null(pa.array(texts, pa.string()), ""), MARK, " ")
        out = []
        for _, data, bounds in slices(pc.binary_join_element_wise(" ", texts, "")):
            new = np.ones(len(data), bool)
            new[1:] = self.apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
            new[bounds[:-1]] = True
            starts = np.flatnonzero(new)
            hashes = hash_spans(data, starts, np.append(starts[1:], len(data)))
            slot = (hashes >> np.uint64(64 - SIZE_SLOT_BITS)).astype(np.int64)
            sizes = self.sizes[slot]
            missing = np.flatnonzero(self.sized[slot] != hashes)
            if len(missing):
                _, once, same = np.unique(hashes[missing], return_index=True, return_inverse=True)
                cut = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
                sizes[missing] = self._part_sizes(cut.take(pa.array(missing[once])).to_pylist())[same]
                self.sized[slot[missing]], self.sizes[slot[missing]] = hashes[missing], sizes[missing]
            total = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, bounds)]
            out += np.where(np.diff(bounds) > 1, np.diff(total), 0).tolist()  # an empty text has no mark
        return out

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)


@lru_cache(maxsize=1)
def encoder(model: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per Python worker."""
    return PieceEncoder(model)


def piece_model(folder: str | None = None) -> str:
    """Path of the 32,000-piece model in a folder of tokenizer files, by default that of ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``ids``, ``decoded`` text and ``matches_library``.

    A null text counts as empty and has no ids.  The sentencepiece library encodes
    every distinct word too, as a check: where it differs, ``matches_library`` is false.
    A text that does not decode to itself is encoded whole by the library, and has its ids.
    Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows = []
                for text, (ids, same) in zip(texts, own.encode(texts)):
                    decoded = own.decode(ids)
                    if decoded != text:
                        checked = own.library.encode(text)
                        ids, same, decoded = checked, same and ids == checked, own.decode(checked)
                    rows.append((ids, decoded, same))
                ids, decoded, same = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string()), pa.array(same)],
                                                 ["doc_id", "ids", "decoded", "matches_library"])

    return docs.select("doc_id", docs["text"].cast("string")).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string, matches_library boolean")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    encoded = encode_texts(read_table(spark, root, "documents"), piece_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"), "matches_library")
