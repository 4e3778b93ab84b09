"""Piece encoding, packing and edit-aware counts."""

from __future__ import annotations

import random

import pyarrow as pa

from civicframe.llm import pieces
from civicframe.llm.packing import best_fit, packed
from civicframe.llm.pieces import PieceEncoder, encode_texts, encoder, piece_model
from civicframe.llm.token_counts import CountedText, byte_ranks, edited_counts, tokens

ODD = ["", " ", "  a  b ", "a\n\nb", "\t", "a▁b", "\x00é", "▁", "a▁ b", "\n", " \n x", "漢字 ☃😀 x", "        x", "<s> </s> <unk> <0x0A>", "\r\n a", "word " * 500, "é" * 300]


def test_pieces_equal_the_library(spark):
    own = encoder(piece_model())
    for text, (ids, _) in zip(ODD, own.encode(ODD)):
        assert ids == own.library.encode(text)
    for word in ["▁superintendent", "aaaaaaaaaaaaa", "▁▁▁x", "漢字é☃", "", "b"]:
        assert own._merged_short(word) == own._merged_long(word)
    assert own.count(ODD) == [len(own.library.encode(t)) for t in ODD]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*ODD, None])], "doc_id long, text string, ids string")
    rows = encode_texts(docs, piece_model()).collect()
    assert len(rows) == len(ODD) + 1 and all(r.matches_library for r in rows)
    assert all(r.ids == own.library.encode(ODD[r.doc_id]) for r in rows if r.doc_id < len(ODD))
    assert {r.doc_id: r.decoded for r in rows}[2] == "  a  b "
    assert encode_texts(docs.limit(0), piece_model()).count() == 0


def test_a_fault_in_the_agenda_shows_in_the_result(monkeypatch):
    own = PieceEncoder(piece_model())
    monkeypatch.setattr(own, "_merged_short", list)  # no symbols are merged
    (ids, same), = own.encode(["school budget"])
    assert not same and ids != own.library.encode("school budget") and own.decode(ids) == "school budget"


def test_counting_keeps_a_table_of_fixed_size(monkeypatch):
    monkeypatch.setattr(pieces, "SIZE_SLOT_BITS", 3)  # so few slots that words push each other out
    own = PieceEncoder(piece_model())
    for texts in (ODD, ODD[::-1], [*ODD, "school budget, \n\n  reading▁ 12%,é:B2b"] * 2, []):
        assert own.count(texts) == [len(own.library.encode(t)) for t in texts]
    assert own.apart[ord("t") << 8 | ord(",")] and not own.apart[ord("t") << 8 | ord("h")]
    assert len(own.sizes) == 8 and own.count(pa.array(["pupils", None])) == [len(own.library.encode("pupils")), 0]


def test_best_fit_takes_the_tightest_bin_without_conflict():
    assert best_fit([6, 5, 4, 3], [("a",), ("b",), ("b",), ("a",)], 10) == [0, 1, 0, 1]
    assert best_fit([5, 5], [("a",), ("a",)], 10) == [0, 1]
    assert best_fit([], [], 10) == []


def test_packing_places_every_token_once(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(rng.choice("school budget reading pupils county".split()) for _ in range(rng.randint(1, 300))), f"s{k % 7}" if k % 5 else None, 0) for k in range(200)]
    rows += [(500 + k, "the same text in many copies", "s0", 1) for k in range(20)] + [(600, None, None, None), (601, "", "s1", 0), (602, "long text " * 400, "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, sequence long")
    out = packed(docs, piece_model(), capacity=256).collect()
    sizes = {k: len(encoder(piece_model()).library.encode(t or "")) for k, t, *_ in rows}
    total, fill, copies = {}, {}, {}
    for r in out:
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        if r.sequence is not None:
            fill[r.sequence] = fill.get(r.sequence, 0) + r.n_tokens
            if 500 <= r.doc_id < 600:
                copies[r.sequence] = copies.get(r.sequence, 0) + 1
    assert total == sizes and max(fill.values()) <= 256
    assert len(copies) == 20 and set(copies.values()) == {1}
    assert [r.sequence for r in out if r.doc_id in (600, 601)] == [None, None]
    assert packed(docs.limit(0), piece_model()).count() == 0


def test_near_copies_and_small_sources_stay_apart(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(500)]
    text = [rng.choice(words) for _ in range(60)]
    rows = [(k, " ".join(rng.choice(words) for _ in range(60)), f"s{k % 12}") for k in range(240)]
    rows += [(300 + k, " ".join([*text, f"end{k}"]), f"t{k}") for k in range(12)]
    out = packed(spark.createDataFrame(rows, "doc_id long, text string, source string"), piece_model(), capacity=2048).collect()
    place = {r.doc_id: r.sequence for r in out}
    assert len({place[300 + k] for k in range(12)}) == 12
    for source in range(12):
        assert len({place[k] for k in range(source, 240, 12)}) == 20


def test_edited_counts_equal_a_full_count():
    own, rng = tokens(byte_ranks()), random.Random(1)
    bits = ["", " ", "  ", "a", "'s", " x", "\n", "   y", "12", "é!", "\n\n ", "they'll  go "]
    for _ in range(400):
        text = "".join(rng.choice(bits) for _ in range(rng.choice([0, 3, 20, 900])))
        counted = CountedText(text, own)
        for _ in range(4):
            start = rng.randint(0, len(text) + 1)
            stop, new = rng.randint(start, start + rng.choice([0, 1, 5, 300])), "".join(rng.choice(bits) for _ in range(rng.choice([0, 1, 3])))
            counted.replace(start, stop, new)
            text = text[:start] + new + text[stop:]
            assert counted.text == text and counted.n_tokens == len(own.encoding.encode_ordinary(text))


def test_small_edits_encode_little_again(spark):
    text = "The district opened a new school. " * 1000
    rows = [(1, text, [(100, 103, "closed")]), (2, None, [(0, 5, "new text")]), (3, "same", None), (4, "x", [None, (None, None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,stop:long,text:string>>")
    out = {r.doc_id: r for r in edited_counts(docs, byte_ranks()).collect()}
    assert 0 < out[1].n_encoded_again < 10 and out[1].edited_text == text[:100] + "closed" + text[103:]
    assert (out[2].n_tokens, out[2].edited_text) == (0, "new text")
    assert out[3].n_tokens == out[3].n_tokens_edited and out[4].edited_text == "x"
