"""Source divergence and the prefix trie, against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

from civicframe.llm.divergence import skyband, source_divergence
from civicframe.llm.prefix_trie import prefix_trie


def lowered(word):
    return re.sub("[A-Z]", lambda m: m[0].lower(), word)


def divergence(rows, least, k):
    count, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [lowered(w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        count[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))
    out = set()
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang in {g[0] for g in count}:
        terms = [t for t, n in holding[lang].items() if n >= least]
        sources = [s for l, s in count if l == lang]

        def frequencies(n):
            total = sum(n[t] for t in terms) + 2 * len(terms)
            return {t: 1 + 10**9 * (n[t] + 2) // total for t in terms}

        q = frequencies(sum((count[lang, s] for s in sources), Counter()))
        of = {s: frequencies(count[lang, s]) for s in sources}
        for s, p in of.items():
            pairs = sorted((-sum(apart(p[t], of[o][t]) for t in terms), o.encode()) for o in sources if o != s)
            telling = sorted((-apart(p[t], q[t]), t.encode()) for t in terms if count[lang, s][t] and p[t] > q[t])[:k]
            out |= {(lang, s, part, i.decode(), -v, r) for part, found in (("pair", pairs), ("term", telling)) for r, (v, i) in enumerate(found, 1)}
    return out


def test_divergence_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["The", "the", "Émile", "émile", "zoo", "a1b", "don't", "漢字", "x_y", *(chr(97 + k % 26) * (k % 7 + 1) for k in range(60))]
    rows = [(" ".join(rng.choices(words, [1 + (k * s) % 11 for k in range(len(words))], k=rng.randint(0, 80))), rng.choice(["en", "fr", None]), f"s{s}") for s in (1, 1, 1, 2, 3, 5) for _ in range(25)]
    rows += [(None, "en", None), ("", "de", "s1"), ("12 34", "de", "s2"), ("alone", "it", "s1"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(5)
    for least, k in ((10, 10), (1, 3)):
        assert {tuple(r) for r in source_divergence(docs, least, k).collect()} == divergence(rows, least, k)
    assert source_divergence(docs.limit(0)).count() == 0


def test_the_skyband_keeps_exactly_what_fewer_than_k_others_beat():
    rng = random.Random(6)
    points = [(rng.randint(0, 9), rng.randint(0, 9), b"%03d" % k) for k in rng.sample(range(400), 400)]
    for k in (1, 3, 10):
        beaten = {p: sum(o != p and o[0] >= p[0] and o[1] <= p[1] and o[2] < p[2] for o in points) for p in points}
        assert sorted(skyband(points, k)) == sorted(p for p, n in beaten.items() if n < k)
        parts = [skyband(points[i::4], k) for i in range(4)]
        assert sorted(skyband(sum(parts, []), k)) == sorted(skyband(points, k))


def trie(turns, ids):
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    beginnings = defaultdict(list)
    for conv in {*own, *ids}:
        said = [t[2:] for t in sorted(own[conv])]
        for d in range(len(said) + 1):
            beginnings[tuple(said[:d])].append((conv, len(said) == d))
    children = Counter(b[:-1] for b in beginnings if b)
    leaves, spared = Counter(), Counter()
    for b, members in beginnings.items():
        for d in range(len(b) + 1):
            leaves[b[:d]] += not children[b]
            spared[b[:d]] += (len(members) - 1) * len(b[-1][1]) if b else 0
    smallest = {b: min(members)[0] for b, members in beginnings.items()}
    return {(smallest[b], len(b), smallest[b[:-1]] if b else None, len(m), children[b], leaves[b], spared[b],
             sha256(",".join(str(c) for c, ends in sorted(m) if ends).encode()).hexdigest()) for b, m in beginnings.items()}


def test_the_trie_equals_brute_force(spark):
    rng = random.Random(7)
    turns = []
    for conv in range(120):
        turns += [(conv * 97, k, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "hé", "", None])) for k in range(rng.choice([1, 2, 3, 5, 8, 13]))]
    turns += [(9001, k, "user", "same") for k in range(37)] + [(9002, k, "user", "same") for k in range(36)] + [(9003, None, "user", "hi"), (9003, 0, "user", "hé")]
    ids = [5, 6, 9001]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, depth string").repartition(4)
    out = prefix_trie(frame, spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == trie(turns, ids)
    assert {tuple(r) for r in prefix_trie(frame.where("turn = 0")).collect()} == trie([t for t in turns if t[1] == 0], [])
    assert prefix_trie(frame.limit(0)).count() == 0
