"""Quality rules, language identification and licence scans."""

from __future__ import annotations

import random

from civicframe.llm.languages import documents_in_known_language, fit_languages, predict_languages
from civicframe.llm.licenses import license_scan
from civicframe.llm.quality import documents_of_quality, quality_verdicts

DOCS = "doc_id long, text string, lang string, source string, n_chars long, group string, distance int"


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n)) + "."


def test_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(2)
    words = ["school", "district", "the", "of", "reading", "pupils", "a", "county", "teachers", "in", "budget", "and"] + [f"name{k}" for k in range(400)]
    rows = [(k, prose(rng, words, rng.randint(60, 400)), "en", "web", 0, "g", 1) for k in range(300)]
    # symbol-laden text made up for the test
    rows += [(1000 + k, " ".join(w + "%%% |" for w in prose(rng, words, 100).split()), "en", "web", 0, "g", 1) for k in range(20)]
    rows += [(2000, None, "en", "web", 0, None, None), (2001, "", None, None, None, None, None), (2002, "too short", "en", "web", 9, "g", 1), (2003, "again and again " * 50, None, None, 1, "g", 1),
             (2004, prose(rng, words, 200), None, None, None, None, None), (None, "no id", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    out = {r.doc_id: r for r in quality_verdicts(docs).collect()}
    assert len(out) == len(rows)
    assert all(out[k].kept for k in range(300)) and out[2004].kept
    assert not any(out[k].kept or out[k].base_failed for k in range(1000, 1020))
    assert all(out[k].base_failed and not out[k].kept for k in (2000, 2001, 2002, 2003))
    assert (out[2000].n_words, out[2003].n_repeat_words) == (0, 150)
    kept = documents_of_quality(docs)
    assert kept.columns == docs.columns and kept.count() == 302
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_counts_of_lines_and_symbols(spark):
    row, = quality_verdicts(spark.createDataFrame([(1, "a #b\n\na #b\n c&d é\na #b", "x", "y", 0, "", 0)], DOCS)).collect()
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (8, 13, 4, 2, 0)


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    words = {"en": "the of and school teacher reading this with house".split(), "de": "der die und schule lehrer lesen dieser mit haus über".split(), "fr": "le la et école professeur lecture cette avec maison été".split()}
    rows = [(k, prose(rng, words[lang], 30), lang, None, None, None, None) for k, lang in enumerate(["en", "de", "fr"] * 40)]
    model = fit_languages(spark.createDataFrame(rows, DOCS))
    odd = [(1, None, None), (2, "", None), (3, "123 !? ☃", None), (4, "Der Lehrer und die Schule", "de"), (5, "teachers houses", "en"), (6, "écoles", "fr"), (7, "漢字", None)]
    docs = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t, _ in odd], DOCS)
    out = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    assert [out[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert all(out[i].lang_pred == lang for i, _, lang in odd if lang)
    assert all(0 <= r.score <= 1 for r in out.values()) and out[7].lang_pred in words
    both = spark.createDataFrame(rows + [(900, "12 34", "en", None, None, None, None), (901, None, None, None, None, None, None)], DOCS)
    kept = documents_in_known_language(both)
    assert kept.columns == both.columns and kept.count() == len(rows)


def test_long_texts_in_no_known_language_are_dropped(spark):
    rng = random.Random(6)
    words = {"en": "the of and school teacher reading this with house".split(), "fr": "le la et école professeur lecture cette avec maison été".split()}
    rows = [(k, prose(rng, words[lang], 200), lang, None, None, None, None) for k, lang in enumerate(["en", "fr"] * 30)]
    # a language without labelled texts, and letters in random order made up for the test
    unknown = "koulun opettaja lukee kirjaa talossa jossa lapset oppivat uutta joka viikko".split()
    rows += [(100, prose(rng, unknown, 300), None, None, None, None, None)]
    rows += [(101 + k, " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(least, most))) for _ in range(300)), None, None, None, None, None) for k, (least, most) in enumerate([(2, 9), (1, 2)])]
    kept = documents_in_known_language(spark.createDataFrame(rows, DOCS))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_no_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None, None, None)], DOCS)
    assert [r.lang_pred for r in predict_languages(docs, fit_languages(docs)).collect()] == ["und"]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of
this software and associated documentation files (the "Software"), to deal in
the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""


GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
"""

BSD_3 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_original_wording_of_licenses(spark):
    verbs = ["licensed", "released", "distributed", "available", "published", "provided"]
    cases = [(f"This text is {verb} under CC BY 4.0.", ["CC-BY-4.0"]) for verb in verbs]
    cases += [(GPL_2, ["GPL-2.0-or-later"]), (GPL_2.replace("version 2", "version 3"), ["GPL-3.0-or-later"])]
    cases += [(BSD_3.format(name), ["BSD-3-Clause"]) for name in ("the copyright holder", "the University", "Example Inc.")]
    cases += [(BSD_3.split("3.")[0], ["BSD-2-Clause"])]
    out = {r.doc_id: r.licenses for r in license_scan(spark.createDataFrame(list(enumerate(t for t, _ in cases)), "doc_id long, text string")).collect()}
    assert [out[k] for k in range(len(cases))] == [names for _, names in cases]


def test_licenses(spark):
    cases = [
        ("Some prose.\nThis work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"], 0),
        ("no full stop before\nLicensed under CC BY-NC 4.0.\nmore", ["CC-BY-NC-4.0"], 0),
        ("Released under the MIT License. Licensed under the Apache License, Version 2.0.", ["Apache-2.0", "MIT"], 0),
        (MIT, ["MIT"], 0),
        ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
         "Foundation, either version 3 of the License, or (at your option) any later version.", ["GPL-3.0-or-later"], 0),
        ("The driver showed a license to the officer.", [], 1), ("nothing here", [], 0), ("", [], 0), (None, [], 0),
    ]
    docs = spark.createDataFrame([(k, t, "x", "y", 0, None, None) for k, (t, _, _) in enumerate(cases)], DOCS).withColumnRenamed("group", "lines")
    out = {r.doc_id: r for r in license_scan(docs).collect()}
    assert [(sorted(out[k].licenses), out[k].n_unknown > 0) for k in range(len(cases))] == [(sorted(names), unknown > 0) for _, names, unknown in cases]
