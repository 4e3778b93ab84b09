"""Licence recognition by sentences.

A text with a licence cue is cut into sentences, each sentence is normalised
and mapped to the identifier of a known licence sentence, and the sequence of
identifiers is matched against ordered rules.  Everything is a column
expression over one row, so documents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.sources.tables import read_table

#: Texts without any of these words have no licence sentence.
CUE = r"(?i)licen[cs]ed?\b|\bpermission\b|\bredistributions?\b|\bcopyright (?:notice|holder)|\bfree software\b|\bpublic domain\b|spdx|\b(?:released|distributed|available|published|provided)[^a-z0-9]+under\b"

#: Known sentences of licence texts and notices, normalised, with their identifiers.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "gpl-free": "this program is free software",
    "gpl-3-later": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-2-later": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl-either-3": "either version 3 of the license or at your option any later version",
    "gpl-either-2": "either version 2 of the license or at your option any later version",
    "apache-comply": "you may not use this file except in compliance with the license",
    "public-domain": "this is free and unencumbered software released into the public domain",
}

#: The end of the sentence "bsd-names", which starts with any holder's name; a name such as "Example Inc." ends a sentence of its own.
BSD_NAMES = (r"\bnor the names of (?:(?:its|their|the|any|other) )*contributors may be used to endorse or promote products derived from this software "
             r"without specific prior written permission$")

#: How sentences name a licence after an opening such as "licensed under", normalised and without "the" and "version".
NAMES = {
    "Apache-2.0": ["apache license 2.0", "apache 2.0", "apache software license 2.0", "apache 2.0 license"],
    "MIT": ["mit license", "mit"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "bsd license"],
    "ISC": ["isc license", "isc"],
    "GPL-2.0": ["gnu general public license 2", "gnu general public license 2.0", "gnu gpl 2", "gpl 2", "gpl 2.0"],
    "GPL-3.0": ["gnu general public license 3", "gnu general public license 3.0", "gnu gpl 3", "gpl 3", "gpl 3.0"],
    "LGPL-2.1": ["gnu lesser general public license 2.1", "lgpl 2.1"],
    "LGPL-3.0": ["gnu lesser general public license 3", "gnu lesser general public license 3.0", "lgpl 3", "lgpl 3.0"],
    "AGPL-3.0": ["gnu affero general public license 3", "gnu affero general public license 3.0", "agpl 3", "agpl 3.0"],
    "MPL-2.0": ["mozilla public license 2.0", "mpl 2.0"],
    "Unlicense": ["unlicense"],
    **{f"CC-{kind.upper()}-{version}": [f"{name} {kind.replace('-', ' ')} {version}{end}" for name in ("cc", "creative commons") for end in ("", " license", " international license")]
       + [f"creative commons {words} {version}{end}" for end in ("", " license", " international license")]
       for version in ("3.0", "4.0")
       for kind, words in {"by": "attribution", "by-sa": "attribution sharealike", "by-nd": "attribution noderivatives", "by-nc": "attribution noncommercial",
                           "by-nc-sa": "attribution noncommercial sharealike", "by-nc-nd": "attribution noncommercial noderivatives"}.items()},
    "CC0-1.0": ["cc0 1.0", "creative commons zero 1.0", "cc0 1.0 universal"],
}

#: Rules in order of precedence: a licence and the run of sentence identifiers that shows it. A matched run is used up.
RULES = [
    ("MIT", "mit-grant,mit-notice,(?:mit-as-is,)?"),
    ("BSD-3-Clause", "bsd-grant,bsd-source,bsd-binary,bsd-names,"),
    ("BSD-2-Clause", "bsd-grant,bsd-source,bsd-binary,"),
    ("ISC", "isc-grant,"),
    ("GPL-3.0-or-later", "(?:gpl-free,)?(?:gpl-3-later|gpl-terms,gpl-either-3),"),
    ("GPL-2.0-or-later", "(?:gpl-free,)?(?:gpl-2-later|gpl-terms,gpl-either-2),"),
    ("Unlicense", "public-domain,"),
    ("Apache-2.0", "named:Apache-2\\.0,(?:apache-comply,)?"),
    *((name, f"named:{name.replace('.', chr(92) + '.')},") for name in NAMES if name != "Apache-2.0"),
]

_OPENING = (r"^(?:(?:this|the|all) )?(?:(?:work|text|document|page|article|content|software|project|program|library|file|code|source code|material) )?(?:(?:is|are) )?(?:made )?(?:dual )?"
            r"(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?|^spdx license identifier ")


def _normal(sentence: Column) -> Column:
    """Lower case, letters and digits only (points inside numbers stay), one spelling of "license"."""
    text = F.regexp_replace(F.lower(sentence), r"licence", "license")
    text = F.regexp_replace(text, r"\.(?!\d)|(?<!\d)\.|[^a-z0-9.]+", " ")
    return F.trim(F.regexp_replace(text, " +", " "))


def _identifier(sentence: Column) -> Column:
    """Identifier of a normalised sentence, null if unknown."""
    known = F.create_map(*(F.lit(x) for name, text in SENTENCES.items() for x in (text, name)))
    names = F.create_map(*(F.lit(x) for name, forms in NAMES.items() for form in forms for x in (form, f"named:{name}")))
    subject = F.regexp_replace(F.regexp_replace(sentence, _OPENING, "@"), r" (?:version|v) ?(?=\d)| the license$", " ")
    named = F.when(subject.startswith("@"), F.try_element_at(names, F.trim(F.regexp_replace(F.substring(subject, 2, 1 << 30), " +", " "))))
    return F.coalesce(F.try_element_at(known, sentence), F.when(sentence.rlike(BSD_NAMES), F.lit("bsd-names")), named)


def _identified(sentences: Column) -> Column:
    return F.transform(F.filter(F.transform(sentences, _normal), lambda s: s != ""), lambda s: F.coalesce(_identifier(s), F.when(s.rlike(r"\blicensed?\b"), F.lit("unknown"))))


def _matched(sequence: Column) -> Column:
    """Licences whose rules match a sequence of identifiers, in order of the rules."""
    def step(state: Column, rule: Column) -> Column:
        hit = F.rlike(state["rest"], rule["run"])
        return F.struct(F.when(hit, F.regexp_replace(state["rest"], rule["run"], F.lit(","))).otherwise(state["rest"]).alias("rest"),
                        F.when(hit, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"))

    rules = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(f"(?<=,){run}").alias("run")) for name, run in RULES))
    start = F.struct(F.concat(F.lit(","), F.array_join(sequence, ","), F.lit(",")).alias("rest"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(rules, start, step, lambda s: s["found"])


def license_scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``licenses``, ``sentences`` and ``n_unknown``.

    ``licenses`` names the licences found, each once.  ``sentences`` holds the identifiers in the order of
    the text.  ``n_unknown`` counts sentences about a licence that no identifier covers.  The text is read
    twice, with sentences that end at line ends and with wrapped lines joined,
    and what either reading finds counts.  A null text or one without a licence has empty lists.
    """
    cue = F.coalesce(F.col("text").rlike(CUE), F.lit(False))
    ends = r"(?<=[.!?:;])\s+"
    nothing = F.array().cast("array<string>")
    lines = F.when(cue, _identified(F.split("text", ends + r"|\n"))).otherwise(nothing)
    joined = F.when(cue, _identified(F.split("text", ends + r"|\n\s*\n"))).otherwise(nothing)
    read = docs.select("doc_id", lines.alias("lines"), joined.alias("joined"))
    known = [F.filter(c, lambda s: s.isNotNull() & (s != "unknown")).alias(c) for c in ("lines", "joined")]
    read = read.select("doc_id", *known, F.size(F.filter("lines", lambda s: s == "unknown")).alias("n_unknown"))
    return read.select("doc_id", F.array_distinct(F.concat(_matched(F.col("joined")), _matched(F.col("lines")))).alias("licenses"),
                       F.when(F.size("joined") > F.size("lines"), F.col("joined")).otherwise(F.col("lines")).alias("sentences"), "n_unknown")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every text of the ``documents`` table."""
    return license_scan(read_table(spark, root, "documents"))
