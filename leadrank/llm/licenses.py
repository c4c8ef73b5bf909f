"""Licence scan: known licence sentences, then rules over their order.

A text is cut into sentences, each sentence is normalised (lower case, runs of other characters than letters and digits
become one space) and looked up among known licence sentences.  The identifiers found, in text order, are matched
against rules, each an ordered run of identifiers.  All of it is column expressions, so no text leaves the JVM.

Covered are the texts of MIT, ISC, 0BSD, BSD with two, three and four clauses, Zlib, BSL 1.0 and the Unlicense, the notices
that files carry under Apache 2.0, MPL 2.0 and the GNU licences (GPL 2 and 3, LGPL 2, 2.1 and 3, AGPL 3), and short
statements of MIT, Apache 2.0, GPL 3, CC BY, CC BY-SA and CC BY-NC 4.0.  Other licences, the full texts of Apache, MPL and
GNU licences, and notices in other words are not recognised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadrank.llm.store import table

#: GNU licences: title and versions by name.
GNU = {
    "gpl": ("general public license", ["2", "3"]),
    "lgpl": ("lesser general public license", ["2", "2.1", "3"]),
    "lgpl-library": ("library general public license", ["2"]),
    "agpl": ("affero general public license", ["3"]),
}
_TERMS = "you can redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation"
_LATER = "either version {} of the license or at your option any later version"

#: Sentences by identifier, as normalised.
SENTENCES = {
    "mit-name": "mit license",
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "apache-short": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl3-short": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "this program is free software",
    "gpl-free-library": "this library is free software",
    "gpl2-only-terms": _TERMS.format("general public license version 2"),
    # the notices have a comma or a semicolon before the version, which makes one sentence or two
    **{f"{name}{v}-terms": f"{_TERMS.format(title)} {_LATER.format(v.replace('.', ' '))}" for name, (title, versions) in GNU.items() for v in versions},
    **{f"{name}-terms": _TERMS.format(title) for name, (title, _) in GNU.items()},
    **{f"gnu{v}-later": _LATER.format(v.replace(".", " ")) for v in ("2", "2.1", "3")},
    "mpl2-subject": "this source code form is subject to the terms of the mozilla public license v",
    "mpl2-subject-version": "this source code form is subject to the terms of the mozilla public license version 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "bsl-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-short": "licensed under cc by nc 4 0",
    "cc-by-short": "licensed under cc by 4 0",
    "cc-by-sa-short": "licensed under cc by sa 4 0",
}

#: Rules: licence and the sentences that state it, in order and with no other known sentence between them.
#: Where a longer rule matches, the rules that it contains don't count.
RULES = [
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-short"]),
    ("Apache-2.0", ["apache-grant", "apache-use"]),
    ("GPL-3.0", ["gpl3-short"]),
    ("GPL-2.0-only", ["gpl2-only-terms"]),
    *[
        (f"{name.split('-')[0].upper()}-{v if '.' in v else v + '.0'}-or-later", ids)
        for name, (_, versions) in GNU.items()
        for v in versions
        for ids in ([f"{name}{v}-terms"], [f"{name}-terms", f"gnu{v}-later"])
    ],
    ("MPL-2.0", ["mpl2-subject"]),
    ("MPL-2.0", ["mpl2-subject-version"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["bsl-grant"]),
    ("Unlicense", ["unlicense"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    *[
        (name, ["bsd-grant", "bsd-source", "bsd-binary", *advertising, names])
        for name, advertising in (("BSD-3-Clause", []), ("BSD-4-Clause", ["bsd-advertising"]))
        for names in ("bsd-names", "bsd-author")
    ],
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("CC-BY-4.0", ["cc-by-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
]


def sentences(text: Column) -> Column:
    """Sentences of a text: they end at an empty line, or at . ! ? : ; before white space, and may span several lines."""
    return F.split(text, r"[.!?:;]+\s+|\n\s*\n")


def normalised(sentence: Column) -> Column:
    """Words in lower case; whose name may not be used to endorse products is left out, as it differs from text to text."""
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(words, "^neither the name .*(?=nor the names of )", "")


def scan_licenses(docs: DataFrame, known: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Every row and column of ``docs`` with ``license_sentences`` and ``licenses``.

    ``license_sentences`` lists the identifiers of the known sentences in text order; ``licenses`` the distinct licences
    whose rule matches, by name.  Null and empty texts, and texts without licence sentences, have empty lists.  Columns
    of ``docs`` with these names are replaced.
    """
    numbers = F.create_map(*[F.lit(x) for name, sentence in known.items() for x in (sentence, name)])
    # only sentences that contain the longest word of some known sentence are normalised
    hints = sorted({max(s.split(), key=len) for s in known.values()})
    hint = "(?i)" + "|".join(hints)
    identified = lambda s: F.element_at(numbers, normalised(s))
    # a heading or a notice without a full stop is known by its line
    in_sentence = lambda s: F.when(identified(s).isNotNull(), F.array(identified(s))).otherwise(F.transform(F.split(s, "\n"), identified))
    found = F.array_compact(F.flatten(F.transform(F.filter(sentences(F.col("text")), lambda s: s.rlike(hint)), in_sentence)))
    run = lambda ids: "".join(f" {x} " for x in ids)
    sequence = F.concat(F.lit(" "), F.array_join("license_sentences", "  "), F.lit(" "))

    def states(ids: list[str]) -> Column:
        rest = sequence
        for longer in sorted({run(other) for _, other in rules if run(ids) in run(other) and other != ids}, key=len, reverse=True):
            rest = F.replace(rest, F.lit(longer), F.lit(" | "))
        return F.contains(rest, F.lit(run(ids)))

    matched = [F.when(states(ids), F.lit(name)) for name, ids in rules]
    return (
        docs.drop("license_sentences", "licenses")
        .withColumn("license_sentences", F.coalesce(found, F.array().cast("array<string>")))
        .withColumn("licenses", F.array_sort(F.array_distinct(F.array_compact(F.array(*matched)))))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
