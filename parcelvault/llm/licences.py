"""Licence recognition: known licence sentences, and rules over their order.

Known licence sentences are searched in a text whatever its case, line breaks
and comment marks.  What is left of a document is a short sequence of
identifiers; each licence is a rule that such a sequence matches in order.
"""

from __future__ import annotations

import re
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.llm.tables import documents

#: Identifier of each known sentence, normalised: lower case, other characters than letters, digits and dots between digits as one space.
SENTENCES = {
    "apache-named": "licensed under the apache license version 2.0",
    "apache-grant": "licensed under the apache license version 2.0 the license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-text": "apache license version 2.0 january 2004",
    "apache-spdx": "spdx license identifier apache 2.0",
    "mit-named": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-title": "the mit license",
    "mit-short-title": "mit license",
    "mit-long-title": "the mit license mit",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
                 "files the software to deal in the software without restriction",
    "mit-spdx": "spdx license identifier mit",
    "gpl3-work": "this work is licensed under the gnu general public license version 3",
    "gpl3-text": "gnu general public license version 3 29 june 2007",
    "gpl3-spdx": "spdx license identifier gpl 3.0 or later",
    "gpl3-only-spdx": "spdx license identifier gpl 3.0 only",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
                "as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty "
                "of merchantability or fitness for a particular purpose",
    "bsd-redistribute": "redistribution and use in source and binary forms with or without modification are permitted provided that the "
                        "following conditions are met",
    "bsd3-spdx": "spdx license identifier bsd 3 clause",
    "bsd2-spdx": "spdx license identifier bsd 2 clause",
    "cc-by-nc-4": "licensed under cc by nc 4.0",
    "cc-by-nc-4-text": "creative commons attribution noncommercial 4.0 international public license",
    "cc-by-nc-4-work": "this work is licensed under a creative commons attribution noncommercial 4.0 international license",
    "cc-by-4": "licensed under cc by 4.0",
    "cc-by-4-text": "creative commons attribution 4.0 international public license",
    "cc-by-4-work": "this work is licensed under a creative commons attribution 4.0 international license",
    "cc-by-sa-4": "licensed under cc by sa 4.0",
    "cc-by-sa-4-text": "creative commons attribution sharealike 4.0 international public license",
    "cc-by-sa-4-work": "this work is licensed under a creative commons attribution sharealike 4.0 international license",
    "mpl2-terms": "this source code form is subject to the terms of the mozilla public license v 2.0",
    "mpl2-text": "mozilla public license version 2.0",
    "mpl2-spdx": "spdx license identifier mpl 2.0",
    "apache-short": "licensed under the apache license 2.0",
    "apache-released": "released under the apache license 2.0",
    "mit-distributed": "distributed under the mit license",
    "gpl3-named": "licensed under the gpl 3.0 license",
    "gpl3-released": "released under the gpl 3.0 license",
    "gpl3-short": "licensed under the gplv3",
    "gpl3-short-released": "released under the gplv3",
    "gpl2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license "
                 "as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl2-text": "gnu general public license version 2 june 1991",
    "gpl2-spdx": "spdx license identifier gpl 2.0 or later",
    "gpl2-only-spdx": "spdx license identifier gpl 2.0 only",
    "gpl2-old-spdx": "spdx license identifier gpl 2.0",
    "gpl2-released": "released under the gpl 2.0 license",
    "lgpl21-free": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public "
                   "license as published by the free software foundation either version 2.1 of the license or at your option any later version",
    "lgpl21-text": "gnu lesser general public license version 2.1 february 1999",
    "lgpl21-spdx": "spdx license identifier lgpl 2.1 or later",
    "lgpl21-only-spdx": "spdx license identifier lgpl 2.1 only",
    "lgpl3-text": "gnu lesser general public license version 3 29 june 2007",
    "lgpl3-spdx": "spdx license identifier lgpl 3.0 or later",
    "lgpl3-only-spdx": "spdx license identifier lgpl 3.0 only",
    "agpl3-text": "gnu affero general public license version 3 19 november 2007",
    "agpl3-spdx": "spdx license identifier agpl 3.0 or later",
    "agpl3-only-spdx": "spdx license identifier agpl 3.0 only",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
                 "provided that the above copyright notice and this permission notice appear in all copies",
    "isc-spdx": "spdx license identifier isc",
    "unlicense-text": "this is free and unencumbered software released into the public domain",
    "unlicense-spdx": "spdx license identifier unlicense",
    "cc0-text": "creative commons legal code cc0 1.0 universal",
    "cc0-spdx": "spdx license identifier cc0 1.0",
    "reserved": "all rights reserved",
}

#: Licence, and the identifiers that name it: any of the alternatives, each a sequence that occurs in this order.
RULES = {
    "Apache-2.0": [["apache-named"], ["apache-grant", "apache-use"], ["apache-text"], ["apache-spdx"], ["apache-short"], ["apache-released"]],
    "MIT": [["mit-named"], ["mit-licensed"], ["mit-title"], ["mit-short-title"], ["mit-long-title"], ["mit-grant"], ["mit-spdx"],
            ["mit-distributed"]],
    "GPL-3.0": [["gpl3-work"], ["gpl-free", "gpl-hope"], ["gpl3-text"], ["gpl3-spdx"], ["gpl3-only-spdx"], ["gpl3-named"],
                ["gpl3-released"], ["gpl3-short"], ["gpl3-short-released"]],
    "GPL-2.0": [["gpl2-free"], ["gpl2-text"], ["gpl2-spdx"], ["gpl2-only-spdx"], ["gpl2-old-spdx"], ["gpl2-released"]],
    "LGPL-2.1": [["lgpl21-free"], ["lgpl21-text"], ["lgpl21-spdx"], ["lgpl21-only-spdx"]],
    "LGPL-3.0": [["lgpl3-text"], ["lgpl3-spdx"], ["lgpl3-only-spdx"]],
    "AGPL-3.0": [["agpl3-text"], ["agpl3-spdx"], ["agpl3-only-spdx"]],
    "ISC": [["isc-grant"], ["isc-spdx"]],
    "Unlicense": [["unlicense-text"], ["unlicense-spdx"]],
    "CC0-1.0": [["cc0-text"], ["cc0-spdx"]],
    "BSD": [["bsd-redistribute"], ["bsd3-spdx"], ["bsd2-spdx"]],
    "CC-BY-NC-4.0": [["cc-by-nc-4"], ["cc-by-nc-4-work"], ["cc-by-nc-4-text"]],
    "CC-BY-4.0": [["cc-by-4"], ["cc-by-4-work"], ["cc-by-4-text"]],
    "CC-BY-SA-4.0": [["cc-by-sa-4"], ["cc-by-sa-4-work"], ["cc-by-sa-4-text"]],
    "MPL-2.0": [["mpl2-terms"], ["mpl2-text"], ["mpl2-spdx"]],
    "all-rights-reserved": [["reserved"]],
}

#: Names that prose mentions too: they count only as a whole line or sentence.
TITLES = {"mit-title", "mit-short-title", "mit-long-title", "mpl2-text"}


def _pattern() -> str:
    """Any known sentence in lower case, the longest first, with any marks and line breaks between its words."""
    def words(names: set[str]) -> str:
        found = sorted((SENTENCES[name] for name in names), key=len, reverse=True)
        return "|".join(r"[^\p{L}\p{N}]++".join(map(re.escape, s.split())) for s in found)

    end = r"(?![\p{L}\p{N}]|[-.+][\p{L}\p{N}])"
    inside = rf"(?<![\p{{L}}\p{{N}}])(?<!\bnot\s{{1,3}})(?:{words(SENTENCES.keys() - TITLES)}){end}"
    alone = rf"(?:^|[.!?;][ \t]+)[^\p{{L}}\p{{N}}\r\n]*+(?:{words(TITLES)})(?=[^\p{{L}}\p{{N}}\r\n]*(?:$|[.!?;]\s))"
    return f"(?m)(?:{inside}|{alone})"


PATTERN = _pattern()


def normalised(sentence: Column) -> Column:
    """Lower case, with single spaces for all but letters, digits and dots between digits."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"(?:[^\p{L}\p{N}.]|(?<![0-9])\.|\.(?![0-9]))+", " "))


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order; none for a null text.

    Only texts with one of the words that every known sentence has are searched.
    """
    known = F.create_map(*chain.from_iterable((F.lit(s), F.lit(name)) for name, s in SENTENCES.items()))
    telling = F.when(text.rlike("(?i)licen[sc]e|redistribut|warranty|reserved|under (?:cc|the gpl)|hereby|unencumbered|cc0"), F.lower(text))
    found = F.regexp_extract_all(F.coalesce(telling, F.lit("")), F.lit(PATTERN), F.lit(0))
    return F.filter(F.transform(found, lambda s: F.element_at(known, normalised(s))), lambda name: name.isNotNull())


def licences(sentences: Column) -> Column:
    """Licences whose rule a sequence of identifiers matches, in the order of RULES."""
    line = F.concat(F.lit(" "), F.array_join(sentences, "  "), F.lit(" "))
    found = []
    for name, ways in RULES.items():
        pattern = "|".join(".*".join(f" {s} " for s in way) for way in ways)
        found.append(F.when(line.rlike(pattern), F.lit(name)))
    return F.array_compact(F.array(*found))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: the licence sentences it holds, in order, and the licences they make up."""
    found = documents(spark, sf_dir).select("doc_id", licence_sentences(F.col("text")).alias("sentences"))
    return found.select("doc_id", "sentences", licences(F.col("sentences")).alias("licences"))
