"""Licences stated in texts, recognised from known sentences and their order."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier, as the licences' own texts state them. ``{}`` stands for up
#: to twelve words of the user's own, such as the holder's name.
SENTENCES = {
    "mit-named": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-warranty": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "mit-liability": "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "apache-named": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "cc-by-nc-named": "Licensed under CC BY-NC 4.0.",
    "cc-by-named": "Licensed under CC BY 4.0.",
    "cc-by-sa-named": "Licensed under CC BY-SA 4.0.",
    "lgpl21-free": "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl3-free": "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-warranty": "This {} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "agpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-named": "To the extent possible under law, {} has waived all copyright and related or neighboring rights to this work.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mpl-title": "Mozilla Public License Version 2.0",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl21-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
}

#: Licences that a line such as "SPDX-License-Identifier: MIT" may name.
NAMED_BY_TAG = (
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0",
    "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only",
    "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)
SENTENCES |= {f"tag-{name}": f"SPDX-License-Identifier: {name}" for name in NAMED_BY_TAG}

#: A licence and the sentences that state it, in order. Where several rules fit, the longest counts. A
#: licence's full text ends with the notice to put into one's own files, which states nothing further.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty", "mit-liability")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-warranty")),
    ("GPL-2.0-or-later", ("gpl2-free", "gpl-warranty")),
    ("Apache-2.0", ("apache-header", "apache-copy")),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("Apache-2.0", ("apache-header",)),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("Apache-2.0", ("apache-named",)),
    ("GPL-3.0-only", ("gpl3-named",)),
    ("MPL-2.0", ("mpl-header",)),
    ("ISC", ("isc-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-named",)),
    ("CC-BY-4.0", ("cc-by-named",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-named",)),
    ("LGPL-2.1-or-later", ("lgpl21-free", "lgpl-warranty")),
    ("LGPL-2.1-or-later", ("lgpl21-free",)),
    ("LGPL-3.0-or-later", ("lgpl3-free", "lgpl-warranty")),
    ("LGPL-3.0-or-later", ("lgpl3-free",)),
    ("AGPL-3.0-or-later", ("agpl3-free", "gpl-warranty")),
    ("AGPL-3.0-or-later", ("agpl3-free",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-named",)),
    ("Apache-2.0", ("apache-title", "apache-header", "apache-copy")),
    ("Apache-2.0", ("apache-title",)),
    ("MPL-2.0", ("mpl-title", "mpl-header")),
    ("MPL-2.0", ("mpl-title",)),
    ("GPL-2.0-only", ("gpl2-title", "gpl2-free", "gpl-warranty")),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title", "gpl-free", "gpl-warranty")),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.1-only", ("lgpl21-title", "lgpl21-free", "lgpl-warranty")),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title", "agpl3-free", "gpl-warranty")),
    ("AGPL-3.0-only", ("agpl3-title",)),
    *((name, (f"tag-{name}",)) for name in NAMED_BY_TAG),
)


def in_lines(text: Column) -> Column:
    """A text as lower-case words with one blank between them, or a line break where a sentence or line ends.

    Marks, quotes, list numbers' dots and the signs that open comment lines don't matter.
    """
    ended = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), r"[.!?:]\s", "\n")
    return F.regexp_replace(F.regexp_replace(ended, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[\n ]*", "\n")


def _wording_pattern(wording: str) -> str:
    """A sentence's words, wrapped in any way, with up to twelve words for a free part."""
    words = re.findall(r"[^\W_]+|\{\}", wording.lower())
    return "[ \n]".join(r"[^ \n]+(?:[ \n][^ \n]+){0,11}?" if word == "{}" else word for word in words)


def known_sentences(text: Column) -> Column:
    """The identifiers of the sentences in ``text`` that a licence uses, in order.

    A known sentence starts where a sentence or a line does and ends likewise. It may be wrapped in
    any way, and hold marks that end sentences elsewhere, as in "v. 2.0". Where one starts like
    another, the longer is tried first, and one without a free part before those with one.
    """
    tried = sorted(SENTENCES, key=lambda name: ("{}" in SENTENCES[name], -len(SENTENCES[name])))
    found = F.regexp_extract_all(in_lines(text), F.lit("(?m)^(?:" + "|".join(_wording_pattern(SENTENCES[name]) for name in tried) + ")$"), F.lit(0))
    fixed = [name for name in tried if "{}" not in SENTENCES[name]]
    names = F.create_map(*[F.lit(x) for name in fixed for x in (" ".join(re.findall(r"[^\W_]+", SENTENCES[name].lower())), name)])

    def identified(sentence: Column) -> Column:
        free = [F.when(sentence.rlike(rf"\A{_wording_pattern(SENTENCES[name])}\z"), F.lit(name)) for name in tried if name not in fixed]
        return F.coalesce(F.element_at(names, F.translate(sentence, "\n", " ")), *free)

    return F.transform(found, identified)


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, times, sentences): the licences that each text of ``docs`` (doc_id, text) states.

    The known sentences of a text are read in order; at each, the longest of the ``RULES`` that fits
    takes its sentences, so each counts for one licence. Sentences that complete no rule give a row with a null
    licence. Texts without known sentences give no row, nor do null and empty ones. Repeated rows
    count once. Other columns are ignored.
    """
    found = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(known_sentences(F.col("text"))).alias("place", "sentence"))
    in_order = F.transform(F.array_sort(F.collect_set(F.struct("place", "sentence"))), lambda x: x["sentence"])
    texts = found.groupBy("doc_id", "version").agg(F.concat(F.lit(" "), F.array_join(in_order, "  "), F.lit(" ")).alias("rest"))
    rows = texts.groupBy("doc_id").agg(F.array_join(F.sort_array(F.collect_list("rest")), "|").alias("rest"))
    rules = {" " + "  ".join(sentences) + " ": name for name, sentences in sorted(RULES, key=lambda rule: -len(rule[1]))}
    fits, names = F.lit("|".join(map(re.escape, rules))), F.create_map(*[F.lit(x) for rule in rules.items() for x in rule])
    stated = F.transform(F.regexp_extract_all("rest", fits, F.lit(0)), lambda m: F.struct(F.element_at(names, m).alias("license"), F.trim(m).alias("sentences")))
    loose = F.trim(F.regexp_replace(F.regexp_replace("rest", fits, F.lit(" ")), r"[| ]+", " "))
    unstated = F.array(F.struct(F.lit(None).cast("string").alias("license"), loose.alias("sentences")))
    found = rows.select("doc_id", F.inline(F.concat(stated, F.when(loose != "", unstated).otherwise(F.slice(unstated, 1, 0)))))
    return found.groupBy("doc_id", "license", "sentences").agg(F.count("*").cast("int").alias("times")).select(
        "doc_id", "license", "times", F.split("sentences", " +").alias("sentences"))


def document_licenses(spark, folder: str) -> DataFrame:
    """The licences stated in the documents of ``folder``."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
