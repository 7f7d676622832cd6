"""Licence notices in texts, found by rules over whole sentences.

Each sentence is normalised and looked up among known licence sentences.  A
text becomes a sequence of their identifiers, and a licence is found where its
rule, an ordered list of identifiers, occurs in that sequence.  Longer rules go
first and their sentences are used up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known sentences by identifier, as public licences and their notices word them.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");'
                    " you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License is"
                       ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or'
                       " implied.",
    "apache-limits": "See the License for the specific language governing permissions and limitations under the License.",
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "apache-terms": "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and'
                 ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
                 " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
                 " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the"
                 " following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial"
                  " portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
                 " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-and-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is"
                     " hereby granted, provided that the above copyright notice and this permission notice appear in all"
                     " copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
                 " that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
                  " following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
                  " following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
                 " promote products derived from this software without specific prior written permission.",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at"
                " https://mozilla.org/MPL/2.0/.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
                 " General Public License as published by the Free Software Foundation, either version 3 of the"
                 " License, or (at your option) any later version.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
                  " General Public License as published by the Free Software Foundation; either version 2 of the"
                  " License, or (at your option) any later version.",
    "gpl2-only-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU"
                       " General Public License version 2 as published by the Free Software Foundation.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
                    " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-details": "See the GNU General Public License for more details.",
    "lgpl21-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU"
                    " Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the"
                    " License, or (at your option) any later version.",
    "lgpl3-grant": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU"
                   " Lesser General Public License as published by the Free Software Foundation, either version 3 of the"
                   " License, or (at your option) any later version.",
    "lgpl-warranty": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"
                     " without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl-details": "See the GNU Lesser General Public License for more details.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
}
# Licences by the sentences that grant them, in order.
RULES = (
    ("Apache-2.0", ("apache-grant", "apache-copy", "apache-warranty", "apache-limits")),
    ("Apache-2.0", ("apache-grant", "apache-copy")),
    ("Apache-2.0", ("apache-title", "apache-terms")),
    ("Apache-2.0", ("apache-grant",)),
    ("Apache-2.0", ("apache-short",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-and-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MPL-2.0", ("mpl-form", "mpl-copy")),
    ("MPL-2.0", ("mpl-form",)),
    ("GPL-3.0-or-later", ("gpl-grant", "gpl-warranty", "gpl-details")),
    ("GPL-3.0-or-later", ("gpl-grant", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl-grant",)),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("GPL-2.0-or-later", ("gpl2-grant", "gpl-warranty", "gpl-details")),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("GPL-2.0-only", ("gpl2-only-grant", "gpl-warranty", "gpl-details")),
    ("GPL-2.0-only", ("gpl2-only-grant",)),
    ("LGPL-2.1-or-later", ("lgpl21-grant", "lgpl-warranty", "lgpl-details")),
    ("LGPL-2.1-or-later", ("lgpl21-grant",)),
    ("LGPL-3.0-or-later", ("lgpl3-grant", "lgpl-warranty", "lgpl-details")),
    ("LGPL-3.0-or-later", ("lgpl3-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
)
# A paragraph also ends at a line that holds only comment signs; "v. 2.0" ends no sentence.
_PART = re.compile(r"[^\s](?:[^\n.!?]|[.!?](?!\s|$)|(?<=\bv)\.|\n(?![\s*#/;-]*\n))*[.!?]*")
_LINE = re.compile(r"[^\n]+")
_SIGNS = re.compile(r"[\W_]+")
_OWNER = re.compile(r"(?<=^neither the name of ).+?(?= nor the names of )")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9][\w.+-]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9][\w.+-]*\)?)*)")


def normalise(sentence: str) -> str:
    """Lower-case words and numbers with single spaces between them, whoever
    the copyright holder is."""
    return _OWNER.sub("the copyright holder", _SIGNS.sub(" ", sentence.lower()).strip())


_KNOWN = {normalise(text): name for name, text in SENTENCES.items()}
# Words of which every known sentence has one: other texts need no closer look.
_ANCHOR = re.compile("licen[cs]e|general public|warranty|redistribution|permission to use", re.I)


def known_sentences(text: str) -> list[tuple[int, int, str]]:
    """(start, end, identifier) of the known sentences, in order.  A sentence
    may be wrapped over lines; a line may also begin one without a full stop
    before it."""
    found = {}
    for match in _PART.finditer(text):
        if name := _KNOWN.get(normalise(match[0])):
            found[match.start()] = (match.start(), match.end(), name)
            continue
        if "\n" in match[0]:
            for line in _LINE.finditer(text, match.start(), match.end()):
                if name := _KNOWN.get(normalise(line[0])):
                    found[line.start()] = (line.start(), line.end(), name)
    return [found[start] for start in sorted(found)]


def find_licenses(text: str) -> list[tuple[str, int, int]]:
    """(licence, start, end) of each rule that matches and of each SPDX line,
    whose licence is its expression, by position."""
    if not _ANCHOR.search(text):
        return []
    sentences = known_sentences(text)
    names = [name for _, _, name in sentences]
    free, found = [True] * len(names), [(m[1], m.start(), m.end()) for m in _SPDX.finditer(text)]
    for licence, rule in sorted(RULES, key=lambda r: -len(r[1])):
        for i in range(len(names) - len(rule) + 1):
            span = slice(i, i + len(rule))
            if tuple(names[span]) == rule and all(free[span]):
                free[span] = [False] * len(rule)
                found.append((licence, sentences[i][0], sentences[i + len(rule) - 1][1]))
    return sorted(found, key=lambda f: f[1:])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: the document's id, licence, start and end (in
    code points) and the notice itself.  Texts without one, null and empty texts
    give no rows; repeated notices and repeated rows give one row each."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, licence, start, end, text[start:end]) for key, text in zip(batch["id"], batch["text"], strict=True)
                    for licence, start, end in find_licenses(text)]
            yield pd.DataFrame(rows, columns=[id_col, "license", "start", "end", "notice"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, f"`{id_col}` {id_type}, license string, start int, end int, notice string")
