"""Licence recognition from known sentences and ordered rules."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentences of licences and licence notices by identifier, as published; case,
#: punctuation and line breaks don't matter. An ellipsis stands for any words.
SENTENCES = {
    "apache-2.0-named": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-notice": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-express": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-named": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of ... may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl-3-named": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "cc-by-nc-4.0-named": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0-named": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0-named": "Licensed under CC BY-SA 4.0.",
    "unlicense-domain": "This is free and unencumbered software released into the public domain.",
    "unlicense-anyone": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
}

#: The sentences that make up a licence, in their order.
RULES = [
    ("Apache-2.0", ("apache-2.0-notice", "apache-comply", "apache-express")),
    ("Apache-2.0", ("apache-2.0-notice", "apache-comply")),
    ("Apache-2.0", ("apache-2.0-notice",)),
    ("Apache-2.0", ("apache-2.0-named",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-named",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-terms", "gpl-warranty")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-terms")),
    ("GPL-3.0-or-later", ("gpl-terms",)),
    ("GPL-3.0-only", ("gpl-3-named",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4.0-named",)),
    ("CC-BY-4.0", ("cc-by-4.0-named",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4.0-named",)),
    ("Unlicense", ("unlicense-domain", "unlicense-anyone")),
    ("Unlicense", ("unlicense-domain",)),
]


def _pattern(words: str) -> re.Pattern:
    """A pattern in which a space stands for all that can part two words, such as comment signs."""
    return re.compile(words.replace(" ", r"[\W_]+"), re.I | re.M)


#: What comes before the name of a licence in a notice.
_OPENING = _pattern(
    r"\b(?:(?:licen[sc]e[ds]?|released|distributed|published|provided|available|offered|shared|covered)(?: \w+){0,4}? under"
    r"|(?:under|subject to) the terms(?: and conditions)? of|spdx license identifier|^[^\w\n]*licen[sc]e\s*:)"
    r"(?: (?:either|one) of)?(?: the terms(?: and conditions)? of)?(?: (?:the|an?|this))? ")
_NEXT = _pattern(r"(?: licen[sc]e)?(?:\s*/\s*| (?:or|and)(?: under)?(?: (?:the|an?))? )")
_VERSION = r"(?: version| v(?:er)?)?[\W_]*v?(?P<version>\d(?:\.\d)?)(?!\.?\d)"
#: A short name counts before the word licence or at the end of a phrase.
_SHORT = r"(?: licen[sc]e\b|(?=\s*(?:$|[.,;:()/\"'<>*`\]]|or\b|and\b)))"
_GNU = (r"(?: a?l?gpl)?(?: as published by the free software foundation(?: either)?(?= version))?(?:" + _VERSION
        + r"(?: of the(?: gnu)? licen[sc]e)?(?P<later>\+| or(?: at your option)?(?: any)? (?:later|newer|higher|greater))?)?")
_CC = r"(?:cc|creative commons) (?:by|attribution)"
_NC, _SA, _ND = r" (?:nc|non[\W_]*commercial)", r" (?:sa|share[\W_]*alike)", r" (?:nd|no[\W_]*deriv\w*)"

#: Names of licences in notices; {} is the version.
NAMES = [(name, _pattern(words)) for name, words in [
    ("Apache-{}", r"apache(?: software)?(?: licen[sc]e)?" + _VERSION),
    ("MIT", r"(?:mit|expat)" + _SHORT),
    ("ISC", r"isc" + _SHORT),
    ("BSD-3-Clause", r"(?:bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd)\b"),
    ("BSD-2-Clause", r"(?:bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd)\b"),
    ("AGPL-{}", r"(?:gnu )?(?:affero general public licen[sc]e|agpl)" + _GNU),
    ("LGPL-{}", r"(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)" + _GNU),
    ("GPL-{}", r"(?:gnu )?(?:general public licen[sc]e|gpl)" + _GNU),
    ("MPL-{}", r"(?:mozilla public licen[sc]e|mpl)" + _VERSION),
    ("EPL-{}", r"(?:eclipse public licen[sc]e|epl)" + _VERSION),
    ("CC0-1.0", r"(?:cc0|cc zero|creative commons (?:cc0|zero))\b"),
    ("Unlicense", r"unlicense\b"),
    ("CC-BY-NC-SA-{}", _CC + _NC + _SA + _VERSION),
    ("CC-BY-NC-ND-{}", _CC + _NC + _ND + _VERSION),
    ("CC-BY-NC-{}", _CC + _NC + _VERSION),
    ("CC-BY-SA-{}", _CC + _SA + _VERSION),
    ("CC-BY-ND-{}", _CC + _ND + _VERSION),
    ("CC-BY-{}", _CC + _VERSION),
]]
#: The first version of each GNU licence; a notice without a version allows them all.
_FIRST = {"GPL-{}": "1.0", "LGPL-{}": "2.0", "AGPL-{}": "3.0"}
_WAIVER = _pattern(r"\bwaived all copyright and related or neighbou?ring rights\b")

#: Each rule's sentences and each notice hold one of these words; texts without any are not split.
_TELLING = (r"(?i)licen[sc]e|permission|redistribution|unencumbered|waived|commons"
            r"|\b(?:[al]?gpl|mpl|epl|apache|cc0|(?:mit|expat|isc|bsd|cc)\b)")
_END = re.compile(r"[.;:!?](?=\s)|\n[^\S\n]*\n")
_LINE = re.compile(r"\n")
_WORDS = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def normalised(sentence: str) -> str:
    """The lower-cased words of a sentence; numbers keep their inner full stops."""
    return " ".join(_WORDS.findall(sentence)).lower()


def recognise(text: str, known: dict[str, str], gaps: list[tuple[str, str, str]]) -> list[tuple[int, str]]:
    """(position, identifier) of the known sentences in a text.

    A sentence ends at punctuation or an empty line; since the line before a
    notice often has no full stop, one that starts on a new line counts too.
    Each word is normalised once, so time grows with the length of the text alone.
    """
    longest = max(map(len, known), default=0)
    found, start = [], 0
    for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
        lines = [start, *(m.start() for m in _LINE.finditer(text, start + 1, end))]
        words = [normalised(text[a:b]) for a, b in zip(lines, [*lines[1:], end])]
        sentence = " ".join(filter(None, words))
        closing = [gap for gap in gaps if sentence.endswith(gap[1])]
        at = 0
        for position, line in zip(lines, words):
            left = len(sentence) - at
            name = (known.get(sentence[at:]) if left <= longest else None) or next(
                (n for first, last, n in closing if left >= len(last) and sentence.startswith(first, at)), None)
            if name:
                found.append((position, name))
                break
            at += len(line) + 1 if line else 0
        start = end
    return found


def named_licenses(text: str) -> list[tuple[int, str]]:
    """(position, licence) of the notices in a text that name their licence, whatever the sentence around them."""
    out = [(m.start(), "CC0-1.0") for m in _WAIVER.finditer(text)]
    for opening in _OPENING.finditer(text):
        start, at = opening.start(), opening.end()
        while found := next(((name, m) for name, words in NAMES if (m := words.match(text, at))), None):
            name, match = found
            parts = match.groupdict()
            version = parts.get("version") or _FIRST.get(name, "")
            if name in _FIRST:
                name += "-only" if parts["version"] and not parts["later"] else "-or-later"
            out.append((start, name.format(version if "." in version else f"{version}.0")))
            more = _NEXT.match(text, match.end())
            if not more:
                break
            start = at = more.end()
    return sorted(out)


def _apart(notices: list[tuple[int, str]], found: list[tuple[int, str]], text: str) -> list[tuple[int, str]]:
    """The notices that don't lie in one of the known sentences found."""
    starts = [at for at, _ in found]
    before = [bisect_right(starts, at) for at, _ in notices]
    return [notice for notice, k in zip(notices, before) if not k or _END.search(text, starts[k - 1], notice[0])]


def match_rules(found: list[tuple[int, str]], rules: list[tuple[str, tuple[str, ...]]]) -> list[tuple[str, int, int]]:
    """(licence, position, sentences) wherever a rule's identifiers follow each other.

    The longest rule that fits at a sentence wins, and its sentences are used up.
    """
    names, out, k = [name for _, name in found], [], 0
    ordered = sorted(rules, key=lambda rule: -len(rule[1]))
    while k < len(names):
        rule = next((r for r in ordered if tuple(names[k:k + len(r[1])]) == r[1]), None)
        if rule:
            out.append((rule[0], found[k][0], len(rule[1])))
        k += len(rule[1]) if rule else 1
    return out


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, tuple[str, ...]]] | None = None) -> DataFrame:
    """Find licences and licence notices in whole texts.

    Sentences are normalised and looked up among the known ones, and the
    identifiers found, in their order, are matched against the rules. With the
    built-in ones, notices that name a licence within another sentence count as
    known sentences too. Returns one
    row per input row: id, n_sentences (known ones found; texts that no built-in
    rule can match are not searched) and matches, an array of
    (license, position, sentences), empty for null texts and those without any.
    """
    built_in = not sentences and not rules
    rules, known, gaps = rules or RULES, {}, []
    for name, sentence in (sentences or SENTENCES).items():
        first, gap, last = sentence.partition("...")
        if gap:
            gaps.append((normalised(first), normalised(last), name))
        else:
            known[normalised(sentence)] = name

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                found = recognise(text, known, gaps)
                notices = _apart(named_licenses(text), found, text) if built_in else []
                counts.append(len(found) + len(notices))
                matched = match_rules(found, rules) + [(name, at, 1) for at, name in notices]
                matches.append([dict(zip(("license", "position", "sentences"), m)) for m in sorted(matched, key=lambda m: m[1])])
            kind = pa.list_(pa.struct([("license", pa.string()), ("position", pa.int64()), ("sentences", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, kind)],
                                             ["id", "n_sentences", "matches"])

    text = F.when(F.col(text_col).rlike(_TELLING), F.col(text_col)) if built_in else F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"id {kind}, n_sentences long, matches array<struct<license string, position long, sentences long>>"
    ).withColumnRenamed("id", id_col)
