"""Licence notices found by word-bigram overlap with licence templates.

Lines, paragraphs and the whole text are normalised to lower-case words and
compared to templates by the Dice coefficient of their sets of word bigrams.  What
no notice is found in is searched once more for notices inside longer lines and
comment blocks, by windows around bigrams that they share, of any length that can match.  Two
bounds that lose no match spare most of the work: a text without any of the words
that a match must hold isn't split at all, and a template is compared only if the
number of bigrams lets the two reach the threshold.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
    list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

#: Usual notices by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", _BSD_CONDITIONS + """ 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission."""),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version."""),
    ("GPL-2.0-or-later", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your
        option) any later version."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License version 2 as published by the Free Software Foundation."""),
    ("LGPL-2.0-or-later", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at
        your option) any later version."""),
    ("LGPL-2.1-or-later", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at
        your option) any later version."""),
    ("LGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version."""),
    ("AGPL-3.0-or-later", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version."""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
]


_FOUND = "array<struct<less:double,license:string,text:string>>"


def _word_pairs(text: str) -> list[str]:
    words = re.findall("[a-z0-9]+", text.lower())
    return list(map(" ".join, zip(words, words[1:])))


def _template_bigrams(text: str) -> list[str]:
    return list(dict.fromkeys(_word_pairs(text)))


def _required_words(templates: list[list[str]], threshold: float) -> set[str]:
    """Words of which every text that matches a template holds at least one.

    A match shares at least threshold / (2 - threshold) of the template's bigrams, so it shares one of
    any set that leaves fewer than that.
    """
    chosen: set[str] = set()
    for bigrams in templates:
        may_lack = len(bigrams) - math.ceil(round(threshold / (2 - threshold) * len(bigrams), 9))
        left = [b.split() for b in bigrams]
        while len(left) >= len(bigrams) - may_lack:
            count = Counter(w for pair in left for w in set(pair))
            best = max(count, key=lambda w: (w in chosen, len(w) > 3, count[w] * len(w), w))
            chosen.add(best)
            left = [pair for pair in left if best not in pair]
    return chosen


def _bigrams(text: Column) -> Column:
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")
    return F.transform(F.array(words), lambda w: F.array_distinct(F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)).cast("array<string>")))[0]


def _inner_notices(text: Column, templates: list[tuple[str, str]], required: set[str], threshold: float) -> Column:
    """Notices anywhere in a text, as structs like those of whole lines: of overlapping ones that with most in common.

    A match shares a bigram that holds a required word, so windows are placed only where such a bigram stands.
    """
    places: dict[str, list[Column]] = {}
    for number, (_, template) in enumerate(templates):
        for at, pair in enumerate(_word_pairs(template)):
            if required & set(pair.split()):
                places.setdefault(pair, []).append(F.struct(F.lit(number).alias("template"), F.lit(at).alias("at")))
    if not places:
        return F.array().cast(_FOUND)
    by_pair = F.create_map(*[x for pair, found in places.items() for x in (F.lit(pair), F.array(*found))])
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, _template_bigrams(t))).alias("grams"),
                               F.lit(int(len(_word_pairs(t)) * (2 - threshold) / threshold)).alias("reach")) for name, t in templates])

    def search(parts: Column) -> Column:
        words = F.transform(parts, lambda p: F.lower(F.regexp_replace(p, "[^A-Za-z0-9]+", "")))
        return F.transform(F.array(F.struct(parts.alias("parts"), F.zip_with(
            F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
            lambda a, b: F.concat_ws(" ", a, b)).alias("pairs"))), within)[0]

    def within(t: Column) -> Column:
        anchors = F.filter(F.transform(t["pairs"], lambda p, i: F.struct(p.alias("pair"), i.alias("i"))),
                           lambda a: a["pair"].isin(list(places)))
        # A window begins where the template would, if it stood there unchanged.
        windows = F.array_distinct(F.flatten(F.transform(anchors, lambda a: F.transform(by_pair[a["pair"]], lambda x: F.struct(
            x["template"].alias("template"), F.greatest(a["i"] - x["at"], F.lit(0)).alias("begin"))))))
        # A notice with words put in may be longer than its template, up to the size at which they can still match.
        sized = F.transform(windows, lambda w: F.struct(known[w["template"]].alias("known"), w["begin"].alias("begin"), F.slice(
            t["pairs"], w["begin"] + 1, known[w["template"]]["reach"]).alias("grams")))
        shared = F.transform(sized, lambda w: F.struct(
            w["known"].alias("known"), w["begin"].alias("begin"), w["grams"].alias("grams"),
            F.array_intersect(w["grams"], w["known"]["grams"]).alias("common")))
        likely = F.filter(shared, lambda w: 2 * F.size(w["common"]) >= threshold * (F.size(w["known"]["grams"]) + F.size(w["common"])))
        # The best window begins and ends with a pair that it shares.
        trimmed = F.array_distinct(F.transform(likely, lambda w: F.struct(w["known"].alias("known"), (
            w["begin"] + F.array_position(w["grams"], F.get(w["common"], F.lit(0))).cast("int") - 1).alias("begin"))))
        placed = F.transform(trimmed, lambda w: F.struct(
            w["known"].alias("known"), w["begin"].alias("begin"), F.slice(t["pairs"], w["begin"] + 1, w["known"]["reach"]).alias("grams")))
        distinct = F.transform(placed, lambda w: F.struct(
            w["known"].alias("known"), w["begin"].alias("begin"), w["grams"].alias("grams"), F.array_distinct(w["grams"]).alias("distinct")))
        best = F.transform(distinct, lambda w: F.array_min(F.transform(
            F.array_intersect(w["distinct"], w["known"]["grams"]), lambda gram, i: F.struct(
                (-2.0 * (i + 1) / (F.size(w["known"]["grams"]) + F.array_position(w["distinct"], gram))).alias("less"),
                (-1 - i).alias("shared"), w["known"]["license"].alias("license"), w["begin"].alias("begin"),
                (w["begin"] + F.array_position(w["grams"], gram).cast("int")).alias("end")))))
        fit = F.array_sort(F.transform(F.filter(best, lambda w: w["less"] <= -threshold), lambda w: F.struct(
            *[w[name].alias(name) for name in ("shared", "less", "license", "begin", "end")])))
        apart = F.aggregate(fit, F.slice(fit, 1, 0), lambda kept, w: F.when(
            F.exists(kept, lambda k: (k["begin"] <= w["end"]) & (w["begin"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(w))))
        return F.transform(apart, lambda w: F.struct(
            w["less"].alias("less"), w["license"].alias("license"), F.regexp_replace(F.concat_ws(
                "", F.slice(t["parts"], w["begin"] + 1, w["end"] - w["begin"] + 1)), "[^A-Za-z0-9]+$", "").alias("text")))

    # Each part is a word with what follows it, so that parts in a row are the text as it stands.
    return F.transform(F.array(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+[^A-Za-z0-9]*"), F.lit(0))), search)[0]


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licence notices of every document.

    Returns the id, license (that of the best notice, or null), score (its Dice
    coefficient, or null) and notices (array of license, score and the notice as it
    stands in the text, best first), one row for each row of `docs`.

    Null and empty texts have no notices.  Of templates with equal scores the first
    by identifier counts; a notice that repeats in a text is listed once.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    grams = [(name, _template_bigrams(text)) for name, text in templates]
    known = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, g)).alias("grams")) for name, g in grams])
    required = _required_words([g for _, g in grams], threshold)
    wanted = f"(?<![a-z0-9])(?:{'|'.join(sorted(required))})(?![a-z0-9])"
    text = F.col("text")
    units = F.array_distinct(F.concat(F.split(text, r"\R"), F.split(text, r"\R\s*\R"), F.array(text)))
    units = F.filter(units, lambda u: F.lower(u).rlike(wanted))
    sized = F.transform(units, lambda u: F.struct(u.alias("text"), _bigrams(u).alias("grams")))

    def best(unit: Column) -> Column:
        near = F.filter(known, lambda t: (
            F.size(t["grams"]) * threshold <= F.size(unit["grams"]) * (2 - threshold)) & (
            F.size(unit["grams"]) * threshold <= F.size(t["grams"]) * (2 - threshold)))
        scored = F.transform(near, lambda t: F.struct(
            (-2.0 * F.size(F.array_intersect(t["grams"], unit["grams"])) / (F.size(t["grams"]) + F.size(unit["grams"]))).alias("less"),
            t["license"].alias("license"), unit["text"].alias("text")))
        return F.array_min(scored)

    def with_inner(whole: Column) -> Column:
        by_length = F.array_sort(F.transform(whole, lambda m: F.struct((-F.length(m["text"])).alias("n"), m["text"].alias("text"))))
        rest = F.aggregate(by_length, text, lambda left, m: F.replace(left, m["text"], F.lit("\n")))
        inner = F.transform(F.array(rest), lambda t: F.when(
            F.lower(t).rlike(wanted), _inner_notices(t, templates, required, threshold)).otherwise(F.array().cast(_FOUND)))[0]
        return F.array_sort(F.array_distinct(F.concat(whole.cast(_FOUND), inner.cast(_FOUND))))

    whole = F.filter(F.transform(sized, best), lambda m: m["less"] <= -threshold)
    found = F.transform(F.array(whole), with_inner)[0]
    notices = F.transform(found, lambda m: F.struct(m["license"].alias("license"), (-m["less"]).alias("score"), m["text"].alias("text")))
    none = F.array().cast("array<struct<license:string,score:double,text:string>>")
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .select("id", F.when(F.lower(text).rlike(wanted), notices).otherwise(none).alias("notices"))
            .select(F.col("id").alias(id_col), F.get("notices", F.lit(0))["license"].alias("license"),
                    F.get("notices", F.lit(0))["score"].alias("score"), "notices"))
