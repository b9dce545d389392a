"""Licence notices in texts, found through a positional index of rare words.

Two things are looked for: names of licences, such as "MIT license", and the
wording of their usual notices, which often stand without a name. Words of both
are posted with their positions. A name is looked up by its rarest word over the
whole corpus; the postings of its other words, shifted by their distance, are
intersected with that.

The notices are indexed the same way. The rarest licence words of a file lead to
the notices that hold them and to where such a notice would start in the file. All
other licence words of the file then vote for the start that fits their positions.
A notice is found where enough of it, rare words counting most, stands in place
together with all words of its mandatory phrase.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlogs.runtime import write_and_reload

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Licences that every scan reports: label and mandatory phrase.
BASE_PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: More licences, found in the same way.
MORE_PHRASES = {
    "agpl": "gnu affero general public license",
    "bsd": "bsd license",
    "bsd-2-clause": "bsd 2 clause license",
    "bsd-3-clause": "bsd 3 clause license",
    "cc-by": "creative commons attribution",
    "gpl": "gnu general public license",
    "isc": "isc license",
    "lgpl": "gnu lesser general public license",
    "mit": "mit license",
    "mpl": "mozilla public license",
}
#: The wording of usual notices, and the phrase without which they are not that notice.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        "without restriction including without limitation",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "permitted provided",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies",
        "hereby granted provided",
    ),
    "apache-2": (
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        "apache license version 2",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation",
        "gnu general public license",
    ),
    "lgpl": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation",
        "gnu lesser general public license",
    ),
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation",
        "gnu affero general public license",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    "unlicense": ("This is free and unencumbered software released into the public domain", "unencumbered software released"),
    "zlib": (
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software",
        "damages arising",
    ),
}
#: Shorter words of a notice are too common to be posted, unless a licence's name or a mandatory phrase has them.
LEAST_LETTERS = 5
#: So many of a file's rarest licence words are looked up.
RAREST = 5
#: The least share of a notice, by weight, that must stand in place.
LEAST_SHARE = 0.6
#: Words that say that a licence applies, up to REACH words before its name.
STATED = ("distributed", "licensed", "released", "under")
REACH = 6
#: The score of a name without such a word, as in a passing mention.
MENTIONED = 0.25


def split_words(text: str) -> list[str]:
    """The words of an ASCII text in lower case, as :func:`text_words` finds them."""
    return re.findall(WORD, text.lower())


def notice_postings() -> list[tuple[str, str, int, bool]]:
    """(word, label, place, mandatory) for all posted words of all notices."""
    names = {w for phrase in (*BASE_PHRASES.values(), *MORE_PHRASES.values()) for w in phrase.split()} - {*STATED, "the"}
    found = []
    for label, (text, phrase) in NOTICES.items():
        words, key = split_words(text), phrase.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        for i, word in enumerate(words):
            mandatory = start <= i < start + len(key)
            if mandatory or word in names or len(word) >= LEAST_LETTERS:
                found.append((word, label, i, mandatory))
    return found


def text_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def post_words(docs: DataFrame, words: set[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, id, n_words, posted) per row; posted lists the given words' places as (word, at), in order, and row names the row once written."""
    split = docs.select(F.col(id_col).alias("id"), text_words(F.col(text_col)).alias("words"))
    places = F.transform("words", lambda w, i: F.when(w.isin(sorted(words)), F.struct(w.alias("word"), i.cast("long").alias("at"))))
    return split.select(F.monotonically_increasing_id().alias("row"), "id", F.size("words").cast("long").alias("n_words"), F.array_compact(places).alias("posted"))


def word_weights(posted: DataFrame, words: set[str]) -> dict[str, float]:
    """Inverse document frequency of each word over all documents."""
    seen = posted.select(F.explode(F.array_distinct("posted.word")).alias("word")).groupBy("word").count()
    total = posted.count()
    counts = {r["word"]: r["count"] for r in seen.collect()}  # a row for each licence word at most
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1 for w in words}


def _shifted(word: str, by: int) -> Column:
    """Where a phrase would start if each place of the word were ``by`` words into it; null without places."""
    return F.transform(F.col("at")[word], lambda at: at - by)


def phrase_places(phrase: str, weights: dict[str, float]) -> Column:
    """Starts of a phrase: its words' postings, rarest word first, intersected by relative position."""
    words = phrase.split()
    places, *others = (_shifted(words[i], i) for i in sorted(range(len(words)), key=lambda i: -weights[words[i]]))
    for other in others:
        places = F.array_intersect(places, other)
    return F.coalesce(places, F.array().cast("array<long>"))


def stated_at(posted: Column) -> Column:
    """The places up to REACH words behind a word that says that a licence applies."""
    words = F.filter(posted, lambda x: x["word"].isin(*STATED))
    return F.flatten(F.transform(words, lambda x: F.sequence(x["at"] + 1, x["at"] + REACH)))


def find_notices(posted: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(row, notices, share) for each row that holds a notice; share is the largest part of one that stands in place."""
    postings = notice_postings()
    wholes = {label: sum(weights[w] for w, own, *_ in postings if own == label) for label in NOTICES}
    table = [(w, label, at, int(key), weights[w] / wholes[label], len(NOTICES[label][1].split())) for w, label, at, key in postings]
    schema = "word string, label string, place int, mandatory int, share double, n_mandatory int"
    index = posted.sparkSession.createDataFrame(table, schema)  # one row per posted word of the fixed notices
    by_rarity = F.array(*map(F.lit, sorted({w for w, *_ in postings}, key=lambda w: (-weights[w], w))))
    rarest = F.slice(F.array_intersect(by_rarity, F.col("posted.word")), 1, RAREST)
    words = posted.select("row", "posted", rarest.alias("rarest")).select("row", "rarest", F.explode("posted").alias("x"))
    words = words.select("row", "x.word", "x.at", F.array_contains("rarest", F.col("x.word")).alias("rare"))
    starts = words.join(F.broadcast(index), "word").groupBy("row", "label", (F.col("at") - F.col("place")).alias("start")).agg(
        F.max("rare").alias("rare"), F.sum("share").alias("share"), F.sum("mandatory").alias("mandatory"), F.max("n_mandatory").alias("n_mandatory")
    )
    found = starts.filter(F.col("rare") & (F.col("mandatory") == F.col("n_mandatory")) & (F.col("share") >= LEAST_SHARE))
    return found.groupBy("row").agg(F.collect_set("label").alias("notices"), F.least(F.lit(1.0), F.max("share")).alias("share"))


def _labels(labels: dict[str, str]) -> Column:
    """The labels whose phrase has places, as an array."""
    return F.array_compact(F.array(*(F.when(F.size(F.col("places")[labels[x]]) > 0, x) for x in sorted(labels))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences in each whole text, by their names and by the wording of their notices.

    Returns one row per row of ``docs``: the id, n_words, n_base (places of the
    base phrases), first_word and last_word (smallest and largest start of these,
    words counted from 0, else null), base_labels and labels (with the further
    licences), both sorted and joined by commas, and score: 0 without a licence,
    0.25 where one is only mentioned, the share of its notice that is there, or 1
    where the text says that it is under a licence. Null and empty texts have no
    words. Other columns are ignored.
    """
    phrases = [*BASE_PHRASES.values(), *MORE_PHRASES.values()]
    words = {w for phrase in phrases for w in phrase.split()} | {*STATED} | {w for w, *_ in notice_postings()}
    posted = write_and_reload(post_words(docs, words, id_col, text_col), "license-words")
    weights = word_weights(posted, words)
    names = F.array_distinct("posted.word")
    places_of = lambda word: F.transform(F.filter("posted", lambda x: x["word"] == word), lambda x: x["at"])
    rows = posted.select("row", "id", "n_words", stated_at(F.col("posted")).alias("stated"), F.map_from_arrays(names, F.transform(names, places_of)).alias("at"))
    rows = rows.withColumn("places", F.struct(*(phrase_places(phrase, weights).alias(phrase) for phrase in phrases)))
    rows = rows.join(find_notices(posted, weights), "row", "left")
    every = F.flatten(F.array(*(F.col("places")[phrase] for phrase in phrases)))
    base = F.flatten(F.array(*(F.col("places")[phrase] for phrase in BASE_PHRASES.values())))
    named = F.when(F.arrays_overlap(every, "stated"), 1.0).when(F.size(every) > 0, MENTIONED).otherwise(0.0)
    notices = F.coalesce("notices", F.array().cast("array<string>"))
    return rows.select(
        F.col("id").alias(id_col),
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base).alias("first_word"),
        F.array_max(base).alias("last_word"),
        F.array_join(_labels(BASE_PHRASES), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_distinct(F.concat(_labels(BASE_PHRASES), _labels(MORE_PHRASES), notices))), ",").alias("labels"),
        F.greatest(named, F.coalesce("share", F.lit(0.0))).alias("score"),
    )
