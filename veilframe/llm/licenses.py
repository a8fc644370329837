"""License notices found by diagonal voting against template texts.

Every run of GRAM words of a text is joined with the places of the same run in the
templates.  Matches of one copied notice share a diagonal: their place in the text less
their place in the template.  Near diagonals are merged, so that a few words added or
left out don't split a notice, and a span counts if it covers enough of its template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilframe.llm.words import ALPHANUMERIC, hash_of, mix, slices, span_hashes, split_words, whole_windows, window_hashes, word_hashes

GRAM = 3
#: Words that may be added or left out between two parts of one notice.
SHIFT = 3
#: Part of a template's words that a span must cover.
COVERED = 0.75

#: Phrases that name a license by themselves, and its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Statements and notices with their labels; only their words matter.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("proprietary", "All rights reserved"),
    ("proprietary", "All rights reserved. No part of this publication may be reproduced"),
]


def _content(part: pa.RecordBatch) -> tuple:
    words = split_words(part.column("_text"), ALPHANUMERIC, lower=True)
    return words, word_hashes(words), span_hashes(words.data, words.bounds[:-1], words.bounds[1:]).view(np.int64)


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_text"):
            words, hashes, content = _content(part)
            at = whole_windows(words, GRAM)
            text = words.text[at]
            yield pa.record_batch(
                [part.column("_key").take(pa.array(text)), content[text], (at - words.first[text]).astype(np.int32), window_hashes(hashes, GRAM)[at].view(np.int64)],
                ["_key", "_content", "place", "gram"])


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phrases = [(label, [hash_of(word) for word in phrase.split()]) for phrase, label in PHRASES.items()]
    for batch in batches:
        for part in slices(batch, "_text"):
            words, hashes, content = _content(part)
            text, n = words.text, len(words.counts)
            count, first, last = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            found = []
            for label, phrase in phrases:
                at = np.flatnonzero(hashes[:max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                for i, word in enumerate(phrase):
                    at = at[(hashes[at + i] == word) & (text[at + i] == text[at])]
                own, place = text[at], at - words.first[text[at]]
                count += np.bincount(own, minlength=n)
                np.minimum.at(first, own, place)
                np.maximum.at(last, own, place)
                found.append((label, np.isin(np.arange(n), own)))
            labels = [[label for label, mask in found if mask[i]] for i in range(n)]
            none = count == 0
            yield pa.record_batch(
                [part.column("_key"), content, words.counts, count, pa.array(first, mask=none), pa.array(last, mask=none), pa.array(labels, pa.list_(pa.string()))],
                ["_key", "_content", "n_words", "n_base", "first_word", "last_word", "_base"])


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """Places of all word runs of the templates, with each template's label and size."""
    rows = []
    for number, (label, text) in enumerate(templates):
        words = split_words(pa.array([text]), ALPHANUMERIC, lower=True)
        grams = window_hashes(word_hashes(words), GRAM).view(np.int64).tolist()
        rows += [(gram, number, label, place, len(words.start)) for place, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template int, label string, template_place int, template_words int")


def license_spans(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Verified notices: ``_key``, ``_content`` (a hash of the text), ``label``, ``first``, ``last``, ``share``.

    ``first`` and ``last`` are word numbers in the text, ``share`` is the covered part of
    the template.  Rows that repeat key and text give each span once.  Templates are a
    fixed list, small enough to send to every task.
    """
    grams = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        _grams, f"_key {docs.schema[key].dataType.simpleString()}, _content long, place int, gram long")
    hits = grams.join(F.broadcast(template_grams(docs.sparkSession, templates)), "gram")
    source = ["_key", "_content", "template", "label", "template_words"]
    diagonals = hits.groupBy(*source, (F.col("place") - F.col("template_place")).alias("diagonal")).agg(
        F.array_sort(F.collect_set("template_place")).alias("places"))  # at most a template's places
    by_diagonal = Window.partitionBy(*source).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > SHIFT, F.lit(True))
    merged = diagonals.withColumn("_new", apart.cast("int")).withColumn("_group", F.sum("_new").over(by_diagonal)).groupBy(*source, "_group").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("first"), (F.max(F.col("diagonal") + F.array_max("places")) + GRAM - 1).alias("last"),
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"))
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1))))
    share = F.size(words) / F.col("template_words")
    return merged.withColumn("share", share).where(F.col("share") >= COVERED).select("_key", "_content", "label", "first", "last", "share")


def scan_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License phrases and notices of each whole text, one row per row of ``docs``.

    Columns: ``doc_id``, ``n_words``, ``n_base`` (places of PHRASES), ``first_word`` and
    ``last_word`` (their smallest and largest word number, null without any),
    ``base_labels``, ``labels`` (those and the labels of verified notices), ``score`` (the
    best covered part of a template, 0 without notice) and ``spans``.  Labels are distinct,
    sorted and comma-joined.  A null text counts as empty; other columns are ignored.
    """
    found = license_spans(docs, templates, key, text).groupBy("_key", "_content").agg(
        F.collect_set("label").alias("_labels"), F.max("share").alias("_share"), F.array_sort(F.collect_set(F.struct("first", "last", "label"))).alias("spans"))
    base = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        _phrases, f"_key {docs.schema[key].dataType.simpleString()}, _content long, n_words long, n_base long, first_word long, last_word long, _base array<string>")
    found = found.withColumnsRenamed({"_key": "_found_key", "_content": "_found_content"})
    same = F.col("_key").eqNullSafe(F.col("_found_key")) & (F.col("_content") == F.col("_found_content"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return base.join(found, same, "left").select(
        F.col("_key").alias("doc_id"), "n_words", "n_base", "first_word", "last_word", joined(F.col("_base")).alias("base_labels"),
        joined(F.concat("_base", F.coalesce("_labels", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("_share", F.lit(0.0)).alias("score"), "spans")
