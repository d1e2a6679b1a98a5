"""Licence notices in documents: an exact set-similarity join with templates.

A text is cut into overlapping blocks of words.  A block matches a template if it
holds at least ``CONTAINED`` percent of the template's different words.  Comparing
every block with every template is not needed: words are ordered by how rare they
are in the whole corpus, and two sets with enough words in common share one of the
first few of each.  Only blocks with such a word, long enough and with enough words
left after it, are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.bytetext import Texts, slices, span_hashes

#: Words of a block; the next one starts after half of them, so a notice of up to
#: half a block lies in one block as a whole.
BLOCK = 64
#: Percentage of a template's different words that a block must hold.
CONTAINED = 90

#: Names of licences that count wherever their words stand side by side.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Opening or telling sentences of widespread licence notices.
NOTICES = {
    "Licensed under the Apache License, Version 2.0; you may not use this file except in "
    "compliance with the License.": "apache",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files.": "mit",
    "This program is free software: you can redistribute it and/or modify it under the terms "
    "of the GNU General Public License.": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms "
    "of the GNU Lesser General Public License.": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met.": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted.": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License.": "mpl",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "This work is licensed under a Creative Commons Attribution 4.0 International "
    "License.": "cc-by",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Licensed under CC BY-SA 4.0.": "cc-by-sa",
}

_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True


class Words:
    """Lower-cased words of a batch of texts: letters, digits, any non-ASCII."""

    def __init__(self, column: pa.Array):
        texts = Texts(column).lower()
        starts, ends, self.counts = texts.runs(_WORD[texts.data])
        self.hashes = span_hashes(texts.running_hash(), starts, ends)
        self.owner = np.repeat(np.arange(texts.n), self.counts)
        self.first = np.cumsum(self.counts) - self.counts
        self.number = np.arange(len(starts)) - self.first[self.owner]


def _sets(texts: Iterable[str]) -> list[np.ndarray]:
    words = Words(pa.array(list(texts)))
    return [np.unique(words.hashes[words.owner == i]) for i in range(len(words.counts))]


def phrase_places(words: Words, phrases: Iterable[str]) -> list[np.ndarray]:
    """For each phrase, where its words stand side by side."""
    named = Words(pa.array(list(phrases)))
    found = []
    for first, size in zip(named.first, named.counts):
        places = np.flatnonzero(words.hashes == named.hashes[first])
        places = places[places + size <= len(words.hashes)]
        for step in range(1, size):
            places = places[(words.hashes[places + step] == named.hashes[first + step])
                            & (words.owner[places + step] == words.owner[places])]
        found.append(places)
    return found


class Templates:
    """Templates as sets of words, each in the corpus' order of rarity."""

    def __init__(self, texts: Iterable[str], contained: int = CONTAINED):
        self.sets = _sets(texts)
        self.need = np.array([-(-contained * len(s) // 100) for s in self.sets], np.int64)
        self.size = np.array([len(s) for s in self.sets], np.int64)
        self.order_by(np.unique(np.concatenate(self.sets)), None)

    def order_by(self, words: np.ndarray, counts: np.ndarray | None) -> None:
        """Rank the words, given in order of their hashes, from rare to common."""
        self.words = words
        self.rank = np.argsort(np.argsort(counts if counts is not None else words,
                                          kind="stable"), kind="stable")
        self.holds = np.zeros((len(words), len(self.sets)), bool)
        entries = []
        for number, members in enumerate(self.sets):
            ranks = np.sort(self.rank[np.searchsorted(words, members)])
            self.holds[ranks, number] = True
            prefix = len(ranks) - self.need[number] + 1
            entries += [(rank, number, place) for place, rank in enumerate(ranks[:prefix])]
        entries = np.array(sorted(entries), np.int64).reshape(-1, 3)
        self.template, self.place = entries[:, 1], entries[:, 2]
        self.first = np.searchsorted(entries[:, 0], np.arange(len(words) + 1))

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of each word, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.rank[at], -1)

    def blocks(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Different template words of every block: block and rank, in order.

        A block's number is twice the place of its first word over ``BLOCK``,
        counted on from text to text.  Other words can't match and are left out.
        """
        ranks = self.ranks(words.hashes)
        at = np.flatnonzero(ranks >= 0)
        half = words.number[at] // (BLOCK // 2)
        offset = self.block_offsets(words)[words.owner[at]]
        block = np.concatenate([offset + half, (offset + half - 1)[half > 0]])
        keys = np.unique(block * len(self.words)
                         + np.concatenate([ranks[at], ranks[at][half > 0]]))
        return keys // len(self.words), keys % len(self.words)

    @staticmethod
    def block_offsets(words: Words) -> np.ndarray:
        halves = words.counts // (BLOCK // 2) + 1
        return np.cumsum(halves) - halves

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks and templates that match, with the share of its words found."""
        block, rank = self.blocks(words)
        first = np.flatnonzero(np.diff(block, prepend=-1))
        size = np.diff(np.append(first, len(block)))
        of = np.repeat(np.arange(len(first)), size)
        after = np.arange(len(block)) - first[of] if len(first) else of
        # Every entry of the templates' prefixes that a word of a block meets.
        hits = self.first[rank + 1] - self.first[rank]
        entry = (np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits)
                 + np.repeat(self.first[rank], hits))
        of, after, template = np.repeat(of, hits), np.repeat(after, hits), self.template[entry]
        left = np.minimum(size[of] - after, self.size[template] - self.place[entry])
        pairs = np.unique((of * len(self.sets) + template)[left >= self.need[template]])
        of, template = pairs // len(self.sets), pairs % len(self.sets)
        # Compare the candidates in full.
        spread = size[of]
        member = (np.arange(spread.sum()) - np.repeat(np.cumsum(spread) - spread, spread)
                  + np.repeat(first[of], spread))
        pair = np.repeat(np.arange(len(of)), spread)
        common = np.bincount(pair[self.holds[rank[member], template[pair]]], minlength=len(of))
        found = common >= self.need[template]
        return (block[first[of[found]]], template[found],
                common[found] / self.size[template[found]])


def word_blocks(docs: DataFrame, templates: Templates) -> np.ndarray:
    """In how many blocks of the corpus each template word occurs."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(templates.words), np.int64)
        for batch in slices(batches):
            _, ranks = templates.blocks(Words(batch.column("text")))
            total += np.bincount(ranks, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])],
                                         names=["rank", "n"])

    rows = docs.select("text").mapInArrow(count, "rank bigint, n bigint")
    counts = np.zeros(len(templates.words), np.int64)
    for rank, n in rows.groupBy("rank").agg(F.sum("n")).collect():
        counts[rank] = n
    return counts[templates.rank]


def find_licences(docs: DataFrame, names: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Licence names and notices of every document.

    ``names`` and ``notices`` map phrases and template texts to labels.  Returns
    ``doc_id``, ``n_words``, ``named`` (places of names: first word and label)
    and ``noticed`` (matching blocks: first word, words, label, share of the
    template's words), each in order of place.  Words count from 0.

    A null or empty text has no words.  Repeated rows each give a row.  Other
    columns play no part.
    """
    names, notices = names or NAMES, notices or NOTICES
    templates = Templates(notices)
    templates.order_by(templates.words, word_blocks(docs, templates))
    name_labels, labels = list(names.values()), np.array(list(notices.values()))

    def lists(n: int, owner: np.ndarray, order: np.ndarray, columns: dict) -> pa.Array:
        """Structs of these columns, in lists by owner."""
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
        structs = pa.StructArray.from_arrays([pa.array(v[order]) for v in columns.values()],
                                             names=list(columns))
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), structs)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, n = Words(batch.column("text")), batch.num_rows
            places = phrase_places(words, names)
            place = np.concatenate([np.zeros(0, np.int64), *places])
            label = np.repeat(np.array(name_labels), [len(p) for p in places])
            named = lists(n, words.owner[place], np.argsort(place, kind="stable"),
                          {"word": words.number[place], "label": label})
            block, template, share = templates.matches(words)
            offsets = templates.block_offsets(words)
            owner = np.searchsorted(offsets, block, "right") - 1
            word = (block - offsets[owner]) * (BLOCK // 2)
            noticed = lists(n, owner, np.arange(len(block)), {
                "word": word, "words": np.minimum(BLOCK, words.counts[owner] - word),
                "label": labels[template], "share": share})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts), named, noticed],
                names=["doc_id", "n_words", "named", "noticed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        find, "doc_id bigint, n_words bigint, named array<struct<word: bigint, label: string>>, "
              "noticed array<struct<word: bigint, words: bigint, label: string, share: double>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of the whole ``documents`` table.

    ``score`` is 1 if a licence is named, else the best share of a notice found.
    """
    found = find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    named, noticed = F.col("named.label"), F.col("noticed.label")

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.word").alias("first_word"),
        F.array_max("named.word").alias("last_word"), joined(named).alias("base_labels"),
        joined(F.concat(named, noticed)).alias("labels"),
        F.when(F.size("named") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("noticed.share"), F.lit(0.0))).alias("score"))
