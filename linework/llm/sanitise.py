"""Find and mask personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A term
near such an entity can reveal it just as well: a name, an account, a nickname.
How strongly is estimated from the whole corpus: with PMI(t, e) the pointwise
mutual information of term and entity and IC(e) the entity's information
content, a term discloses an entity when PMI(t, e) >= DISCLOSURE * IC(e).
Both count different texts, so copies of a document change nothing.
Disclosing terms are masked wherever they occur.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.bytetext import Texts, slices, span_hashes
from linework.llm.lineage import saved
from linework.operators.combine import lookup_join

KINDS = ("email", "ip", "card", "phone", "term")
#: Terms on either side of an entity that are weighed.
CONTEXT = 6
#: Different surroundings in which term and entity must meet; copies count once.
SUPPORT = 3
DISCLOSURE = 0.9
#: Candidate terms counted in one pass over the corpus; more take more passes.
BLOCK_TERMS = 1_000_000

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

_IN_TERM = np.zeros(256, bool)
_IN_TERM[48:58] = _IN_TERM[65:91] = _IN_TERM[97:123] = _IN_TERM[128:] = True


def _passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def entity_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every e-mail, IP, card and phone, by start and kind."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        done = domain.end() if domain else at
        at = text.find("@", max(done, at + 1))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
                   for p in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= len(_DIGIT.findall(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def _term_hashes(terms: list[str]) -> np.ndarray:
    texts = Texts(pa.array(terms, pa.large_string()))
    return span_hashes(texts.running_hash(fold=True), texts.bounds[:-1], texts.bounds[1:])


def _entity_contexts(docs: DataFrame) -> DataFrame:
    """A row for each term near an entity: ``entity``, ``term`` and hashes of
    the surroundings and of the whole text."""

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            entities, terms, contexts, whole = [], [], [], []
            for text, name in zip(batch.column("text").to_pylist(),
                                  batch.column("whole").to_pylist()):
                spans = entity_spans(text or "")
                for start, kind, end in spans:
                    reach = 40 * CONTEXT
                    left = _TERM.findall(text[max(0, start - reach):start])[-CONTEXT:]
                    right = _TERM.findall(text[end:end + reach])[:CONTEXT]
                    around = " ".join([*left, "|", *right]).lower()
                    for term in {t.lower() for t in (*left, *right)}:
                        entities.append(f"{KINDS[kind]}:{text[start:end].lower()}")
                        terms.append(term)
                        contexts.append(around)
                        whole.append(name)
            if terms:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entities), pa.array(terms), pa.array(contexts), pa.array(whole)],
                    names=["entity", "term", "context", "whole"])

    return (docs.select("text", F.xxhash64("text").alias("whole"))
            .mapInArrow(near, "entity string, term string, context string, whole bigint")
            .select("entity", "term", F.xxhash64("context").alias("context"), "whole"))


def _text_counts(docs: DataFrame, copies: DataFrame, terms: list[str]) -> dict[str, int]:
    """In how many different texts each of the terms occurs.

    ``copies`` has the number of rows, ``n``, of every text that has several, by
    its hash ``whole``.  Each of them counts as that part of a text.
    """
    hashes = _term_hashes(terms)
    order = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast(hashes[order])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        total = np.zeros(len(wanted))
        for batch in slices(batches):
            texts = Texts(batch.column("text"))
            starts, ends, counts = texts.runs(_IN_TERM[texts.data])
            found = span_hashes(texts.running_hash(fold=True), starts, ends)
            at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            hit = wanted[at] == found
            owner = np.repeat(np.arange(texts.n), counts)[hit]
            once, owner = np.divmod(np.unique(at[hit] * np.int64(texts.n) + owner), texts.n)
            part = 1 / batch.column("n").fill_null(1).to_numpy()
            total += np.bincount(once, part[owner], len(wanted))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         names=["place", "n"])

    rows = (lookup_join(docs.select("text", F.xxhash64("text").alias("whole")), copies, "whole")
            .select("text", "n").mapInArrow(count, "place bigint, n double")
            .groupBy("place").agg(F.round(F.sum("n")).cast("long").alias("n")).collect())
    return {terms[order[r["place"]]]: r["n"] for r in rows}


def disclosing_terms(docs: DataFrame) -> list[str]:
    """Terms that reveal a protected entity, by co-occurrence over all of ``docs``."""
    contexts = saved(_entity_contexts(docs).distinct())
    entities = contexts.groupBy("entity").agg(F.count_distinct("whole").alias("n_entity"))
    pairs = (contexts.groupBy("entity", "term")
             .agg(F.count_distinct("whole").alias("n_both"),
                  F.count_distinct("context").alias("support"))
             .where(F.col("support") >= SUPPORT).join(entities, "entity")
             .select("entity", "term", "n_both", "n_entity").orderBy("term", "entity"))
    total, copies = 0, None
    found: set[str] = set()
    block: list = []

    def judge() -> None:
        counts = _text_counts(docs, copies, sorted({r["term"] for r in block}))
        for r in block:
            information = math.log2(max(total, 2) / min(r["n_entity"], total))
            seen = max(counts.get(r["term"], 0), r["n_both"])
            if information > 0 and (information + math.log2(r["n_both"] / seen)
                                    >= DISCLOSURE * information):
                found.add(r["term"])

    for row in pairs.toLocalIterator():
        if copies is None:
            texts = saved(docs.groupBy(F.xxhash64("text").alias("whole"))
                          .agg(F.count("*").alias("n")))
            total, copies = texts.count(), texts.where("n > 1")
        block.append(row)
        if len(block) == BLOCK_TERMS:
            judge()
            block = []
    if block:
        judge()
    return sorted(found)


def private_spans(docs: DataFrame, terms: list[str] | None = None,
                  masked: bool = False) -> DataFrame:
    """All personal data of every document as ``spans`` (kind, start, end).

    Positions are characters, the end exclusive; spans are ordered by start,
    then by kind.  ``terms`` are the disclosing terms, by default those of
    ``docs``.  With ``masked``, ``clean_text`` is the text with every span
    replaced by its kind in brackets.  A null text has no spans and stays null.
    """
    terms = disclosing_terms(docs) if terms is None else terms
    shared = docs.sparkSession.sparkContext.broadcast(np.sort(_term_hashes(terms)))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = shared.value
        for batch in slices(batches):
            rows = batch.column("text").to_pylist()
            spans = [entity_spans(text or "") for text in rows]
            if len(hashes):
                texts = Texts(batch.column("text"))
                starts, ends, counts = texts.runs(_IN_TERM[texts.data])
                found = span_hashes(texts.running_hash(fold=True), starts, ends)
                at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                hit = np.flatnonzero(hashes[at] == found)
                owner = np.repeat(np.arange(texts.n), counts)[hit]
                chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
                begin = chars[texts.bounds[owner]]
                for i, a, b in zip(owner.tolist(), (chars[starts[hit]] - begin).tolist(),
                                   (chars[ends[hit]] - begin).tolist()):
                    spans[i].append((a, 4, b))
            result = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(s)]
                      for s in spans]
            columns = [batch.column("doc_id"), pa.array(result, span)]
            if masked:
                columns.append(pa.array([mask(t, s) for t, s in zip(rows, spans)], pa.string()))
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "spans", "clean_text"][:len(columns)])

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        find, schema + (", clean_text string" if masked else ""))


def mask(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """The text with its spans generalised to their kinds; overlaps become one."""
    if not text or not spans:
        return text
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every text of ``documents``."""
    found = private_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select(
        "doc_id", *[number(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
