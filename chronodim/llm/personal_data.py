"""Personal data in texts: patterns, and the terms beside them that give the same person away.

Patterns find mail addresses, IP addresses, card and phone numbers. Removing them is not enough
when a word of the same text occurs almost nowhere else: whoever knows the word knows the person. So
the corpus tells how much each term reveals. A term ``t`` carries the pointwise mutual
information ``log(n_et * N / (n_e * n_t))`` about an entity ``e``, which reaches the entity's own
information ``log(N / n_e)`` when ``t`` never occurs without it. Counts are of whole texts. Terms
above a set share of that are sensitive too, also those of a person who occurs once: they are
replaced by their class or removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronodim.llm.spans import Rule, Span, matches
from chronodim.llm.storage import stored
from chronodim.llm.texts import map_texts, text_slices, words_of

KINDS = ("email", "ip", "card", "phone", "term")
# Texts that are taken to hold a term without the entity, unseen: one meeting proves less than many.
UNSEEN = 1
# Share of an entity's information from which a term discloses it.
DISCLOSURE = 0.75
# Bits of the filter that limits term counting to terms seen beside an entity.
FILTER_BITS = 1 << 24

#: By byte: ASCII but letters and digits. TERM finds the same runs in a decoded text.
NO_TERM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
TERM = regex.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The regex module takes time in proportion to the whole text for each match that starts at an offset.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
SPAN_TYPE = "array<struct<start: int, kind: int, end: int>>"


def _emails(text: str) -> Iterator[Span]:
    """``[A-Za-z0-9._%+-]+@`` and a domain, from each @ outwards: linear on any text."""
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield Span(start, "email", domain.end())
            past = domain.end()
        at = text.find("@", max(at + 1, past))


def _digits(match: regex.Match) -> list[int]:
    return [int(c) for c in match[0] if c.isdigit()]


def _is_card(match: regex.Match) -> bool:
    """14 to 19 digits whose Luhn sum ends in 0."""
    digits = _digits(match)[::-1]
    doubled = (sum(divmod(2 * d, 10)) for d in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


NUMBERS = (
    Rule("ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
         lambda m: all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))),
    Rule("card", regex.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"), _is_card),
    Rule("phone", regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 10 <= len(_digits(m)) <= 15),
)


def find_personal_data(text: str) -> list[Span]:
    """Spans of the patterns, by start and then in the order of ``KINDS``."""
    found = [*_emails(text), *matches(NUMBERS, text)]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def _terms(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Start and end of the terms outside ``spans``."""
    terms = np.array([m.span() for m in TERM.finditer(text)], np.int64).reshape(-1, 2)
    inside = np.zeros(len(terms), bool)
    for span in spans:
        inside[np.searchsorted(terms[:, 1], span.start, "right"):np.searchsorted(terms[:, 0], span.end)] = True
    return terms[~inside].tolist()


def _hashes(strings: list[str], separators: np.ndarray) -> np.ndarray:
    return words_of(pa.array(strings, pa.string()), lower=True, separators=separators).hash.view(np.int64)


def _scan(texts: pa.Array) -> dict[str, object]:
    base, entities, terms = [], [], []
    nothing = np.zeros(256, bool)
    for text in texts.to_pylist():
        spans = find_personal_data(text)
        base.append([{"start": s.start, "kind": KINDS.index(s.kind), "end": s.end} for s in spans])
        entities.append(sorted(set(_hashes([text[s.start:s.end] for s in spans], nothing).tolist())))
        places: dict[int, list[dict[str, int]]] = {}
        if spans and (found := _terms(text, spans)):
            for term, (start, end) in zip(_hashes([text[a:b] for a, b in found], NO_TERM).tolist(), found):
                places.setdefault(term, []).append({"start": start, "kind": KINDS.index("term"), "end": end})
        terms.append([{"term": t, "places": p} for t, p in places.items()])
    return {"base": base, "entities": entities, "terms": terms}


def _documents_with(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``term, n_term``: how many texts hold each term that passes the filter ``wanted``."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for texts in (batch.column(0) for batch in batches):
            for start, stop in text_slices(texts):
                words = words_of(texts.slice(start, stop - start), lower=True, separators=NO_TERM)
                place = (words.hash % np.uint64(FILTER_BITS)).astype(np.int64)
                hit = np.flatnonzero(bits[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                text = np.searchsorted(words.first, hit, "right")
                pairs = np.unique(np.stack([words.hash[hit], text.astype(np.uint64)]), axis=1)
                term, n = np.unique(pairs[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(n)], ["term", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_term")))


def _filter_of(terms: DataFrame) -> np.ndarray:
    """A bit for each term hash modulo ``FILTER_BITS``; its size is fixed however many terms."""
    place = F.pmod(F.conv(F.hex("term"), 16, 10).cast("decimal(20,0)"), F.lit(FILTER_BITS)).cast("long")
    slots = (terms.select(place.alias("place"))
             .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for slot in slots:  # bucket k holds places (k - 1) * 32768 + 1 to k * 32768, bit 0 first
        part = np.unpackbits(np.frombuffer(slot.bits, np.uint8), bitorder="little")
        on = np.flatnonzero(part) + (slot.bucket - 1) * 32768 + 1
        np.bitwise_or.at(bits, on >> 3, (1 << (on & 7)).astype(np.uint8))
    return bits


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``row, term``: terms that tell an entity of their text, from the whole corpus' counts."""
    seen = found.select("row", F.explode("entities").alias("entity")).distinct()
    # Entities of the same texts have the same counts with every term, so they are taken as one.
    texts = seen.groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor(F.xxhash64("row")).alias("a"),
                                       F.bit_xor(F.xxhash64(F.lit(1), "row")).alias("b"))
    groups = stored(seen.join(texts, "entity").select("row", F.xxhash64("n_entity", "a", "b").alias("entity"),
                                                      "n_entity").distinct(), "text-entities")
    both = found.select("row", F.explode("terms.term").alias("term")).distinct().join(groups, "row")
    pairs = stored(both.groupBy("entity", "term").agg(F.count("*").alias("n_both"), F.first("n_entity").alias("n_entity")),
                   "entity-terms")
    terms = _documents_with(docs, _filter_of(pairs.select("term").distinct()))
    n = F.lit(float(docs.count()))
    shared = F.log(F.col("n_both") * n / (F.col("n_entity") * (F.greatest("n_term", "n_both") + UNSEEN)))
    own = F.log(n / F.col("n_entity"))
    told = stored(pairs.join(terms, "term").where((own > 0) & (shared >= DISCLOSURE * own)).select("entity", "term"),
                  "disclosing-terms")
    return both.join(told, ["entity", "term"]).select("row", "term").distinct()


def personal_spans(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id, text``) with its sensitive spans.

    Returns ``doc_id, row, base, spans``. Both lists hold ``start, kind, end`` in code points, end
    exclusive, ``kind`` as an index of ``KINDS``; ``base`` has the patterns' spans alone. ``row`` is
    a hash of id and text. NULL and empty texts have no spans.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = stored(map_texts(keyed, _scan, f"base {SPAN_TYPE}, entities array<long>, "
                             f"terms array<struct<term: long, places: {SPAN_TYPE}>>",
                             keep=("doc_id", "row")), "personal-data")
    extra = (found.select("row", F.inline("terms")).join(disclosing_terms(docs, found), ["row", "term"])
             .groupBy("row").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("extra")))
    every = F.sort_array(F.concat("base", F.coalesce("extra", F.array().cast(SPAN_TYPE))))
    return found.join(extra, "row", "left").select("doc_id", "row", "base", every.alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: str | None, spans: list | None) -> str | None:
    """``text`` with entities named by kind, and revealing terms generalised or removed."""
    if not text or not spans:
        return text
    out, at = [], 0
    for start, kind, end in spans:
        if start < at:
            continue
        term = text[start:end]
        general = ("<number>" if term[0].isdigit() else "<name>" if term[0].isupper() else "")
        out += [text[at:start], general if KINDS[kind] == "term" else f"<{KINDS[kind]}>"]
        at = end
    return "".join([*out, text[at:]])


def sanitised_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every sensitive span of ``text`` replaced; NULL texts stay NULL."""
    spans = personal_spans(docs).where(F.size("spans") > 0).select(
        F.col("row").alias("_row"), F.col("spans").alias("_spans"))
    redact = F.udf(redacted, "string")
    marked = (docs.withColumn("_key", F.xxhash64("doc_id", "text"))
              .join(spans.dropDuplicates(["_row"]), F.col("_key") == F.col("_row"), "left"))
    return marked.withColumn("text", redact("text", "_spans")).select(*docs.columns)
