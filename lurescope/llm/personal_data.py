"""Personal data in texts: strict patterns first, then what stands where they stand.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone
numbers.  These finds are the seeds: the words around them make lexical
patterns ("call _ for").  Looser candidates, such as a phone number without its
country code, are accepted where the patterns around them have proved
reliable.  Reliability flows back and forth over the graph of patterns and
instances until it settles, all of it in Spark.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import Scratch
from .texts import in_slices, over_documents

KINDS = ["email", "ip", "card", "phone"]
RELIABLE = 0.6  # what a candidate's patterns must reach on average
DOUBT = 0.02  # doubtful instances that a pattern gets for each of its own, besides one
SETTLED = 1e-3  # how far a score may be from its final value

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELT_AT = re.compile(r" ?[(\[] ?at ?[)\]] ?([A-Za-z0-9-]+(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]+)+)")
_SPELT_AT_ENDS = ("at)", "at]", "at )", "at ]")  # every match of _SPELT_AT has one of them
_NUMBER = re.compile(r"(?<![0-9A-Za-z])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9A-Za-z])")
_DIGITS = re.compile(r"[0-9]")
_CONTEXT = 60  # code points on either side in which the neighbouring words are sought

Span = tuple[int, int, int]  # kind, start, end (code points, end exclusive)


def _luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str, at: re.Pattern, start_of_domain: int):
    """Addresses around each mark that ``at`` finds: as much before it as fits, back to the last address."""
    free = 0
    for mark in at.finditer(text):
        if mark.start() < free:
            continue
        before = text[free : mark.start()]
        start = free + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, mark.end()) if start_of_domain else mark
        if start < mark.start() and domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = mark.end() if start_of_domain else free


_AT = re.compile("@")


def strict_spans(text: str) -> list[Span]:
    """Finds of the strict patterns, by kind and start; a match that fails its check is dropped."""
    spans = [(0, *found) for found in _emails(text, _AT, 1)] if "@" in text else []
    if not _DIGITS.search(text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_DIGITS.findall(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def loose_spans(text: str, strict: list[Span]) -> list[Span]:
    """Candidates that touch no strict find, once for each kind that they could be."""
    found = [(0, *span) for span in _emails(text, _SPELT_AT, 0)] if any(end in text for end in _SPELT_AT_ENDS) else []
    for m in _NUMBER.finditer(text):
        n = len(_DIGITS.findall(m[0]))
        found += [(kind, *m.span()) for kind, least, most in ((2, 13, 19), (3, 7, 15)) if least <= n <= most]
    taken = sorted((start, end) for _, start, end in strict)
    free, at = [], 0
    for span in sorted(found, key=lambda s: s[1]):
        while at < len(taken) and taken[at][1] <= span[1]:
            at += 1
        if at == len(taken) or taken[at][0] >= span[2]:
            free.append(span)
    return free


def _patterns(text: str, start: int, end: int) -> list[str]:
    """The words around a span: one on either side, and two before it; digits count as 0."""
    before = ["^", "^", *text[max(0, start - _CONTEXT) : start].lower().split()][-2:]
    after = (text[end : end + _CONTEXT].lower().split() or ["$"])[0]
    return [_DIGITS.sub("0", p) for p in (f"{before[1]} _ {after}", f"{before[0]} {before[1]} _")]


def _mentions(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    span = "kind:int,start:int,end:int"

    def rows(documents):
        for value, key in documents:
            value = value or ""
            strict = strict_spans(value)
            loose = loose_spans(value, strict)
            mentions = [
                {"kind": k, "start": a, "end": b, "seed": i < len(strict), "instance": value[a:b].lower(), "patterns": _patterns(value, a, b)}
                for i, (k, a, b) in enumerate(strict + loose)
            ]
            yield key, [dict(zip(("kind", "start", "end"), s)) for s in strict], mentions

    schema = (
        f"`{doc_id}` {dict(documents.dtypes)[doc_id]}, base array<struct<{span}>>, "
        f"mentions array<struct<{span},seed:boolean,instance:string,patterns:array<string>>>"
    )
    return over_documents(documents, [text, doc_id], schema, rows)


def _reliable_candidates(scratch: Scratch, mentions: DataFrame) -> DataFrame:
    """``kind, instance`` of the candidates whose patterns are reliable for the kind.

    An edge joins a pattern and an instance for one kind.  Seeds have a fixed
    score: 1 for their own kind, 0 for the others.  A pattern's score is the
    mean of its instances', with doubtful ones (score 0) added; a candidate's is
    the mean of its patterns'.  As doubt grows with the pattern, a few stray
    seeds don't vouch for a crowd of look-alikes.
    """
    kinds = F.when(F.col("seed"), F.array(*map(F.lit, range(len(KINDS))))).otherwise(F.array("kind"))
    edges = scratch.keep(
        mentions.select("seed", "instance", F.col("kind").alias("own"), F.explode(kinds).alias("kind"), "patterns")
        .select("kind", "instance", F.when(F.col("seed"), (F.col("own") == F.col("kind")).cast("double")).alias("fixed"), F.explode("patterns").alias("pattern"))
        .groupBy("kind", "pattern", "instance")
        .agg(F.max("fixed").alias("fixed"))
    )
    patterns = edges.groupBy("kind", "pattern").agg(
        F.coalesce(F.sum("fixed"), F.lit(0.0)).alias("known"), (1 / (F.count("*") * (1 + DOUBT) + 1)).alias("weight")
    )
    links = scratch.keep(edges.where(F.col("fixed").isNull()).drop("fixed").join(patterns, ["kind", "pattern"]))
    return _settled_scores(scratch, links).where(F.round("found", 3) >= RELIABLE)


def _settled_scores(scratch: Scratch, links: DataFrame) -> DataFrame:
    """``kind, instance, found``: the scores at which all candidates agree with their patterns.

    They solve a symmetric system of linear equations, here by conjugate
    gradients: passing scores on round by round ends at the same values, but
    takes ever longer the fewer seeds a pattern has.
    """
    state = links.groupBy("kind", "instance").agg(F.count("*").alias("degree"), F.sum(F.col("known") * F.col("weight")).alias("rest"))
    state = scratch.keep(state.withColumn("found", F.lit(0.0)).withColumn("step", F.lit(0.0)))
    before = None
    while True:
        off = F.col("rest") / F.col("degree")
        size, most = state.agg(F.sum(F.col("rest") * off), F.max(F.abs(off))).first()
        # Doubt bounds how far a score can be off, given what its equation lacks.
        if not most or most * (1 + DOUBT) / DOUBT <= SETTLED:
            return state.select("kind", "instance", "found")
        state = state.withColumn("step", off + F.col("step") * (size / before if before else 0.0))
        passed = links.join(state.select("kind", "instance", "step"), ["kind", "instance"])
        pulls = passed.groupBy("kind", "pattern").agg((F.sum("step") * F.first("weight")).alias("pull"))
        back = links.join(pulls, ["kind", "pattern"]).groupBy("kind", "instance").agg(F.sum("pull").alias("back"))
        change = F.col("degree") * F.col("step") - F.col("back")
        moved = scratch.keep(state.join(back, ["kind", "instance"]).withColumn("change", change).drop("back"))
        length = size / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = moved.select(
            "kind", "instance", "degree", (F.col("rest") - length * F.col("change")).alias("rest"),
            (F.col("found") + length * F.col("step")).alias("found"), "step",
        )
        before = size


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``base`` has the strict finds, ``found`` what the patterns around them add.

    Both are arrays of kind (place in ``KINDS``), start and end, in that order;
    empty where there is nothing, as for a null text.  Repeated rows and ids
    each keep their own row.
    """
    scratch = Scratch(documents.sparkSession, "personal_data")
    marked = scratch.keep(_mentions(documents, doc_id, text).withColumn("_row", F.monotonically_increasing_id()))
    mentions = marked.select("_row", F.explode("mentions").alias("m")).select("_row", "m.*")
    accepted = mentions.where(~F.col("seed")).join(_reliable_candidates(scratch, mentions), ["kind", "instance"])
    # A number that passes for two kinds goes to the one whose patterns are surer.
    one_kind = accepted.groupBy("_row", "start", "end").agg(F.max_by("kind", F.struct("found", "kind")).alias("kind"))
    found = one_kind.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("found"))
    nothing = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return marked.join(found, "_row", "left").select(doc_id, "base", F.coalesce("found", nothing).alias("found"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with each find replaced by its kind in brackets, such as ``[EMAIL]``.

    Ids are taken to be unique.  Only texts with finds change; where finds
    overlap, they are masked as one, under the kind of the first.
    """
    scratch = Scratch(documents.sparkSession, "masking")
    added = find_personal_data(documents, doc_id, text).where(F.size("found") > 0)
    # Few texts have more than the strict finds, which are quicker found again than joined.
    added = scratch.keep(added.select(F.col(doc_id).alias("_masked_id"), span_text(F.col("found")).alias("_masked_spans")))
    joined = documents.join(added, documents[doc_id].eqNullSafe(added["_masked_id"]), "left").drop("_masked_id")

    @F.arrow_udf("string")
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array((_masked(*both) for both in in_slices(texts, found)), pa.string())

    return joined.withColumn(text, masked(text, "_masked_spans")).drop("_masked_spans")


def _masked(text: str | None, found: str | None) -> str | None:
    if text is None:
        return None
    spans = strict_spans(text)
    for item in found.split(",") if found else ():
        kind, start, end = item.split(":")
        spans.append((KINDS.index(kind), int(start), int(end)))
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
