"""Personal data in texts: fixed formats plus identifiers found by bootstrapped context patterns.

E-mail addresses, IP addresses, payment cards and phone numbers have formats of
their own.  Other identifiers, such as account names or access tokens, do not;
what gives them away is the cue before them (``token =``, ``user:``).

Seeds are the fixed formats and strings too irregular to be words.  They vote
for the cues they stand after, and the cues vote for all other strings that
they introduce.  Spark passes these votes over the graph of cues and strings
for a few rounds, and the cues that end up trusted mark whatever they introduce.
"""

from __future__ import annotations

import re
import string

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxrates.llm.storage import materialize

KINDS = ("email", "ip", "card", "phone")
LEARNED = "identifier"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

#: A cue word, a sign that introduces a value, and the value.
_CUE = re.compile(r"([^\W\d_][\w-]{1,30})(\s{0,2}[:=#]\s{0,2}[\"']?)([^\s\"'<>,;()\[\]{}]{6,}+)")
#: Long and mixed, as only generated strings are.
_IRREGULAR = re.compile(r"(?=[^0-9]*[0-9][^0-9]*[0-9])(?=.*[A-Za-z])[A-Za-z0-9_+/=-]{16,}")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """(start, end) of e-mail addresses, each found from its @ outwards, so that long words cost no more than others."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        # Neither a part of the address before nor an earlier @ belongs to this one.
        before = text[max(free, text.rfind("@", free, m.start()) + 1) : m.start()]
        name = len(before) - len(before.rstrip(_MAILBOX))
        if name:
            found.append((m.start() - name, m.end()))
            free = m.end()
        else:
            free = m.start() + 1
    return found


def fixed_formats(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all matches, kinds in the order of KINDS; kinds may overlap each other."""
    found = []
    if "@" in text:
        found += [("email", *span) for span in emails(text)]
    if _DIGIT.search(text):
        if "." in text:
            found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_byte(p) for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = re.sub("[^0-9]", "", m[0])
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    found.append(("card", *m.span()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append(("phone", *m.span()))
    return found


def _byte(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255


def cued(text: str, fixed: list[tuple[str, int, int]]) -> list[tuple[str, str, bool, int, int]]:
    """(cue, string, is seed, start, end) of every string that a cue introduces.

    What a string has before, between and after fixed formats follows as strings of their own.
    """
    found = []
    if ":" in text or "=" in text or "#" in text:
        for m in _CUE.finditer(text):
            start, end = m.span(3)
            end -= len(m[3]) - len(m[3].rstrip(".:!?"))
            value = text[start:end]
            known = [(a, b) for _, a, b in fixed if a < end and start < b]
            if len(value) >= 6 and not value.startswith("//"):
                cue = f"{m[1].lower()}{m[2].strip()[:1]}"
                found.append((cue, value, bool(known) or _IRREGULAR.fullmatch(value) is not None, start, end))
                at = start
                for a, b in sorted([*known, (end, end)]) if known else []:
                    if a - at >= 6:
                        found.append((cue, text[at:a], _IRREGULAR.fullmatch(text[at:a]) is not None, at, a))
                    at = max(at, b)
    return found


def scan(text: Column) -> Column:
    """struct<fixed, cued> of a text column, in one pass over each whole text."""

    @F.pandas_udf(f"fixed {SPANS}, cued array<struct<cue:string,value:string,seed:boolean,start:int,end:int>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            t = t if isinstance(t, str) else ""
            fixed = fixed_formats(t)
            rows.append(
                (
                    [dict(zip(("kind", "start", "end"), x, strict=True)) for x in fixed],
                    [dict(zip(("cue", "value", "seed", "start", "end"), x, strict=True)) for x in cued(t, fixed)],
                )
            )
        return pd.DataFrame(rows, columns=["fixed", "cued"])

    return scanned(text)


def trusted_cues(strings: DataFrame, rounds: int = 3, least_seeds: int = 3, least_trust: float = 0.6) -> DataFrame:
    """Cues of ``strings`` (cue, value, seed) whose strings are mostly identifiers.

    A cue's trust is the mean score of its different strings, with one doubtful
    string added; a string that is no seed scores as its most trusted cue does.
    """
    edges = materialize(
        strings.groupBy("cue", F.xxhash64("value").alias("value")).agg(F.max("seed").alias("seed")), "cue-strings"
    )
    scores = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(rounds):
        cues = scores.groupBy("cue").agg(
            (F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust"), F.sum(F.col("seed").cast("int")).alias("seeds")
        )
        cues = materialize(cues, "cue-trust")
        best = materialize(edges.join(cues, "cue").groupBy("value").agg(F.max("trust").alias("trust")), "string-trust")
        scores = edges.join(best, "value").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.col("trust")))
    return cues.where((F.col("seeds") >= least_seeds) & (F.col("trust") >= least_trust)).select("cue")


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, fixed, learned) spans of every document of ``docs`` (doc_id, text).

    ``fixed`` holds the spans of the fixed formats; ``learned`` those after
    trusted cues that touch no fixed one, by start.  Offsets count characters,
    ends are exclusive.  Null and empty texts and texts without personal data
    have empty lists; an empty table gives no rows.  Rows that repeat a doc_id
    or have none are searched each on its own.
    """
    scanned = docs.select("doc_id", scan(F.col("text")).alias("s")).select("doc_id", "s.*")
    scanned = scanned.withColumn("_row", F.monotonically_increasing_id())
    found = materialize(scanned, "personal-data")
    strings = found.where(F.size("cued") > 0).select("_row", "fixed", F.explode("cued").alias("c"))
    cues = trusted_cues(strings.select("c.cue", "c.value", "c.seed"))
    touches = F.exists("fixed", lambda x: (x["start"] < F.col("c.end")) & (x["end"] > F.col("c.start")))
    fresh = strings.where(~touches).select("_row", "c.cue", "c.start", "c.end").join(materialize(cues, "cues"), "cue")
    span = F.struct("start", "end")
    by_doc = fresh.groupBy("_row").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    learned = F.transform(
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")),
        lambda x: F.struct(F.lit(LEARNED).alias("kind"), x["start"].alias("start"), x["end"].alias("end")),
    )
    return found.select("_row", "doc_id", "fixed").join(by_doc, "_row", "left").select("doc_id", "fixed", learned.alias("learned"))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-separated."""
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans become one."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for t, own in zip(texts, found, strict=True):
            if own is not None and len(own) and isinstance(t, str):
                parts, at = [], 0
                for s in sorted(own, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= at:
                        parts += [t[at : s["start"]], f"[{s['kind'].upper()}]"]
                    at = max(at, s["end"])
                t = "".join([*parts, t[at:]])
            out.append(t if isinstance(t, str) else None)
        return pd.Series(out, dtype="object")

    return redacted(text, spans)
