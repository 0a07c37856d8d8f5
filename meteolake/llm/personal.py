"""Find personal data by anchor expansion.

An Aho-Corasick automaton finds the few characters and words that personal data cannot do
without: at-signs, plus signs, digits, ``://`` and cue words for accounts. From each anchor a
small parser walks to the boundaries and validates what it found. Text without anchors costs
one pass.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import small_batches

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?:\s?(?:number|no|nr))?[.:#= ]{1,3}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"[^\s/@:?#]{1,128}:[^\s/@?#]{1,128}(?=@)")
_CUES = ("iban", "IBAN", "ssn", "SSN", "account", "Account", "passport", "Passport")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        found.add_word(anchor, anchor if not anchor.isdigit() else "0")
    for cue in _CUES:
        found.add_word(cue, "cue")
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, by start, then kind; ends exclusive.

    Spans of a kind never overlap: each begins where the one before has ended, or later.
    Matches that fail their check are dropped without another attempt inside them.
    """
    spans = []
    done = dict.fromkeys(KINDS, 0)

    def take(kind, start, end, valid):
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    for at, anchor in anchors.iter(text):
        if anchor == "0":
            if at and "0" <= text[at - 1] <= "9":
                continue
            if at >= done["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.groups()))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = _digits(m[0]) if m.end() - at < 40 else ""
                take("card", at, m.end(), 14 <= len(digits) <= 19 and passes_luhn(digits))
        elif anchor == "@":
            m = _DOMAIN.match(text, at + 1)
            start = at
            while m and start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                take("email", start, m.end(), True)
        elif anchor == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= len(_digits(m[0])) <= 15)
        elif anchor == "://":
            if at >= done["login"] and (m := _LOGIN.match(text, at + 1)):
                take("login", m.start(), m.end(), True)
        elif at >= done["account"] and (m := _ACCOUNT.match(text, at + 1)):
            take("account", m.start(1), m.end(1), len(_digits(m[1])) >= 6)
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_data(text: Column) -> Column:
    """Spans of personal data in a text column, in code points; empty for null and empty text."""
    kept = {}

    @F.pandas_udf(SPANS)
    def find(texts):
        anchors = kept.get("anchors") or kept.setdefault("anchors", _automaton())
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t, anchors)]
                         if t else [])

    return find(text)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with personal data replaced by its kind (``[EMAIL]``).

    Overlapping spans become one mark, named for the first. Null texts stay null.
    """
    small_batches(docs.sparkSession)
    kept = {}

    @F.pandas_udf("string")
    def mask(texts):
        anchors = kept.get("anchors") or kept.setdefault("anchors", _automaton())

        def clean(text):
            if not text:
                return text
            out, end = [], 0
            for kind, a, b in find_spans(text, anchors):
                if a >= end:
                    out += [text[end:a], f"[{kind.upper()}]"]
                end = max(end, b)
            return "".join([*out, text[end:]])
        return texts.map(clean)

    return docs.withColumn(text_column, mask(F.col(text_column)))
