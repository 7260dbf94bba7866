"""Personal data in text by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, plus signs, digits, URL schemes
and identifier cues such as ``token`` or ``account``.  At each anchor a small
deterministic parser expands to the full value and validates it, so the rest of
the text is never tried against a pattern.

Spans are code-point offsets, end exclusive.  Within a kind they never
overlap; spans of different kinds may.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = BASE_KINDS + ("login", "account")  # URLs that carry a login; identifiers and secrets named by a cue
CUES = ("account", "acct", "iban", "passport", "ssn", "password", "passwd", "secret", "token", "api_key", "api-key",
        "apikey", "api key")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@]{1,256}@[^\s/<>\"']++")
_VALUE = re.compile(r"(?:\s?(?:number|no\.?|id|key))?[\s:=#\"']{1,8}([A-Za-z0-9](?:[A-Za-z0-9_-]*[A-Za-z0-9])?)")

#: Identifiers in printed groups: letters and then digits, or digits in several groups, the first of them short.
_GROUPS = re.compile(r"(?:[A-Z]{1,3}[\x20\xA0-][0-9]{2,}(?:[\x20\xA0-][0-9]+)*(?:[\x20\xA0-][A-Z])?"
                     r"|[A-Z]{0,3}[0-9]{1,7}(?:[\x20\xA0-][0-9]+)+)(?![A-Za-z0-9_])")
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL",
    29: "BR EG PS QA UA", 30: "JO KW YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_end(text: str, start: int) -> int | None:
    """Where the IBAN at ``start`` ends, in one piece or in groups; None if its length or checksum is wrong."""
    length = _IBAN_LENGTHS.get(text[start:start + 2].upper())
    if not length:
        return None
    m = re.compile(rf"[A-Za-z]{{2}}(?:[\x20\xA0-]?[A-Za-z0-9]){{{length - 2}}}(?![A-Za-z0-9])").match(text, start)
    if not m:
        return None
    joined = re.sub(r"[\x20\xA0-]", "", m.group())
    return m.end() if int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1 else None


def _account_end(text: str, value: re.Match) -> int | None:
    """Where the identifier that starts with ``value`` ends, or None if it is none."""
    start, end = value.span(1)
    if whole := iban_end(text, start):
        return whole
    m = _GROUPS.match(text, start)
    if m and m.end() > end and sum(c.isdigit() for c in m.group()) >= 5 and sum(c.isalnum() for c in m.group()) >= 6:
        return m.end()
    return end if end - start >= 6 and sum(c.isdigit() for c in value.group(1)) >= 4 else None


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "at")
    automaton.add_word("+", "plus")
    automaton.add_word("://", "scheme")
    for cue in CUES:
        for form in {cue, cue.capitalize(), cue.upper()}:
            automaton.add_word(form, "cue" + str(len(form)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, by start and then kind; null text has none."""
    spans: list[tuple[str, int, int]] = []
    if not text:
        return spans
    free = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended
    for last, anchor in _anchors().iter(text):
        if anchor == "digit":
            if last and "0" <= text[last - 1] <= "9":
                continue  # only the first digit of a run starts a number
            if last >= free["ip"] and (m := _IP.match(text, last)):
                free["ip"] = m.end()
                if all(len(p) <= 3 and int(p or 0) <= 255 for p in (g.lstrip("0") for g in m.groups())):
                    spans.append(("ip", last, m.end()))
            if last >= free["card"] and (m := _CARD.match(text, last)):
                free["card"] = m.end()
                digits = m.group().replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    spans.append(("card", last, m.end()))
        elif anchor == "at":
            if m := _DOMAIN.match(text, last):
                start = last
                while start > free["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < last:
                    spans.append(("email", start, m.end()))
                    free["email"] = m.end()
        elif anchor == "plus":
            if last >= free["phone"] and (m := _PHONE.match(text, last)):
                free["phone"] = m.end()
                if 9 <= sum("0" <= c <= "9" for c in m.group()) <= 15:
                    spans.append(("phone", last, m.end()))
        elif anchor == "scheme":
            start = last - 2
            while start > free["login"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if start < last - 2 and (m := _LOGIN.match(text, last - 2)):
                spans.append(("login", start, m.end()))
                free["login"] = m.end()
        else:
            first = last + 1 - int(anchor[3:])
            if (first == 0 or not text[first - 1].isalnum()) and (m := _VALUE.match(text, last + 1)):
                if m.start(1) >= free["account"] and (end := _account_end(text, m)):
                    spans.append(("account", m.start(1), end))
                    free["account"] = end
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return spans


def redacted(text: str | None) -> str | None:
    """``text`` with each piece of personal data replaced by its kind in brackets; overlapping spans become one."""
    if not text:
        return text
    out, at, covered = [], 0, 0
    for kind, start, end in find_spans(text):
        if start >= covered:
            out += [text[at:start], f"[{kind.upper()}]"]
        covered = at = max(covered, end)
    return "".join(out) + text[at:]


def span_column(text: str | Column) -> Column:
    """The spans of a text column as an array of (kind, start, end); empty for null or empty text."""
    def find(texts: pa.Array) -> pa.Array:
        rows = [find_spans(t) for t in texts.to_pylist()]
        flat = [s for row in rows for s in row]
        ends = pa.array([0, *_running(map(len, rows))], type=pa.int32())
        kinds, starts, stops = (list(c) for c in zip(*flat)) if flat else ([], [], [])
        fields = [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32())]
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["kind", "start", "end"]))
    return F.arrow_udf(find, SPAN_TYPE)(text)


def _running(lengths):
    total = 0
    for n in lengths:
        total += n
        yield total


def redact(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with personal data in ``text_col`` masked; all rows and other columns stay as they are."""
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([redacted(t) for t in texts.to_pylist()], pa.string())
    return df.withColumn(text_col, F.arrow_udf(mask, "string")(F.col(text_col)))


def span_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts and a digest of the base kinds, and all spans as ``kind:start:end`` text."""
    found = docs.select("doc_id", span_column("text").alias("found"))

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"))
