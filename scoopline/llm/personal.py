"""Personal data in texts: patterns propose, checksums confirm, nearby words weigh."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from scoopline.llm.rows import add_columns

KINDS = ["email", "ip", "card", "phone", "iban", "national_id"]
ACCEPTED = 0.5
NEAR = 40

_LOCAL, _DOMAIN = r"[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_EMAIL_HERE = re.compile(f"{_LOCAL}++{_DOMAIN}")
_EMAIL = re.compile(f"(?<!{_LOCAL}){_LOCAL}++{_DOMAIN}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_GROUPED_PHONE = re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_WORDS = {  # nearby words that speak for each kind
    "card": re.compile(r"card|visa|credit|debit|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|mobile|call|fax|telefon|tel\b|tel[eé]fono|t[eé]l[eé]phone", re.I),
    "iban": re.compile(r"iban|account|bank|konto|cuenta|compte", re.I),
    "national_id": re.compile(r"ssn|social security|taxpayer|national id", re.I),
}


def luhn(digits: str) -> bool:
    """Whether a card number's last digit fits the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number's two check digits fit the rest."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[re.Match]:
    """Leftmost matches one after the other; each run of characters is read once."""
    at = 0
    while found := (_EMAIL_HERE.match(text, at) if at else None) or _EMAIL.search(text, at):
        yield found
        at = found.end()


def _certain(text: str) -> Iterator[tuple[str, int, int, float]]:
    """What its form and checksum suffice to prove."""
    if "@" in text:
        for m in _emails(text):
            yield "email", m.start(), m.end(), 1.0
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            yield "ip", m.start(), m.end(), 1.0
    for m in _DIGITS.finditer(text):
        digits = _only_digits(m[0]) if len(m[0]) < 40 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end(), 1.0
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                yield "phone", m.start(), m.end(), 1.0


def _cards_among_digits(run: str) -> Iterator[tuple[int, int, float]]:
    """Card numbers that other numbers stand next to, each made of whole groups of digits.

    Groups that fit at several places are first read as numbers side by side;
    others are added only where they cover digits not covered yet. Groups
    shorter than cards have them weigh less, as in dates and phone numbers.
    """
    groups, fits, covered = list(re.finditer("[0-9]+", run)), [], set()
    for first in range(len(groups)):
        digits = ""
        for last in range(first, len(groups)):
            digits += groups[last][0]
            if len(digits) > 19:
                break
            if len(digits) >= 14 and luhn(digits):
                fits.append((first, last))
    for apart in (True, False):
        for first, last in fits:
            own = set(range(first, last + 1))
            if own.isdisjoint(covered) if apart else own - covered:
                covered |= own
                sizes = [len(group[0]) for group in groups[first:last + 1]]
                usual = min(sizes[:-1], default=4) >= 4 and sizes[-1] >= 3
                yield groups[first].start(), groups[last].end(), 0.6 if usual else 0.3


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, without the words or numbers after them that look like further groups."""
    at = 0
    while m := _IBAN.search(text, at):
        part, at = m[0], m.start() + 4
        while len(plain := part.replace(" ", "")) >= 15:
            if len(plain) <= 34 and mod97(part):
                at = m.start() + len(part)
                yield m.start(), at
                break
            part = part.rpartition(" ")[0]


def _proposed(text: str) -> Iterator[tuple[str, int, int, float]]:
    """Weaker candidates with the score of their form alone."""
    accounts = list(_ibans(text))
    for start, end in accounts:
        yield "iban", start, end, 0.7
    for m in _DIGITS.finditer(text):
        if len(m[0]) > 14:
            for start, end, score in _cards_among_digits(m[0]):
                if not _overlaps(accounts, m.start() + start, m.start() + end):
                    yield "card", m.start() + start, m.start() + end, score
    for kind, pattern in (("phone", _GROUPED_PHONE), ("national_id", _NATIONAL_ID)):
        for m in pattern.finditer(text):
            yield kind, m.start(), m.end(), 0.3


def find_spans(text: str) -> list[tuple[str, int, int, float, bool]]:
    """Spans (kind, start, end, score, certain) in code points, by start and kind.

    Candidates that overlap a certain span are dropped. The score of the
    others rises when a word for their kind stands near; those that reach
    ``ACCEPTED`` are returned.
    """
    if "@" not in text and not re.search("[0-9]", text):
        return []
    found = [(*span, True) for span in _certain(text)]
    taken = _merged((start, end) for _, start, end, _, _ in found)
    for kind, start, end, score in sorted(_proposed(text), key=lambda s: s[1]) if re.search("[0-9]", text) else ():
        near = text[max(0, start - NEAR):start] + " " + text[end:end + NEAR]
        score += 0.3 if _WORDS[kind].search(near) else 0.0
        if score >= ACCEPTED and not _overlaps(taken, start, end):
            found.append((kind, start, end, score, False))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches of text in order, without overlaps."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _overlaps(taken: list[tuple[int, int]], start: int, end: int) -> bool:
    """Whether a span overlaps one of some spans that are in order and apart."""
    before = bisect_left(taken, (end,))
    return before > 0 and taken[before - 1][1] > start


def mask(text: str, spans: list[tuple[str, int, int, float, bool]]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end, _, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()),
                  ("certain", pa.bool_())])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add two columns to ``docs``: ``spans`` found in the text, and ``masked``, the text without them.

    A span has kind, start and end (code points, end exclusive), score, and
    ``certain``, which is true if its form and checksum alone decide. Null
    texts have no spans and stay null. Every row is judged by itself, so
    repeated rows and all other columns pass through. Columns of ``docs``
    named spans or masked are replaced.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        texts = texts.to_pylist()
        spans = [find_spans(t) if t else [] for t in texts]
        masked = [mask(t, s) if s else t for t, s in zip(texts, spans)]
        rows = [[dict(zip(SPAN.names, s)) for s in found] for found in spans]
        return [pa.array(rows, pa.list_(SPAN)), pa.array(masked, pa.string())]

    return add_columns(docs, text, "spans array<struct<kind:string,start:int,end:int,score:double,certain:boolean>>, "
                                   "masked string", compute)
