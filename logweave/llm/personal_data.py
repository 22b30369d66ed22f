"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds the places where personal data can
be: at-signs, plus signs, digits, address schemes, and words such as "token"
or "iban" that announce an identifier. At each anchor a small parser reads
outwards to the boundaries of the item and checks it. Texts without anchors
cost no more than the pass.
"""

import hashlib
import re
from bisect import bisect_left
from itertools import accumulate

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.corpus import map_texts, read_documents

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
SPACED = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: After "://": a user, perhaps a password, and a host.
LOGIN = re.compile(r"[A-Za-z0-9._~%!$&'*+,;=-]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]{0,15}\Z")
#: Between a cue and its identifier.
SEPARATOR = r"""(?:[ _-]?(?i:no|number|id|key)\b\.?)?["']?\s{0,3}[:=#]?\s{0,3}["']?"""
#: An identifier of at least six characters.
IDENTIFIER = re.compile(SEPARATOR + r"([A-Za-z0-9][A-Za-z0-9_-]{4,}[A-Za-z0-9])")
#: Digits in groups, as account and social security numbers are printed.
GROUPED = re.compile(SEPARATOR + r"([0-9]{2,}(?:[\x20-][0-9]{2,})+)(?![A-Za-z0-9])")
FEWEST_GROUPED_DIGITS = 8
#: An international bank account number, perhaps in groups: country, check digits and the rest.
IBAN = re.compile(SEPARATOR + r"([A-Za-z]{2}[0-9]{2}(?:[\x20-]?[A-Za-z0-9]){11,29})")
#: How many characters it has in each country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
        30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
#: Words that announce an identifier.
CUES = (
    "account", "api_key", "api key", "apikey", "iban", "passport", "passwd", "password", "secret", "ssn",
    "social security", "tax id", "token",
)


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def parse_iban(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The bank account number at ``start``, if it has its country's length and the right check digits."""
    places = [i for i in range(start, end) if text[i].isalnum()][: IBAN_LENGTHS.get(text[start : start + 2].upper(), 0)]
    code = "".join(text[i] for i in places)
    if not code or len(code) < IBAN_LENGTHS[code[:2].upper()] or text[places[-1] + 1 : places[-1] + 2].isalnum():
        return None
    return (start, places[-1] + 1) if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else None


def parse_email(text: str, at: int, after: int) -> tuple[int, int] | None:
    """The address around the at-sign at ``at``; it may not begin before ``after``."""
    start = at
    while start > after and text[start - 1] in LOCAL_PART:
        start -= 1
    host = HOST.match(text, at + 1) if start < at else None
    return (start, host.end()) if host else None


def parse_ips(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Each four numbers of a dotted row are one candidate; all must be at most 255."""
    found, at = [], start
    parts = text[start:end].split(".")
    for i in range(0, len(parts), 4):
        four = parts[i : i + 4]
        length = sum(map(len, four)) + len(four) - 1
        if len(four) == 4 and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
            found.append((at, at + length))
        at += length + 1
    return found


def parse_number(text: str, match: re.Match, fewest: int, most: int, check=None) -> tuple[int, int] | None:
    digits = re.sub(r"[^0-9]", "", match[0])
    valid = fewest <= len(digits) <= most and (check is None or check(digits))
    return match.span() if valid else None


def parse_login(text: str, at: int) -> tuple[int, int] | None:
    """An address that names a user, from its scheme to its host."""
    scheme, rest = SCHEME.search(text, max(0, at - 16), at), LOGIN.match(text, at + 3)
    return (scheme.start(), rest.end()) if scheme and rest else None


def parse_account(text: str, start: int, end: int) -> tuple[int, int] | None:
    """The identifier after a cue word: a bank account number, digits in groups, or a word with two digits at least."""
    if start and text[start - 1].isalnum():
        return None
    if (found := IBAN.match(text, end)) and (span := parse_iban(text, *found.span(1))):
        return span
    grouped, found = GROUPED.match(text, end), IDENTIFIER.match(text, end)
    if grouped and sum(c.isdigit() for c in grouped[1]) >= FEWEST_GROUPED_DIGITS and not (found and found.end() > grouped.end(1)):
        return grouped.span(1)
    return found.span(1) if found and sum(c.isdigit() for c in found[1]) >= 2 else None


def lower_case(text: str) -> str:
    """``text`` in lower case, every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def find_spans():
    """The function that lists a text's spans as (start, kind number, end), in order."""
    anchors = ahocorasick.Automaton()
    for anchor in ("@", "+", "://", *"0123456789"):
        anchors.add_word(anchor, (anchor, 1))
    for cue in CUES:
        anchors.add_word(cue, ("cue", len(cue)))
    anchors.make_automaton()

    def spans(text: str) -> list[tuple[int, int, int]]:
        base, more = [], []
        email_end = ip_end = card_end = 0
        for last, (anchor, length) in anchors.iter(lower_case(text)):
            span = None
            if anchor == "@":
                if span := parse_email(text, last, email_end):
                    email_end = span[1]
                    base.append((span[0], 0, span[1]))
            elif anchor == "+":
                if (found := PHONE.match(text, last)) and (span := parse_number(text, found, 9, 15)):
                    base.append((span[0], 3, span[1]))
            elif anchor == "://":
                if span := parse_login(text, last - 2):
                    more.append((span[0], 4, span[1]))
            elif anchor == "cue":
                if span := parse_account(text, last - length + 1, last + 1):
                    more.append((span[0], 5, span[1]))
            else:
                if last >= ip_end:
                    ip_end = DOTTED.match(text, last).end()
                    base += [(s, 1, e) for s, e in parse_ips(text, last, ip_end)]
                if last >= card_end and (found := SPACED.match(text, last)):
                    card_end = found.end()
                    if span := parse_number(text, found, 12, 19, luhn):
                        base.append((span[0], 2, span[1]))
        held = sorted(base)
        starts, reached = [b[0] for b in held], list(accumulate((b[2] for b in held), max))
        # an account that only begins like other data is dropped, but one that holds them is more than they are
        holds = lambda s, b: s[1] == 5 and s[0] < b[0] and b[2] <= s[2]

        def clear(s: tuple[int, int, int]) -> bool:
            i = bisect_left(starts, s[2])
            while i and reached[i - 1] > s[0]:  # only spans around this place
                i -= 1
                if held[i][2] > s[0] and not holds(s, held[i]):
                    return False
            return True

        return sorted(held + [s for s in more if clear(s)])

    return spans


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def report_spans():
    spans_of = find_spans()

    def report(text: str | None) -> tuple:
        spans = spans_of(text or "")
        base = [s for s in spans if s[1] < len(BASE_KINDS)]
        counts = [sum(s[1] == kind for s in base) for kind in range(len(BASE_KINDS))]
        return *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)

    return report


def hide_spans():
    spans_of = find_spans()

    def hide(text: str | None) -> tuple:
        out, at = [], 0
        for start, kind, end in spans_of(text or ""):
            if end > at:
                out += [text[at : max(at, start)], f"<{KINDS[kind]}>"]
                at = end
        return (None if text is None else "".join(out) + text[at:],)

    return hide


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts per kind, spans (kind:start:end in code points) and their checksum, per row of ``docs``.

    Null and empty texts have no spans. Very long texts are read whole, in time
    that grows with their length. An empty table gives no rows.
    """
    fields = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return map_texts(docs, report_spans, fields)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and the text with every span replaced by its kind, such as ``<email>``; null stays null."""
    return map_texts(docs, hide_spans, "text string")


def scan_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data of every document."""
    return find_personal_data(read_documents(spark, tables_dir)).withColumn(
        "n_spans", F.when(F.col("spans") == "", 0).otherwise(F.size(F.split("spans", ",")))
    )
