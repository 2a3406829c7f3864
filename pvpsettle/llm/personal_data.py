"""Find personal data and secrets in texts.

One Aho-Corasick pass finds anchors: at-signs, URL schemes, and words that
announce an identifier. A small parser at each anchor settles where the e-mail
address, login or identifier begins and ends. Numbers (network addresses,
payment cards, telephone numbers) are their own anchors. Spans count code
points, the end excluded.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from pvpsettle.llm.texts import map_texts

KINDS = ("email", "ip", "card", "phone", "login", "account", "secret")
BASE_KINDS = KINDS[:4]
# Words before an identifier, in lower case, and the kind of identifier that follows them.
CUES = {
    "account": ("iban", "account", "acct", "passport", "ssn", "tax id"),
    "secret": ("token", "secret", "password", "passwd", "api_key", "api-key", "apikey", "api key"),
}
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:\"'<>]++:[^\s/?#@\"'<>]++(?=@)")
LEAD = r"(?: (?i:is|no\.?|number))?[\"']?\s{0,3}"
VALUE = re.compile(LEAD + r"[:=#]?\s{0,3}[\"']?((?:[A-Z0-9]{2,6} ){1,8}[A-Z0-9]{1,6}\b|(?=[A-Za-z0-9_./+-]{6}))")
# An identifier without spaces, of any length; VALUE only finds where it begins.
RUN = re.compile(r"[A-Za-z0-9_./+-]++")
# After a colon or equals sign a secret needs no digits and can hold most signs.
# An ordinary word there counts too: rather that than leave a password in the text.
ASSIGNED = re.compile(LEAD + r"[:=]{1,2}>?\s{0,3}[\"']?([^\s\"'<>]{5,}[^\s\"'<>,;)\]}])")
FIELDS = ("n_email long, n_ip long, n_card long, n_phone long, n_added long, "
          "base_sha256 string, spans string")


@lru_cache(1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("email", 1))
    automaton.add_word("://", ("login", 3))
    for kind, words in CUES.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def lowered(text: str) -> str:
    """The text with A-Z in lower case; all else, and so every position, stays."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def begins_word(text: str, at: int) -> bool:
    """Whether a word begins at ``at``, also one inside a name such as accessToken."""
    before = text[at - 1 : at]
    return not before.isalnum() or before.islower() and text[at].isupper()


def luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """The spans of each kind, in order, none overlapping another of its kind."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    rejected = 0  # The end of the last run with too few digits; what is left of it has no more.
    for last, (kind, length) in anchors().iter(lowered(text)):
        found, free = spans[kind], spans[kind][-1][1] if spans[kind] else 0
        if kind == "email":
            start = last
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < last and (domain := DOMAIN.match(text, last + 1)):
                found.append((start, domain.end()))
        elif kind == "login":
            if last + 1 >= free and (login := LOGIN.match(text, last + 1)):
                found.append(login.span())
        elif last + 1 >= free and begins_word(text, last + 1 - length):
            value = VALUE.match(text, last + 1)
            if value and len(only_digits(value[1])) >= 4:
                found.append(value.span(1))
            elif kind == "secret" and (assigned := ASSIGNED.match(text, last + 1)):
                found.append(assigned.span(1))
            elif value and value.start(1) >= rejected:
                run = RUN.match(text, value.start(1))
                if len(only_digits(run[0])) >= 4:
                    found.append(run.span())
                else:
                    rejected = run.end()
    spans["ip"] = [x.span() for x in ADDRESS.finditer(text)
                   if all(len(bare := part.lstrip("0")) <= 3 and int(bare or 0) <= 255 for part in x[0].split("."))]
    spans["card"] = [x.span() for x in CARD.finditer(text)
                     if x.end() - x.start() <= 37 and 16 <= len(d := only_digits(x[0])) <= 19 and luhn(d)]
    spans["phone"] = [x.span() for x in PHONE.finditer(text) if 8 <= len(only_digits(x[0])) <= 15]
    return spans


def listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def judge(text: str) -> tuple:
    spans = find_spans(text)
    base = listed(spans, BASE_KINDS)
    return (*(len(spans[kind]) for kind in BASE_KINDS),
            sum(len(spans[kind]) for kind in KINDS[len(BASE_KINDS):]),
            hashlib.sha256(base.encode()).hexdigest(), listed(spans, KINDS))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: the number of spans by kind, and all spans as text.

    ``spans`` lists kind:start:end. A null or empty text has none. Repeated rows
    are searched one by one. Columns other than doc_id and text are ignored.
    """
    return map_texts(docs.select("doc_id", "text"), judge, FIELDS, kind="string")


def mask_personal_data(text: str) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, found in find_spans(text).items() for s, e in found):
        if start >= at:
            out += text[at:start], f"<{kind}>"
        at = max(at, end)
    return "".join([*out, text[at:]])
