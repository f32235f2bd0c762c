"""Personal data in texts, found from anchors.

One Aho-Corasick pass over a text finds the signs and cue words that personal data cannot do without: an at-sign, a
plus before a number, digits, address schemes, and words like "account". At each anchor a small parser expands to
both sides as far as its kind of datum allows, and checks what it got. Text without anchors is never looked at.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm.texts import per_text, read_documents

#: In the order in which kinds that start together are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")

_SCHEMES = ("http://", "https://", "ftp://", "mailto:")
_CUES = ("account", "acct", "iban", "passport", "ssn", "customer id", "user id", "konto", "cuenta", "compte")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT_RUN = re.compile(r"[0-9 .-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[^\s<>\"']+")
#: Addresses that name a person: a login before the host, or a home or profile folder.
_PERSONAL = re.compile(r"//[^/@\s]+@|/(?:~|@|users?/|people/|profiles?/|in/)[^/\s]|^(?i:mailto):[^@\s]+@")
_ACCOUNT = re.compile(r"(?:[ \t]*(?i:no\.?|number|nr\.?|id))?[ \t]*[:#=]?[ \t]*([A-Z]{0,4}[0-9](?:[ -]?[A-Z0-9]){4,33})(?![A-Za-z0-9])")

#: Country, check digits and account; the whole is 1 modulo 97.
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")
_YEARS = re.compile(r"(?:19|20)[0-9]{2}(?:[ -](?:19|20)[0-9]{2})*")


@functools.cache
def anchors() -> ahocorasick.Automaton:
    """What to look for in a text in lower case."""
    automaton = ahocorasick.Automaton()
    for sign, kind in (("@", "email"), ("+", "phone"), *((d, "digits") for d in "0123456789")):
        automaton.add_word(sign, (kind, 1))
    for word in _SCHEMES:
        automaton.add_word(word, ("address", len(word)))
    for cue in _CUES:
        automaton.add_word(cue, ("account", len(cue)))
    automaton.make_automaton()
    return automaton


def _lowered(text: str) -> str:
    """The text in lower case, every character in its place; only the dotted capital I would become two."""
    return text.replace("\u0130", "i").lower()


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _is_account(number: str, named: bool) -> bool:
    """Whether it can be an account's. ``named``: a sign or a word like "number" led to it; else it may be years."""
    if _IBAN.fullmatch(joined := number.replace(" ", "")):
        return int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1
    return len(_digits(number)) >= 5 and (named or not _YEARS.fullmatch(number))


def spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, place in KINDS, end) of every datum, in the order of its anchor."""
    # Where the search for each kind goes on; what was read once is not read again.
    after = dict.fromkeys(("email", "phone", "digits", "address", "account"), 0)
    for last, (anchor, size) in anchors().iter(_lowered(text)):
        at = last - size + 1
        if at < after[anchor]:
            continue
        if anchor == "email":
            start = at
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            domain = start < at and _DOMAIN.match(text, at + 1)
            if domain:
                after["email"] = domain.end()
                yield start, 0, domain.end()
            else:
                after["email"] = at + 1  # a later local part cannot reach back over this sign
        elif anchor == "digits":
            after["digits"] = end = _DIGIT_RUN.match(text, at).end()
            if end - at < 7:
                continue
            for m in _IP.finditer(text, at, end):
                if all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m[0].split(".")):
                    yield m.start(), 1, m.end()
            for m in _CARD.finditer(text, at, end):
                if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                    yield m.start(), 2, m.end()
        elif anchor == "phone":
            if m := _PHONE.match(text, at):
                after["phone"] = m.end()
                if 10 <= len(_digits(m[0])) <= 15:
                    yield at, 3, m.end()
        elif anchor == "address":
            m = _ADDRESS.match(text, at)
            after["address"] = m.end()
            address = m[0].rstrip(".,;:!?)]}")
            if _PERSONAL.search(address):
                yield at, 4, at + len(address)
        elif not (at and text[at - 1].isalnum()) and (m := _ACCOUNT.match(text, last + 1)) and _is_account(
                m[1], named=bool(text[last + 1:m.start(1)].strip())):
            after["account"] = m.end()
            yield m.start(1), 5, m.end(1)


def written(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, found: array of kind, start and end) of every whole text, by start and then by kind.

    Positions count characters from 0, the end being exclusive. Spans of different kinds may overlap, spans of one
    kind do not. Null and empty texts have none; repeated rows stay repeated.
    """
    return per_text(docs, lambda: lambda text: ([(KINDS[k], s, e) for s, k, e in sorted(spans(text))],),
                    "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Emails, IP addresses, cards and phones of every document by number, and all spans as text.

    ``base_sha256`` is a digest of the spans of these four kinds.
    """

    def digest(text: str) -> tuple:
        found = sorted(spans(text))
        base = [x for x in found if x[1] < 4]
        counts = [sum(x[1] == kind for x in base) for kind in range(4)]
        return *counts, hashlib.sha256(written(base).encode()).hexdigest(), written(found)

    return per_text(read_documents(spark, folder), lambda: digest, "doc_id long, n_email long, n_ip long, "
                    "n_card long, n_phone long, base_sha256 string, spans string")
