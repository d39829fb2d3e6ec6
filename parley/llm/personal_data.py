"""Find personal data in text by expanding anchors.

One Aho-Corasick pass finds what personal data cannot do without: at-signs, plus
signs, digits, the ``://`` of web addresses and words that announce an account
number. A small parser for each kind then reads outwards from the anchor and checks
what it has read. Text without anchors is never looked at twice.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from parley.llm.texts import ascii_lower, listed, per_text

KINDS = ("email", "ip", "card", "phone", "account", "login_url")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Words that announce an account or identity number.
ACCOUNT_WORDS = ("iban", "account", "acct", "konto", "cuenta", "compte", "passport", "ssn")
#: Length of an IBAN in each country that issues them.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28,
    "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}
#: What may stand between the word and its number; without a marker, plain digits may be anything.
_MARKER = re.compile(r"(?:\x20?(?:number|no|nr|id)\b\.?)?\x20?[:=#]?\x20?", re.IGNORECASE | re.ASCII)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}", re.IGNORECASE | re.ASCII)
_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9]){7,33}(?![0-9])")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([\x20-]?)[01][0-9]\1[0-3][0-9]$")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[^\s/]+\S*")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for mark in ("@", "+", "://", *"0123456789", *ACCOUNT_WORDS):
        anchors.add_word(mark, "digit" if mark.isdigit() else mark)
    anchors.make_automaton()
    return anchors


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _account(text: str, at: int) -> tuple[int, int] | None:
    """Where the account number is that the word before ``at`` announces.

    An IBAN is as long as its country says, and its check digits must fit. Other numbers
    need a marker, such as a colon or "no.", and eight digits that are no date.
    """
    marker = _MARKER.match(text, at)
    begin = marker.end()
    if found := _IBAN.match(text, begin):
        places = [i for i in range(begin, found.end()) if text[i] != " "][: IBAN_LENGTHS.get(text[begin : begin + 2].upper(), 0)]
        plain = "".join(text[i] for i in places).upper()
        whole = len(plain) == IBAN_LENGTHS.get(plain[:2]) and not text[places[-1] + 1 : places[-1] + 2].isalnum()
        if whole and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return begin, places[-1] + 1
    if marker[0].strip() and (found := _NUMBER.match(text, begin)) and not _DATE.match(found[0]):
        return found.span()
    return None


def _is_ip(value: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in value.split("."))


def _left(text: str, at: int, allowed: frozenset, floor: int) -> int:
    while at > floor and text[at - 1] in allowed:
        at -= 1
    return at


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """All spans as (kind, start, end) in code points, by start and then kind."""
    spans: list[tuple[str, int, int]] = []
    email = ip = card = phone = url = 0  # where each kind's last match ended
    for end, mark in _anchors().iter(ascii_lower(text)):
        if mark == "digit":
            if end >= ip:
                found = _IP.match(text, end)
                ip = (found or _DIGITS.match(text, end)).end()
                if found and _is_ip(found[0]):
                    spans.append(("ip", end, ip))
            if end >= card and (found := _CARD.match(text, end)):
                card = found.end()
                digits = found[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append(("card", end, card))
        elif mark == "@":
            start, found = _left(text, end, _LOCAL, email), _DOMAIN.match(text, end + 1)
            if start < end and found:
                email = found.end()
                spans.append(("email", start, email))
        elif mark == "+":
            if end >= phone and (found := _PHONE.match(text, end)):
                phone = found.end()
                if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
                    spans.append(("phone", end, phone))
        elif mark == "://":
            start, found = _left(text, end - 2, _SCHEME, url), _LOGIN.match(text, end + 1)
            if start < end - 2 and found:
                url = found.end()
                spans.append(("login_url", start, url))
        elif found := _account(text, end + 1):
            spans.append(("account", *found))
    return sorted(set(spans), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, the number of emails, IPs, cards and phones, ``base_spans`` and ``spans``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. One row per
    row, repeats included; a NULL or empty text has no spans. ``base_spans`` lists the
    four counted kinds, ``spans`` also account numbers and web addresses with a login,
    both as ``kind:start:end`` by start, then kind.
    """

    def scan(text: str) -> tuple:
        spans = find_personal_data(text)
        base = [s for s in spans if s[0] in KINDS[:4]]
        kinds = [s[0] for s in base]
        return (*(kinds.count(k) for k in KINDS[:4]), listed(base), listed(spans))

    found = per_text(scan, "n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")
    return documents.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
