"""Personal data in texts, found from anchors.

One Aho-Corasick pass finds the anchors: at-signs, address schemes, digits and words that announce an identifier. From
each anchor a small parser expands to the left and right and validates what it has. Text without anchors is never
looked at again.

Kinds: ``email``, ``ip``, ``card`` (12 to 19 digits that pass Luhn's check), ``phone`` (international form), ``login``
(an address with a user name and password in it), ``iban`` (passes its check digits) and ``secret`` (a long value after
a name such as API_KEY or tokenId, or a value of six or more characters after one such as Password).
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "iban", "secret")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = re.compile(r"[0-9 ().-]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: What may follow a cue in a name, as in secret_key, tokenId or passwords2; other letters make another word (tokenizer).
_REST = r"[sS]?[0-9]{0,4}(?:[_-][A-Za-z0-9_-]{0,60}|(?i:key|id|value|hash|text|string)[A-Za-z0-9_-]{0,60})?"
_GIVEN = _REST + r"[\"'\]]{0,2}\s{0,3}(?::=|=>|={1,3}|:)(?![:=>])"
_VALUE = re.compile(_GIVEN + r"\s{0,3}[\"']?([A-Za-z0-9_+/=.~-]{15,}[A-Za-z0-9_+/=~-])")
#: Passwords may hold any sign: in quotes up to the closing one, else up to a blank or a sign that parts values.
_PASSWORD = re.compile(
    _GIVEN + r"[^\S\n]{0,3}(?:\"(?P<double>[^\"\n]{6,})\"|'(?P<single>[^'\n]{6,})'|(?P<bare>[^\s\"',;&<>]{5,}[^\s\"',;&<>.:)\]}]))"
)
#: Words that announce an identifier, in any case.
_PASSWORDS = ("password", "passwd", "passphrase")
_CUES = ("token", "secret", *(f"{x}{y}key" for x in ("api", "access", "private") for y in ("", "_", "-", " ")))


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, signs in (("at", "@"), ("digit", "0123456789"), ("scheme", ["://"]), ("cue", _CUES), ("password", _PASSWORDS)):
        for sign in signs:
            found.add_word(sign, (kind, len(sign)))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """The text in lower case with every character in its place; the few that would become two stay."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(y if len(y := x.lower()) == 1 else x for x in text)


def passes_luhn(digits: str) -> bool:
    """Luhn's check: every second digit from the right doubled, all digits summed, divisible by ten."""
    doubled = "".join(str(2 * int(x)) for x in digits[-2::-2])
    return (sum(map(int, doubled)) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def _numbers(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Network addresses, cards and phone numbers in a stretch of digits and the signs used between them."""
    found = [("ip", *m.span()) for m in _IP.finditer(text, start, end) if all(int(x) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text, start, end):
        if 12 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if text[start] == "+" and (m := _PHONE.match(text, start, end)) and 9 <= len(_digits(m[0])) <= 15:
        found.append(("phone", *m.span()))
    return found


def spans_in(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then in the order of ``KINDS``. One kind's spans never overlap."""
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys(("at", "digit", "scheme", "cue", "password", "iban"), 0)  # how far each parser has read
    for last, (anchor, size) in _anchors().iter(_lower(text)):
        after = last + 1
        if last < done[anchor]:
            continue
        if anchor == "at":
            start = last
            while start > done["at"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, after)):
                found.append(("email", start, m.end()))
                done["at"] = m.end()
        elif anchor == "digit":
            start = last - (last > 0 and text[last - 1] == "+")
            done["digit"] = _NUMERIC.match(text, last).end()
            if done["digit"] - last >= 7:
                found += _numbers(text, start, done["digit"])
            if last >= max(2, done["iban"] + 2) and (m := _IBAN.match(text, last - 2)) and _is_iban(m[0]):
                found.append(("iban", *m.span()))
                done["iban"] = m.end()
        elif anchor == "scheme" and (m := _LOGIN.match(text, after - size)):
            start = after - size
            while start > done["scheme"] and text[start - 1].isalnum():
                start -= 1
            found.append(("login", start, m.end()))
            done["scheme"] = m.end()
        elif anchor in ("cue", "password") and (m := (_VALUE if anchor == "cue" else _PASSWORD).match(text, after)):
            found.append(("secret", *m.span(m.lastindex)))
            done["cue"] = done["password"] = m.end()
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def personal_spans(text: Column) -> Column:
    """Array of struct(kind, start, end) of a whole text, in code points with the end exclusive; empty for a null."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in spans_in(t.as_py() or "")] for t in texts]
        return pa.array(rows, kind)

    return find(text)


def masked(text: Column) -> Column:
    """The text with each span of personal data replaced by its kind in brackets, such as ``[email]``.

    Where spans overlap, the one that starts first names the replacement of their whole stretch. A null stays null.
    """

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            if (t := value.as_py()) is not None and (spans := spans_in(t)):
                parts, at = [], 0
                for kind, start, end in spans:
                    if start >= at:
                        parts += [t[at:start], f"[{kind}]"]
                    at = max(at, end)
                t = "".join(parts) + t[at:]
            out.append(t)
        return pa.array(out, pa.string())

    return mask(text)
