"""Finding personal data in text by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
``://`` and words that announce an account. Only there does a parser look at the
text around the anchor, expand it to the whole value and validate it. Text without
anchors, which is nearly all of it, is never parsed.

Kinds of spans:

* ``email``: local part, at-sign, two or more domain labels;
* ``ip``: four dotted numbers up to 255;
* ``card``: 13 to 19 digits, single blanks or hyphens between them, with a valid Luhn check digit;
* ``phone``: plus sign and 9 to 15 digits with blanks, dots, brackets or hyphens;
* ``account``: an IBAN with valid check digits, or 6 to 18 digits, after a word such as "account" or "IBAN";
* ``login``: a URL that carries a user name before its host;
* ``secret``: the value assigned to a name such as "token" or "api_key", with letters and digits:
  16 characters or more, or 8 in quotes.

Within a kind, spans do not overlap and the leftmost wins; a candidate that fails
its validation is passed over whole. Spans of different kinds may overlap.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "login", "secret")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"     # code points, end exclusive

ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta")

SECRET_CUES = ("token", "password", "passwd", "secret", "api_key", "api-key", "apikey", "access_key")

_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?:[ ]?(?i:number|no\.?|nr\.?))?[ ]?[:#=]?[ ]?"
                      r"(?:([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)|([0-9]{6,18}))(?![A-Za-z0-9])")
_SCHEME_CHARS = string.ascii_letters + string.digits + "+.-"
_LOGIN = re.compile(r"://[^\s/?#@]+@[A-Za-z0-9.-]*[A-Za-z0-9]")
_SECRET = re.compile(r"""[\w-]{0,32}["']?[ ]?[:=][ ]?(?:"([^\s"]{8,})"|'([^\s']{8,})'|([A-Za-z0-9_+/=.-]{16,}))""", re.ASCII)

_LOOK_BACK = 64     # first guess at how far a value reaches to the left of its anchor


def luhn_valid(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _run_start(chars: str, text: str, least: int, at: int) -> int:
    """Start of the run of ``chars`` that ends at ``at``, not before ``least``."""
    reach = _LOOK_BACK
    while True:
        low = max(least, at - reach)
        start = low + len(text[low:at].rstrip(chars))
        if start > low or low == least:
            return start
        reach *= 8


def _email(text: str, at: int, free: int) -> tuple[int, int, bool]:
    start = _run_start(_LOCAL_CHARS, text, free, at)
    found = _EMAIL.match(text, start) if start < at else None
    return (start, found.end(), True) if found else (at, at + 1, False)


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = _DOTTED.match(text, at)
    if not found:
        return at, _DIGITS.match(text, at).end(), False
    parts = (part.lstrip("0") for part in found[0].split("."))
    return at, found.end(), all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _card(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = _CARD.match(text, at)
    if not found:
        return at, at + 1, False
    digits = re.sub("[ -]", "", found[0])
    return at, found.end(), 13 <= len(digits) <= 19 and luhn_valid(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = _PHONE.match(text, at)
    if not found:
        return at, at + 1, False
    return at, found.end(), 9 <= sum(map(str.isdigit, found[0])) <= 15


def _account(text: str, at: int, free: int) -> tuple[int, int, bool]:
    while at < len(text) and text[at].isalpha():    # the rest of the cue
        at += 1
    found = _ACCOUNT.match(text, at)
    if not found:
        return at, at, False
    which = 1 if found[1] else 2
    return found.start(which), found.end(which), which == 2 or iban_valid(found[1])


def _login(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = _LOGIN.match(text, at)
    if not found:
        return at, at + 3, False
    return _run_start(_SCHEME_CHARS, text, free, at), found.end(), True


def _secret(text: str, at: int, free: int) -> tuple[int, int, bool]:
    found = _SECRET.match(text, at)
    if not found:
        return at, at, False
    start, end = found.span(found.lastindex)
    return start, end, bool(re.search("[0-9]", found[found.lastindex]) and re.search("[A-Za-z]", found[found.lastindex]))


_PARSERS: dict[str, Callable[[str, int, int], tuple[int, int, bool]]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "account": _account, "login": _login, "secret": _secret}


def _anchors() -> ahocorasick.Automaton:
    """The automaton; each anchor carries its length and the kinds it may belong to."""
    found = ahocorasick.Automaton()
    for word, kinds in {"@": ("email",), "+": ("phone",), "://": ("login",),
                        **dict.fromkeys("0123456789", ("ip", "card")),
                        **{form: (kind,) for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES))
                           for cue in cues for form in (cue, cue.upper(), cue.capitalize())}}.items():
        found.add_word(word, (len(word), kinds))
    found.make_automaton()
    return found


def find_spans(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in ``text``, by kind as listed in KINDS, then start."""
    found: dict[str, list[tuple[str, int, int]]] = {}
    free = dict.fromkeys(KINDS, 0)      # where the last candidate of a kind ended
    for last, (length, kinds) in anchors.iter(text or ""):
        at = last - length + 1
        for kind in kinds:
            if at >= free[kind]:
                start, free[kind], valid = _PARSERS[kind](text, at, free[kind])
                if valid:
                    found.setdefault(kind, []).append((kind, start, free[kind]))
    return [span for kind in KINDS for span in found.get(kind, ())]


def _spans(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    anchors = _anchors()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in texts:
        yield pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_spans(text, anchors)]
                        for text in batch.to_pylist()], kind)


def personal_data(text: Column | str) -> Column:
    """All spans of personal data in a text column, as SPANS_TYPE; null and empty texts have none."""
    return F.arrow_udf(_spans, SPANS_TYPE)(text)
