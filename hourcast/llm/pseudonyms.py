"""Pseudonyms for personal numbers, dates and addresses that keep their format.

A value found in a text, such as a card number, is read as a number below the count of all
values of its format and moved by a keyed Feistel permutation of that range. Equal values
get equal pseudonyms in all documents, different values different ones, and only the key
leads back. Each value ends where its format ends, so values side by side stay apart.
Card numbers need a right check digit and keep one. Digits without any mark between them count
as a phone number only if they begin with a zero or a word such as "call" stands before them.

Odd input: a null text stays null, an empty one empty. Repeated rows give equal results.
Extra columns are kept, save those named like a result column. An empty table gives no
rows.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable, Iterator
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame

from hourcast.llm import tables

_ROUNDS = 8
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Characters of an account number by country.
_ACCOUNT_SIZES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
}
#: Digits of a phone number after the country code, where the country has one length.
_PHONE_SIZES = {8: "45 47 65 852", 9: "27 33 34 41 48 61 351 420 421", 10: "1 7 44 52 57 63 90 91 92", 11: "86"}
_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH = "|".join(f"{name}|{name[:3]}" for name in _MONTHS)
_DATE = r"(?:(?:19|20)\d\d-\d\d-\d\d|\d{1,2}(?P<between>[./])\d{1,2}(?P=between)(?:19|20)\d\d)(?!\d)"
_WRITTEN_DATE = rf"(?:(?:{_MONTH})\.? \d{{1,2}},? |\d{{1,2}}\.? (?:{_MONTH})\.?,? )(?:19|20)\d\d(?!\d)"
#: The country codes of one and two digits; all others have three.
_CODE = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")
#: What makes digits without any mark a personal number, if it stands right before them.
_SIGN = re.compile(r"(?:\b(?:tel|phone|telephone|mobile|cell|fax|call|dial|ssn|sms|whatsapp)\b[^\w\n]{0,3}(?:(?:no|nr|number|is|at|us|me)\b[^\w\n]{0,3}){0,2})$", re.IGNORECASE)
_CARD = r"(?:\d{13,19}|(?:\d{4} ){3}\d{4}|(?:\d{4}-){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\dA-Za-z])"
_ACCOUNT = "|".join(
    [rf"(?:{codes.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{size - 4}}}(?![A-Za-z0-9])" for size, codes in _ACCOUNT_SIZES.items()]
    + [r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"]
)
_NEXT = rf"{_ADDRESS}|{_DATE.replace('(?P<between>[./])', '[./]').replace('(?P=between)', '[./]')}|{_CARD}|\(?\d{{3}}\)? ?-?\d{{2,3}}-\d{{4}}|0\d{{2,4}}[ /]\d{{4}}|0\d(?: \d\d){{4}}|\d{{8}}"
_PHONE = "|".join(
    [rf"\+(?:{codes.replace(' ', '|')})(?: ?\(0\))?(?:[ ()./-]{{0,2}}\d){{{size}}}(?![\dA-Za-z]|\.\d)" for size, codes in _PHONE_SIZES.items()]
    + [
        form + r"(?![\dA-Za-z]|\.\d)"
        for form in (
            # other countries: up to the next value
            rf"\+[1-9](?:(?:(?! (?:{_NEXT}))[ ()/-]{{1,2}})?\d){{7,14}}",
            r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"0\d(?:[ .-]\d\d){4}",
            r"\(?0\d\d\)?[ -]\d{4}[ -]\d{4}",
            r"\(?0\d{3}\)?[ -]\d{3}[ -]\d{4}",
            r"\(?0\d{4}\)?[ -]\d{3}[ -]\d{3}",
            r"\(?0\d{2,4}\)?[ /-]{1,3}\d{5,9}",
            r"[6-9]\d\d[ -]\d{3}[ -]\d{3}",
            r"[89]\d[ -]\d{3}[ -]\d\d[ -]\d\d",
            r"\d{3}-\d\d-\d{4}",  # social security
            r"\d{8,12}",
        )
    ]
)
_VALUE = re.compile(
    r"(?P<email>[A-Za-z0-9._%+-]{1,64}@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    rf"|(?<![\d.])(?P<address>{_ADDRESS})|(?<!\d)(?P<date>{_DATE})|(?<![A-Za-z\d])(?P<written>{_WRITTEN_DATE})"
    rf"|(?<![\dA-Za-z])(?=[+(\d]|[A-Z]{{2}}\d)(?:(?P<account>{_ACCOUNT})|(?P<card>{_CARD})|(?<!\d\.)(?P<phone>{_PHONE}))",
    re.ASCII,
)
_LONG_CARD = re.compile(r"(?:\d{4}[ -]){4}\d{1,3}(?![\dA-Za-z])", re.ASCII)


def permuted(value: int, size: int, key: bytes, back: bool = False) -> int:
    """The place of ``value`` under a keyed permutation of the numbers below ``size``, or the value at a place."""
    width = math.isqrt(size - 1) + 1
    height = -(-size // width)
    rounds = [*range(_ROUNDS)][:: -1 if back else 1]
    while True:
        left, right = divmod(value, width)
        for k in rounds:
            half = left if k % 2 else right
            told = hashlib.blake2b(b"%d:%d:%d" % (k, size, half), key=key, digest_size=32).digest()
            step = int.from_bytes(told, "little") * (-1 if back else 1)
            if k % 2:
                right = (right + step) % width
            else:
                left = (left + step) % height
        value = left * width + right
        if value < size:  # else on to the next value of the cycle
            return value


def _permuted_text(text: str, key: bytes) -> str:
    """Digits, small and capital letters moved within their kind; all other characters stay."""
    kinds = [next((kind for kind in (_DIGITS, _LOWER, _UPPER) if c in kind), "") for c in text]
    value = 0
    for c, kind in zip(text, kinds, strict=True):
        if kind:
            value = value * len(kind) + kind.index(c)
    value, found = permuted(value, math.prod(len(kind) for kind in kinds if kind), key), []
    for c, kind in zip(reversed(text), reversed(kinds), strict=True):
        if kind:
            value, place = divmod(value, len(kind))
            c = kind[place]
        found.append(c)
    return "".join(reversed(found))


def check_digit(digits: str) -> int:
    """The digit that makes a card number valid."""
    doubled = (int(c) * 2 if k % 2 == 0 else int(c) for k, c in enumerate(reversed(digits)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _moved_date(value: str, key: bytes) -> str | None:
    """Another date in the same form. Of day and month in digits the day comes first, if that is a date."""
    parts = re.findall(r"\d+|[A-Za-z]+", value)
    orders = ["ymd"] if len(parts[0]) == 4 else ["mdy"] if parts[0].isalpha() else ["dmy", "mdy"]
    for order in orders:
        numbers = {unit: int(part) if part.isdigit() else 1 + [name[:3] for name in _MONTHS].index(part[:3]) for unit, part in zip(order, parts, strict=True)}
        try:
            day = date(numbers["y"], numbers["m"], numbers["d"]).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        new = date.fromordinal(permuted(day, _DAYS, key) + _FIRST_DAY)
        units = {"y": new.year, "m": new.month, "d": new.day}
        moved = []
        for unit, part in zip(order, parts, strict=True):
            name = _MONTHS[new.month - 1]
            moved.append(f"{units[unit]:0{len(part)}}" if part.isdigit() else name if part in _MONTHS else name[:3])
        found = iter(moved)
        return re.sub(r"\d+|[A-Za-z]+", lambda _: next(found), value)
    return None


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value of a kind, or None for what isn't a valid one."""
    if kind == "email":
        name, _, domain = value.partition("@")
        return f"{_permuted_text(name, key)}@{domain}"
    if kind == "address":
        parts = [int(part) for part in value.split(".")]
        if max(parts) > 255:
            return None
        moved = permuted(int.from_bytes(bytes(parts), "big"), 1 << 32, key)
        return ".".join(map(str, moved.to_bytes(4, "big")))
    if kind in ("date", "written"):
        return _moved_date(value, key)
    if kind == "account":
        compact = value.replace(" ", "")
        if int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 != 1:
            return None
        body = _permuted_text(compact[4:], key)
        check = 98 - int("".join(str(int(c, 36)) for c in f"{body}{compact[:2]}00")) % 97
        moved = iter(f"{compact[:2]}{check:02}{body}")
        return "".join(c if c == " " else next(moved) for c in value)
    digits = re.sub(r"\D", "", value)
    if kind == "card":
        if int(digits[-1]) != check_digit(digits[:-1]):
            return None
        body = _permuted_text(digits[:-1], key)
        new = f"{body}{check_digit(body)}"
    else:  # the country code stays, and with it or without, or a leading zero, a number has one pseudonym
        start = _CODE.match(digits).end() if value[0] == "+" else int(len(digits) == 11 and digits[0] == "1")
        start += digits[start] == "0"
        new = digits[:start] + _permuted_text(digits[start:], key)
    moved = iter(new)
    return "".join(next(moved) if c in _DIGITS else c for c in value)


def replaced(text: str, key: bytes) -> tuple[str, int]:
    """The text with pseudonyms, and their number. Inside what isn't a valid value the search goes on."""
    parts, done, at, found = [], 0, 0, 0
    while m := _VALUE.search(text, at):
        if m.lastgroup == "phone" and m[0].isdigit() and m[0][0] != "0" and not _SIGN.search(text[max(0, m.start() - 40) : m.start()]):
            at = m.end()  # a quantity
            continue
        new = pseudonym(m.lastgroup, m[0], key)
        if new is None and m.lastgroup == "card" and (longer := _LONG_CARD.match(text, m.start())):
            m, new = longer, pseudonym("card", longer[0], key)
        if new is None:
            at = m.start() + 1
            continue
        parts += [text[done : m.start()], new]
        done = at = m.end()
        found += 1
    return "".join([*parts, text[done:]]), found


def _replace(key: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    has_value = re.compile(r"@|\d[ ()./-]{0,2}\d", re.ASCII)

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [replaced(text, key) if text and has_value.search(text) else (text, 0) for text in batch["text"].to_pylist()]
            columns = {name: batch[name] for name in batch.schema.names}
            columns |= {"text": pa.array([text for text, _ in found], pa.string()), "n_pseudonyms": pa.array([n for _, n in found], pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return replace


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """The documents with pseudonyms in ``text`` and their number in ``n_pseudonyms``; ``key`` has 1 to 64 bytes."""
    docs = docs.drop("n_pseudonyms")
    return docs.mapInArrow(_replace(key), tables.extended(docs, "n_pseudonyms long"))
