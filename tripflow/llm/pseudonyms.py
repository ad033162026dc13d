"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

Each value found is checked (check digits, calendar, ranges) and then permuted
among all values of its format by a Feistel network: the value is halved, and
each half in turn is shifted by an amount that a keyed hash derives from the
other.  This can't map two values to one, so equal values stay linked across
documents, different ones stay apart, and without the key none can be traced
back.  Digits are permuted without what is printed between them, so a value has
one pseudonym in all its printed forms.  All of it is built from Spark's own
functions.
"""

from __future__ import annotations

import os
import secrets
import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

#: Countries by the length of their IBANs.  Printed in groups, only the length tells where one ends.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}

_GROUPED_IBAN = "|".join(
    rf"(?:{'|'.join(names.split())})\d{{2}}(?: [A-Z0-9]{{4}}){{{size // 4 - 1}}}" + rf" [A-Z0-9]{{{size % 4}}}" * (size % 4 > 0) for size, names in IBAN_COUNTRIES.items()
)

#: What is looked for, by kind; the first kind that fits a place wins.
PATTERNS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w.-])\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}(?![\w-])"
    # Groups of two: +33 1 23 45 67 89, 01 23 45 67 89 and +34 91 234 56 78.
    r"|(?<![\w+])\+\d{1,3}[ .-]?(?:\(0\) ?)?\d(?:[ .-]?\d{2}){4}(?!\d)|(?<![\w+])\+\d{1,3}[ .-]\d{2,3}[ .-]\d{3}[ .-]\d{2}[ .-]\d{2}(?!\d)"
    r"|(?<![\w.+-])(?<!\d )0[1-9](?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4})(?![\w-]|[ .]\d)",
    "card": r"(?<![\w.-])(?:\d{13,19}|(?:\d{4} ){3}\d{4}|(?:\d{4}-){3}\d{4}|\d{4} \d{6} \d{5})(?![\w-])",
    "iban": rf"(?<!\w)(?:[A-Z]{{2}}\d{{2}}[A-Z0-9]{{11,30}}|{_GROUPED_IBAN})(?!\w)",
    "social": r"(?<![\w-])[0-8]\d{2}-\d{2}-\d{4}(?![\w-])",
    # Four numbers after "version" or the like are no address.
    "ip": rf"(?<![\w.])(?<!\b(?i:version|release|build|ver|v)[ .]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.\d)",
    "date": r"(?<![\w-])(?<!\d[./])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\w-])",
    # What is called a password or key, whatever it looks like; a "token:" or "secret:" may be prose, unless a digit follows.
    "secret": r"(?i:(?:password|passwd|pwd|api[_-]?key|access[_-]?token|client[_-]?secret)[\"']?\s{0,3}[=:]|(?:secret|token)[\"']?\s{0,3}(?:=|:(?=\s{0,3}\S{0,200}?\d)))\s{0,3}[\"']?[^\s\"']{4,}+"
    r"|(?<![\w.-])eyJ[\w-]++(?:\.[\w-]++){1,4}+|(?<!\w)AKIA(?=[A-Z]{0,15}\d)[A-Z0-9]{16}(?!\w)",
}

#: Characters are shifted within their own alphabet.  The last three stand in for
#: digits that can't be 0 or 1, those that can be nothing else, and hexadecimal letters.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "αβγδεζηθ", "οπ", "ικλμνξ")

#: Calling codes of countries: one or two digits for these, three for all others.
CALLING_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _digest(key: str, *values: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(v.cast("string") for v in values)), 512)


def _number(hexadecimal: Column) -> Column:
    return F.conv(hexadecimal, 16, 10).cast("bigint")


def _shifted(text: Column, digest: Column) -> Column:
    """Each letter or digit moved on in its alphabet by its own part of what ``digest`` stretches to."""
    blocks = F.transform(F.sequence(F.lit(1), F.floor(F.length(text) / 40).cast("int") + 1), lambda i: F.when(i == 1, digest).otherwise(F.sha2(F.concat(digest, i.cast("string")), 512)))

    def move(character: Column, place: Column, stretched: Column) -> Column:
        by = _number(F.substr(F.get(stretched, F.floor(place / 40).cast("int")), (place % 40) * 3 + 1, F.lit(3)))
        out = character
        for alphabet in ALPHABETS:
            at = F.call_function("instr", F.lit(alphabet), character)
            out = F.when((character != "") & (at > 0), F.substr(F.lit(alphabet), ((at - 1 + by) % len(alphabet) + 1).cast("int"), F.lit(1))).otherwise(out)
        return out

    return _given(blocks, lambda known: F.array_join(F.transform(F.split(text, ""), lambda character, place: move(character, place, known)), ""))


def permuted_text(text: Column, key: str) -> Column:
    """A string of the same length and character kinds; one to one under each key."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(
        F.array(*map(F.lit, range(ROUNDS))),
        start,
        lambda x, i: F.struct(x["b"].alias("a"), _shifted(x["a"], _digest(key, i, x["b"])).alias("b")),
        lambda x: F.concat(x["a"], x["b"]),
    )


def permuted_number(number: Column, rows: int, columns: int, key: str) -> Column:
    """A number from 0 up to ``rows * columns``, permuted one to one under the key."""

    def step(x: Column, i: Column) -> Column:
        def of(half: Column) -> Column:
            return _number(F.substr(_digest(key, i, half), F.lit(1), F.lit(12)))

        return F.when(i % 2 == 0, F.struct(((x["a"] + of(x["b"])) % rows).alias("a"), x["b"].alias("b"))).otherwise(
            F.struct(x["a"].alias("a"), ((x["b"] + of(x["a"])) % columns).alias("b"))
        )

    start = F.struct(F.floor(number / columns).cast("bigint").alias("a"), (number % columns).cast("bigint").alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step, lambda x: x["a"] * columns + x["b"])


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _rest(text: Column, start: Column | int) -> Column:
    return F.substr(text, F.lit(start) if isinstance(start, int) else start, F.length(text))


def _luhn(digits: Column) -> Column:
    """The Luhn sum modulo 10 of digits that a check digit is to follow."""

    def weigh(digit: Column, place: Column) -> Column:
        number = digit.try_cast("int")
        return F.when(place % 2 == 1, number).otherwise(number * 2 - F.when(number > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda x, y: (x + y) % 10)


def _printed_like(text: Column, digits: Column) -> Column:
    """``digits`` in place of those of ``text``, with all that is between them."""

    def put(x: Column, character: Column) -> Column:
        is_digit = character.between("0", "9") & (character != "")
        next_one = F.when(is_digit, F.substr(digits, x["used"] + 1, F.lit(1))).otherwise(character)
        return F.struct(F.concat(x["out"], next_one).alias("out"), (x["used"] + F.when(is_digit, 1).otherwise(0)).alias("used"))

    return F.aggregate(F.split(text, ""), F.struct(F.lit("").alias("out"), F.lit(0).alias("used")), put, lambda x: x["out"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^0-9]", "")


def _card(text: Column, key: str) -> Column:
    """Keeps the first digit (the card's scheme) and ends in the right check digit."""

    def moved(digits: Column) -> Column:
        valid = _luhn(F.substr(digits, F.lit(1), F.length(digits) - 1)) == (10 - F.right(digits, F.lit(1)).try_cast("int")) % 10
        body = F.concat(F.left(digits, F.lit(1)), permuted_text(F.substr(digits, F.lit(2), F.length(digits) - 2), f"{key} card"))
        return F.when(valid, _given(body, lambda x: _printed_like(text, F.concat(x, ((10 - _luhn(x)) % 10).cast("string"))))).otherwise(text)

    return _given(_digits(text), moved)


def _mod97(text: Column) -> Column:
    def take(total: Column, character: Column) -> Column:
        digit = character.try_cast("int")
        return F.when(digit.isNotNull(), (total * 10 + digit) % 97).otherwise((total * 100 + F.ascii(character) - 55) % 97)

    return F.aggregate(F.split(text, ""), F.lit(0), take)


def _iban(text: Column, key: str) -> Column:
    """The same account gets the same pseudonym whether or not it is printed in groups."""

    def moved(plain: Column) -> Column:
        country = F.left(plain, F.lit(2))
        valid = _mod97(F.concat(_rest(plain, 5), F.left(plain, F.lit(4)))) == 1
        return F.when(
            valid,
            _given(permuted_text(_rest(plain, 5), f"{key} iban"), lambda x: F.concat(country, F.lpad((98 - _mod97(F.concat(x, country, F.lit("00")))).cast("string"), 2, "0"), x)),
        ).otherwise(plain)

    hidden = moved(F.replace(text, F.lit(" "), F.lit("")))
    return F.when(text.contains(" "), F.rtrim(F.regexp_replace(hidden, "(.{4})", "$1 "))).otherwise(hidden)


def _phone(text: Column, key: str) -> Column:
    """Keeps the country code and a leading zero; a number that starts with 2 to 9 goes on doing so."""
    code = F.regexp_extract(text, rf"^(?:\+{CALLING_CODE}[ .-]?(?:\(0\) ?)?|0(?=\d([ .-]\d\d){{4}}$))?", 0)
    number = _rest(text, F.length(code) + 1)

    def moved(digits: Column) -> Column:
        marked = F.concat(F.translate(F.left(digits, F.lit(1)), "2345678901", ALPHABETS[3] + ALPHABETS[4]), _rest(digits, 2))
        return F.translate(permuted_text(marked, f"{key} phone"), ALPHABETS[3] + ALPHABETS[4], "2345678901")

    return F.concat(code, _given(_given(_digits(number), moved), lambda x: _printed_like(number, x)))


def _ip(text: Column, key: str) -> Column:
    value = F.aggregate(F.split(text, r"\."), F.lit(0).cast("bigint"), lambda x, y: x * 256 + y.try_cast("bigint"))

    def octets(number: Column) -> Column:
        return F.concat_ws(".", *((F.floor(number / 256**i) % 256).cast("string") for i in (3, 2, 1, 0)))

    return _given(permuted_number(value, 65536, 65536, f"{key} ip"), octets)


def _date(text: Column, key: str) -> Column:
    """Real dates within 73,000 days from the start of 1900 change places; others stay.

    With slashes the day comes first, or the month if there is no such date.  To
    tell these apart afterwards too, days after the 12th of a month change places
    among themselves, and so do the others.  All forms of a date stay one date.
    """
    parts = F.split(text, "[-/.]")
    a, b, c = (F.lpad(F.get(parts, i), F.when(F.length(F.get(parts, i)) > 2, 4).otherwise(2), "0") for i in range(3))
    first, slashes = F.lit("1900-01-01").cast("date"), text.contains("/")

    def days(*ordered: Column) -> Column:
        return F.date_diff(F.concat_ws("-", *ordered).try_cast("date"), first)

    plain = F.when(text.contains("-"), days(a, b, c)).otherwise(days(c, b, a))
    month_first = slashes & plain.isNull()
    short = text.rlike(r"(?:^|[./])\d[./]")
    layout = F.when(text.contains("-"), "yyyy-MM-dd").when(month_first, F.when(short, "M/d/yyyy").otherwise("MM/dd/yyyy"))
    layout = layout.when(slashes, F.when(short, "d/M/yyyy").otherwise("dd/MM/yyyy")).otherwise(F.when(short, "d.M.yyyy").otherwise("dd.MM.yyyy"))

    def late(day: Column) -> Column:
        return F.dayofmonth(F.date_add(first, day.cast("int"))) > 12

    def step(day: Column) -> Column:
        return permuted_number(day, 250, 292, f"{key} date")

    def moved(day: Column) -> Column:
        # Goes on until the day is on the same side of the 12th; 96 steps fail once in 10^21 dates.
        found = F.aggregate(F.sequence(F.lit(1), F.lit(96)), step(day), lambda x, _: F.when(late(x) == late(day), x).otherwise(step(x)))
        return F.call_function("date_format", F.date_add(first, found.cast("int")), layout)

    return _given(F.coalesce(plain, F.when(slashes, days(c, a, b))), lambda day: F.when(day.between(0, 250 * 292 - 1), moved(day)).otherwise(text))


def _secret(text: Column, key: str) -> Column:
    """Keeps the label before the value; hexadecimal values stay hexadecimal."""
    label = F.regexp_extract(text, r"^(?:AKIA|eyJ|[\w-]+[\"']?\s*[=:]\s*[\"']?)", 0)
    value = _rest(text, F.length(label) + 1)
    hidden = F.when(value.rlike("^[0-9a-f]+$"), F.translate(value, "abcdef", ALPHABETS[5])).otherwise(value)
    return F.concat(label, F.translate(permuted_text(hidden, f"{key} secret"), ALPHABETS[5], "abcdef"))


def _email(text: Column, key: str) -> Column:
    """Keeps the domain."""
    name = F.substring_index(text, "@", 1)
    return F.concat(permuted_text(name, f"{key} email"), _rest(text, F.length(name) + 1))


def _social(text: Column, key: str) -> Column:
    return F.concat(F.left(text, F.lit(1)), permuted_text(_rest(text, 2), f"{key} social"))


_PSEUDONYMS = {"email": _email, "phone": _phone, "card": _card, "iban": _iban, "social": _social, "ip": _ip, "date": _date, "secret": _secret}


def secret_key() -> str:
    """The key in ``PSEUDONYM_KEY``, or else a random one that nobody knows.

    With a random key pseudonyms are linked within one run only.
    """
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        warnings.warn("PSEUDONYM_KEY is not set: pseudonyms of this run can't be linked with those of others", stacklevel=2)
    return key or secrets.token_hex(32)


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced; all other characters stay.

    Covers e-mail names, phone and card numbers, IBANs, social security
    numbers, IPv4 addresses, dates, and passwords, tokens and access keys.
    Values that fail their check (a card number with a wrong check digit, an
    impossible date) are no personal values and stay.  Null stays null.
    """
    # Words without a digit, @ or = in reach are passed over before any kind is tried, unless they are very long.
    anything = r"(?<![A-Za-z0-9])(?=\S{0,300}?[\d@=:]|\w{1,20}\s{1,3}[=:]|(?<![\w.+-])[\w.+-]{300})(?:" + "|".join(PATTERNS.values()) + ")"

    def replaced(value: Column) -> Column:
        out = value
        for kind, pattern in reversed(PATTERNS.items()):
            out = F.when(value.rlike(f"^(?:{pattern})$"), _PSEUDONYMS[kind](value, key)).otherwise(out)
        return out

    pieces = F.zip_with(
        F.split(text, anything, -1),
        F.regexp_extract_all(text, F.lit(anything), F.lit(0)),
        lambda between, value: F.concat(between, F.when(value.isNull(), "").otherwise(replaced(value))),
    )
    return F.when(text.rlike("[0-9@=:]|eyJ"), F.array_join(pieces, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with :func:`pseudonymised` applied to one column; all rows, repeated ones too, and columns stay."""
    return docs.withColumn(column, pseudonymised(F.col(column), key))
