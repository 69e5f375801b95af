"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IP addresses, e-mail
addresses and dates are found by pattern and checked (Luhn digit, digit
count, calendar); what fails its check stays as it is. A keyed Feistel
network then permutes each value within its own format, so a card number
becomes another valid card number. Equal values get equal pseudonyms
everywhere, which keeps them linked across documents, and different values
stay different.

Everything is built from column expressions. A text is cut at its matches,
each match is mapped by a higher-order function, and the parts are joined.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.llm.common import let
from cardwise.operators.common import with_constants

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_YEAR = r"(?:19[0-9][0-9]|20[0-9][0-9]|2100)"
PATTERNS = {
    "email": r"(?<![\p{L}0-9._+-])[\p{L}0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![0-9])"
    r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])",
    "ssn": r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}|3[47][0-9]{2}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])",
    "date": rf"(?<![0-9./-])(?:{_YEAR}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{2}}\.[0-9]{{2}}\.{_YEAR}|[0-9]{{2}}/[0-9]{{2}}/{_YEAR})(?![0-9/-])",
    # National numbers in groups: 212-555-0142, or from the trunk's 0 on, 030 5550 1234. What is written like a day,
    # a social security number or an IP address is none, even if it fails the check of its own kind.
    "national": r"(?<![0-9A-Za-z])(?<![0-9][.-])(?:(?:1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"
    r"|(?![0-9]{2}[ ./-][0-9]{2}[ ./-][0-9]{4}(?![0-9])|[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])|[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.]))"
    r"0[0-9]{1,4}[ ./-][0-9]{2,8}(?:[ .-][0-9]{2,4}){0,4})(?![0-9A-Za-z]|[ .-][0-9])",
}
ANY = "|".join(PATTERNS.values())
KEY_COLUMN = "_pseudonym_key"

ROUNDS = 10
# Dates are permuted among the days from 1900-01-01, as many as DAY_GRID has cells.
FIRST_DAY = "1900-01-01"
DAY_GRID = (270, 271)
# Steps after which a day of more than 12 is certain to be found: each misses in 4 of 10 cases.
MOST_STEPS = 60
# First code point and size of each class of characters in e-mail addresses: a-z, A-Z, 0-9 and Latin-1 letters.
CLASSES = ((97, 26), (65, 26), (48, 10), (224, 23), (248, 8), (192, 23), (216, 7))
# Letters from here on are in classes of their own scripts.
OTHER_SCRIPTS = 256


@lru_cache(maxsize=1)
def _script_classes() -> tuple[list[int], list[int]]:
    """First code points and sizes of all runs of letters of one case; where cases alternate, both are in one run."""
    runs: list[list] = []
    for code in range(OTHER_SCRIPTS, sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))
        if kind[0] != "L":
            continue
        if runs and sum(runs[-1][:2]) == code and (runs[-1][2] == kind or runs[-1][1] < 3):
            runs[-1][1:] = runs[-1][1] + 1, kind
        else:
            runs.append([code, 1, kind])
    return [r[0] for r in runs], [r[1] for r in runs]


def _noise(key: Column, *parts: Column) -> Column:
    """60 pseudo-random bits of the key and ``parts``."""
    digest = F.sha2(F.concat_ws("|", key, *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _permute(key: Column, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Feistel permutation of the cells of a ``left_size`` by ``right_size`` grid.

    Rounds add noise of one coordinate to the other in turn. Both sizes may be
    any number, so the values of a format fill the grid exactly.
    """
    sizes = F.concat_ws("x", left_size.cast("string"), right_size.cast("string"))

    def step(s: Column, r: Column) -> Column:
        left_moves = r % 2 == 0
        noise = _noise(key, sizes, r, F.when(left_moves, s["b"]).otherwise(s["a"]))
        return F.struct(
            F.when(left_moves, F.pmod(s["a"] + F.pmod(noise, left_size), left_size)).otherwise(s["a"]).alias("a"),
            F.when(left_moves, s["b"]).otherwise(F.pmod(s["b"] + F.pmod(noise, right_size), right_size)).alias("b"),
        )

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, step)


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _permute_digits(key: Column, digits: Column) -> Column:
    """Another digit string of the same length (2 to 18 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    moved = _permute(
        key,
        F.substr(digits, F.lit(1), half),
        F.substr(digits, half + 1, rest),
        F.pow(F.lit(10.0), half).cast("long"),
        F.pow(F.lit(10.0), rest).cast("long"),
    )
    return let(moved, lambda m: F.concat(F.lpad(m["a"].cast("string"), half, F.lit("0")), F.lpad(m["b"].cast("string"), rest, F.lit("0"))))


def _fill(format_of: Column, digits: Column) -> Column:
    """``format_of`` with its digits replaced by ``digits``, one for one."""
    gaps = F.split(format_of, "[0-9]", -1)
    return F.array_join(F.zip_with(gaps, F.split(digits, ""), lambda g, d: F.concat(F.coalesce(g, F.lit("")), F.coalesce(d, F.lit("")))), "")


def _card(key: Column, value: Column) -> Column:
    digits = _digits(value)
    body = _permute_digits(key, F.substr(digits, F.lit(1), F.length(digits) - 1))
    closed = let(body, lambda b: F.element_at(F.filter(F.transform(F.array(*[F.lit(str(i)) for i in range(10)]), lambda c: F.concat(b, c)), _luhn), 1))
    return _fill(value, closed)


def _phone(key: Column, value: Column) -> Column:
    """The first digit, where a country code begins, stays."""
    digits = _digits(value)
    return _fill(value, F.concat(F.substr(digits, F.lit(1), F.lit(1)), _permute_digits(key, F.substr(digits, F.lit(2), F.length(digits)))))


def _ssn(key: Column, value: Column) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01 to 99, serials from 0001 to 9999."""
    area, group, serial = (F.element_at(F.split(value, "-"), i).cast("int") for i in (1, 2, 3))
    moved = _permute(key, (area - 1 - (area > 666).cast("int")) * 99 + group - 1, serial - 1, F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"))

    def text(m: Column) -> Column:
        area = F.floor(m["a"] / 99) + 1
        return F.format_string("%03d-%02d-%04d", area + (area >= 666).cast("int"), m["a"] % 99 + 1, m["b"] + 1)

    return let(moved, text)


def _ip(key: Column, value: Column) -> Column:
    o = [F.element_at(F.split(value, r"\."), i).cast("long") for i in (1, 2, 3, 4)]
    size = F.lit(65536).cast("long")
    moved = _permute(key, o[0] * 256 + o[1], o[2] * 256 + o[3], size, size)
    return let(moved, lambda m: F.format_string("%d.%d.%d.%d", F.floor(m["a"] / 256), m["a"] % 256, F.floor(m["b"] / 256), m["b"] % 256))


def _date(key: Column, value: Column) -> Column:
    """Null when ``value`` is no day of the calendar in its format.

    With slashes, day and month are told apart by which of them exceeds 12;
    where neither does, the first is the month. A day written first must
    exceed 12 in the pseudonym, too, or it could read as a month. So such days
    are permuted on until one does, which keeps different days different.
    """
    a, b = (F.substring(value, i, 2).cast("int") for i in (1, 4))
    form = (
        F.when(value.contains("-"), "yyyy-MM-dd").when(value.contains("."), "dd.MM.yyyy").when((a > 12) & (b <= 12), "dd/MM/yyyy").otherwise("MM/dd/yyyy")
    )
    wide, high = DAY_GRID

    def moved(iso: Column) -> Column:
        place = F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))

        def permuted(a: Column, b: Column) -> Column:
            return _permute(key, a, b, F.lit(wide).cast("long"), F.lit(high).cast("long"))

        def date(m: Column) -> Column:
            return F.date_add(F.lit(FIRST_DAY).cast("date"), (m["a"] * high + m["b"]).cast("int"))

        readable = lambda m: (form != "dd/MM/yyyy") | (F.dayofmonth(date(m)) > 12)
        steps = F.array(*[F.lit(i) for i in range(MOST_STEPS)])
        start = permuted(F.floor(place / high), place % high)
        day = date(F.aggregate(steps, start, lambda m, _: F.when(readable(m), m).otherwise(permuted(m["a"], m["b"]))))
        written = F.coalesce(*[F.when(form == f, F.date_format(day, f)) for f in ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")])
        return F.when(place.between(0, wide * high - 1), written)

    year = F.when(form == "yyyy-MM-dd", F.substring(value, 1, 4)).otherwise(F.substring(value, 7, 4))
    day_first = form.isin("dd.MM.yyyy", "dd/MM/yyyy")
    first, second = F.substring(value, 1, 2), F.substring(value, 4, 2)
    iso = F.when(form == "yyyy-MM-dd", value).when(day_first, F.concat_ws("-", year, second, first)).otherwise(F.concat_ws("-", year, first, second))
    return let(iso, moved)


def _shift(half: Column, other: Column, key: Column, r: Column) -> Column:
    """Move every letter and digit of ``half`` within its class by noise of ``other``."""
    firsts, sizes = (F.lit(x) for x in _script_classes())

    def moved(c: Column, i: Column) -> Column:
        code, out = F.ascii(c), c
        for first, size in CLASSES:
            to = F.lit(first) + F.pmod(code - first + F.pmod(_noise(key, r, i, other), F.lit(size)), F.lit(size))
            out = F.when(code.between(first, first + size - 1), F.char(to)).otherwise(out)

        def in_script(at: Column) -> Column:
            first, size = F.element_at(firsts, at), F.element_at(sizes, at)
            to = first + F.pmod(code - first + F.pmod(_noise(key, r, i, other), size), size)
            return F.when(code < first + size, F.decode(F.unhex(F.lpad(F.hex(to), 8, "0")), "UTF-32")).otherwise(c)

        return F.when(code >= OTHER_SCRIPTS, let(F.size(F.filter(firsts, lambda x: x <= code)), in_script)).otherwise(out)

    return F.array_join(F.transform(F.split(half, ""), moved), "")


def _email(key: Column, value: Column) -> Column:
    """Another address of the same shape; the last label (``.com``) stays."""
    body, last = F.regexp_replace(value, r"\.[^.]*$", ""), F.regexp_extract(value, r"\.[^.]*$", 0)
    half = F.floor(F.length(body) / 2).cast("int")

    def step(s: Column, r: Column) -> Column:
        return F.struct(s["b"].alias("a"), _shift(s["a"], s["b"], key, r).alias("b"))

    start = F.struct(F.substr(body, F.lit(1), half).alias("a"), F.substr(body, half + 1, F.length(body)).alias("b"))
    rounds = F.array(*[F.lit(i) for i in range(4)])
    return F.concat(let(F.aggregate(rounds, start, step), lambda m: F.concat(m["a"], m["b"])), last)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value found by ``ANY``; the value itself if it fails its check."""
    digits = F.length(_digits(value))
    is_kind = {k: value.rlike(f"^(?:{p})$") for k, p in PATTERNS.items()}
    changed = (
        F.when(value.contains("@"), _email(key, value))
        .when(is_kind["ip"], _ip(key, value))
        .when(is_kind["ssn"], _ssn(key, value))
        .when(is_kind["date"], _date(key, value))
        .when((is_kind["phone"] | is_kind["national"]) & digits.between(8, 15), _phone(key, value))
        .when(is_kind["card"] & _luhn(_digits(value)), _card(key, value))
    )
    return F.coalesce(changed, value)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace the personal data in ``column`` by pseudonyms under the secret ``key``.

    The key reaches the workers as the value of a one-row table. It is no part
    of the plan, which Spark prints and logs.
    A null text stays null and a text without personal data stays as it is.
    Repeated rows get equal results, an empty table gives an empty one, and
    other columns pass through untouched.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], f"{KEY_COLUMN} string")
    text, key = F.col(column), F.col(KEY_COLUMN)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    joined = F.array_join(
        F.zip_with(F.split(text, ANY, -1), F.transform(found, lambda v: pseudonym(v, key)), lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))), ""
    )
    return with_constants(docs, secret).withColumn(column, F.when(text.rlike(ANY), joined).otherwise(text)).drop(KEY_COLUMN)
