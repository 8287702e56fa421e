"""Format-preserving pseudonyms for personal data in texts.

Validated numbers and dates are permuted by a keyed Feistel network within their own
format: a card number becomes another valid card number, a date another date. The same
value always gets the same pseudonym, so records stay linked across documents, and only
the holder of the key can undo it. Numbers that fail validation (wrong check digit,
octets above 255, impossible dates) are not personal data and stay as they are. The
names in e-mail addresses and labelled secrets are permuted letter by letter and digit by
digit. Texts keep their length. Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What may be personal, each kind as a regular expression.
_LABEL = r"""(?i:token|secret|password|api_key|apikey)["']? {0,2}[=:] {0,2}"""
SECRET_LABEL = _LABEL + """["']?"""
#: Up to the closing quote, blanks included; without quotes one word with a digit, or right behind "=".
SECRET = _LABEL + (r"""(?:"[^"\r\n]{6,}+(?=")|'[^'\r\n]{6,}+(?=')|["'][^"'\s]{6,}+"""
                   r"""|(?:(?<==)|(?=[^"'\s0-9]{0,64}[0-9]))[^"'\s]{6,}+)""")
#: Names are Latin words joined by single dots and dashes; other scripts and dot leaders are text before them.
_NAME = r"[A-Za-z0-9\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0300-\u036F\u1E00-\u1EFF_%+]"
EMAIL = (rf"(?<!{_NAME})(?<!{_NAME}[.-]){_NAME}++(?:[.-]{_NAME}++)*+[.-]*+"
         r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([/.])\d{2}\2\d{4})(?!\d)"
PHONE = (r"(?<![\d+])(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
         r"|\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4})(?!\d)")
#: Countries group digits in many ways; together they are 8 to 15.
FOREIGN_PHONE = r"(?<![\d+])\+[2-9](?:(?: ?\(|\) ?|[ .-])?\d){7,14}(?!\d)"
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
SOCIAL_SECURITY = r"(?<!\d)\d{3}-\d{2}-\d{4}(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
_NUMBERS = "|".join((ADDRESS, DATE, PHONE, FOREIGN_PHONE, SOCIAL_SECURITY, CARD))
#: All kinds together; what begins like a number is only tried where a number can begin.
PERSONAL = f"(?=[0-9+(])(?:{_NUMBERS})|(?=[TtSsPpAa]){SECRET}|{EMAIL}"
#: Signs without which a text holds none of these.
HINT = "[0-9@\"'=]"

#: Leading digits of card issuers.
ISSUERS = "^(?:4|5[1-5]|2[2-7]|3[0-9]|6[0245])"
#: Dates from 1900 to 2099 are 73,049 days, which is 17 * 4297.
FIRST_DAY, DAY_RADIX = "1900-01-01", (17, 4297)
DATE_FORMATS = (("-", "yyyy-MM-dd"), ("/", "yyyy/MM/dd"), (".", "yyyy.MM.dd"),
                ("/", "MM/dd/yyyy"), (".", "dd.MM.yyyy"))
#: A year has 221 dates after the 12th of a month, without 29 February; so many come before each month.
LATE_DAYS, LATE_BEFORE = 221, (0, 19, 35, 54, 72, 91, 109, 128, 147, 165, 184, 202)


def _hash(key: str, kind: str, i: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), i, other), 512)


def _feistel(start: Column, shift: Callable[[Column, Column, Column, int], Column], finish) -> Column:
    """Change the two halves of ``start`` in turn, each by a keyed hash of the other."""
    def step(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, shift(state["l"], i, state["r"], 0)).otherwise(state["l"]).alias("l"),
                        F.when(even, state["r"]).otherwise(shift(state["r"], i, state["l"], 1)).alias("r"))

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, step, finish)


def permute_number(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """Keyed permutation of the whole numbers from 0 to left * right - 1."""
    def shift(half: Column, i: Column, other: Column, side: int) -> Column:
        by = F.conv(F.substring(_hash(key, kind, i, other), 1, 14), 16, 10).cast("long")
        return (half + by) % (right if side else left)

    start = F.struct(F.call_function("div", value, right).alias("l"), (value % right).alias("r"))
    return _feistel(start, shift, lambda s: s["l"] * right + s["r"])


def permute_text(text: Column, key: str, kind: str) -> Column:
    """Keyed permutation of the texts with the same pattern of digits and small and capital letters."""
    def shift(half: Column, i: Column, other: Column, side: int) -> Column:
        stream = _hash(key, kind, i, other)

        def letter(char: Column, at: Column) -> Column:
            by = F.conv(stream.substr(at % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")
            code = F.ascii(char)
            turned = lambda first, size: F.char((F.lit(first) + (code - first + by) % size).cast("long"))
            return F.when(code.between(48, 57), turned(48, 10)).when(code.between(65, 90), turned(65, 26)) \
                .when(code.between(97, 122), turned(97, 26)).otherwise(char)

        return F.array_join(F.transform(F.split(half, ""), letter), "")

    middle = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(text.substr(F.lit(1), middle).alias("l"), text.substr(middle + 1, F.length(text)).alias("r"))
    return _feistel(start, shift, lambda s: F.concat(s["l"], s["r"]))


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute a string of up to 18 digits."""
    size = F.length(digits)
    low = F.ceil(size / 2)
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    return F.lpad(permute_number(digits.cast("long"), power(size - low), power(low), key, kind).cast("string"), size, F.lit("0"))


def _luhn(digits: Column) -> Column:
    """Luhn sum; a number is valid if it is a multiple of ten."""
    def add(total: Column, i: Column) -> Column:
        digit = F.reverse(digits).substr(i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _in_layout(found: Column, digits: Column) -> Column:
    """Put new digits in place of the old ones, keeping blanks and signs."""
    def char(i: Column) -> Column:
        old = found.substr(i, F.lit(1))
        place = F.length(F.regexp_replace(found.substr(F.lit(1), i), "[^0-9]", ""))
        return F.when(old.between("0", "9"), digits.substr(place, F.lit(1))).otherwise(old)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), char), "")


def _card(found: Column, digits: Column, key: str) -> Column:
    """Keep the issuer's digits, permute the others and give the result a valid check digit."""
    issuer = F.regexp_extract(digits, ISSUERS, 0)
    own = digits.substr(F.length(issuer) + 1, F.length(digits) - F.length(issuer) - 1)
    body = F.concat(issuer, _permute_digits(own, key, "card"))
    new = F.transform(F.array(body), lambda b: F.concat(b, (-_luhn(F.concat(b, F.lit("0"))) % 10 + 10) % 10))[0]
    return F.when(digits.rlike(ISSUERS) & (_luhn(digits) % 10 == 0), _in_layout(found, new))


def _phone(found: Column, digits: Column, key: str) -> Column:
    """Numbers of ten digits whose area and exchange begin with 2 to 9."""
    own = F.right(digits, F.lit(10))
    area, exchange, line = (own.substr(*map(F.lit, at)).cast("long") for at in ((1, 3), (4, 3), (7, 4)))
    value = ((area - 200) * 800 + exchange - 200) * 10000 + line
    new = F.transform(F.array(permute_number(value, F.lit(800), F.lit(8_000_000), key, "phone")), lambda v: F.concat(
        F.when(F.length(digits) > 10, F.lit("1")).otherwise(F.lit("")),
        (F.floor(v / 8_000_000) + 200).cast("string"), (F.floor(v / 10_000) % 800 + 200).cast("string"),
        F.lpad((v % 10_000).cast("string"), 4, "0")))[0]
    return F.when((area >= 200) & (exchange >= 200), _in_layout(found, new))


def _foreign_phone(found: Column, digits: Column, key: str) -> Column:
    """Keep the country code, and a zero in brackets after it, and permute the rest."""
    size = F.length(F.regexp_extract(digits, COUNTRY, 0)) + found.contains("(0)").cast("int")
    rest = _permute_digits(digits.substr(size + 1, F.length(digits) - size), key, "phone")
    return _in_layout(found, F.concat(digits.substr(F.lit(1), size), rest))


def _address(found: Column, digits: Column, key: str) -> Column:
    """Octets keep their number of digits: 0 to 9, 10 to 99 or 100 to 255."""
    parts = F.transform(F.split(found, r"\."), lambda x: F.struct(
        x.cast("long").alias("value"), F.element_at(F.array(*map(F.lit, (0, 10, 100))), F.length(x)).alias("least"),
        F.element_at(F.array(*map(F.lit, (10, 90, 156))), F.length(x)).cast("long").alias("size")))
    size = [parts[k]["size"] for k in range(4)]
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda v, x: v * x["size"] + x["value"] - x["least"])
    below = [size[1] * size[2] * size[3], size[2] * size[3], size[3], F.lit(1)]
    new = F.transform(
        F.array(permute_number(value, size[0] * size[1], size[2] * size[3], key, "address")),
        lambda v: F.concat_ws(".", *[(F.call_function("div", v, below[k].cast("long")) % size[k] + parts[k]["least"])
                                     .cast("string") for k in range(4)]))[0]
    return F.when(F.forall(parts, lambda x: x["value"].between(x["least"], 255)), new)


def _social_security(found: Column, digits: Column, key: str) -> Column:
    area, group, serial = (digits.substr(*map(F.lit, at)).cast("long") for at in ((1, 3), (4, 2), (6, 4)))
    value = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(v: Column) -> Column:
        first = F.floor(v / (99 * 9999))
        parts = ((first + F.when(first > 664, 2).otherwise(1), 3), (F.floor(v / 9999) % 99 + 1, 2), (v % 9999 + 1, 4))
        return F.concat_ws("-", *[F.lpad(x.cast("string"), n, "0") for x, n in parts])

    new = F.transform(F.array(permute_number(value, F.lit(898), F.lit(99 * 9999), key, "social")), written)[0]
    return F.when((area > 0) & (area < 900) & (area != 666) & (group > 0) & (serial > 0), new)


def _day_first(found: Column, key: str) -> Column:
    """Dates like 31/12/1999, which cannot begin with a month, among their own kind.

    So none of them gets the pseudonym of a date that does begin with its month.
    29 February moves among leap years.
    """
    day = F.try_to_timestamp(found, F.lit("dd/MM/yyyy")).cast("date")
    year, month = F.year(day), F.month(day)
    leap = (year % 4 == 0) & (year != 1900)
    late = F.dayofyear(day) - 1 - F.when(leap & (month > 2), 1).otherwise(0) - 12 * month

    def written(v: Column) -> Column:
        slot = (v % LATE_DAYS).cast("int")
        months = F.size(F.filter(F.array(*map(F.lit, LATE_BEFORE)), lambda first: first <= slot))
        common = F.date_add(F.lit("2001-01-01").cast("date"), slot + 12 * months)
        return F.concat(F.date_format(common, "dd/MM/"), (F.floor(v / LATE_DAYS) + 1900).cast("string"))

    value = ((year - 1900) * LATE_DAYS + late).cast("long")
    moved = F.transform(F.array(permute_number(value, F.lit(200), F.lit(LATE_DAYS), key, "late date")), written)[0]
    leap_year = permute_number(F.floor((year - 1904) / 4), F.lit(7), F.lit(7), key, "leap day") * 4 + 1904
    return F.when(year.between(1900, 2099) & (F.dayofmonth(day) > 12), F.when(
        (month == 2) & (F.dayofmonth(day) == 29), F.concat(F.lit("29/02/"), leap_year.cast("string"))).otherwise(moved))


def _date(found: Column, digits: Column, key: str) -> Column:
    """Dates from 1900 to 2099 in the layouts of DATE_FORMATS, or with the day first."""
    left, right = map(F.lit, DAY_RADIX)
    first = F.lit(FIRST_DAY).cast("date")

    def moved(pattern: str) -> Column:
        day = F.try_to_timestamp(found, F.lit(pattern)).cast("date")
        new = F.date_add(first, permute_number(F.datediff(day, first).cast("long"), left, right, key, "date").cast("int"))
        return F.when(F.year(day).between(1900, 2099), F.date_format(new, pattern))

    return F.coalesce(*[F.when(found.contains(sign), moved(pattern)) for sign, pattern in DATE_FORMATS],
                      F.when(found.contains("/"), _day_first(found, key)))


def _pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match; null if it fails validation."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    label = F.regexp_extract(found, f"^(?:{SECRET_LABEL})", 0)
    kinds = ((ADDRESS, _address), (DATE, _date), (SOCIAL_SECURITY, _social_security), (PHONE, _phone),
             (FOREIGN_PHONE, _foreign_phone), (CARD, _card))
    result = F.when(label != "", F.concat(label, permute_text(
        found.substr(F.length(label) + 1, F.length(found)), key, "secret"))) \
        .when(found.contains("@"), F.concat(permute_text(F.substring_index(found, "@", 1), key, "name"),
                                            F.lit("@"), F.substring_index(found, "@", -1)))
    for pattern, change in kinds:
        result = result.when(found.rlike(f"^(?:{pattern})$"), change(found, digits, key))
    return result


def pseudonymised(text: Column, key: str) -> Column:
    """A text with all personal data replaced; the parts between stay as they are."""
    def replace(found: Column) -> Column:
        changed = F.zip_with(F.split(text, PERSONAL, -1), found, lambda part, one: F.concat(
            part, F.coalesce(_pseudonym(one, key), one, F.lit(""))))
        return F.when(F.size(found) > 0, F.array_join(changed, "")).otherwise(text)

    found = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    return F.when(text.rlike(HINT), F.transform(F.array(found), replace)[0]).otherwise(text)


def with_pseudonyms(documents: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in their column text; everything else is unchanged.

    ``key`` is the secret that fixes the permutations. Null and empty texts stay so, and
    repeated rows and values get equal results in every run with the same key.
    """
    return documents.withColumn("text", pseudonymised(F.col("text"), key))
