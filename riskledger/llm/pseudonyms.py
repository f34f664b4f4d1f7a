"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Each value is permuted within its format by a keyed Feistel network: a card
number becomes another valid card number, a date another date, an IPv4
address another IPv4 address. The same value always becomes the same
pseudonym, so documents stay linked, and different values never meet. Values
that fail their format's check (a wrong check digit, the 31st of April) are
left as they are. All of it runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
DAYS = (17, 4297)  # 73,049 days from 1900 to 2099

#: Within the lengths that the format allows, and without going back, so that long runs of such characters stay cheap.
EMAIL = r"(?<!%)[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,126}+"
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
_GROUP = "[0-9A-Fa-f]{1,4}"
_GROUPS = f"(?:{_GROUP}(?::{_GROUP}){{0,6}})?"
#: With a digit at least, as names in program code may look like the rest.
IPV6 = rf"(?<!:)(?=[A-Fa-f:]*\d)(?:(?:{_GROUP}:){{7}}{_GROUP}|{_GROUPS}::{_GROUPS})(?!:)"
DATE = r"\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4}"
#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(
    rf"(?:{countries})\d\d(?:[ -]?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf"[ -]?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, countries in IBAN_COUNTRIES.items()
)
#: 13 to 19 digits in one run, in groups of four, as 4-6-4, 4-6-5 or 6-13; a short last group does not begin another number.
CARD = (
    r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1(?:\d{4}(?:\1\d{1,3}(?![ /]?\d))?|\d{1,3}(?![ /]?\d))"
    r"|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{6}[ -]\d{13}"
)
SSN = r"\d{3}-\d{2}-\d{4}"
_NEXT = r"(?:[ ./-]?\(?\d\)?)"
#: With a country code in any grouping, or ten digits as 3-3-4.
PHONE = rf"\+(?:1{_NEXT}{{10}}|[2-9]{_NEXT}{{7,14}})|(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}"
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: One pass finds all kinds; a value may not continue a longer number or word.
ANY = rf"(?<![\w.+-])(?:{EMAIL}|{IPV6}|{IPV4}|{DATE}|{IBAN}|{CARD}|{SSN}|{PHONE})(?![\w-]|\.\d)"


def _once(value: Column, change: Callable[[Column], Column]) -> Column:
    """change(value), with value computed once however often change uses it."""
    return F.transform(F.array(value), change)[0]


def _power(exponent: Column) -> Column:
    return F.pow(F.lit(10), exponent).cast("long")


def _round(key: str, step: int, half: Column, kind: str) -> Column:
    """Pseudo-random number below 2^52 from the key, the round and the other half."""
    mixed = F.sha2(F.concat(F.lit(f"{key}/{kind}/{step}/"), half.cast("string"), F.lit(f"/{key}")), 256)
    return F.conv(F.substring(mixed, 1, 13), 16, 10).cast("long")


def permuted(value: Column, left_size: Column | int, right_size: Column | int, key: str, kind: str) -> Column:
    """Keyed permutation of the whole numbers below left_size * right_size."""
    left_size, right_size = (F.lit(s).cast("long") if isinstance(s, int) else s.cast("long") for s in (left_size, right_size))

    def step(halves: Column, k: int) -> Column:
        if k % 2:
            right = (halves["right"] + _round(key, k, halves["left"], kind)) % right_size
            return F.struct(halves["left"].alias("left"), right.alias("right"))
        left = (halves["left"] + _round(key, k, halves["right"], kind)) % left_size
        return F.struct(left.alias("left"), halves["right"].alias("right"))

    start = F.struct(F.call_function("div", value, right_size).alias("left"), (value % right_size).alias("right"))
    # Each round runs as a step of a fold, so its halves are computed once.
    steps = F.array(*[F.lit(k) for k in range(ROUNDS)])

    def fold(halves: Column, k: Column) -> Column:
        return reduce(lambda other, n: F.when(k == n, step(halves, n)).otherwise(other), range(1, ROUNDS), step(halves, 0))

    return F.aggregate(steps, start, fold, lambda h: h["left"] * right_size + h["right"])


def _in_format(value: Column, digits: Column) -> Column:
    """value with its digits replaced in turn by those of digits."""
    position = F.transform(F.split(value, ""), lambda c: c.rlike(r"^\d$").cast("int"))

    def filled(digits: Column) -> Column:
        characters = F.transform(
            F.split(value, ""),
            lambda c, k: F.when(
                c.rlike(r"^\d$"),
                F.substring(digits, F.aggregate(F.slice(position, F.lit(1), k + 1), F.lit(0), lambda a, b: a + b), F.lit(1)),
            ).otherwise(c),
        )
        return F.array_join(characters, "")

    return _once(digits, filled)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _luhn_sum(digits: Column, doubled: Column) -> Column:
    """Check sum of a string of digits; those at even indexes count twice if doubled is 0, the others if it is 1."""
    numbers = F.transform(F.split(digits, ""), lambda c: c.cast("int"))
    weighed = F.transform(
        numbers, lambda n, k: F.when(k % 2 == doubled, F.when(n > 4, 2 * n - 9).otherwise(2 * n)).otherwise(n)
    )
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b)


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return (F.length(digits) >= 13) & (_luhn_sum(digits, F.length(digits) % 2) % 10 == 0)


def card(value: Column, key: str) -> Column:
    """Another card number of the same issuer digit and length with a right check digit.

    Where only the groups before the last one make a card number, the last one is kept.
    """

    def changed(number: Column) -> Column:
        digits = _digits(number)
        inner = F.length(digits) - 2
        right = F.floor(inner / 2)
        body = permuted(F.substring(digits, F.lit(2), inner).cast("long"), _power(inner - right), _power(right), key, "card")
        body = F.concat(F.substring(digits, 1, 1), F.lpad(body.cast("string"), inner, F.lit("0")))
        with_check = _once(body, lambda b: F.concat(b, ((10 - _luhn_sum(b, inner % 2) % 10) % 10).cast("string")))
        return F.concat(_in_format(number, with_check), F.substring(value, F.length(number) + 1, F.length(value)))

    shorter = F.regexp_replace(value, r"[ -]\d+$", "")
    return _once(F.when(_is_card(value), value).when(_is_card(shorter), shorter), changed)


def _rest_of_97(account: Column) -> Column:
    """Remainder of an account number without spaces, its first four characters moved to the end."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))
    codes = F.transform(F.split(moved, ""), lambda c: F.ascii(c))
    return F.aggregate(
        codes, F.lit(0), lambda a, c: F.when(c < 58, (a * 10 + c - 48) % 97).otherwise((a * 100 + c - 55) % 97)
    )


def iban(value: Column, key: str) -> Column:
    """Another account number of the same country with right check digits; letters stay, and digits before the last 18."""

    def checked(moved: Column) -> Column:
        plain = F.regexp_replace(F.concat(F.substring(moved, 1, 2), F.lit("00"), F.substring(moved, F.lit(5), F.length(moved))), "[ -]", "")
        check = F.lpad((98 - _rest_of_97(plain)).cast("string"), 2, "0")
        return F.concat(F.substring(moved, 1, 2), check, F.substring(moved, F.lit(5), F.length(moved)))

    count = F.least(F.length(_digits(value)) - 2, F.lit(18))
    right = _rest_of_97(F.regexp_replace(value, "[ -]", "")) == 1
    return F.when(right & (count > 0), _once(digits_after(value, key, "iban", count), checked))


def date(value: Column, key: str) -> Column:
    """Another day from 1900 to 2099; with dots day first, with slashes month first."""
    out = F.lit(None).cast("string")
    forms = {
        r"^\d{4}-": "yyyy-MM-dd", r"^\d\d\.\d\d\.": "dd.MM.yyyy", r"^\d\d/\d\d/": "MM/dd/yyyy",
        r"^(?:\d\.\d\d?|\d\d\.\d)\.": "d.M.yyyy", r"^(?:\d/\d\d?|\d\d/\d)/": "M/d/yyyy",
    }
    for pattern, form in forms.items():
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY))
        moved = permuted(day.cast("long"), *DAYS, key, "date").cast("int")
        changed = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved), form)
        out = F.when(value.rlike(pattern) & day.between(0, DAYS[0] * DAYS[1] - 1), changed).otherwise(out)
    return out


def ipv4(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b)
    moved = permuted(number, 1 << 16, 1 << 16, key, "ipv4")
    octets = [F.shiftright(moved, 8 * k).bitwiseAND(F.lit(255)).cast("string") for k in (3, 2, 1, 0)]
    return F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *octets))


def ipv6(value: Column, key: str) -> Column:
    """An IPv6 address made of a keyed digest of the old one in full; 128 bits keep values apart."""

    def groups(address: Column) -> Column:
        return F.filter(F.split(address, ":"), lambda g: g != "")

    zeros = F.concat(F.lit(":"), F.repeat(F.lit("0:"), 8 - F.size(groups(value))))
    full = F.transform(groups(F.replace(F.lower(value), F.lit("::"), zeros)), lambda g: F.lpad(g, 4, "0"))
    digest = F.substring(F.sha2(F.concat(F.lit(f"{key}/ipv6/"), F.array_join(full, ":")), 256), 1, 32)
    return F.when(F.size(full) == 8, F.regexp_replace(digest, "(.{4})(?=.)", "$1:"))


def digits_after(value: Column, key: str, kind: str, count: Column) -> Column:
    """The last count digits permuted, those before and all other characters kept."""
    digits = _digits(value)
    kept = F.length(digits) - count
    half = F.floor(count / 2)
    moved = permuted(F.substring(digits, kept + 1, count).try_cast("long"), _power(count - half), _power(half), key, kind)
    return _in_format(value, F.concat(F.substring(digits, F.lit(1), kept), F.lpad(moved.cast("string"), count, F.lit("0"))))


def phone(value: Column, key: str) -> Column:
    """Another phone number of the same country code and length."""
    digits = _digits(value)
    code = F.length(F.regexp_extract(digits, COUNTRY_CODE, 0))
    return digits_after(value, key, "phone", F.when(value.startswith("+"), F.length(digits) - code).otherwise(10))


def email(value: Column, key: str) -> Column:
    """An address at example.com whose name is a keyed digest of the whole old one; 80 bits keep values apart."""
    return F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(f"{key}/email/"), F.lower(value)), 256), 1, 20), F.lit("@example.com"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ANY; the value itself where its format's check fails."""
    changed = (
        F.when(value.contains("@"), email(value, key))
        .when(value.contains(":"), ipv6(value, key))
        .when(value.rlike(rf"^(?:{IPV4})$"), ipv4(value, key))
        .when(value.rlike(rf"^(?:{DATE})$"), date(value, key))
        .when(value.rlike("^[A-Z]"), iban(value, key))
        .when(value.rlike(rf"^(?:{CARD})$"), card(value, key))
        .when(value.rlike(rf"^(?:{SSN})$"), digits_after(value, key, "ssn", F.lit(9)))
        .otherwise(phone(value, key))
    )
    return F.coalesce(changed, value)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """docs with personal values in the text column replaced, and n_replaced, how many were.

    key is the secret that links pseudonyms to values; keep it as long as
    later documents have to link. A null text stays null with n_replaced 0.
    A column of docs that is already named n_replaced is replaced.
    """
    column, taken = F.col(f"`{text}`"), {name.lower() for name in docs.columns}
    old, new = [next(n for k in range(len(taken) + 1) if (n := name + "_" * k) not in taken) for name in ("values", "changed")]
    found = docs.withColumn(old, F.regexp_extract_all(column, F.lit(ANY), F.lit(0)))
    found = found.withColumn(new, F.transform(old, lambda v: pseudonym(v, key)))
    between = F.split(column, ANY)
    rebuilt = F.array_join(F.zip_with(between, F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    differs = F.zip_with(old, new, lambda a, b: a != b)
    replaced = F.size(F.filter(differs, lambda d: d))
    return (
        found.withColumn("n_replaced", F.coalesce(F.when(F.size(old) > 0, replaced), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col("n_replaced") > 0, rebuilt).otherwise(column))
        .drop(old, new)
    )
