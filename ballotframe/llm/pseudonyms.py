"""Replace personal numbers, dates and addresses with keyed pseudonyms of the same format.

Each value is permuted within the values of its own format by a Feistel network
of keyed hashes. A permutation never maps two values to one, and under one key
equal values get equal pseudonyms in every document, so records stay linked.

* payment card numbers with a right check digit stay card numbers with one
* telephone numbers keep their country code and their layout
* IPv4 addresses stay IPv4 addresses
* calendar dates stay dates of the same century, in the same notation
* US social security and UK national insurance numbers stay valid ones in the same layout
* the name in an e-mail address becomes one of the same length, or of 12 characters if it has other letters than A-Z
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.sources.tables import read_table

ROUNDS = 10
KEY_SETTING = "spark.ballotframe.pseudonymKey"

EMAIL = r"(?<![\p{L}\p{M}\p{N}_.%+-])[\p{L}\p{M}\p{N}_.%+-]++@[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)+"
SOCIAL_SECURITY = r"(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w]|[.-]\d)"
NATIONAL_INSURANCE = r"(?<!\w)[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z](?: ?\d\d){3} ?[A-D](?!\w)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\d]|\.\d)"
DATE = r"(?<![\d./-])(?:(?:1[6-9]|20)\d\d-[01]\d-[0-3]\d|[0-3]\d([./])[01]\d\1(?:1[6-9]|20)\d\d)(?![\d/-]|\.\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?!\d)"
CARD = r"(?<![\d+.-])\d(?:[ -]?\d){12,18}(?![\d]|[.-]\d)"
#: How cards are printed, likelier layouts first. Each is tried from every number on, so that an
#: expiry date, a security code or any other number beside a card doesn't hide it.
CARD_LAYOUTS = (
    r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}", r"\d{4}[ -]\d{6}[ -]\d{4}", r"\d{13,19}",
    r"\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3}", r"\d{4}(?:[ -]\d{3}){3}", r"\d{8}[ -]\d{8}", r"\d{6}[ -]\d{13}",
)
CARD_BEGIN, CARD_END = r"(?<![\d+.])", r"(?!\d|\.\d)"


def _permute(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below ``left * right``: the halves change in turn, each by a hash of the other."""

    def noise(turn: Column, half: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, half, left, right), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def turn(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(i % 2 == 1, F.struct(((a + noise(i, b, left)) % left).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), ((b + noise(i, a, right)) % right).alias("b"))
        )

    halves = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, right).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda p: p["a"] * right + p["b"])


def _power(base: int, exponent: Column) -> Column:
    return F.element_at(F.array(*[F.lit(base**i).cast("long") for i in range(10)]), exponent.cast("int") + 1)


def _digits(text: Column, key: str, kind: str, base: int = 10) -> Column:
    """Permute a text of up to 18 digits, or 12 in base 36, among those of its length."""
    n = F.char_length(text)
    small = F.floor(n / 2)
    value = F.conv(text, base, 10).cast("long")
    found = _permute(value, _power(base, n - small), _power(base, small), key, kind)
    return F.lpad(F.lower(F.conv(found.cast("string"), 10, base)), n, "0")


def _in_layout(match: Column, digits: Column) -> Column:
    """``match`` with its digits replaced one by one."""
    start = F.struct(F.lit("").alias("done"), digits.alias("rest"))

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["done"], F.when(is_digit, F.left(state["rest"], F.lit(1))).otherwise(char)).alias("done"),
            F.when(is_digit, F.substr(state["rest"], F.lit(2))).otherwise(state["rest"]).alias("rest"),
        )

    return F.aggregate(F.split(match, ""), start, put, lambda s: s["done"])


def _only_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _card(match: Column, key: str) -> Column:
    digits = _only_digits(match)
    payload = _digits(F.left(digits, F.char_length(digits) - 1), key, "card")
    return F.when(F.call_function("luhn_check", digits), _in_layout(match, F.concat(payload, _check_digit(payload)))).otherwise(match)


def _check_digit(payload: Column) -> Column:
    doubled = F.transform(
        F.split(F.reverse(payload), ""),
        lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)),
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return ((10 - total % 10) % 10).cast("string")


def _phone(match: Column, key: str) -> Column:
    digits = _only_digits(match)
    kept = F.greatest(F.char_length(digits) - 10, F.lit(0))
    own = _digits(F.substr(digits, kept + 1), key, "phone")
    return _in_layout(match, F.concat(F.left(digits, kept), own))


def _ipv4(match: Column, key: str) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    half = F.lit(1 << 16).cast("long")
    found = _permute(value, half, half, key, "ipv4")
    octets = F.transform(F.sequence(F.lit(24), F.lit(0), F.lit(-8)), lambda s: F.call_function("shiftright", found, s) % 256)
    return F.array_join(F.transform(octets, lambda o: o.cast("string")), ".")


def _date(match: Column, key: str) -> Column:
    iso = F.substring(match, 5, 1) == "-"
    mark = F.when(iso, "-").otherwise(F.substring(match, 3, 1))
    parts = F.split(match, "[./-]")
    year, month, day = F.when(iso, parts[0]).otherwise(parts[2]), parts[1], F.when(iso, parts[2]).otherwise(parts[0])
    date = F.try_to_timestamp(F.concat_ws("-", year, month, day), F.lit("yyyy-MM-dd")).cast("date")
    century = F.floor(F.year(date) / 100).cast("int")
    first = F.make_date(century * 100, F.lit(1), F.lit(1))
    # A century has 36,525 = 75 * 487 days if its first year is a leap year, else 36,524 = 92 * 397.
    leap = century % 4 == 0
    left = F.when(leap, 75).otherwise(92).cast("long")
    right = F.when(leap, 487).otherwise(397).cast("long")
    found = F.date_add(first, _permute(F.date_diff(date, first).cast("long"), left, right, key, "date").cast("int"))
    pieces = [F.date_format(found, p) for p in ("yyyy", "MM", "dd")]
    new = F.when(iso, F.concat_ws("-", *pieces)).otherwise(
        F.concat(pieces[2], mark, pieces[1], mark, pieces[0])
    )
    return F.coalesce(new, match)


def _email(match: Column, key: str) -> Column:
    """Permute each run of letters and digits before the @, 12 characters at a time."""
    name = F.substring_index(match, "@", 1)
    runs = F.regexp_extract_all(name, F.lit(r"[A-Za-z0-9]{1,12}|[^A-Za-z0-9]+"), F.lit(0))
    new = F.transform(runs, lambda r: F.when(r.rlike("^[A-Za-z0-9]"), _digits(F.lower(r), key, "email", 36)).otherwise(r))
    # Letters beyond A-Z have no alphabet of their own to be permuted in, so a keyed hash stands for such a name.
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit("name"), F.lower(name)), 256)
    hashed = F.lpad(F.lower(F.conv(F.substring(digest, 1, 15), 16, 36)), 12, "0")
    return F.concat(F.when(name.rlike(r"[^\x00-\x7F]"), hashed).otherwise(F.array_join(new, "")), F.lit("@"), F.substring_index(match, "@", -1))


def _social_security(match: Column, key: str) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01 to 99 and serial numbers from 0001 to 9999."""
    area, group, serial = (F.substring(match, at, n).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    place = (area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1
    left, right = F.lit(898 * 99).cast("long"), F.lit(9999).cast("long")
    found = _permute(place * right + serial - 1, left, right, key, "social security")
    place, serial = F.floor(found / right), found % right + 1
    area = F.floor(place / 99) + 1
    area = area + F.when(area >= 666, 1).otherwise(0)
    return F.format_string("%03d-%02d-%04d", area, place % 99 + 1, serial)


def _national_insurance(match: Column, key: str) -> Column:
    return _in_layout(match, _digits(_only_digits(match), key, "national insurance"))


_KINDS: tuple[tuple[str, Callable[[Column, str], Column]], ...] = (
    (EMAIL, _email), (IPV4, _ipv4), (DATE, _date), (SOCIAL_SECURITY, _social_security),
    (NATIONAL_INSURANCE, _national_insurance), (CARD, _card), (PHONE, _phone),
)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; a value of no known format, or one that fails its check, stays."""
    chosen = F.when(F.lit(False), value)
    for pattern, permuted in _KINDS:
        chosen = chosen.when(value.rlike(f"^(?:{pattern})$"), permuted(value, key))
    return chosen.otherwise(value)


def _personal(text: Column) -> Column:
    """The pattern of all personal values of one text, in which its cards stand as they are written there.

    Only the check digit tells a card from the numbers around it, so the cards are looked up first.
    """
    layouts = [F.regexp_extract_all(text, F.lit(f"{CARD_BEGIN}(?=({p}){CARD_END})"), F.lit(1)) for p in CARD_LAYOUTS]
    written = F.concat(*layouts, F.regexp_extract_all(text, F.lit(CARD), F.lit(0)))
    cards = F.array_distinct(F.filter(written, lambda c: F.call_function("luhn_check", _only_digits(c))))
    before, after = ("|".join(f"(?:{p})" for p in kinds) for kinds in ((EMAIL, IPV4, DATE, SOCIAL_SECURITY, NATIONAL_INSURANCE), (PHONE,)))
    card = F.concat(F.lit(f"|{CARD_BEGIN}(?:"), F.array_join(cards, "|"), F.lit(f"){CARD_END}|"))
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}") & (F.size(cards) > 0), F.concat(F.lit(before), card, F.lit(after))).otherwise(
        f"{before}|{after}"
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal values replaced in ``text``, and ``replaced``, their number.

    A text without any stays as it is; a null text stays null with ``replaced`` 0.
    Any other column named ``replaced`` is overwritten. The key is part of the
    query plan, so event logs that record plans need the same care as the key.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    # Longer than any name of the table, so that no column of it is replaced.
    taken = max(docs.columns, key=len)
    personal, found, new = (f"{taken}_{name}" for name in ("personal", "found", "new"))
    between = F.split(text, F.col(personal))
    joined = F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda differs: differs)
    return (
        docs.withColumn(personal, _personal(F.col(text)))
        .withColumn(found, F.when(F.rlike(text, F.col(personal)), F.regexp_extract_all(text, F.col(personal), F.lit(0))))
        .withColumn(new, F.transform(found, lambda v: pseudonym(v, key)))
        .withColumn("replaced", F.when(F.col(found).isNull(), 0).otherwise(F.size(changed)).cast("long"))
        .withColumn(text, F.when(F.col(found).isNull(), F.col(text)).otherwise(F.array_join(joined, "")))
        .drop(personal, found, new)
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal values.

    The key comes from the session's ``spark.ballotframe.pseudonymKey``. Without
    one each run draws its own, so values are linked within a run only.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(read_table(spark, data_dir, "documents").select("doc_id", "text"), key)
