"""Format-preserving pseudonyms for personal data in texts.

Payment cards, social security numbers, phone numbers, IPv4 addresses and
calendar dates are recognised by pattern, validated, and replaced by another
value of the same format.  The replacement is a keyed permutation of the
format's values (a Feistel network over two digits of mixed radix), so equal
values get equal pseudonyms in every document, different values never collide,
and whoever holds the key can invert it.  E-mail addresses have no bounded
value range; their local part and domain become keyed digests.

The work is one narrow projection: no shuffle, and texts without a digit or
an ``@`` skip the search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.columns import free_name, with_value

ROUNDS = 8
#: Dates from 1700-01-01 to 2099-12-31 are exactly one 400-year cycle of the calendar: 27 x 5411 days.
FIRST_DATE, LAST_DATE, DATE_RADIX = "1700-01-01", "2099-12-31", (27, 5411)

#: Of these dates, as many have a day above 12: 9 x 9833 in 4800 months.
LATE_DATES, LATE_RADIX, MONTHS = 88_497, (9, 9833), 4800

#: The year comes first or last.  Dates inside a path, between more slashes, are left out.
DATE = (r"\d{4}-\d{2}-\d{2}|\d{4}\.\d{2}\.\d{2}|(?<!/)\d{4}/\d{2}/\d{2}(?!/)"
        r"|\d{1,2}-\d{1,2}-\d{4}|\d{1,2}\.\d{1,2}\.\d{4}|(?<!/)\d{1,2}/\d{1,2}/\d{4}(?!/)")
SSN = r"\d{3}-\d{2}-\d{4}"
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
#: Country calling codes; none is the beginning of another.
COUNTRY = r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{2})"
#: Ten digits in groups of 3, 3 and 4, or a country code and a number in any groups.
PHONE = (r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
         rf"|\+{COUNTRY}(?:[ .-]?\(\d{{1,5}}\)(?:[ .-]?\d){{5,12}}|(?:[ .-]?\d){{7,13}})")
CARD = r"\d{13,19}|\d{4}(?:-\d{4}){3}|\d{4}(?: \d{4}){3}"
EMAIL = r"(?<![\p{L}\p{N}_%+.@-])[\p{L}\p{N}_%+.-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
#: Anything that may be personal data; each find is then told apart and validated on its own.
END = r"(?![\p{L}\p{N}_@-]|\.\d)"
CANDIDATE = (rf"{EMAIL}|(?<![\p{{L}}\p{{N}}_.@+-])(?:(?:{DATE})(?:(?=T\d{{2}})|{END})|(?:{SSN}|{PHONE}|{IPV4}|{CARD}){END})")


def _number(digits: Column) -> Column:
    return F.conv(digits, 10, 10).cast("long")


def _padded(value: Column, width: Column | int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _column(key: Column | str) -> Column:
    return key if isinstance(key, Column) else F.lit(key)


def _draw(key: Column | str, kind: str, step: Column, value: Column, below: Column) -> Column:
    """A keyed pseudo-random number in ``[0, below)`` from 52 bits of SHA-256."""
    digest = F.sha2(F.concat_ws("|", _column(key), F.lit(kind), step.cast("string"), value.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 13), 16, 10).cast("long"), below)


def permute(value: Column, high: Column | int, low: Column | int, key: Column | str, kind: str) -> Column:
    """Keyed permutation of the whole numbers below ``high * low`` (below 2^63).

    The value is written as two digits of these radices; each step adds to one
    of them a keyed function of the other, which can always be undone.
    """
    high, low = (r if isinstance(r, Column) else F.lit(r) for r in (high, low))
    high, low = high.cast("long"), low.cast("long")

    def step(a: Column, i: Column) -> Column:
        first = F.pmod(a["h"] + _draw(key, kind, i, a["l"], high), high)
        second = F.pmod(a["l"] + _draw(key, kind, i, a["h"], low), low)
        return F.when(i % 2 == 1, F.struct(first.alias("h"), a["l"].alias("l"))).otherwise(
            F.struct(a["h"].alias("h"), second.alias("l")))

    start = F.struct(F.call_function("div", value, low).alias("h"), F.pmod(value, low).alias("l"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda a: a["h"] * low + a["l"])


def _late_date(day: Column, key: Column | str) -> Column:
    """Permutes the dates whose day is above 12 among themselves, by their rank."""
    first = F.lit(FIRST_DATE).cast("date")

    def before(month: Column) -> Column:
        return F.datediff(F.add_months(first, month), first) - month * 12

    def date(rank: Column) -> Column:
        about = F.floor(rank * MONTHS / LATE_DATES).cast("int")
        month = F.array_max(F.filter(F.sequence(about - 1, about + 1), lambda m: before(m) <= rank))
        return F.date_add(F.add_months(first, month), rank - before(month) + 12)

    rank = before((F.year(day) - F.year(first)) * 12 + F.month(day) - 1) + F.dayofmonth(day) - 13
    return F.get(F.transform(F.array(permute(rank.cast("long"), *LATE_RADIX, key, "late date").cast("int")), date), F.lit(0))


def _date(found: Column, key: Column | str) -> Column:
    """The order of the fields and the punctuation stay, and equal dates stay equal however they are written.

    The first of two short fields is the day.  If only the month can come first,
    it also does in the pseudonym, so that no other date has the same one.
    """
    first, year_first, short = F.lit(FIRST_DATE).cast("date"), found.rlike(r"^\d{4}"), F.length(found) < 10

    def read(order: str) -> Column:
        fields = F.regexp_replace(found, r"^(\d+)\D(\d+)\D(\d+)$", order)
        return F.try_to_timestamp(fields, F.lit("yyyy-M-d")).cast("date")

    def written(day: Column, layout: Column) -> Column:
        return F.regexp_replace(F.call_function("date_format", day, layout), F.lit("-"), F.regexp_extract(found, r"\D", 0))

    day, late = F.when(year_first, read("$1-$2-$3")).otherwise(read("$3-$2-$1")), F.when(~year_first, read("$3-$1-$2"))
    moved = F.date_add(first, permute(F.datediff(day, first).cast("long"), *DATE_RADIX, key, "date").cast("int"))
    layout = F.when(year_first, "yyyy-MM-dd").when(short, "d-M-yyyy").otherwise("dd-MM-yyyy")
    return (F.when(day.between(FIRST_DATE, LAST_DATE), written(moved, layout))
            .when(day.isNull() & late.between(FIRST_DATE, LAST_DATE),
                  written(_late_date(late, key), F.when(short, "M-d-yyyy").otherwise("MM-dd-yyyy"))))


def _ssn(found: Column, key: Column | str) -> Column:
    """Only assigned numbers are counted: areas 001 to 899 but 666, groups from 01 and serials from 0001."""
    area, group, serial = (F.substring(found, *place).cast("long") for place in ((1, 3), (5, 2), (8, 4)))
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def written(new: Column) -> Column:
        place = F.call_function("div", new, F.lit(99 * 9999))
        return F.concat_ws("-", _padded(place + F.when(place >= 665, 2).otherwise(1), 3),
                           _padded(F.pmod(F.call_function("div", new, F.lit(9999)), F.lit(99)) + 1, 2), _padded(F.pmod(new, F.lit(9999)) + 1, 4))

    assigned = found.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}$")
    return F.when(assigned, F.get(F.transform(F.array(permute(number, 898 * 99, 9999, key, "ssn")), written), F.lit(0)))


def _phone(found: Column, key: Column | str) -> Column:
    """The country code, a trunk prefix ``(0)`` after it and the punctuation stay; the other digits are permuted."""
    code = F.regexp_extract(found, rf"^(?:\+{COUNTRY}(?:[ .-]?\(0\))?)?", 0)
    pieces = F.regexp_extract_all(F.substring(found, F.length(code) + 1, F.length(found)), F.lit(r"\D*\d"), F.lit(0))
    digits = F.regexp_replace(F.array_join(pieces, ""), r"\D", "")
    width = F.length(digits)
    low = F.pow(F.lit(10), F.floor(width / 2)).cast("long")
    high = F.pow(F.lit(10), width - F.floor(width / 2)).cast("long")
    new = F.split(_padded(permute(_number(digits), high, low, key, "phone"), width), "")
    return F.concat(code, F.array_join(F.zip_with(
        pieces, new, lambda old, digit: F.concat(F.regexp_replace(old, r"\d", ""), digit)), ""))


def _ipv4(found: Column, key: Column | str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * 256 + p)
    new = F.array(permute(value, 65536, 65536, key, "ipv4"))
    dotted = F.transform(new, lambda v: F.concat_ws(".", *[
        F.pmod(F.shiftright(v, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]))
    return F.when(F.array_max(parts) < 256, F.get(dotted, F.lit(0)))


def _card(found: Column, key: Column | str) -> Column:
    """All digits but the last are permuted; the last one again makes the Luhn sum right."""
    digits = F.regexp_replace(found, r"\D", "")
    width = F.length(digits) - 1
    low = F.pow(F.lit(10), F.floor(width / 2)).cast("long")
    high = F.pow(F.lit(10), width - F.floor(width / 2)).cast("long")
    body = F.array(_padded(permute(_number(F.substring(digits, F.lit(1), width)), high, low, key, "card"), width))
    whole = F.flatten(F.transform(body, lambda b: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(b, d.cast("string"))), _luhn)))
    gap = F.regexp_extract(found, r"[ -]", 0)
    return F.when(_luhn(digits), F.regexp_replace(
        F.get(whole, F.lit(0)), F.lit(r"(\d{4})(?=\d)"),
        F.when(gap == "", F.lit("$1")).otherwise(F.concat(F.lit("$1"), gap))))


def _email(found: Column, key: Column | str) -> Column:
    def digest(kind: str, value: Column, width: int) -> Column:
        return F.substring(F.sha2(F.concat_ws("|", _column(key), F.lit(kind), F.lower(value)), 256), 1, width)

    return F.concat(F.lit("u"), digest("email", found, 12), F.lit("@d"),
                    digest("domain", F.substring_index(found, "@", -1), 8), F.lit(".invalid"))


def pseudonym(found: Column, key: Column | str) -> Column:
    """The replacement of one candidate; null if it is no valid personal value."""
    def is_a(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    return (F.when(found.contains("@"), _email(found, key)).when(is_a(DATE), _date(found, key))
            .when(is_a(SSN), _ssn(found, key)).when(is_a(IPV4), _ipv4(found, key))
            .when(is_a(PHONE), _phone(found, key)).otherwise(_card(found, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text",
                 replaced: str = "n_replaced") -> tuple[DataFrame, str]:
    """``docs`` with personal values in ``text`` replaced, and the number of replaced values in one more column.

    Also returns that column's name, which gets underscores if ``docs`` has
    such a column.  Everything else, invalid look-alikes included (a card number
    with a wrong check digit, an octet above 255, a day that does not exist),
    stays as it is.  A null text stays null, with 0 values.
    """
    kept = list(docs.columns)
    count, finds, news, secret = (free_name(docs, n) for n in (replaced, "f", "g", "secret"))
    body = F.col(f"`{text}`")
    df = with_value(docs, finds, F.when(body.rlike("[0-9@]"),
                                        F.regexp_extract_all(body, F.lit(CANDIDATE), F.lit(0))))
    # The key comes as the value of a table: written into the expressions, it would stand in plans and event logs.
    df = with_value(df, secret, docs.sparkSession.createDataFrame([(key,)], "key string").scalar())
    df = with_value(df, news, F.transform(finds, lambda found: pseudonym(found, F.col(secret))))
    n = F.coalesce(F.size(F.filter(news, lambda new: new.isNotNull())), F.lit(0))
    n = F.when(F.col(news).isNull(), 0).otherwise(n).cast("long")
    values = F.zip_with(finds, news, lambda old, new: F.coalesce(new, old))
    pieces = F.zip_with(F.split(body, CANDIDATE, -1), values, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    new_text = F.when(n > 0, F.array_join(pieces, "")).otherwise(body)
    return df.select(*[new_text.alias(c) if c == text else F.col(f"`{c}`") for c in kept], n.alias(count)), count
