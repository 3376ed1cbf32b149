"""Replace personal data in texts by keyed pseudonyms of the same format."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trellis.llm.arrays import let, scan

KEY_CONF = "spark.trellis.pseudonym.key"
ROUNDS = 8
_EDGE = r"(?<![\p{L}\p{N}._%+-])"
# What to look for, in order of trial; dates are checked further before they are replaced.
PATTERNS = {
    "email": _EDGE + r"[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "ip": _EDGE + r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)",
    "date": _EDGE + r"(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\p{L}\p{N}])",
    "phone": _EDGE + r"(?:(?:\+\d{1,3}|1)[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\p{L}\p{N}])",
}
# Plus signs and opening brackets may stand before a phone number, so its edge allows them.
PATTERNS["phone"] = PATTERNS["phone"].replace(_EDGE, r"(?<![\p{L}\p{N}+(])")
ANY = "|".join(PATTERNS.values())
# Cards are looked for in what lies between: digits that may go on with numbers that are no part of a card,
# and the letter behind them, if any, which tells that the last number is none.
DIGITS = _EDGE + r"(?=\d(?:[ -]?\d){12})\d[0-9 -]*+[\p{L}\p{N}]?"
CARD_SIZES = range(19, 12, -1)
FIRST_DAY, DAYS = "1800-01-01", 146_097  # 400 years of the calendar repeat exactly; 146,097 = 27 * 5,411
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "dd/MM/yyyy", ".": "dd.MM.yyyy"}
MONTH_FIRST = "MM/dd/yyyy"  # tried where the day cannot come first
LATE_DAYS, MONTHS = 88_497, 4_800  # days after the 12th of their month in the 400 years; 88,497 = 9 * 9,833


def _digest(key: str, *parts: Column) -> Column:
    """60 bits that depend on the secret key and the parts."""
    text = F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def feistel(value: Column, low: Column | int, high: Column | int, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to `low * high - 1`.

    Each round shifts one half by a digest of the other, which the same digest undoes; no two values
    share an image.
    """
    low, high = (x if isinstance(x, Column) else F.lit(x) for x in (low, high))
    low, high = low.cast("long"), high.cast("long")

    def turn(halves: Column, i: Column) -> Column:
        a, b = halves["a"], halves["b"]
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(a + F.pmod(_digest(key, i, b), low), low)).otherwise(a).alias("a"),
            F.when(even, b).otherwise(F.pmod(b + F.pmod(_digest(key, i, a), high), high)).alias("b"),
        )

    start = F.struct(F.pmod(value, low).alias("a"), F.floor(value / low).cast("long").alias("b"))
    return F.aggregate(F.array(*[F.lit(i) for i in range(ROUNDS)]), start, turn, lambda h: h["b"] * low + h["a"])


def _permute_digits(digits: Column, key: str) -> Column:
    """Permute digit texts of up to 18 digits among those of equal length."""
    power = lambda n: F.element_at(F.array(*[F.lit(10**i) for i in range(10)]), (n + 1).cast("int"))
    half = F.floor(F.length(digits) / 2)
    moved = feistel(digits.cast("long"), power(half), power(F.length(digits) - half), key)
    return F.lpad(moved.cast("string"), F.length(digits), F.lit("0"))


def _into(match: Column, digits: Column) -> Column:
    """Put new digits where the old ones stood and keep what stands between them."""
    return F.array_join(F.zip_with(F.split(match, "[0-9]", -1), F.split(digits, ""), lambda gap, d: F.concat(gap, F.coalesce(d, F.lit("")))), "")


def _valid_card(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(match: Column, key: str) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    body = F.concat(F.substring(digits, 1, 1), _permute_digits(F.substr(digits, F.lit(2), F.length(digits) - 2), f"{key}:card"))
    check = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: _valid_card(F.concat(body, d)))
    return _into(match, F.concat(body, check[0]))


def _phone(match: Column, key: str) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    country = F.length(digits) - 10
    return _into(match, F.concat(F.substr(digits, F.lit(1), country), _permute_digits(F.right(digits, F.lit(10)), f"{key}:phone")))


def _ip(match: Column, key: str) -> Column:
    part = F.transform(F.split(match, r"\."), lambda x: x.cast("long"))
    moved = feistel(((part[0] * 256 + part[1]) * 256 + part[2]) * 256 + part[3], 65_536, 65_536, f"{key}:ip")
    return F.concat_ws(".", *[(F.shiftright(moved, shift) % 256).cast("string") for shift in (24, 16, 8, 0)])


def _date(match: Column, day: Column, pattern: str, key: str) -> Column:
    moved = feistel(F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long"), 27, 5_411, f"{key}:date")
    return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")), pattern)


def _month_first_date(day: Column, key: str) -> Column:
    """Another date after the 12th, so that it cannot be taken for one of the dates written day first."""
    first = F.lit(FIRST_DAY).cast("date")
    before = lambda month: F.datediff(F.add_months(first, month), first) - 12 * month  # late days of all earlier months
    month = (F.year(day) - int(FIRST_DAY[:4])) * 12 + F.month(day) - 1

    def written(moved: Column) -> Column:
        near = F.floor(moved * MONTHS / LATE_DAYS).cast("int")
        months = F.filter(F.sequence(F.greatest(near - 1, F.lit(0)), near + 1), lambda m: before(m) <= moved)
        return let(F.array_max(months), lambda m: F.date_format(F.date_add(F.add_months(first, m), moved - before(m) + 12), MONTH_FIRST))

    return let(feistel((before(month) + F.dayofmonth(day) - 13).cast("long"), 9, 9_833, f"{key}:date").cast("int"), written)


def _pseudonym(match: Column, key: str) -> Column:
    """`struct(kind, value)` of one match; the kind is NULL where a check failed and the value stays."""
    pair = lambda kind, value: F.struct(F.lit(kind).cast("string").alias("kind"), value.alias("value"))
    mail = F.concat(F.lit("p"), F.substring(F.sha2(F.concat_ws(":", F.lit(f"{key}:email"), F.lower(match)), 256), 1, 15), F.lit("@mail.invalid"))
    out = F.when(F.contains(match, F.lit("@")), pair("email", mail)).when(match.rlike(f"^(?:{PATTERNS['ip']})$"), pair("ip", _ip(match, key)))
    for mark, pattern in DATE_FORMATS.items():
        day = F.try_to_timestamp(match, F.lit(pattern)).cast("date")
        known = (F.length(match) == 10) & F.contains(match, F.lit(mark)) & day.between("1800-01-01", "2199-12-31")
        out = out.when(known, pair("date", _date(match, day, pattern, key)))
    day = F.try_to_timestamp(match, F.lit(MONTH_FIRST)).cast("date")
    known = (F.length(match) == 10) & F.contains(match, F.lit("/")) & day.between("1800-01-01", "2199-12-31")
    out = out.when(known, pair("date", _month_first_date(day, key)))
    out = out.when(match.rlike(f"^(?:{PATTERNS['phone']})$"), pair("phone", _phone(match, key)))
    return out.otherwise(pair(None, match))


def _cards(run: Column, key: str) -> Column:
    """`struct(value, n)`: a run of numbers with its card numbers replaced, and how many they are.

    A card starts at the start of the run or behind a blank and ends where a number ends.  The longest one
    with a valid check digit counts, and the search goes on behind it.
    """

    def longest(pieces: Column, i: Column) -> Column:
        rest = F.array_join(F.slice(pieces, i + 1, CARD_SIZES[0]), "")
        sizes = F.array(*[F.regexp_extract(rest, rf"^\d(?:[ -]?\d){{{n - 1}}}(?![\p{{L}}\p{{N}}])", 0) for n in CARD_SIZES])
        return F.get(F.filter(sizes, lambda c: (c != "") & _valid_card(F.regexp_replace(c, "[^0-9]", ""))), F.lit(0))

    def step(covered: Column, item: Column) -> tuple[Column, Column]:
        """`covered` characters of this piece belong to the card before it."""
        size = F.length(item["piece"])
        card = F.when(covered == 0, item["card"])
        end = F.coalesce(F.length(card), covered)
        text = F.concat(F.when(card.isNotNull(), _card(card, key)).otherwise(F.lit("")), F.substr(item["piece"], F.least(end, size) + 1, size))
        return F.greatest(end - size, F.lit(0)), F.array(F.struct(text.alias("text"), card.isNotNull().cast("int").alias("n")))

    def replaced(pieces: Column) -> Column:
        found = F.transform(pieces, lambda p, i: F.struct(p.alias("piece"), longest(pieces, i).alias("card")))
        return let(found, lambda f: scan(f, F.lit(0), "array<struct<text:string,n:int>>", step))

    done = let(F.split(run, r"(?<= )(?=\d)", -1), replaced)
    return let(done, lambda d: F.struct(
        F.array_join(F.transform(d, lambda x: x["text"]), "").alias("value"), F.aggregate(d, F.lit(0), lambda n, x: n + x["n"]).alias("n")))


def _join(gaps: Column, values: Column) -> Column:
    """Text put together from what lies between the matches and the matches' new values."""
    return F.array_join(F.zip_with(gaps, values, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")


def _with_cards(gap: Column, key: str) -> Column:
    """`struct(value, n)` of a text without other personal data."""
    runs = F.transform(F.regexp_extract_all(gap, F.lit(DIGITS), F.lit(0)), lambda run: _cards(run, key))
    done = let(runs, lambda r: F.struct(
        _join(F.split(gap, DIGITS, -1), F.transform(r, lambda x: x["value"])).alias("value"), F.aggregate(r, F.lit(0), lambda n, x: n + x["n"]).alias("n")))
    return F.when(gap.rlike(DIGITS), done).otherwise(F.struct(gap.alias("value"), F.lit(0).alias("n")))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail addresses, phone and card numbers, IPv4 addresses and dates in `text`.

    Numbers and dates are permuted within their format under the secret `key`: a card number keeps its
    length, first digit and valid check digit, a phone number its country code and punctuation, a date
    is another date written alike.  Equal values get equal pseudonyms in all documents, and different
    values never share one (e-mail pseudonyms are digests).  Digits that fail a check, such as card
    numbers with a wrong check digit or impossible dates, stay as they are.

    Keeps all columns and rows of `docs` and adds `replaced`, the kinds of the replaced values in text
    order.  NULL and empty texts stay, with an empty `replaced`.  Existing columns of that name are replaced.
    """
    found = F.when(F.col("text").isNotNull(), F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    new = F.transform(found, lambda m: _pseudonym(m, key))
    gaps = F.transform(F.split("text", ANY, -1), lambda gap: _with_cards(gap, key))

    def joined(new: Column, gaps: Column) -> Column:
        kinds = F.flatten(F.zip_with(gaps, new, lambda g, n: F.concat(F.array_repeat(F.lit("card"), g["n"]), F.array(n["kind"]))))
        return F.struct(
            _join(F.transform(gaps, lambda g: g["value"]), F.transform(new, lambda n: n["value"])).alias("text"),
            F.coalesce(F.filter(kinds, lambda k: k.isNotNull()), F.array().cast("array<string>")).alias("replaced"),
        )

    spare = "_" + max(docs.columns, key=len)  # longer than any column's name, so no column has it
    out = docs.drop("replaced").withColumn(spare, let(F.struct(new.alias("new"), gaps.alias("gaps")), lambda p: joined(p["new"], p["gaps"])))
    return out.withColumns({"text": F.col(f"`{spare}`.text"), "replaced": F.col(f"`{spare}`.replaced")}).drop(spare)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of `spark.trellis.pseudonym.key`; without one, a random key that this session keeps."""
    if not spark.conf.get(KEY_CONF, ""):
        spark.conf.set(KEY_CONF, token_hex(32))
    return spark.conf.get(KEY_CONF)
