"""Replace personal data by pseudonyms of the same format.

Card numbers, phone numbers, IP addresses and dates are checked for validity
and then permuted within their own format by a keyed Feistel network: a card
number becomes another valid card number, a date another date.  A permutation
never maps two values to one, so equal values stay linked across documents and
different ones stay apart.  E-mail addresses and access keys, which have no
fixed number format, get keyed characters of the same kinds.

All of it is DataFrame expressions, without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import let, text_or_empty

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"\bAKIA[A-Z0-9]{16}\b|\b(?=\d*[A-Fa-f])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,}\b",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?![\d.]*\d)",
    "date": r"(?<!\d)(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)",
    # with a country code and at least eight digits, or in national groups
    "phone": r"\+(?=(?:[ .()-]{0,3}\d){8})\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
    r"|(?<!\d)(?:\(\d{2,4}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?!\d)",
}
ANY = "|".join(PATTERNS.values())
ROUNDS = 8
DAYS = 146_097  # of 400 years, after which the calendar repeats; 189 * 773


def keyed_number(value: Column, label: Column, key: str, below: Column) -> Column:
    """A pseudo-random number under `below` that depends on value, label and key."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), label, value.cast("string")), 256)
    return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), below)


def permute(high: Column, low: Column, sizes: tuple[Column, Column], label: Column, key: str) -> Column:
    """Feistel network over pairs (a = high < sizes[0], b = low < sizes[1]): a permutation of them.

    Each round shifts one half by a keyed function of the other.  The result
    is a struct with the fields a and b.
    """

    def step(pair: Column, i: int) -> Column:
        a, b = pair["a"], pair["b"]
        turn = F.concat(label, F.lit(str(i)))
        if i % 2:
            b = F.pmod(b + keyed_number(a, turn, key, pair["n"]), pair["n"])
        else:
            a = F.pmod(a + keyed_number(b, turn, key, pair["m"]), pair["m"])
        return F.struct(a.alias("a"), b.alias("b"), pair["m"].alias("m"), pair["n"].alias("n"))

    def rounds(pair: Column, i: int = 0) -> Column:
        return pair if i == ROUNDS else let(step(pair, i), lambda p: rounds(p, i + 1))

    named = {"a": high, "b": low, "m": sizes[0], "n": sizes[1]}
    return rounds(F.struct(*[c.cast("bigint").alias(name) for name, c in named.items()]))


def permute_digits(digits: Column, key: str) -> Column:
    """Digit strings of any length up to 36, permuted among those of their length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = tuple(F.rpad(F.lit("1"), width + 1, F.lit("0")).cast("bigint") for width in (half, n - half))
    parts = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half)
    whole = lambda p: F.concat(F.lpad(p["a"].cast("string"), half, F.lit("0")), F.lpad(p["b"].cast("string"), n - half, F.lit("0")))
    return let(permute(*[F.coalesce(x.try_cast("bigint"), F.lit(0)) for x in parts], sizes, F.concat(F.lit("d"), n.cast("string"), F.lit("r")), key), whole)


def refill(shape: Column, digits: Column) -> Column:
    """`shape` with its digits replaced in order by `digits`."""
    before = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i), r"\D", ""))
    return F.array_join(
        F.transform(
            F.split(shape, ""),
            lambda c, i: F.when(F.rlike(c, F.lit(r"^\d$")), F.substring(digits, before(i + 1), F.lit(1))).otherwise(c),
        ),
        "",
    )


def luhn_valid(digits: Column) -> Column:
    """True for numbers whose last digit checks the others."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda c, i: c.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda t, v: t + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def with_check_digit(body: Column) -> Column:
    """The number whose last digit makes it valid."""
    options = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string")))
    return F.get(F.filter(options, luhn_valid), F.lit(0))


def same_kinds(value: Column, key: str) -> Column:
    """Keyed characters in place of letters and digits, kind by kind."""

    def swap(number: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            n = F.conv(F.substring(F.sha2(F.concat_ws("|", number, i.cast("string")), 256), 1, 8), 16, 10).cast("bigint")
            return (
                F.when(F.rlike(c, F.lit("^[0-9]$")), (n % 10).cast("string"))
                .when(F.rlike(c, F.lit("^[a-z]$")), F.char(97 + n % 26))
                .when(F.rlike(c, F.lit("^[A-Z]$")), F.char(65 + n % 26))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(value, ""), one), "")

    return let(F.sha2(F.concat_ws("|", F.lit(key), value), 256), swap)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; NULL for dates and card numbers that aren't valid, as they stay."""

    def is_a(kind: str) -> Column:
        return F.rlike(value, F.lit(f"^(?:{PATTERNS[kind]})$"))

    octet = lambda i: F.get(F.split(value, r"\."), F.lit(i)).cast("bigint")
    halves = permute(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), (F.lit(65536), F.lit(65536)), F.lit("ip"), key)
    address = let(halves, lambda p: F.concat_ws(".", *[x.cast("string") for h in ("a", "b") for x in (F.floor(p[h] / 256), p[h] % 256)]))
    first_day = F.lit("1800-01-01").cast("date")
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), first_day)
    moved = permute(F.floor(day / 773), day % 773, (F.lit(189), F.lit(773)), F.lit("date"), key)
    date = let(moved, lambda p: F.date_format(F.date_add(first_day, (p["a"] * 773 + p["b"]).cast("int")), "yyyy-MM-dd"))
    digits = F.regexp_replace(value, r"\D", "")
    # the first digit, the kind of issuer, stays; the last one is the check digit
    inner = permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key)
    card = with_check_digit(F.concat(F.substring(digits, 1, 1), inner))
    return (
        F.when(is_a("email") | is_a("secret"), same_kinds(value, key))
        .when(is_a("ip"), address)
        .when(is_a("date"), F.when(day.isNotNull(), date))
        .when(is_a("card"), F.when(F.rlike(digits, F.lit("^[2-6]")) & luhn_valid(digits), refill(value, card)))
        .otherwise(refill(value, permute_digits(digits, key)))
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """`documents` with personal data in `text` replaced, and their number in `n_replaced`.

    The same key gives the same pseudonyms in every run; whoever has it can
    undo the permutations.  A null text becomes an empty one.
    """
    text = text_or_empty()
    found = documents.withColumn("_found", F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)))
    named = found.withColumn("_names", F.transform("_found", lambda v: pseudonym(v, key)))
    # the text between the values and the values or their pseudonyms, in turn
    values = F.zip_with("_found", "_names", lambda v, name: F.coalesce(name, v))
    mixed = F.zip_with(F.split(text, ANY, -1), values, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return named.withColumns(
        {
            "text": F.when(F.size("_found") == 0, text).otherwise(F.array_join(mixed, "")),
            "n_replaced": F.size(F.array_compact("_names")).cast("bigint"),
        }
    ).select(*[c for c in documents.columns if c != "n_replaced"], "n_replaced")
