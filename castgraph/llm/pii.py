"""Personal data in texts, found with SQL expressions only.

Regular expressions propose spans.  Checks confirm them: Luhn for card numbers,
mod 97 for bank accounts (IBAN), ranges and digit counts for addresses and phone
numbers.  Words close before a span raise its score.

Each pattern is written so that it never tries one place twice: a run of
characters is taken whole (possessive quantifiers) and only from its first one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of value (at most 20) have a valid Luhn check digit."""
    padded = F.lpad(_digits(value), 20, "0")
    total = F.lit(0)
    for place in range(1, 21):
        digit = F.substring(padded, place, 1).cast("int")
        # From the right, every second digit counts double, less 9 if that has two digits.
        total = total + (digit if place % 2 == 0 else 2 * digit - F.when(digit > 4, 9).otherwise(0))
    return total % 10 == 0


def mod97(value: Column) -> Column:
    """Whether value is an IBAN with valid check digits: letters count 10 to 35."""
    packed = F.regexp_replace(value, " ", "")
    turned = F.split(F.concat(F.substring(packed, 5, 40), F.substring(packed, 1, 4)), "")
    number = lambda c: F.conv(c, 36, 10).cast("int")
    rest = F.aggregate(F.filter(turned, lambda c: c != ""), F.lit(0),
                       lambda a, c: (a * F.when(number(c) > 9, 100).otherwise(10) + number(c)) % 97)
    return rest == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    check: Callable[[Column], Column]
    needs: str      # a text without this character has no such span; "" to look everywhere
    score: float
    context: str    # words that speak for this kind


_LOCAL = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

BASE_KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), "@", 0.8, "mail|contact|write|from"),
    Kind("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"), ".", 0.6, "ip|host|server|address"),
    # A run of 12 to 19 digits, single spaces or hyphens between them, that no digit continues.
    Kind("card", r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
         luhn, "", 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), "+", 0.6, "phone|call|tel|mobile"),
)
# Countries by the length of their account numbers (IBAN).
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them.

    So a word or number behind one is not taken for its last group.  Countries that
    are not listed may have any length.
    """
    def sized(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}"

    listed = "|".join(_IBAN_LENGTHS.values()).replace(" ", "|")
    other = f"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    known = "|".join(sized(n, c) for n, c in _IBAN_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})(?![A-Za-z0-9])"


MORE_KINDS = (
    Kind("iban", _iban_pattern(),
         mod97, "", 0.8, "iban|account|bank|konto"),
)


def _located(gaps: Column, found: Column) -> Column:
    """Start, end and text of each match, from the lengths of the gaps before them."""
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start: int, end: int, value: string>>").alias("spans"))

    def add(done: Column, match: Column) -> Column:
        begin = done["at"] + match["gap"]
        end = begin + F.char_length(match["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found,
                       lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, start, add)["spans"]


def find_spans(docs: DataFrame, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """carry..., spans: the personal data of every whole text.

    docs has text (string); null is empty.  spans is an array of (start, number
    of the kind, end, kind, score) in text order; places count characters from 0,
    end is exclusive.  A text without personal data has an empty array.  Every row
    gives one row, repeated ones too; an empty table gives an empty result.
    """
    kinds = (*BASE_KINDS, *MORE_KINDS)
    none = F.array().cast("array<string>")
    text = F.col("__text")
    found = docs.select(*carry, F.coalesce(F.col("text"), F.lit("")).alias("__text"))
    found = found.select("*", *(
        F.when(text.contains(k.needs), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0))).otherwise(none)
        .alias(f"__found_{k.name}") for k in kinds))
    found = found.select("*", *(
        F.when(F.size(f"__found_{k.name}") > 0, F.transform(F.split(text, k.pattern, -1), F.char_length))
        .alias(f"__gaps_{k.name}") for k in kinds))

    def spans(number: int, kind: Kind) -> Column:
        confirmed = F.filter(_located(F.col(f"__gaps_{kind.name}"), F.col(f"__found_{kind.name}")),
                             lambda s: kind.check(s["value"]))

        def scored(span: Column) -> Column:
            width = F.least(span["start"], F.lit(CONTEXT_CHARS))
            before = F.lower(text.substr(span["start"] - width + 1, width))
            bonus = F.when(before.rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
            return F.struct(span["start"].alias("start"), F.lit(number).alias("number"), span["end"].alias("end"),
                            F.lit(kind.name).alias("kind"), (F.lit(kind.score) + bonus).alias("score"))

        empty = F.array().cast("array<struct<start: int, number: int, end: int, kind: string, score: double>>")
        return F.when(F.size(f"__found_{kind.name}") > 0, F.transform(confirmed, scored)).otherwise(empty)

    every = F.concat(*(spans(i, k) for i, k in enumerate(kinds)))
    return found.select(*carry, F.array_sort(every).alias("spans"))
