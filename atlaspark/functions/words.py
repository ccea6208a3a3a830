"""Spelling integers in English words as a Column expression.

Lower-case English on the short scale.  The number is split into groups of
three digits; zero groups are skipped.  A group reads ``N hundred``, then
`` and `` plus the rest below 100 if that is not zero; tens and units are
hyphenated (``twenty-one``); each group is followed by its scale word.
Groups are joined with ``, `` except that a last units group below 100 is
joined with `` and ``.  Negative numbers read ``minus `` plus the spelling of
their magnitude.  Everything is built from JVM-side expressions, so the whole
computation stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English words for 0-19.
UNITS = [
    "zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine",
    "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen",
    "seventeen", "eighteen", "nineteen",
]
# English words for the multiples of ten from 20 to 90 (index 2 to 9).
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
# Short-scale names of the three-digit groups, from units upward.
SCALES = ["", "thousand", "million", "billion", "trillion", "quadrillion", "quintillion"]


def _below_100_table() -> list[str]:
    """Words for 0..99 built from UNITS and TENS (empty text for 0)."""
    out = [""]
    for i in range(1, 100):
        if i < 20:
            out.append(UNITS[i])
        elif i % 10 == 0:
            out.append(TENS[i // 10])
        else:
            out.append(f"{TENS[i // 10]}-{UNITS[i % 10]}")
    return out


BELOW_100 = _below_100_table()


def _words_below_1000(g: Column, table: Column) -> Column:
    """Words for 1..999 (empty for 0): ``N hundred`` `` and `` rest."""
    head = F.when(g >= 100, F.concat(F.element_at(table, (g / 100).cast("int") + 1), F.lit(" hundred")))
    tail = F.when(g % 100 > 0, F.element_at(table, g % 100 + 1))
    return F.concat_ws(" and ", head, tail)


def number_to_words(col: Column) -> Column:
    """Spell an integer column (up to 64 bits); NULL gives NULL, 0 ``zero``.

    The digits of |n| come from its decimal text padded to seven groups of
    three, which is exact for every bigint including the smallest (no abs()
    overflow).  The groups above the units are spelled by one ``transform``
    over the group numbers, which keeps the generated code small.
    """
    n = col.cast("bigint")
    width = 3 * len(SCALES)
    digits = F.lpad(F.regexp_replace(n.cast("string"), "^-", ""), width, "0")
    table = F.array(*[F.lit(w) for w in BELOW_100])
    scales = F.array(*[F.lit(w) for w in SCALES])

    def group(i: Column) -> Column:
        return F.substring(digits, F.lit(width - 2) - i * 3, F.lit(3)).cast("int")

    def spell_group(i: Column) -> Column:
        g = group(i)
        return F.when(
            g > 0, F.concat(_words_below_1000(g, table), F.lit(" "), F.element_at(scales, i + 1))
        )

    top = F.sequence(F.lit(len(SCALES) - 1), F.lit(1), F.lit(-1))
    higher = F.array_join(F.transform(top, spell_group), ", ")
    units = F.substring(digits, width - 2, 3).cast("int")
    units_words = _words_below_1000(units, table)
    joined = (
        F.when(units == 0, higher)
        .when(higher == "", units_words)
        .when(units < 100, F.concat(higher, F.lit(" and "), units_words))
        .otherwise(F.concat(higher, F.lit(", "), units_words))
    )
    spelled = F.when(n == 0, F.lit("zero")).otherwise(joined)
    return (
        F.when(n.isNull(), F.lit(None).cast("string"))
        .when(n < 0, F.concat(F.lit("minus "), spelled))
        .otherwise(spelled)
    )
