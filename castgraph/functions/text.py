"""Column expressions shared by the jobs: keys, cleaning and number formats.

All are built-in Spark SQL functions, so they stay inside whole-stage code
generation.  Regular expressions use ``\\z`` (the very end of the string)
rather than ``$``, which in Java also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that the text formats use as field and list separators.
PAIR_DELIMITERS = (",", "\t")
ADJACENCY_DELIMITERS = (",", "|", "\t")
NAME_LIST_DELIMITERS = (" ", "\t", "\n", "\r")
LINE_DELIMITERS = ("\t", "\n", "\r")
# What a name may not hold to pass through all files of the chain.
FILE_DELIMITERS = (",", "|", *map(chr, range(0x21)))

# Leading or trailing characters at or below U+0020 are cut from names.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def doc_key(file_name: Column) -> Column:
    """Document key: the file name without one final '.txt' or '.TXT'."""
    return F.regexp_replace(file_name, r"(\.txt|\.TXT)\z", "")


def strip_final_cr(line: Column) -> Column:
    """The line without one final carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def clean_name(raw: Column) -> Column:
    """Cut leading and trailing characters at or below U+0020."""
    return F.regexp_replace(raw, _EDGE_CONTROL, "")


def holds_any(col: Column, chars) -> Column:
    """True when the string holds any of the given single characters."""
    cond = F.lit(False)
    for ch in chars:
        cond = cond | (F.instr(col, ch) > 0)
    return cond


def five_decimals(w5: Column) -> Column:
    """A weight given in 1e-5 units printed with exactly five decimals."""
    return F.format_string("%d.%05d", F.floor(w5 / 100000), F.pmod(w5, F.lit(100000)))


def half_up_w5(cnt: Column, total: Column) -> Column:
    """floor(cnt / total * 100000 + 0.5) with cnt / total one double division."""
    share = F.try_divide(cnt.cast("double"), total.cast("double"))
    return F.floor(share * F.lit(100000.0) + F.lit(0.5)).cast("bigint")


def printed_weight_to_w5(weight: Column) -> Column:
    """A printed weight (decimal or Java double text) in 1e-5 units, rounded."""
    return F.round(weight * F.lit(100000.0)).try_cast("bigint")
