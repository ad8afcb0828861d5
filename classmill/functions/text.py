"""Recoding and substring matching for categorical string columns."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte-order mark, if present."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def recode_values(value: Column, groups: Mapping[str, Sequence]) -> Column:
    """Map each value listed in ``groups`` to its group name; cast unmapped values to string."""
    recoded = [F.when(value.isin(*members), name) for name, members in groups.items()]
    return F.coalesce(*recoded, value.cast("string"))


def mentions(text: Column, phrase: str) -> Column:
    """Return whether ``text`` contains ``phrase``, ignoring ASCII case only. Null yields false."""
    return text.rlike(f"(?i){re.escape(phrase)}").eqNullSafe(True)


def phrase_flags(text: Column, flags: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Return a 0.0/1.0 column per flag, set if the text contains any of its lowercase phrases. Flags may overlap.

    Matches like ``mentions``, but lowercases the text once, which is faster than running a regex for many phrases.
    """
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return {
        name: reduce(or_, map(lowercased.contains, phrases)).cast("double")
        for name, phrases in flags.items()
    }


def active_flag_names(flags: Mapping[str, Column]) -> Column:
    """Return an array with the names of all flags equal to 1, in the given order."""
    return F.array_compact(
        F.array(*[F.when(flag == 1, name) for name, flag in flags.items()])
    )
