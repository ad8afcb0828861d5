"""Finding and replacing spans of personal data with built-in functions. Positions are code points from 0."""

import re
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.llm.columns import bind_once, prefix_scan

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
SPANS_TYPE = "array<struct<kind: string, start: int, end: int, value: string>>"

_PAGE_CHARS = 256
_BYTE_VALUE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class Detector(NamedTuple):
    """The leftmost, non-overlapping matches of ``pattern`` that are ``valid``. Only texts with a ``clue`` are searched.

    ``canonical`` gives the form under which different spellings of one entity are counted together.
    """

    kind: str
    pattern: str
    clue: Callable[[Column], Column] = F.isnotnull
    valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower

    def spans(self, text: Column) -> Column:
        """An array of ``(kind, start, end, value)``, in order. Its cost is about linear in the text's length."""

        def located(matches: Column) -> Column:
            gaps = F.slice(F.split(text, self.pattern, -1), 1, F.size(matches))
            ends = prefix_scan(
                F.zip_with(
                    gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
                )
            )
            spans = F.array_compact(F.zip_with(matches, ends, self._span_if_valid))
            return F.when(F.exists(matches, lambda match: self.valid(match)), spans)

        found = F.when(
            self.clue(text),
            bind_once(F.regexp_extract_all(text, F.lit(self.pattern), 0), located),
        )
        return F.coalesce(found, F.array().cast(SPANS_TYPE))

    def _span_if_valid(self, match: Column, end: Column) -> Column:
        fields = {
            "kind": F.lit(self.kind),
            "start": end - F.length(match),
            "end": end,
            "value": self.canonical(match),
        }
        return F.when(
            self.valid(match),
            F.struct(*[value.alias(name) for name, value in fields.items()]),
        )


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (1 + place % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    products = F.transform(F.split(F.reverse(digits), ""), weighted)
    return (
        F.aggregate(products, F.lit(0), lambda total, product: total + product) % 10
        == 0
    )


# Look-behinds and possessive repeats do not change what is matched. They keep long runs of letters or digits from
# costing quadratic time or overflowing the stack of Java's matcher.
IDENTIFIERS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue=lambda text: text.contains("@"),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        clue=lambda text: text.rlike(r"\.[0-9]"),
        valid=lambda match: match.rlike(rf"^(?>{_BYTE_VALUE}\.){{3}}{_BYTE_VALUE}$"),
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue=lambda text: text.rlike("[0-9]"),
        valid=lambda match: F.when(
            F.length(_extract_digits(match)).between(16, 19),
            _passes_luhn(_extract_digits(match)),
        ),
        canonical=_extract_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=lambda text: text.contains("+"),
        valid=lambda match: F.length(_extract_digits(match)).between(8, 15),
        canonical=_extract_digits,
    ),
)


def phrase_detector(kind: str, phrases: Collection[str]) -> Detector:
    """Finds the given names or phrases as whole words, in any case."""
    alternatives = "|".join(
        map(re.escape, sorted(phrases, key=lambda phrase: (-len(phrase), phrase)))
    )
    return Detector(
        kind, rf"(?iu)(?<!{TERM_CHARACTER})(?:{alternatives})(?!{TERM_CHARACTER})"
    )


def paginate(text: Column) -> Column:
    """A text in short pages, for ``excerpt``. A plain substring would count code points from the start each time."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def paged_substring(pages: Column, start: Column, end: Column) -> Column:
    """The code points from ``start`` up to ``end`` of a paginated text; empty if there are none."""
    length = F.greatest(end - start, F.lit(0))
    first_page = (start / _PAGE_CHARS).cast("int") + 1
    n_pages = (length / _PAGE_CHARS).cast("int") + 2
    return F.substring(
        F.array_join(F.slice(pages, first_page, n_pages), ""),
        start % _PAGE_CHARS + 1,
        length,
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Put each span's ``replacement`` in its place. A span within another adds nothing; of equal ones, one stays."""

    def outer_first(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            (-span.end).alias("minus_end"),
            span.replacement.alias("new"),
        )

    def rebuilt(ordered: Column, reach: Column, pages: Column) -> Column:
        def with_gap_before(span: Column, index: Column) -> Column:
            done = F.coalesce(F.get(reach, index - 1), F.lit(0))
            return F.when(
                -span.minus_end > done,
                F.concat(paged_substring(pages, done, span.start), span.new),
            )

        tail = paged_substring(pages, F.element_at(reach, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, with_gap_before), ""), tail)

    def in_order(ordered: Column) -> Column:
        ends = prefix_scan(
            F.transform(ordered, lambda span: -span.minus_end), F.greatest
        )
        return bind_once(
            ends,
            lambda reach: bind_once(
                paginate(text), lambda pages: rebuilt(ordered, reach, pages)
            ),
        )

    return F.when(
        F.size(spans) > 0,
        bind_once(F.sort_array(F.transform(spans, outer_first)), in_order),
    ).otherwise(text)
