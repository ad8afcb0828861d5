"""Weak labels for crawled pages that nobody has judged, from built-in functions alone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose text is not the page's own, comments, other tags, and character references.
_MARKUP = "|".join(
    [
        r"<(aside|footer|header|nav|script|style|title)(?=[\s>]).*?(?:</\1\s*+>|\z)",
        r"<!--.*?(?:-->|\z)",
        r"<[a-z/!?][^<>]*+>",
        r"&#?\w++;",
    ]
)


def is_thin(html: Column, min_letters: int = 200) -> Column:
    """Whether a page has fewer letters than this outside its markup, menus and scripts, as parked and stub pages do.

    The whole page is read, in linear time. Empty HTML is thin; null HTML was not fetched, and has a null outcome.
    """
    shown = F.regexp_replace(html, f"(?is){_MARKUP}", "")
    return F.length(F.regexp_replace(shown, r"\P{L}++", "")) < min_letters
