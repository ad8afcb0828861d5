"""Tests for thin content detection and its effect on host reputation. All pages and hosts are synthetic."""

import re

from pyspark.sql import functions as F

from classmill.llm import queries
from classmill.llm.page_outcomes import is_thin
from classmill.runtime.frames import create_local_dataframe
from tests.helpers import get_physical_plan, recorded_writes
from tests.llm.corpora import collect_sorted_by_id


def test_is_thin_counts_only_letters_outside_markup_and_boilerplate(spark):
    cases = [
        (None, None),
        ("", True),
        ("<p class='plenty'>ab <b>c</b>, 12345&nbsp;é</p>", True),
        ("<p>ab <b>cd</b> é</p>", False),
        (
            "<NAV id=top><a>plenty</a></nav ><script>'</p>plenty'</script><!-- <p>plenty -->abcd",
            True,
        ),
        ("<nav>menu</nav>abcde<nav>menu</nav>", False),
        ("<header-image>abcde", False),
        ("a < bcd > e", False),
        ("<script>" * 100_000 + "never closed", True),
        ("<" * 500_000 + "abcde", False),
    ]
    pages_df = create_local_dataframe(
        spark,
        [(page_id, html) for page_id, (html, _) in enumerate(cases)],
        "id int, html string",
    )
    rows = collect_sorted_by_id(
        pages_df.select("id", is_thin(F.col("html"), min_letters=5))
    )
    assert [actual for _, actual in rows] == [expected for _, expected in cases]


def test_blocks_mostly_thin_host_and_allows_hosts_with_one_thin_page(spark, tmp_path):
    full_html = "<p>" + "word " * 100
    thin_html = "<p>For sale"
    pages = [("parked.example", html) for html in [thin_html] * 40 + [full_html, None]]
    pages += [
        (f"site{i}.example", html)
        for i in range(8)
        for html in [full_html] * 20 + [thin_html]
    ]
    rows = [
        (page_id, f"https://{host}/{page_id}", html)
        for page_id, (host, html) in enumerate(pages)
    ]
    create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    with recorded_writes() as plans:
        verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert [row.verdict for row in collect_sorted_by_id(verdicts_df)] == [
        "block"
    ] * 42 + ["allow"] * 168
    assert not re.search(
        "Python|Pandas|Arrow", "".join([*plans, get_physical_plan(verdicts_df)])
    )
