"""Extract the main text of web pages using a site style tree.

The DOMs of a host's pages are merged into one tree by grouping on node ids (see ``page_layout``). Template boilerplate
has low entropy: its nodes have the same style and text across pages. Markup hints and link density only weight a
node's importance, which provides a fallback for hosts with too few pages to detect a template.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from classmill.llm.columns import text_or_empty, unwrap, wrap
from classmill.llm.page_layout import page_layout
from classmill.llm.urls import extract_host
from classmill.operators.lookup import Lookup
from classmill.runtime.scratch import stored

_CONTENT = pa.struct(
    {"content": pa.int64(), "n_chars": pa.int64(), "n_link_chars": pa.int64()}
)
_NODE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int64(),
        "weight": pa.float64(),
        "is_body_text": pa.bool_(),
        "contents": pa.list_(_CONTENT),
    }
)
_STYLE = pa.struct({"parent": pa.int64(), "style": pa.int64()})
_BLOCK = pa.struct({"index": pa.int32(), "text": pa.string()})
_LAYOUT = pa.struct(
    {"nodes": pa.list_(_NODE), "styles": pa.list_(_STYLE), "blocks": pa.list_(_BLOCK)}
)

# Pseudocount added to a site's page count when normalising entropy, so two similar pages do not count as a template.
_PRIOR_PAGES = 2
_PRESENTATION_SHARE = 0.15


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.4, url: str = "url", html: str = "html"
) -> DataFrame:
    """Replace ``html`` with ``text``: the blocks that remain after pruning low-importance subtrees, one per line.

    A subtree is pruned if none of its content nodes reaches ``min_importance``. Character references are decoded, and
    whitespace within a block, including line breaks, collapses to one space. An existing ``text`` column is replaced.

    Each page is parsed in full and produces one row. Null or blank HTML gives an empty string, and pages without a
    host are grouped as one site. Pages are deduplicated when building the tree, so a duplicated article is not
    mistaken for a template. Empty input gives empty output.
    """
    df = wrap(pages, host=extract_host(F.col(url)), source=text_or_empty(html))
    parsed = df.withColumns(
        {
            "row": F.col("row").dropFields(html),
            "layout": _layout_column("host", "source"),
        }
    )
    parsed = stored(
        parsed.select(
            "row", "host", "layout.*", F.xxhash64("layout.nodes.node").alias("shape")
        )
    )

    tree = site_style_tree(parsed)
    important_nodes = tree.where(F.col("importance") >= min_importance).select(
        "node", F.lit(True).alias("is_kept")
    )
    # Pages with the same shape have the same nodes and share one keep mask, so the lookup joined to the texts is small.
    nodes = (
        parsed.select("shape", "nodes.node")
        .distinct()
        .select("shape", F.posexplode("node").alias("index", "node"))
    )
    keep_masks = (
        Lookup.of(stored(important_nodes), ["node"])
        .attach(nodes)
        .groupBy("shape")
        .agg(
            F.array_sort(F.collect_list(F.struct("index", "is_kept"))).is_kept.alias(
                "is_kept"
            )
        )
    )
    main_blocks = F.filter("blocks", lambda block: F.get("is_kept", block["index"]))
    return unwrap(
        Lookup.of(stored(keep_masks), ["shape"]).attach(parsed),
        text=F.array_join(main_blocks.text, "\n"),
    )


def site_style_tree(layouts: DataFrame) -> DataFrame:
    """Merge pages (``host``, ``nodes``, ``styles``) into one row per content node, with an ``importance`` up to 1.

    ``content_importance`` is one minus the entropy of the distribution of the node's texts across the site's pages.
    ``presentation_importance`` is the entropy of its parent's styles. Both entropies are normalised by the site's
    maximum entropy. Merging uses only aggregations, so it tolerates any skew in the number of pages per host.
    """
    pages = stored(layouts.select("host", "nodes", "styles").distinct())
    max_entropies = pages.groupBy("host").agg(
        F.log(F.count("*") + _PRIOR_PAGES).alias("max_entropy")
    )
    nodes = Lookup.of(stored(max_entropies), ["host"]).attach(
        stored(_content_entropies(pages))
    )
    nodes = Lookup.of(stored(_style_entropies(pages)), ["parent"]).attach(nodes)

    content_score = 1 - F.col("content_entropy") / F.col("max_entropy")
    presentation_score = F.col("style_entropy") / F.col("max_entropy")
    composite_score = (
        1 - _PRESENTATION_SHARE
    ) * content_score + _PRESENTATION_SHARE * presentation_score
    weighted_score = F.coalesce(
        F.col("weight") * (1 - F.col("link_share")) * composite_score, F.lit(0.0)
    )
    return nodes.select(
        "host",
        "node",
        "parent",
        content_score.alias("content_importance"),
        presentation_score.alias("presentation_importance"),
        F.when(F.col("is_body_text"), (1 + weighted_score) / 2)
        .otherwise(weighted_score)
        .alias("importance"),
    )


def _content_entropies(pages: DataFrame) -> DataFrame:
    """Compute each node's length-weighted mean text entropy, where a text that occurs on n pages has entropy log n."""
    node_cols = ["host", "node", "parent", "weight", "is_body_text"]
    char_sums = [F.sum(name).alias(name) for name in ("n_chars", "n_link_chars")]
    text_stats = (
        pages.select("host", F.inline("nodes"))
        .select(*node_cols, F.inline_outer("contents"))
        .groupBy(*node_cols, "content")
        .agg(F.count("*").alias("n_pages"), *char_sums)
    )
    return text_stats.groupBy(*node_cols).agg(
        F.try_divide(
            F.sum(F.col("n_chars") * F.log("n_pages")), F.sum("n_chars")
        ).alias("content_entropy"),
        F.try_divide(F.sum("n_link_chars"), F.sum("n_chars")).alias("link_share"),
    )


def _style_entropies(pages: DataFrame) -> DataFrame:
    counts = pages.select(F.inline("styles")).groupBy("parent", "style").count()
    n_pages, total = F.col("count"), F.sum("count")
    return counts.groupBy("parent").agg(
        (F.log(total) - F.sum(n_pages * F.log(n_pages)) / total).alias("style_entropy")
    )


def _layout_column(host_col: str, source_col: str) -> Column:
    @F.arrow_udf(from_arrow_type(_LAYOUT))
    def parse_layouts(hosts: pa.Array, sources: pa.Array) -> pa.Array:
        return pa.array(
            [
                page_layout(host.as_py(), source.as_py())
                for host, source in zip(hosts, sources)
            ],
            _LAYOUT,
        )

    return parse_layouts.asNondeterministic()(host_col, source_col)
