"""Full-table queries that run the corpus operators with production parameters. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.llm.chat import rotate_perspectives
from classmill.llm.decontamination import decontaminate
from classmill.llm.html_extraction import extract_main_text
from classmill.llm.identifiers import IDENTIFIERS
from classmill.llm.jaccard_join import JaccardJoin
from classmill.llm.packing import PackingLimits, pack_texts
from classmill.llm.page_outcomes import is_thin
from classmill.llm.quality import QualitySettings, fit_quality_model
from classmill.llm.sanitisation import sanitise
from classmill.llm.substring_dedup import remove_duplicate_substrings
from classmill.llm.tokens import tokenizer_file
from classmill.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from classmill.sources.tables import read_table

MIN_QUALITY_SCORE = 0.3
# Exclude language and source from the features so that no document is rejected because of its origin.
QUALITY_SETTINGS = QualitySettings(metadata=["floor(log2(n_chars))"])
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
DOCUMENT_PACKING = PackingLimits(
    tokens=1024, segments=128, loss_tokens=1024, max_gap=16
)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word overlap with the benchmark, its matching items and its contamination status."""
    overlaps = decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether its label was held out from training."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component (Jaccard >= 0.85 on four-word shingles)."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    ).components()


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining content."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed. If no rule matches, fall back to the host's thin-content rate."""
    pages = read_table(spark, data_dir, "pages")
    outcomes = pages.select("url", is_thin(F.col("html")).alias("is_bad"))
    return filter_urls(pages.select("page_id", "url"), outcomes, URL_RULES).drop("url")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a hash of the PII spans, and all spans replaced by sanitisation."""
    pii_kinds = [detector.kind for detector in IDENTIFIERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ],
        F.sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dialogue and loss mask per conversation and participant, with that participant as the assistant."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in its training sequence and a checksum of its token ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``score`` column from a classifier trained with the labels of 20% of documents held out."""
    return fit_quality_model(
        documents, labels.where(~_is_held_out()), QUALITY_SETTINGS
    ).score(documents)


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents with no loss masking. Return one row per segment, with ``ids`` as the last column."""
    return pack_texts(
        documents, tokenizer_file(TOKENIZER_NAME), END_OF_DOCUMENT_ID, DOCUMENT_PACKING
    ).select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
