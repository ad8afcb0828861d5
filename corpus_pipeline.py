"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` and
``benchmark`` tables. All but the last return the columns of ``docs``, passing through extra columns regardless of
name. Every stage processes the full text, accepts nulls in any column, and returns empty output for empty input.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.llm.columns import unwrap, wrap
from classmill.llm.decontamination import decontaminate
from classmill.llm.jaccard_join import JaccardJoin
from classmill.llm.queries import MIN_QUALITY_SCORE, pack_documents, score_quality
from classmill.llm.sanitisation import sanitise
from classmill.runtime import files
from classmill.runtime.scratch import cleanup_scratch, stored
from classmill.runtime.session import build_session, local_settings, session_defaults
from classmill.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled subset.

    Null text is scored as empty, and duplicate rows are kept or dropped together. With no labels, all rows are kept.
    """
    wrapped_df = wrap(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), n_chars=F.col("n_chars")
    )
    scored_df = score_quality(wrapped_df, read_table(spark, sf_dir, "labels"))
    return unwrap(scored_df.where(F.col("score") >= MIN_QUALITY_SCORE))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows sharing an id are deduplicated. Documents with no words or a null id never match and are kept.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).deduplicated()


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from those below the contamination threshold.

    Each row is evaluated independently; null and empty texts are unchanged.
    """
    annotated_df = decontaminate(
        wrap(docs, text=F.col("text")), read_table(spark, sf_dir, "benchmark")
    )
    return _apply_text_edits(annotated_df.where(~F.col("contaminated")), "clean_text")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and the terms that reveal it. No rows are dropped, and null texts stay null."""
    return _apply_text_edits(sanitise(wrap(docs, text=F.col("text"))), "sanitised_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 1,024-token sequence.

    Every row is packed, even with a duplicate or null id. Null or empty text yields only the end-of-text token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _apply_text_edits(annotated_df: DataFrame, text_col: str) -> DataFrame:
    """Unwrap the documents, updating ``text`` and ``n_chars`` from ``text_col`` for rows with matched spans."""
    edited_row = (
        F.col("row")
        .withField("text", F.col(text_col))
        .withField("n_chars", F.length(text_col).cast("long"))
    )
    return unwrap(
        annotated_df.select(
            F.when(F.size("spans") > 0, edited_row).otherwise(F.col("row")).alias("row")
        )
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, sanitise and pack a text corpus."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    try:
        with session_defaults(spark, local_settings(spark)), files.publishing(
            spark, args.output
        ) as staging_path:
            run(spark, args.tables).write.parquet(staging_path)
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
