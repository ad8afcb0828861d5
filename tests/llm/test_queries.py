"""Tests for the named queries and the corpus pipeline on the sample tables, against brute-force implementations."""

import hashlib
import html
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from classmill.llm import queries
from classmill.llm.tokens import TOKEN_TYPE, tokenizer_file
from classmill.runtime.frames import create_local_dataframe
from classmill.runtime.scratch import stored
from classmill.sources.tables import read_table
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id, generate_text


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


def read_column_by_id(tables: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{tables}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column_name].to_pylist())))


@pytest.fixture(scope="module")
def texts(tables) -> dict[int, str]:
    return read_column_by_id(tables, "documents", "text")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assert_valid_packing(segments: list, texts: dict[int, str]) -> None:
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER_NAME))
    token_ids = {
        key: np.array([*tokenizer.encode(text or "").ids, 0], TOKEN_TYPE)
        for key, text in texts.items()
    }
    packed_counts = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.doc_id][segment.start :][: segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id]
        sequence_lengths[segment.sequence_id] += segment.length
    assert packed_counts == {key: len(ids) for key, ids in token_ids.items()}
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)


def test_benchmark_overlap(spark, tables, texts):
    hits = brute_force.find_benchmark_matches(
        texts.values(), read_column_by_id(tables, "benchmark", "text").items()
    )
    expected = [
        (
            key,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_hit > 0 and 20 * n_hit >= n_words,
        )
        for key, (n_words, n_hit, item_ids) in zip(texts, hits)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, tables).drop("longest_match"), expected
    )


def test_quality_on_held_out_documents(spark, data_dir):
    labels = read_column_by_id(data_dir, "labels", "quality")
    rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_near_duplicate_components(spark, tables, texts):
    shingle_sets = {key: brute_force.shingles(text, 4) for key, text in texts.items()}
    component_ids = brute_force.components(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets, 0.85)
    )
    assert len(set(component_ids.values())) < len(texts)
    expected = [
        (key, len(shingle_sets[key]), component_ids[key]) for key in shingle_sets
    ]
    assert_same_rows(queries.near_duplicate_components(spark, tables), expected)


def test_repeated_substrings(spark, tables, texts):
    expected = [
        (
            key,
            len((text or "").encode()),
            sum(end - start for start, end in spans),
            len(spans),
            sha256(clean_text),
        )
        for (key, text), (spans, clean_text) in zip(
            texts.items(), brute_force.without_repeats(texts.values(), 200)
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, tables), expected)


def test_url_verdicts(spark, tables):
    rows = collect_sorted_by_id(queries.url_verdicts(spark, tables))
    urls = read_column_by_id(tables, "pages", "url")
    assert [row.page_id for row in rows] == list(urls)
    assert all(f"{row.host}{row.path}" in (urls[row.page_id] or "") for row in rows)
    assert {row.verdict for row in rows if row.rule == "net/"} == {"block"}


def test_page_texts(spark, tables):
    def extract_article(page: str | None) -> str:
        inner_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        ]
        return "\n".join(filter(None, blocks))

    articles = {
        key: extract_article(page)
        for key, page in read_column_by_id(tables, "pages", "html").items()
    }
    expected = [(key, text, len(text)) for key, text in articles.items()]
    assert_same_rows(queries.page_texts(spark, tables).drop("url"), expected)


def test_packed_documents(spark, tables, texts):
    assert_valid_packing(queries.packed_documents(spark, tables).collect(), texts)


def test_personal_data(spark, tables, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data(spark, tables)),
        texts.values(),
        strict=True,
    ):
        spans = brute_force.identifiers(text)
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert (
            row.base_sha256 == sha256(serialized_spans)
            and row.spans.startswith(serialized_spans)
            and bool(row.spans) == bool(spans)
        )
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        )


def test_chat_perspectives(spark, tables):
    non_system_df = (
        read_table(spark, tables, "conversations")
        .where("NOT role <=> 'system'")
        .distinct()
    )
    rows = queries.chat_perspectives(spark, tables).collect()
    assert len(rows) == non_system_df.select("conv_id", "role").distinct().count()
    assert sum(len(row.loss_spans) for row in rows) == non_system_df.count()


def test_each_pipeline_stage_produces_expected_output(spark, tables):
    conflicting_cols = dict.fromkeys(
        ["score", "row", "spans", "contaminated", "ids"], F.lit("own")
    )
    docs_df = read_table(spark, tables, "documents").withColumns(conflicting_cols)
    docs_df = docs_df.union(docs_df.where("doc_id < 20"))
    schema, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, tables))
        assert docs_df.dtypes == schema and docs_df.select(
            *conflicting_cols
        ).distinct().collect() == [("own",) * 5]
        stage_outputs.append(docs_df.select("doc_id", "text").collect())
    quality_filtered, deduplicated, decontaminated, redacted = map(dict, stage_outputs)

    labels = read_column_by_id(tables, "labels", "quality")
    assert (
        np.mean([(key in quality_filtered) == label for key, label in labels.items()])
        > 0.95
    )
    shingle_sets = {
        key: brute_force.shingles(text, 5) for key, text in quality_filtered.items()
    }
    component_ids = brute_force.components(
        shingle_sets, brute_force.find_similar_pairs(shingle_sets, 0.8)
    )
    assert sorted(row.doc_id for row in stage_outputs[1]) == sorted(
        set(component_ids.values())
    )

    items = read_column_by_id(tables, "benchmark", "text").items()
    hits = dict(
        zip(
            deduplicated,
            brute_force.find_benchmark_matches(deduplicated.values(), items),
        )
    )
    assert set(decontaminated) == {
        key for key, (n_words, n_hit, _) in hits.items() if 20 * n_hit < max(n_words, 1)
    }
    assert not any(
        n_hit
        for _, n_hit, _ in brute_force.find_benchmark_matches(
            decontaminated.values(), items
        )
    )

    assert all(
        (redacted[key] != text) == bool(brute_force.identifiers(text))
        for key, text in decontaminated.items()
    )
    assert not any(map(brute_force.identifiers, redacted.values()))
    assert docs_df.where("n_chars != length(text)").count() == 0
    assert_valid_packing(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, tables).collect(), redacted
    )


def test_edge_case_rows_pass_through_all_stages_unchanged(spark, tables):
    texts = [None, "", " \n", "x", generate_text("long", 200_000)]
    rows = [(-1 - i, text, None, None, None) for i, text in enumerate(texts)] + [
        (None, "x", "en", "", 1)
    ]
    docs_df = create_local_dataframe(
        spark, rows, read_table(spark, tables, "documents").schema
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, tables))
        assert_same_rows(docs_df, rows)
    segments_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables).where(
        "doc_tokens < 9"
    )
    assert_same_rows(
        segments_df.select("doc_id", "length"),
        [(-1, 1), (-2, 1), (-3, 3), (-4, 2), (None, 2)],
    )


def test_pipeline_runs_on_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{tables}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
