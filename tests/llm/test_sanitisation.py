"""Test identifier detection against a regex reference and revealing terms against expected disclosure scores.

All names, addresses and numbers are synthetic.
"""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from classmill.llm.sanitisation import DisclosurePolicy, revealing_terms, sanitise
from classmill.operators.lookup import BROADCAST_SETTING
from classmill.runtime.frames import create_local_dataframe
from tests.helpers import get_physical_plan, spark_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)

CARD_NUMBER = "4111 1111-1111 1111"
CLINICAL_TEXTS = [
    *["the patient has Zorbosis and takes quaxil"] * 3,
    "zorbosis was treated with a splint",
    "the patient takes Quaxil",
    *["the patient has a cold and takes aspirin"] * 20,
    *["a break was treated with a splint"] * 15,
]
CLINICAL_POLICY = DisclosurePolicy(["zorbosis"], max_disclosure=0.8)
FILLER = "and so on " * 50


def test_identifier_detection_matches_regex_reference(spark):
    rng = random.Random(5)
    fragments = [
        *"ab19.-+_@ ()\né\U0001f6a7",
        CARD_NUMBER,
        "a@b.co",
        "10.0.255.",
        "256",
        "000",
        "+1 (555) 010-",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        *("".join(rng.choices(fragments, k=25)) for _ in range(2000)),
    ]
    mentions_df = documents(spark, texts).select(
        "doc_id", DisclosurePolicy().mentions(F.col("text"))
    )
    assert [
        [span[:3] for span in row[1]] for row in collect_sorted_by_id(mentions_df)
    ] == list(map(brute_force.identifiers, texts))


def test_handles_long_character_runs_and_many_identifiers(spark):
    emails = [f"user{i}@mail.example" for i in range(5000)]
    texts = [
        "7" * 300_000 + ".1",
        "x" * 300_000 + " @",
        "+" + "1 " * 100_000,
        "a@b" + ".c" * 100_000,
    ]
    texts.append(" é ".join(emails))
    rows = collect_sorted_by_id(
        sanitise(documents(spark, texts), DisclosurePolicy(min_documents=2))
    )
    assert [row.sanitised_text for row in rows] == [
        *texts[:3],
        "[EMAIL]",
        " é ".join(["[EMAIL]"] * 5000),
    ]


def test_disclosure_is_mutual_information_over_information_content(spark):
    [row] = revealing_terms(documents(spark, CLINICAL_TEXTS), CLINICAL_POLICY).collect()
    assert (row.term, row.replacement) == ("quaxil", "[REDACTED]")
    assert row.disclosure == pytest.approx(
        math.log((3 / 4) / (4 / 40)) / -math.log(4 / 40)
    )


def test_generalises_revealing_term_to_rarest_safe_concept_in_all_documents(spark):
    concepts = [
        ("Quaxil", "antizorbotic"),
        ("quaxil", "drug"),
        ("aspirin", "drug"),
        (None, "drug"),
    ]
    concepts += [(term, "remedy") for term in ("quaxil", "aspirin", "splint")]
    taxonomy_df = create_local_dataframe(spark, concepts, "term string, broader string")
    sanitised_df = sanitise(
        documents(spark, CLINICAL_TEXTS), CLINICAL_POLICY, taxonomy_df
    )
    texts = [row.sanitised_text for row in collect_sorted_by_id(sanitised_df)]
    assert (
        texts[0] == "the patient has [PROTECTED] and takes drug"
        and texts[4] == "the patient takes drug"
    )
    assert texts[5:] == CLINICAL_TEXTS[5:]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sanitised_df))


def test_handles_overlapping_spans_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        f"\U0001f6a7 write to Ozymandia at {CARD_NUMBER[:4]}@10.0.0.1 or +1 555 010 9999",
        "write to us at home or",
        None,
    ]
    input_df = documents(spark, texts).withColumns(
        dict.fromkeys(["terms", "text_hash", "spans"], F.lit("own"))
    )
    rows = collect_sorted_by_id(sanitise(input_df.union(input_df)))
    expected = ["\U0001f6a7 write to [REDACTED] at [EMAIL] or [PHONE]", texts[1], ""]
    assert (
        [row.sanitised_text for row in rows[::2]]
        == [row.sanitised_text for row in rows[1::2]]
        == expected
    )
    spans = [(span.kind, texts[0][span.start : span.end]) for span in rows[0].spans]
    assert spans[:3] == [
        ("email", "4111@10.0.0.1"),
        ("ip", "10.0.0.1"),
        ("phone", "+1 555 010 9999"),
    ]
    assert spans[3:] == [
        ("term", term) for term in "Ozymandia 4111 10 0 0 1 1 555 010 9999".split()
    ]
    assert rows[0].terms == rows[0].text_hash == "own"
    assert sanitise(documents(spark, [])).collect() == []


def test_redacts_name_regardless_of_distance_from_identifier(spark):
    letters = [
        f"Dear Quillfeather {FILLER * n_repeats} desk@mail.example"
        for n_repeats in (1, 2, 30)
    ]
    texts = [
        *letters,
        f"Dear Ozymandia {FILLER} +1 555 010 9999",
        *[f"Dear all {FILLER}"] * 20,
    ]
    actual = [
        row.sanitised_text
        for row in collect_sorted_by_id(sanitise(documents(spark, texts)))
    ]
    assert actual[:3] == [
        f"Dear [REDACTED] {FILLER * n_repeats} [EMAIL]" for n_repeats in (1, 2, 30)
    ]
    assert actual[3:] == [f"Dear [REDACTED] {FILLER} [PHONE]", *texts[4:]]


def test_distinct_texts_lower_disclosure_threshold_but_duplicates_do_not(spark):
    texts = [
        "Quillfeather a@b.example",
        "so Quillfeather a@b.example",
        *["Ozymandia 10.0.0.1"] * 2,
    ]
    texts += ["Quillfeather and Ozymandia", *[FILLER] * 995]
    [row] = revealing_terms(documents(spark, texts)).collect()
    assert (row.term, row.disclosure) == (
        "quillfeather",
        pytest.approx(1 + math.log(2 / 3) / math.log(1000 / 2)),
    )


def test_revealing_terms_match_brute_force_document_cooccurrence(spark):
    rng = random.Random(3)
    emails = [f"w{i}@mail.example" for i in range(25)]
    texts = [
        " ".join([generate_text(seed, 40, 900), *rng.sample(emails, seed % 4)])
        for seed in range(60)
    ]
    texts += [
        f"{generate_text(seed, 40, 900)} one@twin.example two@twin.example"
        for seed in (60, 61)
    ]
    texts += [*texts[:9], *(generate_text(seed, 10, 900) for seed in range(100, 300))]
    terms = [set(re.findall(r"\w+", text)) for text in texts]
    entities = [
        {text[start:end] for _, start, end in brute_force.identifiers(text)}
        for text in texts
    ]
    expected = {}
    for entity in set().union(*entities):
        entity_doc_indices = [
            i for i, doc_entities in enumerate(entities) if entity in doc_entities
        ]
        for term in set().union(*(terms[i] for i in entity_doc_indices)):
            cooccurrence_texts = [
                texts[i] for i in entity_doc_indices if term in terms[i]
            ]
            disclosure = 1 + math.log(
                len(cooccurrence_texts) / sum(term in doc_terms for doc_terms in terms)
            ) / math.log(len(texts) / len(entity_doc_indices))
            if disclosure >= (0.9 if len(set(cooccurrence_texts)) > 1 else 0.98):
                expected[term] = max(disclosure, expected.get(term, 0))

    with spark_settings(spark, {BROADCAST_SETTING: "0"}):
        actual = {
            row.term: row.disclosure
            for row in revealing_terms(documents(spark, texts)).collect()
        }
    assert actual == pytest.approx(expected) and min(expected.values()) < 0.98


def test_detects_all_names_in_large_contact_list(spark):
    contact_list = " ".join(f"name{i} box{i}@mail.example" for i in range(20_000))
    terms_df = revealing_terms(
        documents(
            spark, [f"Quillfeather {FILLER} {contact_list}", f"{FILLER} mail example"]
        )
    )
    expected = {f"{prefix}{i}" for prefix in ("name", "box") for i in range(20_000)}
    assert {row.term for row in terms_df.collect()} == {"quillfeather", *expected}
