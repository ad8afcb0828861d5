"""Information-theoretic sanitisation: redact protected entities and the terms from which they can be inferred.

An entity ``c`` has information content ``-log p(c)``, of which a term ``t`` discloses ``log p(c | t) - log p(c)``,
their pointwise mutual information. Probabilities are relative document frequencies, and ``t`` co-occurs with ``c``
in every document that contains both, at any distance. This module uses only DataFrame operations.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.columns import (
    bind_once,
    sorted_contains,
    text_or_empty,
    unwrap,
    wrap,
)
from classmill.llm.identifiers import (
    IDENTIFIERS,
    TERM_CHARACTER,
    Detector,
    paged_substring,
    paginate,
    phrase_detector,
)
from classmill.llm.identifiers import replace_spans
from classmill.operators.lookup import Lookup
from classmill.runtime.scratch import stored

REDACTED = "[REDACTED]"

_TERM = f"{TERM_CHARACTER}++"


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entities to protect and the disclosure thresholds for co-occurring terms.

    E-mail and IP addresses, card and phone numbers are always protected, in addition to ``protected_phrases``. A
    term is revealing if it discloses at least the fraction ``max_disclosure`` of an entity's information content and
    they co-occur in at least ``min_documents`` documents. That threshold is high because any rare word may co-occur
    with an entity once by chance. If they co-occur in at least ``recurring_texts`` distinct texts, the fraction
    ``max_recurring_disclosure`` is sufficient.
    """

    protected_phrases: Collection[str] = ()
    max_disclosure: float = 0.98
    min_documents: int = 1
    max_recurring_disclosure: float = 0.9
    recurring_texts: int = 2

    def mentions(self, text: Column) -> Column:
        """Return the spans of protected entities, ordered by kind and then by start offset."""
        phrase_detectors = (
            [phrase_detector("protected", self.protected_phrases)]
            if self.protected_phrases
            else []
        )
        return F.concat(
            *[detector.spans(text) for detector in (*IDENTIFIERS, *phrase_detectors)]
        )

    def max_frequency(
        self, n_cooccurrences: Column, n_texts: Column, information: Column
    ) -> Column:
        """Return the maximum document frequency at which a term still reveals an entity, given ``n_cooccurrences``."""
        recurring_threshold = min(self.max_disclosure, self.max_recurring_disclosure)
        threshold = F.when(
            n_texts >= self.recurring_texts, recurring_threshold
        ).otherwise(self.max_disclosure)
        return n_cooccurrences * F.exp((1 - threshold) * information)


def sanitise(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans`` of ``(kind, start, end, replacement)`` and ``sanitised_text`` with the replacements applied.

    An entity is generalised to its kind, such as ``[EMAIL]``. A revealing term has the kind ``term`` and is replaced
    wherever it occurs (see ``revealing_terms``). Spans use code point offsets, are ordered by kind and then by start,
    and may overlap. Both output columns overwrite input columns of the same name.

    Texts are scanned in full. Null text is treated as empty, and text without spans is unchanged. Duplicate rows count
    as separate documents and get the same result. No other column is read. Empty input produces empty output.
    """
    wrapped = wrap(documents, text=text_or_empty(text_col)).withColumn(
        "text_hash", F.xxhash64("text")
    )
    term_lookup = Lookup.of(
        stored(
            revealing_terms(wrapped, policy, taxonomy).select("term", "replacement")
        ),
        ["term"],
    )
    generalised = F.when(
        F.col("replacement") != REDACTED, F.struct("term", "replacement")
    )
    terms_by_text = (
        term_lookup.attach(
            wrapped.select(
                "text_hash", F.explode(_distinct_terms(F.col("text"))).alias("term")
            )
        )
        .where(F.isnotnull("replacement"))
        .groupBy("text_hash")
        .agg(
            F.sort_array(F.collect_set("term")).alias("terms"),
            F.map_from_entries(F.collect_set(generalised)).alias("broader"),
        )
    )
    terms = F.col("terms")
    detector = Detector(
        "term",
        _TERM,
        lambda _: terms.isNotNull(),
        lambda term: sorted_contains(terms, F.lower(term)),
    )

    def with_replacement(span: Column) -> Column:
        term_replacement = F.coalesce(
            F.try_element_at("broader", span.value), F.lit(REDACTED)
        )
        replacement = F.when(span.kind == "term", term_replacement).otherwise(
            F.format_string("[%s]", F.upper(span.kind))
        )
        return span.withField("replacement", replacement).dropFields("value")

    spans = F.transform(
        F.concat(policy.mentions(F.col("text")), detector.spans(F.col("text"))),
        with_replacement,
    )
    annotated = (
        Lookup.of(stored(terms_by_text), ["text_hash"])
        .attach(wrapped)
        .withColumn("spans", spans)
    )
    return unwrap(
        annotated, "spans", sanitised_text=replace_spans(F.col("text"), F.col("spans"))
    )


def revealing_terms(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return one row per revealing ``term`` in the ``text`` column, with its ``disclosure`` and ``replacement``.

    Terms are lower-cased runs of letters and digits. ``taxonomy`` maps a ``term`` to each of its ``broader``
    concepts, and a concept's counts are summed over its terms. The replacement is the term's least frequent
    non-revealing concept; if there is none, the term is redacted. Entities that occur in every document have zero
    information content and are ignored. A term that only ever occurs inside mentions of a text's sole entity is
    omitted, because it is redacted along with that entity.
    """
    texts = documents.select(text_or_empty("text").alias("text"))
    n_documents = texts.count()
    frequencies = (
        texts.select(F.explode(_distinct_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    frequencies = frequencies.withColumnRenamed("count", "n_term")
    occurrences = _term_occurrences(texts, n_documents, policy)
    if taxonomy is None:
        return _find_revealing_terms(occurrences, frequencies, policy).withColumn(
            "replacement", F.lit(REDACTED)
        )

    frequencies = stored(frequencies)
    taxonomy = (
        taxonomy.select(F.lower("term").alias("term"), "broader").dropna().distinct()
    )
    concepts = Lookup.of(
        stored(
            taxonomy.groupBy("term").agg(F.collect_set("broader").alias("concepts"))
        ),
        ["term"],
    )

    def explode_concepts(df: DataFrame) -> DataFrame:
        return concepts.attach(df).withColumn("term", F.explode("concepts"))

    concept_counts = stored(
        explode_concepts(frequencies)
        .groupBy("term")
        .agg(F.sum("n_term").alias("n_term"))
    )
    text_aggs = [
        F.first(name).alias(name) for name in ("copies", "entities", "max_reach")
    ]
    concept_occurrences = (
        explode_concepts(occurrences)
        .groupBy("text_hash", "term")
        .agg(*text_aggs, F.count("*").alias("weight"))
    )
    safe_concepts = concept_counts.join(
        _find_revealing_terms(
            concept_occurrences.withColumn("is_own", F.lit(False)),
            concept_counts,
            policy,
        ),
        "term",
        "left_anti",
    )
    candidates = (
        Lookup.of(stored(safe_concepts.toDF("broader", "size")), ["broader"])
        .attach(taxonomy)
        .dropna()
    )
    replacements = candidates.groupBy("term").agg(
        F.min(F.struct("size", "broader")).broader.alias("replacement")
    )
    disclosures = _find_revealing_terms(occurrences, frequencies, policy)
    return disclosures.join(replacements, "term", "left").fillna(
        {"replacement": REDACTED}
    )


def _term_occurrences(
    texts: DataFrame, n_documents: int, policy: DisclosurePolicy
) -> DataFrame:
    """Return one row per ``term`` of each distinct text with ``entities``, including the text's number of ``copies``.

    Entities that occur in exactly the same texts have identical co-occurrence counts, so only one representative is
    kept. This avoids an entity-by-term cross product for texts that list many entities. ``reach`` is an upper bound
    on the document frequency of any term that can reveal the entity.
    """
    extracted = texts.select(
        F.inline(
            bind_once(
                policy.mentions(F.col("text")),
                lambda spans: _extract_entities_and_terms(F.col("text"), spans),
            )
        )
    )
    text_aggs = [F.first(name).alias(name) for name in ("mentioned", "terms", "own")]
    distinct_texts = stored(
        extracted.groupBy("text_hash").agg(*text_aggs, F.count("*").alias("copies"))
    )
    mentions = distinct_texts.select(
        "text_hash", "copies", F.explode("mentioned").alias("entity")
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            F.count("*").alias("n_texts"),
            F.bit_xor("text_hash").alias("texts"),
        )
        .where(F.col("n_entity") < n_documents)
        .groupBy("n_entity", "n_texts", "texts")
        .agg(F.min("entity").alias("entity"))
        .withColumn("information", F.log(n_documents / F.col("n_entity")))
        .withColumn(
            "reach",
            F.ceil(
                policy.max_frequency(
                    F.col("n_entity"), F.col("n_texts"), F.col("information")
                )
            ),
        )
        .select("entity", "information", "reach")
    )
    entities_by_text = (
        Lookup.of(stored(entities), ["entity"])
        .attach(mentions)
        .where(F.isnotnull("reach"))
        .groupBy("text_hash")
        .agg(
            F.collect_list(F.struct(*entities.columns)).alias("entities"),
            F.max("reach").alias("max_reach"),
        )
    )
    return (
        Lookup.of(stored(entities_by_text), ["text_hash"])
        .attach(distinct_texts)
        .where(F.isnotnull("max_reach"))
        .withColumn("n_own", F.size("own"))
        .select(
            *entities_by_text.columns,
            "copies",
            "n_own",
            F.posexplode(F.array_union("own", "terms")).alias("place", "term"),
        )
        .withColumns({"is_own": F.col("place") < F.col("n_own"), "weight": F.lit(1)})
        .drop("place", "n_own")
    )


def _extract_entities_and_terms(text: Column, mentions: Column) -> Column:
    """Return a single-element array with a struct of the text's entities and terms, or null if it has no mentions.

    If the text has exactly one distinct entity, ``own`` lists the terms that occur only inside its mentions.
    """
    entity_hashes = F.array_distinct(
        F.transform(mentions, lambda span: F.xxhash64(span.kind, span.value))
    )
    mention_texts = bind_once(
        paginate(text),
        lambda pages: F.transform(
            mentions, lambda span: paged_substring(pages, span.start, span.end)
        ),
    )
    masked_text = replace_spans(
        text,
        F.transform(mentions, lambda span: span.withField("replacement", F.lit(" "))),
    )
    mention_only_terms = F.array_except(
        _distinct_terms(F.array_join(mention_texts, " ")), _distinct_terms(masked_text)
    )

    def build_record(terms: Column) -> Column:
        entity_terms = F.when(
            F.size(entity_hashes) == 1, F.array_intersect(terms, mention_only_terms)
        ).otherwise(F.array())
        fields = {
            "text_hash": F.xxhash64(text),
            "mentioned": entity_hashes,
            "terms": terms,
            "own": entity_terms,
        }
        return F.array(F.struct(*[value.alias(name) for name, value in fields.items()]))

    return F.when(F.size(mentions) > 0, bind_once(_distinct_terms(text), build_record))


def _find_revealing_terms(
    occurrences: DataFrame, frequencies: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return each revealing term with its maximum ``disclosure``, based on term-entity co-occurrence counts.

    A pair is pruned early if the term is too frequent to be revealing even if it occurred in all the entity's texts.
    Each row counts ``weight`` times per copy of its text: once for a term, and once per matching term for a concept.
    """
    bounds = occurrences.groupBy("term").agg(
        F.max("max_reach").alias("reach"),
        F.max("weight").alias("max_weight"),
        F.sum(F.when(F.col("is_own"), F.col("copies")).otherwise(0)).alias("n_own"),
    )
    within_bound = F.col("n_term") <= F.col("reach") * F.col("max_weight")
    candidates = bounds.join(frequencies, "term").where(
        within_bound & (F.col("n_own") < F.col("n_term"))
    )
    return (
        Lookup.of(stored(candidates.select("term", "n_term", "max_weight")), ["term"])
        .attach(occurrences)
        .where(F.isnotnull("n_term"))
        .select(
            "term", "n_term", "max_weight", "copies", "weight", F.inline("entities")
        )
        .where(within_bound)
        .groupBy("entity", "information", "term", "n_term")
        .agg(
            F.sum(F.col("copies") * F.col("weight")).alias("n_both"),
            F.count("*").alias("n_texts"),
        )
        .where(F.col("n_both") >= policy.min_documents)
        .where(
            F.col("n_term")
            <= policy.max_frequency(
                F.col("n_both"), F.col("n_texts"), F.col("information")
            )
        )
        .groupBy("term")
        .agg(
            F.max(
                1 + F.log(F.col("n_both") / F.col("n_term")) / F.col("information")
            ).alias("disclosure")
        )
    )


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0))
