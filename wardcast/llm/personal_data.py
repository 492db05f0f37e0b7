"""Redact personal data (PII) and the terms that could re-identify it, using only built-in Spark functions.

The protected entities are addresses and numbers detected by regex. Masking an entity is of little use
if its document contains a term that occurs almost nowhere else, so each term's disclosure risk is
estimated from corpus statistics (Sánchez and Batet, 2016). An entity found in a fraction p(e) of the
documents has information content -log p(e), of which a term reveals the pointwise mutual information
log(p(e | term) / p(e)). The term's disclosure is the ratio of the two, and equals 1 for a term that
only occurs together with the entity.
"""

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    explode_outer,
    flatten,
    forall,
    inline_outer,
    lit,
    log,
    lower,
    md5,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wardcast.llm.expressions import (
    gaps_around_spans,
    find_match_spans,
    extract_matches,
)
from wardcast.llm.tables import read_documents
from wardcast.llm.texts import to_valid_utf8
from wardcast.operators.joins import (
    ROWS_PER_SLICE,
    fits_broadcast,
    skew_aware_left_join,
)
from wardcast.operators.relational import union_all
from wardcast.sources.scratch import ScratchDir, keep

TERM_KIND = "term"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
REDACTION_PLACEHOLDER = "[REDACTED]"
SPANS_TYPE = "array<struct<kind string, start int, end int, replacement string>>"

_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class EntityKind:
    """An entity type, defined by a regex and a validator for its matches. A rejected match is not retried."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = lambda value: lit(True)

    def occurs_in(self, text: Column) -> Column:
        return exists(extract_matches(text, self.pattern), self.is_valid)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    weighted_digits = transform(
        reversed_digits, lambda digit, index: digit * (1 + index % 2)
    )
    luhn_sum = aggregate(
        weighted_digits, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return F.length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


# Possessive quantifiers and lookbehinds don't change the matches; they keep matching linear and avoid stack overflows.
BASE_ENTITY_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    EntityKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """The entities to protect and the disclosure thresholds for generalising or removing terms.

    ``protected`` lists additional entities, such as names or diagnoses, matched case-insensitively as whole
    words. A term co-occurs with an entity in any document that contains both, at any distance. A single
    co-occurrence is enough.

    ``smoothing`` discounts low counts, as if each term appeared in that many extra documents that contain
    the entity at its base rate. It is off by default because it keeps every disclosure below 1, so a name
    seen only once may go unredacted.
    """

    generalise_from: float = 0.9
    remove_from: float = 1.0
    context_terms: int = 8
    smoothing: float = 0.0
    protected: Sequence[str] = ()

    def __post_init__(self):
        if self.smoothing < 0:
            raise ValueError("smoothing can't be negative")

    def kinds(self) -> list[EntityKind]:
        protected_pattern = "|".join(
            map(re.escape, sorted(filter(None, self.protected), key=len, reverse=True))
        )
        custom_kind = EntityKind(
            "entity",
            rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{protected_pattern})(?![\p{{L}}\p{{N}}])",
        )
        return (
            [*BASE_ENTITY_KINDS, custom_kind]
            if protected_pattern
            else list(BASE_ENTITY_KINDS)
        )

    def has_entity(self, text: Column) -> Column:
        """Return whether the text contains an entity. A cheap check for a digit or ``@`` short-circuits most texts."""
        has_base_entity = text.rlike("[0-9@]") & reduce(
            operator.or_, [kind.occurs_in(text) for kind in BASE_ENTITY_KINDS]
        )
        custom_checks = [
            kind.occurs_in(text) for kind in self.kinds()[len(BASE_ENTITY_KINDS) :]
        ]
        return coalesce(
            reduce(operator.or_, custom_checks, has_base_entity), lit(False)
        )

    def mentions(self, text: Column) -> Column:
        """Return the spans of all entity mentions, sorted by start offset and then by kind."""
        return sort_array(
            concat(
                *[
                    _find_mentions(text, kind, order)
                    for order, kind in enumerate(self.kinds())
                ]
            )
        )


def _make_span(
    start: Column,
    end: Column,
    order: int,
    kind: str,
    replacement: Column,
    value: Column,
) -> Column:
    fields = {
        "start": start,
        "order": lit(order),
        "end": end,
        "kind": lit(kind),
        "replacement": replacement,
    }
    return struct(
        *[field.alias(name) for name, field in fields.items()], value.alias("value")
    )


def _find_mentions(text: Column, kind: EntityKind, order: int) -> Column:
    placeholder = lit(f"[{kind.name.upper()}]")
    normalise = _extract_digits if kind.name in ("card", "phone") else lower

    def to_span(match: Column) -> Column:
        return _make_span(
            match["start"],
            match["end"],
            order,
            kind.name,
            placeholder,
            normalise(match["value"]),
        )

    return transform(
        F.filter(
            find_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        ),
        to_span,
    )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Add or replace the ``spans`` column and the ``sanitised`` column, which is ``text`` with those spans redacted.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and a ``replacement``. Entities
    are replaced with a placeholder for their kind, such as ``[EMAIL]``. In texts that contain an entity,
    a term with a disclosure of at least ``remove_from`` becomes ``[REDACTED]``. A term with a disclosure
    of at least ``generalise_from`` becomes its ``broader`` term from the optional ``taxonomy`` if that
    term is below the thresholds, and ``[NUMBER]`` or ``[WORD]`` otherwise. Overlapping spans are replaced
    once, using the first span's replacement.

    Texts without an entity, including null and empty ones, have no spans and are unchanged. Ids are
    ignored. Every row counts as a document, so duplicates increase document frequencies.
    """
    row = (
        col("row")
        .withField("spans", col("spans"))
        .withField("sanitised", col("sanitised"))
    )
    return (
        _sanitise_rows(docs, policy, taxonomy).select(row.alias("row")).select("row.*")
    )


def replace_texts(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Sanitise ``text``, preserving rows and columns. ``n_chars``, if present, is recomputed for changed texts."""
    row = col("row").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(size("spans") > 0, length).otherwise(col("row.n_chars"))
        )
    return (
        _sanitise_rows(docs, policy, taxonomy).select(row.alias("row")).select("row.*")
    )


def term_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each ``term`` that co-occurs with an entity and its maximum ``disclosure``, to help tune a policy."""
    with ScratchDir(docs.sparkSession, "entity-terms") as scratch:
        return keep(
            _compute_disclosures(
                scratch.store(_find_texts_with_entities(docs, policy)),
                docs,
                policy,
                scratch,
            ),
            "disclosures",
        )


def _sanitise_rows(
    docs: DataFrame, policy: RedactionPolicy, taxonomy: DataFrame | None
) -> DataFrame:
    """Return each row with its spans and sanitised text.

    Only texts with an entity are joined. The rest are scanned for term counts and passed through.
    """
    with ScratchDir(docs.sparkSession, "personal-data") as scratch:
        entity_texts = scratch.store(_find_texts_with_entities(docs, policy))
        min_disclosure = min(policy.generalise_from, policy.remove_from)
        disclosures = _compute_disclosures(
            entity_texts, docs, policy, scratch, min_disclosure
        )
        sensitive_terms = scratch.store(
            disclosures.filter(col("disclosure") >= min_disclosure)
        )
        term_spans = keep(
            _find_term_spans(
                entity_texts,
                _build_replacements(sensitive_terms, policy, taxonomy),
                policy,
            ),
            "term-spans",
        )

    rows = docs.select(struct("*").alias("row"), "text")
    has_entity = policy.has_entity(col("text"))
    text = col("text")
    passthrough_rows = rows.filter(~has_entity).select(
        "row", array().cast(SPANS_TYPE).alias("spans"), text.alias("sanitised")
    )
    entity_rows = rows.filter(has_entity).select("row", md5(text).alias("text_key"))
    spans = sort_array(concat(policy.mentions(text), coalesce("terms", array())))
    annotated_rows = (
        skew_aware_left_join(entity_rows, term_spans, ["text_key"], "n_copies")
        .withColumn("text", to_valid_utf8("row.text"))
        .withColumn("spans", spans)
    )
    output_spans = transform(
        "spans",
        lambda span: struct(
            *[
                span[name].alias(name)
                for name in ("kind", "start", "end", "replacement")
            ]
        ),
    )
    return passthrough_rows.union(
        annotated_rows.select("row", output_spans, _replace(text, col("spans")))
    )


def _find_texts_with_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each distinct text with an entity as its row count, entity hashes, gaps around mentions, and terms.

    A term adjacent to a mention, like "tel" in "tel4111111111111111", may not be a token of the full text.
    Such terms are listed separately in ``cut_off``.
    """
    text = col("text")
    entity_docs = docs.filter(policy.has_entity(text)).select(
        md5(text).alias("text_key"), to_valid_utf8(text).alias("text")
    )
    distinct_texts = entity_docs.groupBy("text_key", "text").agg(
        count("*").alias("n_copies")
    )
    parsed_texts = distinct_texts.withColumn("mentions", policy.mentions(text)).select(
        "text_key",
        "n_copies",
        transform(
            "mentions", lambda span: md5(concat_ws(":", span["kind"], span["value"]))
        ).alias("entities"),
        gaps_around_spans(text, col("mentions")).alias("gaps"),
        _extract_terms(text).alias("terms"),
    )
    gap_terms = flatten(
        transform("gaps.value", lambda gap: extract_matches(gap, TERM_PATTERN))
    )
    return parsed_texts.withColumn(
        "cut_off", array_except(transform(gap_terms, lambda term: lower(term)), "terms")
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(extract_matches(lower(text), TERM_PATTERN))


def _compute_disclosures(
    entity_texts: DataFrame,
    docs: DataFrame,
    policy: RedactionPolicy,
    scratch: ScratchDir,
    min_disclosure: float = 0.0,
) -> DataFrame:
    """Compute each term's maximum document-level disclosure, pruning pairs that can't reach ``min_disclosure``."""
    n_docs = docs.count()
    n_term = col("n_term")
    n_entity = col("n_entity")
    # Since n_both <= n_entity, a term reveals at most its own information content, so frequent terms can be pruned.
    can_reach_threshold = (
        log(n_docs / n_term)
        >= min_disclosure * log(n_docs / n_entity) - _ROUNDING_TOLERANCE
    )

    entities = scratch.store(_entities_by_text(entity_texts, scratch))
    rare_terms = scratch.store(
        _term_counts(entity_texts, entities, docs)
        .filter(can_reach_threshold)
        .select("term", "n_term")
    )
    terms = entity_texts.select(
        "text_key", "n_copies", explode(concat("terms", "cut_off")).alias("term")
    )
    candidates = scratch.store(
        skew_aware_left_join(terms, rare_terms, ["term"]).filter(n_term.isNotNull())
    )
    cooccurrences = (
        candidates.join(entities, "text_key")
        .filter(can_reach_threshold)
        .groupBy("entity", "n_entity", "term", "n_term")
        .agg(F.sum("n_copies").alias("n_both"))
    )
    p_entity = n_entity / n_docs
    p_entity_given_term = (col("n_both") + policy.smoothing * p_entity) / (
        n_term + policy.smoothing
    )
    disclosure = 1 - try_divide(log(p_entity_given_term), log(p_entity))
    return cooccurrences.groupBy("term").agg(F.max(disclosure).alias("disclosure"))


def _entities_by_text(entity_texts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return one row per text and entity, with the entity's document frequency.

    Entities that occur in exactly the same texts (compared by 128-bit fingerprint) have the same
    disclosures, so only one representative is kept. This avoids pairing every name in a long address
    list with every address.
    """
    occurrences = entity_texts.select(
        "text_key", "n_copies", explode(array_distinct("entities")).alias("entity")
    )
    fingerprint = array(
        *[bit_xor(xxhash64(lit(salt), "text_key")) for salt in range(2)]
    )
    entity_counts = occurrences.groupBy("entity").agg(
        F.sum("n_copies").alias("n_entity"), fingerprint.alias("texts")
    )
    representatives = scratch.store(
        entity_counts.groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return skew_aware_left_join(
        occurrences.drop("n_copies"), representatives, ["entity"], "n_entity"
    ).filter(col("n_entity").isNotNull())


def _term_counts(
    entity_texts: DataFrame, entities: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return each term's document frequency and that of its most frequent co-occurring entity, if any."""
    max_entity_counts = entities.groupBy("text_key").agg(
        F.max("n_entity").alias("n_entity")
    )
    texts = entity_texts.join(max_entity_counts, "text_key")
    occurrences = union_all(
        docs.select(
            explode_outer(_extract_terms(col("text"))).alias("term"),
            lit(1).alias("n_copies"),
        ),
        texts.select(explode("cut_off").alias("term"), "n_copies", "n_entity"),
        texts.select(explode("terms").alias("term"), "n_entity"),
        fill_missing=True,
    )
    return occurrences.groupBy("term").agg(
        F.sum("n_copies").alias("n_term"), F.max("n_entity").alias("n_entity")
    )


def _build_replacements(
    sensitive_terms: DataFrame, policy: RedactionPolicy, taxonomy: DataFrame | None
) -> DataFrame:
    generalisation = when(col("term").rlike(r"^\p{N}+$"), "[NUMBER]").otherwise(
        "[WORD]"
    )
    if taxonomy is not None:
        blocklist = sensitive_terms.select(col("term").alias("harmful"))
        safe_taxonomy = taxonomy.select("term", "broader").join(
            blocklist, lower("broader") == col("harmful"), "left_anti"
        )
        broader_terms = safe_taxonomy.groupBy(lower("term").alias("term")).agg(
            F.min("broader").alias("broader")
        )
        sensitive_terms = sensitive_terms.join(broader_terms, "term", "left")
        generalisation = coalesce("broader", generalisation)
    return sensitive_terms.select(
        "term",
        when(col("disclosure") >= policy.remove_from, REDACTION_PLACEHOLDER)
        .otherwise(generalisation)
        .alias("new"),
    )


def _find_term_spans(
    entity_texts: DataFrame, replacements: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the spans of sensitive terms in each distinct text, excluding entity mentions."""
    terms = (
        entity_texts.select("text_key", "n_copies", explode("gaps").alias("gap"))
        .select(
            "text_key",
            "n_copies",
            col("gap.start").alias("shift"),
            inline_outer(find_match_spans(col("gap.value"), TERM_PATTERN)),
        )
        .withColumn("term", lower("value"))
    )
    start = col("start") + col("shift")
    end = col("end") + col("shift")
    span = _make_span(start, end, len(policy.kinds()), TERM_KIND, col("new"), lit(""))
    matched_terms = skew_aware_left_join(terms, replacements, ["term"]).filter(
        col("new").isNotNull()
    )
    # Include heavily duplicated texts even without a sensitive term, so the join back to their rows can split hot keys.
    hot_keys = entity_texts.filter(col("n_copies") > ROWS_PER_SLICE).select(
        "text_key", "n_copies"
    )
    span_rows = union_all(
        matched_terms.select("text_key", "n_copies", span.alias("span")),
        hot_keys,
        fill_missing=True,
    )
    return span_rows.groupBy("text_key", "n_copies").agg(
        collect_list("span").alias("terms")
    )


def _replace(text: Column, spans: Column) -> Column:
    def append_replacement(gap: Column, span: Column) -> Column:
        return concat(
            gap["value"],
            when(span["start"] >= gap["start"], span["replacement"]).otherwise(""),
        )

    return array_join(
        zip_with(gaps_around_spans(text, spans), spans, append_replacement), ""
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data in each document, along with the terms that could re-identify it."""

    def filter_spans(*kinds: EntityKind) -> Column:
        return F.filter(
            "spans", lambda span: span["kind"].isin([kind.name for kind in kinds])
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return sanitise(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind.name}")
            for kind in BASE_ENTITY_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
