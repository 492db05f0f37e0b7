"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import physical_plan, read_table_rows
from wardcast.llm.personal_data import (
    RedactionPolicy,
    personal_data_spans,
    replace_texts,
    sanitise,
    term_disclosures,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_entity_spans(row: dict) -> list[tuple[str, int, int]]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["kind"] != "term"
    ]


@pytest.fixture(scope="module")
def clinic(spark):
    """A corpus where Zyx only co-occurs with one email, Quorn also appears once without it, and other words are common."""
    mentions = [
        f"the note {letter} from Zyx at zyx@clinic.example is about Quorn"
        for letter in "abcdefgh"
    ]
    return documents(
        spark,
        [
            *mentions,
            "Quorn is a place",
            *["the note a b c d e f g h from at is about"] * 191,
        ],
    )


def test_entity_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_",
        "4111 1111 1111 1111",
        "1.2.3.4",
        "0256",
        "+1 (555) 010-9999",
        "😀",
        "é",
        *"0123 .-@+x\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.1.1.1",
        "1.1.1." + "9" * 30,
        "00000000000001.2.3.4",
        "+30569309025904",
    ]
    rows_by_id = collect_by_doc_id(sanitise(documents(spark, texts)))
    assert [
        get_entity_spans(rows_by_id[doc_id]) for doc_id in range(len(texts))
    ] == list(map(brute_force, texts))
    assert all(
        row["sanitised"] == row["text"]
        for row in rows_by_id.values()
        if not row["spans"]
    )


def test_handles_long_tokens_and_many_entities(spark):
    many_emails = " 😀 ".join(f"u{i}@mail.example" for i in range(5_000))
    texts = [
        "1" * 200_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 50_000 + "c",
        many_emails,
        generate_text(0, 100_000) + " 10.0.0.1.",
    ]
    rows_by_id = collect_by_doc_id(sanitise(documents(spark, texts)))
    expected = [
        *texts[:2],
        "[EMAIL]",
        " 😀 ".join(["[EMAIL]"] * 5_000),
        "[REDACTED] " * 100_000 + "[IP].",
    ]
    assert [rows_by_id[doc_id]["sanitised"] for doc_id in range(5)] == expected


def test_disclosure_is_pmi_divided_by_entity_self_information(clinic):
    disclosures = dict(term_disclosures(clinic).collect())
    assert disclosures["zyx"] == 1
    assert disclosures["quorn"] == pytest.approx(
        math.log((8 / 9) / (8 / 200)) / -math.log(8 / 200)
    )
    assert disclosures["is"] == pytest.approx(0)
    assert disclosures["a"] == pytest.approx(
        math.log((1 / 193) / (8 / 200)) / -math.log(8 / 200)
    )


@pytest.mark.parametrize("n_copies", [1, 30])
def test_redacts_name_next_to_email_found_in_one_distinct_text(spark, n_copies):
    texts = [
        *["Contact Zyx Quorn at zq@clinic.example"] * n_copies,
        *["contact us at the desk"] * 50,
    ]
    assert (
        collect_by_doc_id(sanitise(documents(spark, texts)))[0]["sanitised"]
        == "Contact [REDACTED] [REDACTED] at [EMAIL]"
    )


def test_redacts_name_regardless_of_distance_from_email(spark):
    filler = " and so on" * 10
    texts_with_email = [
        f"Dear Zyx{' and so on' * n_repeats} zq@clinic.example"
        for n_repeats in (0, 1, 10, 20, 30)
    ]
    rows_by_id = collect_by_doc_id(
        sanitise(documents(spark, [*texts_with_email, *[f"dear{filler}"] * 95]))
    )
    assert rows_by_id[2]["sanitised"] == f"Dear [REDACTED]{filler} [EMAIL]"


def test_pruning_finds_same_terms_as_counting_all_pairs(cluster):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(150)]
    emails = [f"w{n}@x.example" for n in range(25)]
    token_lists = [
        rng.choices(words, [1 / rank for rank in range(1, 151)], k=14)
        + rng.sample(emails, n_emails)
        for n_emails in rng.choices([0, 0, 1, 3], k=60)
    ]
    token_lists += [[*token_lists[0], "a@x.example", "b@x.example"], *token_lists[:10]]
    term_sets = [set(re.findall(r"\w+", " ".join(tokens))) for tokens in token_lists]

    def compute_disclosure(word: str, email: str) -> float:
        has_email = [
            email in tokens
            for tokens, terms in zip(token_lists, term_sets)
            if word in terms
        ]
        prior = sum(email in tokens for tokens in token_lists) / len(token_lists)
        return (
            math.log(sum(has_email) / len(has_email) / prior) / -math.log(prior)
            if any(has_email)
            else 0
        )

    used_emails = {token for tokens in token_lists for token in tokens if "@" in token}
    sensitive_terms = {
        word
        for word in words
        if max(compute_disclosure(word, email) for email in used_emails) >= 0.7
    }
    rows_by_id = collect_by_doc_id(
        sanitise(
            documents(cluster, list(map(" ".join, token_lists))),
            RedactionPolicy(generalise_from=0.7),
        )
    )
    assert sensitive_terms
    for doc_id, tokens in enumerate(token_lists):
        row = rows_by_id[doc_id]
        redacted_terms = [
            row["text"][span["start"] : span["end"]]
            for span in row["spans"]
            if span["kind"] == "term"
        ]
        assert redacted_terms == [
            word
            for word in tokens
            if word in sensitive_terms and used_emails.intersection(tokens)
        ]


def test_counts_name_concatenated_with_card_number(spark):
    docs = documents(spark, ["Zyx4111111111111111", "Zyx", *["plain"] * 6])
    assert dict(term_disclosures(docs).collect())["zyx"] == pytest.approx(2 / 3)


def test_smoothing_discounts_rare_terms_most(spark):
    docs = documents(
        spark, ["Once a@b.example", *["Often c@d.example"] * 20, *["plain"] * 179]
    )
    disclosures = dict(term_disclosures(docs, RedactionPolicy(smoothing=0.5)).collect())
    assert disclosures["once"] == pytest.approx(
        math.log((1 + 0.5 / 200) / 1.5 * 200) / math.log(200)
    )
    assert disclosures["once"] < disclosures["often"] < 1


def test_redacts_or_generalises_sensitive_terms_and_preserves_clean_texts(
    cluster, clinic
):
    docs = cluster.createDataFrame(clinic.toArrow())
    rows_by_id = collect_by_doc_id(sanitise(docs))
    assert (
        rows_by_id[0]["sanitised"]
        == "the note a from [REDACTED] at [EMAIL] is about [WORD]"
    )
    assert [span["kind"] for span in rows_by_id[0]["spans"]] == [
        "term",
        "email",
        "term",
    ]
    assert not any(rows_by_id[doc_id]["spans"] for doc_id in range(8, 200))


def test_redacts_protected_entities_and_generalises_with_taxonomy(spark, clinic):
    taxonomy = table(
        spark, [("Quorn", "Quorn"), ("Quorn", "place")], "term string, broader string"
    )
    rows_by_id = collect_by_doc_id(
        sanitise(clinic, RedactionPolicy(protected=["note A"]), taxonomy)
    )
    assert (
        rows_by_id[0]["sanitised"]
        == "the [ENTITY] from [REDACTED] at [EMAIL] is about place"
    )


def test_handles_overlapping_spans_duplicates_null_ids_and_conflicting_columns(spark):
    texts = [
        "call +30569309025904 now",
        "lone x@y.example word",
        "lone x@y.example word",
        "1.2.3.4",
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [1, 2, 2, None, None])
    ).withColumn("n_chars", lit(-1))
    redacted_df = replace_texts(docs)
    assert redacted_df.columns == docs.columns
    assert sorted(
        (row.n_chars, row.text, row.spans) for row in redacted_df.collect()
    ) == [
        (-1, None, "mine"),
        (4, "[IP]", "mine"),
        *[(29, "[REDACTED] [EMAIL] [REDACTED]", "mine")] * 2,
        (29, "[REDACTED] [PHONE] [REDACTED]", "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_job_matches_reference_regexes_without_python_udfs(spark, small_dir):
    result_df = personal_data_spans(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    rows_by_id = collect_by_doc_id(result_df)
    for doc in read_table_rows(small_dir, "documents"):
        spans, row = brute_force(doc["text"]), rows_by_id[doc["doc_id"]]
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            [span[0] for span in spans].count(kind) for kind in REFERENCE_RULES
        ]
        assert set(serialised_spans) <= set(row["spans"].split(","))
