import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table_rows
from wardcast.llm.license_notices import common_notices
from wardcast.llm.licenses import (
    ROWS_PER_BAND,
    TemplateIndex,
    license_matches,
    scan_licenses,
)


def brute_force_containment(text: str, template: str) -> float:
    text_shingles, template_shingles = (
        list(zip(words, words[1:], words[2:]))
        for words in (text.split(), template.split())
    )
    return max(
        len(
            set(text_shingles[start : start + len(template_shingles)])
            & set(template_shingles)
        )
        for start in range(len(text_shingles))
    ) / len(set(template_shingles))


def test_lsh_bands_meet_target_recall_for_every_template():
    index = TemplateIndex(common_notices(), 0.8, 0.999)
    for passage in index.passages:
        assert (
            1
            - (1 - passage.least_similarity() ** ROWS_PER_BAND)
            ** index.bands[passage.windows]
            >= 0.999
        )


def test_each_notice_matches_only_its_own_license_at_any_offset():
    texts = [
        f"{generate_text(offset, offset)} {notice}. {generate_text(1, offset % 3)}"
        for offset, (_, notice) in enumerate(common_notices())
    ]
    actual = (
        TemplateIndex(common_notices(), 0.8, 0.999).matches(pa.array(texts)).to_pylist()
    )
    assert [[match["license"] for match in matches] for matches in actual] == [
        [name] for name, _ in common_notices()
    ]


@pytest.mark.parametrize("n_words", [3, 6, 9, 12, 20, 35, 66])
def test_edited_templates_match_brute_force(n_words):
    rng = random.Random(n_words)
    template = " ".join(f"term{i}" for i in range(n_words))
    texts = [
        f"{generate_text(seed, rng.randrange(70))} {replace_random_words(template, seed, seed % 4)} {generate_text(-seed, 9)}"
        for seed in range(120)
    ]
    actual = (
        TemplateIndex([("own", template)], 0.8, 0.99999)
        .matches(pa.array(texts))
        .to_pylist()
    )
    expected_scores = [brute_force_containment(text, template) for text in texts]
    assert [[match["containment"] for match in matches] for matches in actual] == [
        [score] * (score >= 0.8) for score in expected_scores
    ]


def test_splits_long_template_into_passages_and_rejects_short_template():
    text = generate_text(1, 300)
    assert (
        len(TemplateIndex([("long", text)], 0.8, 0.999).matches(pa.array([text]))[0])
        >= 3
    )
    with pytest.raises(ValueError, match="fewer than 3 words"):
        TemplateIndex([("short", "two words")], 0.8, 0.999)


def test_handles_edge_case_rows(spark):
    notice = "😀 “ALL rights\nreserved”, released under the MIT license"
    texts = [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved",
        notice,
        notice,
        generate_text(1, 100_000) + " All rights reserved",
    ]
    rows = scan_licenses(
        with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    ).collect()
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert [row.licenses for row in rows] == [[]] * (len(texts) - 3) + [
        [all_rights_reserved, "MIT"]
    ] * 2 + [[all_rights_reserved]]
    assert [notice[match.start : match.end] for match in rows[-2].matches] == [
        "ALL rights\nreserved",
        notice[25:],
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_flags_documents_with_license_notices(spark, small_dir):
    docs = read_table_rows(small_dir, "documents")
    expected_ids = {
        doc["doc_id"]
        for doc in docs
        if "icense" in doc["text"] or "rights reserved" in doc["text"]
    }
    assert expected_ids and expected_ids == set(
        collect_by_doc_id(license_matches(spark, small_dir).filter("has_license"))
    )
