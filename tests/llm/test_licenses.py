import re
from collections import Counter

import pytest

from gridlapse.llm.license_templates import FAMILY_NAMES, TEMPLATES, LicenseTemplate
from gridlapse.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.samples import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    collect_row_counts,
)

MIT_NOTICE = next(
    t.text for t in TEMPLATES if t.text.startswith("Permission is hereby")
)


def _scan(spark, texts, **options):
    scanned = scan_licenses(make_documents_df(spark, enumerate(texts)), **options)
    return [row.licenses for row in scanned.orderBy("doc_id").collect()]


def test_family_names_match_consecutive_words_at_any_position(spark):
    tricky_texts = [
        "CC-BY cc by\ncc cc by by, MIT_License; mit licenses",
        "GNU General Public",
        "public license gnu general public license",
        "apache license émit license apache, LICENSE",
        "mit license " * 5000,
    ]
    rows = [*enumerate(tricky_texts), *edge_case_documents()]

    def compute_expected(text):
        words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
        matches = [
            (template_id, name.label, start, 1.0)
            for start in range(len(words))
            for template_id, name in enumerate(FAMILY_NAMES)
            if words[start : start + len(name.text.split())]
            == name.text.lower().split()
        ]
        return len(words), tuple(matches)

    scanned = scan_licenses(make_documents_df(spark, rows), FAMILY_NAMES).drop("text")
    assert collect_row_counts(scanned) == Counter(
        (doc_id, *compute_expected(text)) for doc_id, text in rows
    )


def test_detects_every_template_embedded_in_other_text(spark):
    results = _scan(
        spark,
        [
            f"{generate_text(1, 7)}\n# {t.text}\n{generate_text(2, 7)}"
            for t in TEMPLATES
        ],
    )
    for template_id, (template, matches) in enumerate(
        zip(TEMPLATES, results, strict=True)
    ):
        assert (template_id, template.label, 7, 1.0) in matches


def test_fuzzy_match_requires_key_phrases(spark):
    reworded, extra_words, missing_phrase, scattered_phrases = _scan(
        spark,
        [
            MIT_NOTICE.replace("any person", "every reader"),
            MIT_NOTICE.replace("software and", "software, as is, and"),
            MIT_NOTICE.replace("free of charge", "for a charge"),
            f"hereby granted {generate_text(1, 30)} free of charge {generate_text(2, 30)} associated documentation",
        ],
    )
    for matches in (reworded, extra_words):
        assert [match.label for match in matches] == ["mit"] and 0.6 < matches[
            0
        ].score < 1
    assert missing_phrase == scattered_phrases == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        _scan(spark, [], templates=[LicenseTemplate("short", "license")])
