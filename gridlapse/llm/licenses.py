"""Detect licences with a positional inverted index of rare words, using only Spark SQL functions.

The first pass computes the document frequency of each template word. Each template is then indexed
by its highest-IDF words and their offsets. In the second pass, each indexed word in a text votes
for its templates' start positions. Candidates with at least two votes are scored, and kept if the
key phrases are present. The index is as small as the template list, so text is never shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    concat_ws,
    explode,
    flatten,
    floor,
    forall,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gridlapse.llm.columns import indices, let, lower_ascii, total, with_struct_fields
from gridlapse.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_NUM_INDEXED_WORDS = 6
_KEY_PHRASE_SLOP = 4
_TEMPLATE_TYPE = (
    "array<struct<label:string, words:array<string>, shares:array<double>, "
    "key_phrases:array<string>, drift:int>>"
)
_POSTINGS_TYPE = "map<string, array<struct<template:int, offset:int>>>"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.4,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all template matches in `text` in position order.

    Each match has the `template` index, its `label`, the zero-based `start` word and a `score`: the
    IDF-weighted fraction of template words found at their expected positions. Words are runs of
    ASCII letters, digits and non-ASCII characters. Matching is case-insensitive for ASCII letters.

    Rows are scanned independently and without truncation, so duplicates are preserved and other
    columns may be null. Null or empty text has no words and no matches. Existing output columns are
    overwritten. Empty input gives empty output.
    """
    template_words = [_tokenize(template.text) for template in templates]
    if not template_words or min(map(len, template_words)) < 2:
        raise ValueError("a licence scan needs templates of two words or more")
    words = regexp_extract_all(
        lower_ascii(coalesce("text", lit(""))), lit(WORD_PATTERN), 0
    )
    idf = _compute_idf(documents, words, sorted(set().union(*template_words)))
    postings = _build_postings(template_words, idf)
    template_records = _nested_literal(
        [_build_template_record(template, idf) for template in templates],
        _TEMPLATE_TYPE,
    )

    def match_templates(words: Column) -> Column:
        candidates = _find_candidate_starts(words, postings, len(templates))
        matches = transform(
            candidates,
            lambda c: _verify_candidate(words, c, template_records[c["template"]]),
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            F.filter(matches, lambda match: match["score"] >= min_score).alias(
                "licenses"
            ),
        )

    return with_struct_fields(documents, let(words, match_templates))


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal that Spark constant-folds during query planning."""
    return from_json(lit(json.dumps(value)), schema)


def _compute_idf(
    documents: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Compute each word's smoothed IDF. An empty-string sentinel per row gives the row count."""
    doc_terms = array_append(
        array_intersect(words, _nested_literal(vocabulary, "array<string>")), ""
    )
    doc_freq_df = (
        documents.select(explode(doc_terms).alias("word")).groupBy("word").count()
    )
    doc_freq = defaultdict(int, doc_freq_df.collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def _build_postings(
    template_words: list[list[str]], idf: dict[str, float]
) -> dict[str, list[dict]]:
    """Build an inverted index from each template's rarest words to (template, offset) postings."""
    postings = defaultdict(list)
    for template_index, words in enumerate(template_words):
        rarest_words = sorted(enumerate(words), key=lambda entry: -idf[entry[1]])[
            :_NUM_INDEXED_WORDS
        ]
        for offset, word in rarest_words:
            postings[word].append({"template": template_index, "offset": offset})
    return postings


def _build_template_record(template: LicenseTemplate, idf: dict[str, float]) -> dict:
    words = _tokenize(template.text)
    total_idf = sum(idf[word] for word in words)
    phrases = template.key_phrases or (template.text,)
    return {
        "label": template.label,
        "words": words,
        "shares": [idf[word] / total_idf for word in words],
        "key_phrases": [f" {' '.join(_tokenize(phrase))} " for phrase in phrases],
        "drift": _KEY_PHRASE_SLOP if template.key_phrases else 0,
    }


def _find_candidate_starts(
    words: Column, postings: dict[str, list[dict]], n_templates: int
) -> Column:
    """Return the (`template`, `start`) pairs that get votes from at least two indexed words.

    Each vote is packed into a single integer so that sorting makes equal votes adjacent.
    """
    inverted_index = _nested_literal(postings, _POSTINGS_TYPE)
    hit_positions = F.filter(indices(size(words)), lambda i: words[i].isin(*postings))

    def get_votes(position: Column) -> Column:
        return transform(
            inverted_index[words[position]],
            lambda entry: (position - entry["offset"]).cast("bigint") * n_templates
            + entry["template"],
        )

    def unpack_vote(vote: Column) -> Column:
        start = floor(vote / n_templates).cast("int")
        template_index = pmod(vote, n_templates).cast("int")
        return struct(template_index.alias("template"), start.alias("start"))

    repeated_votes = let(
        sort_array(flatten(transform(hit_positions, get_votes))),
        lambda votes: F.filter(votes, lambda vote, i: vote == get(votes, i + 1)),
    )
    return transform(array_distinct(repeated_votes), unpack_vote)


def _verify_candidate(words: Column, candidate: Column, template: Column) -> Column:
    """Return the candidate's scored match, or null if its surrounding window lacks a key phrase."""
    start = candidate["start"]
    window_start = greatest(start - template["drift"], lit(0))
    window_end = start + size(template["words"]) + template["drift"]
    passage = concat_ws(
        " ",
        lit(""),
        F.slice(words, window_start + 1, window_end - window_start),
        lit(""),
    )
    matched_weights = transform(
        template["shares"],
        lambda weight, i: when(get(words, start + i) == template["words"][i], weight),
    )
    match = struct(
        candidate["template"].alias("template"),
        template["label"].alias("label"),
        greatest(start, lit(0)).cast("bigint").alias("start"),
        F.round(total(array_compact(matched_weights), "double"), 6).alias("score"),
    )
    return when(
        forall(template["key_phrases"], lambda phrase: passage.contains(phrase)), match
    )
