"""Detect license notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of every template word. Each template's mandatory
words are ranked by IDF, and the two rarest are indexed with their offsets. In the second pass,
each indexed word in a document generates (template, start position) candidates. Candidates
generated by both of a template's rare words are verified word by word against its key phrases.
Only mandatory words are indexed, so the index introduces no false negatives.

The index size depends on the templates, not the corpus. It is embedded in the query plan as a
literal, so the scan uses only built-in functions and never shuffles documents.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    explode,
    flatten,
    forall,
    from_json,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from presslake.llm.documents import Documents
from presslake.llm.expressions import (
    ascii_lower,
    indexes,
    let,
    null_to_empty,
    with_fields,
    extract_words,
)
from presslake.llm.license_templates import LICENSE_WORD, TEMPLATES, LicenseTemplate

_CATALOGUE_TYPE = """array<struct<
    label: string, phrase: string, key_offset: int,
    words: array<struct<word: string, offset: int, weight: double, mandatory: boolean>>>>"""

# Sentinel term added to every document to get the total count. Real words are never empty.
_EVERY_DOCUMENT = ""


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan for license notices, adding ``n_words``, ``matches``, sorted ``labels`` and ``score``.

    A match is (word, label, phrase, score): the zero-based position of the first mandatory word,
    the template's label and mandatory words, and the IDF-weighted fraction of the notice's words
    found at their expected positions. All matches are listed in position order. A document's score
    is its highest match score, or 0. Matching ignores ASCII punctuation and ASCII case.

    Each row is scanned independently and in full, so duplicate rows and null ids are preserved.
    Null text is treated as empty and has no matches. Output columns overwrite existing columns
    with the same name.
    """
    if not templates:
        raise ValueError("a scan needs at least one template")
    documents = Documents(docs)
    index = _RareWordIndex(templates, compute_word_idf(documents.rows, templates))
    scan_result = let(
        _license_words(),
        lambda words: struct(
            size(words).cast("long").alias("n_words"),
            index.matches(words).alias("matches"),
        ),
    )
    scanned = with_fields(documents.rows, scan_result).withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": coalesce(array_max("matches.score"), lit(0.0)),
        }
    )
    return documents.restore(scanned, "n_words", "matches", "labels", "score")


def compute_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word over all rows."""
    vocabulary = sorted({word for template in templates for word in template.words})
    doc_terms = array_intersect(_license_words(), _literal(vocabulary, "array<string>"))
    terms = docs.select(explode(array_append(doc_terms, _EVERY_DOCUMENT)).alias("word"))
    doc_freq = defaultdict(int, terms.groupBy("word").count().collect())
    n_docs = doc_freq[_EVERY_DOCUMENT]
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freq[word])) for word in vocabulary
    }


class _RareWordIndex:
    """Inverted index of each template's two rarest mandatory words.

    A candidate match is encoded as the integer ``start * len(templates) + template_id``, because
    integer arrays can be intersected in linear time.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]):
        self._size = len(templates)
        self._catalogue = _literal(
            [_catalogue_entry(template, idf) for template in templates], _CATALOGUE_TYPE
        )
        self._postings = (defaultdict(list), defaultdict(list))
        for template_id, template in enumerate(templates):
            rarest = sorted(
                template.key_offsets, key=lambda pos: -idf[template.words[pos]]
            )[:2]
            for postings, offset in zip(self._postings, (rarest[0], rarest[-1])):
                postings[template.words[offset]].append(
                    template_id - offset * self._size
                )

    def matches(self, words: Column) -> Column:
        """Return the verified matches in an array of words."""
        rare_words = sorted({word for postings in self._postings for word in postings})
        candidates = let(
            F.filter(indexes(words), lambda pos: get(words, pos).isin(rare_words)),
            lambda positions: array_intersect(
                *(
                    self._proposals(words, positions, postings)
                    for postings in self._postings
                )
            ),
        )
        results = transform(
            candidates, lambda candidate: self._verified(words, candidate)
        )
        return sort_array(F.filter(results, lambda match: match.isNotNull()))

    def _proposals(
        self, words: Column, positions: Column, postings: Mapping[str, list]
    ) -> Column:
        lookup = _literal(postings, "map<string, array<long>>")

        def get_candidates(pos: Column) -> Column:
            shifts = try_element_at(lookup, get(words, pos))
            return transform(
                shifts, lambda shift: pos.cast("long") * self._size + shift
            )

        return flatten(
            F.filter(transform(positions, get_candidates), lambda x: x.isNotNull())
        )

    def _verified(self, words: Column, candidate: Column) -> Column:
        """Return the match for a candidate, or null if a mandatory word is missing or misplaced."""
        template_id = pmod(candidate, lit(self._size))
        template = get(self._catalogue, template_id.cast("int"))
        start = ((candidate - template_id) / self._size).cast("int")

        def word_matches(expected: Column) -> Column:
            return get(words, start + expected["offset"]).eqNullSafe(expected["word"])

        score = aggregate(
            F.filter(template["words"], word_matches),
            lit(0.0),
            lambda acc, word: acc + word["weight"],
        )
        return when(
            forall(
                template["words"], lambda word: ~word["mandatory"] | word_matches(word)
            ),
            struct(
                (start + template["key_offset"]).cast("long").alias("word"),
                template["label"].alias("label"),
                template["phrase"].alias("phrase"),
                F.round(score, 6).alias("score"),
            ),
        )


def _catalogue_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    total_idf = sum(idf[word] for word in template.words)
    return {
        "label": template.label,
        "phrase": template.key_phrase,
        "key_offset": template.key_offsets[0],
        "words": [
            {
                "word": word,
                "offset": offset,
                "weight": idf[word] / total_idf,
                "mandatory": offset in template.key_offsets,
            }
            for offset, word in enumerate(template.words)
        ],
    }


def _license_words() -> Column:
    return extract_words(ascii_lower(null_to_empty("text")), LICENSE_WORD)


def _literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON. Constant folding ensures it is parsed only once."""
    return from_json(lit(json.dumps(value)), data_type)
