"""Detect licence names and notices with a positional index of rare words, using only native expressions.

The first pass computes the inverse document frequency (IDF) of the template words over the whole corpus. Each
template is then indexed by the highest-IDF words of one key phrase, along with their positions. The second pass looks
up those words in each document. Every posting implies a start position for its template, and where all of a template's
postings agree, its key phrases are verified. Indexed words are mandatory, so the index introduces no false negatives.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    concat,
    explode,
    expr,
    flatten,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from stubatlas.llm.expressions import let, build_struct, text_or_empty, total
from stubatlas.llm.license_templates import TEMPLATES, LicenseTemplate

# After lowercasing A-Z, a word is a run of lowercase letters, digits and non-ASCII characters. Java matches this
# character class several times faster than the equivalent negated class.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"
INDEXED_WORDS_PER_TEMPLATE = 3


def tokenize_words(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )


def _words(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN, text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def _array_literal(values: Sequence, element_type: str = "string") -> Column:
    """Build a constant array from a single literal, which is much faster to plan than one literal per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def inverse_document_frequencies(
    docs: DataFrame, text: Column, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all rows."""
    # The empty string is never a word, so appending it to every row as a sentinel gives the row count.
    doc_terms = array_append(
        array_intersect(tokenize_words(text), _array_literal(vocabulary)), ""
    )
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def select_index_positions(
    template: LicenseTemplate, idf: dict[str, float]
) -> list[int]:
    """Return the template positions of the highest-IDF words in the key phrase with the rarest words."""
    words, candidates = _words(template.text), []
    for phrase in map(_words, template.key_phrases or [""]):
        start = next(
            (i for i in range(len(words)) if words[i : i + len(phrase)] == phrase), None
        )
        if start is None or not phrase:
            raise ValueError(
                f"{template.name} needs key phrases that are part of its text"
            )
        positions = sorted(
            range(start, start + len(phrase)), key=lambda i: -idf[words[i]]
        )
        candidates.append(positions[:INDEXED_WORDS_PER_TEMPLATE])
    return max(candidates, key=lambda positions: [idf[words[i]] for i in positions])


class _TemplateIndex:
    """Postings and templates embedded as literals in the query plan. Their size is independent of the corpus."""

    def __init__(self, templates: Sequence[LicenseTemplate], idf: dict[str, float]):
        postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            words = _words(template.text)
            positions = select_index_positions(template, idf)
            for position in positions:
                postings[words[position]].append(
                    f"named_struct('template', {template_id}, 'position', {position}, 'needed', {len(positions)})"
                )
        self.rare_words = list(postings)
        posting_lists_sql = ", ".join(
            f"array({', '.join(entries)})" for entries in postings.values()
        )
        self.postings = map_from_arrays(
            _array_literal(self.rare_words), expr(f"array({posting_lists_sql})")
        )
        self.templates = array(
            *(self._constant(template, idf) for template in templates)
        )

    @staticmethod
    def _constant(template: LicenseTemplate, idf: dict[str, float]) -> Column:
        words = _words(template.text)
        scale = template.confidence / sum(idf[word] for word in words)
        return build_struct(
            title=lit(template.name),
            label=lit(template.label),
            slack=lit(template.slack),
            key_phrases=_array_literal(
                [f" {' '.join(_words(phrase))} " for phrase in template.key_phrases]
            ),
            words=_array_literal(words),
            weights=_array_literal([idf[word] * scale for word in words], "double"),
        )

    def candidates(self, words: Column) -> Column:
        """Return the sorted (start, template) candidates on which all of the template's postings agree."""

        def lookup_hits(word: Column, i: Column) -> Column:
            hits = transform(
                self.postings[word],
                lambda entry: build_struct(
                    start=i - entry.position,
                    template=entry.template,
                    needed=entry.needed,
                ),
            )
            return when(word.isin(self.rare_words), hits)

        def filter_complete_hits(sorted_hits: Column) -> Column:
            return F.filter(
                sorted_hits, lambda hit, i: get(sorted_hits, i + hit.needed - 1) == hit
            )

        return let(
            sort_array(flatten(array_compact(transform(words, lookup_hits)))),
            filter_complete_hits,
        )

    def verified(self, words: Column, candidate: Column) -> Column:
        """Return the candidate as a scored match, or null if a key phrase is missing from the surrounding window."""

        def score_window(template: Column, window: Column) -> Column:
            window_text = concat(lit(" "), array_join(window, " "), lit(" "))
            matched_weights = F.filter(
                template.weights, lambda _, i: array_contains(window, template.words[i])
            )
            match = build_struct(
                start=greatest(candidate.start, lit(0)),
                end=least(candidate.start + size(template.words), size(words)),
                template=template.title,
                label=template.label,
                score=F.round(total(matched_weights), 6),
            )
            return when(
                forall(
                    template.key_phrases, lambda phrase: window_text.contains(phrase)
                ),
                match,
            )

        def match_template(template: Column) -> Column:
            start = greatest(candidate.start - template.slack, lit(0))
            end = candidate.start + size(template.words) + template.slack
            return let(
                F.slice(words, start + 1, end - start),
                lambda window: score_window(template, window),
            )

        return let(self.templates[candidate.template], match_template)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words`` and ``matches`` (start, end, template, label, score), with 0-based word offsets.

    The score is the template's confidence times the IDF-weighted fraction of its words that were found. Matches are
    sorted by start, then by template order. Texts are never truncated, and a null or empty text has no words.
    Returns one row per input row, including rows with null or duplicate ids; empty input yields no rows. Other
    columns are ignored.
    """
    text = text_or_empty(text_col)
    vocabulary = sorted(
        {word for template in templates for word in _words(template.text)}
    )
    index = _TemplateIndex(
        templates, inverse_document_frequencies(docs, text, vocabulary)
    )

    def scan(words: Column) -> Column:
        matches = transform(
            index.candidates(words), lambda candidate: index.verified(words, candidate)
        )
        return build_struct(
            n_words=size(words).cast("long"), matches=array_compact(matches)
        )

    return docs.select(id_col, inline(transform(array(tokenize_words(text)), scan)))
