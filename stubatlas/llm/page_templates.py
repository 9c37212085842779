"""Infer each host's page template from equivalence classes of tokens (Arasu and Garcia-Molina, 2003).

A token identifies an element or a text block at a given DOM path, and its occurrence vector holds its count in each
of the host's pages. Tokens generated by the same part of a template share that vector. Spark compares the vectors by
their hashes, which are partially aggregated before the shuffle, so no task has to hold all of a host's pages.

Text that only appears under one headline, or with one body, belongs to that article no matter how often the article
is duplicated. Only text shared by different articles can be part of a template.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stubatlas.llm.furniture import get_non_boilerplate_blocks
from stubatlas.llm.markup import HEADINGS, Block, Element, Page
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.tasks import map_partitions
from stubatlas.sources.storage import materialize

# A class must occur in this fraction of its host's pages, which caps a template at ten times the mean page size.
MIN_SUPPORT = 0.1
# Fewer pages than this may share a text by chance.
MIN_PAGES_FOR_TEXT = 5
# A slot counts as rotating content only if more than this fraction of its prose recurs across articles.
_MIN_ROTATING_SHARE = 0.5


class ClassInstance(NamedTuple):
    """One occurrence of an equivalence class in a page, spanning positions ``start`` to ``end`` (exclusive)."""

    start: int
    end: int
    members: tuple[Element | Block, ...]
    # Whether the class can occur several times in a page.
    repeats: bool


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host name, or null if it has none."""
    return nullif(
        regexp_extract(lower(url), r"^[^/]*//(?:[^/?#@]*@)?([^/?#:]*)", 1), lit("")
    )


def _index_token_occurrences(page: Page) -> dict[int, list[Element | Block]]:
    occurrences = defaultdict(list)
    for item in (*page.elements, *page.blocks):
        occurrences[item.token].append(item)
    return occurrences


def _hash_headline_and_body(blocks: list[Block]) -> tuple[int | None, int]:
    """Hash the highest-level headings (None if there are none) and the blocks at the DOM path with the most prose."""
    headings = defaultdict(list)
    blocks_by_path = defaultdict(list)
    for block in blocks:
        if block.element.tag in HEADINGS:
            headings[block.element.tag].append(block.token)
        else:
            blocks_by_path[block.element.token].append(block)
    body = max(
        blocks_by_path.values(),
        key=lambda group: sum(block.prose for block in group),
        default=(),
    )
    return hash(tuple(headings[min(headings)])) if headings else None, hash(
        tuple(block.token for block in body)
    )


def _count_tokens(pages: Iterator[tuple]) -> Iterator[tuple]:
    for host, page_hash, html in pages:
        page, prose_lengths = Page(html), defaultdict(int)
        for block in page.blocks:
            prose_lengths[block.token] += block.prose
            prose_lengths[block.element.token] += block.prose
        token_stats = [
            (
                token,
                first.element.token if isinstance(first, Block) else None,
                1 + len(rest),
                first.start,
                prose_lengths[token],
            )
            for token, (first, *rest) in _index_token_occurrences(page).items()
        ]
        blocks = get_non_boilerplate_blocks(page)
        yield host, page_hash, *_hash_headline_and_body(blocks), list(
            {block.token for block in blocks}
        ), token_stats


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``tokens``, non-boilerplate ``texts``, and headline, body and combined ``article`` hashes.

    A headline or body shared by nearly all of a host's articles, such as the site name, cannot identify duplicates,
    so it is replaced with the combined hash.
    """
    tokens_field = (
        "tokens array<struct<token: long, slot: long, n: int, place: int, prose: long>>"
    )
    schema = f"headline long, body long, texts array<long>, {tokens_field}"
    hashed = pages.filter(isnotnull("host")).select(
        "host", xxhash64("html").alias("page"), "html"
    )
    tokenized = materialize(
        map_partitions(hashed, _count_tokens, schema, ["host", "page"])
    )
    fingerprints = tokenized.select("host", "headline", "body").distinct()
    counts = (
        fingerprints.unpivot("host", ["headline", "body"], "part", "mark")
        .groupBy("host", "part", "mark")
        .count()
    )
    most_common = counts.groupBy("host", "part").agg(
        max_by("mark", "count").alias("mark"),
        (F.max("count") / F.sum("count")).alias("share"),
    )
    site_wide = materialize(most_common.filter(col("share") >= 1 - MIN_SUPPORT))
    tokenized = tokenized.withColumn("article", xxhash64("headline", "body"))
    for part in ("headline", "body"):
        host_defaults = site_wide.filter(col("part") == part).select(
            "host", col("mark").alias("usual")
        )
        fingerprint = coalesce(nullif(col(part), col("usual")), "article")
        tokenized = (
            lookup_join(tokenized, host_defaults, ["host"], "left")
            .withColumn(part, fingerprint)
            .drop("usual")
        )
    return tokenized


def _build_occurrence_vectors(tokenized: DataFrame) -> DataFrame:
    """Return one row per host and token, keeping only tokens that occur in multiple pages.

    ``slot`` is the enclosing element's token for a text block, and null for an element. ``articles`` counts the pages
    containing a text, with duplicates of an article counted once.
    """
    token_stats = tokenized.select(
        "host", "page", "headline", "body", "article", inline("tokens")
    )
    is_shared = (F.min("headline") < F.max("headline")) & (
        F.min("body") < F.max("body")
    )
    n_articles = count_distinct(when(isnotnull("slot"), col("article")))
    vectors = token_stats.groupBy("host", "token", "slot").agg(
        count("*").alias("pages"),
        when(is_shared, n_articles).otherwise(1).alias("articles"),
        F.sum("n").alias("occurrences"),
        F.sum(F.hash("page", "n")).alias("vector"),
        avg("place").alias("place"),
        F.sum("prose").alias("prose"),
        (F.min("n") == F.max("n")).alias("is_steady"),
    )
    return vectors.filter(col("pages") > 1)


def _build_templates(
    tokenized: DataFrame, vectors: DataFrame, slots: DataFrame
) -> DataFrame:
    hosts = tokenized.groupBy("host").agg(
        count("*").alias("host_pages"), count_distinct("article").alias("host_articles")
    )
    is_text = isnotnull("slot")
    support = when(is_text, col("articles") / col("host_articles"))
    frequent = lookup_join(
        vectors.filter(~is_text | (col("articles") >= MIN_PAGES_FOR_TEXT)),
        hosts,
        ["host"],
    )
    frequent = frequent.filter(
        support.otherwise(col("pages") / col("host_pages")) >= MIN_SUPPORT
    )
    member = struct(
        "place",
        "token",
        "pages",
        (col("prose") / col("pages")).alias("prose"),
        coalesce("recurring", lit(0.0)).alias("recurring"),
        ((col("pages") >= MIN_PAGES_FOR_TEXT) & col("is_steady")).alias("is_steady"),
    )
    classes = (
        frequent.join(slots, ["host", "token"], "left")
        .groupBy("host", "vector", "pages", "occurrences")
        .agg(
            sort_array(collect_list(member)).alias("members"),
            bool_or(~is_text).alias("has_markup"),
        )
        # A class containing only text tokens is a duplicated article, not part of the template.
        .filter("has_markup")
        .select(
            "host",
            struct(
                (col("occurrences") > col("pages")).alias("repeats"), "members"
            ).alias("class"),
        )
    )
    return classes.groupBy("host").agg(
        sort_array(collect_list("class")).alias("classes")
    )


def _compute_recurring_shares(vectors: DataFrame) -> DataFrame:
    """Compute the fraction of each slot's prose shared across articles, counting duplicate articles once.

    Only slots that occur in at least ``MIN_PAGES_FOR_TEXT`` pages are included.
    """
    deduped_prose = col("prose") / col("pages") * col("articles")
    texts_by_slot = vectors.filter(isnotnull("slot")).groupBy(
        "host", col("slot").alias("token")
    )
    totals = texts_by_slot.agg(
        F.sum(when(col("articles") > 1, deduped_prose)).alias("shared"),
        F.sum(col("prose") - deduped_prose).alias("copied"),
    )
    slots = vectors.filter(col("pages") >= MIN_PAGES_FOR_TEXT).join(
        totals, ["host", "token"]
    )
    return slots.select(
        "host",
        "token",
        try_divide("shared", col("prose") - col("copied")).alias("recurring"),
    )


def compare_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the templates (see ``deduce_templates``) and per-page recurring texts for (host, html) rows.

    The second DataFrame has a (host, page, texts) row for each page with recurring text. ``page`` is the hash of the
    HTML, and ``texts`` holds the page's tokens in rotating-content slots that also occur in other articles.
    """
    tokenized = _tokenize_pages(pages)
    vectors = materialize(_build_occurrence_vectors(tokenized))
    slots = _compute_recurring_shares(vectors)
    rotating = slots.filter(col("recurring") > _MIN_ROTATING_SHARE).select(
        "host", col("token").alias("slot")
    )
    shared = lookup_join(
        vectors.filter(col("articles") > 1), rotating, ["host", "slot"], "left_semi"
    )
    texts = tokenized.select("host", "page", explode("texts").alias("token"))
    recurring = lookup_join(
        texts, shared.select("host", "token"), ["host", "token"], "left_semi"
    )
    recurring_by_page = recurring.groupBy("host", "page").agg(
        collect_set("token").alias("texts")
    )
    return _build_templates(tokenized, vectors, slots), recurring_by_page


def deduce_templates(pages: DataFrame) -> DataFrame:
    """Return each host's large and frequent equivalence ``classes`` from (host, html). Single-page hosts have none.

    Each class has a ``repeats`` flag and ``members`` sorted by mean position. An element member is also a slot, with
    a page count (``pages``), a mean non-link text length in those pages (``prose``) and the fraction of that text
    that also occurs in other articles (``recurring``).
    """
    return compare_pages(pages)[0]


def _filter_ordered_occurrences(
    tokens: list[int], occurrences: dict[int, list]
) -> list[list]:
    """Return the occurrences of the tokens that follow the class's order in every repetition of the class."""
    ordered = []
    for items in filter(None, map(occurrences.get, tokens)):
        if not ordered or (
            len(items) == len(ordered[0])
            and all(
                previous.start < item.start
                for previous, item in zip(ordered[-1], items)
            )
            and all(
                item.start < next_repetition.start
                for item, next_repetition in zip(items, ordered[0][1:])
            )
        ):
            ordered.append(items)
    return ordered


def find_nested_instances(page: Page, classes: list[dict]) -> list[ClassInstance]:
    """Return the class instances in a page that are ordered and properly nested, outer before inner."""
    occurrences = _index_token_occurrences(page)
    instances = []
    for eq_class in classes:
        for members in zip(
            *_filter_ordered_occurrences(
                [member["token"] for member in eq_class["members"]], occurrences
            )
        ):
            end = max(
                member.end if isinstance(member, Element) else member.start + 1
                for member in members
            )
            instances.append(
                ClassInstance(members[0].start, end, members, eq_class["repeats"])
            )
    nested, open_ends = [], []
    for instance in sorted(instances, key=lambda instance: instance.start):
        while open_ends and open_ends[-1] <= instance.start:
            open_ends.pop()
        if not open_ends or instance.end <= open_ends[-1]:
            open_ends.append(instance.end)
            nested.append(instance)
    return nested
