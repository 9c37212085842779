"""Extract the article text of each web page from the variable slots of its host's template.

The template separates static text from data, identifies slots that rotate through a few texts (such as ads) and
repeated records (such as comments), and indicates which slots usually hold the prose. Without template information,
as for a host with a single page, extraction relies only on the page's own text and on common names for boilerplate
such as menus and footers.
"""

import json
from collections import Counter
from collections.abc import Container, Iterator
from functools import lru_cache
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    octet_length,
    to_json,
    xxhash64,
)

from stubatlas.llm.expressions import text_or_empty
from stubatlas.llm.furniture import (
    MAIN_CONTENT_TAGS,
    find_headline_container,
    get_non_boilerplate_blocks,
)
from stubatlas.llm.markup import CONTAINERS, HEADINGS, Block, Element, Page
from stubatlas.llm.page_templates import (
    ClassInstance,
    compare_pages,
    extract_host,
    find_nested_instances,
)
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.tasks import map_partitions
from stubatlas.sources.storage import materialize

# Descend into a child whose share of the prose exceeds the first threshold, unless sibling paragraphs reach the second.
_DOMINANT_CHILD, _LOOSE_PARAGRAPHS = 0.4, 0.2
# Weight multipliers for prose in a main content tag, prose in the headline's container, and recurring prose.
_DECLARED_WEIGHT = 10.0
_HEADED_WEIGHT = 3.0
_RECURRING_WEIGHT = 0.05
_BROADCAST_TEMPLATE_BYTES = 32 * 1024 * 1024
# Repeated groups with one of these elements are sections, tables or figures rather than records.
_ARTICLE_CONTENT_TAGS = HEADINGS | {
    "td",
    "th",
    "dt",
    "dd",
    "figcaption",
    "caption",
    "pre",
    "blockquote",
    "summary",
}


def _drop_repeated_records(
    page: Page, blocks: list[Block], instances: list[ClassInstance]
) -> list[Block]:
    """Drop repeated multi-field records, such as an author with a comment, unless no other prose would remain."""
    fields = {block.element for block in page.blocks}
    record_elements = set()
    for instance in instances:
        wrapper = instance.members[0]
        tags = [member.tag for member in instance.members if member in fields]
        is_wrapped = (
            isinstance(wrapper, Element)
            and wrapper.end == instance.end
            and wrapper.tag != "figure"
        )
        if (
            instance.repeats
            and is_wrapped
            and len(tags) > 1
            and _ARTICLE_CONTENT_TAGS.isdisjoint(tags)
        ):
            record_elements.add(wrapper)
    for element in page.elements:
        if element.parent in record_elements:
            record_elements.add(element)
    remaining = [block for block in blocks if block.element not in record_elements]
    return (
        remaining
        if any(block.element.tag not in HEADINGS for block in remaining)
        else blocks
    )


def _compute_prose_weights(
    page: Page, blocks: list[Block], slots: dict[int, dict]
) -> Counter:
    """Compute each subtree's prose weight. Slots use their typical amount of prose, even if this page has less."""
    prose_by_token = Counter()
    multipliers = {None: 1.0}
    weights = Counter()
    for block in blocks:
        prose_by_token[block.element.token] += block.prose
    headline_containers = {
        find_headline_container(block.element)
        for block in blocks
        if block.element.tag == "h1" and block.token not in slots
    }
    for element in page.elements:
        multiplier = (
            _DECLARED_WEIGHT
            if element.tag in MAIN_CONTENT_TAGS
            else _HEADED_WEIGHT if element in headline_containers else 1.0
        )
        multipliers[element] = max(multiplier, multipliers[element.parent])
    for block in blocks:
        token = block.element.token
        weight = 0 if block.element.tag in HEADINGS else block.prose
        if weight and token in slots:
            weight *= (
                slots[token]["prose"]
                / prose_by_token[token]
                * (1 - slots[token]["recurring"] * (1 - _RECURRING_WEIGHT))
            )
        weights[block.element] += weight * multipliers[block.element]
    for element in reversed(page.elements):
        weights[element.parent] += weights[element]
    return weights


def _find_article_body(page: Page, weights: Counter, slots: dict[int, dict]) -> Element:
    """Find the article body by descending the DOM tree while one container dominates its siblings in prose weight."""
    element = page.elements[0]
    while element.children and element.tag != "article":
        best = max(element.children, key=weights.__getitem__)
        n_same_token = sum(
            child.token == best.token and weights[child] > 0
            for child in element.children
        )
        is_fixed_grid = best.tag in ("tr", "td") or (
            best.tag == "div" and slots.get(best.token, {}).get("is_steady")
        )
        paragraph_weight = sum(
            weights[child] for child in element.children if child.tag == "p"
        )
        if not (
            best.tag in CONTAINERS
            and (n_same_token == 1 or (is_fixed_grid and best.children))
            and weights[best] > _DOMINANT_CHILD * weights[element]
            and paragraph_weight < _LOOSE_PARAGRAPHS * weights[element]
        ):
            break
        element = best
    return element


def _is_advert_box(element: Element, slot: dict, main_slot: dict) -> bool:
    """Return whether a rotating slot is a plain ``div`` that appears on every page, outside any ``article`` element."""
    if (
        element.tag != "div"
        or not slot["is_steady"]
        or slot["pages"] < main_slot["pages"]
    ):
        return False
    while element and element.tag != "article":
        element = element.parent
    return element is None


def _drop_template_text(
    blocks: list[Block], slots: dict[int, dict], recurring_tokens: Container[int]
) -> list[Block]:
    """Drop static template text, and recurring text in slots that recur far more often than the main slot.

    All other text is kept unless it is in an ad container. If the main slot itself mostly recurs, the host's pages
    are near-duplicates and nothing is dropped. A template heading is kept if the block after it is kept.
    """
    used_slots = [
        slots[block.element.token] for block in blocks if block.element.token in slots
    ]
    main_slot = max(used_slots, key=itemgetter("prose"), default={})
    main_recurrence = main_slot.get("recurring", 0.0)
    content_blocks, precedes_content = [], False
    for block in reversed(blocks):
        slot = slots.get(block.element.token, {})
        is_rotating_slot = slot.get("recurring", 0.0) > (1 + main_recurrence) / 2
        is_rotating_text = is_rotating_slot and (
            block.token in recurring_tokens
            or _is_advert_box(block.element, slot, main_slot)
        )
        is_template = main_recurrence < 0.5 and (
            is_rotating_text or block.token in slots
        )
        if precedes_content := not is_template or (
            precedes_content and block.element.tag in HEADINGS
        ):
            content_blocks.append(block)
    return content_blocks[::-1]


def extract_article_text(
    html: str, classes: list[dict], recurring_tokens: Container[int] = ()
) -> str:
    """Return the text from the headline to the end of the article body, excluding template text.

    ``recurring_tokens`` identifies the texts in this page's rotating slots that also appear in other articles.
    """
    page = Page(html)
    instances = find_nested_instances(page, classes)
    matched_tokens = {
        member.token for instance in instances for member in instance.members
    }
    slots = {
        member["token"]: member
        for cls in classes
        for member in cls["members"]
        if member["token"] in matched_tokens
    }
    blocks = _drop_repeated_records(page, get_non_boilerplate_blocks(page), instances)
    body = _find_article_body(page, _compute_prose_weights(page, blocks, slots), slots)
    titles = (
        block
        for block in blocks
        if block.element.tag == "h1" and block.token not in slots
    )
    start = min(
        body.start,
        max(
            (title.start for title in titles if title.start < body.end),
            default=body.start,
        ),
    )
    article_blocks = [block for block in blocks if start <= block.start < body.end]
    return "\n\n".join(
        block.text
        for block in _drop_template_text(article_blocks, slots, recurring_tokens)
    )


def _materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if its measured size is within the threshold."""
    rows = materialize(rows)
    n_bytes = (
        rows.agg(F.sum(octet_length(concat_ws("", *rows.columns)))).first()[0] or 0
    )
    return broadcast(rows) if n_bytes <= _BROADCAST_TEMPLATE_BYTES else rows


def extract_articles(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, url and ``text``: the article's blocks in document order, joined by blank lines.

    Character references are decoded and whitespace within a block is collapsed to one space. Pages are never
    truncated; null or empty HTML, or a page without an article, yields an empty string. A page without a host has no
    template. Ties between article candidates go to the first. Every input row produces one output row and contributes
    to its host's layout, even with a null or duplicate id, but duplicate articles count only once towards the
    template's texts. Empty input produces no rows. Other columns are ignored.

    Templates and recurring text lists are broadcast when their measured size is small enough, to avoid shuffling the
    pages. Otherwise a shuffle join is used, and adaptive query execution handles skew from large hosts and groups of
    duplicates.
    """
    metadata_cols = (
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        extract_host(col(url_col)).alias("host"),
    )
    pages_with_host = pages.select(
        *metadata_cols, text_or_empty(html_col).alias("html")
    )
    templates, recurring_texts = compare_pages(pages_with_host)
    templates = _materialize_lookup(
        templates.select("host", to_json("classes").alias("template"))
    )
    recurring_texts = _materialize_lookup(
        recurring_texts.select("host", "page", to_json("texts").alias("texts"))
    )

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        parse_template = lru_cache(maxsize=256)(json.loads)
        for page_id, url, html, template, texts in rows:
            yield page_id, url, extract_article_text(
                html, parse_template(template or "[]"), set(json.loads(texts or "[]"))
            )

    joined = lookup_join(
        pages_with_host.withColumn("page", xxhash64("html")),
        recurring_texts,
        ["host", "page"],
        "left",
    )
    joined = lookup_join(joined, templates, ["host"], "left").select(
        "id", "url", "html", "template", "texts"
    )
    return map_partitions(joined, extract_partition, "text string", ["id", "url"]).toDF(
        id_col, url_col, "text"
    )
