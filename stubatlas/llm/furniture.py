"""Detect boilerplate such as menus and footers from a page's own markup, without a template."""

from collections import Counter

from stubatlas.llm.markup import CONTAINERS, Block, Element, Page

# Blocks with the same role are treated as a menu if their fraction of non-link text is below this threshold.
_MIN_PROSE_RATIO = 0.25
MAIN_CONTENT_TAGS = frozenset({"article", "main"})


def find_headline_container(headline: Element) -> Element:
    """Return the headline's parent, or its grandparent if the parent looks like boilerplate, such as a header."""
    return (
        headline.parent.parent
        if headline.parent.looks_like_furniture
        else headline.parent
    )


def get_non_boilerplate_blocks(page: Page) -> list[Block]:
    """Return the blocks outside menus and boilerplate. Boilerplate markers on a whole-article wrapper are ignored."""
    prose = Counter()
    role_prose = Counter()
    role_length = Counter()
    has_title = set()
    for block in page.blocks:
        prose[block.element] += block.prose
        role_prose[block.element.token] += block.prose
        role_length[block.element.token] += len(block.text)
    for element in reversed(page.elements):
        prose[element.parent] += prose[element]
        if element.tag in ("h1", "main") or element in has_title:
            has_title.update((element, element.parent))
    boilerplate = set()
    for element in page.elements:
        is_wrapper = (
            element in has_title
            and element.tag in CONTAINERS
            and 2 * prose[element] >= prose[None]
        )
        if element.parent in boilerplate or (
            element.looks_like_furniture and not is_wrapper
        ):
            boilerplate.add(element)

    def is_content(element: Element) -> bool:
        has_prose = (
            role_prose[element.token] >= _MIN_PROSE_RATIO * role_length[element.token]
        )
        if element.tag != "h1":
            return has_prose and element not in boilerplate
        # An article may wrap its headline in its own header, and the headline may link back to the article.
        container = find_headline_container(element)
        is_site_header = element in boilerplate and (
            container.parent is None or container in boilerplate
        )
        return (has_prose or container.tag in MAIN_CONTENT_TAGS) and not is_site_header

    return [block for block in page.blocks if is_content(block.element)]
