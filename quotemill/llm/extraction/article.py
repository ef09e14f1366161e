"""Select the text blocks that make up a page's article, using slot statistics from the host's pages.

The body is the container whose slots hold the most page-specific text. Its text is kept, along with the headline
and any other varying content between them.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from quotemill.llm.extraction.markup import (
    ARTICLE,
    FLOW_TAGS,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    Block,
)
from quotemill.llm.extraction.wrappers import Pattern

MIN_NOVELTY = 0.5
MAX_TEMPLATE_NOVELTY = 0.2
MAX_LINK_DENSITY = 0.7
MIN_BODY_CHARS = 150

# Score multipliers for a container's page-specific text, based on its context.
_IN_ARTICLE = 8.0
_IN_MAIN = 3.0
_AFTER_HEADLINE = 4.0
_IN_LIST, _IN_RECORDS, _NOT_NEW = 0.5, 0.25, 0.02


class Evidence(NamedTuple):
    """Slot statistics for a single text block.

    ``chars`` is the slot's average length per page, divided among this page's blocks in the slot. ``novelty`` is the
    fraction of the slot's text that appears on only one page. ``is_fixed`` marks this specific block as boilerplate.
    """

    n_pages: int
    chars: float
    novelty: float
    link_share: float
    is_fixed: bool

    @classmethod
    def of_lone(cls, block: Block) -> "Evidence":
        return cls(1, len(block.text), 1.0, block.link_chars / len(block.text), False)

    @property
    def varies(self) -> bool:
        return self.novelty >= MIN_NOVELTY and not self.is_fixed


class _BlockContext(NamedTuple):
    """The structural context of a text block. A container is identified by the range of block indices it spans."""

    container: range
    article: range | None = None
    tag: str = ""
    name: str = ""
    in_main: bool = False
    in_header: bool = False
    in_furniture: bool = False
    in_list: bool = False
    in_record: bool = False

    @property
    def kind(self) -> tuple[str, str]:
        return self.tag, self.name


def select_article_blocks(
    page: Pattern, blocks: Sequence[Block], evidence: Sequence[Evidence]
) -> list[str]:
    contexts = list(
        _iter_block_contexts(page, 0, _BlockContext(range(len(blocks))), blocks)
    )
    candidates = [
        i
        for i, context in enumerate(contexts)
        if not context.in_furniture and not context.in_header
    ]
    headlines = [
        i for i, context in enumerate(contexts) if _is_headline(context, evidence[i])
    ]
    body_range = _find_body_range(candidates, headlines, contexts, evidence)
    if body_range is None:
        return []

    body_indices = [i for i in candidates if contexts[i].container == body_range]
    article = contexts[body_indices[0]].article
    title_idx = max((i for i in headlines if i <= body_indices[0]), default=None)
    selected = _drop_template_blocks(body_indices, contexts, evidence)

    def belongs_to_article(i: int) -> bool:
        context = contexts[i]
        if body_indices[0] < i < body_indices[-1]:
            return context.article == article
        if article is not None:
            return context.article == article and not context.in_record
        return (
            title_idx is not None
            and title_idx < i < body_indices[0]
            and context.tag in FLOW_TAGS
            and not context.in_record
        )

    extra_indices = (
        i
        for i in candidates
        if contexts[i].container != body_range and belongs_to_article(i)
    )
    selected |= {
        i
        for i in extra_indices
        if evidence[i].varies and evidence[i].link_share <= MAX_LINK_DENSITY
    }
    return [blocks[i].text for i in sorted(selected | {title_idx} - {None})]


def _drop_template_blocks(
    body_indices: Sequence[int],
    contexts: Sequence[_BlockContext],
    evidence: Sequence[Evidence],
) -> set[int]:
    """Return the body's block indices, excluding boilerplate and atypical elements that are link-heavy or low-novelty."""
    content_indices = [
        i for i in body_indices if not evidence[i].is_fixed
    ] or body_indices
    chars_by_kind = Counter()
    for i in content_indices:
        chars_by_kind[contexts[i].kind] += evidence[i].chars * (
            1 - evidence[i].link_share
        )
    dominant_kind = max(chars_by_kind, key=chars_by_kind.get)
    any_varies = any(evidence[i].varies for i in content_indices)

    def is_template_block(i: int) -> bool:
        is_low_novelty = any_varies and evidence[i].novelty < MAX_TEMPLATE_NOVELTY
        is_link_heavy = (
            evidence[i].link_share > MAX_LINK_DENSITY
            and contexts[i].tag not in HEADING_TAGS
        )
        return contexts[i].kind != dominant_kind and (is_low_novelty or is_link_heavy)

    return {i for i in content_indices if not is_template_block(i)}


def _is_headline(context: _BlockContext, evidence: Evidence) -> bool:
    """Check whether a block is a headline. Site names also use ``h1``, but are outside the article and never vary."""
    if context.tag != "h1" or context.in_furniture:
        return False
    if context.article is not None:
        return True
    return evidence.varies and (
        not context.in_header or context.in_main or evidence.n_pages > 1
    )


def _find_body_range(
    candidates: Sequence[int],
    headlines: Sequence[int],
    contexts: Sequence[_BlockContext],
    evidence: Sequence[Evidence],
) -> range | None:
    scores = Counter()
    for i in candidates:
        context, stats = contexts[i], evidence[i]
        if stats.is_fixed and context.article is None:
            continue
        weight = (
            stats.chars
            * max(stats.novelty, _NOT_NEW)
            * max(1 - stats.link_share, _NOT_NEW * bool(context.article))
        )
        weight *= _IN_ARTICLE if context.article else _IN_MAIN if context.in_main else 1
        scores[context.container] += weight * (
            _IN_RECORDS if context.in_record else _IN_LIST if context.in_list else 1
        )
    varying_indices = [
        i
        for i in candidates
        if evidence[i].varies and evidence[i].link_share <= MAX_LINK_DENSITY
    ]
    if titles := headlines or [i for i in varying_indices if contexts[i].tag == "h2"]:
        containers_after_title = (
            contexts[i].container for i in varying_indices if i > titles[0]
        )
        eligible_containers = (
            container
            for container in containers_after_title
            if scores[container] >= MIN_BODY_CHARS
        )
        scores[
            next(eligible_containers, contexts[titles[0]].container)
        ] *= _AFTER_HEADLINE
    return max(+scores, key=scores.get, default=None)


def _iter_block_contexts(
    element: Pattern, start: int, parent: _BlockContext, blocks: Sequence[Block]
) -> Iterator[_BlockContext]:
    """Yield the context of each text block in ``element``, whose first block has index ``start``."""
    signature_counts = Counter(map(_element_signature, element.children))
    for child in element.children:
        block_range = range(start, start + child.n_slots)
        if child.is_slot:
            yield parent
        else:
            is_repeated = (
                bool(child.group) or signature_counts[_element_signature(child)] > 1
            )
            yield from _iter_block_contexts(
                child,
                start,
                _derive_child_context(child, block_range, is_repeated, parent, blocks),
                blocks,
            )
        start = block_range.stop


def _element_signature(element: Pattern) -> tuple:
    is_generic = not element.name and element.tag in ("div", "td")
    return (
        element.tag,
        element.role,
        element.name,
        element.outline if is_generic else None,
    )


def _derive_child_context(
    element: Pattern,
    block_range: range,
    is_repeated: bool,
    parent: _BlockContext,
    blocks: Sequence[Block],
) -> _BlockContext:
    """Derive an element's context from its parent's.

    Repeated elements share their parent's container, and count as records if they have fields of their own.
    """
    role = element.role
    is_role_ambiguous = role in (FURNITURE, HEADER) and element.tag in (
        "div",
        "form",
        "section",
        "article",
    )
    is_teaser = (
        role == ARTICLE and is_repeated and not _has_descendant_tag(element, ("h1",))
    )
    if is_teaser or (is_role_ambiguous and _wraps_page(element, block_range, blocks)):
        role = ""
    has_fields = (
        any(child.tag not in FLOW_TAGS for child in element.children)
        and len(element.children) > 1
    )
    is_item = is_repeated and element.tag in ("div", "li", "article")
    is_cell = (
        element.tag in ("table", "td")
        and not _has_descendant_tag(element, ("p", "div", "h1"))
        and parent.container.start > 0
    )
    inherits_container = element.tag in FLOW_TAGS or (
        role != ARTICLE and (is_repeated or is_cell)
    )
    return _BlockContext(
        container=parent.container if inherits_container else block_range,
        article=block_range if role == ARTICLE else parent.article,
        tag=element.tag,
        name=element.name,
        in_main=parent.in_main or role == MAIN,
        in_header=parent.in_header or role == HEADER,
        in_furniture=parent.in_furniture or role == FURNITURE,
        in_list=parent.in_list or is_item,
        in_record=parent.in_record or (is_item and has_fields),
    )


def _wraps_page(element: Pattern, block_range: range, blocks: Sequence[Block]) -> bool:
    """Check whether the element contains an ``h1`` or ``main`` and most of the page's text.

    This detects page-level containers that look like boilerplate, such as a form or a div named after its sidebar.
    """
    if not _has_descendant_tag(element, ("h1", "main")):
        return False
    return 2 * sum(len(blocks[i].text) for i in block_range) > sum(
        len(block.text) for block in blocks
    )


def _has_descendant_tag(element: Pattern, tags: Sequence[str]) -> bool:
    return any(
        child.tag in tags or _has_descendant_tag(child, tags)
        for child in element.children
    )
