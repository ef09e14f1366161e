"""Wrapper induction: union-free regular expressions over token streams, generalised one page at a time.

Two patterns are aligned level by level, and aligned text nodes become a single slot. An element present on only one
side is a mismatch: if it repeats a nearby sibling, the span becomes a repeated group; otherwise it becomes optional.
See Crescenzi, Mecca and Merialdo, "RoadRunner: towards automatic data extraction from large web sites", 2001.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import accumulate, groupby
from operator import itemgetter

from quotemill.llm.extraction.markup import CLOSE, FLOW_TAGS, TEXT

MAX_GROUP_SIZE = 4
# If a merge would exceed either of these limits, a new wrapper is started instead.
MAX_SIBLINGS = 32
MAX_SLOTS = 1_000
WILDCARD_NAME = "*"


@dataclass(frozen=True)
class Pattern:
    """An element with its children, or a text slot. Adjacent siblings sharing a non-zero ``group`` repeat as a unit."""

    tag: str = ""
    role: str = ""
    name: str = ""
    children: tuple[Pattern, ...] = ()
    optional: bool = False
    group: int = 0

    @classmethod
    def of_stream(cls, stream: str) -> Pattern:
        """Build the pattern that matches exactly this token stream. Consecutive equal siblings share one object."""
        tokens = iter(stream.split())
        slot = cls(*TEXT.split(":"))

        def parse_children() -> Iterator[Pattern]:
            prev_fields = element = None
            while (token := next(tokens, CLOSE)) != CLOSE:
                if (
                    token != TEXT
                    and (fields := (*token.split(":"), tuple(parse_children())))
                    != prev_fields
                ):
                    prev_fields, element = fields, cls(*fields)
                yield slot if token == TEXT else element

        return cls(children=tuple(parse_children()))

    @classmethod
    def from_json(cls, text: str) -> Pattern:
        def build(
            tag: str, role: str, name: str, children: list, optional: bool, group: int
        ) -> Pattern:
            return cls(
                tag,
                role,
                name,
                tuple(build(*child) for child in children),
                optional,
                group,
            )

        return build(*json.loads(text))

    def to_json(self) -> str:
        def to_tuple(item: Pattern) -> tuple:
            return (
                item.tag,
                item.role,
                item.name,
                item.children,
                item.optional,
                item.group,
            )

        return json.dumps(self, default=to_tuple, separators=(",", ":"))

    def __str__(self) -> str:
        fragments = []
        for group, members in groupby(self.children, lambda child: child.group):
            body = "".join(
                f"({child})?" if child.optional else str(child) for child in members
            )
            fragments.append(f"({body})+" if group else body)
        if self.is_slot or not self.tag:
            return self.tag + "".join(fragments)
        return f"<{'.'.join(filter(None, (self.tag, self.name)))}>{''.join(fragments)}</{self.tag}>"

    @property
    def is_slot(self) -> bool:
        return self.tag == "#"

    @property
    def token(self) -> str:
        return f"{self.tag}:{self.role}:{self.name}"

    @cached_property
    def width(self) -> int:
        """The maximum number of children of any node in this subtree."""
        return max([len(self.children), *(child.width for child in self.children)])

    @cached_property
    def n_slots(self) -> int:
        return self.is_slot + sum(child.n_slots for child in self.children)

    @cached_property
    def outline(self) -> frozenset[tuple]:
        """A structural signature of the children and grandchildren, used to distinguish unnamed elements."""
        grandchildren = {
            (child.tag, child.name, grandchild.tag)
            for child in self.children
            for grandchild in child.children
        }
        return frozenset(
            {(child.tag, child.name) for child in self.children} | grandchildren
        )

    def addresses(self, prefix: str = "", numbered: bool = True) -> Iterator[str]:
        """Yield each slot's path in order. Siblings with the same token get distinct paths only if ``numbered``."""
        token_counts = Counter()
        for child in self.children:
            token_counts[child.token] += numbered
            path = f"{prefix} {child.token}{token_counts[child.token]}"
            yield from [path] if child.is_slot else child.addresses(path, numbered)

    def parts(self, prefix: str = "") -> set[str]:
        """Return the distinct descendants, each formatted as its ancestor tag path, a space and its token."""
        paths = set()
        for child in self.children:
            paths |= {f"{prefix} {child.token}", *child.parts(f"{prefix}/{child.tag}")}
        return paths


def infer_wrapper(patterns: Iterable[Pattern]) -> Pattern:
    """Merge ``patterns``, which may be pages or wrappers, into a single wrapper with no size limit."""
    collapsed = map(_collapse_long_lists, patterns)
    return reduce(_merge, collapsed, next(collapsed, Pattern()))


def infer_bounded_wrappers(patterns: Iterable[Pattern]) -> Iterator[Pattern]:
    """Yield size-limited wrappers that together cover all ``patterns``, which should be grouped by layout.

    A pattern that already exceeds the limits is kept intact, and is merged with patterns that do not increase its size.
    """
    wrapper = None
    for pattern in map(_collapse_long_lists, patterns):
        if wrapper is not None:
            merged = _merge(wrapper, pattern)
            slot_limit = max(MAX_SLOTS, wrapper.n_slots, pattern.n_slots)
            if merged.n_slots <= slot_limit and merged.width <= max(
                MAX_SIBLINGS, wrapper.width, pattern.width
            ):
                pattern = merged
            else:
                yield wrapper
        wrapper = pattern
    if wrapper is not None:
        yield wrapper


def match(
    wrapper: Pattern, page: Pattern, first_slot: int = 0
) -> tuple[Pattern, list[int | None]]:
    """Return the annotated page and each text block's zero-based slot index in the wrapper, or None if unmatched.

    An element that forms a repeated group by itself in the wrapper is assigned that ``group``, even if it occurs only
    once on this page. An element whose name is not in the wrapper can match ``WILDCARD_NAME``.
    """
    if page.is_slot or page.children == wrapper.children:
        return page, list(range(first_slot, first_slot + page.n_slots))
    slot_offsets = list(
        accumulate((child.n_slots for child in wrapper.children), initial=first_slot)
    )
    group_sizes = Counter(child.group for child in wrapper.children)
    children = []
    slots = []
    tokens = {child.token for child in wrapper.children}
    masked_children = [
        child if child.token in tokens else replace(child, name=WILDCARD_NAME)
        for child in page.children
    ]
    alignment = _find_best_alignment(wrapper.children, masked_children, loops=True)
    for (child, wrapper_idx), run in groupby(
        zip(page.children, alignment, strict=True)
    ):
        child_slots = [None] * child.n_slots
        run_length = len(list(run))
        if wrapper_idx is not None:
            wrapper_child = wrapper.children[wrapper_idx]
            child, child_slots = match(wrapper_child, child, slot_offsets[wrapper_idx])
            child = (
                replace(child, group=wrapper_child.group)
                if wrapper_child.group and group_sizes[wrapper_child.group] == 1
                else child
            )
        children += [child] * run_length
        slots += child_slots * run_length
    return replace(page, children=tuple(children)), slots


def _similarity_score(a: Pattern, b: Pattern) -> float:
    """Return 0 if the tag, role or name differs, otherwise a score from 1 to 2 based on outline Jaccard similarity."""
    if a.tag != b.tag or a.role != b.role or a.name != b.name:
        return 0.0
    return (
        1 + len(a.outline & b.outline) / len(a.outline | b.outline)
        if a.outline
        else 2.0
    )


def _are_similar_siblings(a: Pattern, b: Pattern) -> bool:
    """Check whether two siblings are instances of the same template element."""
    similarity = _similarity_score(a, b)
    is_subset = a.outline <= b.outline or b.outline <= a.outline
    return similarity >= 1.5 or (
        similarity > 0 and (is_subset or bool(a.name) or a.tag in FLOW_TAGS)
    )


def _find_best_alignment(
    reference: Sequence[Pattern], query: Sequence[Pattern], loops: bool
) -> list[int | None]:
    """Return the index in ``reference`` of each ``query`` item (None if unmatched), maximising total similarity.

    Indices are strictly increasing, except that ``loops`` allows revisiting positions within a repeated group.
    """

    def is_valid_transition(prev_idx: int, ref_idx: int) -> bool:
        return ref_idx > prev_idx or (
            loops and reference[ref_idx].group == reference[prev_idx].group != 0
        )

    best, candidates = {-1: (0.0, None)}, []
    for query_idx, item in enumerate(query):
        if not query_idx or item is not query[query_idx - 1]:
            candidates = [
                (ref_idx, similarity)
                for ref_idx, ref_item in enumerate(reference)
                if (similarity := _similarity_score(ref_item, item))
            ]
        prev_best = dict(best)
        for ref_idx, similarity in candidates:
            score, backpointer = max(
                [
                    state
                    for prev_idx, state in prev_best.items()
                    if is_valid_transition(prev_idx, ref_idx)
                ],
                key=itemgetter(0),
            )
            if score + similarity > best.get(ref_idx, (0.0,))[0]:
                best[ref_idx] = score + similarity, (query_idx, ref_idx, backpointer)
    alignment = [None] * len(query)
    backpointer = max(best.values(), key=itemgetter(0))[1]
    while backpointer:
        query_idx, alignment[query_idx], backpointer = backpointer
    return alignment


def _merge(a: Pattern, b: Pattern) -> Pattern:
    children = (
        a.children if a.children == b.children else _align(a.children, b.children)
    )
    return replace(a, children=children, optional=a.optional or b.optional)


def _align(left: Sequence[Pattern], right: Sequence[Pattern]) -> tuple[Pattern, ...]:
    pairs, cursor = [], 0
    for item, i in zip(
        right, _find_best_alignment(left, right, loops=False), strict=True
    ):
        if i is None:
            pairs.append((None, item))
        else:
            pairs += [*((skipped, None) for skipped in left[cursor:i]), (left[i], item)]
            cursor = i + 1
    pairs += [(skipped, None) for skipped in left[cursor:]]

    items = [
        _merge(a, b) if a and b else replace(a or b, optional=True) for a, b in pairs
    ]
    groups = {}
    for i, pair in enumerate(pairs):
        for side, item in enumerate(pair):
            if item and item.group:
                groups.setdefault((side, item.group), []).append(i)
    tandem_repeats = [
        _find_tandem_repeat(items, i) for i, pair in enumerate(pairs) if None in pair
    ]
    return tuple(
        _collapse_repeats(
            items,
            [
                *((indices[0], indices[-1]) for indices in groups.values()),
                *filter(None, tandem_repeats),
            ],
        )
    )


def _find_tandem_repeat(
    items: Sequence[Pattern], mismatch_idx: int
) -> tuple[int, int] | None:
    """Return the inclusive span from a mismatch to its nearest similar sibling within ``MAX_GROUP_SIZE``, if any."""
    for distance in range(1, MAX_GROUP_SIZE + 1):
        for sibling_idx in (mismatch_idx - distance, mismatch_idx + distance):
            if 0 <= sibling_idx < len(items) and _are_similar_siblings(
                items[mismatch_idx], items[sibling_idx]
            ):
                return min(mismatch_idx, sibling_idx), max(mismatch_idx, sibling_idx)
    return None


def _collapse_repeats(
    items: Sequence[Pattern], spans: Iterable[tuple[int, int]]
) -> list[Pattern]:
    """Extend spans over adjacent similar siblings, merge overlaps, and collapse each span into a repeated group."""
    merged_spans: list[tuple[int, int]] = []
    for first, last in sorted(set(spans)):
        while first > 0 and any(
            _are_similar_siblings(items[first - 1], item)
            for item in items[first : last + 1]
        ):
            first -= 1
        while last + 1 < len(items) and any(
            _are_similar_siblings(items[last + 1], item)
            for item in items[first : last + 1]
        ):
            last += 1
        while merged_spans and merged_spans[-1][1] >= first:
            prev_span = merged_spans.pop()
            first, last = min(first, prev_span[0]), max(last, prev_span[1])
        merged_spans.append((first, last))
    result, cursor = [], 0
    for group, (first, last) in enumerate(merged_spans, 1):
        result += [
            *items[cursor:first],
            *_build_group_body(items[first : last + 1], group),
        ]
        cursor = last + 1
    return [*result, *items[cursor:]]


def _build_group_body(instances: Sequence[Pattern], group: int) -> list[Pattern]:
    """Build the body of a repeated group. Its elements are optional unless the instances repeat in strict order."""
    body, order, required = [], [], set()
    for item in instances:
        i = next(
            (
                i
                for i, existing in enumerate(body)
                if _are_similar_siblings(existing, item)
            ),
            len(body),
        )
        body[i : i + 1] = [_merge(body[i], item) if i < len(body) else item]
        order.append(i)
        required |= set() if item.optional else {i}
    is_periodic = order == list(range(len(body))) * (len(order) // len(body))
    return [
        replace(item, optional=not (is_periodic and i in required), group=group)
        for i, item in enumerate(body)
    ]


def _collapse_long_lists(pattern: Pattern) -> Pattern:
    """Collapse long lists into repeated groups to keep alignments small. Differently named elements are not merged."""
    children = [_collapse_long_lists(child) for child in pattern.children]
    if len(children) > MAX_SIBLINGS:
        spans = {}
        for i, child in enumerate(children):
            spans.setdefault(
                (child.tag, child.role, child.name, child.outline), [i, i]
            )[1] = i
        if len(spans) <= MAX_SIBLINGS:
            children = _collapse_repeats(
                children,
                [(first, last) for first, last in spans.values() if first < last],
            )
    if len(children) > MAX_SIBLINGS:
        children = _build_group_body(children, 1)
    return replace(pattern, children=tuple(children)) if children else pattern
