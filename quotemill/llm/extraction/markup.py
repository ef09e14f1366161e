"""Tokenize HTML into a token stream and the corresponding text blocks.

The stream has a token for each text block and for the start and end of each block element that contains text.
An element's token is ``tag:role:name``. The name is its first class, or its id, with digits removed. The role, if
any, is inferred from its tag and attributes.
"""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

TEXT, CLOSE = "#::", "/"
ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"
MAX_DEPTH = 48

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements for body text and for page layout. All other elements are treated as inline.
FLOW_TAGS = HEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption thead tbody tfoot tr th hr".split()
)
LAYOUT_TAGS = frozenset(
    """div section article main nav aside header footer form fieldset table td center address details summary dialog
    menu hgroup""".split()
)

# Elements whose content is not page text, and void elements, which have no content.
_CONTROL_TAGS = frozenset(
    "button select datalist label svg template object canvas audio video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Common keywords in the classes, ids and ARIA roles of boilerplate elements.
_ADVERT_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search login footer contentinfo
    copyright sidebar aside complementary widget related recommended share sharing social notice cookie cookies consent
    alert banner popup modal dialog newsletter subscribe signup comment comments reply replies discussion""".split()
)
_ROLE_BY_TAG = {"article": ARTICLE, "main": MAIN, "header": HEADER}
_ROLE_BY_TAG |= dict.fromkeys(
    ("nav", "aside", "footer", "form", "menu", "dialog"), FURNITURE
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1\b[^>]*>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_CONTENT_MODIFIER_PATTERN = re.compile(r"(has|with|no|tag|category)[-_]")
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    text: str
    link_chars: int
    in_furniture: bool


class _Tag(NamedTuple):
    token: str
    is_furniture: bool
    is_muted: bool


def make_tokenizer() -> Callable[[str], tuple[str, list[Block]]]:
    """Return a function that parses any string into a space-separated token stream and one block per text token."""
    classify_tag = lru_cache(maxsize=4_096)(_classify_tag)
    return lambda html: _read(
        html.removeprefix("\N{BYTE ORDER MARK}"), _Reader(classify_tag)
    )


def _read(html: str, reader: "_Reader") -> tuple[str, list[Block]]:
    parts = iter(_MARKUP_PATTERN.split(html))
    reader.text(next(parts))
    for _, closing_slash, tag, attributes, text_after in zip(
        *[parts] * (_MARKUP_PATTERN.groups + 1), strict=True
    ):
        if closing_slash:
            reader.end(tag.lower())
        elif tag:
            reader.start(tag.lower(), attributes)
        if text_after:
            reader.text(text_after)
    reader.end_block()
    return " ".join(reader.tokens), reader.blocks


def _classify_tag(tag: str, attributes: str) -> _Tag:
    attr_values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attr_values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    non_modifier_names = " ".join(
        name for name in names if not _CONTENT_MODIFIER_PATTERN.match(name)
    )
    keywords = {
        word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", non_modifier_names)
    }
    is_hidden = "hidden" in attr_values or bool(
        _HIDDEN_STYLE_PATTERN.search(attr_values.get("style", ""))
    )
    if tag not in FLOW_TAGS and tag not in LAYOUT_TAGS:
        skip_text = is_hidden or tag in _CONTROL_TAGS or bool(keywords & _ADVERT_WORDS)
        return _Tag("", False, skip_text and tag not in ("html", "body"))

    role = _ROLE_BY_TAG.get(tag, "")
    if (
        keywords & _BOILERPLATE_WORDS
        and tag != "main"
        and (tag not in HEADING_TAGS or "class" in attr_values)
    ):
        role = FURNITURE
    elif not role and keywords & {"header", "masthead"} and tag in LAYOUT_TAGS:
        role = HEADER
    elif not role and attr_values.get("role") in (ARTICLE, MAIN):
        role = attr_values["role"]
    name = (
        re.sub("[^a-z]+", "", names[0].lower())
        if names and (tag in LAYOUT_TAGS or "class" in attr_values)
        else ""
    )
    return _Tag(f"{tag}:{role}:{name}", role in (FURNITURE, HEADER), is_hidden)


class _OpenElement(NamedTuple):
    """An open element and its inherited state. The token is empty if the element is inline or nested too deeply."""

    tag: str = ""
    token: str = ""
    depth: int = 0
    in_furniture: bool = False
    is_muted: bool = False


@dataclass
class _Reader:
    """Tracks the stack of open elements, emitting their tokens only once text is found inside them."""

    describe: Callable[[str, str], _Tag]
    tokens: list[str] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    _stack: list[_OpenElement] = field(default_factory=lambda: [_OpenElement()])
    _n_open: Counter = field(default_factory=Counter)
    _n_written: int = 1
    _pieces: list[str] = field(default_factory=list)
    _link_chars: int = 0
    _in_link: bool = False
    _after_break: bool = False

    def text(self, raw: str) -> None:
        if raw and not self._stack[-1].is_muted:
            self._pieces.append(
                unescape(
                    _NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", raw) if "&#" in raw else raw
                )
            )
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0
            self._after_break &= raw.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._line_break()
            return
        token, is_boilerplate, skip_text = self.describe(tag, attributes)
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if token:
            self.end_block()
            while self._stack[-1].tag == "p" or self._stack[
                -1
            ].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._pop()
        # Track an inline element only if its text is skipped, or if its end tag could be mistaken for a skipped one's.
        should_track = token or (
            (skip_text or self._n_open[tag]) and not attributes.endswith("/")
        )
        if tag in _VOID_TAGS or not should_track:
            return
        parent = self._stack[-1]
        if parent.depth >= MAX_DEPTH + is_boilerplate:
            token = ""
        inherited_flags = (
            parent.in_furniture or is_boilerplate,
            parent.is_muted or skip_text,
        )
        self._stack.append(
            _OpenElement(tag, token, parent.depth + bool(token), *inherited_flags)
        )
        self._n_open[tag] += 1

    def end(self, tag: str) -> None:
        is_block = tag in FLOW_TAGS or tag in LAYOUT_TAGS
        if is_block:
            self.end_block()
        self._in_link &= not is_block and tag != "a"
        while self._n_open[tag] and self._pop() != tag:
            pass

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.tokens += [
                element.token
                for element in self._stack[self._n_written :]
                if element.token
            ]
            self.tokens.append(TEXT)
            self._n_written = len(self._stack)
            self.blocks.append(
                Block(
                    text, min(self._link_chars, len(text)), self._stack[-1].in_furniture
                )
            )
        self._pieces, self._link_chars = [], 0

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two consecutive ones as a block boundary."""
        if self._after_break:
            self.end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _pop(self) -> str:
        element = self._stack.pop()
        self._n_open[element.tag] -= 1
        if self._n_written > len(self._stack):
            self._n_written -= 1
            self.tokens += [CLOSE] if element.token else []
        return element.tag
