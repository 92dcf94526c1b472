"""Extract a web page's visible text as lines, one per block, each labelled from its markup."""

import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Line labels derived from the markup: unclassified, article prose, or boilerplate.
UNMARKED, PROSE, FURNITURE = range(3)

# Signals that an element contains the article, from weakest to strongest.
_NAME_SIGNAL = 1
_FOCUS_BY_TAG = {"main": 2, "article": 3}
_ARTICLE_SIGNAL_BY_TAG = {"h1": 2, **_FOCUS_BY_TAG}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
      | <(script|style|title|textarea|iframe|noscript)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) >?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"\w")
# Truncate to eight digits: that already exceeds the Unicode range, and Python refuses to parse
# integers with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML elements grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre".split()
)
_BOILERPLATE_TAGS = set("nav menu header footer aside dialog".split())
_NON_TEXT_TAGS = set("button select template svg canvas object audio video".split())
_CONTAINER_TAGS = set(
    "html body main article section div ul ol dl table tr figure address center details summary "
    "form fieldset hgroup hr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_SIBLING_CLOSED_TAGS = {"li", "dt", "dd", "td", "th", "tr"}
# Tokens in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# A name consisting only of these tokens identifies the article.
_ARTICLE_NAMES = {"article", "body", "content", "entry", "main", "post", "story"}
# Combined with an article token, these indicate an article wrapper, e.g. "content-sidebar-wrap".
_LAYOUT_NAMES = {"container", "layout", "wrap", "wrapper"}
# A name containing one of these tokens describes a state, e.g. "has-sidebar".
_STATE_NAMES = {"has", "with", "no", "without", "tag", "category"}


class Line(NamedTuple):
    """The text of one block and its label: ``UNMARKED``, ``PROSE`` or ``FURNITURE``."""

    text: str
    mark: int


@dataclass(eq=False)
class _Suspect:
    """A boilerplate candidate: a form or an element flagged by name, which may wrap the article."""

    offset: int
    outer: "_Suspect | None"


class _Context(NamedTuple):
    """Parser state for the elements that enclose a piece of text.

    ``focus`` is the strongest signal so far that the text belongs to the article. ``landmark`` is
    true inside a boilerplate tag. ``suspect`` is the innermost boilerplate candidate, and ``sign``
    is the strongest article signal from that element inwards.
    """

    tag: str = ""
    block: str = ""
    focus: int = 0
    landmark: bool = False
    suspect: _Suspect | None = None
    sign: int = 0
    unseen: bool = False

    @property
    def furniture(self) -> bool:
        return self.landmark or self.suspect is not None

    def enter(
        self, tag: str, attributes: str, offset: int, wrappers: Container[int]
    ) -> "_Context":
        names, hidden = _parse_attributes(attributes) if attributes else ([], False)
        focus = _FOCUS_BY_TAG.get(tag, 0)
        signal = _ARTICLE_SIGNAL_BY_TAG.get(tag, 0)
        # A header inside the article contains its headline, so it is not boilerplate.
        landmark = tag in _BOILERPLATE_TAGS and not (tag == "header" and self.focus)
        is_candidate = tag == "form"
        if names and tag in _BLOCK_TAGS and tag not in ("html", "body", "main"):
            is_candidate |= any(tokens & _BOILERPLATE_NAMES for tokens in names)
            focus = focus or _NAME_SIGNAL * any(
                tokens <= _ARTICLE_NAMES for tokens in names
            )
            is_wrapper = any(
                tokens & _ARTICLE_NAMES and tokens & _LAYOUT_NAMES for tokens in names
            )
            signal = max(signal, focus, _NAME_SIGNAL * is_wrapper)
        is_candidate &= offset not in wrappers
        outer = None if tag == "main" else self.suspect
        return _Context(
            tag,
            block=tag if tag in _BLOCK_TAGS else self.block,
            focus=max(self.focus, focus),
            landmark=landmark or self.landmark and tag != "main",
            suspect=_Suspect(offset, outer) if is_candidate else outer,
            sign=signal if is_candidate else max(self.sign, signal),
            unseen=self.unseen or hidden or tag in _NON_TEXT_TAGS,
        )


def _parse_attributes(attributes: str) -> tuple[list[set[str]], bool]:
    """Return the tokens of each class, id and role of an element, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    tokenized = (
        [token.lower() for token in _NAME_PARTS.findall(name)] for name in names
    )
    token_sets = [
        set(tokens)
        for tokens in tokenized
        if tokens and _STATE_NAMES.isdisjoint(tokens)
    ]
    return token_sets, "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )


def _parse_blocks(
    html: str, wrappers: Container[int] = ()
) -> list[tuple[str, _Context, bool]]:
    """Return each block's text, its enclosing context, and whether it contains only links.

    Unclosed elements end with their parent.
    """
    blocks, fragments, unlinked = [], [], []
    stack, open_tags = [_Context()], Counter()

    def add_text(raw_text: str) -> None:
        if raw_text and not stack[-1].unseen:
            fragments.append(unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text)))
            if not open_tags["a"]:
                unlinked.append(fragments[-1])

    def flush_block() -> None:
        if text := " ".join("".join(fragments).split()):
            only_links = len(unlinked) < len(fragments) and not _WORD.search(
                "".join(unlinked)
            )
            blocks.append((text, stack[-1], only_links))
        fragments.clear()
        unlinked.clear()

    def close_tag(tag: str) -> None:
        remaining = open_tags[tag] - 1
        while open_tags[tag] > max(remaining, 0):
            open_tags[stack.pop().tag] -= 1

    position = 0
    for match in _MARKUP.finditer(html):
        add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups("")
        tag = tag.lower()
        if tag == "br":
            fragments.append(" ")
        elif tag in _BLOCK_TAGS and fragments:
            flush_block()

        if closing:
            close_tag(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (attributes.endswith("/") and tag in _NON_TEXT_TAGS)
        ):
            if tag in _BLOCK_TAGS and stack[-1].block == "p":
                close_tag("p")
            if tag in _SIBLING_CLOSED_TAGS and stack[-1].block == tag:
                close_tag(tag)
            stack.append(stack[-1].enter(tag, attributes, match.start(), wrappers))
            open_tags[tag] += 1
    add_text(html[position:])
    flush_block()
    return blocks


def _find_article_wrappers(blocks: list[tuple[str, _Context, bool]]) -> set[int]:
    """Return the start offsets of candidates that wrap the article and so are not boilerplate.

    A candidate can contain the article if it has both a stronger article signal and more text
    than the content outside all candidates.
    """
    sizes, signals = Counter(), Counter()
    for text, context, only_links in blocks:
        if not (context.landmark or only_links):
            sizes[context.suspect] += len(text)
            # A headline outside all candidates does not indicate where the article body is.
            if context.suspect or context.block != "h1":
                signals[context.suspect] = max(signals[context.suspect], context.sign)
    eligible = (
        node
        for node in sizes
        if signals[node] > signals[None] and sizes[node] > sizes[None]
    )
    wrapper = max(eligible, key=sizes.get, default=None)
    offsets = set()
    while wrapper:
        offsets.add(wrapper.offset)
        wrapper = wrapper.outer
    return offsets


def extract_text_lines(html: str) -> list[Line]:
    """Return the page's non-empty blocks in order, with entities decoded and whitespace collapsed.

    Scripts, styles, comments, controls and hidden elements are skipped, and line breaks become
    spaces. If the page marks up its article, everything outside it except a headline is labelled
    boilerplate; a class, id or role alone is trusted only if it covers at least half of the text.
    Link-only blocks outside prose are also boilerplate.
    """
    blocks = _parse_blocks(html)
    if wrappers := _find_article_wrappers(blocks):
        blocks = _parse_blocks(html, wrappers)
    sizes = Counter()
    for text, context, _ in blocks:
        if not context.furniture:
            sizes[context.focus] += len(text)
    focus = max(sizes, default=0)
    if focus == _NAME_SIGNAL and sizes[_NAME_SIGNAL] < sizes[0]:
        focus = 0

    def classify_block(context: _Context, only_links: bool) -> int:
        if context.furniture:
            return FURNITURE
        if context.focus == focus > 0 and context.block in _PROSE_TAGS:
            return PROSE
        is_non_content = only_links or context.focus < focus
        return FURNITURE if is_non_content and context.block != "h1" else UNMARKED

    return [
        Line(text, classify_block(context, only_links))
        for text, context, only_links in blocks
    ]
