"""Tokenize HTML into a balanced stream of block tags and text, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that begin a new block of text. All others are treated as inline.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "td th tr ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements, and words in a class, id or role, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg template "
    "video".split()
)
BOILERPLATE_PATTERN = re.compile(
    r"ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|commentlist|complementary|consent|"
    r"contentinfo|cookie\w*|copyright|\w*footer|gdpr|header|masthead|\w*menu|modal|\w*nav|navbar|"
    r"navigation|newsletter|notice|pager|pagination|popup|promo|related|replies|reply|share|"
    r"\w*sidebar|signup|social|sponsor\w*|subscribe|toolbar|topbar|widget"
)
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
# For each element with an optional end tag: (open tags it closes, tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | (iframe|noscript|script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Eight digits already exceed the Unicode range, and `unescape` fails on thousands of digits.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_RELEVANT_ATTRIBUTE = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Modifier classes such as `has-sidebar` describe the surrounding layout or the content's topic.
_MODIFIER = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")


class BlockStart(NamedTuple):
    """The start of a block element. `label` is its tag plus digit-free class, id and role words."""

    tag: str
    label: str
    is_furniture: bool


class Text(NamedTuple):
    """A block's decoded text with whitespace collapsed, and its number of link characters."""

    text: str
    linked: int


def tokens(html: str) -> Iterator[BlockStart | Text | None]:
    """Yield block and text tokens. Every `BlockStart` is closed by a properly nested None."""
    open_blocks: list[str] = []
    depths: dict[str, list[int]] = defaultdict(list)
    for token in _tokenize_html(_OVERLONG_NUMBER.sub(r"&#\1", html)):
        if isinstance(token, Text):
            yield token
            continue
        tag, attributes = token
        for _ in range(
            _count_closed_blocks(tag, attributes is None, open_blocks, depths)
        ):
            depths[open_blocks.pop()].pop()
            yield None
        if attributes is not None:
            in_article = bool(depths["article"] or depths["main"])
            words, is_boilerplate = _classify_element(tag, attributes, in_article)
            open_blocks.append(tag)
            depths[tag].append(len(open_blocks))
            yield BlockStart(tag, ".".join([tag, *words]), is_boilerplate)
    yield from [None] * len(open_blocks)


def _tokenize_html(html: str) -> Iterator[Text | tuple[str, str | None]]:
    """Yield text without inline boilerplate, and block tags with attributes (None for end tags)."""
    fragments = []
    link_chars = 0
    in_link = False
    position = 0
    skip_tag, skip_depth, block_depth = None, 0, 0
    for match in _MARKUP.finditer(html):
        if (fragment := html[position : match.start()]) and not skip_tag:
            fragments.append(fragment := unescape(fragment))
            link_chars += len(fragment.strip()) if in_link else 0
        position = match.end()
        _, is_end, tag, attributes = match.groups("")
        if (tag := tag.lower()) in BLOCK_TAGS or tag == "hr":
            if text := " ".join("".join(fragments).split()):
                yield Text(text, min(link_chars, len(text)))
            fragments = []
            link_chars = 0
            in_link = in_link and not is_end
            if tag != "hr":
                # Unclosed inline boilerplate ends with its enclosing block.
                block_depth += -1 if is_end else 1
                skip_tag = skip_tag if block_depth >= 0 else None
                yield tag, None if is_end else attributes
        elif tag == "br":
            fragments.append(" ")
        elif skip_tag:
            skip_depth += (tag == skip_tag) * (-1 if is_end else 1)
            skip_tag = skip_tag if skip_depth else None
        elif tag and not is_end and _opens_inline_boilerplate(tag, attributes):
            skip_tag, skip_depth, block_depth = tag, 1, 0
        elif tag == "a":
            in_link = not is_end and "href" in attributes.lower()
    if text := " ".join(
        "".join([*fragments, "" if skip_tag else unescape(html[position:])]).split()
    ):
        yield Text(text, min(link_chars, len(text)))


def _count_closed_blocks(
    tag: str, is_end: bool, open_blocks: list[str], depths: dict[str, list[int]]
) -> int:
    """Return how many of `open_blocks` a tag closes, explicitly or implicitly.

    `depths` maps each tag to its 1-based stack positions, which avoids scanning a deep stack.
    """
    if is_end:
        return len(open_blocks) + 1 - depths[tag][-1] if depths[tag] else 0
    if tag in _IMPLIED_END_TAGS:
        close_depth, scope_depth = (
            _innermost_depth(tags, depths) for tags in _IMPLIED_END_TAGS[tag]
        )
        if close_depth > scope_depth:
            return len(open_blocks) + 1 - close_depth
    return int(open_blocks[-1:] == ["p"])


def _innermost_depth(tags: Iterable[str], depths: dict[str, list[int]]) -> int:
    return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)


def _opens_inline_boilerplate(tag: str, attributes: str) -> bool:
    has_content = tag not in VOID_TAGS and not attributes.endswith("/")
    is_inline = tag not in ("html", "head", "body")
    return (
        has_content
        and is_inline
        and _classify_element(tag, attributes, in_article=True)[1]
    )


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[list[str], bool]:
    """Return an element's class, id and role words, and whether it is boilerplate or hidden."""
    if tag != "header" and not _RELEVANT_ATTRIBUTE.search(attributes):
        return [], tag in BOILERPLATE_TAGS
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    # A heading's id is usually derived from its text.
    is_anchor = tag in HEADING_TAGS and "class" not in values
    words = [] if is_anchor else re.findall("[a-z]+", _MODIFIER.sub("", identifiers))
    boilerplate_markers = set(filter(BOILERPLATE_PATTERN.fullmatch, words)) | (
        BOILERPLATE_TAGS & {tag}
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    # An article's own header contains its title, so it is not boilerplate.
    if in_article or _ARTICLE_WORDS.intersection(words):
        boilerplate_markers.discard("header")
    return words, is_hidden or bool(boilerplate_markers)
