"""Lenient parsing of a possibly malformed HTML page into a sequence of block tags and the text between them."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

import xxhash

# Matches comments, non-rendered elements, tags and declarations. Any of them may be truncated at the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# HTML tag groups: void (no end tag), paragraph-level, block-level, and items that a sibling closes implicitly.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "article aside body center details dialog div fieldset footer form header main menu nav section summary table td th"
    " tr".split()
)
_ITEM_TAGS = {"li", "dd", "dt", "td", "th"}

# Tags, and keywords in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog"
    r"|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related"
    r"|replies|reply|share|sidebar|social|sponsor\w*|subscribe|widget)\d*(?:$|[-_])"
)
# Names such as ``has-sidebar`` describe the content's layout or topic, so they do not indicate boilerplate.
_MODIFIER_NAME_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
# Numeric suffixes, as in ``post-4711``, which vary from page to page.
_NUMBERING_PATTERN = re.compile(r"[-_]\d+")


class TextContainer(NamedTuple):
    """An element that contains paragraph-level text. A page's containers are numbered from 1."""

    number: int = 0
    slot: int = 0


class Element(NamedTuple):
    """An open element, with the text classification derived from it and its ancestors.

    ``article`` is the container number of the outermost article, if any. ``slot`` is a hash of the element's path
    of block tags and classes, and is stable across pages and processes.
    """

    name: str = ""
    furniture: str = ""
    is_link: bool = False
    is_main: bool = False
    article: int = 0
    slot: int = 0
    box: TextContainer = TextContainer()


class Block(NamedTuple):
    """A block tag and the text that follows it. ``within`` is the element that contains most of that text."""

    tag: str
    within: Element
    text: str = ""
    is_links: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return the page's blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    parser.add_text(parts[0])
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
    ):
        if name:
            name = name.lower()
            if name in _BLOCK_TAGS:
                parser.begin_block(f"<{slash}{name}>")
            elif name == "br":
                parser.add_text(" ")
            if slash:
                parser.close(name)
            elif name not in _VOID_TAGS and (
                name in _BLOCK_TAGS or name == "a" or not attributes.endswith("/")
            ):
                parser.open(name, attributes)
        if text:
            parser.add_text(text)
    parser.begin_block("")
    return parser.blocks


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(text.lower())
    }


def _classify_attributes(attrs: dict[str, str]) -> tuple[str, bool]:
    """Return the boilerplate type that the attributes indicate, if any, and whether they mark the main content."""
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return "hidden", False
    if attrs.get("role") == "main" or attrs.get("itemprop") == "articlebody":
        return "", True
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        if (
            match := _BOILERPLATE_NAME_PATTERN.search(name)
        ) and not _MODIFIER_NAME_PATTERN.search(name):
            return match[0].strip("-_"), False
    return "", False


class _PageParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._open_counts = Counter()
        self._boxes = 0
        self._tag, self._texts = "<html>", []

    def add_text(self, text: str) -> None:
        # A numeric reference this long is not a valid character, and ``unescape`` fails on very long ones.
        decoded = (
            unescape(re.sub(r"&#\d{32,};?", "\N{REPLACEMENT CHARACTER}", text))
            if "&" in text
            else text
        )
        self._texts.append((decoded, self._open[-1]))

    def begin_block(self, tag: str) -> None:
        self.blocks.append(
            self._block() if self._texts else Block(self._tag, self._open[-1])
        )
        self._tag, self._texts = tag, []

    def _block(self) -> Block:
        if len(self._texts) == 1:
            [(text, element)] = self._texts
            block_text = " ".join(text.split())
            return Block(
                self._tag, element, block_text, element.is_link and bool(block_text)
            )
        content = [
            (text, element) for text, element in self._texts if not element.furniture
        ]
        fragments = content if any(text.strip() for text, _ in content) else self._texts
        block_text = " ".join("".join(text for text, _ in fragments).split())
        link_chars = sum(
            len(text.strip()) for text, element in fragments if element.is_link
        )
        _, element = max(fragments, key=lambda fragment: len(fragment[0].strip()))
        return Block(self._tag, element, block_text, 2 * link_chars > len(block_text))

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self.close("p")
            if name in _ITEM_TAGS and self._open[-1].name in _ITEM_TAGS:
                self.close(self._open[-1].name)
        _, boilerplate, is_link, is_main, article, path_hash, container = self._open[-1]
        attrs = (
            _parse_attributes(attributes)
            if attributes and name not in ("html", "body")
            else {}
        )
        declared_boilerplate, declares_main = (
            _classify_attributes(attrs) if attrs else ("", False)
        )
        if name in _BLOCK_TAGS:
            label = _NUMBERING_PATTERN.sub(
                "", attrs.get("class") or attrs.get("id", "")
            )
            path_hash = (
                xxhash.xxh3_64_intdigest(f"{path_hash} {name} {label}".encode()) - 2**63
            )
            if name not in _PARAGRAPH_TAGS:
                self._boxes += 1
                container = TextContainer(self._boxes, path_hash)
        if declares_main or name == "main":
            boilerplate, is_main = "", True
        elif boilerplate == "header" and name in ("h1", "h2") and (article or is_main):
            boilerplate = declared_boilerplate
        elif boilerplate in ("", "header"):
            boilerplate = declared_boilerplate or (
                name if name in _BOILERPLATE_TAGS else boilerplate
            )
        if name == "article" and not article:
            article = container.number
        self._open.append(
            Element(
                name,
                boilerplate,
                is_link or name == "a",
                is_main,
                article,
                path_hash,
                container,
            )
        )
        self._open_counts[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost element with this tag name, along with any unclosed descendants."""
        open_count = self._open_counts.get(name)
        while open_count and self._open_counts[name] == open_count:
            self._open_counts[self._open.pop().name] -= 1
