"""Split an HTML page into text blocks, each with a layout slot and a role inferred from markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

UNMARKED, FURNITURE, ARTICLE = range(3)

# HTML elements by category: those without readable text, text content, page layout, and the
# boilerplate around an article.
_SKIPPED_TAGS = "script style title template noscript textarea iframe svg".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TEXT_TAGS = set(
    """p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre address figure figcaption
    table caption thead tbody tfoot tr details summary hr html head body""".split()
)
_LAYOUT_TAGS = set("div section article main center td th fieldset".split())
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_CONTROL_TAGS = set("button select label".split())
_BLOCK_TAGS = _TEXT_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_CODE_TAGS = set("pre code".split())
_IMPLICITLY_CLOSED_TAGS = set("p li dt dd tr td th".split())

# Boilerplate keywords in classes, ids and roles, and the full names that identify an article.
_BOILERPLATE_KEYWORDS = set(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead banner footer
    contentinfo copyright sidebar aside complementary widget related share social notice alert
    cookie cookies consent popup modal dialog ad ads advert adverts advertisement sponsor sponsored
    promo newsletter subscribe signup login search comment comments reply replies""".split()
)
_ARTICLE_NAME = re.compile(
    "(article|post|entry|story|main|content)([-_]?(body|content|text))?"
)
_STATE_NAME = re.compile("(tag|category|layout|(.*[-_])?(has|with|no))[-_]")

# Every branch also terminates at the end of the input, which keeps the scan linear.
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        | ({"|".join(_SKIPPED_TAGS)})(?=[\s>/])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
        | (/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
        | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Block(NamedTuple):
    """A text block. `slot` hashes its enclosing layout elements, which a site's pages share."""

    text: str
    slot: int
    role: int


class _ElementContext(NamedTuple):
    slot: int = 0
    is_furniture: bool = False
    is_link: bool = False
    is_headline: bool = False
    in_main: bool = False
    article: int = 0
    in_article_header: bool = False
    in_outer_form: bool = False


def extract_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks, with HTML entities decoded and whitespace collapsed.

    If a page marks up its article, everything outside it is boilerplate (`FURNITURE`), as are
    menus, forms, comments and similar elements anywhere. Only the article's headline and main slot
    get the `ARTICLE` role.
    """
    blocks = list(_parse_blocks(page))
    candidates = [
        (text, context) for text, context in blocks if not context.is_furniture
    ]
    content_blocks = [c for c in candidates if c[1].article] or [
        c for c in candidates if c[1].in_main
    ]
    text_lengths = Counter()
    for text, context in content_blocks:
        text_lengths[context.article, context.slot] += len(text)
    article, main_slot = max(text_lengths, key=text_lengths.get, default=(0, None))

    def get_role(context: _ElementContext) -> int:
        in_content = context.article if article else context.in_main
        if context.is_furniture or (
            content_blocks and not in_content and not context.is_headline
        ):
            return FURNITURE
        is_body = context.slot == main_slot or context.is_headline
        if in_content and context.article == article and is_body:
            return ARTICLE
        return FURNITURE if context.is_link else UNMARKED

    return [Block(text, context.slot, get_role(context)) for text, context in blocks]


def _parse_blocks(page: str) -> Iterator[tuple[str, _ElementContext]]:
    """Yield each block's text and context, taken from its first non-link text if it has any."""
    elements = _OpenElements()
    fragments = []
    block_context = None
    parts = [*_MARKUP.split(page), None, "/", "html", ""]
    for text, _, is_end_tag, tag, attributes in zip(*[iter(parts)] * 5):
        current_context = elements.innermost
        if text and current_context:
            fragments.append(html.unescape(text))
            if (block_context is None or block_context.is_link) and not fragments[
                -1
            ].isspace():
                block_context = current_context
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            if block_context and (words := "".join(fragments).split()):
                yield " ".join(words), block_context
            fragments, block_context = [], None
        elif tag == "br":
            fragments.append(" ")
        if is_end_tag:
            elements.close(tag)
        elif tag not in _VOID_TAGS:
            elements.open(tag, attributes)


class _OpenElements:
    """The parser's stack of open elements. Tolerates missing and unmatched end tags."""

    def __init__(self):
        self._stack: list[tuple[str, _ElementContext | None]] = [
            ("", _ElementContext())
        ]
        self._open = Counter()
        self._unnamed = Counter()
        self._articles = 0

    @property
    def innermost(self) -> _ElementContext | None:
        """The current context, or None in hidden elements and controls, whose text is skipped."""
        return self._stack[-1][1]

    def close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > max(target_depth, 0):
            self._open[self._stack.pop()[0]] -= 1

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open["p"]:
            self.close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._stack[-1][0] == tag:
            self.close(tag)
        attrs = {k: v.strip("\"'") for k, v in _ATTRIBUTE.findall(attributes.lower())}
        self._stack.append(
            (tag, self.innermost and self._place(self.innermost, tag, attrs))
        )
        self._open[tag] += 1

    def _place(
        self, parent: _ElementContext, tag: str, attrs: dict[str, str]
    ) -> _ElementContext | None:
        if tag in ("html", "body") or (tag in _TEXT_TAGS and tag != "h1" and not attrs):
            return parent
        names = self._names(tag, attrs)
        words = {word for name in names for word in re.split("[-_]", name)}
        boilerplate_hints = (words & _BOILERPLATE_KEYWORDS) | (
            {tag} & _BOILERPLATE_TAGS
        )
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return None
        if tag not in _BLOCK_TAGS:
            is_link = parent.is_link or "href" in attrs
            return (
                None
                if boilerplate_hints or tag in _CONTROL_TAGS
                else parent._replace(is_link=is_link)
            )

        slot = parent.slot
        if names or tag not in _TEXT_TAGS:
            slot = crc32(" ".join(["/", tag, *names]).encode(), slot)
            if not names and not (parent.article or parent.in_main):
                self._unnamed[slot] += 1
                slot = crc32(b"%d" % self._unnamed[slot], slot)
        self._articles += tag == "article"
        # Some frameworks wrap the whole page in a form, so an article inside it is not boilerplate.
        resets_boilerplate = (
            tag == "main"
            or (tag == "article" and parent.in_outer_form and not boilerplate_hints)
            or (tag == "h1" and parent.in_article_header)
        )
        is_outer_form = boilerplate_hints == {"form"} and not (
            parent.is_furniture or parent.in_main
        )
        is_article_header = (
            boilerplate_hints == {"header"}
            and parent.article > 0
            and not parent.is_furniture
        )
        return parent._replace(
            slot=slot,
            is_furniture=not resets_boilerplate
            and (parent.is_furniture or bool(boilerplate_hints)),
            is_headline=tag == "h1",
            in_main=parent.in_main or any(map(_ARTICLE_NAME.fullmatch, [tag, *names])),
            article=parent.article or (self._articles if tag == "article" else 0),
            in_article_header=parent.in_article_header or is_article_header,
            in_outer_form=is_outer_form if boilerplate_hints else parent.in_outer_form,
        )

    def _names(self, tag: str, attrs: dict[str, str]) -> list[str]:
        """Return an element's semantic names (id, class, role, itemprop) with digits removed.

        Skips names inside code, which only control syntax highlighting, and ids in headings, which
        only repeat the heading text.
        """
        if tag not in _BLOCK_TAGS and any(map(self._open.get, _CODE_TAGS)):
            return []
        in_heading = tag in _HEADING_TAGS or self._stack[-1][0] in _HEADING_TAGS
        keys = (
            ("class", "role", "itemprop")
            if in_heading
            else ("id", "class", "role", "itemprop")
        )
        names = " ".join(attrs.get(key, "") for key in keys).split()
        return [
            re.sub(r"\d+", "", name) for name in names if not _STATE_NAME.match(name)
        ]
