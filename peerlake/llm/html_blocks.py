"""Parse a web page into text blocks, dropping content that its markup identifies as boilerplate.

Tags and roles are trusted. A class or id removes its element only if it unambiguously indicates
boilerplate, such as "top-ad", and it never removes the page's article. A name that merely contains
a boilerplate word, such as "related-work", is a hint to be confirmed against the host's pages.
"""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that end the current block and start a new one.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table td th tr ul".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that never contain main content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object script "
    "select style svg template textarea title video".split()
)
# ARIA roles and class or id words that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
# Neutral words that only describe an element's position or structure.
_REGION_WORDS = frozenset(
    "area articles bar block body bottom box buttons container content form global icons inner "
    "item items left links list main mobile outer page posts primary right secondary section side "
    "site slot stories text top unit wrap wrapper".split()
)
# Full class names or ids for definite main content, possible main content and content wrappers.
_ARTICLE_NAMES = re.compile(r"(article|entry|main|post|story)[-_]*(body|content|text)")
_GENERIC_CONTENT_NAMES = frozenset("article content entry main post story".split())
_WRAPPER_NAMES = frozenset("container layout page site wrap wrapper".split())
# Classes such as "has-sidebar" describe a layout, not the element.
_LAYOUT_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


class Block(NamedTuple):
    """A block of text with normalized whitespace.

    `declared` blocks are inside an element marked up as an article. `hinted` ones may be boilerplate.
    """

    text: str
    declared: bool
    hinted: bool
    mostly_links: bool


class _Article(NamedTuple):
    """An element marked up as an article. `doubt` counts boilerplate hints on it and its ancestors."""

    number: int
    doubt: int


class _Element(NamedTuple):
    """An open element and the state that its descendants inherit."""

    tag: str = ""
    block: str = ""
    furniture: str = ""
    article: _Article | None = None
    vaguely_main: bool = False
    hinted: bool = False
    doubt: int = 0
    in_link: bool = False


def parse_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order. Malformed markup is parsed on a best-effort basis."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, but some versions of the parser reject them.
    parser.feed(html.replace("<![", "<!_["))
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return _resolve_articles(parser.blocks)


def _resolve_articles(blocks: list[tuple[Block, _Element]]) -> list[Block]:
    """Mark article blocks as `declared` and drop teasers.

    A teaser is an article with more boilerplate hints than the longest one. If the page has no
    articles, elements with a generic name such as "content" count if they hold most of its text.
    """
    article_lengths, generic_margin = Counter(), 0
    for block, element in blocks:
        if element.article:
            article_lengths[element.article] += len(block.text)
        elif not block.mostly_links:
            generic_margin += (
                len(block.text) if element.vaguely_main else -len(block.text)
            )
    if not article_lengths:
        return [
            b._replace(declared=e.vaguely_main and generic_margin > 0)
            for b, e in blocks
        ]
    max_hints = max(article_lengths, key=article_lengths.get).doubt
    return [
        block._replace(declared=bool(element.article))
        for block, element in blocks
        if not element.article or element.article.doubt <= max_hints
    ]


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[tuple[Block, _Element]] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._source: _Element | None = None

    def updatepos(self, start: int, stop: int) -> int:
        """Skip line number tracking, which isn't needed."""
        return stop

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ()):
                self.handle_endtag(self._open[-1].block)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._open.append(
                _child(self._open[-1], tag, dict(attrs), len(self.blocks))
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.furniture:
            self._parts.append(data)
            self._link_chars += element.in_link and len(data.strip())
            if not self._source or element.article and not self._source.article:
                self._source = element if data.strip() else self._source

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                block = Block(
                    text, False, self._source.hinted, 2 * self._link_chars > len(text)
                )
                self.blocks.append((block, self._source))
            self._parts, self._link_chars, self._source = [], 0, None


def _child(
    parent: _Element, tag: str, attributes: dict[str, str | None], block_index: int
) -> _Element:
    _, block_tag, boilerplate, article, maybe_main, hinted, hint_count, in_link = parent
    labels = _classify_names(
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}", bool(article)
    )
    if tag in ("html", "body", "main"):
        labels, attributes = (), {}
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    hint_count += "hint" in labels
    if is_main or is_article or "article" in labels:
        # Some sites wrap the whole page in a form, or never close their header.
        boilerplate = (
            "" if is_main or boilerplate in ("form", "header", "named") else boilerplate
        )
        article = _Article(block_index, hint_count)
        hinted = False
    elif "furniture" in labels and "wrapper" not in labels:
        boilerplate = boilerplate or "named"
    else:
        hinted = hinted or "hint" in labels
        maybe_main = maybe_main or "vague" in labels
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and (article or maybe_main)):
        boilerplate = tag if boilerplate in ("", "named") else boilerplate
    if (
        attributes
        and _is_hidden(attributes)
        or "comments" in labels
        and "wrapper" not in labels
    ):
        boilerplate = "marked"
    block_tag = tag if tag in _BLOCK_TAGS else block_tag
    in_link = in_link or tag == "a"
    return _Element(
        tag, block_tag, boilerplate, article, maybe_main, hinted, hint_count, in_link
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("role") in _BOILERPLATE_ROLES
        or attributes.get("aria-hidden") == "true"
        or "display:none" in (attributes.get("style") or "").replace(" ", "")
    )


def _classify_names(names: str, in_article: bool) -> set[str]:
    """Classify class names and ids. An article's header holds its title, so it isn't boilerplate."""
    labels = set()
    for name in names.split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        boilerplate_words = words & _BOILERPLATE_WORDS - (
            {"header"} if in_article else set()
        )
        is_hint = bool(boilerplate_words) and not name.startswith(_LAYOUT_PREFIXES)
        is_boilerplate = is_hint and words - boilerplate_words <= _REGION_WORDS
        label_matches = {
            "article": _ARTICLE_NAMES.fullmatch(name.lower()),
            "vague": name.lower() in _GENERIC_CONTENT_NAMES,
            "wrapper": name.lower() in _GENERIC_CONTENT_NAMES | _WRAPPER_NAMES,
            "hint": is_hint,
            "furniture": is_boilerplate,
            "comments": is_boilerplate and boilerplate_words & _COMMENT_WORDS,
        }
        labels.update(label for label, matched in label_matches.items() if matched)
    return labels
