"""A lenient HTML tokenizer that annotates each tag and text node with its page context."""

import html
import re
from collections import Counter
from typing import NamedTuple

TEXT = "#text"
# Token zones, in order of precedence: boilerplate, link, plain.
FURNITURE = "furniture"
LINK = "link"
PLAIN = "plain"
# Content markup levels, from weakest to strongest: none, main element, article.
UNMARKED, MAIN, ARTICLE = range(3)

# HTML elements grouped by purpose.
PROSE_TAGS = frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 hgroup blockquote pre ul ol li dl dt dd figure figcaption "
    "table caption thead tbody tfoot tr th td address details summary".split()
)
LAYOUT_TAGS = frozenset(
    "html head body main article section div center header footer nav aside form fieldset "
    "menu dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form dialog button select".split()
)
_HIDDEN_TAGS = "script style title noscript template textarea iframe svg".split()
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "search share sidebar social sponsor sponsored subscribe toolbar widget".split()
)

# Unterminated constructs match to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: !-- .*? (?:-->|\Z)
          | [!?] [^>]*+ >?
          | ({"|".join(_HIDDEN_TAGS)}) (?=[\s>]) {_ATTRIBUTES} (?<!/)> .*? (?:</\1\s*+>|\Z)
          | (/?) ([a-z][^\s/>]*+) ({_ATTRIBUTES}) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_HINT = re.compile(
    r"""\s(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_IGNORED_HINT = re.compile(r"(?:\b|_)(?:has|with|no|tag|category)[-_]\S*")


class Token(NamedTuple):
    """A start tag, end tag or text node. Text nodes are named TEXT and hold decoded `text`."""

    name: str
    zone: str
    marked: int
    text: str = ""


def tokenize(page: str) -> list[Token]:
    """Return tag and text tokens in document order, skipping comments, scripts, styles, etc."""
    tokens, offset = [], 0
    stack = [Token("", PLAIN, UNMARKED)]
    open_tag_counts = Counter()

    def add_text(raw_text: str) -> None:
        if raw_text:
            tokens.append(
                Token(TEXT, stack[-1].zone, stack[-1].marked, html.unescape(raw_text))
            )

    def close_element(name: str) -> Token:
        while True:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if element.name == name:
                return element

    for match in _MARKUP.finditer(page):
        add_text(page[offset : match.start()])
        offset = match.end()
        _, closing_slash, name, attributes = match.groups("")
        name = name.lower()
        if closing_slash and open_tag_counts[name]:
            tokens.append(close_element(name))
        elif name:
            if name == stack[-1].name and name in ("p", "li", "a", "td", "dt", "dd"):
                close_element(name)
            tokens.append(_make_start_tag_token(name, attributes, stack[-1]))
            if not (closing_slash or name in _VOID_TAGS or attributes.endswith("/")):
                stack.append(tokens[-1])
                open_tag_counts[name] += 1
    add_text(page[offset:])
    return tokens


def _make_start_tag_token(name: str, attributes: str, parent: Token) -> Token:
    hints = (
        _extract_hints(attributes)
        if attributes and name not in ("html", "body")
        else set()
    )
    if name == "main":
        return Token(name, PLAIN, max(parent.marked, MAIN))
    boilerplate_hints = hints & _BOILERPLATE_WORDS | {name} & _BOILERPLATE_TAGS
    if parent.marked == ARTICLE:
        # A header inside an article holds its title, so it is not boilerplate.
        boilerplate_hints.discard("header")
    if boilerplate_hints or parent.zone == FURNITURE:
        return Token(name, FURNITURE, parent.marked)
    is_article = name == "article" or {"article", "body"} <= hints
    zone = LINK if name == "a" else parent.zone
    return Token(name, zone, ARTICLE if is_article else parent.marked)


def _extract_hints(attributes: str) -> set[str]:
    """Return the words in class, id, role and itemprop, ignoring values like `has-sidebar`."""
    values = _IGNORED_HINT.sub("", " ".join(_HINT.findall(attributes)))
    return {word.lower() for word in _HINT_WORD.findall(values)}
