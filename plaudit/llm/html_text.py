"""Streaming extraction of the title, visible text and links from an HTML page read in chunks.

Parsing takes linear time, and memory use does not grow with the page length. Only markup that is
incomplete at the end of a chunk is carried over to the next one.
"""

import html
import itertools
import re
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Every alternative also matches at the end of input, so unclosed markup causes no backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|template|noscript|title)(?![\w-])[^>]*+(?:(?<!/)>|\Z)
             (.*?)(?:</\1\s*+>|\Z)
           | (/?[a-z][^\s/>]*|[!?])((?:[^>=]+|=\s*+"[^"]*"?|=\s*+'[^']*'?|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_URL_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.IGNORECASE
)

# Matches the start of a tag or character reference at the end of a chunk.
_INCOMPLETE_MARKUP_PATTERN = re.compile(
    r"(?:</?|&(?:#[xX][0-9A-Fa-f]*+|#[0-9]*+|[0-9A-Za-z]{0,32}+))\Z"
)

# Eight digits already exceed the maximum code point, and int() rejects thousands of digits.
_LONG_CHARREF_PATTERN = re.compile(
    r"(&#)0*([0-9]{8})[0-9]*|(&#x)0*([0-9a-f]{8})[0-9a-f]*", re.ASCII | re.IGNORECASE
)

# Buffer limit for one tag, title, comment or script. Beyond it, only the parser state is tracked.
MAX_MARKUP_CHARS = 1 << 23

# Elements that start a new line of text, and elements that link to another resource.
BLOCK_TAGS = frozenset("""
    address article aside blockquote br caption dd div dl dt figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hr li main nav ol option p pre section table td th tr ul
    """.split())
_LINK_TAGS = frozenset("a area audio embed iframe img link source video".split())


class HtmlFragment(NamedTuple):
    """The content extracted from one part of a page. Each link is a (tag name, URL) pair.

    ``lost_markup`` is set if a title or tag exceeded ``MAX_MARKUP_CHARS``, in which case the title
    or a link may be incomplete. The text is always complete.
    """

    text: str
    title: str | None = None
    links: tuple[tuple[str, str], ...] = ()
    lost_markup: bool = False


def parse_html(chunks: Iterable[str]) -> Iterator[HtmlFragment]:
    """Yield a fragment per non-empty chunk. Their texts form the page text, one line per block."""
    carryover = ""
    normalizer = _WhitespaceNormalizer()
    has_title = False
    for chunk, next_chunk in itertools.pairwise(
        itertools.chain(filter(None, chunks), [None])
    ):
        page, lost_markup = carryover + chunk, False
        if next_chunk:
            page, carryover, lost_markup = _split_incomplete_markup(page)
        title, blocks, links = _parse_page(page)
        yield HtmlFragment(
            normalizer.add(blocks), None if has_title else title, links, lost_markup
        )
        has_title |= title is not None


def joined(parts: list[HtmlFragment]) -> HtmlFragment:
    """Merge consecutive fragments into one."""
    return HtmlFragment(
        "".join(part.text for part in parts),
        next((part.title for part in parts if part.title is not None), None),
        tuple(link for part in parts for link in part.links),
        any(part.lost_markup for part in parts),
    )


class _WhitespaceNormalizer:
    """Collapses whitespace, deferring each separator until more text follows it."""

    def __init__(self):
        self._gap, self._has_text = "", False

    def add(self, blocks: list[str]) -> str:
        """Return the normalized text. The first block continues the previous call's last block."""
        output = []
        for i, block in enumerate(blocks):
            self._gap = "\n" if i else self._gap or " " * block[:1].isspace()
            is_normalized = block.isprintable() and "  " not in block
            if line := block.strip() if is_normalized else " ".join(block.split()):
                output += [self._gap * self._has_text, line]
                self._gap, self._has_text = " " * block[-1].isspace(), True
        return "".join(output)


def _parse_page(page: str) -> tuple[str | None, list[str], tuple[tuple[str, str], ...]]:
    """Return the first title, the text of each block, and the links."""
    tokens = _MARKUP_PATTERN.split(page)
    title = None
    blocks = [[_unescape_entities(tokens[0])]]
    links = []
    for hidden_tag, content, tag, attributes, tail_text in zip(*[iter(tokens[1:])] * 5):
        if tag:
            name = tag.lower()
            if name.lstrip("/") in BLOCK_TAGS:
                blocks.append([])
            elif name in _LINK_TAGS and (
                url_match := _URL_ATTRIBUTE_PATTERN.search(attributes)
            ):
                links.append(
                    (name, url_match[url_match.lastindex].replace("&amp;", "&").strip())
                )
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = " ".join(_unescape_entities(content).split())
        if tail_text:
            blocks[-1].append(_unescape_entities(tail_text))
    return title, ["".join(block) for block in blocks], tuple(links)


def _truncate_charrefs(text: str) -> str:
    return _LONG_CHARREF_PATTERN.sub(r"\1\2\3\4", text)


def _unescape_entities(text: str) -> str:
    return html.unescape(_truncate_charrefs(text)) if "&" in text else text


def _split_incomplete_markup(page: str) -> tuple[str, str, bool]:
    """Return the parseable prefix, the suffix to carry over, and whether markup was lost."""
    # Only incomplete markup consumes the appended sentinel character.
    last = deque(_MARKUP_PATTERN.finditer(page + "\0"), maxlen=1)
    if not last or last[0].end() <= len(page):
        partial_match = _INCOMPLETE_MARKUP_PATTERN.search(
            page, last[0].end() if last else 0
        )
        split_at = partial_match.start() if partial_match else len(page)
        return page[:split_at], _truncate_charrefs(page[split_at:]), False
    complete = page[: last[0].start()]
    markup = page[last[0].start() :]
    if len(markup) <= MAX_MARKUP_CHARS:
        return complete, markup, False
    hidden_tag, content, tag, _ = last[0].groups()
    lost_markup = bool(tag) or (hidden_tag or "").lower() == "title"
    return (
        complete,
        _make_markup_placeholder(markup, hidden_tag, content, tag),
        lost_markup,
    )


def _make_markup_placeholder(
    markup: str, hidden_tag: str | None, content: str | None, tag: str | None
) -> str:
    """Return a short placeholder that later input closes exactly where it would close ``markup``."""
    if hidden_tag and content:
        return (
            f"<{hidden_tag}>"
            + re.sub(r"(?a)\s+", " ", content[:-1])[-len(f"</{hidden_tag} ") :]
        )
    if hidden_tag:
        return f"<{hidden_tag} {markup[-1]}"
    if not tag:
        return f"<!-- {markup[-2:]}"
    if _MARKUP_PATTERN.match(markup + "> ").end() <= len(markup) + 1:
        return f"<{tag[:16]} " + "=" * markup.rstrip(" \t\n\r\f\v").endswith("=")
    in_double_quotes = _MARKUP_PATTERN.match(markup + '"> ').end() <= len(markup) + 2
    return f"<{tag[:16]} =" + ('"' if in_double_quotes else "'")
