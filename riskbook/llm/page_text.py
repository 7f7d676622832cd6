"""Main text of web pages by comparing pages of the same site.

Pages are put in order of host and URL path, so that neighbours were likely
made from one template.  The lines of a page are aligned with those of its
neighbours by their longest common subsequence; what they share is template
and goes.  Markup then settles what the comparison cannot show: an article keeps
its own lines even if its neighbours quote the same passage, and menus, adverts
and forms go even if their words are new.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from itertools import groupby, islice
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SILENT = {"script", "style", "noscript", "template", "head", "svg", "select", "button", "iframe", "object", "textarea"}
CHROME = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ARTICLE = {"article", "main"}
VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col", "embed", "track", "param"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
HEAD = {"head", "title", "meta", "link", "base", "script", "style", "noscript", "template"}
# Names that sites give to boxes around, not of, the article.
BOX = re.compile(r"(^|[\s_-])(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|"
                 r"subscribe|share|social|related|recommend\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|header|comments?|"
                 r"disqus|repl(y|ies)|login|search)($|[\s_-])", re.I)
COMMENTS = re.compile(r"(^|[\s_-])(comments?|disqus|repl(y|ies))($|[\s_-])", re.I)
# Names that only say what the page has, such as has-sidebar or comments-open.
STATE = re.compile(r"(?<!\S)((has|with|no|without|is)[_-]\S+|\S+[_-](open|closed|enabled|disabled|on|off))(?!\S)", re.I)
TEMPLATE, OPEN, MAIN = range(3)


class _Lines(HTMLParser):
    """The page's text lines, one per block, each with the element that holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.elements: list[tuple[str, int, str]] = [("", -1, "")]  # tag, the element around it, its names
        self.open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, element, whether it is silent
        self.words: list[str] = []

    def end_line(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.lines.append((text, self.open[-1][1]))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        if self.open[-1][0] == "head" and tag not in HEAD:
            self.open.pop()  # its end tag may be left out
        if tag in VOID:
            return
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        _, around, silent = self.open[-1]
        self.elements.append((tag, around, STATE.sub(" ", names)))
        self.open.append((tag, len(self.elements) - 1, silent or tag in SILENT))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]  # with what was left open inside
                break
            if self.open[i][0] in CHROME | ARTICLE and tag in INLINE | {"p", "li"}:
                break  # a stray end does not leave the box around it

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.words.append(data)


def _article(elements: list[tuple[str, int, str]]) -> set[int]:
    """The page's article and all elements around it: the first main element or
    else article outside of named boxes, or else outside of comments."""
    boxed, barred = [False], [False]  # inside a named box, inside template or comments
    found: dict[int, int] = {}
    for i, (tag, around, names) in enumerate(elements[1:], 1):
        if tag in ARTICLE and not barred[around]:
            found.setdefault(0 if tag == "main" else 1 if not boxed[around] else 2, i)
        boxed.append(boxed[around] or bool(BOX.search(names)))
        barred.append(barred[around] or tag in CHROME or bool(COMMENTS.search(names)))
    at, path = found[min(found)] if found else 0, set()
    while at > 0:
        path.add(at)
        at = elements[at][1]
    return path


def page_lines(html: str) -> list[tuple[str, int]]:
    """(line, TEMPLATE, OPEN or MAIN) in page order, with references decoded and
    white space inside a line made single."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    article, kinds = _article(parser.elements), [OPEN]
    for i, (tag, around, names) in enumerate(parser.elements[1:], 1):
        kind = kinds[around]
        if tag in CHROME and not (tag == "header" and kind == MAIN) or i not in article and BOX.search(names):
            kind = TEMPLATE
        elif tag in ARTICLE and kind == OPEN:
            kind = MAIN
        kinds.append(kind)
    return [(text, kinds[element]) for text, element in parser.lines]


def shared_lines(own: list[str], other: list[str]) -> set[int]:
    """The places in ``own`` of a longest common subsequence with ``other``.

    Rows of the length table are kept as bits of one number, so a page of
    thousands of lines takes thousands of steps, not millions."""
    head = 0
    while head < min(len(own), len(other)) and own[head] == other[head]:
        head += 1
    tail = 0
    while tail < min(len(own), len(other)) - head and own[-1 - tail] == other[-1 - tail]:
        tail += 1
    found = {*range(head), *range(len(own) - tail, len(own))}
    rest = other[head : len(other) - tail]
    places: dict[str, int] = {}
    for j, line in enumerate(rest):
        places[line] = places.get(line, 0) | 1 << j
    middle = [i for i in range(head, len(own) - tail) if own[i] in places]
    every = (1 << len(rest)) - 1
    row, rows = every, []
    for i in middle:  # a zero bit: the common length grows at this place
        match = row & places[own[i]]
        row = ((row + match) | (row - match)) & every
        rows.append(row)
    j = len(rest)
    for k in range(len(middle) - 1, -1, -1):
        below = (1 << j) - 1
        here = (~rows[k] & below).bit_count()
        if here > ((~rows[k - 1] & below).bit_count() if k else 0):
            found.add(middle[k])
            j = (~rows[k] & below).bit_length() - 1
    return found


def main_text(lines: list[tuple[str, int]], neighbours: list[list[tuple[str, int]]]) -> str:
    """The lines that no neighbour shares, corrected by markup: on a page with an
    article, all of its lines and no others."""
    if article := [text for text, kind in lines if kind == MAIN]:
        return "\n".join(article)
    texts = [text for text, _ in lines]
    shared = set().union(*(shared_lines(texts, [text for text, _ in other]) for other in neighbours))
    own = [i for i, (_, kind) in enumerate(lines) if kind == OPEN]
    # A copy next door shares everything: it shows no template.
    return "\n".join(texts[i] for i in [i for i in own if i not in shared] or own)


def with_neighbours(pages: Iterable[tuple]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Each page with those before and after it in its site, or the nearest two
    at a site's ends.  Pages are tuples whose first value is the site."""
    for _, site in groupby(pages, itemgetter(0)):
        near = list(islice(site, 3))
        if len(near) < 3:
            yield from ((page, near[:i] + near[i + 1 :]) for i, page in enumerate(near))
            continue
        yield near[0], near[1:]
        yield near[1], near[::2]
        for page in site:
            near = [*near[1:], page]
            yield near[1], near[::2]
        yield near[2], near[:2]


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, its main text and n_chars, the text's length.

    Pages are compared with the nearest two of their host in the order of path
    and id, within a range of that order; a page alone keeps all that markup
    allows.  Null html counts as empty and gives an empty text, a
    null url sorts first, repeated rows all stay, and an empty table gives none.
    """
    site = F.regexp_extract(F.lower(F.coalesce(url_col, F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:www\.|m\.)?([^/?#]*)([^?#]*)", 0)
    host = F.regexp_replace(site, r"^(?:[a-z][a-z0-9+.-]*:)?//(?:www\.|m\.)?", "")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
                        host.alias("place"))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parsed = ((place.split("/")[0], page_id, url, page_lines(html)) for batch in batches
                  for page_id, url, html, place in batch.itertuples(index=False))
        compared = ((page_id, url, main_text(lines, [other[3] for other in near]))
                    for (_, page_id, url, lines), near in with_neighbours(parsed))
        while rows := [(*row, len(row[2])) for row in islice(compared, 500)]:
            yield pd.DataFrame(rows, columns=names)

    names = [id_col, url_col, "text", "n_chars"]
    id_type = pages.schema[id_col].dataType.simpleString()
    return rows.repartitionByRange("place", "id").sortWithinPartitions("place", "id").mapInPandas(
        extract, f"`{id_col}` {id_type}, `{url_col}` string, text string, n_chars long")
