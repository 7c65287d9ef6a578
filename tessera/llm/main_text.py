"""The main text of web pages, found by how text is distributed over a page's lines.

Markup is stripped together with the parts of a page that are never its article. What remains is a
list of lines, one for each block of text. The amount of text in sliding windows of lines surges where
the article starts and dives where it ends. Lines between those points are kept.
"""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow import map_texts

# Lines of a window, and the text in it (characters outside links) that makes a surge: a share of
# the page's fullest window, but never more than so many characters.
WINDOW = 3
SURGE_SHARE = 0.2
SURGE_CHARS = 150

# Comments, elements whose content is no text of the page, and tags. A part left open ends with the page.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
    | <(script|style|noscript|template|title|textarea|select|button|svg|math|iframe|object)\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)(?:>|\Z)""", re.S | re.I | re.X)

# Elements that don't break a line and that nothing here depends on, and elements without content.
INLINE = frozenset("b i em strong u s small big font code sub sup mark q cite abbr time tt kbd samp var del ins bdi bdo data dfn "
                   "ruby rt rp img wbr input source track embed area picture audio video canvas map".split())
EMPTY = frozenset("hr meta link base col param".split())
# Elements that the next one of their kind ends.
OPEN_ENDED = frozenset("li dt dd tr td th".split())

DROPPED = frozenset("nav aside footer form dialog menu label".split())
# Words in an element's class, id or role that mark menus, notices, adverts, comments and the like.
DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion recommended related replies reply respond search share sharing "
    "sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
# Names that together mark the header of the site; others, such as entry-header, may hold the title.
SITE_HEADER = frozenset("header site page top global bar wrapper container".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:$|[\s=/])|display\s*:\s*none""", re.I)
# has-sidebar and the like describe a page's layout, not the element.
LAYOUT = re.compile(r"\b(?:has|no|with|without)[-_]\w+", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def is_dropped(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element and all it contains are no part of an article."""
    if name in DROPPED or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    names = [WORD.findall(name) for value in NAMES.findall(attributes) for name in LAYOUT.sub("", value).split()]
    words = {word.lower() for name in names for word in name}
    if "header" in words and words <= SITE_HEADER and not in_article:
        return True
    # sideBar and side-bar are a sidebar, too.
    return bool((words | {"".join(name).lower() for name in names}) & DROPPED_NAMES)


def lines_of(html: str) -> list[tuple[str, int, str]]:
    """The page's lines of text without dropped parts: text, characters outside links, and whether
    an ``article`` or the ``main`` element holds it (else empty)."""
    found, parts, plain = [], [], 0
    # Open elements as (name, what held before it): dropped elements, those of them that are forms,
    # links, and the enclosing article or main element.
    stack, state = [], (0, 0, 0, "")
    opened: dict[str, int] = {}
    end = 0

    def finish() -> None:
        nonlocal parts, plain
        if text := " ".join("".join(parts).split()):
            found.append((text, plain, state[3]))
        parts, plain = [], 0

    def close() -> None:
        nonlocal state
        name, state = stack.pop()
        opened[name] -= 1

    def read(text: str) -> None:
        nonlocal plain
        if text and not state[0]:
            parts.append(unescape(text))
            if not state[2]:
                plain += len(text.strip())

    for markup in MARKUP.finditer(html):
        read(html[end:markup.start()])
        end = markup.end()
        closing, name, attributes = markup[2], (markup[3] or "").lower(), markup[4]
        if not name or name in INLINE:
            continue
        if name == "br":
            # Two breaks in a row part paragraphs; one is white space.
            if parts and parts[-1] == "\n":
                finish()
            else:
                parts.append("\n")
            continue
        if name not in ("a", "span"):
            finish()
        if closing:
            if opened.get(name):
                while stack[-1][0] != name:
                    close()
                close()
            continue
        if name in EMPTY:
            continue
        if name not in ("a", "span"):
            if stack and stack[-1][0] == "p":
                close()
            if stack and name in OPEN_ENDED and stack[-1][0] == name:
                close()
        stack.append((name, state))
        opened[name] = opened.get(name, 0) + 1
        dropped, forms, links, inside = state
        if name in ("article", "main") and dropped == forms:
            # Some sites wrap the whole page in a form.
            dropped = forms = 0
        if is_dropped(name, attributes, inside == "article"):
            dropped += 1
            forms += name == "form"
        if name in ("article", "main") and not dropped:
            inside = "article" if "article" in (name, inside) else "main"
        state = (dropped, forms, links + (name == "a"), inside)
    read(html[end:])
    finish()
    return found


def main_text(html: str) -> str:
    """The article of a page, one line for each block; empty if the page has no text."""
    lines = lines_of(html)
    for holder in ("article", "main"):
        marked = [text for text, _, inside in lines if inside == holder]
        if marked:
            # The page itself says where its article starts and ends.
            return "\n".join(marked)
    sizes = [plain for _, plain, _ in lines]
    windows = [sum(sizes[max(0, i):i + WINDOW]) for i in range(1 - WINDOW, len(lines))]
    surge = min(SURGE_SHARE * max(windows, default=0), SURGE_CHARS)
    kept = []
    for i, (text, plain, _) in enumerate(lines):
        # Window i starts WINDOW - 1 lines before line i. A line of links at an end is a menu.
        inside = max(windows[i:i + WINDOW]) >= max(surge, 1)
        if inside and (plain or kept and any(sizes[i + 1:i + WINDOW])):
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", carry: tuple[str, ...] = ("url",)) -> DataFrame:
    """``text``, the article of each page, and ``n_chars``, its length; columns in ``carry`` stay.

    Character references are decoded and white space within a block becomes one space. NULL and
    empty pages have an empty text, and repeated rows stay.
    """
    def work(pages: list[bytes | None]) -> dict:
        return {"text": [main_text((page or b"").decode("utf-8", "replace")) for page in pages]}

    found = map_texts(pages, work, "text string", id_col, html_col, carry)
    return found.withColumn("n_chars", F.length("text").cast("long"))
