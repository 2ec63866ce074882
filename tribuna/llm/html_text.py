"""Main text of HTML pages by scoring the element tree.

Every block of text passes points for its length and commas to the elements around it, fewer with each step up. Points
shrink with the share of an element's text that lies in links. The element with the most points is the container; its
blocks are kept, and so are neighbours that score nearly as well or read like paragraphs, and the title before them.
Elements that never hold an article (menus, forms, adverts, comments and the like) are left out before scoring. Where only
a name says so, an element with nearly all of the page's text stays, and so does one with most of it and a title.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tribuna.llm.store import free_name
from tribuna.llm.words import small_batches

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>""", re.S)
# Elements whose content is not markup; it goes up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr", "img", "br"}
NEVER_TEXT = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "svg", "math",
              "template", "object", "canvas", "audio", "video"} | RAW
# Words in an element's class, id or role that mark what surrounds an article.
AROUND = re.compile(r"""(?:^|[\s_-])(?:ads?|adverts?|advertisements?|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notices?|
    popup|modal|overlay|nav|navbar|navigation|menu|breadcrumbs?|side-?bar|aside|complementary|header|masthead|footer|comments?|
    disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|pagination|
    pager|widget|toolbar|skip|contentinfo|alert)(?:$|[\s_-]|\d)""", re.I | re.X)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# An open element of the first kind ends where one of the second kind starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}, "option": {"option"}}
STEPS_UP = 4


def _left_out(tag: str, attributes: str) -> bool:
    return tag in NEVER_TEXT or bool(attributes and HIDDEN.search(attributes))


def _named_around(tag: str, attributes: str) -> bool:
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    return any(AROUND.search(next(filter(None, m), "")) for m in NAMES.findall(attributes))


class Page:
    """The element tree of one page, as lists by element number, and its blocks of text in page order."""

    def __init__(self, source: str):
        self.parent, self.tag, self.dropped = [-1], ["#root"], [False]
        self.around = [False]  # whether the element's name says that it surrounds the article
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters in links
        self._open, self._links = [0], 0
        self._parts: list[tuple[str, bool]] = []
        self._read(source)

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(t for t, _ in self._parts).split())
            if text:
                linked = sum(len(t.strip()) for t, inside in self._parts if inside)
                element = next(e for e in reversed(self._open) if self.tag[e] not in INLINE)
                self.blocks.append((element, text, min(linked, len(text))))
            self._parts = []

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._end_block()
            ends = ENDS.get(tag)
            for at in range(len(self._open) - 1, 0, -1):
                open_tag = self.tag[self._open[at]]
                if open_tag == "p" or (ends and open_tag in ends):
                    self._close(at)
                    break
                if open_tag not in INLINE:
                    break
        if tag in VOID:
            return
        self.parent.append(self._open[-1])
        self.tag.append(tag)
        self.dropped.append(self.dropped[self._open[-1]] or _left_out(tag, attributes))
        self.around.append(_named_around(tag, attributes))
        self._open.append(len(self.tag) - 1)
        self._links += tag == "a"

    def _close(self, at: int) -> None:
        self._links -= sum(self.tag[e] == "a" for e in self._open[at:])
        del self._open[at:]

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self._open) - 1, 0, -1):
            open_tag = self.tag[self._open[at]]
            if open_tag == tag:
                self._close(at)
                return
            if tag in INLINE and open_tag not in INLINE:
                return  # a stray end tag inside another block

    def _text(self, text: str) -> None:
        if text and not self.dropped[self._open[-1]]:
            self._parts.append((html.unescape(text) if "&" in text else text, self._links > 0))

    def _read(self, source: str) -> None:
        at = 0
        while (found := MARKUP.search(source, at)) is not None:
            self._text(source[at : found.start()])
            at = found.end()
            tag = (found[2] or "").lower()
            if not tag:
                continue
            if found[1]:
                self._end(tag)
            elif tag == "br":
                self._text(" ")
            else:
                self._start(tag, found[3])
                if tag in RAW and not found[3].endswith("/"):
                    end = re.compile(f"</{tag}[^>]*>", re.I).search(source, at)
                    at = end.end() if end else len(source)
                    self._close(len(self._open) - 1)
        self._text(source[at:])
        self._end_block()

    def _leave_out_around(self) -> None:
        """Take out the blocks of elements that surround the article by name, unless they hold the article itself."""
        if not any(self.around):
            return
        chars, titled = [0] * len(self.tag), [t in ("h1", "main") for t in self.tag]
        for element, text, _ in self.blocks:
            chars[element] += len(text)
        for e in range(len(self.tag) - 1, 0, -1):
            chars[self.parent[e]] += chars[e]
            titled[self.parent[e]] |= titled[e]
        out = [False] * len(self.tag)
        for e in range(1, len(self.tag)):
            holds_article = chars[e] > (0.5 if titled[e] else 0.9) * chars[0]
            out[e] = out[self.parent[e]] or (self.around[e] and not holds_article)
        self.blocks = [b for b in self.blocks if not out[b[0]]]

    def main_text(self) -> str:
        """Blocks of the best container and of its good neighbours, one per line; empty if there are none."""
        self._leave_out_around()
        if not self.blocks:
            return ""
        count = len(self.tag)
        points, chars, linked = [0.0] * count, [0] * count, [0] * count
        for element, text, in_links in self.blocks:
            chars[element] += len(text)
            linked[element] += in_links
            given = 1 + text.count(",") + min(len(text) / 100, 5)
            up = self.parent[element] if self.tag[element] not in ("div", "article", "main", "section", "body") else element
            for step in range(1, STEPS_UP + 1):
                if up < 0:
                    break
                points[up] += given / step
                up = self.parent[up]
        for e in range(count - 1, 0, -1):
            chars[self.parent[e]] += chars[e]
            linked[self.parent[e]] += linked[e]
        density = [k / n if n else 0.0 for k, n in zip(linked, chars)]
        score = [p * (1 - d) * (1.5 if t in ("article", "main") else 1) for p, d, t in zip(points, density, self.tag)]
        best = max(range(count), key=lambda e: (score[e], -e))
        while self.parent[best] > 0 and self.tag[best] != "article" and self._inside_article(best):
            best = self.parent[best]
        kept = {best}
        for e in range(1, count):
            if self.parent[e] == self.parent[best] and e != best and density[e] < 0.25:
                if score[e] >= max(3.0, score[best] / 5) or (self.tag[e] == "p" and chars[e] > 80):
                    kept.add(e)
        inside = [False] * count
        for e in range(count):
            inside[e] = e in kept or (e > 0 and inside[self.parent[e]])
        kept_blocks = [i for i, (element, _, _) in enumerate(self.blocks) if inside[element]]
        titles = [i for i, (element, _, _) in enumerate(self.blocks) if self.tag[element] == "h1"]
        if kept_blocks and not any(inside[self.blocks[i][0]] for i in titles):
            kept_blocks = [i for i in titles if i < kept_blocks[0]][-1:] + kept_blocks
        return "\n".join(self.blocks[i][1] for i in kept_blocks)

    def _inside_article(self, element: int) -> bool:
        while element > 0:
            if self.tag[element] == "article":
                return True
            element = self.parent[element]
        return False


def main_text(source: str | None) -> str:
    return Page(source).main_text() if source else ""


def extract_text(pages: DataFrame, column: str = "html", name: str = "text") -> DataFrame:
    """Replace `column` by the page's main text, named `name`.

    White space inside a block becomes one blank, character references are decoded. A null, empty or text-free page
    gives an empty text. Rows are independent, so repeated rows and other columns pass through unchanged;
    if one of them has the name already, the new one gets underscores.
    """
    rest = [c for c in pages.columns if c != column]
    name = free_name(pages.drop(column), name)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, column):
            texts = pa.array([main_text(h.as_py()) for h in batch.column(column)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], texts], [*rest, name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != column]
    return pages.mapInArrow(extracted, ", ".join([*fields, f"`{name}` string"]))
