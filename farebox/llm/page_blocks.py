"""The leaf blocks of a web page: runs of text that no other block element interrupts."""

from __future__ import annotations

import re
from html.parser import HTMLParser

#: Elements that begin a block of their own; all others run within the text around them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements whose text isn't shown as part of the page, or belongs to a control.
HIDDEN = frozenset("button canvas datalist iframe math noscript object script select style svg template textarea title".split())
#: Elements without content, which never close.
EMPTY = frozenset("hr".split())
#: Elements that end an open one of these, up to the nearest list or table.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "body": {"head"}}
HOLDS = frozenset("ul ol menu dl table html".split())

_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


class _Reader(HTMLParser):
    """Collects (text, features) of every block with words."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.hidden = 0
        self.parts: list[str] = []
        self.linked = 0
        self.link: int | None = None
        self.found: list[tuple[str, list[str]]] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def finish(self) -> None:
        """End the block that is being read."""
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, self.features(text)))
        self.parts, self.linked = [], 0

    def features(self, text: str) -> list[str]:
        words = text.count(" ") + 1
        share = self.linked / len(text)
        out = {f"in {tag}" for tag, _ in self.open} | {w for _, names in self.open for w in names}
        out.add(f"is {self.open[-1][0] if self.open else ''}")
        out.add("links " + ("none" if not share else "some" if share < 0.5 else "most"))
        out.add(f"words {min(words.bit_length(), 7)}")
        out.add("sentence" if text[-1] in ".!?:;\"'”»…。" else "no sentence")
        if "©" in text:
            out.add("copyright")
        return sorted(out)

    def drop(self, at: int) -> None:
        """Close the open elements from position ``at`` on."""
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.open[at:])
        del self.open[at:]
        if self.link is not None and self.link > at:
            self.link = None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.link = len(self.open)
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCKS or tag in HIDDEN:
            if tag in BLOCKS:
                self.finish()
                if self.open and self.open[-1][0] == "p":
                    self.drop(len(self.open) - 1)
                for at in range(len(self.open) - 1, -1, -1):
                    if self.open[at][0] in HOLDS:
                        break
                    if self.open[at][0] in ENDS.get(tag, ()):
                        self.drop(at)
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop"))
            if tag not in EMPTY:
                self.open.append((tag, tuple(f"named {w.lower()}" for w in _WORD.findall(names))))
                self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        # A slash closes nothing in HTML but for elements without content.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        elif tag in BLOCKS or tag in HIDDEN:
            if tag in BLOCKS:
                self.finish()
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] == tag:
                    self.drop(at)
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.link is not None:
                self.linked += len(data)


def leaf_blocks(html: str) -> list[tuple[str, list[str]]]:
    """Text and features of the blocks of a page, in page order.

    Character references are decoded and white space within a block becomes one
    blank. Features tell which elements and names surround the block and how its text
    looks, not what it says. Tags that are left open or closed twice do no harm.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.finish()
    return reader.found
