"""The text blocks of an HTML page, with the part of the page they stand in."""

from __future__ import annotations

from html.parser import HTMLParser

# Where a block stands: in marked page furniture, in the marked article, or in neither.
FURNITURE, ARTICLE, OPEN = 0, 1, 2

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
    "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
    "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "tfoot", "thead", "title", "tr", "ul",
}
NO_TEXT = {
    "button", "canvas", "datalist", "head", "iframe", "noscript", "object", "script", "select", "style", "svg",
    "template", "textarea", "title",
}
FURNITURE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
FURNITURE_ROLES = {
    "alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar",
    "navigation", "search", "toolbar",
}
# Words in class names and ids that mark furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "disqus", "footer", "header", "hidden", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "subscription",
}
# Start tags that end an open paragraph or list item.
ENDS_ITEM = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}


class BlockReader(HTMLParser):
    """Collects ``blocks`` and ``places``. Unclosed and stray tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.places: list[int] = []
        self.text: list[str] = []
        # Open elements: tag, place of their text, and whether text counts at all.
        self.stack: list[tuple[str, int, bool]] = []

    def _place(self) -> tuple[int, bool]:
        return self.stack[-1][1:] if self.stack else (OPEN, True)

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            self.blocks.append(text)
            self.places.append(self._place()[0])

    def _close(self, index: int) -> None:
        if any(tag in BLOCKS for tag, *_ in self.stack[index:]):
            self._end_block()
        del self.stack[index:]

    def _nearest(self, tags: set[str], within: set[str]) -> int | None:
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] in tags:
                return i
            if self.stack[i][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._end_block()
            self.text.append(" ")
            return
        if tag == "body" and (head := self._nearest({"head"}, set())) is not None:
            self._close(head)
        if tag in BLOCKS:
            self._end_block()
            if (p := self._nearest({"p"}, BLOCKS - {"p"})) is not None:
                self._close(p)
            item = self._nearest(ENDS_ITEM.get(tag, set()), {"ul", "ol", "dl", "table"}) if tag in ENDS_ITEM else None
            if item is not None:
                self._close(item)
        elif tag in ("td", "th"):
            self.text.append(" ")
        place, counts = self._place()
        given = dict(attrs)
        named = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
        words = set(named.replace("-", " ").replace("_", " ").split())
        furniture = (
            (tag in FURNITURE_TAGS and not (tag == "header" and place == ARTICLE))
            or (given.get("role") or "").lower() in FURNITURE_ROLES
            or bool(words & FURNITURE_WORDS and tag not in ("html", "body", "article", "main"))
            or (tag == "article" and bool(words & {"comment", "comments"}))
            or "hidden" in given
        )
        if furniture:
            place = FURNITURE
        elif place == OPEN and (tag in ("article", "main") or given.get("itemprop") == "articleBody"):
            place = ARTICLE
        self.stack.append((tag, place, counts and tag not in NO_TEXT))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path", "g", "use"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        open_at = self._nearest({tag}, set())
        if open_at is not None:
            self._close(open_at)

    def handle_data(self, data: str) -> None:
        if self._place()[1]:
            self.text.append(data)


def read_blocks(html: str | None) -> tuple[list[str], list[int]]:
    """Text blocks in page order and their places; none for a null or empty page."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader._end_block()
    return reader.blocks, reader.places
