"""Main text of web pages, without what a site repeats on its pages.

Every element's subtree is hashed. Spark counts on how many pages of its host a
subtree recurs amid other text; subtrees that recur on several such pages are
the site's template and are removed. Copies of a page are alike in the rest as
well and count once, so they keep their text. Elements that the markup itself
names as menus, notices, adverts and the like are removed too. What an article
says is never removed, however often the site prints it: within one, only
containers can be template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A subtree is template if it is on this many pages of a host that differ in the rest of their text.
MIN_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike
    strong sub sup time tt u var wbr""".split())
#: Elements that never hold main text.
REMOVED = frozenset("""head title script style template noscript iframe object svg canvas nav footer aside form button
    select textarea dialog menu""".split())
#: Elements that may stand in a page's head; any other ends it.
IN_HEAD = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
#: A form that holds one of these is wrapped around the page, and isn't there to be filled in.
PAGE_PARTS = frozenset("header nav main article section aside footer h1".split())
#: Elements within an article that only a name made up of marking words can remove, such as ``notice`` but not ``share-price``.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Words in class, id or role that mark menus, notices, adverts, forms and comments.
MARKED = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie
    cookies consent disqus footer masthead menu nav navbar navigation newsletter notice pagination popup promo
    related share sharing sidebar social sponsored subscribe toolbar widget complementary contentinfo search""".split())
MAIN = frozenset(("article", "main"))
COMMENTS = frozenset(("comment", "comments"))
#: Names that begin so tell what is beside an element, as ``has-sidebar`` does, not what it is.
BESIDE = frozenset(("has", "with", "no", "without"))
#: Elements whose start ends an open element of the second kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
#: Elements that can be template within an article.
CONTAINERS = frozenset("div section header ul ol table figure details".split())


def _marks(names: str) -> tuple[bool, bool, bool]:
    """Whether a name has a marking word, whether one consists of such words, and whether one speaks of comments."""
    split = [words for name in names.lower().split() if (words := re.findall("[a-z]+", name)) and words[0] not in BESIDE]
    return (any(not MARKED.isdisjoint(words) for words in split), any(MARKED.issuperset(words) for words in split),
            any(not COMMENTS.isdisjoint(words) for words in split))


_remembered_marks = lru_cache(10_000)(_marks)


def _known_marks(names: str) -> tuple[bool, bool, bool]:
    """The same, remembered for names of usual length, which recur on all pages of a site."""
    return _remembered_marks(names) if len(names) < 200 else _marks(names)


class Element:
    """An element with its children: strings and elements.

    ``names`` are those of its class, id and role; ``root`` is the page.
    """

    __slots__ = ("tag", "children", "root", "articles", "wraps_page", "is_marked", "is_wholly_marked", "is_comment")

    def __init__(self, tag: str, root: Element | None = None, names: str = ""):
        self.tag, self.children, self.root = tag, [], root or self
        self.articles, self.wraps_page = 0, False  # the articles in it, and whether it has parts of a page
        self.is_marked, self.is_wholly_marked, self.is_comment = _known_marks(names) if names else (False, False, False)

    @property
    def is_main(self) -> bool:
        """Whether this is an article; readers' comments may use the same tag."""
        return self.tag in MAIN and not self.is_comment

    def is_removed(self, inside: bool) -> bool:
        """Whether the markup says that this is no main text.

        What holds all articles of the page stays, whatever it is called. What
        holds some of them goes if it is clearly a sidebar, comments or the like.
        """
        if self.is_main:
            return False
        if self.articles:
            return self.articles < self.root.articles and (self.tag in REMOVED - {"form"} or self.is_wholly_marked or self.is_comment)
        if self.tag in REMOVED and not (self.tag == "form" and self.wraps_page) or self.tag == "header" and not inside:
            return True
        return self.is_wholly_marked if inside and self.tag in PARAGRAPHS else self.is_marked


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self._open = [self.root]

    def _end_head(self) -> None:
        """Close the page's head, whose end tag may be left out."""
        if len(self._open) > 1 and self._open[1].tag == "head":
            del self._open[1:]

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD and tag != "html" and self._open[-1].tag == "head":
            self._end_head()
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            self._close("p", until=("article", "section", "div", "table", "li", "td", "aside"))
        if tag in CLOSES:
            for open_tag in CLOSES[tag]:
                self._close(open_tag, until=("ul", "ol", "dl", "table", "select"))
        names = " ".join([value for name, value in attrs if value and name in ("class", "id", "role")]) if attrs else ""
        element = Element(tag, self.root, names)
        if element.is_main:
            for holder in self._open:
                holder.articles += 1
        if tag in PAGE_PARTS:
            for holder in self._open:
                holder.wraps_page = True
        self._open[-1].children.append(element)
        if tag not in VOID:
            self._open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close(tag)

    def handle_data(self, data):
        if self._open[-1].tag == "head" and data.strip():
            self._end_head()
        self._open[-1].children.append(data)

    def _close(self, tag: str, until: tuple[str, ...] = ()) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at].tag == tag:
                del self._open[at:]
                return
            if self._open[at].tag in until:
                return


def parse(html: str) -> Element:
    """The page as a tree; unclosed and misplaced tags are mended as far as blocks are concerned."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def subtree_hashes(root: Element) -> dict[int, int]:
    """The hash of every element's subtree, by the element's identity; without recursion, as pages may nest deeply."""
    hashes: dict[int, int] = {}
    waiting = [(root, False)]
    while waiting:
        element, ready = waiting.pop()
        if not ready:
            waiting.append((element, True))
            waiting += [(child, False) for child in element.children if isinstance(child, Element)]
            continue
        content = "\0".join(child.strip() if isinstance(child, str) else f"\1{hashes[id(child)]}" for child in element.children)
        hashes[id(element)] = xxhash.xxh64_intdigest(f"{element.tag}\2{content}".encode("utf-8", "surrogatepass")) - (1 << 63)
    return hashes


def text_sums(root: Element) -> tuple[dict[int, int], int]:
    """The sum of the hashes of all strings in an element, by the element's identity, and that of the page's articles.

    What the markup marks as no main text is left out. Taking an element's sum
    from the page's leaves that of the rest.
    """
    sums: dict[int, int] = {}
    articles = []
    waiting = [(root, False, False)]
    while waiting:
        element, inside, ready = waiting.pop()
        if ready:
            sums[id(element)] = sum(sums.get(id(child), 0) if isinstance(child, Element) else _string_hash(child) for child in element.children)
            continue
        if element.is_main and not inside:
            articles.append(element)
        inside = inside or element.is_main
        waiting.append((element, inside, True))
        waiting += [(child, inside, False) for child in element.children if isinstance(child, Element) and not child.is_removed(inside)]
    return sums, sum(sums[id(article)] for article in articles)


def _string_hash(string: str) -> int:
    words = " ".join(string.split())
    return xxhash.xxh64_intdigest(words.encode("utf-8", "surrogatepass")) if words else 0


def _candidates(root: Element) -> Iterator[tuple[Element, bool]]:
    """Elements that may be template, and whether they are in an article: all blocks outside of articles, containers within them."""
    waiting = [(root, False)]
    while waiting:
        element, inside = waiting.pop()
        inside = inside or element.is_main
        waiting += [(child, inside) for child in element.children if isinstance(child, Element) and not child.is_removed(inside)]
        if not (element.articles or element.is_main or element.tag in INLINE or element is root) \
                and (element.tag in CONTAINERS or not inside):
            yield element, inside


def template_candidates(html: str | None) -> list[tuple[int, int]]:
    """Distinct hashes of the subtrees that could be template, each with the hash of the text around it.

    Around a subtree in an article is the text of the page's articles, else that of the page.
    """
    if not html:
        return []
    root = parse(html)
    candidates = list(_candidates(root))
    if not candidates:
        return []
    hashes = subtree_hashes(root)
    sums, articles = text_sums(root)
    around: dict[int, int] = {}
    for element, inside in candidates:
        subtree = hashes[id(element)]
        around[subtree] = around.get(subtree, articles if inside else sums[id(root)]) - sums[id(element)]
    return [(subtree, (rest & (1 << 64) - 1) - (1 << 63)) for subtree, rest in around.items()]


def main_text(html: str | None, template: list[int] | None = None) -> str:
    """Text of the page's articles, or of all that is left where it has none.

    White space within a block becomes one space; blocks are joined by one.
    """
    if not html:
        return ""
    root = parse(html)
    dropped: set[int] = set()
    if template:
        hashes, known = subtree_hashes(root), set(template)
        dropped = {id(element) for element, _ in _candidates(root) if hashes[id(element)] in known}
    everything: list[str] = []
    articles: list[str] = []
    waiting: list[tuple[Element | str, bool]] = [(root, False)]
    while waiting:
        node, inside = waiting.pop()
        if isinstance(node, str):
            everything.append(node)
            if inside:
                articles.append(node)
            continue
        if node.is_removed(inside) or id(node) in dropped:
            continue
        inside = inside or node.is_main
        edge = [] if node.tag in INLINE else [(" ", inside)]
        waiting += edge
        waiting += [(child, inside) for child in reversed(node.children)]
        waiting += edge
    return " ".join("".join(articles).split()) or " ".join("".join(everything).split())


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url`` and ``text`` of every page; the text is empty if the page has none.

    A NULL page is an empty one. Pages without a host are a site of their own.
    Repeated keys give repeated rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1))
    given = pages.select(F.col(key), F.col(url), F.col(html).alias("_html"), host.alias("_host"), F.xxhash64(key, url, html).alias("_page"))
    candidates = F.udf(lambda page: template_candidates(page), "array<struct<subtree:long,rest:long>>")
    seen = given.select("_host", "_page", F.inline(candidates("_html")))
    template = seen.groupBy("_host", "subtree").agg(F.count_distinct("rest").alias("pages")).where(F.col("pages") >= MIN_PAGES)

    # Each page gets only the template that it holds, as that of a large site may be long.
    held = seen.join(template, ["_host", "subtree"]).groupBy("_page").agg(F.collect_set("subtree").alias("template"))
    text = F.udf(lambda page, known: main_text(page, known), "string")
    return given.join(held, "_page", "left").select(key, url, text("_html", "template").alias("text"))
