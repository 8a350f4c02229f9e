"""Main text of web pages, without what their site puts on every page.

A first pass hashes the markup of each element subtree that could be part of a
site's template, and Spark counts on how many pages of its host each one stands;
pages with the same text count once.
The second pass deletes the subtrees that recur there, and with them what its
name declares to be furniture: menus, headers, footers, sidebars, notices,
adverts, forms and reader comments. Of the rest, the article is kept, or the
whole body where none is marked. Single headings, paragraphs, list items and cells
stay even if other pages repeat them, and so does any block inside the article that is
not mostly links: quoted or reprinted text is still the page's text.
"""

from __future__ import annotations

import html
import re

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import map_texts, stored
from kestrel.llm.url_filter import address

#: A subtree belongs to the template if it stands on so many different pages of its host, however large the host is.
TEMPLATE_PAGES = 5

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[!?][^>]*|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*))>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hr html li main nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that are the text itself rather than its frame.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table thead tbody tfoot tr td th figure figcaption".split())
LISTS = frozenset("ul ol dl table".split())
#: Elements that end an open element of the same group.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
FURNITURE_TAGS = frozenset("nav footer aside form dialog head button select menu".split())
FURNITURE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice notices notification alert popup modal overlay newsletter subscribe subscription signup login nav navbar "
    "navigation menu breadcrumb breadcrumbs pagination pager footer sidebar complementary widget related recommended "
    "recommendations share sharing social comment comments disqus replies search contentinfo toolbar".split()
)
#: Words that may stand beside those in a name: a "site-footer" is a footer, but what "has-sidebar" is none.
BESIDE_NAMES = frozenset(
    "site page global main primary secondary top bottom left right header box bar block list item items container wrapper wrap "
    "inner outer section area region links link button buttons unit slot form thread icons post posts article articles "
    "story stories x".split()
)


def names_furniture(attributes: str) -> bool:
    """Whether a whole class, id or role is the name of a piece of furniture."""
    for names in NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            parts = {part.lower() for part in NAME_PART.findall(name)}
            if parts & FURNITURE_NAMES and parts <= FURNITURE_NAMES | BESIDE_NAMES:
                return True
    return False


class Page:
    """Elements and text of one page, in page order."""

    def __init__(self, source: str):
        self.source = source
        #: Of each element: tag, parent, whether it is furniture, start and end of its markup.
        self.tags, self.parents, self.furniture, self.starts, self.ends = ["html"], [0], [False], [0], [len(source)]
        #: Text with its element; a None ends a block.
        self.runs: list[tuple[int, str | None]] = []
        #: Elements that are furniture by their name only.
        self.named: set[int] = set()
        self.read()
        self.named -= self.around_article()
        for element in self.named:
            self.furniture[element] = True

    def read(self) -> None:
        source, open_, at = self.source, [0], 0
        while match := TAG.search(source, at):
            if match.start() > at:
                self.runs.append((open_[-1], source[at : match.start()]))
            at = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if tag in BLOCKS:
                self.runs.append((open_[-1], None))
            elif tag == "br":
                self.runs.append((open_[-1], " "))
            if match[1]:
                self.close(open_, {tag}, match.start(), at)
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag not in VOID:
                if tag in BLOCKS:
                    self.close(open_, CLOSES.get(tag, {"p"}), match.start(), match.start())
                open_.append(self.add(tag, open_[-1], match[3], match.start()))
        if at < len(source):
            self.runs.append((open_[-1], source[at:]))

    def add(self, tag: str, parent: int, attributes: str, start: int) -> int:
        inside = {self.tags[i] for i in self.above(parent)} if tag == "header" else ()
        self.tags.append(tag)
        self.parents.append(parent)
        self.furniture.append(
            tag in FURNITURE_TAGS
            or (tag == "header" and not {"article", "main"} & set(inside))
            or bool(attributes and HIDDEN.search(attributes))
        )
        if attributes and tag not in ("body", "html") and names_furniture(attributes):
            self.named.add(len(self.tags) - 1)
        self.starts.append(start)
        self.ends.append(len(self.source))
        return len(self.tags) - 1

    def around_article(self) -> set[int]:
        """The longest article and main, and all that holds them; reader comments can be articles too."""
        out = set()
        for tag in ("article", "main"):
            marked = [i for i, t in enumerate(self.tags) if t == tag]
            if marked:
                out.update(self.above(max(marked, key=lambda i: self.ends[i] - self.starts[i])))
        return out

    def above(self, element: int):
        while element:
            yield element
            element = self.parents[element]

    def close(self, open_: list[int], tags: set[str], inner_end: int, end: int) -> None:
        """End the innermost open element of `tags`, and those opened within it."""
        for depth in range(len(open_) - 1, 0, -1):
            tag = self.tags[open_[depth]]
            if tag in tags:
                for element in open_[depth + 1 :]:
                    self.ends[element] = inner_end
                self.ends[open_[depth]] = end
                del open_[depth:]
                return
            if tag in BLOCKS and tag not in PROSE and not tags & (BLOCKS - PROSE):
                return  # a paragraph or list item is not closed from within another section

    def link_lists(self) -> list[bool]:
        """Whether most of each element's text is that of links."""
        link = [False]
        for i in range(1, len(self.tags)):
            link.append(link[self.parents[i]] or self.tags[i] == "a")
        text, linked = [0] * len(link), [0] * len(link)
        for element, run in self.runs:
            size = len(run.strip()) if run else 0
            text[element] += size
            linked[element] += size * link[element]
        for i in range(len(link) - 1, 0, -1):
            text[self.parents[i]] += text[i]
            linked[self.parents[i]] += linked[i]
        return [2 * a > b for a, b in zip(linked, text, strict=True)]

    def subtree_hashes(self) -> dict[int, int]:
        """Hash of the markup of each element that is template if it recurs: frames outside articles, and link lists anywhere.

        A heading, paragraph, list item or cell never is: other pages may have the same one.
        """
        article, out, links = [False], {}, self.link_lists()
        for i in range(1, len(self.tags)):
            tag = self.tags[i]
            article.append(article[self.parents[i]] or tag in ("article", "main"))
            frame = tag in BLOCKS - PROSE and tag not in ("html", "body", "article", "main")
            if (frame and not article[i]) or (links[i] and (frame or tag in LISTS)):
                out[i] = xxhash.xxh3_64_intdigest(self.source[self.starts[i] : self.ends[i]].encode("utf-8", "replace")) - 2**63
        return out

    def text(self, template: frozenset[int] = frozenset()) -> str:
        """The blocks of the article, or of the body, parted by an empty line."""
        gone = list(self.furniture)
        if template:
            for i, value in self.subtree_hashes().items():
                gone[i] = gone[i] or value in template
        root = [0] * len(gone)
        for i in range(1, len(gone)):
            parent = self.parents[i]
            gone[i] = gone[i] or gone[parent]
            root[i] = root[parent] or (i if self.tags[i] in ("article", "main") else 0)
        sizes: dict[int, int] = {}
        for element, run in self.runs:
            if run and not gone[element]:
                sizes[root[element]] = sizes.get(root[element], 0) + len(run)
        marked = [r for r in sizes if r]
        wanted = max(marked, key=lambda r: (sizes[r], -r)) if marked else 0
        blocks, parts = [], []
        for element, run in [*self.runs, (0, None)]:
            if run is None:
                blocks.append(" ".join(html.unescape("".join(parts)).split()))
                parts = []
            elif not gone[element] and root[element] == wanted:
                parts.append(run)
        return "\n\n".join(filter(None, blocks))


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of whole pages.

    `pages` has page_id, url and html. Returns one row per row of `pages`:
    page_id, url and text (empty if there is none). Null html counts as empty;
    pages without a host count as one site. Other columns are ignored.
    """
    host, _ = address(F.col("url"))
    pages = pages.select(F.col("page_id").alias("doc_id"), F.col("html").alias("text"), host.alias("host"), "url")
    # Pages of one host with the same markup hold the same template.
    pages = pages.withColumn("page", F.xxhash64("host", "text"))

    def subtrees(batches):
        for _, texts, hosts, keys in batches:
            found = []
            for text, host, key in zip(texts, hosts, keys, strict=True):
                page = Page(text.decode("utf-8", "replace"))
                content = xxhash.xxh3_64_intdigest(page.text().encode("utf-8", "replace")) - 2**63
                found += [(host, value, content, key) for value in set(page.subtree_hashes().values())]
            yield {name: [row[i] for row in found] for i, name in enumerate(("host", "subtree", "content", "page"))}

    found = stored(map_texts(pages, "host string, subtree long, content long, page long", subtrees, "host", "page"), "subtrees")
    # Copies of a page count once, or else what they hold would pass for template.
    counts = found.select("host", "subtree", "content").distinct().groupBy("host", "subtree").count()
    often = counts.where(f"count >= {TEMPLATE_PAGES}").select("host", "subtree")
    # Each page gets only those that it holds: a large host has too many for all its pages.
    templates = found.join(often, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))

    def extract(batches):
        for ids, texts, urls, templates in batches:
            out = [Page(t.decode("utf-8", "replace")).text(frozenset(s or ())) for t, s in zip(texts, templates, strict=True)]
            yield {"page_id": ids, "url": urls, "text": out}

    joined = pages.join(templates, "page", "left")
    return map_texts(joined, "page_id long, url string, text string", extract, "url", "template")
