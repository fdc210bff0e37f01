"""Main text of web pages by site style trees.

The pages of a host are laid over each other: branches at the same place with
the same markup are one node of the host's style tree.  A branch whose layout
and text hardly differ from page to page is part of the template; one that is
new on every page is content.  The entropy of what a node holds over its pages
measures that, and branches of low importance are cut from each page.  A tree
of all hosts together speaks for hosts with few pages.  Names such as "sidebar"
are a hint: a branch with one needs more importance to stay, unless it holds
most of the page's own text or its article.
"""

from __future__ import annotations

import html
import re
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunlin.llm.words import slices
from dunlin.session import cut_lineage, read_table

#: Weight of a node's text against its layout, the importance under which a branch is cut, also if it is named as furniture, and the pages a tree needs to judge a node.
TEXT_WEIGHT = 0.7
LEAST_IMPORTANCE = 0.5
LEAST_IF_NAMED = 0.9
LEAST_PAGES = 20
#: Template nodes that are sent to every task; more are joined by host.
BROADCAST_NODES = 100_000

# Elements that hold no readable text.
UNREAD = "script style noscript template textarea title svg math iframe object select option button head".split()
RAW = "script style textarea title iframe noscript template svg".split()
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements and name parts that hint at page furniture, and those that declare the article.
FURNITURE = set("nav footer aside form dialog menu".split()) | set(UNREAD)
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo nav navbar navigation menu breadcrumb breadcrumbs footer masthead "
    "sidebar widget cookie cookies consent notice popup modal newsletter subscribe signup login share sharing social related recommended "
    "comment comments disqus replies pagination pager contentinfo complementary search".split()
)
# Those of them that never hold the article, however long or varied their text is.
AFTERTHOUGHTS = set("footer contentinfo comment comments disqus replies".split())
ARTICLE = {"article", "main"}
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "tbody"},
}
SCOPES = {"ul", "ol", "dl", "table", "article", "section", "div", "body", "main", "blockquote"}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(?P<raw>" + "|".join(RAW) + r")\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*?)>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class Branch:
    """An element of a page: its node in the style tree, and what its markup declares."""

    __slots__ = ("tag", "node", "inside", "furniture", "afterthought", "article", "children", "texts", "own")

    def __init__(self, tag: str, attributes: str, parent: "Branch | None"):
        names = sorted({w for m in NAMED.finditer(attributes) for w in re.findall(r"[a-z]+", (m[2] or m[3] or m[4] or "").lower())}) if attributes else []
        label = tag + "." + ".".join(names)
        self.tag, self.inside, self.children, self.texts, self.own = tag, parent, [], [], 0
        self.node = int.from_bytes(blake2b(f"{parent.node if parent else 0}/{label}".encode(), digest_size=8).digest(), "big", signed=True)
        inside_article = parent is not None and parent.article
        self.article = inside_article or tag in ARTICLE or "main" in names
        header = tag == "header" and not inside_article
        self.furniture = tag in FURNITURE or header or (
            tag not in ("html", "body") and tag not in ARTICLE and not FURNITURE_NAMES.isdisjoint(names)
        )
        self.afterthought = tag not in ("html", "body") and not AFTERTHOUGHTS.isdisjoint([tag, *names])
        if parent is not None:
            parent.children.append(label)

    def and_above(self):
        """The branch and all that enclose it, from the inside out."""
        branch = self
        while branch is not None:
            yield branch
            branch = branch.inside


def page_blocks(page: str) -> tuple[list[Branch], list[tuple[Branch, str]]]:
    """Branches of a page, and its blocks of text in order, each with the branch that holds it.

    Tags that are never closed, or closed out of order, are mended as browsers
    mend them; text inside a block has its white space evened out.
    """
    root = Branch("", "", None)
    branches, blocks, run, at, here = [root], [], [], 0, root

    def end_block():
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append((holder(), text))

    def holder():
        branch = here
        while branch.tag in INLINE:
            branch = branch.inside
        return branch

    for m in MARKUP.finditer(page):
        run.append(page[at : m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            run.append(" " if tag == "br" else "")
            if tag == "hr":
                end_block()
            continue
        if tag not in INLINE:
            end_block()
        if m["end"]:
            above = here
            while above.inside is not None and above.tag != tag and not (tag in INLINE and above.tag not in INLINE):
                above = above.inside
            if above.tag == tag and above.inside is not None:
                here = above.inside
            continue
        if tag not in INLINE:
            closes, above = CLOSED_BY.get(tag, set()) | {"p"}, here
            while above.inside is not None and above.tag not in SCOPES:
                if above.tag in closes:
                    here = above.inside
                above = above.inside
        here = Branch(tag, m["attributes"], here)
        branches.append(here)
    run.append(page[at:])
    end_block()
    return branches, blocks


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, with its port; empty for null."""
    return F.regexp_replace(F.lower(F.trim(F.coalesce(url, F.lit("")))), r"(?s)^[a-z][a-z0-9+.-]*://|[/?#].*$", "")


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def node_contents(pages: DataFrame) -> DataFrame:
    """What each page holds at each node of its style tree: ``host``, ``node``, ``named`` as furniture, ``layout`` and ``words``, hashes of markup and text."""

    def describe(batches):
        for rows in (part for batch in batches for part in slices(batch, "html")):
            found = []
            for host, page in zip(rows["host"], rows["html"]):
                branches, blocks = page_blocks(page or "")
                for branch, text in blocks:
                    for above in branch.and_above():
                        above.texts.append(text)
                held: dict[tuple[int, bool], tuple[list, list]] = {}
                for branch in branches:
                    # An article stays whole but for furniture in it, so its other branches need no judgement.
                    if branch.texts and branch.inside is not None and branch.tag not in INLINE and (branch.furniture or not branch.article):
                        layout, texts = held.setdefault((branch.node, branch.furniture), ([], []))
                        layout.append(" ".join(branch.children))
                        texts += branch.texts
                found += [(host, *node, _hash("|".join(layout)), _hash("\n".join(texts))) for node, (layout, texts) in held.items()]
            yield pd.DataFrame(found, columns=["host", "node", "named", "layout", "words"])

    return pages.select(url_host(F.col("url")).alias("host"), "html").mapInPandas(describe, "host string, node long, named boolean, layout long, words long")


def template_nodes(contents: DataFrame) -> DataFrame:
    """``host``, ``node`` and ``cut``: branches of low importance in the host's tree or in that of all hosts.

    Where ``cut`` is false, a branch named as furniture is important enough to stay.

    A node's importance weighs the entropy of its texts and of its layouts
    over the pages that have it, each as a share of the most that so many
    pages could show.
    """
    shown = contents.select("host", "node", "named", F.posexplode(F.array("layout", "words")).alias("what", "shown"))
    counts = shown.groupBy("host", "node", "named", "what", "shown").count()
    counts = cut_lineage(counts)
    everywhere = counts.groupBy(F.lit(None).cast("string").alias("host"), "node", "named", "what", "shown").agg(F.sum("count").alias("count"))
    sums = (
        counts.unionByName(everywhere).groupBy("host", "node", "named", "what")
        .agg(F.sum("count").alias("pages"), F.sum(F.col("count") * F.log("count")).alias("repeated"))
        .where(F.col("pages") >= LEAST_PAGES)
    )
    # H = log(pages) - sum(count * log(count)) / pages, as a share of log(pages).
    varied = 1 - F.col("repeated") / (F.col("pages") * F.log("pages"))
    weight = F.when(F.col("what") == 1, TEXT_WEIGHT).otherwise(1 - TEXT_WEIGHT)
    judged = sums.groupBy("host", "node", "named").agg(F.sum(varied * weight).alias("importance")).withColumn("cut", F.col("importance") < LEAST_IMPORTANCE)
    judged = cut_lineage(judged.where(F.col("cut") | (F.col("named") & (F.col("importance") >= LEAST_IF_NAMED))).select("host", "node", "cut"))
    common = counts.select("host", "node").distinct().join(judged.where("host is null").select("node", "cut"), "node")
    return judged.where("host is not null").unionByName(common).groupBy("host", "node").agg(F.max("cut").alias("cut"))


def main_text(page: str | None, template: set[int], important: set[int] = frozenset()) -> str:
    """Blocks of the page outside its furniture and template, one a line.

    Branches named as furniture go unless they are ``important`` or hold most
    of the text outside the template.  Where the markup declares an article, it
    alone is read, and kept whole even if other pages repeat it.  An article
    inside furniture counts as one if it is no shorter than the text outside furniture.
    Footers and readers' comments go in any case, unless all text outside
    furniture is in them: then the name is that of a wrapper.
    """
    own, shown, sheltered, wrappers = [], [], [], set()
    for branch, text in page_blocks(page or "")[1]:
        for above in branch.and_above():
            if above.node in template:
                break
            if above.article and not above.inside.article:
                own.append((branch, text))
                break
        else:
            own.append((branch, text))
    apart, around_them = [], set()
    for branch, text in own:
        named = [b for b in branch.and_above() if b.afterthought]
        if named:
            around_them.update(named[-1].inside.and_above())
        else:
            apart.append((branch, text))
    if any(all(b in around_them for b in branch.and_above() if b.furniture) for branch, _ in apart):
        own = apart
    for branch, text in own:
        for above in branch.and_above():
            above.own += len(text)
    total = sum(len(text) for _, text in own)
    for branch, text in own:
        around = [b for b in branch.and_above() if b.furniture and 2 * b.own <= total and (b.tag in UNREAD or b.node not in important)]
        if not around:
            shown.append((branch, text))
        if branch.article and not any(b.article for b in around):
            sheltered.append(text)
            wrappers.update(branch.and_above())
    declared = [text for branch, text in shown if branch.article]
    elsewhere = sum(len(text) for branch, text in shown if all(b in wrappers for b in branch.and_above() if b.furniture))
    if not declared and sum(map(len, sheltered)) >= elsewhere:
        declared = sheltered
    return "\n".join(declared or [text for _, text in shown])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Null and empty pages, and
    pages with nothing but template, have an empty text.  Pages with a null
    url share one host.  Repeated rows come back alike.
    """
    template = cut_lineage(template_nodes(node_contents(pages)))
    by_host = template.groupBy("host").agg(*(F.collect_set(F.when(c, F.col("node"))).alias(n) for c, n in ((F.col("cut"), "template"), (~F.col("cut"), "important"))))
    small = template.count() <= BROADCAST_NODES
    rows = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).join(F.broadcast(by_host) if small else by_host, "host", "left")

    def extract(batches):
        for rows in (part for batch in batches for part in slices(batch, "html")):
            judged = zip(rows["html"], rows["template"], rows["important"])
            texts = [main_text(page, *(set(nodes) if nodes is not None else set() for nodes in verdict)) for page, *verdict in judged]
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.select("page_id", "url", "html", "template", "important").mapInPandas(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
