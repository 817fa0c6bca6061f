"""Main text of web pages, with templates deduced from pages of the same host.

A page is read into blocks of text, each with its slot: the path of the
elements around it, with their class names.  Menus, headers, footers, side bars, notices, adverts,
scripts and reader comments are left out by what their elements say.  Forms
and articles inside of what is left out count only where they hold most of the
page's text, as a form around the whole page does.

What elements don't say, the host's template does.  A text is the template's
own if it stands on most of the host's distinct pages that have its slot.  So a
few pages that differ don't matter, and a layout with slots of its own gets its
own template.  Inside a marked article it must stand on nearly all of them, and
what makes up most of an article is the article, however many pages repeat it.

Pages are read twice: for the hashes that templates are counted by, and for the
texts between them.  Spark adds the counts up before it shuffles, so a host may
have any number of pages, and the pages themselves are only shuffled where the
templates are too large to be sent to every task.
"""

from __future__ import annotations

import html
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import bounded
from kerbside.session import checkpoint_dir, materialize

#: A quote opens a value only right after an equals sign; elsewhere it is a character like any other.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?>=\s*+"[^"]*"|=\s*+'[^']*'|[^>])*+)>""", re.DOTALL)
CLASSES = re.compile(r"""(?<![\w-])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
#: Elements whose content is no text of the page.
RAW = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "select"}
#: Elements and names that hold what is not the article.
ASIDE = {"nav", "footer", "aside", "menu", "dialog", "button", "head"}
ASIDE_NAMES = re.compile(
    r"(?:(?:site|main|top|global|primary|secondary)-)?(?:nav|navbar|navigation|menu|header|footer|side-?bar)|(?:post|posts|comment)-navigation|aside|ads?|advert\w*|"
    r"sponsor(?:ed|s)?|promo(?:tion)?|banner|cookies?(?:-(?:banner|bar|consent|notice))?|consent|notices?|alert|pop-?up|modal|comments?(?:-(?:area|list|section))?|"
    r"respond|repl(?:y|ies)|disqus(?:_thread)?|share|sharing|social|(?:share|social)-(?:buttons|icons|links)|related(?:-(?:articles|posts))?|recommended|"
    r"bread-?crumbs?|subscribe|newsletter|sign-?up|log-?in|search|widget|pagination", re.IGNORECASE)
#: Elements that don't end a block of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup "
             "time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tags may be missing, with those that end them.  Every block ends a paragraph.
ENDED_BY = {name: kind for kind in (("li",), ("dt", "dd"), ("td", "th", "tr", "tbody", "tfoot"), ("option",)) for name in kind}
ENDED_BY |= {"tr": ("tr", "tbody", "tfoot"), "thead": ("tbody", "tfoot"), "tbody": ("tbody", "tfoot"), "tfoot": ("tbody",)}
LOOSE = {*ENDED_BY, *"p h1 h2 h3 h4 h5 h6".split()}


def read_blocks(page: str) -> Iterator[tuple[str, str, str]]:
    """`(slot, text, part)` for each block outside of what isn't main text.

    Parts are "article", "page" outside of any, "form", and "inner" for an
    article inside of what is left out.
    """
    open_elements: list[tuple[str, str, str]] = []  # with the part, empty if it is left out, and the step of the path
    path, parts, at = "", [], 0
    # No tag ends after the last ">", so none is looked for there; a comment may lack its end.
    last = page.rfind(">") + 1
    page = page[: page.find("<!--", last)] if "<!--" in page[last:] else page

    def block() -> Iterator[tuple[str, str, str]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            yield path, text, open_elements[-1][1] if open_elements else "page"

    while at < len(page):
        found = MARKUP.search(page, at, last)
        part = open_elements[-1][1] if open_elements else "page"
        if part:
            parts.append(page[at : found.start() if found else len(page)])
        if not found:
            break
        at = len(page) if found[0].startswith("<!--") and not found[0].endswith("-->") else found.end()
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if name in INLINE:
            if name == "br" and part:
                parts.append(" ")
            continue
        yield from block()
        if name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif closing:
            if any(name == e[0] for e in open_elements):
                while open_elements.pop()[0] != name:
                    pass
        elif name not in EMPTY:
            if open_elements and open_elements[-1][0] == "p":
                open_elements.pop()
            within = next((k for k in range(len(open_elements) - 1, -1, -1) if open_elements[k][0] not in LOOSE), -1)
            for k in range(within + 1, len(open_elements)):
                if name in ENDED_BY.get(open_elements[k][0], ()):
                    del open_elements[k:]
                    break
            part = open_elements[-1][1] if open_elements else "page"
            if name in ("article", "main"):
                part = "article" if part in ("page", "article") else "inner"
            elif part and name not in ("body", "html"):
                names = {name if name == "header" else "", *(n.lower() for m in NAMES.findall(attributes) for x in m for n in x.split())}
                if part in ("article", "inner"):
                    names.discard("header")
                part = "" if name in ASIDE or any(map(ASIDE_NAMES.fullmatch, names)) else "form" if name == "form" else part
            # Numbers in class names are often the page's own, as are all class names of an article.
            classes = "" if name in ("body", "html", "article", "main") else re.sub(r"\d+", "", " ".join(x for m in CLASSES.findall(attributes) for x in m if x))
            open_elements.append((name, part, "" if name in LOOSE else f"{name}.{classes}"))
        path = "/".join(e[2] for e in open_elements if e[2])
    yield from block()


def _token(slot: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{slot}\n{text}") - 2**63


def main_text(page: str, template: set[int]) -> str:
    """The blocks of the page's main part that aren't the template's, joined by line breaks.

    That is the marked article, unless other text of the page is more than twice
    as long, or else the part with most text.
    """
    blocks, own, whole = list(read_blocks(page)), defaultdict(list), Counter()
    for slot, text, part in blocks:
        whole[part] += len(text)
        if _token(slot, text) not in template:
            own[part].append(text)
    if 2 * sum(map(len, own["article"])) < whole["article"]:
        own["article"] = [text for _, text, part in blocks if part == "article"]
    sizes = Counter({part: sum(map(len, texts)) for part, texts in own.items()})
    if sizes["article"] and 2 * sizes["article"] >= sizes["page"]:
        return "\n".join(own["article"])
    return "\n".join(own[max(("page", "form", "inner"), key=sizes.__getitem__)])


def host_templates(pages: DataFrame, least_pages: int, least_articles: int) -> DataFrame:
    """`(host, template)`: hashes of the texts, with their slots, that are the host's template.

    Each stands on more than half of the distinct pages with its slot, so a
    template is no longer than a page or two.
    """
    kind = pa.list_(pa.struct([("slot", pa.int64()), ("token", pa.int64()), ("marked", pa.bool_())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            places = [[{"slot": xxhash.xxh3_64_intdigest(slot) - 2**63, "token": _token(slot, text), "marked": part == "article"}
                       for slot, text, part in read_blocks(page or "")] for page in batch["html"].to_pylist()]
            yield pa.record_batch([batch["host"], pa.array(places, kind)], ["host", "places"])

    distinct = materialize(pages.where("host <> ''").select("host", "html")
                           .mapInArrow(read, "host string, places array<struct<slot: bigint, token: bigint, marked: boolean>>")
                           .withColumn("page", F.xxhash64("places")).dropDuplicates(["host", "page"]))
    slots = (distinct.select("host", F.explode(F.array_distinct("places.slot")).alias("slot"))
             .groupBy("host", "slot").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= least_pages))
    held = distinct.select("host", F.explode(F.array_distinct("places")).alias("place")).groupBy("host", "place.slot", "place.token", "place.marked").agg(
        F.count(F.lit(1)).alias("held")).join(slots, ["host", "slot"])
    usual = F.when(F.col("marked"), (F.col("held") >= least_articles) & (10 * F.col("held") >= 9 * F.col("pages"))).otherwise(
        (F.col("held") >= least_pages) & (2 * F.col("held") > F.col("pages")))
    return held.where(usual).groupBy("host").agg(F.collect_set("token").alias("template"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least_pages: int = 3,
                 least_articles: int = 10) -> DataFrame:
    """`(id_col, url_col, text, n_chars)` for every row of `pages`.

    White space inside a block becomes one space, and blocks are joined by a
    line break in page order.  A null or empty page has an empty text.  A
    host's template has texts of `least_pages` distinct pages or more; copies
    of a page count as one.  Inside marked articles, `least_articles` are needed.  Pages without a host have no template.
    Pages may be of any length, repeated rows each give a row, other columns are
    ignored, and an empty table gives an empty one.
    """
    spark, id_type = pages.sparkSession, pages.schema[id_col].dataType.simpleString()
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    # Spark knows the size of a table read from files, and sends it to every task only if it is small.
    folder = f"{checkpoint_dir(spark)}/page-templates-{uuid.uuid4().hex}"
    host_templates(rows, least_pages, least_articles).write.parquet(folder)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            templates = {}
            texts = []
            for host, page, template in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), batch["template"]):
                if host not in templates:
                    templates[host] = set(template.as_py() or ())
                texts.append(main_text(page or "", templates[host]))
            yield pa.record_batch([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    found = rows.join(spark.read.parquet(folder), "host", "left").select("id", "url", "html", "host", "template").mapInArrow(extract, f"id {id_type}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark, sf_dir: str) -> DataFrame:
    """Main texts of all `pages`."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
