"""Main text of web pages.

Pages are cleaned by what their host repeats: the token streams of a host's pages are sorted by
suffix, and a run of tokens that begins suffixes of distinct pages is boilerplate. What it covers
is removed. Markup then checks what is left: where most of it is a marked article, the article alone is
the text. An article that outweighs its page from the start is not compared, since related articles
share passages that belong to each of them.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.selection import select_ids, stored
from intakeflow.llm.text import MULTIPLIER, mix, word_hashes

#: A run of so many tokens that distinct pages of a host share is boilerplate; so is a shorter block that they share whole.
LONG_RUN = 8

PART = re.compile(
    r"""<!--.*?(?:-->|\Z)
      |<(?P<raw>script|style|textarea|title|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)
      |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?>=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>
      |<[!?][^>]*>
      |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
#: Elements that stay within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text, and those that don't outside an article.
ASIDE, OUTSIDE = set("nav footer aside form button dialog menu head noscript template svg object math select".split()), {"header"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag authors may leave out: the ones that a new one ends, and what it doesn't look beyond.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
OPEN_ENDED = {"p", *ENDED_BY}
#: Elements that are a piece of running text.
PROSE = {"p", "li", "dt", "dd", "td", "th", "blockquote", "pre", "figcaption", *(f"h{k}" for k in range(1, 7))}
MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Words in a class, id or role that tell of adverts, sign-ups and readers' comments.
FOREIGN = r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|newsletter|subscribe|signup|comments?|comment-\w+|disqus|replies"
#: These and further ones that tell of notices, menus, sidebars and the like. An article's own text may be called a notice or an alert.
NOISE = re.compile(
    rf"(?<![a-z])(?:{FOREIGN}|banner|notices?|alert|popup|modal|overlay"
    r"|nav\w*|menus?|breadcrumbs?|pagination|pager|sidebar|side-bar|complementary|contentinfo|footer|masthead|site-header|page-header|share|sharing|social|related|recommended|widget|search)(?![a-z])",
    re.I,
)
FOREIGN = re.compile(rf"(?<![a-z])(?:{FOREIGN})(?![a-z])", re.I)


class Element:
    """An open element: whether it marks an article, holds no main text, has had an end, and has had another element begin in it."""

    def __init__(self, tag: str, article: bool, noise: bool):
        self.tag, self.article, self.noise = tag, article, noise
        self.ended = tag in OPEN_ENDED
        self.parted = False


def parts(page: str) -> list[tuple[str, bool]]:
    """The text blocks of a page in order, and whether each lies in a marked article.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left out
    as far as the markup tells. If one of these is never closed, only its own first text goes.
    """
    found: list[tuple[str, bool, list[tuple[Element, bool]]]] = []
    words: list[str] = []
    stack: list[Element] = []

    def close():
        if line := " ".join("".join(words).split()):
            found.append((line, any(e.article for e in stack), [(e, e.parted) for e in stack if e.noise]))
        words.clear()

    def end(tags: set[str], within: set[str]) -> None:
        """Ends the innermost of some elements and all in it, unless it lies outside of ``within``."""
        for k in range(len(stack) - 1, -1, -1):
            if stack[k].tag in tags:
                stack[k].ended = True
                del stack[k:]
                return
            if stack[k].tag in within:
                return

    for part in PART.finditer(page):
        if (text := part["text"]) is not None:
            words.append(text)
            continue
        if not part["tag"]:
            continue
        tag = part["tag"].lower()
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            continue
        close()
        if part["end"]:
            end({tag}, set())
            continue
        if tag in VOID:
            continue
        if stack and stack[-1].tag == "p":
            stack.pop()
        if tag in ENDED_BY:
            end(*ENDED_BY[tag])
        for element in stack:
            element.parted = True
        marks = " ".join(m[1] for m in MARK.finditer(part["more"])) if "=" in part["more"] else ""
        inside = any(e.article for e in stack)
        telling = FOREIGN if inside and tag in PROSE else NOISE
        noise = tag in ASIDE or (tag in OUTSIDE and not inside) or (tag not in ("html", "body", "article", "main") and bool(marks and telling.search(marks)))
        stack.append(Element(tag, tag in ("article", "main") or bool(re.search(r"\brole\s*=\s*[\"']?main\b", part["more"], re.I)), noise))
    close()
    kept = [(html.unescape(line), article) for line, article, around in found if not any(e.ended or not parted for e, parted in around)]
    kept = [(" ".join(line.split()), article) for line, article in kept]
    return [(line, article) for line, article in kept if line]


def has_article(found: list[tuple[str, bool]]) -> bool:
    """Whether marked articles are what a page is about. One with less than half as much text as the rest of the page is a teaser."""
    own, other = (sum(len(line) for line, article in found if article == kind) for kind in (True, False))
    return own > 0 and 2 * own >= other


def blocks(page: str) -> tuple[list[str], bool]:
    """The text blocks of a page in order as far as its own markup tells, and whether they come from a marked article."""
    found = parts(page)
    marked = has_article(found)
    return [line for line, article in found if article or not marked], marked


def extract(pages: DataFrame) -> DataFrame:
    """All blocks of pages, which of them lie in an article, and whether that outweighs the page: (page_id, url, marked, blocks, inside)."""

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                some = batch.slice(start, 500)
                found = [parts(page or "") for page in some.column(2).to_pylist()]
                lines, inside = (pa.array([[x[k] for x in page] for page in found], pa.list_(kind)) for k, kind in enumerate((pa.string(), pa.bool_())))
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), pa.array(map(has_article, found), pa.bool_()), lines, inside], ["page_id", "url", "marked", "blocks", "inside"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, marked boolean, blocks array<string>, inside array<boolean>")


def suffix_marks(lines: list[str]) -> np.ndarray:
    """A hash of the first tokens of every suffix of a page's token stream.

    Suffixes near the end of a block are cut there, and only the one that is the whole of a
    shorter block has a mark; the others are 0.
    """
    found = []
    for line in lines:
        words = word_hashes(np.frombuffer(line.encode(), np.uint8))
        size = min(LONG_RUN, len(words))
        marks = np.full(len(words), size, np.uint64)
        for k in range(size):
            marks[: len(words) - size + 1] = mix(marks[: len(words) - size + 1] * MULTIPLIER + words[k : len(words) - size + 1 + k])
        marks[len(words) - size + 1 :] = 0
        found.append(marks)
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def uncovered(lines: list[str], starts: list[int]) -> list[str]:
    """What is left of each of a page's blocks without the runs that begin at the given tokens."""
    kept, before = [], 0
    for line in lines:
        words = line.split()
        own = {k + i for k in starts if before <= k < before + len(words) for i in range(LONG_RUN)}
        kept.append(" ".join(w for i, w in enumerate(words, before) if i not in own))
        before += len(words)
    return kept


def remaining_text(lines: list[str], inside: list[bool], marked: bool, starts: list[int]) -> str:
    """A page's text without the runs that begin at the given tokens of its compared blocks; only its article, if that outweighs the rest."""
    left = iter(uncovered([line for line, article in zip(lines, inside, strict=True) if not (marked and article)], starts))
    found = [(line if marked and article else next(left), article) for line, article in zip(lines, inside, strict=True)]
    only = has_article(found)
    return "\n".join(line for line, article in found if line and (article or not only))


def without_boilerplate(found: DataFrame) -> DataFrame:
    """The text of pages (see ``extract``) without the long runs of tokens that other pages of their host have too.

    Suffixes are grouped by host and first tokens, which puts equal beginnings side by side as a
    suffix array does, without a host's pages having to meet in one task. Pages of a host whose
    blocks are all equal count as one page, so copies of a page keep their text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "*", host.alias("host"), F.xxhash64("blocks").alias("page")))

    @F.arrow_udf("array<long>")
    def marks(lines: pa.Array) -> pa.Array:
        return pa.array([suffix_marks(x) for x in lines.to_pylist()], pa.list_(pa.int64()))

    @F.arrow_udf("string")
    def rest(*columns: pa.Array) -> pa.Array:
        return pa.array([remaining_text(x, y, m, z or []) for x, y, m, z in zip(*(c.to_pylist() for c in columns), strict=True)], pa.string())

    compared = F.when(F.col("marked"), F.filter("blocks", lambda _, k: ~F.get("inside", k))).otherwise(F.col("blocks"))
    suffixes = found.select("row", "host", "page", F.posexplode(marks(compared)).alias("start", "mark")).filter("mark <> 0")
    shared = suffixes.groupBy("host", "mark").agg(F.min("page").alias("low"), F.max("page").alias("high")).filter("low < high").select("host", "mark").checkpoint()
    covered = suffixes.join(shared, ["host", "mark"]).groupBy("row").agg(F.collect_list("start").alias("starts")).checkpoint()
    # Only pages that hold repeats are joined; the text of the others stays where it is.
    clean, other = (select_ids(found, covered.select("row"), drop=drop, key="row") for drop in (True, False))
    return other.join(covered, "row").unionByName(clean, allowMissingColumns=True).select("page_id", "url", rest("blocks", "inside", "marked", "starts").alias("text"))


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    Character references are decoded, white space within a block becomes one space, and blocks
    are joined by line ends. A page without main text, or whose html is null or empty, has an
    empty text. Each row is a page of its own, also one that is repeated; further columns are left out.
    """
    return without_boilerplate(extract(pages)).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))
