"""Main text of web pages: nearest-URL page differencing with the page's own markup.

Pages are sorted by host and URL path, so that a page's neighbour is the one with the nearest
URL, most likely built from the same template. The text lines of the two are aligned by longest
common subsequence, and the lines that they share are template text and deleted.

Differencing alone would also delete what two articles have in common, such as a quoted
passage or a copied story, and would keep menus and adverts that change from page to page.
Lines are therefore judged by their markup first: lines inside the article element are kept,
lines inside navigation, headers, footers, asides, forms and elements named as adverts, notices
or comments are dropped, and on a page with an article so is everything around it. Differencing
decides the lines that the markup leaves open, those of pages without an article element.

A line is a block's text with character references decoded and white space turned into single
spaces. Null, empty and textless pages have an empty text. A page without a neighbour on its
host loses no line; pages equal in URL are ordered by id.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.corpus import read_corpus

KEPT, OPEN = "+", "?"
# A comment, a tag (its slash, name and attributes), a declaration, or text. Quotes only count after an equals sign.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[!?][^>]*+>|[^<]++|<""",
                    re.DOTALL)
_RAW = frozenset("script style noscript template textarea svg iframe object math".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main nav ol option p pre section summary
    table tbody td tfoot th thead title tr ul""".split())
_BOILERPLATE = frozenset("nav header footer aside form button select dialog head menu".split())
# Elements that hold the page or its article: their names describe the page, not a part to leave out.
_WHOLE = frozenset("html body main article".split())
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'][^\s]*))""", re.IGNORECASE)
_BOILERPLATE_NAME = re.compile(r"""ads?|advert.*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav.*|
    newsletter|notice|popup|promo.*|related|share|sidebar|social|sponsor.*|subscribe""", re.IGNORECASE | re.VERBOSE)
# Words that make a name say how a page is set up, as in ``no-sidebar`` or ``comments-open``.
_STATES = frozenset("no not has with without open closed on off enabled disabled".split())
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)


def _named_boilerplate(attributes: str) -> bool:
    """Whether a class, id or role is called after something that does not belong to an article."""
    for values in _NAMES.findall(attributes):
        for name in "".join(values).split():
            words = re.split("[-_:]+", name.lower())
            if _STATES.isdisjoint(words) and any(map(_BOILERPLATE_NAME.fullmatch, words)):
                return True
    return False


def page_lines(page: str | None) -> list[str]:
    """The page's text lines in order, each led by its mark: ``+`` kept for certain, ``?`` left open."""
    page = page or ""
    lines: list[tuple[bool, str]] = []
    words: list[str] = []
    stack: list[tuple[str, bool]] = []  # open elements, and whether they began boilerplate
    still_open: Counter[str] = Counter()
    last_end = page.rfind(">")
    dropped = articles = at = 0
    found_article = False

    def close_line() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text and not dropped:
            lines.append((articles > 0, text))

    while at < len(page):
        if at > last_end and page[at] == "<" and page[at + 1:at + 2].strip(" \t\n=<0123456789"):
            break  # a tag that never ends
        token = _TOKEN.match(page, at)
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            if not token[0].startswith(("<!", "<?")):
                words.append(token[0])
            continue
        if name in _BLOCKS:
            close_line()
        if token[1]:
            if still_open[name]:
                while True:
                    open_name, began = stack.pop()
                    still_open[open_name] -= 1
                    dropped -= began
                    articles -= open_name in ("article", "main")
                    if open_name == name:
                        break
        elif name in _RAW:
            end = re.compile(f"</{re.escape(name)}[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not token[3].endswith("/"):
            began = name not in _WHOLE and bool(
                name in _BOILERPLATE or _named_boilerplate(token[3]) or _HIDDEN.search(token[3]))
            stack.append((name, began))
            still_open[name] += 1
            dropped += began
            if name in ("article", "main"):
                articles += 1
                found_article = True
    close_line()
    if found_article:
        return [KEPT + text for inside, text in lines if inside]
    return [OPEN + text for _, text in lines]


def shared_lines(left: list[str], right: list[str]) -> set[int]:
    """Positions in ``left`` of a longest common subsequence of both.

    Equal ends are matched first. Of the rest only lines that occur in both can be shared, and
    a row of the alignment table is one big integer with a bit for each line of ``left``.
    """
    start = 0
    while start < min(len(left), len(right)) and left[start] == right[start]:
        start += 1
    end = 0
    while end < min(len(left), len(right)) - start and left[-1 - end] == right[-1 - end]:
        end += 1
    found = set(range(start)) | set(range(len(left) - end, len(left)))
    common = set(left[start:len(left) - end]) & set(right[start:len(right) - end])
    a = [i for i in range(start, len(left) - end) if left[i] in common]
    b = [line for line in right[start:len(right) - end] if line in common]
    where: dict[str, int] = {}
    for bit, i in enumerate(a):
        where[left[i]] = where.get(left[i], 0) | 1 << bit
    full = (1 << len(a)) - 1
    rows = [full]  # a zero bit: the subsequence grows at this line
    for line in b:
        row, hits = rows[-1], where[line]
        rows.append(((row + (row & hits)) | (row & ~hits)) & full)
    bit, row = len(a) - 1, len(b)
    while bit >= 0 and row > 0:
        if rows[row] >> bit & 1:
            bit -= 1
        elif not rows[row - 1] >> bit & 1:
            row -= 1
        else:
            found.add(a[bit])
            bit, row = bit - 1, row - 1
    return found


def difference(lines: list[str], neighbour: list[str]) -> str:
    """The page's text without the open lines that it shares with its neighbour."""
    template = shared_lines(lines, neighbour) if any(line[0] == OPEN for line in lines) else set()
    return "\n".join(line[1:] for i, line in enumerate(lines) if line[0] == KEPT or i not in template)


def main_text(pages: DataFrame, key: str, url: str, page: str) -> DataFrame:
    """Columns key, url and ``text`` of every page."""
    parsed = F.arrow_udf(lambda column: pa.array([page_lines(p) for p in column.to_pylist()], pa.list_(pa.string())),
                         "array<string>")
    address = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)([^?#]*)", 0)
    host = F.lower(F.regexp_extract(address, "//([^/]*)", 1))
    path = F.regexp_extract(address, "//[^/]*(.*)$", 1)
    near = (pages.select(F.col(key).alias("key"), F.col(url).alias("url"), parsed(F.col(page)).alias("lines"),
                         host.alias("host"), path.alias("path"))
            .repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares each page with the one before it; a host's first page in a partition with the one after."""
        def result(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r["key"] for r, _ in rows], pa.int64()),
                                               pa.array([r["url"] for r, _ in rows], pa.string()),
                                               pa.array([t for _, t in rows], pa.string())], ["key", "url", "text"])

        before = None
        alone = False
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                same_host = before is not None and before["host"] == row["host"]
                if alone:
                    done.append((before, difference(before["lines"], row["lines"] if same_host else [])))
                alone = not same_host
                if same_host:
                    done.append((row, difference(row["lines"], before["lines"])))
                before = row
            yield result(done)
        if alone:
            yield result([(before, difference(before["lines"], []))])

    return near.mapInArrow(compare, "key long, url string, text string").select(
        F.col("key").alias(key), F.col("url").alias(url), "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_corpus(spark, data_dir, "pages", "page_id", "url", "html")
    return main_text(pages, "page_id", "url", "html").withColumn("n_chars", F.char_length("text").cast("long"))
