"""Main text of web pages, by agreement among the pages of a host.

Each page's containers are scored by the prose that they hold, and the page
votes for the path of its best one. A path is the tags from the root with their
classes, less digits, so pages made from one template agree. Spark counts the
votes of each host, and every page is read again at its host's winning path.
Menus, notices, forms and reader comments are left out wherever they stand.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import map_texts
from quarry.session import ship_by_value
from quarry.sources.tables import read_table

ship_by_value(__name__)

# Elements whose text belongs to the line around them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rt rtc s "
                   "samp small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold lines of text rather than parts of a page.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th tr caption figcaption summary".split())
# Elements that never hold article text.
ASIDE = frozenset("head nav header footer aside form button select option datalist noscript iframe object canvas svg "
                  "dialog menu audio video".split())
# Words in the class, id or role of parts that are not the article.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promoted promotion recommended related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = frozenset("html body main article".split())

TOKEN = re.compile(r"""(?isx)
    <!--.*?(?:-->|\Z)
  | <(script|style|template|textarea|title|xmp)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)
  | <(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
  | <(/?)([a-z][^\s/>]*+)([^>]*+)>
  | <[!?/][^>]*+>""")
NAMES = re.compile(r"""(?i)\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
HIDDEN = re.compile(r"""(?i)(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""")

# Share of a container's prose that one part of it must hold to be the better choice.
MOST = 0.7
# Hosts sent to all tasks at most; beyond it their paths are joined by a shuffle.
BROADCAST_HOSTS = 200_000


# First words of class names that say what a container has or lacks.
AROUND = {"has", "with", "no", "without"}


@dataclass
class Page:
    """Containers in page order with their parent and path, and the blocks of
    text: container, text, and characters of it in links."""
    parents: list[int] = field(default_factory=lambda: [-1])
    paths: list[str] = field(default_factory=lambda: [""])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def container_name(tag: str, names: list[tuple[str, str]]) -> str:
    """A tag with its classes, less digits, in order."""
    classes = sorted({re.sub(r"\d+", "", c) for kind, value in names if kind == "class" for c in value.lower().split()})
    return ".".join([tag, *filter(None, classes)])


def is_aside(tag: str, names: list[tuple[str, str]]) -> bool:
    if tag in ASIDE:
        return True
    words = [re.split(r"[^a-z]+", name) for _, value in names for name in value.lower().split()]
    # "has-sidebar" is said of what lies around one.
    return tag not in ARTICLE and any(w in ASIDE_WORDS for own in words if own[0] not in AROUND for w in own)


def read_page(source: str) -> Page:
    """The containers and blocks of a page. Broken markup is read as far as it
    goes: an end tag closes what is open inside it, and one without a start is
    passed over."""
    page = Page()
    open_tags: list[tuple[str, int, bool]] = []  # tag, container, whether its text is left out
    here, left_out, links = 0, False, 0
    parts: list[str] = []
    linked: list[str] = []

    def end_block() -> None:
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                page.blocks.append((here, text, len("".join(linked))))
            parts.clear()
            linked.clear()

    def close(depth: int) -> None:
        nonlocal here, left_out
        _, here, left_out = open_tags[depth]
        del open_tags[depth:]

    at = 0
    for m in TOKEN.finditer(source):
        if m.start() > at and not left_out:
            text = html.unescape(source[at:m.start()])
            parts.append(text)
            if links > 0:
                linked.append(text)
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        ends, attributes = (m[2] or m[5]) == "/", m[4] or m[7] or ""
        if tag == "a":
            links = 0 if ends else 1
        if tag == "br" and not left_out:
            parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                end_block()
            continue
        if ends:
            depth = next((d for d in range(len(open_tags) - 1, -1, -1) if open_tags[d][0] == tag), None)
            if depth is not None:
                if tag not in INLINE:
                    end_block()
                close(depth)
            elif tag == "p":
                end_block()
            continue
        names = [(k.lower(), a or b or c) for k, a, b, c in NAMES.findall(attributes)] if attributes else []
        aside = is_aside(tag, names) or bool(attributes and tag not in ARTICLE and HIDDEN.search(attributes))
        if tag in INLINE:
            if aside and not attributes.endswith("/"):
                open_tags.append((tag, here, left_out))
                left_out = True
            continue
        end_block()
        if tag == "body":
            here, left_out = (open_tags[1][1], False) if len(open_tags) > 1 else (here, False)
            del open_tags[1:]
        elif open_tags and tag in LINES and open_tags[-1][0] in ("p", *[tag] * (tag != "blockquote")):
            close(len(open_tags) - 1)
        elif open_tags and open_tags[-1][0] == "p":
            close(len(open_tags) - 1)
        open_tags.append((tag, here, left_out))
        left_out = left_out or aside
        if tag not in LINES and not left_out:
            page.parents.append(here)
            page.paths.append(f"{page.paths[here]}/{container_name(tag, names)}")
            here = len(page.paths) - 1
    if not left_out:
        parts.append(html.unescape(source[at:]))
    end_block()
    return page


def best_container(page: Page) -> int:
    """The container of the page's article. The smallest one that holds most of the
    prose is looked for first: text outside links counts, text in links counts
    against. Headlines, leads and text around a list often stand beside it, so the
    outermost container around it with prose of its own is taken, but none
    outside an article or main element."""
    score = [0] * len(page.paths)
    for container, text, linked in page.blocks:
        score[container] += len(text) - 2 * linked
    for n in range(len(score) - 1, 0, -1):
        score[page.parents[n]] += max(0, score[n])
    best, n = 0, 0
    while True:
        inside = [c for c in range(n + 1, len(score)) if page.parents[c] == n]
        n = max(inside, key=lambda c: (score[c], -c), default=0)
        if not n or score[n] <= 0 or score[n] < MOST * score[best]:
            break
        best = n
    with_prose = {container for container, text, linked in page.blocks if len(text) > 2 * linked}
    n = best
    while n and not is_article(page, n):
        n = page.parents[n]
        if n in with_prose or (is_article(page, n) and score[n] > score[best]):
            best = n
    return best


def is_article(page: Page, n: int) -> bool:
    """Whether a container is an article or main element."""
    return n > 0 and page.paths[n][len(page.paths[page.parents[n]]) + 1:].split(".")[0] in ("article", "main")


def voted_path(source: str) -> str:
    """The path of a page's best container."""
    page = read_page(source)
    return page.paths[best_container(page)]


def text_at(source: str, path: str) -> str:
    """Blocks of text inside the containers with a path, in page order; of the
    page's own best container if it has none with that path."""
    page = read_page(source)
    inside = [False] * len(page.paths)
    best = -1 if path in page.paths else best_container(page)
    for n, own in enumerate(page.paths):
        inside[n] = n == best or (best < 0 and own == path) or (n > 0 and inside[page.parents[n]])
    return "\n\n".join(text for container, text, _ in page.blocks if inside[container])


def host_paths(pages: DataFrame, source: str = "html") -> DataFrame:
    """The container path with most votes of each ``host``, ties to the first in
    order of text."""
    def start():
        return lambda sources: [(voted_path(s),) for s in sources]

    votes = map_texts(pages.select("host", source), source, ("host",), "path string", start)
    counted = votes.groupBy("host", "path").count()
    order = Window.partitionBy("host").orderBy(F.desc("count"), "path")
    return counted.withColumn("place", F.row_number().over(order)).where("place = 1").select("host", "path")


def extract_texts(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), url: str = "url",
                  source: str = "html") -> DataFrame:
    """Columns ``keep`` of each page and its main ``text``. Pages without a
    readable host vote together; a null or empty page has an empty text."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)", 1))
    pages = pages.select(*dict.fromkeys([*keep, source]), host.alias("host"))
    paths = host_paths(pages, source).persist()
    few = paths.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS
    found = pages.join(F.broadcast(paths) if few else paths, "host", "left")
    # The path goes before the page, on a line of its own.
    found = found.withColumn("page_at_path", F.concat("path", F.lit("\n"), F.coalesce(source, F.lit(""))))

    def start():
        def extract(page: str) -> tuple[str]:
            path, _, rest = page.partition("\n")
            return (text_at(rest, path),)

        return lambda sources: [extract(s) for s in sources]

    return map_texts(found, "page_at_path", keep, "text string", start)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page with its length."""
    return extract_texts(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
