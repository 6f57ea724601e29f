"""Main text of web pages through wrappers inferred from each host's pages.

A page is read as a stream of text blocks, each with the path of the elements around it. The
streams of one host are aligned one after the other into a wrapper, a regular expression without
unions over such blocks: equal neighbours become repeated groups, blocks that only one side has
become optional, and texts that differ become text slots. The wrapper tells which paths hold the
article. All text there is kept, also headings that all pages share.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import materialize, table_path

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:"[^"]*+"|'[^']*+')|[^>])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Class names that tell pages apart and not their layouts.
PAGE_NAME = re.compile(r"[0-9]|^(?:author|category|tag|term)-")

# Elements whose content is not text to read: those that hold no markup, and others.
RAW_TEXT = {"script", "style", "title", "textarea", "iframe"}
HIDDEN = RAW_TEXT | {"noscript", "template", "svg", "object", "select", "datalist", "option", "button"}
# Hidden elements that never hold one of their own kind.
UNNESTED = {"select", "datalist", "button"}
# Elements that stand inside a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements without content; the first two separate words.
VOID = set("br hr img input meta link area base col embed source track param".split())
# Elements that end an open paragraph or an open element of their own kind.
SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th"}

# Elements around text that is not the article's, and words in the classes, ids and roles of such.
OTHER_ELEMENTS = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
OTHER_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header login menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# What "related" names if it is not a part of the article, such as "related work".
RELATED = set("articles block box content entries entry item items links list news post posts products reading stories topics widget".split())
ARTICLE_ELEMENTS = {"article", "main"}
PAGE_ELEMENTS = {"html", "body"}
# Groups per host in which wrappers are aligned before the last step.
MERGE_GROUPS = (4096, 64)


@dataclass
class Slot:
    """One or more neighbouring blocks of a wrapper; ``text`` is None where pages differ."""

    path: str
    text: str | None
    chars: int
    pages: int = 1
    repeated: bool = False
    optional: bool = False


def _other_words(name: str) -> list[str]:
    """The words of a class, id or role that name something else than the article."""
    words = re.split(r"[^a-z0-9]+", name)
    related = RELATED.issuperset(w for w in words if w and w not in OTHER_NAMES)
    return [w for w in words if w in OTHER_NAMES and (w != "related" or related)]


def _step(element: str, attributes: str) -> str:
    """An element with its class names and roles, as far as pages of one layout share them.

    Of ids and of names that belong to a page, only the words that name something else than the
    article are kept.
    """
    names: list[str] = []
    for attribute, *values in ATTRIBUTE.findall(attributes):
        for name in "".join(values).lower().split():
            of_page = attribute.lower() == "id" or element in ARTICLE_ELEMENTS | PAGE_ELEMENTS or PAGE_NAME.search(name)
            names += _other_words(name) if of_page and name != "main" else [name]
    return ".".join([element, *names]).replace("/", "")


def _hidden_end(html: str, name: str, at: int) -> int:
    """End of the hidden element ``name`` whose content begins at ``at``.

    An element that stays open ends with the page if it holds no markup, else at the next tag, so
    that a forgotten end tag hides only a label. Nothing in there is read as markup but the element's own end tag, and in a script's comment
    the end tag of a script that stands inside the comment.
    """
    own_end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I)
    end = None if name == "option" else own_end.search(html, at)
    if name not in RAW_TEXT:
        again = name in UNNESTED and end and re.compile(rf"<{name}(?=[\s/>])", re.I).search(html, at, end.start())
        if not end or again:
            end = MARKUP.search(html, at)
            return end.start() if end else len(html)
    if not end:
        return len(html)
    comment = html.rfind("<!--", at, end.start()) if name == "script" else -1
    if comment >= 0 and "<script" in (inner := html[comment : end.start()].lower()) and "-->" not in inner:
        outer = own_end.search(html, end.end())
        if outer and html.find("-->", end.end(), outer.start()) >= 0:
            return outer.end()
    return end.end()


def text_blocks(html: str) -> Iterator[tuple[str, str]]:
    """Path and text of each visible block, in page order.

    Character references are decoded, and white space inside a block is one space. Missing end
    tags are tolerated, and so are pages that are cut off.
    """
    stack: list[tuple[str, str]] = []  # element and its step in the path
    pieces: list[str] = []
    at = 0
    while m := MARKUP.search(html, at):
        ends, name = m[1], (m[2] or "").lower()
        pieces.append(html[at : m.start()])
        at = m.end()
        if not name or name in INLINE:
            continue
        if name in VOID:
            pieces.append(" ")
            continue
        if name in HIDDEN:
            if not ends and not m[3].endswith("/"):
                at = _hidden_end(html, name, at)
            continue
        if text := " ".join(unescape("".join(pieces)).split()):
            yield "/".join(step for _, step in stack), text
        pieces = []
        if ends:
            opened = [i for i, (n, _) in enumerate(stack) if n == name]
            if opened:
                del stack[opened[-1] :]
            continue
        if stack and (stack[-1][0] == "p" or stack[-1][0] == name and name in SELF_ENDING):
            stack.pop()
        stack.append((name, _step(name, m[3])))
    pieces.append(html[at:])
    if text := " ".join(unescape("".join(pieces)).split()):
        yield "/".join(step for _, step in stack), text


def page_wrapper(blocks: list[tuple[str, str]]) -> list[Slot]:
    """The wrapper of one page: neighbours with the same path are a repeated group."""
    slots: list[Slot] = []
    for path, text in blocks:
        if slots and slots[-1].path == path:
            slots[-1].repeated, slots[-1].text = True, None
            slots[-1].chars += len(text)
        else:
            slots.append(Slot(path, text, len(text)))
    folded: list[Slot] = []
    for slot in slots:  # an alternation of two paths is one group of each
        if len(folded) >= 2 and folded[-2].path == slot.path and [s.path for s in folded[-4:-2]] == [s.path for s in folded[-2:]]:
            folded[-2], slot = folded[-1], _join(folded[-2], slot)
            slot.repeated = True
            folded.pop()
        folded.append(slot)
    return folded


def _join(a: Slot, b: Slot) -> Slot:
    text = a.text if a.text == b.text else None
    return Slot(a.path, text, a.chars + b.chars, a.pages + b.pages, a.repeated or b.repeated, a.optional or b.optional)


def align(a: list[Slot], b: list[Slot]) -> list[Slot]:
    """The wrapper that matches what either wrapper matches.

    A block of ``b`` that stands elsewhere in ``a`` makes the slot there a repeated one. So only
    new paths add slots, and a wrapper grows with the layouts it has seen and not with the pages.
    """
    merged: list[Slot] = []
    known = {s.path for s in a}
    moved: list[Slot] = []
    for kind, i, j, k, n in SequenceMatcher(None, [s.path for s in a], [s.path for s in b], autojunk=False).get_opcodes():
        if kind == "equal":
            merged += [_join(x, y) for x, y in zip(a[i:j], b[k:n], strict=True)]
        else:
            moved += [s for s in b[k:n] if s.path in known]
            merged += [Slot(**asdict(s) | {"optional": True}) for s in a[i:j] + [s for s in b[k:n] if s.path not in known]]
    places = {s.path: s for s in merged}
    for slot in moved:
        place = places[slot.path]
        place.text, place.repeated = None, True
        place.chars += slot.chars
    return merged


def _names_other(step: str, in_article: bool = False) -> bool:
    """Whether an element is named as something else than the article; an article's header is not."""
    element, *names = step.split(".")
    if element in PAGE_ELEMENTS:
        return False
    words = {element} & OTHER_ELEMENTS | {w for n in names for w in _other_words(n)}
    return bool(words - {"header"} if in_article else words)


def _is_other(path: str, frames: set[str]) -> bool:
    """Whether an element on the path that is not one of ``frames`` is named as something else."""
    inside = False
    steps = path.split("/")
    for i, step in enumerate(steps, 1):
        inside |= step.split(".")[0] in ARTICLE_ELEMENTS
        if _names_other(step, inside) and "/".join(steps[:i]) not in frames:
            return True
    return False


def _frames(chars: dict[str, int]) -> set[str]:
    """Elements that hold the article, so that their names tell about the page's layout only.

    ``chars`` has the characters at each path. Such an element has most of the page's text or an
    article element, and outside of it is little that could be the article instead.
    """
    below: dict[str, int] = {}
    articles: dict[str, int] = {}
    for path, n in chars.items():
        steps = path.split("/")
        article = next((i for i, s in enumerate(steps) if s.split(".")[0] in ARTICLE_ELEMENTS), 0)
        for i, step in enumerate(steps, 1):
            if _names_other(step) and step.split(".")[0] not in OTHER_ELEMENTS - {"form"}:
                element = "/".join(steps[:i])
                below[element] = below.get(element, 0) + n
                articles[element] = articles.get(element, 0) + n * (i <= article)
    frames: set[str] = set()
    half = sum(chars.values()) / 2
    for element in sorted(below, key=lambda e: e.count("/")):
        if below[element] > half or articles[element]:
            plain = {p: n for p, n in chars.items() if not _is_other(p, frames)}
            rest = sum(plain.values())
            if below[element] > max(half, 10 * rest) or articles[element] > rest and not any(map(_in_article, plain)):
                frames.add(element)
    return frames


def _in_article(path: str) -> bool:
    return any(step.split(".")[0] in ARTICLE_ELEMENTS or step.endswith(".main") for step in path.split("/"))


def _own_chars(wrapper: list[Slot], paths: Collection[str]) -> dict[str, int]:
    """Characters at ``paths`` without the texts that all pages share; empty if the pages are copies."""
    slots = [s for s in wrapper if s.path in paths]
    pages = max((s.pages for s in wrapper), default=0)
    if not any(s.text is None and s.pages == pages and not s.repeated for s in slots):
        return {}
    chars: dict[str, int] = {}
    for slot in slots:
        if slot.text is None or slot.pages < pages:
            chars[slot.path] = chars.get(slot.path, 0) + slot.chars
    return chars


def _densest(own: dict[str, int]) -> list[str]:
    """Steps to the deepest element that holds most of the characters ``own``."""
    root: list[str] = []
    while True:
        below: dict[str, int] = {}
        for path, n in own.items():
            steps = path.split("/")
            if steps[: len(root)] == root and len(steps) > len(root) + 1:
                below[steps[len(root)]] = below.get(steps[len(root)], 0) + n
        best = max(below, key=below.get, default=None)
        if best is None or below[best] <= 0.6 * sum(own.values()):
            return root
        root.append(best)


def article_paths(wrapper: list[Slot]) -> set[str]:
    """Paths that hold the article.

    Those below the deepest element that holds most of the text that is not named as something else,
    where texts that all pages share count only if no others are there. If there are article or main
    elements, it is those instead, unless they hold less than half as much, as teasers do.
    """
    chars: dict[str, int] = {}
    for slot in wrapper:
        chars[slot.path] = chars.get(slot.path, 0) + slot.chars
    frames = _frames(chars)
    chars = {p: n for p, n in chars.items() if not _is_other(p, frames)}
    inside = {p for p in chars if _in_article(p)}
    outside = chars.keys() - inside
    own = _own_chars(wrapper, outside) or {p: chars[p] for p in outside}
    root = _densest(own)
    region = {p for p in outside if p.split("/")[: len(root)] == root}
    if inside and 2 * sum(chars[p] for p in inside) >= sum(own.get(p, 0) for p in region):
        return inside
    return region


def main_text(html: str, paths: set[str]) -> str:
    """The blocks at the article's ``paths`` joined by empty lines.

    A page that has nothing at the places of its host's articles is read by itself.
    """
    blocks = list(text_blocks(html))
    if not any(path in paths for path, _ in blocks):
        paths = article_paths(page_wrapper(blocks))
    return "\n\n".join(text for path, text in blocks if path in paths)


def host(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _dump(wrapper: list[Slot]) -> str:
    return json.dumps([asdict(s) for s in wrapper])


def _load(wrapper: str) -> list[Slot]:
    return [Slot(**s) for s in json.loads(wrapper)]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` of ``pages`` (``host``, ``html``), the wrapper as JSON.

    Tasks align the pages they read first. What they have of a host is then aligned in groups, and
    the groups' wrappers again, so that no task gets all of a host with most of the pages.
    """

    def by_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            wrappers: dict[str, list[Slot]] = {}
            for name, html in zip(batch["host"], batch["html"], strict=True):
                own = page_wrapper(list(text_blocks(html or "")))
                wrappers[name] = align(wrappers[name], own) if name in wrappers else own
            yield pd.DataFrame({"host": list(wrappers), "wrapper": [_dump(w) for w in wrappers.values()]})

    def by_host(part: pd.DataFrame) -> pd.DataFrame:
        first, *rest = (_load(w) for w in sorted(part["wrapper"]))
        for wrapper in rest:
            first = align(first, wrapper)
        return pd.DataFrame({"host": part["host"].iloc[:1], "wrapper": [_dump(first)]})

    schema = "host string, wrapper string"
    wrappers = pages.select("host", "html").mapInPandas(by_batch, schema)
    for groups in MERGE_GROUPS:
        salted = wrappers.withColumn("salt", F.spark_partition_id() % groups)
        wrappers = salted.groupBy("host", "salt").applyInPandas(by_host, schema)
    return wrappers.groupBy("host").applyInPandas(by_host, schema)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each row's whole page.

    A null or empty page has an empty text. Pages without a host share one wrapper, repeated
    rows stay, an empty table gives an empty one, and other columns of ``pages`` are not read.
    """
    hosted = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    wrappers = materialize(infer_wrappers(hosted), "wrappers")

    @F.pandas_udf("string")
    def extract(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        known = {w: article_paths(_load(w)) for w in wrapper.unique()}
        return pd.Series([main_text(h or "", known[w]) for h, w in zip(html, wrapper, strict=True)], dtype=object)

    return hosted.join(wrappers, "host").select("page_id", "url", extract("html", "wrapper").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    texts = extract_main_text(spark.read.parquet(table_path(tables_dir, "pages")))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
