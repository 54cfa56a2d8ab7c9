"""Extract the main text of web pages with one style tree per site.

The pages of a host are merged into a tree of styled branches: a path of element names
and classes. A branch matters when pages use it differently. Its importance combines two
entropies over the pages that have it, both scaled to 0..1: that of its presentation, the
sequence of elements that hold its text, and the mean one of its text blocks. A branch that says
nearly the same everywhere, such as an unmarked menu with the page's title in it, scores near 0 and is
removed from each page. A branch above others would only go when all of them do, so each
is judged by its own text. Copies of a page count once, and a branch with most of a page's text stays on it. Branches whose markup names them as menus, notices, adverts and the like are
removed whatever they say.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise

MIN_IMPORTANCE = 0.2
# Weight of the text blocks where all pages present a branch alike; each further presentation lowers it by this factor.
ATTENUATION = 0.9
# A branch with more than this share of a page's remaining text is its content: inside an article, and elsewhere.
MOST_OF_ARTICLE, MOST_OF_BODY = 0.5, 0.75

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?:\s(?:\"[^\"]*\"|'[^']*'|[^'\">/]|/(?!>))*+)?/>"
    r"|<(script|style|noscript|template|textarea|select|button|svg|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?][^>]*>", re.I | re.S)
LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
CONTAINERS = {"body", "article", "main", "div", "section", "nav", "header", "footer", "aside", "form", "ul", "ol",
              "dl", "table", "figure", "details", "dialog", "menu", "fieldset"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "blockquote", "pre",
                       "address", "hr", "figcaption", "summary", "caption", "option", "legend"}
REMOVED = {"nav", "footer", "aside", "form", "dialog", "menu"}
_TERM = (r"(?:nav|navbar|navigation|menu|site-?header|masthead|footer|sidebar|ads?|adverts?|advertisement|banner|cookies?"
         r"|consent|notice|alert|promo|sponsor|sponsored|comments?|discussion|replies|share|social|related|breadcrumbs?"
         r"|disqus|newsletter|subscribe|popup|modal|widget|pagination|login|signup|search|contentinfo|complementary)")
# A whole class name, id or role. Names such as no-sidebar, has-comments or elementor-widget tell of layout, not of noise.
NOISE = re.compile(rf"(?:(?:site|page|post|main|top|bottom|left|right|primary|secondary|user|reader)[_-]+)*{_TERM}"
                   rf"(?:[_-]+(?:{_TERM}|bar|box|area|list|links|buttons|posts|message|form|section|thread|slot|unit|block|container"
                   rf"|wrapper|wrap|inner|left|right|top|bottom|info|warning|success|danger|error|\d\w*))*", re.I)


class _Element:
    """An open container: its name, its styled name, and whether its markup names it as noise."""

    def __init__(self, name: str, styled: str, noise: bool):
        self.name, self.styled, self.noise = name, styled, noise


def _keep_articles(holders: list[tuple[_Element, ...]]) -> None:
    """Unmark what holds the articles, unless another article stands free: then the marked ones are comments or teasers."""
    if all(any(e.noise for e in above) for above in holders):
        for e in (e for above in holders for e in above):
            e.noise = False


def page_blocks(source: str) -> list[tuple[str, str, bool, bool, str]]:
    """Text blocks in page order: branch path, element in it, inside the article, named as noise, text."""
    blocks, stack, parts, articles, mains = [], [], [], [], []
    element, noisy_block, place = "", False, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            inside = max((k for k, e in enumerate(stack) if e.name in ("article", "main")), default=-1)
            branch = "/".join(e.styled for e in stack[inside + 1:] if e.name != "body")
            blocks.append((branch, element, inside >= 0, noisy_block, tuple(stack), text))

    for m in TOKEN.finditer(source):
        parts.append(source[place:m.start()])
        place = m.end()
        name = (m[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS:
            continue
        flush()
        element, noisy_block = "", False
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k].name == name), None)
            if depth is not None:
                del stack[depth:]
            continue
        label = " ".join(filter(None, (x for found in LABEL.findall(m[4]) for x in found)))
        noise = name in REMOVED or any(map(NOISE.fullmatch, label.split()))
        if name in CONTAINERS:
            in_main = any(e.name == "main" for e in stack)
            in_article = in_main or any(e.name == "article" for e in stack)
            noise = noise or (name == "header" and not in_article)
            if name in ("body", "main"):
                for e in stack:
                    e.noise = False
            elif name == "article":
                (mains if in_main else articles).append(tuple(stack))
            stack.append(_Element(name, re.sub(r"\d+", "0", f"{name}.{label}" if label else name),
                                  noise and name not in ("body", "main", "article")))
        else:
            element, noisy_block = name, noise
    parts.append(re.sub(r"<[/a-z!?][^>]*\Z", "", source[place:], flags=re.I))  # a tag cut off at the end
    flush()
    _keep_articles(mains or articles)
    return [(branch, element, inside, noisy or any(e.noise for e in above), text)
            for branch, element, inside, noisy, above, text in blocks]


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _branches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each branch of a page one row for its presentation and one for each text block, with a digest of the page."""
    for batch in batches:
        rows = []
        for host, source in zip(batch["host"], batch["html"]):
            blocks = [(branch, element, text) for branch, element, _, noise, text in page_blocks(source or "") if not noise]
            page = _digest("\n".join(f"{branch}\n{text}" for branch, _, text in blocks))
            elements: dict[str, list[str]] = {}
            for branch, element, text in blocks:
                if branch:
                    elements.setdefault(branch, []).append(element)
                    rows.append((host, page, branch, False, _digest(text)))
            rows += [(host, page, branch, True, _digest(" ".join(names))) for branch, names in elements.items()]
        yield pd.DataFrame(rows, columns=["host", "page", "branch", "presentation", "digest"])


def branch_importance(pages: DataFrame) -> DataFrame:
    """``host``, ``branch``, ``pages`` and ``importance`` of every styled branch not already named as noise.

    Pages of a host that say the same are one page.
    """
    used = (pages.select("host", "html")
            .mapInPandas(_branches, "host string, page bigint, branch string, presentation boolean, digest bigint")
            .distinct().groupBy("host", "branch", "presentation", "digest").agg(F.count("*").alias("n")))
    n, shown = F.col("n"), F.col("presentation")
    total = F.sum(F.when(shown, n))

    def importance(rows: Column) -> Column:
        return 1 - F.sum(F.when(rows, n * F.log(n))) / F.sum(F.when(rows, n)) / F.log(total)

    weight = F.pow(F.lit(ATTENUATION), F.count_if(shown))
    return used.groupBy("host", "branch").agg(
        total.alias("pages"),
        F.when(total > 1, (1 - weight) * importance(shown) + weight * importance(~shown)).otherwise(1.0).alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Text comes from the ``article`` or ``main`` element where a page has one, else from the whole body.
    White space inside a block becomes one space, and blocks are joined by line feeds. NULL,
    empty or text-free pages give an empty text. Broken markup is read as far as it goes.
    Pages without a usable url form one site. Repeated rows stay repeated, other columns
    are ignored, and an empty table gives an empty result.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/]+://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    removed = (branch_importance(pages)
               .where(F.col("importance") < MIN_IMPORTANCE)
               .groupBy("host").agg(F.collect_set("branch").alias("removed")))
    # Written first, the list has a known size: a small one is sent to all tasks, and pages stay where they are.
    removed = materialise(removed, "removed-branches")

    @F.pandas_udf("string")
    def main_text(sources: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for source, branches in zip(sources, removed):
            branches = set() if branches is None else set(branches)
            blocks = page_blocks(source or "")
            article = any(inside for _, _, inside, _, _ in blocks)
            kept = [(branch, text) for branch, _, inside, noise, text in blocks if inside == article and not noise]
            sizes: Counter = Counter()
            for branch, text in kept:
                sizes[branch] += len(text)
            most = (MOST_OF_ARTICLE if article else MOST_OF_BODY) * sizes.total()
            out.append("\n".join(text for branch, text in kept if branch not in branches or sizes[branch] > most))
        return pd.Series(out, dtype=object)

    return (pages.join(removed, "host", "left")
            .select("page_id", "url", main_text("html", "removed").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
