"""Extract the main content of web pages using templates inferred per host.

Single-page extraction is unreliable: an article may be short and its comments long. Pages on the same host
share a template, so each page votes for the DOM path of its best container, Spark counts the votes by host and
path, and every page is re-extracted from the top-ranked path. The aggregation also identifies boilerplate: paths
with identical text across a host's articles, such as a subscription prompt, and paths that most pages classify
as menus or comments from their structure.

Voting shuffles only hashes, and partial aggregation within each task keeps a large host from becoming a hot key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline_outer,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from ordermill.llm.containers import Page, fingerprint, build_selector
from ordermill.llm.workers import make_row_udf
from ordermill.operators.joins import BROADCAST_ROWS, skew_join
from ordermill.sources.scratch import materialize, materialize_with_metrics

ROOT_PATH_HASH = fingerprint("body")

# Text counts as boilerplate if it appears with at least this many distinct articles.
MIN_ARTICLES = 3
# Smoothing term added to a path's page count when ranking, so that a rare path does not rank first by chance.
AMBIGUITY_FACTOR = 2


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without ``www.``, or null if it has none."""
    host = regexp_extract(
        lower(trim(url)),
        r"^(?:[a-z][a-z\d+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:]+)",
        1,
    )
    return nullif(host, lit(""))


class PathObservation(NamedTuple):
    """Features of one DOM path on one page.

    Attributes:
        vote: the selector, if this is the path of the page's best container.
        will_do: whether this path yields the page's article, which may also hold for the best container's parent.
        text: a hash of the prose directly at this path.
        is_minor: whether that prose is non-empty and less than half the article's length.
        is_suspect: whether all text at this path looks like boilerplate.
    """

    path: int
    vote: str | None = None
    will_do: bool = False
    text: int = 0
    is_minor: bool = False
    is_suspect: bool = False


PATH_OBSERVATION_TYPE = "struct<path: long, vote: string, will_do: boolean, text: long, is_minor: boolean, is_suspect: boolean>"


def ballot(html: str | None) -> tuple[int, list[PathObservation]]:
    """Return a hash of the article extracted without a template, and an observation for each path with text."""
    page = Page(html)
    if (container := page.choice()) is None:
        return 0, []
    article = page.text(container)
    texts = page.direct_texts()
    votes = {page.paths[container]: build_selector(container)}
    if container.parent in page.scores and page.text(container.parent) == article:
        votes[page.paths[container.parent]] = None
    observations = {
        path: PathObservation(path, is_suspect=True) for path in page.suspect_paths()
    }
    for path in {*texts, *map(page.paths.get, page.scores)}:
        text = texts.get(path, "")
        observations[path] = PathObservation(
            path,
            votes.get(path),
            path in votes,
            fingerprint(text),
            0 < 2 * len(text) < len(article),
        )
    return fingerprint(article), list(observations.values())


def infer_templates(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.05
) -> DataFrame:
    """Return ``(host, pages, winners, fixed)`` for each host in ``pages(url, html)`` with a detectable template.

    ``winners`` lists ``struct(votes, path, selector)`` for content paths with ``min_votes`` or more votes from at least
    ``min_share`` of the host's pages. A host may have several templates, so each path is ranked by how often it yields
    the article among the pages that contain it. Ties are broken by votes, then by path.

    ``fixed`` lists boilerplate paths: those on at least half of the pages, always with the same text, and those flagged
    by most pages that contain them, subject to the same vote thresholds. Neither list grows with the page count.

    Pages without a host or without prose are ignored. Duplicate rows each count as a vote.
    """

    def has_min_support(count_col: str) -> Column:
        return (col(count_col) >= max(min_votes, 1)) & (
            col(count_col) >= min_share * col("pages")
        )

    observe_paths_udf = make_row_udf(
        pages.sparkSession,
        ballot,
        f"article long, marks array<{PATH_OBSERVATION_TYPE}>",
    )
    path_stats = materialize(
        pages.select(extract_host("url").alias("host"), "html")
        .filter(col("host").isNotNull())
        .select("host", observe_paths_udf("html").alias("ballot"))
        .select("host", "ballot.article", inline_outer("ballot.marks"))
        .groupBy("host", "path")
        .agg(
            count("path").alias("holders"),
            count("vote").alias("votes"),
            count_if("will_do").alias("consents"),
            count_if("is_suspect").alias("suspicions"),
            F.max("vote").alias("selector"),
            ((F.min("text") == F.max("text")) & bool_or("is_minor")).alias(
                "never_varies"
            ),
            # A 64-bit bitmap of article hashes approximates small distinct counts in constant space.
            bit_count(bit_or(expr("shiftleft(1L, int(article % 64))"))).alias(
                "articles"
            ),
        )
        .filter(col("holders") >= min(min_votes, MIN_ARTICLES))
    )
    page_counts = path_stats.filter(col("path") == ROOT_PATH_HASH).select(
        "host", col("holders").alias("pages")
    )
    is_content = has_min_support("votes")
    has_repeated_text = (
        col("never_varies")
        & (col("articles") >= MIN_ARTICLES)
        & (2 * col("holders") >= col("pages"))
    )
    is_boilerplate = has_repeated_text | (
        has_min_support("suspicions") & (2 * col("suspicions") > col("holders"))
    )
    rank = (col("consents") / (col("holders") + AMBIGUITY_FACTOR)).alias("rank")
    ranked_paths = sort_array(
        collect_list(when(is_content, struct(rank, "votes", "path", "selector"))), False
    )
    return (
        skew_join(path_stats, page_counts, "host")
        .filter(is_content | is_boilerplate)
        .groupBy("host", "pages")
        .agg(
            transform(ranked_paths, lambda entry: entry.dropFields("rank")).alias(
                "winners"
            ),
            sort_array(collect_list(when(is_boilerplate, col("path")))).alias("fixed"),
        )
    )


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return ``(page_id, url, text, selector)`` for each row of ``pages(page_id, url, html)``, including duplicates.

    ``text`` is the article extracted from the full page, stripped of markup, menus, headers, footers, sidebars,
    notices, ads, forms and comments. Character references are decoded, whitespace within a block is collapsed to
    one space, and blocks are separated by a blank line. ``selector`` is the path of the source container.

    ``templates`` is the output of ``infer_templates``, computed from ``pages`` by default. A page with no host, or
    with none of its host's content paths, falls back to its own best container. A null page, or one without an
    article, yields empty text and a null selector. Other columns are ignored.
    """

    def extract(
        html: str | None,
        content_paths: list[int] | None,
        boilerplate_paths: list[int] | None,
    ) -> tuple[str, str | None]:
        page = Page(html, frozenset(boilerplate_paths or ()))
        container = page.choice(content_paths or ())
        return page.text(container), container and build_selector(container)

    templates = infer_templates(pages) if templates is None else templates
    template_paths, metrics = materialize_with_metrics(
        templates.select("host", col("winners.path").alias("winners"), "fixed"),
        cells=F.sum(length("host") / 8 + size("winners") + size("fixed")),
    )
    # Above this size, fall back to a shuffle join and let adaptive query execution split skewed hosts.
    template_paths = (
        broadcast(template_paths)
        if (metrics["cells"] or 0) <= 4 * BROADCAST_ROWS
        else template_paths
    )
    extract_udf = make_row_udf(
        pages.sparkSession, extract, "text string, selector string"
    )
    return (
        pages.select("page_id", "url", "html", extract_host("url").alias("host"))
        .join(template_paths, "host", "left")
        .select(
            "page_id", "url", extract_udf("html", "winners", "fixed").alias("article")
        )
        .select("page_id", "url", "article.*")
    )
