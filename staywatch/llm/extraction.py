"""Extract the main text of web pages from the container that most pages on the same host use for it.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Each page therefore
scores its containers and votes for the best one's path of tags and classes, ignoring numbers. Spark aggregates the
votes per host, and a second pass over the pages extracts the text under the host's top-ranked path.
"""

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywatch.functions.projection import unique_column_name
from staywatch.llm.batches import with_computed_columns
from staywatch.llm.columns import url_host, to_valid_utf8
from staywatch.llm.joins import LookupTable
from staywatch.llm.markup import Element, ParsedPage

# A container inherits this fraction of its children's scores, so it outscores them only if the text is well spread out.
_CHILD_WEIGHT_FACTOR = 0.4
_LANDMARK_BONUS = 3
_MAX_LINK_DENSITY = 0.8
_MAX_PATHS = 8


def learn_content_paths(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    min_votes: int = 2,
    min_ratio: float = 0.25,
) -> DataFrame:
    """Return each ``host`` and its content ``paths``, ordered by descending votes with ties broken by path.

    A path needs at least ``min_votes`` votes and at least ``min_ratio`` times the votes of the host's top path, so a
    site may have several layouts. Pages without a host or text don't vote. Votes are aggregated before the shuffle.
    """

    def find_best_paths(html_batch: pa.Array) -> list[list[str | None]]:
        return [
            [
                _container_path(_find_best_container(ParsedPage(html)))
                for html in html_batch.to_pylist()
            ]
        ]

    host_pages = pages.select(
        url_host(to_valid_utf8(url_column)).alias("host"),
        to_valid_utf8(html_column).alias("html"),
    )
    page_paths = with_computed_columns(
        host_pages.where("host != ''"), F.col("html"), "path string", find_best_paths
    )
    votes = (
        page_paths.where("path IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
    )
    host_window = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    ranked = votes.where(F.col("votes") >= min_votes).withColumn(
        "rank", F.row_number().over(host_window)
    )
    top_paths = ranked.where(F.col("rank") <= _MAX_PATHS).withColumn(
        "most", F.first("votes").over(host_window)
    )
    paths_by_host = top_paths.where(
        F.col("votes") >= min_ratio * F.col("most")
    ).groupBy("host")
    return paths_by_host.agg(
        F.sort_array(F.collect_list(F.struct("rank", "path")))["path"].alias("paths")
    )


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    paths: DataFrame | None = None,
) -> DataFrame:
    """Add ``text``, the article extracted from the full page, and ``content_path``, the path where it was found.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are separated by a blank line.
    ``paths`` defaults to ``learn_content_paths`` applied to these pages. A page with no host, or with none of its
    host's paths, falls back to its own best container. Null HTML is treated as empty, and a page without an article
    gets empty text and a null path. Duplicate rows each cast a vote. All input columns are preserved, except that
    those named like an output column are replaced.
    """

    def extract_batch(rows: pa.Array) -> tuple:
        return tuple(
            zip(
                *(
                    _extract_page_text(ParsedPage(row["html"]), row["paths"] or ())
                    for row in rows.to_pylist()
                )
            )
        )

    paths_column = unique_column_name("paths", pages)
    paths = (
        learn_content_paths(pages, url_column, html_column) if paths is None else paths
    )
    host_lookup = LookupTable(
        paths.select("host", F.col("paths").alias(paths_column)), "host"
    )
    input_struct = F.struct(
        to_valid_utf8(html_column).alias("html"), F.col(paths_column).alias("paths")
    )
    joined = host_lookup.join(pages, url_host(to_valid_utf8(url_column)))
    return with_computed_columns(
        joined, input_struct, "text string, content_path string", extract_batch
    ).drop(paths_column)


def _container_path(container: Element | None) -> str | None:
    return container and ">".join(container.path)


def _content_blocks(page: ParsedPage) -> list[tuple[Element, str, int]]:
    return [block for block in page.blocks if block[0].furniture is None]


def _containers_with_headline(page: ParsedPage) -> set[Element]:
    """Return the containers that directly contain an ``h1``, excluding the root container."""
    return {
        element.container
        for element, _, _ in _content_blocks(page)
        if element.tag == "h1" and len(element.path) > 1
    }


def _score_containers(page: ParsedPage) -> dict[Element, float]:
    """Score each container by its characters outside links and boilerplate, plus a fraction of its children's scores."""
    scores = defaultdict(float)
    for element, text, link_chars in _content_blocks(page):
        scores[element.container] += len(text) - link_chars
    for container in page.containers[:0:-1]:
        scores[container.parent.container] += _CHILD_WEIGHT_FACTOR * scores[container]
    return scores


def _find_best_container(page: ParsedPage) -> Element | None:
    """Return the top-scoring container, expanded to its enclosing article or a parent adding little but a headline."""
    scores = _score_containers(page)
    best = ancestor = max(
        page.containers,
        key=lambda container: scores[container]
        * _LANDMARK_BONUS ** len(container.landmarks),
    )
    while "article" in ancestor.landmarks:
        if ancestor.tag == "article":
            return ancestor
        ancestor = ancestor.parent
    parent = best.parent and best.parent.container
    if (
        parent in _containers_with_headline(page)
        and scores[parent] < (_CHILD_WEIGHT_FACTOR + 0.1) * scores[best]
    ):
        return parent
    return best if scores[best] else None


def _select_article_containers(
    page: ParsedPage, candidates: set[Element]
) -> set[Element]:
    """Select the article containers among candidates that share a path: those with a headline, or otherwise all.

    For numbered containers other than sections, such as ``col-8`` and ``col-4``, only the top-scoring one is selected.
    A ``div`` or table cell without a class could contain anything, so low-scoring ones are dropped.
    """
    if len(candidates) < 2 or candidates & _containers_with_headline(page):
        return candidates & _containers_with_headline(page) or candidates
    scores = _score_containers(page)
    best = max(
        (container for container in page.containers if container in candidates),
        key=scores.__getitem__,
    )
    if "#" in best.path[-1] and best.tag != "section":
        return {best}
    return {
        container
        for container in candidates
        if scores[container] >= 0.1 * scores[best]
        or container.path[-1] not in ("div", "td")
    }


def _extract_page_text(
    page: ParsedPage, content_paths: Sequence[str]
) -> tuple[str, str | None]:
    """Return the text under the first matching content path, including a headline just outside it, and that path."""
    paths = {
        container: _container_path(container)
        for container in page.containers
        if container.furniture is None
    }
    available_paths = set(paths.values())
    path = next((path for path in content_paths if path in available_paths), None)
    path = _container_path(_find_best_container(page)) if path is None else path
    article_roots = _select_article_containers(
        page, {container for container in paths if paths[container] == path}
    )
    included = set(article_roots)
    parents = {
        root.parent.container
        for root in article_roots - _containers_with_headline(page)
        if len(root.path) > 2
    }
    for container in page.containers[1:]:
        if container.parent.container in included:
            included.add(container)
    blocks, link_budget = [], defaultdict(float)
    for element, text, link_chars in _content_blocks(page):
        if (
            element.container in included
            or element.tag == "h1"
            and element.container in parents
        ):
            blocks.append((element.section, text))
            link_budget[element.section] += _MAX_LINK_DENSITY * len(text) - link_chars
    # Treat a list or container in the article with high link density as a menu, even if its name doesn't suggest one.
    menus = (
        {section for section in link_budget if link_budget[section] <= 0}
        - article_roots
        - parents
    )
    return "\n\n".join(text for section, text in blocks if section not in menus), path
