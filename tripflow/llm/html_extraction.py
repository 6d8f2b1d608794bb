"""Main text extraction using per-host consensus voting.

Single-page heuristics are unreliable: a long thread of unlabeled replies can outscore a short article. Pages from the
same host share templates, so each page scores its containers and votes for the path of the best one. Spark aggregates
the votes per host, and a second pass extracts each page's text at its host's consensus paths.

A path is a sequence of tags with their classes. Each vote also counts toward the generalized path, in which every
number is replaced by `#`. This pools the votes for `post-17` and `post-18`, while `col-8` can still outrank `col-4` on
a host that uses those numbers consistently.

Only the votes are shuffled, after map-side aggregation. Pages are shuffled only if the consensus table is too large to
broadcast, in which case skewed hosts are salted.
"""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import dropwhile, islice, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    grouping_id,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

from tripflow.llm.arrays import iter_chunks
from tripflow.llm.frames import (
    column,
    join_lookup,
    to_valid_utf8,
    with_computed_columns,
)
from tripflow.llm.html_blocks import Block, Element, parse_page

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_NUMBER_PATTERN = "[0-9]+"
_SHARE_PASSED_UP = 0.6
_ARTICLE_BONUS = 3.0
_LEAD_BONUS = 1.3
_LEAD_CHARS = 60
_BYLINE_BLOCKS = 2
_STUB_SHARE = 0.25
_SENTENCE_END_PATTERN = re.compile(r"[.!?…。][\"'”’»)]*$")


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_votes: int = 2,
    min_share: float = 0.2,
) -> DataFrame:
    """Extract each page's main text, returning one row per input row: page_id, url, text, path and by_consensus.

    `text` is the article without menus, headers, footers, sidebars, notices, ads, forms, scripts and comments. Its
    blocks are joined by newlines in document order, with character references decoded and whitespace collapsed.
    `path` identifies the source container. A page with no host, or with no article at any consensus path, falls back
    to its own best container. Null, empty or textless HTML yields empty text and a null path. Rows are not
    deduplicated: each duplicate votes and is returned.
    """
    consensus_df = find_consensus_paths(
        pages, url_column, html_column, min_votes, min_share
    )
    df = pages.select(
        column(id_column).alias("page_id"),
        column(url_column).cast("string").alias("url"),
        to_valid_utf8(html_column).alias("html"),
        _extract_host(url_column).alias("host"),
    )
    df = join_lookup(df, consensus_df, ["host"], "left")
    id_type = df.schema["page_id"].dataType.simpleString()
    return df.mapInArrow(
        _extract_batches,
        f"page_id {id_type}, url string, text string, path string, by_consensus boolean",
    )


def find_consensus_paths(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    min_votes: int = 2,
    min_share: float = 0.2,
) -> DataFrame:
    """Return (host, paths) with up to 2 / min_share paths per host that meet the vote thresholds, best first.

    Generalized paths are ordered by vote count, then by name. Each is listed after its qualifying exact paths.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    host_pages = pages.select(
        _extract_host(url_column).alias("host"),
        to_valid_utf8(html_column).alias("html"),
    )
    page_votes = with_computed_columns(
        host_pages.filter("host IS NOT NULL"),
        col("html"),
        _compute_path_votes,
        "path string",
        keep=["host"],
    )
    generalized_path = regexp_replace("path", _NUMBER_PATTERN, "#")
    path_variants = page_votes.filter("path IS NOT NULL").select(
        "host",
        generalized_path.alias("general"),
        nullif("path", generalized_path).alias("exact"),
    )
    vote_counts = path_variants.rollup("host", "general", "exact").agg(
        count("*").alias("votes"), grouping_id().alias("level")
    )
    # Drop rare paths, such as those containing a page's own id, before the window partitions by host.
    vote_counts = vote_counts.filter(
        (col("votes") >= min_votes) & expr("level IN (1, 3) OR exact IS NOT NULL")
    )
    return (
        vote_counts.withColumn(
            "host_votes", F.max("votes").over(Window.partitionBy("host"))
        )
        .filter(
            col("general").isNotNull() & (col("votes") >= min_share * col("host_votes"))
        )
        .withColumn(
            "general_votes", F.max("votes").over(Window.partitionBy("host", "general"))
        )
        .selectExpr(
            "host",
            "struct(-general_votes, general, level, -votes, coalesce(exact, general) AS path) AS winner",
        )
        .groupBy("host")
        .agg(expr("array_sort(collect_list(winner)).path AS paths"))
    )


def extract_page_text(
    html: str | None, consensus_paths: Sequence[str] = ()
) -> tuple[str, str | None, bool]:
    """Return a page's main text, its source path, and whether that path was chosen by host consensus.

    If several paths match a generalized consensus path, the highest-scoring one is used, with ties going to the later
    one in the page. A host may have several templates, so a consensus path is skipped if the page has only a stub
    there, or if the page's headline is in an `article` element elsewhere.
    """
    elements, blocks = parse_page(html or "")
    scores, article_paths = _score_paths(elements, blocks)
    best_path = _select_best_path(scores, article_paths)
    if best_path is None:
        return "", None, False
    best_blocks = _get_blocks_at_path(best_path, elements, blocks)
    has_article_headline = any(
        block.element.tag == "h1" and block.element.article for block in best_blocks
    )
    min_score = min(_LEAD_CHARS, _STUB_SHARE * max(scores.values()))
    for consensus_path in consensus_paths:
        matching_paths = [
            path
            for path in scores
            if consensus_path in (path, re.sub(_NUMBER_PATTERN, "#", path))
        ]
        if (
            matching_paths
            and scores[path := max(matching_paths, key=scores.get)] >= min_score
        ):
            if (
                not has_article_headline
                or path in article_paths
                or f"{best_path}>".startswith(f"{path}>")
            ):
                selected_blocks = (
                    best_blocks
                    if path == best_path
                    else _get_blocks_at_path(path, elements, blocks)
                )
                return "\n".join(block.text for block in selected_blocks), path, True
    return "\n".join(block.text for block in best_blocks), best_path, False


def _extract_host(url_column: str):
    return nullif(
        lower(regexp_extract(to_valid_utf8(url_column), _HOST_PATTERN, 1)), lit("")
    )


def _score_paths(
    elements: list[Element], blocks: list[Block]
) -> tuple[dict[str, float], dict[str, str]]:
    """Return the score of each path with text, and a mapping from paths inside an `article` to that article's path.

    A container's score is based on its non-link text plus a fraction of its children's scores, and is summed per path.
    Containers get a boost for being inside an article and for holding the lead paragraph after the headline.
    """
    container_scores = Counter()
    scores = Counter()
    article_paths = {}
    for block in blocks:
        container_scores[block.element.container] += (
            len(block.text) - 0.9 * block.link_chars
        )
    after_headline = islice(
        dropwhile(lambda block: block.element.tag != "h1", blocks), 1, None
    )
    lead_container = next(
        (
            block.element.container
            for block in after_headline
            if len(block.text) >= _LEAD_CHARS
        ),
        None,
    )
    for element in reversed(elements):
        if score := container_scores.get(element):
            path = ">".join(element.path)
            scores[path] += (
                score
                * (_ARTICLE_BONUS if element.article else 1)
                * (_LEAD_BONUS if element is lead_container else 1)
            )
            if element.article:
                article_paths[path] = ">".join(element.article.path)
            if element.parent:
                container_scores[element.parent.container] += _SHARE_PASSED_UP * score
    return scores, article_paths


def _select_best_path(
    scores: dict[str, float], article_paths: dict[str, str]
) -> str | None:
    best_path = max(scores, key=scores.get, default=None)
    return article_paths.get(best_path, best_path)


def _get_blocks_at_path(
    path: str, elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Return the blocks inside the containers at `path`, plus adjacent blocks that belong to the same article.

    Adjacent blocks are following siblings labeled as content and, if the headline is outside the containers, the
    introductory text leading back to it.
    """
    segments = tuple(path.split(">"))
    subtree = set()
    siblings = {}
    parents = {
        e.parent
        for e in elements
        if e.container is e and e.path == segments and e.tag != "article"
    } - {None}
    for element in elements:
        if element.parent in subtree or (
            element.container is element and element.path == segments
        ):
            subtree.add(element)
        elif element.parent in parents or element.parent in siblings:
            siblings[element] = siblings.get(element.parent, element)
    selected = [idx for idx, block in enumerate(blocks) if block.element in subtree]
    if not selected:
        return []

    headline_indices = [
        idx for idx, block in enumerate(blocks) if block.element.tag == "h1"
    ]
    has_preceding_headline = (
        headline_indices
        and headline_indices[0] < selected[0]
        and not blocks[selected[0]].is_heading
    )

    def is_content_sibling(idx: int) -> bool:
        block = blocks[idx]
        is_body_text = (
            block.element.container is not block.element
            or _SENTENCE_END_PATTERN.search(block.text)
        )
        return bool(
            block.element in siblings
            and siblings[block.element].named_content
            and is_body_text
        )

    def is_intro_block(idx: int) -> bool:
        element = blocks[idx].element
        is_prose = (
            element in siblings
            and element.tag == "p"
            and _SENTENCE_END_PATTERN.search(blocks[idx].text)
        )
        return element.tag != "h1" and bool(
            (is_prose and has_preceding_headline) or is_content_sibling(idx)
        )

    selected += takewhile(is_content_sibling, range(selected[-1] + 1, len(blocks)))
    if set(headline_indices).isdisjoint(selected):
        selected[:0] = sorted(takewhile(is_intro_block, reversed(range(selected[0]))))
        selected[:0] = [
            idx
            for idx in headline_indices
            if 0 < selected[0] - idx <= 1 + _BYLINE_BLOCKS
        ][-1:]
    return [blocks[idx] for idx in selected]


def _compute_path_votes(pages: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [
                _select_best_path(*_score_paths(*parse_page(html or "")))
                for html in pages.to_pylist()
            ],
            pa.string(),
        )
    ]


def _extract_batches(batches):
    for chunk in iter_chunks(batches, "html"):
        pages = zip(chunk["html"].to_pylist(), chunk["paths"].to_pylist())
        texts, paths, by_consensus = zip(
            *(
                extract_page_text(html, consensus_paths or ())
                for html, consensus_paths in pages
            )
        )
        result_columns = {
            "text": pa.array(texts, pa.string()),
            "path": pa.array(paths, pa.string()),
            "by_consensus": by_consensus,
        }
        yield pa.record_batch(
            {"page_id": chunk["page_id"], "url": chunk["url"], **result_columns}
        )
