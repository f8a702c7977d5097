"""Extract the main text of web pages using a wrapper inferred from all pages of the same host.

A wrapper captures what a single page cannot show: which text is constant across pages, which slots
hold links, and where the variable text is concentrated.

Inference is a three-stage aggregation, so a host of any size is distributed across the cluster:
pages with the same structure are merged map-side, structures are aligned within salt buckets, and
the buckets' wrappers are aligned per host. Fixed sort orders make the result independent of the
partitioning. Nodes are counted across the whole host before alignment, so that no bucket prunes a
node that is rare only in that bucket.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import attrgetter, itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, inline, lit, pmod, to_json
from xxhash import xxh3_64_hexdigest, xxh3_64_intdigest

from stagetrail.llm.batches import BATCH_BYTES, map_rows, batch_by_size, row_bytes
from stagetrail.llm.expressions import or_empty, url_host
from stagetrail.llm.markup import HEADING_TAGS
from stagetrail.llm.wrappers import (
    GROUP,
    SLOT,
    MIN_SUPPORT,
    Node,
    align,
    generalise,
    page_expression,
)
from stagetrail.operators.joins import Lookup
from stagetrail.session import materialize, materialize_with_cleanup

SALT_BUCKETS = 256
MAX_WRAPPER_NODES = 500

# Elements that contain prose directly, and so are never the whole article.
_PROSE_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "ul",
    SLOT,
}
_LINK_DENSITY_THRESHOLD = 0.7
_DOMINANT_SHARE = 0.6
_NOTABLE_SHARE = 0.1
_RECORD_DISCOUNT = 10


def infer_wrappers(
    pages: DataFrame, *, wrapper_parts: int = MAX_WRAPPER_NODES
) -> DataFrame:
    """Infer one `wrapper` per `host` from `pages` (`url`, `html`), as JSON for `Node.from_json`.

    Pages without a host share no template and are skipped. A wrapper keeps every node that is
    frequent enough to belong to the template, with no limit. Rarer nodes are kept up to a total of
    `wrapper_parts` nodes; for pruned nodes, extraction falls back to the page's own statistics.
    """

    def merge_by_structure(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in batch_by_size(rows, row_bytes, 8 * BATCH_BYTES):
            trees: dict[tuple[str, str], Node] = {}
            for host, html in batch:
                page = page_expression(html)
                key = host, _structure_hash(page)
                trees[key] = generalise(trees[key], page) if key in trees else page
            for key, page in trees.items():
                path_counts = Counter()
                for node, path in _iter_path_hashes(page):
                    path_counts[path] += node.seen
                yield *key, page.to_json(), page.seen, list(path_counts.items())

    def merge_partition(rows: Iterator[tuple], is_whole_host: bool) -> Iterator[tuple]:
        for (host, bucket, common_json), bucket_rows in groupby(
            rows, itemgetter(0, 1, 4)
        ):
            structure_groups = (
                group for _, group in groupby(bucket_rows, itemgetter(2))
            )
            samples = (
                reduce(generalise, (Node.from_json(row[3]) for row in group))
                for group in structure_groups
            )
            wrapper = _merge(
                samples,
                set(json.loads(common_json or "[]")),
                wrapper_parts,
                is_whole_host,
            )
            yield host, str(bucket), wrapper.to_json(), common_json

    def merge_by_bucket(samples: DataFrame, num_buckets: int) -> DataFrame:
        bucket = pmod(F.hash("shape"), lit(num_buckets)).alias("group")
        salted = samples.select("host", bucket, "shape", "wrapper", "common")
        salted = salted.repartition("host", "group").sortWithinPartitions(
            "host", "group", "shape"
        )
        return map_rows(
            salted,
            partial(merge_partition, is_whole_host=num_buckets == 1),
            f"{schema}, common string",
        )

    schema = "host string, shape string, wrapper string"
    counts_schema = "pages long, paths array<struct<path: long, pieces: long>>"
    with_host = pages.select(url_host("url").alias("host"), "html").where(
        "host != '' and html != ''"
    )
    samples = materialize(
        map_rows(with_host, merge_by_structure, f"{schema}, {counts_schema}"), "shapes"
    )
    common_paths = Lookup.measured(
        materialize(_find_common_paths(samples), "paths"), "host"
    )
    wrappers = merge_by_bucket(
        merge_by_bucket(common_paths.attach(samples, "shape"), SALT_BUCKETS), 1
    )
    return wrappers.select("host", "wrapper")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url` and the article `text` per row of `pages` (`page_id`, `url`, `html`).

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined in
    document order with a blank line. Null pages and pages without an article give an empty string.
    Duplicate rows and duplicate articles never cause an article to be treated as template text.

    Args:
        wrappers: Wrappers from an earlier crawl. Inferred from `pages` by default.
    """

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        load_wrapper = lru_cache(maxsize=256)(Node.from_json)
        for page_id, url, html, wrapper_json in rows:
            page = page_expression(html)
            if wrapper_json:
                _apply(
                    load_wrapper(wrapper_json), page, load_wrapper(wrapper_json).seen
                )
            yield page_id, url, main_text(page)

    if wrappers is None:
        wrappers = materialize_with_cleanup(partial(infer_wrappers, pages), "wrappers")
    with_host = pages.select("page_id", "url", "html", url_host("url").alias("host"))
    with_wrapper = Lookup.measured(wrappers, "host").attach(with_host, "page_id")
    rows = with_wrapper.select("page_id", "url", or_empty("html"), "wrapper")
    return map_rows(rows, extract_partition, "page_id long, url string, text string")


def main_text(page: Node) -> str:
    """Return the text of the region where the page's non-template prose is concentrated."""
    _prune_boilerplate(page)
    region = _find_main_region(page)
    if _chars_outside_records(region) > region.chars / 2:
        for node in region.walk():
            node.parts = [child for child in node.parts if not _is_record(child)]
    blocks = _collect_texts(region)
    if not _collect_titles(region):
        # The title may be in a separate container before the body.
        blocks[:0] = [title for title in _collect_titles(page) if [title] < blocks[:1]][
            -1:
        ]
    return "\n\n".join(text for _, text in blocks)


def _collect_texts(part: Node) -> list[tuple[int, str]]:
    return sorted(text for node in part.walk() for text in node.texts)


def _collect_titles(part: Node) -> list[tuple[int, str]]:
    return sorted(
        text
        for node in part.walk()
        if node.tag == "h1"
        for text in _collect_texts(node)
    )


def _structure_hash(page: Node) -> str:
    return xxh3_64_hexdigest(
        " ".join(f"{node.label}/{len(node.parts)}" for node in page.walk()).encode()
    )


def _iter_path_hashes(page: Node) -> Iterator[tuple[Node, int]]:
    """Yield each node in document order with a hash of its label path, skipping group nodes."""
    stack = [(page, 0)]
    while stack:
        node, path = stack.pop()
        if node.tag != GROUP:
            path = xxh3_64_intdigest(node.label.encode(), path) >> 1
            yield node, path
        stack += [(child, path) for child in reversed(node.parts)]


def _find_common_paths(samples: DataFrame) -> DataFrame:
    """Return, per `host`, the paths frequent enough to be in the template, as JSON in `common`.

    Only nodes with the same path are aligned, so a path's count is an upper bound for its nodes.
    """
    page_counts = samples.groupBy("host").agg(F.sum("pages").alias("pages"))
    paths = samples.select("host", inline("paths")).groupBy("host", "path")
    paths = paths.agg(F.sum("pieces").alias("pieces"))
    common_paths = (
        Lookup.measured(page_counts, "host")
        .attach(paths, "path")
        .where("2 * pieces >= pages")
    )
    return common_paths.groupBy("host").agg(
        to_json(collect_list("path")).alias("common")
    )


def _merge(
    samples: Iterator[Node], common_paths: set[int], max_nodes: int, is_whole_host: bool
) -> Node:
    """Align samples into one wrapper. Node counts are only complete when merging a whole host."""

    def may_be_common(part: Node, path: int) -> bool:
        return path in common_paths

    def is_common(part: Node, path: int) -> bool:
        return 2 * part.seen >= wrapper.seen

    wrapper = next(samples)
    nodes_until_trim = max_nodes
    for sample in samples:
        nodes_until_trim -= len(list(sample.walk()))
        generalise(wrapper, sample)
        if nodes_until_trim < 0:
            # Trimming scans the whole wrapper, so amortize it over at least as many merged nodes.
            nodes_until_trim = max(
                max_nodes,
                len(list(_trim_wrapper(wrapper, max_nodes, may_be_common).walk())),
            )
    return _trim_wrapper(
        wrapper, max_nodes, is_common if is_whole_host else may_be_common
    )


def _trim_wrapper(
    wrapper: Node, max_nodes: int, is_common: Callable[[Node, int], bool]
) -> Node:
    """Keep all common nodes and their ancestors, then the most frequent others up to `max_nodes`."""
    if len(nodes := list(wrapper.walk())) > max_nodes:
        retained_ids = {
            id(wrapper),
            *(
                id(node)
                for node, path in _iter_path_hashes(wrapper)
                if is_common(node, path)
            ),
        }
        for node in reversed(nodes[1:]):
            if not retained_ids.isdisjoint(map(id, node.parts)):
                # Matching a group against a page requires all of its members.
                retained_ids.update(
                    map(id, [node, *node.parts] if node.tag == GROUP else [node])
                )
        rare_nodes = sorted(
            (node for node in nodes if id(node) not in retained_ids),
            key=lambda part: -part.seen,
        )
        retained_ids.update(
            map(id, rare_nodes[: max(0, max_nodes - len(retained_ids))])
        )
        for node in wrapper.walk():
            node.parts = [child for child in node.parts if id(child) in retained_ids]
    return wrapper


def _apply(wrapper: Node, page: Node, host_page_count: int) -> None:
    """Apply a wrapper in place: drop template text and set slot statistics to the host averages."""
    pairs, page.parts = align(wrapper.parts, page.parts), []
    for wrapper_node, page_node in pairs:
        if wrapper_node and page_node:
            is_template = (
                len(wrapper_node.witnesses) >= MIN_SUPPORT
                and 2 * wrapper_node.seen >= host_page_count
            )
            if (
                is_template
                and wrapper_node.constant == page_node.constant
                and page.tag != "h1"
            ):
                continue
            page_node.repeated |= wrapper_node.repeated
            if page_node.tag == SLOT:
                page_node.chars = -(
                    -wrapper_node.chars * page_node.seen // wrapper_node.seen
                )
                page_node.linked = (
                    wrapper_node.linked * page_node.seen // wrapper_node.seen
                )
            else:
                _apply(wrapper_node, page_node, host_page_count)
        if page_node:
            page.parts.append(page_node)


def _prune_boilerplate(part: Node) -> bool:
    """Remove boilerplate and link lists from a subtree, and return whether any text remains.

    Afterwards `chars` holds each node's weighted prose length, with records down-weighted.
    """
    if part.is_furniture and not _contains_article(part):
        return False
    is_paragraph = part.tag == "p" or part.tag in HEADING_TAGS
    part.parts = [
        child
        for child in part.parts
        if (is_paragraph or child.linked <= _LINK_DENSITY_THRESHOLD * child.chars)
        and _prune_boilerplate(child)
    ]
    weights = (
        child.chars // (_RECORD_DISCOUNT if _is_record(child) else 1)
        for child in part.parts
    )
    part.chars += sum(weights) - part.linked
    return part.tag == SLOT or bool(part.parts)


def _is_titled_prose(part: Node) -> bool:
    return bool(_collect_titles(part)) and any(
        node.tag == "p" and node.repeated for node in part.walk()
    )


def _contains_article(part: Node) -> bool:
    """Return whether a node marked as boilerplate contains the article.

    Some sites wrap the whole page in a form, or name a layout after its sidebar.
    """
    if (part.tag == "form" or "sidebar" in part.label) and _is_titled_prose(part):
        return True
    return any(
        node.tag == "main" or node.tag == "article" and _collect_titles(node)
        for node in part.walk()
    )


def _is_record(part: Node) -> bool:
    """Detect a listing entry, such as a comment: a repeated container with a short first field."""
    if not (
        part.repeated and part.tag in ("article", "div", "li") and len(part.parts) > 1
    ):
        return False
    first, *rest = part.parts
    starts_section = (
        first.tag in ("h1", "h2", "h3") or part.tag == "li" and first.tag in _PROSE_TAGS
    )
    return not starts_section and 2 * first.chars < max(field.chars for field in rest)


def _chars_outside_records(part: Node) -> int:
    child_chars = (
        _chars_outside_records(child) for child in part.parts if not _is_record(child)
    )
    return part.chars if part.tag == SLOT else sum(child_chars)


def _find_main_region(page: Node) -> Node:
    """Return the article element with the most prose, or else the deepest dominant container."""
    articles = (
        node for node in page.walk() if node.tag == "article" and not _is_record(node)
    )
    article = max(articles, key=attrgetter("chars"), default=None)
    if article and article.chars >= _NOTABLE_SHARE * page.chars:
        return article
    region = page
    while container := _find_dominant_container(region):
        region = container
    return region


def _find_dominant_container(region: Node) -> Node | None:
    """Return the child container with most of the prose, or with the title and a notable share."""
    if not region.parts or any(child.tag == "h1" for child in region.parts):
        return None
    candidates = [
        child for child in region.parts if child.chars >= _NOTABLE_SHARE * region.chars
    ]
    titled = list(filter(_is_titled_prose, candidates))
    container = max(titled or region.parts, key=attrgetter("chars"))
    if container.tag in _PROSE_TAGS or container.tag == GROUP or container.repeated:
        return None
    # An article interrupted by ads continues in sibling containers with the same label.
    is_named = container.label != container.tag or container.tag == "section"
    is_split = (
        is_named and sum(child.label == container.label for child in region.parts) > 1
    )
    return (
        container
        if not is_split
        and (titled or container.chars >= _DOMINANT_SHARE * region.chars)
        else None
    )
