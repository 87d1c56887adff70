"""Extract the main text of web pages using site style trees.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). Each
host's pages are merged into one tree. Nodes with the same layout and content across many pages are
treated as boilerplate, while nodes that vary are important. All trees are stored in one node table
built by aggregation, which tolerates skew across hosts. For each page, importance is then aggregated
over the subtrees outside the main branch, and subtrees that are mostly boilerplate are dropped whole.

Entropy is uninformative for single-page sites, and reader comments or rotating ads vary as much as
articles do. Node importance is therefore weighted by markup hints and link density, and the article
is assumed to span from its title to the last branch similar to the main branch. If the main branch's
layout varies, a branch with a fixed layout is treated as a template slot and does not count as similar.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wardhouse.llm.arrays import slice_batches
from wardhouse.llm.columns import find_hot_document_keys, null_to_empty, to_utf8_bytes
from wardhouse.llm.html_outline import Branch, extract_text_blocks
from wardhouse.operators.frames import summarize
from wardhouse.operators.skew import find_hot_keys_from_counts, salted_join
from wardhouse.sources.scratch import materialize

# Minimum importance to keep a branch, relative to the main branch, for branches outside and inside it.
KEEP_RATIO = 0.9
KEEP_RATIO_INSIDE = 0.3
MIN_IMPORTANCE = 0.15
ARTICLE_WEIGHT = 3.0
BOILERPLATE_WEIGHT = 0.1
LINK_WEIGHT = 0.1
MIN_SUBTREE_IMPORTANCE = 0.5
# A layout is considered rigid if its node has at least this many pages and entropy below this limit (in nats).
TEMPLATE_MIN_PAGES = 5
TEMPLATE_MAX_ENTROPY = 0.1

_BRANCH_FEATURES_DDL = "struct<node: long, style: long, blocks: array<long>>"
_BRANCH_FEATURES_ARROW_TYPE = pa.struct(
    {"node": pa.int64(), "style": pa.int64(), "blocks": pa.list_(pa.int64())}
)


class NodeScore(NamedTuple):
    """Style tree statistics for a node. The defaults describe a node that appears on only one page."""

    importance: float = 1.0
    pages: int = 1
    is_rigid: bool = False


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL (scheme optional), or an empty string if it has none."""
    return F.lower(
        F.regexp_extract(
            null_to_empty(url),
            r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)",
            1,
        )
    )


def _read(batch: pa.RecordBatch) -> Iterator[list[tuple[Branch, str]]]:
    for site, html in zip(
        batch["site"].to_pylist(), batch["html"].to_pylist(), strict=True
    ):
        yield extract_text_blocks(site, html.decode(errors="replace"))


def _digest(text: str) -> int:
    return xxh3_64_intdigest(text.encode()) >> 1


def _extract_branch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the node hash, layout hash and distinct block hashes of each branch that contains text."""
    for batch in slice_batches(batches, "html"):
        outlines = [
            [
                (
                    branch.node,
                    _digest(" ".join(branch.children)),
                    list(set(map(_digest, branch.texts))),
                )
                for branch in dict(blocks)
            ]
            for blocks in _read(batch)
        ]
        yield pa.record_batch(
            {
                "page": batch["page"],
                "outline": pa.array(outlines, pa.list_(_BRANCH_FEATURES_ARROW_TYPE)),
            }
        )


def compute_node_importance(branches_df: DataFrame) -> DataFrame:
    """Compute presentation, content and the `NodeScore` fields for each node found on at least two pages.

    Presentation is the entropy of the node's layouts. Content is one minus the mean entropy of its
    distinct blocks across pages. Both use the node's page count as the log base, so they range from 0 to 1.
    A node is important if either is high. Importance is smoothed by treating one page per node as unique.
    """
    layout_counts_df = summarize(branches_df, ["node", "style"], pages="count(*)")
    block_counts_df = summarize(
        branches_df.select("node", F.explode("blocks").alias("block")),
        ["node", "block"],
        pages="count(*)",
    )
    layout_stats_df = summarize(
        layout_counts_df,
        ["node"],
        pages="sum(pages)",
        layout_repeats="sum(pages * ln(pages)) / sum(pages)",
    )
    nodes_df = layout_stats_df.where("pages > 1").join(
        summarize(block_counts_df, ["node"], block_repeats="avg(ln(pages))"), "node"
    )
    entropies_df = nodes_df.selectExpr(
        "node",
        "pages",
        "1 - layout_repeats / ln(pages) AS presentation",
        "1 - block_repeats / ln(pages) AS content",
    )
    similarity_expr = "(1 - presentation) * (1 - content)"
    return entropies_df.selectExpr(
        "*",
        f"round(1 - {similarity_expr} * (pages - 1) / pages, 9) AS importance",
        f"pages >= {TEMPLATE_MIN_PAGES} AND presentation * ln(pages) < {TEMPLATE_MAX_ENTROPY} AS is_rigid",
    )


def _group_by_subtree(
    branches: Iterable[Branch], main_branch: Branch
) -> dict[Branch, list[Branch]]:
    """Group branches by their highest ancestor not containing `main_branch`, skipping branches that contain it."""
    main_path, ancestor = set(), main_branch
    while ancestor:
        main_path.add(ancestor)
        ancestor = ancestor.parent
    root_by_branch: dict[Branch, Branch] = {}
    subtrees: dict[Branch, list[Branch]] = {}
    for branch in branches:
        if branch in main_path:
            continue
        path = [branch]
        while path[-1] not in root_by_branch and path[-1].parent not in main_path:
            path.append(path[-1].parent)
        root_by_branch |= dict.fromkeys(path, root_by_branch.get(path[-1], path[-1]))
        subtrees.setdefault(root_by_branch[branch], []).append(branch)
    return subtrees


def _compute_composite_importance(
    char_counts: Mapping[Branch, int],
    branch_scores: Mapping[Branch, NodeScore],
    main_branch: Branch,
    inner_branches: set[Branch],
) -> dict[Branch, float]:
    """Adjust each branch's importance based on its subtree, given the main branch and the branches inside it."""
    importance = {
        branch: node_score.importance for branch, node_score in branch_scores.items()
    }
    for subtree in _group_by_subtree(
        (branch for branch in char_counts if branch not in inner_branches), main_branch
    ).values():
        mean = sum(
            importance[branch] * char_counts[branch] for branch in subtree
        ) / sum(map(char_counts.get, subtree))
        if mean < MIN_SUBTREE_IMPORTANCE:
            importance |= {
                branch: min(mean, importance[branch])
                for branch in subtree
                if not branch.has_title()
            }
    # A branch missing from most articles is not boilerplate, even if the articles that have it are heavily duplicated.
    return importance | {
        branch: 1.0
        for branch in inner_branches
        if 2 * branch_scores[branch].pages < branch_scores[main_branch].pages
    }


def _compute_weighted_importance(
    char_counts: Mapping[Branch, int], importance: Mapping[Branch, float]
) -> dict[Branch, float]:
    """Weight each branch's importance by link density and markup hints, dropping obvious noise."""
    # Boilerplate elements may wrap the whole article, but anything at a greater boilerplate depth is not part of it.
    wrapper_depth = min(
        (branch.furniture for branch in char_counts if branch.in_article), default=0
    )
    scores = {}
    for branch, char_count in char_counts.items():
        link_factor = (
            1 - (1 - LINK_WEIGHT) * min(1, branch.link_chars / char_count) ** 2
        )
        score = importance[branch] * link_factor * BOILERPLATE_WEIGHT**branch.furniture
        if branch.in_article and branch.furniture == wrapper_depth:
            scores[branch] = ARTICLE_WEIGHT * score
        elif score >= MIN_IMPORTANCE:
            scores[branch] = score
    return scores


def select_main_text(
    blocks: list[tuple[Branch, str]],
    node_scores: Mapping[int, NodeScore],
    keep_ratio: float,
) -> str:
    """Return a page's text, excluding low-importance branches and any blocks before or after the article."""
    char_counts: Counter[Branch] = Counter()
    for branch, text in blocks:
        char_counts[branch] += len(text)
    branch_scores = {
        branch: node_scores.get(branch.node) or NodeScore() for branch in char_counts
    }
    if not (
        weighted_scores := _compute_weighted_importance(
            char_counts,
            {
                branch: node_score.importance
                for branch, node_score in branch_scores.items()
            },
        )
    ):
        return ""
    main_branch = max(
        weighted_scores,
        key=lambda branch: weighted_scores[branch] * char_counts[branch],
    )
    inner_branches = {
        branch
        for branch in char_counts
        if main_branch.encloses(branch)
        or (main_branch.in_article and branch.in_article)
    }
    weighted_scores = _compute_weighted_importance(
        char_counts,
        _compute_composite_importance(
            char_counts, branch_scores, main_branch, inner_branches
        ),
    )
    important_branches = {
        branch
        for branch, score in weighted_scores.items()
        if score
        >= weighted_scores[main_branch]
        * (KEEP_RATIO_INSIDE if branch in inner_branches else keep_ratio)
    }
    similar_branches = {
        branch
        for branch in important_branches
        if branch.kind == main_branch.kind
        and branch_scores[branch].is_rigid <= branch_scores[main_branch].is_rigid
    }
    body_branches = {
        branch
        for branch in important_branches
        if branch in inner_branches
        or branch in similar_branches
        or branch.encloses(main_branch)
    }
    body_indices = [
        index for index, (branch, _) in enumerate(blocks) if branch in body_branches
    ]
    title_indices = (
        branch.start
        for branch in important_branches
        if branch.start <= body_indices[0] and branch.has_title()
    )
    article_blocks = blocks[
        max(title_indices, default=body_indices[0]) : body_indices[-1] + 1
    ]
    return "\n\n".join(
        text for branch, text in article_blocks if branch in important_branches
    )


def _unpack_node_scores(node_scores: pa.ListArray) -> Iterator[dict[int, NodeScore]]:
    nodes, *fields = (column.to_pylist() for column in node_scores.flatten().flatten())
    entries = zip(nodes, map(NodeScore, *fields), strict=True)
    return (
        dict(islice(entries, count or 0))
        for count in node_scores.value_lengths().to_pylist()
    )


def extract_main_text(pages_df: DataFrame, keep_ratio: float = KEEP_RATIO) -> DataFrame:
    """Return page_id, url and the main `text` for each row of `pages_df` (page_id, url, html).

    Blocks are separated by a blank line. The main branch is the one with the most importance-weighted text.
    Branches outside it need at least `keep_ratio` of its importance to be kept. Null HTML and
    boilerplate-only pages produce empty text; pages without a host are scored on markup alone.
    Ties for the main branch go to the first one, and duplicate rows produce the same text.
    Pages are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    keyed_df = pages_df.select(
        F.xxhash64("page_id", "url", "html").alias("page"),
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        extract_host("url").alias("site"),
        to_utf8_bytes("html").alias("html"),
    )
    outlines_df = keyed_df.where("site <> ''").mapInArrow(
        _extract_branch_features, f"page long, outline array<{_BRANCH_FEATURES_DDL}>"
    )
    branches_df = materialize(outlines_df.select("page", F.inline("outline")))
    nodes_df = materialize(compute_node_importance(branches_df))
    scored_branches_df = salted_join(
        branches_df.select("page", "node"),
        nodes_df,
        ["node"],
        "inner",
        find_hot_keys_from_counts(nodes_df, ["node"], "pages"),
    )
    page_scores_df = summarize(
        scored_branches_df,
        ["page"],
        ratings=f"collect_set(struct(node, {', '.join(NodeScore._fields)}))",
    )

    def remove_boilerplate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            scored_pages = zip(
                _read(batch), _unpack_node_scores(batch["ratings"]), strict=True
            )
            texts = [
                select_main_text(blocks, node_scores, keep_ratio)
                for blocks, node_scores in scored_pages
            ]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    pages_with_scores_df = salted_join(
        keyed_df,
        page_scores_df,
        ["page"],
        "left",
        find_hot_document_keys(keyed_df, "page", "page_id"),
        ["page"],
    )
    return pages_with_scores_df.mapInArrow(
        remove_boilerplate, "page_id long, url string, text string"
    )
