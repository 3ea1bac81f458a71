"""Main text extraction from web pages by per-site template removal.

A site's template is the content repeated across its pages, regardless of markup. The first pass hashes
every element subtree and counts it per host. The second pass removes recurring subtrees, and then any
elements that the markup identifies as boilerplate (page chrome). That step is needed because ads and user
comments vary between pages, and hosts with few pages provide too little data to detect a template.

Only hashes are shuffled for counting. A host's template has at most `1 / min_share` times as many
subtrees as its average page, so it fits in a single row regardless of the host's page count.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from txrisk.llm.batches import block_bounds, map_texts, struct_array
from txrisk.llm.columns import text_or_empty, unique_column_name, with_struct_fields
from txrisk.llm.html_outline import Outline, parse_outline
from txrisk.llm.salting import salted_lookup
from txrisk.sources.scratch import materialize, materialize_result

MIN_PAGES = 3
MIN_SHARE = 0.3

# Articles on the same site can legitimately share sentences, so stricter thresholds apply inside an article.
MIN_PAGES_IN_ARTICLE = 8
MIN_SHARE_IN_ARTICLE = 0.8


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Detect templates with `find_templates` and strip them from the same pages with `remove_templates`."""
    return remove_templates(pages, find_templates(pages, min_pages, min_share))


def find_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the `template` of each `host`: the subtrees on at least `min_pages` and `min_share` of its pages.

    Pages are deduplicated by main text, so copies of an article are not mistaken for a template.
    Pages whose `url` is null or has no host are ignored.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")

    def build() -> DataFrame:
        hashes = map_texts(
            _html_column(), _hash_pages, "content binary, subtrees array<long>"
        )
        with_host = pages.filter(_host_column().isNotNull()).select(
            _host_column().alias("host"), hashes.alias("page")
        )
        deduped = materialize(
            with_host.groupBy("host", "page.content").agg(
                F.min("page.subtrees").alias("subtrees")
            )
        )

        count = F.col("count")
        host_pages = F.col("host_pages")
        counts = (
            deduped.select("host", F.explode("subtrees").alias("subtree"))
            .groupBy("host", "subtree")
            .count()
        )
        host_sizes = materialize(deduped.groupBy("host").count())
        recurring = salted_lookup(
            counts.filter(count >= min_pages),
            F.col("host"),
            host_sizes,
            "host_pages",
            "subtree",
        )
        is_pervasive = (count >= MIN_PAGES_IN_ARTICLE) & (
            count >= MIN_SHARE_IN_ARTICLE * host_pages
        )
        template = F.collect_list(
            F.struct("subtree", is_pervasive.alias("pervasive"))
        ).alias("template")
        return (
            recurring.filter(count >= min_share * host_pages)
            .groupBy("host")
            .agg(template)
        )

    return materialize_result(pages.sparkSession, build)


def remove_templates(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each page's main `text`, its length `n_chars`, and the number of removed blocks `n_template_blocks`.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined by a blank line. If the page has an article or main element, the text is taken from it; otherwise,
    blocks that are mostly links are dropped as navigation. Null, empty or textless `html` yields an empty
    text. Malformed markup is parsed on a best-effort basis. Duplicate rows are preserved.
    """

    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for html_docs, host_templates in batches:
            for start, end in block_bounds(html_docs):
                outlines = map(parse_outline, html_docs[start:end].to_pylist())
                texts, block_counts = zip(
                    *map(
                        _strip_template, outlines, host_templates[start:end].to_pylist()
                    )
                )
                lengths = pa.array(map(len, texts))
                yield struct_array(
                    text=pa.array(texts),
                    n_chars=lengths,
                    n_template_blocks=pa.array(block_counts),
                )

    template_col = unique_column_name(pages, "template")
    with_template = salted_lookup(
        pages, _host_column(), templates, template_col, F.struct("page_id", "url")
    )
    extracted = F.arrow_udf(
        extract, "text string, n_chars long, n_template_blocks long"
    )(_html_column(), template_col)
    return with_struct_fields(with_template, extracted).drop(template_col)


def _html_column() -> Column:
    return F.make_valid_utf8(text_or_empty("html"))


def _host_column() -> Column:
    host = F.regexp_extract(
        F.lower("url"),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def _hash_pages(blocks: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for html_docs in blocks:
        content_hashes, subtree_hashes = [], []
        for page in map(parse_outline, html_docs.to_pylist()):
            content_hashes.append(xxh3_64_digest(_render_main_text(page, []).encode()))
            subtree_hashes.append(sorted(set(page.subtrees.values())))
        yield struct_array(
            content=pa.array(content_hashes),
            subtrees=pa.array(subtree_hashes, pa.list_(pa.int64())),
        )


def _strip_template(page: Outline, template: list[dict] | None) -> tuple[str, int]:
    is_pervasive = {entry["subtree"]: entry["pervasive"] for entry in template or ()}
    removed_ranges = [
        block_range
        for block_range, subtree in page.subtrees.items()
        if subtree in is_pervasive
        and (
            is_pervasive[subtree]
            or not any(page.blocks[i].in_article for i in block_range)
        )
    ]
    return _render_main_text(page, removed_ranges), len(page.blocks) - len(
        page.outside(removed_ranges)
    )


def _render_main_text(page: Outline, removed_ranges: list[range]) -> str:
    blocks = page.outside(removed_ranges + page.chrome)
    if any(block.in_article for block in page.outside(page.chrome)):
        return "\n\n".join(block.text for block in blocks if block.in_article)
    return "\n\n".join(block.text for block in blocks if not block.mostly_links)
