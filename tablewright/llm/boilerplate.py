"""Main content extraction for web pages, using a per-host suffix array to detect boilerplate.

A suffix array over the concatenated tokens of a host's pages gives the number of distinct pages containing each
long substring. Blocks covered by repeated substrings are removed as boilerplate, and the run of unique blocks is kept.

Repetition alone is not enough: comments and rotating ads never repeat, a host may have only one page, and
articles quote each other. Blocks that the markup identifies as page chrome are therefore also removed, and within
an article body, repeated text only counts as template text if it appears on nearly every page of the host.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise, takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright.llm.arrays import iter_batch_slices
from tablewright.llm.host_repeats import (
    HOST_TYPE,
    HostShard,
    BoilerplateConfig,
    compress_blocks,
    frequent_substrings,
    apply_to_cogrouped_shards,
)
from tablewright.llm.markup import (
    ARTICLE,
    FURNITURE,
    MAIN,
    TextBlock,
    extract_text_blocks,
)
from tablewright.llm.urls import url_host
from tablewright.operators.joins import lookup_join

_BATCH_BYTES = 2 << 20

# Maximum fraction of a body that can be template text. Above this, the pages are treated as near-duplicates.
_MAX_BODY_TEMPLATE_RATIO = 0.8

# Python rejects integer strings with thousands of digits, so decoding such a character reference would fail.
_OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")


def extract_main_text(
    pages: DataFrame,
    repeats: BoilerplateConfig = BoilerplateConfig(),
    shard_pages: int = 200,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns ``page_id``, ``url``, ``text`` (the article's blocks in page order, joined by single spaces) and
    ``n_repeated_blocks`` (the number of repeated blocks removed). Hosts with more than ``shard_pages`` pages or
    ``shard_bytes`` of HTML are hash-partitioned into shards of that size. Sharding does not affect the result.

    Null or empty HTML produces empty text, and pages without a host are grouped as one site. Duplicate rows and rows
    with a null id each produce an output row. Other columns are ignored, and empty input produces empty output.
    """
    html = coalesce(make_valid_utf8(col("html").cast("string")), lit(""))
    df = pages.select(
        "page_id", "url", url_host(col("url")).alias("name"), html.alias("html")
    )
    n_shards = ceil(
        greatest(count("*") / shard_pages, F.sum(octet_length("html")) / shard_bytes)
    )
    host_sizes_df = df.groupBy("name").agg(
        count("*").alias("n_pages"), n_shards.alias("n_shards")
    )
    df = (
        lookup_join(df, host_sizes_df.filter("n_shards > 1"), "name", "left")
        .fillna(1, "n_shards")
        .select(
            struct("name", "n_pages", "n_shards").cast(HOST_TYPE).alias("host"),
            pmod(xxhash64("page_id", "url"), "n_shards").alias("shard"),
            "page_id",
            "url",
            "html",
        )
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(
                pc.binary_length(batch["html"]).to_numpy(), _BATCH_BYTES
            ):
                html_docs = (
                    _OVERLONG_CHAR_REFERENCE.sub("\ufffd", doc)
                    for doc in batch["html"][chunk].to_pylist()
                )
                blocks = pa.array(
                    [compress_blocks(extract_text_blocks(doc)) for doc in html_docs],
                    pa.binary(),
                )
                yield batch[chunk].drop_columns("html").append_column("blocks", blocks)

    # Parse pages map-side so that only their text is shuffled. Every pass reuses the same shuffle output.
    parsed_df = df.mapInArrow(
        parse_batches, StructType(df.schema.fields[:-1]).add("blocks", "binary")
    )
    schema = (
        StructType(df.schema.fields[2:4])
        .add("text", "string")
        .add("n_repeated_blocks", "long")
    )
    return apply_to_cogrouped_shards(
        parsed_df,
        frequent_substrings(parsed_df, repeats),
        partial(_extract_shard_text, repeats),
        schema,
    )


def _extract_shard_text(
    repeats: BoilerplateConfig, rows: pa.Table, frequent: pa.Table
) -> pa.Table:
    shard = HostShard(rows, repeats)
    blocks = shard.blocks
    is_repeated, is_template = shard.covered_blocks(frequent)
    texts, n_removed = [], []
    for start, end in pairwise(shard.first_blocks.tolist()):
        selected = [
            start + i
            for i in _select_article_blocks(
                blocks[start:end], is_repeated[start:end], is_template[start:end]
            )
        ]
        texts.append(" ".join(blocks[i].text for i in selected))
        n_removed.append(
            sum(is_repeated[start:end]) - sum(is_repeated[i] for i in selected)
        )
    return pa.table(
        {
            "page_id": rows["page_id"],
            "url": rows["url"],
            "text": texts,
            "n_repeated_blocks": n_removed,
        }
    )


def _select_article_blocks(
    blocks: Sequence[TextBlock],
    is_repeated: Sequence[bool],
    is_template: Sequence[bool],
) -> list[int]:
    """Return the indices of the blocks that make up a page's article."""
    region = _select_main_region(blocks, is_repeated)
    if region == FURNITURE:
        return []
    candidates = [i for i, block in enumerate(blocks) if block.region == region]
    h1_containers = {blocks[i].container for i in candidates if blocks[i].heading == 1}
    if region == ARTICLE and len(h1_containers) == 1:
        candidates = [i for i in candidates if blocks[i].container in h1_containers]
    prose = [i for i in candidates if region == ARTICLE or not blocks[i].is_links]
    unique = [i for i in prose if not is_repeated[i]]

    # The body is the container with the most unique text. Duplicate pages have none, so fall back to repeated text.
    container_lengths = Counter()
    for i in (
        unique
        or [i for i in prose if not is_template[i]]
        or (prose if region == ARTICLE else [])
    ):
        container_lengths[blocks[i].container] += len(blocks[i].text)
    if not container_lengths:
        return []
    body_container = max(container_lengths, key=container_lengths.get)
    core_indices = [i for i in prose if blocks[i].container == body_container]
    if region == ARTICLE:
        # An article is self-contained, so treat other articles on the page as teasers or comments.
        unique = [i for i in unique if blocks[i].container == body_container]
    else:
        # Without article markup, use the surrounding template blocks as the article's boundaries.
        is_boilerplate = is_repeated if body_container == 0 and unique else is_template
        core_indices = [
            i for i in core_indices if not is_boilerplate[i]
        ] or core_indices
    body = [i for i in prose if core_indices[0] <= i <= core_indices[-1]]
    selected = [i for i in body if not is_template[i]]
    if _total_text_length(blocks, selected) < (
        1 - _MAX_BODY_TEMPLATE_RATIO
    ) * _total_text_length(blocks, body):
        selected = body

    # Extend the selection to unique blocks adjacent to the body or in other containers of the same kind.
    first_block = blocks[core_indices[0]]
    is_unique = set(unique).__contains__

    def extends_body(i: int) -> bool:
        is_title = blocks[i].heading > 0 and i < core_indices[0]
        return is_unique(i) and (blocks[i].depth <= first_block.depth or is_title)

    related = [
        i for i in unique if region == MAIN or blocks[i].path == first_block.path
    ]
    before = takewhile(extends_body, range(core_indices[0] - 1, -1, -1))
    after = takewhile(extends_body, range(core_indices[-1] + 1, len(blocks)))
    return sorted({*selected, *related, *before, *after})


def _select_main_region(
    blocks: Sequence[TextBlock], repeated_mask: Sequence[bool]
) -> int:
    """Return the highest-priority region on the page.

    Articles are ignored as teasers or comments when each is shorter than the unique text of some non-article
    container, and either there are several of them or they contain only links.
    """
    article_lengths = Counter()
    body_lengths = Counter()
    for block, is_repeated in zip(blocks, repeated_mask):
        if block.region == ARTICLE:
            article_lengths[block.container] += len(block.text)
        elif block.region != FURNITURE and not (is_repeated or block.is_links):
            body_lengths[block.container] += len(block.text)
    regions = {block.region for block in blocks}
    is_listing = len(article_lengths) > 1 or all(
        block.is_links for block in blocks if block.region == ARTICLE
    )
    if is_listing and max(article_lengths.values(), default=0) < max(
        body_lengths.values(), default=0
    ):
        regions.discard(ARTICLE)
    return max(regions, default=FURNITURE)


def _total_text_length(blocks: Sequence[TextBlock], indices: Sequence[int]) -> int:
    return sum(len(blocks[i].text) for i in indices)
