"""HTML content extraction by site template removal: subtrees repeated across a host's pages are boilerplate.

The first pass hashes every element's subtree, and Spark counts the hashes per host. The second pass removes recurring
subtrees, along with any elements that the page's markup identifies as menus, ads or comments.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    make_valid_utf8,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from fixcast.llm.buffers import iter_chunks
from fixcast.llm.columns import (
    coalesce_to_empty,
    restore_with_results,
    to_working_frame,
)
from fixcast.llm.html_page import WHOLE_PAGE, Page
from fixcast.llm.urls import url_host
from fixcast.operators.skew import join_dimensions
from fixcast.sources.scratch import materialize

_SUBTREE = pa.struct(
    {
        "digest": pa.int64(),
        "place": pa.int64(),
        "layout": pa.int64(),
        "size": pa.int64(),
    }
)
_OUTLINE = pa.struct(
    {"content": pa.int64(), "story": pa.int64(), "subtrees": pa.list_(_SUBTREE)}
)
# A DOM position counts as content if non-recurring subtrees exceed this fraction of its text or of its stories.
_ONE_OFF_SHARE = 0.3


def find_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.6
) -> DataFrame:
    """Return a ``template`` per ``host``: hashes of its recurring subtrees and the DOM positions they rotate through.

    Recurrence alone is not enough, since several articles may quote the same sentence. A subtree is boilerplate if
    any of the following holds:

    - It appears on at least ``min_pages`` and ``min_share`` of the host's pages, e.g. a site-wide menu.
    - It is outside a marked-up article and meets both thresholds among the stories with the same layout (see
      ``Element``), e.g. a section menu. It is then removed only at that position.
    - Its position meets both thresholds within its layout and contains mostly recurring subtrees, e.g. a rotating
      ad slot.

    Pages with identical content are deduplicated. Copies that differ only in an ad or a counter count as one story
    (see ``Page.fingerprints``). ``min_share`` must also be met across stories, and a subtree counts as recurring at
    its position only if it appears in ``min_pages`` stories. This prevents an article served at many URLs, or its
    position, from being classified as boilerplate. Template size scales with a host's layout count, not page count.
    """
    if not 0 < min_share <= 1:
        raise ValueError("The share of pages must be above 0 and at most 1.")

    @arrow_udf(from_arrow_type(_OUTLINE))
    def parse_outlines(html_docs: pa.Array) -> pa.Array:
        def parse_chunk(rows: slice) -> pa.Array:
            parsed = map(Page, html_docs[rows].to_pylist())
            return pa.array(
                [(*page.fingerprints(), page.subtrees()) for page in parsed], _OUTLINE
            )

        return pa.concat_arrays([parse_chunk(rows) for rows in iter_chunks(html_docs)])

    pages_with_host = pages.select(
        url_host(coalesce_to_empty("url")).alias("host"),
        _valid_utf8_html().alias("source"),
    ).where("host != ''")
    outlines = pages_with_host.select("host", parse_outlines("source").alias("page"))
    distinct_pages = outlines.groupBy("host", "page.content", "page.story").agg(
        F.min("page.subtrees").alias("subtrees")
    )
    subtrees = distinct_pages.select("host", "story", inline("subtrees")).groupBy(
        "host", *_SUBTREE.names
    )
    subtree_counts = subtrees.agg(
        count("*").alias("pages"), count_distinct("story").alias("stories")
    )
    subtree_counts = materialize(subtree_counts, "subtrees")

    story_count = col("stories")
    text_size = col("stories") * col("size")
    is_position = isnull("digest")
    is_infrequent = isnotnull("digest") & (story_count < min_pages)
    position_stats = (
        subtree_counts.where(f"place != {WHOLE_PAGE}")
        .groupBy("host", "place", "layout")
        .agg(
            F.max(when(is_position, story_count)).alias("stories"),
            F.sum(when(is_infrequent, story_count).otherwise(0)).alias("one_offs"),
            (
                F.sum(when(is_infrequent, text_size).otherwise(0)) / F.sum(text_size)
            ).alias("one_off_text"),
        )
    )
    slot_candidates = position_stats.where(
        f"greatest(one_offs / stories, one_off_text) <= {_ONE_OFF_SHARE}D"
    )
    recurring = materialize(
        subtree_counts.where(col("pages") >= min_pages), "recurring"
    )
    recurring_subtrees = recurring.where(~is_position)
    host_candidates = recurring_subtrees.selectExpr(
        "host", "digest AS entry", f"{WHOLE_PAGE}L AS layout", "stories", "pages"
    )
    layout_candidates = recurring_subtrees.where(
        isnotnull("place") & (story_count >= min_pages)
    )
    layout_candidates = layout_candidates.selectExpr(
        "host", "digest ^ place AS entry", "layout", "stories", "NULL AS pages"
    )
    slot_candidates = slot_candidates.selectExpr(
        "host", "place AS entry", "layout", "stories", "NULL AS pages"
    )
    candidates = materialize(
        host_candidates.union(layout_candidates).union(slot_candidates), "candidates"
    )
    layout_totals = recurring.where(is_position).selectExpr(
        "host", "place AS layout", "pages AS n_pages", "stories AS n_stories"
    )
    template_entries = join_dimensions(
        candidates, (layout_totals, ["host", "layout"])
    ).where(
        f"stories / n_stories >= {min_share}D AND (pages IS NULL OR pages / n_pages >= {min_share}D)"
    )
    return template_entries.groupBy("host").agg(
        sort_array(collect_set("entry")).alias("template")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the main ``text`` from each page's full ``html``, as blocks in page order separated by blank lines.

    ``templates`` is the output of ``find_templates`` and is computed from ``pages`` by default. Character references
    are decoded, and whitespace within a block is collapsed to a single space.

    Null or empty HTML yields empty text, and runtime is near-linear regardless of page size or nesting depth. No
    template is applied if ``url`` is null or has no host. If articles tie in size, the first is used. Duplicate rows
    get identical text, and empty input returns an empty DataFrame. An existing ``text`` column is overwritten; all
    other columns are preserved.
    """

    @arrow_udf("string")
    def extract_texts(html_docs: pa.Array, page_templates: pa.Array) -> pa.Array:
        def extract_chunk(rows: slice) -> pa.Array:
            pairs = zip(
                html_docs[rows].to_pylist(),
                page_templates[rows].to_pylist(),
                strict=True,
            )
            return pa.array(
                [Page(html).main_text(set(template or ())) for html, template in pairs],
                pa.string(),
            )

        return pa.concat_arrays(
            [extract_chunk(rows) for rows in iter_chunks(html_docs)]
        )

    df = to_working_frame(
        pages, host=url_host(coalesce_to_empty("url")), source=_valid_utf8_html()
    )
    templates = (
        find_templates(pages)
        if templates is None
        else templates.select("host", "template")
    )
    return restore_with_results(
        pages,
        join_dimensions(df, (templates, "host"), how="left"),
        text=extract_texts("source", "template"),
    )


def _valid_utf8_html() -> Column:
    return make_valid_utf8(coalesce_to_empty("html"))
