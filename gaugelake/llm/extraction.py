"""Extract the main text of web pages, using a wrapper inferred from all pages of each host."""

import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.arrays import Batches, select_and_append_columns, rebatch_by_size
from gaugelake.llm.article import has_article_body, mark_article
from gaugelake.llm.expressions import null_to_empty, to_utf8_bytes
from gaugelake.llm.markup import tokenize_html
from gaugelake.llm.tables import materialise_lookup
from gaugelake.llm.wrappers import Term, match_page, generalise, build_page_wrapper

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_SALT_BUCKETS = 32
_BATCH_BYTES = 8 * 2**20
_ROWS_PER_BATCH = 1_000
_WRAPPER_CACHE_SIZE = 256

_WRAPPERS_SCHEMA = "host string, salt long, layout string, wrapper string"


def infer_wrappers(pages_df: DataFrame) -> DataFrame:
    """Return one row per host with its ``pages`` count, ``pattern``, and ``wrapper`` as JSON.

    Pages are never shuffled. Each task pre-aggregates its pages by layout, and each host's layouts
    are then generalised in a salted two-stage aggregation with a deterministic order. This spreads
    skewed hosts across tasks and makes the result independent of the input partitioning.
    """
    layouts_df = (
        _with_hosts(pages_df)
        .select("host", "content")
        .mapInArrow(_merge_wrappers_by_layout, _WRAPPERS_SCHEMA)
    )
    sort_columns = "host", "salt", "layout"
    salted_df = layouts_df.repartition("host", "salt").sortWithinPartitions(
        *sort_columns
    )
    partial_df = salted_df.mapInArrow(_merge_wrappers_by_salt, _WRAPPERS_SCHEMA)
    by_host_df = partial_df.repartition("host").sortWithinPartitions(*sort_columns)
    return by_host_df.mapInArrow(
        _finalise_wrappers, "host string, pages long, pattern string, wrapper string"
    )


def extract_text(
    pages_df: DataFrame, wrappers_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, url`` and the article ``text`` for each page, with one line per block.

    ``wrappers_df`` is inferred from ``pages_df`` by default. A page with no text in its host's
    usual article slots may use another template, so article detection is rerun on the part of the
    wrapper that it matches. Unmatched content and pages from unknown hosts are classified using
    the page's own markup.

    Null HTML and pages without an article produce empty text. Pages are processed in full,
    regardless of length or nesting depth. Null and relative URLs are grouped under one host. Every
    row gets a result regardless of its id, and duplicate pages do not cause their article to be
    classified as template text. Other columns are ignored, and empty input produces empty output.
    """
    wrappers_df = infer_wrappers(pages_df) if wrappers_df is None else wrappers_df
    joined_df = _with_hosts(pages_df).join(
        materialise_lookup(wrappers_df.select("host", "wrapper")), "host", "left"
    )
    return joined_df.drop("host").mapInArrow(
        _extract_batches, "page_id long, url string, text string"
    )


def extract_article(content: bytes, wrapper: Term | None) -> str:
    """Extract the main text of a single page."""
    page_tokens = tokenize_html(content.decode("utf-8-sig", errors="replace"))
    page, texts = build_page_wrapper(page_tokens)
    article_flags = {}
    if wrapper:
        matched = match_page(wrapper, page, texts)
        article_flags = _get_article_flags(matched)
        if not any(article_flags.values()) and has_article_body(mark_article(matched)):
            article_flags = _get_article_flags(matched)
    if len(article_flags) < len(texts):
        article_flags = (
            _get_article_flags(mark_article(build_page_wrapper(page_tokens)[0]))
            | article_flags
        )
    return "\n".join(text for index, text in enumerate(texts) if article_flags[index])


def _get_article_flags(marked_wrapper: Term) -> dict[int, bool]:
    """Map the index of each text block matched by the wrapper to whether it is article text."""
    return {
        index: slot.is_main for slot in marked_wrapper.slots() for index in slot.held
    }


def _with_hosts(pages_df: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    return pages_df.select(
        F.col("page_id").cast("long"),
        "url",
        host,
        to_utf8_bytes("html").alias("content"),
    )


def _layout_key(term: Term) -> str:
    """Build a key from everything that affects how a wrapper aligns.

    Wrappers with the same key can be merged in any order.
    """
    return f"{' '.join(term.symbol)}{term.lead:x}({''.join(map(_layout_key, term.children))})"


def _merge_wrappers_by_layout(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "content", _BATCH_BYTES):
        wrappers: dict[tuple[str, str], Term] = {}
        for host, content in zip(
            batch["host"].to_pylist(), batch["content"].to_pylist()
        ):
            page, _ = build_page_wrapper(
                tokenize_html(content.decode("utf-8-sig", errors="replace"))
            )
            key = host, _layout_key(page)
            wrappers[key] = generalise(wrappers[key], page) if key in wrappers else page
        yield from _rows_to_batches(
            _wrapper_row(
                host, zlib.crc32(layout.encode()) % _SALT_BUCKETS, layout, wrapper
            )
            for (host, layout), wrapper in wrappers.items()
        )


def _merge_wrappers_by_salt(batches: Batches) -> Batches:
    merged = _reduce_wrappers_by_key(batches, itemgetter("host", "salt"))
    return _rows_to_batches(
        _wrapper_row(host, salt, str(salt), wrapper) for (host, salt), wrapper in merged
    )


def _finalise_wrappers(batches: Batches) -> Batches:
    return _rows_to_batches(
        {
            "host": host,
            "pages": wrapper.uses,
            "pattern": wrapper.pattern(),
            "wrapper": mark_article(wrapper).to_json(),
        }
        for host, wrapper in _reduce_wrappers_by_key(batches, itemgetter("host"))
    )


def _reduce_wrappers_by_key(batches: Batches, key_func: itemgetter) -> Iterator[tuple]:
    """Merge sorted rows into one wrapper per key, with at most three wrappers in memory at once."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group_rows in groupby(rows, key_func):
        layout_wrappers = (
            reduce(generalise, (Term.from_json(row["wrapper"]) for row in layout_rows))
            for _, layout_rows in groupby(group_rows, itemgetter("layout"))
        )
        yield key, reduce(generalise, layout_wrappers)


def _extract_batches(batches: Batches) -> Batches:
    parse_wrapper = lru_cache(_WRAPPER_CACHE_SIZE)(Term.from_json)
    for batch in rebatch_by_size(batches, "content", _BATCH_BYTES):
        rows = zip(batch["content"].to_pylist(), batch["wrapper"].to_pylist())
        texts = [
            extract_article(content, wrapper and parse_wrapper(wrapper))
            for content, wrapper in rows
        ]
        yield select_and_append_columns(batch, ["page_id", "url"], text=texts)


def _wrapper_row(host: str, salt: int, layout: str, wrapper: Term) -> dict:
    return {"host": host, "salt": salt, "layout": layout, "wrapper": wrapper.to_json()}


def _rows_to_batches(rows: Iterator[dict]) -> Batches:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
