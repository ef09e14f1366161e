"""Main-text extraction using wrappers (page templates) inferred from all pages of each host.

Extraction takes two passes. The first keeps only each page's token stream and the hashes and lengths of its text
blocks. These are used to infer each host's wrappers, as many as its layouts need, and to compute slot statistics.
Slots are identified by path, so statistics for shared slots are aggregated across a host's wrappers. The second pass
matches each page against the wrapper that covers it best and extracts the text of the article's slots.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_union,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.extraction.article import Evidence, select_article_blocks
from quotemill.llm.extraction.markup import make_tokenizer
from quotemill.llm.extraction.wrappers import (
    WILDCARD_NAME,
    MAX_SIBLINGS,
    Pattern,
    infer_bounded_wrappers,
    match,
)
from quotemill.llm.frames import (
    BitmapFilter,
    Materializer,
    named,
    scratch_tables,
    materialize,
    left_join_sparse,
)
from quotemill.llm.rowwise import map_rows
from quotemill.llm.text import null_to_empty
from quotemill.operators.joins import balanced_join

# Bucket counts for each round of the hierarchical merge. Streams are first merged within each layout, using the
# first count. Each host's wrappers are then merged into progressively fewer buckets.
MERGE_BUCKET_COUNTS = (1_024, 32, 1)
# A text is boilerplate if it appears in its slot on at least this many distinct pages and this fraction of the
# slot's pages.
MIN_BOILERPLATE_PAGES = 5
MIN_BOILERPLATE_RATIO = 0.8

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*)"
_CACHE_SIZE = 256


def infer_wrappers(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return one row per ``wrapper`` (see ``Pattern.from_json``), with its ``parts`` and statistics for its ``slots``.

    Each wrapper has a zero-based ``number`` within its ``host``.
    """
    html_df = pages.select(
        _extract_host(named(url_col)).alias("host"),
        null_to_empty(named(html_col)).alias("html"),
    )
    schema = "stream STRING, page BIGINT, blocks ARRAY<STRUCT<digest BIGINT, chars INT, link_chars INT>>"
    with scratch_tables(pages.sparkSession, "token-streams") as write_scratch:
        profiles = write_scratch(map_rows(html_df, _profile_pages, schema, ["host"]))
        profiles = profiles.withColumn("shape", xxhash64("host", "stream"))
        page_bounds = F.min("page").alias("first"), F.max("page").alias("last")
        shapes = write_scratch(
            profiles.groupBy("shape", "host", "stream").agg(*page_bounds)
        )
        wrappers = write_scratch(
            _merge_host_wrappers(_normalize_token_lists(shapes, write_scratch))
        )
        slot_stats = _compute_slot_statistics(profiles, shapes, wrappers, write_scratch)
        return materialize(
            wrappers.drop("addresses").join(slot_stats, ["host", "number"], "left"),
            "wrappers",
        )


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, including the headline, with one block per line.

    Character references are decoded, and whitespace within a block is collapsed to a single space. ``wrappers`` may
    come from an earlier crawl; by default they are inferred from ``pages``.

    Null HTML and pages without an article produce empty text. Pages without a URL are grouped under one host. A page
    that is the only one on its host, or that does not match the wrapper, is extracted using its own structure alone.
    Duplicate pages are counted once, so their article is not mistaken for boilerplate, but each gets an output row.
    """
    wrappers = (
        infer_wrappers(pages, url_col, html_col) if wrappers is None else wrappers
    )
    html_df = pages.select(
        named(id_col).alias("page_id"),
        named(url_col).alias("url"),
        _extract_host(named(url_col)).alias("host"),
        null_to_empty(named(html_col)).alias("html"),
    )
    return map_rows(
        _with_wrappers(html_df, wrappers, "html"),
        _extract_articles,
        "text STRING",
        ["page_id", "url"],
    )


def _extract_host(url: Column) -> Column:
    return lower(regexp_extract(null_to_empty(url), _HOST_PATTERN, 1))


def _digest(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(), digest_size=8).digest(), signed=True
    )


def _profile_pages(pages: Iterator[dict]) -> Iterator[dict]:
    tokenize = make_tokenizer()
    for page in pages:
        stream, blocks = tokenize(page["html"])
        if blocks:
            block_stats = [
                (_digest(block.text), len(block.text), block.link_chars)
                for block in blocks
            ]
            content_stats = [
                stats
                for stats, block in zip(block_stats, blocks, strict=True)
                if not block.in_furniture
            ]
            yield {
                "host": page["host"],
                "stream": stream,
                "page": _digest(repr(content_stats or block_stats)),
                "blocks": block_stats,
            }


def _normalize_token_lists(shapes: DataFrame, write_scratch: Materializer) -> DataFrame:
    """Return each shape's ``host`` and ``tokens``, replacing auto-generated element names with ``WILDCARD_NAME``.

    A name is considered generated (per page or per item) if it occurs on only one page, at a path where the host has
    more than ``MAX_SIBLINGS`` such names. Names that recur across pages are preserved.
    """

    def extract_element_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield row | {
                "parts": [
                    part
                    for part in Pattern.of_stream(row["stream"]).parts()
                    if part[-1] != ":"
                ]
            }

    parts = map_rows(
        shapes,
        extract_element_parts,
        "parts ARRAY<STRING>",
        ["shape", "host", "first", "last"],
    )
    parts = parts.withColumn("part", explode("parts")).groupBy("host", "part")
    singletons = parts.agg(
        (F.min("first") == F.max("last")).alias("is_lone"),
        F.min("shape").alias("shape"),
    ).filter("is_lone")
    singletons = write_scratch(
        singletons.withColumn("place", _mask_token_name(col("part")))
    )
    high_cardinality_paths = (
        singletons.groupBy("host", "place").count().filter(col("count") > MAX_SIBLINGS)
    )
    generated_tokens = singletons.join(
        high_cardinality_paths, ["host", "place"], "semi"
    ).groupBy("shape")
    generated_tokens = generated_tokens.agg(
        collect_set(substring_index("part", " ", -1)).alias("made_up")
    )

    def mask_if_generated(token: Column) -> Column:
        return when(
            array_contains("made_up", token), _mask_token_name(token)
        ).otherwise(token)

    tokens = transform(split("stream", " "), mask_if_generated)
    return shapes.join(generated_tokens, "shape", "left").select(
        "host", tokens.alias("tokens")
    )


def _mask_token_name(token: Column) -> Column:
    return regexp_replace(token, "[a-z]+$", WILDCARD_NAME)


def _merge_host_wrappers(shapes: DataFrame) -> DataFrame:
    """Merge each host's streams into wrappers. Streams with the same token set share a layout and are merged first."""
    layout = xxhash64(sort_array(array_distinct("tokens")))
    df = shapes.select(
        "host", layout.alias("layout"), array_join("tokens", " ").alias("stream")
    )
    rounds = [
        (xxhash64("stream"), MERGE_BUCKET_COUNTS[0], "stream"),
        *((col("layout"), n_buckets, "wrapper") for n_buckets in MERGE_BUCKET_COUNTS),
    ]
    schema = "number INT, wrapper STRING, parts ARRAY<STRING>, addresses ARRAY<BIGINT>"
    for bucket_key, n_buckets, source_col in rounds:
        bucketed_df = df.select(
            "host", "layout", source_col, pmod(bucket_key, lit(n_buckets)).alias("lane")
        )
        if source_col == "stream":
            bucketed_df = bucketed_df.withColumn("lane", xxhash64("layout", "lane"))
        sorted_df = bucketed_df.repartition("host", "lane").sortWithinPartitions(
            "host", "lane", "layout", xxhash64(source_col)
        )
        df = map_rows(sorted_df, _merge_buckets, schema, ["host", "layout"])
    return df.drop("layout")


def _merge_buckets(rows: Iterator[dict]) -> Iterator[dict]:
    for (host, _), bucket_rows in groupby(rows, lambda row: (row["host"], row["lane"])):
        first_row = next(bucket_rows)
        patterns = (
            (
                Pattern.of_stream(row["stream"])
                if "stream" in row
                else Pattern.from_json(row["wrapper"])
            )
            for row in chain([first_row], bucket_rows)
        )
        for number, wrapper in enumerate(infer_bounded_wrappers(patterns)):
            yield {
                "host": host,
                "layout": first_row["layout"],
                "number": number,
                "wrapper": wrapper.to_json(),
                "parts": sorted(wrapper.parts()),
                "addresses": list(map(_digest, wrapper.addresses())),
            }


def _with_wrappers(rows: DataFrame, wrappers: DataFrame, source_col: str) -> DataFrame:
    """Join each row to its host's best-matching wrapper, based on ``source_col`` (``html`` or ``stream``)."""
    multi_wrapper_hosts = wrappers.filter(col("number") == 1).select("host")
    if multi_wrapper_hosts.isEmpty():
        assigned_df = rows.withColumn("number", lit(0))
    else:
        keyed_df = rows.withColumn("key", xxhash64("host", source_col))
        host_filter = BitmapFilter(multi_wrapper_hosts)
        candidate_df = host_filter.possible(
            keyed_df.select("key", "host", source_col), "host"
        )
        assigned_df = left_join_sparse(
            keyed_df,
            _select_best_wrappers(candidate_df, host_filter.possible(wrappers, "host")),
        ).fillna({"number": 0})
    return balanced_join(
        assigned_df, wrappers.drop("parts", "addresses"), "host", "number", how="left"
    )


def _select_best_wrappers(rows: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return, for each ``key``, the ``number`` of the wrapper that covers the most parts of the page.

    Only wrappers containing the page's rarest parts are candidates. A wrapper inferred from the page contains all of
    its parts, by name or as ``WILDCARD_NAME``, so it is always a candidate.
    """

    def extract_parts(pages: Iterator[dict]) -> Iterator[dict]:
        tokenize = make_tokenizer()
        get_parts = lru_cache(_CACHE_SIZE)(
            lambda stream: sorted(Pattern.of_stream(stream).parts())
        )
        return (
            row
            | {
                "own": get_parts(
                    row["stream"] if "stream" in row else tokenize(row["html"])[0]
                )
            }
            for row in pages
        )

    with scratch_tables(rows.sparkSession, "layouts") as write_scratch:
        pages = write_scratch(
            map_rows(rows, extract_parts, "own ARRAY<STRING>", ["key", "host"])
        )
        pages = pages.withColumn("layout", xxhash64("host", "own"))
        layouts = write_scratch(pages.drop("key").distinct())
        wrapper_parts = wrappers.select(
            "host", "number", explode("parts").alias("part")
        )
        layout_parts = layouts.withColumn(
            "part", explode(array_union("own", transform("own", _mask_token_name)))
        )
        part_counts = layout_parts.drop("own").join(
            wrapper_parts.groupBy("host", "part").count(), ["host", "part"]
        )
        rarest_parts = part_counts.groupBy(
            "layout", "host", col("part").endswith(WILDCARD_NAME).alias("is_any")
        )
        rarest_parts = rarest_parts.agg(
            F.min(struct("count", "part"))["part"].alias("part")
        )
        candidates = rarest_parts.join(wrapper_parts, ["host", "part"]).join(
            layouts.drop("host"), "layout"
        )
        candidates = candidates.join(
            wrappers.select("host", "number", "parts"), ["host", "number"]
        )
        unmatched_by_name = array_except("own", "parts")
        unmatched_by_wildcard = array_except(
            transform(unmatched_by_name, _mask_token_name), "parts"
        )
        best_number = F.min(
            struct(size(unmatched_by_wildcard), size(unmatched_by_name), "number")
        )["number"].alias("number")
        best_wrappers = write_scratch(candidates.groupBy("layout").agg(best_number))
        keys = pages.select("key", "layout").distinct()
        return materialize(
            balanced_join(keys, best_wrappers, "layout").drop("layout"),
            "wrapper-choices",
        )


def _make_cached_matcher():
    """Return an LRU-cached function that maps a wrapper and a token stream to the page's tree and slot IDs.

    A text block with no matching slot in the wrapper gets an ID derived from its path in the page.
    """

    @lru_cache(_CACHE_SIZE)
    def parse_wrapper(wrapper: str | None) -> tuple[Pattern, list[int]]:
        pattern = Pattern.from_json(wrapper) if wrapper else Pattern()
        return pattern, list(map(_digest, pattern.addresses()))

    @lru_cache(_CACHE_SIZE)
    def match_stream(wrapper: str | None, stream: str) -> tuple[Pattern, list[int]]:
        pattern, slot_ids = parse_wrapper(wrapper)
        page, slots = match(pattern, Pattern.of_stream(stream))
        page_paths = list(page.addresses(numbered=False)) if None in slots else []
        return page, [
            _digest(page_paths[i]) if slot is None else slot_ids[slot]
            for i, slot in enumerate(slots)
        ]

    return match_stream


def _compute_slot_statistics(
    profiles: DataFrame,
    shapes: DataFrame,
    wrappers: DataFrame,
    write_scratch: Materializer,
) -> DataFrame:
    def assign_slots(rows: Iterator[dict]) -> Iterator[dict]:
        match_stream = _make_cached_matcher()
        return (
            row | {"slot": match_stream(row["wrapper"], row["stream"])[1]}
            for row in rows
        )

    matched_shapes = _with_wrappers(shapes, wrappers, "stream")
    slots = write_scratch(
        map_rows(
            matched_shapes,
            assign_slots,
            "slot ARRAY<BIGINT>",
            ["shape", "host", "number"],
        )
    )
    slot_blocks = balanced_join(
        profiles.drop("stream"), slots.select("shape", "slot"), "shape"
    )
    slot_blocks = slot_blocks.select(
        "host", "page", inline(arrays_zip("slot", "blocks"))
    )

    n_pages = col("n_pages")
    doc_frequency = col("on_pages")
    text_stats = slot_blocks.groupBy(
        "host", "slot", "blocks.digest", "blocks.chars"
    ).agg(
        count_distinct("page").alias("on_pages"),
        F.max("blocks.link_chars").alias("link_chars"),
    )
    page_counts = write_scratch(
        slot_blocks.groupBy("host", "slot").agg(count_distinct("page").alias("n_pages"))
    )
    is_boilerplate = (doc_frequency >= MIN_BOILERPLATE_PAGES) & (
        doc_frequency >= MIN_BOILERPLATE_RATIO * n_pages
    )
    slot_stats = balanced_join(text_stats, page_counts, "host", "slot").groupBy(
        "host", "slot", "n_pages"
    )
    slot_stats = slot_stats.agg(
        (
            F.sum(when(is_boilerplate, 0).otherwise(col("chars") * doc_frequency))
            / n_pages
        ).alias("chars"),
        (
            F.sum(when(doc_frequency == 1, col("chars")).otherwise(0)) / F.sum("chars")
        ).alias("novelty"),
        (F.sum("link_chars") / F.sum("chars")).alias("link_share"),
        collect_list(when(is_boilerplate, col("digest"))).alias("fixed"),
    )
    wrapper_slots = slots.select("host", "number", explode("slot").alias("slot"))
    wrapper_slots = wrapper_slots.union(
        wrappers.select("host", "number", explode("addresses"))
    ).distinct()
    slots_agg = collect_list(struct(*slot_stats.drop("host").columns)).alias("slots")
    return (
        slot_stats.join(wrapper_slots, ["host", "slot"])
        .groupBy("host", "number")
        .agg(slots_agg)
    )


def _extract_articles(pages: Iterator[dict]) -> Iterator[dict]:
    tokenize = make_tokenizer()
    match_stream = _make_cached_matcher()
    for row in pages:
        stream, blocks = tokenize(row["html"])
        page, slots = match_stream(row["wrapper"], stream)
        stats_by_slot = {stats["slot"]: stats for stats in row["slots"] or ()}
        block_counts = Counter(slots)
        evidence = []
        for block, slot in zip(blocks, slots, strict=True):
            if stats := stats_by_slot.get(slot):
                is_boilerplate = (
                    bool(stats["fixed"]) and _digest(block.text) in stats["fixed"]
                )
                avg_chars = stats["chars"] / block_counts[slot] or len(block.text)
                evidence.append(
                    Evidence(
                        stats["n_pages"],
                        avg_chars,
                        stats["novelty"],
                        stats["link_share"],
                        is_boilerplate,
                    )
                )
            else:
                evidence.append(Evidence.of_lone(block))
        yield {
            "page_id": row["page_id"],
            "url": row["url"],
            "text": "\n".join(select_article_blocks(page, blocks, evidence)),
        }
