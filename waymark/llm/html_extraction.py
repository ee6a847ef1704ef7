"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages with similar paths on the same host share a template. Aligning their text lines by longest
common subsequence (LCS) therefore identifies the template without site-specific rules.

Diffing alone has two limitations, which markup heuristics mitigate where possible: adverts and
comments vary between pages but are not article text, and two articles may quote the same paragraph.
"""

from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, batched, chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lag,
    lead,
    lit,
    lower,
    regexp_extract,
    spark_partition_id,
    struct,
    substring_index,
    when,
    xxhash64,
)

from waymark.llm.buffers import lengths_to_offsets
from waymark.llm.html_lines import Line, extract_text_lines
from waymark.llm.html_markup import select_article_lines, drop_boilerplate_lines
from waymark.llm.html_partners import (
    Outline,
    are_near_duplicates,
    are_exact_duplicates,
    find_nearest_partner,
    find_partner_for_duplicate,
)
from waymark.session import get_shuffle_partitions
from waymark.sources.scratch import materialize

# Number of distinct pages compared on each side. A run of consecutive duplicates counts as one.
NEIGHBOUR_RADIUS = 3
EXTRACTED_SCHEMA = (
    "page_id long, url string, text string, partner_id long, n_shared_lines long"
)

_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_PAGE_BATCH_SIZE = 256
_NEIGHBOUR_OFFSETS = [
    sign * distance for distance in range(1, NEIGHBOUR_RADIUS + 1) for sign in (-1, 1)
]
_ROUTING_SCHEMA = "key string, digest long, page_id long, home int, range int"
_NUMBERED_SCHEMA = (
    "range int, key string, digest long, page_id long, hashes binary, near_copies boolean, "
    "run long, opens_run boolean, closes_run boolean, "
    "version long, opens_version boolean, closes_version boolean"
)
_ARROW_TYPES = {"long": "int64", "int": "int32", "boolean": "bool"}


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Extract the article text from each ``(page_id, url, html)`` row, joining blocks by newlines.

    Returns ``page_id``, ``url``, ``text``, ``partner_id`` (the page it was diffed against) and
    ``n_shared_lines`` (lines removed because the partner also has them). The partner is the
    non-duplicate neighbour on the same host with the longest common path prefix, regardless of how
    many duplicates lie between them. Ties go to the closer page, then to the earlier one, with a
    run of duplicates counting as one page. Pages without a partner, such as those with a null URL,
    are extracted from markup alone. Null HTML produces empty text, and duplicate input rows each
    produce an output row. If ``use_markup`` is false, the text is every visible line that is not
    shared. Pages are never truncated, other columns are ignored, and empty input returns no rows.

    Pages are range-partitioned evenly by host and path, so a large host spreads over many tasks.
    The few pages near a boundary are replicated to the adjacent partition, which makes the result
    independent of the boundaries. A first pass shuffles only line hashes, to find the runs of
    duplicates and their neighbours. Each page's HTML is then compressed and shuffled once.
    """
    html = coalesce("html", lit("")).cast("binary")
    keyed_pages = pages.select(
        _sort_key(col("url"), col("page_id")).alias("key"),
        xxhash64(html).alias("digest"),
        col("page_id").cast("long"),
        "url",
        html.alias("html"),
    )
    lower_bounds, partitions_by_key = _compute_range_partitions(
        keyed_pages.select("key").distinct()
    )
    boundaries = lower_bounds[1:]

    def route_row(row: dict) -> Iterator[dict]:
        home_partition = bisect_right(boundaries, row["key"])
        return (
            row | {"home": home_partition, "range": target}
            for target in partitions_by_key.get(row["key"], [home_partition])
        )

    def hash_and_route(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            hashes, sizes = _compute_line_hashes_and_sizes(
                *_parse_page(row.pop("html"), use_markup)
            )
            packed = {
                "hashes": _pack_numbers(hashes, "<u8"),
                "sizes": _pack_numbers(sizes, "<u4"),
            }
            yield from route_row(row | packed)

    def compress_and_route(rows: Iterator[dict]) -> Iterator[dict]:
        compress = zstandard.ZstdCompressor(1).compress
        for row in rows:
            yield from route_row(row | {"html": compress(row["html"])})

    def repartition_and_sort(rows: DataFrame, *tiebreakers: Column) -> DataFrame:
        partitioned = rows.repartitionById(max(len(lower_bounds), 1), "range")
        return partitioned.sortWithinPartitions("range", "key", "digest", *tiebreakers)

    outlines = _map_rows(
        keyed_pages.drop("url"),
        hash_and_route,
        f"{_ROUTING_SCHEMA}, hashes binary, sizes binary",
    )
    numbered_pages = materialize(
        _map_rows(repartition_and_sort(outlines), _number_runs, _NUMBERED_SCHEMA)
    )
    compressed_pages = _map_rows(
        keyed_pages, compress_and_route, f"{_ROUTING_SCHEMA}, url string, html binary"
    )
    combined = compressed_pages.unionByName(
        _find_distant_neighbours(numbered_pages), allowMissingColumns=True
    )
    ordered = repartition_and_sort(
        combined, F.abs("step").asc_nulls_last(), col("step")
    )
    return _map_rows(
        ordered, lambda rows: _diff_pages(rows, use_markup), EXTRACTED_SCHEMA
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], ddl_schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields rows matching ``ddl_schema``."""
    fields = map(str.split, ddl_schema.split(","))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES.get(dtype, dtype)) for name, dtype in fields]
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.slice(start, _PAGE_BATCH_SIZE).to_pylist()
            for batch in batches
            for start in range(0, len(batch), _PAGE_BATCH_SIZE)
        )
        for chunk in batched(func(rows), _PAGE_BATCH_SIZE):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(map_batches, ddl_schema)


def _sort_key(url: Column, page_id: Column) -> Column:
    """Build a key from host, path, query and id, ignoring scheme, credentials, port and fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group) for group in (1, 2)
    )
    return concat_ws("\0", lower(host), path, coalesce(page_id.cast("string"), lit("")))


def _compute_range_partitions(
    keys: DataFrame,
) -> tuple[list[str], dict[str, list[int]]]:
    """Return each partition's lower bound and the target partitions of each key near a boundary.

    Reads only ids and URLs, and collects ``2 * NEIGHBOUR_RADIUS`` keys per shuffle partition.
    """
    # Set the partition count explicitly, or Spark would size it for the keys rather than the pages.
    partitioned = keys.repartitionByRange(
        get_shuffle_partitions(keys.sparkSession), "key"
    )
    assignments = materialize(partitioned.withColumn("part", spark_partition_id()))
    key_window = Window.partitionBy("part").orderBy("key")
    near_start, near_end = (
        shift("key", NEIGHBOUR_RADIUS).over(key_window).isNull()
        for shift in (lag, lead)
    )
    boundary_rows = sorted(
        assignments.select("key", "part", (near_start | near_end).alias("near"))
        .filter("near")
        .collect()
    )
    lower_bounds = {
        part: next(rows).key
        for part, rows in groupby(boundary_rows, lambda row: row.part)
    }
    range_ids = {part: range_id for range_id, part in enumerate(lower_bounds)}
    partitions_by_key = {
        row.key: sorted(
            {
                range_ids[neighbour.part]
                for neighbour in boundary_rows[
                    max(i - NEIGHBOUR_RADIUS, 0) : i + NEIGHBOUR_RADIUS + 1
                ]
            }
        )
        for i, row in enumerate(boundary_rows)
    }
    return list(lower_bounds.values()), partitions_by_key


@dataclass(eq=False)
class _Page:
    row: dict
    outline: Outline
    lines: Sequence[Line] = ()
    content: Sequence[Line] = ()
    # Neighbours of this page's run, closest first. Only populated if there are duplicates nearby.
    outside: Sequence[Outline] = ()
    # The nearest page on each side that is not an exact duplicate. Only populated within a run.
    unequal: Sequence[Outline] = ()
    copies_previous: bool = False
    equals_previous: bool = False


def _parse_page(html: bytes, use_markup: bool) -> tuple[list[Line], list[Line]]:
    """Parse a page and return all its lines and its candidate content lines."""
    lines = extract_text_lines(html.decode("utf-8-sig", "replace"))
    return lines, drop_boilerplate_lines(lines) if use_markup else lines


def _compute_line_hashes_and_sizes(
    lines: Sequence[Line], content: Sequence[Line]
) -> tuple[list[int], list[int]]:
    content_set = set(content)
    hashes = [xxhash.xxh3_64_intdigest(line.text.encode()) for line in lines]
    return hashes, [len(line.text) if line in content_set else 0 for line in lines]


def _pack_numbers(numbers: list[int], dtype: str) -> bytes:
    return np.array(numbers, dtype).tobytes()


def _build_outline(
    key: str, page_id: int | None, hashes: list[int], sizes: list[int]
) -> Outline:
    host, path = key.rpartition("\0")[0].split("\0", 1)
    return Outline(page_id, host, path, hashes, sizes)


def _unpack_outline(key: str, row: dict) -> Outline:
    hashes = np.frombuffer(row["hashes"], "<u8")
    sizes = np.frombuffer(row.get("sizes", b""), "<u4")
    return _build_outline(key, row["page_id"], hashes.tolist(), sizes.tolist())


def _iter_with_neighbours(
    pages: Iterable[_Page],
) -> Iterator[tuple[_Page, dict[int, _Page]]]:
    """Yield each page in its home partition with its same-host neighbours, keyed by offset."""
    for range_id, range_pages in groupby(pages, lambda page: page.row["range"]):
        window = deque([None] * (2 * NEIGHBOUR_RADIUS + 1), 2 * NEIGHBOUR_RADIUS + 1)
        for next_page in chain(range_pages, [None] * NEIGHBOUR_RADIUS):
            if next_page and _is_same_host(next_page, window[-1]):
                _propagate_run_state(window[-1], next_page)
            window.append(next_page)
            if (page := window[NEIGHBOUR_RADIUS]) and page.row["home"] == range_id:
                neighbours = {
                    offset: window[NEIGHBOUR_RADIUS + offset]
                    for offset in _NEIGHBOUR_OFFSETS
                }
                yield page, {
                    offset: other
                    for offset, other in neighbours.items()
                    if _is_same_host(page, other)
                }


def _is_same_host(page: _Page, other: _Page | None) -> bool:
    return other is not None and other.outline.host == page.outline.host != ""


def _propagate_run_state(previous: _Page, page: _Page) -> None:
    """Flag whether a page duplicates the previous one and, if so, propagate the run's neighbours."""
    page.copies_previous = are_near_duplicates(previous.outline, page.outline)
    if page.copies_previous:
        page.outside = page.outside or previous.outside
        page.equals_previous = are_exact_duplicates(previous.outline, page.outline)
    if page.equals_previous:
        page.unequal = page.unequal or previous.unequal


def _has_adjacent_duplicates(page: _Page, neighbours: dict[int, _Page]) -> bool:
    """Return whether any two adjacent pages in the neighbour window are duplicates."""
    return page.copies_previous or any(
        neighbours[i].copies_previous for i in neighbours if i > -NEIGHBOUR_RADIUS
    )


def _number_runs(rows: Iterator[dict]) -> Iterator[dict]:
    """Number each partition's runs of duplicates from 1. A run begun in an earlier partition is 0.

    Versions, the consecutive exact duplicates within a run, are numbered the same way.
    """
    run_counts = defaultdict(int)
    version_counts = defaultdict(int)
    for page, neighbours in _iter_with_neighbours(
        _Page(row, _unpack_outline(row["key"], row)) for row in rows
    ):
        run_counts[page.row["range"]] += not page.copies_previous
        version_counts[page.row["range"]] += not page.equals_previous
        yield page.row | {
            "near_copies": _has_adjacent_duplicates(page, neighbours),
            "run": run_counts[page.row["range"]],
            "opens_run": not page.copies_previous,
            "closes_run": not (1 in neighbours and neighbours[1].copies_previous),
            "version": version_counts[page.row["range"]],
            "opens_version": not page.equals_previous,
            "closes_version": not (1 in neighbours and neighbours[1].equals_previous),
        }


def _find_distant_neighbours(numbered_pages: DataFrame) -> DataFrame:
    """Return the outlines that pages near duplicates need beyond their immediate neighbours."""
    in_run = ~(col("opens_run") & col("closes_run"))
    run_neighbours = _find_group_neighbours(
        numbered_pages, "run", _NEIGHBOUR_OFFSETS, among=lit(True)
    )
    return run_neighbours.unionByName(
        _find_group_neighbours(numbered_pages, "version", [-1, 1], among=in_run)
    )


def _find_group_neighbours(
    numbered_pages: DataFrame, group_col: str, offsets: list[int], among: Column
) -> DataFrame:
    """For each group near duplicates, find the closest page of the same-host group at each offset.

    Rows are routed to the group's first page in each partition it spans, so a large group does not
    become a hot key. Collects one count per partition.
    """
    counts = sorted(numbered_pages.groupBy("range").agg(F.max(group_col)).collect())
    starts = zip(
        (row[0] for row in counts), accumulate((row[1] for row in counts), initial=0)
    )
    partition_offsets = numbered_pages.sparkSession.createDataFrame(
        list(starts), "range int, earlier long"
    )
    pages = numbered_pages.filter(among).join(broadcast(partition_offsets), "range")
    pages = pages.withColumns(
        {
            "number": col("earlier") + col(group_col),
            "host": substring_index("key", "\0", 1),
        }
    )
    lookup_keys = (
        pages.filter("near_copies")
        .groupBy("range", "host", "number")
        .agg(F.min(struct("key", "digest")).alias("first"))
        .select(
            "range", "host", "number", "first.*", explode(lit(offsets)).alias("step")
        )
        .withColumn("number", col("number") + col("step"))
    )
    is_first = col(f"opens_{group_col}")
    is_last = col(f"closes_{group_col}")
    boundary_pages = pages.filter(is_first | is_last).select(
        "host",
        "number",
        is_first,
        is_last,
        col("key").alias("own_key"),
        "page_id",
        "hashes",
    )
    return (
        lookup_keys.join(boundary_pages, ["host", "number"])
        .filter(when(col("step") > 0, is_first).otherwise(is_last))
        .select("range", "key", "digest", "step", "own_key", "page_id", "hashes")
        .withColumn("around", lit(group_col))
    )


def _diff_pages(rows: Iterator[dict], use_markup: bool) -> Iterator[dict]:
    def iter_pages() -> Iterator[_Page]:
        decompress = zstandard.ZstdDecompressor().decompress
        distant_outlines = defaultdict(list)
        for row in rows:
            if row["around"]:
                distant_outlines[row["around"]].append(
                    _unpack_outline(row["own_key"], row)
                )
            else:
                lines, content = _parse_page(decompress(row["html"]), use_markup)
                outline = _build_outline(
                    row["key"],
                    row["page_id"],
                    *_compute_line_hashes_and_sizes(lines, content),
                )
                group_neighbours = distant_outlines.pop(
                    "run", ()
                ), distant_outlines.pop("version", ())
                yield _Page(row, outline, lines, content, *group_neighbours)

    for page, neighbours in _iter_with_neighbours(iter_pages()):
        yield _extract_page(page, _select_partner(page, neighbours), use_markup)


def _select_partner(page: _Page, neighbours: dict[int, _Page]) -> Outline | None:
    if not _has_adjacent_duplicates(page, neighbours):
        return find_nearest_partner(
            page.outline, [other.outline for other in neighbours.values()]
        )
    if page.copies_previous or (1 in neighbours and neighbours[1].copies_previous):
        return find_partner_for_duplicate(page.outline, page.outside, page.unequal)
    return find_nearest_partner(page.outline, page.outside)


def _extract_page(page: _Page, partner: Outline | None, use_markup: bool) -> dict:
    shared_indices = longest_common_subsequence(
        page.outline.hashes, partner.hashes if partner else []
    )
    shared_lines = {page.lines[i] for i in shared_indices}
    article_lines = [line for line in page.content if line not in shared_lines]
    if use_markup:
        article_lines = select_article_lines(page.content, article_lines)
    return {
        "page_id": page.row["page_id"],
        "url": page.row["url"],
        "text": "\n".join(line.text for line in article_lines),
        "partner_id": partner and partner.page_id,
        "n_shared_lines": len(shared_lines.difference(article_lines)),
    }


def longest_common_subsequence(
    first: Sequence[Hashable], second: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``first`` of a longest common subsequence with ``second``."""
    common = set(first).intersection(second)
    codes = {item: code for code, item in enumerate(common)}
    positions = [i for i, item in enumerate(first) if item in common]
    left, right = (
        [codes[item] for item in sequence if item in common]
        for sequence in (first, second)
    )
    return [
        positions[i] for i in _hirschberg_lcs(np.array(left, int), np.array(right, int))
    ]


def _hirschberg_lcs(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Match the common prefix, then run Hirschberg's linear-space LCS algorithm on the rest."""
    min_len = min(left.size, right.size)
    prefix_len = int(np.append(left[:min_len] == right[:min_len], False).argmin())
    left = left[prefix_len:]
    right = right[prefix_len:]
    if prefix_len == min_len or left.size == 1:
        indices = [0] if left.size and left[0] in right else []
    else:
        mid = left.size // 2
        forward = _compute_lcs_lengths(left[:mid], right)
        backward = _compute_lcs_lengths(left[mid:][::-1], right[::-1])
        split = int((forward + backward[::-1]).argmax())
        tail_indices = _hirschberg_lcs(left[mid:], right[split:])
        indices = _hirschberg_lcs(left[:mid], right[:split]) + [
            mid + i for i in tail_indices
        ]
    return [*range(prefix_len), *(prefix_len + i for i in indices)]


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``.

    Uses the bit-parallel algorithm of Crochemore et al. (2001). The length grows by 0 or 1 with
    each prefix, so a whole row of the LCS table fits in one integer and is updated by an addition.
    """
    positions = defaultdict(list)
    n_bytes = right.size // 8 + 1
    for position, code in enumerate(right.tolist()):
        positions[code].append(position)

    @lru_cache
    def get_match_mask(code: int) -> int:
        bits = bytearray(n_bytes)
        for position in positions[code]:
            bits[position // 8] |= 1 << position % 8
        return int.from_bytes(bits, "little")

    row_bits = full_mask = (1 << right.size) - 1
    for code in left.tolist():
        if code in positions:
            matches = row_bits & get_match_mask(code)
            row_bits = ((row_bits + matches) | (row_bits - matches)) & full_mask
    increments = np.frombuffer(
        (row_bits ^ full_mask).to_bytes(n_bytes, "little"), np.uint8
    )
    return lengths_to_offsets(
        np.unpackbits(increments, count=right.size, bitorder="little")
    )
