"""Extract the main text of web pages by diffing each page against its nearest neighbour.

When a host's pages are sorted by path, adjacent pages usually share a template. Their lines are
aligned by longest common subsequence, and the common lines are removed as boilerplate. This needs
no markup, but it has two limitations, which are handled using the markup:

- Ads, comments and rotating menus vary between pages. They are removed if an element marks them as
  such, or if they are outside the article: either the one the page declares, or else the smallest
  container holding the headline and the largest block of remaining text.
- Two articles may share a paragraph, so paragraphs in a declared article are never removed.

Only line hashes are exchanged between neighbours. The text is shuffled once, compressed.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm import urls
from cartcast.llm.alignment import find_lcs_indices
from cartcast.llm.batches import map_texts
from cartcast.llm.html_lines import (
    ARTICLE,
    CHROME,
    HEADLINE,
    LINK,
    MAIN,
    PARAGRAPH,
    Line,
    extract_text_lines,
)
from cartcast.llm.rows import unwrap_rows, wrap_rows
from cartcast.operators.frames import splittable_join
from cartcast.operators.ordering import Ordering, next_non_null, previous_non_null
from cartcast.runtime import materialize

_ADDRESS_KEYS = ["host", "address"]
# Size of a page fingerprint relative to a row with a few numeric columns.
_FINGERPRINT_COST = 250
_NEAR_DUPLICATE_THRESHOLD = 0.1
_SLICE_BYTES = 4 << 20
_PAGE_BATCH_SIZE = 256


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column of ``pages`` (url, html) with the extracted main text.

    Adds two columns, overwriting any with the same name:
        text: the main text lines in page order, joined by newlines.
        n_shared_lines: the number of lines removed because the neighbour also has them.

    All rows are kept and pages are never truncated. Null html yields empty text. Rows with the same
    address, such as duplicates, are not neighbours of each other. A page with no host, or the only
    page on its host, is extracted using markup alone. Ties between neighbours go to the earlier one.
    """
    address = F.make_valid_utf8(F.concat(urls.path("url"), urls.query("url")))
    keyed_pages = wrap_rows(
        pages, html=F.col("html"), host=urls.host("url"), address=address
    )
    keyed_pages = keyed_pages.withColumn("row", F.col("row").dropFields("html"))
    compressed_lines = map_texts(
        "html", lambda: _compress_page_lines, "BINARY", _SLICE_BYTES
    ).alias("lines")
    with_neighbours = splittable_join(
        keyed_pages.select("row", *_ADDRESS_KEYS, compressed_lines),
        _find_adjacent_pages(keyed_pages),
        _ADDRESS_KEYS,
        "left",
    )

    @F.arrow_udf("STRUCT<text: STRING, n_shared_lines: INT>")
    def diff_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                yield _diff_pages(batch[start : start + _PAGE_BATCH_SIZE])

    extracted = with_neighbours.withColumn(
        "found", diff_batches(F.struct("address", "lines", "before", "after"))
    )
    return unwrap_rows(
        extracted,
        text=F.col("found.text"),
        n_shared_lines=F.col("found.n_shared_lines"),
    )


def _find_adjacent_pages(keyed_pages: DataFrame) -> DataFrame:
    """For each address, return the address and fingerprint of its host's previous and next page."""
    fingerprint = map_texts("html", lambda: _fingerprint_pages, "BINARY", _SLICE_BYTES)
    fingerprints = materialize(
        keyed_pages.where("host != ''")
        .select(*_ADDRESS_KEYS, fingerprint.alias("outline"))
        .where("length(outline) > 0")
        .groupBy(*_ADDRESS_KEYS)
        .agg(F.max("outline").alias("outline"))
    )
    path_ordering = Ordering.fit(fingerprints, ["host"], ["address"], _FINGERPRINT_COST)
    page_expr = "struct(address, outline)"
    return path_ordering.annotate(
        fingerprints,
        before=previous_non_null(page_expr),
        after=next_non_null(page_expr),
    ).drop("outline")


def _fingerprint_lines(lines: Sequence[Line]) -> bytes:
    return b"".join(xxhash.xxh3_64_digest(line.text.encode()) for line in lines)


def _fingerprint_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        (_fingerprint_lines(extract_text_lines(page)) for page in pages.to_pylist()),
        pa.binary(),
    )


def _compress_page_lines(pages: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    json_pages = (
        json.dumps(extract_text_lines(page), ensure_ascii=False)
        for page in pages.to_pylist()
    )
    return pa.array(
        (compress(page_json.encode()) for page_json in json_pages), pa.binary()
    )


def _diff_pages(pages: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    results = []
    for page in pages.to_pylist():
        lines = [Line(*line) for line in json.loads(decompress(page["lines"]))]
        neighbours = [
            neighbour for neighbour in (page["before"], page["after"]) if neighbour
        ]
        template_indices = _find_template_lines(lines, page["address"], neighbours)
        content_lines = [
            line for i, line in enumerate(lines) if i not in template_indices
        ]
        results.append(
            (
                "\n".join(line.text for line in _select_main_lines(content_lines)),
                len(template_indices),
            )
        )
    return pa.array(
        results, pa.struct({"text": pa.string(), "n_shared_lines": pa.int32()})
    )


def _find_template_lines(
    lines: Sequence[Line], address: str, neighbours: Sequence[dict]
) -> set[int]:
    """Return the indices of the template lines shared with the nearest neighbour.

    Exact and near-duplicates of the page are skipped because they do not reveal the template. A
    neighbour is a near-duplicate if its diff leaves far less text than the other neighbour's.
    """
    fingerprint = _fingerprint_lines(lines)
    line_hashes = np.frombuffer(fingerprint, np.int64).tolist()

    def find_shared_indices(neighbour: dict) -> set[int]:
        neighbour_hashes = np.frombuffer(neighbour["outline"], np.int64).tolist()
        return {
            i
            for i in find_lcs_indices(line_hashes, neighbour_hashes)
            if not _is_prose(lines[i])
        }

    def count_remaining_chars(shared: set[int]) -> int:
        return sum(len(line.text) for i, line in enumerate(lines) if i not in shared)

    ranked_neighbours = sorted(
        neighbours, key=lambda n: -len(commonprefix([address, n["address"]]))
    )
    candidates = [
        find_shared_indices(n) for n in ranked_neighbours if n["outline"] != fingerprint
    ]
    min_chars = _NEAR_DUPLICATE_THRESHOLD * max(
        map(count_remaining_chars, candidates), default=0
    )
    return next(
        (shared for shared in candidates if count_remaining_chars(shared) >= min_chars),
        set(),
    )


def _is_prose(line: Line) -> bool:
    return line.context & (CHROME | LINK | ARTICLE | PARAGRAPH) == ARTICLE | PARAGRAPH


def _select_main_lines(lines: Sequence[Line]) -> list[Line]:
    candidates = [line for line in lines if not line.context & CHROME]
    candidates = [line for line in candidates if line.context & MAIN] or candidates
    if article_lines := [line for line in candidates if line.context & ARTICLE]:
        return article_lines
    candidates = [
        line
        for line in candidates
        if line.context & HEADLINE or not line.context & LINK
    ]
    container_path = _find_article_container(candidates)
    return [
        line
        for line in candidates
        if line.boxes[: len(container_path)] == container_path
    ]


def _find_article_container(lines: Sequence[Line]) -> list[int]:
    """Return the path of the smallest container holding the headlines and the largest text block.

    Falls back to an empty path, which selects the whole page.
    """
    headline_paths, char_counts = [], Counter()
    for line in lines:
        if line.context & HEADLINE:
            headline_paths.append(tuple(line.boxes))
        else:
            char_counts[tuple(line.boxes)] += len(line.text)
    if not headline_paths or not char_counts:
        return []
    return list(commonprefix([*headline_paths, max(char_counts, key=char_counts.get)]))
