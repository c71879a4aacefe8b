"""Extract the main text of web pages by removing boilerplate repeated across their host.

The token streams of a host's pages are concatenated, and a suffix array finds long n-grams (runs)
shared by distinct pages. Text covered by those n-grams is the host's template. The rest is kept.

Frequency alone would keep rotating adverts and remove quoted passages, so markup is also used:
elements marked up as boilerplate are always excluded, and content marked up as an article loses
only the text that nearly all pages share.

Large hosts are partitioned into shards, each with its own suffix array. An n-gram can be frequent
across the host only if it is locally frequent in enough shards. Shards therefore emit only their
locally frequent n-grams, and the few remaining candidates are then counted exactly, by hash, across
all shards.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerlake.llm.arrays import (
    lengths_to_offsets,
    find,
    sum_per_list,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    is_run_start,
)
from peerlake.llm.frames import (
    broadcast_if_small,
    column,
    limit_arrow_batches,
    short_lived_shuffles,
)
from peerlake.llm.html_blocks import Block, parse_blocks
from peerlake.llm.suffix_array import find_ngrams, compute_token_support
from peerlake.llm.words import Words, map_texts, split_words
from peerlake.operators.joins import lookup
from peerlake.sources.scratch import materialize, materialize_counted, materialize_with

RUN_TOKENS = 6
SHARD_BYTES = 2 << 20


class TemplateThresholds(NamedTuple):
    """Thresholds for classifying a block as template.

    A block is template if frequent n-grams cover at least `coverage` of its tokens. An n-gram is
    frequent if it occurs on at least `pages` distinct pages and at least `share` of the host's
    pages. In other blocks, covered spans of at least `runs` times the n-gram length are removed.
    """

    pages: int
    share: float
    coverage: float
    runs: int


OUTSIDE_ARTICLE = TemplateThresholds(pages=3, share=0.3, coverage=0.6, runs=2)
INSIDE_ARTICLE = TemplateThresholds(pages=8, share=0.9, coverage=1.0, runs=1)
HINTED = TemplateThresholds(pages=3, share=0.3, coverage=0.3, runs=1)

_THRESHOLDS = [OUTSIDE_ARTICLE, INSIDE_ARTICLE, HINTED]
_MIN_PAGES = min(thresholds.pages for thresholds in _THRESHOLDS)
_MIN_SHARE = min(thresholds.share for thresholds in _THRESHOLDS)
# A shard prunes n-grams that occur on at most this fraction of its pages.
_PRUNING_SHARE = _MIN_SHARE / 2
_HOST = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_BLOCK_END = " \0"
_COUNTS_SCHEMA = "host bigint, key bigint, pages bigint"


class _Shard:
    """The distinct pages in one output row of `_build_shards`.

    A page is a list of blocks, each encoded as its index into `_THRESHOLDS` followed by its text.
    """

    def __init__(self, row: pa.RecordBatch, run_tokens: int):
        self.row, self.run_tokens = row, run_tokens
        self.pages = _unpack_shard(self.field("blocks"))
        self.blocks = [block for page in self.pages for block in page]
        self.page_bounds = lengths_to_offsets(np.array(list(map(len, self.pages))))

    def field(self, name: str):
        return self.row[name][0].as_py()

    @cached_property
    def tokens(self) -> Words:
        return split_words(
            pa.array([b[1:] + _BLOCK_END for b in self.blocks], pa.large_string())
        )

    def announced(self) -> dict[str, np.ndarray]:
        """Return locally frequent n-grams and their page counts minus the pruning threshold."""
        lengths = np.diff(self.tokens.bounds[self.page_bounds])
        duplicates = self.field("copies") or []
        ngrams = find_ngrams(self.tokens.codes, lengths, self.run_tokens, duplicates)
        excess = ngrams.texts - math.floor(
            _PRUNING_SHARE * (len(self.pages) - len(duplicates))
        )
        return self._counts(self._keys(ngrams.starts[excess > 0]), excess[excess > 0])

    def counted(self) -> dict[str, np.ndarray]:
        """Count the pages in this shard containing each candidate n-gram, excluding duplicates."""
        keys, _, ngram_indices = self._listed()
        pages = lengths_to_parent_indices(np.diff(self.tokens.bounds[self.page_bounds]))
        is_counted = (ngram_indices >= 0) & ~np.isin(pages, self.field("copies") or [])
        matches = np.unique(
            ngram_indices[is_counted] * len(self.pages) + pages[is_counted]
        ) // len(self.pages)
        matches, pages = np.unique(matches, return_counts=True)
        return self._counts(keys[matches], pages)

    def cleaned(self) -> dict[str, pa.Array | np.ndarray]:
        """Return the cleaned text and removal counts for each input row.

        The `runs` column must hold the host's frequent n-grams.
        """
        texts = [block[1:] for block in self.blocks]
        removed_counts = np.zeros(len(self.blocks), np.int64)
        if self.row["runs"][0].is_valid and texts:
            is_template = self._template()
            bounds = self.tokens.bounds
            removed_counts = sum_per_list(is_template, bounds)
            for i in np.flatnonzero(removed_counts):
                keep_mask = ~is_template[bounds[i] : bounds[i + 1]]
                texts[i] = " ".join(compress(texts[i].split(" "), keep_mask))
        is_removed = np.array([not text for text in texts], bool)
        text_iter = iter(texts)
        page_columns = {
            "text": [
                "\n\n".join(filter(None, islice(text_iter, len(p)))) for p in self.pages
            ],
            "n_template_blocks": sum_per_list(is_removed, self.page_bounds),
            "n_template_words": sum_per_list(removed_counts, self.page_bounds),
        }
        page_indices = self.row["numbers"][0].values
        id_columns = {
            "page_id": self.row["page_ids"][0].values,
            "url": self.row["urls"][0].values,
        }
        return id_columns | {
            name: pa.array(values).take(page_indices)
            for name, values in page_columns.items()
        }

    def _template(self) -> np.ndarray:
        """Return a mask of template tokens. End-of-block tokens are never included."""
        _, page_counts, ngram_indices = self._listed()
        bounds = self.tokens.bounds
        block_lengths = np.diff(self.tokens.bounds)
        support = compute_token_support(ngram_indices, page_counts, self.run_tokens)
        thresholds = TemplateThresholds(
            *np.array(_THRESHOLDS)[[int(block[0]) for block in self.blocks]].T
        )
        min_support = np.maximum(
            thresholds.pages, np.ceil(thresholds.share * self.field("host_pages"))
        )
        is_word = np.ones(len(support), bool)
        is_word[bounds[1:] - 1] = False
        is_covered = is_word & (support >= np.repeat(min_support, block_lengths))
        is_template_block = sum_per_list(is_covered, bounds) >= thresholds.coverage * (
            block_lengths - 1
        )
        span_lengths = np.diff(
            np.flatnonzero(is_run_start(is_covered)), append=len(is_covered)
        )
        in_long_span = (
            np.repeat(span_lengths, span_lengths)
            >= np.repeat(thresholds.runs, block_lengths) * self.run_tokens
        )
        return (
            is_word & np.repeat(is_template_block, block_lengths)
            | is_covered & in_long_span
        )

    def _listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Locate the n-grams listed in the row's `runs` column.

        Return their keys, their page counts, and the index of the n-gram starting at each token
        (-1 if there is none).
        """
        keys, page_counts = (
            field.to_numpy() for field in self.row["runs"][0].values.flatten()
        )
        bounds = self.tokens.bounds[self.page_bounds]
        starts = concat_ranges(
            bounds[:-1], (np.diff(bounds) - self.run_tokens + 1).clip(min=0)
        )
        ngram_indices = np.full(bounds[-1], -1)
        ngram_indices[starts] = find(keys, self._keys(starts))
        return keys, page_counts, ngram_indices

    def _keys(self, starts: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the n-gram at each start position, consistent across shards."""
        token_hashes = (
            self.tokens.vocabulary_hashes()[self.tokens.codes]
            if len(starts)
            else starts
        )
        hashes = np.zeros(len(starts), np.int64)
        for offset in range(self.run_tokens):
            hashes = mix64(hashes ^ token_hashes[starts + offset])
        return hashes

    def _counts(self, keys: np.ndarray, pages: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "host": np.full(len(keys), self.field("host")),
            "key": keys,
            "pages": pages,
        }


def extract_main_text(
    pages: DataFrame, *, run_tokens: int = RUN_TOKENS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Extract the main text from each (page_id, url, html) row.

    Return (page_id, url, text, n_template_blocks, n_template_words). `text` holds the remaining
    blocks in page order, separated by blank lines. The counts give the number of whole blocks and
    the total number of words removed as template.

    Hosts with more than `shard_bytes` of HTML are hash-partitioned into shards of that size, which
    bounds memory without changing the result. Very long pages are not split, and need about twenty
    times their text size in memory. Duplicate pages count once. Null or empty HTML and pages that
    are entirely template produce empty text. Pages without a host are grouped together. Duplicate
    rows are kept, empty input produces empty output, and other columns are ignored.
    """

    def map_shards(
        shards_df: DataFrame, func: Callable[[_Shard], dict], schema: StructType | str
    ):
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                yield pa.record_batch(func(_Shard(row, run_tokens)))

        return shards_df.mapInArrow(process_batches, schema)

    limit_arrow_batches(pages.sparkSession)
    with short_lived_shuffles(pages.sparkSession):
        shards_df = materialize(_build_shards(pages, shard_bytes))
        host_pages_df, blocks_df = _count_pages(shards_df)
        local_counts_df = map_shards(blocks_df, _Shard.announced, _COUNTS_SCHEMA)
        candidates_df = _find_frequent_runs(
            local_counts_df, host_pages_df, unheard=_PRUNING_SHARE
        )
        exact_counts_df = map_shards(
            lookup(blocks_df, candidates_df, "host", "inner"),
            _Shard.counted,
            _COUNTS_SCHEMA,
        )
        frequent_df = _find_frequent_runs(exact_counts_df, host_pages_df, unheard=0)

    schema = (
        pages.select(*map(column, ("page_id", "url"))).toDF("page_id", "url").schema
    )
    schema.add("text", "string").add("n_template_blocks", "long").add(
        "n_template_words", "long"
    )
    joined_df = lookup(shards_df.drop("fingerprints"), frequent_df, "host")
    return map_shards(joined_df, _Shard.cleaned, schema.toNullable())


def _find_frequent_runs(
    counts_df: DataFrame, host_pages_df: DataFrame, unheard: float
) -> DataFrame:
    """Collect each host's potentially frequent n-grams into a `runs` column.

    `unheard` is the maximum fraction of the host's pages that pruning may have left out of a count.
    Each n-gram occurs on a fixed fraction of pages, so a host's list is no longer than a few
    average pages.
    """
    min_support = F.greatest(
        F.lit(_MIN_PAGES), F.floor(F.col("host_pages") * _MIN_SHARE)
    )
    totals_df = counts_df.groupBy("host", "key").agg(F.sum("pages").alias("pages"))
    ngrams_df, num_ngrams = materialize_with(
        lookup(totals_df, host_pages_df, "host")
        .where(F.col("pages") + F.ceil(F.col("host_pages") * unheard) >= min_support)
        .groupBy("host", "host_pages")
        .agg(F.sort_array(F.collect_list(F.struct("key", "pages"))).alias("runs")),
        F.zeroifnull(F.sum(F.size("runs"))),
    )
    return broadcast_if_small(ngrams_df, num_ngrams)


def _build_shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Return one row per `shard`, with the `blocks` and `fingerprints` of its distinct pages.

    `page_ids` and `urls` list its input rows, and `numbers` maps each to its distinct page index.
    """
    host = F.lower(F.regexp_extract(column("url"), _HOST, 1))
    with_host_df = pages.select(
        *map(column, ("page_id", "url", "html")), F.xxhash64(host).alias("host")
    )
    row_bytes = F.octet_length(F.concat_ws(" ", "page_id", "url", "html"))
    large_hosts_df, num_large_hosts = materialize_counted(
        with_host_df.groupBy("host")
        .agg(F.ceil(F.sum(row_bytes) / shard_bytes).alias("shards"))
        .where("shards > 1")
    )
    parsed_df = lookup(
        with_host_df, broadcast_if_small(large_hosts_df, num_large_hosts), "host"
    ).select(
        "page_id",
        "url",
        "host",
        F.pmod(
            F.xxhash64("page_id", "url", "html"), F.coalesce("shards", F.lit(1))
        ).alias("shard"),
        map_texts(_extract_candidate_blocks, "binary", F.col("html")).alias("blocks"),
    )
    schema = parsed_df.selectExpr(
        "host",
        "array(page_id, NULL) AS page_ids",
        "array(url, NULL) AS urls",
        "array(int(NULL)) AS numbers",
        "array(binary(NULL)) AS fingerprints",
        "blocks",
    ).schema
    packed_df = parsed_df.groupBy("host", "shard").applyInArrow(_pack_shard, schema)
    return packed_df.withColumn("shard", F.monotonically_increasing_id())


def _extract_candidate_blocks(pages: pa.Array) -> pa.Array:
    """Extract each page's candidate content blocks, compressed for the shuffle.

    Use the blocks marked up as an article, falling back to all blocks except link lists.
    """
    compressor = zstandard.ZstdCompressor(1)
    compressed_pages = []
    for html in pages.fill_null("").to_numpy(zero_copy_only=False):
        blocks = parse_blocks(html)
        article_blocks = [
            b for b in blocks if b.declared and not (b.hinted and b.mostly_links)
        ]
        candidates = article_blocks or [
            block for block in blocks if not block.mostly_links
        ]
        lines = "".join(
            f"{_THRESHOLDS.index(_get_thresholds(block))}{block.text}\n"
            for block in candidates
        )
        compressed_pages.append(compressor.compress(lines.encode()))
    return pa.array(compressed_pages, pa.binary())


def _get_thresholds(block: Block) -> TemplateThresholds:
    return (
        HINTED
        if block.hinted
        else INSIDE_ARTICLE if block.declared else OUTSIDE_ARTICLE
    )


def _pack_shard(rows: pa.Table) -> pa.Table:
    encoded = rows["blocks"].combine_chunks().dictionary_encode()
    pages = list(map(zstandard.decompress, encoded.dictionary.to_pylist()))
    lines = b"".join(page + b"\n" for page in pages)
    list_columns = {
        "page_ids": rows["page_id"].combine_chunks(),
        "urls": rows["url"].combine_chunks(),
        "numbers": encoded.indices,
        "fingerprints": pa.array([hashlib.sha256(page).digest() for page in pages]),
    }
    return pa.table(
        {
            "host": rows["host"][:1],
            **{
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            },
            "blocks": [zstandard.compress(lines)],
        }
    )


def _unpack_shard(packed: bytes) -> list[list[str]]:
    """Decompress a shard into a list of blocks per page. An empty line terminates each page."""
    pages = [[]]
    for line in zstandard.decompress(packed).decode().split("\n")[:-1]:
        if line:
            pages[-1].append(line)
        else:
            pages.append([])
    return pages[:-1]


def _count_pages(shards_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct page counts per host (`host_pages`), and each shard's `blocks` and `copies`.

    A page is counted in the first shard that contains it. Other shards list its index in `copies`.
    """
    page_keys = ["host", "fingerprint"]
    occurrences_df = shards_df.selectExpr(
        "host", "shard", "posexplode(fingerprints) AS (number, fingerprint)"
    )
    first_shards_df = materialize(
        occurrences_df.groupBy(page_keys).agg(F.min("shard").alias("first_shard"))
    )
    duplicates_df, num_duplicates = materialize_with(
        lookup(occurrences_df, first_shards_df, page_keys)
        .where("shard != first_shard")
        .groupBy("shard")
        .agg(F.collect_list("number").alias("copies")),
        F.zeroifnull(F.sum(F.size("copies"))),
    )
    host_pages_df = first_shards_df.groupBy("host").agg(
        F.count("*").alias("host_pages")
    )
    joined_df = lookup(
        shards_df, broadcast_if_small(duplicates_df, num_duplicates), "shard"
    )
    return materialize(host_pages_df), joined_df.select("host", "blocks", "copies")
