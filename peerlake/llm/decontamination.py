"""Detect evaluation benchmark passages that have leaked into training documents."""

import pickle
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peerlake.llm import task_files
from peerlake.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from peerlake.llm.frames import (
    broadcast_if_small,
    column,
    fingerprint,
    let,
    limit_arrow_batches,
    num_partitions_for,
    unwrap,
    with_fields,
)
from peerlake.llm.words import PUNCTUATION_TRANSLATION, Words, map_texts, split_words
from peerlake.llm.wu_manber import WuManber
from peerlake.operators.joins import lookup
from peerlake.operators.timeline import look_back, total
from peerlake.sources.scratch import materialize, materialize_with, scratch_path

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# Maximum benchmark text compiled at once, plus one item. The compiled form is 16 times larger.
PART_BYTES = 4 << 20
PARTS_PER_SCAN = 4

_SCAN_RESULT_SCHEMA = (
    "struct<n_words bigint, new_hits array<bigint>, new_items array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the (item_id, text) rows of `benchmark`.

    Matching lowercases A-Z and splits words on any non-alphanumeric ASCII character. Every n-gram
    of `window` words in an item is searched for, and shorter items are matched in full. The
    following columns are added, replacing any existing columns with the same names:

    - `n_words` and `n_hit`: the total word count and the number of words covered by a match;
    - `hit_spans`: the spans of matched words, as zero-based (start, stop) word positions;
    - `item_ids`: the ids of the matched items, as sorted distinct strings;
    - `contaminated`: whether at least one word, and at least `percent` of all words, matched.

    Null and empty texts have no words. An item with a null id produces hits but isn't listed.
    Duplicate items count once, duplicate documents are kept, and an empty benchmark has no hits.
    Very long texts are not chunked, and need about ten times their size in memory.

    A benchmark larger than `part_bytes` is compiled in parts on the executors and written to the
    shared folder. Each scan of the documents searches several parts. All scans but the last write
    only their hits. Documents are shuffled only if there are too many hits to broadcast.
    """
    limit_arrow_batches(docs.sparkSession)
    *earlier_scans, last_scan = _plan_scans(benchmark, window, part_bytes)
    df = docs.select(F.struct("*").alias("row"))
    doc_text = F.col("row")[text]
    match_cols = {name: F.col(f"new_{name}") for name in ("hits", "items")}
    if earlier_scans:
        hits_df = _find_hits_by_text(
            docs.select(column(text).alias("text")), earlier_scans
        )
        df = lookup(
            df.withColumn("fingerprint", fingerprint(doc_text)), hits_df, "fingerprint"
        )
        match_cols = {
            name: F.array_union(col, F.coalesce(name, col))
            for name, col in match_cols.items()
        }
    df = with_fields(
        df, map_texts(last_scan, _SCAN_RESULT_SCHEMA, doc_text)
    ).withColumns(match_cols)
    n_hit = F.size("hits").cast("bigint")
    return unwrap(
        df,
        "row",
        n_words=F.col("n_words"),
        n_hit=n_hit,
        hit_spans=let(F.sort_array("hits"), _positions_to_spans),
        item_ids=F.sort_array(F.array_distinct("items")),
        contaminated=(n_hit > 0) & (100 * n_hit >= percent * F.col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text"
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the input columns unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("doc"), column(text).alias("text"))
    return (
        find_contamination(wrapped_df, benchmark)
        .where("NOT contaminated")
        .select("doc.*")
    )


def _plan_scans(benchmark: DataFrame, window: int, part_bytes: int) -> list["_Scan"]:
    """Compile the benchmark into parts and group them into scans.

    A benchmark that fits in one part is serialized with the job. Larger ones are written to files,
    and only the URIs are sent to tasks.
    """
    spark = benchmark.sparkSession
    items_df = benchmark.select(F.col("item_id").cast("string"), "text")
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    if num_partitions_for(items_df.agg(F.sum(item_bytes)).first()[0], part_bytes) == 1:
        search = _Search(items_df.toArrow(), window)
        return [_Scan(lambda: [search])]
    folder = task_files.folder_uri(spark, scratch_path(spark, "matchers"))

    def compile_part(part: pa.Table) -> pa.Table:
        name = task_files.new_file_name(".pickle")
        with task_files.create_file(folder, name) as file:
            file.write(cloudpickle.dumps(_Search(part, window)))
        return pa.table({"uri": [f"{folder}/{name}"]})

    offsets_df = look_back(
        items_df, [], ["item_id", "text"], {"offset": total(item_bytes)}
    )
    parts = offsets_df.withColumn("part", F.expr(f"offset div {part_bytes}")).groupBy(
        "part"
    )
    uris = [row.uri for row in parts.applyInArrow(compile_part, "uri string").collect()]
    starts = range(0, len(uris), PARTS_PER_SCAN)
    return [
        _Scan(partial(_load, uris[start : start + PARTS_PER_SCAN])) for start in starts
    ]


def _load(uris: Sequence[str]) -> list["_Search"]:
    return [pickle.loads(task_files.open_file(uri).read()) for uri in uris]


def _find_hits_by_text(texts: DataFrame, scans: Sequence["_Scan"]) -> DataFrame:
    """Return (fingerprint, hits, items) for each distinct text with a match in any scan."""

    def run_scan(scan: _Scan) -> DataFrame:
        hits_df = with_fields(
            texts, map_texts(scan, _SCAN_RESULT_SCHEMA, F.col("text"))
        )
        hits_df = hits_df.withColumn("fingerprint", fingerprint(F.col("text"))).drop(
            "text", "n_words"
        )
        return materialize(hits_df.where("size(new_hits) > 0").distinct())

    agg_exprs = [
        F.flatten(F.collect_list(f"new_{name}")).alias(name)
        for name in ("hits", "items")
    ]
    merged_df = (
        reduce(DataFrame.union, map(run_scan, scans))
        .groupBy("fingerprint")
        .agg(*agg_exprs)
    )
    num_elements = F.zeroifnull(F.sum(F.size("hits") + F.size("items")))
    return broadcast_if_small(*materialize_with(merged_df, num_elements))


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end + 1).alias("stop")),
    )


class _NgramIndex(NamedTuple):
    """Inverted index from the distinct n-grams of one length to the items that contain them."""

    matcher: WuManber
    items: np.ndarray
    item_bounds: np.ndarray


class _Search:
    """Compiled search index for one part of a benchmark."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"], PUNCTUATION_TRANSLATION)
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].combine_chunks()
        self._windows = []
        item_lengths = np.diff(words.bounds)
        # Use one matcher per length, so that a short item doesn't reduce every Wu-Manber shift.
        for length in np.unique(
            item_lengths[item_lengths > 0].clip(max=window)
        ).tolist():
            item_indices = np.flatnonzero(item_lengths.clip(max=window) == length)
            counts = item_lengths[item_indices] - length + 1
            ngrams = sliding_window_view(words.codes, length)[
                concat_ranges(words.bounds[item_indices], counts)
            ]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            items_by_pattern = np.repeat(item_indices, counts)[np.argsort(pattern_ids)]
            item_bounds = lengths_to_offsets(np.bincount(pattern_ids))
            self._windows.append(
                _NgramIndex(WuManber(patterns), items_by_pattern, item_bounds)
            )

    def find(self, words: Words, is_hit: np.ndarray) -> pa.Table:
        """Flag matched words in `is_hit` and return (doc, item) matches, skipping null item ids."""
        code_mapping = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        codes = code_mapping[words.codes]
        item_count = max(len(self._item_ids), 1)
        doc_item_keys = [np.empty(0, np.int64)]
        for matcher, items, item_bounds in self._windows:
            starts, pattern_ids = matcher.find(codes)
            docs = np.searchsorted(words.bounds, starts, "right") - 1
            within_doc = starts + matcher.length <= words.bounds[docs + 1]
            for offset in range(matcher.length):
                is_hit[starts[within_doc] + offset] = True
            docs, pattern_ids = np.unique(
                [docs[within_doc], pattern_ids[within_doc]], axis=1
            )
            counts = item_bounds[pattern_ids + 1] - item_bounds[pattern_ids]
            matched_items = items[concat_ranges(item_bounds[pattern_ids], counts)]
            doc_item_keys.append(np.repeat(docs, counts) * item_count + matched_items)

        docs, items = np.divmod(np.unique(np.concatenate(doc_item_keys)), item_count)
        return pa.table({"doc": docs, "item": self._item_ids.take(items)}).drop_null()


class _Scan:
    """Search several benchmark parts, loading them once per task and tokenizing each text once."""

    def __init__(self, load: Callable[[], list[_Search]]):
        self._load, self._parts = load, []

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        self._parts = self._parts or self._load()
        words = split_words(texts, PUNCTUATION_TRANSLATION)
        is_hit = np.zeros(len(words.codes), bool)
        matches = pa.concat_tables(
            part.find(words, is_hit) for part in self._parts
        ).sort_by("doc")
        docs = matches["doc"].to_numpy()
        items = matches["item"].combine_chunks()
        hits = np.flatnonzero(is_hit)
        hit_docs = np.searchsorted(words.bounds, hits, "right") - 1
        fields = {
            "n_words": pa.array(np.diff(words.bounds)),
            "new_hits": to_list_array(
                hits - words.bounds[hit_docs], hit_docs, len(texts)
            ),
            "new_items": to_list_array(items, docs, len(texts)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))
