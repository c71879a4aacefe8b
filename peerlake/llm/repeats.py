"""Remove every long passage that occurs more than once in a corpus, using seed-and-extend.

1. Group seeds by their winnowed anchors. Most anchors are unique and need no further work.
2. Attach context to the remaining seeds and extend them against each other in both directions.
   Matching compares the actual words, so hashes only select candidates.
3. Merge each text's matches into maximal duplicate spans and remove them.

Identical anchors and contexts are aggregated before the shuffle, and only unmatched windows are
joined back to a text. A passage with a million occurrences therefore causes no hot key or pairwise
join. An anchor with too many distinct contexts for one task is replaced by longer anchors within
those contexts.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    distinct,
    sum_per_list,
    concat_ranges,
    is_run_start,
)
from peerlake.llm.frames import (
    broadcast_if_small,
    column,
    limit_arrow_batches,
    num_partitions_for,
    short_lived_shuffles,
    unwrap,
)
from peerlake.llm.memory import release_free_memory
from peerlake.llm.seeds import Seeds, extend_seeds, winnow
from peerlake.llm.words import (
    Words,
    split_at_offsets,
    split_words,
    text_slices,
    to_utf8_buffer,
)
from peerlake.operators.joins import lookup
from peerlake.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_counted,
    materialize_with,
    temporary_tables,
)

WINDOW_WORDS = 35
# Target bytes of context per partition during seed extension.
PART_BYTES = 4 << 20
# An anchor is treated as a hot key if its distinct contexts exceed this size.
CROWD_BYTES = 4 << 20

_KEEPING_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Composite document key. Rows that match on both hashes are duplicates and get the same result.
_DOCUMENT = ["id_hash", "text_hash"]
# `stretch` packs a span of windows: the first window in the high bits, the count in the low bits.
_STRETCH = "id_hash bigint, text_hash bigint, stretch bigint"
_COUNT_BITS = 32
_CONTEXT = (
    "id_hash bigint, text_hash bigint, start bigint, copies bigint, anchor bigint, lead bigint, "
    "text binary"
)
_CUT = (
    "text string, n_words bigint, repeats array<struct<start: bigint, length: bigint>>"
)


def remove_duplicate_spans(docs: DataFrame, *, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every repeated sequence of `window` words from `docs` (doc_id, text, ...).

    Words are split on ASCII whitespace and compared case-sensitively. Duplicates are detected on
    the original input, and all occurrences are removed, including those within one text. A word is
    removed with its trailing whitespace, and everything else is preserved. `n_words` is the input
    word count, and `repeats` lists the maximal removed spans as zero-based (start, length) in words.

    Null and empty texts have no words and are unchanged. Ids may be null or non-unique, and
    duplicate rows match each other. Other columns are preserved unless named `n_words` or
    `repeats`, and empty input gives empty output. A very long text is processed whole, using about
    twenty times its size in memory.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    keyed_docs = docs.select(
        F.struct("*").withField("text", F.lit("")).alias("doc"),
        F.xxhash64(column("doc_id")).alias("id_hash"),
        F.xxhash64(column("text")).alias("text_hash"),
        column("text").alias("text"),
    )
    checkpointer = IterationCheckpointer(spark)
    with temporary_tables(spark), short_lived_shuffles(spark):
        unique_spans = checkpointer.write(
            _find_unique_windows(keyed_docs.drop("doc"), window)
        )

    def deduplicate_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        chunks = [
            _remove_duplicate_windows(texts[rows], spans[rows], window)
            for rows in text_slices(texts)
        ]
        release_free_memory()
        return pa.concat_arrays(chunks)

    cleaned = _with_spans(keyed_docs, unique_spans).select(
        "doc", F.arrow_udf(deduplicate_batch, _CUT)("text", "stretches").alias("cut")
    )
    output_columns = {
        name: F.col("cut")[name] for name in ("text", "n_words", "repeats")
    }
    return unwrap(cleaned, "doc", **output_columns)


def _find_unique_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the spans of unique windows (`stretches`) for each document that has any."""
    shortest, *longer = sorted({-(-window * thirds // 3) for thirds in (1, 2, 3)})
    unique_anchor_spans = materialize(
        _collect_spans_by_document(_unique_anchor_windows(texts, window, shortest))
    )
    sources = _with_spans(texts, unique_anchor_spans).selectExpr(
        "*", "0L AS start", "1L AS copies"
    )
    span_dfs = [unique_anchor_spans]
    for anchor_words in (shortest, *longer):
        context_bytes = F.sum(F.length("text"))
        contexts, total_bytes = materialize_with(
            _distinct_seed_contexts(sources, window, anchor_words), context_bytes
        )
        # A window-length anchor has only one distinct context, so the last pass has no hot keys.
        is_hot = (F.col("bytes") > CROWD_BYTES) & F.lit(anchor_words < window)
        hot_anchors = (
            contexts.groupBy("anchor").agg(context_bytes.alias("bytes")).where(is_hot)
        )
        hot_anchors, num_hot_anchors = materialize_counted(hot_anchors)
        contexts = lookup(
            contexts, broadcast_if_small(hot_anchors, num_hot_anchors), "anchor"
        )
        unmatched = _extended(contexts.where("bytes IS NULL"), window, total_bytes)
        span_dfs.append(materialize(_collect_spans_by_document(unmatched)))
        if not num_hot_anchors:
            break
        sources = contexts.where("bytes IS NOT NULL")
    all_spans = F.flatten(F.collect_list("stretches")).alias("stretches")
    return reduce(DataFrame.union, span_dfs).groupBy(_DOCUMENT).agg(all_spans)


def _unique_anchor_windows(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the window spans of seeds whose anchor occurs only once."""

    def extract_seeds(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
        seeds = winnow(split_words(rows["text"], _KEEPING_CASE), window, anchor_words)
        return _pack_spans(rows, seeds.text, seeds.first, seeds.windows) | {
            "anchor": seeds.anchor
        }

    location_aggs = [F.first(name).alias(name) for name in (*_DOCUMENT, "stretch")]
    seeds = _map_slices(texts, extract_seeds, f"{_STRETCH}, anchor bigint")
    return (
        seeds.groupBy("anchor")
        .agg(F.count("*").alias("seeds"), *location_aggs)
        .where("seeds = 1")
    )


def _distinct_seed_contexts(
    sources: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the distinct seed contexts, each with its count (`copies`) and one location.

    Seeds covered by `stretches` are skipped. A source is a full text, or a fragment of one that
    begins at word offset `start`.
    """

    def extract_contexts(rows: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        words = split_words(rows["text"], _KEEPING_CASE)
        seeds = winnow(words, window, anchor_words)
        if "stretches" in rows.schema.names:
            is_unique = _spans_to_mask(rows["stretches"], words.bounds)
            seeds = seeds.take(~is_unique[words.bounds[seeds.text] + seeds.first])
        inherited_columns = (*_DOCUMENT, "start", "copies")
        metadata = {
            name: rows[name].to_numpy()[seeds.text] for name in inherited_columns
        }
        metadata["start"] += seeds.first
        texts = _context_texts(words, seeds, window)
        return metadata | {"anchor": seeds.anchor, "lead": seeds.lead, "text": texts}

    location_aggs = [F.first(name).alias(name) for name in (*_DOCUMENT, "start")]
    return (
        _map_slices(sources, extract_contexts, _CONTEXT)
        .groupBy("anchor", "lead", "text")
        .agg(F.sum("copies").alias("copies"), *location_aggs)
    )


def _context_texts(words: Words, seeds: Seeds, window: int) -> pa.Array:
    lengths = seeds.windows + window - 1
    codes = words.codes[concat_ranges(words.bounds[seeds.text] + seeds.first, lengths)]
    word_lists = pa.LargeListArray.from_arrays(
        lengths_to_offsets(lengths), words.vocabulary.take(codes)
    )
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )


def _extended(contexts: DataFrame, window: int, total_bytes: int | None) -> DataFrame:
    """Extend the seeds that share an anchor and return the windows that remain unmatched."""

    def find_unmatched(partition: pa.Table) -> pa.Table:
        anchors = distinct(partition["anchor"].to_numpy())[1]
        is_singleton = partition["copies"].to_numpy() == 1
        # Duplicate contexts already match in full, so keep only anchors with a singleton context.
        has_singleton = np.isin(anchors, anchors[is_singleton])
        partition = partition.filter(has_singleton)
        anchors = anchors[has_singleton]
        is_singleton = is_singleton[has_singleton]
        words = split_words(partition["text"], _KEEPING_CASE)
        is_unmatched = _window_starts(words.bounds, window) & np.repeat(
            is_singleton, np.diff(words.bounds)
        )
        is_unmatched &= ~extend_seeds(
            words, anchors, partition["lead"].to_numpy(), window
        )
        row_indices, starts, counts = _mask_to_runs(is_unmatched, words.bounds)
        return pa.table(
            _pack_spans(
                partition,
                row_indices,
                partition["start"].to_numpy()[row_indices] + starts,
                counts,
            )
        )

    parallelism = contexts.sparkSession.sparkContext.defaultParallelism
    partition_id = F.pmod(
        F.xxhash64("anchor"),
        F.lit(max(num_partitions_for(total_bytes, PART_BYTES), parallelism)),
    )
    return (
        contexts.withColumn("part", partition_id)
        .groupBy("part")
        .applyInArrow(find_unmatched, _STRETCH)
    )


def _remove_duplicate_windows(
    texts: pa.Array, unique_spans: pa.Array, window: int
) -> pa.StructArray:
    data, text_bounds = to_utf8_buffer(texts)
    in_word = np.frombuffer(data.translate(_KEEPING_CASE), np.uint8) != ord(" ")
    is_segment_start = is_run_start(in_word) & in_word
    is_segment_start[text_bounds[text_bounds < len(data)]] = True
    segment_starts = np.flatnonzero(is_segment_start)
    is_word = in_word[segment_starts]
    bounds = np.searchsorted(segment_starts[is_word], text_bounds)

    is_matched = _window_starts(bounds, window) & ~_spans_to_mask(unique_spans, bounds)
    row_indices, match_starts, counts = _mask_to_runs(is_matched, bounds)
    is_removed = np.zeros(bounds[-1], bool)
    is_removed[
        concat_ranges(bounds[row_indices] + match_starts, counts + window - 1)
    ] = True
    row_indices, starts, lengths = _mask_to_runs(is_removed, bounds)
    repeats = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])

    keep_mask = np.ones(len(segment_starts), bool)
    sizes = np.diff(segment_starts, append=len(data))
    keep_mask[is_word] = ~is_removed
    cleaned_data = np.frombuffer(data, np.uint8)[np.repeat(keep_mask, sizes)].tobytes()
    cleaned_bounds = lengths_to_offsets(
        sum_per_list(sizes * keep_mask, np.searchsorted(segment_starts, text_bounds))
    )
    cleaned_texts = (
        split_at_offsets(cleaned_data, cleaned_bounds[:-1])
        .cast(pa.binary())
        .view(pa.string())
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
        "n_words": np.diff(bounds),
        "repeats": to_list_array(repeats, row_indices, len(texts)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _map_slices(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch(func(batch[row_slice]))
                for row_slice in text_slices(batch["text"])
            )
        release_free_memory()

    return rows.mapInArrow(process_batches, schema)


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into a list, which is smaller than its text.

    A document's rows are scattered across partitions, so they are repartitioned before aggregating.
    """
    repartitioned = spans.select(*_DOCUMENT, "stretch").repartition(*_DOCUMENT)
    return repartitioned.groupBy(_DOCUMENT).agg(
        F.collect_list("stretch").alias("stretches")
    )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    # The lists are many times larger in memory than on disk, so Spark must not broadcast them.
    return texts.join(spans.hint("merge"), _DOCUMENT, "left")


def _pack_spans(
    rows: pa.Table | pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> dict[str, np.ndarray]:
    doc_keys = {name: rows[name].to_numpy()[row_indices] for name in _DOCUMENT}
    return doc_keys | {"stretch": starts << _COUNT_BITS | counts}


def _spans_to_mask(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a per-word mask that is true where a window in the text's `spans` starts."""
    packed = pc.list_flatten(spans).to_numpy()
    offsets = np.repeat(
        bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    mask = np.zeros(bounds[-1], bool)
    mask[
        concat_ranges(
            offsets + (packed >> _COUNT_BITS), packed & ((1 << _COUNT_BITS) - 1)
        )
    ] = True
    return mask


def _window_starts(bounds: np.ndarray, window: int) -> np.ndarray:
    is_start = np.ones(bounds[-1], bool)
    tail_lengths = np.diff(bounds).clip(max=window - 1)
    is_start[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    return is_start


def _mask_to_runs(
    marks: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word offset and length of each maximal run of marked words."""
    is_start = is_run_start(marks)
    is_start[bounds[bounds < len(marks)]] = True
    starts = np.flatnonzero(is_start)
    starts, lengths = (
        starts[marks[starts]],
        np.diff(starts, append=len(marks))[marks[starts]],
    )
    row_indices = np.searchsorted(bounds, starts, side="right") - 1
    return row_indices, starts - bounds[row_indices], lengths
