"""Exact substring deduplication across documents, using level-wise window doubling.

A window can be a duplicate only if its subwindows are. Short windows are therefore compared first,
and only the duplicates are doubled in length, until the full length is reached or no candidates
remain. For a 50-word window the levels are 13, 25 and 50.

Winnowing (Schleimer et al., 2003) reduces the initial candidates. Each full window's anchor is its
minimizer: the position in its first half with the smallest hash. Anchors depend only on content,
so equal windows have equal anchors and no duplicate is missed. Adjacent windows usually share an
anchor, so one row represents about 13 windows. The words they cover are the anchor's span, whose
hash is stored in the `stretch` column.

Windows are compared using 128 hash bits. Each level aggregates map-side before the shuffle, so
detecting a passage shared by a third of the corpus costs only one row per task.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.corpus import (
    document_key,
    pack_documents,
    store,
    store_and_count,
    unpack_documents,
)
from wardline.llm.hashing import (
    combine_hashes,
    extend_window_hashes,
    window_hashes,
    word_hashes,
)
from wardline.llm.tasks import make_arrow_udf, map_batches, utf8_texts

# Shorter windows match by chance so often that their level would prune few candidates.
_MIN_LEVEL_LENGTH = 10
_RANGE_COLUMNS = ("id", "text_hash", "first", "last")
_RANGE_SCHEMA = "id bigint, text_hash bigint, first int, last int"
_LOW_BITS_MASK = np.uint64(2**32 - 1)


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are matched against the original input. Removed
    words and their trailing whitespace are deleted from `text`, which is otherwise unchanged.
    `n_words` is the input word count, `n_removed` is the removed word count, and `removed` lists
    the removed word ranges as (`start`, `stop`).

    Repeats within one document, or between rows with the same id, are not removed. Null ids sort
    last. Null, empty and short texts are unchanged, and long texts are searched in full. Duplicate
    rows get the same result. Other columns pass through unless they share a name with an output
    column. Empty input returns no rows.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    repeats = _group_ranges_by_document(
        _find_repeated_windows(docs.select(document_key(), "text"), window)
    )
    dedup_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_remove_repeated_windows, window),
        "text string, n_words bigint, n_removed bigint, removed array<struct<start:int,stop:int>>",
    )
    deduped = (
        pack_documents(docs)
        .join(repeats, "doc", "left")
        .withColumn("cut", dedup_udf("row.text", "ranges"))
    )
    return unpack_documents(
        deduped,
        text=F.coalesce("cut.text", "row.text"),
        **{name: f"cut.{name}" for name in ("n_words", "n_removed", "removed")},
    )


def level_lengths(window: int) -> list[int]:
    """Return the window length of each level; each is half of the next, rounded up."""
    lengths = [(window + 1) // 2, window]
    while (lengths[0] + 1) // 2 >= _MIN_LEVEL_LENGTH:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return start-position ranges (`first` to `last`) of windows found in an earlier document."""
    lengths = level_lengths(window)
    hash_cols = [f"hash_{length}" for length in lengths[:-1]]
    schema = ", ".join(
        [_RANGE_SCHEMA, *(f"{name} bigint" for name in ("stretch", *hash_cols))]
    )
    anchors = store(map_batches(texts, partial(_extract_anchors, lengths), schema))
    candidates, n_candidates = _prune_candidates(anchors, hash_cols[0])
    if not n_candidates:
        return candidates.select(*_RANGE_COLUMNS)

    # A span found in full in an earlier document is a confirmed duplicate, so only the earliest
    # document's copy needs to remain a candidate.
    join_keys = [hash_cols[0], "stretch"]
    with_earliest = store(
        candidates.join(_find_shared_keys(candidates, join_keys), join_keys, "left")
    )
    duplicate_spans = with_earliest.where("id > earliest").select(*_RANGE_COLUMNS)
    candidates = with_earliest.where("id = coalesce(earliest, id)").drop(
        "stretch", "earliest"
    )
    for hash_col in hash_cols[1:]:
        candidates, n_candidates = _prune_candidates(candidates, hash_col)
        if not n_candidates:
            return duplicate_spans

    windows = store(
        map_batches(
            texts.join(
                _group_ranges_by_document(
                    candidates, F.col(hash_cols[-1]).alias("anchor")
                ),
                "doc",
            ),
            partial(_expand_to_full_windows, window),
            "id bigint, text_hash bigint, first int, anchor bigint, hash bigint",
        )
    )
    join_keys = ["anchor", "hash"]
    duplicate_windows = windows.join(
        _find_shared_keys(windows, join_keys), join_keys
    ).where("id > earliest")
    return duplicate_spans.union(
        duplicate_windows.withColumn("last", F.col("first")).select(*_RANGE_COLUMNS)
    )


def _find_shared_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur in multiple documents, with the minimum id as `earliest`."""
    id_bounds = df.groupBy(*key_cols).agg(
        F.min("id").alias("earliest"), F.max("id").alias("latest")
    )
    return store(id_bounds.where("earliest < latest").drop("latest"))


def _prune_candidates(candidates: DataFrame, hash_col: str) -> tuple[DataFrame, int]:
    return store_and_count(
        candidates.join(
            _find_shared_keys(candidates, [hash_col]), hash_col, "left_semi"
        )
    )


def _group_ranges_by_document(ranges: DataFrame, *extra_cols: Column) -> DataFrame:
    ranges_agg = F.collect_set(F.struct("first", "last", *extra_cols)).alias("ranges")
    per_document = ranges.groupBy("id", "text_hash").agg(ranges_agg)
    return store(
        per_document.select(F.struct("id", "text_hash").alias("doc"), "ranges")
    )


def _extract_anchors(
    lengths: Sequence[int], batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit one row per anchor with its range of window starts, span hash and per-level hashes."""
    words, bounds = word_hashes(utf8_texts(batch["text"]))
    *_, half, window = lengths
    rows, starts = _expand_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - window + 1, 0)
    )
    if not len(starts):
        return
    hashes = [window_hashes(words, lengths[0])]
    for shorter, longer in pairwise(lengths):
        hashes.append(extend_window_hashes(hashes[-1], longer - shorter))

    minimizers = _find_minimizer_positions(hashes[0], window - half + 1)[starts]
    changes = np.flatnonzero(np.diff(minimizers, prepend=-1))
    rows, anchors = rows[changes], minimizers[changes]
    first = starts[changes]
    last = starts[np.append(changes[1:], len(starts)) - 1]
    # The first and last windows overlap, so their hashes and distance identify the whole span.
    endpoint_hashes = combine_hashes(hashes[-1][first], hashes[-1][last])
    span_hashes = combine_hashes(endpoint_hashes, (last - first).astype(np.uint64))
    yield pa.record_batch(
        [
            *batch["doc"].take(rows).flatten(),
            *(
                (positions - bounds[rows]).astype(np.int32)
                for positions in (first, last)
            ),
            span_hashes.view(np.int64),
            *(level_hashes[anchors].view(np.int64) for level_hashes in hashes[:-1]),
        ],
        [*_RANGE_COLUMNS, "stretch", *(f"hash_{length}" for length in lengths[:-1])],
    )


def _find_minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    minima = (hashes & ~_LOW_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _LOW_BITS_MASK).view(np.int64)


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode (start, count) ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - (np.cumsum(counts) - counts))[range_ids],
    )


def _expand_to_full_windows(
    window: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Expand each remaining anchor into its full-length windows for the final doubling level."""
    words, bounds = word_hashes(utf8_texts(batch["text"]))
    first, last, anchor = (
        field.to_numpy() for field in batch["ranges"].flatten().flatten()
    )
    range_ids, starts = _expand_ranges(first, last - first + 1)
    rows = batch["ranges"].value_parent_indices().to_numpy()[range_ids]
    hashes = window_hashes(words, window)[bounds[rows] + starts].view(np.int64)
    yield pa.record_batch(
        [
            *batch["doc"].take(rows).flatten(),
            starts.astype(np.int32),
            anchor[range_ids],
            hashes,
        ],
        ["id", "text_hash", "first", "anchor", "hash"],
    )


def _remove_repeated_windows(
    window: int, texts: pa.Array, repeats: pa.Array
) -> pa.Array:
    """Remove the windows starting in each text's ranges; the output `text` is null if unchanged."""
    results = []
    for text, ranges in zip(utf8_texts(texts), repeats.to_pylist()):
        removed: list[tuple[int, int]] = []
        for start, stop in sorted(
            (r["first"], r["last"] + window) for r in ranges or ()
        ):
            if removed and start <= removed[-1][1]:
                start, stop = removed[-1][0], max(stop, removed.pop()[1])
            removed.append((start, stop))
        remaining_text = (
            _remove_words(text, removed).decode(errors="replace") if removed else None
        )
        n_removed = sum(stop - start for start, stop in removed)
        results.append((remaining_text, len(text.split()), n_removed, removed))
    ranges_type = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
    count_fields = {"n_words": pa.int64(), "n_removed": pa.int64()}
    return pa.array(
        results,
        pa.struct({"text": pa.string(), **count_fields, "removed": ranges_type}),
    )


def _remove_words(text: bytes, word_ranges: Sequence[tuple[int, int]]) -> bytes:
    content = np.frombuffer(b" " + text, np.uint8)
    is_space = (content == 0x20) | ((content >= 0x09) & (content <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [0, *word_starts[np.ravel(word_ranges)], len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
