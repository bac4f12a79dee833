"""Remove passages of whole lines that an earlier document has already.

A line is too common a thing to find overlapping documents by, so each line is taken together with as many of the lines
after it as make up ``MIN_WORDS`` words. Such runs are rare unless a passage is copied. Every document that holds a run
is paired with the first document that does, which finds each copied passage without pairing the copies among
themselves. The lines of each pair are aligned by patience diff, and common blocks of ``MIN_WORDS`` words or more are
deleted from the later document. Patience diff needs lines that occur once, so what a document repeats is found by the
shared runs themselves.

Documents are ordered by ``doc_id``, those without one last. Equal rows count as one document. Lines are equal if their
words are. Null texts stay null, empty ones stay empty, and an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import packed, record_batch, split_by_keys, stored, unpacked
from quarry.llm.textbytes import byte_values, mix, run_hashes, run_starts, slices, text_buffers
from quarry.sources.tables import read_table

MIN_WORDS = 50
_WORDS = byte_values(fold_case=False)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document: a hash and the number of words of every line, and the hashes of its runs of lines."""
    for batch in slices(batches):
        data, offsets = text_buffers(batch.column("text"))
        words = run_starts(_WORDS[data] != 0, offsets)
        hashes = run_hashes(_WORDS[data], words)
        breaks = np.flatnonzero(data == 10)
        starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")  # a text has one line more than breaks
        counts = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
        before = np.searchsorted(words, np.append(starts, len(data)))
        # An empty text's line and the next text's first one start at the same byte; the words belong to the latter.
        in_line = np.diff(before)
        place = np.arange(len(hashes)) - np.repeat(before[:-1], in_line)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + place.astype(np.uint64)), dtype=np.uint64)])
        line = mix(sums[before[1:]] - sums[before[:-1]])
        line[in_line == 0] = 0
        full = np.flatnonzero(in_line)
        text_end = np.searchsorted(full, counts)[np.searchsorted(counts, full, "right")]  # among the lines with words
        after = np.searchsorted(before[:-1][full], before[:-1][full] + MIN_WORDS)  # a run ends before this line
        ends = before[1:][full][np.minimum(after, text_end) - 1] if len(full) else np.zeros(0, np.int64)
        long = ends - before[:-1][full] >= MIN_WORDS
        up, down = np.full(len(full), _STEP), np.full(len(full), _BACK)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(line[full] * np.cumprod(up), dtype=np.uint64)])
        runs = mix((total[np.minimum(after, text_end)] - total[:-1]) * np.cumprod(down))
        run_bounds = np.concatenate([[0], np.cumsum(long)])[np.searchsorted(full, counts)]
        yield record_batch(("doc_id", "doc_key", "lines", "words", "runs"), (
            batch.column("doc_id"), batch.column("doc_key"), packed(line, counts), packed(in_line.astype(np.uint32), counts),
            pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), pa.array(runs[long].view(np.int64)))))


def patience_blocks(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Common blocks of two lists, as starts in each and a length, in the order of both lists.

    Elements that occur once in either list and lie in the same order anchor the alignment. Each block reaches as far
    from its anchor as the lists agree, and the gaps between anchors are aligned in the same way.
    """
    blocks: list[tuple[int, int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        head = 0
        while a0 + head < a1 and b0 + head < b1 and a[a0 + head] == b[b0 + head]:
            head += 1
        if head:
            blocks.append((a0, b0, head))
            a0, b0 = a0 + head, b0 + head
        tail = 0
        while a1 - tail > a0 and b1 - tail > b0 and a[a1 - tail - 1] == b[b1 - tail - 1]:
            tail += 1
        if tail:
            a1, b1 = a1 - tail, b1 - tail
            blocks.append((a1, b1, tail))
        if a0 == a1 or b0 == b1:
            continue
        once = Counter(a[a0:a1])
        where = {x: i for i, x in enumerate(a[a0:a1], a0) if once[x] == 1}
        other = Counter(b[b0:b1])
        pairs = [(where[x], j) for j, x in enumerate(b[b0:b1], b0) if x in where and other[x] == 1]
        tops: list[int] = []
        last: list[int] = []
        previous = [-1] * len(pairs)
        for k, (i, _) in enumerate(pairs):  # patience sorting: the longest chain that rises in both lists
            pile = bisect_left(tops, i)
            previous[k] = last[pile - 1] if pile else -1
            tops[pile : pile + 1], last[pile : pile + 1] = [i], [k]
        chain, k = [], last[-1] if last else -1
        while k >= 0:
            chain.append(pairs[k])
            k = previous[k]
        if chain:
            corners = [(a0, b0), *chain[::-1], (a1, b1)]
            gaps += [(i, k, j, m) for (i, j), (k, m) in zip(corners[:-1], corners[1:])]
    joined: list[tuple[int, int, int]] = []
    for i, j, n in sorted(blocks):
        if joined and joined[-1][0] + joined[-1][2] == i and joined[-1][1] + joined[-1][2] == j:
            i, j, n = *joined[-1][:2], joined.pop()[2] + n
        joined.append((i, j, n))
    return joined


def _runs(lines: list[int], words: dict[int, int]) -> Iterator[tuple[int, int]]:
    """Start and end of the shortest run of ``MIN_WORDS`` words from each line on, through lines in ``words`` only."""
    end = total = 0
    for start, line in enumerate(lines):
        if end <= start:
            end, total = start, 0
        while total < MIN_WORDS and end < len(lines) and lines[end] in words:
            total += words[lines[end]]
            end += 1
        if total >= MIN_WORDS:
            yield start, end
        total -= words.get(line, 0)


def shared_runs(later: list[int], words: list[int], first: list[int]) -> list[int]:
    """Positions in ``later`` that lie in a run of ``MIN_WORDS`` words or more that ``first`` has as well."""
    both = set(first)
    sizes = {x: n for x, n in zip(later, words) if x in both}
    known = {tuple(first[a:b]) for a, b in _runs(first, sizes)}
    return sorted({i for a, b in _runs(later, sizes) if tuple(later[a:b]) in known for i in range(a, b)})


def copied_lines(later: np.ndarray, words: np.ndarray, first: np.ndarray) -> list[int]:
    """Lines of ``later`` in common blocks of ``MIN_WORDS`` words or more. Blocks in another order are found as well."""
    left = np.flatnonzero(words)
    b = first[first != 0].tolist()
    gone: list[int] = []
    while True:
        found = [left[i : i + n] for i, _, n in patience_blocks(later[left].tolist(), b)]
        found = [x for x in found if words[x].sum() >= MIN_WORDS]
        if not found:
            break
        gone += np.concatenate(found).tolist()
        left = np.setdiff1d(left, gone)
    if words[left[np.isin(later[left], first)]].sum() >= MIN_WORDS:
        full = np.flatnonzero(words)
        gone += full[shared_runs(later[full].tolist(), words[full].tolist(), b)].tolist()
    return sorted(set(gone))


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (later, ends), (words, _), (first, first_ends) = (
            unpacked(batch.column(c), t) for c, t in (("lines", np.uint64), ("words", np.uint32), ("first_lines", np.uint64)))
        gone = [copied_lines(later[a:b], words[a:b].astype(np.int64), first[c:d]) for a, b, c, d in zip(ends[:-1], ends[1:], first_ends[:-1], first_ends[1:])]
        yield record_batch(("doc_key", "gone"), (batch.column("doc_key"), pa.array(gone, pa.list_(pa.int32()))))


def remove_copied_passages(documents: DataFrame) -> DataFrame:
    """All columns of ``documents(doc_id, text, ...)`` with the text that remains, and ``removed_lines``.

    ``removed_lines``: positions from 0 of the deleted lines, null if there are none.
    """
    clash = {"removed_lines", "doc_key"} & set(documents.columns)
    if clash:
        raise ValueError(f"documents already has {', '.join(sorted(clash))}")
    keyed = documents.withColumn("doc_key", F.xxhash64("doc_id", "text"))
    lines = stored(keyed.select("doc_id", "doc_key", "text").mapInArrow(
        _lines, "doc_id long, doc_key long, lines binary, words binary, runs array<long>"), "document-lines")
    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("at"), "doc_key")
    found = lines.select(place.alias("place"), F.explode(F.array_distinct("runs")).alias("run"))
    firsts = found.groupBy("run").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    pairs = (found.join(firsts, "run").where("place > first")
             .select(F.col("place.doc_key").alias("doc_key"), F.col("first.doc_key").alias("first_key")).distinct())
    each = lines.select("doc_key", "lines", "words").dropDuplicates(["doc_key"])
    gone = (pairs.join(each, "doc_key").join(each.select(F.col("doc_key").alias("first_key"), F.col("lines").alias("first_lines")), "first_key")
            .select("doc_key", "lines", "words", "first_lines").mapInArrow(_align, "doc_key long, gone array<int>")
            .where(F.size("gone") > 0).groupBy("doc_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("gone")))).alias("removed_lines")))
    gone = stored(gone, "copied-lines")
    touched, whole = split_by_keys(keyed, gone)
    parts = F.split("text", "\n")
    rest = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), "removed_lines")
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(F.concat_ws("\n", F.transform(rest, lambda i: F.get(parts, i))))
    cleaned = touched.join(gone, "doc_key", "left").select(*[text.alias("text") if c == "text" else F.col(c) for c in documents.columns], "removed_lines")
    return cleaned.unionByName(whole.select(*documents.columns, F.lit(None).cast("array<int>").alias("removed_lines")))


def documents_without_copied_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with what remains of its text, and the lines that were deleted."""
    return remove_copied_passages(read_table(spark, source_dir, "documents").select("doc_id", "text"))
