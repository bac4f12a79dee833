"""Exact Jaccard join of texts over word n-grams, by vertical partitioning.

The hashes of all n-grams have one global order. It is cut into fragments, and each document's sorted set is cut with
it, so a fragment's task sees every document's part of one stretch of the order. There it counts how many documents
hold each n-gram. Summed per document, these counts show which sets share enough n-grams with any other set to reach
the threshold at all, and which of their n-grams are the rarest. Only such sets go on: two similar sets must share one
of their rarest n-grams, which groups them. Within a group the overlaps of all pairs are counted fragment by fragment
and summed per pair.

Equal sets are compared once, whatever their number. A group too large for one task is cut into blocks that are
compared two by two, and each task returns links that connect what it found similar rather than all pairs.

Sets are identified by 64-bit hashes. Within its fragment, of four million n-grams on average, an n-gram is told apart by 40
bits: about eight pairs of different n-grams in a fragment count as equal by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.graph import connected_components
from quarry.llm.stored import packed, record_batch, runs, split_by_keys, stored, unpacked
from quarry.llm.textbytes import byte_values, mix, slices, text_buffers, windows, word_hashes
from quarry.sources.tables import read_table

WORDS = 5
FRAGMENT_NGRAMS = 1 << 22  # n-grams in each fragment, on average
SLICE_NGRAMS = 1 << 19  # of a fragment that are counted at once
COMMON_DOCUMENTS = 1000  # an n-gram in more documents than this, and in half a per cent of all, is not counted
BLOCK_SETS = 2048
BLOCK_BYTES = 32 << 20
CELLS = 1 << 23  # of the table of sets and n-grams that is multiplied at once
_BYTES = byte_values()


@dataclass(frozen=True)
class Sets:
    """The distinct n-grams of several texts, sorted within each text, with the bounds between texts."""

    ngrams: np.ndarray
    bounds: np.ndarray
    ids: np.ndarray


def ngram_sets(texts: pa.Array) -> Sets:
    """A text of fewer than ``WORDS`` words has its whole sequence as the only n-gram; one without words has none."""
    data, offsets = text_buffers(texts)
    words, bounds = word_hashes(data, offsets, _BYTES)
    grams, _, gram_bounds = windows(words, bounds, WORDS)
    found, sizes = [], np.zeros(len(offsets), np.int64)
    for i, (a, b) in enumerate(zip(gram_bounds[:-1].tolist(), gram_bounds[1:].tolist())):
        if a < b:
            own = np.sort(grams[a:b])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif bounds[i] < bounds[i + 1]:
            own = np.full(1, bounds[i + 1] - bounds[i], np.uint64)
            for word in words[bounds[i] : bounds[i + 1]]:
                own = mix(own + word)
        else:
            continue
        found.append(own)
        sizes[i + 1] = len(own)
    ngrams = np.concatenate(found) if found else np.zeros(0, np.uint64)
    ends = np.cumsum(sizes)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ngrams), dtype=np.uint64)])
    ids = mix(sums[ends[1:]] - sums[ends[:-1]] + np.diff(ends).astype(np.uint64)).view(np.int64)
    return Sets(ngrams, ends, ids)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and in the first of each slice the n-grams that several of the slice's documents hold."""
    for batch in slices(batches):
        sets = ngram_sets(batch.column("text"))
        n = np.diff(sets.bounds)
        ordered = np.sort(sets.ngrams)
        starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        times = np.diff(starts, append=len(ordered))
        often = times >= 3
        frequent = [None] * len(n)
        frequent[0] = [{"ngram": int(g), "n": int(c)} for g, c in zip(ordered[starts[often]].view(np.int64), times[often])]
        yield record_batch(("doc_id", "doc_key", "n_shingles", "set_id", "frequent"), (
            batch.column("doc_id"), batch.column("doc_key"), n.astype(np.int64), pa.array(sets.ids, mask=n == 0),
            pa.array(frequent, pa.list_(pa.struct([("ngram", pa.int64()), ("n", pa.int64())])))))


def _grouped(fragment: np.ndarray, ids: np.ndarray, sizes: np.ndarray, ngrams: np.ndarray, **more: np.ndarray) -> pa.RecordBatch:
    """One row per fragment with all its sets. ``sizes``: of the whole set; the others: a value for each n-gram."""
    order = np.lexsort((ids, fragment))
    fragment, ids, sizes, ngrams = fragment[order], ids[order], sizes[order], ngrams[order]
    new_part = np.concatenate([[True], fragment[1:] != fragment[:-1]]) if len(order) else np.zeros(0, bool)
    new_set = new_part | np.concatenate([[True], ids[1:] != ids[:-1]])[: len(order)]
    parts, sets = np.flatnonzero(new_part), np.flatnonzero(new_set)
    in_part, in_set = np.append(parts, len(order)), np.append(np.searchsorted(sets, parts), len(sets))
    columns = {
        "fragment": pa.array(fragment[parts]), "set_ids": packed(ids[sets], in_set), **_in_two("n", sizes[sets], in_set),
        **_in_two("held", np.diff(sets, append=len(order)), in_set), "ngrams": packed(_narrow(ngrams), in_part),
        **{k: packed(v[order], in_part) for k, v in more.items()}}
    return record_batch(tuple(columns), tuple(columns.values()))


def _in_two(name: str, values: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Small integers as a column of their lowest bytes and one of the rest, nearly all zeros, which compress well."""
    return {name: packed(values.astype(np.uint8), bounds), f"{name}_above": packed((values >> 8).astype(np.uint32), bounds)}


def _from_two(group: pa.Table, name: str) -> np.ndarray:
    return unpacked(group[name], np.uint8)[0] + (unpacked(group[f"{name}_above"], np.uint32)[0].astype(np.int64) << 8)


def _narrow(ngrams: np.ndarray) -> np.ndarray:
    """The low five bytes: a fragment holds few enough n-grams for them to tell these apart."""
    return np.ascontiguousarray(ngrams).view(np.uint8).reshape(-1, 8)[:, :5].copy().view("V5").ravel()


def _widen(fragment: int, values: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(values), 8), np.uint8)
    wide[:, :5] = values.view(np.uint8).reshape(-1, 5)
    return wide.view(np.uint64).ravel() | np.uint64(fragment << 40)


def _once(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sets of all rows, their sizes, and which set each n-gram belongs to: -1 if the set came before."""
    all_ids = unpacked(group["set_ids"], np.int64)[0]
    ids, first = np.unique(all_ids, return_index=True)
    place = np.full(len(all_ids), -1, np.int32)
    place[first] = np.arange(len(first))
    return ids, _from_two(group, "n")[first], np.repeat(place, _from_two(group, "held"))


def _cut(fragments: int, common: Broadcast):
    """Cut the sets of a slice of documents at the bounds of the fragments.

    What very many documents hold needs no counting. Such n-grams are dealt by set, beyond the fragments, and named by
    their place in ``common``, which is the same for every set.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        for batch in slices(batches):
            sets = ngram_sets(batch.column("text"))
            sizes = np.diff(sets.bounds)
            once = np.zeros(len(sizes), bool)
            once[np.unique(sets.ids, return_index=True)[1]] = True
            owner = np.repeat(np.arange(len(sizes)), sizes)
            ngrams, owner = sets.ngrams[once[owner]], owner[once[owner]]
            part = ((ngrams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
            if len(known):
                place = np.minimum(np.searchsorted(known, ngrams), len(known) - 1)
                often = known[place] == ngrams
                part[often] = fragments + sets.ids[owner[often]] % fragments
                ngrams[often] = place[often]
            yield _grouped(part, sets.ids[owner], sizes[owner], ngrams)

    return cut


def _count_documents(fragments: int):
    """Count the sets that hold each n-gram, and pass on the n-grams that several hold, dealt by set.

    ``rank`` grows with the count, up to what fits a byte. A fragment is counted a slice of its order at a time, so that
    memory stays small beside the fragment itself.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "fragment"):
            fragment = group["fragment"][0].as_py()
            ids, n, owner = _once(group)
            narrow, _ = unpacked(group["ngrams"], "V5")
            del group
            parts = min(256, -(-len(narrow) // SLICE_NGRAMS))
            part = (narrow.view(np.uint8).reshape(-1, 5)[:, 4].astype(np.uint16) * np.uint16(parts) >> 8).astype(np.uint8)
            waiting: list[tuple[np.ndarray, ...]] = []
            for k in range(parts):
                if fragment < fragments:
                    at = np.flatnonzero((part == k) & (owner >= 0))
                else:  # common n-grams are passed on as they are, so any cut will do
                    at = np.arange(len(narrow) * k // parts, len(narrow) * (k + 1) // parts)
                    at = at[owner[at] >= 0]
                ngrams = _widen(min(fragment, fragments), narrow[at])
                rank = np.full(len(ngrams), 255, np.uint8)
                if fragment < fragments:
                    order = np.argsort(ngrams)
                    ordered = ngrams[order]
                    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(order) else np.zeros(0, np.int64)
                    times = np.diff(starts, append=len(ordered))
                    rank[order] = np.repeat(np.minimum(8 * np.log2(times), 254).astype(np.uint8), times)
                shared = rank > 0
                waiting.append((owner[at[shared]], ngrams[shared], rank[shared]))
                if k + 1 == parts or sum(len(w[0]) for w in waiting) > SLICE_NGRAMS:
                    holder, ngrams, rank = (np.concatenate(x) for x in zip(*waiting))
                    yield _grouped(ids[holder] % fragments, ids[holder], n[holder], ngrams, rank=rank, high=(ngrams >> np.uint64(40)).astype(np.uint32))
                    waiting = []

    return count


def _rarest(threshold: int):
    """The sets that share enough n-grams with others, and as ``keys`` the rarest of these.

    A similar set must hold one of the keys.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "fragment"):
            ids, first, place = np.unique(unpacked(group["set_ids"], np.int64)[0], return_index=True, return_inverse=True)
            n, owner = _from_two(group, "n")[first], np.repeat(place, _from_two(group, "held"))
            live = 100 * np.bincount(owner, minlength=len(ids)) >= threshold * n
            ngrams = _widen(0, unpacked(group["ngrams"], "V5")[0]) | unpacked(group["high"], np.uint32)[0].astype(np.uint64) << np.uint64(40)
            rank = unpacked(group["rank"], np.uint8)[0][live[owner]]
            ngrams, owner = ngrams[live[owner]], owner[live[owner]]
            order = np.lexsort((ngrams, rank, owner))
            ngrams, bounds = ngrams[order], np.searchsorted(owner[order], np.append(np.flatnonzero(live), len(ids)))
            unique = n[live] - np.diff(bounds)
            keys = n[live] - -(-threshold * n[live] // 100) + 1 - unique
            yield record_batch(("set_id", "n", "ngrams", "keys"), (
                ids[live], n[live], packed(ngrams, bounds),
                pa.array([ngrams[a : a + k].view(np.int64) for a, k in zip(bounds[:-1], keys)], pa.list_(pa.int64()))))

    return choose


def _overlaps(ngrams: np.ndarray, owners: np.ndarray, rows: int, split: int) -> np.ndarray:
    """How many n-grams each of the first ``split`` sets shares with each set from ``split`` on, or all with all."""
    _, column, times = np.unique(ngrams, return_inverse=True, return_counts=True)
    several = times > 1
    column, owners = (np.cumsum(several) - 1)[column[several[column]]], owners[several[column]]
    width = max(1, CELLS // rows)
    total = np.zeros((split or rows, rows - split), np.float32)
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    for start in range(0, int(several.sum()), width):  # a fragment of the order at a time
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((rows, min(width, int(several.sum()) - start)), np.float32)
        held[owners[a:b], column[a:b] - start] = 1
        total += held[: split or rows] @ held[split:].T
    return total


def _compare(threshold: int):
    """Links that connect the similar sets of each group of rows with the same ``task``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "task"):
            group = group.sort_by([("side", "ascending"), ("set_id", "ascending")])
            side, ids, n = (group[c].to_numpy() for c in ("side", "set_id", "n"))
            split = int(np.searchsorted(side, 1))
            split = 0 if split == len(ids) else split
            ngrams, bounds = unpacked(group["ngrams"], np.uint64)
            both = _overlaps(ngrams, np.repeat(np.arange(len(ids)), np.diff(bounds)), len(ids), split).astype(np.int64)
            linked = 100 * both >= threshold * (n[: split or len(ids), None] + n[None, split:] - both)
            label = np.arange(len(ids))
            left, right = label[: split or len(ids)], label[split:]  # views: both change with label
            while True:
                before = label.copy()
                np.minimum(left, np.where(linked, right[None, :], len(ids)).min(1, initial=len(ids)), out=left)
                np.minimum(right, np.where(linked, left[:, None], len(ids)).min(0, initial=len(ids)), out=right)
                if (before == label).all():
                    break
            found = np.flatnonzero(label != np.arange(len(ids)))
            yield record_batch(("a", "b"), (ids[label[found]], ids[found]))

    return compare


def similar_sets(documents: DataFrame, described: DataFrame, threshold: int = 75) -> DataFrame:
    """Links ``a``, ``b`` between set ids that connect all sets with a Jaccard similarity of ``threshold`` per cent."""
    size = described.agg(F.count("*").alias("rows"), F.coalesce(F.sum("n_shingles"), F.lit(0)).alias("ngrams")).first()
    fragments = -(-size["ngrams"] // FRAGMENT_NGRAMS) or 1
    common = (described.where("frequent is not null").select(F.inline("frequent")).groupBy("ngram").agg(F.sum("n").alias("n"))
              .where(F.col("n") > max(COMMON_DOCUMENTS, size["rows"] // 200)).select("ngram").toArrow())
    # Each n-gram here is in half a per cent of all documents, so there are at most 200 times as many as in a document.
    shared = documents.sparkSession.sparkContext.broadcast(np.sort(common["ngram"].to_numpy().view(np.uint64)))
    dealt = "fragment long, set_ids binary, n binary, n_above binary, held binary, held_above binary, ngrams binary"
    counted = (documents.select("text").mapInArrow(_cut(fragments, shared), dealt)
               .repartition(max(2, fragments), "fragment").sortWithinPartitions("fragment")
               .mapInArrow(_count_documents(fragments), f"{dealt}, rank binary, high binary"))
    live = stored(counted.repartition(max(2, fragments), "fragment").sortWithinPartitions("fragment")
                  .mapInArrow(_rarest(threshold), "set_id long, n long, ngrams binary, keys array<long>"), "similar-sets")
    keys = live.select("set_id", F.explode("keys").alias("key"))
    firsts = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    groups = stored(connected_components(keys.join(firsts, "key").select(F.col("first").alias("a"), F.col("set_id").alias("b"))), "similar-groups")
    members = live.select("set_id", "n", "ngrams").join(groups.select(F.col("node").alias("set_id"), "root"), "set_id")
    blocks = members.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum(F.length("ngrams")) / BLOCK_BYTES)).alias("blocks"))
    dealt = (members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
                     (F.col("block") > F.col("other")).cast("int").alias("side"), "set_id", "n", "ngrams"))
    return dealt.repartition("task").sortWithinPartitions("task").mapInArrow(_compare(threshold), "a long, b long")


def grouped_documents(documents: DataFrame, threshold: int = 75) -> DataFrame:
    """:func:`similarity_groups` with two more columns.

    ``doc_key`` is ``xxhash64(doc_id, text)``, and ``root`` names the group; it is null for a text without words.
    """
    keyed = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    described = stored(keyed.mapInArrow(
        _describe, "doc_id long, doc_key long, n_shingles long, set_id long, frequent array<struct<ngram: long, n: long>>"), "ngram-sets")
    roots = connected_components(similar_sets(documents, described, threshold))
    firsts = (described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"))
              .join(roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left")
              .select("set_id", "first", F.coalesce("root", "set_id").alias("root")))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    return (described.join(firsts.join(smallest, "root").select("set_id", "root", "component_id"), "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "doc_key", "root"))


def similarity_groups(documents: DataFrame, threshold: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``documents(doc_id, text)``.

    Two texts are linked when their sets of word n-grams have a Jaccard similarity of at least ``threshold`` per cent.
    ``component_id`` is the smallest ``doc_id`` that links lead to. Letters A-Z count as a-z. Null and empty texts have
    no n-grams and are linked with nothing. Rows may repeat, also with one ``doc_id`` for different texts; rows without
    an id take part and count last. An empty table gives an empty result.
    """
    return grouped_documents(documents, threshold).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(documents: DataFrame, threshold: int = 75) -> DataFrame:
    """The rows of ``documents(doc_id, text, ...)`` with only the first document of each group of similar texts.

    Documents are ordered by ``doc_id``, those without one last. Texts without words all stay.
    """
    if "doc_key" in documents.columns:
        raise ValueError("documents already has a column doc_key")
    found = stored(grouped_documents(documents, threshold).where("root is not null").select("doc_id", "doc_key", "root"), "similar-documents")
    place = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)), F.col("doc_key").alias("key"))
    groups = found.groupBy("root").agg(F.min(place)["key"].alias("kept"), F.count("*").alias("n")).where("n > 1")
    members = found.join(groups, "root").select("doc_key", (F.col("doc_key") == F.col("kept")).alias("stays")).distinct()
    members = stored(members, "group-members")
    touched, alone = split_by_keys(documents.withColumn("doc_key", F.xxhash64("doc_id", "text")), members)
    touched = touched.join(members, "doc_key", "left").where("stays is null or stays")
    return (touched.where("stays is null").select(*documents.columns).unionByName(touched.where("stays").dropDuplicates(["doc_key"]).select(*documents.columns))
            .unionByName(alone.select(*documents.columns)))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similarity_groups(read_table(spark, source_dir, "documents"))
