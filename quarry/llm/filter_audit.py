"""Audit how document filters interact: what each of them removes, depending on which ones ran before.

Each filter stores a table of the documents that fail it. What a filter removes after a set of others is a left-anti
join of its table with theirs, and what it would have removed had they not come first is the left-semi join. As the
order within that set doesn't matter, 80 pairs of a filter and a set of earlier ones describe all 120 orders of five
filters, and one join computes all 80. Documents that pass every filter take no part in it.

Tables with a row per document are joined by sorting. Spark judges them by their compressed files, which are many times
smaller than the rows in memory, and would otherwise gather and broadcast them.

Null texts count as empty. Repeated rows are documents of their own; a row without an id counts as the last one. An empty
table gives an empty result. Labels are optional for each document; if one has several, each kind counts once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import record_batch, stored
from quarry.llm.textbytes import byte_values, mix, slices, text_buffers, word_hashes
from quarry.sources.tables import read_table

SHORT, REPETITIVE, SHOUTING, SIGNS, COPY = FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80  # of a text's words
MAX_CAPITAL_PERCENT = 10  # of its characters
_WORDS = byte_values(fold_case=False)
_SIGN = np.isin(np.arange(256), list(b"#$%&*|"))


def _test_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which filters each text fails by itself, as a string of their letters."""
    for batch in slices(batches):
        data, offsets = text_buffers(batch.column("text"))
        words, bounds = word_hashes(data, offsets, _WORDS)
        owner = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        first = np.unique(mix(words + mix(owner.astype(np.uint64))), return_index=True)[1]
        n, distinct = np.diff(bounds), np.bincount(owner[first], minlength=batch.num_rows)
        capitals, characters, signs = (
            np.diff(np.concatenate([[0], np.cumsum(chosen)])[offsets]) for chosen in ((data >= 65) & (data <= 90), (data & 0xC0) != 0x80, _SIGN[data]))
        failed = {SHORT: n < MIN_WORDS, REPETITIVE: 100 * distinct < MIN_DISTINCT_PERCENT * n,
                  SHOUTING: 100 * capitals > MAX_CAPITAL_PERCENT * characters, SIGNS: signs > 0}
        letters = np.array([""] * batch.num_rows, object)
        for name, fails in failed.items():
            letters[fails] += name
        yield record_batch(("doc_id", "part", "text_high", "text_low", "failed"), (
            *(batch.column(c) for c in ("doc_id", "part", "text_high", "text_low")), pa.array(letters, pa.string())))


def apply_filters(documents: DataFrame) -> DataFrame:
    """A row with ``doc_id``, ``part``, two hashes of the text and the letters in ``failed`` for each row of
    ``documents(doc_id, lang, text)``, with a ``row_id`` of its own."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
                            F.xxhash64(text).alias("text_high"), F.xxhash64(F.lit(1), text).alias("text_low"), "text")
    tested = rows.mapInArrow(_test_texts, "doc_id long, part string, text_high long, text_low long, failed string")
    return stored(tested.withColumn("row_id", F.monotonically_increasing_id()), "tested-documents")


def failing_ids(tested: DataFrame, labels: DataFrame) -> DataFrame:
    """One stored table per filter, read together: ``row_id``, ``part``, ``good`` and ``toxic`` by ``filter``.

    The first document with a text is found by grouping; every other one is a copy.
    """
    same = ("text_high", "text_low")
    firsts = tested.groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    copies = tested.join(firsts.hint("merge"), ["doc_id", *same], "left_anti").withColumn("filter", F.lit(COPY))
    by_text = tested.where("failed != ''").withColumn("filter", F.explode(F.split("failed", "")))
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failing = by_text.unionByName(copies).join(known.hint("merge"), "doc_id", "left")
    return stored(failing.select("filter", "row_id", "part", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic"))),
                  "failing-ids", partition_by="filter")


def _sets(names: Sequence[str], chosen) -> F.Column:
    """For each filter, the sets of filters that ``chosen(filter, set)`` takes, as sums of powers of two."""
    pairs = [(F.lit(name), F.array(*[F.lit(s).cast("short") for s in range(1 << len(names)) if chosen(k, s)])) for k, name in enumerate(names)]
    return F.create_map(*[x for pair in pairs for x in pair])


def removals(failing: DataFrame, names: Sequence[str] = FILTERS) -> DataFrame:
    """``removed``, ``redundant``, ``good_lost`` and ``toxic_lost`` per ``part``, ``filter`` and set ``before`` of earlier
    filters. Combinations without a failing document have no row."""
    without = _sets(names, lambda k, s: not s >> k & 1)
    holding = _sets(names, lambda k, s: s >> k & 1)
    candidates = failing.withColumn("before", F.explode(without[F.col("filter")]))
    struck = failing.select("row_id", F.explode(holding[F.col("filter")]).alias("before")).hint("merge")
    removed = candidates.join(struck, ["row_id", "before"], "left_anti").withColumn("here", F.lit(1))
    redundant = candidates.join(struck, ["row_id", "before"], "left_semi").withColumn("here", F.lit(0))
    counts = {"removed": F.col("here") == 1, "redundant": F.col("here") == 0,
              "good_lost": (F.col("here") == 1) & F.col("good"), "toxic_lost": (F.col("here") == 1) & F.col("toxic")}
    return removed.unionByName(redundant).groupBy("part", "filter", "before").agg(*(F.count_if(c).alias(n) for n, c in counts.items()))


def audit_orders(tested: DataFrame, failing: DataFrame, names: Sequence[str] = FILTERS) -> DataFrame:
    """What happens at each ``step`` of each ``filter_order`` to the documents of each ``part`` (see :func:`filter_audit`).

    ``names``: one letter for each filter. The number of orders is the factorial of theirs.
    """
    counts = stored(removals(failing, names), "filter-removals")
    everyone = F.lit((1 << len(names)) - 1)
    bit = F.create_map(*[x for k, name in enumerate(names) for x in (F.lit(name), F.lit(1 << k))])
    alone = (counts.where(F.col("before") == everyone - bit[F.col("filter")]).select("part", "filter", F.col("removed").alias("unique_fails")))
    orders = ",".join("".join(order) for order in permutations(names))
    steps = (tested.groupBy("part").agg(F.count("*").alias("documents"))
             .withColumn("filter_order", F.explode(F.split(F.lit(orders), ",")))
             .select("*", F.posexplode(F.split("filter_order", "")).alias("place", "filter"))
             .withColumn("before", F.aggregate(F.split(F.expr("left(filter_order, place)"), ""), F.lit(0), lambda total, x: total + F.coalesce(bit[x], F.lit(0)))))
    line = Window.partitionBy("part", "filter_order").orderBy("place")
    zero = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("removed", "redundant", "unique_fails", "good_lost", "toxic_lost")}
    rows = (steps.join(counts.withColumn("before", F.col("before").cast("int")), ["part", "filter", "before"], "left")
            .join(alone, ["part", "filter"], "left").select("part", "documents", "filter_order", "place", "filter", *zero.values()))
    return rows.select(
        "part", "filter_order", (F.col("place") + 1).cast("int").alias("step"), (F.col("documents") - F.sum("removed").over(line)).alias("kept"),
        *zero, F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per language, order of five filters and step: documents kept, removed and redundant, and the labelled ones lost.

    ``redundant`` documents fail the step's filter but were gone before; ``unique_fails`` fail no other one; ``shapley``
    adds up what the filter removes over all orders.
    """
    tested = apply_filters(read_table(spark, source_dir, "documents"))
    return audit_orders(tested, failing_ids(tested, read_table(spark, source_dir, "labels")))
