"""Mixing of overlapping sources to target weights by min-cost flow.

Documents are aggregated by membership pattern, the set of sources they belong
to. A small flow network then routes the words of each pattern to the quotas of
its sources. Taking a pattern's words once is free and every further repetition
costs more, so nothing repeats while fresh words can still fill a quota. Which
documents of a pattern give its words is decided by a seeded hash of their id.

Only one row per pattern reaches the driver; documents stay distributed.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from airledger.llm.common import text_bytes
from airledger.session import stage

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20
#: Stretches of the hash order whose words are summed before looking at documents.
BINS = 4096


def source_targets(sizes: dict[str | None, int], total: float, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> dict:
    """Share ``total`` by weight; no source gets over ``repeats`` times its size, the excess is shared anew."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    targets: dict = {}
    while open_ := [name for name in names if name not in targets]:
        share = (total - sum(targets.values())) / sum(weight[name] for name in open_)
        full = [name for name in open_ if share * weight[name] > repeats * sizes[name]]
        targets |= {name: float(repeats * sizes[name]) for name in full} or {name: share * weight[name] for name in open_}
    return targets


def route(sizes: list[int], members: list[list], quotas: dict, repeats: int = MAX_REPEATS) -> list[int]:
    """Words to take from each pattern so that quotas are met with the fewest repetitions.

    Costs depend only on the repetition, so filling quotas as far as possible at
    each cost before the next one gives the flow of least cost. A path may take a
    pattern's words from one source and give that source others instead.
    """
    spare = [0] * len(sizes)
    missing = dict(quotas)
    of_source, flow = defaultdict(list), defaultdict(int)
    for k, sources in enumerate(members):
        for source in set(sources):
            of_source[source].append(k)
    for _ in range(repeats):
        spare = [left + size for left, size in zip(spare, sizes, strict=True)]
        for source in quotas:
            while missing[source] > 0 and (path := _path(source, of_source, members, spare, flow)):
                amount = min([missing[source], spare[path[-1][1]], *(flow[s, k] for (_, k), (s, _) in zip(path, path[1:], strict=False))])
                for step, (s, k) in enumerate(path):
                    flow[s, k] += amount
                    if step:
                        flow[s, path[step - 1][1]] -= amount
                spare[path[-1][1]] -= amount
                missing[source] -= amount
    taken = [0] * len(sizes)
    for (_, k), amount in flow.items():
        taken[k] += amount
    return taken


def _path(start: object, of_source: dict, members: list[list], spare: list[int], flow: dict) -> list[tuple] | None:
    """Steps (source, pattern) from a source to a pattern with words to spare."""
    reached: dict = {start: []}
    waiting, seen = deque([start]), set()
    while waiting:
        source = waiting.popleft()
        for k in of_source[source]:
            if k in seen:
                continue
            seen.add(k)
            path = [*reached[source], (source, k)]
            if spare[k] > 0:
                return path
            for other in members[k]:
                if other not in reached and flow[other, k] > 0:
                    reached[other] = path
                    waiting.append(other)
    return None


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pa.array([len(text.split()) for text in text_bytes(batch.column(2))], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes], names=["doc_id", "sources", "size"])


def place(id_col: str | Column) -> Column:
    """A document's place in its pattern's seeded order."""
    return F.shiftright(F.xxhash64(F.lit(SEED), id_col), 1)


PLAN = T.StructType(
    [
        T.StructField("pattern", T.StringType()),
        *[T.StructField(name, kind) for name, kind in (("source_sizes", T.ArrayType(T.LongType())), ("targets", T.ArrayType(T.DoubleType())))],
        *[T.StructField(name, T.LongType()) for name in ("whole", "cut")],
        T.StructField("cut_share", T.DoubleType()),
    ]
)


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS, share: float = 1.0) -> DataFrame:
    """What to take of each membership pattern, one row per pattern in the columns of ``PLAN``.

    ``whole`` is how often all its documents are taken; those whose place lies
    before ``cut`` are taken once more, and the one at ``cut`` in part.
    """
    spark = sizes.sparkSession
    rows = sizes.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    members = [sorted(set(r.sources or [None]), key=str) for r in rows]
    of_source: dict = defaultdict(int)
    for row, sources in zip(rows, members, strict=True):
        for source in sources:
            of_source[source] += row.size
    targets = source_targets(of_source, share * sum(r.size for r in rows), weights, repeats)
    taken = route([r.size for r in rows], members, {s: round(t) for s, t in targets.items()}, repeats)
    more = {r.pattern: t % r.size for r, t in zip(rows, taken, strict=True) if r.size and t % r.size}
    cuts = _cuts(sizes, more)
    plan = []
    for row, sources, words in zip(rows, members, taken, strict=True):
        cut, cut_share = cuts.get(row.pattern, (-(2**63), 0.0))
        plan.append((row.pattern, [of_source[s] for s in sources], [targets[s] for s in sources], words // row.size if row.size else 0, cut, cut_share))
    return spark.createDataFrame(plan, PLAN)


def _cuts(sizes: DataFrame, more: dict[str, int]) -> dict[str, tuple[int, float]]:
    """The place at which each pattern has given its further words, and the part taken there."""
    if not more:
        return {}
    wanted = sizes.sparkSession.createDataFrame(list(more.items()), "pattern string, more long")
    earlier = Window.partitionBy("pattern").rowsBetween(Window.unboundedPreceding, -1)
    rows = sizes.join(F.broadcast(wanted), "pattern").withColumn("bin", F.shiftright("place", 62 - BINS.bit_length() + 1))
    bins = rows.groupBy("pattern", "bin", "more").agg(F.sum("size").alias("size"))
    bins = bins.withColumn("before", F.coalesce(F.sum("size").over(earlier.orderBy("bin")), F.lit(0)))
    bins = bins.where("before < more and before + size >= more").select("pattern", "bin", "before")
    places = rows.join(F.broadcast(bins), ["pattern", "bin"]).groupBy("pattern", "place", "more", "before").agg(F.sum("size").alias("size"))
    at = places.withColumn("at", F.col("before") + F.coalesce(F.sum("size").over(earlier.orderBy("place")), F.lit(0)))
    found = at.where("at < more and at + size >= more").collect()
    return {r.pattern: (r.place, (r.more - r["at"]) / r.size) for r in found}


def document_sizes(docs: DataFrame, sources: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, sources, size, pattern, place)``, stored; the size is the number of words."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), sources.alias("sources"), F.col(text_col).cast("string").alias("text"))
    sized = rows.mapInArrow(_count_words, "doc_id long, sources array<string>, size long")
    return stage(sized.withColumns({"pattern": pattern_of(F.col("sources")), "place": place("doc_id")}), "sizes")


def pattern_of(sources: Column) -> Column:
    return F.coalesce(F.to_json(F.array_sort(F.array_distinct(sources))), F.lit("[null]"))


def mix_documents(docs: DataFrame, sources: Column, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """``doc_id, size, source_sizes, targets, taken`` of every document.

    ``sources`` is an array column naming the sources a document belongs to; a
    null array or name is a source of its own. ``taken`` counts the words the
    mix takes of a document, repetitions included, at most ``repeats`` times its
    size. Null and empty texts have no words and give none. Rows that share an id
    share its place in the order. Reruns give the same result.
    """
    sizes = document_sizes(docs, sources)
    plan = plan_mix(sizes, weights, repeats)
    further = F.when(F.col("place") < F.col("cut"), F.col("size")).when(
        F.col("place") == F.col("cut"), F.round(F.col("size") * F.col("cut_share")).cast("long")
    )
    taken = F.col("whole") * F.col("size") + F.coalesce(further, F.lit(0))
    return sizes.join(F.broadcast(plan), "pattern").select("doc_id", "size", "source_sizes", "targets", taken.alias("taken"))


def repeat_documents(docs: DataFrame, sources: Column, id_col: str = "doc_id", weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """The mixed documents themselves: every row as often as the mix takes it, whole documents only.

    The document at a cut is taken if at least half of it falls within the
    quota. Documents without words are kept once.
    """
    sizes = document_sizes(docs, sources, id_col)
    plan = plan_mix(sizes, weights).select(*[F.col(c).alias(f"_{c}") for c in ("pattern", "whole", "cut", "cut_share")])
    at = place(F.col(id_col).cast("long"))
    further = (at < F.col("_cut")) | ((at == F.col("_cut")) & (F.col("_cut_share") >= 0.5))
    wordless = ~F.coalesce(F.col("text").cast("string"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    times = F.when(wordless, F.lit(1)).otherwise(F.col("_whole") + further.cast("long"))
    joined = docs.join(F.broadcast(plan), pattern_of(sources) == F.col("_pattern"))
    copies = joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
    return copies.select(*[F.col(f"`{c}`") for c in docs.columns])
