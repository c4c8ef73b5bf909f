"""Near-duplicate join on word shingles: exact Jaccard similarity through a T-occurrence search.

Two documents link when their sets of five-word shingles overlap by at least 80%.  Comparing every pair is out of
reach, and one rare shingle in common says little.  The join works in three steps:

1. *Screening.*  All sets are ordered by shingle hash.  Linked sets must share a known number of the first shingles
   in that order, so only that prefix of each set is exchanged.  Where a shingle turns out to be in several sets, its
   frequency is known, and a second, rarest-first prefix of what is left decides which sets may still link.
2. *Search.*  Candidates that hang together are gathered with their whole sets.  Inverted lists map each shingle to
   its sets.  For each set, DivideSkip merges its short lists, probes the long ones by binary search and keeps the
   sets that reach the required overlap.
3. *Components.*  Links become connected components.

Both prefixes are exact: no link is lost.  Sets that are equal are one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadrank.llm.components import components
from leadrank.llm.store import likely_in, table, written
from leadrank.llm.text import U64, distinct_sets, mix, shingles, small_batches, words

SHINGLE = 5
PERCENT = 80
#: Shingles of a group that one search task holds of each side; larger groups of candidates are cut into parts.
GROUP_SHINGLES = 3_000_000
#: Frequencies are told apart up to this many sets.
MANY = 4096


def _needed(n, percent: int):
    """Shingles that a set of ``n`` must share with any set it links to."""
    return -(-n * percent // 100)


def _slack(n, percent: int):
    """How many common shingles the exchanged prefix of a set of ``n`` must reveal."""
    return np.maximum(1, _needed(n, percent) // 4)


def _sets(batch: pa.RecordBatch, size: int):
    w = words(batch.column("text"))
    tokens, bounds = distinct_sets(*shingles(w, size), batch.num_rows)
    n = np.diff(bounds)
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(tokens.astype(U64) + U64(1)), dtype=U64)])
    ids = mix(sums[bounds[1:]] - sums[bounds[:-1]] + n.astype(U64)).astype(np.int64)
    return tokens, bounds, n, ids


def shingle_profile(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles and set_id (equal for equal sets, null for documents without words) of every document."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            _, _, n, ids = _sets(batch, size)
            yield pa.record_batch([batch.column("doc_id"), pa.array(n), pa.array(ids, mask=n == 0)], ["doc_id", "n_shingles", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, "doc_id long, n_shingles long, set_id long")


def _prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(token, set_id) for the first shingles of every set in hash order."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            tokens, bounds, n, ids = _sets(batch, size)
            _, own = np.unique(ids, return_index=True)
            first = np.zeros(len(n), bool)
            first[own] = True
            length = np.where(first, np.minimum(n, n - _needed(n, percent) + _slack(n, percent)), 0)
            place = np.arange(len(tokens)) - np.repeat(bounds[:-1], n)
            keep = place < np.repeat(length, n)
            yield pa.record_batch([pa.array(tokens[keep]), pa.array(np.repeat(ids, length))], ["token", "set_id"])

    return docs.select("text").mapInArrow(prefixes, "token long, set_id long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by token and set, those whose token is in several sets, with the number of sets.

    Reads ahead by at most ``MANY`` sets of one token, whatever the number of its rows.
    """
    held = np.zeros((0, 2), np.int64)
    many = None  # a token whose rows pass through as they come

    def out(rows: np.ndarray, sets: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(sets)], ["token", "set_id", "sets"])

    def counted(rows: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], rows[1:, 0] != rows[:-1, 0]]))
        sets = np.diff(np.append(starts, len(rows)))
        sets = np.repeat(sets, sets)
        return out(rows[sets > 1], np.minimum(sets[sets > 1], MANY))

    for batch in batches:
        rows = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1)
        rows = np.concatenate([held, rows])
        rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])] if len(rows) else rows
        if many is not None:
            passed = np.searchsorted(rows[:, 0], many, "right")
            # the last row stays, to tell a repeat at the start of the next batch
            if passed == len(rows):
                yield out(rows[:-1], np.full(len(rows) - 1, MANY))
                held = rows[-1:]
                continue
            yield out(rows[:passed], np.full(passed, MANY))
            rows, many = rows[passed:], None
        if not len(rows):
            continue
        last = np.searchsorted(rows[:, 0], rows[-1, 0])
        if last:
            yield counted(rows[:last])
        held = rows[last:]
        if len(held) > MANY:
            many = held[0, 0]
            yield out(held[:-1], np.full(len(held) - 1, MANY))
            held = held[-1:]
    if len(held):
        yield out(held, np.full(len(held), MANY)) if many is not None else counted(held)


def _candidate_groups(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """set_id and group of every set that may link to another; sets that may link are in one group."""
    shared = (
        _prefixes(docs, size, percent)
        .repartition("token")
        .sortWithinPartitions("token", "set_id")
        .mapInArrow(_shared, "token long, set_id long, sets long")
    )
    needed = lambda n: F.ceil(n * percent / F.lit(100)).cast("long")
    slack = lambda n: F.greatest(F.lit(1), F.floor(needed(n) / 4)).cast("long")
    n = F.col("n_shingles")
    length = F.least(n, n - needed(n) + slack(n))
    common = F.least(slack(needed(n)), length)  # a partner may be smaller and reveal less
    rarest = Window.partitionBy("set_id").orderBy("sets", "token")
    kept = (
        shared.join(sets.select("set_id", "n_shingles"), "set_id")
        .withColumn("from_rarest", F.row_number().over(rarest))
        .withColumn("found", F.count("*").over(Window.partitionBy("set_id")))
        .where(F.col("from_rarest") <= F.col("found") - common + 1)
        .select("token", "set_id")
    )
    kept = written(kept, "candidates", narrow=True)
    heads = kept.groupBy("token").agg(F.min("set_id").alias("b"))
    return components(kept.join(heads, "token").select(F.col("set_id").alias("a"), "b")).select(
        F.col("node").alias("set_id"), F.col("root").alias("group")
    )


def search_links(sets: list[np.ndarray], part: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between sets of sorted integers, as many as it takes to connect all linked sets.

    If ``part`` has two values, only sets of different parts are compared.  DivideSkip: with T shared shingles
    required, the longest lists of a set are left out of the merge, which counts how often each set is in the others;
    sets that may still reach the overlap are then looked up in the long lists.
    """
    n = np.array([len(s) for s in sets])
    doc = np.repeat(np.arange(len(sets)), n)
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    new = np.concatenate([[True], tokens[order][1:] != tokens[order][:-1]])
    of_list = np.empty(len(tokens), np.int64)
    of_list[order] = np.cumsum(new) - 1
    posting = doc[order]
    starts = np.append(np.flatnonzero(new), len(tokens))
    keys = of_list[order] * len(sets) + posting  # ascending: one binary search probes one list
    bounds = np.concatenate([[0], np.cumsum(n)])
    label, links, two = np.arange(len(sets)), [], len(np.unique(part)) > 1
    for x in range(len(sets)):
        mine = of_list[bounds[x] : bounds[x + 1]]
        length = starts[mine + 1] - starts[mine]
        mine, length = mine[length > 1], length[length > 1]
        required = int(_needed(n[x], percent))
        if len(mine) < required:
            continue
        mine = mine[np.argsort(length, kind="stable")]
        long = min(required - 1, int(required / (0.1 * np.log2(length.max()) + 1)))
        short, probed = mine[: len(mine) - long], mine[len(mine) - long :]
        count = np.bincount(np.concatenate([posting[starts[i] : starts[i + 1]] for i in short]), minlength=x)[:x]
        found = np.flatnonzero(count)
        # overlap that makes this pair similar enough
        wanted = -(-percent * (n[x] + n[found]) // (100 + percent))
        ok = (count[found] + long >= wanted) & (wanted <= np.minimum(n[x], n[found])) & (label[found] != label[x])
        if two:
            ok &= part[found] != part[x]
        found, wanted = found[ok], wanted[ok]
        order = np.argsort(-count[found], kind="stable")
        found, wanted = found[order], wanted[order]
        step = 1
        while len(found):
            y = found[:step]
            probes = probed[:, None] * len(sets) + y
            at = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
            for other in y[count[y] + (keys[at] == probes).sum(0) >= wanted[:step]]:
                if label[other] != label[x]:
                    links.append((x, int(other)))
                    label[label == label[other]] = label[x]
            found, wanted = found[step:], wanted[step:]
            apart = label[found] != label[x]
            found, wanted, step = found[apart], wanted[apart], min(64, 2 * step)
    return links


def _search(percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []

        def links():
            ids = np.array([r[0] for r in rows])
            found = search_links([np.frombuffer(r[2], np.int64) for r in rows], np.array([r[1] for r in rows]), percent)
            a, b = (np.array([f[k] for f in found], np.int64) for k in (0, 1))
            return pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

        for batch in batches:
            for group, one, other, set_id, part, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                if (group, one, other) != key:
                    if len(rows) > 1:
                        yield links()
                    key, rows = (group, one, other), []
                rows.append((set_id, part, tokens))
        if len(rows) > 1:
            yield links()

    return search


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored.  Words are runs of characters other
    than ASCII white space, with A-Z lower-cased.  Returns one row per row of ``docs``: doc_id, n_shingles (size of
    the set) and component_id (smallest doc_id reachable by links).  A text of fewer than ``size`` words has its whole
    word sequence as its only shingle.  Documents without words have an empty set and are alone.  Where doc_id is null,
    so is component_id.  Repeated rows link like any other equal texts.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    profile = written(shingle_profile(docs, size), "shingle-profile")
    sets = written(
        profile.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")),
        "shingle-sets",
        narrow=True,
    )
    groups = written(_candidate_groups(docs, sets, size, percent).join(sets, "set_id"), "candidate-groups", narrow=True)
    members = groups.select("doc_id", "set_id", "group", "n_shingles")
    return _labelled(profile, components(_links(docs, members, size, percent)))


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all linked sets among ``members``: doc_id, set_id, group and n_shingles.

    A group that is too large for one task is cut into parts, and each part is searched alone.  Such groups are mostly
    copies of one text, so nearly all sets of a part then hang together.  One set for each part ties these clusters up.
    Only sets outside the largest cluster of their group still have to meet the other parts.
    """
    parts = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("parts"))
    dealt = members.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
    cell = lambda one, two, side: F.struct(*[c.cast("int").alias(n) for c, n in ((one, "one"), (two, "two"), (side, "side"))])
    none = F.lit(0)
    links = _searched(docs, dealt.withColumn("cells", F.array(cell(F.col("part"), none, none))), size, percent)
    large = parts.where("parts > 1")
    if large.isEmpty():
        return links
    links = written(links, "links-within-parts", narrow=True)
    dealt = written(dealt.where("parts > 1"), "large-groups", narrow=True)

    def clustered(links: DataFrame) -> DataFrame:
        roots = components(links).select(F.col("node").alias("set_id"), "root")
        return dealt.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))

    largest = F.max(F.struct("n", "root", "doc_id", "set_id")).alias("m")
    sizes = lambda rows, keys: rows.groupBy(*keys, "root").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "set_id")).alias("one")).select(
        *keys, "root", "n", "one.doc_id", "one.set_id"
    )
    heads = sizes(clustered(links), ["group", "part"]).groupBy("group", "part").agg(largest).select("group", "part", "m.doc_id", "m.set_id")
    tied = _searched(docs, heads.withColumn("cells", F.array(cell(none, none, F.col("part")))), size, percent)
    links = written(links.unionByName(tied), "links-of-clusters", narrow=True)

    now = written(clustered(links), "clusters", narrow=True)
    main = sizes(now, ["group"]).groupBy("group").agg(largest).select("group", F.col("m.root").alias("main"))
    now = now.join(main, "group").withColumn("apart", F.col("root") != F.col("main"))
    # sets outside the largest cluster visit every other part, as many at a time as a task can hold
    visits = now.where("apart").groupBy("group").agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("turns"))
    now = now.join(visits, "group")
    at_home = F.transform(F.sequence(none, F.col("turns") - 1), lambda turn: cell(F.col("part"), turn, none))
    turn = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("turns"))
    others = F.filter(F.sequence(none, F.col("parts") - 1), lambda p: p != F.col("part"))
    visiting = F.when(F.col("apart"), F.transform(others, lambda p: cell(p, turn, F.lit(1))))
    cells = F.concat(at_home, F.coalesce(visiting, F.array().cast("array<struct<one:int,two:int,side:int>>")))
    return links.unionByName(_searched(docs, now.withColumn("cells", cells), size, percent))


def _searched(docs: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the sets that share a cell of their group; ``cells`` says which ones each set enters, and on which side."""
    held = "group long, set_id long, cells array<struct<one:int,two:int,side:int>>"

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, bounds, _, ids = _sets(batch, size)
            tokens_ = pa.array([found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            out = pa.record_batch([*(batch.column(c) for c in ("group", "set_id", "cells")), tokens_], ["group", "set_id", "cells", "tokens"])
            yield out.filter(pa.array(ids == batch.column("set_id").to_numpy()))  # another text may bear the same doc_id

    cells = (
        likely_in(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", rows.select("doc_id"))
        .join(rows.select("doc_id", "group", "set_id", "cells"), "doc_id")
        .drop("doc_id")
        .mapInArrow(tokens, f"{held}, tokens binary")
        .select("group", "set_id", "tokens", F.explode("cells").alias("cell"))
        .select("group", "cell.one", "cell.two", "set_id", "cell.side", "tokens")
        .repartition("group", "one", "two")
        .sortWithinPartitions("group", "one", "two")
    )
    return cells.mapInArrow(_search(percent), "a long, b long")


def _labelled(profile: DataFrame, linked: DataFrame) -> DataFrame:
    """Give each document the smallest doc_id of its component of sets."""
    known = profile.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    least = known.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("least"))
    return known.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest doc_id of each component; all columns stay.

    Rows with a null doc_id stay, and so do all rows that share a kept doc_id.
    """
    rest = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("#copy")).distinct()
    return docs.join(rest, docs["doc_id"].cast("long") == rest["#copy"], "left_anti")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
