"""Near duplicates by a chosen-path similarity join on word shingles.

Documents whose shingle sets are equal form one class and take part once. In each of several random
trees a document starts at the root; a node picks one or two of the minwise hashes and sends its
documents on by the values they have there. The number picked is such that two documents of just the
threshold's similarity are expected to meet in one child. A node stops branching when it is small; then its
documents are compared on their full sets. A pair that one tree parts is found by another.

Large families of near copies stay together however often their nodes branch. A first pass over a few trees
therefore compares the documents of each large node within blocks, together with the node's least document, which joins a
family at a cost in proportion to its size. Large families then take no part in the main pass: a document that shares a
last node of any tree with one is compared with the whole family, once for all trees. The main pass skips every node
whose documents are all joined already, and in a large node compares only what lies outside its largest component with
everything else, block by block. Links leave a comparison as stars, not as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiervault.llm.components import connected_components, stored
from tiervault.llm.textblock import TextBlock, keyed, mixed, segment_of, text_blocks, windows_hashed

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: With these, all trees miss a pair at the threshold about once in two thousand if its nodes branch MOST_LEVELS times,
#: and less often if they stop earlier.
TREES = 18
#: Trees of the first pass, which finds large families.
FAMILY_TREES = 2
MINWISE_HASHES = 64
#: Branching before nodes are first counted, and at most.
FIRST_LEVELS = 3
MOST_LEVELS = 6
SMALL_NODE = 256
#: A block holds at most about this many documents and shingles.
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1 << 20
COMPARED_BYTES = 2 << 20
#: Names one text, also where several rows share a doc_id.
TEXT_KEY = ["doc_id", "text_hash"]

_FACTORS = np.random.default_rng(23).integers(1, 1 << 62, MINWISE_HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, sorted within the text, and the texts' bounds.

    A text with fewer words than a shingle has one: its whole sequence. A text without words has none.
    Letters A-Z count as a-z.
    """
    block.data = _LOWER[block.data]
    starts, ends, first = block.words()
    words, text = block.hashes(starts, ends), segment_of(first)
    hashes, owners = [], []
    n_words = np.diff(first)
    for n in range(1, size + 1):
        h = windows_hashed(words, n)
        whole = text[: len(h)] == text[n - 1 :]
        if n < size:
            whole &= n_words[text[: len(h)]] == n
        hashes.append(h[whole])
        owners.append(text[: len(h)][whole])
    h, owner = np.concatenate(hashes), np.concatenate(owners)
    _, index = np.unique(keyed(owner, h, block.n), return_index=True)
    return h[index], np.searchsorted(owner[index], np.arange(block.n + 1))


def signature(text: Column, size: int) -> Column:
    """Per text: the size of its shingle set, two hashes that name the set, and its minwise hashes."""

    @F.arrow_udf("struct<n_shingles:bigint,set_a:bigint,set_b:bigint,minwise:array<int>>")
    def sign(texts: pa.Array) -> pa.Array:
        counts, names, least = [], [], []
        for block in text_blocks(texts):
            h, bounds = shingle_sets(block, size)
            n = np.diff(bounds)
            some = np.flatnonzero(n)
            name, low = np.zeros((2, block.n), np.uint64), np.zeros((block.n, MINWISE_HASHES), np.int32)
            if len(some):
                at = bounds[some]
                name[0, some] = np.add.reduceat(mixed(h), at)
                name[1, some] = np.add.reduceat(mixed(h ^ np.uint64(0x5DEECE66D)), at)
                for k, factor in enumerate(_FACTORS):
                    low[some, k] = (np.minimum.reduceat(h * factor, at) >> np.uint64(16)).astype(np.uint32).view(np.int32)
            counts.append(n)
            names.append(name)
            least.append(low)
        if not counts:
            return pa.array([], pa.struct([("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("minwise", pa.list_(pa.int32()))]))
        names_all, flat = np.concatenate(names, axis=1).view(np.int64), np.concatenate(least).ravel()
        minwise = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, MINWISE_HASHES, dtype=np.int32)), pa.array(flat))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts)), pa.array(names_all[0]), pa.array(names_all[1]), minwise],
            ["n_shingles", "set_a", "set_b", "minwise"],
        )

    return sign(text)


def _branched(at: DataFrame, similarity: float) -> DataFrame:
    """Send the documents of each node to its children. What a node picks depends on the node alone."""
    def pick(salt: int, below: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(below)).cast("int")

    second = pick(3, 10_000) < int(10_000 * (1 / similarity - 1))
    shift = pick(2, MINWISE_HASHES - 1) + 1
    picked = F.when(second, F.array(pick(1, MINWISE_HASHES), (pick(1, MINWISE_HASHES) + shift) % MINWISE_HASHES))
    chosen = at.withColumn("pick", F.explode(picked.otherwise(F.array(pick(1, MINWISE_HASHES)))))
    return chosen.withColumn("node", F.xxhash64("node", "pick", F.element_at("minwise", F.col("pick") + 1))).drop("pick")


def _grown(classes: DataFrame, similarity: float, levels: int, trees: int = TREES) -> DataFrame:
    """The classes in every node they reach after ``levels``."""
    roots = F.explode(F.sequence(F.lit(1).cast("long"), F.lit(trees).cast("long")))
    at = classes.select(*TEXT_KEY, "n_shingles", "component", "minwise").withColumn("node", roots)
    for _ in range(levels):
        at = _branched(at, similarity)
    return at


def _blocks(members: Column, shingles: Column) -> Column:
    return F.ceil(F.greatest(members / BLOCK_DOCS, shingles / BLOCK_SHINGLES)).cast("int")


def _nodes_to_compare(classes: DataFrame, similarity: float, trees: int, most_levels: int, above: int = 1) -> DataFrame:
    """(node, doc_id, text_hash, n_shingles, component, whole): members of every node that stops branching.

    Nodes with at most ``above`` members are left out, and those whose members all share one component. ``whole`` nodes fit
    into one task.
    """
    member = ["node", *TEXT_KEY, "n_shingles", "component"]
    at, done = _grown(classes, similarity, FIRST_LEVELS - 1, trees), None
    for level in range(FIRST_LEVELS, most_levels + 1):
        at = _branched(at, similarity)
        placed = stored(at.select(*member), "tree-level")
        nodes = placed.groupBy("node").agg(
            F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"), F.bit_xor(F.xxhash64(*TEXT_KEY)).alias("who"),
            F.min("component").alias("low"), F.max("component").alias("high"),
        ).filter((F.col("low") < F.col("high")) & (F.col("members") > above))
        stops = F.col("members") <= (SMALL_NODE if level < most_levels else 1 << 62)
        # Nodes of the same members, in whichever tree, are compared once.
        small = nodes.filter(stops).groupBy("members", "who").agg(F.min("node").alias("node"), F.max("shingles").alias("shingles"))
        whole = (_blocks(F.col("members"), F.col("shingles")) == 1).alias("whole")
        leaves = placed.join(small.select("node", whole), "node")
        done = leaves if done is None else done.unionAll(leaves)
        if level == most_levels:
            break
        large = stored(nodes.filter(~stops).select("node"), "large-nodes")
        if large.isEmpty():
            break
        at = placed.join(large, "node").join(classes.select(*TEXT_KEY, "minwise"), TEXT_KEY)
    return stored(done.select(*member, "whole"), "node-members")


def _family_tasks(members: DataFrame) -> DataFrame:
    """(doc_id, text_hash, task): each node in blocks, and its least document in all of them."""
    nodes = members.groupBy("node").agg(
        _blocks(F.count("*"), F.sum("n_shingles")).alias("blocks"), F.min(F.struct(*TEXT_KEY)).alias("least")
    )
    placed = members.join(nodes, "node")
    own = F.pmod(F.xxhash64("node", *TEXT_KEY), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    mine = F.when(F.struct(*TEXT_KEY) == F.col("least"), every).otherwise(F.array(own))
    return placed.select(*TEXT_KEY, F.explode(F.transform(mine, lambda k: F.xxhash64("node", k))).alias("task"))


def _family_contacts(inside: DataFrame, outside: DataFrame, similarity: float) -> DataFrame:
    """(family, doc_id, text_hash, n_shingles): what shares a last node with a large family that it isn't part of.

    ``inside`` are the members of large families, ``outside`` all others. Of the others only those go down to the last
    nodes that are with a family where trees first stop.
    """
    member = [*TEXT_KEY, "n_shingles", "component", "node"]
    first = stored(_grown(inside, similarity, FIRST_LEVELS).select("node").distinct(), "family-nodes")
    last = stored(_grown(inside, similarity, MOST_LEVELS).select("node", "component").distinct(), "family-nodes")
    near = _grown(outside, similarity, FIRST_LEVELS).select(*member).join(first, "node", "left_semi")
    near = near.join(outside.select(*TEXT_KEY, "minwise"), TEXT_KEY)
    for _ in range(FIRST_LEVELS, MOST_LEVELS):
        near = _branched(near, similarity)
    several = last.groupBy("node").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    families = _grown(inside, similarity, MOST_LEVELS).select(*member).join(several, "node", "left_semi")
    met = near.select(*member).unionAll(families).join(last.withColumnRenamed("component", "family"), "node")
    return stored(met.filter("component != family").select("family", *TEXT_KEY, "n_shingles").distinct(), "family-contacts")


def _contact_tasks(contacts: DataFrame, inside: DataFrame) -> DataFrame:
    """(doc_id, text_hash, task): every block of a family's contacts with every block of its members."""
    inside = inside.select(F.col("component").alias("family"), *TEXT_KEY, "n_shingles")

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("family").agg(_blocks(F.count("*"), F.sum("n_shingles")).alias(name))

    # Stored, so that Spark knows how small this is and needn't gather a family in one task to join it.
    blocks = stored(counted(contacts, "outer").join(counted(inside, "inner"), "family"), "family-blocks")

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("family", *TEXT_KEY), F.col(own)).cast("int")
        every = F.sequence(F.lit(0), F.col(other) - 1)
        task = F.transform(every, lambda k: F.xxhash64("family", *((mine, k) if own == "inner" else (k, mine)), F.lit("contact")))
        return rows.join(blocks, "family").select(*TEXT_KEY, F.explode(task).alias("task"))

    return placed(contacts, "outer", "inner").unionAll(placed(inside, "inner", "outer"))


def _remaining_tasks(members: DataFrame) -> DataFrame:
    """(doc_id, text_hash, task): all pairs of each node but those within its largest component.

    A small node is one task. In a large one the largest component and the rest are cut into blocks of their
    own; every block of the rest meets every block.
    """
    small, members = members.filter("whole"), members.filter("NOT whole")
    parts = members.groupBy("node", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    nodes = parts.groupBy("node").agg(F.max(F.struct("n", "component", "s")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    nodes = nodes.select(
        "node", F.col("main.component").alias("main"),
        _blocks(F.col("main.n"), F.col("main.s")).alias("main_blocks"),
        _blocks(F.col("n") - F.col("main.n"), F.col("s") - F.col("main.s")).alias("rest_blocks"),
    )
    placed = members.join(nodes, "node")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node", *TEXT_KEY), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.sequence(F.lit(0), F.col(blocks) - 1)

    def task(kind: str, a: Column, b: Column) -> Column:
        return F.xxhash64("node", F.lit(kind), a, b)

    from_main = F.transform(every("rest_blocks"), lambda k: task("main", own("main_blocks"), k))
    mine = own("rest_blocks")
    from_rest = F.concat(
        F.transform(every("main_blocks"), lambda k: task("main", k, mine)),
        F.transform(every("rest_blocks"), lambda k: task("rest", F.least(k, mine), F.greatest(k, mine))),
    )
    tasks = F.when(F.col("component") == F.col("main"), from_main).otherwise(from_rest)
    return placed.select(*TEXT_KEY, F.explode(tasks).alias("task")).unionAll(small.select(*TEXT_KEY, F.col("node").alias("task")))


def _stars(h: np.ndarray, bounds: np.ndarray, ids: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the sets of one comparison: each linked document with the least of its group."""
    n, sizes = len(ids), np.diff(bounds)
    _, column, count = np.unique(h, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = segment_of(bounds)[shared], np.cumsum(count > 1)[column[shared]] - 1
    common = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((n, min(width, int(column[-1]) + 1 - low)), np.float32)
        has[row[a:b], column[a:b] - low] = 1
        common += has @ has.T
    common = common.astype(np.int64)
    linked = (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (sizes[:, None] > 0)
    links, left = [], np.ones(n, bool)
    for start in np.argsort(ids, kind="stable").tolist():
        if not left[start]:
            continue
        left[start] = False
        edge = [start]
        while edge:
            found = np.flatnonzero(linked[edge].any(axis=0) & left)
            left[found] = False
            links += [(int(ids[start]), int(ids[k])) for k in found]
            edge = found.tolist()
    return links


def _compared(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) within each ``task``; rows are (task, doc_id, text), each task's rows together."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            """Whole tasks, a few megabytes of text at a time."""
            task = rows.column("task").to_numpy()
            ends = [*(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
            size = np.concatenate([[0], np.cumsum(pc.binary_length(rows.column("text")).fill_null(0).to_numpy())])
            begin = 0
            for end, following in zip(ends, [*ends[1:], None]):
                if following is None or size[following] - size[begin] > COMPARED_BYTES:
                    yield links_within(rows.slice(begin, end - begin))
                    begin = end

        def links_within(rows: pa.Table) -> pa.RecordBatch:
            task = rows.column("task").to_numpy()
            ids = rows.column("doc_id").to_numpy()
            parts = [shingle_sets(block, size) for block in text_blocks(rows.column("text").combine_chunks())]
            h = np.concatenate([p[0] for p in parts])
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
            edges = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
            links = []
            for a, b in zip(edges, edges[1:]):
                if b - a > 1:
                    links += _stars(h[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], ids[a:b], percent)
            pairs = np.array(links, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not len(batch):
                continue
            task = batch.column("task").to_numpy()
            cut = int(np.searchsorted(task, task[-1]))  # the last task may go on in the next batch
            if waiting and (cut or waiting[-1].column("task")[-1].as_py() != task[0]):
                yield from linked(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            elif cut:
                yield from linked(pa.Table.from_batches([batch.slice(0, cut)]))
            waiting.append(batch.slice(cut))
        if waiting:
            yield from linked(pa.Table.from_batches(waiting))

    return members.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Two documents are linked if 100 * shared shingles >= ``similar_percent`` * all their shingles.
    component_id is the least doc_id that links lead to, the document's own included; ``kept`` marks
    the rows that carry it. doc_id is a whole number. Rows that share a doc_id count as one document
    with several texts. Documents without words are linked with none. A row without doc_id is kept
    and has no component_id. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    signed = docs.select(*TEXT_KEY, signature(docs["text"], shingle_words).alias("s")).select(*TEXT_KEY, "s.*")
    signed = stored(signed, "signatures")
    same = ["set_a", "set_b", "n_shingles"]
    known = signed.filter("doc_id IS NOT NULL")
    first = F.min(F.struct(*TEXT_KEY)).alias("first")
    classes = known.filter("n_shingles > 0").groupBy(*same).agg(first, F.first("minwise").alias("minwise"))
    classes = stored(classes.select(*same, "first.*", "minwise"), "classes")
    least = classes.select(*same, F.col("doc_id").alias("class_id"))

    def links(tasks: DataFrame) -> DataFrame:
        wanted = tasks.groupBy(*TEXT_KEY).agg(F.collect_set("task").alias("tasks"))
        texts = docs.join(wanted, TEXT_KEY).select(F.explode("tasks").alias("task"), "doc_id", "text")
        return _compared(texts.repartition("task").sortWithinPartitions("task"), shingle_words, similar_percent)

    # A doc_id with different texts links the classes of all of them.
    several = known.groupBy("doc_id").agg(F.min("set_a").alias("low"), F.max("set_a").alias("high")).filter("low < high")
    own_links = known.select("doc_id", *same).join(several.select("doc_id"), "doc_id").join(least, same)
    own_links = own_links.select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    similarity = similar_percent / 100
    families = _nodes_to_compare(classes.withColumn("component", F.col("doc_id")), similarity, FAMILY_TREES, FIRST_LEVELS, SMALL_NODE)
    joined = connected_components(links(_family_tasks(families)).unionAll(own_links))
    placed = classes.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    large = stored(joined.groupBy("component").agg(F.count("*").alias("n")).filter(F.col("n") >= SMALL_NODE).select("component"), "families")
    outside = placed.join(large, "component", "left_anti")
    tasks = _remaining_tasks(_nodes_to_compare(outside, similarity, TREES, MOST_LEVELS))
    if not large.isEmpty():
        inside = placed.join(large, "component", "left_semi")
        tasks = tasks.unionAll(_contact_tasks(_family_contacts(inside, outside, similarity), inside))
    reached = connected_components(links(tasks).unionAll(joined))

    members = signed.select("doc_id", *same).join(least, same, "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    named = members.join(reached.withColumnRenamed("node", "class_id"), "class_id", "left")
    component = F.coalesce("component", "class_id")
    found = named.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar_percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """One document of each group of near duplicates, the one with the least doc_id, with all its columns."""
    groups = near_duplicate_groups(docs, shingle_words, similar_percent)
    dropped = stored(groups.filter(~F.col("kept")).select("doc_id").distinct(), "near-duplicates")
    return docs.alias("d").join(dropped.alias("x"), F.col("d.doc_id") == F.col("x.doc_id"), "left_anti")
