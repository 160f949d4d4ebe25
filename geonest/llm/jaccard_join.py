"""Near-duplicate groups: documents linked by the Jaccard similarity of their n-gram sets.

The join is exact.  Its steps:

1. One pass over the texts gives each document's set of word n-grams, an id of
   the set (equal sets share it) and *block keys*.  A set is dealt into more
   blocks than two linked sets can differ in elements, so linked sets agree in
   at least one block and share its key.
2. Keys are most of what the join moves, so they travel packed, many to a row.
   Sets that share a key are candidates.  Their connected components are small
   families, and unrelated texts practically never meet.
3. Each family's sets go into a prefix tree, which finds all links in it.

A family too large for one task is first compared with one of its sets.
Members close to that set are linked to it, and by the triangle inequality
only those near the rim can have links to the others.  What remains is split
into smaller families by short bit vectors, which differ in no more places than
the sets do in elements.

Rows: a null or empty text has no n-grams and no link.  A text shorter than n
words has one n-gram, the whole sequence.  A row without an id gets its number
of n-grams but takes no part in groups.  Ids may repeat; rows with the same id
and different texts are compared as different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geonest.llm.components import components
from geonest.llm.prefix_tree import linked_groups
from geonest.llm.shingles import mix, shingle_sets
from geonest.operators.id_filter import possible_rows
from geonest.operators.staging import own_folder, stage

# Sets of one size class share their number of blocks; a class ends at 1.5 times its start.
CLASS_GROWTH = 1.5
# Ways to deal a set into blocks, tried until enough blocks are filled.
DEALS = 8
# Texts in which a task looks for common shingles at once.
COUNTED_TOGETHER = 5000
# Keys that a task gathers before it passes them on.
PACKED_KEYS = 500_000
# Bytes of text whose keys make up a group, about a million.
TEXT_OF_GROUP = 12_000_000
# What a packed key consists of: its upper 48 bits and the set's number in its pack.
PACKED = np.dtype([("high", "<u4"), ("low", "<u2"), ("of", "<u2")])
# Texts whose sets a task passes on at once; a set takes more room than its text.
PASSED_TOGETHER = 500
# Sets whose bit vectors are compared with all others at once.
COMPARED_TOGETHER = 64
DESCRIBED = "doc_id long, n_shingles long, set_id long, number long, slot int, first long, packed binary"


def pack_keys(keys: list[np.ndarray], first: int, slots: int) -> pa.RecordBatch:
    """Rows ``slot, first, packed`` of the keys of consecutive sets, the first of which has the number ``first``.

    A key's slot follows from its uppermost bits.  Keys of a slot are in order
    and stored byte by byte (all first bytes, then all second ones), so that
    what is alike stands together and is compressed away.
    """
    flat = np.concatenate(keys)
    order = np.argsort(flat)
    flat = flat[order]
    entries = np.empty(len(flat), dtype=PACKED)
    entries["high"], entries["low"] = flat >> np.uint64(32), (flat >> np.uint64(16)) & np.uint64(0xFFFF)
    entries["of"] = np.repeat(np.arange(len(keys)), [len(k) for k in keys])[order]
    slot = ((flat >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(np.concatenate(([True], slot[1:] != slot[:-1])))
    planes = [part.view(np.uint8).reshape(len(part), -1).T.tobytes() for part in np.split(entries, starts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array(slot[starts]), pa.array(np.full(len(starts), first)), pa.array(planes, pa.binary())], ["slot", "first", "packed"]
    )


def sets_that_meet(packs: pa.Table) -> pa.Table:
    """Links ``a, b`` from the sets of each key in ``packs(first, packed)`` to the first of them."""
    keys, numbers = [], []
    for first, packed in zip(packs["first"].to_pylist(), packs["packed"]):
        planes = np.frombuffer(packed.as_buffer(), dtype=np.uint8).reshape(PACKED.itemsize, -1)
        entries = np.ascontiguousarray(planes.T).view(PACKED).reshape(-1)
        keys.append(entries["high"].astype(np.uint64) << np.uint64(16) | entries["low"])
        numbers.append(first + entries["of"].astype(np.int64))
    key, number = np.concatenate(keys), np.concatenate(numbers)
    order = np.argsort(key)
    key, number = key[order], number[order]
    starts = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
    least = np.repeat(np.minimum.reduceat(number, starts), np.diff(np.append(starts, len(key))))
    links = np.unique(np.stack([number, least], axis=1)[number != least], axis=0)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def size_classes(size: int, percent: int) -> list[int]:
    """The classes of a set by its size; sets that link have one in common."""
    klass = int(np.floor(np.log(size) / np.log(CLASS_GROWTH) + 1e-9))
    return [klass, klass + 1] if 100 * size >= percent * int(CLASS_GROWTH ** (klass + 1)) else [klass]


def most_differing(klass: int, percent: int) -> int:
    """In how many elements two sets of a class can differ if they link."""
    return int((100 - percent) * 2 * CLASS_GROWTH ** (klass + 1)) // (100 + percent)


def parity_bits(elements: np.ndarray, klass: int, percent: int) -> bytes:
    """Whether an odd number of elements falls on each of some places, as bits.

    An element more or less changes one bit.  There are so many places that
    unrelated sets of the class differ in far more of them than linked ones can.
    """
    places = 1 << max(6, (4 * most_differing(klass, percent)).bit_length())
    counts = np.bincount((elements % np.uint64(places)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def sets_that_may_link(table: pa.Table, percent: int) -> pa.Table:
    """Links ``a, b`` that join all sets of ``table(set_id, size, bits)`` which may be similar enough."""
    order = np.argsort(sizes := table["size"].to_numpy())
    ids, sizes = table["set_id"].to_numpy()[order], sizes[order]
    bits = np.frombuffer(b"".join(table["bits"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
    bits = np.ascontiguousarray(bits[order].T)
    group = np.arange(len(ids))
    for start in range(0, len(ids), COMPARED_TOGETHER):
        end = min(start + COMPARED_TOGETHER, len(ids))
        # The others are as large or larger, but not too large for a link.
        last = np.searchsorted(percent * sizes, 100 * sizes[end - 1], "right")
        differing = np.zeros((end - start, last - start), dtype=np.int32)
        for word in bits:
            differing += np.bitwise_count(word[start:end, None] ^ word[None, start:last])
        near = (100 + percent) * differing <= (100 - percent) * (sizes[start:end, None] + sizes[None, start:last])
        for row in np.flatnonzero(near.sum(axis=1) > 1):
            met = np.unique(group[start + np.flatnonzero(near[row])])
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
    linked = group != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[group[linked]]})


def block_keys(elements: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one if their similarity is ``percent`` hundredths or more.

    ``elements`` is a sorted set of hashes.  Elements marked in ``common`` are
    left out of the first deals, so that a passage found in very many
    documents does not fill a block alone.  A deal counts when more blocks are
    filled than linked sets can differ in; up to there a set has keys for
    every deal, so two linked sets meet in the first deal that counts for one
    of them.
    """
    keys = []
    for k in size_classes(len(elements), percent):
        differing = most_differing(k, percent)
        blocks = differing + 1 + (100 - percent) * differing // 160
        for deal in range(DEALS):
            dealt = elements[~common] if deal < DEALS // 2 else elements
            mixed = mix(dealt + np.uint64(deal))
            content = np.zeros(blocks, dtype=np.uint64)
            np.add.at(content, (mixed % np.uint64(blocks)).astype(np.int64), mixed | np.uint64(1))
            filled = np.flatnonzero(content)
            label = np.uint64((k * DEALS + deal) << 32) + filled.astype(np.uint64)
            keys.append(mix(content[filled] ^ mix(label)))
            if len(filled) > differing:
                break
        else:
            # Too few filled blocks in any deal: sets this small in number of blocks all meet.
            keys.append(mix(np.array([k], dtype=np.uint64)))
    return np.concatenate(keys)


def _set_id(elements: np.ndarray) -> int:
    total = mix(np.array([np.add.reduce(mix(elements)) ^ np.uint64(len(elements))], dtype=np.uint64))
    return int(total.view(np.int64)[0])


def _filled(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with the columns of ``DESCRIBED`` that it lacks, as nulls."""
    kinds = {name: {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[kind] for name, kind in (c.split() for c in DESCRIBED.split(", "))}
    own = batch.schema.names
    return pa.RecordBatch.from_arrays([batch.column(c) if c in own else pa.nulls(len(batch), k) for c, k in kinds.items()], list(kinds))


def _common_shingles(docs: DataFrame, words: int, share: float) -> np.ndarray:
    """Shingles in about ``share`` of all documents or more, sorted.

    Each batch of texts reports the shingles that reach the share in it, so there
    can't be more of them than the mean number of n-grams of a text divided by
    ``share``, whatever the number of documents.
    """

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (b.column(0).slice(at, COUNTED_TOGETHER) for b in batches for at in range(0, len(b), COUNTED_TOGETHER)):
            sets = [s for s in shingle_sets(texts, words) if len(s)]
            least = int(np.ceil(max(5, share * len(sets))))
            flat = np.concatenate(sets or [np.empty(0, np.uint64)])
            del sets
            flat.sort()
            # In order, a shingle found so often equals the one that many places before.
            last = flat[least - 1 :]
            keys = np.unique(last[last == flat[: len(last)]])
            counts = np.searchsorted(flat, keys, "right") - np.searchsorted(flat, keys)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    # Few documents in a batch would say little about shares, so small partitions are read together.
    n_docs = docs.count()
    together = docs.select("text").coalesce(max(1, n_docs // COUNTED_TOGETHER))
    found = together.mapInArrow(frequent, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    found = found.where(F.col("n") >= F.lit(share * n_docs)).select("key")
    return np.sort(found.toPandas()["key"].to_numpy(np.int64).view(np.uint64))


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    common_share: float | None = None,
    largest_family: int = 4000,
) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links.  Two
    documents link when their sets of ``words``-word n-grams have a similarity
    of at least ``percent`` hundredths.  ``common_share`` names the share of
    documents from which on a n-gram counts as common; it changes how much is
    compared at low similarities, not what is found.
    """
    # Keys and sets together are larger than the texts, so they go as soon as the groups are known.
    with own_folder(docs.sparkSession, "shingle-sets") as folder:
        return stage(_groups(docs, words, percent, common_share, largest_family, folder), "near-duplicate-groups")


def _groups(docs: DataFrame, words: int, percent: int, common_share: float | None, largest_family: int, folder: str) -> DataFrame:
    """The result of ``near_duplicate_groups``, which reads tables in ``folder``."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    common = _common_shingles(docs, words, common_share) if common_share else np.empty(0, np.uint64)
    shared = spark.sparkContext.broadcast(common)

    slots = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_OF_GROUP

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task gives the keys of equal sets once: they have one id, by which they belong together anyway.
        given: set[int] = set()
        number = first = TaskContext.get().partitionId() << 33
        keys, n_keys = [], 0
        frequent = shared.value
        for batch in batches:
            sizes, ids, numbers = [], [], []
            for doc_id, elements in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words)):
                sizes.append(len(elements))
                ids.append(set_id := _set_id(elements) if len(elements) else None)
                if set_id is None or doc_id is None or set_id in given:
                    numbers.append(None)
                    continue
                given.add(set_id)
                at = np.searchsorted(frequent, elements)
                is_common = np.concatenate([frequent, elements[:1]])[at] == elements if len(frequent) else np.zeros(len(elements), bool)
                keys.append(block_keys(elements, is_common, percent))
                n_keys += len(keys[-1])
                numbers.append(number)
                number += 1
                if n_keys >= PACKED_KEYS or len(keys) > np.iinfo(PACKED["of"]).max:
                    yield _filled(pack_keys(keys, first, slots))
                    first, keys, n_keys = number, [], 0
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, ids, numbers))]
            yield _filled(pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "number"]))
        if keys:
            yield _filled(pack_keys(keys, first, slots))

    rows = stage(docs.mapInArrow(describe, DESCRIBED), "shingle-keys", f"{folder}/keys")
    described = rows.where("packed is null").select("doc_id", "n_shingles", "set_id", "number")

    known = described.where("doc_id is not null and set_id is not null")
    met = rows.where("packed is not null").select("slot", "first", "packed").groupBy("slot")
    met = stage(met.applyInArrow(lambda packs: sets_that_meet(packs.drop_columns("slot")), "a long, b long").distinct(), "sets-that-meet")
    for end in ("a", "b"):
        met = met.join(known.select(F.col("number").alias(end), F.col("set_id").alias(f"set_{end}")), end)
    candidates = met.where("set_a != set_b").select(F.col("set_a").alias("a"), F.col("set_b").alias("b"))
    families = components(candidates).select(F.col("node").alias("set_id"), F.col("component").alias("family"))

    one_each = known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).join(families, "set_id")
    one_each = stage(one_each, "family-documents")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PASSED_TOGETHER) for b in batches for at in range(0, len(b), PASSED_TOGETHER)):
            rows = [
                (set_id, family, elements.view(np.int64))
                for set_id, family, elements in zip(
                    batch.column(0).to_pylist(), batch.column(1).to_pylist(), shingle_sets(batch.column(2), words)
                )
                if len(elements) and _set_id(elements) == set_id
            ]
            columns = list(zip(*rows)) or [[], [], []]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["set_id", "family", "elements"])

    sets = possible_rows(docs, one_each).join(one_each, "doc_id").select("set_id", "family", "text")
    sets = stage(sets.mapInArrow(members, "set_id long, family long, elements array<long>"), "family-sets", f"{folder}/sets")
    grouped, links = _portions(sets, percent, largest_family)

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(ids := table["set_id"].to_numpy())
        ids, first = np.unique(ids[order], return_index=True)
        values = table["elements"].combine_chunks()
        flat, at = values.flatten().to_numpy(), np.concatenate([[0], np.cumsum(values.value_lengths().to_numpy())])
        groups = linked_groups([flat[at[i] : at[i + 1]].view(np.uint64) for i in order[first]], percent)
        return pa.table({"a": ids, "b": ids[groups]})

    found = grouped.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")
    if links is None:
        label = found.select(F.col("a").alias("set_id"), F.col("b").alias("label"))
    else:
        label = components(found.unionByName(links)).select(F.col("node").alias("set_id"), F.col("component").alias("label"))

    smallest = known.groupBy("set_id").agg(F.min("doc_id").alias("least")).join(label, "set_id", "left")
    smallest = smallest.withColumn("label", F.coalesce("label", "set_id"))
    per_group = smallest.groupBy("label").agg(F.min("least").alias("component_id"))
    named = smallest.join(per_group, "label").select("set_id", "component_id")
    return described.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def _portions(sets: DataFrame, percent: int, largest: int) -> tuple[DataFrame, DataFrame | None]:
    """``sets`` with the portion ``(i, j)`` of the family that a task compares, and links found meanwhile."""
    whole = sets.withColumns({"i": F.lit(0).cast("long"), "j": F.lit(0).cast("long")})
    large = stage(sets.groupBy("family").agg(F.count("*").alias("n"), F.min("set_id").alias("pivot")).where(F.col("n") > largest), "large-families")
    if large.isEmpty():
        return whole, None
    # There is one large family for ``largest`` sets at most, so these tables are small and the sets stay where they are.
    small = whole.join(F.broadcast(large), "family", "left_anti")
    pivots = sets.join(F.broadcast(large), (sets.set_id == large.pivot) & (sets.family == large.family), "left_semi")
    pivots = stage(pivots.select("family", F.col("set_id").alias("pivot"), F.col("elements").alias("other")), "pivots")
    both = F.size(F.array_intersect("elements", "other"))
    union = F.size("elements") + F.size("other") - both
    measured = sets.join(F.broadcast(pivots), "family").select(
        "family", "set_id", "elements", "pivot", (1 - both / union).alias("distance"), (100 * both >= percent * union).alias("linked")
    )
    seen = stage(measured.drop("elements"), "pivot-distances")
    # Linked members are one group already. One of them can link to an outsider only if it is
    # within the allowed distance of it, so nearly as far from the pivot as the nearest outsider.
    nearest = seen.where("not linked").groupBy("family").agg(F.min("distance").alias("nearest"))
    rest = measured.join(F.broadcast(nearest), "family").where(
        ~F.col("linked") | (F.col("distance") >= F.col("nearest") - (1 - percent / 100) - 1e-9)
    )

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for set_id, family, elements in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                elements = elements.values.to_numpy().view(np.uint64)
                rows += [(set_id, family, k, len(elements), parity_bits(elements, k, percent)) for k in size_classes(len(elements), percent)]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["set_id", "family", "class", "size", "bits"])

    short = rest.select("set_id", "family", "elements").mapInArrow(shorten, "set_id long, family long, class int, size long, bits binary")
    short = _blocks(stage(short, "parity-bits"), ["family", "class"], 4 * largest).groupBy("family", "class", "i", "j")
    near = short.applyInArrow(lambda sets: sets_that_may_link(sets, percent), "a long, b long")
    smaller = components(near).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    rest = possible_rows(rest.select("set_id", "elements"), smaller, "set_id").join(smaller, "set_id")
    rest = _blocks(rest, ["family"], largest)
    rest = rest.select("set_id", "family", "elements", "i", "j")
    links = seen.where("linked").select(F.col("set_id").alias("a"), F.col("pivot").alias("b"))
    return small.unionByName(rest), links


def _blocks(rows: DataFrame, by: list[str], largest: int) -> DataFrame:
    """``rows`` with portions ``(i, j)`` of their group: any two rows of a group are together in one of about ``largest`` rows."""
    n = F.count("*")
    counts = rows.groupBy(*by).agg(F.when(n <= largest, F.lit(1)).otherwise(F.ceil(2 * n / largest)).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    rows = rows.join(counts, by).withColumns({"own": own, "met": F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))})
    return rows.withColumns({"i": F.least("own", "met"), "j": F.greatest("own", "met")}).drop("own", "met", "blocks")
