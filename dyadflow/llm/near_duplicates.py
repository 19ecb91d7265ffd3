"""Groups of documents that share most of their word n-grams.

Two documents link when their sets of n-grams have a Jaccard similarity of at
least a threshold; groups are what links connect.  The join is exact:

1. Sets of a size band are cut into more parts, by n-gram, than two linked sets can
   differ in n-grams.  Linked sets thus have a part in common, and sets are paired
   by whole parts, each with the smallest set only that has the part.
2. Pairs are checked: the bits in which two hashed bitmaps differ bound the
   overlap from above, and sorted arrays are intersected where it may suffice.
3. Where sets with a common part are still in several groups, tiles of these sets
   are compared bitmap by bitmap across the groups, and what may link is checked
   as before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadflow.llm.common import lower_bytes, mix64, spread, word_hashes
from dyadflow.llm.components import connected_components
from dyadflow.session import ensure_checkpoint_dir, short_lived_shuffles
from dyadflow.sources.tables import read_table

#: Parts that a worker pairs sets by at a time; one bin holds about as many.
_BATCH = 1_000_000
#: Sets on each side of a tile.
_TILE = 1000
#: Bytes of bitmaps that are compared in one task.
_TILE_BYTES = 1 << 25


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``n`` words; of all words if there are fewer."""
    words = word_hashes(lower_bytes(text))
    if not len(words):
        return words
    n = min(n, len(words))
    runs = words[: len(words) - n + 1]
    for k in range(1, n):
        runs = mix64(runs * np.uint64(0x9E3779B97F4A7C15) + words[k : len(words) - n + 1 + k])
    return np.unique(runs)


def set_id(values: np.ndarray) -> int:
    """A number that equal sets share, as a signed 64-bit value."""
    return int(mix64(mix64(values + np.uint64(len(values))).sum(dtype=np.uint64).reshape(1)).view(np.int64)[0])


@cache
def bands(percent: int, longest: int) -> np.ndarray:
    """First size of each band; linked sets lie in one band or in neighbouring ones."""
    firsts = [1]
    while firsts[-1] <= longest:
        firsts.append(max(firsts[-1] + 1, -(-firsts[-1] * 100 // percent)))
    return np.array(firsts)


@cache
def _parts(percent: int, largest: int) -> int:
    """Parts for sets of up to ``largest`` n-grams: more than two linked ones can differ in, and spares for empty parts."""
    least = 2 * largest * (100 - percent) // (100 + percent) + 1
    return least + math.ceil(2 * least * math.exp(-largest / least)) if least > 1 else 1


def common_parts(values: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set's parts; any set that links with it has one of them too.

    A set is cut once with those of its own size band and once with those of the
    next.  Two sets that differ in d n-grams agree on all but d parts, but these
    may be empty.  A set with too few filled parts is therefore cut anew, in another
    way, until it has more of them than it can differ in; of two linked sets, the
    first to get there shares a filled part with the other.

    Below a similarity of two thirds, sets can differ in too many n-grams for this.
    Keys are then the lowest n-grams, one more than a linked set can lack.
    """
    size = len(values)
    if 3 * percent < 200:
        return values[: size - -(-size * percent // 100) + 1]
    edges = bands(percent, 1 << (4 * size).bit_length())
    own = int(np.searchsorted(edges, size, side="right")) - 1
    out = []
    for band in (own, own + 1):
        largest = int(edges[band + 1]) - 1
        parts = _parts(percent, largest)
        differ = (size + min(largest, size * 100 // percent)) * (100 - percent) // (100 + percent)
        cut, filled = 0, 0
        while filled <= differ:
            spots = values if not cut else np.sort(mix64(values + np.uint64(cut)))
            part = (spots >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            firsts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            sums = np.add.reduceat(mix64(spots + np.uint64(1)), firsts)
            out.append(mix64(sums + mix64(part[firsts] + np.uint64((band << 40) + (cut << 32) + 1))))
            filled, cut = len(firsts), cut + 1
    return np.concatenate(out)


def bitmap(values: np.ndarray, words: int) -> np.ndarray:
    """A bitmap of ``words`` 64-bit words in which each value flips one bit.

    Two sets differ in at least as many values as their bitmaps differ in bits.
    """
    spot = mix64(values) % np.uint64(64 * words)
    odd = (np.bincount(spot.astype(np.int64), minlength=64 * words) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.uint64)


def bitmap_words(size: np.ndarray | int) -> np.ndarray | int:
    """64-bit words in the bitmap of a set: a power of two with two to four bits a value."""
    return 1 << np.maximum(0, np.ceil(np.log2(np.maximum(size, 1) / 32))).astype(np.int64)


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """A bitmap as if made with ``words`` words, a smaller power of two."""
    return np.bitwise_xor.reduce(bits.reshape(-1, words), axis=0)


def _may_link(apart: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    """Whether sets of sizes a and b that differ in at least ``apart`` values can still link."""
    # 2 * overlap = a + b - difference, and a link needs 100 * overlap >= percent * (a + b - overlap)
    return (100 + percent) * (a + b - apart) >= 2 * percent * (a + b)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact check of two sorted sets."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return bool(both) and 100 * both >= percent * (len(a) + len(b) - both)


def _stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For rows with equal keys: each key and its smallest node, and pairs of that node with the others."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    centre = np.repeat(nodes[first], np.diff(np.append(first, len(keys))))
    other = centre != nodes
    return keys[first], nodes[first], centre[other], nodes[other]


def _describe(docs: DataFrame, n: int) -> DataFrame:
    """Each document's set by name, size and bitmap."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, nodes, bits = [], [], []
            for text in batch["text"]:
                values = shingles(text, n)
                some = len(values) > 0
                sizes.append(len(values))
                nodes.append(set_id(values) if some else None)
                bits.append(bitmap(values, int(bitmap_words(len(values)))).tobytes() if some else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": sizes, "node": pd.array(nodes, "Int64"), "bits": bits})

    return docs.mapInPandas(describe, "doc_id bigint, n_shingles bigint, node bigint, bits binary")


def _pairs(docs: DataFrame, n: int, percent: int, bins: int) -> DataFrame:
    """Pairs a, b of sets that have a part in common, each set with the smallest that has it."""

    def packed(keys: np.ndarray, nodes: np.ndarray) -> Iterator[pd.DataFrame]:
        # a worker pairs what it has seen itself, so a common part leaves it once
        keys, nodes, a, b = _stars(keys, nodes)
        both = np.unique(np.stack((a, b), axis=1), axis=0)
        where = (keys >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
        cuts = np.searchsorted(where, np.arange(bins + 1, dtype=np.uint64))
        rows = [(i, False, keys[x:y].tobytes(), nodes[x:y].tobytes()) for i, (x, y) in enumerate(pairwise(cuts.tolist())) if y > x]
        if len(both):
            rows.append((int(both[0, 0]) % bins, True, both[:, 0].tobytes(), both[:, 1].tobytes()))
        yield pd.DataFrame(rows, columns=["bin", "paired", "keys", "nodes"])

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, nodes, size, seen = [], [], 0, set()
        for batch in batches:
            for text in batch["text"]:
                values = shingles(text, n)
                if not len(values) or (node := set_id(values)) in seen:
                    continue
                seen.add(node)
                keys.append(common_parts(values, percent))
                nodes.append(np.full(len(keys[-1]), node, np.int64))
                size += len(keys[-1])
                if size >= _BATCH:
                    yield from packed(np.concatenate(keys), np.concatenate(nodes))
                    keys, nodes, size, seen = [], [], 0, set()
        if keys:
            yield from packed(np.concatenate(keys), np.concatenate(nodes))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        joined = lambda some, kind: np.concatenate([np.frombuffer(x, kind) for x in some] or [np.zeros(0, kind)])
        done, new = rows[rows["paired"]], rows[~rows["paired"]]
        _, _, a, b = _stars(joined(new["keys"], np.uint64), joined(new["nodes"], np.int64))
        both = np.unique(np.stack((np.append(a, joined(done["keys"], np.int64)), np.append(b, joined(done["nodes"], np.int64))), axis=1), axis=0)
        return pd.DataFrame({"a": both[:, 0], "b": both[:, 1]})

    rows = docs.select("text").mapInPandas(sign, "bin int, paired boolean, keys binary, nodes binary")
    return spread(rows, "bin", bins).groupBy("bin").applyInPandas(meet, "a bigint, b bigint").distinct()


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that sizes and bitmaps allow to link, so that few texts have to travel."""

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for size_a, size_b, bits_a, bits_b in zip(batch["size_a"], batch["size_b"], batch["bits_a"], batch["bits_b"]):
                one, two = np.frombuffer(bits_a, np.uint64), np.frombuffer(bits_b, np.uint64)
                words = min(len(one), len(two))
                good.append(bool(_may_link(int(np.bitwise_count(folded(one, words) ^ folded(two, words)).sum()), size_a, size_b, percent)))
            yield batch.loc[good, ["a", "b"]]

    side = lambda x: sets.select(F.col("node").alias(x), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}"))
    near = F.col("size_a") * 100 >= F.col("size_b") * percent, F.col("size_b") * 100 >= F.col("size_a") * percent
    return pairs.join(side("a"), "a").join(side("b"), "b").where(near[0] & near[1]).mapInPandas(bound, "a bigint, b bigint")


def _links(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose texts link."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, values = None, np.zeros(0, np.uint64)
        for batch in batches:
            good = []
            for a, one, two in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != node:
                    node, values = a, shingles(one, n)
                good.append(linked(values, shingles(two, n), percent))
            yield batch.loc[good, ["a", "b"]]

    side = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInPandas(check, "a bigint, b bigint")


def _across(members: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs with a common part, of different groups, whose bitmaps allow a link; ``members`` has node, root, size and bits."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [common_parts(shingles(text, n), percent).view(np.int64) for text in batch["text"]]
            lengths = [len(some) for some in keys]
            if keys:
                yield pd.DataFrame({"key": np.concatenate(keys), "node": np.repeat(batch["node"], lengths), "root": np.repeat(batch["root"], lengths)})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for _, tile in rows.groupby(["key", "i", "j"], sort=False):
            words = min(map(len, tile["bits"])) // 8
            bits = np.array([folded(np.frombuffer(x, np.uint64), words) for x in tile["bits"]])
            size, root, node, every = (tile[x].to_numpy() for x in ("size", "root", "node", "every"))
            one = np.flatnonzero(every)
            for x in np.flatnonzero(~every):
                other = one[(root[one] != root[x]) & _may_link(np.abs(size[one] - size[x]), size[one], size[x], percent)]
                apart = np.bitwise_count(bits[other] ^ bits[x]).sum(axis=1, dtype=np.int64)
                found = node[other[_may_link(apart, size[other], size[x], percent)]]
                a.append(np.minimum(found, node[x]))
                b.append(np.maximum(found, node[x]))
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()

    rows = texts.join(members.select("node", "root"), "node").mapInPandas(sign, "key bigint, node bigint, root bigint")
    # two sets with a common part are a pair that has been checked; the same sets need one comparison only
    held = rows.groupBy("key").agg(F.count(F.lit(1)).alias("sets"), F.min("root").alias("low"), F.max("root").alias("high"), F.bit_xor(F.xxhash64("node")).alias("print"))
    open_ones = held.where("sets > 2 and low < high").groupBy("sets", "print").agg(F.min("key").alias("key")).select("key").checkpoint()
    rows = rows.join(open_ones, "key", "left_semi").checkpoint()  # parts are made twice, as all of them would take much disk
    by_root = rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("sets"))
    groups = by_root.groupBy("key").agg(F.sum("sets").alias("sets"), F.max("sets").alias("most"), F.max_by("root", F.struct("sets", "root")).alias("main"))
    tiles = groups.select("key", "main", F.ceil(F.col("sets") / _TILE).cast("int").alias("rows"), F.ceil((F.col("sets") - F.col("most")) / _TILE).cast("int").alias("columns"))
    dealt = rows.join(tiles, "key").withColumn("spot", F.xxhash64("node"))
    # of two sets from different groups, one at least is outside the largest group
    first = dealt.select("*", F.lit(True).alias("every"), F.expr("int(pmod(spot, rows)) as i"), F.explode(F.expr("sequence(0, columns - 1)")).alias("j"))
    second = dealt.where("root != main").select("*", F.lit(False).alias("every"), F.explode(F.expr("sequence(0, rows - 1)")).alias("i"), F.expr("int(pmod(spot, columns)) as j"))
    placed = first.unionByName(second).select("key", "i", "j", "every", "root", "node").join(members.select("node", "size", "bits"), "node")
    bins = math.ceil((placed.agg(F.sum(F.length("bits") + 64)).first()[0] or 1) / _TILE_BYTES)
    bins = max(bins, 4 * members.sparkSession.sparkContext.defaultParallelism)  # tiles are small and take long
    binned = placed.withColumn("bin", F.pmod(F.xxhash64("key", "i", "j"), F.lit(bins)))
    return spread(binned, "bin", bins).groupBy("bin").applyInPandas(compare, "a bigint, b bigint").distinct()


def _grouped_sets(docs: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each document's set, and the group of each set that links with another."""
    found = _describe(docs, shingle_words).checkpoint()
    named = found.select("doc_id", "n_shingles", "node")
    sets = found.where("node is not null").groupBy("node").agg(F.min("n_shingles").alias("size"), F.min("bits").alias("bits"))
    total = named.agg(F.sum("n_shingles")).first()[0] or 0
    bins = max(1, round(total * 4 * (100 - percent) / (100 + percent) / _BATCH))
    pairs = _pairs(docs, shingle_words, percent, bins).checkpoint()

    # one text for each paired set
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    chosen = named.join(wanted, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def same_set(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # a doc_id may have several texts
            yield batch[[set_id(shingles(t, shingle_words)) == node for t, node in zip(batch["text"], batch["node"])]].drop_duplicates("node")

    texts = docs.where("text is not null").join(chosen, "doc_id").select("node", "text").mapInPandas(same_set, "node bigint, text string").checkpoint()
    links = _links(_possible(pairs, sets, percent), texts, shingle_words, percent).checkpoint()
    groups = connected_components(links)
    # paired sets that a check has left in different groups
    root = F.coalesce("root", "node").alias("root")
    rooted = wanted.join(groups, "node", "left").select("node", root).checkpoint()
    ends = pairs.join(rooted.withColumnsRenamed({"node": "a", "root": "root_a"}), "a").join(rooted.withColumnsRenamed({"node": "b", "root": "root_b"}), "b")
    open_ones = ends.where("root_a != root_b").select("a", "b").checkpoint()
    if not open_ones.isEmpty():
        clusters = connected_components(pairs).withColumnRenamed("root", "cluster")
        unsettled = open_ones.join(clusters.withColumnRenamed("node", "a"), "a").select("cluster").distinct()
        members = clusters.join(unsettled, "cluster").join(rooted, "node").join(sets, "node")
        more = _links(_across(members, texts, shingle_words, percent).checkpoint(), texts, shingle_words, percent).checkpoint()
        if not more.isEmpty():
            groups = connected_components(links.unionByName(more))
    return named, groups


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group: doc_id, n_shingles and component_id.

    ``docs`` has doc_id and text.  Words are runs without ASCII white space, A-Z in
    lower case.  Documents link where n-gram sets have a similarity of at least
    ``percent`` / 100; component_id is the smallest doc_id of the group.  A null
    or wordless text has no n-grams and is a group of its own; so is a document
    without a doc_id if no other row has its n-grams.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    with short_lived_shuffles(docs.sparkSession):
        named, groups = _grouped_sets(docs.select("doc_id", "text"), shingle_words, percent)
    placed = named.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")).select("doc_id", "n_shingles", "root")
    firsts = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(firsts, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word runs."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle_words=3, percent=90)
