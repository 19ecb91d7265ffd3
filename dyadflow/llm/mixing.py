"""Mixing sources to target weights by pivotal rounding.

A source's documents each start with the same fraction of a further copy.
Pairs of documents pass words to each other at random until one of the two has
none or all of its text; the other goes on.  A document's chance stays its
fraction, and the source's total never moves.  Groups of documents are paired
off in parallel and their last open documents meet in the next, smaller level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dyadflow.llm.expressions import words
from dyadflow.session import ensure_checkpoint_dir
from dyadflow.sources.tables import read_table

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2.0
#: Documents paired off in one group.
GROUP = 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Words to take from each source; ``sizes`` has source and source_size, a row each.

    Sources in code point order, null last, take the weights in turn.  A target
    stops at ``max_repeats`` times its source; what is cut is shared out again by
    weight until no target is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights)))
    limit = max_repeats * F.col("source_size")
    # sources in the order in which they meet their limit as all shares rise together
    rising = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = rising.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = total_share * F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = numbered.withColumn("level", left / weight_left).withColumn("open", F.col("level") * F.col("weight") <= limit)
    level = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), F.col("level").alias("level")))).over(every)["level"]
    return levels.withColumn("_level", level).select("source", "source_size", F.when(F.col("_level").isNull(), limit).otherwise(F.least(limit, F.col("_level") * F.col("weight"))).alias("target"))


def _pair_off(items: Column, seed: int) -> Column:
    """Fold documents (id, n, size, part) into one open document and a list of the full ones."""
    kind = "struct<open: struct<doc_id: bigint, n: bigint, size: bigint, part: double>, full: array<struct<doc_id: bigint, size: bigint>>>"
    start = F.struct(F.get(items, F.lit(0)).alias("open"), F.array().alias("full")).cast(kind)

    def step(state: Column, other: Column) -> Column:
        mine = state["open"]
        a, b = mine["part"] * mine["size"], other["part"] * other["size"]
        gain, loss = F.least(mine["size"] - a, b), F.least(a, other["size"] - b)
        chance = F.pmod(F.xxhash64(mine["doc_id"], mine["size"], other["doc_id"], other["size"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
        moved = F.when(chance * (gain + loss) < loss, gain).otherwise(-loss)
        held = lambda doc, amount: F.struct(doc["doc_id"].alias("doc_id"), doc["n"].alias("n"), doc["size"].alias("size"), (amount / doc["size"]).alias("part"))
        one, two = held(mine, a + moved), held(other, b - moved)
        settled = (one["part"] < 1e-12) | (one["part"] > 1 - 1e-12)
        done = F.when(settled, one).otherwise(two)
        full = F.when(done["part"] > 0.5, F.array(F.struct(done["doc_id"].alias("doc_id"), done["size"].alias("size")))).otherwise(F.array())
        return F.struct(F.when(settled, two).otherwise(one).alias("open"), F.concat(state["full"], full).alias("full")).cast(kind)

    return F.aggregate(F.slice(items, 2, F.size(items)), start, step)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``copies`` whole ones and ``part_words`` of one more.

    ``docs`` has doc_id, source and text; a document's size is its number of
    words, none for a null text.  At most one document of a source is taken in
    part.  Rows that agree in doc_id, source and size get the same answer.
    Returns doc_id, source, size, source_size, target, copies, part_words, taken.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    size = F.size(words(F.col("text"))).cast("long")
    units = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sources = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.count(F.lit(1)).alias("source_docs"))
    targets = source_targets(sources.select("source", "source_size"), weights, total_share, max_repeats)
    rates = targets.join(sources.select(F.col("source").alias("_source"), "source_docs"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "source_size", "target", "source_docs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate")
    ).checkpoint()
    rated = units.alias("u").join(rates.alias("r"), F.col("u.source").eqNullSafe(F.col("r.source"))).select("u.*", "source_size", "target", "source_docs", "rate")

    whole = F.floor(F.col("rate") + 1e-9)
    part = F.greatest(F.col("rate") - whole, F.lit(0.0))
    level = rated.where((F.col("size") > 0) & (part > 1e-9)).select(
        "source", "source_docs", F.struct("doc_id", "n", (F.col("size") * F.col("n")).alias("size"), part.alias("part")).alias("item")
    )
    largest = rates.agg(F.max("source_docs")).first()[0] or 0
    chosen, groups_of = [], GROUP
    while True:
        group = F.pmod(F.xxhash64("item.doc_id", "item.size", F.lit(seed)), F.ceil(F.col("source_docs") / groups_of))
        paired = (
            level.groupBy("source", "source_docs", group.alias("group"))
            .agg(F.sort_array(F.collect_list("item")).alias("items"))
            .select("source", "source_docs", _pair_off(F.col("items"), seed).alias("state"))
            .checkpoint()
        )
        chosen.append(paired.select("source", F.explode("state.full").alias("full")).select("source", "full.*", F.lit(1.0).alias("more")))
        level = paired.select("source", "source_docs", F.col("state.open").alias("item"))
        if groups_of >= largest:
            break
        groups_of *= GROUP
    chosen.append(level.select("source", "item.doc_id", "item.size", F.col("item.part").alias("more")))
    more = chosen[0]
    for other in chosen[1:]:
        more = more.unionByName(other)
    more = more.withColumnsRenamed({"source": "_source", "doc_id": "_id", "size": "_size"})
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("size") * F.col("n") == F.col("_size"))
    extra = F.coalesce("more", F.lit(0.0))
    copies = (F.when(F.col("size") > 0, whole).otherwise(0) + F.when(extra > 1 - 1e-9, 1).otherwise(0)).cast("long")
    partly = F.when(extra > 1 - 1e-9, 0).otherwise(F.floor(extra * F.col("size") + 1e-6)).cast("long")
    decided = rated.join(more, same, "left").withColumns({"copies": copies, "part_words": partly})
    return decided.select(
        "doc_id", "source", "size", "source_size", "target", "copies", "part_words", (F.col("copies") * F.col("size") + F.col("part_words")).alias("taken"), "n"
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents that the mix takes, one row for each copy; all columns stay.

    The document that a source gives in part is cut after its last taken word.
    """
    plan = mix(docs, **settings).select(*[F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "size", "copies", "part_words")])
    sized = docs.withColumn("_words", F.size(words(F.col("text"))).cast("long"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source")) & (F.col("_words") == F.col("_size"))
    times = F.concat(F.array_repeat(F.lit(False), F.col("_copies").cast("int")), F.array_repeat(F.lit(True), F.least(F.col("_part_words"), F.lit(1)).cast("int")))
    rows = sized.join(plan, same).withColumn("_cut", F.explode(times))
    text = F.when(F.col("_cut"), F.array_join(F.slice(words(F.col("text")), 1, F.col("_part_words").cast("int")), " ")).otherwise(F.col("text"))
    return rows.withColumn("text", text).select(*docs.columns)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix of all sources takes of every document."""
    plan = mix(read_table(spark, base_dir, "documents"))
    return plan.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("n")))).select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "part_words")
