"""Mixes sources to target weights: exact quotas of blocks, split at random among
output shards. Built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.operators.lookup import sized_broadcast
from innsight.sources import storage, tables

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words the mix takes, as a share of all words.
TOTAL_SHARE = 1.5
#: How often the mix may take a source, or a document, at most.
MOST_REPEATS = 2
#: The corpus is cut into at least about so many blocks of documents, which hold about as many words each.
BLOCKS = 4096
#: Most words of a block and of an output shard, so that one task can sort either at any size of the corpus.
BLOCK_WORDS = 1 << 22
SHARD_WORDS = 1 << 26
#: Least number of output shards, a power of two.
SHARDS = 16
SEED = 42


def _random(*parts) -> Column:
    """A number from 0 to 1 that depends only on the parts and the seed."""
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 52)) / float(1 << 52)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (source, source_size, place, target).

    Shares follow the weights. A source whose share exceeds its limit stops there,
    and the others share the excess by weight until none exceeds its own: all
    shares are weight times one common level, cut at the limit. The windows run
    over one row for each source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_room = Window.orderBy("room", "place").rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("place", F.row_number().over(by_name))
    ranked = ranked.withColumn("weight", F.get(weights, (F.col("place") - 1) % len(WEIGHTS))).withColumn("limit", MOST_REPEATS * F.col("source_size").cast("double"))
    ranked = ranked.withColumn("room", F.col("limit") / F.col("weight"))
    left = TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_room), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0)))
    levels = ranked.withColumn("level", level).withColumn("common", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "place", "level"))).over(everything)["level"])
    return levels.select("source", "source_size", "place", F.least(F.col("limit"), F.col("weight") * F.col("common")).alias("target"))


def _hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items, out of ``total``, are among the ``marked`` ones.

    The inverse of the distribution function, walking up and then down from the
    likeliest count so that no probability underflows to a wrong result.
    """
    low, high = F.greatest(F.lit(0), drawn + marked - total), F.least(marked, drawn)
    peak = F.greatest(low, F.least(high, F.floor((drawn + 1.0) * (marked + 1.0) / (total + 2.0)).cast("int")))
    order = F.concat(F.sequence(peak, high), F.when(peak > low, F.reverse(F.sequence(low, peak - 1))).otherwise(F.array().cast("array<int>")))

    def bind(value: Column, use) -> Column:
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def walk(order: Column, peak: Column, goal: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            up = (marked - x + 1.0) * (drawn - x + 1.0) / (x * (total - marked - drawn + x + 0.0))
            down = (x + 1.0) * (total - marked - drawn + x + 1.0) / ((marked - x + 0.0) * (drawn - x + 0.0))
            weight = F.when(x == peak, 1.0).when(x > peak, state["up"] * up).otherwise(state["down"] * down)
            return bind(
                weight,
                lambda w: F.struct(
                    F.when(x >= peak, w).otherwise(state["up"]).alias("up"),
                    F.when(x <= peak, w).otherwise(state["down"]).alias("down"),
                    (state["sum"] + w).alias("sum"),
                    F.when(state["found"].isNull() & (state["sum"] + w >= state["goal"]), x).otherwise(state["found"]).alias("found"),
                    state["goal"].alias("goal"),
                ),
            )

        one = F.lit(1.0)
        start = F.struct(one.alias("up"), one.alias("down"), F.lit(0.0).alias("sum"), F.lit(None).cast("int").alias("found"), goal.alias("goal"))
        return F.aggregate(order, start, step)

    everything = walk(order, peak, F.lit(float("inf")))["sum"]
    return F.coalesce(walk(order, peak, chance * everything)["found"], peak)


def split_quotas(quotas: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Split each source's blocks among shards: (place, shard, blocks).

    ``quotas`` has one row for each source: place and blocks. A tree halves the
    shards at each level. A node's left half gets half of its blocks, and how many
    of each source is one draw from the multivariate hypergeometric distribution,
    made source by source. Every quota is met exactly, and shards differ by a few
    blocks at most. A node is one row with a number for each source.
    """
    pair = "array<struct<place:int,blocks:int>>"
    node = quotas.agg(F.array_sort(F.collect_list(F.struct(F.col("place").cast("int").alias("place"), F.col("blocks").cast("int").alias("blocks")))).alias("held"))
    node = node.select(F.lit(0).alias("shard"), "held")
    width = shards
    while width > 1:
        width //= 2
        total = F.aggregate("held", F.lit(0), lambda n, s: n + s["blocks"])

        def draw(state: Column, source: Column, width=width) -> Column:
            taken = _hypergeometric(state["total"], source["blocks"], state["drawn"], _random(F.lit(width), F.col("shard"), source["place"]))
            return F.get(
                F.transform(
                    F.array(taken),
                    lambda n: F.struct(
                        (state["total"] - source["blocks"]).alias("total"),
                        (state["drawn"] - n).alias("drawn"),
                        F.concat(state["left"], F.array(F.struct(source["place"].alias("place"), n.alias("blocks"))).cast(pair)).alias("left"),
                    ),
                ),
                F.lit(0),
            )

        start = F.struct(total.alias("total"), F.floor((total + F.col("shard") / width % 2) / 2).cast("int").alias("drawn"), F.array().cast(pair).alias("left"))
        node = node.withColumn("left", F.aggregate("held", start, lambda state, source: draw(state, source), lambda state: state["left"]))
        right = F.zip_with("held", "left", lambda a, b: F.struct(a["place"].alias("place"), (a["blocks"] - b["blocks"]).alias("blocks")))
        halves = F.array(F.struct(F.col("shard"), F.col("left").alias("held")), F.struct((F.col("shard") + width).alias("shard"), right.alias("held")))
        node = node.select(F.explode(halves).alias("half")).select("half.*")
    return node.select("shard", F.explode("held").alias("part")).select("part.place", "shard", "part.blocks")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def mix(docs: DataFrame, carry: list[str] | None = None, size: Column | None = None) -> DataFrame:
    """Draw whole documents so that each source comes near its target.

    Sizes are word counts of ``text``, unless given as ``size``. A source's documents are dealt into blocks by a hash of
    the id, which also permutes them. Whole rounds take every document once; the
    rest of the target takes documents in the order of the blocks until it is met.
    The last one is taken or left, whichever comes nearer to the target. The drawn
    blocks go to the shards by ``split_quotas``.

    Returns one row for each input row: ``row`` (a struct of the ``carry``
    columns, by default all), size, source_size, target, taken, and ``draws``, an
    array of (shard, place, words) with one entry for each time the document is
    drawn. Null texts have size 0 and are never drawn; a null source is one source.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns])
    storage.checkpoint_root(docs.sparkSession)
    sized = docs.select(row.alias("row"), F.col("doc_id").alias("id"), "source", (word_count(F.col("text")) if size is None else size).alias("size"))
    # The quotas need only the sizes, which are kept so that texts are not counted again.
    counted = sized.select("id", "source", "size") if size is not None else sized.select("id", "source", "size").checkpoint()
    sources = source_targets(counted)
    block_words = F.greatest(F.lit(1.0), F.least(F.sum("source_size").over(Window.partitionBy()) / BLOCKS, F.lit(float(BLOCK_WORDS))))
    sources = sources.select(
        F.col("source").alias("name"), "source_size", "place", "target",
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("int").alias("n_blocks"),
        F.round("target").cast("bigint").alias("quota"),
    )
    block = F.pmod(F.xxhash64(F.lit(SEED), "id"), F.col("n_blocks")).cast("int")
    sources = sources.checkpoint()
    taken = sources.agg(F.sum("quota")).first()[0] or 0
    shards = max(SHARDS, 1 << (taken // SHARD_WORDS).bit_length())
    dealt, blocks = (rows.join(sized_broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn("block", block) for rows in (sized, counted))

    # Blocks in their order, with the words that the last, partial round takes of each.
    so_far = Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.where("size > 0").groupBy("place", "block").agg(F.sum("size").alias("words"), F.first("quota").alias("quota"), F.first("source_size").alias("all"))
    rounds = F.floor(F.col("quota") / F.col("all"))
    blocks = blocks.withColumn("rounds", rounds).withColumn("rest", F.col("quota") - F.col("rounds") * F.col("all") - F.coalesce(F.sum("words").over(so_far), F.lit(0)))
    blocks = blocks.withColumn("rest", F.greatest(F.lit(0), F.least("rest", "words")))
    copies = blocks.select("place", "block", "rest", F.explode(F.sequence(F.lit(0), F.col("rounds").cast("int"))).alias("copy"), "rounds").where("copy < rounds or rest > 0")
    copies = copies.withColumn("number", F.row_number().over(Window.partitionBy("place").orderBy("copy", "block")) - 1).checkpoint()

    # The shards' shares of each source's blocks, as ranges of block numbers.
    shares = split_quotas(copies.groupBy("place").agg(F.count("*").alias("blocks")), shards)
    end = F.sum("blocks").over(Window.partitionBy("place").orderBy("shard")).cast("int")
    numbers = shares.withColumn("end", end).where("blocks > 0").select("place", "shard", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1)).alias("number"))
    plan = copies.join(numbers, ["place", "number"]).groupBy("place", "block").agg(
        F.first("rest").alias("rest"), F.first("rounds").alias("rounds"), F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("copies")
    )

    earlier = Window.partitionBy("place", "block").orderBy(F.xxhash64(F.lit(SEED + 1), "id"), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    # There are few blocks, so the rows with their texts need not move to meet them.
    drawn = dealt.join(sized_broadcast(plan), ["place", "block"], "left").withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    partial = F.when(2 * (F.col("rest") - F.col("before")) >= F.col("size"), F.col("size")).otherwise(F.lit(0))

    def entry(c: Column) -> Column:
        taken = F.when(c["copy"] < F.col("rounds"), F.col("size")).otherwise(partial)
        return F.struct(c["shard"].alias("shard"), _random(F.col("id"), c["copy"]).alias("place"), taken.alias("words"))

    draws = F.filter(F.transform(F.coalesce("copies", F.array().cast("array<struct<copy:int,shard:int>>")), entry), lambda d: d["words"] > 0)
    drawn = drawn.select("row", "size", "source_size", "target", draws.alias("draws"))
    return drawn.withColumn("taken", F.aggregate("draws", F.lit(0).cast("bigint"), lambda n, d: n + d["words"]))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time it is drawn, shuffled within its shard."""
    drawn = mix(docs).select("row", F.explode("draws").alias("draw"))
    shuffled = drawn.repartition("draw.shard").sortWithinPartitions("draw.shard", "draw.place")
    return shuffled.select("row.*")


def source_mix_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    storage.checkpoint_root(spark)
    docs = tables.load(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    return mix(docs, carry=["doc_id"], size=F.col("size")).select("row.doc_id", "size", "source_size", "target", "taken", "draws")
