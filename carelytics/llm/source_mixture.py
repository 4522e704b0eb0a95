"""Mix documents of several sources to target shares.

The words of each source, laid end to end, are cut into blocks of one length.
A source gets as many places in the mix as its target holds blocks.  All
places are dealt out to output shards at random, so the sources' counts in a
shard follow a multinomial distribution whose totals meet the targets.  The
places of a source then run through its blocks in a pseudorandom order, and
through all of them before any comes again.

Both orders are permutations worked out for each index alone, so nothing is
sorted or kept in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelytics.llm.permutation import shuffled
from carelytics.session import compute_once
from carelytics.sources.tables import read_table

WORD = "[^ \\t-\\r]++"
BLOCK_WORDS = 256
BLOCKS_PER_SHARD = 4096
SHARE = 1.5
MOST_REPEATS = 2
ROWS_PER_BUCKET = 2000
LOOKUP_STEPS = 4096


def source_targets(sizes: DataFrame, weights: list[float], share: float = SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Target of each source in words, as the column ``target``.

    ``sizes`` has ``source`` and ``source_size``.  Sources in the order of their
    names, null last, take the weights in turn.  They share ``share`` times all
    words, but none gets more than ``most_repeats`` times its own; what is over
    goes to the others by weight.  Also adds ``source_no``, from 0.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.col("source_no") % len(weights)
    numbered = sizes.withColumn("source_no", F.row_number().over(by_name) - 1).withColumns({
        "weight": F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1),
        "most": F.col("source_size") * float(most_repeats)})
    # sources reach their limit in this order; the level at which the others stop is the greatest one seen
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everyone, earlier = Window.partitionBy(), order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) * float(share) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (numbered.withColumn("level", left / weight)
            .withColumn("target", F.least(F.col("most"), F.max("level").over(everyone) * F.col("weight")))
            .drop("weight", "most", "level"))


def _key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _laid_out(docs: DataFrame) -> DataFrame:
    """Every row with its size and the place of its first word among those of its source.

    Rows are ordered by buckets of a hash first, so that even a source with
    most of the rows is added up in small windows.
    """
    sized = compute_once(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source", _key().alias("doc_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        # repeated rows are laid out together
        .groupBy("source", "doc_key", "doc_id", "size").agg(F.count("*").alias("copies")))
    buckets = sized.count() // ROWS_PER_BUCKET + 1
    sized = sized.withColumn("bucket", F.pmod("doc_key", F.lit(buckets)))
    words = F.col("size") * F.col("copies")
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    within = Window.partitionBy("source", "bucket").orderBy("doc_key", "doc_id", "size")
    starts = (sized.groupBy("source", "bucket").agg(F.sum(words).alias("words"))
              .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), (F.sum("words").over(by_bucket) - F.col("words")).alias("before")))
    return (sized.withColumn("start", F.sum(words).over(within) - words)
            .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
            .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
            .select("source", "doc_id", "doc_key", "size", (F.col("before") + F.col("start") + F.col("copy") * F.col("size")).alias("start")))


def mix_sources(docs: DataFrame, weights: list[float], block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of whole blocks in which every source comes near its target.

    Returns two tables.  The first has a row for each row of ``docs``: ``source``,
    ``doc_id``, ``size`` in words, ``start`` (the words of its source before it),
    ``source_no``, ``source_size`` and ``target``.  The second is the mix: for
    each ``shard`` and ``place`` in it the pieces of documents that fill its
    block, as ``source_no``, ``start``, ``size``, ``doc_id``, ``doc_key``,
    ``first_word`` (from 0) and ``n_words``.  ``with_texts`` adds their texts.

    The order depends on the rows' contents alone, so reruns agree.  Rows with a
    null or empty text have no words and no place; rows without a source are a
    source of their own.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = compute_once(_laid_out(docs))
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    blocks = F.ceil(F.col("source_size") / block_words)
    # the last block of a source may be short, so places are counted by the mean length of its blocks
    places = F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0).cast("long")
    sources = compute_once(sources.withColumns({"blocks": blocks, "places": places}).withColumn(
        "first_place", F.sum("places").over(Window.orderBy("source_no")) - F.col("places")))
    rows = rows.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    total = sources.agg(F.coalesce(F.sum("places"), F.lit(0))).first()[0]
    step = total // LOOKUP_STEPS + 1
    owners = sources.where("places > 0").select("source_no", "blocks", "places", "first_place", F.explode(F.sequence(
        F.floor(F.col("first_place") / step), F.floor((F.col("first_place") + F.col("places") - 1) / step))).alias("step"))
    turn = F.col("dealt") - F.col("first_place")
    lap = F.floor(turn / F.col("blocks"))
    dealt = (spark.range(total).withColumn("dealt", shuffled(F.col("id"), F.lit(total).cast("long"), F.xxhash64))
             .withColumn("step", F.floor(F.col("dealt") / step)).join(owners, "step")
             .where((turn >= 0) & (turn < F.col("places")))
             .select(F.floor(F.col("id") / BLOCKS_PER_SHARD).alias("shard"), (F.col("id") % BLOCKS_PER_SHARD).alias("place"), "source_no",
                     shuffled(turn % F.col("blocks"), F.col("blocks"), lambda *x: F.xxhash64("source_no", lap, *x)).alias("block")))
    end = F.col("start") + F.col("size")
    pieces = (rows.where("size > 0").select("source_no", "start", "size", "doc_id", "doc_key", F.explode(F.sequence(
        F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
        .withColumn("first_word", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
        .withColumn("n_words", F.least((F.col("block") + 1) * block_words, end) - F.col("start") - F.col("first_word")))
    mix = dealt.join(pieces, ["source_no", "block"]).select(
        "shard", "place", "source_no", "start", "size", "doc_id", "doc_key", "first_word", "n_words")
    return rows.select("source", "doc_id", "size", "start", "source_no", "source_size", "target"), mix


def with_texts(mix: DataFrame, docs: DataFrame) -> DataFrame:
    """The pieces of a mix with their words, joined by single spaces, as ``text``."""
    texts = docs.select(_key().alias("doc_key"), "text").dropDuplicates(["doc_key"])
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    return mix.join(texts, "doc_key").withColumn("text", F.array_join(
        F.slice(words, (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")), " "))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes, with the sources' weights 3, 1 and 2 in turn."""
    rows, mix = mix_sources(read_table(spark, folder, "documents"), [3, 1, 2])
    # a row without words starts where the next one does, but has another size
    place = ["source_no", "start", "size"]
    return (rows.join(mix.groupBy(*place).agg(F.sum("n_words").alias("taken")), place, "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
