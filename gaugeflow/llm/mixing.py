"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Each source is laid out as one line of words, its documents in a seeded order, and cut into blocks
of equally many words. The mix has a number of block seats. They go to the sources by highest
quotients, votes / (2 * seats so far + 1), a source's votes being its share of the mix in words.
A source's seats are first filled with whole passes over its line; the remaining seats go to
blocks picked by a seeded permutation. Everything is column arithmetic and joins on tables with
one row per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeflow.llm.shared import written
from gaugeflow.llm.sharding import prefix_sums

WORD = r"[^\x20\x09-\x0D]+"

#: The most often that a source may be repeated.
MOST_PASSES = 2

#: Parts that each source's documents are dealt into, to sum the hot ones in parallel.
PARTS = 4096


def source_targets(sizes: DataFrame, weights: list[int], share: float) -> DataFrame:
    """One row per source: source, source_size, target.

    ``sizes`` has source and source_size. Sources are ordered by code point, null last, and take
    the weights in turn. The mix has ``share`` times all words. A source gets words in proportion
    to its weight but at most MOST_PASSES times its size; what is above goes to the others by
    weight. So there is a level at which target = min(limit, level * weight). Taking the sources
    by limit / weight, it is found at the first one whose limit is not reached.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    every = Window.partitionBy()
    ranked = sizes.withColumn("weight", weight).withColumns({
        "limit": F.col("source_size") * MOST_PASSES,
        "mix": F.sum("source_size").over(every) * share})
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.col("mix") - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    levels = ranked.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"),
                           F.struct(F.col("limit") / F.col("weight"), "level"))).over(every)
    target = F.least(F.col("limit").cast("double"),
                     F.coalesce(reached["level"] * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def block_seats(targets: DataFrame, block: int) -> DataFrame:
    """Add ``seats``: how many blocks of ``block`` words each source gets, by highest quotients.

    At a level x, every quotient above 1 / (2 x) has been served once a source has
    round(votes * x) seats. A level slightly too low to serve all seats settles all but at most
    as many as there are sources, and these go to the highest quotients that are left.
    """
    every = Window.partitionBy()
    votes = F.col("target") / block
    counted = targets.withColumns({
        "votes": votes, "n_seats": F.round(F.sum(votes).over(every)),
        "all_votes": F.sum(votes).over(every), "n_sources": F.count("*").over(every)})
    level = ((F.col("n_seats") - F.col("n_sources") / 2) / F.sum("votes").over(every))
    settled = counted.withColumn(
        "settled", F.greatest(F.lit(0), F.floor(F.col("votes") * level + 0.5)))
    left = settled.withColumn("left", F.col("n_seats") - F.sum("settled").over(every))
    # The final level is at most n_sources / (sum of votes) higher, so that a source gains no more
    # than its share of n_sources seats, rounded up, and all candidates are a few per source.
    most = F.ceil(F.col("votes") / F.col("all_votes") * F.col("n_sources"))
    more = left.where("votes > 0").select(
        "source", "left", F.explode(F.sequence(F.lit(0).cast("long"), most)).alias("k"), "settled",
        "votes")
    quotient = F.col("votes") / (2 * (F.col("settled") + F.col("k")) + 1)
    ranked = more.withColumn("nth", F.row_number().over(
        Window.orderBy(quotient.desc(), F.col("source").asc_nulls_last(), "k")))
    gained = ranked.where("nth <= left").groupBy(F.col("source").alias("gainer")).agg(
        F.count("*").alias("gained"))
    return left.join(gained, F.col("source").eqNullSafe(F.col("gainer")), "left").select(
        "source", "source_size", "target",
        (F.col("settled") + F.coalesce("gained", F.lit(0))).cast("long").alias("seats"))


def _times_taken(block: Column) -> Column:
    """How often the mix takes a block of its source.

    Blocks are put in a seeded order by i -> (i * step + shift) mod n_blocks, which reaches each
    block once as step is prime and does not divide n_blocks.
    """
    place = (block * F.col("step") + F.col("shift")) % F.col("n_blocks")
    return F.col("passes") + F.when(place < F.col("extra"), 1).otherwise(0)


def mixed_documents(documents: DataFrame, weights: list[int], share: float, seed: int = 0,
                    block: int = 8, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source") -> DataFrame:
    """One row per document: id, source, size, source_size, target, taken.

    size counts the words of the text, none where it is null or empty; taken counts the words of
    the document that the mix holds, repeats included, and is at most twice its size. A null
    source is a source of its own. Sources without words get nothing. The same rows, seed and
    parameters give the same mix; rows with equal id and size are interchangeable.
    """
    size = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    dealt = F.xxhash64(F.col(id_column), F.lit(seed))
    rows = written(documents.select(F.col(id_column).alias("id"),
                                    F.col(source_column).alias("source"), size.alias("size"),
                                    dealt.alias("dealt"),
                                    F.pmod(dealt, F.lit(PARTS)).alias("part")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    seats = block_seats(source_targets(sizes, weights, share), block)
    n_blocks = F.ceil(F.col("source_size") / block)
    primes = [2147483647, 2147483629]
    plan = seats.withColumns({
        "n_blocks": F.greatest(n_blocks, F.lit(1)),
        "shift": F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 31))}).withColumns({
            "step": F.when(F.col("n_blocks") % primes[0] != 0, primes[0]).otherwise(primes[1])
            % F.col("n_blocks"),
            "passes": F.least(F.floor(F.col("seats") / F.col("n_blocks")), F.lit(MOST_PASSES)),
            "extra": F.when(F.col("seats") < MOST_PASSES * F.col("n_blocks"),
                            F.col("seats") % F.col("n_blocks")).otherwise(0)})
    placed = prefix_sums(rows, ["source"], ["dealt", "id", "size"]).withColumnRenamed(
        "source", "own_source")
    joined = placed.join(plan, F.col("own_source").eqNullSafe(F.col("source")))
    begin, end = F.col("bytes_before"), F.col("bytes_before") + F.col("size")
    overlaps = F.transform(
        F.sequence(F.floor(begin / block), F.floor((end - 1) / block)),
        lambda b: _times_taken(b) * (F.least((b + 1) * block, end) - F.greatest(b * block, begin)))
    taken = F.when(F.col("size") > 0, F.aggregate(overlaps, F.lit(0).cast("long"),
                                                  lambda a, x: a + x)).otherwise(0)
    return joined.select(F.col("id").alias(id_column), F.col("source").alias(source_column),
                         "size", "source_size", "target", taken.alias("taken"))


def in_whole_documents(documents: DataFrame, weights: list[int], share: float, seed: int = 0,
                       block: int = 8, id_column: str = "doc_id", text_column: str = "text",
                       source_column: str = "source") -> DataFrame:
    """The documents, all columns kept, each standing as often as the mix takes it whole.

    A source's seats say how many words it gives. Each of its documents is taken once for every
    whole pass in them, and once more in a seeded order until the words left over are filled, to
    the nearest document. A source with a seat keeps at least one document, so that it misses its
    words by less than one document. Documents without words are left out, and rows with equal id
    and text are taken alike. Only one row per source is sent to the documents.
    """
    worded = documents.where(F.col(text_column).rlike(WORD))
    dealt = F.xxhash64(id_column, text_column, F.lit(seed))
    # Parts are ranges of the hash, so that the order within and among them is that of the hash.
    rows = written(worded.select(
        F.col(source_column).alias("source"), dealt.alias("dealt"),
        F.shiftright(dealt, 52).alias("part"),
        F.regexp_count(F.col(text_column), F.lit(WORD)).cast("long").alias("size"))
        .groupBy("source", "part", "dealt").agg(F.sum("size").alias("size")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    words = F.least(F.col("seats") * block, F.col("source_size") * MOST_PASSES)
    plan = block_seats(source_targets(sizes, weights, share), block).select(
        F.col("source").alias("mix_source"), F.floor(words / F.col("source_size")).alias("mix_passes"),
        (words % F.col("source_size")).alias("mix_rest"))
    first = (F.col("bytes_before") == 0) & (F.col("mix_passes") == 0) & (F.col("mix_rest") > 0)
    nearest = 2 * F.col("bytes_before") + F.col("size") < 2 * F.col("mix_rest")
    ends = prefix_sums(rows, ["source"], ["dealt"]).join(
        plan, F.col("source").eqNullSafe(F.col("mix_source"))).groupBy("mix_source", "mix_passes").agg(
        F.max(F.when(first | nearest, F.col("dealt"))).alias("mix_end"))
    times = F.col("mix_passes") + F.when(dealt <= F.col("mix_end"), 1).otherwise(0)
    taken = worded.join(F.broadcast(ends), F.col(source_column).eqNullSafe(F.col("mix_source")))
    return taken.where(times > 0).withColumn(
        "mix_copy", F.explode(F.sequence(F.lit(1), times.cast("int")))).select(documents.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix ``documents`` with weights 3, 1 and 2 to one and a half times their words."""
    mix = mixed_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), [3, 1, 2], 1.5)
    return mix.select("doc_id", "size", "source_size", "target", "taken")
