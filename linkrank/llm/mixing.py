"""Mixing the sources of a corpus to target weights.

Each source gets a target size in words. All its documents get as many whole
copies as fit the target; the rest is an unequal-probability sample of fixed
size by Pareto order sampling: every document draws random odds, these are
divided by the odds of its inclusion, and the least quotients are taken until
the target is reached. The draws depend on document ids alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.operators.ordering import ordered_positions
from linkrank.operators.skew import join_group_values
from linkrank.sources.storage import work_path
from linkrank.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BINS = 8192


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """(`source_key`, `source_size`, `docs`, `target`) of every source.

    Sources in code point order, null last, take the `weights` in turn and
    divide `share` times the whole size among them by weight. A target stops
    at `max_copies` times its source; what is over goes to the others by
    weight, until no target is above its limit."""
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    # Keys are 'n' for a missing source and 's' before a name.
    order = [F.col("source_key") == "n", F.col("source_key")]
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    table = (
        ordered_positions(totals, order)
        .select("source_key", "source_size", "docs", turn.alias("weight"), (F.col("source_size") * F.lit(float(max_copies))).alias("limit"))
        .checkpoint()
    )
    # Words per unit of weight. It only rises while sources reach their limits.
    rate, left = 0.0, (table.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:
        full = F.col("limit") <= F.col("weight") * F.lit(rate)
        row = table.agg(F.sum(F.when(full, F.col("limit"))).alias("spent"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            break
        higher = (left - (row["spent"] or 0.0)) / row["open"]
        if higher <= rate * (1 + 1e-12):
            break
        rate = higher
    target = F.least("limit", F.col("weight") * F.lit(rate))
    return table.select("source_key", "source_size", "docs", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 17,
) -> DataFrame:
    """(`doc_id`, `size`, `source_size`, `target`, `copies`, `taken`) per row of
    `docs`, which needs `doc_id`, `text` and `source`.

    `size` counts words (a null text has none), `copies` says how often the
    mix holds the document, at most `max_copies` times, and `taken` = copies *
    size. `importance` (by default the square root of `size`) makes documents
    likelier to get the copy that not all of a source can have. A source's
    words differ from its target by less than its next free document. Texts
    without words get the whole copies of their source. Repeated rows are
    drawn alike. A null source is a source.
    """
    spark = docs.sparkSession
    path = work_path(spark, "mix")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    sizes = stored(
        docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit("n")).alias("source_key"),
        ),
        "sizes",
    )
    targets = source_targets(sizes, weights, share, max_copies)
    importance = F.sqrt("size") if importance is None else importance
    means = sizes.groupBy("source_key").agg(F.avg(importance).alias("mean_importance"))
    rates = stored(targets.join(means, "source_key"), "rates")

    whole = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0) + F.lit(1e-9))
    part = F.col("target") / F.col("source_size") - F.col("whole")
    chance = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), part * importance / F.col("mean_importance")))
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    quotient = draw / (1 - draw) / (chance / (1 - chance))
    drawn = stored(
        join_group_values(sizes, rates, ["source_key"], "docs")
        .withColumn("whole", whole)
        .withColumn("place", F.when((F.col("size") > 0) & (F.col("whole") < max_copies), quotient / (1 + quotient)))
        .withColumn("bin", F.floor(F.col("place") * BINS).cast("int"))
        .drop("docs", "mean_importance"),
        "drawn",
    )
    # The order is cut where the words of the sample reach the rest of the
    # target: first between bins of the order, then within one bin.
    so_far = Window.partitionBy("source_key").orderBy("bin")
    bins = (
        drawn.where("bin IS NOT NULL")
        .groupBy("source_key", "bin")
        .agg(F.sum("size").alias("words"), F.first(F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"))
        .withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    )
    cut = bins.where((F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("words") > F.col("wanted"))).select(
        "source_key", F.col("bin").alias("cut_bin"), (F.col("wanted") - F.col("before")).alias("room")
    )
    rates_cut = stored(targets.join(cut, "source_key", "left").select("source_key", "docs", "cut_bin", "room"), "cuts")
    placed = join_group_values(drawn, rates_cut, ["source_key"], "docs").drop("docs")
    within = Window.partitionBy("source_key").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    edge = (
        placed.where("bin = cut_bin")
        .withColumn("extra", (F.sum("size").over(within) <= F.col("room")).cast("int"))
    )
    # No cut: the whole source is within its target.
    sure = placed.where("bin IS NULL OR cut_bin IS NULL OR bin != cut_bin").withColumn(
        "extra", F.when(F.col("bin").isNull(), 0).otherwise((F.col("cut_bin").isNull() | (F.col("bin") < F.col("cut_bin"))).cast("int"))
    )
    chosen = stored(sure.unionByName(edge), "chosen")

    # One more document per source, the one whose size is nearest to the gap
    # that is left, if it brings the source nearer to its target.
    gaps = chosen.groupBy("source_key").agg(
        (F.first("target") - F.sum((F.col("whole") + F.col("extra")) * F.col("size"))).alias("gap"), F.count("*").alias("docs")
    )
    gaps = stored(gaps, "gaps")
    free = join_group_values(chosen.where("extra = 0 AND place IS NOT NULL"), gaps, ["source_key"], "docs").where(F.col("size") < 2 * F.col("gap"))
    last = free.groupBy("source_key").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "doc_id"))["doc_id"].alias("last_id"))
    final = join_group_values(chosen, stored(gaps.join(last, "source_key", "left").select("source_key", "docs", "last_id"), "last"), ["source_key"], "docs")
    copies = (F.col("whole") + F.greatest("extra", F.coalesce(F.col("doc_id") == F.col("last_id"), F.lit(False)).cast("int"))).cast("int")
    return final.select("doc_id", "size", "source_size", "target", copies.alias("copies")).withColumn(
        "taken", (F.col("copies") * F.col("size")).cast("bigint")
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all `documents`: sources weigh 3, 1, 2 in turn and share 150 % of
    all words, and no document is taken more than twice."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, max_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")
