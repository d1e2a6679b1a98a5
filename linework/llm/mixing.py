"""Mix sources to target weights along a training curriculum.

Each source has a target share of the words and a weight that changes over
training time.  Integrating the weight gives the source's cumulative demand;
inverting it turns a document's place in its source into a time between 0 and
1.  Sorting by that time gives the training order.  Everything is DataFrame
expressions: a document needs only its source's word histogram, which has at
most ``BINS`` rows a source, so no source is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.lineage import saved
from linework.operators.combine import fits_broadcast

BINS = 1024
WEIGHTS = (5.0, 2.0, 1.0)
#: Weight at the start and at the end of training, by place in ``WEIGHTS``.
SCHEDULE = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
WORD = r"[^ \t\n\x0B\f\r]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _pick(values: tuple[float, ...], place: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                        (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Target words of each source from ``source`` and ``source_size``.

    Sources in code-point order, null last, weigh ``WEIGHTS`` in turn.  They
    split ``share`` of all words by weight.  A target stops at ``most`` times
    its source; what is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    ranked = sizes.withColumn("place", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = (ranked.withColumn("weight", _pick(WEIGHTS, F.col("place")))
              .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    # Sources reach their caps in the order of cap / weight.  With the first i
    # capped, the rest share what is left at one level; the highest level holds.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(everything) * F.lit(float(share))
            - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
    weights = (F.sum("weight").over(everything)
               - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    return (ranked.withColumn("level", left / weights)
            .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target", "place"))


def plan_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add to every row how often and when training reads it.

    Needs ``doc_id``, ``text`` and ``source``; keeps all columns and adds
    ``mix``, a struct of ``size`` (words), ``source_size``, ``target`` and
    ``times`` (one training time in [0, 1] for each reading, none for
    documents left out).  Which documents are repeated or left out follows
    from a hash of ``doc_id``, so reruns agree and repeated rows are treated
    alike.  Null sources form one source; null and empty texts have size 0.
    """
    place = F.xxhash64(F.col("doc_id"))
    bucket = F.pmod(place, F.lit(BINS)).cast("int")
    inside = F.pmod(F.shiftright(place, 20), F.lit(1 << 20)) / F.lit(float(1 << 20))
    bins = saved(docs.select("source", bucket.alias("bin"), word_count(F.col("text")).alias("size"))
            .groupBy("source", "bin").agg(F.sum("size").alias("bin_size")))
    targets = source_targets(
        bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), share, most)
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    stats = saved(bins.withColumn("before", F.coalesce(F.sum("bin_size").over(before), F.lit(0)))
             .withColumnRenamed("source", "of")
             .join(targets, F.col("of").eqNullSafe(F.col("source")))
             .select(F.struct("source", "bin").alias("mix_key"),
                     F.struct("bin_size", "before", "source_size", "target", "place")
                     .alias("mix_stats")))
    if fits_broadcast(stats):
        stats = F.broadcast(stats)
    total, target = F.col("mix_stats.source_size"), F.col("mix_stats.target")
    reached = F.col("mix_stats.before") + inside * F.col("mix_stats.bin_size")
    readings = F.when(total > 0, F.least(
        F.ceil((target - reached) / F.nullif(total, F.lit(0))), F.lit(int(most)))).otherwise(0)
    start = _pick(tuple(s for s, _ in SCHEDULE), F.col("mix_stats.place"))
    end = _pick(tuple(e for _, e in SCHEDULE), F.col("mix_stats.place"))

    def time_of(reading: Column) -> Column:
        """Solve start * t + (end - start) * t**2 / 2 = demand met so far."""
        met = (reading * total + reached) / F.nullif(target, F.lit(0.0)) * (start + end) / 2
        return F.least(2 * met / (start + F.sqrt(start * start + 2 * (end - start) * met)),
                       F.lit(1.0))

    times = F.when(readings > 0, F.transform(F.sequence(F.lit(0), (readings - 1).cast("int")),
                                             time_of)).otherwise(F.array().cast("array<double>"))
    return (docs.withColumn("mix_key", F.struct("source", bucket.alias("bin")))
            .join(stats.withColumnRenamed("mix_key", "mix_of"),
                  F.col("mix_key").eqNullSafe(F.col("mix_of")))
            .withColumn("mix", F.struct(word_count(F.col("text")).alias("size"),
                                        total.alias("source_size"), target.alias("target"),
                                        times.alias("times")))
            .drop("mix_key", "mix_of", "mix_stats"))


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents in training order: one row for each reading, with the
    columns of ``docs``, range-sorted by training time."""
    columns = [F.col(c) for c in docs.columns]
    return (plan_mix(docs, share, most)
            .select(*columns, F.explode("mix.times").alias("mix_time"))
            .repartitionByRange("mix_time", "doc_id").sortWithinPartitions("mix_time", "doc_id")
            .drop("mix_time"))


def words_taken(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's part in the mix of ``documents``, in training order;
    documents left out come last."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    plan = plan_mix(docs).select("doc_id", "mix.*").withColumn(
        "first_time", F.coalesce(F.get("times", F.lit(0)), F.lit(2.0)))
    return (plan.repartitionByRange("first_time", "doc_id")
            .sortWithinPartitions("first_time", "doc_id")
            .select("doc_id", "size", "source_size", "target",
                    (F.size("times") * F.col("size")).alias("taken"), "times"))
