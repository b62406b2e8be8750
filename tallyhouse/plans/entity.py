"""Vendor entity resolution: spelling variants linked transitively into clusters.

Names with the same letters and digits, or the same words in another order, are
one vendor. So are names that agree in their consonants and differ in few
letters. Of two such names, cut one into one more piece than letters may
differ: a piece is unchanged in the other. Names meet only at a shared piece,
so none is compared with all others and no link is lost. Clusters are the
connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import compact_key
from tallyhouse.operators.components import connected_components
from tallyhouse.plans.warehouse import warehouse_tables

#: One letter may differ for each so many letters of the longer name.
LETTERS_PER_EDIT = 8


def _pieces(of: Column, length: Column, count: Column, text: str, shift: Column) -> Column:
    """Piece ``of`` of a name of ``length`` letters cut into ``count``, read from ``text`` that many letters further on."""
    start = F.floor(of * length / count).cast("int")
    size = F.floor((of + 1) * length / count).cast("int") - start
    fits = (start + shift >= 0) & (start + shift + size <= F.length(text))
    return F.when(fits, F.substring(F.col(text), start + shift + 1, size))


def near_spellings(spellings: DataFrame) -> DataFrame:
    """Links between all ``vendor_name`` whose ``compact`` forms share a ``skeleton`` and differ in few letters."""
    n = F.length("compact")
    edits = F.floor(F.col("longer") / LETTERS_PER_EDIT).cast("int")
    piece, key = F.col("piece"), ["skeleton", "longer", "shorter", "piece", "letters"]

    def count_from_zero(to: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), to))

    short = spellings.select(
        "*", n.alias("shorter"), F.explode(F.sequence(n, n + F.floor(n / (LETTERS_PER_EDIT - 1)).cast("int"))).alias("longer")
    ).filter((edits > 0) & (F.col("longer") - F.col("shorter") <= edits)).select("*", count_from_zero(edits).alias("piece"))
    short = short.withColumn("letters", _pieces(piece, F.col("shorter"), edits + 1, "compact", F.lit(0)))
    long = spellings.withColumn("longer", n).filter(edits > 0).select(
        "*", F.explode(F.sequence(F.col("longer") - edits, "longer")).alias("shorter")
    ).select("*", count_from_zero(edits).alias("piece")).select(
        "*", F.explode(F.sequence(-piece, piece)).alias("shift")
    )
    long = long.withColumn("letters", _pieces(piece, F.col("shorter"), edits + 1, "compact", F.col("shift")))
    met = short.select(*key, F.col("compact").alias("a"), F.col("vendor_name").alias("linked_name")).join(
        long.select(*key, F.col("compact").alias("b"), "vendor_name").distinct(), key
    )
    return met.filter((F.col("a") != F.col("b")) & (F.levenshtein("a", "b") <= edits)).select(
        "vendor_name", "linked_name"
    ).distinct()


def similar_names(names: DataFrame) -> DataFrame:
    """Links (``vendor_name``, ``linked_name``) between names that denote one vendor."""
    words = F.split(F.trim(F.regexp_replace(F.lower("vendor_name"), r"[^\p{L}\p{N}]+", " ")), " ")
    compact = compact_key("vendor_name")
    skeleton = F.regexp_replace(F.regexp_replace(compact, r"[aeiou]", ""), r"(.)\1+", "$1")
    keyed = names.select(
        "vendor_name",
        compact.alias("compact"),
        F.array_join(F.array_sort(words), " ").alias("words"),
        skeleton.alias("skeleton"),
    ).filter("compact != ''")
    links = near_spellings(keyed.groupBy("skeleton", "compact").agg(F.min("vendor_name").alias("vendor_name")))
    for key in ("compact", "words"):
        first = keyed.groupBy(key).agg(F.min("vendor_name").alias("linked_name"))
        links = links.union(keyed.join(first, key).select("vendor_name", "linked_name"))
    return links


def vendor_clusters(names: DataFrame) -> DataFrame:
    """``vendor_name`` and ``cluster_id``, the first name of its cluster in sorted order."""
    clusters = connected_components(similar_names(names)).withColumnRenamed("node", "vendor_name")
    return names.join(clusters, "vendor_name", "left").select(
        "vendor_name", F.coalesce("component", "vendor_name").alias("cluster_id")
    )


def vendor_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vendor member with its cluster, the cluster's most used spelling, size and transactions."""
    t = warehouse_tables(spark, data_dir)
    per_vendor = t["fact_transactions"].groupBy("vendor_id").agg(F.count(F.lit(1)).alias("transactions"))
    used = t["dim_vendor"].join(per_vendor, "vendor_id", "left").select(
        "vendor_name", F.coalesce("transactions", F.lit(0)).alias("transactions")
    )
    members = vendor_clusters(t["dim_vendor"].select("vendor_name")).join(used, "vendor_name")
    clusters = members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.max_by("vendor_name", F.struct("transactions", "vendor_name")).alias("canonical_name"),
    )
    return members.join(clusters, "cluster_id").select(
        "cluster_id", "canonical_name", "vendor_name", "cluster_size", "transactions"
    )
