"""Mix sources to target weights, by budgets handed down a tree of domains, languages and sources.

Each node shares its budget among its children by weight.  A child takes no more than its
documents give in ``max_epochs`` passes; what it leaves goes to its siblings, and only when all
of them are full does the shortage reach the next level up.  A leaf then takes whole passes of
its documents, and of one more pass, in seeded order, the prefix that fills its budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.session import materialize

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
#: Without given weights, a node weighs its tokens to this power, so small sources gain on large ones.
TEMPERING = 0.7
#: Parts of a leaf's seeded order; only one of them has to be sorted.
PARTS = 1024
LONG_FORM = 6000


def estimated_tokens(text_column: str = "text") -> Column:
    """Four bytes of text count as a token, and the end of the document as one more."""
    return F.ceil(F.coalesce(F.octet_length(text_column), F.lit(0)) / 4).cast("long") + 1


def text_domain(text_column: str = "text") -> Column:
    """Long-form texts (articles, books) and short ones are domains of their own."""
    return F.when(F.length(text_column) >= LONG_FORM, "long-form").otherwise("short-form")


def share_out(nodes: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Adds ``share``: each node's part of ``budget`` among those with the same ``parents``.

    ``capacity`` bounds a share and ``weight`` (above 0) decides among nodes that are not full.
    In the order of capacity by weight, the full nodes come first; the first node that would not
    be full sets the level for all that follow.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), *[c for c in nodes.columns if c in LEVELS])
    taken = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.col("budget") - taken) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumns({"_level": level, "_nr": F.row_number().over(order)})
    open_ = F.when(F.col("capacity") > F.col("weight") * F.col("_level"), F.struct("_nr", "_level"))
    level = F.min(open_).over(siblings)["_level"]
    return nodes.withColumn("share", F.least("capacity", F.coalesce(F.col("weight") * level, F.col("capacity")))).drop(
        "_level", "_nr")


def leaf_budgets(leaves: DataFrame, budget: float | None = None, weights: dict[str, float] | None = None,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``leaves`` (LEVELS and ``tokens``) with ``budget``, the tokens that each is to give.

    ``weights`` maps a node's path, such as ``web`` or ``web/en``, to its weight among its
    siblings; others weigh by their size.  The default total is the tokens there are.
    """
    given = F.create_map(*[F.lit(x) for pair in (weights or {"": 1.0}).items() for x in pair])
    nodes = leaves.withColumn("budget", F.lit(budget).cast("double") if budget is not None else
                              F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double"))
    for depth in range(1, len(LEVELS) + 1):
        path = LEVELS[:depth]
        level = nodes.groupBy(*path).agg(F.sum("tokens").cast("double").alias("size"), F.first("budget").alias("budget"))
        weight = F.coalesce(F.try_element_at(given, F.concat_ws("/", *path)), F.pow("size", F.lit(TEMPERING)))
        level = share_out(level.withColumns({"weight": F.greatest(weight, F.lit(1e-12)), "capacity": F.col("size") * max_epochs}),
                          path[:-1])
        nodes = nodes.drop("budget").join(level.select(*path, F.col("share").alias("budget")), list(path))
    return nodes


def mix(docs: DataFrame, domain: Column | None = None, budget: float | None = None, weights: dict[str, float] | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = 42, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it.

    Null levels count as empty names.  A leaf's last pass ends before the first document that
    would exceed its budget.  Repeated rows are documents of their own, in any order.  Columns of
    ``docs`` pass through as they are.
    """
    columns = docs.columns
    level = {"domain": text_domain(text_column) if domain is None else domain, "lang": F.col("lang"), "source": F.col("source")}
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(id_column).alias("id"),
                       estimated_tokens(text_column).alias("tokens"),
                       *[F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in level.items()])
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    leaves = leaf_budgets(leaves, budget, weights, max_epochs).select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("passes"), "budget", F.col("tokens").alias("size"))
    # Written tables have a known size, so Spark broadcasts them as long as they are small, and the
    # documents need not be dealt out by leaf.
    leaves = materialize(leaves.withColumn(
        "rest", F.greatest(F.col("budget") - F.col("passes") * F.col("size"), F.lit(0.0))), "leaves")

    place = F.xxhash64(F.lit(seed), F.col("passes"), F.col("id"))
    dealt = rows.join(leaves.select(*LEVELS, "passes", "rest"), list(LEVELS)).withColumn("place", place).withColumn(
        "part", F.pmod(F.shiftright("place", 40), F.lit(PARTS)))
    parts = dealt.groupBy(*LEVELS, "part").agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
    order = Window.partitionBy(*LEVELS).orderBy("part")
    parts = parts.withColumn("ahead", F.sum("held").over(order) - F.col("held"))
    # The part in which the leaf's budget ends, and what is left of it there.
    ends = parts.where("ahead + held > rest").groupBy(*LEVELS).agg(F.min(F.struct("part", "ahead")).alias("end"))
    ends = materialize(ends.select(*LEVELS, F.col("end.part").alias("last"), F.col("end.ahead").alias("ahead")), "ends")
    dealt = dealt.join(ends, list(LEVELS), "left")
    last = dealt.where("part = last")
    order = Window.partitionBy(*LEVELS).orderBy("place", "id").rowsBetween(Window.unboundedPreceding, 0)
    last = last.withColumn("times", F.col("passes") + (F.col("ahead") + F.sum("tokens").over(order) <= F.col("rest")).cast("long"))
    others = dealt.where("part <> last OR last IS NULL").withColumn(
        "times", F.col("passes") + F.coalesce(F.col("part") < F.col("last"), F.lit(False)).cast("long"))
    chosen = others.select("row", "times").unionAll(last.select("row", "times")).where("times > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("_pass")).select("row.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of the default mix, by id, language and source; a row for each time one is taken."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "lang", "source", estimated_tokens().alias("tokens"))
