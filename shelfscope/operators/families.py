"""Families of products: the same item under differing titles, across sellers and platforms.

Two titles are linked if the words they share are at least ``SHARED`` percent of
all distinct words of the two. Comparing titles pair by pair would take the
square of the catalogue, and a popular item has thousands of titles. Instead:

* If two sets of words are linked, what they share is either of them without a
  few words, at most a fifth. So each distinct set is filed under every such core.
* Of the sets filed under a core of ``n`` words, two are linked if together they
  add at most ``n / 4`` words to it. If any two are, both are linked to the set
  that adds the fewest. One link from each of them to that set therefore joins
  all that belong together, however many there are.

Sets of more than ``MOST_WORDS`` words would have too many cores. They, and the
sets near them in size, are matched by their rarest words instead: linked sets
share one of the few rarest words of each.

All joins are of two large sides. They ask for a merge, since a table of words is many times larger in memory than
its file, and Spark would take it for one that every task can be sent whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import config, workspace
from shelfscope.operators.components import connected

# Percent; the cores' share of a fifth, and of a quarter, follows from it.
SHARED = 80
MOST_WORDS = 14


def title_words(title: Column) -> Column:
    """The distinct words of a lower-cased title, sorted: runs of letters and decimal digits of any script, no stop words."""
    words = F.regexp_extract_all(F.lower(title), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: ~w.isin(*config.STOP_WORDS))))


def cores(words: Column) -> Column:
    """``words``, and ``words`` without one or two of them where a fifth allows it; as text, with how many are missing."""
    def without(given: Column, i: Column) -> Column:
        return F.filter(given, lambda w, k: k != i)

    def text(core: Column, missing: int) -> Column:
        return F.struct(F.array_join(core, " ").alias("core"), F.lit(missing).alias("missing"))
    places = F.sequence(F.lit(0), F.size(words) - 1)
    one = F.transform(places, lambda i: text(without(words, i), 1))
    two = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(places, lambda k: k < i), lambda k: text(without(without(words, i), k), 2))))
    return F.concat(F.array(text(words, 0)), F.when(F.size(words) >= 5, one).otherwise(F.array()),
                    F.when(F.size(words) >= 10, two).otherwise(F.array()))


def core_links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all linked sets of at most ``MOST_WORDS`` words; ``sets`` has ``id`` and ``words``."""
    filed = sets.where(F.size("words") <= MOST_WORDS).select(
        "id", F.size("words").alias("n"), F.inline(cores(F.col("words"))))
    fewest = filed.groupBy("core").agg(F.min(F.struct("missing", "id")).alias("best"), F.count("*").alias("sets")).where("sets > 1")
    return filed.join(fewest.hint("merge"), "core").where(
        (F.col("id") != F.col("best.id")) & (4 * (F.col("missing") + F.col("best.missing")) <= F.col("n") - F.col("missing"))).select(
        F.col("id").alias("a"), F.col("best.id").alias("b"))


def long_links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between sets of which one at least has more than ``MOST_WORDS`` words."""
    near = sets.where(F.size("words") * 100 >= (MOST_WORDS + 1) * SHARED)
    rare = near.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("sets"))
    ranked = near.select("id", "words", F.explode("words").alias("word")).join(rare.hint("merge"), "word").groupBy("id", "words").agg(
        F.array_sort(F.collect_list(F.struct("sets", "word")))["word"].alias("rarest"))
    n = F.size("words")
    first = ranked.select("id", "words", F.explode(F.slice("rarest", F.lit(1), n - F.ceil(n * SHARED / 100).cast("int") + 1)).alias("word"))
    other = first.select(F.col("id").alias("b"), F.col("words").alias("others"), "word")
    common, m = F.size(F.array_intersect("words", "others")), F.size("others")
    return first.join(other.hint("merge"), "word").where(
        (F.col("id") < F.col("b")) & (F.greatest(n, m) > MOST_WORDS) & (n * 100 >= m * SHARED) & (m * 100 >= n * SHARED)
        & (100 * common >= SHARED * (n + m - common))).select(F.col("id").alias("a"), "b").distinct()


def product_families(spark: SparkSession, products: DataFrame, work_dir: str) -> DataFrame:
    """``product_id`` and ``family_id`` per product: the smallest id of all products linked to it, directly or not.

    A title without words links to nothing.
    """
    titled = products.select("id", title_words(F.coalesce("title", F.lit(""))).alias("words"))
    titled = workspace.materialize(spark, titled, workspace.sub(work_dir, "titles"))
    sets = workspace.materialize(spark, titled.where(F.size("words") > 0).groupBy("words").agg(F.min("id").alias("id")),
                                 workspace.sub(work_dir, "sets"))
    roots = connected(spark, core_links(sets).unionByName(long_links(sets)), workspace.sub(work_dir, "links"))
    family = sets.join(roots.hint("merge"), sets["id"] == roots["node"], "left").select("words", F.coalesce("root", "id").alias("family_id"))
    return titled.join(family.hint("merge"), "words", "left").select(
        F.col("id").alias("product_id"), F.coalesce("family_id", "id").alias("family_id"))


def price_gaps(products: DataFrame, families: DataFrame) -> DataFrame:
    """Per family and currency: the platforms where it is cheapest and dearest, and the gap between their lowest prices.

    Only prices above 0 count. Currencies are upper-cased, and NULL counts as USD; platforms are lower-cased. Of equal
    offers the platform first in code point order is named. Families without a gap are left out.
    """
    offers = (products.where("price > 0").join(families.hint("merge"), products["id"] == families["product_id"])
              .groupBy("family_id", F.upper(F.coalesce("currency", F.lit(config.DEFAULT_CURRENCY))).alias("currency"),
                       F.lower("platform").alias("platform")).agg(F.min("price").alias("price")))
    ends = offers.groupBy("family_id", "currency").agg(
        F.min(F.struct("price", "platform")).alias("low"), F.min(F.struct(-F.col("price"), "platform")).alias("high"),
        F.max("price").alias("high_price"))
    gap = (F.col("high_price") - F.col("low.price")).cast("decimal(10,2)")
    return ends.select("family_id", "currency", F.col("low.platform").alias("low_platform"), F.col("low.price").alias("low_price"),
                       F.col("high.platform").alias("high_platform"), "high_price", gap.alias("gap")).where("gap > 0")
