"""Cross-platform competitor matching.

A candidate product competes with a probe product when every test whose probe
value is non-empty passes:

* the candidate's lower-cased title holds the probe's key terms in order, as
  substrings (``ring`` matches ``string``);
* its lower-cased category equals the probe's (NULL counts as empty);
* its lower-cased platform differs from the probe's.

The naive form is a theta self-join of the catalogue with itself. Here it is
an inverted index on several key terms at once, with no nested loop and no pair
output on the counting path:

1. Candidates are collapsed to groups of identical ``(letters of the title,
   category, platform)`` with a weight. Only runs of ASCII letters can hold a
   term, so titles that differ in digits, punctuation or other scripts match
   exactly the same probes. Probes are collapsed to distinct ``(terms,
   category)``.
2. A term lies inside one word. So the terms are first matched with the
   catalogue's distinct words, and every candidate group is posted under the
   terms that its words contain.
3. A probe group is looked up by its category and its ``KEY_TERMS`` rarest terms
   together. A candidate group could answer to very many combinations of its
   terms; they are built term by term, and only those go on that some probe
   begins with. The join on the whole key loses nothing, and the ordered-substring
   test then runs on few groups beside the true matches.
4. Probes without terms need no title test and are answered from per-category
   and per-platform totals.
5. The platform test is applied last: counts are kept per candidate platform,
   and a probe's count is the total minus its own platform's share.

Skewed keys (a popular word, a category, a title shape) are split at run time by
adaptive execution, and the collapsed groups keep every join input small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope import config, workspace
from shelfscope.functions import text


def letters_only(title: Column) -> Column:
    """Runs of ASCII letters of the lower-cased title, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(title), "[^a-z]+", " "))


def trigrams(runs: Column) -> Column:
    """Distinct 3-letter substrings of a string of lower-case letter runs (none spanning a non-letter).

    A zero-width look-ahead matches at every position followed by three
    letters, so one regular expression yields all overlapping trigrams.
    """
    return F.array_distinct(F.regexp_extract_all(runs, F.lit("(?=([a-z]{3}))"), 1))


def holds_in_order(title: Column, terms: Column) -> Column:
    """Whether ``title`` contains ``terms`` in order as non-overlapping substrings.

    Greedy leftmost matching decides an ordered substring test exactly: fold
    over the terms, keeping the position after the last match (0 once a term
    is missing). The fold keeps the expression small however many terms there
    are, so the surrounding stage still compiles to generated code.
    """
    def step(pos, term):
        hit = _locate(term, title, pos)
        return F.when(hit == 0, F.lit(0)).otherwise(hit + F.length(term))
    return F.aggregate(terms, F.lit(1), step) > 0


def _locate(substr: Column, s: Column, start: Column) -> Column:
    return F.call_function("locate", substr, s, start)


def probes(products: DataFrame) -> DataFrame:
    """Probe values per product: ``terms``, ``terms_key``, lower-cased category ``pcat`` ('' for NULL) and platform ``pplat``."""
    terms = text.key_terms(F.col("title"))
    return products.select(
        "id",
        terms.alias("terms"),
        F.array_join(terms, " ").alias("terms_key"),
        F.lower(F.coalesce(F.col("category"), F.lit(""))).alias("pcat"),
        F.lower(F.coalesce(F.col("platform"), F.lit(""))).alias("pplat"),
    )


def candidate_groups(catalog: DataFrame) -> DataFrame:
    """Candidates collapsed to ``(norm, ccat, cplat)`` with their count ``w``."""
    return (catalog.select(
        letters_only(F.col("title")).alias("norm"),
        F.lower(F.col("category")).alias("ccat"),
        F.lower(F.col("platform")).alias("cplat"))
        .groupBy("norm", "ccat", "cplat").agg(F.count(F.lit(1)).alias("w")))


# Terms of a probe that form its key in the index.
KEY_TERMS = 3


def contained_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Per word that holds any of ``terms``: ``word`` and ``held``, an array of ``(freq, term)``.

    ``words`` has ``word`` and its number of groups, ``n``. ``freq`` sums it over all words that contain the term. A
    word that contains a term contains its rarest trigram. There are at most 26**3 trigrams, so their frequencies
    are broadcast.
    """
    by_tri = words.select("word", "n", F.explode(trigrams(F.col("word"))).alias("tri"))
    rare = F.broadcast(by_tri.groupBy("tri").agg(F.count(F.lit(1)).alias("words")))
    rated = terms.select("term", F.explode(trigrams(F.col("term"))).alias("tri")).join(rare, "tri")
    # A term with a trigram that no word has lies in no word; the join on words then finds nothing.
    keyed = rated.groupBy("term").agg(F.min(F.struct("words", "tri"))["tri"].alias("tri"))
    pairs = keyed.join(by_tri, "tri").where(F.contains("word", "term"))
    freq = pairs.groupBy("term").agg(F.sum("n").alias("freq"))
    return pairs.join(freq, "term").groupBy("word").agg(F.collect_set(F.struct("freq", "term")).alias("held"))


def postings(groups: DataFrame, held: DataFrame) -> DataFrame:
    """Candidate groups with ``has``: the probe terms that their words contain, rarest first."""
    words = groups.select("norm", "ccat", "cplat", "w", F.explode(_words(F.col("norm"))).alias("word"))
    return words.join(held, "word").groupBy("norm", "ccat", "cplat", "w").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("held")))).alias("has"))


def _words(norm: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(norm, F.lit("[a-z]{3,}"), 0))


def keyed_probes(probe_groups: DataFrame, held: DataFrame) -> DataFrame:
    """Probe groups with ``keys``, their rarest terms in the order of :func:`postings`. Those with a term that no word has are gone."""
    freq = held.select(F.explode("held").alias("h")).select("h.*").distinct()
    rated = probe_groups.select("terms_key", "pcat", "terms", F.explode(F.array_distinct("terms")).alias("term")).join(freq, "term")
    found = rated.groupBy("terms_key", "pcat", "terms").agg(F.array_sort(F.collect_list(F.struct("freq", "term"))).alias("all"))
    return found.where(F.size("all") == F.size(F.array_distinct("terms"))).select(
        "terms_key", "pcat", "terms", F.slice("all", 1, KEY_TERMS)["term"].alias("keys"))


def compared_groups(probe_groups: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of (probe group with terms, candidate group) that agree in category and in the probe's rarest terms."""
    words = groups.select(F.explode(_words(F.col("norm"))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Both tables are read several times; written once, they also keep the plan short.
    spark, work_dir = groups.sparkSession, workspace.new_run_dir(groups.sparkSession, "competitors")
    held = contained_terms(words, probe_groups.select(F.explode("terms").alias("term")).distinct())
    held = workspace.materialize(spark, held, workspace.sub(work_dir, "terms_by_word"))
    asked = workspace.materialize(spark, keyed_probes(probe_groups, held), workspace.sub(work_dir, "probes"))
    # A candidate answers under its own category and, for probes without one, under none.
    found = postings(groups, held).select(
        "norm", "ccat", "cplat", "w", "has", F.lit("").alias("key"), F.lit(0).alias("at"),
        F.explode(F.array_distinct(F.array(F.lit(""), F.coalesce("ccat", F.lit(""))))).alias("pcat"))
    for depth in range(1, KEY_TERMS + 1):
        rest = F.slice("has", F.col("at") + 1, F.size("has") - F.col("at"))
        next_keys = F.transform(rest, lambda t, i: F.struct(
            F.concat_ws(" ", F.nullif("key", F.lit("")), t["term"]).alias("key"), (F.col("at") + i + 1).alias("at")))
        if depth > 1:  # a shorter key may be whole already
            next_keys = F.array_append(next_keys, F.struct("key", "at"))
        begun = asked.select("pcat", F.array_join(F.slice("keys", 1, depth), " ").alias("key")).distinct()
        found = found.select("norm", "ccat", "cplat", "w", "has", "pcat", F.explode(next_keys).alias("next")).select(
            "norm", "ccat", "cplat", "w", "has", "pcat", "next.*").join(begun, ["pcat", "key"], "left_semi")
    return asked.select("terms_key", "pcat", "terms", F.array_join("keys", " ").alias("key")).join(
        found.drop("has", "at"), ["pcat", "key"])


def matched_groups(catalog: DataFrame, probe_rows: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Pairs of (probe group with terms, candidate group) that pass the title and category tests.

    Columns: ``terms_key``, ``pcat``, ``norm``, ``ccat``, ``cplat``, ``w``.
    """
    probe_groups = (probe_rows.where(F.size("terms") > 0)
                    .select("terms", "terms_key", "pcat").dropDuplicates(["terms_key", "pcat"]))
    compared = compared_groups(probe_groups, groups if groups is not None else candidate_groups(catalog))
    return compared.where(holds_in_order(F.col("norm"), F.col("terms"))).select(
        "terms_key", "pcat", "norm", "ccat", "cplat", "w")


def _per_platform_counts(catalog: DataFrame, probe_rows: DataFrame) -> DataFrame:
    """Matching candidate counts per probe group and candidate platform: ``terms_key, pcat, cplat, w``."""
    groups = candidate_groups(catalog)
    with_terms = (matched_groups(catalog, probe_rows, groups)
                  .groupBy("terms_key", "pcat", "cplat").agg(F.sum("w").alias("w")))
    by_cat = (groups.where(F.col("ccat").isNotNull() & (F.col("ccat") != ""))
              .groupBy(F.col("ccat").alias("pcat"), "cplat").agg(F.sum("w").alias("w"))
              .select(F.lit("").alias("terms_key"), "pcat", "cplat", "w"))
    any_cat = (groups.groupBy("cplat").agg(F.sum("w").alias("w"))
               .select(F.lit("").alias("terms_key"), F.lit("").alias("pcat"), "cplat", "w"))
    return with_terms.unionByName(by_cat).unionByName(any_cat)


def competitor_count(catalog: DataFrame, cap: int | None = config.DEFAULT_COMPETITOR_CAP,
                     probes_df: DataFrame | None = None) -> DataFrame:
    """Per probe product: number of competitors in ``catalog``, at most ``cap`` (None: no cap); 0 when none.

    ``probes_df`` defaults to the whole catalogue; pass a batch of products to
    count only theirs against the whole catalogue. Counts are summed per probe
    group into a total and a small per-platform map, so each product needs a
    single join to find its count.
    """
    probe_rows = probes(probes_df if probes_df is not None else catalog)
    per_plat = _per_platform_counts(catalog, probe_rows)
    totals = per_plat.groupBy("terms_key", "pcat").agg(
        F.sum("w").alias("total_all"),
        F.sum(F.when(F.col("cplat").isNotNull(), F.col("w"))).alias("total_known"),
        F.map_from_entries(F.collect_list(F.when(F.col("cplat").isNotNull(), F.struct("cplat", "w")))).alias("by_plat"))
    counted = probe_rows.join(totals, ["terms_key", "pcat"], "left")
    same = F.coalesce(F.element_at(F.col("by_plat"), F.col("pplat")), F.lit(0))
    n = (F.when((F.col("terms_key") == "") & (F.col("pcat") == "") & (F.col("pplat") == ""), F.lit(0))
         .when(F.col("pplat") == "", F.coalesce(F.col("total_all"), F.lit(0)))
         .otherwise(F.coalesce(F.col("total_known"), F.lit(0)) - F.when(F.col("by_plat").isNull(), F.lit(0)).otherwise(same)))
    if cap is not None:
        n = F.least(n, F.lit(cap))
    return counted.select("id", n.cast("bigint").alias("competitor_count"))


def level_columns(count: Column) -> tuple[Column, Column, Column]:
    """Level name, the step's own score and the points the overall score uses, for a competitor count."""
    level = score = points = None
    for lower, name, own, pts in reversed(config.COMPETITION_LEVELS):
        cond = count >= lower
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
        score = F.when(cond, F.lit(own)) if score is None else score.when(cond, F.lit(own))
        points = F.when(cond, F.lit(pts)) if points is None else points.when(cond, F.lit(pts))
    return (level.otherwise(F.lit("Unknown")), score,
            points.otherwise(F.lit(config.UNKNOWN_COMPETITION_POINTS)))


def competition_level(catalog: DataFrame, cap: int | None = config.DEFAULT_COMPETITOR_CAP,
                      probes: DataFrame | None = None) -> DataFrame:
    """Per product: competitor count, level, the step's own score and the overall score's points."""
    counts = competitor_count(catalog, cap, probes)
    level, score, points = level_columns(F.col("competitor_count"))
    return counts.select("id", "competitor_count", level.alias("competition_level"),
                         score.cast("int").alias("competition_score"), points.cast("int").alias("competition_points"))


def similar_products(catalog: DataFrame, probes_df: DataFrame | None = None, salt: int | None = None) -> DataFrame:
    """Every matching ``(probe_id, candidate_id)`` pair, uncapped.

    The output is as large as the relation itself; scoring uses
    :func:`competitor_count`, which never builds pairs. Probes with no terms
    and no category match every other-platform product; that product of two
    sides is spread over ``salt`` buckets (default: the shuffle partitions) so
    no single task holds it.
    """
    if salt is None:
        salt = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probe_rows = probes(probes_df if probes_df is not None else catalog)
    cands = catalog.select(
        F.col("id").alias("candidate_id"),
        letters_only(F.col("title")).alias("norm"),
        F.lower(F.col("category")).alias("ccat"),
        F.lower(F.col("platform")).alias("cplat"))

    def platform_ok(c: Column) -> Column:
        return (F.col("pplat") == "") | (c.isNotNull() & (c != F.col("pplat")))

    # Probes with terms: matched groups, then expanded to ids on both sides.
    groups = matched_groups(catalog, probe_rows)
    with_terms = (groups.join(probe_rows.where(F.size("terms") > 0), ["terms_key", "pcat"])
                  .where(platform_ok(F.col("cplat")))
                  .select(F.col("id").alias("probe_id"), "pplat", "norm", "ccat", "cplat"))
    g = with_terms.alias("g")
    c = cands.alias("c")
    cond = ((F.col("g.norm") == F.col("c.norm")) & F.col("g.ccat").eqNullSafe(F.col("c.ccat"))
            & F.col("g.cplat").eqNullSafe(F.col("c.cplat")))
    pairs_terms = g.join(c, cond).select("probe_id", "candidate_id")

    # Probes without terms but with a category: an equi-join on the category.
    by_cat = probe_rows.where((F.size("terms") == 0) & (F.col("pcat") != ""))
    pairs_cat = (by_cat.join(cands, by_cat["pcat"] == cands["ccat"])
                 .where(platform_ok(F.col("cplat")))
                 .select(F.col("id").alias("probe_id"), "candidate_id"))

    # Probes without terms or category but with a platform: every other-platform product, salted.
    anyp = probe_rows.where((F.size("terms") == 0) & (F.col("pcat") == "") & (F.col("pplat") != ""))
    anyp = anyp.select("id", "pplat", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))).alias("salt"))
    salted = cands.withColumn("salt", F.pmod(F.xxhash64("candidate_id"), F.lit(salt)).cast("int"))
    pairs_any = (anyp.join(salted, "salt")
                 .where(platform_ok(F.col("cplat")))
                 .select(F.col("id").alias("probe_id"), "candidate_id"))
    return pairs_terms.unionByName(pairs_cat).unionByName(pairs_any)
