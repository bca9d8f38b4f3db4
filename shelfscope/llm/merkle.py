"""A Merkle manifest of a dataset: one digest for all documents, and for each one a proof that it is among them.

Documents are leaves. Every language has a tree of its own, and the roots of
those trees are the leaves of one more. A node is labelled with the interval of
leaf ranks below it, and knows the labels and digests of its children. So a
leaf's ancestors are the nodes whose intervals contain its rank, and its
siblings are what is left of each ancestor without the child it lies in.

Both ways through a tree take ``BAND`` levels at a time. Going up, the nodes of
one block, at most ``2**BAND``, make all nodes above them up to the block's
top. Going down, a node is joined to its ancestors inside the band by level and
bucket of that level's intervals, and takes over the proof of the block's top.
No key of any join or group holds more than ``2**BAND`` nodes, whatever share of
all documents one language has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.operators import ordering

BAND = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLING = "struct<digest:binary,left:boolean>"


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: every value as its length in bytes, a colon and the value, or ``-`` for NULL."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*map(field, values)), 256))


def hexed(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def joint_digest(digests: Column) -> Column:
    """Digest of an array of digests, written one after the other as hexadecimal text; NULLs do not count."""
    return F.unhex(F.sha2(F.array_join(F.transform(digests, hexed), ""), 256))


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree of ``size`` leaves: the bits of ``size - 1``."""
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _parents(nodes: Column) -> Column:
    """The nodes one level above an array of sorted nodes: every two make one, and so does a last one alone."""
    runs = F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(2)), lambda i: F.slice(nodes, i, 2))
    return F.transform(runs, lambda run: F.struct(
        run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"), joint_digest(run["digest"]).alias("digest"),
        run.alias("children")))


def _labelled(nodes: Column, level: int) -> Column:
    return F.transform(nodes, lambda n: F.struct(F.lit(level).alias("level"), n.alias("node")))


def grow(spark: SparkSession, leaves: DataFrame, work_dir: str) -> list[DataFrame]:
    """The inner nodes above ``leaves`` (``tree``, ``size``, ``lo``, ``digest``), one table per band of levels.

    Columns: ``tree``, ``size``, ``level``, ``lo``, ``hi``, ``digest`` and ``children``. A node covers the leaf ranks
    from ``lo`` up to before ``hi``.
    """
    top = leaves.agg(F.max(_height(F.col("size")))).first()[0] or 0
    nodes, bands = leaves.select("tree", "size", "lo", (F.col("lo") + 1).alias("hi"), "digest"), []
    for base in range(0, top, BAND):
        block = nodes.groupBy("tree", "size", F.shiftright("lo", base + BAND).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("level_0"))
        for k in range(1, BAND + 1):
            made = F.when(_height(F.col("size")) >= base + k, _parents(F.col(f"level_{k - 1}")))
            block = block.withColumn(f"full_{k}", made).withColumn(
                f"level_{k}", F.transform(f"full_{k}", lambda n: F.struct(n["lo"], n["hi"], n["digest"])))
        levels = [_labelled(F.coalesce(f"full_{k}", F.array()), base + k) for k in range(1, BAND + 1)]
        made = block.select("tree", "size", F.explode(F.concat(*levels)).alias("n")).select("tree", "size", "n.level", "n.node.*")
        bands.append(workspace.materialize(spark, made, workspace.sub(work_dir, f"band_{base}")))
        nodes = bands[-1].where(F.col("level") == base + BAND)
    return bands


def roots(leaves: DataFrame, bands: list[DataFrame]) -> DataFrame:
    """``tree``, ``size`` and ``digest`` of the node that covers a whole tree."""
    alone = leaves.where("size = 1").select("tree", "size", "digest")
    whole = (b.where((F.col("lo") == 0) & (F.col("hi") == F.col("size")) & (F.col("level") == _height(F.col("size"))))
             .select("tree", "size", "digest") for b in bands)
    return reduce(DataFrame.unionByName, whole, alone)


def proofs(spark: SparkSession, leaves: DataFrame, bands: list[DataFrame], above: DataFrame, work_dir: str) -> DataFrame:
    """``tree``, ``lo`` and ``path`` per leaf: from each level its sibling (``digest``, ``left``), with a NULL digest if it has none.

    ``above`` holds each tree's ``size`` and the ``path`` that follows at its root.
    """
    out = None
    for base in reversed(range(0, max(len(bands), 1) * BAND, BAND)):
        nodes = (leaves if not base else bands[base // BAND - 1].where(F.col("level") == base)).select("tree", "size", "lo")
        # Trees that end in this band hang below ``above``, the others below the nodes of the band before.
        here = _height(F.col("size")).between(base + 1 if base else 0, base + BAND)
        upper = above.where(here).select("tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("rest"))
        if out is not None:
            upper = upper.unionByName(out.select("tree", F.shiftright("lo", base + BAND).alias("block"), F.col("path").alias("rest")))
        own = nodes.where("size = 1").select("tree", "lo", F.array().cast(f"array<{SIBLING}>").alias("own"))
        if bands:
            levels = F.sequence(F.lit(base + 1), F.least(_height(F.col("size")), F.lit(base + BAND)))
            asked = nodes.where(_height(F.col("size")) > base).select("tree", F.col("lo").alias("rank"), F.explode(levels).alias("level"))
            asked = asked.withColumn("bucket", F.expr("shiftright(rank, level)"))
            held = bands[base // BAND].select("tree", "level", F.expr("shiftright(lo, level)").alias("bucket"), "lo", "hi", "children")
            inside = asked.join(held, ["tree", "level", "bucket"]).where("lo <= rank and rank < hi")
            other = F.get(F.filter("children", lambda c: (c["hi"] <= F.col("rank")) | (c["lo"] > F.col("rank"))), F.lit(0))
            found = inside.select("tree", F.col("rank").alias("lo"), "level", F.struct(
                other["digest"].alias("digest"), F.coalesce(other["hi"] <= F.col("rank"), F.lit(False)).alias("left")).alias("sibling"))
            steps = found.groupBy("tree", "lo").agg(F.sort_array(F.collect_list(F.struct("level", "sibling"))).alias("steps"))
            own = own.unionByName(steps.select("tree", "lo", F.col("steps.sibling").alias("own")))
        out = own.withColumn("block", F.shiftright("lo", base + BAND)).join(upper, ["tree", "block"]).select(
            "tree", "lo", F.concat("own", "rest").alias("path"))
        if base:
            out = workspace.materialize(spark, out, workspace.sub(work_dir, f"paths_{base}"))
    return out


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    def step(below: Column, sibling: Column) -> Column:
        pair = F.when(sibling["left"], F.array(sibling["digest"], below)).otherwise(F.array(below, sibling["digest"]))
        return joint_digest(pair)
    return F.aggregate(path, digest, step)


def manifest(spark: SparkSession, docs: DataFrame, work_dir: str, received: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``leaf``, ``received``, ``subroot``, ``root`` and ``path``, its proof.

    Reads the columns ``COLUMNS``. Leaves of a language are ordered by ``doc_id`` (NULL first), equal ones by digest;
    repeated rows are leaves of their own. NULL is a language like any other and comes first. ``received`` is the
    digest of a copy of the row that is to be checked against the manifest, by default the row's own. An empty table
    has an empty manifest.
    """
    own = leaf_digest(*map(F.col, COLUMNS))
    # A key that is never NULL and sorts as the languages do.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    rows = docs.select("doc_id", tree.alias("tree"), own.alias("leaf"), (own if received is None else received).alias("received"))
    # Written first, since sorting reads its input twice.
    rows = workspace.materialize(spark, rows, workspace.sub(work_dir, "hashed"))
    numbered = ordering.number_rows(rows, [F.col(c).asc_nulls_first() for c in ("tree", "doc_id", "leaf", "received")], "n", start=0)
    numbered = workspace.materialize(spark, numbered, workspace.sub(work_dir, "numbered"))
    trees = workspace.materialize(spark, numbered.groupBy("tree").agg(F.min("n").alias("first"), F.count("*").alias("size")),
                                  workspace.sub(work_dir, "trees"))
    leaves = numbered.join(trees, "tree").select(
        "tree", "size", (F.col("n") - F.col("first")).alias("lo"), F.col("leaf").alias("digest"), "doc_id", "received")
    leaves = workspace.materialize(spark, leaves, workspace.sub(work_dir, "leaves"))
    bands = grow(spark, leaves, workspace.sub(work_dir, "documents"))

    subroots = ordering.number_rows(roots(leaves, bands), [F.col("tree")], "lo", start=0)
    subroots = workspace.materialize(spark, subroots, workspace.sub(work_dir, "subroots"))
    tops = ordering.with_scalars(subroots.select("lo", "digest"), subroots.agg(F.count("*").alias("size"))).withColumn("tree", F.lit(""))
    crown = grow(spark, tops, workspace.sub(work_dir, "languages"))
    last = roots(tops, crown).first()
    ends = tops.select("tree", "size").limit(1).withColumn("path", F.array().cast(f"array<{SIBLING}>"))
    upper = proofs(spark, tops, crown, ends, workspace.sub(work_dir, "language_proofs"))
    above = workspace.materialize(spark, subroots.join(upper.select("lo", "path"), "lo").select("tree", "size", "digest", "path"),
                                  workspace.sub(work_dir, "above"))
    found = proofs(spark, leaves, bands, above.select("tree", "size", "path"), workspace.sub(work_dir, "document_proofs"))
    return (leaves.select("tree", "lo", "doc_id", F.col("digest").alias("leaf"), "received").join(found, ["tree", "lo"])
            .join(above.select("tree", F.col("digest").alias("subroot")), "tree")
            .select("doc_id", "leaf", "received", "subroot", F.lit(bytes(last["digest"]) if last else None).cast("binary").alias("root"), "path"))


def verify(manifested: DataFrame) -> DataFrame:
    """The manifest with ``folded_root``, which follows from what was received and the proof, and whether it is the root."""
    folded = manifested.withColumn("folded_root", fold(F.col("received"), F.col("path")))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))


def digests(verified: DataFrame) -> DataFrame:
    """Digests of :func:`verify` as hexadecimal text, and one for each whole proof."""
    return verified.select("doc_id", *(hexed(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")),
                           hexed(joint_digest(F.col("path.digest"))).alias("proof_sha256"),
                           hexed(F.col("folded_root")).alias("folded_root"), "verified")
