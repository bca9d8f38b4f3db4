"""The corpus pipeline on a small made-up corpus whose survivors of each stage are known."""

import random

import corpus_pipeline
from shelfscope import workspace


def prose(rng, pool, n=None):
    return " ".join(rng.choices(pool, k=n or rng.randint(40, 300))) + "."


def test_each_stage_keeps_what_it_should(spark):
    rng = random.Random(2)
    pool = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(3000)]
    texts = {i: prose(rng, pool) for i in range(300)}
    junk = {i: prose(rng, pool).replace(" ", "### ") for i in range(300, 360)}
    copies = {400 + i: texts[i] + (" again" if i % 2 else "") for i in range(20)}
    item = prose(rng, pool, 40)
    leaked = {500 + i: f"{prose(rng, pool)} {item} {prose(rng, pool)}" for i in range(5)}
    every = texts | junk | copies | leaked
    folder = workspace.new_run_dir(spark, "test_pipeline")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(workspace.sub(folder, f"{name}.parquet"))
        return spark.read.parquet(workspace.sub(folder, f"{name}.parquet"))
    docs = write("documents", [(i, t, "en", f"s{i % 2}", len(t)) for i, t in every.items()],
                 "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(i, int(i < 300), 0) for i in every if i % 3 == 0 and i < 360], "doc_id long, quality int, toxic int")
    write("benchmark", [(1, item)], "item_id long, text string")

    left = set(every)
    gone = [set(junk), set(copies), set(leaked)]
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        columns = docs.columns
        docs = workspace.materialize(spark, stage(spark, docs, folder), workspace.sub(folder, f"stage_{k}"))
        assert docs.columns == columns
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        if k < 3:
            left -= gone[k]
            assert ids == left, name
        else:  # the mix takes some documents twice and leaves others out
            assert ids <= left and len(ids) > len(left) / 2
