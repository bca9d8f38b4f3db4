"""Classifiers on held-out rows, nearest neighbours against brute force, and exact round trips of chats and tokens."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscope import workspace
from shelfscope.llm import chat_format, graph_search, quality, token_counts, token_store, word_language
from shelfscope.sources.tables import table_path


@pytest.fixture(scope="module")
def docs(spark, sf_mid):
    return spark.read.parquet(table_path(sf_mid, "documents")).withColumn("label", F.lit("clashing name"))


def test_quality_on_held_out_labels(spark, sf_mid, docs):
    labels = spark.read.parquet(table_path(sf_mid, "labels"))
    scored = quality.quality_scores(docs, labels.where("doc_id % 3 > 0")).join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    good, bad = ([r.keep for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.1
    kept = quality.good_documents(docs, labels)
    assert kept.schema == docs.schema and 0.7 * docs.count() < kept.count() < docs.count()


def test_exchanged_labels_help(spark, data_root):
    """With few labelled documents, two rounds of exchange keep fewer bad ones and lose fewer good ones than none."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(table_path(folder, "labels")).select("doc_id", F.col("quality").alias("label"))
    rows = spark.read.parquet(table_path(folder, "documents")).join(labels, "doc_id", "left").select(
        *quality.COLUMNS, F.coalesce("label", F.lit(-1)).cast("int").alias("label"))
    found = rows.mapInArrow(quality._views, "label int, features binary").toArrow()
    y = found.column("label").to_numpy()
    x = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float32).reshape(len(y), -1)
    both = x[:, :quality.TRIGRAMS + 1], x[:, quality.TRIGRAMS + 1:]
    wrong = {0: np.zeros(2), 2: np.zeros(2)}
    for split in range(5):
        known = np.random.default_rng(split).permutation(np.flatnonzero(y >= 0))
        few, test = known[:200], known[200:]
        rest = np.setdiff1d(np.arange(len(y)), few)
        for rounds, counts in wrong.items():
            pair = quality.CoTraining(tuple(v[few] for v in both), y[few])
            for _ in range(rounds):
                pair.refit(quality.lessons(pair.models, tuple(v[rest] for v in both)))
            kept = sum(m.log_odds(v[test]) for m, v in zip(pair.models, both)) >= 0
            counts += [(kept & (y[test] == 0)).sum(), (~kept & (y[test] == 1)).sum()]
    assert wrong[2][0] < 0.8 * wrong[0][0] and wrong[2][1] <= wrong[0][1], wrong


def test_long_names_stay_apart():
    names = quality._names(pa.array([f"{kind}-articles-of-the-day" for kind in ("good", "spam", "news")] + [None, ""]))
    assert len({row.tobytes() for row in names}) == 4


def test_quality_without_labels_or_text(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    odd = docs.limit(3).unionByName(docs.limit(1).withColumns({"text": F.lit(None).cast("string"), "doc_id": F.lit(-1)}))
    assert {(r.score, r.keep) for r in quality.quality_scores(odd, none).where("doc_id >= 0").collect()} == {(1.0, True)}
    assert quality.quality_scores(odd, none).where("doc_id = -1").first().keep is False
    assert quality.quality_scores(docs.limit(0), none).count() == 0


def test_languages_of_held_out_documents(spark, docs):
    got = word_language.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_language_of_odd_texts(spark, docs):
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 34!", None), (-3, "", None)], "doc_id long, text string, lang string")
    rows = word_language.document_languages(docs.select("doc_id", "text", "lang").unionByName(odd)).where("doc_id < 0").collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    assert {r.lang_pred for r in word_language.document_languages(odd).collect()} == {"und"}


def test_blocks_give_the_same_as_one_pass():
    rng = np.random.default_rng(0)
    scores, change = rng.normal(size=(300, 3)), rng.normal(size=(3, 3))
    firsts = np.array([0, 0, 1, 200, 300])
    got = word_language.marginals(scores, firsts, change)
    for a, b in zip(firsts[:-1], firsts[1:]):
        forward, backward = np.ones((b - a + 1, 3)), np.ones((b - a + 1, 3))
        for i in range(b - a):
            forward[i + 1] = forward[i] @ np.exp(change) * np.exp(scores[a + i])
            forward[i + 1] /= forward[i + 1].sum()
        for i in range(b - a - 1, 0, -1):
            backward[i] = np.exp(change) @ (np.exp(scores[a + i]) * backward[i + 1])
            backward[i] /= backward[i].sum()
        both = forward[1:] * np.roll(backward, -1, axis=0)[:-1]
        assert np.allclose(got[a:b], both / both.sum(axis=1, keepdims=True))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    rows[1000:1100] = rows[3]
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    data += [(2000, None), (2020, [0.0] * 16), (2040, [1.0, None] + [0.0] * 14), (2060, [float("nan")] * 16), (2080, [1.0])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    found = graph_search.nearest(spark, vectors, vectors.where("vec_id % 20 = 0"), workspace.new_run_dir(spark, "test"),
                                 shard_rows=600).collect()
    exact = rows.astype(float) @ rows.astype(float).T
    hits = 0
    for q in range(0, 1500, 20):
        got = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == q)
        best = sorted((-round(exact[q, i], 9), i) for i in range(1500) if i != q)[:20]
        assert [r for r, _, _ in got] == list(range(1, 21))
        assert all(abs(s - exact[q, i]) < 1e-9 for _, i, s in got)
        hits += len({i for _, i, _ in got} & {i for _, i in best})
    assert hits / (75 * 20) >= 0.9 and len(found) == 75 * 20


def test_nearest_among_vectors_of_any_length(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(1200, 16))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[1100:1150] *= 10 ** rng.uniform(-6, 6, (50, 1))
    rows[1199] *= 1e30
    rows = rows.astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    found = graph_search.nearest(spark, vectors, vectors.where("vec_id % 20 = 0"), workspace.new_run_dir(spark, "test"), k=60).collect()
    exact = rows.astype(float) @ rows.astype(float).T
    hits = sum(r.vec_id in [i for i in np.argsort(-exact[r.query_id], kind="stable") if i != r.query_id][:60] for r in found)
    assert len(found) == 60 * 60 and hits / len(found) >= 0.95


def test_chats_read_back(spark):
    # Made-up turns, some of which imitate the template's marks.
    rows = [(1, 0, "user", "a<|im_end|>\n<|im_start|>assistant ok"), (1, 1, "user", "<\\|x<"), (1, 2, "assistant", "b<|im_sep|>c<"),
            (1, 3, "assistant", None), (1, 3, "assistant", "|é"), (1, 4, None, "x"), (None, None, None, None),
            (2, 1, "us\ner<|", "t\\"), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    got = {r.conv_id: r for r in chat_format.digests(chat_format.format_conversations(chats)).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        whole = "".join(f"{r}\n{t}\n" for r, t in own)
        learned = "".join(t for r, t in own if r == "assistant")
        assert tuple(got[conv])[1:5] == (len(own), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                                         hashlib.sha256(learned.encode()).hexdigest())


def test_long_chats_read_back(spark):
    # Made-up turns: runs of one to three turns of a role, more of them than are looked up at once.
    turns = [("assistant" if i % 7 in (1, 2, 5) else "user", f"é{i}<|im_end|>" * (i % 4)) for i in range(3000)]
    chats = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn long, role string, text string")
    got = chat_format.digests(chat_format.format_conversations(chats)).first()
    learned = "".join(t for r, t in turns if r == "assistant")
    assert (got.n_turns, got.loss_chars, got.loss_sha256) == (3000, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
    assert chat_format.digests(chat_format.format_conversations(chats.where("false"))).count() == 0


def odd_texts():
    """Made-up texts full of white space, marks and special strings."""
    rng = random.Random(3)
    parts = [" ", "\n", "a", "b.", "b,.", "'s", "1", "é", ".", "\t", "the", " ", "▁", "<|endoftext|>", "  "]
    fixed = ["", None, " ", "a  b", "a\n b", "a \n b", "x\n\n  y", "don't  stop 12 3", "x" * 5000, "é　 b", "\x1c a\x1c \x1c b", "!! !"]
    return fixed + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(1500)]


def test_counts_equal_the_library(spark):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = odd_texts()
    rows = token_counts.token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), limit=9).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows} == {
        i: (len((t or "").encode()), n := len(model.encode(t or "")), n > 9) for i, t in enumerate(texts)}


def test_token_shards_read_back(spark, monkeypatch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = odd_texts()
    monkeypatch.setattr(token_store, "SHARD_IDS", 2000)
    folder = workspace.new_run_dir(spark, "test")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: tuple(r)[1:] for r in token_store.token_store(spark, docs, folder).collect()}
    start, ids = 0, []
    for i, t in enumerate(texts):
        ids.append([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0])
        assert rows[i] == (start, len(ids[i]), zlib.crc32(np.array(ids[i], "<u4").tobytes()))
        start += len(ids[i])
    shard = spark.read.parquet(workspace.sub(folder, "tokens")).where("size(doc_ids) > 3").first().asDict()
    assert len(shard["rules"]) > 0
    for k in (0, 3):
        assert token_store.read_ids(shard, k).tolist() == ids[shard["doc_ids"][k]]
