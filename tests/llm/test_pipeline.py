"""The whole corpus pipeline on stored documents and three made-up ones: a text, its copy in other lines, and junk."""

import glob
import tempfile

import corpus_pipeline
from pedalspark.session import shared_dir
from test_corpus import prose

TEXT, COPY, JUNK = 10**6, 10**6 + 1, 10**6 + 2


def test_stages_take_effect_in_the_packed_sequences(spark, tiny_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    stored = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    text = prose(21, 300)
    words = text.split()
    copy = "\n".join(" ".join(words[i : i + 50]) for i in range(0, len(words), 50))
    rows = [(TEXT, text), (COPY, copy), (JUNK, "# $ % | " * 60)]
    planted = spark.createDataFrame([(i, t, "en", "src1", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    stored.select(*planted.columns).unionByName(planted).write.parquet(f"{folder}/documents.parquet")
    before = set(glob.glob(f"{shared_dir(spark)}/pedalspark/corpus_pipeline/*"))
    pieces = corpus_pipeline.run(spark, folder).collect()
    (written,) = set(glob.glob(f"{shared_dir(spark)}/pedalspark/corpus_pipeline/*")) - before
    stages = [spark.read.parquet(f"{written}/{n}") for n in range(len(corpus_pipeline.STAGES))]
    assert all(stage.columns == planted.columns for stage in stages[:-1])
    left = [{r.doc_id for r in stage.select("doc_id").collect()} for stage in stages]
    assert left[0] >= left[1] >= left[2] >= left[3] == left[4]
    assert {TEXT, COPY} <= left[1] and JUNK not in left[0]
    assert TEXT in left[2] and COPY not in left[2]
    labels = spark.read.parquet(f"{tiny_dir}/labels.parquet")
    assert not left[4] & {r.doc_id for r in labels.filter("quality = 0").collect()}
    # Every drawn document is packed whole, as often as it was drawn.
    drawn = stages[3].groupBy("doc_id").count().collect()
    tokens = {r.doc_id: 0 for r in drawn}
    whole = {}
    for piece in pieces:
        tokens[piece.doc_id] += piece.length
        whole[piece.doc_id] = piece.doc_tokens
        assert piece.offset + piece.length <= 1024
    assert tokens == {r.doc_id: r["count"] * whole[r.doc_id] for r in drawn}
