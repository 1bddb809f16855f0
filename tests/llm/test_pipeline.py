"""Each stage of the corpus pipeline on the rows of its predecessor."""

import os

import corpus_pipeline
from farebox.sources.tables import read_table


def test_stages_keep_clean_documents(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, left = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number < 3:
            assert docs.columns == columns
            assert 0.5 * left < docs.count() <= left
            left = docs.count()
    assert docs.columns == ["doc_id", "ids", "decoded"]
    assert docs.where("size(ids) = 0").count() == 0


def test_copies_are_told_apart_by_id_and_text(spark):
    text, other = " ".join(f"w{i}" for i in range(60)), " ".join(f"v{i}" for i in range(60))
    rows = [(1, text), (2, text + " end"), (2, other), (3, None), (3, None), (4, ""), (None, other + " end"), (None, "alone here"), (5, "twice"), (5, "twice")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_copies(spark, docs, "")
    assert left.columns == docs.columns
    texts = sorted((r.text or "").removesuffix(" end") for r in left.collect())
    assert texts == sorted(["", "", "alone here", "twice", text, other])
