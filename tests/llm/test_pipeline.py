"""The corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(60)) + "."
    clean = [(i, prose()) for i in range(200)]
    copies = [(300 + i, clean[i][1]) for i in range(20)]
    junk = [(400 + i, prose().upper().replace(" ", "!! ")) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in clean + copies + junk],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1) for i, _ in clean] + [(i, 0) for i, _ in junk], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {i for i, _ in clean}


ROWS = "doc_id long, text string, lang string, source string, n_chars long, _key string"


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_stages_take_odd_rows(spark, tmp_path):
    rng = random.Random(8)
    prose = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(60)) for _ in range(4)]
    rows = [(1, prose[0]), (1, prose[0]), (2, prose[1]), (2, prose[0]), (3, None), (4, None), (5, ""), (None, prose[2]), (6, prose[3] + " end")]
    docs = spark.createDataFrame([(i, t, "en", "web", 0, "x") for i, t in rows], ROWS)
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    folder = str(tmp_path)
    kept = stage("near_dedup")(spark, docs, folder)
    assert kept.columns == docs.columns
    # One row of each text stays, the second text of document 2 goes, and null texts all stay.
    assert sorted(map(str, ((r.text or "")[:20] for r in kept.collect()))) == sorted(["", "", ""] + [p[:20] for p in prose])
    assert {r.doc_id for r in kept.where(f"text = '{prose[1]}'").collect()} == {2}
    assert stage("mix")(spark, docs, folder).columns == docs.columns
    assert stage("quality")(spark, docs, folder).count() == len(rows)
    assert stage("encode")(spark, docs, folder).count() == len(rows)
    for name, _ in corpus_pipeline.STAGES:
        assert stage(name)(spark, docs.limit(0), folder).count() == 0, name
