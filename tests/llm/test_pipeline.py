"""The corpus pipeline on a small made-up table with missing and repeated values."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_packing import PATH, os


@pytest.mark.skipif(not os.path.exists(PATH), reason="needs the vocabulary files of TOKENIZER_DIR")
def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(5)
    english, german = ["the", "house", "and", "with", "river", "of", "stone"], ["das", "Haus", "und", "mit", "Fluss", "von", "Stein"]

    def prose(words, n=300):
        return " ".join(f"{rng.choice(words)}{rng.choice(words)}" for _ in range(n))

    rows = [(i, prose(german if i % 3 == 0 else english), "de" if i % 3 == 0 else "en") for i in range(40)]
    leaked = prose(english, 30)
    rows += [(50, rows[1][1].upper(), "en"), (51, rows[2][1], None), (51, rows[2][1], None)]
    rows += [(60, rows[4][1] + " more", "en"), (61, f"{prose(english)} {leaked} {prose(english)}", "en")]
    rows += [(62, None, "en"), (63, "", None), (64, "12345 !", "en"), (None, prose(english), None)]
    spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    near_pair = kept & {4, 60}
    assert len(near_pair) == 1
    assert kept - near_pair == {None, 50, 51, *range(40)} - {1, 2, 4}

    documents = spark.read.parquet(f"{tmp_path}/documents.parquet")
    unique = corpus_pipeline.drop_exact_duplicates(spark, documents, str(tmp_path))
    assert unique.columns == documents.columns
    assert [r.doc_id for r in unique.collect()].count(51) == 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), str(tmp_path)).count() == 0
