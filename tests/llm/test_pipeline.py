from pyspark.sql import functions as F

import corpus_pipeline


def test_clean_documents_without_an_id_pass_the_quality_stage(spark, tmp_path):
    prose = [" ".join(f"{a}{b}" for b in ("ba", "de", "fi", "gor", "len") * 8) for a in ("ka", "lo", "mi", "nu", "re")]
    rows = [(i, prose[i % 5] if i % 4 else "spam " * 40, i) for i in range(200)]
    rows += [(None, prose[i % 5] if i % 2 else "spam " * 40, 200 + i) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int").withColumn("noise", F.lit("extra"))
    spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r["n_chars"] for r in kept.where("doc_id is null").collect()} >= {201, 203, 205, 207, 209}


def test_one_row_of_each_group_stays(spark):
    one, other = (" ".join(f"{a}{i}" for i in range(40)) for a in ("ka", "lo"))
    rows = [(7, one, 0), (3, one + " more", 1), (3, one + " more", 2), (3, other, 3), (None, one, 4), (None, other, 5)]
    rows += [(None, "a text of its own without id", 6), (None, None, 7), (8, "", 8), (8, "", 9)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars int").coalesce(1), "")
    assert kept.columns == ["doc_id", "text", "n_chars"]
    assert sorted(r["n_chars"] for r in kept.collect()) == [1, 3, 6, 7, 8, 9]
