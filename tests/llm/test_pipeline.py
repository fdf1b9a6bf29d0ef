"""The corpus pipeline on small tables with planted documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").where("text is not null").first()["text"]
    good = docs.join(spark.read.parquet(f"{small_dir}/labels.parquet").where("quality = 1 and toxic = 0"), "doc_id").where("lang = 'en' and length(text) > 500").orderBy("doc_id").first()
    junk = " ".join(random.Random(1).choice(["&&&", "###", "!!", "xq"]) for _ in range(400))
    # Made up: a copy, a document with a benchmark item, junk, an empty and a null one.
    planted = [(10**6, good["text"]), (10**6 + 1, f"{good['text']} {item}"), (10**6 + 2, junk), (10**6 + 3, ""), (10**6 + 4, None)]
    more = spark.createDataFrame([(i, t, "en", "made up", None) for i, t in planted], docs.schema)
    # Columns that clash with names of scores.
    docs.unionByName(more).selectExpr("*", "'x' as toxic", "1 as quality", "2 as length").write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))

    left = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, str(tmp_path))
        assert left.columns == before.columns
        kept[name] = {r["doc_id"] for r in left.select("doc_id").collect()}
    assert good["doc_id"] in kept["quality"] and 10**6 + 2 not in kept["quality"]
    assert 10**6 in kept["quality"] and 10**6 not in kept["near_duplicates"]
    assert 10**6 + 1 not in kept["decontamination"]
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == kept["decontamination"] and packed.groupby("sequence_id")["length"].sum().max() <= 2048
