import random

import corpus_pipeline
from tests.llm.tables import documents, prose
from tests.llm.test_toxicity import labelled


def test_every_stage_takes_effect(spark, tmp_path):
    toxic_docs, labels = labelled(spark, 500)
    rng = random.Random(11)
    passage, question = prose(rng, 70), prose(rng, 15)
    base = prose(rng, 200)
    planted = {1000: " ".join(base), 1001: " ".join(base + ["end"]), 1002: " ".join(prose(rng, 100) + question),
               1003: " ".join(prose(rng, 100) + passage), 1004: " ".join(prose(rng, 100) + passage), 1005: None, 1006: ""}
    docs = toxic_docs.union(documents(spark, planted))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("q", " ".join(question))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {"documents": {r.doc_id: r.text for r in docs.collect()}}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns + ["copies"] * (name == "mixing")
        out.write.parquet(f"{tmp_path}/out/{name}")
        docs = spark.read.parquet(f"{tmp_path}/out/{name}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert len(toxic & set(kept["toxicity"])) < 0.05 * len(toxic) and set(planted) <= set(kept["toxicity"])
    assert set(kept["toxicity"]) - set(kept["near_copies"]) == {1001}
    assert len(kept["repeated_passages"][1003].split()) == 170 and len(kept["repeated_passages"][1004].split()) == 100
    assert set(kept["repeated_passages"]) - set(kept["benchmark"]) == {1002}
    assert set(kept["mixing"]) <= set(kept["benchmark"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["mixing"])
