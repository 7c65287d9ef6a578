"""The stages of the corpus pipeline on odd documents whose columns have names that stages use themselves."""

import corpus_pipeline
from corpus_rows import ODD, prose
from pyspark.sql import functions as F


def test_stages_keep_columns_and_act_on_what_they_find(spark, scratch):
    item = prose(5, 60)
    # Made-up rows: toxic texts, near copies, a leaked benchmark text and an address.
    texts = [(100 + k, prose(300 + k, 60) + (" vilebrute vilebrute" if k % 3 == 0 else "")) for k in range(90)]
    texts += [(200 + k, prose(9, 200) + f" end{k}") for k in range(12)] + [(300, f"{prose(8, 30)} {item}"), (301, prose(7, 50) + " jo@mail.example")]
    rows = [(i, t, len(t or ""), "u", 1, "n", "r") for i, t in [*texts, *ODD]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, _text string, _node int, base_ip string, row string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k % 3 == 1)) for k in range(100, 190)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept[name] = {row.doc_id for row in docs.select("doc_id").collect()}
        if name != "tokens":
            assert docs.columns == before.columns
    toxic = {k for k in range(100, 190) if k % 3 == 1}
    assert not kept["toxicity"] & toxic and len(kept["toxicity"] & set(range(100, 190))) > 55
    assert len(kept["near_duplicates"] & set(range(200, 212))) == 1 and kept["toxicity"] - kept["near_duplicates"] <= {*range(201, 212), 2, 3, 7, 6, None}
    assert kept["near_duplicates"] - kept["decontamination"] == {300}
    masked = spark.read.parquet(f"{scratch}/personal_data").where("doc_id = 301").first()
    assert masked.text.endswith(" <email>") and masked.n_chars == len(masked.text) and masked.base_ip == "n"
    assert kept["tokens"] == kept["decontamination"]
    assert corpus_pipeline.run(spark, scratch).agg(F.count("*")).first()[0] == docs.count()
