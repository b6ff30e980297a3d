from corpus import documents
from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_takes_odd_documents(spark, tmp_path):
    docs, _ = documents(spark)
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).distinct()
    for name, given in (("full", docs), ("empty", docs.where("false"))):
        folder = str(tmp_path / name)
        given.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        current = given
        for stage, function in corpus_pipeline.STAGES:
            result = function(spark, current, folder)
            if stage != "packing":
                assert result.columns == docs.columns
            result.write.parquet(f"{folder}/{stage}")
            current = spark.read.parquet(f"{folder}/{stage}")
        assert (current.count() > 0) == (name == "full")
        assert corpus_pipeline.run(spark, folder).count() == current.count()
