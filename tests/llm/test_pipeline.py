import os

import corpus_pipeline
from smogline.llm.tables import stored


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        after = docs.count()
        assert docs.columns == columns and 0 < after < before, name
        before = after
    assert corpus_pipeline.run(spark, folder).count() == before
