import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelcat.llm.tokens import tokenizer_text
from reelcat.llm.word_tokens import TOKENIZER_FILE

COPIES = 10_000_000


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """The given documents, each of them twice, and what every stage left."""
    tables = str(tmp_path_factory.mktemp("tables"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    copies = documents.withColumn("doc_id", (F.col("doc_id") + COPIES).cast(documents.schema["doc_id"].dataType))
    documents.unionByName(copies).write.parquet(f"{tables}/documents.parquet")
    last = corpus_pipeline.run(spark, tables)
    folder = os.path.dirname(os.path.dirname(last.inputFiles()[0]))
    return [spark.read.parquet(f"{tables}/documents.parquet"), *(spark.read.parquet(f"{folder}/{name}") for name, _ in corpus_pipeline.STAGES)]


def test_each_stage_keeps_columns_and_only_documents_it_was_given(stages):
    for before, after in zip(stages[:-2], stages[1:-1], strict=True):
        assert after.columns == before.columns
        assert 0 < after.count() <= before.count()
        assert after.join(before, "doc_id", "left_anti").isEmpty()
    assert stages[-1].count() == stages[-2].count()


def test_one_of_each_pair_of_copies_stays(stages):
    before, after = ({r.doc_id % COPIES for r in stages[i].select("doc_id").collect()} for i in (2, 3))
    assert stages[3].count() == len(after)
    texts = stages[3].groupBy("text").count()
    assert texts.where("count > 1").isEmpty()
    assert after <= before


def test_token_ids_equal_the_library(stages):
    library = Tokenizer.from_str(tokenizer_text(TOKENIZER_FILE))
    texts = {r.doc_id: r.text for r in stages[-2].select("doc_id", "text").collect()}
    for row in stages[-1].collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)
