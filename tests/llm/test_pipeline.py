"""The whole pipeline on documents that each stage should change or drop. All texts are made up."""

from tokenizers import Tokenizer

import corpus_pipeline
from balcao.llm.chunked_bpe import word_tokenizer
from tests.llm.rows import LABELS, documents, sentence


def test_each_stage_takes_effect(spark, scratch):
    words = sentence(1, 200).split(" ")
    near = " ".join([*words[:50], "changed", *words[51:120], "again", *words[121:]])
    shared, item = sentence(2, 30), sentence(3, 40)
    texts = [
        " ".join(words),
        "too short",
        f"{shared}\n{sentence(4, 40)}",
        f"{shared}\n{sentence(5, 40)}",
        near,
        f"{sentence(6, 30)} {item} {sentence(7, 30)}",
        None,
    ]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    ids = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, scratch).collect()}
    tokenizer = Tokenizer.from_file(word_tokenizer())
    left = {0: texts[0], 2: texts[2], 3: sentence(5, 40)}
    assert ids == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in left.items()}
