import random

from balcao.llm import decontaminate
from tests.llm.rows import ODD_TEXTS, documents, sentence


def plain_best_match(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(row[i - 1] + (p != c), row[i] + 1, new[-1] + 1))
        row = new
        best = min(best, row[-1])
    return best


def test_edit_distance_matches_the_table_method():
    rng = random.Random(3)
    for _ in range(200):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 120)))
        assert decontaminate.best_match(pattern, text)[0] == plain_best_match(pattern, text)


def test_finds_edited_passages_and_leaves_the_rest(spark):
    item = sentence(77, 40)
    words = item.split()
    few = " ".join(w if i not in (5, 20) else w[:-1] for i, w in enumerate(words))
    texts = [f"before {item} after", f"before {few.upper()}, after", f"{item} and again {item}", " ".join(reversed(words)), *ODD_TEXTS]
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "short"), (None, item), (7, item)], "item_id long, text string")
    docs = documents(spark, texts)
    found = sorted((r.doc_id, r.item_id, r.edits) for r in decontaminate.find_passages(docs, items).collect())
    assert found == [(0, 7, 0), (1, 7, 2), (2, 7, 0)]
    clean = decontaminate.without_passages(docs, items)
    assert clean.schema == docs.schema
    assert sorted(r.doc_id for r in clean.collect()) == list(range(3, len(texts)))
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0
    assert decontaminate.without_passages(docs, items.limit(0)).count() == len(texts)


def test_short_items_count_as_whole_words_and_ids_are_optional(spark):
    items = spark.createDataFrame([(1, "水的沸点是多少？"), (2, "Who is it?"), (3, "?!")], "item_id long, text string")
    docs = documents(spark, ["问题：水的沸点是多少？一百度。", "Tell me: who is it", "who is Italian, who is at", "?!"])
    assert sorted((r.doc_id, r.item_id, r.edits, r.match_end) for r in decontaminate.find_passages(docs, items).collect()) == [(0, 1, 0, 10), (1, 2, 0, 17)]
    without_ids = items.selectExpr("cast(null as long) item_id", "text")
    assert sorted(r.doc_id for r in decontaminate.without_passages(docs, without_ids).collect()) == [2, 3]


def test_items_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 100)
    items = spark.createDataFrame([(i, sentence(i, 30)) for i in range(4)], "item_id long, text string")
    docs = documents(spark, [sentence(i, 30) for i in range(6)])
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, items).collect()) == [(i, i) for i in range(4)]
    assert sorted(r.doc_id for r in decontaminate.without_passages(docs, items).collect()) == [4, 5]
