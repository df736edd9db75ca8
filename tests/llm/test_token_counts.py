import random

import pytest

from balcao.llm import token_counts
from tests.llm.rows import ODD_TEXTS, sentence


@pytest.fixture(scope="module")
def coder():
    with open(token_counts.byte_tokenizer(), "rb") as file:
        return token_counts.encoding(file.read())


def edited(text, edits):
    for at, removed, inserted in edits:
        at = min(at, len(text))
        text = text[:at] + inserted + text[at + removed :]
    return text


def test_count_equals_that_of_the_edited_text(coder, monkeypatch):
    monkeypatch.setattr(token_counts, "LEAF_CHARS", 12)
    rng = random.Random(5)
    pieces = [" ", "  ", "\n", "'s", "12", "é", "word", " new word", "!", " '", "", "天"]
    for _ in range(150):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 60)))
        counted = token_counts.CountedText(text, coder)
        for _ in range(12):
            edit = rng.randint(0, len(text)), rng.choice([0, 0, 1, 2, 9, 200]), rng.choice(pieces)
            text = edited(text, [edit])
            counted.edit(*edit)
            assert counted.text == text
            assert counted.n_tokens == len(coder.encode_ordinary(text))


def test_documents(spark, coder):
    edits = [(0, 0, "new "), (700, 40, ""), (10**6, 5, " end")]
    texts = [*ODD_TEXTS, sentence(3, 4000)]
    rows = [(i, t, edits if i % 3 else None) for i, t in enumerate(texts)] + [(99, "a b", [None, (None, None, None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<at:int,removed:int,inserted:string>>")
    got = {r.doc_id: r for r in token_counts.count_after_edits(docs, token_counts.byte_tokenizer()).collect()}
    for i, text in enumerate(texts):
        after = edited(text or "", edits if i % 3 else [])
        assert got[i].n_tokens_before == len(coder.encode_ordinary(text or ""))
        assert (got[i].n_tokens, got[i].n_chars) == (len(coder.encode_ordinary(after)), len(after))
    assert got[99].n_tokens == 2
    assert got[len(texts) - 1].n_encoded < 5000
    assert token_counts.count_after_edits(docs.limit(0), token_counts.byte_tokenizer()).count() == 0
