import random
from collections import Counter

from balcao.llm import repeated_passages
from tests.llm.rows import ODD_TEXTS, documents, sentence


def plain_removal(texts, length):
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(c for c, g in zip(text, gone) if not g)
        yield sum(gone), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1])), kept


def check(spark, texts, length):
    rows = {r.doc_id: r for r in repeated_passages.without_repeated_passages(documents(spark, texts), length).collect()}
    assert len(rows) == len(texts)
    for i, (n_removed, n_spans, kept) in enumerate(plain_removal(texts, length)):
        row = rows[i]
        assert row.n_bytes == len((texts[i] or "").encode())
        assert (sum(s.end - s.start for s in row.removed), len(row.removed), bytes(row.kept)) == (n_removed, n_spans, kept), i


def test_matches_a_count_of_all_strings(spark):
    rng = random.Random(4)
    shared = sentence(50, 100)
    texts = [*ODD_TEXTS[:-1], ODD_TEXTS[-1][:8000], ODD_TEXTS[-1][:8000], shared, shared]
    for i in range(60):
        a = rng.randrange(300)
        texts.append(f"{sentence(300 + i, rng.randrange(40))} {shared[a : a + rng.randrange(250)]} {sentence(400 + i, 9)} {shared[: rng.randrange(200)]}")
    texts += ["ab" * 300, "ab" * 40 + "c", sentence(7, 80) * 2]
    check(spark, texts, 50)
    check(spark, texts, 400)


def test_no_documents(spark):
    assert repeated_passages.without_repeated_passages(documents(spark, ["a"]).limit(0)).count() == 0
