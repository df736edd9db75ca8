from pyspark.sql import functions as F

from balcao.llm import line_dedup
from tests.llm.rows import ODD_TEXTS, documents, sentence


def one_word_apart(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    shared = short[:same] + long[same + 1 :]
    enough = len(shared) >= line_dedup.SHARED_WORDS or len("".join(shared)) >= line_dedup.SHARED_CHARS
    return enough and short[same + (len(a) == len(b)) :] == long[same + 1 :]


def plain_repeats(texts):
    """(document, line) to the earliest line it repeats."""
    seen, out = [], {}
    for d, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            words = [w for w in line.replace("\t", " ").replace("\r", " ").split(" ") if w]
            if not words:
                continue
            for at, other in seen:
                if words == other or one_word_apart(words, other):
                    out[d, n] = at
                    break
            seen.append(((d, n), words))
    return out


def edited(seed, words):
    base = sentence(seed, words).split()
    middle = words // 2
    return [
        base,
        base[:middle] + ["changed"] + base[middle + 1 :],
        base[:middle] + base[middle + 1 :],
        ["added", *base],
        [*base, "added"],
        base[1:],
        base[: middle - 1] + ["two", "changed"] + base[middle + 1 :],
    ]


def test_matches_a_comparison_of_all_lines(spark):
    texts = [*ODD_TEXTS[:-1], ODD_TEXTS[-1][:3000]]
    for words in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 16, 17, 18, 32, 33, 34, 50):
        texts += ["\n".join(" ".join(x) for x in edited(words, words)[:4]), *(" ".join(x) for x in edited(words, words)[4:])]
    texts += ["a a a a a a a a a a", "a a a a a a a a a", "b a a a a a a a a a"]
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    got = {(r.doc_id, r.line_no) for r in rows}
    assert len(got) == len(rows)
    assert got == set(plain_repeats(texts))


def test_lines_of_one_or_two_words_repeat_too(spark):
    unspaced = "本服务条款自发布之日起生效，请仔细阅读。"
    rows = line_dedup.repeated_lines(documents(spark, [f"{unspaced}\n\n \nread more", f" \n\n{unspaced}\r", "Read more\nread  more"])).collect()
    assert {(r.doc_id, r.line_no, r.kept_doc_id, r.kept_line_no, r.changed_words) for r in rows} == {(1, 2, 0, 0, 0), (2, 1, 0, 3, 0)}


def test_short_lines_with_one_word_changed(spark):
    # Made-up notices.
    texts = ["Copyright 2019 Example Company", "Copyright 2020 Example Company", "Chapter one", "Chapter two", "Subscribe to newsletter", "Subscribe newsletter"]
    rows = line_dedup.repeated_lines(documents(spark, texts)).collect()
    assert {(r.doc_id, r.kept_doc_id, r.changed_words) for r in rows} == {(1, 0, 1), (5, 4, 1)}


def test_documents_without_their_repeated_lines(spark):
    first, second = sentence(1, 12), sentence(2, 12)
    docs = documents(spark, [f"{first}\nshort", f"{first}\n\n{second}", second, None, ""])
    out = line_dedup.without_repeated_lines(docs)
    assert out.schema == docs.schema
    assert {r.doc_id: (r.text, r.n_chars) for r in out.collect()} == {
        0: (f"{first}\nshort", len(first) + 6),
        1: (f"\n{second}", len(second) + 1),
        3: (None, None),
        4: ("", 0),
    }
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0
    clashing = docs.withColumns({c: F.lit(1) for c in ("__id", "key", "gone", "rest", "line")})
    assert line_dedup.without_repeated_lines(clashing).drop("__id", "key", "gone", "rest", "line").exceptAll(out).count() == 0


def test_runs_without_python_on_the_executors(spark):
    plan = line_dedup.repeated_lines(documents(spark, ["a b c"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
