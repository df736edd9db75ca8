"""Linking of customer ids against a comparison of all pairs, on made-up customers."""

import datetime as dt
import random
import unicodedata

from balcao.operators.people import link_customers

CUSTOMERS = "id long, nome string, data_nasc date, email string"


def folded(name):
    return "".join(c for c in unicodedata.normalize("NFD", name or "") if unicodedata.category(c)[0] != "M").lower()


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long, strict=False)) if x != y), len(short))
    return short[i:] == long[i + 1 :] or short[i + 1 :] == long[i + 1 :]


def plain_links(rows):
    """Match every pair of rows and follow the matches."""
    person = {r[0]: r[0] for r in rows}

    def root(i):
        while person[i] != i:
            i = person[i]
        return i

    for i, name, born, mail in rows:
        for j, other, other_born, other_mail in rows:
            a, b = folded(name), folded(other)
            mails = [(m or "").strip(" ").lower() for m in (mail, other_mail)]
            if (mails[0] and mails[0] == mails[1]) or (born and born == other_born and a and b and one_edit(a, b)):
                low, high = sorted((root(i), root(j)))
                person[high] = low
    groups = {}
    for i in person:
        groups.setdefault(root(i), []).append(i)
    return {(i, p, len(ids)) for p, ids in groups.items() if len(ids) > 1 for i in ids}


def test_links_equal_those_of_all_pairs(spark):
    rng = random.Random(4)
    names = ["José", "JOSE", "José", "Jos", "Josa", "Joes", "Ana", "Anna", "A", "É", "", None, "王小明", "王小", "王明", "aaaa", "aaa", "́"]
    mails = [None, "", " ", "a@x", " A@X ", "b@x", "c@x", *(f"{i}@y" for i in range(60))]
    born = [None, dt.date(1990, 1, 1), dt.date(1990, 1, 2), *(dt.date(2000, 1, d) for d in range(1, 29))]
    rows = [(rng.randint(-40, 80), rng.choice(names), rng.choice(born), rng.choice(mails)) for _ in range(150)]
    got = link_customers(spark.createDataFrame(rows, CUSTOMERS)).collect()
    want = plain_links(rows)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert 20 < len(want) < len({r[0] for r in rows})


def test_no_customers_and_no_links(spark):
    assert link_customers(spark.createDataFrame([], CUSTOMERS)).count() == 0
    alone = [(1, "Ana", None, None), (2, "Ana", None, ""), (3, None, dt.date(1990, 1, 1), " "), (3, None, dt.date(1990, 1, 1), None)]
    assert link_customers(spark.createDataFrame(alone, CUSTOMERS)).count() == 0
