"""Customers that are the same person under several ids.

Rows match by e-mail, or by birth date and a name with at most one character
inserted, removed or replaced. No pair of rows is ever compared: equal keys
link each row to one other, and chains of links make a person.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balcao.operators.components import components


def _decomposed(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, form="NFD")


def folded_name(name: str) -> Column:
    """The name in lower case, decomposed and without combining marks; null when nothing is left."""
    plain = F.regexp_replace(F.arrow_udf(_decomposed, "string")(name), r"\p{M}+", "")
    return F.nullif(F.lower(plain), F.lit(""))


def _same_key(rows: DataFrame, *key: str) -> DataFrame:
    """Each id linked to the smallest one with the same key."""
    least = rows.groupBy(*key).agg(F.min("id").alias("b"))
    return rows.join(least, list(key)).select(F.col("id").alias("a"), "b")


def similar_names(names: DataFrame) -> DataFrame:
    """Links between names of the same birth date that are one edit apart.

    ``names`` has one row per ``data_nasc`` and ``nome``, with an ``id``. A name
    meets others under its text without any one character: names that lack the
    character at the same place differ by a replacement, and a name that is that
    text as a whole differs by an insertion. Either way, few names can share a text.
    """
    places = F.sequence(F.lit(0), F.length("nome"))
    left = F.when(F.col("falta") == 0, F.col("nome")).otherwise(
        F.concat(F.substring("nome", F.lit(1), F.col("falta") - 1), F.substring("nome", F.col("falta") + 1, F.length("nome")))
    )
    texts = names.select("id", "data_nasc", "nome", F.explode(places).alias("falta")).select("id", "data_nasc", "falta", left.alias("texto"))
    same_text = Window.partitionBy("data_nasc", "texto")
    met = texts.select(
        F.col("id").alias("a"),
        F.array(
            F.min(F.when(F.col("falta") == 0, F.col("id"))).over(same_text),
            F.min("id").over(Window.partitionBy("data_nasc", "texto", "falta")),
        ).alias("outros"),
    )
    return met.select("a", F.explode("outros").alias("b")).where("a != b")


def link_customers(customers: DataFrame) -> DataFrame:
    """Ids of people who are registered more than once.

    Returns ``id``, ``pessoa`` (the person's smallest id) and ``ids`` (how many
    they have) for every id of such a person. E-mails are compared without outer
    spaces, names without accents, both without case; null or empty values match nothing.
    """
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    mailed = customers.select("id", email.alias("email")).dropna().distinct()
    named = customers.where("data_nasc is not null").select("id", "data_nasc", folded_name("nome").alias("nome")).dropna().distinct()
    names = named.groupBy("data_nasc", "nome").agg(F.min("id").alias("id"))
    links = _same_key(mailed, "email").union(_same_key(named, "data_nasc", "nome")).union(similar_names(names))
    people = components(links).select(F.col("node").alias("id"), F.col("component").alias("pessoa"))
    return people.join(people.groupBy("pessoa").agg(F.count("*").alias("ids")), "pessoa").select("id", "pessoa", "ids")
