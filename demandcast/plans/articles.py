"""Which names of a product id mean the same article, and which an id reused for another one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from demandcast.operators.components import connected_components
from demandcast.runtime import cut_lineage


@F.pandas_udf(StringType())
def name_form(names: pd.Series) -> pd.Series:
    """A name in lower case and composed Unicode, its words joined by single spaces."""
    return names.map(lambda name: name and " ".join(unicodedata.normalize("NFC", name.lower()).split()))


def name_forms(lines: DataFrame) -> DataFrame:
    """Every stored spelling of every product id with its form, its lines, and its first and last day."""
    day = F.to_date("CreateDate")
    return (lines.where("NameProduct IS NOT NULL").groupBy("IdProduct", "NameProduct")
            .agg(F.count("*").alias("n_lines"), F.min(day).alias("first_sale"), F.max(day).alias("last_sale"))
            .withColumn("form", name_form("NameProduct")).where("form != ''"))


def _included(sets: DataFrame) -> DataFrame:
    """Pairs of word sets of one product where the first lies within the second.

    A set is only compared with those that hold its rarest word, so names
    that merely share a common word never meet.
    """
    words = sets.select("IdProduct", "node", "words", F.explode("words").alias("word"))
    counts = words.groupBy("IdProduct", "word").agg(F.count("*").alias("n"))
    rarest = (words.join(counts, ["IdProduct", "word"]).groupBy("IdProduct", "node")
              .agg(F.min_by("word", F.struct("n", "word")).alias("word"), F.first("words").alias("own")))
    return (rarest.withColumnRenamed("node", "part").join(words, ["IdProduct", "word"])
            .where((F.size("own") < F.size("words")) & (F.size(F.array_except("own", "words")) == 0))
            .select("part", "node"))


def product_articles(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per product id and article, the article of every stored spelling).

    Two names mean one article if all words of one occur in the other, or if
    further names of the id link them. An id with several articles was
    reused. Lines without a name, or with a blank one, are left out.
    """
    spellings = cut_lineage(name_forms(lines).withColumn("words", F.array_sort(F.array_distinct(F.split("form", " ")))))
    sets = cut_lineage(spellings.select("IdProduct", "words").distinct()
                       .withColumn("node", F.monotonically_increasing_id()))
    linked = connected_components(_included(sets))
    articles = sets.join(linked, "node", "left").select(
        "IdProduct", "words", F.coalesce("component", "node").alias("article"))
    forms = cut_lineage(spellings.join(articles, ["IdProduct", "words"]).drop("words"))
    names = (forms.groupBy("IdProduct", "article", "form").agg(F.sum("n_lines").alias("n"))
             .groupBy("IdProduct", "article")
             .agg(F.min_by("form", F.struct(-F.col("n"), F.col("form"))).alias("Article_Name"),
                  F.count("*").alias("n_forms")))
    reuse = names.groupBy("IdProduct").agg((F.count("*") > 1).alias("reused"))
    dates = forms.groupBy("IdProduct", "article").agg(
        F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"))
    table = (names.join(dates, ["IdProduct", "article"]).join(reuse, "IdProduct")
             .select("IdProduct", "Article_Name", "n_forms", "first_sale", "last_sale", "reused"))
    spelled = forms.join(names, ["IdProduct", "article"]).select("IdProduct", "NameProduct", "Article_Name")
    return table, spelled
