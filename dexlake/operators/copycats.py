"""Tokens whose name imitates that of an earlier token."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dexlake.functions.text import simple_lower

# Shorter names must be equal to be alike; longer ones may differ in one code point.
SHORTEST = 5


# Ship the function below with its jobs, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _compatible(names: pd.Series) -> pd.Series:
    from unicodedata import normalize

    return names.map(lambda name: None if name is None else normalize("NFKC", name))


def copycat_tokens(tokens: DataFrame) -> DataFrame:
    """Each token with an earlier one of a like name: ``mint, original_mint, same_name``.

    Names are compared in Unicode form NFKC, in lower case and without white
    space.  They are alike if equal, or if both have five code points or more
    and one edit of a code point turns one into the other.  The original is the
    earliest token of a like name, by creation and mint.

    Names that differ by one replaced code point agree without it, at the same
    position; where one was inserted, the longer name without it is the shorter
    one.  So each name is listed under what is left without each of its code
    points, and minima over these lists find the original: no pairs are formed.
    """
    form = F.regexp_replace(simple_lower(_compatible("name")), r"(?U)\s", "")
    named = tokens.select("mint", F.struct("created_at", "mint").alias("born"), form.alias("form")).where("form != ''")
    forms = named.groupBy("form").agg(F.min(F.struct("born", "form")).alias("first"))

    long = forms.where(F.char_length("form") >= SHORTEST)
    letters = F.char_length("form")

    def without_letter(i: Column) -> Column:
        rest = F.concat(F.substring("form", 1, i - 1), F.substring("form", i + 1, letters))
        return F.struct(i.alias("at"), F.md5(rest).alias("rest"))

    without = F.transform(F.sequence(F.lit(1), letters), without_letter)
    whole = F.array(F.struct(F.lit(0).alias("at"), F.md5("form").alias("rest")))
    listed = long.select("form", "first", F.explode(F.concat(whole, without)).alias("_l")).select("form", "first", "_l.*")
    is_whole = F.col("at") == 0
    rest = Window.partitionBy("rest")
    shorter = F.min(F.when(is_whole, F.col("first"))).over(rest)
    # The name itself sees all longer ones; a longer one sees it, and those with another code point in the same place.
    seen = F.when(is_whole, F.min("first").over(rest)).otherwise(
        F.least(shorter, F.min("first").over(Window.partitionBy("rest", "at")))
    )
    near = listed.withColumn("seen", seen).groupBy("form").agg(F.min("seen").alias("near"))
    originals = forms.join(near, "form", "left").select("form", F.least("first", "near").alias("original"))
    return named.join(originals, "form").where(F.col("original.born") < F.col("born")).select(
        "mint", F.col("original.born.mint").alias("original_mint"), (F.col("original.form") == F.col("form")).alias("same_name")
    )
