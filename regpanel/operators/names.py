"""Maker names that are probably misspellings of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regpanel import schema as S
from regpanel.functions import WHITE_SPACE

#: Characters of the pieces by which similar names are found.
GRAM = 3


def maker_name_matches(spellings: DataFrame, max_edit_pct: int = 10) -> DataFrame:
    """Pairs of names that at most ``max_edit_pct`` percent of the longer one's characters tell apart.

    ``spellings`` is the result of :func:`regpanel.operators.quality.maker_spellings`; all
    spellings of a name count as one, compared in lower case without white space. The name with
    the smaller volume is the suspect (``maker``), the other one ``likely_maker``.

    Names are compared only if they share one of their rarest pieces of three characters. An edit
    changes at most three pieces, so similar names have most pieces in common, and the rarest
    common one is among the first 3 * edits + 1 of both. Names with so few different pieces that
    this proves nothing also meet each other. Pieces that many names hold are hardly ever among
    the rarest, so no group of names is compared in all pairs for sharing a common word.
    """
    if not 0 <= max_edit_pct < 30:
        raise ValueError("max_edit_pct must be at least 0 and below 30")
    name = F.translate(F.lower(S.MAKER), WHITE_SPACE, "")
    names = spellings.where(F.col(S.MAKER) == F.col("main_maker")).select(S.MAKER, F.col("name_volume").alias("volume"), name.alias("name"))
    # edits allowed against the longest partner that this name can have
    edits = F.floor(F.length("name") * max_edit_pct / (100 - max_edit_pct) + F.lit(1e-9)).cast("int")
    names = names.withColumns({"needed": edits * GRAM + 1}).where("needed > 1")
    pieces = f"array_distinct(transform(sequence(1, greatest(length(name) - {GRAM - 1}, 1)), i -> substring(name, i, {GRAM})))"
    pieces = names.select("name", "needed", F.explode(F.expr(pieces)).alias("piece"))
    found = pieces.groupBy("piece").agg(F.count("*").alias("names"))
    rarest = F.array_sort(F.collect_list(F.struct("names", "piece")))
    keyed = pieces.join(found, "piece").groupBy("name", "needed").agg(rarest.alias("pieces"))
    few = F.when(F.size("pieces") < F.col("needed"), F.array(F.lit(""))).otherwise(F.expr("cast(array() AS array<string>)"))
    keys = F.concat(F.slice("pieces", F.lit(1), F.col("needed"))["piece"], few)
    keyed = keyed.select("name", F.explode(keys).alias("piece"))

    a, b = keyed.alias("a"), keyed.alias("b")
    longer = F.greatest(F.length("a.name"), F.length("b.name"))
    near = F.abs(F.length("a.name") - F.length("b.name")) * 100 <= longer * max_edit_pct
    pairs = a.join(b, (F.col("a.piece") == F.col("b.piece")) & (F.col("a.name") < F.col("b.name")) & near)
    pairs = pairs.select(F.col("a.name").alias("one"), F.col("b.name").alias("two")).distinct()
    distance = F.levenshtein("one", "two")
    longer = F.greatest(F.length("one"), F.length("two"))
    pairs = pairs.withColumn("distance", distance).where(F.col("distance") * 100 <= longer * max_edit_pct)

    own = lambda side: names.select(F.col("name").alias(side), F.struct("volume", S.MAKER).alias(f"of_{side}"))
    pairs = pairs.join(own("one"), "one").join(own("two"), "two")
    one, two = F.col("of_one"), F.col("of_two")
    suspect = (one["volume"] < two["volume"]) | ((one["volume"] == two["volume"]) & (one[S.MAKER] > two[S.MAKER]))
    pairs = pairs.select("distance", F.when(suspect, one).otherwise(two).alias("s"), F.when(suspect, two).otherwise(one).alias("l"))
    return pairs.select(
        F.col("s")[S.MAKER].alias(S.MAKER),
        F.col("l")[S.MAKER].alias("likely_maker"),
        "distance",
        F.col("s")["volume"].alias("volume"),
        F.col("l")["volume"].alias("likely_volume"),
    )
