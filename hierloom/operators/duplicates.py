"""Ids that probably mean the same employee."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hierloom.operators.lineage import materialise

# Most ids sharing a change that are compared two by two.
COMPARED_IN_PAIRS = 100


def _plain(text: str) -> Column:
    return F.upper(F.trim(text))


def _comparable(text: str) -> Column:
    """``_plain`` text that is never NULL: '' stands for NULL, other texts follow a mark."""
    return F.coalesce(F.concat(F.lit("="), _plain(text)), F.lit("")).alias(text)


def _same_key(text: Column) -> Column:
    """The key that ids share if they are equal."""
    return F.array(F.struct(F.lit(-1).alias("place"), text.alias("rest"), F.lit(False).alias("longer")))


def _near_keys(text: Column) -> Column:
    """Keys of which two different ids share exactly one if they are one character apart, and else none.

    If a character is replaced, the ids agree in its place and in all the rest.  If one
    is added, the shorter id is what the longer one leaves without it (place 0).
    """
    def without(i: Column) -> Column:
        return F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))

    places = F.sequence(F.lit(1), F.length(text))
    replaced = F.transform(places, lambda i: F.struct(i.alias("place"), without(i).alias("rest"), F.lit(False).alias("longer")))
    added = F.transform(F.array_distinct(F.transform(places, without)),
                        lambda rest: F.struct(F.lit(0).alias("place"), rest.alias("rest"), F.lit(True).alias("longer")))
    itself = F.array(F.struct(F.lit(0).alias("place"), text.alias("rest"), F.lit(False).alias("longer")))
    return F.concat(replaced, added, itself)


def _near_pairs(sharing: DataFrame, change: list[str], in_pairs: int) -> DataFrame:
    """(emp, other_emp, day) for every change in ``sharing`` that two ids share which are equal or one character apart.

    Few ids that share a change are compared two by two.  Where ``people``, their number, is
    above ``in_pairs``, they meet by the id without one character instead, so the rows grow
    with the number of ids and not with its square.
    """
    pair = [F.col("a.emp").alias("emp"), F.col("b.emp").alias("other_emp"), F.col("a.day").alias("day")]

    def met(rows: DataFrame, *where: Column) -> DataFrame:
        same_change = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in change]
        return rows.alias("a").join(rows.alias("b"), [*same_change, F.col("a.emp") < F.col("b.emp"), *where]).select(*pair)

    few = met(sharing.where(F.col("people") <= in_pairs), F.levenshtein(F.col("a.plain"), F.col("b.plain"), 1) >= 0)
    keyed = sharing.where(F.col("people") > in_pairs).select(
        "emp", *change, "plain", F.explode(F.concat(_same_key(F.col("plain")), _near_keys(F.col("plain")))).alias("key")).select("*", "key.*")
    many = met(
        keyed, F.col("a.place") == F.col("b.place"), F.col("a.rest") == F.col("b.rest"),
        (F.col("a.place") != 0) | (F.col("a.longer") != F.col("b.longer")),
        (F.col("a.place") == -1) | (F.col("a.plain") != F.col("b.plain")))
    return few.unionByName(many)


def probable_duplicate_employees(history: DataFrame, events: DataFrame, least_similarity: float = 0.5,
                                 in_pairs: int = COMPARED_IN_PAIRS) -> DataFrame:
    """(emp, other_emp, shared_changes, similarity) of ids that differ by case, blanks or one character.

    A change is a day with the grade and supervisor from then on.  ``similarity`` is the
    share of the shorter record's changes that both ids have; a day on which both begin
    doesn't count as shared, since colleagues often join together.  Ids that differ by one
    character are listed from ``least_similarity`` on, those that differ by case or blanks always.

    Near ids are only sought among those that share a change, not among all that look alike.
    """
    rows = history.select("emp", F.col("rpt_st_dt").alias("day"), "grade", "suprvsr").unionByName(
        events.select("emp", F.col("effective_dt").alias("day"), "grade", "suprvsr")).where(F.trim("emp") != "")
    changes = materialise(rows.select("emp", "day", _comparable("grade"), _comparable("suprvsr")).distinct())
    people = materialise(changes.groupBy("emp").agg(F.count("day").alias("changes"), F.min("day").alias("first")))

    # The hash finds the few shared changes cheaply; pairs are then matched by the change itself.
    change = ["hash", "day", "grade", "suprvsr"]
    dated = changes.where(F.col("day").isNotNull()).withColumn("hash", F.xxhash64(*change[1:]))
    shared = dated.groupBy("hash").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") > 1)
    sharing = materialise(dated.join(shared, "hash").select("emp", *change, "people", _plain("emp").alias("plain")))

    spelled = people.select("emp", _plain("emp").alias("plain"))
    equal = spelled.alias("a").join(spelled.alias("b"), [F.col("a.plain") == F.col("b.plain"), F.col("a.emp") < F.col("b.emp")]).select(
        F.col("a.emp").alias("emp"), F.col("b.emp").alias("other_emp"), F.lit(None).cast("date").alias("day"))
    pairs = _near_pairs(sharing, change, in_pairs).unionByName(equal)
    other = people.select(F.col("emp").alias("other_emp"), F.col("changes").alias("_changes"), F.col("first").alias("_first"))
    counts = F.count_if((F.col("day") != F.col("first")) | (F.col("day") != F.col("_first")))
    rated = pairs.join(people, "emp").join(other, "other_emp").groupBy("emp", "other_emp", F.least("changes", "_changes").alias("_fewer")).agg(
        counts.alias("shared_changes"))
    similarity = F.when(F.col("_fewer") > 0, F.col("shared_changes") / F.col("_fewer")).otherwise(0.0)
    return rated.select("emp", "other_emp", "shared_changes", similarity.alias("similarity")).where(
        (_plain("emp") == _plain("other_emp")) | (F.col("similarity") >= least_similarity))
