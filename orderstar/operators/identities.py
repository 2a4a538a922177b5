"""Records that likely belong to the same person despite typing errors.

Comparing every record with every other is out of the question, and a birth date alone
makes blocks that grow with the table. Names at most two edits apart keep most of
their letter pairs: of the six rarest pairs of each, two are common. So records meet
only where they share two such letter pairs and all but one digit of the birth date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.operators.components import linked_groups
from orderstar.sources.storage import cut_lineage

MAX_EDITS = 2
_DIGITS = 8
_SHORT = 6  # names up to this length may have no two letter pairs left in common
_RAREST = 3 * MAX_EDITS


def _letter_pairs(name: Column) -> Column:
    """All pairs of neighbouring characters; a repeated one is numbered, so that it counts
    as often as it occurs."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) - 1),
                        lambda i: F.substring(name, i, F.lit(2)))
    return F.transform(pairs, lambda pair, i: F.concat(
        pair, F.size(F.filter(F.slice(pairs, 1, i + 1), lambda p: p == pair)).cast("string")))


def _shortened(name: Column) -> Column:
    """``name`` with up to two characters left out, in every way."""
    def without_one(text: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
        return F.transform(places, lambda i: F.concat(
            F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    once = without_one(name)
    return F.array_distinct(F.concat(F.array(name), once,
                                     F.flatten(F.transform(once, without_one))))


def _blocks(people: DataFrame) -> DataFrame:
    """``people`` (node, name, birth_date) with the keys of the blocks that they meet in."""
    long = people.where(F.length("name") > 1).select(
        "node", F.explode(_letter_pairs(F.col("name"))).alias("pair"))
    common = long.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    rarest = long.join(common, "pair").groupBy("node").agg(F.slice(F.sort_array(
        F.collect_list(F.struct("n", "pair"))), 1, _RAREST)["pair"].alias("rarest"))
    twos = F.flatten(F.transform("rarest", lambda a, i: F.transform(
        F.slice("rarest", i + 2, _RAREST), lambda b: F.concat(a, F.lit("+"), b))))
    shortened = F.transform(_shortened(F.col("name")), lambda s: F.concat(F.lit("-"), s))
    names = F.when(F.length("name") <= _SHORT, F.concat(
        F.coalesce(twos, F.array().cast("array<string>")), shortened)).otherwise(twos)
    digits = F.date_format("birth_date", "yyyyMMdd")
    dates = F.transform(F.sequence(F.lit(1), F.lit(_DIGITS)),
                        lambda i: F.overlay(digits, F.lit("*"), i))
    person = ["node", "name", "birth_date"]
    return (people.join(rarest, "node", "left")
            .select(*person, dates.alias("dates"), F.explode(names).alias("part"))
            .select(*person, "part", F.posexplode("dates").alias("digit", "date"))
            .select(*person, "digit", F.xxhash64("part", "date").alias("block")))


def _links(people: DataFrame) -> DataFrame:
    """(a, b): pairs of ``people`` (node, name, birth_date) that are near enough to be one."""
    # a person has over a hundred blocks, so a small table of people is no small table here:
    # the join is kept from collecting the blocks of all in one place
    blocks = _blocks(people).hint("merge")
    a, b = blocks.alias("a"), blocks.alias("b")
    # equal dates meet for every digit left out, which once is enough for
    near = ((F.col("a.node") < F.col("b.node"))
            & ((F.col("a.birth_date") != F.col("b.birth_date")) | (F.col("a.digit") == 0))
            & (F.levenshtein("a.name", "b.name", MAX_EDITS) >= 0))
    return a.join(b, (F.col("a.block") == F.col("b.block"))
                  & (F.col("a.digit") == F.col("b.digit")) & near).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def same_people(records: DataFrame, key: str) -> DataFrame:
    """``records`` (with ``key``, name and birth_date) with the person that each belongs to.

    Two records are linked if their birth dates differ in at most one digit and their
    names by at most two inserted, deleted or replaced characters; links join people
    through others. Adds person_key, the smallest ``key`` of a person, and
    person_records, the number of its records. A record without a name or birth
    date is a person of its own. Equal records are compared only once.
    """
    known = F.col("name").isNotNull() & F.col("birth_date").isNotNull()
    people = cut_lineage(records.where(known).groupBy("name", "birth_date").agg(
        F.min(key).alias("least"), F.count(F.lit(1)).alias("n"))
        .withColumn("node", F.monotonically_increasing_id()))
    grouped = people.join(linked_groups(_links(people)), "node", "left").withColumn(
        "label", F.coalesce("label", "node"))
    persons = grouped.groupBy("label").agg(F.min("least").alias("person_key"),
                                           F.sum("n").alias("person_records"))
    named = grouped.join(persons, "label").select("name", "birth_date", "person_key",
                                                  "person_records")
    return records.join(named, ["name", "birth_date"], "left").select(
        *records.columns, F.coalesce("person_key", key).alias("person_key"),
        F.coalesce("person_records", F.lit(1)).cast("long").alias("person_records"))
