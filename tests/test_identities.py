"""Records of the same person, against a comparison of every pair."""

from __future__ import annotations

import datetime as dt
import random

from orderstar.operators import components, identities


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_people(records: list[tuple]) -> dict[int, tuple[int, int]]:
    group = {r[0]: r[0] for r in records}
    for i, (a, name_a, date_a) in enumerate(records):
        for b, name_b, date_b in records[:i]:
            if None in (name_a, name_b, date_a, date_b) or group[a] == group[b]:
                continue
            digits = sum(x != y for x, y in zip(str(date_a), str(date_b)))
            if digits <= 1 and edits(name_a, name_b) <= 2:
                old, new = sorted((group[a], group[b]))[::-1]
                group = {k: new if g == old else g for k, g in group.items()}
    sizes = list(group.values())
    return {k: (g, sizes.count(g)) for k, g in group.items()}


def test_people_equal_a_comparison_of_every_pair(spark):
    rng = random.Random(5)

    def misspelt(name: str) -> str:
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "é", "x", name[at:at + 1] * 2]) + name[
                at + rng.randrange(2):]
        return name

    names = ["ana li", "maría garcía", "aaaaaaa", "jo", "", "christopher wong", "abababab", "bo xu"]
    # most of these made-up people share a birth date, like a default value
    dates = [dt.date(1980, 1, 1)] * 6 + [dt.date(1980, 1, 11), dt.date(1981, 1, 1),
                                         dt.date(1991, 1, 1), dt.date(1980, 11, 1)]
    records = [(i, misspelt(rng.choice(names)), rng.choice(dates)) for i in range(250)]
    records += [(900, None, dates[0]), (901, "ana li", None), (902, "ana li", None)]
    table = spark.createDataFrame(records, "id int, name string, birth_date date")
    found = identities.same_people(table.repartition(5), "id").collect()
    assert {r.id: (r.person_key, r.person_records) for r in found} == plain_people(records)
    assert identities.same_people(table.limit(0), "id").count() == 0


def test_groups_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(50, 90)] + [(5, 5), (2, 1)]
    found = components.linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.label for r in found} == (
        {i: 10 for i in range(10, 41)} | {i: 50 for i in [*range(50, 90), 99]} | {5: 5, 1: 1, 2: 1})


def test_blocks_of_people_are_never_broadcast(spark):
    people = spark.createDataFrame([(1, "anna berg", "1980-01-02"), (2, "ana berg", "1980-01-02")],
                                   "node long, name string, birth_date string")
    links = identities._links(people.withColumn("birth_date", people.birth_date.cast("date")))
    assert [tuple(r) for r in links.collect()] == [(1, 2)]
    plan = links._jdf.queryExecution().executedPlan().toString()
    joins = [x for x in plan.splitlines() if "Join" in x and "levenshtein" in x]
    assert joins and all("SortMergeJoin" in x for x in joins), joins
