"""Jobs that stop between any two moves of files, and are then run again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderstar.plans import corrections, merging
from orderstar.plans.model import SalesWarehouse
from orderstar.sources import readers, sinks


class Stopped(Exception):
    pass


def stopped_runs(monkeypatch, job, stops=range(99)):
    """Call ``job(stop, name)`` for each number of moves in ``stops``, until a run needs no
    more. ``stop`` does the work that it is given and interrupts it after so many moves."""
    real = sinks._move
    for allowed in stops:
        interrupted = []

        def stop(work):
            left = iter(range(allowed))

            def move(*args):
                if next(left, None) is None:
                    raise Stopped
                real(*args)

            monkeypatch.setattr(sinks, "_move", move)
            try:
                work()
            except Exception as exc:
                assert "Stopped" in repr(exc) or isinstance(exc, corrections.LandingError), exc
                interrupted.append(exc)
            finally:
                monkeypatch.setattr(sinks, "_move", real)

        job(stop, f"run{allowed}")
        if not interrupted:
            return allowed
    return None


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return merging.revision_lines(SalesWarehouse(spark, sf001)).cache()


def test_a_repeated_merge_loses_no_line(spark, lines, scratch, monkeypatch):
    first, later = lines.where("revision_number = 1"), lines.where("revision_number > 1")
    want = {tuple(r) for r in lines.groupBy(*merging.LINE_KEYS).agg(
        F.max("revision_number")).collect()}

    def merge(stop, run):
        folder = f"{scratch}/{run}"
        merging.store_fact(first, folder, buckets=2)
        stop(lambda: merging.merge_into(spark, folder, later, buckets=2))
        merged = merging.merge_into(spark, folder, later, buckets=2).select(
            *merging.LINE_KEYS, "revision_number").collect()
        assert len(merged) == len(want) and {tuple(r) for r in merged} == want

    assert stopped_runs(monkeypatch, merge) == 6  # two moves for each bucket and for the note


def test_a_repeated_correction_gives_the_whole_mart(spark, sf001, lines, scratch, monkeypatch):
    products = SalesWarehouse(spark, sf001).product_dim.cache()
    few = lines.where("sales_order_number LIKE '%7'")
    tables = ["fato_vendas", "analytics_sazonalidade", "analytics_curva_abc"]

    def stored(folder):
        return {t: sorted(readers.read_mart(spark, folder, t).drop("sale_key").collect(), key=str)
                for t in tables}

    def fresh(folder):
        corrections.publish_correctable(spark, few.where("revision_number = 1"), products, folder)
        return few.where("revision_number > 1 AND year = 2013")

    batch = fresh(f"{scratch}/want")
    corrections.apply_corrections(spark, f"{scratch}/want", batch)
    want = stored(f"{scratch}/want")

    def correct(stop, run):
        folder = f"{scratch}/{run}"
        fresh(folder)
        stop(lambda: corrections.apply_corrections(spark, folder, batch))
        corrections.apply_corrections(spark, folder, batch)
        assert stored(folder) == want

    # after the fact's first year was moved aside, and within the analytic tables
    assert stopped_runs(monkeypatch, correct, (2, 5)) is None


def test_a_table_is_whole_after_its_replacement_is_repeated(spark, scratch, monkeypatch):
    def replace(stop, run):
        folder = f"{scratch}/{run}"
        sinks.publish(spark.range(10), folder, "t")
        stop(lambda: sinks.publish(spark.range(25), folder, "t"))
        sinks.publish(spark.range(25), folder, "t")
        assert readers.read_table(spark, folder, "t").count() == 25

    assert stopped_runs(monkeypatch, replace) == 4


def test_emptied_partitions_leave_and_unfinished_ones_are_noticed(spark, scratch, monkeypatch):
    rows = spark.range(30).withColumn("part", F.col("id") % 3)
    sinks.publish(rows, scratch, "t", partition_by="part")

    def read():
        return sorted(r.id for r in readers.read_table(spark, scratch, "t").collect())

    def empty_two(stop, run):
        changed = rows.where("part = 1 AND id > 9")
        stop(lambda: sinks.replace_partitions(changed, scratch, "t", "part", [0, 1]))
        if run == "run2":
            with pytest.raises(sinks.UnfinishedReplacementError):
                sinks.replace_partitions(changed, scratch, "t", "part", [0, 1])
        sinks.finish_replacement(spark, scratch, "t")
        if run != "run0":  # nothing is planned before the first move
            assert read() == sorted(i for i in range(30) if i % 3 == 2 or i % 3 == 1 and i > 9)

    stopped_runs(monkeypatch, empty_two)
