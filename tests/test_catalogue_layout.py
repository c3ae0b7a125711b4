"""How the stored catalogue lies on disk: folders must not grow in number with finished batches. All rows are made up."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from catalogue_rows import catalogue, day, row
from threadloom import jobs, schemas
from threadloom.operators import catalogue as C


@pytest.fixture
def stored(spark):
    """Forty batches over two days and one row without a time."""
    rows = [(*row(f"p{n}", day(n % 2), f"r{n}", n)[:-1], n) for n in range(40)]
    return catalogue(spark, [*rows, row("undated"), rows[0]])


def folders(path) -> int:
    return len({x.parent for x in Path(str(path).removeprefix("file:")).rglob("*.parquet")})


def held(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_retention_keeps_rows_and_batch_ids_in_one_folder_a_day(spark, stored, tmp_path):
    target = str(tmp_path / "retained")
    C.apply_retention(stored, target, F.lit(day(30)))
    assert held(C.read(spark, target)) == held(stored)
    assert folders(target) == 3


def test_append_copies_finished_batches_by_day(spark, stored, tmp_path, monkeypatch):
    stored.write.parquet(str(tmp_path / "catalogue.parquet"))
    spark.createDataFrame([], schemas.RESPONSES).write.parquet(str(tmp_path / "responses.parquet"))
    monkeypatch.setattr(jobs, "run_folder", lambda _, name: str(tmp_path / f"run-{name}"))
    got = {x["ingest_date"]: tuple(x)[1:] for x in jobs.catalogue_append(spark, str(tmp_path)).collect()}
    assert got == {day(0).date(): (21, 0, 21), day(1).date(): (20, 0, 20), None: (1, 0, 1)}
    assert folders(tmp_path / "run-catalogue") == 3


def test_a_batch_is_ingested_beside_finished_ones(spark, stored, tmp_path, monkeypatch):
    for name, rows in (("catalogue", stored), ("responses", spark.createDataFrame([], schemas.RESPONSES)), ("pending", spark.createDataFrame([], schemas.PENDING))):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    monkeypatch.setattr(jobs, "run_folder", lambda _, name: str(tmp_path / f"run-{name}"))
    assert {x["step"]: x["rows"] for x in jobs.ingest_batch(spark, str(tmp_path)).collect()}["catalogue_rows"] == 0
    assert folders(tmp_path / "run-ingest" / "catalogue") == 3
