"""Every job with an oracle SQL returns exactly what DuckDB returns for it."""

from pathlib import Path

import duckdb
import pytest

from eventkit.plans import activity, enrichment, rides, shapes
from eventkit.sources.tables import table_path
from tests.compare import assert_same, rows, spark_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "eventkit" / "plans" / "sql"
TABLES = ["ride_events", "message_records", "update_records", "kv_snapshot", "shapes", "events"]
JOBS = {
    name: getattr(module, name)
    for module in (activity, rides, shapes, enrichment)
    for name in dir(module)
    if (SQL_DIR / f"{name}.sql").exists()
}


def duck(folder: Path):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(str(folder), t)}')")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_oracle(spark, data_dir, sf, name):
    folder = data_dir / sf
    expected = rows(duck(folder).sql((SQL_DIR / f"{name}.sql").read_text()).to_arrow_table())
    actual = spark_rows(JOBS[name](spark, str(folder)))
    assert_same(actual, expected, f"{name}@{sf}")


def test_every_oracle_has_a_job():
    assert sorted(p.stem for p in SQL_DIR.glob("*.sql")) == sorted(JOBS)
