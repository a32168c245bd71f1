"""Message-key jobs against brute-force DuckDB queries.

Message values hold invalid UTF-8, which DuckDB cannot decode with replacement,
so the expected side decodes with Python's replacing UTF-8 decoder.
"""

from collections import Counter

import duckdb
import pytest
from duckdb.sqltypes import BLOB, VARCHAR

from eventkit.plans import enrichment
from eventkit.sources.tables import table_path
from tests.compare import assert_same, rows, spark_rows

BASE = """
CREATE VIEW msgs AS
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp", utf8(value) AS key
  FROM message_records;
CREATE VIEW upd AS
  SELECT k[1] AS key, k[2] AS value, "timestamp", partition, "offset" FROM (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp",
           string_split(regexp_replace(utf8(value), ':+$', ''), ':') AS k
    FROM update_records) WHERE len(k) >= 2;
CREATE VIEW asof_rows AS
  SELECT m.partition, m."offset", m."timestamp", m.key,
         (SELECT u.value FROM upd u WHERE u.key = m.key AND u."timestamp" <= m."timestamp"
          ORDER BY u."timestamp" DESC, u.partition DESC, u."offset" DESC LIMIT 1) AS value
  FROM msgs m;
CREATE VIEW points AS
  SELECT 'record' AS measurement, epoch_ms("timestamp") AS time_ms,
         '(' || coalesce(key, 'null') || ',' || coalesce(value, 'null') || ')' AS value,
         row_number() OVER (ORDER BY "timestamp", partition, "offset") AS count
  FROM asof_rows;
"""

EXPECTED = {
    "decode_messages": 'SELECT partition, "offset", "timestamp", key FROM msgs',
    "lookup_enrichment": 'SELECT m.partition, m."offset", m.key, s.value FROM msgs m LEFT JOIN kv_snapshot s ON m.key = s.key',
    "lookup_misses": """SELECT key, count(*) AS n_messages, min("timestamp") AS first_seen FROM msgs
        WHERE key IS NOT NULL AND key NOT IN (SELECT key FROM kv_snapshot) GROUP BY key""",
    "message_key_counts": """SELECT key, count(*) AS n_messages, min("timestamp") AS first_seen,
        max("timestamp") AS last_seen FROM msgs GROUP BY key""",
    "changelog_enrichment": 'SELECT partition, "offset", key, value FROM asof_rows',
    "lookup_vs_asof_diff": """SELECT a.partition, a."offset", a.key, s.value AS store_value, a.value AS asof_value
        FROM asof_rows a LEFT JOIN kv_snapshot s ON a.key = s.key WHERE s.value IS DISTINCT FROM a.value""",
    "changelog_points": "SELECT measurement, time_ms, value, count FROM points",
    "points_per_minute": """SELECT to_timestamp((time_ms // 60000) * 60) AS minute, count(*) AS n_points,
        count(*) FILTER (WHERE value LIKE '%,null)') AS n_missing, max(count) AS last_count
        FROM points GROUP BY 1""",
    "running_count": 'SELECT partition, "offset", row_number() OVER (ORDER BY "timestamp", partition, "offset") AS count FROM msgs',
    "enrichment_staleness": """WITH a AS (
          SELECT m.key, m."timestamp",
                 (SELECT u."timestamp" FROM upd u WHERE u.key = m.key AND u."timestamp" <= m."timestamp"
                  ORDER BY u."timestamp" DESC, u.partition DESC, u."offset" DESC LIMIT 1) AS updated_at
          FROM msgs m)
        SELECT key, to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour, count(*) AS n_messages,
               count(*) FILTER (WHERE updated_at IS NULL) AS n_without_value,
               avg(trunc((epoch_us("timestamp") - epoch_us(updated_at)) / 1000)) AS avg_age_ms,
               max(trunc((epoch_us("timestamp") - epoch_us(updated_at)) / 1000))::BIGINT AS max_age_ms
        FROM a GROUP BY 1, 2""",
}


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.create_function(
        "utf8", lambda b: b.decode("utf-8", "replace"), [BLOB], VARCHAR, null_handling="default"
    )
    for t in ["message_records", "update_records", "kv_snapshot"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(str(folder), t)}')")
    for stmt in BASE.split(";"):
        if stmt.strip():
            con.execute(stmt)
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_dir):
    folder = data_dir / request.param
    return request.param, folder, duck(folder)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_message_job(spark, case, name):
    sf, folder, con = case
    expected = rows(con.sql(EXPECTED[name]).to_arrow_table())
    actual = spark_rows(getattr(enrichment, name)(spark, str(folder)))
    assert_same(actual, expected, f"{name}@{sf}")


def test_uppercase_uses_full_case_mapping(spark, case):
    sf, folder, con = case
    keys = con.sql('SELECT partition, "offset", key FROM msgs').fetchall()
    expected = Counter((p, o, None if k is None else k.upper()) for p, o, k in keys)
    actual = spark_rows(enrichment.uppercase_messages(spark, str(folder)))
    assert_same(actual, expected, f"uppercase@{sf}")


def test_hot_keys_bounds(spark, case):
    sf, folder, con = case
    counts = dict(con.sql("SELECT key, count(*) FROM msgs WHERE key IS NOT NULL GROUP BY key").fetchall())
    total = sum(counts.values())
    got = {k: s for k, s in enrichment.hot_keys_approx(spark, str(folder)).collect()}
    for k, n in counts.items():
        f = n / total
        if f >= 0.01:
            assert k in got and abs(got[k] - f) <= 0.001
        if f < 0.009:
            assert k not in got


def test_distinct_keys_daily_within_bound(spark, case):
    sf, folder, con = case
    exact = dict(
        con.sql(
            "SELECT CAST(timezone('UTC', \"timestamp\") AS DATE), count(DISTINCT key) FROM msgs GROUP BY 1"
        ).fetchall()
    )
    got = dict(enrichment.distinct_keys_daily_approx(spark, str(folder)).collect())
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)
