"""Expected-result SQL (DuckDB dialect) for FX, upkeep and load-chain jobs."""

from ledgerloom.plans.postings_sql import VALID, bus_dt_sql

RATE_DT = bus_dt_sql("rate_date")

_PUBLISHED = f"""
pub AS (SELECT *, {RATE_DT} AS rate_dt FROM fx_rates WHERE rate IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY base_ccy, quote_ccy, {RATE_DT}
                                   ORDER BY published_ts DESC, rate_id DESC) = 1)
"""

FX_RATE_LOAD_SQL = "WITH " + _PUBLISHED + """
SELECT base_ccy, quote_ccy, rate_dt, CAST(epoch(rate_dt) AS BIGINT) AS rate_epoch, rate, published_ts,
       CAST(100 AS BIGINT) AS batch_id FROM pub
"""

FX_RATE_CARRY_FORWARD_SQL = "WITH " + _PUBLISHED + """,
p AS (SELECT * FROM pub WHERE rate_dt IS NOT NULL),
span AS (SELECT base_ccy, quote_ccy, min(rate_dt) AS lo, max(rate_dt) AS hi FROM p GROUP BY 1, 2),
days AS (SELECT base_ccy, quote_ccy, CAST(d AS DATE) AS rate_dt
         FROM span, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
         WHERE isodow(d) <= 5)
SELECT d.base_ccy, d.quote_ccy, d.rate_dt,
       (SELECT arg_max(rate, rate_dt) FROM p WHERE p.base_ccy = d.base_ccy AND p.quote_ccy = d.quote_ccy
          AND p.rate_dt <= d.rate_dt) AS rate,
       (SELECT max(rate_dt) FROM p WHERE p.base_ccy = d.base_ccy AND p.quote_ccy = d.quote_ccy
          AND p.rate_dt <= d.rate_dt) < d.rate_dt AS carried
FROM days d
"""

USD_DAILY_TOTALS_SQL = VALID + ", " + _PUBLISHED + """,
usd AS (SELECT base_ccy AS ccy, rate_dt, rate FROM pub WHERE quote_ccy = 'USD' AND rate_dt IS NOT NULL),
tx AS (SELECT v.bus_dt, v.ccy, v.amount_cents,
              CASE WHEN v.ccy = 'USD' THEN 1.0 ELSE
                (SELECT arg_max(rate, rate_dt) FROM usd WHERE usd.ccy = v.ccy AND usd.rate_dt <= v.bus_dt) END AS r
       FROM v WHERE v.amount_cents IS NOT NULL AND v.ccy IS NOT NULL)
SELECT bus_dt, count(*) AS n_txn, count(*) FILTER (WHERE r IS NULL) AS n_unconverted,
       sum(amount_cents * r / 100) AS usd_total
FROM tx GROUP BY bus_dt
"""

LANDING_RETENTION_CLEANUP_SQL = """
SELECT path, modification_time,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-15 00:00:00+00') - epoch_us(modification_time)) / 86400000000) AS BIGINT) AS age_days
FROM landing_files
WHERE is_dir AND regexp_full_match(path, '/landing/[^/]+/[^/]+/[^/]+')
  AND floor((epoch_us(TIMESTAMPTZ '2026-04-15 00:00:00+00') - epoch_us(modification_time)) / 86400000000) > 30
"""

AVRO_SCHEMA_INVENTORY_SQL = """
SELECT avro_schema AS schema_json, count(*) AS n_files, list_sort(list(path)) AS paths
FROM landing_files WHERE NOT is_dir AND ends_with(path, '.avro') GROUP BY avro_schema
"""
