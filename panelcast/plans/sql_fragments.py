"""Pieces of DuckDB SQL that state the jobs' results independently of Spark.

The jobs' modules assemble these into one statement per job (constants named ``<JOB>_SQL``); the
tests run them in DuckDB over the same Parquet tables, registered as views under their names, and
compare the rows with the Spark result.
"""

CLEAN = """clean AS (
  SELECT DISTINCT ON (id) id, date, country, store, product,
         CASE WHEN isnan(num_sold) THEN NULL ELSE num_sold END AS num_sold
  FROM sales_history
  WHERE country IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL)"""
"""Clean history: keyed rows, each id once, NaN read as NULL."""

HORIZON = """horizon AS (
  SELECT * FROM sales_horizon WHERE country IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL)"""

ORIGIN = "(SELECT min(date) FROM clean)"

WEEKDAY_CODE = """CASE dayname({d}) WHEN 'Friday' THEN 0 WHEN 'Monday' THEN 1 WHEN 'Saturday' THEN 2
  WHEN 'Sunday' THEN 3 WHEN 'Thursday' THEN 4 WHEN 'Tuesday' THEN 5 WHEN 'Wednesday' THEN 6 END"""


def weekday_code(d: str) -> str:
    return WEEKDAY_CODE.format(d=d)


def time_features(d: str, origin: str = ORIGIN) -> str:
    """The twelve time features of date expression ``d``, from ``origin``."""
    t = f"CAST(({d} - {origin}) AS BIGINT)"
    phase = f"((({t}) % 7) + 7) % 7"
    r = f"(CAST(dayofyear({d}) - 1 AS DOUBLE) / dayofyear(make_date(year({d}), 12, 31)))"
    cols = ["1.0::DOUBLE AS const", f"CAST({t} + 1 AS DOUBLE) AS trend"]
    cols += [f"CASE WHEN {phase} = {j - 1} THEN 1.0 ELSE 0.0 END AS s_{j}" for j in range(2, 8)]
    for k in (1, 2):
        cols += [f"sin(2 * pi() * {k} * {r}) AS sin_{k}", f"cos(2 * pi() * {k} * {r}) AS cos_{k}"]
    return ",\n  ".join(cols)


def calendar(d: str) -> str:
    """dayofweek_encoded, month, day_of_year and is_weekend of date expression ``d``."""
    return (f"CAST({weekday_code(d)} AS INTEGER) AS dayofweek_encoded, CAST(month({d}) AS INTEGER) AS month, "
            f"CAST(dayofyear({d}) AS INTEGER) AS day_of_year, "
            f"CAST(CASE WHEN isodow({d}) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend")


HOLIDAY_CALENDAR = """rules AS (SELECT DISTINCT ON (rule_id) * FROM holiday_rules),
years AS (
  SELECT CAST(range AS INTEGER) AS y FROM range(
    (SELECT year(min(date)) FROM clean), (SELECT year(max(date)) FROM horizon) + 1)),
easter AS (
  SELECT y, make_date(y, CAST((h + l - 7 * m + 114) // 31 AS INTEGER),
                      CAST(((h + l - 7 * m + 114) % 31) + 1 AS INTEGER)) AS sunday
  FROM (SELECT y, a, h, l, (a + 11 * h + 22 * l) // 451 AS m
        FROM (SELECT y, a, h, (32 + 2 * e + 2 * i - h - k) % 7 AS l
              FROM (SELECT y, a, e, i, k, (19 * a + b - d - g + 15) % 30 AS h
                    FROM (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c, (y // 100) // 4 AS d,
                                 (y // 100) % 4 AS e, ((y // 100) - ((y // 100) + 8) // 25 + 1) // 3 AS g,
                                 (y % 100) // 4 AS i, (y % 100) % 4 AS k
                          FROM years))))),
dated AS (
  SELECT r.country, r.name,
    CASE r.kind
      WHEN 'fixed' THEN try_cast(printf('%04d-%02d-%02d', y.y, r.month, r.day) AS DATE)
      WHEN 'nth_weekday' THEN
        CASE WHEN r.nth = -1 THEN last_day(make_date(y.y, r.month, 1))
                                  - CAST(((isodow(last_day(make_date(y.y, r.month, 1))) - r.weekday) % 7 + 7) % 7 AS INTEGER)
             ELSE make_date(y.y, r.month, 1)
                  + CAST(((r.weekday - isodow(make_date(y.y, r.month, 1))) % 7 + 7) % 7 AS INTEGER)
                  + 7 * (r.nth - 1) END
      WHEN 'easter' THEN e.sunday + r.offset_days
    END AS date
  FROM rules r JOIN years y ON TRUE JOIN easter e ON e.y = y.y
  WHERE (r.kind = 'fixed' AND r.month BETWEEN 1 AND 12 AND r.day BETWEEN 1 AND 31)
     OR (r.kind = 'nth_weekday' AND r.month BETWEEN 1 AND 12 AND r.weekday BETWEEN 1 AND 7
         AND (r.nth BETWEEN 1 AND 4 OR r.nth = -1))
     OR (r.kind = 'easter' AND r.offset_days IS NOT NULL)
  UNION ALL
  SELECT country, name, date FROM rules
  WHERE kind = 'explicit' AND date IS NOT NULL
    AND year(date) BETWEEN (SELECT min(y) FROM years) AND (SELECT max(y) FROM years)),
holiday_calendar AS (SELECT DISTINCT country, date, name FROM dated WHERE date IS NOT NULL),
holiday_days AS (SELECT DISTINCT country, date FROM holiday_calendar)"""
"""The holiday calendar over the first history year to the last horizon year (needs ``clean`` and ``horizon``)."""


def with_clause(*parts: str) -> str:
    return "WITH " + ",\n".join(parts)


FORECAST_INPUT_COLUMNS = ["dayofweek_encoded", "month", "day_of_year", "is_weekend", "is_holiday",
                          "const", "trend", "s_2", "s_3", "s_4", "s_5", "s_6", "s_7",
                          "sin_1", "cos_1", "sin_2", "cos_2", "target_mean_enc"]


def forecast_inputs(rows: str) -> str:
    """SELECT of the 18 forecast inputs for a CTE ``rows`` with date and keys (needs ``enc`` and ``holiday_days``)."""
    return f"""SELECT r.*, {calendar('r.date')},
  CAST(CASE WHEN hd.country IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday,
  {time_features('r.date')},
  enc.target_mean_enc
FROM {rows} r
LEFT JOIN holiday_days hd ON hd.country = r.country AND hd.date = r.date
LEFT JOIN enc ON enc.country = r.country AND enc.store = r.store AND enc.product = r.product"""


ENCODING = """enc AS (SELECT country, store, product, avg(num_sold) AS target_mean_enc
  FROM clean GROUP BY country, store, product)"""

ORDINAL = """ordered AS (
  SELECT *, row_number() OVER (ORDER BY date, country, store, product) - 1 AS ordinal
  FROM clean),
n_rows AS (SELECT count(*) AS n FROM clean),
split AS (
  SELECT o.*, CASE WHEN o.ordinal >= n.n - CAST(ceil(0.25 * n.n) AS BIGINT) THEN 'valid' ELSE 'train' END AS split
  FROM ordered o, n_rows n)"""
"""Panel ordinal and the chronological split (needs ``clean``)."""

REQUESTS = """checked AS (
  SELECT request_id, received_at, body,
    CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
         WHEN coalesce(json_type(body, '$.date'), 'NULL') = 'NULL' OR coalesce(json_type(body, '$.country'), 'NULL') = 'NULL'
           OR coalesce(json_type(body, '$.store'), 'NULL') = 'NULL' OR coalesce(json_type(body, '$.product'), 'NULL') = 'NULL'
           THEN 'missing_field'
         WHEN json_type(body, '$.date') <> 'VARCHAR' OR json_type(body, '$.country') <> 'VARCHAR'
           OR json_type(body, '$.store') <> 'VARCHAR' OR json_type(body, '$.product') <> 'VARCHAR'
           THEN 'wrong_type'
         WHEN NOT regexp_full_match(json_extract_string(body, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR try_strptime(json_extract_string(body, '$.date'), '%Y-%m-%d') IS NULL THEN 'bad_date'
    END AS error
  FROM request_log),
parsed AS (
  SELECT request_id, received_at, body, error,
    CASE WHEN error IS NULL THEN CAST(try_strptime(json_extract_string(body, '$.date'), '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN error IS NULL THEN json_extract_string(body, '$.country') END AS country,
    CASE WHEN error IS NULL THEN json_extract_string(body, '$.store') END AS store,
    CASE WHEN error IS NULL THEN json_extract_string(body, '$.product') END AS product
  FROM checked)"""
"""Validated requests with their typed fields (needs nothing else)."""
