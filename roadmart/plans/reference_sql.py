"""Reference SQL (DuckDB dialect) for the warehouse jobs.

Each constant is a complete query over the raw tables registered as views
under their own names (crash_sheet, fatality_sheet, population_cells,
dwelling_lines). It restates what a job returns in plain SQL, row by row, and
serves as an independent check of the Spark plans in the tests. The
statements assume the usual inputs, in which only the notes column is empty.
"""

from __future__ import annotations

SENTINELS = "('Unknown', 'nan', '-9')"
WEEKDAYS = "('Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday')"
WEEKEND = "('Saturday', 'Sunday')"
VEHICLE = ("bus_involvement", "heavy_rigid_truck_involvement", "articulated_truck_involvement")


def _s(c: str, inner: str | None = None) -> str:
    inner = inner or c
    return f"CASE WHEN {inner} IN {SENTINELS} THEN NULL ELSE {inner} END"


def _flag(c: str) -> str:
    v = _s(c)
    return f"CASE WHEN ({v}) = 'Yes' THEN 'True' WHEN ({v}) = 'No' THEN 'False' WHEN ({v}) IS NULL THEN 'Unknown' END"


def _holiday(c: str) -> str:
    v = _s(c)
    return f"CASE WHEN ({v}) = 'Yes' THEN true WHEN ({v}) = 'No' THEN false END"


def _speed() -> str:
    v = f"CASE WHEN ({_s('speed_limit')}) = '<40' THEN '40' ELSE ({_s('speed_limit')}) END"
    d = f"TRY_CAST(({v}) AS DOUBLE)"
    return f"CASE WHEN {d} IS NOT NULL AND NOT isnan({d}) AND abs({d}) < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END"


_COMMON_TYPED = f"""
    crash_id, {_s('state')} AS state, TRY_CAST({_s('month')} AS INTEGER) AS month,
    TRY_CAST({_s('year')} AS INTEGER) AS year, {_s('dayweek')} AS dayweek, {_s('time')} AS time,
    {_s('crash_type')} AS crash_type, {_flag('bus_involvement')} AS bus_involvement,
    {_flag('heavy_rigid_truck_involvement')} AS heavy_rigid_truck_involvement,
    {_flag('articulated_truck_involvement')} AS articulated_truck_involvement, {_speed()} AS speed_limit"""

_LOCATION_TYPED = f"""
    {_s('national_remoteness_areas')} AS national_remoteness_areas, {_s('sa4_name_2021')} AS sa4_name_2021,
    {_s('national_lga_name_2021')} AS national_lga_name_2021, {_s('national_road_type')} AS national_road_type,
    {_holiday('christmas_period')} AS christmas_period, {_holiday('easter_period')} AS easter_period,
    {_s('day_of_week')} AS day_of_week, {_s('time_of_day')} AS time_of_day"""

_DAY_TYPE = f"CASE WHEN dayweek IN {WEEKDAYS} THEN 'Weekday' WHEN dayweek IN {WEEKEND} THEN 'Weekend' END"

# The current version of each crash, then its clean form.
CLEAN_CRASH_CTES = f"""
crash_cur AS (
  SELECT * EXCLUDE (_rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY release_ts DESC, source_file, row_num) AS _rk
    FROM crash_sheet) WHERE _rk = 1
),
crash_typed AS (
  SELECT {_COMMON_TYPED}, {_LOCATION_TYPED},
    TRY_CAST({_s('number_fatalities')} AS INTEGER) AS number_fatalities, release_ts, source_file, row_num
  FROM crash_cur
),
clean_c AS (
  SELECT crash_id, state, month, year, dayweek, time, crash_type, bus_involvement,
    heavy_rigid_truck_involvement, articulated_truck_involvement, speed_limit,
    coalesce(national_remoteness_areas, 'Unknown') AS national_remoteness_areas,
    coalesce(sa4_name_2021, 'Unknown') AS sa4_name_2021,
    coalesce(national_lga_name_2021, 'Unknown') AS national_lga_name_2021,
    national_road_type, christmas_period, easter_period, {_DAY_TYPE} AS day_of_week, time_of_day,
    number_fatalities, release_ts, source_file, row_num
  FROM crash_typed WHERE speed_limit IS NOT NULL AND time_of_day IS NOT NULL
)"""

# The current death rows of each crash, then their clean form.
CLEAN_FATALITY_CTES = f"""
fat_cur AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(release_ts) OVER (PARTITION BY crash_id) AS _mx FROM fatality_sheet) WHERE release_ts = _mx
),
fat_typed AS (
  SELECT {_COMMON_TYPED},
    {_s('road_user', "CASE WHEN road_user = 'Other/-9' THEN NULL ELSE road_user END")} AS road_user,
    {_s('gender')} AS gender, TRY_CAST({_s('age')} AS INTEGER) AS age, {_LOCATION_TYPED},
    release_ts, source_file, row_num
  FROM fat_cur
),
clean_f AS (
  SELECT crash_id, state, month, year, dayweek, time, crash_type, bus_involvement,
    heavy_rigid_truck_involvement, articulated_truck_involvement, speed_limit,
    coalesce(road_user, 'Unknown') AS road_user, coalesce(gender, 'Unknown') AS gender, age,
    coalesce(national_remoteness_areas, 'Unknown') AS national_remoteness_areas,
    coalesce(sa4_name_2021, 'Unknown') AS sa4_name_2021,
    coalesce(national_lga_name_2021, 'Unknown') AS national_lga_name_2021,
    national_road_type, christmas_period, easter_period, {_DAY_TYPE} AS day_of_week, time_of_day,
    release_ts, source_file, row_num
  FROM fat_typed WHERE speed_limit IS NOT NULL AND age IS NOT NULL AND time_of_day IS NOT NULL
)"""

POPULATION_CTES = r"""
pc AS (
  SELECT *, row_number() OVER (PARTITION BY sheet ORDER BY row_num) AS pos,
    count(*) OVER (PARTITION BY sheet) AS cnt
  FROM population_cells WHERE sheet IN ('Table 1', 'Table 2', 'Table 3')
),
pc_hdr AS (SELECT sheet, len(cells) AS w FROM pc WHERE pos = 7),
pop AS (
  SELECT CASE pc.sheet WHEN 'Table 1' THEN 'lga' WHEN 'Table 2' THEN 'sua' ELSE 'remoteness' END AS level,
    cells[2] AS area_name,
    CASE WHEN regexp_matches(cells[w], '^\s*[+-]?[0-9]+\s*$') THEN CAST(trim(cells[w]) AS BIGINT) END AS population_2023
  FROM pc JOIN pc_hdr ON pc.sheet = pc_hdr.sheet
  WHERE pos > 7 AND pos <= cnt - 2 AND NOT coalesce(contains(lower(cells[2]), 'total'), false)
)"""

DWELLING_CTES = r"""
dl AS (
  SELECT line_no,
    CASE WHEN starts_with(line, '"') THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"', 1), '""', '"')
         ELSE regexp_extract(line, '^([^,]*)', 1) END AS f1,
    CASE WHEN starts_with(line, '"') THEN regexp_extract(line, '^"(?:[^"]|"")*"(.*)$', 1)
         ELSE regexp_extract(line, '^[^,]*(.*)$', 1) END AS rest
  FROM dwelling_lines WHERE line_no > 11
),
dl2 AS (
  SELECT line_no, f1,
    CASE WHEN starts_with(rest, ',"') THEN regexp_extract(rest, '^,"((?:[^"]|"")*)"', 1)
         WHEN starts_with(rest, ',') THEN regexp_extract(rest, '^,([^,]*)', 1) END AS f2
  FROM dl
),
dwell AS (
  SELECT replace(regexp_replace(f1, '^\s+|\s+$', '', 'g'), '"', '') AS lga_name,
    CAST(trim(f2) AS INTEGER) AS dwelling_records
  FROM dl2
  WHERE line_no < coalesce((SELECT min(line_no) FROM dl2 WHERE trim(f1) = 'Total'), 9223372036854775807)
    AND f1 IS NOT NULL AND replace(regexp_replace(f1, '^\s+|\s+$', '', 'g'), '"', '') <> ''
    AND regexp_matches(coalesce(f2, ''), '^\s*[+-]?[0-9]+\s*$')
)"""


def _first_seen(src: str, cols: str, id_col: str, select: str | None = None) -> str:
    select = select or cols
    return f"""(
  SELECT row_number() OVER (ORDER BY source_file, row_num) AS {id_col}, {select}
  FROM (SELECT *, row_number() OVER (PARTITION BY {cols} ORDER BY source_file, row_num) AS _rn FROM {src}) q
  WHERE _rn = 1
)"""


DIMENSION_CTES = f"""
d_time AS {_first_seen('clean_c', 'time_of_day', 'time_of_day_id')},
d_crash_type AS {_first_seen('clean_c', 'crash_type', 'crash_type_id')},
d_holiday AS {_first_seen('clean_c', 'christmas_period, easter_period', 'holiday_id')},
d_vehicle AS {_first_seen('clean_c', ', '.join(VEHICLE), 'vehicle_id')},
d_road AS {_first_seen('(SELECT *, national_road_type AS road_type FROM clean_c)', 'road_type, speed_limit', 'road_id',
    "road_type, speed_limit, CASE WHEN speed_limit <= 30 THEN 'Very Low' WHEN speed_limit <= 50 THEN 'Low' "
    "WHEN speed_limit <= 70 THEN 'Medium' WHEN speed_limit <= 100 THEN 'High' WHEN speed_limit > 100 THEN 'Very High' "
    "END AS speed_category")},
d_person AS {_first_seen('clean_f', 'age, gender, road_user', 'person_id',
    "age, CASE WHEN age >= 0 AND age < 17 THEN '0-17' WHEN age >= 17 AND age < 25 THEN '18-25' "
    "WHEN age >= 25 AND age < 40 THEN '26-40' WHEN age >= 40 AND age < 65 THEN '41-65' "
    "WHEN age >= 65 AND age < 200 THEN '65+' END AS age_group, gender, road_user")},
d_date AS (
  SELECT row_number() OVER (ORDER BY year ASC NULLS LAST, month ASC NULLS LAST,
      day_of_week_name ASC NULLS LAST, day_type ASC NULLS LAST) AS date_id,
    year, month, CAST(floor((month - 1) / 3) + 1 AS INTEGER) AS quarter, day_of_week_name, day_type
  FROM (SELECT DISTINCT year, month, dayweek AS day_of_week_name, day_of_week AS day_type FROM clean_c) q
),
d_loc_keys AS {_first_seen(
    '(SELECT *, national_lga_name_2021 AS lga_name, sa4_name_2021 AS sa4_name, '
    'national_remoteness_areas AS remoteness_area FROM clean_c)',
    'state, lga_name, sa4_name, remoteness_area', 'location_id')},
d_location AS (
  SELECT location_id, k.state, k.lga_name, k.sa4_name, k.remoteness_area,
    p1.population_2023 AS population_2023_lga, p2.population_2023 AS population_2023_remoteness,
    dwell.dwelling_records
  FROM d_loc_keys k
  LEFT JOIN (SELECT * FROM pop WHERE level = 'lga') p1 ON k.lga_name = p1.area_name
  LEFT JOIN (SELECT * FROM pop WHERE level = 'remoteness') p2 ON k.remoteness_area = p2.area_name
  LEFT JOIN dwell ON k.lga_name = dwell.lga_name
)"""

_FACT_LOOKUPS = """
  LEFT JOIN d_date d ON f.year IS NOT DISTINCT FROM d.year AND f.month IS NOT DISTINCT FROM d.month
    AND f.dayweek IS NOT DISTINCT FROM d.day_of_week_name AND f.day_of_week IS NOT DISTINCT FROM d.day_type
  LEFT JOIN d_holiday h ON f.christmas_period IS NOT DISTINCT FROM h.christmas_period
    AND f.easter_period IS NOT DISTINCT FROM h.easter_period
  LEFT JOIN d_location l ON f.state IS NOT DISTINCT FROM l.state
    AND f.national_lga_name_2021 IS NOT DISTINCT FROM l.lga_name
    AND f.sa4_name_2021 IS NOT DISTINCT FROM l.sa4_name
    AND f.national_remoteness_areas IS NOT DISTINCT FROM l.remoteness_area
  LEFT JOIN d_road r ON f.national_road_type IS NOT DISTINCT FROM r.road_type
    AND f.speed_limit IS NOT DISTINCT FROM r.speed_limit
  LEFT JOIN d_vehicle v ON f.bus_involvement IS NOT DISTINCT FROM v.bus_involvement
    AND f.heavy_rigid_truck_involvement IS NOT DISTINCT FROM v.heavy_rigid_truck_involvement
    AND f.articulated_truck_involvement IS NOT DISTINCT FROM v.articulated_truck_involvement
  LEFT JOIN d_crash_type ct ON f.crash_type IS NOT DISTINCT FROM ct.crash_type"""

FACT_CTES = f"""
f_crash AS (
  SELECT f.crash_id AS fact_crash_id, f.crash_id, d.date_id, h.holiday_id, l.location_id, r.road_id,
    v.vehicle_id, ct.crash_type_id, f.number_fatalities, 1 AS crash_count
  FROM clean_c f {_FACT_LOOKUPS}
),
f_person AS (
  SELECT row_number() OVER (ORDER BY f.source_file, f.row_num) AS fact_person_fatality_id, f.crash_id,
    d.date_id, h.holiday_id, p.person_id, l.location_id, r.road_id, v.vehicle_id, ct.crash_type_id,
    t.time_of_day_id, 1 AS fatality_count
  FROM clean_f f {_FACT_LOOKUPS}
  LEFT JOIN d_person p ON f.age IS NOT DISTINCT FROM p.age AND f.gender IS NOT DISTINCT FROM p.gender
    AND f.road_user IS NOT DISTINCT FROM p.road_user
  LEFT JOIN d_time t ON f.time_of_day IS NOT DISTINCT FROM t.time_of_day
)"""

WAREHOUSE_CTES = ",".join([CLEAN_CRASH_CTES, CLEAN_FATALITY_CTES, POPULATION_CTES, DWELLING_CTES, DIMENSION_CTES, FACT_CTES])


def _with(body: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{body}"


CURRENT_CRASH_ROWS_SQL = f"WITH {CLEAN_CRASH_CTES}\nSELECT * FROM crash_cur"
CURRENT_FATALITY_ROWS_SQL = f"WITH {CLEAN_FATALITY_CTES}\nSELECT * FROM fat_cur"
CLEAN_CRASH_ROWS_SQL = f"WITH {CLEAN_CRASH_CTES}\nSELECT * FROM clean_c"
CLEAN_FATALITY_ROWS_SQL = f"WITH {CLEAN_FATALITY_CTES}\nSELECT * FROM clean_f"
POPULATION_BY_AREA_SQL = f"WITH {POPULATION_CTES}\nSELECT level, area_name, population_2023 FROM pop"
DWELLINGS_BY_LGA_SQL = f"WITH {DWELLING_CTES}\nSELECT lga_name, dwelling_records FROM dwell"

TIME_DIMENSION_SQL = _with("SELECT * FROM d_time")
CRASH_TYPE_DIMENSION_SQL = _with("SELECT * FROM d_crash_type")
HOLIDAY_DIMENSION_SQL = _with("SELECT * FROM d_holiday")
VEHICLE_DIMENSION_SQL = _with("SELECT * FROM d_vehicle")
ROAD_DIMENSION_SQL = _with("SELECT * FROM d_road")
DATE_DIMENSION_SQL = _with("SELECT * FROM d_date")
PERSON_DIMENSION_SQL = _with("SELECT * FROM d_person")
LOCATION_DIMENSION_SQL = _with("SELECT * FROM d_location")
CRASH_FACT_SQL = _with("SELECT * FROM f_crash")
PERSON_FACT_SQL = _with("SELECT * FROM f_person")

DEATHS_BY_TIME_AND_ROAD_SQL = _with("""
SELECT coalesce(t.time_of_day, 'All Times') AS time_of_day, coalesce(r.road_type, 'All Road Types') AS road_type,
  sum(f.fatality_count) AS total_fatalities
FROM f_person f JOIN d_time t ON f.time_of_day_id = t.time_of_day_id JOIN d_road r ON f.road_id = r.road_id
  JOIN d_date d ON f.date_id = d.date_id
WHERE d.year = 2024
GROUP BY GROUPING SETS ((t.time_of_day, r.road_type), (t.time_of_day), (r.road_type))""")

DEATHS_BY_AGE_AND_USER_SQL = _with("""
SELECT coalesce(p.age_group, 'All Age Groups') AS age_group, coalesce(p.road_user, 'All Road Users') AS road_user,
  sum(f.fatality_count) AS total_fatalities
FROM f_person f JOIN d_person p ON f.person_id = p.person_id JOIN d_date d ON f.date_id = d.date_id
WHERE d.year = 2024
GROUP BY GROUPING SETS ((p.age_group, p.road_user), (p.age_group), (p.road_user))""")

DEATHS_BY_MONTH_AND_TIME_SQL = _with("""
SELECT d.month, coalesce(t.time_of_day, 'All Times') AS time_of_day, sum(f.fatality_count) AS total_fatalities
FROM f_person f JOIN d_date d ON f.date_id = d.date_id JOIN d_time t ON f.time_of_day_id = t.time_of_day_id
WHERE d.year = 2024
GROUP BY GROUPING SETS ((d.month, t.time_of_day), (d.month))""")

HOLIDAY_DEATHS_SQL = _with("""
SELECT h.holiday_id, coalesce(r.road_type, 'All Road Types') AS road_type,
  coalesce(t.time_of_day, 'All Times') AS time_of_day, sum(f.fatality_count) AS total_fatalities
FROM f_person f JOIN d_holiday h ON f.holiday_id = h.holiday_id JOIN d_road r ON f.road_id = r.road_id
  JOIN d_time t ON f.time_of_day_id = t.time_of_day_id JOIN d_date d ON f.date_id = d.date_id
WHERE d.year = 2024 AND (h.christmas_period OR h.easter_period)
GROUP BY GROUPING SETS ((h.holiday_id, r.road_type, t.time_of_day), (h.holiday_id, r.road_type),
  (h.holiday_id, t.time_of_day), (r.road_type, t.time_of_day), (h.holiday_id), (r.road_type), (t.time_of_day))""")

STATE_DEATH_RATE_SQL = _with("""
, sp AS (
  SELECT state, sum(population_2023_lga) AS total_population
  FROM (SELECT DISTINCT state, lga_name, population_2023_lga FROM d_location) GROUP BY state
), deaths AS (
  SELECT l.state, sum(f.number_fatalities) AS total_deaths_2023
  FROM f_crash f JOIN d_location l ON f.location_id = l.location_id JOIN d_date d ON f.date_id = d.date_id
  WHERE d.year = 2023 AND l.state IS NOT NULL GROUP BY l.state
)
SELECT deaths.state, CAST(total_deaths_2023 AS BIGINT) AS total_deaths_2023,
  CAST(total_population AS BIGINT) AS total_population,
  CASE WHEN total_population > 0 THEN
    CAST(round(CAST(total_deaths_2023 AS DECIMAL(38, 10)) * 100000 / total_population, 2) AS DECIMAL(20, 2)) END
    AS death_rate_per_100k_2023
FROM deaths LEFT JOIN sp ON deaths.state = sp.state""").replace("\n, sp AS", ", sp AS")

YEARLY_SPEED_DEATHS_SQL = _with("""
SELECT d.year, coalesce(c.crash_type, 'All Crash Types') AS crash_type,
  coalesce(r.speed_category, 'All Speed Zones') AS speed_category, sum(f.fatality_count) AS total_fatalities
FROM f_person f JOIN d_crash_type c ON f.crash_type_id = c.crash_type_id JOIN d_road r ON f.road_id = r.road_id
  JOIN d_date d ON f.date_id = d.date_id
GROUP BY GROUPING SETS ((d.year, c.crash_type, r.speed_category), (d.year, c.crash_type), (d.year, r.speed_category),
  (c.crash_type, r.speed_category), (c.crash_type), (r.speed_category))""")

# Mining: one basket per death of the eight-way star join, default selection.
MINING_COLUMNS = ("gender", "age_group", "road_type", "time_of_day", "crash_type", "day_type", "road_user", "state",
                  "speed_limit", "easter_period", "bus_involvement")
_ANTECEDENT_COLUMNS = tuple(c for c in MINING_COLUMNS if c != "road_user")

_BASKET_ROWS = """
b AS (
  SELECT f.fact_person_fatality_id, p.gender, p.age_group, r.road_type, t.time_of_day, ct.crash_type, d.day_type,
    p.road_user, l.state, CAST(r.speed_limit AS VARCHAR) AS speed_limit,
    CASE WHEN h.easter_period THEN 'True' WHEN NOT h.easter_period THEN 'False' END AS easter_period,
    v.bus_involvement
  FROM f_person f JOIN d_person p ON f.person_id = p.person_id JOIN d_road r ON f.road_id = r.road_id
    JOIN d_time t ON f.time_of_day_id = t.time_of_day_id JOIN d_crash_type ct ON f.crash_type_id = ct.crash_type_id
    JOIN d_date d ON f.date_id = d.date_id JOIN d_location l ON f.location_id = l.location_id
    JOIN d_holiday h ON f.holiday_id = h.holiday_id JOIN d_vehicle v ON f.vehicle_id = v.vehicle_id
),
nb AS (SELECT count(*) AS n FROM b)"""


def _items(cols, grouped: bool) -> str:
    parts = []
    for c in cols:
        cond = f"_g_{c} = 0 AND {c} IS NOT NULL" if grouped else f"{c} IS NOT NULL"
        parts.append(f"CASE WHEN {cond} THEN '{c}=' || {c} END")
    return f"list_sort(list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL))"


def _grouped_counts(cols, extra: str = "", where: str = "") -> str:
    """Counts of every column subset (frequent ones only), with a flag per rolled-up column."""
    flags = ", ".join(f"GROUPING({c}) AS _g_{c}" for c in cols)
    real = " AND ".join(f"(GROUPING({c}) = 1 OR {c} IS NOT NULL)" for c in cols)
    lead = f"{extra}, " if extra else ""
    return f"""SELECT {lead}{', '.join(cols)}, {flags}, count(*) AS f FROM b {where}
  GROUP BY {lead}CUBE({', '.join(cols)})
  HAVING {real} AND count(*) * 50 >= (SELECT n FROM nb)"""


MINING_BASKETS_SQL = _with(f""", {_BASKET_ROWS.strip()}
SELECT fact_person_fatality_id, {_items(MINING_COLUMNS, False)} AS items FROM b""")

TARGETED_RULES_SQL = _with(f""", {_BASKET_ROWS.strip()},
ac AS (
  SELECT {_items(_ANTECEDENT_COLUMNS, True)} AS antecedent, 'road_user=' || road_user AS consequent, f AS f_ac
  FROM ({_grouped_counts(_ANTECEDENT_COLUMNS, "road_user", "WHERE road_user IS NOT NULL")})
),
a AS (SELECT {_items(_ANTECEDENT_COLUMNS, True)} AS antecedent, f AS f_a FROM ({_grouped_counts(_ANTECEDENT_COLUMNS)})),
c AS (SELECT 'road_user=' || road_user AS consequent, count(*) AS f_c FROM b WHERE road_user IS NOT NULL GROUP BY 1),
rules AS (
  SELECT ac.antecedent, ac.consequent, f_ac / (SELECT n FROM nb)::DOUBLE AS support,
    f_ac::DOUBLE / f_a AS confidence, (f_ac::DOUBLE / f_a) / (f_c::DOUBLE / (SELECT n FROM nb)) AS lift
  FROM ac JOIN a ON ac.antecedent = a.antecedent JOIN c ON ac.consequent = c.consequent
  WHERE len(ac.antecedent) > 0
)
SELECT CAST(row_number() OVER (ORDER BY lift DESC, confidence DESC, array_to_string(antecedent, ', '), consequent)
    AS INTEGER) AS rank, antecedent, consequent, support, confidence, lift
FROM rules WHERE lift >= 1.0 AND confidence >= 0.6
ORDER BY rank LIMIT 10""")

# Release audits over the raw sheets.
LATE_ROWS_SQL = """
SELECT source_file, row_num, crash_id, TRY_CAST(year AS INTEGER) AS year, TRY_CAST(month AS INTEGER) AS month,
  release_ts,
  CAST((year(release_ts AT TIME ZONE 'UTC') * 12 + month(release_ts AT TIME ZONE 'UTC'))
    - (TRY_CAST(year AS INTEGER) * 12 + TRY_CAST(month AS INTEGER)) AS INTEGER) AS months_late
FROM crash_sheet
WHERE TRY_CAST(year AS INTEGER) IS NOT NULL AND TRY_CAST(month AS INTEGER) IS NOT NULL
  AND (year(release_ts AT TIME ZONE 'UTC') * 12 + month(release_ts AT TIME ZONE 'UTC'))
    - (TRY_CAST(year AS INTEGER) * 12 + TRY_CAST(month AS INTEGER)) > 12"""

_CHANGE_COLUMNS = ("state", "month", "year", "dayweek", "time", "crash_type", "bus_involvement",
                   "heavy_rigid_truck_involvement", "articulated_truck_involvement", "speed_limit",
                   "national_remoteness_areas", "sa4_name_2021", "national_lga_name_2021", "national_road_type",
                   "christmas_period", "easter_period", "day_of_week", "time_of_day", "number_fatalities")

RELEASE_CHANGES_SQL = f"""
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY crash_id, release_ts ORDER BY source_file, row_num) AS _rk FROM crash_sheet)
  WHERE _rk = 1
), p AS (
  SELECT v.*, {', '.join(f'lag({c}) OVER w AS _old_{c}' for c in _CHANGE_COLUMNS)},
    row_number() OVER w AS _pos
  FROM v WINDOW w AS (PARTITION BY crash_id ORDER BY release_ts)
)
{' UNION ALL '.join(f"SELECT crash_id, release_ts, '{c}' AS column_name, _old_{c} AS old_value, {c} AS new_value FROM p WHERE _pos > 1 AND _old_{c} IS DISTINCT FROM {c}" for c in _CHANGE_COLUMNS)}"""

ORPHAN_FATALITIES_SQL = f"""WITH {CLEAN_FATALITY_CTES}
SELECT crash_id, count(*) AS fatality_rows FROM fat_cur
WHERE crash_id NOT IN (SELECT crash_id FROM crash_sheet) GROUP BY crash_id"""

FATALITY_COUNT_MISMATCH_SQL = f"""WITH {CLEAN_CRASH_CTES}, {CLEAN_FATALITY_CTES.strip()}
SELECT c.crash_id, c.number_fatalities, coalesce(f.n, 0) AS fatality_rows
FROM clean_c c LEFT JOIN (SELECT crash_id, count(*) AS n FROM clean_f GROUP BY crash_id) f ON c.crash_id = f.crash_id
WHERE c.number_fatalities IS NULL OR c.number_fatalities <> coalesce(f.n, 0)"""

SNAPSHOT_2020_SQL = """
SELECT crash_id, state, year, month, number_fatalities, release_ts, source_file, row_num FROM (
  SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY release_ts DESC, source_file, row_num) AS _rk
  FROM crash_sheet WHERE release_ts <= TIMESTAMPTZ '2020-01-01 00:00:00+00') WHERE _rk = 1"""

POPULATION_HEADERS_SQL = r"""
WITH h AS (
  SELECT sheet, cells FROM (
    SELECT *, row_number() OVER (PARTITION BY sheet ORDER BY row_num) AS pos FROM population_cells) WHERE pos = 7
)
SELECT sheet, CAST(i AS INTEGER) AS position, cells[i] AS raw,
  lower(regexp_replace(regexp_replace(cells[i], '[^\p{L}\p{N}_]+', '_', 'g'), '^_+|_+$', '', 'g')) AS name
FROM h, range(1, len(cells) + 1) AS r(i)"""

# Views over the warehouse.
VIEW_AGE_USER_SQL = _with("""
SELECT p.age_group, p.road_user, count(*) AS fatalities
FROM f_person f JOIN d_person p ON f.person_id = p.person_id JOIN d_date d ON f.date_id = d.date_id
WHERE d.year BETWEEN 2024 AND 2024 GROUP BY ALL""")

VIEW_MONTH_TIME_SQL = _with("""
SELECT CASE WHEN d.month BETWEEN 1 AND 12 THEN
    ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][d.month] END AS month_name,
  t.time_of_day, sum(f.fatality_count) AS fatalities
FROM f_person f JOIN d_date d ON f.date_id = d.date_id JOIN d_time t ON f.time_of_day_id = t.time_of_day_id
WHERE d.year = 2024 GROUP BY ALL""")

VIEW_YEARLY_SPEED_SQL = _with("""
SELECT d.year, c.crash_type, r.speed_category, sum(f.fatality_count) AS fatalities
FROM f_person f JOIN d_crash_type c ON f.crash_type_id = c.crash_type_id JOIN d_road r ON f.road_id = r.road_id
  JOIN d_date d ON f.date_id = d.date_id GROUP BY ALL""")

VIEW_TIME_ROAD_SQL = _with("""
, cnt AS (
  SELECT t.time_of_day, r.road_type, count(*) AS fatalities
  FROM f_person f JOIN d_time t ON f.time_of_day_id = t.time_of_day_id JOIN d_road r ON f.road_id = r.road_id
    JOIN d_date d ON f.date_id = d.date_id
  WHERE d.year = 2024 AND r.road_type IN ('Access road', 'Arterial Road', 'Busway', 'Collector Road', 'Local Road',
    'National or State Highway', 'Pedestrian Thoroughfare', 'Sub-arterial Road')
  GROUP BY ALL
), rr AS (
  SELECT road_type, CAST(row_number() OVER (ORDER BY sum(fatalities) DESC, road_type) AS INTEGER) AS road_rank
  FROM cnt GROUP BY road_type
), tr AS (
  SELECT time_of_day, CAST(row_number() OVER (ORDER BY sum(fatalities) DESC, time_of_day) AS INTEGER) AS time_rank
  FROM cnt GROUP BY time_of_day
)
SELECT cnt.time_of_day, cnt.road_type, fatalities, road_rank, time_rank
FROM cnt JOIN rr ON cnt.road_type = rr.road_type JOIN tr ON cnt.time_of_day = tr.time_of_day""").replace("\n, cnt AS", ", cnt AS")

DRILL_ACROSS_SQL = _with("""
, c AS (
  SELECT l.state, d.year, sum(f.number_fatalities) AS crash_deaths
  FROM f_crash f JOIN d_location l ON f.location_id = l.location_id JOIN d_date d ON f.date_id = d.date_id GROUP BY ALL
), p AS (
  SELECT l.state, d.year, count(*) AS person_deaths
  FROM f_person f JOIN d_location l ON f.location_id = l.location_id JOIN d_date d ON f.date_id = d.date_id GROUP BY ALL
)
SELECT coalesce(c.state, p.state) AS state, coalesce(c.year, p.year) AS year, CAST(crash_deaths AS BIGINT) AS crash_deaths,
  person_deaths, CAST(person_deaths - crash_deaths AS BIGINT) AS difference
FROM c FULL OUTER JOIN p ON c.state IS NOT DISTINCT FROM p.state AND c.year IS NOT DISTINCT FROM p.year""").replace(
    "\n, c AS", ", c AS")

RECENT_YEARS_SQL = _with("""
SELECT l.state, CAST(sum(CASE WHEN d.year BETWEEN 2019 AND 2023 THEN 1 END) AS BIGINT) AS recent_5y_fatalities,
  count(*) AS all_fatalities
FROM f_person f JOIN d_date d ON f.date_id = d.date_id JOIN d_location l ON f.location_id = l.location_id GROUP BY ALL""")

HOLIDAY_FLAG_SQL = _with("""
SELECT d.year, CASE WHEN coalesce(h.christmas_period, false) OR coalesce(h.easter_period, false)
    THEN 'Holiday' ELSE 'Non-Holiday' END AS holiday_flag, count(*) AS fatalities
FROM f_person f JOIN d_holiday h ON f.holiday_id = h.holiday_id JOIN d_date d ON f.date_id = d.date_id GROUP BY ALL""")

TIME_LABEL_SQL = f"""WITH {CLEAN_CRASH_CTES}
SELECT time_of_day, CAST(sum(number_fatalities) AS BIGINT) AS total_fatalities,
  time_of_day || ': ' || CAST(CAST(sum(number_fatalities) AS BIGINT) AS VARCHAR) AS time_label
FROM clean_c GROUP BY time_of_day"""

LGA_YEAR_DEATHS_SQL = _with("""
, a AS (
  SELECT l.state, l.lga_name, d.year, count(*) AS deaths, count(DISTINCT f.crash_id) AS crashes
  FROM f_person f JOIN d_location l ON f.location_id = l.location_id JOIN d_date d ON f.date_id = d.date_id GROUP BY ALL
)
SELECT state, lga_name, year, deaths, crashes,
  deaths::DOUBLE / sum(deaths) OVER (PARTITION BY state, year) AS share_of_state_year FROM a""").replace("\n, a AS", ", a AS")


def _rate(n: str, d: str, per: int, places: int) -> str:
    return (f"CASE WHEN {d} > 0 THEN CAST(round(CAST({n} AS DECIMAL(38, 12)) * {per} / {d}, {places}) "
            f"AS DECIMAL(20, {places})) END")


STATE_RATE_BY_YEAR_SQL = _with(f"""
, sp AS (
  SELECT state, sum(population_2023_lga) AS total_population
  FROM (SELECT DISTINCT state, lga_name, population_2023_lga FROM d_location) GROUP BY state
), dd AS (
  SELECT l.state, d.year, sum(f.number_fatalities) AS deaths
  FROM f_crash f JOIN d_location l ON f.location_id = l.location_id JOIN d_date d ON f.date_id = d.date_id
  WHERE l.state IS NOT NULL GROUP BY ALL
)
SELECT dd.state, dd.year, CAST(deaths AS BIGINT) AS deaths, CAST(total_population AS BIGINT) AS total_population,
  {_rate('deaths', 'total_population', 100000, 2)} AS death_rate_per_100k
FROM dd LEFT JOIN sp ON dd.state = sp.state""").replace("\n, sp AS", ", sp AS")

LGA_DEATH_RATE_SQL = _with(f"""
, dd AS (
  SELECT l.state, l.lga_name, sum(f.number_fatalities) AS deaths
  FROM f_crash f JOIN d_location l ON f.location_id = l.location_id JOIN d_date d ON f.date_id = d.date_id
  WHERE d.year = 2023 GROUP BY ALL
), pp AS (SELECT state, lga_name, max(population_2023_lga) AS population FROM d_location GROUP BY ALL)
SELECT dd.state, dd.lga_name, CAST(deaths AS BIGINT) AS deaths, CAST(population AS BIGINT) AS population,
  {_rate('deaths', 'population', 100000, 2)} AS death_rate_per_100k
FROM dd LEFT JOIN pp ON dd.state IS NOT DISTINCT FROM pp.state AND dd.lga_name IS NOT DISTINCT FROM pp.lga_name""").replace(
    "\n, dd AS", ", dd AS")

REMOTENESS_DEATH_RATE_SQL = _with(f"""
, dd AS (
  SELECT l.remoteness_area, sum(f.number_fatalities) AS deaths
  FROM f_crash f JOIN d_location l ON f.location_id = l.location_id JOIN d_date d ON f.date_id = d.date_id
  WHERE d.year = 2023 GROUP BY ALL
), pp AS (SELECT remoteness_area, max(population_2023_remoteness) AS population FROM d_location GROUP BY ALL)
SELECT dd.remoteness_area, CAST(deaths AS BIGINT) AS deaths, CAST(population AS BIGINT) AS population,
  {_rate('deaths', 'population', 100000, 2)} AS death_rate_per_100k
FROM dd LEFT JOIN pp ON dd.remoteness_area IS NOT DISTINCT FROM pp.remoteness_area""").replace("\n, dd AS", ", dd AS")

DWELLING_DEATH_RATE_SQL = _with(f"""
, dd AS (
  SELECT l.state, l.lga_name, sum(f.number_fatalities) AS deaths
  FROM f_crash f JOIN d_location l ON f.location_id = l.location_id JOIN d_date d ON f.date_id = d.date_id
  WHERE d.year BETWEEN 2019 AND 2023 GROUP BY ALL
), pp AS (SELECT state, lga_name, max(dwelling_records) AS dwellings FROM d_location GROUP BY ALL)
SELECT dd.state, dd.lga_name, CAST(deaths AS BIGINT) AS deaths, CAST(dwellings AS INTEGER) AS dwellings,
  {_rate('deaths', 'dwellings', 1000, 3)} AS deaths_per_1000_dwellings
FROM dd LEFT JOIN pp ON dd.state IS NOT DISTINCT FROM pp.state AND dd.lga_name IS NOT DISTINCT FROM pp.lga_name""").replace(
    "\n, dd AS", ", dd AS")

MONTHLY_ON_TIME_SQL = """
WITH r AS (
  SELECT *, TRY_CAST(year AS INTEGER) AS y, TRY_CAST(month AS INTEGER) AS m,
    (year(release_ts AT TIME ZONE 'UTC') * 12 + month(release_ts AT TIME ZONE 'UTC'))
      - (TRY_CAST(year AS INTEGER) * 12 + TRY_CAST(month AS INTEGER)) > 3 AS late
  FROM crash_sheet WHERE TRY_CAST(year AS INTEGER) IS NOT NULL AND TRY_CAST(month AS INTEGER) IS NOT NULL
), k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY crash_id ORDER BY release_ts DESC, source_file, row_num) AS _rk
    FROM r WHERE NOT late) WHERE _rk = 1
), kept AS (SELECT y, m, count(*) AS crashes, sum(TRY_CAST(number_fatalities AS INTEGER)) AS deaths FROM k GROUP BY ALL),
lt AS (SELECT y, m, count(*) AS late_rows FROM r WHERE late GROUP BY ALL)
SELECT ym.y AS year, ym.m AS month, coalesce(crashes, 0) AS crashes,
  CAST(deaths AS BIGINT) AS deaths, coalesce(late_rows, 0) AS late_rows
FROM (SELECT DISTINCT y, m FROM r) ym LEFT JOIN kept USING (y, m) LEFT JOIN lt USING (y, m)"""

# Every release looks back at the crash versions that were current after it.
DEATH_TOLL_REVISIONS_SQL = """
WITH version AS (
  SELECT crash_id, release_ts,
    CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(number_fatalities, '[0-9]+') THEN coalesce(TRY_CAST(number_fatalities AS BIGINT), 0) ELSE 0 END AS deaths,
    lead(release_ts) OVER (PARTITION BY crash_id ORDER BY release_ts) AS until
  FROM (SELECT * FROM crash_sheet
        QUALIFY row_number() OVER (PARTITION BY crash_id, release_ts ORDER BY source_file, row_num) = 1)
),
release AS (SELECT DISTINCT release_ts AS ts FROM crash_sheet),
figure AS (
  SELECT ts, y.year, count(v.crash_id) AS crashes, coalesce(sum(v.deaths), 0) AS deaths
  FROM release CROSS JOIN (SELECT DISTINCT year FROM version WHERE year IS NOT NULL) y
  LEFT JOIN version v ON v.year = y.year AND v.release_ts <= ts AND (until IS NULL OR until > ts)
  GROUP BY ts, y.year
),
change AS (
  SELECT *, crashes - lag(crashes, 1, 0) OVER w AS crashes_change, deaths - lag(deaths, 1, 0) OVER w AS deaths_change
  FROM figure WINDOW w AS (PARTITION BY year ORDER BY ts)
)
SELECT ts AS release_ts, year, crashes, CAST(deaths AS BIGINT) AS deaths, crashes_change, CAST(deaths_change AS BIGINT) AS deaths_change
FROM change WHERE crashes_change <> 0 OR deaths_change <> 0
"""

_TAG = r"\(([A-Za-z.]+)\)\s*$"


def _tag(name: str) -> str:
    code = f"upper(replace(regexp_extract({name}, '{_TAG}', 1), '.', ''))"
    return f"CASE WHEN {code} IN ('NSW', 'VIC', 'QLD', 'SA', 'WA', 'TAS', 'NT', 'ACT') THEN {code} END"


def _bare(name: str) -> str:
    return f"trim(CASE WHEN ({_tag(name)}) IS NULL THEN {name} ELSE regexp_replace({name}, '{_TAG}', '') END)"


def _ranked_entries(lookup: str, name: str, value: str) -> str:
    """Per area, the fitting entries of one lookup with their rank and how many share it."""
    return f"""
  SELECT state, lga, name, value FROM (
    SELECT *, count(*) OVER (PARTITION BY state, lga, tagged) AS n, max(tagged) OVER (PARTITION BY state, lga) AS best
    FROM (
      SELECT a.state, a.lga, l.{name} AS name, l.{value} AS value, CAST(({_tag('l.' + name)}) IS NOT NULL AS INTEGER) AS tagged
      FROM area a JOIN {lookup} l ON {_bare('a.lga')} = {_bare('l.' + name)}
      WHERE coalesce({_tag('a.lga')}, upper(a.state), '') = coalesce(upper(a.state), '')
        AND coalesce({_tag('l.' + name)}, upper(a.state), '') = coalesce(upper(a.state), '')))
  WHERE tagged = best AND n = 1"""


AREA_NAME_CROSSWALK_SQL = f"""WITH {CLEAN_CRASH_CTES}, {POPULATION_CTES.strip()}, {DWELLING_CTES.strip()},
area AS (
  SELECT state, national_lga_name_2021 AS lga, count(*) AS crashes FROM clean_c
  WHERE national_lga_name_2021 <> 'Unknown' GROUP BY ALL
),
people AS ({_ranked_entries("(SELECT * FROM pop WHERE level = 'lga')", "area_name", "population_2023")}),
homes AS ({_ranked_entries("dwell", "lga_name", "dwelling_records")})
SELECT a.state, a.lga AS lga_name, a.crashes, p.name AS population_name, p.value AS population_2023,
  h.name AS dwelling_name, h.value AS dwelling_records
FROM area a
LEFT JOIN people p ON a.state IS NOT DISTINCT FROM p.state AND a.lga = p.lga
LEFT JOIN homes h ON a.state IS NOT DISTINCT FROM h.state AND a.lga = h.lga
"""
