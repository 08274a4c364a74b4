"""Reference SQL for the batch jobs whose results are fully determined.

Each constant states, in plain SQL over the raw tables registered as views
(``county_reports``, ``state_reports``, ``mask_survey``, ``college_reports``,
``facility_reports``), what the job of the same name returns. The tests run
them in DuckDB and compare with the Spark jobs. They restate the semantics
independently; the jobs never execute them.
"""

# Building blocks shared by several statements.

STATE_ROWS_CTE = """
state_rows AS (SELECT DISTINCT date, state, fips, cases, deaths FROM state_reports)
"""

COLLEGE_ROWS_CTE = """
college_rows AS (SELECT DISTINCT * FROM college_reports)
"""

CURRENT_PANEL_CTE = """
panel AS (
  SELECT date, county, state, fips, cases, deaths, loaded_at FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fips,
                   CASE WHEN fips IS NULL THEN state END,
                   CASE WHEN fips IS NULL THEN county END,
                   date
      ORDER BY loaded_at DESC, cases DESC NULLS LAST, deaths DESC NULLS LAST,
               state DESC NULLS LAST, county DESC NULLS LAST) AS rn
    FROM county_reports) t
  WHERE rn = 1)
"""

COUNTY_CHANGES_CTE = """
county_changes AS (
  SELECT fips, state, county, date, cases, deaths,
    cases - lag(cases) OVER w AS new_cases,
    deaths - lag(deaths) OVER w AS new_deaths
  FROM panel
  WINDOW w AS (PARTITION BY fips, CASE WHEN fips IS NULL THEN state END,
                            CASE WHEN fips IS NULL THEN county END ORDER BY date))
"""

STATE_CHANGES_CTE = """
state_changes AS (
  SELECT state, date, cases, deaths,
    cases - lag(cases) OVER w AS new_cases,
    deaths - lag(deaths) OVER w AS new_deaths
  FROM state_rows WINDOW w AS (PARTITION BY state ORDER BY date))
"""

TARGET_CTE = """
target AS (SELECT state, avg(new_deaths)::DOUBLE AS deaths FROM state_changes GROUP BY state)
"""

COUNTY_STATE_ROWS_CTE = """
csr AS (
  SELECT p.fips, p.date, p.state, p.county, p.cases, p.deaths,
         s.cases AS state_cases, s.deaths AS state_deaths,
         m.NEVER, m.RARELY, m.SOMETIMES, m.FREQUENTLY, m.ALWAYS
  FROM panel p
  JOIN mask_survey m ON p.fips = m.COUNTYFP
  JOIN state_rows s ON p.state = s.state AND p.date = s.date)
"""

COUNTY_SHARES_CTE = """
county_shares AS (
  SELECT fips, date, state, county,
    CASE WHEN state_cases = 0 THEN NULL ELSE cases::DOUBLE / state_cases END AS percent_of_cases,
    CASE WHEN state_deaths = 0 THEN 0.0 ELSE deaths::DOUBLE / state_deaths END AS percent_of_death,
    NEVER AS never, RARELY AS rarely, SOMETIMES AS sometimes,
    FREQUENTLY AS frequently, ALWAYS AS always
  FROM csr)
"""

COLLEGE_SHARES_CTE = """
college_shares AS (
  SELECT c.date, c.state, c.college,
    CASE WHEN s.cases = 0 THEN NULL ELSE c.cases::DOUBLE / s.cases END AS percent_of_cases
  FROM college_rows c JOIN state_rows s ON c.state = s.state AND c.date = s.date)
"""

FEATURE_TABLE_CTE = """
county_feat AS (
  SELECT state,
    avg(percent_of_cases) AS county_avg_cases, stddev_samp(percent_of_cases) AS county_stddev_cases,
    avg(percent_of_death) AS county_avg_death, stddev_samp(percent_of_death) AS county_stddev_death,
    avg(never) AS never_avg, stddev_samp(never) AS never_stddev,
    avg(rarely) AS rarely_avg, stddev_samp(rarely) AS rarely_stddev,
    avg(sometimes) AS sometimes_avg, stddev_samp(sometimes) AS sometimes_stddev,
    avg(frequently) AS freq_avg, stddev_samp(frequently) AS freq_stddev,
    avg(always) AS always_avg, stddev_samp(always) AS always_stddev
  FROM county_shares GROUP BY state),
college_feat AS (
  SELECT state, avg(percent_of_cases) AS avg_cases_college,
         stddev_samp(percent_of_cases) AS stddev_cases_college
  FROM college_shares GROUP BY state),
ft AS (
  SELECT c.state, c.avg_cases_college, c.stddev_cases_college,
    f.county_avg_cases, f.county_stddev_cases, f.county_avg_death, f.county_stddev_death,
    f.never_avg, f.never_stddev, f.rarely_avg, f.rarely_stddev,
    f.sometimes_avg, f.sometimes_stddev, f.freq_avg, f.freq_stddev,
    f.always_avg, f.always_stddev, t.deaths
  FROM college_feat c JOIN county_feat f ON c.state = f.state JOIN target t ON c.state = t.state)
"""

FEATURE_LIST = """avg_cases_college, stddev_cases_college, county_avg_cases, county_stddev_cases,
  county_avg_death, county_stddev_death, never_avg, never_stddev, rarely_avg, rarely_stddev,
  sometimes_avg, sometimes_stddev, freq_avg, freq_stddev, always_avg, always_stddev"""

LABELLED_CTE = f"""
labelled AS (
  SELECT state, {FEATURE_LIST},
    CAST(CASE WHEN deaths IS NULL THEN NULL
              WHEN deaths > (SELECT avg(deaths) FROM ft) THEN 1 ELSE 0 END AS INTEGER) AS label
  FROM ft)
"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause of the given common table expressions, in order."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


FEATURE_CHAIN = (
    STATE_ROWS_CTE,
    COLLEGE_ROWS_CTE,
    CURRENT_PANEL_CTE,
    STATE_CHANGES_CTE,
    TARGET_CTE,
    COUNTY_STATE_ROWS_CTE,
    COUNTY_SHARES_CTE,
    COLLEGE_SHARES_CTE,
    FEATURE_TABLE_CTE,
)

# Statements, one per job.

MERGE_COUNTY_REVISIONS = with_ctes(CURRENT_PANEL_CTE) + "SELECT * FROM panel"

COUNTY_DAILY_CHANGES = with_ctes(CURRENT_PANEL_CTE, COUNTY_CHANGES_CTE) + "SELECT * FROM county_changes"

NEGATIVE_CHANGE_AUDIT = (
    with_ctes(CURRENT_PANEL_CTE, COUNTY_CHANGES_CTE)
    + "SELECT * FROM county_changes WHERE new_cases < 0 OR new_deaths < 0"
)

LATEST_COUNTY_TOTALS = with_ctes(CURRENT_PANEL_CTE) + """
SELECT fips, arg_max(state, date) AS state, arg_max(county, date) AS county,
       min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       max(cases) AS max_cases, max(deaths) AS max_deaths
FROM panel
GROUP BY fips, CASE WHEN fips IS NULL THEN state END, CASE WHEN fips IS NULL THEN county END
"""

GLOBAL_CASE_AGGREGATES = with_ctes(CURRENT_PANEL_CTE) + """
SELECT count(*) AS rows,
  CAST(sum(cases) AS BIGINT) AS sum_cases, min(cases) AS min_cases, max(cases) AS max_cases,
  avg(cases)::DOUBLE AS avg_cases, stddev_samp(cases) AS stddev_cases,
  CAST(sum(deaths) AS BIGINT) AS sum_deaths, min(deaths) AS min_deaths, max(deaths) AS max_deaths,
  avg(deaths)::DOUBLE AS avg_deaths, stddev_samp(deaths) AS stddev_deaths
FROM panel
"""

STATE_DAILY_CHANGES = with_ctes(STATE_ROWS_CTE, STATE_CHANGES_CTE) + "SELECT * FROM state_changes"

MEAN_DAILY_DEATHS = with_ctes(STATE_ROWS_CTE, STATE_CHANGES_CTE, TARGET_CTE) + "SELECT * FROM target"

DEATH_CASE_CHANGE_RATIO = with_ctes(STATE_ROWS_CTE, STATE_CHANGES_CTE) + """
SELECT state, avg(new_deaths)::DOUBLE AS mean_new_deaths, avg(new_cases)::DOUBLE AS mean_new_cases,
  CASE WHEN avg(new_cases) = 0 THEN NULL ELSE avg(new_deaths)::DOUBLE / avg(new_cases) END AS ratio
FROM state_changes GROUP BY state
"""

STATE_COUNTY_RECONCILIATION = with_ctes(STATE_ROWS_CTE, CURRENT_PANEL_CTE) + """
SELECT coalesce(a.state, s.state) AS state, coalesce(a.date, s.date) AS date,
  a.counties, a.county_cases, s.cases AS state_cases, s.cases - a.county_cases AS difference
FROM (SELECT state, date, count(*) AS counties, CAST(sum(cases) AS BIGINT) AS county_cases
      FROM panel GROUP BY state, date) a
FULL OUTER JOIN state_rows s ON a.state = s.state AND a.date = s.date
"""

SURVEY_COVERAGE_GAPS = """
WITH rep AS (SELECT DISTINCT fips FROM county_reports WHERE fips IS NOT NULL),
     sur AS (SELECT DISTINCT COUNTYFP AS fips FROM mask_survey WHERE COUNTYFP IS NOT NULL)
SELECT fips, 'no_survey' AS gap FROM rep WHERE fips NOT IN (SELECT fips FROM sur)
UNION ALL
SELECT fips, 'no_reports' AS gap FROM sur WHERE fips NOT IN (SELECT fips FROM rep)
"""

REPEATED_COUNTY_REPORTS = """
SELECT fips, arg_max(state, loaded_at) AS state, arg_max(county, loaded_at) AS county, date,
  count(*) AS rows, count(DISTINCT cases) AS distinct_cases,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded, count(DISTINCT source_file) AS files
FROM county_reports
GROUP BY fips, CASE WHEN fips IS NULL THEN state END, CASE WHEN fips IS NULL THEN county END, date
HAVING count(*) >= 2
"""

COLLEGE_STATE_MISMATCHES = with_ctes(COLLEGE_ROWS_CTE) + r"""
SELECT c.date, c.state, c.college, c.ipeds_id,
  lower(regexp_replace(c.state, '^\s+|\s+$', '', 'g')) IN (
    SELECT lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) FROM state_reports WHERE state IS NOT NULL
  ) AS near_match
FROM college_rows c
WHERE c.state NOT IN (SELECT state FROM state_reports WHERE state IS NOT NULL)
"""

DISTINCT_COUNTY_CODES = "SELECT DISTINCT fips FROM county_reports WHERE fips IS NOT NULL"

TABLE_PREVIEW = with_ctes(STATE_ROWS_CTE) + "SELECT * FROM state_rows ORDER BY state, date LIMIT 10"

SURVEY_SEMI_JOIN = """
SELECT COUNTYFP AS fips, NEVER, RARELY, SOMETIMES, FREQUENTLY, ALWAYS FROM mask_survey
WHERE COUNTYFP IN (SELECT fips FROM county_reports WHERE fips IS NOT NULL)
"""

COUNTY_SURVEY_JOIN = with_ctes(CURRENT_PANEL_CTE) + """
SELECT p.fips, p.date, p.state, p.county, p.cases, p.deaths,
  m.NEVER, m.RARELY, m.SOMETIMES, m.FREQUENTLY, m.ALWAYS
FROM panel p JOIN mask_survey m ON p.fips = m.COUNTYFP
"""

STATE_COUNTY_JOIN = with_ctes(STATE_ROWS_CTE, CURRENT_PANEL_CTE) + """
SELECT p.fips, p.state, p.county, p.date, p.cases AS county_cases, p.deaths AS county_deaths,
  s.cases AS state_cases, s.deaths AS state_deaths
FROM panel p JOIN state_rows s ON p.state = s.state AND p.date = s.date
"""

STATE_COLLEGE_JOIN = with_ctes(STATE_ROWS_CTE, COLLEGE_ROWS_CTE) + """
SELECT c.date, c.state, c.ipeds_id, c.college, c.cases AS college_cases,
  s.cases AS state_cases, s.deaths AS state_deaths
FROM college_rows c JOIN state_rows s ON c.state = s.state AND c.date = s.date
"""

COUNTY_SHARES = with_ctes(STATE_ROWS_CTE, CURRENT_PANEL_CTE, COUNTY_STATE_ROWS_CTE, COUNTY_SHARES_CTE) + (
    "SELECT * FROM county_shares"
)

COLLEGE_SHARES = with_ctes(STATE_ROWS_CTE, COLLEGE_ROWS_CTE, COLLEGE_SHARES_CTE) + "SELECT * FROM college_shares"

FACILITY_RATES_CTE = """
facility_rates AS (
  SELECT facility_id, facility_state AS state,
    floor(CASE WHEN latest_inmate_population = 0 THEN 0.0
               ELSE total_inmate_cases::DOUBLE / latest_inmate_population END * 10000 + 0.5) / 10000
      AS percent_of_population_cases,
    floor(CASE WHEN latest_inmate_population = 0 THEN 0.0
               ELSE total_inmate_deaths::DOUBLE / latest_inmate_population END * 10000 + 0.5) / 10000
      AS percent_of_population_death,
    floor(CASE WHEN total_inmate_cases = 0 THEN 0.0
               ELSE total_inmate_deaths::DOUBLE / total_inmate_cases END * 10000 + 0.5) / 10000
      AS percent_death_covid_inmate
  FROM facility_reports)
"""

FACILITY_RATES = with_ctes(FACILITY_RATES_CTE) + "SELECT * FROM facility_rates"

FACILITY_FEATURES_CTE = """
facility_feat AS (
  SELECT state,
    avg(percent_of_population_cases) AS avg_perc_pop_cases,
    stddev_samp(percent_of_population_cases) AS stddev_perc_pop_cases,
    avg(percent_of_population_death) AS avg_perc_pop_deaths,
    stddev_samp(percent_of_population_death) AS stddev_perc_pop_deaths,
    avg(percent_death_covid_inmate) AS avg_perc_covid_deaths,
    stddev_samp(percent_death_covid_inmate) AS stddev_perc_covid_deaths
  FROM facility_rates
  WHERE NOT (state IS NULL AND percent_of_population_cases IS NULL
             AND percent_of_population_death IS NULL AND percent_death_covid_inmate IS NULL)
  GROUP BY state)
"""

FACILITY_FEATURES = with_ctes(FACILITY_RATES_CTE, FACILITY_FEATURES_CTE) + "SELECT * FROM facility_feat"

COUNTY_FEATURES = with_ctes(*FEATURE_CHAIN) + "SELECT * FROM county_feat"

COLLEGE_FEATURES = with_ctes(*FEATURE_CHAIN) + "SELECT * FROM college_feat"

STATE_FEATURE_TABLE = with_ctes(*FEATURE_CHAIN) + "SELECT * FROM ft"

STATE_FEATURES_WITH_FACILITIES = with_ctes(*FEATURE_CHAIN, FACILITY_RATES_CTE, FACILITY_FEATURES_CTE) + """
SELECT ft.*, x.avg_perc_pop_cases, x.stddev_perc_pop_cases, x.avg_perc_pop_deaths,
  x.stddev_perc_pop_deaths, x.avg_perc_covid_deaths, x.stddev_perc_covid_deaths
FROM ft JOIN facility_feat x ON ft.state = x.state
"""

TARGET_MOMENTS = with_ctes(*FEATURE_CHAIN) + """
SELECT count(deaths) AS n, avg(deaths)::DOUBLE AS mean_deaths, stddev_samp(deaths) AS stddev_deaths FROM ft
"""

LABEL_STATES_ABOVE_MEAN = with_ctes(*FEATURE_CHAIN, LABELLED_CTE) + "SELECT * FROM labelled"

LABEL_THRESHOLD_SWEEP = with_ctes(*FEATURE_CHAIN) + f"""
, mom AS (SELECT avg(deaths) AS m, stddev_samp(deaths) AS s FROM ft),
ks AS (SELECT unnest([-0.5, 0.0, 0.5]::DOUBLE[]) AS k),
th AS (SELECT ks.k, ft.*, CASE WHEN ks.k = 0 THEN mom.m ELSE mom.m + ks.k * mom.s END AS threshold
       FROM ft CROSS JOIN mom CROSS JOIN ks)
SELECT k, state, {FEATURE_LIST}, threshold,
  CAST(CASE WHEN deaths IS NULL OR threshold IS NULL THEN NULL
            WHEN deaths > threshold THEN 1 ELSE 0 END AS INTEGER) AS label
FROM th
"""

_COLLEGE_JOINED = """
cj AS (SELECT c.state, c.college, c.cases AS college_cases, s.cases AS state_cases
       FROM college_rows c JOIN state_rows s ON c.state = s.state AND c.date = s.date)
"""

COLLEGE_REPORT_NATIONAL = with_ctes(STATE_ROWS_CTE, COLLEGE_ROWS_CTE, _COLLEGE_JOINED) + """
SELECT CAST(sum(college_cases) AS BIGINT) AS total_college_cases,
  floor(CASE WHEN max(state_cases) = 0 THEN NULL ELSE sum(college_cases)::DOUBLE / max(state_cases) END
        * 10000 + 0.5) / 10000 * 100 AS percent_of_state_cases,
  count(DISTINCT college) AS colleges, avg(college_cases)::DOUBLE AS avg_college_cases,
  max(college_cases) - min(college_cases) AS college_cases_range
FROM cj
"""

COLLEGE_REPORT_BY_STATE = with_ctes(STATE_ROWS_CTE, COLLEGE_ROWS_CTE, _COLLEGE_JOINED) + """
SELECT state, CAST(sum(college_cases) AS BIGINT) AS total_college_cases,
  floor(CASE WHEN max(state_cases) = 0 THEN NULL ELSE sum(college_cases)::DOUBLE / max(state_cases) END
        * 10000 + 0.5) / 10000 * 100 AS percent_of_state_cases,
  count(DISTINCT college) AS colleges, avg(college_cases)::DOUBLE AS avg_college_cases,
  max(college_cases) - min(college_cases) AS college_cases_range
FROM cj GROUP BY state
"""

_COUNTY_FIGURES = """
  max(cases) AS max_county_cases, max(state_cases) AS max_state_cases,
  floor(CASE WHEN max(state_cases) = 0 THEN NULL ELSE max(cases)::DOUBLE / max(state_cases) END
        * 10000 + 0.5) / 10000 * 100 AS percent_of_state_cases,
  avg(cases)::DOUBLE AS avg_county_cases, avg(state_cases)::DOUBLE AS avg_state_cases,
  stddev_samp(cases) AS stddev_county_cases, stddev_samp(state_cases) AS stddev_state_cases
"""

COUNTY_REPORT = with_ctes(STATE_ROWS_CTE, CURRENT_PANEL_CTE, COUNTY_STATE_ROWS_CTE) + (
    f"SELECT state, county, {_COUNTY_FIGURES} FROM csr GROUP BY state, county"
)

COUNTY_REPORT_BY_NAME = with_ctes(STATE_ROWS_CTE, CURRENT_PANEL_CTE, COUNTY_STATE_ROWS_CTE) + (
    f"SELECT county, {_COUNTY_FIGURES} FROM csr GROUP BY county"
)

LOWEST_DEATH_STATES = with_ctes(STATE_ROWS_CTE, STATE_CHANGES_CTE, TARGET_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY deaths ASC NULLS LAST, state) AS INTEGER) AS rank, state, deaths
FROM target ORDER BY deaths ASC NULLS LAST, state LIMIT 10
"""

HIGHEST_DEATH_STATES = with_ctes(STATE_ROWS_CTE, STATE_CHANGES_CTE, TARGET_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY deaths DESC NULLS LAST, state) AS INTEGER) AS rank, state, deaths
FROM target ORDER BY deaths DESC NULLS LAST, state LIMIT 10
"""

POSITIVE_STATE_SAMPLE = with_ctes(*FEATURE_CHAIN, LABELLED_CTE) + """
SELECT state, never_avg, rarely_avg, sometimes_avg, always_avg, avg_cases_college
FROM labelled WHERE label = 1 ORDER BY state LIMIT 10
"""

_LABELLED_LONG = f"""
long AS (UNPIVOT (SELECT state, {FEATURE_LIST}, label::DOUBLE AS label FROM labelled)
         ON {FEATURE_LIST}, label INTO NAME "column" VALUE value)
"""

FEATURE_SUMMARY = with_ctes(*FEATURE_CHAIN, LABELLED_CTE, _LABELLED_LONG) + """
SELECT "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
  quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM long GROUP BY "column"
"""

FEATURE_CORRELATIONS = with_ctes(*FEATURE_CHAIN, LABELLED_CTE, _LABELLED_LONG) + """
, pairs AS (
  SELECT a."column" AS col_a, b."column" AS col_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.state = b.state)
SELECT col_a, col_b,
  CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
       THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x))))
  END AS r
FROM pairs GROUP BY col_a, col_b
"""

DISTINCT_PER_STATE_COLLEGES = (
    "SELECT state, count(DISTINCT college) AS colleges FROM college_reports "
    "WHERE college IS NOT NULL GROUP BY state"
)

DISTINCT_PER_STATE_COUNTIES = (
    "SELECT state, count(DISTINCT fips) AS counties FROM county_reports "
    "WHERE fips IS NOT NULL GROUP BY state"
)

COUNTY_ROLLING_CHANGES = with_ctes(CURRENT_PANEL_CTE, COUNTY_CHANGES_CTE) + """
SELECT c.fips, c.state, c.county, c.date, c.new_cases,
  (c.cases - (SELECT arg_max(p.cases, p.date) FROM panel p
              WHERE p.fips IS NOT DISTINCT FROM c.fips AND p.date <= c.date - 7
                AND (c.fips IS NOT NULL OR (p.state = c.state AND p.county = c.county)))) / 7.0::DOUBLE AS mean_new_cases
FROM county_changes c
"""

STATE_REPORTING_GAPS = """
WITH days AS (
  SELECT state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM state_reports GROUP BY state)
SELECT d.state, d.date,
  (SELECT max(r.date) FROM state_reports r WHERE r.state = d.state AND r.date < d.date) AS previous_report,
  (SELECT min(r.date) FROM state_reports r WHERE r.state = d.state AND r.date > d.date) AS next_report
FROM days d WHERE NOT EXISTS (SELECT 1 FROM state_reports r WHERE r.state = d.state AND r.date = d.date)
"""

STATE_CASES_AS_KNOWN = with_ctes(CURRENT_PANEL_CTE) + """
, months AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)), date_trunc('month', max(loaded_at)),
                                INTERVAL 1 MONTH)) AS month FROM county_reports),
known AS (
  SELECT m.month::DATE AS month, r.*, row_number() OVER (
    PARTITION BY m.month, fips, CASE WHEN fips IS NULL THEN state END, CASE WHEN fips IS NULL THEN county END
    ORDER BY date DESC, loaded_at DESC, cases DESC, deaths DESC NULLS LAST, state DESC, county DESC) AS rn
  FROM months m JOIN county_reports r ON date_trunc('month', r.loaded_at) <= m.month)
SELECT k.month, k.state, count(*) AS counties, sum(k.cases)::BIGINT AS known_cases,
  sum(p.cases)::BIGINT AS final_cases, (sum(p.cases) - sum(k.cases))::BIGINT AS revision
FROM known k JOIN panel p ON p.date = k.date AND p.fips IS NOT DISTINCT FROM k.fips
  AND (k.fips IS NOT NULL OR (p.state = k.state AND p.county = k.county))
WHERE k.rn = 1 GROUP BY k.month, k.state
"""

COUNTY_STUDY_TABLE = with_ctes(CURRENT_PANEL_CTE, COUNTY_CHANGES_CTE) + """
, c AS (SELECT fips, arg_max(state, date) AS state, arg_max(county, date) AS county, avg(new_deaths) AS deaths
        FROM county_changes WHERE fips IS NOT NULL GROUP BY fips),
t AS (
  SELECT c.fips, c.state, c.county, m.NEVER AS never, m.RARELY AS rarely, m.SOMETIMES AS sometimes,
    m.FREQUENTLY AS frequently, m.ALWAYS AS always,
    (SELECT count(*) FROM facility_reports f WHERE f.facility_county_fips = c.fips) AS facilities,
    coalesce((SELECT sum(total_inmate_cases) FROM facility_reports f
              WHERE f.facility_county_fips = c.fips), 0)::BIGINT AS inmate_cases,
    coalesce((SELECT sum(total_inmate_deaths) FROM facility_reports f
              WHERE f.facility_county_fips = c.fips), 0)::BIGINT AS inmate_deaths,
    c.deaths
  FROM c JOIN mask_survey m ON m.COUNTYFP = c.fips)
SELECT *, (deaths > (SELECT avg(deaths) FROM t))::INTEGER AS label FROM t
"""
