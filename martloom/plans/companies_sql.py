"""DuckDB reference queries for the company register plans."""

from martloom.plans.staging_names import STAGING_NAMES

IDENTIFIED_COMPANIES = """
SELECT * REPLACE (trim(inn, ' ') AS inn) FROM companies WHERE trim(companies.inn, ' ') <> ''"""

LATEST_ROWS = f"""
SELECT * FROM ({IDENTIFIED_COMPANIES})
QUALIFY rank() OVER (PARTITION BY inn ORDER BY update_date DESC NULLS LAST) = 1"""

STAGED_COMPANIES = f"""
SELECT * RENAME ({", ".join(f"{old} AS {new}" for old, new in STAGING_NAMES.items())})
FROM companies"""

_UNPIVOTED_YEARS = " UNION ALL ".join(
    f"""SELECT inn, {year} AS year, max(revenue_{year}) AS revenue,
               {f"max(taxes_{year})" if year >= 2017 else "NULL"} AS taxes
        FROM newest GROUP BY inn""" for year in range(2015, 2022)
)

YEARLY_FINANCIALS = f"""
WITH newest AS ({LATEST_ROWS})
SELECT inn, year, revenue, taxes, if(previous > 0, revenue / previous, NULL) AS growth
FROM (SELECT *, lag(revenue) OVER (PARTITION BY inn ORDER BY year) AS previous FROM ({_UNPIVOTED_YEARS}))
WHERE revenue IS NOT NULL OR taxes IS NOT NULL"""

INDUSTRY_LEADERS = f"""
WITH newest AS (
    SELECT inn, revenue_2021 AS revenue, okato_region_code AS region, main_okved_code AS industry
    FROM ({IDENTIFIED_COMPANIES})
    QUALIFY row_number() OVER (
        PARTITION BY inn ORDER BY update_date DESC NULLS LAST, revenue DESC NULLS LAST,
                                  region DESC NULLS LAST, industry DESC NULLS LAST) = 1)
SELECT region, industry,
       CAST(row_number() OVER (market ORDER BY revenue DESC, inn) AS INTEGER) AS place,
       inn, revenue, revenue / sum(revenue) OVER market AS share
FROM newest WHERE revenue > 0 AND region IS NOT NULL AND industry IS NOT NULL
WINDOW market AS (PARTITION BY region, industry)
QUALIFY place <= 5"""

COLUMN_PROFILE = """
SELECT column_name, count(cells.column_name) AS row_count, row_count - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(column_type = 'VARCHAR', count(*) FILTER (trim(value, ' ') = ''), NULL) AS blank_count,
       if(column_type = 'VARCHAR', CAST(max(length(value)) AS INTEGER), NULL) AS max_length
FROM (SELECT column_name, column_type FROM (DESCRIBE companies))
LEFT JOIN (FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM companies)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))) cells USING (column_name)
GROUP BY column_name, column_type"""
