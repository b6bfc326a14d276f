"""DuckDB reference queries for the company plans built on API responses."""

from martloom.plans.companies_sql import IDENTIFIED_COMPANIES, LATEST_ROWS
from martloom.plans.responses_sql import LATEST_USABLE, USABLE_RESPONSES

_STATUS = "documents[1] ->> '$.org.status.text'"

PENDING_REQUESTS = f"""
SELECT endpoint, inn, count(DISTINCT response_id) AS attempts, max(fetched_at) AS last_fetched_at,
       last(http_status ORDER BY fetched_at, response_id) AS last_status
FROM (SELECT DISTINCT inn, unnest(['req', 'contacts', 'buh', 'analytics', 'egrDetails']) AS endpoint
      FROM ({IDENTIFIED_COMPANIES}))
ANTI JOIN ({USABLE_RESPONSES}) USING (endpoint, inn)
LEFT JOIN api_responses USING (endpoint, inn)
GROUP BY endpoint, inn"""

REGISTER_VS_SERVICE = f"""
SELECT inn, register_status, service_status,
       CASE WHEN s.inn IS NULL THEN 'only_register' WHEN r.inn IS NULL THEN 'only_service'
            WHEN register_status = service_status THEN 'same'
            WHEN register_status <> service_status THEN 'different' ELSE 'unknown' END AS verdict
FROM (SELECT inn, max(status_type) AS register_status FROM ({LATEST_ROWS}) GROUP BY inn) r
FULL JOIN (SELECT inn, {_STATUS} AS service_status FROM ({LATEST_USABLE})
           WHERE endpoint = 'req' AND len(documents) > 0) s USING (inn)"""

STATUS_HISTORY = f"""
WITH seen AS (
    SELECT inn, fetched_at, {_STATUS} AS status,
           row_number() OVER (PARTITION BY inn ORDER BY fetched_at, response_id) AS n
    FROM ({USABLE_RESPONSES}) WHERE endpoint = 'req' AND len(documents) > 0),
runs AS (
    SELECT inn, status, min(n) AS n, min(fetched_at) AS valid_from, count(*) AS responses
    FROM (SELECT *, n - row_number() OVER (PARTITION BY inn, status ORDER BY n) AS run FROM seen)
    GROUP BY inn, status, run)
SELECT inn, CAST(row_number() OVER history AS INTEGER) AS version, status, valid_from,
       lead(valid_from) OVER history AS valid_to, responses
FROM runs WINDOW history AS (PARTITION BY inn ORDER BY n)"""

STATEMENTS = f"""
SELECT inn, ogrn, year,
       last(value ORDER BY d, f, l) FILTER (code = 2110) AS revenue,
       last(value ORDER BY d, f, l) FILTER (code = 2120) AS cost,
       last(value ORDER BY d, f, l) FILTER (code = 2400) AS profit,
       last(value ORDER BY d, f, l) FILTER (code = 1600) AS assets
FROM (SELECT inn, doc ->> 'ogrn' AS ogrn, CAST(form ->> 'year' AS INTEGER) AS year, d, f, l,
             CAST(line ->> 'code' AS BIGINT) AS code, CAST(line ->> 'value' AS BIGINT) AS value
      FROM ({LATEST_USABLE})
      JOIN unnest(documents) WITH ORDINALITY docs (doc, d) ON true
      JOIN unnest(doc -> '$.forms[*]') WITH ORDINALITY forms (form, f) ON true
      LEFT JOIN unnest(form -> '$.lines[*]') WITH ORDINALITY lines (line, l) ON true
      WHERE endpoint = 'buh')
WHERE year IS NOT NULL GROUP BY inn, ogrn, year"""

ULTIMATE_PARENTS = f"""
WITH RECURSIVE owners AS (
    SELECT inn, list_filter(
               json_extract(documents[1], '$.founders[*]'),
               lambda f: (f ->> 'inn') IS NOT NULL AND CAST(f ->> 'share' AS DOUBLE) > 50
           )[1] ->> 'inn' AS parent
    FROM ({LATEST_USABLE}) WHERE endpoint = 'egrDetails' AND len(documents) > 0),
climbs (inn, chain) AS (
    SELECT inn, [inn] FROM owners
    UNION ALL
    SELECT c.inn, list_append(chain, parent) FROM climbs c JOIN owners o ON o.inn = chain[-1]
    WHERE NOT list_contains(chain, parent))
SELECT inn, parent, chain[-1] AS ultimate_parent, CAST(len(chain) - 1 AS INTEGER) AS depth
FROM owners LEFT JOIN (
    SELECT * FROM climbs WHERE chain[-1] NOT IN (SELECT inn FROM owners WHERE parent IS NOT NULL)
) USING (inn)"""

HOLDINGS = f"""
SELECT ultimate_parent, count(*) AS subsidiaries, max(depth) AS levels, count(r) AS reporting,
       CAST(coalesce(sum(r), 0) AS DECIMAL(28, 2)) AS revenue
FROM ({ULTIMATE_PARENTS})
LEFT JOIN (SELECT inn, max(revenue_2021) AS r FROM ({LATEST_ROWS}) GROUP BY inn) USING (inn)
WHERE inn <> ultimate_parent GROUP BY ultimate_parent"""
