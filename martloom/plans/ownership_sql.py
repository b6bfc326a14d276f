"""DuckDB SQL equivalents of the ownership plans."""

from martloom.plans.companies_sql import IDENTIFIED_COMPANIES
from martloom.plans.responses_sql import LATEST_USABLE

AFFILIATES = f"""
WITH known AS (SELECT inn, bool_or(is_active IS false) AS closed FROM ({IDENTIFIED_COMPANIES}) GROUP BY inn),
linking AS (
    SELECT DISTINCT * FROM (
        SELECT inn, 'head' AS link, head_name AS value FROM ({IDENTIFIED_COMPANIES})
        UNION ALL SELECT inn, 'address', legal_address FROM ({IDENTIFIED_COMPANIES})
        UNION ALL SELECT inn, 'founder', unnest(r.documents[1] ->> '$.founders[*].inn')
                  FROM ({LATEST_USABLE}) r WHERE endpoint = 'egrDetails')
    JOIN known USING (inn) WHERE value <> ''),
pairs AS (SELECT a.inn, link, b.inn AS other, b.closed
          FROM linking a JOIN linking b USING (link, value) WHERE a.inn <> b.inn)
SELECT inn, count(DISTINCT other) FILTER (link = 'head') AS by_head,
       count(DISTINCT other) FILTER (link = 'address') AS by_address,
       count(DISTINCT other) FILTER (link = 'founder') AS by_founder,
       count(DISTINCT other) AS affiliates,
       count(DISTINCT other) FILTER (pairs.closed) AS closed_affiliates
FROM known LEFT JOIN pairs USING (inn) GROUP BY inn"""
