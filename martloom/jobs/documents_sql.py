"""DuckDB reference queries for the document jobs."""

from martloom.plans.responses_sql import USABLE_RESPONSES

ANALYTICS_HISTORY = f"""
SELECT response_id, CAST(position AS INTEGER) AS position, fetched_at, doc ->> 'inn' AS inn,
       CAST(doc ->> '$.scores.risk' AS DOUBLE) AS risk,
       CAST(doc ->> '$.scores.courts.cases' AS BIGINT) AS cases, doc ->> 'staff' AS staff,
       doc ->> 'oldRating' AS oldRating, CAST(doc ->> 'massAddress' AS BOOLEAN) AS massAddress
FROM (SELECT response_id, fetched_at, generate_subscripts(r.documents, 1) AS position,
             unnest(r.documents) AS doc
      FROM ({USABLE_RESPONSES}) r WHERE endpoint = 'analytics')"""
