"""DuckDB SQL equivalents of the results returned by the API jobs."""

from martloom.plans.responses_sql import (
    IS_BLANK_BODY,
    QUALIFY_LATEST,
    PARSED_RESPONSES,
    documents_query,
    length,
)

_KEY_COLUMNS_SQL = (
    "doc ->> 'inn' AS inn, doc ->> 'ogrn' AS ogrn, doc ->> 'focusHref' AS focusHref"
)

CLASSIFIED_RESPONSES = f"""
SELECT response_id, endpoint, inn,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            WHEN {IS_BLANK_BODY} THEN 'blank' WHEN documents IS NULL THEN 'malformed'
            WHEN len(documents) = 0 THEN 'not_found'
            WHEN len(list_filter(documents, lambda d:
                     (d ->> 'inn') || (d ->> 'ogrn') || (d ->> 'focusHref') IS NULL)) > 0
            THEN 'missing_key' ELSE 'ok' END AS verdict,
       if(http_status = 200, CAST(len(documents) AS INTEGER), NULL) AS documents
FROM ({PARSED_RESPONSES})"""

PROFILES = f"""
WITH chosen AS (SELECT * FROM ({PARSED_RESPONSES}) WHERE endpoint = 'req' AND http_status = 200 {QUALIFY_LATEST})
SELECT {_KEY_COLUMNS_SQL}, doc ->> '$.org.name.short' AS short_name,
       CAST(doc ->> '$.org.status.dissolved' AS BOOLEAN) AS dissolved,
       CAST(doc ->> '$.org.capital' AS BIGINT) AS capital, doc ->> '$.trader.fio' AS trader_fio,
       {length("doc -> '$.org.heads'")} AS heads, {length("doc -> '$.org.branches'")} AS branches,
       corrupt_record
FROM (SELECT unnest(documents) AS doc, NULL AS corrupt_record FROM chosen
      UNION ALL SELECT NULL, body FROM chosen WHERE documents IS NULL AND NOT {IS_BLANK_BODY})"""

JOINED_PROFILES = f"""
SELECT inn, ogrn, focusHref, req ->> '$.org.name.short' AS short_name,
       {length("contacts -> 'phones'")} AS phones, {length("buh -> 'forms'")} AS forms,
       contacts ->> 'updated' AS contacts_updated, buh ->> 'updated' AS buh_updated
FROM (SELECT {_KEY_COLUMNS_SQL}, doc AS req FROM ({documents_query("req")}))
JOIN (SELECT {_KEY_COLUMNS_SQL}, doc AS contacts FROM ({documents_query("contacts")}))
    USING (inn, ogrn, focusHref)
JOIN (SELECT {_KEY_COLUMNS_SQL}, doc AS buh FROM ({documents_query("buh")})) USING (inn, ogrn, focusHref)"""
