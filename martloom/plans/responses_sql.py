"""DuckDB SQL equivalents of the API response log plans."""

# Deduplicated responses with a list of parsed documents. The list is null unless the body is a
# JSON object or an array of objects.
PARSED_RESPONSES = """
SELECT * EXCLUDE (parsed, elements),
       if(len(list_filter(elements, lambda e: coalesce(json_type(e), '') <> 'OBJECT')) = 0,
          elements, NULL) AS documents
FROM (SELECT *, CASE json_type(parsed) WHEN 'OBJECT' THEN [parsed]
                     WHEN 'ARRAY' THEN json_extract(parsed, '$[*]') END AS elements
      FROM (SELECT DISTINCT *, TRY_CAST(body AS JSON) AS parsed FROM api_responses))"""

IS_BLANK_BODY = r"regexp_full_match(coalesce(body, ''), '[ \t\r\n]*')"

USABLE_RESPONSES = f"SELECT * FROM ({PARSED_RESPONSES}) WHERE http_status = 200 AND documents IS NOT NULL"

QUALIFY_LATEST = """
QUALIFY row_number() OVER (
    PARTITION BY endpoint, inn ORDER BY fetched_at DESC, response_id DESC) = 1"""

LATEST_USABLE = f"{USABLE_RESPONSES} {QUALIFY_LATEST}"


def documents_query(endpoint: str) -> str:
    """Build a query that unnests an endpoint's latest usable responses into one ``doc`` per row."""
    return f"SELECT unnest(documents) AS doc FROM ({LATEST_USABLE}) WHERE endpoint = '{endpoint}'"


def length(array_expr: str) -> str:
    """Build a SQL expression for the length of a JSON array, or null for any other type."""
    return f"if(json_type({array_expr}) = 'ARRAY', CAST(json_array_length({array_expr}) AS INTEGER), NULL)"


INFERRED_PATHS = rf"""
WITH nodes AS (
    SELECT DISTINCT endpoint, regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
           CASE type WHEN 'OBJECT' THEN 'struct' WHEN 'UBIGINT' THEN 'bigint'
                     WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN NULL ELSE lower(type) END AS kind
    FROM (SELECT endpoint, unnest(documents) AS doc FROM ({USABLE_RESPONSES})), json_tree(doc)
    WHERE fullkey <> '$'),
typed AS (
    SELECT endpoint, path,
           CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
                ELSE 'string' END AS data_type
    FROM (FROM nodes UNION ALL SELECT endpoint, path || '[]', NULL FROM nodes WHERE kind = 'array')
    GROUP BY ALL)
SELECT * FROM typed t WHERE NOT EXISTS (
    SELECT 1 FROM typed above
    WHERE above.endpoint = t.endpoint AND above.data_type = 'string'
      AND (starts_with(t.path, above.path || '.') OR starts_with(t.path, above.path || '[]')))"""

EXPANDED_SCORES = f"""
SELECT doc ->> 'inn' AS inn, doc ->> 'ogrn' AS ogrn,
       CAST(doc ->> '$.scores.risk' AS DOUBLE) AS scores_risk,
       from_json(doc -> '$.scores.courts', '{{"cases": "BIGINT", "lost": "BIGINT"}}')
           AS scores_courts
FROM ({documents_query("analytics")})"""

COMPANY_PHONES = f"""
SELECT doc ->> 'inn' AS inn, doc ->> 'ogrn' AS ogrn, doc ->> 'updated' AS updated, phones
FROM ({documents_query("contacts")}) LEFT JOIN unnest(doc ->> '$.phones[*]') p (phones) ON true"""

WIDE_REGISTRATIONS = f"""
SELECT doc ->> 'focusHref' AS focusHref, doc ->> 'inn' AS inn, doc ->> 'ogrn' AS ogrn,
       doc ->> '$.org.address.city' AS org_address_city,
       doc ->> '$.org.address.regionCode' AS org_address_regionCode,
       doc ->> '$.org.address.street' AS org_address_street,
       from_json(doc -> '$.org.branches', '[{{"city": "VARCHAR", "phones": ["VARCHAR"]}}]')
           AS org_branches,
       CAST(doc ->> '$.org.capital' AS BIGINT) AS org_capital,
       from_json(doc -> '$.org.heads', '[{{"fio": "VARCHAR", "position": "VARCHAR"}}]')
           AS org_heads,
       doc ->> '$.org.kpp' AS org_kpp, doc ->> '$.org.name.full' AS org_name_full,
       doc ->> '$.org.name.short' AS org_name_short, doc ->> '$.org.registered' AS org_registered,
       CAST(doc ->> '$.org.status.dissolved' AS BOOLEAN) AS org_status_dissolved,
       doc ->> '$.org.status.text' AS org_status_text, doc ->> '$.trader.fio' AS trader_fio,
       doc ->> '$.trader.registered' AS trader_registered
FROM ({documents_query("req")})"""

FLAT_REGISTRATIONS = f"""
SELECT focusHref, inn, ogrn, org_address_city, org_address_regionCode, org_address_street,
       branch.city AS org_branches_city, phone AS org_branches_phones, org_capital,
       head.fio AS org_heads_fio, head.position AS org_heads_position, org_kpp, org_name_full,
       org_name_short, org_registered, org_status_dissolved, org_status_text, trader_fio,
       trader_registered
FROM ({WIDE_REGISTRATIONS})
LEFT JOIN unnest(org_heads) h (head) ON true
LEFT JOIN unnest(org_branches) b (branch) ON true
LEFT JOIN unnest(branch.phones) p (phone) ON true"""

FIELD_DRIFT = f"""
SELECT endpoint, key AS field,
       CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS kind,
       count(*) AS documents, count(*) / min(total) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, count(*) OVER (PARTITION BY endpoint) AS total
      FROM (SELECT endpoint, fetched_at, unnest(documents) AS doc FROM ({USABLE_RESPONSES}))),
     json_each(doc)
GROUP BY ALL"""
