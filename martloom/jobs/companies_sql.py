"""DuckDB reference queries for the company jobs."""

from martloom.plans.companies_sql import IDENTIFIED_COMPANIES
from martloom.plans.responses_sql import LATEST_USABLE

CURRENT_RECORDS = f"""
SELECT inn, update_date, guid, company_name AS nazvanie_organizacii, head_name AS rukovoditel,
       revenue_2021 AS viruchka_2021, count(*) OVER (PARTITION BY inn) AS versions
FROM ({IDENTIFIED_COMPANIES})
QUALIFY row_number() OVER (
    PARTITION BY inn
    ORDER BY update_date DESC NULLS LAST, guid DESC NULLS LAST, company_name DESC NULLS LAST,
             head_name DESC NULLS LAST, revenue_2021 DESC NULLS LAST) = 1"""

COMPANY_MART = f"""
WITH register AS (
    SELECT *, true AS listed FROM ({IDENTIFIED_COMPANIES})
    QUALIFY row_number() OVER (
        PARTITION BY inn
        ORDER BY update_date DESC NULLS LAST, guid DESC NULLS LAST, company_name DESC NULLS LAST,
                 head_name DESC NULLS LAST, revenue_2021 DESC NULLS LAST,
                 status_type DESC NULLS LAST, employee_count DESC NULLS LAST,
                 phone DESC NULLS LAST) = 1),
said AS (
    SELECT inn, any_value(doc) FILTER (endpoint = 'req') AS req,
           any_value(doc -> 'staff') FILTER (endpoint = 'analytics') AS counted,
           any_value(doc -> '$.forms[*]') FILTER (endpoint = 'buh') AS forms,
           any_value(doc ->> '$.phones[*]') FILTER (endpoint = 'contacts') AS numbers
    FROM (SELECT inn, endpoint, r.documents[1] AS doc FROM ({LATEST_USABLE}) r) GROUP BY inn)
SELECT inn, listed IS NOT NULL AS in_register, req IS NOT NULL AS in_service,
       coalesce(req ->> '$.org.name.short', req ->> '$.trader.fio', company_name) AS name,
       coalesce(req ->> '$.org.status.text', status_type) AS status,
       coalesce(if(json_type(counted) LIKE '%BIGINT', TRY_CAST(counted AS BIGINT), NULL),
                employee_count) AS staff,
       coalesce(CAST(list_filter(
           flatten([form -> '$.lines[*]' FOR form IN forms IF (form ->> 'year') = '2021']),
           lambda line: (line ->> 'code') = '2110')[-1] ->> 'value' AS DECIMAL(21, 2)),
           revenue_2021) AS revenue_2021,
       nullif(array_to_string(list_sort(list_distinct([
           nullif(regexp_replace(number, '[^0-9]', '', 'g'), '')
           FOR number IN list_concat(numbers, string_split(phone, ','))])), ','), '') AS phones
FROM register FULL JOIN said USING (inn) WHERE listed OR req IS NOT NULL"""
