-- Searches, drug finds and arrests per type of search named in the list.
WITH s AS (
  SELECT drugs_related_stop AS d, is_arrested AS a,
         list_distinct(list_filter(list_transform(string_split(search_type, ','), lambda t: regexp_replace(t, '^\s+|\s+$', '', 'g')), lambda t: t <> '')) AS types
  FROM stop_ledger WHERE search_conducted
), t AS (SELECT unnest(CASE WHEN len(types) > 0 THEN types ELSE ['None'] END) AS search_type, d, a FROM s)
SELECT search_type, count(*) AS searches, count(*) FILTER (WHERE d) AS drug_finds, count(*) FILTER (WHERE a) AS arrests,
       CAST((20000 * count(*) FILTER (WHERE d) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS drug_rate,
       CAST((20000 * count(*) FILTER (WHERE a) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS arrest_rate
FROM t GROUP BY 1 ORDER BY drug_rate DESC, search_type
