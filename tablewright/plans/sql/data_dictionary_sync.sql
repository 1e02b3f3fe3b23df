-- Column metadata after upserting the reduced dictionary entries (empty text as NULL, last line wins).
WITH e AS (
  SELECT line_no, nullif(catalog_name, '') AS catalog_name, nullif(schema_name, '') AS schema_name,
         nullif(table_name, '') AS table_name, nullif(column_name, '') AS column_name,
         nullif(column_comment, '') AS column_comment, nullif(proposed_tag_key, '') AS tag_key,
         nullif(proposed_tag_value, '') AS tag_value
  FROM dictionary_entries
), r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name, table_name, column_name, tag_key
                                              ORDER BY line_no DESC) AS rn FROM e) WHERE rn = 1
)
SELECT CASE WHEN m.column_name IS NOT NULL THEN m.catalog_name ELSE r.catalog_name END AS catalog_name,
       CASE WHEN m.column_name IS NOT NULL THEN m.schema_name ELSE r.schema_name END AS schema_name,
       CASE WHEN m.column_name IS NOT NULL THEN m.table_name ELSE r.table_name END AS table_name,
       CASE WHEN m.column_name IS NOT NULL THEN m.column_name ELSE r.column_name END AS column_name,
       CASE WHEN r.column_name IS NOT NULL THEN r.column_comment ELSE m.column_comment END AS column_comment,
       CASE WHEN m.column_name IS NOT NULL THEN m.tag_key ELSE r.tag_key END AS tag_key,
       CASE WHEN r.column_name IS NOT NULL THEN r.tag_value ELSE m.tag_value END AS tag_value
FROM column_metadata m FULL OUTER JOIN r
  ON m.catalog_name IS NOT DISTINCT FROM r.catalog_name AND m.schema_name IS NOT DISTINCT FROM r.schema_name
 AND m.table_name IS NOT DISTINCT FROM r.table_name AND m.column_name IS NOT DISTINCT FROM r.column_name
 AND m.tag_key IS NOT DISTINCT FROM r.tag_key
