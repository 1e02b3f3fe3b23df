-- Comment and tag differences between the reduced dictionary entries and the column metadata.
WITH e AS (
  SELECT line_no, nullif(catalog_name, '') AS catalog_name, nullif(schema_name, '') AS schema_name,
         nullif(table_name, '') AS table_name, nullif(column_name, '') AS column_name,
         nullif(column_comment, '') AS column_comment, nullif(proposed_tag_key, '') AS tag_key,
         nullif(proposed_tag_value, '') AS tag_value
  FROM dictionary_entries
), d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name, table_name, column_name, tag_key
                                              ORDER BY line_no DESC) AS rn FROM e) WHERE rn = 1
), dc AS (
  SELECT catalog_name, schema_name, table_name, column_name, arg_max(column_comment, line_no) AS declared_value
  FROM d WHERE column_comment IS NOT NULL GROUP BY ALL
), cc AS (
  SELECT catalog_name, schema_name, table_name, column_name, max(nullif(trim(column_comment), '')) AS current_value
  FROM column_metadata WHERE nullif(trim(column_comment), '') IS NOT NULL GROUP BY ALL
), comments AS (
  SELECT coalesce(dc.catalog_name, cc.catalog_name) AS catalog_name, coalesce(dc.schema_name, cc.schema_name) AS schema_name,
         coalesce(dc.table_name, cc.table_name) AS table_name, coalesce(dc.column_name, cc.column_name) AS column_name,
         'comment' AS item,
         CASE WHEN cc.current_value IS NULL THEN 'add' WHEN dc.declared_value IS NULL THEN 'remove'
              WHEN dc.declared_value <> cc.current_value THEN 'change' END AS change,
         dc.declared_value, cc.current_value
  FROM dc FULL OUTER JOIN cc USING (catalog_name, schema_name, table_name, column_name)
), dt AS (
  SELECT catalog_name, schema_name, table_name, column_name, tag_key, tag_value AS declared_value FROM d WHERE tag_key IS NOT NULL
), ct AS (
  SELECT catalog_name, schema_name, table_name, column_name, tag_key, max(tag_value) AS current_value
  FROM column_metadata WHERE tag_key IS NOT NULL GROUP BY ALL
), tagged AS (SELECT DISTINCT catalog_name, schema_name, table_name, column_name FROM dt),
tags AS (
  SELECT coalesce(dt.catalog_name, ct.catalog_name) AS catalog_name, coalesce(dt.schema_name, ct.schema_name) AS schema_name,
         coalesce(dt.table_name, ct.table_name) AS table_name, coalesce(dt.column_name, ct.column_name) AS column_name,
         'tag:' || coalesce(dt.tag_key, ct.tag_key) AS item,
         CASE WHEN ct.tag_key IS NULL THEN 'add'
              WHEN dt.tag_key IS NULL AND EXISTS (SELECT 1 FROM tagged g WHERE g.catalog_name = ct.catalog_name
                   AND g.schema_name = ct.schema_name AND g.table_name = ct.table_name AND g.column_name = ct.column_name)
                THEN 'remove'
              WHEN dt.tag_key IS NOT NULL AND dt.declared_value IS DISTINCT FROM ct.current_value THEN 'change' END AS change,
         dt.declared_value, ct.current_value
  FROM dt FULL OUTER JOIN ct USING (catalog_name, schema_name, table_name, column_name, tag_key)
), commented AS (
  SELECT catalog_name, schema_name, table_name, column_name FROM dc
  UNION SELECT catalog_name, schema_name, table_name, column_name FROM cc
), undocumented AS (
  SELECT DISTINCT m.catalog_name, m.schema_name, m.table_name, m.column_name, 'column' AS item, 'undocumented' AS change,
         CAST(NULL AS VARCHAR) AS declared_value, CAST(NULL AS VARCHAR) AS current_value
  FROM column_metadata m
  WHERE m.column_name NOT IN ('created_at', 'created_by', 'updated_at', 'updated_by')
    AND NOT EXISTS (SELECT 1 FROM commented c WHERE c.catalog_name = m.catalog_name AND c.schema_name = m.schema_name
                    AND c.table_name = m.table_name AND c.column_name = m.column_name)
    AND EXISTS (SELECT 1 FROM commented c WHERE c.catalog_name = m.catalog_name AND c.schema_name = m.schema_name
                AND c.table_name = m.table_name)
)
SELECT * FROM comments WHERE change IS NOT NULL
UNION ALL SELECT * FROM tags WHERE change IS NOT NULL
UNION ALL SELECT * FROM undocumented
