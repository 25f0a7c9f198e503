-- Every history line with its cells read, and with the reason if it is set aside.
WITH trimmed AS (
    SELECT line_no,
           regexp_replace(COLUMNS(* EXCLUDE (line_no, feed)), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM history_rows
), cells AS (
    SELECT line_no,
           coalesce(state_text, '') AS spelling,
           try_cast(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS report_date,
           try_cast(regexp_extract(
               COLUMNS('_met$|shortage'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
           ) AS DECIMAL(18, 4))
    FROM trimmed
), screened AS (
    SELECT cells.*,
           coalesce(target_name, spelling) AS state_name,
           CASE WHEN spelling IN (SELECT raw_name FROM name_rules WHERE rule_kind = 'non_state')
                THEN 'non_state'
                WHEN spelling = '' THEN 'blank_name'
                WHEN report_date IS NULL THEN 'bad_date' END AS fault
    FROM cells LEFT JOIN name_rules ON raw_name = spelling AND rule_kind = 'history_alias'
)
SELECT screened.*, feed, state_text, date_text,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN line_no < max(line_no) OVER (PARTITION BY fault, report_date, state_name)
            THEN 'superseded' END AS reason
FROM screened JOIN history_rows USING (line_no)
