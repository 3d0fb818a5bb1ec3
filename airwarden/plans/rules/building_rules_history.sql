WITH remaining AS (
    SELECT * FROM changes QUALIFY change_id = max(change_id) OVER (PARTITION BY building_id, rule_no, changed_ts)
), periods AS (
    SELECT *, lead(changed_ts) OVER (PARTITION BY building_id, rule_no ORDER BY changed_ts) AS valid_to FROM remaining
)
SELECT building_id, rule_no, (row_number() OVER (PARTITION BY building_id, rule_no ORDER BY changed_ts))::INT AS version_no,
    change_id, changed_ts AS valid_from, valid_to, humidity_min, humidity_max, temperature_min, temperature_max, code
FROM periods WHERE NOT is_deleted
