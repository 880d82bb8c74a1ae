WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT business_id, other_id FROM distances WHERE metres <= 200
), cores AS MATERIALIZED (
    SELECT business_id FROM neighbours GROUP BY business_id HAVING count(*) >= 4
), reached AS (
    SELECT business_id, business_id AS origin FROM cores
    UNION
    SELECT other_id, origin
    FROM reached JOIN cores USING (business_id) JOIN neighbours USING (business_id)
)
SELECT business_id, business_id IN (SELECT business_id FROM cores) AS is_core,
       min(origin) AS district_id
FROM located LEFT JOIN reached USING (business_id) GROUP BY business_id
