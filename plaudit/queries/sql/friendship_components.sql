-- Only a user who is smaller than all of their friends can name a component.
WITH RECURSIVE reached AS (
    SELECT node AS user_id, node AS origin FROM degrees
    WHERE node IS NOT NULL AND node NOT IN (SELECT user_id FROM friends WHERE friend_id < user_id)
    UNION
    SELECT friend_id, origin FROM reached JOIN friends USING (user_id) WHERE friend_id > origin
)
SELECT user_id, min(origin) AS component_id,
       count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY user_id
