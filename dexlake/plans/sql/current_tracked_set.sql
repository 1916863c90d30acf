-- Addresses of the last valid whole-set subscription message.
WITH valid AS (
  SELECT sub_offset, try_cast(json_extract(try_cast(value AS JSON), '$.tracked_accounts') AS MAP(VARCHAR, VARCHAR)) AS m
  FROM subscription_msgs
  WHERE json_valid(value) AND json_type(try_cast(value AS JSON)) = 'OBJECT'
    AND json_type(try_cast(value AS JSON), '$.tracked_accounts') = 'OBJECT'
), last AS (
  SELECT * FROM valid WHERE m IS NOT NULL ORDER BY sub_offset DESC LIMIT 1
)
SELECT e.key AS address, e.value AS platform, sub_offset
FROM last, unnest(map_entries(m)) AS u(e)
