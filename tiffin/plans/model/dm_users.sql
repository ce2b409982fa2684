-- Each user's first valid version.
SELECT read_id AS id, _id AS user_id, name AS user_name, login AS user_login
FROM user_docs
WHERE update_ts > TIMESTAMP '2022-01-01' AND name IS NOT NULL AND login IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts, read_id) = 1
