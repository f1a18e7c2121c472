-- Who writes accepted answers fastest: mean wait in minutes per answering user.
-- Parameters: :posts_table, :users_table, :min_delay_seconds, :min_answers.
-- Creation times count only in the exact shape yyyy-MM-dd'T'HH:mm:ss.SSS and are UTC.
WITH timed_posts AS (
    SELECT id, posttypeid, acceptedanswerid, owneruserid,
           CASE WHEN creationdate RLIKE '^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}$'
                THEN unix_seconds(try_to_timestamp(concat(creationdate, 'Z'), 'yyyy-MM-dd''T''HH:mm:ss.SSSX'))
           END AS posted_at
    FROM IDENTIFIER(:posts_table)
),
waits AS (
    SELECT reply.owneruserid, reply.posted_at - asked.posted_at AS waited
    FROM timed_posts AS reply
    INNER JOIN timed_posts AS asked
        ON reply.posttypeid = 2 AND asked.posttypeid = 1 AND reply.id = asked.acceptedanswerid
    WHERE reply.owneruserid IS NOT NULL
),
speeds AS (
    SELECT owneruserid, count(*) AS answers_count, sum(waited) AS total_wait
    FROM waits
    WHERE waited > :min_delay_seconds
    GROUP BY owneruserid
)
SELECT speeds.owneruserid,
       double(total_wait) / double(60 * answers_count) AS mean_time_delta,
       answers_count,
       account.displayname,
       account.reputation
FROM IDENTIFIER(:users_table) AS account
INNER JOIN speeds ON speeds.owneruserid = account.id
WHERE answers_count >= :min_answers
ORDER BY mean_time_delta, speeds.owneruserid
