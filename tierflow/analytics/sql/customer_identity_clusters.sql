-- uses: clean_customers
WITH RECURSIVE people AS (
    SELECT customer_id, email, regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone FROM clean_customers
), links (here, there) AS (
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (phone) WHERE replace(phone, '0', '') <> ''
), reached (customer_id, here) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, there FROM reached JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
