-- uses: clean_customers
-- DuckDB counts edits in bytes, so each pair's characters are first renamed to single bytes.
WITH people AS (
    SELECT *, string_split(lower(first_name || ' ' || last_name), '') AS letters FROM clean_customers
)
SELECT customer_a, customer_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], ''))::INTEGER AS name_distance,
    same_email
FROM (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.email = b.email AS same_email,
        a.letters AS letters_a, b.letters AS letters_b, list_distinct(a.letters || b.letters) AS alphabet
    FROM people a
    JOIN people b USING (country, postal_zip_code)
    WHERE a.customer_id < b.customer_id AND abs(len(a.letters) - len(b.letters)) <= 2
)
WHERE name_distance <= 2
