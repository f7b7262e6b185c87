WITH located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules (verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), suspected AS (
    SELECT *, CASE WHEN list_has_any(string_split_regex(host, '[.-]'),
        ['ads', 'adult', 'bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'spam', 'tracker', 'xxx'])
        THEN host END AS listed_host
    FROM located
)
SELECT page_id, page.host, page.path, rules.host || rules.path AS rule,
    coalesce(rules.verdict, if(listed_host IS NULL, 'allow', 'block')) AS verdict, listed_host
FROM suspected page
LEFT JOIN rules ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
