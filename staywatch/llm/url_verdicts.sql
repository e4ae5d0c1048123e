WITH urls AS (
    SELECT page_id,
        translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        part.path AS path,
        part.host || part.path || part.query AS target
    FROM (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS part
        FROM pages
    )
), sites(action, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), patterns AS (
    SELECT pattern, replace(replace(replace(pattern, '.', '\.'), '^', '(^|$|[^a-z0-9])'), '*', '.*') AS expression
    FROM unnest([
        '^casino^', '^bets^', '^betting^', '^online-poker^', '^ads-track^', '^adserver^', '^ads.*/click^', '^porn^',
        '^xxx^', '^adult-x', '^cheap-pills^', '^link-farm^', '^spam-farm^', '/wp-login.php^', '/wp-admin/',
        '/download/*.exe^'
    ]) AS listed(pattern)
), by_site AS (
    SELECT page_id, sites.host || sites.path AS rule, action
    FROM urls JOIN sites ON ends_with('.' || urls.host, '.' || sites.host) AND starts_with(urls.path, sites.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), by_pattern AS (
    SELECT page_id, pattern
    FROM urls ANTI JOIN by_site USING (page_id) JOIN patterns ON regexp_matches(target, expression, 'is')
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(action, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM urls LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
