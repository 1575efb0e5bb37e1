"""DuckDB SQL for the only product query that needs no HTML parser. Expects views named after the tables."""

_HOST = "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:@]*)(?::[0-9]*)?(?:[/?#]|$)"

ALLOWED_SITE_PAGES = f"""
SELECT seq, url, lower(regexp_extract(url, '{_HOST}', 1)) AS host, html
FROM site_fetches
WHERE status = 200 AND html IS NOT NULL AND (host = 'shop.example' OR ends_with(host, '.shop.example'))
"""
