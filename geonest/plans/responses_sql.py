"""DuckDB statements of what the response jobs return (test oracles)."""

RESPONSE_FETCH_REPORT_SQL = """
SELECT http_status, content_type, count(*) AS responses, count(DISTINCT request_url) AS distinct_urls,
       count(*) - count(DISTINCT request_url) AS refetches,
       count(*) FILTER (WHERE body IS NULL OR NOT json_valid(body)) AS unparseable,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM api_responses GROUP BY http_status, content_type
"""
