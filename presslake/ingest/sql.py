"""DuckDB reference SQL for producer output and message decoding."""

from presslake.schemas import RECORD

# All responses; ``doc`` holds the JSON object if the poll succeeded.
RESPONSES = """
    SELECT *, CASE WHEN http_status < 400 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                   THEN body END AS doc
    FROM feed_responses"""

LISTED_ARTICLES = f"""
    SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM (SELECT * EXCLUDE (body, doc), json_extract(doc, '$.articles[*]') AS items
          FROM ({RESPONSES}))"""

SENT_ARTICLES = f"""
    SELECT *, item ->> 'url' AS url FROM ({LISTED_ARTICLES})
    WHERE (item ->> 'title') <> '' AND (item ->> 'url') <> ''"""

PUBLISHED_MESSAGES = f"""
    SELECT md5(url) AS msg_key, md5(url) AS article_id, item ->> 'title' AS title,
           if(json_exists(item, 'description'), item ->> 'description', '') AS description,
           url, item ->> '$.source.name' AS source, category,
           if(json_exists(item, 'author'), item ->> 'author', 'unknown') AS author,
           if(json_exists(item, 'publishedAt'), item ->> 'publishedAt', '') AS published_at,
           replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ingested_at
    FROM ({SENT_ARTICLES})"""

_FIELDS = ", ".join(f"doc ->> '{name}' AS {name}" for name in RECORD.names)


def decoded(messages: str) -> str:
    """Return SQL adding each message's nine fields and ``doc``, its JSON object if well-formed."""
    return f"""
    SELECT *, {_FIELDS}
    FROM (SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
          FROM (SELECT *, TRY_CAST(TRY(decode(msg_value)) AS JSON) AS parsed FROM {messages}))"""


DECODED_MESSAGES = decoded("topic_messages")

READABLE_MESSAGES = f"SELECT * FROM ({DECODED_MESSAGES}) WHERE doc IS NOT NULL"
