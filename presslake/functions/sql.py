"""DuckDB equivalents of the shared column expressions, for the other packages' ``sql`` modules.

Those modules hold reference queries written for clarity rather than scale. The tests run them in
DuckDB and compare the results with Spark's.
"""

PUBLISHED_PATTERN = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'"

PUBLISHED_TIME = f"""
    CASE WHEN regexp_full_match(published_at, {PUBLISHED_PATTERN}) AND published_at >= '0001'
         THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END"""

WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

POLARITY_COUNTS = """
    count(*) FILTER (sentiment_label = 'POSITIVE') AS positive_count,
    count(*) FILTER (sentiment_label = 'NEGATIVE') AS negative_count"""

LABEL_COUNTS = f"""{POLARITY_COUNTS},
    count(*) FILTER (sentiment_label = 'NEUTRAL') AS neutral_count"""


def normalize_text(text: str) -> str:
    """Return SQL that lowercases text and trims leading and trailing spaces."""
    return f"lower(trim({text}, ' '))"


def words(text: str) -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return rf"list_transform(regexp_extract_all({text}, '\p{{L}}+'), lambda run: lower(run))"


def week_start(day: str) -> str:
    """Return SQL for the Monday on or before a date."""
    return f"CAST(date_trunc('week', {day}) AS DATE)"
