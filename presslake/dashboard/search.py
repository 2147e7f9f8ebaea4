"""Relevance search over titles and descriptions with BM25 (Robertson and Zaragoza, 2009)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    log1p,
    posexplode_outer,
    size,
    try_divide,
    when,
    zeroifnull,
)

from presslake.functions.rows import once
from presslake.functions.text import full_text, words
from presslake.operators.joins import join_lookup
from presslake.operators.ranking import top_n_per_group
from presslake.sources.scratch import checkpoint_and_measure

BM25_K1 = 1.2
BM25_B = 0.75
MAX_RESULTS = 10

# Round relevance when ranking, so that floating-point summation order cannot break ties.
RANKING_PLACES = 6


def ranked_search(
    articles: DataFrame, searches: DataFrame, limit: int = MAX_RESULTS
) -> DataFrame:
    """Return the top articles by BM25 score for each ``filter_id`` and ``search_text``.

    All searches share a single scan of the texts, and only query terms are indexed.
    """
    distinct_terms = array_distinct(words("search_text"))
    query_terms = searches.select("filter_id", explode(distinct_terms).alias("word"))
    postings, corpus_stats = checkpoint_and_measure(
        _postings(articles, query_terms),
        documents=F.sum("documents"),
        mean_length=try_divide(
            F.sum(col("documents") * col("length")), F.sum("documents")
        ),
    )
    postings = postings.filter(isnotnull("word"))

    doc_freq = count("*")
    idf = log1p((lit(corpus_stats["documents"]) - doc_freq + 0.5) / (doc_freq + 0.5))
    idf_weights = (
        postings.groupBy("word").agg(idf.alias("rarity")).join(query_terms, "word")
    )

    relative_length = col("length") / lit(corpus_stats["mean_length"])
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_score = (
        col("rarity")
        * (BM25_K1 + 1)
        * col("frequency")
        / (col("frequency") + length_norm)
    )
    scores = (
        join_lookup(postings, idf_weights, ["word"], "inner")
        .groupBy("filter_id", "article_id")
        .agg(F.sum(term_score).alias("relevance"))
    )
    order = [F.round("relevance", RANKING_PLACES).desc(), "article_id"]
    top_results = top_n_per_group(scores, ["filter_id"], order, limit)
    return top_results.select("filter_id", "rank_no", "article_id", "relevance")


def _postings(articles: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Build postings with each query term's ``frequency`` per article and the article ``length``.

    For the corpus statistics, each article is counted once in ``documents``, at its first token.
    If that token is not a query term, the count goes to a row with a null word and article id,
    one per length.
    """
    vocabulary = query_terms.select(col("word").alias("token"), "word").distinct()
    tokens = articles.select(
        "article_id", once(words(full_text())).alias("tokens")
    ).select("article_id", size("tokens").alias("length"), "tokens")
    occurrences = tokens.select(
        "article_id", "length", posexplode_outer("tokens").alias("place", "token")
    )
    is_first_token = zeroifnull("place") == 0
    is_query_term = isnotnull("word")
    return (
        join_lookup(occurrences, vocabulary, ["token"])
        .filter(is_query_term | is_first_token)
        .groupBy(
            when(is_query_term, col("article_id")).alias("article_id"), "length", "word"
        )
        .agg(count("*").alias("frequency"), count_if(is_first_token).alias("documents"))
    )
