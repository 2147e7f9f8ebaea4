"""A scorer that counts positive and negative words. Needs no model and runs entirely in the JVM."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    md5,
    struct,
    when,
    zeroifnull,
)

from presslake.functions.rows import content_checksums, once
from presslake.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from presslake.functions.text import words
from presslake.operators.joins import join_lookup
from presslake.scoring.verdicts import NEUTRAL_SCORE, compute_scorer_id

MAX_INLINE_TERMS = 20_000

# Only terms matching this pattern can equal a lowercased word. They are also safe to quote in SQL.
_WORD_LIKE = r"\A[\p{L}\p{M}]+\z"


class WordListScorer:
    """A lexicon-based scorer: the majority polarity sets the label and the margin sets the score.

    ``terms_df`` has ``term`` and ``weight`` columns; only the sign of the weight is used. Lists of
    up to ``max_inline_terms`` terms are inlined into the query plan to avoid a shuffle. Longer
    lists are joined instead and produce the same predictions.
    """

    def __init__(
        self, terms_df: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
    ) -> None:
        valid_terms_df = terms_df.filter(
            (col("weight") != 0) & col("term").rlike(_WORD_LIKE)
        )
        self._terms = valid_terms_df.select(
            "term", (col("weight") > 0).alias("is_good")
        )
        term_rows = self._terms.take(max_inline_terms + 1)
        self._inline = term_rows if len(term_rows) <= max_inline_terms else None

    @cached_property
    def identity(self) -> str:
        """An ID derived from an order-independent checksum of the valid terms and their polarity."""
        checksums = self._terms.agg(*content_checksums(self._terms.columns)).first()
        return compute_scorer_id("word-list", *map(str, checksums))

    def judge(self, df: DataFrame) -> DataFrame:
        """Add a ``verdict`` column with the prediction for each ``model_text``."""
        counts_df = (
            self._count_by_join(df) if self._inline is None else self._count_inline(df)
        )
        pos_count = zeroifnull("hits.good")
        neg_count = zeroifnull("hits.bad")
        label = (
            when(pos_count > neg_count, POSITIVE)
            .when(pos_count < neg_count, NEGATIVE)
            .otherwise(NEUTRAL)
        )
        score = NEUTRAL_SCORE + NEUTRAL_SCORE * F.abs(pos_count - neg_count) / greatest(
            pos_count + neg_count, lit(1)
        )
        prediction = struct(label.alias("label"), score.cast("float").alias("score"))
        return counts_df.select(*df.columns, prediction.alias("verdict"))

    def _count_inline(self, df: DataFrame) -> DataFrame:
        def count_matches(is_positive: bool) -> Column:
            # Build a single SQL expression, because ``isin`` makes a JVM call for every term.
            terms_sql = "', '".join(
                row.term for row in self._inline if row.is_good == is_positive
            )
            return array_size(
                expr(f"filter(model_words, word -> word IN ('{terms_sql}'))")
            )

        hits = struct(
            count_matches(True).alias("good"), count_matches(False).alias("bad")
        )
        return df.withColumn("model_words", words("model_text")).withColumn(
            "hits", once(hits)
        )

    def _count_by_join(self, df: DataFrame) -> DataFrame:
        text_id = md5("model_text").alias("text_id")
        texts_df = df.select("model_text").distinct()
        tokens_df = texts_df.select(text_id, explode(words("model_text")).alias("term"))
        is_positive = col("is_good")
        hits = struct(
            count_if(is_positive).alias("good"), count_if(~is_positive).alias("bad")
        )
        counts_df = (
            join_lookup(tokens_df, self._terms, ["term"], "inner")
            .groupBy("text_id")
            .agg(hits.alias("hits"))
        )
        return join_lookup(df.select("*", text_id), counts_df, ["text_id"])
