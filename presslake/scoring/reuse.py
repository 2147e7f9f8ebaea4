"""Prediction caching, so that a model scores each distinct text only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    md5,
    struct,
    when,
)

from presslake.functions.sentiment import LABELS, has_valid_score
from presslake.operators.joins import join_lookup
from presslake.operators.ranking import first_row_per_group
from presslake.schemas import SENTIMENT, TEXT, schema_of
from presslake.scoring.verdicts import (
    FAILED,
    SCORED,
    Scorer,
    add_predictions,
    scorable_text,
)
from presslake.sources.files import join_path
from presslake.sources.keyed_table import KeyedTable
from presslake.sources.scratch import checkpoint_and_measure

CACHED_PREDICTION = schema_of(schema_of(text_md5=TEXT), SENTIMENT)


class PredictionCache:
    """A cache of predictions keyed by scorer identity and the MD5 hash of the input text.

    The latest valid prediction in the gold DataFrame ``archive`` takes precedence, followed by one
    cached by the same scorer in an earlier run. Only cache misses are sent to ``scorer``, and only
    new predictions are written. The cache implements ``Scorer``, so any job can use it in place of
    the model.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scorer: Scorer,
        archive: DataFrame | None = None,
    ) -> None:
        self.identity = scorer.identity
        if self.identity is None:
            raise ValueError(
                "verdicts can only be stored for a scorer that has an identity"
            )
        self.table = KeyedTable(
            spark, join_path(path, self.identity), CACHED_PREDICTION, ["text_md5"]
        )
        self._scorer = scorer
        self._archive = archive

    def resolve(self, articles_df: DataFrame) -> DataFrame:
        """Return a prediction and a ``reused`` flag for each distinct scorable description."""
        texts_df = articles_df.select(scorable_text("description").alias("model_text"))
        return self._resolve(texts_df).drop("outcome")

    def judge(self, df: DataFrame) -> DataFrame:
        """Add a ``verdict`` column with the prediction for each ``model_text``."""
        prediction = expr(
            "struct(sentiment_label AS label, sentiment_score AS score) AS verdict"
        )
        lookup_df = (
            self._resolve(df)
            .filter(col("outcome") != FAILED)
            .select("text_md5", prediction)
        )
        keyed_df = df.withColumn("text_md5", md5("model_text"))
        return join_lookup(keyed_df, lookup_df, ["text_md5"]).select(
            *df.columns, "verdict"
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        texts_df = df.selectExpr("md5(model_text) AS text_md5", "model_text AS text")
        joined_df = texts_df.filter(isnotnull("text")).dropDuplicates(["text_md5"])
        sources = {"stored": self.table.read()}
        if self._archive is not None:
            sources = {"archived": _get_archived_predictions(self._archive), **sources}
        for name, predictions_df in sources.items():
            lookup_df = predictions_df.select(
                "text_md5", struct(*SENTIMENT.names).alias(name)
            )
            joined_df = joined_df.join(lookup_df, "text_md5", "left")

        cached_prediction = coalesce(*sources)
        scored_df = add_predictions(
            joined_df, self._scorer, when(cached_prediction.isNull(), col("text"))
        )
        is_new = col("outcome") == SCORED
        resolved_df, metrics = checkpoint_and_measure(
            scored_df.select(
                "text_md5",
                cached_prediction.isNotNull().alias("reused"),
                *(
                    coalesce(cached_prediction[name], name).alias(name)
                    for name in SENTIMENT.names
                ),
                "outcome",
            ),
            new=count_if(is_new),
        )
        if metrics["new"]:
            self.table.commit(resolved_df.filter(is_new))
        return resolved_df


def _get_archived_predictions(gold: DataFrame) -> DataFrame:
    is_valid = col("sentiment_label").isin(*LABELS) & has_valid_score()
    keyed_df = gold.filter(is_valid).withColumn(
        "text_md5", md5(scorable_text("description"))
    )
    return first_row_per_group(
        keyed_df, ["text_md5"], [desc("processing_date"), "article_id"]
    )
