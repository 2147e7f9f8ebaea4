"""A naive Bayes text classifier over hashed word features, trained in a single pass.

Uses complement naive Bayes (Rennie et al., ICML 2003) because the categories are highly imbalanced
and standard naive Bayes is biased towards the majority class.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    lit,
    struct,
)

from presslake.functions.text import words
from presslake.scoring.verdicts import compute_scorer_id

HASHED_FEATURES = 2**17


@dataclass(frozen=True)
class TextClassifier:
    """A fitted classifier. Feature hashing keeps the model size independent of the vocabulary.

    When trained on sentiment labels, it can also be used as a scorer for enrichment.
    """

    pipeline: PipelineModel

    @classmethod
    def train(cls, train_df: DataFrame, labels: Sequence[str]) -> "TextClassifier":
        """Fit on ``text`` and ``label`` columns, filtered to ``labels``. Each label must occur."""
        hashing_tf = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        )
        label_index = array_position(lit(list(labels)), col("label")) - 1
        indexed_df = train_df.filter(col("label").isin(*labels)).withColumn(
            "label_no", label_index
        )
        features = hashing_tf.transform(_with_terms(indexed_df, col("text")))
        nb_model = NaiveBayes(labelCol="label_no", modelType="complement").fit(features)
        if nb_model.numClasses != len(labels):
            raise ValueError(f"the examples lack some of the labels {list(labels)}")
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=list(labels)
        )
        return cls(PipelineModel([hashing_tf, nb_model, label_decoder]))

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        """Load a saved classifier from ``path``."""
        return cls(PipelineModel.load(path))

    @property
    def identity(self) -> str:
        """Scorer ID derived from the stage UIDs, which are unique per fit and preserved on save."""
        return compute_scorer_id(
            "trained", *(stage.uid for stage in self.pipeline.stages)
        )

    def save(self, path: str) -> None:
        """Save the classifier to a new directory. An existing model is never overwritten."""
        self.pipeline.save(path)

    def predict(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the ``predicted`` label of each text and its probability, ``confidence``."""
        confidence = array_max(vector_to_array("probability")).alias("confidence")
        predictions = self.pipeline.transform(_with_terms(df, text))
        return predictions.select(*df.columns, "predicted", confidence)

    def judge(self, df: DataFrame) -> DataFrame:
        """Score ``model_text`` and add a ``verdict`` struct with the label and score."""
        verdict = struct(
            col("predicted").alias("label"), col("confidence").alias("score")
        )
        predictions = self.predict(df, col("model_text"))
        return predictions.select(*df.columns, verdict.alias("verdict"))


def get_present_labels(df: DataFrame, labels: Sequence[str]) -> list[str]:
    """Return the ``labels`` that occur at least once in ``df``."""
    counts = df.agg(*(count_if(col("label") == label) for label in labels)).first()
    return [label for label, count in zip(labels, counts) if count]


def empty_predictions(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the ``predict`` schema, for when there is no training data."""
    columns = {
        "predicted": lit(None).cast("string"),
        "confidence": lit(None).cast("double"),
    }
    return df.limit(0).withColumns(columns)


def _with_terms(df: DataFrame, text: Column) -> DataFrame:
    return df.withColumn("terms", words(coalesce(text, lit(""))))
