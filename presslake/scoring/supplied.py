"""Inference with user-supplied Python models over Arrow batches."""

import importlib
import inspect
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf

from presslake.scoring import models
from presslake.scoring.models import (
    Model,
    NetworkModel,
    TermWeightModel,
    predict_with_error_isolation,
)
from presslake.scoring.verdicts import PREDICTION, compute_scorer_id
from presslake.sources import files

cloudpickle.register_pickle_by_value(models)

MAX_MODEL_TERMS = 1_000_000
MAX_NETWORK_BYTES = 768 * 2**20


@dataclass(frozen=True)
class ModelScorer:
    """A scorer that runs a Python model, loaded by ``load_model`` once per task on the executor.

    Each Arrow batch is deduplicated, sorted by length to minimise padding, and scored
    ``batch_size`` texts at a time. A failing text gets no prediction and does not affect other
    texts. Failure to load the model fails the job.

    Set ``identity`` to allow predictions to be cached.
    """

    load_model: Callable[[], Model]
    batch_size: int = 32
    identity: str | None = None

    def judge(self, df: DataFrame) -> DataFrame:
        """Add a ``verdict`` column with the prediction for each ``model_text``."""
        load_model = self.load_model
        batch_size = self.batch_size

        @pandas_udf(PREDICTION)
        def predict_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = load_model()
            for texts in batches:
                unique_texts = sorted(texts.dropna().unique(), key=len)
                predictions = {}
                for start in range(0, len(unique_texts), batch_size):
                    predictions |= predict_with_error_isolation(
                        model, unique_texts[start : start + batch_size]
                    )
                ordered_predictions = [
                    predictions.get(text, (None, None)) for text in texts
                ]
                yield pd.DataFrame(ordered_predictions, columns=["label", "score"])

        # Mark the UDF nondeterministic so the optimizer won't rerun it for each filter on its output.
        return df.withColumn("verdict", predict_udf.asNondeterministic()("model_text"))


def factory_scorer(import_path: str) -> ModelScorer:
    """Create a scorer from the model factory at ``MODULE:NAME``.

    The module is pickled by value with each task. Its source code determines the scorer's identity,
    so it should include the version of any weights it loads.
    """
    module_name, _, factory_name = import_path.partition(":")
    module = importlib.import_module(module_name)
    cloudpickle.register_pickle_by_value(module)
    scorer_id = compute_scorer_id("factory", import_path, inspect.getsource(module))
    return ModelScorer(getattr(module, factory_name), identity=scorer_id)


def term_weights(terms_df: DataFrame) -> dict[str, int]:
    """Collect a word list to the driver as a term-to-weight mapping, which must fit in memory."""
    term_rows = terms_df.select("term", "weight").take(MAX_MODEL_TERMS + 1)
    if len(term_rows) > MAX_MODEL_TERMS:
        raise ValueError(
            f"over {MAX_MODEL_TERMS} terms; WordListScorer takes a list of any length"
        )
    return {row.term: row.weight for row in term_rows}


def term_weight_scorer(terms_df: DataFrame) -> ModelScorer:
    """Create a ``TermWeightModel`` scorer from a word list."""
    weights = term_weights(terms_df)
    scorer_id = compute_scorer_id("term-weights", repr(sorted(weights.items())))
    # This model does not benefit from batching, and a batch size of 1 avoids rework on failure.
    return ModelScorer(
        lambda: TermWeightModel(weights), batch_size=1, identity=scorer_id
    )


def network_scorer(
    spark: SparkSession, model_dir: str, batch_size: int = 32
) -> ModelScorer:
    """Create a ``NetworkModel`` scorer, broadcasting the files in ``model_dir`` to the executors."""
    paths = (files.join_path(model_dir, name) for name in NetworkModel.FILES)
    contents = [files.read_bytes(spark, path, MAX_NETWORK_BYTES) for path in paths]
    broadcast_files = spark.sparkContext.broadcast(contents)
    threads = int(spark.conf.get("spark.task.cpus", "1"))
    scorer_id = compute_scorer_id("network", *contents)
    return ModelScorer(
        lambda: NetworkModel(*broadcast_files.value, threads=threads),
        batch_size,
        scorer_id,
    )
