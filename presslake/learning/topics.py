"""Topic discovery at a finer grain than categories, using spherical k-means over hashed TF-IDF.

All words of all articles are used. The number of topics is inferred: each round seeds new clusters
from poorly fitting articles and merges similar clusters, until no new topic appears. Only the
centroids are collected to the driver, and feature hashing bounds the size of each.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    log,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_date,
    unwrap_udt,
    when,
    xxhash64,
)

from presslake.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    label_counts,
    net_sentiment,
)
from presslake.functions.text import WORD_PATTERN, words
from presslake.operators.counting import sums
from presslake.operators.joins import join_lookup
from presslake.operators.ranking import top_n_per_group
from presslake.sources.scratch import scratch_table

HASHED_FEATURES = 2**15
TOP_WORDS = 8

# Topic number assigned to articles with no words.
NO_TOPIC = 0

SEEDS_PER_ROUND = 64
MAX_ROUNDS = 16
# Merge clusters whose centroids reach this cosine similarity after projecting out the corpus mean.
TOPIC_MERGE_THRESHOLD = 0.15
# Smaller clusters are dropped and their articles reassigned to the nearest remaining cluster.
MIN_TOPIC_ARTICLES = 10

# Baseline weight of a word with no topical signal. Each signal adds up to 1.
BASE_WORD_WEIGHT = 0.05
# Noise floors for the signals: divergence in nats, and title/description co-occurrence count.
CHANCE_NATS, CHANCE_ECHOES = 7.5, 3
# A top word must be at least this many times more frequent in its topic than in the corpus.
MIN_LIFT = 1.5


@dataclass(frozen=True)
class TopicModel:
    """Unnormalized centroids: the sum of article ``features`` per topic, numbered from 1."""

    totals: np.ndarray

    def best_fit(self) -> Column:
        """Return the ``topic_no`` nearest to a row's ``features`` and its ``cosine`` similarity."""
        centroids = _normalize_rows(self.totals).astype(np.float32)
        sparse_centroids = [
            (np.flatnonzero(centroid).astype(np.int32), centroid[centroid != 0])
            for centroid in centroids
        ]

        @arrow_udf("struct<topic_no: int, cosine: float>")
        def find_nearest_topic(indices: pa.Array, values: pa.Array) -> pa.Array:
            row_indices = np.repeat(
                np.arange(len(indices)), indices.value_lengths().to_numpy()
            )
            features = indices.flatten().to_numpy()
            weights = values.flatten().to_numpy()
            best_cosines = np.full(len(indices), -1, np.float32)
            topics = np.full(len(indices), NO_TOPIC, np.int32)
            for topic_no, entries in enumerate(sparse_centroids, start=1):
                centroid = np.bincount(*entries, HASHED_FEATURES)
                cosines = np.bincount(
                    row_indices, centroid[features] * weights, len(indices)
                )
                is_closer = cosines > best_cosines
                best_cosines[is_closer], topics[is_closer] = (
                    cosines[is_closer],
                    topic_no,
                )
            return pa.StructArray.from_arrays(
                [topics, best_cosines], ["topic_no", "cosine"]
            )

        vector = unwrap_udt("features")
        return find_nearest_topic(vector["indices"], vector["values"])


def daily_topics(gold: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Assign each article to one topic, and return each topic's top words and daily sentiment."""
    articles = scratch_table(_with_words(gold), "words")
    vectors = scratch_table(
        _with_features(articles, compute_word_weights(articles)), "features"
    )
    has_words = size("words") > 0
    model = fit_topics(vectors.filter(has_words), max_rounds)
    topic_no = when(has_words, model.best_fit()["topic_no"]).otherwise(NO_TOPIC)
    assignments = scratch_table(
        vectors.withColumn("topic_no", topic_no).drop("features"), "topics"
    )
    daily_counts = assignments.groupBy("topic_no", "publish_date").agg(
        count("*").alias("article_count"), *label_counts(POSITIVE, NEGATIVE)
    )
    return daily_counts.join(leading_words(assignments), "topic_no", "left").select(
        "topic_no",
        coalesce("leading_words", lit("")).alias("leading_words"),
        F.sum("article_count")
        .over(Window.partitionBy("topic_no"))
        .alias("topic_articles"),
        "publish_date",
        "article_count",
        "positive_count",
        "negative_count",
        net_sentiment().alias("net_sentiment"),
    )


def compute_word_weights(articles: DataFrame) -> DataFrame:
    """Return each ``word`` with its document frequency (``uses``) and boosted IDF (``weight``).

    Topical words are boosted using two language-independent signals that need no stop word list:
    an uneven distribution over categories, and co-occurrence in an article's title and description.
    The second also works within a single category. Rare words are down-weighted as less reliable.
    """
    n_articles = max(articles.count(), 1)
    section_shares = articles.groupBy("section").agg(
        (count("*") / n_articles).alias("section_share")
    )
    word_counts = (
        articles.unpivot(
            "section", ["words", "titled", "described", "echoed"], "part", "list"
        )
        .select("section", "part", explode("list").alias("word"))
        .groupBy("word", "section")
        .pivot("part", ["words", "titled", "described", "echoed"])
        .count()
        .fillna(0)
        .withColumnRenamed("words", "uses")
    )
    divergence = F.sum(expr("uses * ln(uses / section_share)")) - F.sum("uses") * log(
        F.sum("uses")
    )
    word_stats = (
        join_lookup(word_counts, section_shares, ["section"])
        .groupBy("word")
        .agg(divergence.alias("nats"), *sums("uses", "titled", "described", "echoed"))
    )
    divergence_score = (col("nats") - CHANCE_NATS) / col("uses")
    expected_cooccurrences = col("titled") / n_articles * col("described")
    smoothed_pmi = log(
        (col("echoed") + CHANCE_ECHOES) / (expected_cooccurrences + CHANCE_ECHOES)
    )
    idf = log((n_articles + 1) / col("uses"))
    reliability = col("uses") / (col("uses") + n_articles**0.5)
    weight = (
        idf
        * reliability
        * (
            BASE_WORD_WEIGHT
            + _clamp_to_unit_interval(divergence_score)
            + _clamp_to_unit_interval(smoothed_pmi) ** 2
        )
    )
    return word_stats.select("word", "uses", weight.alias("weight"))


def fit_topics(articles: DataFrame, max_rounds: int = MAX_ROUNDS) -> TopicModel:
    """Cluster L2-normalized ``features`` until a round adds no topic, up to ``max_rounds``."""
    model = TopicModel(np.zeros((0, HASHED_FEATURES)))
    for round_no in range(max_rounds):
        prev_topic_count = len(model.totals)
        model = TopicModel(
            np.vstack([model.totals, *_sample_seeds(articles, model, round_no)])
        )
        model = _update_centroids(articles, _update_centroids(articles, model))
        model = _merge_similar_topics(
            _update_centroids(
                articles, _merge_similar_topics(model), MIN_TOPIC_ARTICLES
            )
        )
        if len(model.totals) <= prev_topic_count:
            break
    return model


def leading_words(assignments: DataFrame) -> DataFrame:
    """Return each topic's most distinctive words as a space-separated string."""
    topic_sizes = assignments.groupBy("topic_no").agg(count("*").alias("articles"))
    share = col("articles") / topic_sizes.agg(F.sum("articles")).scalar()
    topic_words = assignments.select("topic_no", explode("words").alias("word"))
    word_counts = topic_words.groupBy("topic_no", "word").count()
    lift = col("count") / F.sum("count").over(Window.partitionBy("word")) / col("share")
    distinctive_words = (
        join_lookup(word_counts, topic_sizes.withColumn("share", share), ["topic_no"])
        .withColumn("lift", lift)
        .filter(col("lift") >= least(lit(MIN_LIFT), 1 / col("share")))
    )
    order_by = [desc(F.round(col("count") * log("lift"), 6)), desc("count"), "word"]
    ranked = sort_array(collect_list(struct("rank_no", "word")))
    return (
        top_n_per_group(distinctive_words, ["topic_no"], order_by, TOP_WORDS)
        .groupBy("topic_no")
        .agg(array_join(ranked["word"], " ").alias("leading_words"))
    )


def _with_words(gold: DataFrame) -> DataFrame:
    """Tokenize titles and descriptions.

    ``echoed`` holds title words that appear in lowercase in the description, which excludes names.
    """
    cased_tokens = regexp_extract_all(
        concat_ws("", "description"), lit(WORD_PATTERN), 0
    )
    return gold.select(
        to_date("published_at").alias("publish_date"),
        "sentiment_label",
        struct("category").alias("section"),
        array_distinct(words(concat_ws("", "title"))).alias("titled"),
        array_distinct(words(concat_ws("", "description"))).alias("described"),
        array_intersect("titled", cased_tokens).alias("echoed"),
        array_union("titled", "described").alias("words"),
    )


def _with_features(articles: DataFrame, weights: DataFrame) -> DataFrame:
    """Build weighted, L2-normalized feature vectors.

    On a hash collision, the feature gets the frequency-weighted mean of the word weights.
    """
    hashing_tf = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=HASHED_FEATURES
    )
    feature_weights = (
        hashing_tf.transform(weights.withColumn("words", array("word")))
        .groupBy(unwrap_udt("hashed")["indices"][0])
        .agg(F.round(F.sum(col("weight") * col("uses")) / F.sum("uses"), 12))
    )
    scale = np.zeros(HASHED_FEATURES)
    for feature, weight in feature_weights.collect():
        scale[feature] = weight
    scaler = ElementwiseProduct(
        scalingVec=DenseVector(scale), inputCol="hashed", outputCol="raw"
    )
    scaled_df = scaler.transform(hashing_tf.transform(articles))
    vectors = Normalizer(inputCol="raw", outputCol="features").transform(scaled_df)
    return vectors.select("publish_date", "sentiment_label", "words", "features")


def _sample_seeds(
    articles: DataFrame, model: TopicModel, round_no: int
) -> list[np.ndarray]:
    """Sample seed vectors, weighted towards articles far from their nearest centroid.

    Sampling is hash-based, so duplicate articles get the same sort key.
    """
    sample_hash = pmod(xxhash64(lit(round_no), "words"), lit(2**53))
    sample_weight = F.pow(1.001 - F.round(model.best_fit()["cosine"], 3), 8)
    candidates = articles.select(
        (sample_hash / sample_weight).alias("place"), "features"
    ).orderBy("place")
    return [row.features.toArray() for row in candidates.take(SEEDS_PER_ROUND)]


def _update_centroids(
    articles: DataFrame, model: TopicModel, min_articles: int = 1
) -> TopicModel:
    """Run one k-means step and drop clusters below ``min_articles``, always keeping the largest."""
    vector = unwrap_udt("features")
    # Append a constant feature of 1 so the same aggregation also yields the cluster sizes.
    entries = arrays_zip(
        array_append(vector["indices"], HASHED_FEATURES).alias("feature"),
        array_append(vector["values"], 1.0).alias("total"),
    )
    feature_sums = (
        articles.select(
            model.best_fit()["topic_no"].alias("topic_no"), entries.alias("entries")
        )
        .select("topic_no", inline_outer("entries"))
        .groupBy("topic_no", "feature")
        .agg(*sums("total"))
    )
    topics, features, values = (
        column.to_numpy() for column in feature_sums.toArrow().columns
    )
    totals = np.zeros((len(model.totals), HASHED_FEATURES + 1))
    totals[topics - 1, features] = values
    totals = totals[np.argsort(-totals[:, -1], kind="stable")]
    sizes = totals[:, -1]
    return TopicModel(totals[sizes >= min(min_articles, sizes.max(initial=1)), :-1])


def _merge_similar_topics(model: TopicModel) -> TopicModel:
    """Repeatedly merge the two most similar clusters until no pair reaches the merge threshold."""
    mean_direction = _normalize_rows(model.totals.sum(axis=0, keepdims=True))
    residuals = model.totals - model.totals @ mean_direction.T * mean_direction
    gram_matrix = residuals @ residuals.T
    membership = np.eye(len(residuals))
    while len(membership) > 1:
        merged_gram = membership @ gram_matrix @ membership.T
        norms = np.sqrt(merged_gram.diagonal().clip(min=1e-12))
        cosines = np.triu(merged_gram / np.outer(norms, norms), 1)
        if cosines.max() < TOPIC_MERGE_THRESHOLD:
            break
        i, j = np.unravel_index(cosines.argmax(), cosines.shape)
        membership[i] += membership[j]
        membership = np.delete(membership, j, axis=0)
    return TopicModel(membership @ model.totals)


def _clamp_to_unit_interval(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-12)
