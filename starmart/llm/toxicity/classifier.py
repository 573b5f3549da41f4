"""Train a linear toxicity classifier on probabilistic labels inferred from labelling function votes."""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.columns import doc_id, text_or_empty
from starmart.llm.toxicity.label_model import LabelModel, fit_label_model
from starmart.llm.toxicity.lexicon_mining import EXAMPLES_PER_CLASS, refine_lexicons
from starmart.llm.toxicity.voters import Voters
from starmart.llm.workspace import workspace

THRESHOLD = 0.3
# The label model collects one row per combination of votes and label, so this bounds driver memory use.
MAX_VOTERS = 20
# L2 regularisation strength, expressed as an equivalent number of documents.
_PENALTY_DOCUMENTS = 0.5
_ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over the features from ``voters``. ``label_model`` holds their estimated reliability."""

    voters: Voters
    label_model: LabelModel
    weights: Mapping[str, float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the toxicity probability, based on the text alone. Null text is treated as empty."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "map<string, double>")

        def add_weight(acc: Column, feature: Column) -> Column:
            return acc + F.coalesce(weights[feature], F.lit(0.0))

        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    self.voters.features(text.cast("string")),
                    F.lit(self.intercept),
                    add_weight,
                )
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Voters = Voters(),
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> ToxicityModel:
    """Fit a toxicity model on all documents. ``labels`` (``doc_id``, ``toxic``) may cover any subset or be empty.

    Up to ``examples_per_class`` labelled rows per class are used to refine the lexicons, and all labels supervise the
    label model. That model is fitted on the votes of the whole corpus and assigns posteriors to unlabelled documents.
    The classifier is trained on both the given and the inferred labels, using finer-grained features than the votes.

    Labels other than 0 or 1, or with no matching document, are ignored. An id with conflicting labels is treated as
    toxic, and a label applies to every row with its id. With no training signal, all texts get the same low score.
    """
    texts = docs.select(doc_id(), text_or_empty())
    labels = (
        labels.select(doc_id(), F.col("toxic").cast("int"))
        .dropna()
        .where(F.col("toxic").isin(0, 1))
    )
    with workspace(docs.sparkSession, "toxicity") as scratch:
        labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        labels = scratch.keep(labels.join(texts.select("doc_id"), "doc_id", "semi"))
        voters = replace(
            voters,
            lexicons=refine_lexicons(
                voters.lexicons, texts, labels, scratch, examples_per_class
            ),
        )
        if not 0 < len(voters.votes) <= MAX_VOTERS:
            raise ValueError(
                f"there must be 1 to {MAX_VOTERS} votes, learnt ones included"
            )

        features_df = texts.select(
            "doc_id", voters.features(F.col("text")).alias("features")
        ).join(labels, "doc_id", "left")
        vote_mask = sum(
            F.array_contains("features", name).cast("long") * 2**bit
            for bit, name in enumerate(voters.votes)
        )
        feature_groups, group_count = scratch.keep_counted(
            features_df.groupBy("features", "toxic")
            .count()
            .withColumn("votes", vote_mask)
        )
        label_model, posteriors = _fit_vote_posteriors(feature_groups, voters)
        training_df = feature_groups.join(F.broadcast(posteriors), "votes").withColumn(
            "belief", F.coalesce("toxic", "posterior")
        )
        weights, intercept = _fit_logistic_regression(
            training_df.coalesce(group_count // _ROWS_PER_TASK + 1), label_model.prior
        )
    return ToxicityModel(voters, label_model, weights, intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.where(model.score(F.col("text")) < threshold)


def _fit_vote_posteriors(
    feature_groups: DataFrame, voters: Voters
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the ``posterior`` of each observed ``votes`` bitmask."""
    vote_counts = (
        feature_groups.groupBy("votes", "toxic")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .to_pandas()
    )
    vote_counts = vote_counts.sort_values(["votes", "toxic"])
    votes = vote_counts["votes"].to_numpy()[:, None] >> np.arange(len(voters.votes)) & 1
    initial_probs = 1 - 0.99 * 0.4 ** votes[:, : len(voters.lexicon_votes) or None].sum(
        axis=1
    )
    model = fit_label_model(
        votes,
        vote_counts["count"].to_numpy(),
        vote_counts["toxic"].to_numpy(float),
        initial_probs,
    )
    posteriors = dict(
        zip(vote_counts["votes"].tolist(), model.posterior(votes).tolist())
    )
    return model, feature_groups.sparkSession.createDataFrame(
        list(posteriors.items()), "votes long, posterior double"
    )


def _fit_logistic_regression(
    training_df: DataFrame, prior: float
) -> tuple[dict[str, float], float]:
    """Fit logistic regression on soft labels: each document contributes to both classes, weighted by ``belief``."""
    # Safe to collect: the number of features is bounded by the voters' terms and thresholds.
    vocabulary = sorted(
        row[0] for row in training_df.select(F.explode("features")).distinct().collect()
    )
    if not vocabulary:
        return {}, math.log(prior / (1 - prior))
    toxic_prob = F.least(F.greatest("belief", F.lit(1e-6)), F.lit(1 - 1e-6))
    weighted_df = training_df.withColumn("label", F.explode(F.lit([0.0, 1.0])))
    weighted_df = weighted_df.withColumn(
        "weight",
        F.col("count")
        * F.when(F.col("label") == 1, toxic_prob).otherwise(1 - toxic_prob),
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "features", "vector"
    ).transform(weighted_df)
    reg_param = _PENALTY_DOCUMENTS / training_df.agg(F.sum("count")).first()[0]
    params = {
        "featuresCol": "vector",
        "weightCol": "weight",
        "standardization": False,
        "maxIter": 60,
    }
    model = LogisticRegression(regParam=reg_param, **params).fit(vectors)
    return dict(zip(vocabulary, model.coefficients.toArray().tolist())), model.intercept
